"""Recurring-payment summaries: each stream inserted once, never updated.

A recurring document holds ``inflow_streams`` and ``outflow_streams``; inflow
and outflow are separate key spaces.  Every stream key is required and the
summary structs must carry their fields; the arrays, ``stream_id``, the amount
and category structs, ``transaction_ids`` and every member id must not be
null.  One bad stream rejects the file.

A stream (direction, stream_id) is inserted by its first occurrence in
(import id, position) order and later copies change nothing, members
included.  Members of inserted streams claim a transaction id in (import id,
stream position, member position) order unless the id already belongs to a
stream of the same direction.  Both rules are grouped ``min_by`` picks, so a
stream or member id repeated across many files is reduced map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import MONEY, fixed_point, iso_date, utc_wall_time
from ledgerflow.functions.json_text import raw_array
from ledgerflow.operators import documents as D
from ledgerflow.operators.merge import first_per_key
from ledgerflow.operators.rules import array_of, breaks_a_rule, plain_keys, record, value
from ledgerflow.session import use_job_settings
from ledgerflow.tables import read_table

FEED = "recurring_transactions"
DIRECTIONS = ("inflow", "outflow")
STREAM_DDL = ("stream_id string, account_id string, category_id string, description string, "
              "merchant_name string, first_date string, last_date string, frequency string, "
              "average_amount string, last_amount string, is_active boolean, status string, "
              "is_user_modified boolean, last_user_modified_datetime string, "
              "personal_finance_category string, transaction_ids array<string>")
AMOUNT_DDL = "amount double"
PFC_DDL = "`primary` string, detailed string, confidence_level string"
STREAM_COLUMNS = ("stream_id", "account_id", "category_id", "description", "merchant_name",
                  "first_date", "last_date", "frequency", "average_amount", "last_amount",
                  "is_active", "status", "is_user_modified", "last_user_modified_datetime",
                  "pers_fin_primary_category", "pers_fin_detailed_category",
                  "pers_fin_confidence_level")


_AMOUNT = record({"amount": value("double")})
_STREAM = record({**plain_keys("account_id", "category_id", "description", "merchant_name", "first_date", "last_date",
                               "frequency", "is_active", "status", "is_user_modified", "last_user_modified_datetime"),
                  "stream_id": value(nullable=False), "average_amount": _AMOUNT, "last_amount": _AMOUNT,
                  "personal_finance_category": record(plain_keys("primary", "detailed", "confidence_level")),
                  "transaction_ids": array_of(value(nullable=False))})
#: What a recurring document must hold to load.
RULES = record({f"{d}_streams": array_of(_STREAM) for d in DIRECTIONS})


def document_bad() -> Column:
    """True when a recurring document breaks a load rule."""
    return breaks_a_rule(RULES, F.col("body"))


def stream_rows(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One typed row per stream of each document, tagged with ``direction``
    and its position within that direction's array."""
    tagged = F.concat(*[
        F.transform(F.coalesce(raw_array("body", f"{d}_streams"), F.array().cast("array<string>")),
                    _tag(d))
        for d in DIRECTIONS])
    el = docs.select(*keep, F.explode(tagged).alias("_s"))
    s = F.from_json(F.col("_s")["text"], STREAM_DDL)
    pfc = F.from_json(s["personal_finance_category"], PFC_DDL)
    return el.select(
        *keep, F.col("_s")["direction"].alias("direction"),
        F.col("_s")["pos"].cast("int").alias("pos"),
        s["stream_id"].alias("stream_id"), s["account_id"].alias("account_id"),
        s["category_id"].alias("category_id"), s["description"].alias("description"),
        s["merchant_name"].alias("merchant_name"),
        iso_date(s["first_date"]).alias("first_date"), iso_date(s["last_date"]).alias("last_date"),
        s["frequency"].alias("frequency"),
        fixed_point(F.from_json(s["average_amount"], AMOUNT_DDL)["amount"], MONEY).alias("average_amount"),
        fixed_point(F.from_json(s["last_amount"], AMOUNT_DDL)["amount"], MONEY).alias("last_amount"),
        s["is_active"].alias("is_active"), s["status"].alias("status"),
        s["is_user_modified"].alias("is_user_modified"),
        utc_wall_time(s["last_user_modified_datetime"]).alias("last_user_modified_datetime"),
        pfc["primary"].alias("pers_fin_primary_category"),
        pfc["detailed"].alias("pers_fin_detailed_category"),
        pfc["confidence_level"].alias("pers_fin_confidence_level"),
        s["transaction_ids"].alias("transaction_ids"))


def _tag(direction: str):
    def tag(x: Column, i: Column) -> Column:
        return F.struct(F.lit(direction).alias("direction"), i.alias("pos"), x.alias("text"))
    return tag


def member_rows(streams: DataFrame, keep: list[str]) -> DataFrame:
    """One bridge row per listed transaction id (``member_pos``); repeats stay."""
    return (streams.select(*keep, "direction", "pos", "stream_id",
                           F.posexplode("transaction_ids").alias("member_pos", "transaction_id"))
            .withColumn("member_pos", F.col("member_pos").cast("int")))


@dataclass
class RecurringLoad:
    files: DataFrame
    ledger: DataFrame
    occurrences: DataFrame   # every stream of every accepted file

    @property
    def streams(self) -> DataFrame:
        """First occurrence per (direction, stream_id)."""
        return first_per_key(self.occurrences, ["direction", "stream_id"], ["import_id", "pos"])

    @property
    def members(self) -> DataFrame:
        """Member rows claimed by newly inserted streams, first claim per
        (direction, transaction_id)."""
        claims = member_rows(self.streams, ["import_id"])
        first = first_per_key(claims.select("direction", "transaction_id", "stream_id", "import_id",
                                            "pos", "member_pos"),
                              ["direction", "transaction_id"], ["import_id", "pos", "member_pos"])
        return first.select("direction", "transaction_id", "stream_id",
                            F.col("import_id").alias("file_import_id"))

    @property
    def stream_table(self) -> DataFrame:
        return self.streams.select("direction", *STREAM_COLUMNS,
                                   F.col("import_id").alias("file_import_id"))


def unclaimed_members(load: RecurringLoad) -> DataFrame:
    """Transaction ids listed only by ignored later copies of a stored stream and
    held by no stream of that direction, with the import that first listed them."""
    stored = load.streams.select("direction", "stream_id", F.struct("import_id", "pos").alias("_first"))
    ignored = (load.occurrences.join(stored, ["direction", "stream_id"])
               .where(F.struct("import_id", "pos") != F.col("_first")))
    listed = (member_rows(ignored, ["import_id"]).groupBy("direction", "stream_id", "transaction_id")
              .agg(F.min("import_id").alias("file_import_id")))
    return (listed.join(load.members.select("direction", "transaction_id"), ["direction", "transaction_id"], "left_anti")
            .select("direction", "stream_id", "transaction_id", "file_import_id"))


def load_recurring(listing: DataFrame, order: list[str] | None = None,
                   start: int | Column = 1, ids: DataFrame | None = None) -> RecurringLoad:
    """Plan a load of every recurring file of ``listing`` (with ``ids``,
    import ids assigned by the caller)."""
    files = D.classify_files(D.feed_listing(listing, FEED), document_bad())
    accepted = D.register_accepted(files, "Transactions", order, start, ids)
    return RecurringLoad(files=files.drop("body"), ledger=accepted.drop("body"),
                         occurrences=stream_rows(accepted, ["path", "import_id"]))


def _load(spark: SparkSession, tables_dir: str) -> RecurringLoad:
    use_job_settings(spark)
    return load_recurring(read_table(spark, tables_dir, "feed_files"))


def recurring_members_insert_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The members table: transaction ids claimed by newly inserted streams."""
    return _load(spark, tables_dir).members


def stream_members_unclaimed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member ids of later copies of known streams that no stream took over."""
    return unclaimed_members(_load(spark, tables_dir))


def recurring_streams_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stream of every readable recurring document, typed."""
    use_job_settings(spark)
    docs = D.readable_documents(read_table(spark, tables_dir, "feed_files"), FEED)
    return stream_rows(docs, ["path"]).select("direction", *STREAM_COLUMNS, "path", "pos")


def recurring_members_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed member id of every stream of readable recurring documents."""
    use_job_settings(spark)
    docs = D.readable_documents(read_table(spark, tables_dir, "feed_files"), FEED)
    return member_rows(stream_rows(docs, ["path"]), ["path"]).select(
        "path", "direction", "pos", "member_pos", "stream_id", "transaction_id")
