"""Accounts and categories: upserts where the newest delivery overwrites.

An accounts document is an array of accounts.  Each record needs a non-null
``account_id`` and ``balances``; otherwise the whole file is rejected.  The
balances are lifted to available, current and limit columns, rounded half-up
to cents.  An absent name, official name, type or subtype becomes '' while an
explicit null stays null.  Per account the last record in (stamp, path,
position) order supplies every attribute, nulls included; the creation time is
the stamp of the first accepted file holding the account and the update time
that of the last.

A category list is an object whose ``categories`` array maps ids to a group
and a hierarchy path, stored as three level columns.  A file with a missing or
null id, group or hierarchy is skipped whole; per id the last occurrence wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import BALANCE, fixed_point, text_or_default
from ledgerflow.functions.json_text import is_array_text, object_keys, raw_array
from ledgerflow.operators import documents as D
from ledgerflow.session import use_job_settings
from ledgerflow.tables import read_table

ACCOUNTS = "accounts"
CATEGORIES = "categories"
ACCOUNT_DDL = ("account_id string, mask string, name string, official_name string, type string, "
               "subtype string, balances struct<available: double, current: double, "
               "`limit`: double, iso_currency_code: string, unofficial_currency_code: string>")
ACCOUNT_COLUMNS = ("account_id", "bank_name", "available_balance", "current_balance",
                   "balance_limit", "iso_currency_code", "unofficial_currency_code", "mask",
                   "name", "official_name", "type", "subtype")
DEFAULTED = ("name", "official_name", "type", "subtype")
CATEGORY_DDL = "category_id string, `group` string, hierarchy array<string>"


def _account_bad(text: Column) -> Column:
    a = F.from_json(text, ACCOUNT_DDL)
    return a["account_id"].isNull() | a["balances"].isNull()


def account_rows(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One typed row per account record of each accounts document."""
    el = D.explode_elements(docs, raw_array("body"), "pos", "_a", keep + ["bank_name"])
    a = F.from_json("_a", ACCOUNT_DDL)
    keys = F.coalesce(object_keys("_a"), F.array().cast("array<string>"))
    b = a["balances"]
    typed = {
        "account_id": a["account_id"],
        "bank_name": F.col("bank_name"),
        "available_balance": fixed_point(b["available"], BALANCE),
        "current_balance": fixed_point(b["current"], BALANCE),
        "balance_limit": fixed_point(b["limit"], BALANCE),
        "iso_currency_code": b["iso_currency_code"],
        "unofficial_currency_code": b["unofficial_currency_code"],
        "mask": a["mask"],
    }
    for f in DEFAULTED:
        typed[f] = text_or_default(a[f], F.array_contains(keys, f))
    return el.select(*[c for c in keep if c != "bank_name"],
                     *[typed[c].alias(c) for c in ACCOUNT_COLUMNS], "pos")


def account_files(listing: DataFrame) -> DataFrame:
    """The distinct accounts files with their ``status``; a document that is not
    an array is unreadable."""
    files = D.feed_listing(listing, ACCOUNTS)
    files = files.withColumn("readable", F.col("readable") & F.coalesce(is_array_text("body"), F.lit(False)))
    return D.classify_files(files, D.any_of(raw_array("body"), _account_bad))


def refused_accounts(listing: DataFrame) -> DataFrame:
    """The rules broken by each refused accounts file: ``path``, ``reason`` and the
    ``positions`` of all records that break the rule (none for 'unreadable')."""
    def lacking(key: str) -> Column:
        marked = F.transform(raw_array("body"),
                             lambda text, i: F.when(F.from_json(text, ACCOUNT_DDL)[key].isNull(), i))
        return F.filter(marked, lambda i: i.isNotNull())

    nowhere = F.array().cast("array<int>")
    broken = [F.struct(F.lit(f"null:{key}").alias("reason"), lacking(key).alias("positions"))
              for key in ("account_id", "balances")]
    files = account_files(listing)
    unreadable = files.where("status = 'unreadable'").select("path", F.lit("unreadable").alias("reason"),
                                                             nowhere.alias("positions"))
    rejected = (files.where("status = 'rejected'").select("path", F.explode(F.array(*broken)).alias("_b"))
                .select("path", "_b.reason", "_b.positions").where(F.size("positions") > 0))
    return unreadable.unionByName(rejected)


def accounts_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts files refused whole, loaded and newly arrived ones, with each rule
    broken.  Refused files stay out of the accounts table and may be sent again."""
    use_job_settings(spark)
    loaded, arrived = (refused_accounts(read_table(spark, tables_dir, name))
                       .select(F.lit(name).alias("table_name"), "path", "reason", "positions")
                       for name in ("feed_files", "inbox_files"))
    return loaded.unionByName(arrived)


def refresh_accounts(listing: DataFrame) -> DataFrame:
    """The accounts table after upserting every accepted accounts file."""
    accepted = account_files(listing).where(F.col("status") == "accepted")
    rows = account_rows(accepted, ["path", "stamp", "fetched_at"])
    latest = rows.groupBy("account_id").agg(
        F.max_by(F.struct(*ACCOUNT_COLUMNS), F.struct("stamp", "path", "pos")).alias("_last"),
        F.min_by("fetched_at", F.struct("stamp", "path")).alias("created_at"),
        F.max_by("fetched_at", F.struct("stamp", "path")).alias("updated_at"))
    return latest.select(*[F.col("_last")[c].alias(c) for c in ACCOUNT_COLUMNS],
                         "created_at", "updated_at")


def accounts_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account record of every readable accounts document, typed."""
    use_job_settings(spark)
    docs = D.readable_documents(read_table(spark, tables_dir, "feed_files"), ACCOUNTS)
    return account_rows(docs, ["path"]).select(*ACCOUNT_COLUMNS, "path", "pos")


def category_rows(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per category of each category list, path split in three."""
    el = D.explode_elements(docs, raw_array("body", "categories"), "pos", "_c", keep)
    c = F.from_json("_c", CATEGORY_DDL)
    return el.select(*keep, "pos", c["category_id"].alias("category_id"),
                     c["group"].alias("category_group"),
                     *[F.get(c["hierarchy"], i).alias(f"hierarchy_level{i + 1}") for i in range(3)])


def _category_bad(text: Column) -> Column:
    c = F.from_json(text, CATEGORY_DDL)
    return c["category_id"].isNull() | c["group"].isNull() | c["hierarchy"].isNull()


def refresh_categories(listing: DataFrame) -> DataFrame:
    """The categories table after upserting every accepted category list."""
    cats = raw_array("body", "categories")
    files = D.classify_files(D.feed_listing(listing, CATEGORIES), cats.isNull() | D.any_of(cats, _category_bad))
    rows = category_rows(files.where(F.col("status") == "accepted"), ["path", "stamp"])
    cols = ["category_group", "hierarchy_level1", "hierarchy_level2", "hierarchy_level3"]
    latest = rows.groupBy("category_id").agg(
        F.max_by(F.struct(*cols), F.struct("stamp", "path", "pos")).alias("_last"))
    return latest.select("category_id", *[F.col("_last")[c].alias(c) for c in cols])


def category_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category of every readable category list, path split in three."""
    use_job_settings(spark)
    docs = D.readable_documents(read_table(spark, tables_dir, "feed_files"), CATEGORIES)
    return category_rows(docs, ["path"]).select(
        "path", "pos", "category_id", "category_group",
        "hierarchy_level1", "hierarchy_level2", "hierarchy_level3")
