"""Sending enrichment requests so that a stopped run resumes where it was.

Requests wait in an outbox: numbered batches, written once to a shared folder before
anything is sent.  Batches are sent in waves, and the answers of a wave are landed
before they are used and before the next wave begins.  A later run sends only
batches without a landed answer, under the same numbers and with the same members;
a batch that failed is one of them.

Should an executor be lost in the middle of a wave, Spark repeats its unfinished
batches.  Each request therefore names its batch (``batch_key``), which never changes, so
that the service can tell a repeated batch from a new one.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.sequence import with_sequence

BATCH_SIZE = 100
#: Batches that are sent before their answers are landed.
WAVE_BATCHES = 64
REQUESTS_SCHEMA = "source string, batch bigint, id string, request string"
ANSWERS_SCHEMA = "source string, batch bigint, id string, answer string, error string, run int, wave int"


class Outbox:
    """The requests under ``root`` and the answers landed so far."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def fill(self, requests: DataFrame, order: list[str], batch_size: int = BATCH_SIZE) -> None:
        """Number the requests of each ``source`` in ``order`` and write them as batches.

        An ``id`` that several requests of a source share is sent once.  An outbox is
        filled once; new requests go into an outbox of their own.
        """
        payload = [c for c in requests.columns if c != "source"]
        once = requests.dropDuplicates(["source", "id"])
        placed = with_sequence(once.select("source", "id", *[c for c in order if c != "id"], F.to_json(
            F.struct(*payload)).alias("request")), ["source", *order], "_place")
        firsts = placed.groupBy("source").agg(F.min("_place").alias("_first"))
        batch = (F.floor((F.col("_place") - F.col("_first")) / batch_size) + 1).cast("bigint")
        (placed.join(F.broadcast(firsts), "source")  # one row per source
         .select("source", batch.alias("batch"), "id", "request").write.mode("errorifexists").parquet(f"{self.root}/requests"))

    @property
    def requests(self) -> DataFrame:
        return self.spark.read.schema(REQUESTS_SCHEMA).parquet(f"{self.root}/requests")

    @property
    def attempts(self) -> DataFrame:
        """One row per request and time it was sent, with its answer or the error of its batch."""
        try:
            return self.spark.read.schema(ANSWERS_SCHEMA).parquet(f"{self.root}/answers")
        except Exception as err:  # nothing has been sent yet
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], ANSWERS_SCHEMA)

    @property
    def open_requests(self) -> DataFrame:
        """The requests of batches without a landed answer."""
        answered = self.attempts.where("error IS NULL").select("source", "batch").distinct()
        return self.requests.join(answered, ["source", "batch"], "left_anti")

    def send(self, call: Callable[[list[dict]], list[dict]], account_type: str = "credit",
             until: Mapping[str, int] | None = None, wave_batches: int = WAVE_BATCHES) -> int:
        """Send the open batches, wave by wave, and return the number of this run.

        ``call`` takes the requests of one batch and returns one result with an ``id``
        per request.  ``until`` names the last batch to send for each source.
        """
        waiting = self.open_requests
        if until is not None:
            limits = F.create_map(*[F.lit(x) for pair in until.items() for x in pair])
            waiting = waiting.where(F.col("batch") <= F.coalesce(limits[F.col("source")], F.lit(0)))
        run = (self.attempts.agg(F.max("run")).first()[0] or 0) + 1

        def deliver(rows: pd.DataFrame) -> pd.DataFrame:
            source, batch = rows["source"].iloc[0], int(rows["batch"].iloc[0])
            payload = [dict(json.loads(r), account_type=account_type, batch_key=f"{source}-{batch}") for r in rows["request"]]
            try:
                answers = {str(r["id"]): json.dumps(r, default=str) for r in call(payload)}
                if absent := set(rows["id"]) - set(answers):
                    raise LookupError(f"{len(absent)} requests without a result")
                found, error = [answers[i] for i in rows["id"]], None
            except Exception as err:  # the batch stays open for the next run; the others go on
                found, error = [None] * len(rows), f"{type(err).__name__}: {err}"
            return pd.DataFrame({"source": source, "batch": batch, "id": rows["id"], "answer": found, "error": error})

        # A source has few numbers: they are taken in order, a range at a time.
        first, last = waiting.agg(F.min("batch"), F.max("batch")).first()
        sent = ANSWERS_SCHEMA.removesuffix(", run int, wave int")
        for wave, start in enumerate(range(first, last + 1, wave_batches) if first else ()):
            (waiting.where(F.col("batch").between(start, start + wave_batches - 1))
             .groupBy("source", "batch").applyInPandas(deliver, sent)
             .write.mode("errorifexists").parquet(f"{self.root}/answers/run={run}/wave={wave}"))
        return run

    def landed_documents(self, fetched_at: dt.datetime) -> DataFrame:
        """The answers as landed enrichment documents ``(path, modified_at, body)``.

        A document holds the batch responses of one wave; each is stamped a second
        after the one before it, from ``fetched_at`` on.
        """
        response = F.concat(F.lit('{"transactions":['), F.array_join(F.collect_list("answer"), ","), F.lit("]}"))
        batches = self.attempts.where("error IS NULL").groupBy("run", "wave", "source", "batch").agg(response.alias("body"))
        documents = batches.groupBy("run", "wave").agg(
            F.concat(F.lit("["), F.array_join(F.collect_list("body"), ","), F.lit("]")).alias("body"))
        numbered = with_sequence(documents, ["run", "wave"], "_place", start=0)
        at = F.lit(fetched_at) + F.make_dt_interval(secs=F.col("_place"))
        return numbered.select(F.format_string("enriched_%s.json", F.date_format(at, "yyyyMMddHHmmss")).alias("path"),
                               at.alias("modified_at"), "body")


def open_statement_requests(lines: DataFrame, signed: DataFrame, located: DataFrame) -> DataFrame:
    """The enrichment requests of statement lines that have no result yet.

    ``lines`` tells per ``id`` whether it is ``enriched``.  ``number`` orders the lines of
    the card statement by their numeric ids.
    """
    waiting = lines.where("NOT enriched").select("id")
    card = signed.where("amount IS NOT NULL").select(F.lit("card_statement").alias("source"),
                                                     F.col("id").cast("bigint").alias("number"), "*")
    export = located.select(F.lit("statement_export").alias("source"), F.lit(None).cast("bigint").alias("number"), "*")
    return card.unionByName(export, allowMissingColumns=True).join(waiting, "id", "left_semi")
