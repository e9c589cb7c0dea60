"""The category model's held-out accuracy and recurring-stream detection."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.plans import models as M


def test_category_model_accuracy_on_held_out_rows(spark, data_dir):
    out = M.merchant_category_model(spark, f"{data_dir}/sf0.01")
    stats = out.agg(F.count(F.lit(1)).alias("n"),
                    F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("acc")).first()
    assert stats.n > 100 and stats.acc >= 0.8
    assert out.where(F.col("transaction_id").rlike("[^0-9]$")).count() == 0


def test_detects_monthly_and_weekly_streams_only(spark):
    # Made-up payments: a monthly gym, a weekly grocer, and noise.
    rows = []
    start = dt.date(2025, 1, 3)
    for k in range(8):
        rows.append((f"g{k}", "a1", "Gym", start + dt.timedelta(days=30 * k), Decimal("40.00")))
        rows.append((f"w{k}", "a1", "Grocer", start + dt.timedelta(days=7 * k), Decimal("55.10")))
    for k, gap in enumerate([1, 40, 3, 90]):
        rows.append((f"n{k}", "a1", "Random", start + dt.timedelta(days=gap), Decimal("5.00")))
    cur = spark.createDataFrame(rows, "transaction_id string, account_id string, merchant_name string, "
                                      "date date, amount decimal(10,2)").withColumn("name", F.col("merchant_name"))
    got = {(r.merchant, r.frequency, r.occurrences) for r in M.detect_streams(cur).collect()}
    assert got == {("gym", "MONTHLY", 8), ("grocer", "WEEKLY", 8)}
