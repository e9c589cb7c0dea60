"""Learned and detected views of current transactions.

``merchant_category_model`` learns the spending category from a transaction's
text, amount and payment channel with Spark ML (tokens hashed into a sparse
vector, multinomial naive Bayes), so training and scoring are
distributed like any other job.  Rows whose id ends in a digit are held out
for testing; the rest train.

``recurring_stream_detection`` finds payments that repeat at a regular
interval for the same account and merchant.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.plans import transactions as TX

LABEL = "personal_finance_category_primary"


def text_tokens() -> Column:
    """Words of the name and merchant name (lower case, letters only), the
    payment channel, and a coarse amount band, as one token array."""
    def words(c: str) -> Column:
        cleaned = F.regexp_replace(F.lower(F.coalesce(F.col(c), F.lit(""))), r"[^\p{L}]+", " ")
        return F.filter(F.split(F.trim(cleaned), " "), lambda w: F.length(w) > 1)

    merchant = F.transform(words("merchant_name"), lambda w: F.concat(F.lit("m:"), w))
    channel = F.array(F.concat(F.lit("c:"), F.coalesce(F.col("payment_channel"), F.lit("none"))))
    amount = F.col("amount").cast("double")
    band = F.array(F.concat(F.lit("a:"), F.when(amount < 0, "neg").otherwise(
        F.floor(F.log2(F.abs(amount) + 1)).cast("string"))))
    sign_merchant = F.transform(words("merchant_name"), lambda w: F.concat(
        F.lit("s:"), F.when(amount < 0, "-").otherwise("+"), w))
    return F.concat(words("name"), merchant, channel, band, sign_merchant)


def category_pipeline(num_features: int = 1 << 18) -> Pipeline:
    """Index labels, hash tokens into counts, fit multinomial naive Bayes
    (one aggregation pass over the training rows)."""
    return Pipeline(stages=[
        StringIndexer(inputCol=LABEL, outputCol="label", handleInvalid="skip"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial",
                   smoothing=0.5),
    ])


def predict_categories(current: DataFrame) -> DataFrame:
    """Train on rows whose id does not end in a digit, predict the rest.

    A test row whose own label does not occur in training is predicted too.
    """
    labelled = (current.where(F.col(LABEL).isNotNull())
                .select("transaction_id", LABEL, text_tokens().alias("tokens")).checkpoint())
    held_out = F.col("transaction_id").rlike(r"[0-9]$")
    train = labelled.where(~held_out)
    if not train.take(1):
        # Nothing to learn from: every test row would need a label seen in training.
        return current.sparkSession.createDataFrame(
            [], "transaction_id string, label string, predicted string")
    model = category_pipeline().fit(train)
    indexer = model.stages[0]
    scored = labelled.where(held_out)
    for stage in model.stages[1:]:  # the true label plays no part in scoring
        scored = stage.transform(scored)
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return back.transform(scored).select("transaction_id", F.col(LABEL).alias("label"), "predicted")


def merchant_category_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out transactions with their true and predicted spending category."""
    return predict_categories(TX.load_from_tables(spark, tables_dir).current)


# Recurring streams ----------------------------------------------------------------

# Frequencies by the median number of days between consecutive payments.
FREQUENCY_DAYS = (("WEEKLY", 6, 8), ("BIWEEKLY", 13, 14), ("SEMI_MONTHLY", 15, 16),
                  ("MONTHLY", 27, 32), ("ANNUALLY", 360, 370))


def merchant_key() -> Column:
    """The merchant a payment goes to: its merchant name, or else its
    description with digits, store numbers and punctuation removed."""
    name = F.lower(F.coalesce(F.col("merchant_name"), F.col("name"), F.lit("")))
    name = F.regexp_replace(name, r"^(pos purchase|sq \*)\s*", "")
    name = F.regexp_replace(name, r"[^\p{L} ]+", " ")
    return F.trim(F.regexp_replace(name, r"\s+", " "))


def detect_streams(current: DataFrame, min_occurrences: int = 3, tolerance: float = 0.35,
                   regular_share: float = 0.5) -> DataFrame:
    """Streams of payments repeating at a regular interval per account,
    merchant and direction.

    Payments are first reduced to one row per (account, merchant, direction,
    date), so a group never holds more rows than there are days in the data;
    the gaps between consecutive dates then come from a window over that
    bounded set.  A stream needs ``min_occurrences`` dates and a median gap in
    one of the known frequency bands, with ``regular_share`` of its gaps within
    ``tolerance`` of that median.  A stream is active when its next payment
    would fall on or after the latest date in the data.
    """
    current = current.select("account_id", "merchant_name", "name", "date", "amount").checkpoint()
    base = (current.where(F.col("date").isNotNull() & F.col("amount").isNotNull()
                          & F.col("account_id").isNotNull())
            .withColumn("merchant", merchant_key())
            .withColumn("direction", F.when(F.col("amount") < 0, "inflow").otherwise("outflow"))
            .where(F.length("merchant") > 0))
    key = ["account_id", "merchant", "direction"]
    daily = base.groupBy(*key, "date").agg(F.count(F.lit(1)).alias("n"),
                                           F.sum(F.abs("amount")).alias("day_amount"))
    w = Window.partitionBy(*key).orderBy("date")
    gaps = daily.withColumn("gap", F.datediff("date", F.lag("date").over(w)))
    stats = gaps.groupBy(*key).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.percentile_approx("gap", 0.5, 1000).alias("median_gap"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        (F.sum("day_amount") / F.sum("n")).cast("decimal(10,2)").alias("average_amount"),
        F.max_by("day_amount", "date").cast("decimal(10,2)").alias("last_amount"))
    regular = (gaps.join(stats.select(*key, "median_gap"), key)
               .groupBy(*key).agg(F.avg(F.when(F.col("gap").isNotNull(),
                    (F.abs(F.col("gap") - F.col("median_gap"))
                     <= F.col("median_gap") * tolerance).cast("double"))).alias("regular")))
    freq = None
    for name, lo, hi in FREQUENCY_DAYS:
        cond = F.col("median_gap").between(lo, hi)
        freq = F.when(cond, name) if freq is None else freq.when(cond, name)
    as_of = current.agg(F.max("date")).first()[0]
    streams = (stats.join(regular, key).withColumn("frequency", freq)
               .where((F.col("occurrences") >= min_occurrences) & F.col("frequency").isNotNull()
                      & (F.col("regular") >= regular_share))
               .withColumn("_as_of", F.lit(as_of).cast("date")))
    return streams.select(
        F.substring(F.sha2(F.concat_ws("|", *key), 256), 1, 22).alias("stream_id"),
        *key, "frequency", "first_date", "last_date", "occurrences",
        "average_amount", "last_amount",
        (F.date_add("last_date", (F.col("median_gap") * 1.5).cast("int")) >= F.col("_as_of"))
        .alias("is_active"))


def recurring_stream_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurring payment streams detected from current transactions."""
    return detect_streams(TX.load_from_tables(spark, tables_dir).current)
