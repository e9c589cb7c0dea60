"""Session settings of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerflow.session import use_job_settings

#: Texts can be long, so tasks exchange them with Python in small batches.
TEXTS_PER_BATCH = 2048


def prepare(spark: SparkSession) -> SparkSession:
    """Applies the settings that corpus jobs depend on and returns the session."""
    use_job_settings(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
    return spark
