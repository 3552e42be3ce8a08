"""Intermediate tables in the folder that all executors share, and the size of batches of texts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = 4 << 20


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, or its warehouse folder where that is unset.

    A cluster shares both between the driver and the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/") + "/llm-work"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet to a fresh shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def limit_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python in batches of about ``BATCH_BYTES``.

    Spark's own limits, 64 MB or 10,000 rows, are held several times over by each task:
    on its way out of the JVM, in Python and in what Python makes of it.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
