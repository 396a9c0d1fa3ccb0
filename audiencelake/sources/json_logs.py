"""JSON-lines visit logs: one directory per log day.

Logs live under ``<root>/log_day=<day>/``; the directory names the day the
records were logged, while each record keeps its own ``utcDays``. Reads use a
fixed schema (no inference pass) with integers as longs, so an out-of-range
value survives the read and is rejected by validation instead of silently
turning into NULL. Lines the reader cannot parse land in ``_corrupt_record``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audiencelake.schema import VISIT_FIELDS, VISIT_JSON_SCHEMA

CORRUPT = "_corrupt_record"
READ_SCHEMA = T.StructType(VISIT_JSON_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])


def day_dir(root: str, day: int) -> str:
    return f"{root.rstrip('/')}/log_day={day}"


def write_visit_logs(visits: DataFrame, root: str) -> None:
    """Write visit records as JSON lines, one directory per ``log_day``.

    The files are compressed; NULL fields are written as absent. A rerun replaces
    the directories of the days it writes and leaves other days alone.
    """
    (
        visits.select(*VISIT_FIELDS, F.col("log_day").cast("int"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "true")
        .option("compression", "gzip")
        .partitionBy("log_day")
        .json(root)
    )


def read_visit_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every day's records with ``log_day`` taken from the directory name."""
    schema = T.StructType(READ_SCHEMA.fields + [T.StructField("log_day", T.IntegerType())])
    return spark.read.schema(schema).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT).json(root)


def read_log_day(spark: SparkSession, root: str, day: int) -> DataFrame:
    """Records of one log day's directory, with ``log_day`` added."""
    return (
        spark.read.schema(READ_SCHEMA)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .json(day_dir(root, day))
        .withColumn("log_day", F.lit(day).cast("int"))
    )
