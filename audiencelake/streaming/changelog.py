"""Exactly-once sink for what each micro-batch of a stream yields.

``changelog_writer`` writes each micro-batch to its own folder ``batch_id=<n>``;
when a batch is replayed after a failure it overwrites the same folder, so the
sink holds every batch exactly once. ``added_up`` reads counts back and adds
them up over all micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def read_changelog(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def added_up(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the sums of the counts of all micro-batches."""
    return counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts.columns if c not in keys and c != "batch_id"])
