"""Size checks before broadcasting a join side or dealing rows to tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A side is broadcast only when it has at most this many rows; beyond that the
# join falls back to a shuffle join chosen by the optimizer.
DEFAULT_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap when the
    side turns out to be large.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that scans as fewer partitions than the cluster's parallelism.

    A table stored as one large file (or one Parquet row group) is read by a
    single task, which then also does all the map-side work (explode, partial
    aggregation). Such an input is hash-partitioned on all its columns to the
    default parallelism, which needs no sort and spreads even a single hot key
    whose rows differ in other columns; an input that already scans in
    parallel is left as it is, so large tables pay no extra shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    # Map columns cannot be hashed for partitioning; the other columns suffice.
    keys = [F.col(f.name) for f in df.schema.fields if not _has_map(f.dataType)]
    return df.repartition(target, *keys) if keys else df.repartition(target)


def tasks_for(df: DataFrame, rows_per_task: int) -> int:
    """How many tasks take about ``rows_per_task`` rows each; at least the cluster's parallelism."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))


def dealt(df: DataFrame, keys: Sequence[str], rows_per_task: int) -> DataFrame:
    """``df`` with all rows of equal ``keys`` in one partition, and about ``rows_per_task`` rows in each.

    Groupings by these and further keys need no other shuffle. The rows are
    counted first, so that larger tables make more tasks instead of larger ones.
    """
    return df.repartition(tasks_for(df, rows_per_task), *keys)


def _has_map(t: T.DataType) -> bool:
    if isinstance(t, T.MapType):
        return True
    if isinstance(t, T.ArrayType):
        return _has_map(t.elementType)
    if isinstance(t, T.StructType):
        return any(_has_map(f.dataType) for f in t.fields)
    return False
