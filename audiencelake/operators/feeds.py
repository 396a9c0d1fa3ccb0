"""Volumes of log files against what is usual for their weekday."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _median(values: Column) -> Column:
    """Median of an array; NULL if it is empty."""
    ordered, n = F.array_sort(values), F.size(values)
    low, high = (F.get(ordered, F.floor((n + k) / 2).cast("int")) for k in (-1, 0))
    return F.when(n > 0, (low + high) / 2)


def feed_volumes(log: DataFrame, from_day: int, to_day: int) -> DataFrame:
    """(log_file, day, records, typical, status) for every file name in the log and every day of the range.

    A day is compared with the median of the file's other days of the same weekday:
    'gap' below half of it, 'surge' above twice, else 'normal'. Days without the
    file have 0 records.
    """
    counted = log.groupBy("log_file", F.col("log_day").alias("day")).agg(F.count("*").alias("n"))
    days = F.explode(F.sequence(F.lit(from_day), F.lit(to_day))).alias("day")
    every = counted.select("log_file").distinct().select("log_file", days).join(counted, ["log_file", "day"], "left")
    every = every.select("log_file", "day", F.coalesce("n", F.lit(0)).alias("records"))
    same = Window.partitionBy("log_file", F.pmod("day", F.lit(7)))
    others = F.filter(F.collect_list(F.struct("day", "records")).over(same), lambda o: o["day"] != F.col("day"))
    typical = _median(F.transform(others, lambda o: o["records"]))
    status = F.when(F.col("records") < F.col("typical") / 2, "gap").when(F.col("records") > 2 * F.col("typical"), "surge").otherwise("normal")
    return every.withColumn("typical", typical.cast("double")).withColumn("status", status)
