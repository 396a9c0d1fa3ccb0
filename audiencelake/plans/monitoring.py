"""Watch the log feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiencelake.operators.feeds import feed_volumes
from audiencelake.session import run_dir
from audiencelake.sources.tables import read_table


def feed_alarms(spark: SparkSession, data_dir: str, from_day: int = 20440, to_day: int = 20469, alarm_path: str | None = None) -> DataFrame:
    """Volume and status of every log file and day; gaps and surges are also written to ``alarm_path``."""
    volumes = feed_volumes(read_table(spark, data_dir, "visit_log"), from_day, to_day)
    volumes.where("status != 'normal'").write.parquet(alarm_path or run_dir(spark, "feed_alarms"))
    return volumes


# Reference SQL (DuckDB dialect).

FEED_ALARMS_SQL = """
WITH volumes AS (
  SELECT f.log_file, CAST(d.day AS INTEGER) AS day, count(v.log_file) AS records
  FROM (SELECT DISTINCT log_file FROM visit_log) f CROSS JOIN (SELECT unnest(range(20440, 20470)) AS day) d
  LEFT JOIN visit_log v ON v.log_file = f.log_file AND v.log_day = d.day GROUP BY ALL
)
SELECT a.log_file, a.day, a.records, median(b.records) AS typical,
  CASE WHEN a.records < median(b.records) / 2 THEN 'gap' WHEN a.records > 2 * median(b.records) THEN 'surge' ELSE 'normal' END AS status
FROM volumes a LEFT JOIN volumes b ON a.log_file = b.log_file AND a.day != b.day AND (a.day - b.day) % 7 = 0
GROUP BY a.log_file, a.day, a.records
"""
