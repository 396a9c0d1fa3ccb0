"""Audience profiles on Spark.

Turns web-visit logs into one profile per user per day, merges daily profiles
into lifetime profiles, flattens them into stat tables published over JDBC, and
answers audience questions (segment sizes, top sites and keywords, reach,
retention, data-quality reports) with DataFrame plans that Catalyst optimizes.

Layout:

* ``schema``       column types and the attribute dimension table
* ``sources``      JSON log, Parquet profile, JDBC and raw-line readers/writers
* ``functions``    reusable column expressions (validation, map helpers, days)
* ``operators``    DataFrame -> DataFrame building blocks (build, merge, stats,
                   queries, analytics, quality checks, sketches, models)
* ``plans``        the batch jobs that chain operators with I/O
* ``streaming``    Structured Streaming versions of ingestion and counts
"""

__all__ = ["schema"]
