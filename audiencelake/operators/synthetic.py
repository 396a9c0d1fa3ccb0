"""Synthetic visit records for load tests.

Every value is a seeded hash of (seed, day, user number, visit number, field),
so the same seed gives the same rows under any partitioning, and generation is
a narrow ``spark.range`` -> ``explode`` plan with one broadcast lookup of the
country table (whose size is checked first).

Field distributions:

* user ``n`` (ids ``dmp1`` .. ``dmpN``, each once) has 1-5 visits, plus 10 when
  ``n + day`` is odd;
* country uniform over the lookup's countries; city uniform over the country's
  cities, NULL when it has none;
* gender 1, 2 or NULL with equal chance; yob 1-199 or NULL (1 in 200);
* the j-th visit of a user holds 0 to j-1 keyword ids from 1-1000 drawn with
  replacement, NULL when it holds none;
* siteId 1-24999 or NULL (1 in 25000); utcDays is the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencelake.functions.sizing import broadcast_if_small

KEYWORD_IDS = 1000
SITE_IDS = 25000
YOBS = 200


def _draw(seed: int, day: int, *parts: Column | str, modulus: int | Column) -> Column:
    cols = [F.lit(seed), F.lit(day)] + [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.pmod(F.xxhash64(*cols), modulus if isinstance(modulus, Column) else F.lit(modulus))


def generate_visits(spark: SparkSession, geo: DataFrame, users: int, day: int, seed: int, partitions: int | None = None) -> DataFrame:
    n = F.col("n")
    j = F.col("j")
    countries = geo.select("country", "cities").withColumn("_idx", F.row_number().over(Window.orderBy("country")) - 1)
    n_countries = geo.count()
    lookup = broadcast_if_small(countries)
    visits_of_user = 1 + _draw(seed, day, n, "visits", modulus=5) + F.when(((n + F.lit(day)) % 2) == 1, F.lit(10)).otherwise(F.lit(0))
    base = spark.range(1, users + 1, numPartitions=partitions).select(F.col("id").alias("n"))
    visits = base.select(n, F.explode(F.sequence(F.lit(1), visits_of_user.cast("long"))).alias("j"))
    visits = visits.withColumn("_idx", _draw(seed, day, n, j, "country", modulus=n_countries).cast("int"))
    v = visits.join(lookup, "_idx")
    n_cities = F.size(F.col("cities"))
    city = F.when(
        F.col("cities").isNotNull() & (n_cities > 0),
        F.element_at(F.col("cities"), (1 + _draw(seed, day, n, j, "city", modulus=F.greatest(n_cities, F.lit(1)))).cast("int")),
    )
    kw_count = _draw(seed, day, n, j, "keywords", modulus=j)
    keywords = F.when(
        kw_count > 0,
        F.transform(
            F.sequence(F.lit(1), kw_count),
            lambda i: (1 + _draw(seed, day, n, j, "keyword", i, modulus=KEYWORD_IDS)).cast("int"),
        ),
    )
    return v.select(
        F.concat(F.lit("dmp"), n.cast("string")).alias("dmpId"),
        "country",
        city.alias("city"),
        F.nullif(_draw(seed, day, n, j, "gender", modulus=3), F.lit(0)).cast("int").alias("gender"),
        F.nullif(_draw(seed, day, n, j, "yob", modulus=YOBS), F.lit(0)).cast("int").alias("yob"),
        keywords.alias("keywords"),
        F.nullif(_draw(seed, day, n, j, "site", modulus=SITE_IDS), F.lit(0)).cast("int").alias("siteId"),
        F.lit(day).cast("int").alias("utcDays"),
    )
