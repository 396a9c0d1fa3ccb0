"""Exact audience sizes for any combination of attributes, from one bit per user and attribute.

Users are dealt into groups and numbered inside them. For each attribute and group,
a bitmap tells which users have it. A question then is bit arithmetic on a few
bitmaps of each group, and the profiles are not read again.

    question = has("country", "LT") & (has("gender", 2) | ~has("site", 37))
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencelake.schema import DIMENSION_BY_KIND, DIMENSIONS

#: Users that one bitmap can hold; ``bitmap_construct_agg`` fixes it.
BITMAP = 32_768
#: Users of a group on average. A group that comes out larger has more than one bitmap for each attribute.
GROUP = 24_000
#: Questions answered in one pass over the index.
QUESTIONS = 2_000
#: Stands for all users, whatever their attributes.
EVERYONE = ("user", "")


@dataclass(frozen=True)
class Condition:
    """A condition on a user's attributes; combine conditions with ``&``, ``|`` and ``~``."""

    attributes: frozenset[tuple[str, str]]
    #: The users for whom it holds, from the bitmaps of the attributes.
    users: Callable[[Mapping[tuple[str, str], np.ndarray]], np.ndarray]

    def __and__(self, other: Condition) -> Condition:
        return Condition(self.attributes | other.attributes, lambda bits: self.users(bits) & other.users(bits))

    def __or__(self, other: Condition) -> Condition:
        return Condition(self.attributes | other.attributes, lambda bits: self.users(bits) | other.users(bits))

    def __invert__(self) -> Condition:
        return Condition(self.attributes | {EVERYONE}, lambda bits: bits[EVERYONE] & ~self.users(bits))


def has(kind: str, value: str | int) -> Condition:
    """Users with a country, city, gender, birth-year code (yob), keyword or site."""
    if kind not in DIMENSION_BY_KIND:
        raise ValueError(f"unknown attribute kind {kind!r}; known are {', '.join(DIMENSION_BY_KIND)}")
    key = (kind, str(value))
    return Condition(frozenset([key]), lambda bits: bits[key])


def _named(kind: str, keys: Column) -> Column:
    """(kind, value) for each of the keys; none for NULL."""
    return F.coalesce(F.transform(keys, lambda k: F.struct(F.lit(kind).alias("kind"), k.cast("string").alias("value"))), F.array())


def build_index(profiles: DataFrame, group: int = GROUP) -> DataFrame:
    """(part, kind, value, users): a bitmap of users for each part and attribute.

    A user has what any of their profile rows has. Country, city, keyword and site
    need both a count and a day in the same row, as in the stat tables. Rows
    without a user id are left out.
    """
    users = profiles.where("dmpId IS NOT NULL")
    groups = -(-users.select("dmpId").distinct().count() // group) or 1
    held = []
    for d in DIMENSIONS:
        keys = F.map_keys(d.count_map)
        keys = F.array_intersect(keys, F.map_keys(d.day_map)) if d.day_map else keys
        held.append(_named(d.kind, keys))
    everyone = F.array(F.struct(F.lit(EVERYONE[0]).alias("kind"), F.lit(EVERYONE[1]).alias("value")))
    rows = users.select("dmpId", F.pmod(F.xxhash64("dmpId"), F.lit(groups)).alias("grp"), F.concat(everyone, *held).alias("held"))
    # Numbering deals the rows by group; the bitmaps are then built where the rows are.
    number = F.dense_rank().over(Window.partitionBy("grp").orderBy("dmpId")) - 1
    numbered = rows.withColumn("number", number).select("grp", F.floor(F.col("number") / BITMAP).alias("chunk"), (F.col("number") % BITMAP).cast("long").alias("at"), F.explode("held").alias("a"))
    bitmaps = numbered.groupBy("grp", "chunk", F.col("a.kind").alias("kind"), F.col("a.value").alias("value")).agg(F.expr("bitmap_construct_agg(at)").alias("users"))
    return bitmaps.select(F.concat_ws("-", "grp", "chunk").alias("part"), "kind", "value", "users")


def count_users(index: DataFrame, questions: Mapping[str, Condition]) -> DataFrame:
    """(question, users): the exact number of users for each named condition."""
    spark, names = index.sparkSession, list(questions)
    out = spark.createDataFrame([], "question string, users long")
    for k in range(0, len(names), QUESTIONS):
        out = out.unionByName(_counted(index, {n: questions[n] for n in names[k:k + QUESTIONS]}))
    return out


def _counted(index: DataFrame, questions: dict[str, Condition]) -> DataFrame:
    attributes = sorted(frozenset().union(*(q.attributes for q in questions.values())))
    wanted = index.sparkSession.createDataFrame([(*a, k) for k, a in enumerate(attributes)], "kind string, value string, attribute int")

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        bits = dict.fromkeys(attributes, np.zeros(BITMAP // 8, np.uint8))
        bits |= {attributes[a]: np.frombuffer(users, np.uint8) for a, users in zip(rows["attribute"], rows["users"], strict=True)}
        return pd.DataFrame({"question": list(questions), "users": [int(np.bitwise_count(q.users(bits)).sum()) for q in questions.values()]})

    found = index.join(F.broadcast(wanted), ["kind", "value"]).groupBy("part").applyInPandas(answer, "question string, users long")
    asked = index.sparkSession.createDataFrame([(q,) for q in questions], "question string")
    return asked.join(found.groupBy("question").agg(F.sum("users").alias("users")), "question", "left").select("question", F.coalesce("users", F.lit(0)).alias("users"))
