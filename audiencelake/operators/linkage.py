"""Group user ids that are garbled copies of one another.

An id is taken for a copy of a more visited one when it lacks one of that one's
characters, or has two neighbours of it in the wrong order. Each id is looked up
under the few texts that such a pair has in common, so ids are never compared with
each other, and then follows the most visited one that it may be a copy of.

Both sides of every join grow with the number of users. They are always merged by
key, so that no table of ids is gathered in Spark's driver to be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelake.session import checkpointed

#: Shorter ids lie too close together; of these only copies in another case or with white space are linked.
LEAST_LENGTH = 12


def _shape(value: Column) -> Column:
    """An id without white space and letter case."""
    return F.lower(F.regexp_replace(value, r"\s", ""))


def _places(shape: Column, last: Column) -> Column:
    """Places of an id from 1 to ``last``; none if it is too short."""
    return F.when(F.length(shape) >= LEAST_LENGTH, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _shortened(shape: Column) -> Column:
    """All texts that one lost character leaves of an id."""
    return F.array_distinct(F.transform(_places(shape, F.length(shape)), lambda i: F.concat(F.substring(shape, F.lit(1), i - 1), F.substring(shape, i + 1, F.length(shape)))))


def _reordered(shape: Column) -> Column:
    """For each pair of neighbours, its place and the id with the two in alphabetic order; two ids that swap just these have this text in common."""

    def ordered(i: Column) -> Column:
        one, other = F.substring(shape, i, F.lit(1)), F.substring(shape, i + 1, F.lit(1))
        return F.concat_ws(" ", i, F.concat(F.substring(shape, F.lit(1), i - 1), F.least(one, other), F.greatest(one, other), F.substring(shape, i + 2, F.length(shape))))

    return F.transform(_places(shape, F.length(shape) - 1), ordered)


def link_ids(visits: DataFrame) -> DataFrame:
    """(dmpId, person_id) for every distinct id: ids with equal ``person_id`` are held to be one user's."""
    ids = checkpointed(visits.where("dmpId IS NOT NULL").groupBy("dmpId").agg(F.count("*").alias("visits")).withColumn("shape", _shape(F.col("dmpId"))))
    shapes = ids.groupBy("shape").agg(F.sum("visits").alias("visits"))
    # Under a key stand ids that may be copied (as leaders) and ids that may be copies; the latter look for the former.
    copied = shapes.select("shape", "visits", F.explode(F.concat(_shortened(F.col("shape")), _reordered(F.col("shape")))).alias("key"))
    copies = shapes.select("shape", "visits", F.explode(F.concat(F.array("shape"), _reordered(F.col("shape")))).alias("key"))
    leaders = copied.groupBy("key").agg(F.max(F.struct("visits", "shape")).alias("leader"))
    own = F.struct("visits", "shape")
    led = copies.join(leaders.hint("merge"), "key", "left").groupBy("shape").agg(F.max(F.greatest(own, "leader")).getField("shape").alias("leader"))
    led = checkpointed(led)
    while True:
        # Follow the leader's own leader until all chains end at an id that leads itself.
        further = led.join(led.select(F.col("shape").alias("leader"), F.col("leader").alias("next")).hint("merge"), "leader")
        if further.where("next != leader").isEmpty():
            break
        led = checkpointed(further.select("shape", F.col("next").alias("leader")))
    # A stored id stands for the person: the most visited of the leading shape.
    names = ids.groupBy("shape").agg(F.max(F.struct("visits", "dmpId")).getField("dmpId").alias("person_id"))
    return ids.join(led.hint("merge"), "shape").join(names.withColumnRenamed("shape", "leader").hint("merge"), "leader").select("dmpId", "person_id")
