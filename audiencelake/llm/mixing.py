"""Mixing sources to target weights by pivotal dependent rounding.

Each source has a target size, so each of its documents should be taken
``target / source size`` times: a whole number of times, plus a fraction that
has to be rounded. Pivotal rounding pairs two fractional documents and moves
words from one to the other, at random but fair, until one of them is whole.
The words of the pair stay the same, and so does each document's expected number
of copies, until the last document of a source.

Pairs are formed inside blocks of bounded size. A block leaves at most one
fractional document; these meet in the blocks of the next round, as in a
reduction tree, until each source has one left, which is rounded to the nearer number.

That last document can be a long one. What its rounding adds or takes away is
evened out by a few shorter documents of the source, each taken once more or less.
"""

from __future__ import annotations

import hashlib
import math
import random
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencelake.llm.common import WHITE_CLASS, read_table, written

#: Weights of the sources by name, repeated as often as needed.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix for each word of the input.
BUDGET = 1.5
#: No source, and so no document, is taken more often than this.
MOST = 2.0
#: Documents of each size class (a power of two) that may even out what rounding a source's last document leaves.
SPARE = 64
#: Documents of a block on average.
BLOCK = 5_000
SEED = 17


def words(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WHITE_CLASS.replace("[", "[^") + "+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, most: float = MOST) -> dict[str | None, float]:
    """Share ``budget`` times all words among the sources by weight.

    Sources are ordered by code point, NULL last. A target above ``most`` times
    the source's size is cut to that, and the excess goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, below, out = budget * sum(sizes.values()), list(order), {}
    while below:
        total = sum(weight[s] for s in below)
        full = [s for s in below if left * weight[s] / total > most * sizes[s]]
        if not full:
            out |= {s: left * weight[s] / total for s in below}
            break
        out |= {s: most * sizes[s] for s in full}
        left -= sum(out[s] for s in full)
        below = [s for s in below if s not in full]
    return out


def round_pairs(size: list[int], part: list[float], rng: random.Random) -> list[float]:
    """Round fractions to 0 or 1 pair by pair, keeping ``sum(size * part)``; at most one fraction is left."""
    part = list(part)
    left = None
    for i, own in enumerate(part):
        if not 0 < own < 1:
            continue
        if left is None:
            left = i
            continue
        # Words that can move to the left document or away from it.
        to = min(size[left] * (1 - part[left]), size[i] * part[i])
        fro = min(size[left] * part[left], size[i] * (1 - part[i]))
        moved = to if rng.random() * (to + fro) < fro else -fro
        for k, by in ((left, moved), (i, -moved)):
            part[k] += by / size[k]
            if min(part[k], 1 - part[k]) * size[k] < 1e-6:
                part[k] = float(round(part[k]))
        left = next((k for k in (left, i) if 0 < part[k] < 1), None)
    return part


def _seeded(*key: object) -> random.Random:
    return random.Random(hashlib.blake2b(repr(key).encode(), digest_size=8).digest())


def copies_to_take(docs: DataFrame, targets: DataFrame, seed: int = SEED, block: int = BLOCK) -> DataFrame:
    """How often to take each document, so that every source comes to its target.

    ``docs`` has id (unique), source and size (words, above 0); ``targets`` has
    source, docs (its documents) and times (copies of each on average). Returns
    id and copies. The same input and seed give the same copies.
    """
    def round_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # A fixed order, so that reruns agree.
        rows = rows.sort_values(["size", "id"], ascending=False, ignore_index=True)
        return rows.assign(part=round_pairs(rows["size"].tolist(), rows["part"].tolist(), _seeded(seed, *map(str, key))))

    joined = docs.join(F.broadcast(targets).withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    spread = F.greatest(F.ceil(F.col("docs") / block), F.lit(1))
    level = joined.select("id", "source", "size", F.floor("times").alias("whole"), (F.col("times") - F.floor("times")).alias("part"), F.pmod(F.xxhash64("id", F.lit(seed)), spread).alias("block"))
    most = targets.agg(F.max("docs")).first()[0] or 0
    done = []
    for depth in range(1, 100):
        last = most <= block
        rounded = written(level.withColumn("depth", F.lit(depth)).groupBy("source", "block", "depth").applyInPandas(round_block, level.withColumn("depth", F.lit(depth)).schema), "mix").drop("depth")
        unsettled = (F.col("part") > 0) & (F.col("part") < 1)
        if last:
            done.append(rounded.withColumn("part", F.round("part")))
            break
        done.append(rounded.where(~unsettled))
        level = rounded.where(unsettled).withColumn("block", F.floor(F.col("block") / block))
        most = math.ceil(most / block)
    return reduce(DataFrame.unionByName, done).select("id", (F.col("whole") + F.col("part")).cast("long").alias("copies"))


def even_out(size: list[int], copies: list[int], missing: float, most: float = MOST) -> list[int]:
    """Change copies by one, from large documents to small, while that brings ``missing`` words nearer to 0."""
    out = list(copies)
    for i in sorted(range(len(size)), key=lambda i: -size[i]):
        step = 1 if missing > 0 else -1
        if 0 <= out[i] + step <= most and abs(missing - step * size[i]) < abs(missing):
            out[i] += step
            missing -= step * size[i]
    return out


def _evened_out(mix: DataFrame, most: float, seed: int) -> DataFrame:
    """(id, copies) of the documents that change so that their source comes nearer to its target.

    ``mix`` has id, source, size, target and copies. A source lends a bounded
    number of documents: up to ``SPARE`` of each size class, drawn by hash.
    """
    missing = mix.groupBy("source").agg((F.max("target") - F.sum(F.col("size") * F.col("copies"))).alias("missing")).withColumnRenamed("source", "_source")
    drawn = Window.partitionBy("source", F.floor(F.log2("size"))).orderBy(F.xxhash64("id", F.lit(seed)), "id")
    spare = mix.where("size > 0 AND id IS NOT NULL").withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= SPARE)

    def change(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "place", "id"], ascending=False, ignore_index=True)
        copies = pd.Series(even_out(rows["size"].tolist(), rows["copies"].tolist(), rows["missing"].iloc[0], most))
        return rows.assign(copies=copies).loc[copies != rows["copies"], ["id", "copies"]]

    joined = spare.join(missing, F.col("source").eqNullSafe(F.col("_source"))).select("id", "source", "size", "place", "copies", "missing")
    return joined.groupBy("source").applyInPandas(change, mix.select("id", "copies").schema)


def mix_sources(df: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, most: float = MOST, seed: int = SEED) -> DataFrame:
    """Decide how often each document enters a mix in which sources have given weights.

    Returns one row per id: the id, source, size, source_size, target (of the
    source) and copies. Rows of one id are one document, which has the size of
    all of them and the smallest source. A document without words is not taken.
    The list of sources must fit on one machine; documents need not.
    """
    docs = df.select(F.col(id_col).alias("id"), F.col(source).cast("string").alias("source"), words(F.col(text)).alias("size"))
    docs = written(docs.groupBy("id").agg(F.min("source").alias("source"), F.sum("size").alias("size")), "mix-sizes")
    totals = {r["source"]: (r["words"], r["docs"]) for r in docs.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("docs")).collect()}
    targets = source_targets({s: n for s, (n, _) in totals.items()}, weights, budget, most)
    rows = [(s, n, docs_, targets[s], targets[s] / n if n else 0.0) for s, (n, docs_) in totals.items()]
    table = df.sparkSession.createDataFrame(rows, "source string, source_size long, docs long, target double, times double")
    taken = copies_to_take(docs.where("size > 0 AND id IS NOT NULL"), table.select("source", "docs", "times"), seed)
    known = docs.join(F.broadcast(table.select(F.col("source").alias("_source"), "source_size", "target")), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    out = known.join(taken.withColumnRenamed("id", "_id"), F.col("id").eqNullSafe(F.col("_id")), "left")
    # The document without an id, of which there is one at most, is rounded on its own.
    alone = F.when(F.col("id").isNull() & (F.col("size") > 0), F.round(F.col("target") / F.nullif("source_size", F.lit(0))))
    out = written(out.select("id", "source", "size", "source_size", "target", F.coalesce("copies", alone, F.lit(0)).cast("long").alias("copies")), "mix-rounded")
    changed = _evened_out(out, most, seed).select(F.col("id").alias("_id"), F.col("copies").alias("_copies"))
    out = out.join(changed, F.col("id").eqNullSafe(F.col("_id")), "left")
    return out.select(F.col("id").alias(id_col), F.col("source").alias(source), "size", "source_size", "target", F.coalesce("_copies", "copies").alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    mix = mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
