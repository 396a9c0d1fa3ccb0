"""Near-duplicate documents by bottom-k sketches, confirmed on full shingle sets.

1. Each text becomes its set of word shingles. Equal sets are one class from
   here on. A class is sketched by the k smallest of its shingle hashes.
2. Two similar sets share most of their sketch. So it is enough to look up the
   sketch values that are rare in the corpus, as many as cannot all be missing
   from a similar set. A passage that thousands of documents hold is not rare,
   and brings only those together that consist of little else.
3. The classes that share a value form its inverted list. Every list is named by
   its smallest class, and lists of one name are joined into one group: two
   similar classes share a list, so they share a group. Groups grow with the
   lists, not with the pairs in them.
4. Inside a group, the k smallest values of the union of two sketches estimate
   the similarity. Classes that may be similar are then compared on their full
   sets. A large group is dealt into blocks, each with the group's smallest class.
   What is linked to that class, at once or through others, is the core of the
   group and needs no more comparisons with itself. Only the rest is compared
   with all blocks, so a large group of near copies takes about one row for each.
5. Confirmed links make up the components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelake.llm.common import read_table, written
from audiencelake.llm.components import connected_components
from audiencelake.llm.shingles import WORDS, shingle_set

#: Least similarity of a link, in percent of the union.
PERCENT = 75
#: Values of a sketch.
K = 64
#: Standard deviations below the expected overlap up to which a pair stays a candidate; a similar pair falls short once in a billion times.
MARGIN = 6.0
#: Counters of how often sketch values occur. Values share counters, which can only make a value seem less rare.
COUNTERS = 1 << 16
#: Classes in a block of a group.
BLOCK = 1_000
#: Shingles in a block of a group, as full sets are compared in memory.
BLOCK_SHINGLES = 5_000_000


def least_overlap(taken: np.ndarray, size: np.ndarray, share: float) -> np.ndarray:
    """How many of ``taken`` sketch values of a set of ``size`` a similar set surely has in its own sketch."""
    unseen = np.clip(1 - taken * share / np.maximum(size, 1), 0, 1)
    return np.maximum(1, np.ceil(share * taken - MARGIN * np.sqrt(taken * share * (1 - share) * unseen))).astype(np.int64)


def _sketches(docs: DataFrame, words: int, k: int) -> DataFrame:
    """id, n_shingles, a digest of the full set, and the sketch as bytes."""
    from hashlib import blake2b

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "n_shingles": [len(s) for s in sets], "digest": [blake2b(s.tobytes(), digest_size=16).digest() for s in sets], "sketch": [s[:k].tobytes() for s in sets]})

    return docs.mapInPandas(sketch, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, digest binary, sketch binary")


def _counter(values: np.ndarray) -> np.ndarray:
    return (values * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - int(math.log2(COUNTERS)))).astype(np.int64)


def _frequencies(classes: DataFrame) -> np.ndarray:
    """How often the values of each counter occur in all sketches; its length is fixed."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            if len(batch):
                total += np.bincount(_counter(np.frombuffer(b"".join(batch["sketch"]), np.uint64)), minlength=COUNTERS)
        yield pd.DataFrame({"counter": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(COUNTERS, np.int64)
    for row in classes.select("sketch").mapInPandas(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toLocalIterator():
        out[row["counter"]] = row["n"]
    return out


def _rare_values(classes: DataFrame, share: float) -> DataFrame:
    """(value, id, n_shingles): for each class its rarest values, as many as a similar class cannot miss."""
    frequency = classes.sparkSession.sparkContext.broadcast(_frequencies(classes))

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch["sketch"]), np.uint64)
            taken = batch["sketch"].map(len).to_numpy() // 8
            owner = np.repeat(np.arange(len(batch)), taken)
            order = np.lexsort((values, frequency.value[_counter(values)], owner))
            rank = np.arange(len(values)) - np.repeat(np.cumsum(taken) - taken, taken)
            first = order[rank < (taken - least_overlap(taken, batch["n_shingles"].to_numpy(), share) + 1)[owner]]
            of = owner[first]
            yield pd.DataFrame({"value": values[first].view(np.int64), "id": batch["id"].to_numpy()[of], "n_shingles": batch["n_shingles"].to_numpy()[of]})

    return classes.select("id", "n_shingles", "sketch").mapInPandas(pick, f"value long, id {classes.schema['id'].dataType.simpleString()}, n_shingles long")


def _groups(classes: DataFrame, share: float) -> DataFrame:
    """(name, id, n_shingles): the classes of all inverted lists with that smallest class, itself included."""
    rare = written(_rare_values(classes, share), "sketch-values")
    lists = rare.groupBy("value").agg(F.min("id").alias("name"), F.max("id").alias("_last")).where("name != _last").select(F.col("value").alias("_value"), "name")
    return rare.join(lists, F.col("value") == F.col("_value")).select("name", "id", "n_shingles").distinct()


def _blocks(rows: Column, block: int) -> Column:
    """How many blocks the ``rows`` of a group need."""
    return F.ceil(F.greatest(F.count_if(rows) / block, F.sum(F.when(rows, F.col("n_shingles"))) / BLOCK_SHINGLES))


def _single_blocks(groups: DataFrame, block: int) -> DataFrame:
    """(name, part, label, id, blocks): each group in blocks, every one with the smallest class of the group."""
    sizes = groups.groupBy("name").agg(_blocks(F.lit(True), block).alias("blocks"))
    dealt = groups.join(sizes.withColumnRenamed("name", "_name"), F.col("name") == F.col("_name")).where("id != name")
    dealt = dealt.select("name", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("part"), "id", "blocks")
    smallest = sizes.select("name", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("part"), F.col("name").alias("id"), "blocks")
    return dealt.unionByName(smallest).withColumn("label", F.col("id"))


def _remaining_pairs(groups: DataFrame, components: DataFrame, block: int) -> DataFrame:
    """(name, part, label, id): tasks that bring the rest of each large group together with its core and with itself."""
    found = components.select(F.col("node").alias("_node"), "component")
    core = groups.select("name").distinct().join(found, F.col("name") == F.col("_node"), "left").select(F.col("name").alias("_name"), F.coalesce("component", "name").alias("core"))
    labelled = groups.join(found, F.col("id") == F.col("_node"), "left").withColumn("label", F.coalesce("component", "id"))
    labelled = labelled.join(core, F.col("name") == F.col("_name")).select("name", "id", "n_shingles", "label", (F.col("label") == F.col("core")).alias("in_core"))
    sizes = labelled.groupBy(F.col("name").alias("_name")).agg(_blocks(F.col("in_core"), block).alias("cores"), _blocks(~F.col("in_core"), block).alias("rests")).where("rests > 0")
    dealt = labelled.join(sizes, F.col("name") == F.col("_name")).withColumn("own", F.pmod(F.xxhash64("id"), F.when(F.col("in_core"), F.col("cores")).otherwise(F.col("rests"))))

    def below(n: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(n) - 1)

    with_rest = F.transform(below("rests"), lambda j: F.col("own") * F.col("rests") + j)
    with_core = F.transform(below("cores"), lambda i: i * F.col("rests") + F.col("own"))
    # Pairs inside a block of the rest are covered wherever it meets the core.
    others = F.filter(below("rests"), lambda j: j != F.col("own"))
    with_others = F.transform(others, lambda j: -1 - F.least(j, "own") * F.col("rests") - F.greatest(j, "own"))
    parts = F.when(F.col("in_core"), with_rest).otherwise(F.concat(with_core, with_others))
    return dealt.select("name", F.explode(parts).alias("part"), "label", "id")


def clusters(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Label the components of n items. ``near(i, rest)`` says which of ``rest`` are linked to i; found ones leave the rest."""
    label, rest = np.full(n, -1), np.arange(n)
    for start in range(n):
        if label[start] >= 0:
            continue
        label[start], queue = start, [start]
        rest = rest[rest != start]
        while queue and len(rest):
            hit = near(queue.pop(), rest)
            label[rest[hit]] = start
            queue.extend(rest[hit].tolist())
            rest = rest[~hit]
    return label


def may_be_similar(sketches: list[np.ndarray], sizes: np.ndarray, k: int, share: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """Estimate similarity from the k smallest values of the union of two sketches."""
    none = np.uint64(2**64 - 1)
    table = np.full((len(sketches), k), none)
    for i, s in enumerate(sketches):
        table[i, :len(s)] = s

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        out = np.minimum(sizes[i], sizes[rest]) >= share * np.maximum(sizes[i], sizes[rest])
        close = rest[out]
        if len(close):
            both = np.sort(np.concatenate((table[close], np.broadcast_to(table[i], (len(close), k))), axis=1), axis=1)
            twice = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != none)
            # Distinct values up to and with each place; a value that comes twice counts at its second place.
            rank = np.arange(1, 2 * k) + 1 - np.cumsum(twice, axis=1)
            shared = (twice & (rank <= k)).sum(axis=1)
            union = np.minimum(k, (both != none).sum(axis=1) - twice.sum(axis=1))
            out[out] = shared >= least_overlap(union, np.maximum(sizes[i], sizes[close]), share)
        return out

    return near


def are_similar(sets: list[np.ndarray], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Compare full sets: linked if the intersection has at least ``percent`` percent of the union. Each ``rest`` must be part of the one before."""
    sizes = np.array([len(s) for s in sets])
    codes, values = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    marked = np.zeros(len(codes), bool)
    held: dict[str, np.ndarray] = {}

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        # The values of the rest are laid out anew each time half of it is gone.
        if not held or len(rest) < len(held["of"]) / 2:
            held["of"], held["values"] = rest, np.concatenate([values[ends[j] - sizes[j]:ends[j]] for j in rest])
            held["starts"] = np.cumsum(sizes[rest]) - sizes[rest]
        own = values[ends[i] - sizes[i]:ends[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[held["values"]].astype(np.int64), held["starts"])[np.searchsorted(held["of"], rest)]
        marked[own] = False
        return 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)

    return near


def _candidates(groups: DataFrame, classes: DataFrame, k: int, share: float) -> DataFrame:
    """(name, part, cluster, id): classes of a task that the estimate holds together, unless all have one label already."""
    kind = classes.schema["id"].dataType.simpleString()

    def estimate(rows: pd.DataFrame) -> pd.DataFrame:
        sketches = [np.frombuffer(s, np.uint64) for s in rows["sketch"]]
        cluster = clusters(len(rows), may_be_similar(sketches, rows["n_shingles"].to_numpy(), k, share))
        label = rows["label"].to_numpy()
        # A cluster is named by the place of its first class.
        mixed = np.zeros(len(rows), bool)
        mixed[cluster[label != label[cluster]]] = True
        rows["cluster"] = cluster
        return rows.loc[mixed[cluster], ["name", "part", "cluster", "id"]]

    sketched = groups.join(classes.select(F.col("id").alias("_id"), "n_shingles", "sketch"), F.col("id") == F.col("_id")).drop("_id")
    return sketched.groupBy("name", "part").applyInPandas(estimate, f"name {kind}, part long, cluster long, id {kind}")


def _links(candidates: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): confirmed links, as many as hold each component of a task together."""
    kind = docs.schema["id"].dataType.simpleString()

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        label = clusters(len(rows), are_similar([shingle_set(t, words) for t in rows["text"]], percent))
        linked = label != np.arange(len(rows))
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"a": ids[linked], "b": ids[label[linked]]})

    texts = candidates.join(docs.select(F.col("id").alias("_id"), "text"), F.col("id") == F.col("_id")).drop("_id")
    return texts.groupBy("name", "part", "cluster").applyInPandas(confirm, f"a {kind}, b {kind}")


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT, k: int = K, block: int = BLOCK) -> DataFrame:
    """Components of documents whose shingle sets overlap by ``percent`` percent or more.

    Returns one row per row of ``df``: the id, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to, its own included.
    Words end at ASCII white space, and A-Z count as a-z. NULL and empty texts
    have no shingles and no links. Ids must be integers and should be unique: rows
    that repeat an id are compared by one of their texts. A row with a NULL id is left out.
    """
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    sketches = written(_sketches(docs, words, k), "sketches")
    classes = sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("id"), F.min("n_shingles").alias("n_shingles"), F.min("sketch").alias("sketch"))
    classes = written(classes.select("id", "n_shingles", "sketch"), "classes")
    groups = written(_groups(classes, percent / 100), "groups")

    def links(tasks: DataFrame) -> DataFrame:
        return _links(written(_candidates(tasks, classes, k, percent / 100), "candidates"), docs, words, percent)

    single = _single_blocks(groups, block)
    found = written(links(single.drop("blocks")), "links")
    components = connected_components(found)
    large = single.where("blocks > 1").select(F.col("name").alias("_large")).distinct()
    rest = written(_remaining_pairs(groups.join(large, F.col("name") == F.col("_large"), "left_semi"), components, block), "remaining-pairs")
    if not rest.isEmpty():
        components = connected_components(found.unionByName(links(rest)))

    members = sketches.groupBy("digest").agg(F.min("id").alias("_class")).join(components, F.col("_class") == F.col("node"), "left")
    members = members.select(F.col("digest").alias("_digest"), F.coalesce("component", "_class").alias("_component"))
    out = sketches.drop("sketch").join(members, F.col("digest") == F.col("_digest"))
    return out.select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("_component")).otherwise(F.col("id")).alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the size of its shingle set, its component, and whether it is the one to keep."""
    found = near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
