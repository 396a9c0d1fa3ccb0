"""Ranked lexical search in reverse: documents stream through an index of the items that are looked for.

The index maps each term of the items to the items that hold it. Documents are
read once: what they share with the index is kept as a short row, along with
counts over the whole corpus. These rows then stream through the index, and each
task keeps the best documents of every item. Only these best lists are merged.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencelake.llm.common import read_table, written

#: A term is a run of ASCII letters and digits and of all characters beyond ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Items are taken in blocks of about so many different terms, so that the index of a block has a bounded size.
INDEX_TERMS = 500_000
#: Scores that a task computes at a time.
CELLS = 2_000_000
#: How much a document's length counts against its terms, in percent.
LENGTH_SHARE = 90


def terms(text: str | None) -> list[str]:
    """All terms of a text, with A-Z in lower case."""
    text = text or ""
    return TERM.findall(text.lower() if text.isascii() else text.encode("utf-8", "replace").lower().decode())


class Index:
    """The terms of a block of items. ``items`` of term t are ``owners[first[t]:first[t + 1]]``."""

    def __init__(self, texts: list[str | None]):
        found = [dict.fromkeys(terms(t)) for t in texts]
        self.items = len(texts)
        self.number = {t: k for k, t in enumerate(dict.fromkeys(t for f in found for t in f))}
        held = np.array([self.number[t] for f in found for t in f], np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(f) for f in found])
        self.owners = owner[np.argsort(held, kind="stable")]
        self.first = np.append(0, np.cumsum(np.bincount(held, minlength=len(self.number))))


def _shared_terms(docs: DataFrame, index: Index) -> DataFrame:
    """Per document with a term: id, n (its terms), and number and count of each term that the index has."""
    shared = docs.sparkSession.sparkContext.broadcast(index.number)

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                counts = Counter(found := terms(text))
                known = [t for t in counts if t in number]
                rows.append((len(found), [number[t] for t in known], [counts[t] for t in known]))
            out = pd.DataFrame(rows, columns=["n", "term", "tf"])
            out.insert(0, "id", batch["id"])
            yield out[out["n"] > 0]

    return docs.mapInPandas(match, f"id {docs.schema['id'].dataType.simpleString()}, n long, term array<int>, tf array<long>")


def _weights(matched: DataFrame, index: Index, documents: int) -> np.ndarray:
    """Terms weigh more, the fewer documents hold them."""
    df = np.zeros(len(index.number), np.int64)
    for row in matched.select(F.explode("term").alias("term")).groupBy("term").agg(F.count("*").alias("df")).toLocalIterator():
        df[row["term"]] = row["df"]
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)


def _scores(batch: pd.DataFrame, index: Index, weights: np.ndarray, documents: int, length: int) -> np.ndarray:
    """Score of each document (row) for each item (column), in whole numbers."""
    sizes = batch["term"].map(len).to_numpy()
    penalty = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // length for n in batch["n"].tolist()], np.int64)
    out = np.zeros(len(batch) * index.items, np.int64)
    if sizes.sum():
        doc, term, tf = np.repeat(np.arange(len(batch)), sizes), np.concatenate(batch["term"].tolist()), np.concatenate(batch["tf"].tolist())
        gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * penalty[doc]))
        held = index.first[term + 1] - index.first[term]
        place = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held)
        np.add.at(out, np.repeat(doc, held) * index.items + index.owners[np.repeat(index.first[term], held) + place], np.repeat(gain, held))
    return out.reshape(-1, index.items)


def _best(found: pd.DataFrame, n: int) -> pd.DataFrame:
    return found.sort_values(["item", "score", "id"], ascending=[True, False, True]).groupby("item").head(n)


def _ranked_block(docs: DataFrame, index: Index, n: int) -> DataFrame:
    """(item, rank, id, score) for the items of one block, by their places in it."""
    matched = written(_shared_terms(docs, index), "search-terms")
    documents, length = matched.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    shared = docs.sparkSession.sparkContext.broadcast((index, _weights(matched, index, documents)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, weights = shared.value
        best, least = None, np.ones(index.items, np.int64)
        for batch in batches:
            rows = max(CELLS // index.items, 1)
            for part in (batch.iloc[k:k + rows] for k in range(0, len(batch), rows)):
                scores = _scores(part, index, weights, documents, length)
                # What is below the worst of a full list cannot enter it.
                doc, item = np.nonzero(scores >= least)
                found = pd.DataFrame({"item": item, "id": part["id"].to_numpy()[doc], "score": scores[doc, item]})
                best = _best(found if best is None else pd.concat([best, found]), n)
                full = best.groupby("item")["score"].agg(["size", "min"]).query("size == @n")
                least[full.index] = full["min"]
        if best is not None:
            yield pd.DataFrame({c: best[c].to_numpy() for c in ("item", "id", "score")})

    found = matched.where("id IS NOT NULL AND size(term) > 0").mapInPandas(search, f"item long, id {docs.schema['id'].dataType.simpleString()}, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= n)


def _blocks(items: DataFrame, most: int) -> Iterator[tuple[list, list]]:
    """Ids and texts of the items in blocks of about ``most`` terms; one block at a time is in memory."""
    ids, texts, size = [], [], 0
    for item_id, text in items.toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(set(terms(text)))
        if size >= most:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def ranked_search(docs: DataFrame, items: DataFrame, n: int = 10, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text", index_terms: int = INDEX_TERMS) -> DataFrame:
    """The ``n`` documents that match each item best: item id, rank, document id and score.

    Equal scores go by document id. Every row of ``docs`` is a document and every
    row of ``items`` an item, repeated ones included. Texts without a term, and
    NULL, match nothing. Documents without an id count in the statistics but
    cannot be found. An item that shares no term with any document has no row.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text"))
    key = items.schema["item_id"].dataType.simpleString()
    out = spark.createDataFrame([], f"{item_id} {key}, rank int, {doc_id} {docs.schema['id'].dataType.simpleString()}, score long")
    for ids, texts in _blocks(items, index_terms):
        found = _ranked_block(docs, Index(texts), n)
        names = spark.createDataFrame(list(enumerate(ids)), f"item long, item_id {key}")
        out = out.unionByName(found.join(F.broadcast(names), "item").select(F.col("item_id").alias(item_id), "rank", F.col("id").alias(doc_id), "score"))
    return out


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
