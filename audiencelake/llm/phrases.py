"""Frequent phrases of a corpus and how firmly their words belong together.

A phrase that occurs often enough in the whole corpus must also occur often
enough, for its share, in some part of it. So each part is mined on its own, with
a support lowered to its share of the words, and the phrases that are frequent in
some part are the candidates, which are then counted exactly over the whole corpus.

Phrases are mined by length. Those of n words are looked at only where both of
their parts of n - 1 words are candidates. Candidates are told to the tasks as a
table of bits, whose size is the same for any corpus. A phrase may pass this table
by chance, which costs time but is set right by the exact count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencelake.llm.common import read_table, written
from audiencelake.llm.pieces import in_parts
from audiencelake.llm.shingles import mix, word_hashes

LONGEST = 4
SUPPORT = 30
#: A phrase goes when a longer one that holds it is at least so frequent, in percent.
COVERED = 80
#: Phrases returned per language.
TOP = 2_000
#: Characters of a part, which is mined in memory.
PART = 2_000_000
#: Bits of the table of candidates: 16 MB. Each candidate sets two of them.
BITS = 1 << 27
SCALE = 2_000_000
UNKNOWN = "und"
_LINE_FEED, _SPACES = 10, (9, 32)
#: Characters that end a piece become line feeds.
_ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The words of many texts of one language: where they start and end in ``raw``, their keys, and their pieces."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, texts: list[str], language: str) -> Words:
        raw = "\n".join(texts).encode("utf-8", "replace").lower().translate(_ENDS)
        data = np.frombuffer(raw, np.uint8)
        ink = np.concatenate(([False], (data != _LINE_FEED) & (data != _SPACES[0]) & (data != _SPACES[1]), [False]))
        edges = np.flatnonzero(ink[1:] != ink[:-1])
        # The language is part of the key, so that equal words of two languages count apart.
        seed = np.uint64(int.from_bytes(blake2b(language.encode(), digest_size=8).digest(), "little"))
        return cls(raw, edges[::2], edges[1::2], mix(word_hashes(raw.decode()) ^ seed), np.cumsum(data == _LINE_FEED)[edges[::2]])

    def longer(self, keys: np.ndarray) -> np.ndarray:
        """Keys of the phrases that are one word longer than those of ``keys``, by first word."""
        return mix(keys[:-1] * _STEP + self.keys[len(self.keys) - len(keys) + 1:])

    def phrase(self, first: int, size: int) -> str:
        return b" ".join(self.raw[self.starts[first]:self.ends[first + size - 1]].split()).decode()

    def frequent(self, known: Bits, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(size, first words, keys) of all phrases of up to ``longest`` words inside pieces, both of whose parts are known.

        The phrases of the greatest length may themselves be unknown.
        """
        keys, fine = self.keys, np.ones(len(self.keys), bool)
        for size in range(1, longest + 1):
            if size > 1:
                keys = self.longer(keys)
                fine = fine[:-1] & fine[1:] & (self.pieces[:len(keys)] == self.pieces[size - 1:])
            first = np.flatnonzero(fine)
            yield size, first, keys[first]
            fine[first] = known.have(keys[first])
            if not fine.any():
                return


class Bits:
    """A set of keys that may seem to hold a few more."""

    def __init__(self):
        self.table = np.zeros(BITS // 8, np.uint8)

    def have(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for place in (keys & np.uint64(BITS - 1), keys >> np.uint64(32) & np.uint64(BITS - 1)):
            found &= self.table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1
        return found

    def add(self, keys: DataFrame) -> None:
        """Take in the column ``key``. Executors set the bits; the driver gets no more than the table."""
        places = keys.select(F.explode(F.array(F.expr(f"key & {BITS - 1}"), F.expr(f"shiftrightunsigned(key, 32) & {BITS - 1}"))).alias("place"))
        chunks = places.groupBy(F.expr("bitmap_bucket_number(place + 1)").alias("chunk")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(place + 1))").alias("bits"))
        for chunk, bits in chunks.toLocalIterator():
            at = (chunk - 1) * len(bits)
            self.table[at:at + len(bits)] |= np.frombuffer(bits, np.uint8)


def _mined(docs: DataFrame, schema: str, mine: Callable[[Words, str], pd.DataFrame], part: int) -> DataFrame:
    """``mine`` over the words of each part and language."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for texts in in_parts(batch["text"], part):
                for language, own in texts.groupby(batch["lang"]):
                    words = Words.of(own.tolist(), language)
                    if len(words.keys):
                        yield mine(words, language)

    return docs.mapInPandas(run, schema)


def _word_counts(docs: DataFrame, part: int) -> DataFrame:
    """(lang, key, n) for every word."""

    def count(words: Words, language: str) -> pd.DataFrame:
        keys, n = np.unique(words.keys, return_counts=True)
        return pd.DataFrame({"lang": language, "key": keys.view(np.int64), "n": n})

    return _mined(docs, "lang string, key long, n long", count, part).groupBy("lang", "key").agg(F.sum("n").alias("n"))


def _candidates(docs: DataFrame, size: int, known: Bits, total: int, support: int, part: int) -> DataFrame:
    """Keys of the phrases of ``size`` words that can reach the support.

    A part leaves out what it holds no more often than half the support times its
    share of all words. All parts together so leave out less than half of the
    support of any phrase, and one that reaches it comes to the other half.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def mine(words: Words, language: str) -> pd.DataFrame:
        found = np.empty(0, np.uint64)
        for length, _, keys in words.frequent(shared.value, size):
            if length == size:
                found = keys
        keys, n = np.unique(found, return_counts=True)
        often = n > support * len(words.keys) // (2 * total)
        return pd.DataFrame({"key": keys[often].view(np.int64), "n": n[often]})

    return _mined(docs, "key long, n long", mine, part).groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= support / 2).select("key")


def _exact_counts(docs: DataFrame, known: Bits, longest: int, support: int, part: int) -> DataFrame:
    """(lang, phrase, size, n) of all phrases that reach the support, single words included."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(words: Words, language: str) -> pd.DataFrame:
        rows = []
        for size, first, keys in words.frequent(shared.value, longest):
            hit = shared.value.have(keys)
            _, at, n = np.unique(keys[hit], return_index=True, return_counts=True)
            rows += [(language, words.phrase(k, size), size, c) for k, c in zip(first[hit][at].tolist(), n.tolist(), strict=True)]
        return pd.DataFrame(rows, columns=["lang", "phrase", "size", "n"])

    return _mined(docs, "lang string, phrase string, size int, n long", count, part).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= support)


def _weakest_cut(counts: DataFrame) -> DataFrame:
    """Score every phrase at the cut between its words where it holds together least."""
    words = F.split("phrase", " ")
    cuts = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"), F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " ").alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr(f"CAST(CAST({SCALE} AS DECIMAL(18, 0)) * CAST(a AS DECIMAL(19, 0)) DIV CAST(l + r AS DECIMAL(19, 0)) AS LONG)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "size", "a").agg(weakest).select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def _covered(counts: DataFrame, covered: int) -> DataFrame:
    """(lang, phrase) of the phrases inside a longer one that is nearly as frequent."""
    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))))
    longer = counts.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("most")).groupBy("lang", "phrase").agg(F.max("most").alias("most"))
    return longer.join(counts, ["lang", "phrase"]).where(100 * F.col("most") >= covered * F.col("n")).select("lang", "phrase")


def collocations(df: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, support: int = SUPPORT, covered: int = COVERED, top: int = TOP, part: int = PART) -> DataFrame:
    """The phrases of 2 to ``longest`` words that hold together best, by language.

    Text is lower-cased (A-Z) and ends a phrase at ``. , ; : ! ?`` and line ends.
    Columns: lang, rank, phrase, a (how often it occurs), l and r (how often its
    two parts do, cut where they belong together least), n (all words of the
    language) and score, ``a / (l + r)`` in two-millionths. NULL text is empty,
    NULL language is ``und``. Repeated rows count as often as they occur.
    """
    docs = df.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"))
    words = written(_word_counts(docs, part), "phrase-words")
    total = words.agg(F.sum("n")).first()[0] or 1
    known = Bits()
    known.add(words.where(F.col("n") >= support))
    for size in range(2, longest + 1):
        known.add(_candidates(docs, size, known, total, support, part))
    counts = written(_exact_counts(docs, known, longest, support, part), "phrase-counts")
    kept = _weakest_cut(counts).join(_covered(counts, covered), ["lang", "phrase"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of all documents whose words belong together most firmly, by language."""
    return collocations(read_table(spark, data_dir, "documents"))
