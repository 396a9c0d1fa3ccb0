"""N-best encoding of text into vocabulary pieces, and exact decoding.

No piece reaches across the start of a word, so a text's segmentations are all
combinations of those of its words. For each distinct word a forward Viterbi
pass finds the best segmentation and how far the second best is behind. Only the
words with the smallest such gaps can differ in the next best segmentations of
the text. For these, an A-star search runs backward over the piece lattice; the
forward scores are its exact heuristic, so it finds segmentations in order.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelake.llm.common import read_table
from audiencelake.llm.pieces import Pieces, by_length, codes, default_vocabulary, in_parts, numbered

#: Segmentations of a text, the best included.
N_BEST = 3
#: A word with the spaces before it, or spaces at the end.
WORD = re.compile(r" *[^ ]+| +\Z")
#: Words above this length are searched one at a time.
LONG = 64
#: Words whose next best segmentations are remembered at a time.
REMEMBERED = 50_000
#: Characters encoded at a time. Each distinct word among them is searched once.
PART = 6_000_000

ENCODED = "pieces array<int>, score double, others array<struct<score: double, changes: array<struct<start: int, end: int, pieces: array<int>>>>>, exact boolean"


class Segmenter:
    """Scores pieces by Zipf's law: the model file has ranks, and the chance of a piece falls as 1 / (rank + 1)."""

    def __init__(self, vocabulary: Pieces):
        self.vocabulary = vocabulary
        rank = np.maximum(np.array(vocabulary.ranks), 0)
        self.scores = -np.log(rank + 1) - np.log((1 / (rank + 1)).sum())
        #: A letter that is no piece is spelled in bytes, each less likely than any piece.
        self.byte_score = float(self.scores.min()) - 1
        #: Letters that are a piece or take one byte to spell.
        self.letters = frozenset(map(chr, range(128))).union(p for p in vocabulary.ids if len(p) == 1)
        self.known: dict[tuple[str, int], list[tuple[float, list[int]]]] = {}

    def spell(self, letter: str) -> list[int]:
        return [self.vocabulary.byte_ids[b] for b in letter.encode("utf-8", "replace")]

    def plain(self, word: str) -> bool:
        """Not too long, and without letters that take several bytes to spell: such words are searched side by side."""
        return len(word) <= LONG and self.letters.issuperset(word)

    def _edges(self, word: str, start: int) -> Iterator[tuple[int, list[int], float]]:
        """(end, pieces, score) of what can begin at ``start``."""
        for end in range(start + 1, min(start + self.vocabulary.longest, len(word)) + 1):
            piece = self.vocabulary.ids.get(word[start:end])
            if piece is not None:
                yield end, [piece], float(self.scores[piece])
            elif end == start + 1:
                own = self.spell(word[start])
                yield end, own, self.byte_score * len(own)

    def nbest(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """``_nbest``, which remembers all but long words."""
        if len(word) > LONG:
            return self._nbest(word, n)
        if (word, n) not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word, n] = self._nbest(word, n)
        return self.known[word, n]

    def _nbest(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a word, or all if there are fewer, with their scores."""
        forward = [0.0] + [-np.inf] * len(word)
        into: list[list[tuple[int, list[int], float]]] = [[] for _ in range(len(word) + 1)]
        for start in range(len(word)):
            for end, own, score in self._edges(word, start):
                into[end].append((start, own, score))
                forward[end] = max(forward[end], forward[start] + score)
        # A path from the end back to `at` costs what it has so far plus the best way on, which is known exactly.
        # Among equal costs the path that has come furthest goes first; else a run of one letter has countless paths to try.
        heap, order, out = [(0.0, len(word), 0, 0.0, None)], 1, []
        while heap and len(out) < n:
            _, at, _, behind, path = heapq.heappop(heap)
            if at == 0:
                pieces = []
                while path:
                    pieces += path[0]
                    path = path[1]
                out.append((behind, pieces))
                continue
            for start, own, score in into[at]:
                heapq.heappush(heap, (round(-(forward[start] + score + behind), 6), start, order, score + behind, (own, path)))
                order += 1
        return out

    def best(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For plain words of equal length: score of the best segmentation, its lead over the second best, its number of pieces, and the pieces of all words in a row."""
        size, columns = len(words[0]), np.arange(len(words))
        first, second = np.full((2, size + 1, len(words)), -np.inf)
        first[0] = 0
        came, piece = np.zeros((2, size + 1, len(words)), np.int64)
        letters, spelled = codes(words).astype(np.int64), np.array(self.vocabulary.byte_ids)
        for start, end, rows, own in self.vocabulary.edges(words):
            score = self.scores[own]
            if end == start + 1 and (own < 0).any():
                score = np.where(own < 0, self.byte_score, score)
                own = np.where(own < 0, spelled[np.minimum(letters[:, start], 0x7F)], own)
            total, behind, old = first[start][rows] + score, second[start][rows] + score, first[end][rows]
            wins = total > old
            second[end][rows] = np.where(wins, np.maximum(old, behind), np.maximum(second[end][rows], total))
            first[end][rows] = np.where(wins, total, old)
            came[end][rows[wins]] = start
            piece[end][rows[wins]] = own[wins]
        steps, at = [], np.full(len(words), size)
        while at.any():
            steps.append(np.where(at > 0, piece[at, columns], -1))
            at = came[at, columns]
        paths = np.array(steps[::-1]).T
        taken = paths >= 0
        return first[-1], first[-1] - second[-1], taken.sum(axis=1), paths[taken]

    def _one_by_one(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        found = [self._nbest(w, 2) for w in words]
        lead = [f[0][0] - f[1][0] if len(f) > 1 else np.inf for f in found]
        return np.array([f[0][0] for f in found]), np.array(lead), np.array([len(f[0][1]) for f in found]), np.array([i for f in found for i in f[0][1]])

    def encode(self, texts: pd.Series, n: int) -> pd.DataFrame:
        """``pieces``, ``score`` and ``others`` of ``ENCODED``: the best pieces, and how each next best segmentation differs from them."""
        coded, places = numbered(WORD.findall(" " + t) if t else [] for t in texts)
        words = list(places)
        score, lead = np.empty((2, len(words)))
        lengths, starts = np.zeros((2, len(words)), np.int64)
        flat, filled = [], 0
        for group in by_length(words):
            plain = [w for w in group if self.plain(w)]
            for part, search in ((plain, self.best), ([w for w in group if not self.plain(w)] if len(plain) < len(group) else [], self._one_by_one)):
                if part:
                    at = [places[w] for w in part]
                    score[at], lead[at], count, pieces = search(part)
                    lengths[at], starts[at] = count, filled + np.cumsum(count) - count
                    flat.append(pieces)
                    filled += len(pieces)
        flat = np.concatenate(flat).astype(np.int32) if flat else np.empty(0, np.int32)
        out = []
        for c in coded:
            ends = np.cumsum(lengths[c])
            ids = flat[np.arange(ends[-1] if len(c) else 0) + np.repeat(starts[c] - ends + lengths[c], lengths[c])]
            close = np.argsort(lead[c], kind="stable")[:n - 1] if len(c) < 50 else _smallest(lead[c], n - 1)
            out.append((ids, float(score[c].sum()), self._others([words[c[i]] for i in close], close, ends, float(score[c].sum()), n)))
        return pd.DataFrame(out, columns=["pieces", "score", "others"])

    def _others(self, words: list[str], close: np.ndarray, ends: np.ndarray, total: float, n: int) -> list[dict]:
        """The second to nth best of a text, from the segmentations of ``words``, at places ``close``, whose best ones lead by least."""
        choices = [self.nbest(w, n) for w in words]
        heap, seen, out = [(0.0, (0,) * len(close))], {(0,) * len(close)}, []
        while heap and len(out) < n:
            loss, taken = heapq.heappop(heap)
            out.append((loss, taken))
            for k, own in enumerate(choices):
                after = taken[:k] + (taken[k] + 1,) + taken[k + 1:]
                if after[k] < len(own) and after not in seen:
                    seen.add(after)
                    heapq.heappush(heap, (loss + own[taken[k]][0] - own[after[k]][0], after))
        return [{
            "score": total - loss,
            "changes": [{"start": int(ends[i] - len(own[0][1])), "end": int(ends[i]), "pieces": own[t][1]} for i, t, own in zip(close, taken, choices, strict=True) if t],
        } for loss, taken in out[1:]]


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    return np.argpartition(values, n - 1)[:n] if n else np.empty(0, np.int64)


def encode(df: DataFrame, vocabulary: Pieces, text: str = "text", n: int = N_BEST) -> DataFrame:
    """``df`` with ``pieces``, ``score``, ``others`` and ``exact``, which replace columns of these names.

    ``others`` has the next best segmentations: the score, and the places where
    ``pieces`` must be changed. ``exact`` says that the pieces, decoded at once,
    give the text again. NULL and empty texts have no pieces.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf(ENCODED)
    def segment(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        segmenter = Segmenter(shared.value)
        for texts in batches:
            for part in in_parts(texts, PART):
                out = segmenter.encode(part, n)
                yield out.assign(exact=[shared.value.text(ids) == (t or "") for ids, t in zip(out["pieces"], part, strict=True)])

    return df.withColumn("_encoded", segment(F.col(text))).withColumns({c: F.col(f"_encoded.{c}") for c in ("pieces", "score", "others", "exact")}).drop("_encoded")


def decode(pieces: Column, vocabulary: Pieces) -> Column:
    """The text of an array of piece ids; NULL is decoded as empty."""

    @F.pandas_udf("string")
    def join(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield pd.Series(["" if own is None else vocabulary.text(own) for own in ids], dtype=object)

    return join(pieces)


def segmented_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, and say whether its pieces decode to the same text."""
    return segment_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), Pieces.load(vocabulary or default_vocabulary()))


def segment_texts(docs: DataFrame, vocabulary: Pieces) -> DataFrame:
    """doc_id, n_pieces, pieces, score, others and ``exact``."""
    return encode(docs.select("doc_id", "text"), vocabulary).select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "score", "others", "exact")
