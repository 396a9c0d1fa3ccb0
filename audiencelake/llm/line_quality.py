"""Document quality from its lines: a linear-chain conditional random field.

Each line is good or bad. How likely that is depends on measures of the line
itself and of the lines before and after it, and on the label next to it.
Forward and backward passes give the chance that a line is good, given the
whole text. The mean over all lines, weighted by their lengths, rates the text.

Labels are known for texts, not for lines. So learning begins with the text's
label on all of its lines. Lines of a bad text that then look good, but for the
worst one, count as good when it is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelake.llm.common import read_table
from audiencelake.llm.pieces import in_parts
from audiencelake.llm.shingles import word_hashes

#: Labelled texts that a model learns from, on average.
TRAINING_ROWS = 5_000
#: Measures of a line, in the order of ``line_measures``.
MEASURES = ("characters", "words", "letters", "capitals", "digits", "symbols", "word_length", "distinct_words", "repeats", "ends_sentence")
#: Each measure is cut into at most so many ranges, with about as many lines in each.
RANGES = 12
#: Chains are cut to this length for learning only.
WINDOW = 64
PENALTY = 1.0
_SENTENCE_END = ".!?:;\"'”’»)…。！？"


def _kinds() -> np.ndarray:
    """Kind of each character of the basic plane: 1 small letter, 2 capital, 3 digit, 4 white space, 5 sentence mark, 6 other symbol."""
    chars = [chr(c) for c in range(1 << 16)]
    return np.array([2 if c.isupper() else 1 if c.isalpha() else 3 if c.isdigit() else 4 if c.isspace() else 5 if c in ",-" + _SENTENCE_END else 6 for c in chars], np.uint8)


_KIND = _kinds()


def line_measures(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(measures, lines): a row of ``MEASURES`` for each line of all texts, and the number of lines of each text."""
    lines = np.array([t.count("\n") + 1 for t in texts], np.int64)
    letters = np.frombuffer("".join(t + "\n" for t in texts).encode("utf-32-le", "replace"), np.uint32)
    ends = np.flatnonzero(letters == 10)
    starts = np.append(0, ends[:-1] + 1)
    kind = np.where(letters < len(_KIND), _KIND[np.minimum(letters, len(_KIND) - 1)], 1)

    def count(found: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(found))
        return (total[ends] - total[starts]).astype(np.float64)

    # Words are told apart by hash. One that stands one or two words earlier too is a repeat.
    white = np.isin(letters, (9, 10, 11, 12, 13, 32))
    first = np.flatnonzero(~white & np.append(True, white[:-1]))
    line = np.searchsorted(ends, first)
    word = word_hashes("".join(t + "\n" for t in texts))
    order = np.lexsort((word, line))
    new = np.append(True, (np.diff(line[order]) != 0) | (word[order][1:] != word[order][:-1]))[:len(word)]
    again = np.zeros(len(word), bool)
    for back in (1, 2):
        again[back:] |= word[back:] == word[:-back]
    words, distinct, repeats = (np.bincount(at, minlength=len(ends)).astype(np.float64) for at in (line, line[order][new], line[again]))
    small, capital, digit, symbol = (count(kind == k) for k in (1, 2, 3, 6))
    ink = np.maximum(count(~white), 1)
    last = np.where(ends > starts, kind[np.maximum(ends - 1, 0)], 0)
    some = np.maximum(words, 1)
    out = [ends - starts, words, (small + capital) / ink, capital / np.maximum(small + capital, 1), digit / ink, symbol / some, ink / some, distinct / some, repeats / some, last == 5]
    return np.stack(out, axis=1).astype(np.float64), lines


@dataclass
class Chain:
    """Weights of each range of each measure, for the line before, the line itself and the one after; and of neighbouring labels."""

    edges: list[np.ndarray]
    weights: np.ndarray
    bias: float
    #: What it adds that this line is good, by the label of the line before.
    steps: np.ndarray
    #: Turns the mean over lines into the chance that the text is good.
    scale: tuple[float, float] = (0.0, 1.0)

    def ranges(self, measures: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, measures[:, k], "right") for k, e in enumerate(self.edges)], axis=1)

    def good_lines(self, ranges: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chance of each line to be good, and of each line and the one before it to have labels (0, 0), (0, 1), (1, 0), (1, 1)."""
        return _marginals(self.bias + _shifted(self.weights, ranges, lines), self.steps, lines)

    def rate(self, texts: list[str]) -> np.ndarray:
        """Mean chance of a good line by text, weighted by length."""
        measures, lines = line_measures(texts)
        good, _ = self.good_lines(self.ranges(measures), lines)
        return _mean(good, measures[:, 0] + 1, lines)

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale[0] + self.scale[1] * self.rate(texts))))


def _firsts(lines: np.ndarray) -> np.ndarray:
    return np.cumsum(lines) - lines


def _mean(values: np.ndarray, weights: np.ndarray, lines: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values * weights, _firsts(lines)) / np.add.reduceat(weights, _firsts(lines))


def _neighbours(lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which lines have one before and one after them in the same text."""
    before, after = np.ones(lines.sum(), bool), np.ones(lines.sum(), bool)
    before[_firsts(lines)] = False
    after[_firsts(lines) + lines - 1] = False
    return before, after


def _shifted(weights: np.ndarray, ranges: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Weights of each line's own ranges and of those of its neighbours."""
    own = [weights[side][np.arange(ranges.shape[1]), ranges].sum(axis=1) for side in range(3)]
    before, after = _neighbours(lines)
    out = own[1].copy()
    out[before] += own[0][np.flatnonzero(before) - 1]
    out[after] += own[2][np.flatnonzero(after) + 1]
    return out


def _marginals(gain: np.ndarray, steps: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward over all chains at once, one place after another.

    ``gain`` is what a good label adds at each line, ``steps[a]`` what it adds after label a.
    """
    order = np.argsort(-lines, kind="stable")
    firsts, sizes = _firsts(lines)[order], lines[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    # Odds are kept within what a double can hold.
    good = np.exp(np.clip(gain, -30, 30))
    step = np.exp(np.clip(steps, -30, 30))
    forward, backward = np.empty((len(gain), 2)), np.ones((len(gain), 2))
    for place, n in enumerate(active):
        at = firsts[:n] + place
        if place:
            before = forward[at - 1]
            now = np.stack([before.sum(axis=1), (before @ step) * good[at]], axis=1)
        else:
            now = np.stack([np.ones(n), good[at]], axis=1)
        forward[at] = now / now.sum(axis=1, keepdims=True)
    for place in range(len(active) - 1, 0, -1):
        at = firsts[:active[place]] + place
        bad_next, good_next = backward[at, 0], backward[at, 1] * good[at]
        now = np.stack([bad_next + step[0] * good_next, bad_next + step[1] * good_next], axis=1)
        backward[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    at = np.flatnonzero(_neighbours(lines)[0])
    pairs = np.zeros((len(gain), 2, 2))
    pairs[at] = forward[at - 1][:, :, None] * np.stack([np.ones((len(at), 2)), good[at][:, None] * step[None, :]], axis=2) * backward[at][:, None, :]
    pairs[at] /= pairs[at].sum(axis=(1, 2), keepdims=True)
    return both[:, 1] / both.sum(axis=1), pairs


def _fit(chain: Chain, ranges: np.ndarray, lines: np.ndarray, labels: np.ndarray, rounds: int = 150) -> None:
    """Climb the likelihood of the line labels; steps of each weight adapt to its gradients."""
    before, after = _neighbours(lines)
    at = np.flatnonzero(before)
    sizes = [len(e) + 1 for e in chain.edges]
    sides = ((np.flatnonzero(after) + 1, np.flatnonzero(after)), (np.arange(len(labels)), np.arange(len(labels))), (at - 1, at))
    seen = np.array([((labels[at - 1] == a) & (labels[at] == 1)).sum() for a in (0, 1)], float)
    first = second = 0.0
    for k in range(1, rounds + 1):
        good, pairs = chain.good_lines(ranges, lines)
        missed = labels - good
        slope = np.zeros_like(chain.weights)
        # The line before lends its ranges to this line, so this line's miss counts for them; likewise the line after.
        for side, (lender, line) in enumerate((sides[2], sides[1], sides[0])):
            for m, size in enumerate(sizes):
                slope[side, m, :size] = np.bincount(ranges[lender, m], missed[line], size)
        slope -= PENALTY * chain.weights
        whole = np.concatenate([slope.ravel(), [missed.sum()], seen - pairs[at][:, :, 1].sum(axis=0) - PENALTY * chain.steps]) / len(labels)
        first, second = 0.9 * first + 0.1 * whole, 0.99 * second + 0.01 * whole**2
        move = 0.1 * (first / (1 - 0.9**k)) / (np.sqrt(second / (1 - 0.99**k)) + 1e-8)
        chain.weights = chain.weights + move[:slope.size].reshape(slope.shape)
        chain.bias += move[slope.size]
        chain.steps = chain.steps + move[slope.size + 1:]


def _scale(rate: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the text's label on its mean, by Newton's method."""
    x, found = np.stack([np.ones(len(rate)), rate], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        found = found + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (label - p) - 0.01 * found)
    return float(found[0]), float(found[1])


def fit_lines(measures: np.ndarray, lines: np.ndarray, label: np.ndarray) -> Chain:
    """A model of texts that are given by the measures of their lines, their numbers of lines and their labels (1 good, 0 bad)."""
    edges = [np.unique(np.quantile(measures[:, k], np.linspace(0, 1, RANGES + 1)[1:-1])) for k in range(measures.shape[1])]
    chain = Chain(edges, np.zeros((3, len(edges), RANGES)), 0.0, np.zeros(2))
    ranges = chain.ranges(measures)
    windows = np.concatenate([np.append(np.full(n // WINDOW, WINDOW), n % WINDOW or [])[: -(-n // WINDOW)] for n in lines]).astype(np.int64)
    labels = np.repeat(label, lines).astype(np.float64)
    _fit(chain, ranges, windows, labels)
    good, _ = chain.good_lines(ranges, lines)
    worst = good == np.repeat(np.minimum.reduceat(good, _firsts(lines)), lines)
    _fit(chain, ranges, windows, np.where((labels == 0) & (good > 0.5) & ~worst, 1.0, labels))
    good, _ = chain.good_lines(ranges, lines)
    chain.scale = _scale(_mean(good, measures[:, 0] + 1, lines), label)
    return chain


def train(labelled: DataFrame, text: str = "text", label: str = "label") -> Chain | None:
    """Learn from all given rows: a bounded sample of texts with labels 1 (good) or 0 (bad).

    Executors measure the lines; only these measures reach the driver. Rows with
    another label or none are not used; NULL text counts as empty. Without any
    usable row there is no model.
    """

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in in_parts(batch["text"].fillna("")):
                measures, lines = line_measures(part.tolist())
                rows = np.split(measures.astype(np.float32), np.cumsum(lines)[:-1])
                yield pd.DataFrame({"label": batch.loc[part.index, "label"], "measures": [r.tobytes() for r in rows]})

    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)").mapInPandas(measured, "label int, measures binary").toPandas()
    if rows.empty:
        return None
    # The same rows give the same model, in whatever order they arrive.
    rows = rows.sort_values(["measures", "label"], ignore_index=True)
    found = [np.frombuffer(m, np.float32).reshape(-1, len(MEASURES)) for m in rows["measures"]]
    return fit_lines(np.concatenate(found).astype(np.float64), np.array([len(m) for m in found], np.int64), rows["label"].to_numpy())


def score_texts(df: DataFrame, chain: Chain | None, text: str = "text") -> DataFrame:
    """``df`` with ``score`` (0 to 1): the chance that the whole text is good. NULL counts as empty; without a model all score 0.5."""
    if chain is None:
        return df.withColumn("score", F.lit(0.5))
    shared = df.sparkSession.sparkContext.broadcast(chain)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([shared.value.score(part.tolist()) for part in in_parts(texts.fillna(""), 1_000_000)] or [np.empty(0)]))

    # The score decides more than one column; it is computed once.
    return df.withColumn("score", score.asNondeterministic()(F.col(text)))


def scored_documents(spark: SparkSession, data_dir: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """Rate every document by its lines, with a third of them held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    share = rows / max(labels.count(), 1)
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    chain = train(docs.join(F.broadcast(drawn), "doc_id"))
    return score_texts(docs, chain).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
