"""Language identification by piece probabilities, summed over all segmentations.

For each language, every piece of a fixed public vocabulary has a probability.
A word can be cut into pieces in many ways; the forward algorithm adds up the
probabilities of all of them, so that no single cut decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelake.llm.common import read_table
from audiencelake.llm.pieces import Pieces, by_length, default_vocabulary, in_parts, numbered

#: Labelled texts of each language that a model learns from, on average.
TRAINING_ROWS = 400
#: Runs of letters; longer ones are scored in parts, which keeps sums within the range of a double.
LETTERS = re.compile(r"[^\W\d_]{1,40}")
#: A piece's probability is multiplied by this for each of its letters, so that no product of 41 letters falls out of the range of a double.
LIFT = 1e7
UNKNOWN = "und"
#: Added to every piece count.
SMOOTHING = 0.5


def letter_words(text: str | None) -> list[str]:
    text = (text or "").lower()
    words = LETTERS.findall(text)
    if not text.isascii() and not all(map(str.isalpha, words)):
        # Fractions, circled numbers and the like belong to words in patterns, but are no letters.
        words = LETTERS.findall("".join([c if c.isalpha() or not c.isalnum() else " " for c in text]))
    return words


class LanguageModel:
    """Piece probabilities by language; ``table`` has a row for each piece and one for unknown letters."""

    def __init__(self, vocabulary: Pieces, counts: pd.DataFrame):
        self.vocabulary = vocabulary
        self.languages = sorted(counts["lang"].unique())
        self.table = np.full((len(vocabulary.pieces) + 1, len(self.languages)), SMOOTHING)
        np.add.at(self.table, (counts["piece"].to_numpy(np.int64), counts["lang"].map(self.languages.index).to_numpy(np.int64)), counts["n"].to_numpy(np.float64))
        self.table /= self.table.sum(axis=0)
        # The last row is for a single letter; a piece longer than any word never matches.
        self.table *= LIFT ** np.minimum([*map(len, vocabulary.pieces), 1], 41)[:, None]

    def score(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word in each language; ``words`` have equal length."""
        marked = [" " + w for w in words]
        sums = np.zeros((len(marked[0]) + 1, len(words), len(self.languages)))
        sums[0] = 1
        for start, end, rows, found in self.vocabulary.edges(marked):
            # A single letter that is no piece has the last row.
            sums[end][rows] += sums[start][rows] * self.table[found]
        return np.log(sums[-1]) - len(marked[0]) * np.log(LIFT)

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """``lang`` and ``score``: the likeliest language and its share, by the mean over the words."""
        coded, places = numbered(letter_words(t) for t in texts)
        sizes = np.array([len(c) for c in coded], np.int64)
        out = pd.DataFrame({"lang": UNKNOWN, "score": np.zeros(len(texts))})
        full = np.flatnonzero(sizes)
        if len(full) and self.languages:
            codes = np.concatenate(coded)
            likely = np.empty((len(places), len(self.languages)))
            for group in by_length(places):
                likely[[places[w] for w in group]] = self.score(group)
            starts = (np.cumsum(sizes) - sizes)[full]
            mean = np.stack([np.add.reduceat(likely[codes, k], starts) for k in range(len(self.languages))], axis=1) / sizes[full, None]
            share = np.exp(mean - mean.max(axis=1, keepdims=True))
            out.loc[full, "lang"] = np.array(self.languages, object)[share.argmax(axis=1)]
            out.loc[full, "score"] = 1 / share.sum(axis=1)
        return out


def train(labelled: DataFrame, vocabulary: Pieces, text: str = "text", lang: str = "lang", rows: int = TRAINING_ROWS) -> LanguageModel:
    """Count pieces in about ``rows`` texts of each language, chosen by hash of the text.

    Every place where a piece occurs counts, whichever segmentation it belongs
    to. Rows without text or language are not used.
    """
    df = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    totals = {r["lang"]: r["n"] for r in df.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    share = F.coalesce(*[F.when(F.col("lang") == k, rows / n) for k, n in totals.items()], F.lit(0.0))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                words = pd.Series([" " + w for t in texts for w in letter_words(t)], dtype=object).value_counts()
                total = np.zeros(len(vocabulary.pieces))
                for group in by_length(words.index):
                    n = words[group].to_numpy()
                    for _, _, rows, found in vocabulary.edges(group):
                        np.add.at(total, found[found >= 0], n[rows[found >= 0]])
                seen = np.flatnonzero(total)
                yield pd.DataFrame({"lang": language, "piece": seen, "n": total[seen]})

    counts = df.where(draw < share).mapInPandas(count, "lang string, piece int, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    return LanguageModel(vocabulary, counts.toPandas())


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score`` (0 to 1); texts without a letter, and NULL, are ``und`` with score 0."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield from map(shared.value.predict, in_parts(texts))

    # A filter on the result would otherwise run the model a second time.
    once = predict.asNondeterministic()
    return df.withColumn("_found", once(F.col(text))).withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")


def document_languages(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Predict the language of every document, with a quarter of them held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(~held_out), Pieces.load(vocabulary or default_vocabulary()))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
