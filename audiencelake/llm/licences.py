"""Licence scans: passages compared with licence texts by the Dice coefficient of their word pairs."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelake.llm.common import read_table
from audiencelake.llm.licence_texts import TEMPLATES

#: Least Dice coefficient of a passage and a licence text.
DICE = 0.8
WORD = re.compile(r"[a-z0-9]+")
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
FOUND = "array<struct<licence: string, dice: double, start: int, end: int>>"


def normalized(text: str) -> str:
    """Lower case, at unchanged places."""
    low = text.lower()
    return low if len(low) == len(text) else text.translate(ASCII_LOWER)


class LicenceScanner:
    """Finds passages that match a template; only words of templates are told apart."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES, dice: float = DICE):
        split = [(name, WORD.findall(normalized(text))) for name, text in templates]
        self.dice = dice
        self.codes = {w: i + 1 for i, w in enumerate(sorted({w for _, words in split for w in words}))}
        self.base = len(self.codes) + 1
        self.templates = [(name, Counter(self._pairs(self._coded(words)).tolist())) for name, words in split]
        self.used = np.zeros(self.base**2, bool)
        self.members = []
        for _, pairs in self.templates:
            member = np.zeros(self.base**2, bool)
            member[list(pairs)] = True
            self.members.append(member)
            self.used |= member

    def _coded(self, words: list[str]) -> np.ndarray:
        get = self.codes.get
        return np.fromiter((get(w, 0) for w in words), np.int64, len(words))

    def _pairs(self, coded: np.ndarray) -> np.ndarray:
        return coded[:-1] * self.base + coded[1:]

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(licence, Dice coefficient, start, end) of the best matches that do not overlap, by start in code points.

        The best match has the most shared pairs over those that only the passage or only the template has. So a
        licence that is part of a longer one is found on its own, but not inside the longer one.
        """
        low = normalized(text or "")
        pairs = self._pairs(self._coded(WORD.findall(low)))
        places = np.flatnonzero(self.used[pairs])
        found = []
        for (name, own), member in zip(self.templates, self.members, strict=True):
            size = own.total()
            hits = places[member[pairs[places]]]
            # A passage that shares h pairs has h pairs at least, so its coefficient is at most 2h / (h + size).
            if 2 * len(hits) >= self.dice * (len(hits) + size):
                # With s shared pairs, s - (size - s) - (length - s).
                found += [(3 * shared - size - (end - start + 1), score, name, start, end) for score, shared, start, end in self._passages(pairs, hits, own, size)]
        if not found:
            return []
        words, taken, out = [m.span() for m in WORD.finditer(low)], [], []
        for _, score, name, start, end in sorted(found, key=lambda f: (-f[0], -f[1], f[3], f[2])):
            if all(end < a or b < start for a, b in taken):
                taken.append((start, end))
                out.append((name, score, words[start][0], words[end + 1][1]))
        return sorted(out, key=lambda f: f[2])

    def _passages(self, pairs: np.ndarray, hits: np.ndarray, own: Counter, size: int) -> Iterator[tuple[float, int, int, int]]:
        """From each shared pair, the passage up to the last shared pair within the size bound that matches best."""
        # A longer passage than this cannot match, nor one that shares fewer pairs.
        longest, least = int((2 - self.dice) / self.dice * size), int(np.ceil(self.dice / (2 - self.dice) * size))
        within = np.searchsorted(hits, hits + longest) - np.arange(len(hits))
        after = -1
        for i in np.flatnonzero(within >= least):
            if hits[i] <= after:
                continue
            left, shared, best = own.copy(), 0, (0.0, 0, 0)
            for end in hits[i:i + within[i]].tolist():
                if left[int(pairs[end])] > 0:
                    left[int(pairs[end])] -= 1
                    shared += 1
                    best = max(best, (2 * shared / (size + end - int(hits[i]) + 1), end, shared))
            if best[0] >= self.dice:
                after = best[1]
                yield best[0], best[2], int(hits[i]), after


def scan_licences(df: DataFrame, text: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES, dice: float = DICE) -> DataFrame:
    """``df`` with ``licences``, an array of (licence, dice, start, end); empty for NULL text. An existing column of this name is replaced."""

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = LicenceScanner(templates, dice)
        for texts in batches:
            yield pd.Series([[dict(zip(("licence", "dice", "start", "end"), f, strict=True)) for f in scanner.scan(t)] for t in texts], dtype=object)

    return df.withColumn("licences", scan(F.col(text)))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: all licence passages, and the identifiers of the licences among them."""
    df = scan_licences(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return df.select("doc_id", F.array_sort(F.array_distinct("licences.licence")).alias("licence_ids"), "licences")
