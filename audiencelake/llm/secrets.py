"""Secret scans: credential patterns, and strings that a compressor cannot predict from their surroundings.

A string near a word such as "password" is suspicious when it carries much
information of its own. This is measured with zstandard: the compressor is
primed with common code identifiers, and the bytes that the candidate adds to
its compressed surroundings are its novelty. Words and identifiers cost little;
keys and random passwords cost nearly their full length.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelake.llm.common import read_table

#: kind, pattern, the group whose length counts, its least length. ASCII letter case only.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
#: A faster search that finds a place in every text in which the pattern has a match of enough length.
FIRST_LOOK = {
    "assign": re.compile(r"passw(?:or)?d|secret|token|api_?key", re.I | re.A),
    "access": re.compile("AKIA"),
    "hex": re.compile(r"[0-9a-f]{16}"),
}
KINDS = [kind for kind, *_ in PATTERNS] + ["novel"]

#: Words after which a value may be sensitive.
CONTEXT = re.compile(r"passw(?:or)?d|passphrase|secret|token|credential|(?:api|private|access)[\x20_-]?key|bearer|authorization", re.I | re.A)
#: Candidates start within so many characters after such a word.
REACH = 80
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=~!@#$%^&*-]{12,}")
#: The rest of the first line of a key block, and its header lines; the reach starts after them.
KEY_HEADER = re.compile(r"(?:\x20BLOCK)?-----(?:\s{1,9}[A-Za-z-]{1,40}:\x20[^\n]{0,200}(?=\n))*", re.A)
#: Between two lines of one value: a line break, written out or escaped, with quotes, comment signs and the like.
LINE_BREAK = re.compile(r"[^\w\n\\]{0,40}(?:\\|\n)\W{0,40}")
#: Characters on either side that the compressor sees first.
AROUND = 200
#: Added compressed bytes per character from which a candidate is reported.
NOVELTY = 0.7
#: Least length of the lines of a wrapped value; shorter strings below each other are values or words of their own.
LINE = 40
#: By so much a line may fall short of that if the lines of its value reach it on average.
LINE_SLACK = 0.1
#: Primes the compressor: identifiers that surround credentials in code and settings.
IDENTIFIERS = (
    "password passwd passphrase secret token credential credentials authorization bearer username user_name client_id "
    "client_secret access_key access_token refresh_token private_key public_key api_key apikey secret_key session_id "
    "certificate signature encryption environment configuration connection database hostname localhost production "
    "development staging example placeholder changeme your_password_here required optional undefined function return "
    "import export default const static string boolean integer request response headers content application "
    "BEGIN RSA PRIVATE KEY END https http www com json yaml xml config settings properties "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789"
)


class Novelty:
    """Compressed bytes that a string adds to its surroundings."""

    def __init__(self, identifiers: str = IDENTIFIERS):
        self.primed = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=9, dict_data=self.primed, write_content_size=False, write_checksum=False)

    def of(self, candidate: str, around: str) -> float:
        size = lambda text: len(self.compressor.compress(text.encode("utf-8", "replace")))
        return (size(around + candidate) - size(around)) / len(candidate)


def _goes_on(text: str, lines: list[re.Match], m: re.Match) -> bool:
    """Whether ``m`` is the next part of a value: after a full stop, as in signed tokens, or the next of lines of one length, of which only the last may be shorter."""
    width, last = len(lines[0].group()), lines[-1]
    if text[last.end():m.start()] == ".":
        return True
    return width >= LINE and len(last.group()) == width >= len(m.group()) and LINE_BREAK.fullmatch(text, last.end(), m.start()) is not None


def find_secrets(text: str, novelty: Novelty, least: float = NOVELTY) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind; ends are exclusive code points.

    Pattern matches are leftmost and do not overlap others of their kind.
    A novel span is reported where no pattern has found anything. A value that is
    wrapped into lines of one length, such as a key block, or that has several
    parts with full stops between them, is followed to its end; each line or part
    is a span.
    """
    found = []
    for kind, pattern, group, length in PATTERNS:
        if FIRST_LOOK[kind].search(text):
            found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= length]
    found.sort(key=lambda x: x[1])
    starts, reached = [x[1] for x in found], list(accumulate((x[2] for x in found), max))
    seen, ahead = 0, None
    for word in CONTEXT.finditer(text):
        begin = max(seen, word.end())
        # A candidate out of reach of one word is kept for the next, so that no part of the text is searched twice.
        if ahead is None or ahead.start() < begin:
            ahead = CANDIDATE.search(text, begin)
        header = KEY_HEADER.match(text, word.end())
        reach = (header or word).end() + REACH
        while ahead and ahead.start() <= reach:
            lines = [ahead]
            ahead = CANDIDATE.search(text, ahead.end())
            while ahead and _goes_on(text, lines, ahead):
                lines.append(ahead)
                ahead = CANDIDATE.search(text, ahead.end())
            seen, scores = lines[-1].end(), []
            for m in lines:
                before = bisect_left(starts, m.end())
                if before and reached[before - 1] > m.start():
                    continue
                around = text[max(0, m.start() - AROUND):m.start()] + text[m.end():m.end() + AROUND]
                scores.append((novelty.of(m.group(), around), m.span()))
            whole = scores and sum(score for score, _ in scores) / len(scores) >= least
            found += [("novel", *span) for score, span in scores if score >= least or whole and score >= least - LINE_SLACK]
        if ahead is None:
            break
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def scan_secrets(df: DataFrame, text: str = "text", least_novelty: float = NOVELTY) -> DataFrame:
    """``df`` with ``secrets``, an array of (kind, start, end); NULL text has none. An existing ``secrets`` column is replaced."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        novelty = Novelty()
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t or "", novelty, least_novelty)] for t in texts], dtype=object)

    return df.withColumn("secrets", scan(F.col(text)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets by pattern, a digest of their places, and all places as text."""
    df = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return df.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
        count("novel").alias("n_novel"),
    )
