"""Document fingerprints: a digest of how often hashed byte triplets occur.

Every three bytes in a row are hashed into one of 256 buckets. The
digest says for each bucket which quartile of the bucket counts it falls in, and
how long the text is. Texts with much in common have similar counts, so the
digests themselves can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 256
#: Bytes hashed at a time, so that a long text needs no more memory.
BLOCK = 1 << 20
#: Difference from which two texts have nothing in common, as a share of the largest possible: texts in different languages differ by about as much.
UNRELATED = 0.5


def digest(text: str | None) -> str:
    """Two hex digits for the length, then two bits for each bucket, as hex. NULL is digested as empty."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, max(len(data) - 2, 0), BLOCK):
        block = data[at:at + BLOCK + 2].astype(np.uint32)
        triplets = (block[:-2] << np.uint32(16) | block[1:-1] << np.uint32(8) | block[2:]) * np.uint32(0x9E3779B1)
        triplets ^= triplets >> np.uint32(15)
        triplets *= np.uint32(0x2C1B3C6D)
        counts += np.bincount(triplets >> np.uint32(24), minlength=BUCKETS)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = np.searchsorted(quartiles, counts).astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] << 6 | codes[:, 1] << 4 | codes[:, 2] << 2 | codes[:, 3]
    length = min(255, round(8 * np.log2(1 + len(data))))
    return f"{length:02x}{packed.tobytes().hex()}"


def _codes(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), 1 + BUCKETS // 4)
    return raw[:, 0].astype(np.int64), np.stack([raw[:, 1:] >> s & 3 for s in (6, 4, 2, 0)], axis=2).reshape(len(digests), -1).astype(np.int64)


def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """1 for equal digests, falling to 0 with the difference of quartiles and lengths."""
    (len_a, a_codes), (len_b, b_codes) = _codes(a), _codes(b)
    steps = np.abs(a_codes - b_codes).sum(axis=1) / (3 * BUCKETS)
    lengths = np.minimum(np.abs(len_a - len_b) / 255, 0.1)
    return pd.Series(np.clip(1 - (steps + lengths) / UNRELATED, 0, 1))


def fingerprint(text: Column) -> Column:
    """The digest of a string column; never NULL, equal texts have equal digests."""

    @F.pandas_udf("string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(digest).astype(str)

    return digests(text)


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two digests from 0 to 1; NULL if either is NULL."""

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        both = left.notna() & right.notna()
        out = pd.Series(np.nan, index=left.index)
        if both.any():
            out[both] = similarity(left[both], right[both]).to_numpy()
        return out.astype(object).where(both, None).astype("Float64")

    return compare(a, b)


def edit_likeness(df: DataFrame) -> DataFrame:
    """How the fingerprint of a text reacts to an edit and to a change of text.

    ``df`` has doc_id, text, edited and next (any of the texts may be NULL,
    which counts as empty). Returns the fingerprints of text and edited text,
    and the likeness of the first to the second and to that of ``next``.
    """
    text, edited = F.coalesce("text", F.lit("")), F.coalesce("edited", F.lit(""))
    df = df.select(
        "doc_id", F.length(text).cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        fingerprint(text).alias("fingerprint"), fingerprint(edited).alias("edited_fingerprint"), fingerprint(F.col("next")).alias("_next"),
    )
    return df.select("*", likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"), likeness(F.col("fingerprint"), F.col("_next")).alias("near_next")).drop("_next")
