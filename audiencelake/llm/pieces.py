"""A public piece vocabulary, and the lattice of its pieces over words."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

#: Stands for a space inside the pieces of a model file.
MARK = "▁"


def default_vocabulary() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass(frozen=True)
class Pieces:
    """The text of each piece by id, its rank (0 is the most frequent), and the ids that stand for single bytes."""

    pieces: tuple[str, ...]
    ranks: tuple[float, ...]
    byte_ids: tuple[int, ...]
    special: frozenset[int]

    @classmethod
    def load(cls, path: str) -> Pieces:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        pieces = tuple(model.id_to_piece(i).replace(MARK, " ") for i in ids)
        byte_ids = tuple(i for i in ids if model.is_byte(i))
        special = frozenset(i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        if any(" " in p.lstrip(" ") for i, p in enumerate(pieces) if i not in special):
            raise ValueError("a piece that reaches into the next word keeps words from being segmented one by one")
        return cls(pieces, tuple(-model.get_score(i) for i in ids), byte_ids, special)

    @cached_property
    def ids(self) -> dict[str, int]:
        """Ids of the pieces that match text."""
        other = self.special | set(self.byte_ids)
        return {p: i for i, p in enumerate(self.pieces) if i not in other}

    @cached_property
    def spelled(self) -> list[bytes]:
        """The bytes that each piece stands for; special pieces have none."""
        out = [b"" if i in self.special else p.encode() for i, p in enumerate(self.pieces)]
        for value, i in enumerate(self.byte_ids):
            out[i] = bytes([value])
        return out

    def text(self, ids: np.ndarray) -> str:
        """What a sequence of pieces decodes to, without the space that encoding puts first."""
        spelled = self.spelled
        return b"".join([spelled[i] for i in ids.tolist()]).decode("utf-8", "replace")[1:]

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.ids))

    @cached_property
    def hashed(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes of all beginnings of pieces, and the piece that each is, or -1."""
        beginnings = {p[:n] for p in self.ids for n in range(1, len(p) + 1)}
        keys, ids = [], []
        for group in by_length(beginnings):
            h = np.zeros(len(group), np.uint64)
            for letters in codes(group).T:
                h = h * _BASE + letters
            keys.append(h)
            ids += [self.ids.get(p, -1) for p in group]
        order = np.argsort(keys := np.concatenate(keys))
        return keys[order], np.array(ids, np.int64)[order]

    def edges(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, words, pieces), by start: which of ``words``, all of equal length, have which piece there.

        At single letters all words are returned, with piece -1 where the letter is none.
        """
        letters = np.ascontiguousarray(codes(words).T)
        keys, ids = self.hashed
        for start in range(len(letters)):
            # Only words in which a piece may go on are looked at further.
            alive, h = np.arange(len(words)), np.zeros(len(words), np.uint64)
            for end in range(start + 1, len(letters) + 1):
                h = h * _BASE + letters[end - 1][alive]
                at = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
                known = keys[at] == h
                found = np.where(known, ids[at], -1)
                if end == start + 1:
                    yield start, end, alive, found
                elif (hit := found >= 0).any():
                    yield start, end, alive[hit], found[hit]
                alive, h = alive[known], h[known]
                if not len(alive):
                    break


#: Pieces are looked up by a polynomial of their letters in this number.
_BASE = np.uint64(0xD1342543DE82EF95)


def codes(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, a row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1).astype(np.uint64)


def by_length(words: Iterable[str]) -> Iterator[list[str]]:
    """``words`` in lists of equal length."""
    out: dict[int, list[str]] = {}
    for w in words:
        out.setdefault(len(w), []).append(w)
    return iter(out.values())


def in_parts(texts: pd.Series, chars: int = 2_000_000) -> Iterator[pd.Series]:
    """``texts`` in parts of about ``chars`` characters, so that a batch of long texts is not taken apart all at once."""
    part = np.cumsum(texts.str.len().fillna(0).to_numpy(np.int64)) // chars
    for _, rows in texts.groupby(part):
        yield rows


def numbered(texts: Iterable[list[str]]) -> tuple[list[np.ndarray], dict[str, int]]:
    """The words of each text as numbers, and the number of each distinct word. Repeated words are not kept."""
    numbers: defaultdict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    return [np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)) for words in texts], numbers
