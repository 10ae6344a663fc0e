"""Finding and hashing the words of many texts at once, inside a task."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from loanloom.llm.documents import text_or_empty

# So much text is worked on at a time, which keeps the working arrays in the processor's cache.
BLOCK_BYTES = 2**17

LETTER, CAPITAL, DIGIT, PUNCTUATION, EMPHASIS, SYMBOL, BLANK = range(7)

_HASH_BASE = 0x9E3779B97F4A7C15


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return BLANK
    if character in "!?¡¿！？":
        return EMPHASIS
    if character in "#%&*/@\\_":
        return SYMBOL
    if category == "Lu":
        return CAPITAL
    if category[0] in "LM" or category == "Cn":
        return LETTER
    return {"N": DIGIT, "P": PUNCTUATION}.get(category[0], SYMBOL)


# The first two planes of Unicode. Later characters, nearly all of them ideographs, are letters like the last entry.
_CHAR_CLASSES = np.array(
    [_classify_char(chr(code)) for code in range(0x20000)], np.uint8
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class KarpRabin:
    """Running polynomial sums over a sequence, which give the 64-bit hash of any stretch in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        terms = self._powers(_HASH_BASE, len(values))
        terms *= values + 1
        np.cumsum(terms, out=self._sums[1:])
        self._shifts = self._powers(pow(_HASH_BASE, -1, 2**64), len(values) + 1)

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.broadcast_to(np.uint64(base), count))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each stretch; it depends on the values alone, not on where they stand."""
        return splitmix64(
            (self._sums[ends] - self._sums[starts]) * self._shifts[starts]
        )


class Segments(NamedTuple):
    """Stretches of a block in order: their bounds, and the index of the text that each lies in."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray


class TextBlock:
    """Texts as one array of code points, each text followed by a line break."""

    def __init__(self, texts: pa.Array) -> None:
        strings = texts.to_pylist()
        self.n_texts = len(strings)
        self.text = "\n".join([*strings, ""])
        self.codes = np.frombuffer(self.text.encode("utf-32-le"), np.uint32)
        self.offsets = np.cumsum([0, *(len(string) + 1 for string in strings)])

    @cached_property
    def kinds(self) -> np.ndarray:
        """The kind of every character."""
        return _CHAR_CLASSES.take(self.codes, mode="clip")

    @cached_property
    def hashes(self) -> KarpRabin:
        """Hashes of stretches of characters."""
        return KarpRabin(self.codes)

    def runs(self, inside: np.ndarray) -> Segments:
        """The longest stretches of marked characters. Line breaks must not be marked."""
        starts, ends = np.flatnonzero(np.diff(inside, prepend=False)).reshape(-1, 2).T
        return Segments(
            starts,
            ends,
            np.repeat(
                np.arange(self.n_texts), np.diff(starts.searchsorted(self.offsets))
            ),
        )

    def words(self) -> Segments:
        """The runs of letters and digits."""
        return self.runs(self.kinds <= DIGIT)

    def count(
        self, owners: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """How many entries each text owns, or the sum of their weights."""
        return np.bincount(owners, weights, self.n_texts)


def iter_block_slices(texts: pa.Array) -> Iterator[slice]:
    """Consecutive slices of a batch that each hold about ``BLOCK_BYTES``. No text is cut."""
    sizes = np.asarray(pc.binary_length(texts), np.int64)
    firsts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // BLOCK_BYTES)) + 1
    return (
        slice(first, end) for first, end in pairwise([0, *firsts.tolist(), len(texts)])
    )


def map_text_blocks(
    compute: Callable[[pa.Array], pa.Array], returns: str | pa.DataType
) -> Column:
    """A column computed from the documents' whole texts, block by block."""

    def in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[bounds]) for bounds in iter_block_slices(texts)]
        )

    return F.arrow_udf(
        in_blocks, returns if isinstance(returns, str) else from_arrow_type(returns)
    )(text_or_empty())
