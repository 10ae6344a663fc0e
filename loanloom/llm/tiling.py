"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of word sequences.

The longest common run of words is marked as a tile in both sequences, and the search repeats on the unmarked words.
Tiles may appear in any order, so a passage is covered even if its sentences were reordered.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from loanloom.llm.text_blocks import KarpRabin


class Tile(NamedTuple):
    """A common run of words: its start offsets in the item and the text, and its length in words."""

    item_start: int
    text_start: int
    n_words: int


class _WordSequence:
    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.hashes = KarpRabin(words)
        self.marked = np.zeros(len(words), bool)

    def windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Return the start offset and hash of every unmarked window of ``length`` words."""
        marked_cumsum = np.r_[0, np.cumsum(self.marked)]
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return zip(starts.tolist(), self.hashes.of(starts, starts + length).tolist())

    def is_free(self, start: int, length: int) -> bool:
        """Return whether a window is unmarked. No existing tile is shorter, so checking its endpoints is enough."""
        return not (self.marked[start] or self.marked[start + length - 1])


def _iter_unmarked_matches(
    item: _WordSequence, text: _WordSequence, length: int
) -> Iterator[Tile]:
    """Lazily yield matches of ``length`` words, leftmost first, skipping any that get marked during iteration."""
    starts_by_hash = defaultdict(deque)
    for start, window_hash in text.windows(length):
        starts_by_hash[window_hash].append(start)
    for start, window_hash in item.windows(length):
        candidates = starts_by_hash.get(window_hash)
        while candidates and not text.is_free(candidates[0], length):
            candidates.popleft()
        if candidates and item.is_free(start, length):
            item_window = item.words[start : start + length]
            for offset in candidates:
                if text.is_free(offset, length) and np.array_equal(
                    item_window, text.words[offset : offset + length]
                ):
                    yield Tile(start, offset, length)
                    break


def greedy_string_tiling(
    item_words: np.ndarray, text_words: np.ndarray, min_words: int
) -> list[Tile]:
    """Return the tiles of at least ``min_words`` words, longest first and then leftmost. Words are 64-bit hashes."""
    item = _WordSequence(item_words)
    text = _WordSequence(text_words)

    def has_no_match(length: int) -> bool:
        return next(_iter_unmarked_matches(item, text, length), None) is None

    tiles = []
    lengths = range(min_words, min(len(item_words), len(text_words)) + 1)
    while lengths and not has_no_match(min_words):
        max_length = lengths[
            (
                bisect_left(lengths, True, key=has_no_match) - 1
                if has_no_match(lengths[-1])
                else -1
            )
        ]
        for tile in _iter_unmarked_matches(item, text, max_length):
            item.marked[tile.item_start : tile.item_start + max_length] = True
            text.marked[tile.text_start : tile.text_start + max_length] = True
            tiles.append(tile)
        lengths = range(min_words, max_length)
    return tiles
