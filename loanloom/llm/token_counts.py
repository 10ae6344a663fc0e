"""Exact token counts, computed within each partition from cached pre-token counts to avoid re-encoding.

A byte-level BPE tokenizer splits a text into pre-tokens (roughly words) and encodes each independently. A text's token
count is therefore the sum over its pre-tokens, most of which are common. The first cache tier is a broadcast table of
the most frequent pre-tokens. The second is a per-worker cache that persists across tasks and is populated by encoding
the pre-tokens that miss both tiers. Both have a fixed size, and pre-tokens are never shuffled. Cache contents affect
only performance, never the counts.
"""

from __future__ import annotations

import json
import os
import pickle
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loanloom.llm.documents import text_or_empty
from loanloom.llm.text_blocks import TextBlock, iter_block_slices, map_text_blocks

# Each slot takes nine bytes.
BROADCAST_SLOTS, CACHE_SLOTS = 2**20, 2**22

# Number of tasks that count pre-token frequencies, and the maximum number of entries each task returns.
TALLY_TASKS, TALLY_ENTRIES = 8, 2**16

# Longer pre-tokens are too rare to be worth caching. Shorter ones have at most 4 x 48 tokens, which fits in a byte.
MAX_CACHED_LENGTH = 48

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_REPRESENTATIVE_CHARS = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
_CONTEXT_OPTIONS = ("lstrip", "rstrip", "single_word")


class TokenCountCache:
    """A direct-mapped cache from 64-bit pre-token hash to token count. A slot collision evicts the older entry."""

    def __init__(self, n_slots: int) -> None:
        self.hashes = np.zeros(n_slots, np.uint64)
        self.lengths = np.zeros(n_slots, np.uint8)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self.hashes)).view(np.int64)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token, or 0 on a cache miss."""
        slots = self._slots(hashes)
        return self.lengths[slots] * (self.hashes[slots] == hashes)

    def put(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        """Insert the token counts of pre-tokens, in order."""
        slots = self._slots(hashes)
        self.hashes[slots] = hashes
        is_stored = self.hashes[slots] == hashes
        self.lengths[slots[is_stored]] = lengths[is_stored]


class ByteLevelCounter:
    """A token counter for byte-level BPE tokenizers. The tokenizer and cache are built lazily in each process."""

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.frequent = TokenCountCache(BROADCAST_SLOTS)

    @staticmethod
    def suits(definition: str) -> bool:
        """Return whether a tokenizer splits texts like ``pre_tokens`` and always encodes a pre-token the same way."""
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            config["normalizer"] is None
            and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            == ("ByteLevel", False)
            and pre_tokenizer.get("use_regex", True)
            and not config["model"].get("dropout")
            and not any(
                token[option]
                for token in config["added_tokens"]
                for option in _CONTEXT_OPTIONS
            )
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return _load_tokenizer(self.definition)

    @cached_property
    def _cache(self) -> TokenCountCache:
        return TokenCountCache(CACHE_SLOTS)

    @cached_property
    def _known_classes(self) -> np.ndarray:
        return np.zeros(0x110000, np.uint8)

    @cached_property
    def _special_strings(self) -> str:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        return "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))

    def _classes(self, codes: np.ndarray) -> np.ndarray:
        """Classify each character by probing the tokenizer, whose Unicode version may differ from Python's."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for code in np.unique(codes[self._known_classes.take(codes) == _UNKNOWN]):
            matches = (
                kind
                for kind, char in _REPRESENTATIVE_CHARS.items()
                if len(pre_tokenize(char + chr(code))) == 1
            )
            self._known_classes[code] = next(matches, _SPACE)
        return self._known_classes.take(codes)

    def pre_tokens(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the pre-tokens in a block.

        A pre-token is a run of one character class, including its leading space. The last character of a whitespace
        run is split off when text follows. An apostrophe stays with the letters after it, for the tokenizer to split.
        """
        classes = self._classes(block.codes)
        codes = block.codes
        separators = block.offsets[1:] - 1
        is_space = classes == _SPACE
        is_boundary = np.ones(len(codes), bool)
        is_boundary[1:] = (classes[1:] != classes[:-1]) & (codes[:-1] != ord(" "))
        is_boundary[1:] &= (codes[:-1] != ord("'")) | (classes[1:] != _LETTER)
        is_boundary[:-1] |= is_space[:-1] & ~is_space[1:]
        is_boundary[block.offsets[:-1]] = is_boundary[separators] = True
        bounds = np.flatnonzero(is_boundary)
        pre_token_idx = np.delete(
            np.arange(len(bounds)), bounds.searchsorted(separators)
        )
        return bounds[pre_token_idx], bounds[pre_token_idx + 1]

    def lengths(
        self, block: TextBlock, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Return each pre-token's token count, trying the broadcast table, then the worker cache, then encoding."""
        lengths = self.frequent.get(hashes).astype(np.int64)
        miss_idx = np.flatnonzero(lengths == 0)
        is_cacheable = ends[miss_idx] - starts[miss_idx] <= MAX_CACHED_LENGTH
        miss_idx, uncacheable_idx = miss_idx[is_cacheable], miss_idx[~is_cacheable]
        lengths[miss_idx] = self._cache.get(hashes[miss_idx])
        miss_idx = miss_idx[lengths[miss_idx] == 0]
        new_hashes, first_idx, inverse_idx = np.unique(
            hashes[miss_idx], return_index=True, return_inverse=True
        )
        encode_idx = np.r_[miss_idx[first_idx], uncacheable_idx]
        pieces = [
            block.text[start:end]
            for start, end in zip(
                starts[encode_idx].tolist(), ends[encode_idx].tolist()
            )
        ]
        encoding = self._tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        encoded_lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pieces)
        )
        self._cache.put(new_hashes, encoded_lengths[: len(new_hashes)])
        lengths[miss_idx], lengths[uncacheable_idx] = (
            encoded_lengths[inverse_idx],
            encoded_lengths[len(new_hashes) :],
        )
        return lengths

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text. An added token counts as one token and splits the surrounding text."""
        n_parts = np.ones(len(texts), np.int64)
        if self._special_strings:
            parts = pc.split_pattern_regex(texts, self._special_strings)
            texts = parts.flatten()
            n_parts = np.asarray(parts.value_lengths(), np.int64)
        block = TextBlock(texts)
        starts, ends = self.pre_tokens(block)
        prefix_sums = np.r_[
            0,
            np.cumsum(self.lengths(block, starts, ends, block.hashes.of(starts, ends))),
        ]
        return (
            np.diff(
                prefix_sums[
                    starts.searchsorted(block.offsets[np.r_[0, np.cumsum(n_parts)]])
                ]
            )
            + n_parts
            - 1
        )

    def tally(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the ``hash``, token count (``length``) and frequency (``uses``) of a partition's top pre-tokens."""
        partial_counts = []
        for texts in (
            batch["text"][bounds]
            for batch in batches
            for bounds in iter_block_slices(batch["text"])
        ):
            block = TextBlock(texts)
            starts, ends = self.pre_tokens(block)
            starts, ends = (
                starts[ends - starts <= MAX_CACHED_LENGTH],
                ends[ends - starts <= MAX_CACHED_LENGTH],
            )
            hashes, first_idx, counts = np.unique(
                block.hashes.of(starts, ends), return_index=True, return_counts=True
            )
            lengths = self.lengths(block, starts[first_idx], ends[first_idx], hashes)
            partial_counts.append(
                pa.table(
                    {"hash": hashes.view(np.int64), "length": lengths, "uses": counts}
                )
            )
            if sum(map(len, partial_counts)) > 8 * TALLY_ENTRIES:
                partial_counts = [
                    _most_frequent(pa.concat_tables(partial_counts), 2 * TALLY_ENTRIES)
                ]
        if partial_counts:
            yield from _most_frequent(
                pa.concat_tables(partial_counts), TALLY_ENTRIES
            ).to_batches()


@dataclass
class WholeTextCounter:
    """A token counter that encodes whole texts, for tokenizers whose tokens are context-dependent."""

    content: bytes
    is_sentencepiece: bool

    @cached_property
    def _encode(self) -> Callable[[list[str]], list]:
        if self.is_sentencepiece:
            return SentencePieceProcessor(
                model_proto=self.content, num_threads=1
            ).encode
        tokenizer = _load_tokenizer(self.content.decode())
        return lambda texts: [
            tokenizer.encode(text, add_special_tokens=False) for text in texts
        ]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text."""
        return np.array(
            [len(tokens) for tokens in self._encode(texts.to_pylist())], np.int64
        )


class PickleByValue:
    """A wrapper that serialises an object together with its class, and unpickles as that object.

    A plain broadcast would require the package to be installed on the executors.
    """

    def __init__(self, value: object) -> None:
        self._packed = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._packed,)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _most_frequent(partial_counts: pa.Table, n_entries: int) -> pa.Table:
    totals = partial_counts.group_by(["hash", "length"], use_threads=False).aggregate(
        [("uses", "sum")]
    )
    return totals.rename_columns({"uses_sum": "uses"}).sort_by(
        [("uses", "descending")]
    )[:n_entries]


def _build_token_counter(
    docs: DataFrame, path: Path, sample_size: int
) -> ByteLevelCounter | WholeTextCounter:
    if path.suffix not in (".json", ".model"):
        raise ValueError(
            f"{path.name} is neither a .json file of tokenizers nor a .model file of sentencepiece"
        )
    content = path.read_bytes()
    if path.suffix == ".model" or not ByteLevelCounter.suits(content.decode()):
        return WholeTextCounter(content, path.suffix == ".model")
    definition = content.decode()

    def count_pre_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return ByteLevelCounter(definition).tally(batches)

    sample_df = docs.sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    ).select(text_or_empty().alias("text"))
    partial_counts = (
        sample_df.repartition(TALLY_TASKS)
        .mapInArrow(count_pre_tokens, "hash long, length long, uses long")
        .toArrow()
    )
    entries = _most_frequent(partial_counts, BROADCAST_SLOTS)
    counter = ByteLevelCounter(definition)
    counter.frequent.put(
        entries["hash"].to_numpy().view(np.uint64)[::-1],
        entries["length"].to_numpy()[::-1],
    )
    return counter


def count_tokens(
    docs: DataFrame, tokenizer_file: str | os.PathLike, sample_size: int = 5_000
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns. Both are 0 for a null or empty text.

    Counts match the tokenizer library's with no added special tokens, truncation or padding. The file is read on the
    driver and broadcast to the executors. The broadcast table is populated from a random sample of about
    ``sample_size`` documents. Tokenizers other than byte-level BPE fall back to encoding each text in full.
    """
    counter = _build_token_counter(docs, Path(tokenizer_file), sample_size)
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(PickleByValue(counter))
    n_tokens = map_text_blocks(
        lambda texts: pa.array(broadcast_counter.value.count(texts)), "long"
    )
    return docs.withColumns(
        {"n_bytes": F.octet_length(text_or_empty()).cast("long"), "n_tokens": n_tokens}
    )
