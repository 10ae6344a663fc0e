"""Language-agnostic style signals that distinguish prose from menus, spam and noise."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from loanloom.llm.text_blocks import (
    BLANK,
    CAPITAL,
    DIGIT,
    EMPHASIS,
    LETTER,
    PUNCTUATION,
    SYMBOL,
    KarpRabin,
    TextBlock,
)

# Tokens are whitespace-delimited. All signals except the first two are fractions of tokens or lines.
SIGNALS = (
    "empty",
    "length",
    "tokens_in_capitals",
    "tokens_without_letters",
    "tokens_with_capitals",
    "tokens_with_digits",
    "tokens_with_punctuation",
    "tokens_with_emphasis",
    "tokens_with_symbols",
    "short_tokens",
    "overlong_tokens",
    "stuttered_tokens",
    "repeated_pairs",
    "repeated_lines",
    "unfinished_lines",
)

SHORT_TOKEN, OVERLONG_TOKEN = 3, 50
TOKEN_COUNT_SCALE = 1_000_000


def style_signals(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with a row per text and a column per ``SIGNALS`` entry, with values from 0 to about 1."""
    block = TextBlock(texts)
    starts, ends, text_idx = block.runs(block.kinds != BLANK)
    n_tokens = block.count(text_idx)
    lengths = ends - starts
    hashes = block.hashes.of(starts, ends)
    class_bitmasks = np.bitwise_or.reduceat(1 << block.kinds, starts)

    def has_class(char_class: int) -> np.ndarray:
        return class_bitmasks & (1 << char_class) > 0

    def token_fraction(selection: np.ndarray) -> np.ndarray:
        return block.count(text_idx[selection]) / (n_tokens + 1)

    bigram_idx = np.flatnonzero(text_idx[1:] == text_idx[:-1])
    signals = {
        "empty": n_tokens == 0,
        "length": np.log1p(n_tokens) / np.log(TOKEN_COUNT_SCALE),
        "tokens_in_capitals": token_fraction(
            has_class(CAPITAL) & ~has_class(LETTER) & (lengths > 2)
        ),
        "tokens_without_letters": token_fraction(
            ~has_class(CAPITAL) & ~has_class(LETTER)
        ),
        "tokens_with_capitals": token_fraction(has_class(CAPITAL)),
        "tokens_with_digits": token_fraction(has_class(DIGIT)),
        "tokens_with_punctuation": token_fraction(has_class(PUNCTUATION)),
        "tokens_with_emphasis": token_fraction(has_class(EMPHASIS)),
        "tokens_with_symbols": token_fraction(has_class(SYMBOL)),
        "short_tokens": token_fraction(lengths <= SHORT_TOKEN),
        "overlong_tokens": token_fraction(lengths >= OVERLONG_TOKEN),
        "stuttered_tokens": token_fraction(
            bigram_idx[hashes[bigram_idx] == hashes[bigram_idx + 1]]
        ),
        "repeated_pairs": _count_repeats(
            block,
            text_idx[bigram_idx],
            KarpRabin(hashes).of(bigram_idx, bigram_idx + 2),
        )
        / (n_tokens + 1),
    } | _line_signals(block)
    return np.column_stack([signals[name] for name in SIGNALS]).astype(np.float32)


def _line_signals(block: TextBlock) -> dict[str, np.ndarray]:
    starts, ends, text_idx = block.runs(
        (block.codes != ord("\n")) & (block.codes != ord("\r"))
    )
    n_lines = block.count(text_idx) + 1
    lacks_end_punctuation = ~np.isin(block.kinds[ends - 1], (PUNCTUATION, EMPHASIS))
    return {
        "repeated_lines": _count_repeats(block, text_idx, block.hashes.of(starts, ends))
        / n_lines,
        "unfinished_lines": block.count(text_idx[lacks_end_punctuation]) / n_lines,
    }


def _count_repeats(
    block: TextBlock, text_idx: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Count the hashes in each text that duplicate an earlier one. The text index replaces each hash's high bits."""
    index_bits = block.n_texts.bit_length()
    keys = np.sort(
        text_idx.astype(np.uint64) << (64 - index_bits) | hashes >> index_bits
    )
    return block.count(
        (keys[1:][keys[1:] == keys[:-1]] >> (64 - index_bits)).astype(np.int64)
    )
