"""Quality rules that remove per-host boilerplate lines and filter out documents with too little remaining content.

Menus, footers and banners repeat across a site's pages. Lines are normalised and hashed, then an exact distinct
document count is computed per (host, line). Texts are read once and only hashes and counts are shuffled. Partitioning
by both host and line prevents skew from large hosts and common lines.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.execution import checkpoint, checkpoint_with_stats
from loanloom.llm.documents import document_key, join_results
from loanloom.llm.spans import let
from loanloom.llm.text_blocks import map_text_blocks
from loanloom.operators.joins import join_stored_lookup

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"0" * 9)
_LINE_TYPE = pa.struct(
    [("number", pa.int32()), ("line", pa.int64()), ("line_words", pa.int32())]
)
_PROFILE_TYPE = pa.struct(
    [*((name, pa.int64()) for name in METRIC_COLUMNS), ("lines", pa.list_(_LINE_TYPE))]
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate removal and document filtering.

    A line is removed if it appears in more than ``max_documents`` distinct texts from the same host, regardless of
    host size. A document fails the base checks if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of its words are in repeated n-grams. It is flagged as ``depleted`` if lines are removed and
    fewer than ``min_words_left`` words, or less than ``min_share_left`` of its original words, remain.
    """

    max_documents: int = 3
    min_words: int = 50
    max_repeat_percent: int = 50
    min_words_left: int = 20
    min_share_left: float = 0.2


def _count_repeat_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = (
        np.fromiter(map(counts.__getitem__, ngrams), np.int64, len(ngrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW))))


def _hash_line(line: bytes) -> tuple[int, int]:
    """Return a line's hash and word count after lowercasing, collapsing whitespace and replacing digits with 0."""
    words = line.translate(_DIGITS_TO_ZERO).split()
    return xxhash.xxh64_intdigest(
        b" ".join(words).decode().lower().encode()
    ) - 2**63, len(words)


def _profile_text(text: bytes) -> tuple:
    words = text.split()
    lines = {
        line_number: line
        for line_number, line in enumerate(text.split(b"\n"))
        if line.strip()
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines.values())),
        _count_repeat_words(words),
        [(line_number, *_hash_line(line)) for line_number, line in lines.items()],
    )


def _profile_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(_profile_text, texts.cast(pa.binary()).to_pylist()), _PROFILE_TYPE
    )


def find_frequent_lines(
    profiles: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return ``host``, ``line`` hash and ``n_documents`` for lines above the document frequency threshold."""
    lines = profiles.select(
        "host", "key.digest", F.explode(F.array_distinct("lines.line")).alias("line")
    )
    doc_counts = lines.groupBy("host", "line").agg(
        F.count_distinct("digest").alias("n_documents")
    )
    return doc_counts.filter(F.col("n_documents") > thresholds.max_documents)


def evaluate_quality_rules(
    docs: DataFrame,
    host: str = "host",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each document's ``key``, metrics, ``removed_lines`` (zero-based), ``words_left`` and quality flags.

    Words are split on ASCII whitespace and lines on line feeds. The metrics are ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in
    trigrams that occur more than once in the text). The flags are ``base_failed``, ``depleted`` and ``kept``, which is
    true when neither of the others is set.

    Duplicate texts count as one document, so duplication alone does not turn their lines into boilerplate. Null hosts
    are grouped together. Blank lines are never removed. Null or empty texts have all-zero metrics and fail.
    """
    key_columns = document_key(F.col(host)).alias("key"), F.xxhash64(host).alias("host")
    profiled = docs.select(
        *key_columns, map_text_blocks(_profile_batch, _PROFILE_TYPE).alias("profile")
    )
    profiles = checkpoint(
        profiled.select(
            "key", "host", "profile.*", F.monotonically_increasing_id().alias("row")
        )
    )

    lines = profiles.select("row", "host", F.inline("lines"))
    boilerplate = join_stored_lookup(
        lines,
        checkpoint_with_stats(find_frequent_lines(profiles, thresholds)),
        ["host", "line"],
        "semi",
    )
    removal_stats = boilerplate.groupBy("row").agg(
        F.collect_list("number").alias("numbers"), F.sum("line_words").alias("lost")
    )

    n_words = F.col("n_words")
    words_left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    is_too_short = (words_left < thresholds.min_words_left) | (
        words_left < thresholds.min_share_left * n_words
    )
    is_depleted = (words_left < n_words) & is_too_short
    return profiles.join(removal_stats, "row", "left").select(
        "key",
        *METRIC_COLUMNS,
        F.sort_array(F.coalesce("numbers", F.array())).alias("removed_lines"),
        words_left.alias("words_left"),
        base_failed.alias("base_failed"),
        is_depleted.alias("depleted"),
        (~base_failed & ~is_depleted).alias("kept"),
    )


def clean_documents(
    docs: DataFrame,
    host: str = "host",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality_rules``, with boilerplate lines removed from ``text``."""
    flagged = evaluate_quality_rules(docs, host, thresholds).filter(
        "NOT kept OR size(removed_lines) > 0"
    )
    changes = checkpoint_with_stats(
        flagged.select("key", "kept", "removed_lines").distinct()
    )
    keyed_docs = docs.select(
        document_key(F.col(host)).alias("key"), F.struct("*").alias("document")
    )
    valid_docs = join_results(keyed_docs, changes, "left", F.col("key")).filter(
        "kept IS NOT false"
    )

    def remove_boilerplate(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    cleaned_text = F.when(
        F.col("kept"), let(F.split("document.text", "\n"), remove_boilerplate)
    ).otherwise(F.col("document.text"))
    return valid_docs.select(
        F.col("document").withField("text", cleaned_text).alias("document")
    ).select("document.*")
