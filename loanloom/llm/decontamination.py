"""Detect benchmark items in a corpus, even if they were reordered, re-punctuated or lightly edited.

Words are lowercased alphanumeric runs, and a seed is an n-gram of ``min_words`` words. Documents and items are joined
on their seeds. Pairs that share enough seeds are aligned with greedy string tiling, and a document is contaminated if
the tiles cover enough of the item.

The corpus is scanned once. A size-bounded Bloom filter drops non-benchmark seeds before the join, so shuffle volume
scales with the amount of contamination rather than with corpus size. The benchmark may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.arrays import to_list_array
from loanloom.execution import Stored, checkpoint, checkpoint_with_stats
from loanloom.llm.documents import document_key, join_results, text_or_empty
from loanloom.llm.folding import aggregate_batches, checkpoint_for_iteration
from loanloom.llm.text_blocks import KarpRabin, TextBlock, map_text_blocks
from loanloom.llm.tiling import greedy_string_tiling
from loanloom.operators.joins import join_stored_lookup

MIN_WORDS, MIN_COVERAGE = 4, 0.5

FILTER_BYTES_PER_SEED = 8
MAX_FILTER_BYTES = 32 * 2**20
FILTER_PROBES = 4

# Seeds shared by more than this many items are treated as template text, such as "which of the following".
TEMPLATE_ITEMS = 16

_TILE_TYPE = pa.struct(
    [("item_start", pa.int32()), ("text_start", pa.int32()), ("n_words", pa.int32())]
)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the word count of each text."""
    block = TextBlock(pc.utf8_lower(texts))
    starts, ends, text_indices = block.words()
    return block.hashes.of(starts, ends), block.count(text_indices)


def _extract_seeds(
    texts: pa.Array, min_words: int, bloom: np.ndarray | None = None
) -> pa.Array:
    """Return the ``seed`` hash and ``start`` offset of each text's n-grams, optionally applying a Bloom filter."""
    word_hashes, n_words = _hash_words(texts)
    starts = np.arange(len(word_hashes) - min_words + 1)
    seeds = KarpRabin(word_hashes).of(starts, starts + min_words)
    for probe in range(0 if bloom is None else FILTER_PROBES):
        byte_indices, bit_masks = _bloom_bit_positions(seeds, probe, len(bloom))
        is_set = bloom[byte_indices] & bit_masks > 0
        starts, seeds = starts[is_set], seeds[is_set]
    text_ends = np.cumsum(n_words)
    text_indices = text_ends.searchsorted(starts, "right")
    in_bounds = starts + min_words <= text_ends[text_indices]
    columns = seeds[in_bounds].view(np.int64), (
        starts - (text_ends - n_words)[text_indices]
    )[in_bounds].astype(np.int32)
    n_seeds = np.bincount(text_indices[in_bounds], minlength=len(texts))
    return to_list_array(
        pa.StructArray.from_arrays(columns, ["seed", "start"]), n_seeds
    )


def _explode_seeds(min_words: int, bloom: Broadcast | None = None) -> Column:
    def extract_block_seeds(texts: pa.Array) -> pa.Array:
        return _extract_seeds(texts, min_words, bloom and bloom.value)

    return F.inline(
        map_text_blocks(extract_block_seeds, "array<struct<seed: long, start: int>>")
    )


def _bloom_bit_positions(
    seeds: np.ndarray, probe: int, n_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte indices and bit masks for one Bloom filter probe. ``n_bytes`` must be a power of two."""
    probe_hashes = seeds + probe * (seeds >> 32)
    return ((probe_hashes >> 3) & (n_bytes - 1)).view(np.int64), 1 << (
        probe_hashes & 7
    ).astype(np.uint8)


def _build_bloom_filter(item_seeds: Stored) -> np.ndarray:
    n_bytes = min(
        2 ** (FILTER_BYTES_PER_SEED * item_seeds.n_rows).bit_length(), MAX_FILTER_BYTES
    )

    def add_batch(bloom: np.ndarray, batch: pa.RecordBatch) -> None:
        for probe in range(FILTER_PROBES):
            np.bitwise_or.at(
                bloom,
                *_bloom_bit_positions(
                    np.asarray(batch["seed"]).view(np.uint64), probe, n_bytes
                ),
            )

    return aggregate_batches(
        checkpoint_for_iteration(item_seeds.table.select("seed")),
        add_batch,
        (n_bytes,),
        np.uint8,
        np.bitwise_or,
    )


def _prepare_benchmark_items(benchmark_df: DataFrame) -> DataFrame:
    """Deduplicate benchmark items and add a surrogate key ``item`` and the hashed ``words``."""

    def hash_block_words(texts: pa.Array) -> pa.Array:
        word_hashes, n_words = _hash_words(texts)
        return to_list_array(word_hashes.view(np.int64), n_words)

    distinct_df = checkpoint_for_iteration(
        benchmark_df.select("item_id", text_or_empty().alias("text")).distinct()
    )
    return distinct_df.withColumns(
        {
            "item": F.monotonically_increasing_id(),
            "words": map_text_blocks(hash_block_words, "array<long>"),
        }
    )


def _select_discriminative_seeds(
    item_seeds_df: DataFrame, min_words: int, min_coverage: float
) -> DataFrame:
    """Select each item's seeds for candidate generation. ``needed`` is the minimum number of words they must cover.

    A template seed would pair every document containing it with every item containing it. Template seeds are dropped
    unless they can reach the coverage threshold alone, and the words they could cover are subtracted from ``needed``.
    """
    template_seeds = checkpoint_with_stats(
        item_seeds_df.groupBy("seed").count().filter(F.col("count") > TEMPLATE_ITEMS)
    )
    seeds_df = item_seeds_df.withColumn("needed", F.col("n_words") * min_coverage)
    if not template_seeds.n_rows:
        return seeds_df.select("item", "seed", "needed")
    flagged_df = join_stored_lookup(seeds_df, template_seeds, ["seed"], "left")
    word_positions = F.explode(
        F.flatten(
            F.transform(
                "starts", lambda start: F.sequence(start, start + min_words - 1)
            )
        )
    )
    template_positions_df = flagged_df.filter("count IS NOT NULL").select(
        "item", word_positions.alias("place")
    )
    joined_df = flagged_df.join(
        template_positions_df.groupBy("item").agg(
            F.count_distinct("place").alias("given")
        ),
        "item",
        "left",
    )
    discriminative_df = joined_df.filter("count IS NULL OR given >= floor(needed)")
    return discriminative_df.selectExpr(
        "item", "seed", "needed - coalesce(given, 0) AS needed"
    )


def _compute_tiles(min_words: int) -> Column:
    """Compute the tiles of a document-item pair from the item's ``words`` and its seed ``hits`` in the document.

    Only words covered by a shared seed can be part of a tile, and those are identical to the item's. The document is
    therefore reconstructed from the hits, with a non-matching sentinel word in each gap.
    """

    def tile_pair(
        item_words: np.ndarray, hits: pa.StructArray
    ) -> Iterator[tuple[int, int, int]]:
        text_positions, item_positions = (
            np.asarray(starts)[:, None] + np.arange(min_words + 1)
            for starts in hits.flatten()
        )
        unique_positions = np.unique(text_positions)
        excerpt = np.zeros(len(unique_positions), np.uint64)
        excerpt[unique_positions.searchsorted(text_positions[:, :-1])] = item_words[
            item_positions[:, :-1]
        ]
        for item_start, excerpt_start, n_words in greedy_string_tiling(
            item_words, excerpt, min_words
        ):
            yield item_start, int(unique_positions[excerpt_start]), n_words

    def tile_batch(words: pa.Array, hits: pa.Array) -> pa.Array:
        pairs = (
            (np.asarray(item_words.values).view(np.uint64), pair_hits.values)
            for item_words, pair_hits in zip(words, hits)
        )
        return pa.array(
            [list(tile_pair(*pair)) for pair in pairs], pa.list_(_TILE_TYPE)
        )

    return F.arrow_udf(
        tile_batch, "array<struct<item_start: int, text_start: int, n_words: int>>"
    )("words", "hits")


def find_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_words: int = MIN_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return document ``key`` and ``item_id`` pairs that reach ``min_coverage``, with ``coverage`` and ``tiles``.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. Tile offsets are zero-based word positions. Duplicate rows
    in either input count once. Items that are null or have fewer than ``min_words`` words never match.
    """
    items_df = checkpoint(_prepare_benchmark_items(benchmark_df))
    ngrams_df = items_df.select(
        "item", F.size("words").alias("n_words"), _explode_seeds(min_words)
    )
    item_seeds = checkpoint_with_stats(
        ngrams_df.groupBy("item", "n_words", "seed").agg(
            F.collect_list("start").alias("starts")
        )
    )
    bloom = docs_df.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_seeds))
    hits_df = checkpoint(
        docs_df.select(document_key().alias("key"), "text").select(
            "key", _explode_seeds(min_words, bloom)
        )
    )

    discriminative_hits_df = join_stored_lookup(
        hits_df,
        checkpoint_with_stats(
            _select_discriminative_seeds(item_seeds.table, min_words, min_coverage)
        ),
        ["seed"],
    )
    candidates_df = (
        discriminative_hits_df.groupBy("key", "item", "needed")
        .count()
        .filter(f"count * {min_words} >= floor(needed)")
    )
    candidate_seeds_df = join_stored_lookup(
        checkpoint(candidates_df.select("key", "item")), item_seeds, ["item"]
    )
    # Map-side aggregation merges the hits of heavily duplicated rows before the shuffle, which the join then reuses.
    positions_df = hits_df.groupBy("key", "seed").agg(
        F.collect_set("start").alias("places")
    )
    matched_df = candidate_seeds_df.join(positions_df, ["key", "seed"]).withColumn(
        "start", F.explode("places")
    )
    hit = F.struct("start", F.array_min("starts").alias("item_start"))
    pair_hits_df = matched_df.groupBy("key", "item").agg(
        F.collect_set(hit).alias("hits")
    )

    tiled_df = join_stored_lookup(
        checkpoint_for_iteration(pair_hits_df),
        checkpoint_with_stats(items_df.drop("text")),
        ["item"],
    ).withColumn("tiles", _compute_tiles(min_words))
    coverage = F.aggregate(
        "tiles.n_words", F.lit(0), lambda acc, n_words: acc + n_words
    ) / F.size("words")
    pairs_df = checkpoint(
        tiled_df.select("key", "item_id", coverage.alias("coverage"), "tiles")
    )
    return pairs_df.filter(F.col("coverage") >= min_coverage)


def flag_contaminated(docs_df: DataFrame, overlaps_df: DataFrame) -> DataFrame:
    """Add a ``contaminated`` flag and the number of matching benchmark items, ``n_items``, to each document.

    ``item_id``, ``coverage`` and ``n_tiles`` describe the item with the highest coverage, with ties broken by smallest
    ID. They are null for clean documents. Documents with null or empty text are always clean.
    """
    overlap = F.struct("item_id", "coverage", F.size("tiles").alias("n_tiles"))
    best_overlap = F.min_by(overlap, F.struct(-F.col("coverage"), overlap)).alias(
        "best"
    )
    summary_df = overlaps_df.groupBy("key").agg(
        F.count("*").alias("n_items"), best_overlap
    )
    results_df = summary_df.select(
        "key", F.lit(True).alias("contaminated"), "n_items", "best.*"
    )
    fill_null_exprs = {
        "contaminated": F.col("contaminated").isNotNull(),
        "n_items": F.coalesce("n_items", F.lit(0)),
    }
    return join_results(docs_df, checkpoint_with_stats(results_df), "left").withColumns(
        fill_null_exprs
    )


def drop_contaminated(docs_df: DataFrame, overlaps_df: DataFrame) -> DataFrame:
    """Drop documents that overlap any benchmark item, leaving the rest unchanged."""
    return join_results(
        docs_df, checkpoint_with_stats(overlaps_df.select("key").distinct()), "anti"
    )
