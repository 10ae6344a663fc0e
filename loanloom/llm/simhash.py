"""Near-duplicate detection with SimHash (Charikar, 2002): texts that share most shingles get similar fingerprints.

Texts are read once and are never shuffled during the search. Fingerprints are deduplicated before the search, so a
group of exact duplicates costs no more than a single document.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.execution import checkpoint, checkpoint_with_stats
from loanloom.llm.components import connected_components
from loanloom.llm.documents import document_key, join_results
from loanloom.llm.pivots import link_fingerprints
from loanloom.llm.text_blocks import map_text_blocks
from loanloom.operators.joins import salted_join

SHINGLE_WORDS, MAX_DISTANCE, SEED = 4, 4, 42


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return each document's SimHash fingerprint as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half the shingles. Text is split on ASCII whitespace, only
    A-Z is lowercased, and every occurrence of a shingle counts. A text with fewer than ``shingle_words`` words forms
    a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_text_blocks(compute_fingerprints, "long")


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``first`` to each (``key``, ``fingerprint``) row: its connected component's minimum key, null ids last."""
    rows_df = checkpoint(fingerprints_df)
    rank = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    # XXH64 is a bijection on eight-byte inputs, so it gives collision-free node ids in pseudorandom order.
    nodes_df = (
        rows_df.groupBy("fingerprint")
        .agg(F.min(rank).alias("rank"))
        .withColumn("node", F.xxhash64("fingerprint"))
    )
    nodes = checkpoint_with_stats(nodes_df)

    components_df = checkpoint(
        nodes.table.join(
            connected_components(link_fingerprints(nodes, max_distance)), "node"
        )
    )
    canonical_df = components_df.groupBy("component").agg(F.min("rank").alias("leader"))
    mapping_df = salted_join(
        components_df.select("fingerprint", "component"), canonical_df, ["component"]
    )
    groups_df = nodes.table.join(mapping_df, "fingerprint", "left").selectExpr(
        "fingerprint", "nvl(leader, rank).key AS first"
    )
    return salted_join(rows_df, groups_df, ["fingerprint"])


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints_df = docs.select(
        document_key().alias("key"), fingerprint(shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints_df, max_distance)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's minimum id).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, so all texts without words form
    one group. ``component_id`` is null if every id in the group is null.
    """
    groups_df = _group_near_duplicates(docs, shingle_words, max_distance)
    return groups_df.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per group: the one with the smallest id. Ties are broken by content."""
    flags_df = checkpoint(
        _group_near_duplicates(docs, shingle_words, max_distance).selectExpr(
            "key", "key = first AS stays"
        )
    )
    duplicate_keys = checkpoint_with_stats(
        flags_df.filter("stays")
        .groupBy("key")
        .count()
        .filter("count > 1")
        .select("key")
    )
    unique_df = join_results(
        docs,
        checkpoint_with_stats(
            flags_df.filter("NOT stays")
            .select("key")
            .union(duplicate_keys.table)
            .distinct()
        ),
        "anti",
    )
    if not duplicate_keys.n_rows:
        return unique_df
    duplicates_df = join_results(docs, duplicate_keys, "semi").select(
        document_key().alias("key"), F.struct("*").alias("document")
    )
    deduped_df = duplicates_df.groupBy("key").agg(
        F.min_by("document", F.to_json("document")).alias("document")
    )
    return unique_df.union(deduped_df.select("document.*"))
