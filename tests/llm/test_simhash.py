"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from loanloom.execution import create_local_df
from loanloom.llm import components, pivots, queries, simhash
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    split_words,
    read_parquet_rows,
)


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(doc_ids, fingerprints, radius):
    fingerprints = np.array(fingerprints, np.uint64)
    labels = np.array(doc_ids)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = new_labels
    return dict(zip(doc_ids, labels.tolist()))


def test_near_duplicates_match_brute_force(spark, folder_with):
    original_words = generate_text(0, 300).split(" ")
    corpus_dir = folder_with(
        *(
            " ".join([*original_words[:offset], "edit", *original_words[offset + 2 :]])
            for offset in range(0, 280, 4)
        )
    )
    doc_ids, fingerprints = zip(
        *(
            (row["doc_id"], reference_simhash(row["text"]))
            for row in read_parquet_rows(corpus_dir)
        )
    )
    actual = collect_by_doc_id(queries.near_duplicates(spark, corpus_dir))
    assert [actual[doc_id].fingerprint for doc_id in doc_ids] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert {
        doc_id: row.component_id for doc_id, row in actual.items()
    } == reference_connected_components(doc_ids, fingerprints, 4)


@pytest.mark.parametrize(
    ("radius", "usual_cell"), [(4, 256), (4, 1e-4), (0, 256), (7, 256)]
)
def test_grouping_is_exact_with_chains_skewed_cells_and_many_duplicates(
    spark, monkeypatch, tiny_limits, radius, usual_cell
):
    monkeypatch.setattr(pivots, "USUAL_CELL", usual_cell)
    monkeypatch.setattr(pivots, "SLICE_ROWS", 16)
    monkeypatch.setattr(pivots, "PAIRS_IN_MEMORY", 500)
    monkeypatch.setattr(pivots, "ROWS_IN_MEMORY", 1)
    rng = random.Random(radius)

    def flip_random_bits(value, n_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randint(0, 7), 40) for _ in range(500)
    ] + [fingerprints[1]] * 400
    fingerprints += [
        flip_random_bits(value, radius + index % 2)
        for index, value in enumerate(fingerprints[2:200])
    ]
    for _ in range(60):
        fingerprints.append(flip_random_bits(fingerprints[-1], radius))
    doc_ids = rng.sample(range(10**6), len(fingerprints))
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_local_df(
        spark, zip(doc_ids, signed_fingerprints), "doc_id long, fingerprint long"
    )
    grouped_df = simhash.group_fingerprints(
        fingerprints_df.selectExpr("struct(doc_id) AS key", "fingerprint"), radius
    )
    assert dict(
        grouped_df.select("key.doc_id", "first.doc_id").collect()
    ) == reference_connected_components(doc_ids, fingerprints, radius)


def test_pivot_filter_prunes_exactly_the_pairs_with_lower_bound_above_radius():
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(2**64, size=300, dtype=np.uint64)
    fingerprints = np.r_[
        fingerprints,
        fingerprints
        ^ np.bitwise_and.reduce(rng.integers(2**64, size=(4, 300), dtype=np.uint64)),
    ]
    distances = pivots.compute_pivot_distances(fingerprints)
    groups = np.zeros(600, np.int64)
    candidate_pairs = [
        sorted(pair)
        for batch in pivots.find_candidate_pairs(distances, groups, groups, 4)
        for pair in zip(*batch)
    ]
    expected = np.argwhere(
        np.triu(np.abs(distances[:, None] - distances).max(axis=2) <= 4, 1)
    )
    assert (
        sorted(candidate_pairs) == expected.tolist()
        and 100 < len(candidate_pairs) <= 300
    )


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(-(10**9), 10**9), 900)
    path, star = nodes[:600], nodes[600:]
    edges = [*zip(path, path[1:]), *((star[0], leaf) for leaf in star[1:])]
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges], components.EDGE_SCHEMA
    )
    expected = dict.fromkeys(path, min(path)) | dict.fromkeys(star, min(star))
    assert dict(components.connected_components(edges_df).collect()) == expected


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 900) for seed in range(3))
    rows = [
        (5, text_a, "a"),
        (2, text_a + " end", "a"),
        (2, text_a + " end", "b"),
        (None, text_a, "a"),
        (5, text_b, "a"),
    ]
    rows += [(None, text_c, "a"), (None, text_c, "a"), (9, None, "a"), (8, " ", None)]
    deduplicated = simhash.drop_near_duplicates(
        make_documents_df(spark, rows)
    ).collect()
    assert sorted(map(tuple, deduplicated), key=repr) == sorted(
        [rows[1], rows[4], rows[5], rows[8]], key=repr
    )
