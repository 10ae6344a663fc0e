"""Tests that compare greedy string tiling, standalone and after the seed join, with a brute-force reference."""

import random
import re

import numpy as np
import pytest

from loanloom.execution import create_local_df
from loanloom.llm import decontamination, queries
from loanloom.llm.tiling import greedy_string_tiling
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)


def brute_force_tiles(item, text, min_words):
    item, text, tiles = list(item), list(text), []

    def match_length(i, j):
        length = 0
        while (
            i + length < len(item)
            and j + length < len(text)
            and item[i + length] == text[j + length]
        ):
            length += 1
        return length

    while item and text:
        length, i, j = max(
            (match_length(i, j), -i, -j)
            for i in range(len(item))
            for j in range(len(text))
        )
        if length < min_words:
            break
        item[-i : length - i], text[-j : length - j] = [-1] * length, [-2] * length
        tiles.append((-i, -j, length))
    return tiles


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def make_benchmark_df(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


def test_tiling_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(300):
        item, text = (
            rng.integers(1, rng.integers(2, 6), rng.integers(0, 40), np.uint64)
            for _ in range(2)
        )
        min_words = int(rng.integers(1, 5))
        assert greedy_string_tiling(item, text, min_words) == brute_force_tiles(
            item.tolist(), text.tolist(), min_words
        )


def test_hash_collisions_produce_no_tiles():
    # A Thue-Morse sequence and its complement have equal polynomial hashes modulo 2**64.
    item = np.bitwise_count(np.arange(2_048, dtype=np.uint64)).astype(np.uint64) % 2
    assert greedy_string_tiling(item, 1 - item, 2_048) == []


@pytest.mark.parametrize("large", [False, True])
def test_overlaps_match_all_pairs_tiling(spark, monkeypatch, request, large):
    if large:
        request.getfixturevalue("tiny_limits")
        monkeypatch.setattr(decontamination, "TEMPLATE_ITEMS", 2)
        monkeypatch.setattr(decontamination, "MAX_FILTER_BYTES", 64)
    rng = random.Random(1)

    def make_random_text(n_words):
        return " ".join(rng.choices("abcde", k=n_words))

    items = [
        "which of these is true " + make_random_text(rng.randint(0, 14))
        for _ in range(40)
    ]
    texts = [
        make_random_text(rng.randint(0, 90))
        + rng.choice(["", " which of these is true"])
        for _ in range(50)
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = brute_force_tiles(words(item), words(text), 4)
            if (
                sum(length for *_, length in tiles) / len(words(item))
                >= decontamination.MIN_COVERAGE
            ):
                expected[doc_id, item_id] = tiles
    actual = decontamination.find_overlaps(
        make_documents_df(spark, texts), make_benchmark_df(spark, enumerate(items))
    ).collect()
    assert {
        (row.key.doc_id, row.item_id): list(map(tuple, row.tiles)) for row in actual
    } == expected
    assert len(expected) > 100


def test_flags_reordered_and_edited_items_but_not_short_quotes(spark):
    item = generate_text("item", 45)
    sentences = item.split(".")
    edited_words = words(item)
    edited_words[10] = edited_words[30] = "changed"
    texts = [
        f"{generate_text(0, 60_000)} {item.upper()} {generate_text(1, 50)}",
        " and then, ".join(reversed(sentences)),
        "—".join(edited_words),
        f"{generate_text(2, 100)} {sentences[0]} {sentences[0]} {sentences[0]} {sentences[0]}",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_documents_df(spark, texts)
    items_df = make_benchmark_df(
        spark,
        [
            (7, item),
            (7, item),
            (8, None),
            (9, "one"),
            (None, generate_text("other", 20)),
        ],
    )
    overlaps_df = decontamination.find_overlaps(docs_df, items_df)
    flagged = collect_by_doc_id(
        decontamination.flag_contaminated(docs_df, overlaps_df).filter("contaminated")
    )
    actual = {
        key: (row.item_id, row.n_items, row.n_tiles, row.coverage)
        for key, row in flagged.items()
    }
    assert actual == {0: (7, 1, 1, 1.0), 1: (7, 1, 5, 1.0), 2: (7, 1, 3, 43 / 45)}
    assert set(
        collect_by_doc_id(decontamination.drop_contaminated(docs_df, overlaps_df))
    ) == set(range(3, len(texts)))


def test_report_flags_documents_containing_a_benchmark_item(spark, data_dir):
    items = [
        " ".join(words(row["text"])) for row in read_parquet_rows(data_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(words(row["text"]))
        for row in read_parquet_rows(data_dir)
    }
    flagged = {
        key: row.contaminated
        for key, row in collect_by_doc_id(
            queries.benchmark_contamination(spark, data_dir)
        ).items()
    }
    assert flagged == {
        key: any(item in text for item in items) for key, text in texts.items()
    }
    assert any(flagged.values())


def test_contaminated_duplicates_are_tiled_once_and_all_dropped(spark):
    item = generate_text("item", 30)
    docs_df = make_documents_df(
        spark, [(1, f"{item} {item}", "web")] * 500 + [(1, generate_text(0, 30), "web")]
    )
    overlaps_df = decontamination.find_overlaps(
        docs_df, make_benchmark_df(spark, [(7, item)])
    )
    assert [list(map(tuple, row.tiles)) for row in overlaps_df.collect()] == [
        [(0, 0, 30)]
    ]
    assert [
        row.text
        for row in decontamination.drop_contaminated(docs_df, overlaps_df).collect()
    ] == [generate_text(0, 30)]


def test_empty_benchmark_produces_no_overlaps(spark):
    assert decontamination.find_overlaps(
        make_documents_df(spark, [generate_text(0, 30)]), make_benchmark_df(spark, [])
    ).isEmpty()
