"""Test the quality rules against a pure-Python reference and verify the cleaned text."""

import re
from collections import Counter, defaultdict

import pytest

from loanloom.llm import queries
from loanloom.llm.line_frequency import (
    QualityThresholds,
    clean_documents,
    evaluate_quality_rules,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    split_words,
    read_parquet_rows,
)


def reference_text_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_dup_lines = sum(line in lines[:index] for index, line in enumerate(lines))
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_dup_lines,
        len(repeated_positions),
    )


def normalise_line(line):
    return re.sub("[0-9]", "0", " ".join(split_words(line)).lower())


@pytest.mark.parametrize("large", [False, True])
def test_quality_rule_verdicts_match_reference(spark, folder_with, request, large):
    if large:
        request.getfixturevalue("tiny_limits")
    banner = generate_text("banner", 300)
    corpus_dir = folder_with(
        *(
            f"{banner}\nPage {seed}  of 99\n{generate_text(seed, seed * 3)}"
            for seed in range(10, 50)
        )
    )
    rows = [
        (row["doc_id"], row["text"] or "", row["source"])
        for row in read_parquet_rows(corpus_dir)
    ]
    texts_by_line = defaultdict(set)
    for _, text, source in rows:
        for line in text.split("\n"):
            texts_by_line[source, normalise_line(line)].add(text)
    actual = collect_by_doc_id(queries.quality_rule_verdicts(spark, corpus_dir))
    n_too_short = 0
    for doc_id, text, source in rows:
        n_words, *_, n_repeat_words = expected = reference_text_metrics(text)
        removed_lines = [
            line
            for line in filter(split_words, text.split("\n"))
            if len(texts_by_line[source, normalise_line(line)]) > 3
        ]
        n_remaining_words = n_words - len(split_words("\n".join(removed_lines)))
        fails_rules = n_words < 50 or 100 * n_repeat_words > 50 * n_words
        too_short_after_cleaning = bool(removed_lines) and (
            n_remaining_words < 20 or n_remaining_words < 0.2 * n_words
        )
        n_too_short += too_short_after_cleaning and not fails_rules
        assert tuple(actual[doc_id]) == (
            doc_id,
            *expected,
            fails_rules,
            not fails_rules and not too_short_after_cleaning,
            len(removed_lines),
            n_remaining_words,
        )
    assert n_too_short > 5


def test_boilerplate_lines_are_removed_per_host(spark):
    bodies = [generate_text(seed, 60) for seed in range(6)]
    rows = [
        (index, f"HOME | ÜBER uns\n\n{body}\n© {2000 + index}\r", "a")
        for index, body in enumerate(bodies)
    ]
    rows += [
        (10, f"Home | über  uns\n{bodies[0]}", "b"),
        *((20 + index, generate_text("copied", 60), "a") for index in range(9)),
    ]
    docs = make_documents_df(spark, rows)
    cleaned = {
        doc_id: row.text
        for doc_id, row in collect_by_doc_id(clean_documents(docs, "source")).items()
    }
    assert cleaned == {
        doc_id: f"\n{bodies[doc_id]}" if doc_id < 10 else text
        for doc_id, text, _ in rows
    }
    lenient_df = clean_documents(docs, "source", QualityThresholds(max_documents=6))
    assert sorted(map(tuple, lenient_df.collect())) == rows


def test_line_frequency_threshold_is_independent_of_host_size(spark):
    frequent_passage = generate_text("passage", 108)
    allowed_passage = generate_text("allowed", 108)
    texts = [
        f"{frequent_passage if seed < 10 else allowed_passage}\n{generate_text(seed, 9)}"
        for seed in range(13)
    ]
    docs = make_documents_df(
        spark, texts + [generate_text(seed, 9) for seed in range(13, 12_000)]
    )
    actual = collect_by_doc_id(
        evaluate_quality_rules(docs, "source")
        .select("key.doc_id", "removed_lines", "kept")
        .filter("doc_id < 13")
    )
    assert [tuple(actual[doc_id])[1:] for doc_id in range(13)] == [
        ([0, 1, 2, 3], False)
    ] * 10 + [([], True)] * 3
