"""Test PII detection against Python regexes and disclosure against hand-computed scores. All PII is synthetic."""

import hashlib
import math
import operator
import random
import re
from collections import Counter
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F

from loanloom.execution import create_local_df, checkpoint_with_stats
from loanloom.llm import personal_data, queries
from loanloom.llm.personal_data import (
    RedactionPolicy,
    _bloom_prefilter,
    measure_disclosure,
    redact_personal_data,
)
from loanloom.llm.spans import exclusive_scan
from loanloom.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import spy_on

MIN_TWO_TEXTS_POLICY = RedactionPolicy(min_texts=2)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def test_base_spans_match_reference_detectors(spark, folder_with):
    rng = random.Random(0)
    fragments = [
        *"..@@+- (😀é\na",
        "255",
        "256",
        "007",
        "1.2",
        ".9.",
        "8.8.8",
        "4111",
        "x.org",
        "+44 20",
    ]
    fragments.append("4111111111111111")
    texts = ["".join(rng.choices(fragments, k=70)) for _ in range(400)]
    long_texts = (
        "1 " * 50_000,
        "a@b" + ".c" * 20_000,
        "😀 10.0.0.1;" * 3_000,
        "9" * 400 + ".1.1.1",
    )
    corpus_dir = folder_with(*texts, *long_texts, "a@b.c_d@e.f")
    actual = collect_by_doc_id(queries.personal_data_findings(spark, corpus_dir))
    for document in read_parquet_rows(corpus_dir):
        spans = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
            for match in re.finditer(pattern, document["text"] or "")
            if is_valid(match[0])
        ]
        formatted_spans, row = [":".join(map(str, span)) for span in spans], actual[
            document["doc_id"]
        ]
        assert [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in REFERENCE_DETECTORS
        ] == formatted_spans
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
    assert all(
        sum(row[f"n_{kind}"] > 0 for row in actual.values()) > 20
        for kind in REFERENCE_DETECTORS
    )


@pytest.fixture
def letters(spark):
    texts = [
        "Write to Quillon Marbeck at qm@post.invalid today."
        + " And so on." * 20
        + " Signed, MARBECK",
        "Please write to QM@post.invalid, that is Quillon Marbeck.",
        "Zebedee is at once@post.invalid today.",
        "Zebedee is at once@post.invalid today.",
    ]
    return make_documents_df(
        spark, texts + [f"Write to the market at {hour} today." for hour in range(96)]
    )


def test_disclosure_matches_hand_computed_scores(letters):
    disclosure_rows = measure_disclosure(letters, MIN_TWO_TEXTS_POLICY).collect()
    actual = {
        row.term: (row.n_together, row.n_term, row.disclosure)
        for row in disclosure_rows
    }
    common_term_stats = (
        2,
        98,
        pytest.approx(math.log((2 / 98) / (2 / 100)) / -math.log(2 / 100)),
    )
    identifying_terms = dict.fromkeys(["quillon", "qui*", "marbeck", "qm"], (2, 2, 1.0))
    domain_terms = dict.fromkeys(
        ["post", "pos*", "invalid", "inv*"],
        (2, 4, pytest.approx(math.log(25) / math.log(50))),
    )
    assert actual == identifying_terms | domain_terms | dict.fromkeys(
        ["write", "wri*", "to", "mar*"], common_term_stats
    )


@pytest.mark.parametrize("broadcast_rows", [200_000, 0])
def test_identifying_terms_are_generalised_or_removed(
    letters, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("loanloom.execution.MAX_PINNED_ROWS", broadcast_rows)
    before = collect_by_doc_id(letters)
    after = collect_by_doc_id(redact_personal_data(letters, MIN_TWO_TEXTS_POLICY))
    assert (
        after[0].text
        == "Write to [REMOVED] mar* at [EMAIL] today."
        + " And so on." * 20
        + " Signed, mar*"
    )
    assert after[1].text == "Please write to [EMAIL], that is [REMOVED] mar*."
    assert after[2].text == "Zebedee is at [EMAIL] today."
    assert all(after[doc_id] == before[doc_id] for doc_id in range(4, 100))


def test_default_policy_redacts_rare_name_seen_with_single_email(letters):
    before = collect_by_doc_id(letters)
    after = collect_by_doc_id(redact_personal_data(letters))
    assert after[2].text == "[REMOVED] [REMOVED] at [EMAIL] today."
    assert all(after[doc_id] == before[doc_id] for doc_id in range(4, 100))


def test_name_is_redacted_regardless_of_distance_from_email(spark):
    # The names and addresses are synthetic.
    filler = " And so on." * 30
    expected_by_text = {
        f"Quillon{filler} qm@post.invalid": f"[REMOVED]{filler} [EMAIL]",
        "Zebedee on zz@post.invalid": "[REMOVED] on [EMAIL]",
        f"zz@post.invalid{filler} Zebedee": f"[EMAIL]{filler} [REMOVED]",
    }
    docs = make_documents_df(
        spark, [*expected_by_text, *(f"{filler} {index}" for index in range(97))]
    )
    disclosure_df = (
        measure_disclosure(docs)
        .filter("term = 'zebedee'")
        .select("n_together", "n_term", "disclosure")
    )
    assert list(map(tuple, disclosure_df.collect())) == [(2, 2, 1.0)]
    redacted = collect_by_doc_id(redact_personal_data(docs))
    assert [redacted[doc_id].text for doc_id in range(3)] == list(
        expected_by_text.values()
    )


def test_redaction_matches_brute_force_pair_scoring(spark, tiny_limits):
    # The addresses are synthetic.
    rng = random.Random(0)
    address_pool = [f"u{int(rng.paretovariate(0.4))}@post.invalid" for _ in range(500)]
    rows = [
        (generate_text(seed, 40), rng.sample(address_pool, rng.choice([0, 0, 1, 4])))
        for seed in range(200)
    ]
    rows += rows[:20] * 2
    texts = [" ".join([body, *addresses]) for body, addresses in rows]
    words = [set(re.findall(r"\w+", text.lower())) for text in texts]
    terms = [
        doc_words | {word[:3] + "*" for word in doc_words if len(word) > 3}
        for doc_words in words
    ]
    doc_counts = Counter()
    cooccurrence_counts = Counter()
    for (_, addresses), doc_terms in zip(rows, terms):
        doc_counts.update({*addresses, *doc_terms})
        cooccurrence_counts.update(product(set(addresses), doc_terms))

    def build_expected_text(body, addresses):
        def is_identifying(term):
            probabilities = (
                (
                    cooccurrence_counts[address, term] / doc_counts[term],
                    doc_counts[address] / len(rows),
                )
                for address in addresses
            )
            return any(
                math.log(posterior / prior) / -math.log(prior) > 0.8
                for posterior, prior in probabilities
            )

        def redact_word(match):
            word = match[0].lower()
            if not is_identifying(word):
                return match[0]
            return (
                word[:3] + "*"
                if len(word) > 3 and not is_identifying(word[:3] + "*")
                else "[REMOVED]"
            )

        return re.sub(r"\w+", redact_word, body) + " [EMAIL]" * len(addresses)

    redacted = collect_by_doc_id(redact_personal_data(make_documents_df(spark, texts)))
    assert [redacted[doc_id].text for doc_id in range(len(rows))] == [
        build_expected_text(*row) for row in rows
    ]


def test_redacts_overlapping_and_embedded_pii_and_preserves_other_text(spark):
    expected_by_text = {
        "😀 root@10.0.0.1 é": "😀 [EMAIL] é",
        "card 4111 1111 1111 1111 12 29 ok": "card [EMBEDDED_CARD] 12 29 ok",
        "5500005555555559": "[CARD]",
        "+1 (202) 555-0147,192.0.2.7": "[PHONE],[IP]",
        "order 4111111111111112 of version 1.2.3.400": "order 4111111111111112 of version 1.2.3.400",
    }
    redacted = collect_by_doc_id(
        redact_personal_data(
            make_documents_df(spark, [*expected_by_text, *EDGE_CASE_TEXTS]),
            MIN_TWO_TEXTS_POLICY,
        )
    )
    assert [redacted[doc_id].text for doc_id in sorted(redacted)] == [
        *expected_by_text.values(),
        *EDGE_CASE_TEXTS,
    ]


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    occurrences_df = spark.range(40_000).selectExpr("'w' || id % 20000 AS term")
    candidates_df = checkpoint_with_stats(
        spark.range(1_000).selectExpr("'w' || id AS term")
    )
    filtered_counts = Counter(
        row.term for row in _bloom_prefilter(occurrences_df, candidates_df).collect()
    )
    assert [filtered_counts[f"w{index}"] for index in range(1_000)] == [
        2
    ] * 1_000 and len(filtered_counts) < 1_400


def test_only_potentially_identifying_terms_are_counted_and_aggregated(
    spark, monkeypatch
):
    # The names and addresses are synthetic.
    texts = [f"Dear n{number} at u{number}@post.invalid" for number in range(20)]
    texts += [
        "Quillon 192.0.2.7",
        "192.0.2.7 Quillon",
        *(generate_text(seed, 5) for seed in range(78)),
    ]
    count_terms_calls, disclosure_calls = (
        spy_on(monkeypatch, personal_data, name)
        for name in ("_count_terms", "_disclosure")
    )
    redacted = collect_by_doc_id(redact_personal_data(make_documents_df(spark, texts)))
    assert (redacted[3].text, redacted[20].text) == (
        "Dear [REMOVED] at [EMAIL]",
        "[REMOVED] [IP]",
    )
    assert {row.term for row in disclosure_calls[0][0].collect()} == {
        "quillon",
        "qui*",
        "192",
        "0",
        "2",
        "7",
    }
    candidate_terms = {row.term for row in count_terms_calls[0][1].collect()}
    assert {"n3", "quillon"} <= candidate_terms and not {
        "dear",
        "dea*",
        "at",
        "post",
        "invalid",
    } & candidate_terms


def test_documents_without_entities_bypass_shuffle_join(letters, monkeypatch):
    monkeypatch.setattr("loanloom.execution.MAX_PINNED_ROWS", 2)
    join_calls = spy_on(monkeypatch, joins, "salted_join")
    assert redact_personal_data(letters).count() == 100
    shuffled_ids = set(collect_by_doc_id(join_calls[-1][0]))
    assert {0, 1, 2, 3} <= shuffled_ids and len(shuffled_ids) < 10


@pytest.mark.parametrize("broadcast_rows", [200_000, 0])
def test_preserves_rows_with_null_ids_duplicate_ids_and_edge_case_texts(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("loanloom.execution.MAX_PINNED_ROWS", broadcast_rows)
    # The names and addresses are synthetic.
    cases = [
        *[(1, "Quillon at qm@post.invalid", "[REMOVED] at [EMAIL]")] * 2,
        (1, "at home", "at home"),
        (None, "Zebedee at 192.0.2.7", "[REMOVED] at [IP]"),
        (2, "at 8.8.8.8", "at [IP]"),
        *((None, text, text) for text in EDGE_CASE_TEXTS),
        *[(3, "at 8", "at 8")] * 60,
    ]
    redacted_df = redact_personal_data(
        make_documents_df(spark, [(doc_id, text, None) for doc_id, text, _ in cases])
    )
    assert Counter(map(tuple, redacted_df.collect())) == Counter(
        (doc_id, text, None) for doc_id, _, text in cases
    )


def test_exclusive_scan_across_block_boundaries(spark):
    arrays = [
        [(7 * index) % 11 for index in range(length)]
        for length in (0, 1, 255, 256, 257, 1_024)
    ]
    df = create_local_df(spark, [[values] for values in arrays], "values array<int>")
    actual = df.select(exclusive_scan(F.col("values"), operator.add)).collect()
    assert [row[0] for row in actual] == [
        list(accumulate(values, initial=0))[:-1] for values in arrays
    ]
