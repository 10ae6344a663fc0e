"""Tests for the licence scanner: base phrase matching, real notices, the keyword prefilter and overlap suppression."""

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loanloom.llm import queries
from loanloom.llm.license_rules import RULES
from loanloom.llm.licenses import Detection, LicenseScanner, suppress_overlaps
from tests.llm.corpus import collect_by_doc_id, read_parquet_rows

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
SCANNER = LicenseScanner(RULES)


def test_base_phrase_positions_match_brute_force(spark, folder_with):
    rng = random.Random(0)
    tokens = [
        "CC",
        "by",
        "-NC",
        "GNU Lesser",
        "General\nPublic",
        "LICENSE",
        "all_rights",
        "reserved",
        "é",
        "4.0",
        "😀",
    ]
    input_dir = folder_with(
        *(
            rng.choice([" ", " * ", "\xa0 "]).join(rng.choices(tokens, k=60))
            for _ in range(200)
        )
    )
    findings = collect_by_doc_id(queries.license_findings(spark, input_dir))
    for document in read_parquet_rows(input_dir):
        lowercase_text = re.sub(
            "[A-Z]", lambda match: match[0].lower(), document["text"] or ""
        )
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
        matches = {
            start: label
            for phrase, label in LICENSE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        row = findings[document["doc_id"]]
        assert (row.n_words, row.n_base) == (len(words), len(matches))
        assert (row.first_word, row.last_word) == (
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row.base_labels == ",".join(sorted(set(matches.values())))
        assert row.labels == ",".join(
            sorted({*matches.values(), *filter(None, row.licenses.split(","))})
        )
        assert (0 < row.score <= 1) if row.labels else row.score == 0


@pytest.mark.parametrize(
    ("notice", "labels"),
    [
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["gpl-3.0"],
        ),
        ("GNU Lesser General Public License v2.1", ["lgpl-2.1"]),
        (
            "Affero General Public License as published by\n# the Free Software Foundation, version 3",
            ["agpl-3.0"],
        ),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc-4.0"]),
        ("CC BY-NC-SA", ["cc-by-nc-sa"]),
        ("Creative Commons Attribution-ShareAlike 3.0 Unported", ["cc-by-sa-3.0"]),
        ("https://creativecommons.org/licenses/by-nd/4.0/", ["cc-by-nd-4.0"]),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("// SPDX-License-Identifier: BSD-3-Clause-Clear", ["bsd-3-clause-clear"]),
        (
            "Dual: MIT License or GPLv2. All rights reserved.",
            ["gpl-2.0", "mit", "reserved"],
        ),
        ("Tous droits réservés.", ["reserved"]),
        ("Er kam mit dem General, by the public library.", []),
    ],
)
def test_keeps_most_specific_detection(notice, labels):
    _, detections = SCANNER.scan(notice.encode())
    assert (
        sorted(
            {detection.label for detection in detections if not detection.suppressed}
        )
        == labels
    )


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(data=st.data())
@pytest.mark.parametrize("part", range(20))
def test_keyword_prefilter_has_no_false_negatives(part, data):
    for rule in RULES[part::20]:
        pattern = rule.pattern.replace("[^ ]+", "x")
        assert set(rule.keywords.split()) <= set(
            data.draw(st.from_regex(pattern, fullmatch=True)).split()
        ), rule


def test_suppression_matches_pairwise_comparison():
    rng = random.Random(0)
    for _ in range(200):
        starts = [rng.randrange(20) for _ in range(8)]
        detections = [
            Detection(s, s + rng.randint(1, 6), i, "x", rng.randint(1, 3))
            for i, s in enumerate(starts)
        ]
        expected = []
        for candidate in sorted(
            detections, key=lambda d: (-d.priority, d.start - d.end, d.rule)
        ):
            is_contained = any(
                other.start <= candidate.start and candidate.end <= other.end
                for other in expected
            )
            higher_priority = [
                other for other in expected if other.priority > candidate.priority
            ]
            has_overlap = any(
                other.start < candidate.end and candidate.start < other.end
                for other in higher_priority
            )
            expected += [] if is_contained or has_overlap else [candidate]
        assert [d for d in suppress_overlaps(detections) if not d.suppressed] == sorted(
            expected
        )
