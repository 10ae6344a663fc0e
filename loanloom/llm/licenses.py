"""Detect licences and rights statements using ordered signature rules, in a single scan without a shuffle.

Text is normalised and tokenised so that matching ignores case, punctuation, line breaks and comment markers. A rule
runs only if the text contains all its keywords, so most texts skip every rule. Overlapping detections, such as "general
public license" within "GNU Lesser General Public License, version 2.1", are resolved by priority and containment.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.documents import with_struct_fields
from loanloom.llm.license_rules import RULES, TOP_PRIORITY, Rule
from loanloom.llm.text_blocks import map_text_blocks

# Words are runs of ASCII letters, digits and any non-ASCII characters. Only A-Z are lowercased.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()


class Detection(NamedTuple):
    """A match over the zero-based word span ``[start, end)``. ``rule`` is the index of the matching rule."""

    start: int
    end: int
    rule: int
    label: str
    priority: int
    suppressed: bool = False


_DETECTION_TYPE = pa.struct(
    zip(
        Detection._fields,
        [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.bool_()],
        strict=True,
    )
)
_SCAN_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("detections", pa.list_(_DETECTION_TYPE))]
)


def suppress_overlaps(detections: Sequence[Detection]) -> list[Detection]:
    """Return all detections sorted by position, flagging those suppressed by another detection.

    Detections are processed by descending priority, then descending length, then rule order. A detection is suppressed
    if an unsuppressed detection either contains it, or overlaps it and has a higher priority.
    """
    n_words = max((detection.end for detection in detections), default=0)
    max_priority = np.zeros(n_words, np.int64)
    max_end = np.zeros(n_words, np.int64)
    resolved = []
    for detection in sorted(
        detections, key=lambda d: (-d.priority, d.start - d.end, d.rule)
    ):
        span = slice(detection.start, detection.end)
        is_suppressed = bool(
            max_end[detection.start] >= detection.end
            or max_priority[span].max() > detection.priority
        )
        if not is_suppressed:
            max_priority[span], max_end[span] = detection.priority, np.maximum(
                max_end[span], detection.end
            )
        resolved.append(detection._replace(suppressed=is_suppressed))
    return sorted(resolved)


class LicenseScanner:
    """Matches text against licence rules, indexed by their first keyword for prefiltering."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._gates = defaultdict(list)
        for index, rule in enumerate(rules):
            first_keyword, *other_keywords = rule.keywords.encode().split()
            self._gates[first_keyword].append((index, frozenset(other_keywords)))

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count and detections for a text."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        keyword_hits = self._gates.keys() & words
        if not keyword_hits:
            return len(words), []
        vocabulary = set(words)
        normalized_text = b" ".join([b"", *words, b""])
        space_offsets = np.flatnonzero(
            np.frombuffer(normalized_text, np.uint8) == ord(" ")
        )
        detections = []
        for index in (
            i
            for keyword in keyword_hits
            for i, required in self._gates[keyword]
            if required <= vocabulary
        ):
            rule = self._rules[index]
            for match in re.finditer(
                f" (?:{rule.pattern})(?= )".encode(), normalized_text
            ):
                start, end = space_offsets.searchsorted(match.span()).tolist()
                detections.append(
                    Detection(start, end, index, rule.label, rule.priority)
                )
        return len(words), suppress_overlaps(detections)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, all ``detections`` and a summary of the unsuppressed detections to each document.

    The summary columns are ``licenses`` (sorted distinct labels) and ``confidence`` (highest priority divided by
    ``TOP_PRIORITY``). Texts with no detections, including null and empty texts, get empty arrays and confidence 0.
    """
    scanner = LicenseScanner(rules)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(scanner.scan, texts.cast(pa.binary()).to_pylist()), _SCAN_RESULT_TYPE
        )

    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    summary_columns = {
        "licenses": F.array_sort(F.array_distinct(unsuppressed["label"])),
        "confidence": F.coalesce(F.array_max(unsuppressed["priority"]), F.lit(0))
        / TOP_PRIORITY,
    }
    return with_struct_fields(
        docs, map_text_blocks(scan_batch, _SCAN_RESULT_TYPE)
    ).withColumns(summary_columns)
