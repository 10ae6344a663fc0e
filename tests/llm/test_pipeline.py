"""End-to-end pipeline tests that validate each stage against the previous stage's published output."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from loanloom.sources.storage import read_published
from tests.llm.corpus import read_parquet_rows
from tests.llm.test_decontamination import words
from tests.llm.test_personal_data import REFERENCE_DETECTORS
from tests.llm.test_simhash import reference_simhash, reference_connected_components


@pytest.fixture(scope="module")
def tables(spark, data_dir, tmp_path_factory):
    """Run the pipeline and return the input rows followed by each stage's output rows."""
    output_dir = str(tmp_path_factory.mktemp("corpus"))
    corpus_pipeline.run(spark, data_dir, output_dir)
    stage_outputs = [
        read_published(spark, f"{output_dir}/{name}").toArrow().to_pylist()
        for name, _ in corpus_pipeline.STAGES
    ]
    return [read_parquet_rows(data_dir), *stage_outputs]


def index_by_doc_id(rows):
    return {row["doc_id"]: row for row in rows}


def test_filter_stages_leave_retained_rows_unchanged(tables):
    for before, after in zip(tables, tables[1:4]):
        assert index_by_doc_id(after) == {
            doc_id: index_by_doc_id(before)[doc_id] for doc_id in index_by_doc_id(after)
        }
        assert len(index_by_doc_id(after)) == len(after) < len(before)


def test_quality_filter_drops_low_quality_and_keeps_high_quality_documents(
    tables, data_dir
):
    retained_by_id = index_by_doc_id(tables[1])
    confusion_matrix = Counter(
        (row["quality"], row["doc_id"] in retained_by_id)
        for row in read_parquet_rows(data_dir, "labels")
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )


def test_deduplication_keeps_lowest_doc_id_per_group(tables):
    component_ids = reference_connected_components(
        list(index_by_doc_id(tables[1])),
        [reference_simhash(row["text"]) for row in tables[1]],
        4,
    )
    assert set(index_by_doc_id(tables[2])) == set(component_ids.values())


def test_decontamination_removes_exactly_the_contaminated_documents(tables, data_dir):
    benchmark_items = [
        " ".join(words(row["text"])) for row in read_parquet_rows(data_dir, "benchmark")
    ]
    texts = {row["doc_id"]: " ".join(words(row["text"])) for row in tables[2]}
    assert set(index_by_doc_id(tables[3])) == {
        doc_id
        for doc_id, text in texts.items()
        if not any(item in text for item in benchmark_items)
    }


def test_redaction_changes_only_documents_with_personal_data(tables):
    def has_personal_data(text):
        return any(
            is_valid(match[0])
            for pattern, is_valid in REFERENCE_DETECTORS.values()
            for match in re.finditer(pattern, text)
        )

    before = index_by_doc_id(tables[3])
    after = index_by_doc_id(tables[4])
    changed_ids = {doc_id for doc_id in before if before[doc_id] != after[doc_id]}
    assert (
        changed_ids
        == {doc_id for doc_id, row in before.items() if has_personal_data(row["text"])}
        != set()
    )
    assert all(
        row["n_chars"] == len(row["text"]) and not has_personal_data(row["text"])
        for row in after.values()
    )


def test_mixing_samples_whole_redacted_documents_at_target_weights(tables):
    redacted = index_by_doc_id(tables[4])
    size_by_source = Counter()
    for row in tables[5]:
        assert redacted[row["doc_id"]].items() <= row.items()
        size_by_source[row["source"]] += row["size"]
    sizes_by_weight = [
        [size_by_source[source] for source in sorted(size_by_source)[offset::3]]
        for offset in range(3)
    ]
    means = [sum(sizes) / len(sizes) for sizes in sizes_by_weight]
    assert [mean / means[0] for mean in means] == pytest.approx([1, 2, 3], rel=0.1)
