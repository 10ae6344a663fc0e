"""Check the nearest-neighbor join and the synthetic samplers against brute-force results."""

import numpy as np
import pytest

from loanloom.execution import create_local_df
from loanloom.operators import neighbors, synthetic
from loanloom.plans import sampling as plans
from loanloom.plans.common import ROLES, read_loans
from loanloom.sources.storage import read_published
from tests.support import SYNTHETIC_ROLES, to_pandas, make_synthetic_loans

FEATURES = list(ROLES.numerical)


def pairwise_distances(points):
    distances = np.sqrt(sum((column[:, None] - column) ** 2 for column in points.T))
    np.fill_diagonal(distances, np.inf)
    return distances


def make_point_cloud(shape):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(900, 4)) * [1, 1, 0.01, 0]
    if shape == "heaped":
        points[:300], points[-1] = points[0], 1e6
    return {"lattice": points.round(), "tiny": points[:3]}.get(shape, points)


@pytest.mark.parametrize("points_per_cell", [15, 300])
@pytest.mark.parametrize("shape", ["smooth", "heaped", "lattice", "tiny"])
def test_nearest_neighbors_are_exact_across_cells(
    spark, monkeypatch, shape, points_per_cell
):
    monkeypatch.setattr(neighbors, "POINTS_PER_CELL", points_per_cell)
    points = make_point_cloud(shape)
    points_df = create_local_df(
        spark, enumerate(points.tolist()), "point_id bigint, coordinates array<double>"
    )
    actual = dict(
        neighbors.nearest_neighbors(
            points_df, len(points), 5, "point_id % 4 <> 1"
        ).collect()
    )
    assert sorted(actual) == [index for index in range(len(points)) if index % 4 != 1]
    distances = pairwise_distances(points)
    for index, neighbor_ids in actual.items():
        assert len(set(neighbor_ids)) == min(5, len(points) - 1)
        assert distances[index, neighbor_ids] == pytest.approx(
            np.sort(distances[index])[: len(neighbor_ids)]
        )


def test_duplicate_points_are_distributed_across_cells():
    points = make_point_cloud("heaped")
    ids = np.arange(len(points))
    assert (
        np.bincount(neighbors.KdTree(ids, points, 4).cell_of(ids, points)).max() <= 57
    )


@pytest.fixture
def usable(spark, folder):
    loans = to_pandas(
        read_loans(spark, folder, "train").where("default_flag IN (0, 1)")
    ).set_index("loan_id")
    return loans[np.isfinite(loans[FEATURES]).all(axis=1)]


def scale_by_range(rows, reference):
    return (
        rows[FEATURES]
        / (reference[FEATURES].max() - reference[FEATURES].min()).replace(0, np.inf)
    ).to_numpy()


def assert_between_near_neighbours(rows, valid_loans):
    minority = valid_loans[valid_loans.default_flag == 1]
    source, neighbor = (
        minority.index.get_indexer(rows[name])
        for name in ("source_loan_id", "neighbor_loan_id")
    )
    assert (
        min(source.min(), neighbor.min()) >= 0
        and (rows.default_flag == 1).all()
        and rows.gap.between(0, 1).all()
    )
    distances = pairwise_distances(scale_by_range(minority, valid_loans))
    assert (
        distances[source, neighbor] <= np.sort(distances, axis=1)[source, 4] + 1e-12
    ).all()
    start = minority[FEATURES].to_numpy()[source]
    end = minority[FEATURES].to_numpy()[neighbor]
    np.testing.assert_allclose(
        rows[FEATURES], start + rows.gap.to_numpy()[:, None] * (end - start)
    )


def test_smote_balances_classes_exactly(spark, folder, usable, tmp_path):
    rows = to_pandas(plans.smote_oversample(spark, folder, str(tmp_path)))
    assert rows.synthetic_id.is_unique and abs(rows.gap.mean() - 0.5) < 1 / np.sqrt(
        len(rows)
    )
    assert_between_near_neighbours(rows, usable)
    balanced = to_pandas(read_published(spark, f"{tmp_path}/balanced_loans"))
    assert (
        balanced.default_flag.value_counts().tolist()
        == [(usable.default_flag == 0).sum()] * 2
    )


def test_adasyn_samples_in_proportion_to_majority_neighbors(spark, data_dir):
    loans = to_pandas(
        read_loans(spark, data_dir, "train").where("default_flag IN (0, 1)")
    ).set_index("loan_id")
    usable = loans[np.isfinite(loans[FEATURES]).all(axis=1)]
    rows = to_pandas(plans.adasyn_oversample(spark, data_dir))
    assert rows.synthetic_id.is_unique
    assert_between_near_neighbours(rows, usable)
    labels = usable.default_flag.to_numpy()
    n_majority = (
        labels[
            pairwise_distances(scale_by_range(usable, usable))[labels == 1].argsort(
                axis=1
            )[:, :5]
        ]
        == 0
    ).sum(axis=1)
    counts = rows.source_loan_id.value_counts().reindex(
        usable.index[labels == 1], fill_value=0
    )
    assert (
        counts.tolist()
        == np.rint(
            n_majority * (len(labels) - 2 * labels.sum()) / n_majority.sum()
        ).tolist()
    )


def test_smote_enn_keeps_rows_with_same_label_neighbors(
    spark, folder, usable, tmp_path
):
    rows = to_pandas(plans.smote_enn_resample(spark, folder, str(tmp_path)))
    assert rows.sample_id.is_unique and sorted(
        rows[rows.gap.isna()].source_loan_id
    ) == sorted(usable.index)
    assert_between_near_neighbours(rows[rows.gap.notna()], usable)
    distances = pairwise_distances(scale_by_range(rows, usable))
    labels = rows.default_flag.to_numpy()
    same_label = labels[:, None] == labels
    margin = (
        np.where(same_label, np.inf, distances).min(axis=1)
        - np.sort(np.where(same_label, distances, np.inf), axis=1)[:, 2]
    )
    assert rows.kept[margin > 1e-12].all() and not rows.kept[margin < -1e-12].any()
    assert (
        read_published(spark, f"{tmp_path}/resampled_loans").count() == rows.kept.sum()
    )


def test_synthetic_loans_do_not_depend_on_row_order(spark):
    loans = make_synthetic_loans(spark, 200)
    first, second = (
        sorted(synthetic.smote(df, SYNTHETIC_ROLES).collect())
        for df in (loans, loans.orderBy("c").repartition(3))
    )
    assert first == second


@pytest.mark.parametrize(
    "method", [synthetic.smote, synthetic.adasyn, synthetic.smote_enn]
)
def test_single_minority_loan_is_not_oversampled(spark, method):
    assert (
        method(
            make_synthetic_loans(spark, 10, default_share=0.1), SYNTHETIC_ROLES
        ).count()
        == 10
    )
