"""Tests for splits, folds and random resampling: exact sizes, randomness and independence of row order."""

import numpy as np
import pytest

from loanloom.operators import sampling
from loanloom.plans import sampling as plans
from loanloom.plans.common import read_loans
from tests.support import SYNTHETIC_ROLES, to_pandas, make_synthetic_loans

SAMPLING_METHODS = [
    sampling.stratified_split,
    sampling.stratified_folds,
    sampling.oversample,
    sampling.undersample,
]


def labelled(spark, folder, dataset):
    return (
        to_pandas(read_loans(spark, folder, dataset).where("default_flag IN (0, 1)"))
        .set_index("loan_id")
        .default_flag
    )


def test_stratified_split_is_random_and_preserves_class_proportions(spark, folder):
    split = to_pandas(plans.stratified_split(spark, folder)).sort_values("loan_id")
    assert split.loan_id.tolist() == sorted(labelled(spark, folder, None).index)
    for _, group in split.groupby("default_flag"):
        assert abs((group.split_name == "test").sum() - 0.3 * len(group)) <= 0.5
    assert abs(
        np.corrcoef(split.split_name == "test", range(len(split)))[0, 1]
    ) < 3 / np.sqrt(len(split))


def test_fold_sizes_are_balanced_within_each_class(spark, folder):
    folds = to_pandas(plans.stratified_folds(spark, folder))
    assert sorted(folds.loan_id) == sorted(labelled(spark, folder, "train").index)
    for _, group in folds.groupby("default_flag"):
        sizes = group.fold_number.value_counts()
        assert sorted(sizes.index) == [1, 2, 3, 4, 5] and sizes.max() - sizes.min() <= 1


def test_oversampling_samples_minority_class_with_replacement(spark, folder):
    labels = labelled(spark, folder, "train")
    resampled = to_pandas(plans.random_oversample(spark, folder))
    assert resampled.default_flag.value_counts().tolist() == [(labels == 0).sum()] * 2
    copies = resampled.groupby("loan_id").copy_number.agg(sorted)
    assert sorted(copies.index) == sorted(labels.index)
    assert all(
        copy_numbers == list(range(len(copy_numbers))) for copy_numbers in copies
    )
    duplicate_counts = copies.map(len)[labels[labels == 1].index] - 1
    assert 0.6 < duplicate_counts.var() / duplicate_counts.mean() < 1.5


def test_undersampling_keeps_all_minority_class_rows(spark, folder):
    labels = labelled(spark, folder, "train")
    resampled = to_pandas(plans.random_undersample(spark, folder))
    assert (
        resampled.loan_id.is_unique
        and resampled.default_flag.value_counts().tolist() == [labels.sum()] * 2
    )
    assert (labels[resampled.loan_id].to_numpy() == resampled.default_flag).all()


@pytest.mark.parametrize("method", SAMPLING_METHODS)
def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(
    spark, method, request
):
    loans_df = make_synthetic_loans(spark, 300)
    expected = sorted(method(loans_df, SYNTHETIC_ROLES).collect())
    assert sorted(method(loans_df, SYNTHETIC_ROLES, seed=1).collect()) != expected
    request.getfixturevalue("tiny_limits")
    assert (
        sorted(method(loans_df.orderBy("c").repartition(3), SYNTHETIC_ROLES).collect())
        == expected
    )


@pytest.mark.parametrize("method", [sampling.oversample, sampling.undersample])
@pytest.mark.parametrize("default_share", [0.0, 0.5])
def test_resampling_preserves_row_count_for_single_class_or_balanced_input(
    spark, method, default_share
):
    assert (
        method(
            make_synthetic_loans(spark, 20, default_share=default_share),
            SYNTHETIC_ROLES,
        ).count()
        == 20
    )


def test_resampling_handles_non_default_minority_class(spark):
    loans_df = make_synthetic_loans(spark, 20, default_share=0.9)
    assert sampling.class_sizes(
        sampling.oversample(loans_df, SYNTHETIC_ROLES), SYNTHETIC_ROLES
    ) == (18, 18)
    assert sampling.class_sizes(
        sampling.undersample(loans_df, SYNTHETIC_ROLES), SYNTHETIC_ROLES
    ) == (2, 2)


def test_stratified_folds_handle_class_smaller_than_fold_count(spark):
    folds = to_pandas(
        sampling.stratified_folds(make_synthetic_loans(spark, 8), SYNTHETIC_ROLES)
    )
    assert folds[folds.default_flag == 1].fold_number.value_counts().tolist() == [1, 1]
