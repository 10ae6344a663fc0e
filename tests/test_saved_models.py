"""Tests for scoring and calibration with saved models."""

import logging
from dataclasses import replace

import numpy as np
import pytest
from loanloom.jobs.scoring import assess
from loanloom.jobs.training import fit_model
from loanloom.models.bundle import ModelBundle
from loanloom.models.preparation import Preparation
from loanloom.plans import training
from loanloom.plans.common import read_loans
from loanloom.sources.storage import read_published
from loanloom.sources.tables import read_table, stream_table
from loanloom.streaming.applications import DECIDED_FILTER, decide_applications
from tests.support import SYNTHETIC_ROLES, to_pandas, make_synthetic_loans
from tests.test_training import FAST_SETTINGS


def log_odds(p):
    return np.log(p / (1 - p))


def train_and_save_model(spark, model_dir, model_type):
    loans_df = make_synthetic_loans(spark, 400)
    preprocessor = Preparation().fit(loans_df, SYNTHETIC_ROLES)
    fit_model(
        preprocessor.transform(loans_df),
        preprocessor,
        SYNTHETIC_ROLES,
        replace(FAST_SETTINGS, type=model_type),
    ).save(spark, str(model_dir))
    return loans_df, str(model_dir)


def test_assess_raises_and_writes_no_output_when_model_is_missing(
    spark, small_dir, tmp_path
):
    with pytest.raises(FileNotFoundError):
        assess(
            f"{tmp_path}/model",
            read_table(spark, small_dir, "applications"),
            f"{tmp_path}/out",
        )
    assert not list(tmp_path.iterdir())


def test_calibrated_model_matches_isotonic_regression_on_raw_scores(
    spark, small_dir, tmp_path
):
    scores = to_pandas(
        training.train_calibrated_model(spark, small_dir, str(tmp_path))
    ).sort_values("raw_probability")
    train = scores[(scores.dataset == "train") & scores.default_flag.notna()]
    groups = train.groupby("raw_probability").default_flag
    n, n_pos = (np.r_[0, totals.cumsum()] for totals in (groups.size(), groups.sum()))
    fitted = [
        ((n_pos[i:] - n_pos[:i, None]) / (n[i:] - n[:i, None])).min(axis=1).max()
        for i in range(1, len(n))
    ]
    expected = np.interp(scores.raw_probability, groups.size().index, fitted)
    np.testing.assert_allclose(scores.default_probability, expected)
    assert (
        len(scores) == read_loans(spark, small_dir).count()
        and scores.default_probability.is_monotonic_increasing
    )
    raw = to_pandas(training.train_logistic_regression(spark, small_dir))
    np.testing.assert_allclose(
        scores.set_index("loan_id").raw_probability[raw.loan_id],
        raw.default_probability,
    )

    bundle = ModelBundle.load(spark, f"{tmp_path}/calibrated_model")
    stream = decide_applications(
        bundle, stream_table(spark, small_dir, "applications"), f"{tmp_path}/out"
    )
    assert (
        to_pandas(stream.finish().where(DECIDED_FILTER))
        .default_probability.isin(np.round(fitted, 4))
        .mean()
        > 0.7
    )
