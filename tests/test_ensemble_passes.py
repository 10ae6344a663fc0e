"""Tests for the number of data scans made by ensemble models."""

from loanloom.models import tuning
from loanloom.models.forest import RandomForest
from tests.support import make_examples_df
from tests.test_boosting import make_synthetic_examples


def test_forest_out_of_fold_scoring_uses_single_scan(spark):
    examples = make_examples_df(spark, *make_synthetic_examples(300, 1))
    models = RandomForest.fit_together(
        examples, tuning.build_fold_fits(RandomForest(4, 2), 3)
    )
    scores = tuning.score_out_of_fold(examples, models, 3).select(
        "row_key", "default_probability"
    )
    assert "Union" not in scores._jdf.queryExecution().analyzed().toString()
    fold_dfs = (
        model.score(examples.filter(f"fold = {fold}")).select(scores.columns)
        for fold, model in enumerate(models)
    )
    assert sorted(scores.collect()) == sorted(
        row for fold_df in fold_dfs for row in fold_df.collect()
    )
