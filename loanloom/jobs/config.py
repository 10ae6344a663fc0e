"""Configuration classes and config file loading for the modelling jobs."""

from __future__ import annotations

import json
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from datetime import date
from pathlib import Path
from typing import Any

from loanloom.functions.risk import DEFAULT_THRESHOLD
from loanloom.models.base import Learner
from loanloom.models.boosting import MAX_DEPTH, Boosting
from loanloom.models.ensembles import Stacking, Voting
from loanloom.models.forest import MLlibBoosting, RandomForest
from loanloom.models.logistic import Logistic
from loanloom.models.preparation import Preparation
from loanloom.models.tuning import FOLDS, SEARCH_METRICS, BestOf, build_param_grid
from loanloom.operators.drift import HIGH_PSI
from loanloom.operators.sampling import SEED
from loanloom.roles import ColumnRoles
from loanloom.sources.tables import LoanSource

SINGLE_MODELS = (
    "logistic_regression",
    "gradient_boosting",
    "random_forest",
    "sampled_boosting",
    "mllib_boosting",
)
MODEL_TYPES = (*SINGLE_MODELS, "voting_ensemble", "stacking_ensemble")


@dataclass(frozen=True)
class ModelSettings:
    """The model type to train and the hyperparameters for each type. ``seed`` controls fold assignment.

    With ``configured_inputs_only`` the model uses only the configured features, excluding derived and other columns.
    """

    type: str = "gradient_boosting"
    threshold: float = DEFAULT_THRESHOLD
    folds: int = FOLDS
    seed: int = SEED
    tune_boosting: bool = True
    search_metric: str = "roc_auc"
    configured_inputs_only: bool = False
    logistic_regression: Logistic = Logistic(
        c_value=0.1, balanced=True, penalize_intercept=True
    )
    gradient_boosting: Boosting = Boosting(
        n_trees=200, learning_rate=0.05, max_depth=4, row_share=0.8
    )
    random_forest: RandomForest = RandomForest(
        n_trees=200, max_depth=10, min_leaf_rows=4, min_split_rows=10
    )
    sampled_boosting: Boosting = Boosting(
        n_trees=200, learning_rate=0.1, max_depth=3, row_share=0.8, column_share=0.8
    )
    mllib_boosting: MLlibBoosting = MLlibBoosting()

    def __post_init__(self) -> None:
        if self.type not in MODEL_TYPES:
            raise ValueError(
                f"unknown model type {self.type!r}: use one of {', '.join(MODEL_TYPES)}"
            )
        if self.search_metric not in SEARCH_METRICS:
            raise ValueError(
                f"unknown search metric {self.search_metric!r}: use one of {', '.join(SEARCH_METRICS)}"
            )

    @property
    def learner(self) -> Learner:
        """The learner for the configured model type."""
        base_learners = {
            "logistic": self.logistic_regression,
            "boosting": self.gradient_boosting,
            "forest": self.random_forest,
            "sampled_boosting": self.sampled_boosting,
        }
        match self.type:
            case "gradient_boosting":
                return self._boosting()
            case "voting_ensemble":
                return Voting(base_learners | {"boosting": self._boosting()})
            case "stacking_ensemble":
                return Stacking(base_learners, folds=self.folds)
        return getattr(self, self.type)

    def _boosting(self) -> Learner:
        """Return the configured gradient boosting learner, or a grid search around it if tuning is enabled.

        The grid adds every combination of more trees, a lower learning rate and deeper trees.
        """
        base = self.gradient_boosting
        if not self.tune_boosting:
            return base
        param_grid = build_param_grid(
            base,
            n_trees=[base.n_trees, base.n_trees + 100],
            learning_rate=[base.learning_rate, base.learning_rate / 2],
            max_depth=range(base.max_depth, min(base.max_depth + 1, MAX_DEPTH) + 1),
        )
        return BestOf(tuple(param_grid), self.folds, self.search_metric)


@dataclass(frozen=True)
class Paths:
    """Output paths for the jobs."""

    processed: str
    model: str
    evaluation: str
    drift_reports: str

    @classmethod
    def under(cls, base_dir: str) -> Paths:
        """Build paths with one subdirectory of ``base_dir`` per output, named after its field."""
        return cls(*(f"{base_dir}/{output.name}" for output in fields(cls)))


@dataclass(frozen=True)
class JobConfig:
    """Configuration for the processing, training, evaluation and drift detection jobs."""

    train: LoanSource
    test: LoanSource
    paths: Paths
    columns: ColumnRoles = ColumnRoles()
    preparation: Preparation = field(default_factory=Preparation)
    model: ModelSettings = ModelSettings()
    protected_attributes: tuple[str, ...] = ()
    retraining_psi: float = HIGH_PSI

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> JobConfig:
        """Build a config from a mapping that mirrors these classes. ``train``, ``test`` and ``output`` are required."""
        missing_keys = [
            key for key in ("train", "test", "output") if key not in settings
        ]
        if missing_keys:
            raise ValueError(f"the configuration lacks {', '.join(missing_keys)}")
        overrides = dict(settings)
        sources = (LoanSource(**overrides.pop(name)) for name in ("train", "test"))
        return _apply_overrides(
            cls(*sources, Paths.under(overrides.pop("output"))), overrides
        )

    @classmethod
    def from_file(cls, path: str) -> JobConfig:
        """Load a config from a local TOML or JSON file."""
        parse = json.loads if path.endswith(".json") else tomllib.loads
        return cls.from_mapping(parse(Path(path).read_text(encoding="utf-8")))


def _apply_overrides(default: Any, override: Any) -> Any:
    """Recursively apply overrides to a default value. Unknown keys raise an error, since they are likely typos."""
    if is_dataclass(default):
        unknown_keys = set(override) - {setting.name for setting in fields(default)}
        if unknown_keys:
            raise ValueError(
                f"unknown settings for {type(default).__name__}: {', '.join(sorted(unknown_keys))}"
            )
        return replace(
            default,
            **{
                name: _apply_overrides(getattr(default, name), value)
                for name, value in override.items()
            },
        )
    if isinstance(default, date) and isinstance(override, str):
        return date.fromisoformat(override)
    return tuple(override) if isinstance(override, list) else override
