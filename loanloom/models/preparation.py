"""Preprocess raw loans into model inputs, using statistics fitted once on the training set."""

from __future__ import annotations

from dataclasses import dataclass, field, fields
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loanloom.execution import checkpoint, run_concurrently
from loanloom.functions.sql import with_columns
from loanloom.operators import cleaning, encoding, features, scaling
from loanloom.roles import ColumnRoles, filter_existing_columns

_CHOICES = {
    "impute_strategy": ("median", "mean"),
    "outlier_treatment": ("cap", "remove", "none"),
    "encoding_method": ("onehot", "label", "woe"),
    "scaling_method": (*scaling.METHODS, "none"),
}

# Maps each encoding method to its output column suffix and its code for unseen categories.
# Label encoding treats unseen categories as missing, because any code would imply a position in the ordering.
_CODE_COLUMNS = {
    "label": ("_code", None),
    "woe": ("_woe", 0.0),
    "onehot": (encoding.SLOT_SUFFIX, 0),
}


@dataclass(frozen=True)
class FittedPreprocessor:
    """Applies imputation, outlier capping, feature derivation, encoding and scaling row by row, without dropping rows.

    ``codes`` is the category encoding lookup table, and ``n_codes`` holds its row count per encoded column.
    """

    fills: cleaning.FillValues
    bounds: cleaning.Bounds
    caps_outliers: bool
    scales: scaling.Scales
    categorical: list[str]
    encoding_method: str
    dummies: list[encoding.Dummy]
    codes: DataFrame | None = field(compare=False)
    n_codes: dict[str, int]
    date_column: str | None
    as_of: str

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute missing values. Fitted columns absent from ``df`` are treated as all null."""
        required = [*self.fills, *self.categorical, *filter(None, [self.date_column])]
        missing = set(required) - set(filter_existing_columns(df, required))
        aligned_df = with_columns(df, dict.fromkeys(sorted(missing), "NULL"))
        return cleaning.fill_missing(aligned_df, self.fills, self.categorical)

    def finish(self, imputed_df: DataFrame) -> DataFrame:
        """Apply all steps after ``fill``. Derived features are computed after capping and before scaling."""
        df = (
            cleaning.cap_outliers(imputed_df, self.bounds)
            if self.caps_outliers
            else imputed_df
        )
        if self.date_column:
            df = features.add_time_features(
                df, self.date_column, date.fromisoformat(self.as_of)
            )
        df = encoding.add_dummies(
            features.add_risk_flags(features.add_interactions(df)), self.dummies
        )
        if self.n_codes:
            df = encoding.apply_encoding(
                df, self.codes, self.n_codes, *_CODE_COLUMNS[self.encoding_method]
            )
        return scaling.scale(df, self.scales)

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply all preprocessing steps."""
        return self.finish(self.fill(df))

    @property
    def configured_inputs(self) -> list[str]:
        """Output columns for the configured features, excluding derived features."""
        return list(self.sources)

    @property
    def sources(self) -> dict[str, str]:
        """Mapping from each column in ``configured_inputs`` to its source feature."""
        suffix, _ = _CODE_COLUMNS[self.encoding_method]
        encoded = {dummy.name: dummy.column for dummy in self.dummies} | {
            name + suffix: name for name in self.n_codes
        }
        return {name: name for name in self.fills} | encoded

    @property
    def slots(self) -> dict[str, int]:
        """Mapping from each sparse one-hot column to its number of slots."""
        is_onehot = self.encoding_method == "onehot"
        return {
            column + encoding.SLOT_SUFFIX: size
            for column, size in self.n_codes.items()
            if is_onehot
        }

    def save(self, folder: str) -> dict[str, Any]:
        """Return the fitted state as a JSON object, writing the potentially large ``codes`` table under ``folder``."""
        if self.n_codes:
            self.codes.write.parquet(f"{folder}/codes")
        return {
            f.name: getattr(self, f.name) for f in fields(self) if f.name != "codes"
        }

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, saved: dict[str, Any]
    ) -> FittedPreprocessor:
        """Restore a fitted preprocessor from the output of ``save``."""
        codes = spark.read.parquet(f"{folder}/codes") if saved["n_codes"] else None
        return cls(
            **saved
            | {
                "dummies": [encoding.Dummy(*dummy) for dummy in saved["dummies"]],
                "codes": codes,
            }
        )


@dataclass(frozen=True)
class Preparation:
    """Loan preprocessing configuration. Loan ages are computed relative to ``as_of``.

    The 'remove' outlier treatment drops outliers from the training set only; other datasets are never filtered.
    One-hot encoding creates up to ``dummy_columns`` 0/1 columns per feature and stores remaining dummies sparsely.
    """

    impute_strategy: str = "median"
    outlier_treatment: str = "cap"
    encoding_method: str = "onehot"
    scaling_method: str = "minmax"
    as_of: date = field(default_factory=date.today)
    dummy_columns: int = encoding.MAX_DUMMY_COLUMNS

    def __post_init__(self) -> None:
        for setting, choices in _CHOICES.items():
            if getattr(self, setting) not in choices:
                raise ValueError(
                    f"unknown {setting} {getattr(self, setting)!r}: use one of {', '.join(choices)}"
                )

    def fit(self, train: DataFrame, roles: ColumnRoles) -> FittedPreprocessor:
        """Fit on the training set, skipping configured columns that are absent from it."""
        roles = roles.within(train)
        (fills, bounds, scales), (dummies, codes) = run_concurrently(
            train.sparkSession,
            lambda: self._fit_numbers(train, roles),
            lambda: self._fit_categories(train, roles),
        )
        code_counts = (
            {} if codes is None else dict(codes.groupBy("feature").count().collect())
        )
        encoded = [
            column
            for column in roles.categorical
            if column in code_counts or self.encoding_method != "onehot"
        ]
        return FittedPreprocessor(
            fills=fills,
            bounds=bounds,
            caps_outliers=self.outlier_treatment == "cap",
            scales=scales,
            categorical=list(roles.categorical),
            encoding_method=self.encoding_method,
            dummies=dummies,
            codes=codes,
            n_codes={column: code_counts.get(column, 0) for column in encoded},
            date_column=(
                roles.date if filter_existing_columns(train, [roles.date]) else None
            ),
            as_of=self.as_of.isoformat(),
        )

    def training_rows(self, bounds: cleaning.Bounds) -> str:
        """Return a SQL predicate that selects the imputed rows to train on."""
        return (
            cleaning.within_bounds_sql(bounds)
            if self.outlier_treatment == "remove"
            else "true"
        )

    def _fit_numbers(
        self, train: DataFrame, roles: ColumnRoles
    ) -> tuple[cleaning.FillValues, cleaning.Bounds, scaling.Scales]:
        columns = roles.numerical
        if self.impute_strategy == "median":
            fills, bounds = cleaning.fit_medians_and_bounds(train, columns)
        else:
            fills = cleaning.fit_fill_values(train, columns, self.impute_strategy)
            bounds = cleaning.fit_bounds(cleaning.fill_missing(train, fills), columns)
        if self.scaling_method == "none":
            return fills, bounds, {}
        if (self.outlier_treatment, self.scaling_method) == ("cap", "minmax"):
            # After capping, each column's min and max equal its bounds.
            return (
                fills,
                bounds,
                {
                    column: [low, high - low]
                    for column, (low, high) in bounds.items()
                    if low < high
                },
            )
        cleaned_df = cleaning.fill_missing(train, fills).filter(
            self.training_rows(bounds)
        )
        if self.outlier_treatment == "cap":
            cleaned_df = cleaning.cap_outliers(cleaned_df, bounds)
        return (
            fills,
            bounds,
            scaling.fit_scales(cleaned_df, columns, self.scaling_method),
        )

    def _fit_categories(
        self, train: DataFrame, roles: ColumnRoles
    ) -> tuple[list[encoding.Dummy], DataFrame | None]:
        if self.encoding_method == "onehot":
            return encoding.fit_dummies(
                train, roles.categorical, dummy_columns=self.dummy_columns
            )
        is_label_encoding = self.encoding_method == "label"
        codes = (
            encoding.fit_label_encoding(train, roles.categorical)
            if is_label_encoding
            else encoding.fit_woe_encoding(train, roles)
        )
        return [], checkpoint(codes)
