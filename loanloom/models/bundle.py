"""A trained model bundle: preprocessor, feature list and classifier."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.sql import ident, quote_identifiers
from loanloom.models.base import Classifier, load_classifier, save_classifier
from loanloom.models.inputs import FeatureList, feature_array_sql
from loanloom.models.preparation import FittedPreprocessor
from loanloom.operators.features import get_source_columns
from loanloom.sources.storage import (
    get_latest_version_path,
    new_version,
    read_json,
    write_json,
)

MODEL_FILE = "model.json"
FEATURES_FILE = "features.json"


class ModelBundle(Transformer):
    """Adds ``default_probability`` to raw loans and leaves their columns as they are.

    Without a preparation it reads loans that are already processed. ``details`` records how it was trained.
    """

    def __init__(
        self,
        preparation: FittedPreprocessor | None,
        feature_list: FeatureList,
        classifier: Classifier,
        details: Mapping[str, Any] | None = None,
    ) -> None:
        super().__init__()
        self.preparation = preparation
        self.feature_list = feature_list
        self.classifier = classifier
        self.details = dict(details or {})

    @property
    def features(self) -> list[str]:
        """The preprocessed feature columns, in the order the classifier expects."""
        return list(self.feature_list)

    @property
    def factors(self) -> list[str]:
        """The name of each feature in explanations. Dummies and category codes use their source column's name."""
        sources = self.preparation.sources if self.preparation else {}
        return [sources.get(name, name) for name in self.features]

    def columns_read(self, loans: DataFrame) -> list[str]:
        """Return the input columns that the features are derived from."""
        if not self.preparation:
            return [column for column in loans.columns if column in self.feature_list]
        source_columns = set().union(
            *(
                get_source_columns(name, self.preparation.date_column)
                for name in self.factors
            )
        )
        return [column for column in loans.columns if column in source_columns]

    def positions_from(self, columns: Sequence[str]) -> list[int]:
        """Return the indices of the features that depend on any of the given input columns."""
        if not self.preparation:
            return [
                index for index, name in enumerate(self.features) if name in columns
            ]
        sources = (
            get_source_columns(name, self.preparation.date_column)
            for name in self.factors
        )
        return [
            index
            for index, source_columns in enumerate(sources)
            if not source_columns.isdisjoint(columns)
        ]

    def assemble_part(
        self,
        loans: DataFrame,
        indices: Sequence[int],
        alias: str,
        keep_exprs: Sequence[str],
    ) -> DataFrame:
        """Select ``keep_exprs`` plus an array column named ``alias`` containing only the features at ``indices``."""
        features = self.features
        factors = self.factors
        preprocessor = self.preparation
        if preprocessor:
            required_columns = {factors[index] for index in indices}
            n_codes = {
                column: size
                for column, size in preprocessor.n_codes.items()
                if column in required_columns
            }
            dummies = [
                dummy
                for dummy in preprocessor.dummies
                if dummy.column in required_columns
            ]
            loans = replace(preprocessor, n_codes=n_codes, dummies=dummies).transform(
                loans
            )
        selected = {
            features[index]: self.feature_list[features[index]] for index in indices
        }
        return loans.selectExpr(
            *keep_exprs,
            f"CAST({feature_array_sql(loans, selected)} AS array<double>) AS {alias}",
        )

    def for_processed_loans(self) -> ModelBundle:
        """Return the same model without its preprocessor."""
        return ModelBundle(None, self.feature_list, self.classifier, self.details)

    def assemble(self, loans: DataFrame) -> DataFrame:
        """Return each input row as a ``_loan`` struct alongside its ``features`` array."""
        packed_df = loans.selectExpr("*", "struct(*) AS _loan")
        processed_df = (
            self.preparation.transform(packed_df) if self.preparation else packed_df
        )
        return processed_df.selectExpr(
            "_loan", f"{feature_array_sql(processed_df, self.feature_list)} AS features"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.classifier.score(self.assemble(dataset))
        score_cols = scored_df.columns[2:]
        return scored_df.selectExpr(
            *(
                f"_loan.{ident(name)}"
                for name in dataset.columns
                if name not in score_cols
            ),
            *quote_identifiers(score_cols),
        )

    def save(self, spark: SparkSession, output: str) -> None:
        """Replace the model at ``output``. It is stored as JSON, with Parquet for large parts, and never pickled."""
        with new_version(spark, output) as folder:
            document = {
                "details": self.details,
                "preparation": self.preparation and self.preparation.save(folder),
                "classifier": save_classifier(spark, folder, self.classifier),
            }
            features = [
                {"name": name, "if_missing": fill_value}
                for name, fill_value in self.feature_list.items()
            ]
            write_json(spark, f"{folder}/{MODEL_FILE}", document)
            write_json(spark, f"{folder}/{FEATURES_FILE}", features)

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> ModelBundle:
        """Load the latest model version from ``output``."""
        folder = get_latest_version_path(spark, output)
        document, features = (
            read_json(spark, f"{folder}/{name}") for name in (MODEL_FILE, FEATURES_FILE)
        )
        return cls(
            document["preparation"]
            and FittedPreprocessor.load(spark, folder, document["preparation"]),
            {feature["name"]: feature["if_missing"] for feature in features},
            load_classifier(spark, folder, document["classifier"]),
            document["details"],
        )
