"""Class balancing by synthetic minority oversampling.

The methods are SMOTE (Chawla et al., 2002), ADASYN (He et al., 2008) and SMOTE followed by edited nearest
neighbours (Batista et al., 2004). They use the labelled loans whose numeric features are all finite, and compute
distances on min-max scaled features.

Each returns original and synthetic loans in one schema: ``sample_id``, ``source_<key>``, ``neighbor_<key>``, ``gap``
(the interpolation factor), the features and the target. Original loans have their own key as the source, and a null
neighbour and gap.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from loanloom.execution import checkpoint
from loanloom.functions.sql import array_of, ident, quote_identifiers, literal
from loanloom.functions.values import finite
from loanloom.operators.joins import salted_join
from loanloom.operators.neighbors import nearest_neighbors
from loanloom.operators.reshape import repeat_rows
from loanloom.operators.sampling import (
    SEED,
    ClassSizes,
    sample_positions,
    assign_random_positions,
    uniform_sql,
)
from loanloom.roles import ColumnRoles

log = logging.getLogger(__name__)


class _Population:
    """Loans eligible for resampling, indexed by ``point_id`` with minority rows first so the id implies the class."""

    def __init__(self, df: DataFrame, roles: ColumnRoles, seed: int) -> None:
        self.roles, self.seed = roles, seed
        self.features = quote_identifiers(roles.numerical)
        all_finite = " AND ".join(
            f"{finite(feature)} IS NOT NULL" for feature in self.features
        )
        cast_exprs = [f"double({feature}) AS {feature}" for feature in self.features]
        valid_df = (
            roles.labelled(df)
            .filter(all_finite)
            .selectExpr(ident(roles.key), ident(roles.target), *cast_exprs)
        )

        ranges_expr = array_of(
            f"array(min({feature}), max({feature}))" for feature in self.features
        )
        *sizes, ranges = valid_df.selectExpr(
            *(f"count_if({roles.label} = {label})" for label in (0, 1)), ranges_expr
        ).first()
        self.sizes = ClassSizes(*sizes)
        self.n_minority = min(self.sizes)
        self.shortfall = self.sizes.shortfall if self.n_minority > 1 else 0
        self.coordinates = array_of(
            (
                f"({feature} - {literal(low)}) / {literal(high - low)}"
                if low != high
                else "0D"
            )
            for feature, (low, high) in zip(self.features, ranges)
        )
        point_id_expr = f"position + if({roles.label} = {self.sizes.minority}, 0, {self.n_minority}L) AS point_id"
        ranked = assign_random_positions(valid_df, [roles.target], roles.key, seed)
        self.loans = checkpoint(
            ranked.selectExpr(point_id_expr, *quote_identifiers(valid_df.columns))
        )
        log.info("Balancing %s, with %d rows to add", self.sizes, self.shortfall)

    @property
    def is_minority(self) -> str:
        """SQL predicate that matches minority class loans."""
        return f"point_id < {self.n_minority}L"

    def points(self, df: DataFrame, id_column: str = "point_id") -> DataFrame:
        """Select ``point_id`` and the scaled ``coordinates`` as input to the nearest neighbour join."""
        return df.selectExpr(
            f"{id_column} AS point_id", f"{self.coordinates} AS coordinates"
        )

    def originals(self) -> DataFrame:
        """Return the original loans in the output schema."""
        key = self.roles.key
        return self.loans.selectExpr(
            "point_id AS sample_id",
            f"{ident(key)} AS {ident(f'source_{key}')}",
            f"CAST(NULL AS {dict(self.loans.dtypes)[key]}) AS {ident(f'neighbor_{key}')}",
            "double(NULL) AS gap",
            *self.features,
            ident(self.roles.target),
        )

    def with_synthetic(self, draws: DataFrame, k: int) -> DataFrame:
        """Return the original loans plus one synthetic loan per ``draw``.

        Each synthetic loan is interpolated between the draw's ``point_id`` and one of its k nearest minority neighbours.
        """
        minority = self.loans.filter(self.is_minority)
        neighbors = nearest_neighbors(self.points(minority), self.n_minority, k)
        sources = neighbors.join(
            minority.selectExpr("point_id", "struct(*) AS source"), "point_id"
        )
        sampled_neighbors = salted_join(draws, sources, ["point_id"]).selectExpr(
            "draw",
            "source",
            f"neighbor_ids[int({uniform_sql('draw', 'neighbor', self.seed)} * size(neighbor_ids))] AS point_id",
            f"{uniform_sql('draw', 'gap', self.seed)} AS gap",
        )
        key = ident(self.roles.key)
        target = ident(self.roles.target)
        interpolation_exprs = [
            f"source.{feature} + gap * (neighbor.{feature} - source.{feature})"
            for feature in self.features
        ]
        pairs = salted_join(
            checkpoint(sampled_neighbors),
            minority.selectExpr("point_id", "struct(*) AS neighbor"),
            ["point_id"],
        )
        synthetic_df = pairs.selectExpr(
            f"{sum(self.sizes)}L + draw",
            f"source.{key}",
            f"neighbor.{key}",
            "gap",
            *interpolation_exprs,
            f"source.{target}",
        )
        return self.originals().union(synthetic_df)

    def balanced_evenly(self, k: int) -> DataFrame:
        """Add synthetic loans to balance the classes exactly, sampling source loans uniformly with replacement."""
        if not self.shortfall:
            return self.originals()
        draws = sample_positions(self.loans, self.shortfall, self.n_minority, self.seed)
        return self.with_synthetic(draws.withColumnRenamed("position", "point_id"), k)


def smote(df: DataFrame, roles: ColumnRoles, k: int = 5, seed: int = SEED) -> DataFrame:
    """Balance the classes exactly with SMOTE, sampling source loans uniformly from the minority class."""
    return _Population(df, roles, seed).balanced_evenly(k)


def adasyn(
    df: DataFrame, roles: ColumnRoles, k: int = 5, seed: int = SEED
) -> DataFrame:
    """Approximately balance the classes with ADASYN.

    Each minority loan is used as a source in proportion to the majority count among its k nearest neighbours.
    """
    population = _Population(df, roles, seed)
    if not population.shortfall:
        return population.originals()
    neighbors = nearest_neighbors(
        population.points(population.loans),
        sum(population.sizes),
        k,
        population.is_minority,
    )
    majority_count_expr = (
        f"size(filter(neighbor_ids, id -> id >= {population.n_minority}L)) AS rivals"
    )
    majority_neighbor_counts = checkpoint(
        neighbors.selectExpr("point_id", majority_count_expr)
    )
    total_majority_neighbors = majority_neighbor_counts.selectExpr(
        "sum(rivals)"
    ).first()[0]
    if not total_majority_neighbors:
        return population.originals()
    quotas = majority_neighbor_counts.selectExpr(
        "point_id",
        f"bigint(rint(rivals * {population.shortfall}L / {total_majority_neighbors}L)) AS quota",
    )
    draw_id_expr = f"(copy_number - 1) * {population.n_minority}L + point_id AS draw"
    return population.with_synthetic(
        repeat_rows(quotas, "quota").selectExpr("point_id", draw_id_expr), k
    )


def smote_enn(
    df: DataFrame, roles: ColumnRoles, k: int = 5, judges: int = 3, seed: int = SEED
) -> DataFrame:
    """Apply SMOTE, then flag as ``kept`` the rows whose nearest neighbours all share their class.

    ``judges`` is the number of neighbours checked in the edited nearest neighbours (ENN) step.
    """
    population = _Population(df, roles, seed)
    samples = checkpoint(population.balanced_evenly(k))
    n_loans = sum(population.sizes)
    neighbors = nearest_neighbors(
        population.points(samples, "sample_id"), n_loans + population.shortfall, judges
    )
    in_majority = f"BETWEEN {population.n_minority}L AND {n_loans - 1}L"
    same_class_expr = f"forall(neighbor_ids, id -> (id {in_majority}) = (point_id {in_majority})) AS kept"
    return samples.join(
        neighbors.selectExpr("point_id AS sample_id", same_class_expr), "sample_id"
    )
