"""Feature selection: rank features by how well they predict default.

The candidates are all numeric model columns plus an indicator for every category. A ranking holds the top k features
as ``feature``, ``feature_rank`` and a score, with the source ``column`` and, for an indicator, its category ``value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.execution import run_concurrently, create_local_df, materialize
from loanloom.functions.bins import count_edges_below
from loanloom.functions.sql import sum_exprs, to_column_exprs, ident, quote_identifiers
from loanloom.functions.statistics import population_std
from loanloom.functions.values import is_missing
from loanloom.models.forest import MAX_TREE_DEPTH, RandomForest
from loanloom.models.inputs import get_feature_columns, build_training_examples
from loanloom.operators.cleaning import fit_fill_values
from loanloom.operators.encoding import (
    CLASS_COUNTS,
    SLOT_SUFFIX,
    add_dummies,
    apply_encoding,
    category_class_counts,
    fit_dummies,
    name_dummies,
)
from loanloom.operators.quantiles import column_quantiles, evenly_spaced_levels
from loanloom.operators.reshape import (
    unpivot_numeric,
    unpivot_expressions,
    top_features,
)
from loanloom.operators.sampling import class_sizes
from loanloom.roles import ColumnRoles

DEFAULT_TOP_K = 20
SELECTION_FOREST = RandomForest(n_trees=100, max_depth=MAX_TREE_DEPTH)

_NUMERIC_EXPRS = ("feature", "feature AS column", "string(NULL) AS value")
_INDICATOR_EXPRS = ("feature || '_' || value AS feature", "feature AS column", "value")


def _select_top_k(scores: DataFrame, score_col: str, k: int) -> DataFrame:
    """Return the top k features, comparing scores to nine significant digits so rounding error cannot reorder ties."""
    return materialize(
        top_features(
            scores.filter(f"{score_col} IS NOT NULL"),
            f"double(format_string('%.8e', {score_col}))",
            k,
        )
    )


def rank_by_anova(
    df: DataFrame, roles: ColumnRoles, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rank features by one-way ANOVA ``f_statistic``. Indicator moments are derived from counts, without encoding."""
    labelled_df = roles.labelled(df)
    numeric_aggs, indicator_moment_exprs = [], []
    for label, (count_col, class_size) in enumerate(
        zip(("n_good", "n_bad"), class_sizes(df, roles))
    ):
        class_value = f"if(label = {label}, value, NULL)"
        proportion = f"try_divide({count_col}, {class_size}L)"
        numeric_aggs += [
            f"count({class_value}) AS n{label}",
            f"avg({class_value}) AS mean{label}",
            f"count({class_value}) * pow({population_std(class_value)}, 2) AS squares{label}",
        ]
        indicator_moment_exprs += [
            f"{class_size}L",
            proportion,
            f"{proportion} * ({class_size}L - {count_col})",
        ]
    long_df = unpivot_numeric(
        labelled_df, get_feature_columns(df, roles), [f"{roles.label} AS label"]
    )
    numeric_moments = (
        long_df.groupBy("feature")
        .agg(*to_column_exprs(*numeric_aggs))
        .selectExpr(*_NUMERIC_EXPRS, "* EXCEPT (feature)")
    )
    moments = numeric_moments.union(
        category_class_counts(df, roles).selectExpr(
            *_INDICATOR_EXPRS, *indicator_moment_exprs
        )
    )
    ss_between = "try_divide(n0, n0 + n1) * n1 * pow(mean1 - mean0, 2)"
    f_statistic = (
        f"try_divide({ss_between} * (n0 + n1 - 2), squares0 + squares1) AS f_statistic"
    )
    return _select_top_k(
        moments.selectExpr("feature", f_statistic, "column", "value"), "f_statistic", k
    )


def rank_by_mutual_information(
    df: DataFrame, roles: ColumnRoles, k: int = DEFAULT_TOP_K, bins: int = 10
) -> DataFrame:
    """Rank quantile-binned features by ``mutual_information`` with the label. Missing values get a separate bin."""
    labelled_df = roles.labelled(df)
    columns = get_feature_columns(df, roles)
    levels = evenly_spaced_levels(bins)[1:-1]
    edges, (good_total, bad_total) = run_concurrently(
        df.sparkSession,
        lambda: column_quantiles(labelled_df, columns, levels),
        lambda: class_sizes(df, roles),
    )
    bin_exprs = {}
    for column in columns:
        bin_index = count_edges_below(
            ident(column), edges.get(column, []), inclusive=False
        )
        bin_exprs[column] = f"if({is_missing(df.schema[column])}, NULL, {bin_index})"
    grouped_by_bin = unpivot_expressions(
        labelled_df, bin_exprs, "int", [f"{roles.label} AS label"]
    ).groupBy("feature", "value")
    indicator_counts_expr = f"stack(2, n_good, n_bad, {good_total}L - n_good, {bad_total}L - n_bad) AS (in_good, in_bad)"
    contingency_df = grouped_by_bin.agg(*to_column_exprs(*CLASS_COUNTS)).selectExpr(
        *_NUMERIC_EXPRS, "n_good", "n_bad"
    )
    contingency_df = contingency_df.union(
        category_class_counts(df, roles).selectExpr(
            *_INDICATOR_EXPRS, indicator_counts_expr
        )
    )
    mutual_info_expr = sum_exprs(
        f"if({n} > 0, {n} / {good_total + bad_total}D * ln({n} * {good_total + bad_total}D / ((n_good + n_bad) * {class_size}D)), 0D)"
        for n, class_size in (("n_good", good_total), ("n_bad", bad_total))
    )
    scores = contingency_df.groupBy("feature", "column", "value").agg(
        *to_column_exprs(f"sum({mutual_info_expr}) AS mutual_information")
    )
    return _select_top_k(
        scores.select("feature", "mutual_information", "column", "value"),
        "mutual_information",
        k,
    )


def rank_by_forest(
    df: DataFrame,
    roles: ColumnRoles,
    k: int = DEFAULT_TOP_K,
    forest: RandomForest = SELECTION_FOREST,
) -> DataFrame:
    """Rank features by random forest ``importance``, their share of the total impurity reduction.

    Missing numbers are median-imputed. Every category gets its own indicator and importance, even rare free-text values.
    """
    labelled_df = roles.labelled(df)
    columns = get_feature_columns(df, roles)
    medians, (dummies, slots), n_rows = run_concurrently(
        df.sparkSession,
        lambda: fit_fill_values(labelled_df, columns),
        lambda: fit_dummies(labelled_df, roles.categorical, drop_first=False),
        labelled_df.count,
    )
    slot_counts = (
        {}
        if slots is None
        else dict(sorted(slots.groupBy("feature").count().collect()))
    )
    encoded_df = add_dummies(
        (
            apply_encoding(labelled_df, slots, slot_counts, SLOT_SUFFIX, 0)
            if slot_counts
            else labelled_df
        ),
        dummies,
    )
    indicators = [
        *(dummy.name for dummy in dummies),
        *(column + SLOT_SUFFIX for column in slot_counts),
    ]
    fill_values = {
        column: medians[column] or 0.0 for column in columns
    } | dict.fromkeys(indicators, 0.0)
    examples = build_training_examples(
        encoded_df, roles, fill_values, n_rows, 1, forest.seed
    )
    importances = forest.importances(examples, list(slot_counts.values()))

    candidates = [(column, column, None) for column in columns] + [
        (d.title, d.column, d.value) for d in dummies
    ]
    rows = [
        (name, importance, *source)
        for (name, *source), importance in zip(candidates, importances)
    ]
    scores = create_local_df(
        df.sparkSession,
        rows,
        "feature string, importance double, column string, value string",
    )
    if slot_counts:
        slot_keys = (
            (column, code)
            for column, n_slots in slot_counts.items()
            for code in range(1, n_slots + 1)
        )
        nonzero_rows = [
            (*slot, importance)
            for slot, importance in zip(slot_keys, importances[len(candidates) :])
            if importance
        ]
        slot_importances_df = create_local_df(
            df.sparkSession,
            nonzero_rows,
            "feature string, code long, importance double",
        )
        rare_values_df = slots.join(slot_importances_df, ["feature", "code"], "left")
        scores = scores.unionByName(
            rare_values_df.selectExpr(
                *_INDICATOR_EXPRS, "coalesce(importance, 0D) AS importance"
            )
        )
    return materialize(top_features(scores, "importance", k))


def select_ranked_features(
    df: DataFrame, roles: ColumnRoles, ranking: DataFrame
) -> DataFrame:
    """Select the key, the target and the ranked features in rank order, with indicators as 0/1 columns."""
    sources = [
        (row.column, row.value)
        for row in sorted(ranking.collect(), key=lambda row: row.feature_rank)
    ]
    dummies = name_dummies(
        [source for source in sources if source[1] is not None], df.columns
    )
    dummy_names = {(dummy.column, dummy.value): dummy.name for dummy in dummies}
    feature_columns = [dummy_names.get(source, source[0]) for source in sources]
    return add_dummies(df, dummies).selectExpr(
        *quote_identifiers([roles.key, roles.target, *feature_columns])
    )
