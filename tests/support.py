"""Helpers for building small tables and comparing results."""

import math
import os
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa

from loanloom.execution import create_local_df
from loanloom.roles import ColumnRoles
from loanloom.sources.schemas import TABLES, to_ddl

SCORES_SCHEMA = (
    "model_name string, loan_id string, default_probability double, default_flag int"
)
SYNTHETIC_ROLES = ColumnRoles(numerical=("a", "b", "c"), categorical=("kind",))


def table(spark, name, *rows):
    """Build a DataFrame from dict rows using the named source table's schema. Omitted columns are null."""
    columns = TABLES[name]
    return create_local_df(
        spark,
        [[row.get(column) for column in columns] for row in rows],
        to_ddl(columns),
    )


def make_scores_df(spark, **models):
    """Build a validation scores DataFrame from a (probabilities, labels) pair per model name."""
    rows = [
        (name, f"L{index:05d}", float(p), int(label))
        for name, (probabilities, labels) in models.items()
        for index, (p, label) in enumerate(zip(probabilities, labels, strict=True))
    ]
    return create_local_df(spark, rows, SCORES_SCHEMA)


def evaluate_sql_expr(spark, sql, values, data_type):
    """Evaluate a SQL expression over column ``x`` and return one result per input value."""
    df = create_local_df(spark, [[value] for value in values], f"x {data_type}")
    return [row[0] for row in df.selectExpr(sql).collect()]


def run_concurrently(func, cases):
    """Map each case to the completed future of ``func(case)``. Small Spark jobs mostly wait, so threads save time."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(func, case) for case in cases}


def spy_on(monkeypatch, module, name):
    """Patch a module's function with a spy and return the list that records each call's arguments."""
    calls, original = [], getattr(module, name)

    def spy(*args):
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(module, name, spy)
    return calls


def to_pandas(df):
    return df.toArrow().to_pandas()


def pairwise_auc(probabilities, labels):
    probabilities = np.asarray(probabilities)
    labels = np.asarray(labels)
    differences = probabilities[labels == 1][:, None] - probabilities[labels == 0]
    return (np.sign(differences).mean() + 1) / 2


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            path = os.path.join(data_dir, f"{name}.parquet")
            files = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def _normalize_rows(result):
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in result.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    exact_indices = [
        index
        for index, column in enumerate(columns)
        if not pa.types.is_floating(column.type)
    ]
    float_indices = [
        index for index in range(len(columns)) if index not in exact_indices
    ]
    return sorted(
        rows,
        key=lambda row: (
            [repr(row[i]) for i in exact_indices],
            [row[i] or 0 for i in float_indices],
        ),
    )


def _values_match(left, right):
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_normalize_rows(actual), _normalize_rows(expected)):
        diffs = {
            name: pair
            for name, *pair in zip(actual.column_names, row, expected_row)
            if not _values_match(*pair)
        }
        assert not diffs, row


def make_synthetic_loans(spark, n, seed=0, default_share=0.25):
    """Generate loans with features a, b, c and kind. Defaults depend on a and a b-kind interaction; c is noise."""
    rng = np.random.default_rng(seed)
    a, b, c = rng.normal(size=(3, n)).round(3)
    kind = rng.choice(["x", "y", "z"], n)
    risk = 1.5 * a + 2 * (b > 0) * (kind == "x") + rng.logistic(size=n)
    label = (risk > np.quantile(risk, 1 - default_share)).astype(int)
    rows = zip(
        (f"L{index:05d}" for index in range(n)),
        a.tolist(),
        b.tolist(),
        c.tolist(),
        kind.tolist(),
        label.tolist(),
    )
    return create_local_df(
        spark,
        rows,
        "loan_id string, a double, b double, c double, kind string, default_flag int",
    )


def make_examples_df(spark, features, labels, n_folds=3):
    """Build a DataFrame of training examples from feature and label arrays."""
    rows = zip(range(len(labels)), labels.tolist(), features.tolist())
    examples = create_local_df(
        spark, rows, "id bigint, label int, features array<double>"
    ).coalesce(2)
    return examples.selectExpr(
        "id",
        "xxhash64(id) AS row_key",
        f"int(id % {n_folds}) AS fold",
        "label",
        "features",
    )


def solve_logistic(x, y, c_value, balanced=False, penalize_intercept=False):
    """Fit L2-regularized logistic regression locally by damped Newton steps. Return the intercept and coefficients."""
    design = np.column_stack([np.ones(len(x)), x])
    weights = c_value * (
        len(y) / (2 * np.bincount(y))[y] if balanced else np.ones(len(y))
    )
    penalty = np.diag([float(penalize_intercept)] + [1.0] * x.shape[1])
    beta = np.zeros(design.shape[1])
    for _ in range(100):
        p = (1 + np.tanh(design @ beta / 2)) / 2
        hessian = (design.T * weights * p * (1 - p)) @ design + penalty
        beta -= (
            np.linalg.solve(hessian, design.T @ (weights * (p - y)) + penalty @ beta)
            / 2
        )
    return beta
