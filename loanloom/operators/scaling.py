"""Min-max, standard and robust scaling. Each method computes (value - offset) / divisor."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from loanloom.functions.sql import to_column_exprs, ident, literal, with_columns
from loanloom.functions.statistics import population_std
from loanloom.functions.values import finite
from loanloom.operators.quantiles import column_quantiles
from loanloom.operators.reshape import unpivot_numeric

METHODS = ("minmax", "standard", "robust")

Scales = Mapping[str, Sequence[float]]

_SHIFT_AND_DIVISOR = {
    "minmax": ("min(value)", "max(value) - min(value)"),
    "standard": ("avg(value)", population_std("value")),
}


def fit_scales(df: DataFrame, columns: Sequence[str], method: str) -> Scales:
    """Fit each column's offset and divisor. Columns with a zero or undefined divisor are omitted and stay unscaled."""
    if method not in METHODS:
        raise ValueError(
            f"unknown scaling method {method!r}: use one of {', '.join(METHODS)}"
        )
    if method == "robust":
        quartiles = column_quantiles(df, columns, [0.25, 0.5, 0.75])
        scale_params = [
            (column, median, q3 - q1) for column, (q1, median, q3) in quartiles.items()
        ]
    else:
        scale_params = (
            unpivot_numeric(df, columns)
            .groupBy("feature")
            .agg(*to_column_exprs(*_SHIFT_AND_DIVISOR[method]))
            .collect()
        )
    return {
        column: [offset, divisor] for column, offset, divisor in scale_params if divisor
    }


def scaled_sql(column: str, scales: Scales) -> str:
    """Build SQL for a column's scaled value, replacing non-finite values with null."""
    if column not in scales:
        return finite(ident(column))
    offset, divisor = scales[column]
    return f"({finite(ident(column))} - {literal(offset)}) / {literal(divisor)}"


def scale(df: DataFrame, scales: Scales) -> DataFrame:
    """Replace each column in ``scales`` with its scaled values."""
    return with_columns(df, {column: scaled_sql(column, scales) for column in scales})
