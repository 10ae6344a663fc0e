"""Statistical formulas shared by profiling, evaluation and drift detection."""

from __future__ import annotations

import math

from loanloom.functions.sql import literal
from loanloom.functions.values import clip

# Fallback proportions for empty bins, so that logarithms stay finite.
WOE_EPSILON = 0.001
PSI_EPSILON = 0.0001


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 where the result is undefined."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def percent(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return f"try_divide(100D * ({part}), {total})"


def share_or_default(part: str, total: str, default: float) -> str:
    """Return ``part`` as a fraction of ``total``, or ``default`` if ``part`` is 0."""
    return f"if({part} > 0, try_divide({part}, {total}), {literal(default)})"


# Metrics computed from the confusion matrix counts tp, fp, tn and fn. Loan default is the positive class.
CONFUSION_METRICS = {
    "accuracy": ratio_or_zero("tp + tn", "tp + fp + tn + fn"),
    "precision": ratio_or_zero("tp", "tp + fp"),
    "recall": ratio_or_zero("tp", "tp + fn"),
    "f1": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
}


def sample_std(x: str) -> str:
    """Compute the sample standard deviation.

    Constant input returns exactly 0, which merging partial aggregates would not otherwise guarantee.
    """
    return f"if(min({x}) = max({x}) AND count({x}) > 1, 0D, stddev_samp({x}))"


def population_std(x: str) -> str:
    """Compute the population standard deviation. Constant input returns exactly 0."""
    return f"if(min({x}) = max({x}), 0D, stddev_pop({x}))"


def correlation(x: str, y: str) -> str:
    """Compute the Pearson correlation over rows where both values are non-null; null if either is constant."""
    x, y = f"if({y} IS NULL, NULL, double({x}))", f"if({x} IS NULL, NULL, double({y}))"
    r = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return (
        f"if(min({x}) < max({x}) AND min({y}) < max({y}), {clip(r, '-1D', '1D')}, NULL)"
    )


def quantile_sketch(x: str, n_points: int, accuracy: int) -> str:
    """Build an aggregate for the medians of ``n_points`` equal-frequency bins, with rank error up to 1 / accuracy."""
    probabilities = [(index + 0.5) / n_points for index in range(n_points)]
    return f"percentile_approx({x}, from_json('{probabilities}', 'array<double>'), {accuracy})"


def kolmogorov_tail(x: str) -> str:
    """Compute the upper tail of the limiting Kolmogorov distribution. Below 0.2 it is 1 to twelve decimal places."""
    series = f"aggregate(sequence(1, 40), 0D, (_s, _k) -> _s - 2 * pow(-1, _k) * exp(-2 * pow(_k * ({x}), 2)))"
    return f"if({x} < 0.2D, 1D, {series})"


def _log_factorial(a: str) -> str:
    """Approximate ln(a!) with Stirling's series, evaluated at a + 10 where it is accurate to ten decimal places."""
    z = f"({a} + 10)"
    stirling = f"({z} + 0.5D) * ln({z}) - {z} + {literal(math.log(math.tau) / 2)}"
    correction = f"1 / (12 * {z}) - 1 / (360 * pow({z}, 3)) + 1 / (1260 * pow({z}, 5))"
    return f"aggregate(sequence(1, 10), {stirling} + {correction}, (_s, _k) -> _s - ln({a} + _k))"


def chi_square_tail(statistic: str, degrees_of_freedom: str) -> str:
    """Compute the chi-square upper tail to about nine decimal places, using the incomplete gamma series."""
    a = f"(({degrees_of_freedom}) / 2D)"
    x = f"(({statistic}) / 2D)"
    series = f"aggregate(sequence(int(20 * sqrt({a})) + 200, 1), 1D, (_s, _k) -> 1 + _s * {x} / ({a} + _k))"
    lower_tail = f"exp({a} * ln({x}) - {x} - {_log_factorial(a)}) * {series}"
    is_negligible = f"{x} > {a} + 10 * sqrt({a}) + 40"
    return f"CASE WHEN {x} <= 0 THEN 1D WHEN {is_negligible} THEN 0D WHEN {x} > 0 THEN greatest(0D, 1 - {lower_tail}) END"
