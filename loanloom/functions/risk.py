"""Credit policy: map a default probability to a risk score, a risk tier and a recommendation."""

from __future__ import annotations

from collections.abc import Sequence

from loanloom.functions.bins import count_edges_below
from loanloom.functions.sql import case_when, literal

# Default probability cutoffs between risk tiers, and the tier labels.
TIER_EDGES = (0.05, 0.1, 0.2, 0.3)
TIER_NAMES = ("Very Low", "Low", "Moderate", "High", "Very High")
TIER_SHARE_COLUMNS = (
    "very_low_risk",
    "low_risk",
    "moderate_risk",
    "high_risk",
    "very_high_risk",
)

# Default probability cutoffs between recommendations, and the recommendation labels.
RECOMMENDATION_EDGES = (0.1, 0.2, 0.3)
RECOMMENDATIONS = ("Approve", "Conditionally Approve", "Review", "Decline")

# The range of credit and risk scores.
LOWEST_SCORE, HIGHEST_SCORE = 300, 850

DEFAULT_THRESHOLD = 0.5


def _bucketize(
    p: str, comparison: str, edges: Sequence[float], labels: Sequence[str]
) -> str:
    conditions = [f"{p} {comparison} {literal(edge)}" for edge in edges] + [f"{p} <= 1"]
    return case_when(zip(conditions, map(literal, labels), strict=True))


def sigmoid(z: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1 / (1 + exp(-({z}))))"


def log_odds(p: str) -> str:
    """Convert a probability to log-odds, clamped to stay finite at 0 and 1."""
    return f"ln(greatest({p}, 1e-15) / greatest(1 - {p}, 1e-15))"


def is_probability(p: str) -> str:
    """Check whether the value is in [0, 1]."""
    return f"({p} >= 0 AND {p} <= 1)"


def predicted_default(p: str, threshold: float = DEFAULT_THRESHOLD) -> str:
    """Return 1 if the probability is at or above the threshold, else 0."""
    return f"int({p} >= {literal(threshold)})"


def risk_score(
    p: str, min_score: int = LOWEST_SCORE, max_score: int = HIGHEST_SCORE
) -> str:
    """Scale a probability linearly from ``max_score`` at p = 0 to ``min_score`` at p = 1, rounding half to even."""
    return f"int(rint({min_score} + (1 - {p}) * {max_score - min_score}))"


def portfolio_tier(p: str) -> str:
    """Return the risk tier of a booked loan. Intervals are right-closed, so p = 0 has no tier."""
    return f"if({p} > 0, {_bucketize(p, '<=', TIER_EDGES, TIER_NAMES)}, NULL)"


def decision_tier(p: str) -> str:
    """Return the risk tier reported with a decision. Intervals are left-closed."""
    return _bucketize(p, "<", TIER_EDGES, [f"{name} Risk" for name in TIER_NAMES])


def recommendation(p: str) -> str:
    """Return the recommendation for an application. A probability equal to a cutoff gets the stricter one."""
    return _bucketize(p, "<", RECOMMENDATION_EDGES, RECOMMENDATIONS)


def equal_width_tier(p: str, n_tiers: int = 5) -> str:
    """Return the 1-based equal-width tier on [0, 1], or 0 if the value is not a valid probability."""
    edges = [step / n_tiers for step in range(1, n_tiers)]
    return (
        f"if({is_probability(p)}, 1 + {count_edges_below(p, edges, inclusive=True)}, 0)"
    )


def tier_shares(p: str) -> list[str]:
    """Build aggregate expressions for the fraction of rows in each decision tier."""
    tier = count_edges_below(p, TIER_EDGES, inclusive=True)
    return [
        f"avg(double({tier} = {index})) AS {name}"
        for index, name in enumerate(TIER_SHARE_COLUMNS)
    ]
