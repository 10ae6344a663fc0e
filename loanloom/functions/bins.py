"""SQL expressions for binning numeric values."""

from __future__ import annotations

from collections.abc import Sequence

from loanloom.functions.sql import literal


def count_edges_below(x: str, edges: Sequence[float], inclusive: bool) -> str:
    """Count the ascending edges less than a non-null value (or equal to it, if ``inclusive``) by binary search."""
    comparison = ">=" if inclusive else ">"

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"if({x} {comparison} {literal(edges[mid])}, {build_search_expr(mid + 1, high)}, {build_search_expr(low, mid)})"

    return build_search_expr(0, len(edges))


def equal_width_edge(index: str, low: str, high: str, n_bins: int) -> str:
    """Return the equal-width bin edge at ``index`` (0 to ``n_bins``). The last edge is exactly ``high``."""
    return f"if({index} = {n_bins}, {high}, {low} + (({index}) * ({high} - {low})) / {n_bins})"


def equal_width_bin(x: str, low: str, high: str, n_bins: int, left_closed: bool) -> str:
    """Return the 1-based equal-width bin index of a value in [low, high], including both endpoints.

    The index is computed by division. Values within rounding error of an edge are compared with the edges directly.
    """
    position = f"(try_divide({x} - {low}, {high} - {low}) * {n_bins})"
    tolerance = f"1e-12 * {n_bins} * try_divide(greatest(abs({low}), abs({high})), {high} - {low})"
    is_past_edge = f"{equal_width_edge('_i', low, high, n_bins)} {'<=' if left_closed else '<'} {x}"
    n_edges_below = (
        f"size(filter(sequence(1, {n_bins}), _i -> _i < {n_bins} AND {is_past_edge}))"
    )
    return f"1 + if(abs({position} - rint({position})) > {tolerance}, int({position}), {n_edges_below})"
