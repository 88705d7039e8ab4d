"""Builders of the DuckDB SQL kept beside each job as its test oracle.

DuckDB divides decimals in floating point, so exact means are written in
128-bit integer arithmetic: the sum's unscaled value ``U`` (scale 18) and
the count ``n`` give ``round_half_away(U / n)`` at any scale up to 18.
"""

from __future__ import annotations


def unscaled(expr: str) -> str:
    """The scale-18 unscaled HUGEINT of a decimal expression."""
    return f"replace(cast(cast({expr} AS DECIMAL(38,18)) AS VARCHAR), '.', '')::HUGEINT"


def mean(sum_expr: str, n_expr: str, scale: int = 18) -> str:
    """Exact ``sum / n`` rounded half away from zero to ``scale`` places, as
    ``DECIMAL(38, scale)``; null when ``n`` is 0."""
    u = unscaled(sum_expr)
    f = 10 ** (18 - scale)
    unit = 10 ** scale
    q = f"((2 * abs({u}) + ({n_expr})::HUGEINT * {f}) // (2 * ({n_expr})::HUGEINT * {f}))"
    frac = f"|| '.' || lpad(({q} % {unit})::VARCHAR, {scale}, '0')" if scale > 0 else ""
    text = f"(CASE WHEN {u} < 0 THEN '-' ELSE '' END || ({q} // {unit})::VARCHAR {frac})"
    return f"(CASE WHEN ({n_expr}) > 0 THEN CAST({text} AS DECIMAL(38,{scale})) END)"


def ts_ms(ms_expr: str) -> str:
    """Timestamp of epoch milliseconds."""
    return f"make_timestamp(({ms_expr})::BIGINT * 1000)"


def floor_to(expr: str, unit: int) -> str:
    """Greatest multiple of ``unit`` not above ``expr`` (negatives too)."""
    return f"(({expr}) - ((({expr}) % {unit}) + {unit}) % {unit})"


# Counted rows of the sample log: usable and with copies removed.
COUNTED_LOG = (
    'SELECT DISTINCT "partition", "offset", ts, epoch_ms(ts) AS t, machine, cpu, ram '
    "FROM sample_log WHERE machine IS NOT NULL AND cpu IS NOT NULL AND ram IS NOT NULL"
)
