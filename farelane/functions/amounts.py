"""Decimal arithmetic on amounts stored as doubles.

Casting a double to a decimal goes through a string and is slow. Nearly all amounts are whole cents,
for which integer arithmetic is exact, so only the remaining values are cast.

Spark orders NaN above every number, so an upper bound on ``abs(x)`` also excludes NaN.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

# Amounts whose absolute value exceeds this limit are treated as data errors.
MAX_DOLLARS = 1_000_000_000

_SUMS_TEMPLATE = "struct({} AS count, {} AS dollars, {} AS rest, {} AS floating)"


def is_finite(column: str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return expr(f"abs(`{column}`) < double('Infinity')")


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinity with null so that aggregates skip them."""
    return when(is_finite(column), col(column))


def to_cents(column: str) -> Column:
    """Convert dollars to integer cents, rounding half away from zero.

    Returns null for non-finite amounts and those beyond ``MAX_DOLLARS`` in magnitude.
    1.005 rounds to 101, even though its double representation is slightly below the midpoint.
    """
    dollars = f"`{column}`"
    return expr(f"""
        CASE WHEN {_is_whole_cents(dollars)} THEN bigint(rint({dollars} * 100))
             WHEN abs({dollars}) <= {MAX_DOLLARS}
             THEN bigint(try_cast({dollars} AS DECIMAL(12, 2)) * 100) END
        """)


def round_two_decimals(column: str) -> Column:
    """Round to two decimal places, half away from zero."""
    value = f"`{column}`"
    return expr(f"if({_is_whole_cents(value)}, {value}, round({value}, 2))")


def rounded_mean(column: str) -> Column:
    """Aggregate to the exact decimal mean, rounded half away from zero to two places.

    Floating-point sums are order-dependent, which affects rounding when the mean falls on a half
    cent, so this sums decimals and rounds by integer division. It falls back to the floating-point
    mean only for groups that contain NaN or infinity, or whose sum overflows decimal precision.
    """
    return _rounded_mean_from_sums(_build_sums_sql(f"`{column}`"))


def partial_mean_state(column: str) -> Column:
    """Build the partial aggregation state that :func:`merge_mean_states` merges across groups."""
    return expr(_build_sums_sql(f"`{column}`"))


def merge_mean_states(state_col: str) -> Column:
    """Merge a column of :func:`partial_mean_state` values into the overall :func:`rounded_mean`."""

    def build_exact_sum(field: str) -> str:
        is_exact = f"{state_col}.count = 0 OR {state_col}.{field} IS NOT NULL"
        return f"if(every({is_exact}), try_sum({state_col}.{field}), NULL)"

    count = f"sum({state_col}.count)"
    float_sum = f"sum({state_col}.floating)"
    return _rounded_mean_from_sums(
        _SUMS_TEMPLATE.format(
            count, build_exact_sum("dollars"), build_exact_sum("rest"), float_sum
        )
    )


def _is_whole_cents(value: str) -> str:
    return f"abs({value}) <= {MAX_DOLLARS} AND rint({value} * 100) / 100 = {value}"


def _build_sums_sql(value: str) -> str:
    """SQL for the count, the exact sum as whole dollars and a rest, and the floating-point sum.

    No decimal has room for both huge amounts and small fractions, hence the two parts. The
    dollars are null if a value does not fit a decimal.
    """
    is_whole_cents = _is_whole_cents(value)
    dollars_sum = (
        f"try_sum(if({is_whole_cents}, NULL, try_cast({value} AS DECIMAL(38))))"
    )
    fraction = (
        f"try_cast({value} AS DECIMAL(36, 18)) - try_cast({value} AS DECIMAL(18))"
    )
    cents_sum = f"try_sum(if({is_whole_cents}, bigint(rint({value} * 100)), 0))"
    fraction_sum = (
        f"cast(try_sum(if({is_whole_cents}, NULL, {fraction})) AS DECIMAL(34, 18))"
    )
    return _SUMS_TEMPLATE.format(
        f"count({value})",
        f"if(every({is_whole_cents}), 0, if(max(abs({value})) < 1e38, {dollars_sum}, NULL))",
        f"cast({cents_sum} AS DECIMAL(19)) * 0.01 + nvl({fraction_sum}, 0)",
        f"sum({value})",
    )


def _rounded_mean_from_sums(sums_sql: str) -> Column:
    """Compute the rounded mean from a struct of sums.

    ``transform`` on single-element arrays binds intermediate results, keeping the expression short.
    """
    sum_floor, sum_ceil = (
        f"try_add(try_multiply(s.dollars, 1000), cast({round_fn}(s.rest, 3) * 1000 AS DECIMAL(30)))"
        for round_fn in ("floor", "ceil")
    )
    # Sum in thousandths, truncated towards zero, then offset away from zero by half a cent per value.
    shifted_sum = f"if({sum_floor} < 0, try_subtract({sum_ceil}, 5 * s.count), try_add({sum_floor}, 5 * s.count))"
    shifted_state = f"transform(array({sums_sql}), s -> struct({shifted_sum} AS shifted, s.count, s.floating))"
    exact_mean = (
        "try_divide(s.shifted - try_mod(s.shifted, 10 * s.count), 1000 * s.count)"
    )
    mean = f"coalesce(double({exact_mean}), round(try_divide(s.floating, s.count), 2))"
    return expr(f"transform({shifted_state}, s -> {mean})[0]")
