"""Exact monetary arithmetic with HALF_UP rounding (ties round away from zero).

Rates arrive as doubles and are interpreted as their shortest decimal representation, matching
Spark's cast to decimal: 0.8 is exactly eight tenths, so 1.02 / 0.8 is 1.275 and rounds to 1.28.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"
STORED_RATE_TYPE = "decimal(16,6)"

_DIVISOR_TYPE = "decimal(32,18)"
_DIVISOR_SCALE_FACTOR = 10**18
_MAX_CENTS = 9_999_999_999

# A double quotient up to _MAX_CENTS has an error below 0.00001, so it rounds correctly whenever
# it is within this distance of a whole cent.
_SAFE_ROUNDING_THRESHOLD = 0.4999


def derive_rate_columns(rate: Column) -> dict[str, Column]:
    """Derive the conversion columns from a double rate. Compute them once per rate, not per order.

    ``divisor`` is the rate at scale 18, used to divide amounts, and ``rough_divisor`` is its double
    approximation. ``exchange_rate`` is the stored rate at scale 6, or null on overflow.
    """
    divisor = rate.try_cast(_DIVISOR_TYPE)
    return {
        "divisor": divisor,
        "rough_divisor": F.coalesce(divisor.cast("double"), rate),
        "exchange_rate": rate.try_cast(STORED_RATE_TYPE),
    }


def divide_to_cents(amount: Column, divisor: Column, approx_divisor: Column) -> Column:
    """Return ``amount / divisor`` rounded to the cent, or null if it overflows ``AMOUNT_TYPE``.

    Spark's decimal division is slow, and its limited scale causes double rounding:
    1.2749999999999998 becomes 1.275 and then 1.28. The quotient is therefore computed in doubles,
    falling back to exact integer division only when it is too close to a half cent to round safely.
    """
    approx_cents = F.try_divide(amount.cast("double") * 100, approx_divisor)
    rounded_cents = F.rint(approx_cents)
    abs_divisor = F.abs(divisor)
    exact_cents = F.signum(approx_cents) * F.call_function(
        "div", F.abs(amount) * 200 + abs_divisor, abs_divisor * 2
    )
    cents = F.when(
        F.abs(approx_cents - rounded_cents) < _SAFE_ROUNDING_THRESHOLD, rounded_cents
    ).otherwise(exact_cents)
    return from_cents(F.when(F.abs(cents) <= _MAX_CENTS, cents).cast("bigint"))


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents.cast("decimal(10,0)") * F.expr("0.01BD")).cast(AMOUNT_TYPE)


def divisor_capacity(divisor: Column) -> Column:
    """Return the divisor's absolute value, capped at 1, as an integer in units of 1e-18.

    An amount converts without overflow if and only if this is at least
    ``required_capacity(amount)``. A divisor of magnitude 1 or more never causes overflow.
    """
    capped = F.least(F.abs(divisor), F.lit(1)).cast("decimal(19,18)")
    return F.call_function("div", capped, F.expr("1E-18BD"))


def required_capacity(amount: Column) -> Column:
    """Return the minimum ``divisor_capacity`` needed to convert an amount without overflow."""
    doubled_cents = (F.abs(amount) * 200).cast("decimal(11,0)")
    return (
        F.call_function(
            "div", doubled_cents * _DIVISOR_SCALE_FACTOR, F.lit(2 * _MAX_CENTS + 1)
        )
        + 1
    )


def total(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0.00 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)
