"""Exact decimal money rules: rating rounding, tiered courier pay, fees.

All literals are ``Decimal`` so no expression silently becomes a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,5)"
SETTLEMENT_MONEY = "decimal(14,2)"
RATING = "decimal(4,3)"

# Courier pay tiers by monthly rating r, tested in order:
# (upper bound, bound inclusive, share of the order sum, minimum pay).
# r < 4: 5% but at least 100; r < 4.5: 7%, 150; r < 4.9: 8%, 175; r <= 5: 10%, 200.
PAY_TIERS = (
    (Decimal("4"), False, Decimal("0.05"), Decimal("100")),
    (Decimal("4.5"), False, Decimal("0.07"), Decimal("150")),
    (Decimal("4.9"), False, Decimal("0.08"), Decimal("175")),
    (Decimal("5"), True, Decimal("0.10"), Decimal("200")),
)
# Share of the order total kept as the processing fee.
PROCESSING_FEE = Decimal("0.25")
# Share of pay plus tip that reaches the courier.
REWARD_SHARE = Decimal("0.95")


def lit_dec(value: Decimal) -> Column:
    return F.lit(value)


def round_half_up(value: Column, scale: int, type_: str) -> Column:
    """Round half away from zero (``round``, not banker's ``bround``) and store."""
    return F.round(value, scale).cast(type_)


def exact_int_div(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative whole decimals, exactly: the remainder is
    removed first, so the decimal division has nothing to round."""
    return ((a - a % b) / b).cast("decimal(38,0)")


def rounded_mean_2(total: Column, n: Column) -> Column:
    """Mean of decimal(19,5) values rounded half away from zero to 2 places.

    Computed exactly in whole numbers from the group's sum and count; an
    average taken at a fixed scale first could round a mean just below .xx5
    up to it in groups of tens of thousands of ratings.
    """
    scaled = (total * F.lit(100000)).cast("decimal(38,0)")  # 10^5 x sum: whole
    denom = (n * F.lit(2000)).cast("decimal(38,0)")
    magnitude = (F.abs(scaled) * F.lit(2) + n * F.lit(1000)).cast("decimal(38,0)")
    hundredths = F.signum(scaled).cast("decimal(38,0)") * exact_int_div(magnitude, denom)
    return F.when(n > 0, (hundredths * F.lit(Decimal("0.01"))).cast(RATING))


def tiered_pay(rate: Column, order_sum: Column, tiers=PAY_TIERS) -> Column:
    """Unrounded pay for one order: the first tier whose bound holds gives
    greatest(share x order sum, minimum).  NULL when the rating is NULL or above
    every tier; a NULL order sum earns the minimum (greatest skips NULL)."""
    expr = None
    for bound, inclusive, share, minimum in tiers:
        cond = rate <= lit_dec(bound) if inclusive else rate < lit_dec(bound)
        value = F.greatest(order_sum * lit_dec(share), lit_dec(minimum))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def courier_reward(pay_unrounded: Column, tip: Column, share: Decimal = REWARD_SHARE) -> Column:
    """(pay + tip) x 0.95 from the unrounded pay; NULL if either is NULL."""
    return (pay_unrounded + tip) * lit_dec(share)


def processing_fee(total: Column, share: Decimal = PROCESSING_FEE) -> Column:
    return total * lit_dec(share)
