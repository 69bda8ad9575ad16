"""The courier tariff in exact decimal arithmetic.

Ratings are rounded to three places half away from zero with integer
arithmetic (a decimal ``avg`` would round twice), the payout factor is
picked from that three-place rating, and money is rounded to two places
only at the end, so no intermediate rounding leaks into a stored value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payout tiers: (upper bound of the three-place rating, exclusive; factor).
# A rating below 4 pays 0.95 of the order value, below 4.5 pays 0.93,
# below 4.9 pays 0.92, and anything else pays 0.90.
PAYOUT_TIERS: tuple[tuple[Decimal | None, Decimal], ...] = (
    (Decimal("4"), Decimal("0.95")),
    (Decimal("4.5"), Decimal("0.93")),
    (Decimal("4.9"), Decimal("0.92")),
    (None, Decimal("0.90")),
)
# The company's share of the order total, and the courier's share of tips.
PROCESSING_FEE_RATE = Decimal("0.25")
TIP_SHARE = Decimal("0.95")

RATING_TYPE = "decimal(10,3)"
FACTOR_TYPE = "decimal(3,2)"
MONEY_TYPE = "decimal(14,2)"
TOTAL_TYPE = "decimal(24,2)"


def rating_thousandths(rate_sum: Column, count: Column) -> Column:
    """``round(rate_sum / count, 3) * 1000`` half away from zero, in integers."""
    s = rate_sum.cast("bigint")
    n = count.cast("bigint")
    q = F.call_function("div", F.abs(s) * F.lit(2000) + n, n * F.lit(2))
    return F.when(n > 0, F.when(s < 0, -q).otherwise(q))


def rounded_rating(rate_sum: Column, count: Column) -> Column:
    """The mean rating rounded to three places, as ``decimal(10,3)``."""
    return (rating_thousandths(rate_sum, count).cast("decimal(20,0)") / F.lit(1000)).cast(RATING_TYPE)


def payout_factor(rating: Column, tiers=PAYOUT_TIERS) -> Column:
    """The tier factor for a three-place rating; NULL only for a NULL rating."""
    expr = None
    for bound, factor in tiers:
        value = F.lit(factor).cast(FACTOR_TYPE)
        if bound is None:
            cond = rating.isNotNull()
        else:
            cond = rating < F.lit(bound)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def tier_number(factor: Column, tiers=PAYOUT_TIERS) -> Column:
    """1 for the lowest-rating tier up to ``len(tiers)`` for the best."""
    expr = None
    for i, (_, f) in enumerate(tiers, start=1):
        cond = factor == F.lit(f).cast(FACTOR_TYPE)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def money(value: Column) -> Column:
    """Round to cents half away from zero and narrow to the stored type.

    Under ANSI mode a value of 10^12 or more fails the query instead of
    being silently truncated.
    """
    return F.round(value, 2).cast(MONEY_TYPE)


def processing_fee(total: Column, rate: Decimal = PROCESSING_FEE_RATE) -> Column:
    """Unrounded fee on an order total."""
    return total * F.lit(rate)


def courier_payout(order_value: Column, factor: Column) -> Column:
    """Unrounded payout: order value times the tier factor."""
    return order_value * factor


def courier_reward(payout: Column, tips: Column, share: Decimal = TIP_SHARE) -> Column:
    """Unrounded reward: payout plus the courier's share of tips."""
    return payout + tips * F.lit(share)
