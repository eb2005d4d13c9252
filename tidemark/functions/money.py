"""Order arithmetic: whole shares, signed turnover, order side, exact rounding.

Prices are integer cents and volumes integer thousandths of a share, so all
turnover arithmetic stays in exact integers, wide enough for any price times any
volume; only the final ratio is a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Volumes carry three decimals: 100 shares is 100000.
VOLUME_SCALE = 1000
AMOUNT = "decimal(38,0)"


def int_div(num: Column, den: Column | int) -> Column:
    """Integral division truncating toward zero (SQL ``div``)."""
    if not isinstance(den, Column):
        den = F.lit(den)
    return F.call_function("div", num, den)


def whole_shares(volume: Column) -> Column:
    """Whole shares in a volume (integer division toward zero)."""
    return int_div(volume, VOLUME_SCALE)


def signed_amount(order_type: Column, price: Column, volume: Column) -> Column:
    """price x whole shares, negated when ``order_type`` is not 0.

    A whole DECIMAL, as one mistyped price can exceed 64 bits. Null when any
    input is null.
    """
    amount = price.cast("decimal(20,0)") * whole_shares(volume).cast("decimal(18,0)")
    return F.when(order_type.isNull(), F.lit(None).cast(AMOUNT)).when(
        order_type != 0, -amount
    ).otherwise(amount)


def order_side(direction: Column) -> Column:
    """'buy' for b/B, 'sell' for s/S, null otherwise; no trimming."""
    d = F.lower(direction)
    return F.when(d == "b", F.lit("buy")).when(d == "s", F.lit("sell"))


def round_ratio_half_away(num: Column, den: Column, places: int = 2) -> Column:
    """num / den rounded half away from zero to ``places`` decimals, exactly.

    Works on the integers themselves, so there is no intermediate decimal or
    double rounding: the result is
    sign(num/den) * ((2 * 10^places * |num| + |den|) div (2 * |den|)) / 10^places.
    Null when either input is null or den is 0.
    """
    scale = 10**places
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    negative = (n < 0) != (d < 0)
    q = int_div(F.abs(n) * (2 * scale) + F.abs(d), F.abs(d) * 2)
    signed = F.when(negative & (q != 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / scale)
