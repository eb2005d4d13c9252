"""The self-trade ratio: the share of signed turnover from accounts that trade
both sides of a security within a group (a window, a day, or all time).

For each group:

1. skip rows with a null order type, price or volume, or a blank account or
   direction;
2. shares = volume div 1000; skip rows with shares <= 0;
3. amount = price * shares, negated when the order type is not 0;
4. total = sum of amounts (unknown directions count here too);
5. per exact account, buy sums amounts whose direction is 'b' (any case,
   untrimmed) and sell those with 's';
6. self = sum of buy + sell over accounts with at least one buy row and one
   sell row (a side netting to zero is still present);
7. ratio = self / total rounded half away from zero to 2 places, exactly.

The computation is two built-in aggregations: by group and account, then by
group. Both get map-side partial aggregation, so a security holding a large
share of all rows is spread over many tasks in the first shuffle and only its
per-account partial sums travel in the second.

With a ``sign`` column (+1 insert, -1 retraction) a retraction removes exactly
what its insert added: amounts and side counts are signed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.money import round_ratio_half_away, signed_amount, whole_shares
from tidemark.functions.text import not_blank


def valid_ratio_row(order_type: Column, acct: Column, direction: Column, price: Column, volume: Column) -> Column:
    return F.coalesce(
        order_type.isNotNull()
        & price.isNotNull()
        & volume.isNotNull()
        & not_blank(acct)
        & not_blank(direction)
        & (whole_shares(volume) > 0),
        F.lit(False),
    )


PARTIAL_SUMS = ["_rows", "_amt", "_buy", "_sell", "_nb", "_ns"]


def self_trade_partials(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_type: str = "order_type",
    acct: str = "acct_id",
    direction: str = "trade_dir",
    price: str = "order_price",
    volume: str = "order_vol",
    sign: str | None = None,
) -> DataFrame:
    """Per group and account (``_acct``; null collects skipped rows): row
    count and signed sums. Partials of disjoint row sets merge by addition
    (``merge_partials``)."""
    groups = list(group_cols)
    ot, ac, di, pr, vo = (F.col(c) for c in (order_type, acct, direction, price, volume))
    valid = valid_ratio_row(ot, ac, di, pr, vo)
    weight = F.col(sign).cast("bigint") if sign else F.lit(1).cast("bigint")
    amount = signed_amount(ot, pr, vo) * weight
    d = F.lower(di)
    return (
        rows.select(
            *groups,
            F.when(valid, ac).alias("_acct"),
            weight.alias("_w"),
            F.when(valid, amount).alias("_a"),
            F.when(valid & (d == "b"), amount).alias("_b"),
            F.when(valid & (d == "s"), amount).alias("_s"),
            F.when(valid & (d == "b"), weight).alias("_cb"),
            F.when(valid & (d == "s"), weight).alias("_cs"),
        )
        .groupBy(*groups, "_acct")
        .agg(
            F.sum("_w").alias("_rows"),
            F.sum("_a").alias("_amt"),
            F.sum("_b").alias("_buy"),
            F.sum("_s").alias("_sell"),
            F.sum("_cb").alias("_nb"),
            F.sum("_cs").alias("_ns"),
        )
    )


def merge_partials(partials: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add up partials sharing a group and account."""
    return partials.groupBy(*group_cols, "_acct").agg(*[F.sum(c).alias(c) for c in PARTIAL_SUMS])


def ratio_from_partials(partials: DataFrame, group_cols: Sequence[str], when_not_positive: str = "drop") -> DataFrame:
    """Per group: ``n_rows``, ``total``, ``self_amount``,
    ``two_sided_accounts`` and ``alert_percent`` from per-account partials."""
    groups = list(group_cols)
    two_sided = F.coalesce(F.col("_nb") > 0, F.lit(False)) & F.coalesce(F.col("_ns") > 0, F.lit(False))
    per_group = partials.groupBy(*groups).agg(
        F.sum("_rows").alias("n_rows"),
        F.sum("_amt").alias("total"),
        F.coalesce(
            F.sum(F.when(two_sided, F.coalesce(F.col("_buy"), F.lit(0)) + F.coalesce(F.col("_sell"), F.lit(0)))),
            F.lit(0),
        ).alias("self_amount"),
        F.count(F.when(two_sided, F.lit(1))).alias("two_sided_accounts"),
    )
    positive = F.coalesce(F.col("total") > 0, F.lit(False))
    ratio = round_ratio_half_away(F.col("self_amount"), F.col("total"), 2)
    if when_not_positive == "drop":
        return per_group.where(positive).withColumn("alert_percent", ratio)
    fallback = F.lit(0.0) if when_not_positive == "zero" else F.lit(None).cast("double")
    return per_group.withColumn("alert_percent", F.when(positive, ratio).otherwise(fallback))


def self_trade_ratio(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_type: str = "order_type",
    acct: str = "acct_id",
    direction: str = "trade_dir",
    price: str = "order_price",
    volume: str = "order_vol",
    sign: str | None = None,
    when_not_positive: str = "drop",
) -> DataFrame:
    """Per group: ``n_rows``, ``total``, ``self_amount``, ``two_sided_accounts``
    and ``alert_percent``.

    ``when_not_positive`` decides the groups whose total is not positive
    (including groups whose rows were all skipped): ``"drop"`` removes them,
    ``"zero"`` reports 0.0, ``"null"`` reports null.
    """
    partials = self_trade_partials(rows, group_cols, order_type, acct, direction, price, volume, sign)
    return ratio_from_partials(partials, group_cols, when_not_positive)
