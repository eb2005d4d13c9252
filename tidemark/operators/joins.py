"""Order / confirmation joins and the left join's changelog.

Orders and confirmations share ``order_no``. Besides the plain left join, a
streaming left join publishes a changelog: an order seen before any of its
confirmations is emitted padded with nulls, and its first confirmation retracts
that padded row. Replayed in batch, "before" means an earlier confirmation
time: a confirmation is earlier than an order when its ``ts_long`` is lower,
and an order with a null ``ts_long`` has none earlier.

For each order:

* no earlier confirmation -> one padded insert (``is_acc`` true);
* no earlier confirmation, but some match -> also one padded retraction;
* one insert per matching (order, confirmation) pair.

Inserts minus retractions is exactly the left join. The changelog is built
from one shuffle join on ``order_no``; the per-order flags are windows
partitioned by (order_no, order offset), which the join's hash partitioning
already satisfies, so no further exchange happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONFIRM_FIELDS = ["acct_id", "trade_dir", "trade_price", "trade_vol"]


def prefixed(df: DataFrame, prefix: str, keep: tuple[str, ...] = ("order_no",)) -> DataFrame:
    return df.select(*[F.col(c).alias(c if c in keep else prefix + c) for c in df.columns])


def left_join_orders(orders: DataFrame, confirms: DataFrame) -> DataFrame:
    """``orders`` (columns prefixed ``o_``) left-joined to ``confirms`` (``c_``) on order_no."""
    return prefixed(orders, "o_").join(prefixed(confirms, "c_"), "order_no", "left")


def changelog(orders: DataFrame, confirms: DataFrame) -> DataFrame:
    """The left join's insert / retraction changelog (see module doc).

    ``orders`` needs msg_offset, order_no, sec_code, order_type, ts_long;
    ``confirms`` needs msg_offset, order_no, ts_long and the confirmation
    fields. Output: sec_code, order_type, acct_id, trade_dir, trade_price,
    trade_vol, ts_long, is_acc.
    """
    joined = left_join_orders(
        orders.select("msg_offset", "order_no", "sec_code", "order_type", "ts_long"),
        confirms.select("msg_offset", "order_no", "ts_long", *CONFIRM_FIELDS),
    )
    per_order = Window.partitionBy("order_no", "o_msg_offset")
    earlier = F.max(F.when(F.col("c_ts_long") < F.col("o_ts_long"), 1)).over(per_order).isNotNull()
    matched = F.count("c_msg_offset").over(per_order) > 0
    first = F.row_number().over(per_order.orderBy("c_msg_offset")) == 1
    flagged = joined.select("*", earlier.alias("_earlier"), matched.alias("_matched"), first.alias("_first"))

    def event(confirmed: bool, is_acc: bool):
        conf = [F.col("c_" + c) if confirmed else F.lit(None).cast(t) for c, t in
                zip(CONFIRM_FIELDS, ["string", "string", "bigint", "bigint"])]
        return F.struct(
            F.col("o_sec_code").alias("sec_code"),
            F.col("o_order_type").alias("order_type"),
            *[v.alias(c) for v, c in zip(conf, CONFIRM_FIELDS)],
            F.col("o_ts_long").alias("ts_long"),
            F.lit(is_acc).alias("is_acc"),
        )

    padded = F.col("_first") & ~F.col("_earlier")
    events = F.array(
        F.when(F.col("c_msg_offset").isNotNull(), event(True, True)),
        F.when(padded, event(False, True)),
        F.when(padded & F.col("_matched"), event(False, False)),
    )
    return flagged.select(F.inline(F.filter(events, lambda e: e.isNotNull())))


def window_pairs(orders: DataFrame, confirms: DataFrame, seconds: int) -> DataFrame:
    """Pairs with equal order_no inside one window, two tagged rows per pair.

    Both inputs need msg_offset, order_no, acct_id, trade_dir, ts_long and
    their price / volume columns (``order_price, order_vol`` and
    ``trade_price, trade_vol``). The join key is (order_no, window start), so
    only rows of the same window meet.
    """
    size = seconds * 1_000_000

    def windowed(df: DataFrame, prefix: str, price: str, vol: str) -> DataFrame:
        ws = F.col("ts_long") - F.pmod(F.col("ts_long"), F.lit(size))
        return df.where(F.col("ts_long").isNotNull()).select(
            "order_no",
            ws.alias("_ws"),
            F.struct(
                F.col("msg_offset"), F.col("acct_id"), F.col("trade_dir"),
                F.col(price).alias("price"), F.col(vol).alias("vol"), F.col("ts_long"),
            ).alias(prefix),
        )

    o = windowed(orders, "o", "order_price", "order_vol")
    c = windowed(confirms, "c", "trade_price", "trade_vol")
    pairs = o.join(c, ["order_no", "_ws"], "inner")
    tagged = F.array(
        F.struct(F.lit("order").alias("tag"), F.col("o").alias("row")),
        F.struct(F.lit("confirm").alias("tag"), F.col("c").alias("row")),
    )
    return pairs.select("order_no", F.timestamp_micros("_ws").alias("window_start"), F.explode(tagged).alias("_t")).select(
        F.col("_t.tag").alias("tag"),
        "order_no",
        "window_start",
        "_t.row.msg_offset",
        "_t.row.acct_id",
        "_t.row.trade_dir",
        "_t.row.price",
        "_t.row.vol",
        "_t.row.ts_long",
    )


def window_cogroup(orders: DataFrame, confirms: DataFrame, seconds: int) -> DataFrame:
    """Per (order_no, window): the sorted offsets of each side; empty lists,
    never null, for a side with no rows."""
    size = seconds * 1_000_000

    def tagged(df: DataFrame, side: int) -> DataFrame:
        ws = F.col("ts_long") - F.pmod(F.col("ts_long"), F.lit(size))
        return df.where(F.col("ts_long").isNotNull()).select(
            "order_no", ws.alias("_ws"), F.lit(side).alias("_side"), "msg_offset"
        )

    both = tagged(orders, 0).unionByName(tagged(confirms, 1))
    grouped = both.groupBy("order_no", "_ws").agg(
        F.array_sort(F.collect_list(F.when(F.col("_side") == 0, F.col("msg_offset")))).alias("order_offsets"),
        F.array_sort(F.collect_list(F.when(F.col("_side") == 1, F.col("msg_offset")))).alias("confirm_offsets"),
    )
    return grouped.select(
        "order_no",
        F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros(F.col("_ws") + size).alias("window_end"),
        "order_offsets",
        "confirm_offsets",
    )


def connect(orders: DataFrame, confirms: DataFrame) -> DataFrame:
    """Orders and confirmations as one stream tagged by side; columns a side
    lacks are null."""
    shared = ["msg_offset", "order_no", "acct_id", "trade_dir", "ts_long"]
    o = orders.select(F.lit("order").alias("side"), *shared, "sec_code", "order_type", "order_price", "order_vol")
    c = confirms.select(F.lit("confirm").alias("side"), *shared, "trade_price", "trade_vol")
    return o.unionByName(c, allowMissingColumns=True).select(
        "side", *shared, "sec_code", "order_type", "order_price", "order_vol", "trade_price", "trade_vol"
    )


def strip_flag(changes: DataFrame) -> DataFrame:
    """The changelog without its flag: retractions then read as inserts.

    Only for consumers that ask for it; net rows (``net_rows``) are the
    default reading of a changelog.
    """
    return changes.drop("is_acc")


def inserts_only(changes: DataFrame) -> DataFrame:
    """The insert rows of a changelog."""
    return changes.where(F.col("is_acc"))


def net_rows(changes: DataFrame) -> DataFrame:
    """Inserts minus retractions, as a multiset (``exceptAll``)."""
    cols = [c for c in changes.columns if c != "is_acc"]
    return inserts_only(changes).select(*cols).exceptAll(changes.where(~F.col("is_acc")).select(*cols))
