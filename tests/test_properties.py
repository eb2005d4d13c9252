"""Property tests against plain-Python brute force on small generated rows."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.prefix import global_chunks, prefix_aggregate
from tidemark.operators.selftrade import self_trade_ratio

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

offsets_and_values = st.lists(
    st.tuples(st.integers(0, 10_000), st.one_of(st.none(), st.integers(-50, 50))), min_size=1, max_size=60,
    unique_by=lambda t: t[0],
)


@SETTINGS
@given(rows=offsets_and_values, chunks=st.integers(1, 7))
def test_prior_max_equals_brute_force(spark, rows, chunks):
    df = spark.createDataFrame(rows, "off long, v long")
    chunk = global_chunks(df, "off", min_chunks=chunks)
    got = {r.off: r.hi for r in prefix_aggregate(df, "v", "hi", ["off"], chunk).collect()}
    for off, _ in rows:
        earlier = [v for o, v in rows if o < off and v is not None]
        assert got[off] == (max(earlier) if earlier else None)


@SETTINGS
@given(rows=offsets_and_values, keys=st.lists(st.sampled_from(["a", "b", None]), min_size=60, max_size=60))
def test_keyed_running_sum_equals_brute_force(spark, rows, keys):
    data = [(k, o, v) for (o, v), k in zip(rows, keys)]
    df = spark.createDataFrame(data, "k string, off long, v long")
    out = prefix_aggregate(
        df, "v", "s", ["off"], (F.col("off") / 997).cast("bigint"), partition_cols=["k"], agg="sum", inclusive=True
    )
    got = {(r.k, r.off): r.s for r in out.collect()}
    for k, off, _ in data:
        upto = [v for kk, o, v in data if kk == k and o <= off and v is not None]
        assert got[(k, off)] == (sum(upto) if upto else None)


def brute_ratio(rows):
    total, buy, sell, nb, ns = 0, {}, {}, {}, {}
    valid = 0
    for t, a, d, p, v in rows:
        if t is None or p is None or v is None or a is None or not a.strip() or d is None or not d.strip():
            continue
        shares = int(v / 1000)
        if shares <= 0:
            continue
        amt = p * shares * (-1 if t != 0 else 1)
        total += amt
        valid += 1
        if d.lower() == "b":
            buy[a] = buy.get(a, 0) + amt
            nb[a] = nb.get(a, 0) + 1
        elif d.lower() == "s":
            sell[a] = sell.get(a, 0) + amt
            ns[a] = ns.get(a, 0) + 1
    if valid == 0 or total <= 0:
        return None
    self_amt = sum(buy.get(a, 0) + sell.get(a, 0) for a in set(nb) & set(ns))
    q = (Decimal(self_amt) / Decimal(total)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return float(q)


order_rows = st.lists(
    st.tuples(
        st.sampled_from([0, 1, 2, None]),
        st.sampled_from(["A", "B", "C", " ", "\t", None]),
        st.sampled_from(["B", "b", "S", "s", "X", " B", None]),
        st.one_of(st.none(), st.integers(0, 3000)),
        st.one_of(st.none(), st.integers(-2000, 9000)),
    ),
    min_size=1,
    max_size=25,
)


@SETTINGS
@given(rows=order_rows, parts=st.integers(1, 5))
def test_ratio_equals_brute_force_under_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(
        [("P", *r) for r in rows],
        "sec_code string, order_type long, acct_id string, trade_dir string, order_price long, order_vol long",
    ).repartition(parts)
    got = [r.alert_percent for r in self_trade_ratio(df, ["sec_code"]).collect()]
    expected = brute_ratio(rows)
    assert got == ([] if expected is None else [expected])
