import os

from pyspark.sql import functions as F

from tests.conftest import rows_of
from tidemark.plans import surveillance as sv
from tidemark.streaming import selftrade as st


def _write_ranges(spark, df, folder, name, bounds):
    """Write rows of ``df`` whose msg_offset falls in each [lo, hi) range as
    one Parquet file ``<name>-<i>.parquet`` in ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for i, (lo, hi) in enumerate(bounds):
        part = df.where((F.col("msg_offset") >= lo) & (F.col("msg_offset") < hi))
        tmp = os.path.join(folder, f"_tmp_{name}_{i}")
        part.coalesce(1).write.parquet(tmp)
        f = [x for x in os.listdir(tmp) if x.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, f), os.path.join(folder, f"{name}-{i}.parquet"))


def _bounds(df, n):
    lo, hi = df.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    step = (hi - lo) // n + 1
    return [(lo + i * step, lo + (i + 1) * step) for i in range(n)]


def test_stream_equals_batch(spark, data_dir):
    streamed = st.resumable_self_trade(spark, data_dir)
    assert rows_of(streamed) == rows_of(sv.self_trade_alert(spark, data_dir))


def test_stop_and_restart_loses_and_repeats_nothing(spark, data_dir, tmp_path):
    msgs = spark.read.parquet(f"{data_dir}/order_messages.parquet")
    bounds = _bounds(msgs, 5)
    folder = str(tmp_path / "topic")
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    _write_ranges(spark, msgs, folder, "order_messages", bounds[:2])
    first = st.run_resumable_alerts(spark, folder, state, ckpt, flush=False, max_files_per_trigger=1)
    assert first.last_batch()[0] == 1
    # Replaying a committed batch changes nothing.
    before = rows_of(first.alerts())
    first.process(msgs.where(F.col("msg_offset") < bounds[0][1]), 0)
    assert rows_of(first.alerts()) == before
    # Restart after more records arrive.
    _write_ranges(spark, msgs, folder, "order_messages_late", bounds[2:])
    second = st.run_resumable_alerts(spark, folder, state, ckpt, max_files_per_trigger=1)
    assert rows_of(second.alerts()) == rows_of(sv.self_trade_alert(spark, data_dir))


def test_redelivered_copy_in_later_batch_counts_once(spark, tmp_path):
    # Records made up for the test: one security, two accounts, 10 s windows.
    def rec(off, acct, d, ts_ms):
        return (off, f'{{"order_type":0,"acct_id":"{acct}","sec_code":"P","trade_dir":"{d}","order_price":100,"order_vol":1000,"ts_long":{ts_ms}}}')

    rows = [rec(1, "A", "B", 1_000_000_000_000), rec(2, "A", "S", 1_000_000_001_000), rec(3, "C", "B", 1_000_000_002_000)]
    state = st.ResumableAlerts(spark, str(tmp_path / "s"))
    schema = "msg_offset long, value string"
    state.process(spark.createDataFrame(rows, schema), 0)
    state.process(spark.createDataFrame([rows[2], rec(4, "C", "S", 1_000_000_003_000)], schema), 1)
    state.flush()
    got = state.alerts().collect()
    assert len(got) == 1 and got[0].alert_percent == 1.0


def test_batches_add_files_and_rewrite_none(spark, data_dir, tmp_path):
    msgs = spark.read.parquet(f"{data_dir}/order_messages.parquet")
    job = st.ResumableAlerts(spark, str(tmp_path / "s"))
    written = {}
    for batch_id, (lo, hi) in enumerate(_bounds(msgs, 4)):
        job.process(msgs.where((F.col("msg_offset") >= lo) & (F.col("msg_offset") < hi)), batch_id)
        now = {str(f): f.stat().st_mtime_ns for f in (tmp_path / "s").rglob("*.parquet")}
        assert written.items() <= now.items()
        written = now
    # A batch with late and unreadable records only (made up for the test) changes nothing.
    before = rows_of(job.alerts())
    late = [(10**9, '{"sec_code":"P","acct_id":"A","trade_dir":"B","ts_long":1000000000000}'), (10**9 + 1, "{")]
    job.process(spark.createDataFrame(late, "msg_offset long, value string"), 4)
    assert rows_of(job.alerts()) == before
    # Open windows need few batches, not the whole history.
    assert job.last_batch()[2] >= 2
    job.flush()
    assert rows_of(job.alerts()) == rows_of(sv.self_trade_alert(spark, data_dir))


def test_drained_runs_resume_without_losing_alerts(spark, data_dir, tmp_path):
    msgs = spark.read.parquet(f"{data_dir}/order_messages.parquet")
    folder = str(tmp_path / "topic")
    bounds = _bounds(msgs, 3)
    for i in range(3):
        _write_ranges(spark, msgs, folder, f"order_messages{i}", bounds[i : i + 1])
        job = st.run_resumable_alerts(spark, folder, str(tmp_path / "state"), str(tmp_path / "ck"))
    assert rows_of(job.alerts()) == rows_of(sv.self_trade_alert(spark, data_dir))


def test_crash_after_writes_restarts_cleanly(spark, data_dir, tmp_path):
    msgs = spark.read.parquet(f"{data_dir}/order_messages.parquet")
    folder = str(tmp_path / "topic")
    _write_ranges(spark, msgs, folder, "order_messages", _bounds(msgs, 3))
    state = st.ResumableAlerts(spark, str(tmp_path / "state"))
    crashed = []

    def flaky(batch, batch_id):
        state.process(batch, batch_id)
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            # Simulated executor loss after the batch's writes, before Spark
            # records the batch as done: Spark re-runs the batch on restart.
            raise RuntimeError("simulated failure")

    job = st.run_resumable_alerts(
        spark, folder, str(tmp_path / "state"), str(tmp_path / "ck"), restart_delay_seconds=0.1, process=flaky,
        max_files_per_trigger=1,
    )
    assert crashed == [1]
    assert rows_of(job.alerts()) == rows_of(sv.self_trade_alert(spark, data_dir))
