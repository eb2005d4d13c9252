from tidemark.sources.specs import TableSpec


def test_json_record_spec_with_computed_event_time(spark, data_dir):
    spec = TableSpec(
        name="orders_topic",
        source="json-records",
        path=f"{data_dir}/order_messages.parquet",
        schema="order_type BIGINT, acct_id STRING, sec_code STRING, order_price BIGINT, ts_long BIGINT",
        computed={"event_ts": "timestamp_micros(ts_long)"},
        watermark=("event_ts", "5 seconds"),
    )
    batch = spec.load(spark)
    assert batch.columns == ["msg_offset", "order_type", "acct_id", "sec_code", "order_price", "ts_long", "event_ts"]
    assert spark.sql("SELECT count(*) AS n FROM orders_topic WHERE event_ts IS NOT NULL").first().n > 0
    stream = spec.load(spark, streaming=True)
    assert stream.isStreaming


def test_csv_record_spec_is_lenient(spark, data_dir):
    spec = TableSpec(
        name="users_topic", source="csv-records", path=f"{data_dir}/user_lines.parquet",
        schema="id BIGINT, first STRING, last STRING, user_id BIGINT",
    )
    df = spec.load(spark)
    assert df.count() == spark.read.parquet(f"{data_dir}/user_lines.parquet").count()
    assert df.where("id IS NOT NULL").count() > 0
