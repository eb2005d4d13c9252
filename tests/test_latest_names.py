from tidemark.streaming.latest_names import follow_latest_names


def test_days_may_land_out_of_order_and_twice(spark, tmp_path):
    days = f"{tmp_path}/days"

    def land(dt, rows):
        frame = spark.createDataFrame([(*r, dt) for r in rows], "channel string, name string, landed string, dt string")
        frame.selectExpr("channel", "name", "cast(landed as timestamp) landed_at", "dt").write.mode("append").partitionBy("dt").parquet(days)

    def followed():
        found = follow_latest_names(spark, days, f"{tmp_path}/names", f"{tmp_path}/checkpoint").collect()
        return {r.channel: (r.name, r.dt, r.first_dt) for r in found}

    third = [("a", "three", "2026-03-04"), ("a", "late", "2026-03-05"), ("b", None, "2026-03-04"), ("c", None, "2026-03-04"), ("c", "x", "2026-03-04")]
    land("2026-03-03", third)
    land("2026-02-20", [("a", "old", "2026-02-21"), ("z", "old", "2026-02-21")])
    land("20260309", [("a", "no day", "2026-03-09")])
    assert followed() == {"a": ("late", "2026-03-03", "2026-03-03"), "b": (None, "2026-03-03", "2026-03-03"), "c": ("x", "2026-03-03", "2026-03-03")}
    # After a restart an older day lands, and one comes again.
    land("2026-03-02", [("a", "two", "2026-03-06"), ("b", "two", "2026-03-06"), ("d", "two", "2026-03-06")])
    land("2026-03-03", third)
    assert followed() == {
        "a": ("late", "2026-03-03", "2026-03-02"), "b": (None, "2026-03-03", "2026-03-02"),
        "c": ("x", "2026-03-03", "2026-03-03"), "d": ("two", "2026-03-02", "2026-03-02"),
    }
