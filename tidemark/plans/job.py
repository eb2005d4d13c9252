"""The ``job`` decorator shared by every named job.

Jobs read and write UTC event times: day, hour and window boundaries are
computed in the session time zone, so a job pins it to UTC before building
its plan. JSON objects with a repeated member keep its last value, which Spark
decides by a session setting as well.
"""

from __future__ import annotations

import functools

from pyspark.sql import SparkSession


SETTINGS = {"spark.sql.session.timeZone": "UTC", "spark.sql.variant.allowDuplicateKeys": "true"}


def job(fn):
    @functools.wraps(fn)
    def run(spark: SparkSession, data_dir: str, *args, **kwargs):
        for name, value in SETTINGS.items():
            if spark.conf.get(name, None) != value:
                spark.conf.set(name, value)
        return fn(spark, data_dir, *args, **kwargs)

    return run
