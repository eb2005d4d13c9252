import os
import pathlib
import subprocess
import sys

import tidemark


PRINTING_JOB = """
import sys
from tidemark.plans.windows import idname_window_tag
from tidemark.session import build_session

spark = build_session(master="local[2]", shuffle_partitions=2, conf={"spark.checkpoint.dir": sys.argv[2]})
print("rows:", idname_window_tag(spark, sys.argv[1]).count())
"""


def test_every_row_is_printed(small_dir, tmp_path):
    # In a process of its own: executors print past the test's own capture.
    run = subprocess.run(
        [sys.executable, "-c", PRINTING_JOB, small_dir, str(tmp_path)], capture_output=True, text=True, check=True,
        cwd=pathlib.Path(tidemark.__file__).parents[1],
    )
    assert run.stderr.count("IdNamePo{") == int(run.stdout.split("rows:")[1]) > 0
    assert "IdNamePo{" not in run.stdout


def test_early_results_of_a_table_in_several_files(spark, folder_tables):
    from tidemark.streaming.windows import early_window_results, final_values

    last = final_values(early_window_results(spark, folder_tables))
    got = last.selectExpr("unix_seconds(window_start) - 1772415000", "orders", "sum_order_price").collect()
    assert sorted(map(tuple, got)) == [(0, 3, 310), (10, 2, 200), (20, 1, 120)]
