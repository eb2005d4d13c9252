"""Run one job from the command line and write its result.

    python -m tidemark list
    python -m tidemark run self_trade_alert --data /data/orders --out /data/out/alerts
    spark-submit --py-files tidemark.zip -m tidemark run ...   (any launcher)

``--out`` writes Parquet (or ``--format json``); without it the first rows
are shown. The session's ``spark.checkpoint.dir`` must name a shared folder
for jobs that write intermediate tables or checkpoints.
"""

from __future__ import annotations

import argparse
import sys

from tidemark.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the input tables as <name>.parquet")
    run.add_argument("--out", help="folder to write the result to")
    run.add_argument("--format", default="parquet", choices=["parquet", "json"])
    run.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    run.add_argument("--cluster", action="store_true", help="apply the cluster settings profile")
    args = parser.parse_args(argv)

    from tidemark.plans.catalog import JOBS

    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return 0
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see 'python -m tidemark list'")
    spark = build_session(app_name=f"tidemark-{args.job}", cluster=args.cluster)
    result = JOBS[args.job](spark, args.data)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
