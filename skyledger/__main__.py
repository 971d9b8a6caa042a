"""Run one job from the command line.

    python -m skyledger JOB WAREHOUSE --checkpoint-dir DIR [--day YYYY-MM-DD]
                        [--output PATH | --show N] [--master URL]

JOB is any function of ``skyledger.jobs`` taking (spark, warehouse); with
``--output`` the result is written there as Parquet, otherwise its first rows
are printed.  Jobs that load one ingestion day take today (UTC), so a scheduled
run needs no date.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import date, datetime, timezone

from skyledger import jobs
from skyledger.session import build_session


def job_names() -> list[str]:
    skip = {"open_warehouse", "next_load_day"}
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__
                  and not n.startswith("_") and n not in skip)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m skyledger", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("warehouse", help="folder holding {table}.parquet")
    parser.add_argument("--checkpoint-dir", required=True,
                        help="shared folder for checkpoints and written tables")
    parser.add_argument("--day", type=date.fromisoformat, default=datetime.now(timezone.utc).date(),
                        help="ingestion day to load (YYYY-MM-DD, default: today in UTC)")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", help="Spark master URL (default: from spark-submit)")
    args = parser.parse_args(argv)

    spark = build_session(f"skyledger-{args.job}", args.master,
                          {"spark.checkpoint.dir": args.checkpoint_dir})
    job = getattr(jobs, args.job)
    kwargs = {"day": args.day} if "day" in inspect.signature(job).parameters else {}
    if "in_place" in inspect.signature(job).parameters:
        kwargs["in_place"] = True
    result = job(spark, args.warehouse, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
