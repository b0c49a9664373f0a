"""Run one job from the command line.

    python -m tillstar <job> <source_dir> [--out PATH] [--format parquet|csv] [--show N]

The checked load, the quarantined load and the source validation end with
status 1 if they reject anything.  Without --out the first rows are printed.  `python -m tillstar --list` lists jobs.
"""

from __future__ import annotations

import argparse
import inspect

from tillstar import jobs
from tillstar.session import build_session


# Condition on the rows of a report that must fail the run.
FAILURES = {"source_validation_report": "NOT passed", "checked_fact_load": "NOT published", "quarantined_fact_load": "TRUE"}


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tillstar", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--source-format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.source_dir:
        parser.error("give a job from --list and a source folder")
    spark = build_session(args.master)
    spark.conf.set("spark.tillstar.source.format", args.source_format)
    result = getattr(jobs, args.job)(spark, args.source_dir)
    failure = FAILURES.get(args.job)
    if failure:
        result = result.persist()
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if failure and not result.where(failure).isEmpty():
        raise SystemExit(1)


if __name__ == "__main__":
    main()
