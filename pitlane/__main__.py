"""Run one job from the command line and write its result.

    python -m pitlane JOB SOURCE_DIR OUTPUT_DIR [--format parquet|json] [--master URL]

JOB is any entry point of :mod:`pitlane.jobs` taking (spark, source_dir),
for example ``driver_dashboard`` or ``rebuild_warehouse``.  The result is
written to OUTPUT_DIR, which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from pitlane import jobs
from pitlane.session import build_session


def job_names() -> list[str]:
    """Public job functions of :mod:`pitlane.jobs`."""
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m pitlane", description="Run one pitlane job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"pitlane-{args.job}", master=args.master)
    result = getattr(jobs, args.job)(spark, args.source_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "json":
        writer.option("ignoreNullFields", "false").json(args.output_dir)
    else:
        writer.parquet(args.output_dir)


if __name__ == "__main__":
    main()
