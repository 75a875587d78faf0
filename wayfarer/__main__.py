"""Run one job from the command line.

    python -m wayfarer <job> <source_dir> [--output PATH | --show N] [--master URL]
                       [--location PATH] [--workspace PATH]

``job`` is any function of ``wayfarer.plans.jobs`` taking ``(spark, source_dir)``.
With ``--output`` the result is written as Parquet to a new path; otherwise the
first ``--show`` rows are printed. Scheduled jobs take the ``--location`` of their table
and the ``--workspace`` of their run log and outbox, and build on what is there. ``spark.checkpoint.dir`` must be set (for
example with ``--conf`` in ``spark-submit``) for jobs that write tables.
"""

from __future__ import annotations

import argparse
import inspect

from wayfarer.plans import jobs
from wayfarer.session import build_session


def job_names() -> list[str]:
    """Public job functions of ``plans.jobs``."""
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wayfarer", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder holding the source tables as <name>.parquet")
    parser.add_argument("--output", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", help="Spark master, when not launched by spark-submit")
    parser.add_argument("--location", help="folder of the table that the job keeps up to date")
    parser.add_argument("--workspace", help="folder of the job's run log, answers and outbox")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    kept = {name: value for name in ("location", "workspace") if (value := getattr(args, name))}
    if unknown := kept.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{min(unknown)}")
    spark = build_session(master=args.master, app_name=f"wayfarer-{args.job}")
    result = job(spark, args.source_dir, **kept)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
