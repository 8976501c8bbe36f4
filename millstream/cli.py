"""Run a named job from the command line.

    python -m millstream.cli list
    python -m millstream.cli run sensor_totals --root /data/telemetry --out /data/reports/sensor_totals
    python -m millstream.cli run daily_counts --root /data/telemetry --show 20

Each job reads the tables of ``--root`` and either writes its result as
Parquet to ``--out`` (replacing it) or prints the first ``--show`` rows.
"""

from __future__ import annotations

import argparse
import inspect

from millstream.plans import (
    archive_reports,
    fleet_reports,
    jobs,
    message_reports,
    models,
    service_reports,
    streams,
    text_reports,
    view_reports,
)
from millstream.session import build_session

JOB_MODULES = [archive_reports, message_reports, view_reports, text_reports, fleet_reports, service_reports, jobs, streams, models]


def available_jobs() -> dict:
    """Public functions of the plan modules that need no more than ``(spark, root)``."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            needed = [p.name for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty]
            if needed == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="millstream")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding the input tables")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.command == "list":
        for name, fn in sorted(found.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session(f"millstream-{args.job}", master=args.master)
    df = found[args.job](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
