"""Run one job from the command line.

    python -m ledgerlake JOB TABLES_DIR [OUTPUT] [--master local[8]] [--show N]
    python -m ledgerlake ingest STORAGE_ROOT TABLES_DIR [--registry FILE ...] [--master local[8]]
    python -m ledgerlake load TABLES_DIR [--master local[8]]

Writes the job's result as Parquet to OUTPUT when given, otherwise prints its first rows.
``ingest`` expands raw ZIP and CSV statement storage into the statement tables that the jobs
read, and the first readable registry file into the registry table. ``load`` loads both into
the warehouse of TABLES_DIR, from which the analytic jobs then answer. ``python -m ledgerlake --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerlake import jobs
from ledgerlake.plans.warehouse import load_tables
from ledgerlake.session import build_session
from ledgerlake.sources.registry import resolve_registry
from ledgerlake.sources.storage import ingest_statement_store
from ledgerlake.tables import REGISTRY_ROWS, table_path


def available_jobs() -> dict:
    """Every public ``job(spark, tables_dir)`` function of ``ledgerlake.jobs``."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--registry", nargs="+", default=[])
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.job == "ingest":
        if not args.tables_dir or not args.output:
            parser.error("ingest needs STORAGE_ROOT and TABLES_DIR")
        spark = build_session(args.master)
        registry, source = resolve_registry(spark, args.registry)
        if args.registry and registry is None:
            parser.error(f"no readable registry among {args.registry}")
        written = ingest_statement_store(spark, args.tables_dir, args.output)
        if registry is not None:
            written[REGISTRY_ROWS] = table_path(args.output, REGISTRY_ROWS)
            registry.write.mode("overwrite").parquet(written[REGISTRY_ROWS])
            print(f"registry read from {source}")
        for table, path in written.items():
            print(f"{table:20s} {path}")
        return
    if args.job == "load" and args.tables_dir:
        load_tables(build_session(args.master), args.tables_dir)["stage_counts"].show(truncate=False)
        return
    if args.list or not args.job:
        for name, fn in sorted(known.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in known or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR; see --list")
    spark = build_session(args.master)
    result = known[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
