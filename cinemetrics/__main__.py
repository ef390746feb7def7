"""Command line: run one job over a data root and save its result.

    python -m cinemetrics JOB DATA_ROOT [--out FOLDER] [--master URL] [--format parquet]
    python -m cinemetrics --list

Jobs are the ``(spark, data_root)`` functions of the ``plans`` modules.
Without ``--out`` the result's first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from cinemetrics.plans import catalog, loading, prediction, similarity, statistics
from cinemetrics.session import build_session

HELPERS = {"appended_ratings", "decoded_dump", "report_dump_files", "clustered_ratings", "load_lines", "load_text_files"}


def jobs() -> dict:
    """Every job function taking (spark, root), by name."""
    found = {}
    for module in (loading, statistics, similarity, catalog, prediction):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] and name not in HELPERS:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cinemetrics", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing data root; see --list")
    spark = build_session(f"cinemetrics-{args.job}", master=args.master)
    result = available[args.job](spark, args.root)
    if args.out:
        result.write.format(args.format).mode("errorifexists").save(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
