"""Run one report job from the command line.

    python -m litterlens JOB TABLES_DIR [--out PATH] [--format parquet|json|csv]
    python -m litterlens --list

Without ``--out`` the first rows are shown; with it the whole result is written
by the executors (nothing is collected to the driver).
"""

from __future__ import annotations

import argparse
import inspect

from litterlens.plans import jobs, streams
from litterlens.session import build_session


def available() -> dict:
    found = {}
    for module in (jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="litterlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    catalogue = available()
    if args.list or not args.job:
        print("\n".join(sorted(catalogue)))
        return
    if args.job not in catalogue or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder: {args.job!r}")
    spark = build_session()
    result = catalogue[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
