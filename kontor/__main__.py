"""Run one job from the command line.

    python -m kontor <job> <root> [--out FOLDER] [--show N]

``<job>`` is a function of :mod:`kontor.jobs` (``python -m kontor --list``
shows them); ``<root>`` is the folder holding the ERP tables. The result is
written as Parquet to ``--out`` when given, and its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from kontor import jobs
from kontor.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m kontor", description="Run one kontor job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("root", nargs="?", help="folder holding the ERP tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            print(f"{name:36s} {(getattr(jobs, name).__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in job_names() or not args.root:
        parser.error("give a job from --list and the tables' folder")
    spark = build_session()
    result = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
