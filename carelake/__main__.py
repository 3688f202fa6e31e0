"""Run one job from the command line.

    python -m carelake <job> <snapshot-folder> [--out <folder>] [--show N]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet. ``python -m carelake --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from carelake import jobs
from carelake.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and n != "work_dir")


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="carelake")
    ap.add_argument("job", nargs="?")
    ap.add_argument("path", nargs="?")
    ap.add_argument("--out")
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("--list", action="store_true")
    args = ap.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.path:
        ap.error(f"unknown job {args.job!r} or missing snapshot folder; see --list")
    spark = build_session(f"carelake-{args.job}")
    df = getattr(jobs, args.job)(spark, args.path)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
