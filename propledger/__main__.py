"""Command line: ``python -m propledger <command> ...``.

    build    --raw DIR --out DIR [--photo-prefix URL]
             rebuild every model from the raw tables and publish it by layer
    run      JOB --raw DIR --out DIR
             run one job over the raw tables and store its result as Parquet
    list     show the runnable jobs
"""

from __future__ import annotations

import argparse
import sys

from propledger.plans import build as b
from propledger.plans import activity_jobs, build_jobs, ingest_jobs, model_jobs, report_jobs
from propledger.plans.inputs import load_inputs
from propledger.plans.models import DEFAULT_PHOTO_PREFIX
from propledger.session import build_session
from propledger.streaming import stream_jobs

JOB_MODULES = (model_jobs, report_jobs, ingest_jobs, build_jobs, activity_jobs, stream_jobs)


def runnable_jobs() -> dict:
    """Public functions of the job modules that take (session, folder)."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "base_dir")):
                jobs[name] = fn
    return jobs


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="propledger")
    sub = parser.add_subparsers(dest="command", required=True)
    p_build = sub.add_parser("build")
    p_build.add_argument("--raw", required=True)
    p_build.add_argument("--out", required=True)
    p_build.add_argument("--photo-prefix", default=DEFAULT_PHOTO_PREFIX)
    p_run = sub.add_parser("run")
    p_run.add_argument("job")
    p_run.add_argument("--raw", required=True)
    p_run.add_argument("--out", required=True)
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(runnable_jobs())))
        return 0
    spark = build_session()
    if args.command == "build":
        paths = b.build_all(spark, load_inputs(spark, args.raw), args.out, raw_dir=args.raw,
                            photo_prefix=args.photo_prefix)
        for name, path in sorted(paths.items()):
            print(f"{name}\t{path}")
        return 0
    jobs = runnable_jobs()
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    jobs[args.job](spark, args.raw).write.mode("errorifexists").parquet(args.out)
    print(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
