"""Run a named job from the command line.

    python -m batchcraft list
    python -m batchcraft run top_items_by_sales /data/shop [--out /data/out/top] [--show 20]

``run`` reads the tables of the data folder, runs the job and either writes
its result as Parquet to ``--out`` or shows the first rows.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from batchcraft.session import build_session

PLAN_MODULES = ("shopping", "log_store", "relations", "texts", "matrices", "student_cells",
                "kmeans", "repeat_buyers", "buyer_behaviour", "activity", "recommendations", "log_study")


def jobs() -> dict:
    """Every public job ``name(spark, data_dir, ...)`` of the plan and streaming modules."""
    found = {}
    modules = [importlib.import_module(f"batchcraft.plans.{m}") for m in PLAN_MODULES]
    modules.append(importlib.import_module("batchcraft.streaming.log_stream"))
    for mod in modules:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == mod.__name__ and not name.startswith("_")
                    and params[:2] in (["spark", "data_dir"], ["spark", "folder"])):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="batchcraft")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--master", default=None)
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                     help="a parameter of the job, such as k=5 or target=/data/tables/log")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:38s} {doc[0] if doc else ''}")
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m batchcraft list'")
    parameters = dict(setting.split("=", 1) for setting in args.set)
    if unknown := set(parameters) - set(inspect.signature(available[args.job]).parameters):
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    parameters = {k: int(v) if v.lstrip("-").isdigit() else v for k, v in parameters.items()}
    spark = build_session(master=args.master)
    result = available[args.job](spark, args.data_dir, **parameters)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
