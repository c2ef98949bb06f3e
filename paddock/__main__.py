"""Run one job from the command line.

    spark-submit -m paddock plans.features.era_features_1950_2010 /data/archive --out /data/out/t
    python -m paddock plans.runs.ridge_explain_run /data/archive --show 20

The job is named by its module path under `paddock` and function name; its
result is written as Parquet to `--out`, or its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from paddock.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paddock")
    parser.add_argument("job", help="module.function under paddock, e.g. plans.studies.batch_predictions")
    parser.add_argument("root", help="folder holding the raw tables")
    parser.add_argument("--workspace", help="folder for the tables jobs store")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"paddock.{module_name}"), func_name)
    spark = build_session(args.master)
    takes_workspace = "workspace" in inspect.signature(job).parameters
    kwargs = {"workspace": args.workspace} if args.workspace and takes_workspace else {}
    result = job(spark, args.root, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
