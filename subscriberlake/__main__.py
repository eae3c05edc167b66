"""Run one job or report from the command line.

    python -m subscriberlake reporting.revenue_by_brand_week_wise /data/raw --show 20
    python -m subscriberlake ingest.weekly_revenue_ingest /data/raw --output /data/out/consolidated

The first argument names a function of ``subscriberlake.plans`` as
``module.function``; it is called with the session and the folder of raw
tables, and its result is shown or written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from .session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m subscriberlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="plans module and function, e.g. reporting.revenue_by_os_overall")
    parser.add_argument("data_dir", help="folder holding the raw tables as Parquet files")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    if not module_name:
        parser.error("name the job as module.function")
    job = getattr(importlib.import_module(f"subscriberlake.plans.{module_name}"), function_name)
    spark = build_session(args.master)
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
