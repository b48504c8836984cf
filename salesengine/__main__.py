"""Run one job from the command line.

    python -m salesengine QUERY DATA_DIR [--out PATH] [--show N] [--master URL]

QUERY is the name of a job in ``salesengine.plans.jobs`` (for example
``region_sales`` or ``clean_store_table``). The result is shown, or written as
Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from salesengine.plans import jobs
from salesengine.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesengine", description=__doc__.splitlines()[0])
    parser.add_argument("query")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet here, replacing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    job = getattr(jobs, args.query, None)
    if job is None or args.query.startswith("_"):
        parser.error(f"unknown query {args.query!r}")
    spark = build_session(args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
