"""Run one job by name from the command line.

    python -m shoplens.run premium_customers /data/shop --show 20
    python -m shoplens.run sales_by_product /data/shop --out /data/reports/sales

Jobs are the public ``(spark, tables_dir)`` functions of :mod:`shoplens.plans`.
With ``--out`` the result is written as Parquet to a new folder; otherwise
the first rows are shown.  On a cluster, launch it with ``spark-submit``
and the package shipped through ``--py-files``.
"""

from __future__ import annotations

import argparse
import inspect

from shoplens.plans import analytics, analytics_job, exchange, feeds, insights, merges, quality
from shoplens.session import build_session

MODULES = (analytics, analytics_job, exchange, feeds, insights, merges, quality)


def jobs() -> dict:
    """Every public job: functions of the plan modules whose first two arguments are (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = jobs()[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
