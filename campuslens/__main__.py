"""Command line: run one report over a folder of tables and write it as Parquet.

    python -m campuslens daily_course_summary /warehouse/campus /reports/campus/summary \
        --param as_of="2017-10-27 07:00:00"
"""

from __future__ import annotations

import argparse
import inspect

from campuslens import reports
from campuslens.session import build_session


def available_reports() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(reports, inspect.isfunction)
                  if fn.__module__ == reports.__name__ and not name.startswith("_"))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="campuslens", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=available_reports())
    parser.add_argument("source_dir", help="folder holding <table>.parquet source tables")
    parser.add_argument("output", help="folder to write the report to (replaced)")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="report parameter such as as_of or since (repeatable)")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session()
    df = getattr(reports, args.report)(spark, args.source_dir, **params)
    df.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
