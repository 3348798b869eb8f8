"""Command line: ``python -m estatelake <command> ...``.

Commands:
  refresh SOURCE_DIR [--as-of DATE] [--format parquet|csv]
      raw -> bronze -> silver -> gold; prints the written tables and row counts
  report NAME SOURCE_DIR [--as-of DATE] [--output PATH]
      one report computed from the raw inputs; shown, or written as Parquet to PATH
  validate SOURCE_DIR [--as-of DATE]
      the silver validation report; exits with status 1 when the fact is not production ready
  list
      the available report names
"""

from __future__ import annotations

import argparse
import inspect
import sys

from estatelake.plans import layers, reports
from estatelake.session import build_session


def _report_names() -> list[str]:
    return sorted(name for name, fn in vars(reports).items()
                  if callable(fn) and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="estatelake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh")
    refresh.add_argument("source_dir")
    refresh.add_argument("--as-of")
    refresh.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    report = sub.add_parser("report")
    report.add_argument("name", choices=_report_names())
    report.add_argument("source_dir")
    report.add_argument("--as-of")
    report.add_argument("--output")
    validate = sub.add_parser("validate")
    validate.add_argument("source_dir")
    validate.add_argument("--as-of")
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_report_names()))
        return 0
    spark = build_session()
    if args.command == "refresh":
        layers.refresh_all_layers(spark, args.source_dir, as_of=args.as_of, fmt=args.format).show(100, False)
        return 0
    if args.command == "validate":
        row = reports.silver_validation_report(spark, args.source_dir, as_of=args.as_of).collect()[0]
        for key, value in row.asDict().items():
            print(f"{key}: {value}")
        return 0 if row["verdict"] == "PRODUCTION READY" else 1
    job = getattr(reports, args.name)
    kwargs = {"as_of": args.as_of} if "as_of" in inspect.signature(job).parameters else {}
    result = job(spark, args.source_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
