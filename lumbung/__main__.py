"""Command line: build the warehouse from a folder of extracts, or export the KPI files.

    python -m lumbung build --sources /data/extracts --warehouse /data/warehouse --as-of 2026-01-01
    python -m lumbung export-kpis --warehouse /data/warehouse --out /data/kpi/2026-01-01

Run it with spark-submit on a cluster; locally it starts a local session.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

from lumbung.plans import kpi
from lumbung.plans import warehouse as W
from lumbung.session import RECOMMENDED_CONF, build_session
from lumbung.sources.store import TableStore
from lumbung.sources.tables import SourceTables


def _session() -> SparkSession:
    """The running session, the one spark-submit configured, or else a local one."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    if SparkConf().get("spark.master", None):
        builder = SparkSession.builder
        for key, value in RECOMMENDED_CONF.items():
            builder = builder.config(key, value)
        return builder.getOrCreate()
    return build_session()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lumbung")
    commands = parser.add_subparsers(dest="command", required=True)
    build = commands.add_parser("build", help="load the dimensions and facts")
    build.add_argument("--sources", required=True, help="folder with one <table>.parquet per source table")
    build.add_argument("--warehouse", required=True, help="folder of the versioned warehouse tables")
    build.add_argument("--as-of", type=dt.date.fromisoformat, default=W.DEFAULT_AS_OF)
    build.add_argument("--tag", default=None, help="run tag; rerunning with the same tag resumes a stopped run")
    export = commands.add_parser("export-kpis", help="write the four KPI CSV files")
    export.add_argument("--warehouse", required=True)
    export.add_argument("--out", required=True, help="new folder for the CSV files")
    args = parser.parse_args(argv)

    spark = _session()
    store = TableStore(spark, args.warehouse)
    if args.command == "build":
        counts = W.build_warehouse(spark, SourceTables(spark, args.sources), store, args.as_of, tag=args.tag)
    else:
        counts = kpi.run_kpi_exports(spark, W.Warehouse(store), args.out)
    for row in counts.collect():
        print("\t".join(str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
