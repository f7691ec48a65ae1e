"""Run one query over a folder of tables: `python -m chipbook QUERY FOLDER [options]`.

The result is shown (first rows) or, with --out, written as Parquet. Jobs that write
tables (the ingest jobs) put them under the session's checkpoint folder; set
spark.checkpoint.dir to a shared folder on a cluster.
"""

import argparse
import inspect
import sys

from chipbook.plans import folder
from chipbook.session import build_session

OPTIONS = ["force", "start", "n", "product", "date", "as_of", "table"]


def parse_args(argv):
    p = argparse.ArgumentParser(prog="python -m chipbook", description=__doc__.splitlines()[0])
    p.add_argument("query", help="query name, e.g. put_call_ingest or daily_report")
    p.add_argument("folder", help="folder holding <table>.parquet datasets")
    p.add_argument("--out", help="write the result here as Parquet instead of showing it")
    p.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    p.add_argument("--force", action="store_true", help="lift the freshness and weekend gates")
    p.add_argument("--start", help="backfill start date, yyyy-mm-dd")
    p.add_argument("--n", type=int, help="rows of a latest-N read")
    p.add_argument("--product", help="product code filter, e.g. mtx")
    p.add_argument("--date", help="exact date filter, yyyy-mm-dd")
    p.add_argument("--as-of", dest="as_of", help="report clock, 'yyyy-mm-dd hh:mm:ss' UTC")
    p.add_argument("--table", help="table of table_preview")
    return p.parse_args(argv)


def run(spark, args):
    """The query's DataFrame, with the given options passed where the query takes them."""
    fn = getattr(folder, args.query, None)
    if fn is None or args.query.startswith("_") or not callable(fn):
        raise SystemExit(f"unknown query {args.query!r}")
    accepted = inspect.signature(fn).parameters
    kwargs = {k: getattr(args, k) for k in OPTIONS
              if k in accepted and getattr(args, k) not in (None, False)}
    return fn(spark, args.folder, **kwargs)


def main(argv=None):
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session()
    df = run(spark, args)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
