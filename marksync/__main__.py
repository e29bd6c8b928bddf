"""Command line: ``python -m marksync sync|status --source DIR --targets DIR [options]``.

``sync`` runs the ten feeds once (the nightly job); with ``--backfill START END``
(dates written year.month.day) the receipt feeds load the lines of those dates
that their targets lack instead of the six-day lookback.  ``status`` prints, per
feed, whether it has work.  ``--as-of`` defaults to today.
"""

from __future__ import annotations

import argparse
import datetime as dt

from marksync.plans import sync
from marksync.session import build_session
from marksync.sources.tables import Tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marksync")
    parser.add_argument("command", choices=["sync", "status"])
    parser.add_argument("--source", required=True, help="folder with one <table>.parquet per source table")
    parser.add_argument("--targets", required=True, help="folder holding the reporting targets")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today())
    parser.add_argument("--backfill", nargs=2, metavar=("START", "END"))
    args = parser.parse_args(argv)
    spark = build_session(f"marksync-{args.command}")
    tables = Tables(spark, args.source)
    targets = sync.default_targets(spark, args.targets)
    if args.command == "status":
        sync.status_frame(spark, tables, targets, args.as_of).show(truncate=False)
    else:
        backfill = tuple(args.backfill) if args.backfill else None
        sync.run_all(spark, tables, targets, args.as_of, backfill_texts=backfill).show(truncate=False)


if __name__ == "__main__":
    main()
