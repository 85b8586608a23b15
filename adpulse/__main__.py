"""Run one analysis on a data folder from the command line.

    python -m adpulse placement_ranking /data/ads                 # print the result
    python -m adpulse watcher_economy_comparison /data/ads --out /data/reports/economy

``--out`` writes the result as Parquet instead of printing it.  ``--list`` shows
every analysis.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from adpulse.plans import jobs, streams
from adpulse.session import build_session


def available() -> dict:
    """Every job of the form (spark, data_dir) -> DataFrame, by name."""
    found = {}
    for module in (jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params == ["spark", "data_dir"] and name not in ("ad_views", "player_days"):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adpulse", description=__doc__.split("\n\n")[0])
    parser.add_argument("analysis", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--rows", type=int, default=50, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the analyses and exit")
    args = parser.parse_args(argv)
    found = available()
    if args.list or not args.analysis:
        print("\n".join(sorted(found)))
        return 0
    if args.analysis not in found or not args.data_dir:
        parser.error(f"unknown analysis or missing data folder: {args.analysis}")
    spark = build_session(args.master)
    result = found[args.analysis](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
