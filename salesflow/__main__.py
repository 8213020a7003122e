"""Run one plan from the command line.

    python -m salesflow top_shops /data/feeds --out /results/top_shops
    spark-submit --py-files salesflow.zip salesflow/__main__.py top_shops /data/feeds --out ...
    python -m salesflow --list

Plans are looked up by name in the ``plans`` modules; the result is written
as Parquet to ``--out`` (a new folder) or shown when no output is given.
"""

from __future__ import annotations

import argparse
import sys

from salesflow.plans import cells, dashboard, delivery, logs, orders, panels, sales, users, words

MODULES = [orders, dashboard, panels, delivery, sales, words, cells, logs, users]


def plan_names() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and code is not None and code.co_varnames[:2] == ("spark", "data_dir")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("plan", nargs="?", help="plan name, for example top_shops")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--list", action="store_true", help="list the plans and exit")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    plans = plan_names()
    if args.list or not args.plan:
        for name in sorted(plans):
            doc = (plans[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.plan not in plans or not args.data_dir:
        parser.error("give a known plan name and a data folder (see --list)")
    from salesflow.session import get_session
    spark = get_session(f"salesflow-{args.plan}")
    result = plans[args.plan](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
