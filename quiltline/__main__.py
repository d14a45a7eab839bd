"""Run one job from the command line.

    python -m quiltline JOB DATA_DIR [--show N] [--out PATH] [--master URL] [--explain]

``JOB`` is a job name such as ``top_rep_by_profit``; ``--out`` writes the
result as Parquet, otherwise the first rows are printed. ``--explain``
prints the formatted physical plan instead of running the final query.
``--list`` prints the job names.
"""

import argparse
import inspect

from quiltline.plans import (
    clickstream, order_checks, order_loads, order_reports, orders, purchases, shop_functions,
    users)
from quiltline.session import build_session

MODULES = (orders, order_loads, order_reports, order_checks, users, shop_functions,
           clickstream, purchases)


def jobs() -> dict:
    """Every public function of the plan modules that takes (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="quiltline")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--explain", action="store_true")
    args = parser.parse_args()
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
