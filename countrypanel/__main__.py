"""Command line: run the panel jobs with spark-submit or python.

    python -m countrypanel refresh  --data /data/tables --out /shared/runs/2026-08
    python -m countrypanel panel    --data /data/tables --out /shared/panel
    python -m countrypanel clean    --data /data/tables --out /shared/clean
    python -m countrypanel inventory --data /data/tables --out /shared/inventory

``--data`` is the folder of input tables (one ``<table>.parquet`` each); ``--out`` is a
new folder on storage every executor can reach.  The session comes from spark-submit
(or a local one when run with plain python).
"""

from __future__ import annotations

import argparse

from .plans import assembly, cleaning, gates, inventory, refresh
from .session import build_session
from .sources.sinks import write_parquet


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="countrypanel")
    parser.add_argument("job", choices=["refresh", "panel", "clean", "inventory"])
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument("--out", required=True, help="new output folder")
    parser.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.job == "refresh":
        refresh.refresh(spark, args.data, args.out).show(truncate=False)
    elif args.job == "panel":
        write_parquet(assembly.feature_table(spark, args.data), args.out)
    elif args.job == "clean":
        run = cleaning.clean_sources(spark, args.data, args.out)
        run.report.show(truncate=False)
        gates.enforce(cleaning.cleaning_checks(run.report), "cleaning gate")
    else:
        paths = inventory.run_inventory(spark, args.data, args.out)
        gates.enforce(inventory.inventory_checks(spark, inventory.s.silver_datasets(), paths), "inventory gate")


if __name__ == "__main__":
    main()
