"""Run one job from the command line, e.g. under spark-submit.

    python -m crmflow export_orders /data/crm --as-of 2024-03-01T12:00:00
    spark-submit --py-files crmflow.zip crmflow/__main__.py dedupe_products /data/crm --out /data/removed

The job's result is written as Parquet to ``--out`` when given, otherwise
its row count is printed.  Snapshots, feeds and run logs go under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import SparkSession

from crmflow.plans import buyers, catalog, export, history, identities, imports, repair
from crmflow.streaming import buyers as buyer_stream
from crmflow.streaming import catalog as catalog_stream
from crmflow.streaming import line_updates, order_export

MODULES = (export, history, identities, repair, imports, catalog, buyers, order_export, line_updates, catalog_stream, buyer_stream)


def find_jobs() -> dict[str, Callable]:
    """Every public function of the job modules that takes a session and a folder of tables."""
    found = {name: f for module in MODULES for name, f in vars(module).items()
             if inspect.isfunction(f) and f.__module__ == module.__name__ and not name.startswith(("_", "run_"))}
    return {name: f for name, f in found.items() if list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"]
            and all(p.default is not p.empty for p in list(inspect.signature(f).parameters.values())[2:])}


def main(argv: list[str] | None = None) -> None:
    jobs = find_jobs()
    parser = argparse.ArgumentParser(prog="crmflow", description="Run one crmflow job over a folder of CRM tables.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding the <table>.parquet tables")
    parser.add_argument("--as-of", help="run time, ISO format (export jobs: as_of; import jobs: run_ts)")
    parser.add_argument("--package", help="package name for lock_package")
    parser.add_argument("--out", help="write the result here as Parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"crmflow-{args.job}").getOrCreate()
    options = {"as_of": args.as_of and datetime.fromisoformat(args.as_of), "package_name": args.package}
    options["run_ts"] = options["as_of"]
    known = inspect.signature(jobs[args.job]).parameters
    result = jobs[args.job](spark, args.tables_dir, **{k: v for k, v in options.items() if v and k in known})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
