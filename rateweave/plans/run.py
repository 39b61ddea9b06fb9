"""Run one query over a folder of tables and write its result.

    python -m rateweave.plans.run neighbors.predict_user_cf /data/tables /out/preds
    python -m rateweave.plans.run evaluation.method_rmse_table /data/tables /out/rmse --show

The query is named as ``<module>.<function>`` of ``rateweave.plans``; the
result is written as parquet (refusing an existing folder), or shown.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "ratings",
    "requests",
    "neighbors",
    "evaluation",
    "factorization",
    "files",
    "streaming",
)


def resolve(name: str):
    """The query function named ``<module>.<function>``."""
    module, _, function = name.partition(".")
    if module not in QUERY_MODULES or not function or function.startswith("_"):
        raise ValueError(
            f"query must be <module>.<function> with module in {QUERY_MODULES}, not {name!r}"
        )
    fn = getattr(importlib.import_module(f"rateweave.plans.{module}"), function, None)
    if not callable(fn):
        raise ValueError(f"no query {function!r} in rateweave.plans.{module}")
    return fn


def run_query(spark: SparkSession, name: str, base_dir: str) -> DataFrame:
    return resolve(name)(spark, base_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    parser.add_argument("query")
    parser.add_argument("base_dir")
    parser.add_argument("out_path", nargs="?")
    parser.add_argument("--show", action="store_true", help="print the rows instead")
    args = parser.parse_args(argv)
    resolve(args.query)
    from rateweave.session import build_session

    spark = build_session(app_name=f"rateweave-{args.query}")
    df = run_query(spark, args.query, args.base_dir)
    if args.show or not args.out_path:
        df.show(50, truncate=False)
    else:
        df.write.mode("errorifexists").parquet(args.out_path)


if __name__ == "__main__":
    main()
