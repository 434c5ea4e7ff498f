"""Command line for the search and clustering jobs.

    python -m scholarflow.cli search --tables DIR --query "graph partitioning" -n 5 --out OUT
    python -m scholarflow.cli sweep --tables DIR --ks 2-19

The session comes from the environment (``spark-submit`` or ``pyspark``
settings); ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from scholarflow.plans import search
from scholarflow.sources.files import export_csv


def _ks(text: str) -> tuple[int, ...]:
    lo, _, hi = text.partition("-")
    return tuple(range(int(lo), int(hi or lo) + 1))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="scholarflow")
    sub = parser.add_subparsers(dest="command", required=True)
    s = sub.add_parser("search", help="top n publications for a free-text query, as one headerless CSV file")
    s.add_argument("--tables", required=True)
    s.add_argument("--query", required=True)
    s.add_argument("-n", type=int, default=5)
    s.add_argument("--out", required=True)
    k = sub.add_parser("sweep", help="k-means inertia for a range of k")
    k.add_argument("--tables", required=True)
    k.add_argument("--ks", type=_ks, default=search.SWEEP_KS)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"scholarflow-{args.command}").getOrCreate()
    if args.command == "search":
        result = search.search_text(spark, args.tables, args.query, args.n)
        export_csv(result.orderBy("rank").select("_id", "title", "abstract", "cosim"), args.out)
    else:
        search.kmeans_sweep(spark, args.tables, args.ks).orderBy("k").show(len(args.ks), truncate=False)


if __name__ == "__main__":
    main()
