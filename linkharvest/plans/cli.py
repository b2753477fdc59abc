"""Command line for scheduled collection runs.

    spark-submit linkharvest/plans/cli.py --config <config.json> --tables <folder>

The configuration is loaded before any other work. Recorded answers can stand
in for the service with ``--replies <table folder>``; otherwise ``--fetcher
module:factory`` names a function that builds a ``fetch(key, credential)``
client. The exit status is 1 when a job fails; the run log is saved either way.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

from linkharvest.plans import jobs
from linkharvest.sources.tables import LINK_TABLE, RELATED_TABLE, REPLY_TABLE, Tables


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--config", required=True)
    ap.add_argument("--tables", required=True, help="folder holding the input tables")
    ap.add_argument("--replies", help="folder holding recorded service answers")
    ap.add_argument("--fetcher", help="module:function building a fetch(key, credential) client")
    ap.add_argument("--partitions", type=int, default=None, help="concurrent lookup tasks")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    config = jobs.CollectionConfig.load(spark, args.config)
    t = Tables(spark, args.tables)
    if args.replies:
        replies = Tables(spark, args.replies)[REPLY_TABLE]

        def service_for(job):
            return jobs.RecordedService(replies)
    else:
        module, _, name = (args.fetcher or "").partition(":")
        factory = getattr(importlib.import_module(module), name)

        def service_for(job):
            return jobs.FetcherService(factory, args.partitions)
    ok, _ = jobs.run_collection(spark, config, t[LINK_TABLE], t.optional(RELATED_TABLE), t.tweets(), service_for)
    return 0 if ok else 1


if __name__ == "__main__":
    sys.exit(main())
