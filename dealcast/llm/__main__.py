"""Run a predefined corpus query over a data folder and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from dealcast.llm import queries

QUERIES = {
    query.__name__: query
    for query in (
        queries.language_id,
        queries.decontamination,
        queries.best_fit_packing,
        queries.token_files,
        queries.secret_scan,
        queries.simhash_dedup,
        queries.rendezvous_sharding,
        queries.url_filter,
        queries.suffix_dedup,
        queries.neighbour_search,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dealcast.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, help="folder with the tables as <name>.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    QUERIES[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
