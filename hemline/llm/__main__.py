"""Run a corpus query on a directory of tables and write the result."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hemline.llm import queries
from hemline.runtime import build_session
from hemline.sources.tables import Table


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m hemline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "sf_dir"]:
            subparser = subparsers.add_parser(
                name, help=query.__doc__.splitlines()[0].replace("%", "%%")
            )
            subparser.add_argument(
                "--tables",
                required=True,
                help="the folder of documents.parquet and the others",
            )
            subparser.add_argument(
                "--output",
                required=True,
                help="the folder below which the result is stored",
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = spark or build_session(f"hemline {args.query.__name__}")
    output_table = Table(spark, f"{args.output}/{args.query.__name__}")
    print(
        json.dumps(
            {
                "table": output_table.path,
                "rows": output_table.replace(args.query(spark, args.tables)),
            }
        )
    )


if __name__ == "__main__":
    main()
