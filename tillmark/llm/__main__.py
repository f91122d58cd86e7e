"""Run one ready-made corpus query and write its result as Parquet."""

import argparse

from tillmark.llm.queries import QUERIES
from tillmark.scratch import scratch_scope
from tillmark.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m tillmark.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "data_dir", help="the folder that holds documents, labels and pages"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    with build_session() as spark, scratch_scope(spark):
        QUERIES[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
