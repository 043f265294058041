"""Run one corpus operator with its default settings and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from adrank.llm import queries
from adrank.session import build_session

JOBS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("python -m adrank.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data", required=True, help="folder with the tables as <name>.parquet"
    )
    parser.add_argument("--out", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"adrank {args.job}")
    JOBS[args.job](spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
