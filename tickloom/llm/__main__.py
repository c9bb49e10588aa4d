"""Run a ready-made corpus query and write its result as Parquet."""

import argparse
import inspect

from tickloom.llm import queries
from tickloom.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "tables"]
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="tickloom.llm", description=__doc__)
    parser.add_argument("query", choices=sorted(QUERIES))
    parser.add_argument("corpus", help="folder with the corpus tables")
    parser.add_argument("out", help="new folder for the result")
    arguments = parser.parse_args()
    QUERIES[arguments.query](build_session(), arguments.corpus).write.parquet(
        arguments.out
    )
