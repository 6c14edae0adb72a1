"""Command-line interface with one subcommand per catalog query and one option per parameter."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame

from shiftledger.functions.allocation import ALLOCATION_RULES
from shiftledger.functions.shifts import Break
from shiftledger.plans.catalog import QUERIES
from shiftledger.session import build_session
from shiftledger.sources.plant_store import PlantStore
from shiftledger.sources.plant_tables import PlantTables

_BREAK_LIST_KWARGS = {
    "nargs": "*",
    "type": Break.parse,
    "metavar": "[SHIFT@]HH:MM+MINUTES",
}
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
    Sequence[Break]: _BREAK_LIST_KWARGS,
}


def _add_command(subparsers, name: str, query: Callable[..., DataFrame]) -> None:
    summary = inspect.getdoc(query)
    subparser = subparsers.add_parser(name, help=summary, description=summary)
    subparser.add_argument(
        "input", help="folder that holds <table>.parquet for each input table"
    )
    subparser.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new folder"
    )
    subparser.add_argument(
        "--order-by", nargs="+", metavar="COLUMN", help="sort the result"
    )

    query_params = inspect.signature(query).parameters
    _, source_param, *option_params = query_params.values()
    if source_param.name == "source":
        subparser.add_argument(
            "--store", metavar="FOLDER", help="read tables from this store first"
        )
        if "breaks" not in query_params:
            subparser.add_argument(
                "--breaks", dest="calendar", help="daily breaks", **_BREAK_LIST_KWARGS
            )
    for param in option_params:
        param_type = param.annotation
        param_type = (
            get_args(param_type)[0] if isinstance(param_type, UnionType) else param_type
        )
        is_as_of = param.name == "as_of"
        subparser.add_argument(
            f"--{param.name.replace('_', '-')}",
            default=param.default,
            required=is_as_of,
            help="the plant's time now" if is_as_of else "default: %(default)s",
            **(
                {"choices": list(ALLOCATION_RULES)}
                if param.name == "rule"
                else _ARGPARSE_KWARGS_BY_TYPE[param_type]
            ),
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and save its result or show the first rows."""
    parser = argparse.ArgumentParser(
        "shiftledger", description="Reports for bottling lines."
    )
    subparsers = parser.add_subparsers(dest="query", metavar="QUERY", required=True)
    for name, query in QUERIES.items():
        _add_command(subparsers, name, query)
    options = vars(parser.parse_args(argv))
    name, source, output_path, order_by = map(
        options.pop, ("query", "input", "save", "order_by")
    )

    spark = build_session()
    if "store" in options:
        calendar = options.pop("calendar", None)
        source = PlantTables.from_parquet(spark, source).with_breaks(calendar)
        if store_path := options.pop("store"):
            source = PlantStore(spark, store_path).over(source)
    result = QUERIES[name](spark, source, **options)
    if order_by:
        result = result.orderBy(*order_by)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)
