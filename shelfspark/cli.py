"""Command-line interface. See ``python -m shelfspark --help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import shelfspark
from shelfspark import plans, streaming, tobacco
from shelfspark.commands import add_common_options, command_session
from shelfspark.jobs import catalog, ingest, panels, refresh, sales, study, upserts
from shelfspark.jobs.tables import write_descriptive_tables
from shelfspark.operators.catalog import Laboratory
from shelfspark.operators.layout import TABLE_PAGES
from shelfspark.sources.csv_files import write_csv
from shelfspark.sources.schemas import SALES_FACT
from shelfspark.sources.storage import store
from shelfspark.sources.tables import Tables, read_table
from shelfspark.sources.versioned import Layout

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module under ``plans`` and ``streaming``, keyed by name."""
    package_walkers = [
        pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    ]
    module_names = [
        module_info.name for walker in package_walkers for module_info in walker
    ]
    modules = [
        importlib.import_module(name)
        for name in module_names
        if name.endswith(".queries")
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:33} {inspect.getdoc(query)}")
        return
    with command_session(args) as spark:
        args.run(
            Tables(spark, args.input, args.encoding or "UTF-8", not args.split_csv),
            args,
        )


def _query(tables: Tables, args: argparse.Namespace) -> None:
    """Run a query on the input tables and write the result to a directory named after the query."""
    result_df = discover_queries()[args.name](tables.spark, tables.folder)
    if args.csv:
        write_csv(result_df, f"{args.output}/{args.name}_csv")
    else:
        store(result_df, f"{args.output}/{args.name}")


def _study(tables: Tables, args: argparse.Namespace) -> None:
    """Run or resume the full study on the input tables."""
    study.run_study(tables.spark, tables.folder, args.output).show(truncate=False)


def _report(tables: Tables, args: argparse.Namespace) -> None:
    """Rebuild the laboratory report from the word bounding boxes in the input directory."""
    catalog.write_report(
        tables.word_boxes, args.output, tuple(args.pages), args.value_brands
    )


def _catalog(tables: Tables, args: argparse.Namespace) -> None:
    """Enrich the product catalog from the input directory."""
    catalog.write_enriched_catalog(
        tables.upc_catalog, tables.lab_report, args.output, args.aliases
    )


def _fact(tables: Tables, args: argparse.Namespace) -> None:
    """Build the sales fact table from the input tables."""
    sales.write_sales_fact(
        tables.movement,
        tables.upc_curated,
        tables.store_traffic,
        tables.store_demographics,
        args.output,
    )


def _panel(tables: Tables, args: argparse.Namespace) -> None:
    """Build a monthly panel from a stored sales fact table."""
    fact_df = read_table(
        tables.spark,
        args.input,
        SALES_FACT,
        tables.csv_encoding,
        tables.csv_line_breaks,
    )
    if args.kind == "pooled":
        panels.write_pooled_panel(fact_df, args.output, args.exclude)
    else:
        (panels.write_upc_panel if args.kind == "upc" else panels.write_calendar_panel)(
            fact_df, args.output
        )


def _describe(tables: Tables, args: argparse.Namespace) -> None:
    """Write labelled summary statistics and brand shares for a panel stored as Parquet."""
    write_descriptive_tables(tables.spark.read.parquet(args.input), args.output)


def _ingest(tables: Tables, args: argparse.Namespace) -> None:
    """Ingest a directory of files for one feed. Catalog files are read as plain text unless an encoding is given."""
    spark = tables.spark
    loaders = {
        "movement": ingest.load_movement,
        "traffic": ingest.load_traffic,
        "demographics": ingest.load_demographics,
    }
    if args.feed in loaders:
        loaders[args.feed](spark, args.input, args.output)
    elif args.encoding:
        store(
            ingest.load_catalog_encoded(spark, args.input, args.encoding),
            f"{args.output}/catalog_delivered",
        )
    else:
        store(
            ingest.load_catalog_text(spark, args.input),
            f"{args.output}/catalog_delivered",
        )


def _merge(tables: Tables, args: argparse.Namespace) -> None:
    """Upsert the input directory's inbox files into the movement and catalog tables, initializing them if needed."""
    upserts.store_movement(tables.movement, args.output, Layout(args.buckets))
    upserts.merge_movement_deliveries(tables.inbox_files, args.output)
    lab = Laboratory(tables.lab_report)
    upserts.store_enriched_catalog(
        tables.upc_catalog, lab, args.output, Layout(args.buckets)
    )
    upserts.merge_catalog_deliveries(tables.inbox_files, lab, args.output)


def _refresh(tables: Tables, args: argparse.Namespace) -> None:
    """Incrementally refresh the stored panel with sales lines added to the input directory since the last run."""
    refresh.refresh_panel(
        tables.movement, tables.upc_curated, args.output, layout=Layout(args.buckets)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfspark", description=shelfspark.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, handler: Callable[[Tables, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        add_common_options(subparser)
        subparser.add_argument(
            "--encoding",
            help="character set of CSV inputs other than UTF-8, such as ISO-8859-1",
        )
        subparser.add_argument(
            "--split-csv",
            action="store_true",
            help="CSV tables have one line per row, so split them",
        )
        subparser.set_defaults(run=handler)
        return subparser

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "--csv", action="store_true", help="write CSV instead of Parquet"
    )
    add_command("study", _study)
    report_parser = add_command("report", _report)
    report_parser.add_argument(
        "--pages", nargs=2, type=int, default=TABLE_PAGES, metavar=("FIRST", "LAST")
    )
    report_parser.add_argument(
        "--value-brands", nargs="*", default=tobacco.VALUE_BRANDS
    )
    add_command("catalog", _catalog).add_argument(
        "--aliases", nargs="*", default=tobacco.BRAND_ALIASES
    )
    add_command("fact", _fact)
    panel_parser = add_command("panel", _panel)
    panel_parser.add_argument("kind", choices=("upc", "pooled", "calendar"))
    panel_parser.add_argument(
        "--exclude",
        nargs="*",
        default=tobacco.EXCLUDED_BRANDS,
        help="brands left out of the pooled panel",
    )
    add_command("describe", _describe)
    add_command("ingest", _ingest).add_argument(
        "feed", choices=("movement", "catalog", "traffic", "demographics")
    )
    for incremental_parser in (
        add_command("merge", _merge),
        add_command("refresh", _refresh),
    ):
        incremental_parser.add_argument(
            "--buckets",
            type=int,
            default=Layout.buckets,
            help="pieces per period of a new table",
        )
    return parser
