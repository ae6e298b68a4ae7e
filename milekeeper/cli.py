"""Clean, load, maintain and analyse the data of a flight rewards programme."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from milekeeper.functions.cells import ISO_DATE_FORMAT
from milekeeper.jobs import discover_jobs
from milekeeper.plans.loading.end_to_end import raw_to_reports
from milekeeper.plans.loading.export import clean_and_export, open_extract, read_extract
from milekeeper.plans.loading.load import NAMESPACE, load_tables
from milekeeper.plans.loading.warehouse import publish_tables, query_tables, read_stored
from milekeeper.plans.maintenance import merge
from milekeeper.plans.reports.suite import publish_reports
from milekeeper.schema import ACTIVITY, ACTIVITY_FEED, LOYALTY, MEMBER_FEED
from milekeeper.session import session_builder
from milekeeper.sources.store import Store, publish_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and print the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    handler = options.pop("command")
    num_rows = options.pop("rows")
    result_df = handler(session_builder().getOrCreate(), **options)
    if result_df is not None:
        result_df.show(num_rows, truncate=60)


def _run_report(
    spark: SparkSession, table_folder: str, output_folder: str
) -> DataFrame:
    store = Store(spark, table_folder)
    return publish_reports(
        read_stored(store, LOYALTY), read_stored(store, ACTIVITY), output_folder
    )


def _run_merge(spark: SparkSession, input_folder: str, table_folder: str) -> DataFrame:
    store = Store(spark, table_folder)
    merge.start_monthly_trend(store)
    extract = read_extract(
        open_extract(spark, input_folder, (MEMBER_FEED, ACTIVITY_FEED))
    )
    trend_changes_df = merge.refresh_monthly_trend(
        store, merge.merge_extract(store, *extract)
    )
    publish_tables(store)
    return trend_changes_df


def _run_job(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> DataFrame:
    job = discover_jobs()[name]
    if "output" in inspect.signature(job).parameters:
        return job(spark, data_dir, output=output)
    result_df = job(spark, data_dir)
    return publish_table(name, result_df, output) if output else result_df


def _show_table(
    spark: SparkSession, folder: str, table: str | None
) -> DataFrame | None:
    store = Store(spark, folder)
    if table:
        return store.read(table)
    print(f"release {store.release}: {store.notes}")
    for name in store.tables:
        print(name, *store.folders(name), sep="\n  ")
    print("superseded", *store.superseded_folders(), sep="\n  ")
    return None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="milekeeper", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, summary: str, *arg_names: str, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, **kwargs
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--rows", type=int, default=20, help="result rows to print"
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name)
        return subparser

    run_parser = add_command(
        "run", raw_to_reports, "clean, load and report", "input_folder", "output_folder"
    )
    clean_parser = add_command(
        "clean", clean_and_export, "clean raw CSV", "input_folder", "output_folder"
    )
    load_parser = add_command(
        "load",
        load_tables,
        "load clean CSV into tables",
        "clean_folder",
        "table_folder",
    )
    add_command(
        "report",
        _run_report,
        "publish the standard reports",
        "table_folder",
        "output_folder",
    )
    add_command(
        "merge",
        _run_merge,
        "merge newer raw CSV into tables",
        "input_folder",
        "table_folder",
    )
    add_command(
        "sql",
        query_tables,
        "answer SQL over loaded tables",
        "table_folder",
        "statement",
    )
    for subparser in (run_parser, clean_parser):
        subparser.add_argument(
            "--date-pattern", default=ISO_DATE_FORMAT, help="of the calendar's dates"
        )
    for subparser in (run_parser, load_parser):
        subparser.add_argument(
            "--namespace", default=NAMESPACE, help="of the tables in the catalog"
        )
    clean_parser.add_argument(
        "--extra-calendar-columns", action="store_true", help="pass them on"
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="fail if any row is refused"
    )

    show_parser = add_command(
        "show",
        _show_table,
        "list what an output folder holds, or print a table",
        "folder",
    )
    show_parser.add_argument("table", nargs="?")

    jobs = discover_jobs()
    job_parser = add_command(
        "job",
        _run_job,
        "run one job on a folder of Parquet tables",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(
            f"{name}\n    {jobs[name].__doc__.splitlines()[0]}" for name in jobs
        ),
    )
    job_parser.add_argument(
        "name", choices=jobs, metavar="name", help="one of the jobs below"
    )
    job_parser.add_argument("data_dir")
    job_parser.add_argument("--output", help="folder to publish into")
    return parser
