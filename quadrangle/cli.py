"""Load yearly higher-education extracts into a store, validate them and run reports."""

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from quadrangle.extracts.scans import build_file_manifest
from quadrangle.jobs import discover_jobs
from quadrangle.plans import databases
from quadrangle.plans.database_load import load_scorecard_into_database
from quadrangle.plans.deliveries import release_quarantined
from quadrangle.plans.directory_load import load_directory_files
from quadrangle.plans.scorecard_load import load_scorecard_files
from quadrangle.plans.staging import with_staged_files
from quadrangle.plans.store_setup import create_store
from quadrangle.schema import EXTRACTS, INTEGER_MEASURES
from quadrangle.session import build_session
from quadrangle.sources.csv_files import read_csv_files
from quadrangle.sources.jdbc import Database
from quadrangle.sources.store import Store
from quadrangle.sources.tables import Source
from quadrangle.streaming.scorecard_files import start_file_loads

ExtractName = Literal["scorecard", "directory"]

# argparse settings by type annotation. Parameters of other types are not exposed on the command
# line and keep their defaults.
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    Source: {},
    ExtractName: {"choices": list(EXTRACTS)},
    datetime.date: {"type": datetime.date.fromisoformat},
    datetime.date | None: {"type": datetime.date.fromisoformat},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
}
_PREVIEW_ROWS = 50
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def init(spark: SparkSession, store: str) -> None:
    """Create a store with the six empty tables."""
    create_store(spark, store)


def describe(
    spark: SparkSession, extract: ExtractName, paths: Sequence[str]
) -> DataFrame:
    """Show the year, encoding, size and schema drift of CSV files."""
    return build_file_manifest(read_csv_files(spark, paths), EXTRACTS[extract])


def stage(
    spark: SparkSession, store: str, extract: ExtractName, paths: Sequence[str]
) -> None:
    """Stage CSV records in a store for data quality checks and load previews."""
    csv_files = read_csv_files(spark, paths)
    with_staged_files(Store.open(spark, store), csv_files, EXTRACTS[extract]).publish()


def load_scorecard(
    spark: SparkSession,
    store: str,
    paths: Sequence[str],
    zero_fill: Sequence[str] = INTEGER_MEASURES,
) -> None:
    """Load scorecard CSV files, directories or glob patterns into a store."""
    load_scorecard_files(spark, paths, store, zero_fill=zero_fill)


def load_directory(
    spark: SparkSession,
    store: str,
    paths: Sequence[str],
    load_date: datetime.date | None = None,
) -> None:
    """Merge directory CSV files into the institution table. The load date defaults to today."""
    load_directory_files(spark, paths, store, load_date or datetime.date.today())


def release(spark: SparkSession, store: str) -> None:
    """Load quarantined scorecard records whose opeid now matches an institution."""
    release_quarantined(spark, store)


def watch(
    spark: SparkSession, store: str, inbox: str, interval: str | None = None
) -> None:
    """Append each new scorecard file in the inbox to a store's fact tables exactly once.

    If an interval such as "5 minutes" is given, keep polling for new files.
    """
    start_file_loads(spark, inbox, store, interval=interval).awaitTermination()


def import_database(
    spark: SparkSession, store: str, url: str, properties_file: str | None = None
) -> None:
    """Create a store from the six tables of a relational database.

    The properties file is a JSON object with JDBC settings such as user and password.
    """
    create_store(
        spark,
        store,
        databases.database_tables(spark, _load_database_config(url, properties_file)),
    )


def export_database(
    spark: SparkSession,
    store: str,
    url: str,
    properties_file: str | None = None,
    batch_size: int = databases.BATCH_SIZE,
) -> None:
    """Overwrite a database's six tables with a store's rows, preserving their constraints."""
    database = _load_database_config(url, properties_file)
    databases.export_tables(Store.open(spark, store), database, batch_size=batch_size)


def init_database(
    spark: SparkSession, url: str, properties_file: str | None = None
) -> None:
    """Create the six empty tables in a relational database, with key and check constraints."""
    databases.create_keyed_tables(spark, _load_database_config(url, properties_file))


def load_database(
    spark: SparkSession,
    url: str,
    report: str,
    paths: Sequence[str],
    properties_file: str | None = None,
) -> None:
    """Load scorecard CSV files into the existing tables of a relational database.

    A report of what was inserted and rejected is written to the new directory given by report.
    """
    load_scorecard_into_database(
        spark, paths, _load_database_config(url, properties_file), report
    )


def _load_database_config(url: str, properties_file: str | None) -> Database:
    return Database(
        url, json.loads(Path(properties_file).read_text()) if properties_file else {}
    )


def _add_command(subparsers, function: Callable) -> argparse.ArgumentParser:
    """Register a function as a subcommand. Parameters with a default become options."""
    description = inspect.getdoc(function)
    signature = inspect.signature(function)
    name = function.__name__.replace("_", "-")
    summary = description.partition("\n")[0].replace("%", "%%")
    command = subparsers.add_parser(name, help=summary, description=description)
    command.set_defaults(function=function)
    for parameter in signature.parameters.values():
        argparse_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation)
        if argparse_kwargs is None:
            continue
        if parameter.default is parameter.empty:
            command.add_argument(parameter.name, **argparse_kwargs)
        else:
            option = f"--{parameter.name.replace('_', '-')}"
            # The Python API defaults to a fixed date for reproducibility; CLI users expect today.
            default = (
                datetime.date.today()
                if parameter.name == "load_date"
                else parameter.default
            )
            command.add_argument(
                option, default=default, help="default: %(default)s", **argparse_kwargs
            )
    if signature.return_annotation is DataFrame:
        command.add_argument(
            "--output", help="a new folder for the result, instead of a preview"
        )
        command.add_argument(
            "--format", default="parquet", choices=["parquet", "csv", "json"]
        )
    return command


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quadrangle", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    load_commands = (load_scorecard, load_directory, release, watch)
    database_commands = (init_database, load_database, import_database, export_database)
    for function in (init, describe, stage, *load_commands, *database_commands):
        _add_command(subparsers, function)

    run_parser = subparsers.add_parser(
        "run", help="Run a report, check, analysis or maintenance job."
    )
    job_subparsers = run_parser.add_subparsers(required=True, metavar="job")
    for job in discover_jobs().values():
        _add_command(job_subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    function = options.pop("function")
    output = options.pop("output", None)
    file_format = options.pop("format", None)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("quadrangle").setLevel(logging.INFO)

    result = function(build_session(), **options)
    if output:
        result.write.save(
            output, file_format, **(_CSV_OPTIONS if file_format == "csv" else {})
        )
    elif isinstance(result, DataFrame):
        result.show(_PREVIEW_ROWS, truncate=False)
