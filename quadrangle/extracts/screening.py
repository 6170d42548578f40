"""File and record validation shared by batch loads, streaming loads and previews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, size, when

from quadrangle.extracts.records import (
    is_missing,
    is_valid,
    read_records,
    cast_records,
    fill_missing_with_zero,
)
from quadrangle.functions.file_years import file_year
from quadrangle.functions.nulls import has
from quadrangle.operators.joins import lookup, disable_broadcast
from quadrangle.operators.ordering import first_per_key
from quadrangle.operators.sizing import can_broadcast, is_tiny
from quadrangle.schema import (
    DESCRIPTIVE_COLUMNS,
    FACT_KEY,
    ID_COLUMNS,
    SCORECARD,
    INTEGER_MEASURES,
    Extract,
)
from quadrangle.sources.csv_files import CsvFiles, missing_columns
from quadrangle.sources.scratch import materialize
from quadrangle.sources.store import Store
from quadrangle.sources.tables import Tables

# Possible validation statuses of a scorecard record, in order of precedence.
VALIDATION_STATUSES = ("no_year", "no_opeid", "invalid", "unknown_opeid", "loadable")


def get_file_rejection_reason() -> Column:
    """Return the reason a scorecard file is rejected, or null if it can be loaded."""
    has_missing_columns = size(missing_columns(SCORECARD.columns)) > 0
    return when(has_missing_columns, "missing_columns").when(
        file_year(SCORECARD).isNull(), "no_year"
    )


def refused_files(files: DataFrame) -> DataFrame:
    """Return the rejected scorecard files with their rejection reason and missing columns."""
    return files.select(
        "file_path",
        get_file_rejection_reason().alias("reason"),
        missing_columns(SCORECARD.columns).alias("missing_columns"),
    ).filter(has("reason"))


def parse_accepted_files(csv_files: CsvFiles) -> DataFrame:
    """Parse the accepted scorecard files into typed records, numbered in load order."""
    raw_records = csv_files.in_load_order().records(
        SCORECARD.columns, get_file_rejection_reason().isNull()
    )
    return cast_records(raw_records, SCORECARD)


def get_record_error() -> Column:
    """Return the first row-level check that a typed scorecard record fails, or null if none."""
    return (
        when(isnull("year"), "no_year")
        .when(is_missing("opeid"), "no_opeid")
        .when(~is_valid(), "invalid")
    )


def verdict(record_error: Column) -> Column:
    """Derive one of ``VALIDATION_STATUSES`` from ``record_error`` and ``opeid_known``."""
    return coalesce(
        record_error, when(col("opeid_known"), "loadable").otherwise("unknown_opeid")
    )


def add_opeid_known_flag(df: DataFrame, institution: DataFrame) -> DataFrame:
    """Add ``opeid_known``, which is true if the row's opeid exists in ``institution``.

    Every write of the result repeats the broadcast, so ``institution`` is only broadcast when it
    is tiny. Otherwise the unmatched opeids are materialized once and joined back; there are usually
    few enough to avoid shuffling ``df``. In that case ``df`` is scanned more than once.
    """
    known_opeids = institution.filter(has("opeid")).selectExpr(
        "opeid", "true AS opeid_known"
    )
    if is_tiny(institution) and can_broadcast(known_opeids):
        return df.join(known_opeids, "opeid", "left").na.fill({"opeid_known": False})
    unmatched_opeids = (
        df.select("opeid")
        .distinct()
        .join(disable_broadcast(known_opeids), "opeid", "left_anti")
    )
    unmatched_opeids = materialize(unmatched_opeids).withColumn(
        "opeid_known", lit(False)
    )
    flagged = lookup(df, unmatched_opeids, "opeid", row_key="row_id")
    return flagged.withColumn("opeid_known", coalesce("opeid_known", has("opeid")))


def add_validation_status(records: DataFrame, institution: DataFrame) -> DataFrame:
    """Add each typed scorecard record's validation status as the ``verdict`` column."""
    validated = add_opeid_known_flag(records, institution).withColumn(
        "verdict", verdict(get_record_error())
    )
    return validated.drop("opeid_known")


def loadable(
    validated: DataFrame, zero_fill: Sequence[str] = INTEGER_MEASURES
) -> DataFrame:
    """Return the records to load as fact rows, with nulls in ``zero_fill`` replaced by 0."""
    return fill_missing_with_zero(validated.filter("verdict = 'loadable'"), zero_fill)


def select_fact_records(
    records: DataFrame, institution: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Select the same records as ``loadable``, for jobs that do not track rejected records.

    Only ``row_id``, the fact key and ``columns`` are kept. The records are materialized, so the
    result is cheap to reuse.
    """
    valid_records = records.filter(get_record_error().isNull()).select(
        "row_id", *FACT_KEY, *columns
    )
    flagged = add_opeid_known_flag(
        materialize(fill_missing_with_zero(valid_records)), institution
    )
    return flagged.filter("opeid_known").drop("opeid_known")


def build_quarantine_records(
    validated: DataFrame, extract: Extract, store: Store
) -> DataFrame:
    """Return the records to quarantine, each with its ``reason`` and validation errors.

    ``load_no`` is the ``store`` version that this load creates. Together with ``row_id`` it gives
    the arrival order of records across all loads.
    """
    return validated.filter("verdict NOT IN ('loadable', 'no_opeid')").selectExpr(
        f"{store.version + 1}L AS load_no",
        "row_id",
        "file_path",
        "record_no",
        "verdict AS reason",
        "problems",
        *extract.columns,
    )


def scorecard_updates(tables: Tables) -> DataFrame:
    """Return institution updates: the first valid scorecard record per file and opeid."""
    records = read_records(tables, SCORECARD, (*ID_COLUMNS, *DESCRIPTIVE_COLUMNS))
    return first_per_key(
        records.filter(has(*ID_COLUMNS) & is_valid()), ["file_path", "opeid"]
    )


def directory_updates(records: DataFrame) -> DataFrame:
    """Return campus updates: the first valid directory record per file and unitid."""
    return first_per_key(
        records.filter(has(*ID_COLUMNS) & is_valid()), ["file_path", "unitid"]
    )
