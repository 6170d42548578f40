"""Backfill: build the whole store from all years of both extracts."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from quadrangle.extracts import screening
from quadrangle.extracts.cleaning import DEFAULT_LOAD_DATE, build_audit_date_columns
from quadrangle.extracts.records import is_valid, read_records, fill_missing_with_zero
from quadrangle.functions.nulls import has
from quadrangle.operators.merge import MergeRule, merge, net_changes
from quadrangle.operators.ordering import first_per_key
from quadrangle.plans.fact_ids import with_fact_ids
from quadrangle.plans.store_setup import with_empty_tables
from quadrangle.plans.upserts import SCORECARD_BY_UNITID
from quadrangle.quality.store_rules import validate_store_constraints
from quadrangle.reports.tuition import (
    institution_totals,
    region_class_totals,
    tuition_mean_exprs,
)
from quadrangle.schema import (
    CLASSIFICATION_COLUMNS,
    DIRECTORY,
    FACT_TABLES,
    ID_COLUMNS,
    LOCATION_COLUMNS,
    SCORECARD,
)
from quadrangle.sources.scratch import materialize
from quadrangle.sources.store import Store
from quadrangle.sources.tables import Source, Tables, open_tables, open_target_store

# A backfill orders records by the file's reporting year, not by arrival time.
_YEAR_ORDER = "struct(year, row_id)"
_ENRICHMENT_MERGE_RULE = MergeRule(
    "unitid",
    overwrite=(*LOCATION_COLUMNS, "created_at", "updated_at"),
    fill=CLASSIFICATION_COLUMNS,
)


def rebuild_store(extracts: Tables, store: Store, load_date: datetime.date) -> Store:
    """Rebuild the six tables from valid extract records, publishing only if the constraints hold.

    The scorecard determines which institutions exist: each takes the opeid of its first record and
    is dropped if another took it earlier. The directory only adds location and classification.
    """
    is_complete_and_valid = has("year", *ID_COLUMNS) & is_valid()
    scorecard = materialize(
        read_records(extracts, SCORECARD).filter(is_complete_and_valid)
    )
    directory = screening.directory_updates(
        read_records(extracts, DIRECTORY).filter(is_complete_and_valid)
    )

    updates = first_per_key(scorecard, ["file_path", "opeid"])
    scorecard_changes = net_changes(updates, SCORECARD_BY_UNITID, _YEAR_ORDER)
    deduplicated = first_per_key(scorecard_changes, ["opeid"], ["first_seen"])
    directory_changes = net_changes(
        directory.withColumns(build_audit_date_columns(load_date)),
        _ENRICHMENT_MERGE_RULE,
        _YEAR_ORDER,
    )

    draft = with_empty_tables(store)
    institutions = merge(draft["institution"], deduplicated, SCORECARD_BY_UNITID).drop(
        "action"
    )
    enriched = merge(
        institutions, directory_changes, _ENRICHMENT_MERGE_RULE, insert=False
    )
    draft = draft.write(append={"institution": enriched})

    facts = screening.add_opeid_known_flag(
        with_fact_ids(scorecard, draft), draft["institution"]
    )
    draft = draft.write(
        append=dict.fromkeys(
            FACT_TABLES, fill_missing_with_zero(facts.filter("opeid_known"))
        )
    )
    validate_store_constraints(draft)
    return draft.publish()


def rebuild_store_and_report(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_date: datetime.date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Backfill a store at ``target``, then report its mean tuition by year, region and class."""
    store = rebuild_store(
        open_tables(spark, source), open_target_store(spark, target), load_date
    )
    totals = region_class_totals(
        institution_totals(store["tuition"], store["institution"])
    )
    return totals.select(
        "year", "region", "c21basic", "tuition_rows", *tuition_mean_exprs()
    )
