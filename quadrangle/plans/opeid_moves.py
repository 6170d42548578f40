"""Apply opeid changes from the directory to institutions and cascade them to the fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, min_by, struct

from quadrangle.extracts.records import read_records
from quadrangle.extracts.screening import directory_updates
from quadrangle.operators.graphs import find_terminal_nodes
from quadrangle.operators.joins import lookup
from quadrangle.operators.unions import union_by_name
from quadrangle.quality.audits import fact_row_counts
from quadrangle.quality.store_rules import StoreConstraintError
from quadrangle.schema import DIRECTORY, FACT_TABLES, id_column
from quadrangle.sources.scratch import materialize
from quadrangle.sources.tables import Source, Tables, open_tables, create_working_copy

OPEID_REQUESTS_TABLE = "opeid_requests"


def apply_opeid_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update each institution and its fact rows to the opeid in its latest directory record.

    If several requests target one opeid, the earliest wins and the others are ``contested``. A
    request is ``blocked`` if the opeid's current owner keeps it. All others are ``applied`` together,
    so institutions can swap opeids. All six tables are updated atomically after a key integrity
    check. Returns each request with its ``outcome`` and its institution's resulting fact row counts.
    """
    tables = open_tables(spark, source)
    requests = materialize(
        _resolve_request_outcomes(_build_change_requests(tables), tables["institution"])
    )
    applied = requests.filter("outcome = 'applied'")

    opeid_mapping = applied.selectExpr("old_opeid AS opeid", "new_opeid").dropna()
    joined_tables = {
        t: lookup(tables[t], opeid_mapping, "opeid", row_key=id_column(t))
        for t in FACT_TABLES
    }
    joined_tables["institution"] = tables["institution"].join(applied, "unitid", "left")
    final_opeid = coalesce("new_opeid", "opeid")
    updated_tables = {
        name: df.withColumn("opeid", final_opeid) for name, df in joined_tables.items()
    }
    draft = create_working_copy(spark, tables, target).write(
        replace=updated_tables, append={OPEID_REQUESTS_TABLE: requests}
    )

    counts = materialize(fact_row_counts(draft, ["opeid"]))
    _validate_key_integrity(tables, draft, counts)
    draft.publish()
    return (
        requests.withColumn(
            "opeid", expr("if(outcome = 'applied', new_opeid, old_opeid)")
        )
        .join(counts, "opeid", "left")
        .drop("opeid")
        .na.fill(0, counts.drop("opeid").columns)
    )


def _build_change_requests(tables: Tables) -> DataFrame:
    records = read_records(tables, DIRECTORY).filter("year IS NOT NULL AND opeid > 0")
    latest_record = F.max(struct("year", "row_id", "opeid")).alias("newest")
    return materialize(
        directory_updates(records)
        .groupBy("unitid")
        .agg(latest_record)
        .join(tables["institution"], "unitid")
        .selectExpr(
            "unitid", "opeid AS old_opeid", "newest.opeid AS new_opeid", "newest.row_id"
        )
        .filter("new_opeid IS DISTINCT FROM old_opeid")
    )


def _resolve_request_outcomes(
    requests: DataFrame, institutions: DataFrame
) -> DataFrame:
    """Add each request's ``outcome`` by following its chain or cycle of dependencies on opeid owners."""
    winners = requests.groupBy("new_opeid").agg(
        min_by("unitid", "row_id").alias("unitid")
    )
    owners = institutions.selectExpr("opeid AS new_opeid", "unitid AS holder")
    winners = materialize(
        winners.join(owners, "new_opeid", "left").select("unitid", "holder")
    )

    # Cycles have no terminal node. A chain is blocked if it ends at an institution that keeps its opeid.
    terminal_nodes = find_terminal_nodes(winners.dropna()).dropna()
    blocked = terminal_nodes.join(
        winners.selectExpr("unitid AS end"), "end", "left_anti"
    )
    outcomes = winners.join(
        blocked.withColumnRenamed("node", "unitid"), "unitid", "left"
    ).selectExpr("unitid", "if(end IS NULL, 'applied', 'blocked') AS outcome")
    resolved = requests.drop("row_id").join(outcomes, "unitid", "left")
    return resolved.na.fill({"outcome": "contested"})


def _validate_key_integrity(
    before: Tables, after: Tables, counts_after: DataFrame
) -> None:
    """Raise on duplicate opeids or newly orphaned fact rows. Existing orphans are allowed."""
    orphans_before, orphans_after = (
        counts.join(tables["institution"], "opeid", "left_anti")
        for counts, tables in (
            (fact_row_counts(before, ["opeid"]), before),
            (counts_after, after),
        )
    )
    duplicate_opeids = (
        after["institution"]
        .groupBy("opeid")
        .count()
        .filter("opeid IS NOT NULL AND count > 1")
    )
    if violation := union_by_name(
        [duplicate_opeids, orphans_after.exceptAll(orphans_before)]
    ).first():
        raise StoreConstraintError(
            f"opeid {violation.opeid} would not have exactly one institution"
        )
