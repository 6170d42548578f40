"""Graph jobs that link campuses sharing an opeid and map old opeids to their successors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, max_by, struct

from quadrangle.extracts.records import read_records
from quadrangle.functions.nulls import has
from quadrangle.operators.graphs import connected_components, find_terminal_nodes
from quadrangle.operators.joins import lookup
from quadrangle.operators.unions import union_by_name
from quadrangle.schema import DIRECTORY, ID_COLUMNS, SCORECARD
from quadrangle.sources.scratch import materialize
from quadrangle.sources.tables import Source, open_tables

# Non-positive ids are placeholders, such as the directory's -2 for "none", and must not be linked.
_VALID_IDS_FILTER = "unitid > 0 AND opeid > 0"


def campus_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group campuses into families: components connected by opeids shared in any source or year.

    ``family_id`` is the family's lowest unitid; ``family_size`` and ``opeid_count`` count its
    campuses and opeids.
    """
    tables = open_tables(spark, source)
    extracts = [
        read_records(tables, extract, ID_COLUMNS) for extract in (SCORECARD, DIRECTORY)
    ]
    ids = union_by_name(
        df.select(*ID_COLUMNS) for df in (tables["institution"], *extracts)
    )
    id_pairs = materialize(ids.filter(_VALID_IDS_FILTER).distinct())

    # Link each campus to its opeid's lowest unitid: one edge per row instead of per campus pair.
    min_unitids = id_pairs.groupBy("opeid").agg(F.min("unitid").alias("first_user"))
    edges = lookup(id_pairs, min_unitids, "opeid", row_key="unitid").drop("opeid")
    components = connected_components(edges).toDF("unitid", "component")

    campuses = materialize(
        edges.groupBy("unitid")
        .agg(count_if(col("unitid") == col("first_user")).alias("opeids"))
        .join(components, "unitid", "left")
        .selectExpr("unitid", "coalesce(component, unitid) AS family_id", "opeids")
    )
    family_counts = campuses.groupBy("family_id").agg(
        count("*").alias("family_size"), F.sum("opeids").alias("opeid_count")
    )
    enriched = lookup(campuses, family_counts, "family_id", row_key="unitid")
    return enriched.select("unitid", "family_id", "family_size", "opeid_count")


def opeid_successors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the next and final successor of each opeid that a campus has replaced.

    Only an opeid's latest transition is used. Swapped opeids form a cycle; for chains that reach
    one, ``loops`` is true and ``final_opeid`` and ``hops`` are null.
    """
    records = read_records(open_tables(spark, source), SCORECARD, ID_COLUMNS)
    transitions = materialize(
        records.filter(_VALID_IDS_FILTER)
        .filter(has("year"))
        .groupBy("unitid", "year")
        .agg(
            max_by("opeid", "row_id").alias("next_opeid"),
            F.max("row_id").alias("row_id"),
        )
        .withColumn(
            "opeid",
            lag("next_opeid").over(Window.partitionBy("unitid").orderBy("year")),
        )
        .filter("opeid <> next_opeid")
        .groupBy("opeid")
        .agg(max_by("next_opeid", struct("year", "row_id")).alias("next_opeid"))
    )
    terminal_nodes = find_terminal_nodes(transitions).selectExpr(
        "node AS opeid",
        "end AS final_opeid",
        "int(hops) AS hops",
        "end IS NULL AS loops",
    )
    return transitions.join(terminal_nodes, "opeid")
