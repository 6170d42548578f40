"""Record linkage: match records with a missing id to stored institutions."""

from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    regexp_substr,
    row_number,
    sort_array,
    struct,
    when,
)

from quadrangle.extracts.records import read_records
from quadrangle.functions import geo
from quadrangle.functions.nulls import has
from quadrangle.operators.joins import join_facts, lookup, disable_broadcast
from quadrangle.operators.neighbors import knn_join
from quadrangle.operators.ordering import top_k_per_group, add_global_position
from quadrangle.operators.unions import union_by_name
from quadrangle.schema import DIRECTORY, ID_COLUMNS, SCORECARD
from quadrangle.sources.scratch import materialize
from quadrangle.sources.tables import Source, open_tables

MATCH_COLUMNS = (*ID_COLUMNS, "instnm", "addr", "zip", "city", "latitude", "longitud")

# Every combination of attributes that raise the score when they match, including the empty one.
_BLOCKING_KEYS = [("unitid",)] + [
    tuple(filter(None, fields))
    for fields in product(
        ("", "opeid"), ("", "name"), ("", "address"), ("", "zip", "city")
    )
]
# Bit flags for the attributes that can penalize a candidate only when they are non-null.
_PRESENCE_BITS = {"zip": 1, "city": 2, "place": 4}
_SAME_LOCATION_KM = 0.05
_NEARBY_KM = 3
# A grid cell is wider than a search radius's bounding box, so the box's corner cells cover it.
_GRID_CELL_KM = 2 * _NEARBY_KM + 1
_CHARS_PER_EDIT = 10
_NGRAM_SIZE = _CHARS_PER_EDIT // 2
# Two candidates per block are enough to detect a tie.
_TOP_CANDIDATES = 2

# Rule name -> (weight, SQL condition). Positive weights favor a match; negative ones penalize it.
_SCORING_RULES = {
    "same_unitid": (6, "record.unitid = stored.unitid"),
    "other_unitid": (-12, "record.unitid <> stored.unitid"),
    "same_opeid": (1, "record.opeid = stored.opeid"),
    "similar_name": (2, "similar_name"),
    "same_address": (2, "record.address = stored.address"),
    "same_town": (1, "coalesce(record.zip = stored.zip, record.city = stored.city)"),
    "other_town": (
        -2,
        "coalesce(record.zip <> stored.zip, record.city <> stored.city)",
    ),
    "same_spot": (3, f"km <= {_SAME_LOCATION_KM}"),
    "nearby": (1, f"km > {_SAME_LOCATION_KM} AND km <= {_NEARBY_KM}"),
    "far_away": (-2, f"km > {_NEARBY_KM}"),
}
_MIN_MATCH_SCORE = 3

# Keys, n-grams and candidates compress so well that millions of rows fit under Spark's broadcast
# threshold. Decompressed, they would exhaust the heap, so every join here uses a shuffle.
_lookup = partial(lookup, may_broadcast=False)
_join_facts = partial(join_facts, may_broadcast=False)


def match_unkeyed_records(spark: SparkSession, source: Source) -> DataFrame:
    """Match the records that loads skip for a missing or unparseable id to stored institutions.

    Returns one row per such record in either extract; see ``match_records`` for the columns.
    """
    tables = open_tables(spark, source)
    unkeyed = union_by_name(
        read_records(
            tables, extract, [c for c in extract.columns if c in MATCH_COLUMNS]
        )
        .filter(~has(*ID_COLUMNS))
        .withColumn("source", lit(extract.name))
        for extract in (SCORECARD, DIRECTORY)
    )
    return match_records(unkeyed, tables["institution"])


def match_records(records: DataFrame, institution: DataFrame) -> DataFrame:
    """Match typed records, keyed by ``source`` and ``row_id``, on name, address, location and ids.

    Returns the best candidate with its ``score`` and ``evidence``. ``status`` is ``matched`` if the
    score meets the threshold and beats all others, ``review`` if it is too low or tied, and
    ``unmatched`` if no score is positive. Status and score equal those of an exhaustive comparison;
    on a tie, one of the tied institutions is returned. The cost per record does not grow with the
    number of campuses that share a name or a building.
    """
    key_cols = ["source", "row_id"]
    records = materialize(
        records.select(
            *key_cols,
            *ID_COLUMNS,
            "instnm",
            _normalize_match_attributes().alias("record"),
        )
    )
    # Deduplicate on the normalized attributes so that each profile is matched only once.
    profiles = records.select("record").distinct()
    profiles = materialize(
        profiles.withColumn("profile", monotonically_increasing_id())
    )
    stored = materialize(
        institution.select(
            col("unitid").alias("matched_unitid"),
            col("opeid").alias("matched_opeid"),
            col("instnm").alias("matched_instnm"),
            _normalize_match_attributes().alias("stored"),
        )
    )
    candidate_ids = materialize(
        _generate_candidate_pairs(_add_name_variants(profiles, stored), stored)
    )
    candidates = candidate_ids.join(disable_broadcast(profiles), "profile")
    pairs = _lookup(candidates, stored, "matched_unitid", "inner", row_key="profile")

    match_struct = struct(
        "score", "matched_unitid", "matched_opeid", "matched_instnm", "evidence"
    )
    best_matches = (
        _score_candidates(pairs)
        .filter("score > 0")
        .groupBy("record")
        .agg(sort_array(collect_list(match_struct), asc=False).alias("ranking"))
        .selectExpr(
            "record", "ranking[0] AS best", "get(ranking, 1).score AS runner_up"
        )
    )
    status = f"""CASE
        WHEN best IS NULL THEN 'unmatched'
        WHEN best.score >= {_MIN_MATCH_SCORE} AND best.score IS DISTINCT FROM runner_up THEN 'matched'
        ELSE 'review'
    END AS status"""
    results = _lookup(records, materialize(best_matches), "record", row_key="row_id")
    return results.selectExpr(*key_cols, *ID_COLUMNS, "instnm", status, "best.*")


def _normalize_match_attributes() -> Column:
    """Build a struct of match attributes, lowercased and without punctuation or placeholder ids."""

    def normalize_text(column: str, strip_pattern: str = r"[^\p{L}\p{N}]") -> Column:
        return nullif(regexp_replace(lower(column), strip_pattern, ""), lit(""))

    location = array(*geo.to_ecef("latitude", "longitud").values())
    return struct(
        "unitid",
        when(col("opeid") > 0, col("opeid")).alias("opeid"),
        normalize_text("instnm", r"main campus\W*$|[^\p{L}\p{N}]").alias("name"),
        normalize_text("addr").alias("address"),
        normalize_text("city").alias("city"),
        regexp_substr("zip", lit("[0-9]{5}")).alias("zip"),
        when(geo.is_valid_coordinate("latitude", "longitud"), location).alias("place"),
    )


def _generate_candidate_pairs(profiles: DataFrame, stored: DataFrame) -> DataFrame:
    """Generate ``(profile, matched_unitid)`` pairs that include each profile's top two scores.

    A block holds the institutions with the same blocking key and presence mask. In the block keyed
    on all attributes that an institution shares with a record, another member can score lower only
    by being farther away. So any two members plus the two nearest represent the whole block.
    """

    def with_blocking_keys(
        df: DataFrame, struct_col: str, *columns: Column | str
    ) -> DataFrame:
        coords = (
            col(f"{struct_col}.place")[i].alias(axis) for i, axis in enumerate("xyz")
        )
        return df.select(*columns, *coords, _explode_blocking_keys(struct_col))

    profile_keys = materialize(
        with_blocking_keys(profiles, "record", "profile").distinct()
    )
    distinct_keys = materialize(profile_keys.select("key").distinct())
    members = with_blocking_keys(
        stored, "stored", "matched_unitid", expr(_known("stored")).alias("known")
    )
    members = materialize(
        _lookup(members, distinct_keys, "key", "left_semi", row_key="matched_unitid")
    )

    block_cols = ["key", "known"]
    needs_knn = count("x") > _TOP_CANDIDATES
    blocks = materialize(
        top_k_per_group(
            members, block_cols, [desc("matched_unitid")], _TOP_CANDIDATES + 1
        )
        .groupBy(*block_cols)
        .agg(
            collect_list("matched_unitid").alias("rivals"),
            needs_knn.alias("is_crowded"),
        )
        # Offset each block along a fourth axis so that the k-NN search never crosses blocks.
        .withColumn("layer", monotonically_increasing_id() * (_NEARBY_KM + 1.0))
    )
    block_hits = _join_facts(
        profile_keys, blocks, ["key"], "inner", row_keys=("profile", "known")
    )
    block_hits = materialize(
        block_hits.drop(*block_cols).withColumn("id", monotonically_increasing_id())
    )
    candidates = block_hits.select("profile", explode("rivals").alias("matched_unitid"))

    queries = block_hits.filter("is_crowded AND x IS NOT NULL")
    points = _lookup(
        members,
        blocks.filter("is_crowded"),
        block_cols,
        "inner",
        row_key="matched_unitid",
    )
    return candidates.union(_find_nearest_candidates(queries, points)).distinct()


def _explode_blocking_keys(struct_col: str) -> Column:
    """Explode to one row per blocking key whose attributes are all non-null."""
    keys = (
        " || ".join(f"'|{field}=' || {struct_col}.{field}" for field in fields) or "''"
        for fields in _BLOCKING_KEYS
    )
    return expr(f"explode(array_compact(array({', '.join(keys)}))) AS key")


def _known(struct_col: str) -> str:
    bits = (
        f"if({struct_col}.{field} IS NULL, 0, {bit})"
        for field, bit in _PRESENCE_BITS.items()
    )
    return f"({' + '.join(bits)})"


def _add_name_variants(profiles: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each profile, plus a copy for every similar stored name in one of its name blocks.

    Uses n-gram prefix filtering. An edit changes at most one of a name's non-overlapping n-grams,
    so k edits leave one of any k + 1 intact, and only the k + 1 rarest need to be indexed.
    """

    def with_name_blocks(df: DataFrame, struct_col: str) -> DataFrame:
        return df.select("*", f"{struct_col}.name", _explode_name_blocks(struct_col))

    def explode_ngrams(names: DataFrame, step: int) -> DataFrame:
        starts = f"explode(sequence(1, length(name) - {_NGRAM_SIZE - 1}, {step})) AS at"
        return (
            names.select("name", "scope")
            .filter(f"length(name) >= {_NGRAM_SIZE}")
            .distinct()
            .selectExpr("*", starts)
            .selectExpr("*", f"substr(name, at, {_NGRAM_SIZE}) AS gram")
        )

    profile_names = materialize(with_name_blocks(profiles, "record"))
    profile_blocks = profile_names.select("scope").distinct()
    stored_names = with_name_blocks(stored, "stored")
    stored_names = _lookup(
        stored_names, profile_blocks, "scope", "left_semi", row_key="matched_unitid"
    )
    join_keys = ["scope", "gram"]
    stored_ngrams = materialize(explode_ngrams(stored_names, _NGRAM_SIZE))
    rarity_rank = row_number().over(
        Window.partitionBy("scope", "name").orderBy("count", "at")
    )
    rarest_ngrams = (
        _lookup(
            stored_ngrams,
            stored_ngrams.groupBy(*join_keys).count(),
            join_keys,
            row_key="name",
        )
        .withColumn("rarity", rarity_rank)
        .filter(f"rarity <= length(name) DIV {_CHARS_PER_EDIT} + 1")
        .selectExpr(*join_keys, "name AS spelling")
    )
    profile_ngrams = explode_ngrams(profile_names, 1)
    similar_names = (
        _join_facts(
            profile_ngrams,
            materialize(rarest_ngrams),
            join_keys,
            "inner",
            row_keys=("name", "spelling"),
        )
        .filter(f"name <> spelling AND {_is_similar_name('name', 'spelling')}")
        .select("name", "scope", "spelling")
        .distinct()
    )
    variants = _join_facts(
        profile_names,
        materialize(similar_names),
        ["name", "scope"],
        "inner",
        row_keys=("profile", "spelling"),
    ).select(col("record").withField("name", col("spelling")), "profile")
    return materialize(profiles.union(variants.distinct()))


def _explode_name_blocks(struct_col: str) -> Column:
    """Explode to one row per block (``scope``) within which names are compared.

    A similar name yields a positive score only if another attribute matches, the locations are
    nearby, or no attribute that could incur a penalty is present on both sides.
    """
    block_keys = [
        f"'{field} ' || {struct_col}.{field}"
        for field in ("opeid", "address", "zip", "city")
    ]
    for mask in range(2 ** len(_PRESENCE_BITS)):
        mask_check = f"& {mask} = 0" if struct_col == "record" else f"= {mask}"
        block_keys.append(
            f"if({_known(struct_col)} {mask_check}, 'known {mask}', NULL)"
        )
    offsets = (-_NEARBY_KM, _NEARBY_KM) if struct_col == "record" else (0,)
    for corner in product(offsets, repeat=3):
        grid_cell = (
            f"floor(({struct_col}.place[{i}] + {km}) / {_GRID_CELL_KM})"
            for i, km in enumerate(corner)
        )
        block_keys.append(" || ' ' || ".join(["'cube'", *grid_cell]))
    return expr(
        f"explode(array_distinct(array_compact(array({', '.join(block_keys)})))) AS scope"
    )


def _is_similar_name(name: str, stored_name: str) -> str:
    max_edits = f"length({stored_name}) DIV {_CHARS_PER_EDIT}"
    return f"""(abs(length({name}) - length({stored_name})) <= {max_edits}
        AND levenshtein({name}, {stored_name}) <= {max_edits})"""


def _find_nearest_candidates(queries: DataFrame, points: DataFrame) -> DataFrame:
    """Find each profile's nearest institutions within every block that it queries."""
    axes = [*"xyz", "layer"]
    # Break distance ties by highest unitid, consistent with the tie-break for equal scores.
    sort_order = [desc("matched_unitid"), "layer"]
    indexed = add_global_position(points.select("matched_unitid", *axes), sort_order)
    points = indexed.withColumnRenamed("position", "id")
    return (
        knn_join(queries, points, axes, _TOP_CANDIDATES, _NEARBY_KM)
        .join(disable_broadcast(queries.select("id", "profile")), "id")
        .join(
            disable_broadcast(points.selectExpr("id AS neighbor_id", "matched_unitid")),
            "neighbor_id",
        )
        .select("profile", "matched_unitid")
    )


def _score_candidates(pairs: DataFrame) -> DataFrame:
    squared_distance = " + ".join(
        f"pow(record.place[{i}] - stored.place[{i}], 2)" for i in range(3)
    )
    score = " + ".join(
        f"if({condition}, {weight}, 0)" for weight, condition in _SCORING_RULES.values()
    )
    matched_rules = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, (_, condition) in _SCORING_RULES.items()
    )
    return pairs.selectExpr(
        "*",
        f"sqrt({squared_distance}) AS km",
        f"{_is_similar_name('record.name', 'stored.name')} AS similar_name",
    ).selectExpr(
        "*", f"{score} AS score", f"concat_ws(',', {matched_rules}) AS evidence"
    )
