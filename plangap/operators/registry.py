"""Registry records: flattening landed pages, deduplication and facility matching.

Matching never fans out: each lookup is reduced to one row per key before the
join (lowest ``facility_id`` per registry ID, highest per name key).  Rows
whose join key is null can never match, so they get a spread-out salt instead
of all hashing to one reducer; ID-matched rows skip the name join the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plangap.config import P2_MAPPED_COLUMNS
from plangap.functions import clean_id, normalize_name, to_flag, to_year
from plangap.operators.near_names import near_keys
from plangap.operators.ordering import latest_per_key

SALT_BUCKETS = 4096


def flatten_registry(pages: DataFrame) -> DataFrame:
    """One flat record per element of ``data`` over all pages; repeats stay.

    An absent ``province``, ``naics`` or ``reportType`` object gives nulls.
    """
    return pages.select(F.explode("data").alias("r")).select(*_record_fields())


def _record_fields() -> list[Column]:
    """The flat columns of a record ``r``."""
    return [
        F.col("r.npriID").alias("npri_id"),
        F.col("r.ghgrpID").alias("ghgrp_id"),
        F.col("r.year").alias("year"),
        F.col("r.company").alias("company"),
        F.col("r.facility").alias("facility_name"),
        F.col("r.city").alias("city"),
        F.col("r.province.en").alias("province"),
        F.col("r.naics.id").alias("naics_code"),
        F.col("r.naics.en").alias("naics_description"),
        F.col("r.reportType.en").alias("report_type"),
        F.col("r.hasP2Plan").alias("has_p2_plan"),
        F.col("r.hasP2Activity").alias("has_p2_activity"),
    ]


def fetched_records(pages: DataFrame) -> DataFrame:
    """The mapped fields of every record, with the page and the place it was fetched from."""
    records = pages.select("fetched_at", "page_id", F.posexplode("data").alias("place", "r"))
    return records.select("fetched_at", "page_id", "place", *_record_fields()).select(*P2_MAPPED_COLUMNS, "fetched_at", "page_id", "place")


def current_records(fetched: DataFrame) -> DataFrame:
    """The last fetched version of each registry facility and year, whole.

    Records without a readable registry ID or year have no versions: each stays, once
    for the place it was fetched from."""
    npri_id, year = clean_id("npri_id"), to_year("year")
    known = npri_id.isNotNull() & year.isNotNull()
    keys = {"_id": F.when(known, npri_id), "_year": F.when(known, year), "_page": F.when(~known, F.col("page_id")), "_place": F.when(~known, F.col("place"))}
    order = [("fetched_at", True), ("page_id", True), ("place", True)]
    return latest_per_key(fetched.withColumns(keys), list(keys), order, fetched.columns).select(*fetched.columns)


def flag_corrections(fetched: DataFrame) -> DataFrame:
    """Registry facility-years whose P2 flags a later fetch gave differently than the fetch before."""
    ids = fetched.withColumns({"npri_id": clean_id("npri_id"), "year": to_year("year")}).where(F.col("npri_id").isNotNull() & F.col("year").isNotNull())
    flags = ["has_p2_plan", "has_p2_activity"]
    # What a fetch repeats on overlapping pages counts once, as it was last read.
    once = latest_per_key(ids, ["npri_id", "year", "fetched_at"], [("page_id", True), ("place", True)], flags)
    w = Window.partitionBy("npri_id", "year").orderBy("fetched_at")
    before = [F.lag(c).over(w).alias(f"previous_{c}") for c in ("fetched_at", *flags)]
    compared = once.select("npri_id", "year", "fetched_at", *flags, *before).where(F.col("previous_fetched_at").isNotNull())
    same = F.col("previous_has_p2_plan").eqNullSafe(F.col("has_p2_plan")) & F.col("previous_has_p2_activity").eqNullSafe(F.col("has_p2_activity"))
    return compared.where(~same)


def dedupe_registry(flat: DataFrame) -> DataFrame:
    """Each distinct combination of the eight mapped fields once, before any parsing."""
    return flat.select(*P2_MAPPED_COLUMNS).dropDuplicates()


def registry_flag_values(flat: DataFrame, blank_as: bool = True) -> DataFrame:
    """Registry flags as booleans, a blank flag counting as ``blank_as``."""
    return flat.select(
        "npri_id",
        "year",
        to_flag("has_p2_plan", blank_as).alias("has_p2_plan"),
        to_flag("has_p2_activity", blank_as).alias("has_p2_activity"),
    )


def _salted(key: Column, *spread: str) -> Column:
    """0 for rows with a key; a deterministic spread of 1..SALT_BUCKETS for null keys."""
    return F.when(key.isNull(), F.pmod(F.xxhash64(*spread), F.lit(SALT_BUCKETS)) + 1).otherwise(F.lit(0))


def _lookup(left: DataFrame, key: Column, lookup: DataFrame, value: str, out: str, spread: list[str]) -> DataFrame:
    """Left join ``lookup`` (columns ``_k``, ``value``; one row per ``_k``) on ``key``."""
    keyed = left.withColumn("_lk", key).withColumn("_ls", _salted(F.col("_lk"), *spread))
    right = lookup.select(F.col("_k"), F.lit(0).alias("_rs"), F.col(value).alias(out))
    joined = keyed.join(right, (keyed["_lk"] == right["_k"]) & (keyed["_ls"] == right["_rs"]), "left")
    return joined.drop("_lk", "_ls", "_k", "_rs")


def id_lookup(dim: DataFrame) -> DataFrame:
    """Lowest ``facility_id`` per registry ID held by the dimension."""
    return dim.where(F.col("npri_id").isNotNull()).groupBy(F.col("npri_id").alias("_k")).agg(
        F.min("facility_id").alias("facility_id")
    )


def name_lookup(dim: DataFrame) -> DataFrame:
    """Highest ``facility_id`` per name key of the dimension (the empty key included)."""
    return dim.groupBy(normalize_name("facility_name").alias("_k")).agg(F.max("facility_id").alias("facility_id"))


def parse_registry(dedup: DataFrame) -> DataFrame:
    """Typed registry records: registry ID (0 means none), year and the raw flags."""
    return dedup.select(
        clean_id("npri_id").alias("npri_id"),
        to_year("year").alias("year"),
        "facility_name",
        "has_p2_plan",
        "has_p2_activity",
        F.xxhash64(*P2_MAPPED_COLUMNS).alias("_spread"),
    )


def match_by_id(records: DataFrame, dim: DataFrame) -> DataFrame:
    """Link typed records to the lowest ``facility_id`` sharing their registry ID."""
    return _lookup(records, F.col("npri_id"), id_lookup(dim), "facility_id", "facility_id", ["_spread"])


def match_with_fallback(records: DataFrame, dim: DataFrame) -> DataFrame:
    """Match by registry ID, then by name key for every ID miss; add ``match_method``.

    The fallback ignores province, covers rows with a different valid ID, and
    lets the empty key match the empty key.  Unmatched rows keep a null key.
    """
    by_id = _lookup(records, F.col("npri_id"), id_lookup(dim), "facility_id", "_by_id", ["_spread"])
    name_key = F.when(F.col("_by_id").isNull(), normalize_name("facility_name"))
    by_name = _lookup(by_id, name_key, name_lookup(dim), "facility_id", "_by_name", ["_spread"])
    method = F.when(F.col("_by_id").isNotNull(), F.lit("id")).when(F.col("_by_name").isNotNull(), F.lit("name"))
    return by_name.withColumn("facility_id", F.coalesce("_by_id", "_by_name")).withColumn(
        "match_method", method
    ).drop("_by_id", "_by_name", "_spread")


def clean_registry_records(matched: DataFrame, blank_as: bool = True) -> DataFrame:
    """Linked, typed P2 records; a blank flag counts as ``blank_as``."""
    return matched.select(
        F.col("facility_id").cast("int").alias("facility_id"),
        "npri_id",
        "year",
        to_flag("has_p2_plan", blank_as).alias("has_p2_plan"),
        to_flag("has_p2_activity", blank_as).alias("has_p2_activity"),
    )


def match_audit(matched: DataFrame) -> DataFrame:
    """Totals of records matched by ID, by name and unmatched (one row)."""
    m = F.col("match_method")
    return matched.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(m == "id").alias("matched_by_id"),
        F.count_if(m == "name").alias("matched_by_name"),
        F.count_if(m.isNull()).alias("unmatched"),
    )


def matched_only(p2: DataFrame) -> DataFrame:
    """P2 records linked to a facility."""
    return p2.where(F.col("facility_id").isNotNull())


def latest_p2_flags(clean: DataFrame) -> DataFrame:
    """Each matched facility's flags from its newest record (not "ever had a plan").

    Ties: lowest registry ID, then a true plan flag, then a true activity flag.
    """
    matched = matched_only(clean)
    order = [("year", True), ("npri_id", False), ("has_p2_plan", True), ("has_p2_activity", True)]
    return latest_per_key(matched, ["facility_id"], order, ["year", "has_p2_plan", "has_p2_activity"])


def match_ties(dim: DataFrame) -> DataFrame:
    """Registry IDs and name keys held by two or more facilities, with the facility that wins."""
    ids = (
        dim.where(F.col("npri_id").isNotNull())
        .groupBy("npri_id")
        .agg(F.count(F.lit(1)).alias("facility_count"), F.min("facility_id").alias("chosen_facility_id"))
        .where(F.col("facility_count") >= 2)
        .select(F.lit("id").alias("kind"), F.col("npri_id").cast("string").alias("value"), "facility_count", "chosen_facility_id")
    )
    names = (
        dim.groupBy(normalize_name("facility_name").alias("value"))
        .agg(F.count(F.lit(1)).alias("facility_count"), F.max("facility_id").alias("chosen_facility_id"))
        .where(F.col("facility_count") >= 2)
        .select(F.lit("name").alias("kind"), "value", "facility_count", "chosen_facility_id")
    )
    return ids.unionByName(names)


def facility_name_keys(gas: DataFrame, flat: DataFrame) -> DataFrame:
    """Every distinct facility name over both sources (null once) with its name key."""
    names = gas.select("facility_name").unionByName(flat.select("facility_name")).distinct()
    return names.select("facility_name", normalize_name("facility_name").alias("name_key"))


def match_candidates(dim: DataFrame, matched: DataFrame, edits: int = 2) -> DataFrame:
    """Facilities without a registry record beside unmatched registry IDs with nearly the same name.

    Each pair has its smallest distance over all names of that registry ID.
    """
    with_record = matched_only(matched).select("facility_id").distinct()
    facilities = dim.join(with_record, "facility_id", "left_anti").select("facility_id", normalize_name("facility_name").alias("key")).where("key != ''")
    unmatched = matched.where(F.col("facility_id").isNull() & F.col("npri_id").isNotNull())
    records = unmatched.select("npri_id", normalize_name("facility_name").alias("key")).where("key != ''").distinct()
    near = near_keys(facilities, records, edits)
    pairs = near.join(facilities.withColumnRenamed("key", "left_key"), "left_key").join(records.withColumnRenamed("key", "right_key"), "right_key")
    best = pairs.groupBy("facility_id", "npri_id", F.col("left_key").alias("facility_name_key")).agg(F.min(F.struct("distance", "right_key")).alias("_best"))
    return best.select(F.col("facility_id").cast("int").alias("facility_id"), "npri_id", "facility_name_key", F.col("_best.right_key").alias("registry_name_key"), "_best.distance")
