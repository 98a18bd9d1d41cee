"""Registry queries: landed pages to linked, typed P2 records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.config import P2_DOCUMENTS, P2_MAPPED_COLUMNS, RAW_P2_COLUMNS
from plangap.operators import cleaning, registry
from plangap.plans.stages import Stages
from plangap.session import new_work_dir
from plangap.sources.readers import read_documents, read_raw_csv, read_text_csv
from plangap.sources.store import TableStore, current_run, new_run, publish

REGISTRY_RECORDS = "registry_records"


def flatten_registry_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """One flat record per page element, repeats kept."""
    return Stages(spark, input_dir).flat


def dedupe_registry_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct registry records over the eight mapped fields."""
    return Stages(spark, input_dir).dedup


def registry_match_by_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicated records linked by registry ID (lowest facility wins)."""
    s = Stages(spark, input_dir)
    return registry.match_by_id(s.records, s.dim).select(
        "npri_id", "year", "facility_name", F.col("facility_id").cast("int")
    )


def registry_match_with_fallback(spark: SparkSession, input_dir: str) -> DataFrame:
    """Records linked by ID, then by name key for every ID miss."""
    return Stages(spark, input_dir).matched.select(
        "npri_id", "year", "facility_name", F.col("facility_id").cast("int"), "match_method"
    )


def registry_match_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Records in total, matched by ID, by name and unmatched."""
    return registry.match_audit(Stages(spark, input_dir).matched)


def latest_p2_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each matched facility's flags from its newest record."""
    return Stages(spark, input_dir).flags


def registry_flag_values(spark: SparkSession, input_dir: str, blank_as: bool = True) -> DataFrame:
    """Raw registry flags as booleans, blank counting as ``blank_as``."""
    return registry.registry_flag_values(Stages(spark, input_dir).flat, blank_as)


def facility_name_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every distinct facility name of both sources with its name key."""
    s = Stages(spark, input_dir)
    return registry.facility_name_keys(s.gas, s.flat)


def registry_match_ties(spark: SparkSession, input_dir: str) -> DataFrame:
    """Registry IDs and name keys shared by facilities, with the winner."""
    return registry.match_ties(Stages(spark, input_dir).dim)


def merge_fetches(pages: DataFrame, root: str) -> DataFrame:
    """Fold fetched pages into the current registry records stored under ``root``.

    The merged records are published as a whole; pages may come in any order and again."""
    spark = pages.sparkSession
    fetched, stored = registry.fetched_records(pages), current_run(spark, root)
    if stored:
        fetched = fetched.unionByName(TableStore(spark, stored).read(REGISTRY_RECORDS))
    store = TableStore(spark, new_run(root))
    merged = store.write(REGISTRY_RECORDS, registry.current_records(fetched))
    publish(spark, root, store.root)
    return merged.drop("page_id", "place")


def merge_registry_fetches(spark: SparkSession, input_dir: str) -> DataFrame:
    """The current record of each registry facility and year over all fetched pages."""
    return merge_fetches(Stages(spark, input_dir).pages, new_work_dir(spark, "registry"))


def registry_flag_corrections(spark: SparkSession, input_dir: str) -> DataFrame:
    """P2 flags that a later fetch of the registry has changed."""
    return registry.flag_corrections(registry.fetched_records(Stages(spark, input_dir).pages))


def registry_match_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Near-miss names of facilities without a registry record."""
    s = Stages(spark, input_dir)
    return registry.match_candidates(s.dim, s.matched)
