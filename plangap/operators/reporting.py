"""The reporting views, rollups, chart data and the paginated top-emitter report.

Rollups are plain grouped aggregates (partial aggregation before the
shuffle).  Tables that hold one row per sector, province or year are small by
construction; the ordering steps over them use a window, while report lines,
whose count grows with the facilities, are numbered with the distributed
``ordered_position``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plangap.config import GAS_TYPES, TIER_TOP, TOP_EMITTER_THRESHOLD
from plangap.functions import emitter_tier, format_tonnes, pct_of, safe_ratio, yes_no
from plangap.operators.changes import top_emitters_by_year
from plangap.operators.joins import keyed_membership
from plangap.operators.ordering import ordered_position, small_position

GAP_COLUMNS = [
    "facility_id",
    "facility_name",
    "province",
    "naics_description",
    "latest_year",
    "latest_year_co2e_tonnes",
    "three_year_emissions_trend_pct",
    "trend_baseline_flag",
    "has_p2_plan",
    "has_p2_activity",
]


def p2_gap_analysis(enriched: DataFrame) -> DataFrame:
    """The gap-analysis view: the enriched columns (without the load time) plus emitter tier."""
    return enriched.select(*GAP_COLUMNS, emitter_tier("latest_year_co2e_tonnes").alias("emitter_tier"))


def emitter_tiers(gap: DataFrame) -> DataFrame:
    """Facilities and latest-year CO2e per tier."""
    return gap.groupBy("emitter_tier").agg(
        F.count(F.lit(1)).alias("facility_count"), F.sum("latest_year_co2e_tonnes").alias("total_co2e_tonnes")
    )


def _plan_rate() -> F.Column:
    return safe_ratio(F.count_if(F.col("has_p2_plan") == 1), F.count(F.lit(1)))


def sector_summary(enriched: DataFrame) -> DataFrame:
    """Per sector (exact description, null a group): counts, CO2e, plan rate, average trend.

    ``facility_count`` includes facilities without emissions; the averages skip nulls.
    """
    return enriched.groupBy("naics_description").agg(
        F.count(F.lit(1)).alias("facility_count"),
        F.sum("latest_year_co2e_tonnes").alias("total_co2e_tonnes"),
        F.avg(F.col("latest_year_co2e_tonnes").cast("double")).alias("avg_co2e_tonnes"),
        _plan_rate().alias("pct_with_p2_plan"),
        F.avg(F.col("three_year_emissions_trend_pct").cast("double")).alias("avg_3yr_trend_pct"),
    )


def province_summary(enriched: DataFrame) -> DataFrame:
    """Per province (exact text, null a group): facilities, CO2e and plan rate."""
    return enriched.groupBy("province").agg(
        F.count(F.lit(1)).alias("facility_count"),
        F.sum("latest_year_co2e_tonnes").alias("total_co2e_tonnes"),
        _plan_rate().alias("pct_with_p2_plan"),
    )


def emissions_trend_by_gas(facts: DataFrame, facility: str = "facility_id") -> DataFrame:
    """Per year and gas: total CO2e and the exact count of reporting facilities.

    ``facility`` is any column that tells facilities apart; null is one of them."""
    return facts.groupBy("year", "gas_type").agg(
        F.sum("quantity_co2e_tonnes").alias("total_co2e_tonnes"),
        F.count_distinct(F.struct(facility)).alias("reporting_facility_count"),
    )


def approx_reporting_facilities(facts: DataFrame, facility: str = "facility_id", lg_config_k: int = 14) -> DataFrame:
    """As ``emissions_trend_by_gas`` with a mergeable HLL sketch for the facility count.

    The sketch keeps a few kilobytes per group however long the history, and
    its estimate is exact for small counts (the sketch stores them as a list).
    """
    return facts.groupBy("year", "gas_type").agg(
        F.sum("quantity_co2e_tonnes").alias("total_co2e_tonnes"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.coalesce(F.col(facility).cast("string"), F.lit("\0")), lg_config_k)).alias("reporting_facility_count"),
    )


def gas_series(facts: DataFrame, gases: list[str] = GAS_TYPES) -> DataFrame:
    """Line-chart data: CO2e per year with one column per gas (null where none), years numbered from 1."""
    cols = [
        F.sum(F.when(F.col("gas_type") == g, F.col("quantity_co2e_tonnes"))).alias(g.lower()) for g in gases
    ]
    years = small_position(facts.groupBy("year").agg(*cols), [("year", False)])
    return years.select("position", "year", *[g.lower() for g in gases])


def plan_gap_breakdown(enriched: DataFrame, threshold: float = TOP_EMITTER_THRESHOLD) -> DataFrame:
    """Top emitters without a plan by sector and province, with subtotals and a total.

    ``level`` names what a row groups by; a null sector or province is a group of
    its own, told apart from a subtotal by the level.
    """
    top = enriched.where(F.col("latest_year_co2e_tonnes") >= F.lit(threshold))
    no_plan = F.col("has_p2_plan") == 0
    cells = top.groupBy("naics_description", "province").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(no_plan).alias("gap"), F.sum(F.when(no_plan, F.col("latest_year_co2e_tonnes"))).alias("co2e")
    )
    # Every cell counts towards its pair, its sector, its province and the total.
    levels = F.array(
        *[
            F.struct(
                F.lit(level).alias("level"),
                (F.col("naics_description") if sector else F.lit(None).cast("string")).alias("naics_description"),
                (F.col("province") if province else F.lit(None).cast("string")).alias("province"),
            )
            for level, sector, province in (("sector_province", 1, 1), ("sector", 1, 0), ("province", 0, 1), ("all", 0, 0))
        ]
    )
    rows = cells.select(F.inline(levels), "n", "gap", "co2e").groupBy("level", "naics_description", "province")
    sums = rows.agg(F.sum("n").alias("top_emitters"), F.sum("gap").alias("without_plan"), F.coalesce(F.sum("co2e"), F.lit(0)).alias("co2e"))
    return sums.select(
        "level",
        "naics_description",
        "province",
        "top_emitters",
        "without_plan",
        pct_of("without_plan", "top_emitters").alias("pct_without_plan"),
        F.col("co2e").cast("decimal(28,2)").alias("co2e_without_plan"),
    )


def plan_gap_history(yearly: DataFrame, records: DataFrame, threshold: float = TOP_EMITTER_THRESHOLD) -> DataFrame:
    """Each reporting year's top emitters, judged by their newest registry record up to that year."""
    counts = top_emitters_by_year(yearly, records, threshold).groupBy("year").agg(
        F.count(F.lit(1)).alias("top_emitters"),
        F.count_if(~F.col("has_plan")).alias("without_plan"),
        F.count_if(~F.col("has_record")).alias("without_record"),
    )
    return counts.select("year", "top_emitters", "without_plan", "without_record", pct_of("without_plan", "top_emitters").alias("pct_without_plan"))


def source_gas_reconciliation(gas_facts: DataFrame, source_facts: DataFrame) -> DataFrame:
    """Each facility-year's total by source category beside its total by gas, for the years of the source file."""
    total = lambda facts, name: facts.groupBy("facility_id", "year").agg(F.sum("quantity_co2e_tonnes").alias(name))
    years = source_facts.where(F.col("year").isNotNull()).select("year").distinct()
    both = total(gas_facts, "gas_total").join(total(source_facts, "source_total"), ["facility_id", "year"], "full").join(years, "year", "left_semi")
    amount = lambda c: F.col(c).cast("decimal(28,2)")
    return both.select(
        "facility_id",
        "year",
        amount("gas_total").alias("gas_total"),
        amount("source_total").alias("source_total"),
        (amount("source_total") - amount("gas_total")).cast("decimal(28,2)").alias("difference"),
    )


def sector_ranking(sectors: DataFrame) -> DataFrame:
    """Bar-chart data: sectors by total CO2e, largest first (null totals last)."""
    ranked = small_position(sectors, [("total_co2e_tonnes", True), ("naics_description", False)])
    return ranked.select("position", "naics_description", "total_co2e_tonnes", "pct_with_p2_plan")


def province_share(provinces: DataFrame) -> DataFrame:
    """Map data: each province's plan rate over the sum of all provinces' rates."""
    total = F.sum("pct_with_p2_plan").over(Window.partitionBy())
    return provinces.select(
        "province", "pct_with_p2_plan", F.try_divide(F.col("pct_with_p2_plan"), F.when(total != 0, total)).alias("share")
    )


def report_province_choices(gap: DataFrame) -> DataFrame:
    """The report's default provinces: those with a top emitter, in byte order."""
    provinces = gap.where((F.col("emitter_tier") == TIER_TOP) & F.col("province").isNotNull()).select("province").distinct()
    return small_position(provinces, [("province", False)]).select("position", "province")


def requested_provinces(requests: DataFrame) -> DataFrame:
    """Membership keys per request: each named province, or "default" for a null list."""
    explicit = requests.where(F.col("provinces").isNotNull()).select(
        "request_id", F.lit("province").alias("_kind"), F.explode("provinces").alias("_value")
    )
    defaults = requests.where(F.col("provinces").isNull()).select(
        "request_id", F.lit("default").alias("_kind"), F.lit(None).cast("string").alias("_value")
    )
    return explicit.where(F.col("_value").isNotNull()).unionByName(defaults).distinct()


# Report order: province ascending, CO2e descending, then name and facility_id.
REPORT_ORDER = [("province", False), ("latest_year_co2e_tonnes", True), ("facility_name", False), ("facility_id", False)]


def order_report(rows: DataFrame, partition_by: list[str] | None = None, name: str = "line_no") -> DataFrame:
    """Number report rows in report order (per request when ``partition_by`` is given)."""
    return ordered_position(rows, REPORT_ORDER, partition_by=partition_by or [], name=name)


def top_emitters_report(gap: DataFrame, requests: DataFrame) -> DataFrame:
    """Report rows per request: top-tier facilities in the requested provinces, numbered
    by province, CO2e descending, name and facility_id.

    A null province list means the default choices, which are exactly the
    provinces of top-tier facilities, so a default request takes every
    top-tier facility with a province.  Null provinces never appear.
    """
    top = gap.where((F.col("emitter_tier") == TIER_TOP) & F.col("province").isNotNull())
    rows = keyed_membership(top, requested_provinces(requests), {"province": "province", "default": None})
    numbered = order_report(rows, partition_by=["request_id"])
    return numbered.select(
        "request_id",
        "province",
        "facility_name",
        "naics_description",
        "latest_year_co2e_tonnes",
        "has_p2_plan",
        "has_p2_activity",
        "line_no",
    )


def grouped_report(report: DataFrame) -> DataFrame:
    """Layout rows: a header per province (line 0), then formatted detail rows; no subtotals."""
    headers = report.select("request_id", "province").distinct().select(
        "request_id",
        "province",
        F.lit("header").alias("row_type"),
        F.lit(0).alias("line_no"),
        F.lit(None).cast("string").alias("facility_name"),
        F.lit(None).cast("string").alias("naics_description"),
        F.lit(None).cast("string").alias("co2e_text"),
        F.lit(None).cast("string").alias("plan_text"),
        F.lit(None).cast("string").alias("activity_text"),
    )
    details = report.select(
        "request_id",
        "province",
        F.lit("detail").alias("row_type"),
        "line_no",
        "facility_name",
        "naics_description",
        format_tonnes("latest_year_co2e_tonnes").alias("co2e_text"),
        yes_no("has_p2_plan").alias("plan_text"),
        yes_no("has_p2_activity").alias("activity_text"),
    )
    return headers.unionByName(details)


def source_category_totals(source_facts: DataFrame) -> DataFrame:
    """Per year and decoded source category: total CO2e, rows and reporting facilities."""
    return source_facts.groupBy("year", "source_category").agg(
        F.sum("quantity_co2e_tonnes").alias("total_co2e_tonnes"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("facility_id").alias("reporting_facility_count"),
    )


def registry_coverage_by_province(gap: DataFrame, flags: DataFrame) -> DataFrame:
    """Per province (null a group): facilities, those with a matched registry record,
    the covered share, and top emitters without a record."""
    has = flags.select("facility_id", F.lit(True).alias("_has"))
    rows = gap.join(has, "facility_id", "left")
    covered = F.col("_has").isNotNull()
    return rows.groupBy("province").agg(
        F.count(F.lit(1)).alias("facility_count"),
        F.count_if(covered).alias("matched_facilities"),
        safe_ratio(F.count_if(covered), F.count(F.lit(1))).alias("coverage"),
        F.count_if(~covered & (F.col("emitter_tier") == TIER_TOP)).alias("unmatched_top_emitters"),
    )
