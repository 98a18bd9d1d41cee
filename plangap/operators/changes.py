"""What changed between years: sector totals, the list of top emitters without a plan, and plans' outcomes.

All of it works on yearly totals, at most one row per facility and year, so a facility's
years meet in one window and no year is joined with another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plangap.config import TOP_EMITTER_THRESHOLD, TREND_YEARS
from plangap.operators.ordering import latest_per_key

AMOUNT = "decimal(28,2)"


def year_pairs(yearly: DataFrame, values: Sequence[str]) -> DataFrame:
    """Each facility's ``previous`` and ``current`` values, for every calendar year in which
    it has a total that year or the year before; a missing side is null.

    Only years are compared that both occur for some facility."""
    w = Window.partitionBy("facility_id").orderBy("year")
    year, held = F.col("year").cast("int"), F.struct(*values)
    rows = yearly.select(
        "facility_id",
        year.alias("year"),
        held.alias("held"),
        F.when(F.lag("year").over(w) == year - 1, F.lag(held).over(w)).alias("before"),
        F.coalesce(F.lead("year").over(w) == year + 1, F.lit(False)).alias("goes_on"),
    )
    own = F.struct("year", F.col("before").alias("previous"), F.col("held").alias("current"))
    ended = F.struct((F.col("year") + 1).alias("year"), F.col("held").alias("previous"), F.lit(None).alias("current"))
    pairs = rows.select("facility_id", F.inline(F.when(F.col("goes_on"), F.array(own)).otherwise(F.array(own, ended))))
    # At most one row per calendar year.
    years = yearly.select(year.alias("year")).distinct()
    return pairs.join(years.intersect(years.select(F.col("year") + 1)), "year", "left_semi")


def yearly_change_by_sector(yearly: DataFrame, dim: DataFrame) -> DataFrame:
    """Each sector's total of the year before and of the year, and what makes up the difference.

    ``started`` and ``stopped`` come from facilities with a total on one side only,
    ``risen`` and ``fallen`` from those with both.  Facilities have their newest sector."""
    pairs = year_pairs(yearly, ["total_co2e_tonnes"]).join(dim.select("facility_id", "naics_description"), "facility_id")
    old, new = F.col("previous.total_co2e_tonnes"), F.col("current.total_co2e_tonnes")
    parts = {
        "previous_co2e": old,
        "co2e": new,
        "started": F.when(F.col("previous").isNull(), new),
        "stopped": F.when(F.col("current").isNull(), -old),
        "risen": F.when(new > old, new - old),
        "fallen": F.when(new < old, new - old),
    }
    sums = [F.coalesce(F.sum(part), F.lit(0)).cast(AMOUNT).alias(name) for name, part in parts.items()]
    return pairs.groupBy(F.col("year").cast("smallint").alias("year"), "naics_description").agg(*sums)


def top_emitters_by_year(yearly: DataFrame, records: DataFrame, threshold: float = TOP_EMITTER_THRESHOLD) -> DataFrame:
    """Facility-years that reach ``threshold``, with ``has_record`` and ``has_plan`` by then.

    A facility is judged by its newest registry record up to that year, however old."""
    top = yearly.where(F.col("total_co2e_tonnes") >= F.lit(threshold)).select("facility_id", "year")
    known = records.where(F.col("facility_id").isNotNull() & F.col("year").isNotNull())
    known = known.select("facility_id", F.col("year").alias("record_year"), "npri_id", "has_p2_plan")
    earlier = top.join(known, "facility_id").where(F.col("record_year") <= F.col("year"))
    order = [("record_year", True), ("npri_id", False), ("has_p2_plan", True)]
    newest = latest_per_key(earlier, ["facility_id", "year"], order, ["has_p2_plan"]).withColumn("found", F.lit(True))
    judged = top.join(newest, ["facility_id", "year"], "left")
    return judged.select("facility_id", "year", F.col("found").isNotNull().alias("has_record"), F.coalesce("has_p2_plan", F.lit(False)).alias("has_plan"))


def plan_gap_movements(yearly: DataFrame, records: DataFrame, threshold: float = TOP_EMITTER_THRESHOLD) -> DataFrame:
    """Facilities that joined or left the list of top emitters without a plan since the year before.

    ``reason`` says why the facility is off the other list: ``no report``, ``emissions``
    under ``threshold``, or a ``plan`` it had by then."""
    listed = top_emitters_by_year(yearly, records, threshold).where(~F.col("has_plan")).select("facility_id", "year", F.lit(True).alias("listed"))
    pairs = year_pairs(yearly.join(listed, ["facility_id", "year"], "left"), ["total_co2e_tonnes", "listed"])

    def off_list(side: str) -> Column:
        total = F.col(f"{side}.total_co2e_tonnes")
        return F.when(total.isNull(), "no report").when(total < F.lit(threshold), "emissions").otherwise("plan")

    was, is_now = (F.coalesce(f"{side}.listed", F.lit(False)) for side in ("previous", "current"))
    return pairs.where(was != is_now).select(
        F.col("year").cast("smallint").alias("year"),
        F.col("facility_id").cast("int").alias("facility_id"),
        F.when(is_now, "joined").otherwise("left").alias("change"),
        F.when(is_now, off_list("previous")).otherwise(off_list("current")).alias("reason"),
        F.col("previous.total_co2e_tonnes").cast(AMOUNT).alias("previous_co2e"),
        F.col("current.total_co2e_tonnes").cast(AMOUNT).alias("co2e"),
    )


def _change_pct(before: str, after: str) -> Column:
    return F.try_divide((F.col(after) - F.col(before)).cast("double") * 100, F.col(before).cast("double"))


def plan_outcomes(yearly: DataFrame, records: DataFrame, dim: DataFrame, years: int = TREND_YEARS) -> DataFrame:
    """Emissions in the year of a facility's first P2 plan and ``years`` later, beside its peers.

    Peers are the facilities of its sector that never had a plan and have a total in both
    of these years.  They are summed up per sector and year before they meet the facilities."""
    plans = records.where(F.col("facility_id").isNotNull() & F.col("has_p2_plan")).groupBy("facility_id").agg(F.min("year").alias("plan_year"))
    later = Window.partitionBy("facility_id").orderBy(F.col("year").cast("int")).rangeBetween(years, years)
    total = F.col("total_co2e_tonnes").cast(AMOUNT)
    spans = yearly.select("facility_id", "year", total.alias("before"), F.first(total).over(later).alias("after")).where(F.col("after").isNotNull())
    sorted_spans = spans.join(dim.select("facility_id", "naics_description"), "facility_id").join(plans.withColumn("planned", F.lit(True)), "facility_id", "left")
    own = sorted_spans.where(F.col("plan_year") == F.col("year"))
    peers = (
        sorted_spans.where(F.col("planned").isNull())
        .groupBy(F.col("naics_description").alias("sector"), F.col("year").alias("peer_year"))
        .agg(F.count(F.lit(1)).alias("peers"), F.sum("before").alias("peers_before"), F.sum("after").alias("peers_after"))
    )
    found = own.join(peers, own["naics_description"].eqNullSafe(peers["sector"]) & (own["year"] == peers["peer_year"]), "left")
    return found.select(
        F.col("facility_id").cast("int").alias("facility_id"),
        F.col("plan_year").cast("smallint").alias("plan_year"),
        F.col("before").alias("co2e_before"),
        F.col("after").alias("co2e_after"),
        _change_pct("before", "after").alias("change_pct"),
        F.coalesce("peers", F.lit(0)).cast("bigint").alias("peers"),
        _change_pct("peers_before", "peers_after").alias("peer_change_pct"),
    )
