"""DuckDB SQL stating what each query returns, used as an independent check.

Every statement is one SELECT over the landed tables registered as views
under their own names (``gas_reports``, ``source_reports``,
``registry_pages``, ``dashboard_selections``, ``report_requests``,
``gas_exports``, ``export_headers``).  The
shared ``WITH`` prelude restates the cleaning, matching and trend rules in
plain SQL: window functions where the Spark jobs use aggregates, cross joins
with predicates where they use keyed equi-joins.  It is written for
correctness, not speed.

DuckDB's ``\\b`` and ``\\s`` are ASCII-only, so the name key spells out the
Unicode word and white-space classes the Spark expression gets from ``(?U)``.
"""

from __future__ import annotations


def _num(x: str) -> str:
    """Lenient exact decimal parse of a text column."""
    return f"(CASE WHEN regexp_matches(trim({x}), '^-?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST(trim({x}) AS DECIMAL(38,10)) END)"


def _int(x: str) -> str:
    """Integer parse: a number with zero fraction."""
    return (
        f"(CASE WHEN regexp_matches(trim({x}), '^-?[0-9]+(\\.0+)?$') "
        f"THEN TRY_CAST(regexp_extract(trim({x}), '^(-?[0-9]+)', 1) AS BIGINT) END)"
    )


def _year(x: str) -> str:
    return f"TRY_CAST({_int(x)} AS SMALLINT)"


def _id(x: str) -> str:
    return f"NULLIF({_int(x)}, 0)"


_WORD_SUFFIX = "'(^|[^\\pL\\pN_])(inc|ltd|ltee|ltée|corp|llc)($|[^\\pL\\pN_])'"
_WHITE = "'[\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+'"


def _name_key(x: str) -> str:
    """Name key: lower, drop dots and commas, drop suffix words, collapse spaces, trim."""
    s = f"regexp_replace(lower(coalesce({x}, '')), '[.,]', '', 'g')"
    for _ in range(3):
        # Adjacent suffix words share a separator, so repeat the replacement.
        s = f"regexp_replace({s}, {_WORD_SUFFIX}, '\\1\\3', 'g')"
    return f"trim(regexp_replace({s}, {_WHITE}, ' ', 'g'))"


_LABELS = """CASE source_category
    WHEN 'EC_GeneralStationaryCombustionEmissions' THEN 'Stationary Fuel Combustion'
    WHEN 'EC_IndustrialProcessEmissions' THEN 'Industrial Process'
    WHEN 'EC_OnSiteTransportationEmissions' THEN 'On-site Transportation'
    WHEN 'EC_WasteEmissions' THEN 'Waste'
    WHEN 'EC_WastewaterEmissions' THEN 'Wastewater'
    WHEN 'EC_VentingEmissions' THEN 'Fugitives (Venting)'
    WHEN 'EC_FlaringEmissions' THEN 'Fugitives (Flaring)'
    WHEN 'EC_FugitiveEmissions' THEN 'Fugitives (Leakage)'
    WHEN 'EC_CO2BiomassCombustion' THEN 'CO2 from Biomass Combustion'
    ELSE source_category END"""

_TIER = """CASE WHEN latest_year_co2e_tonnes >= 100000 THEN 'Top emitter (100kt+)'
    WHEN latest_year_co2e_tonnes >= 25000 THEN 'Large emitter (25-100kt)'
    ELSE 'Reporting threshold (10-25kt)' END"""


def _member(arr: str, value: str) -> str:
    """Slicer predicate: unset (null or empty) passes; else null-safe membership."""
    return f"({arr} IS NULL OR len({arr}) = 0 OR len(list_filter({arr}, lambda x: x IS NOT DISTINCT FROM {value})) > 0)"


PRELUDE = f"""
WITH
gp AS (
  SELECT *, {_year('reference_year')} AS year, {_id('npri_id')} AS npri_id_p FROM gas_reports
),
latest AS (
  SELECT ghgrp_id, year AS latest_year, facility_name, npri_id_p AS npri_id, province, naics_code, naics_description
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ghgrp_id
      ORDER BY year DESC NULLS LAST, facility_name ASC NULLS LAST, npri_id_p ASC NULLS LAST,
               province ASC NULLS LAST, naics_code ASC NULLS LAST, naics_description ASC NULLS LAST) AS rn
    FROM gp)
  WHERE rn = 1
),
dim AS (
  SELECT CAST(row_number() OVER (ORDER BY latest_year DESC NULLS LAST, ghgrp_id ASC NULLS LAST) AS INTEGER) AS facility_id,
         ghgrp_id, facility_name, npri_id, province, naics_code, naics_description, latest_year
  FROM latest
),
unp AS (
  SELECT ghgrp_id, year, 'CO2' AS gas_type, {_num('co2_tonnes')} AS quantity_tonnes, {_num('co2_tonnes')} AS quantity_co2e_tonnes FROM gp
  UNION ALL SELECT ghgrp_id, year, 'CH4', {_num('ch4_tonnes')}, {_num('ch4_co2e')} FROM gp
  UNION ALL SELECT ghgrp_id, year, 'N2O', {_num('n2o_tonnes')}, {_num('n2o_co2e')} FROM gp
  UNION ALL SELECT ghgrp_id, year, 'HFC', NULL, {_num('hfc_total_co2e')} FROM gp
  UNION ALL SELECT ghgrp_id, year, 'PFC', NULL, {_num('pfc_total_co2e')} FROM gp
  UNION ALL SELECT ghgrp_id, year, 'SF6', {_num('sf6_tonnes')}, {_num('sf6_co2e')} FROM gp
),
gf AS (
  SELECT d.facility_id, u.year, u.gas_type,
         CAST(round(u.quantity_tonnes, 2) AS DECIMAL(18,2)) AS quantity_tonnes,
         CAST(round(u.quantity_co2e_tonnes, 2) AS DECIMAL(18,2)) AS quantity_co2e_tonnes
  FROM unp u LEFT JOIN dim d ON u.ghgrp_id IS NOT DISTINCT FROM d.ghgrp_id
  WHERE u.quantity_co2e_tonnes IS NOT NULL AND u.quantity_co2e_tonnes <> 0 AND u.year IS NOT NULL
),
srck AS (
  SELECT s.*, d.facility_id FROM source_reports s LEFT JOIN dim d ON s.ghgrp_id IS NOT DISTINCT FROM d.ghgrp_id
),
sf AS (
  SELECT facility_id, {_year('reference_year')} AS year, {_LABELS} AS source_category,
         CAST(round({_num('quantity_co2e_tonnes')}, 2) AS DECIMAL(18,2)) AS quantity_co2e_tonnes
  FROM srck WHERE facility_id IS NOT NULL AND source_category IS NOT NULL
),
yt AS (
  SELECT facility_id, year, SUM(quantity_co2e_tonnes) AS total FROM gf GROUP BY facility_id, year
),
lt AS (SELECT facility_id, max(year) AS latest_year FROM yt GROUP BY facility_id),
bs AS (
  SELECT y.facility_id, max(y.year) AS base_year FROM yt y JOIN lt ON y.facility_id = lt.facility_id
  WHERE y.year <= lt.latest_year - 3 GROUP BY y.facility_id
),
pk AS (SELECT facility_id, max(total) AS peak_total FROM yt GROUP BY facility_id),
tr AS (
  SELECT lt.facility_id, CAST(lt.latest_year AS SMALLINT) AS latest_year,
         CAST(ly.total AS DECIMAL(18,2)) AS latest_year_co2e_tonnes,
         CAST(CASE WHEN b.total IS NULL OR b.total = 0 THEN NULL
                   ELSE round_even((ly.total - b.total) * 100 / b.total, 2) END AS DECIMAL(10,2)) AS trend,
         CASE WHEN b.total <> 0 AND pk.peak_total <> 0 AND b.total < pk.peak_total * 0.01 THEN 'low_base' END AS flag,
         CAST(bs.base_year AS SMALLINT) AS base_year, b.total AS base_total, pk.peak_total
  FROM lt
  JOIN yt ly ON ly.facility_id = lt.facility_id AND ly.year = lt.latest_year
  LEFT JOIN bs ON bs.facility_id = lt.facility_id
  LEFT JOIN yt b ON b.facility_id = bs.facility_id AND b.year = bs.base_year
  JOIN pk ON pk.facility_id = lt.facility_id
),
flat AS (
  SELECT r.npriID AS npri_id, r.ghgrpID AS ghgrp_id, r."year" AS year, r.company AS company,
         r.facility AS facility_name, r.city AS city, r.province.en AS province, r.naics.id AS naics_code,
         r.naics.en AS naics_description, r.reportType.en AS report_type,
         r.hasP2Plan AS has_p2_plan, r.hasP2Activity AS has_p2_activity
  FROM (SELECT unnest(data) AS r FROM registry_pages)
),
dd AS (
  SELECT DISTINCT npri_id, ghgrp_id, year, facility_name, province, naics_code, has_p2_plan, has_p2_activity FROM flat
),
rec AS (
  SELECT {_id('npri_id')} AS npri_id, {_year('year')} AS year, facility_name, has_p2_plan, has_p2_activity,
         {_name_key('facility_name')} AS k
  FROM dd
),
idl AS (SELECT npri_id, min(facility_id) AS fid FROM dim WHERE npri_id IS NOT NULL GROUP BY npri_id),
nml AS (SELECT {_name_key('facility_name')} AS k, max(facility_id) AS fid FROM dim GROUP BY 1),
mt AS (
  SELECT r.npri_id, r.year, r.facility_name, r.has_p2_plan, r.has_p2_activity, i.fid AS by_id, n.fid AS by_name
  FROM rec r
  LEFT JOIN idl i ON r.npri_id = i.npri_id
  LEFT JOIN nml n ON i.fid IS NULL AND r.k = n.k
),
mf AS (
  SELECT npri_id, year, facility_name, CAST(coalesce(by_id, by_name) AS INTEGER) AS facility_id,
         CASE WHEN by_id IS NOT NULL THEN 'id' WHEN by_name IS NOT NULL THEN 'name' END AS match_method,
         has_p2_plan, has_p2_activity
  FROM mt
),
p2 AS (
  SELECT facility_id, npri_id, year, coalesce(has_p2_plan, true) AS has_p2_plan,
         coalesce(has_p2_activity, true) AS has_p2_activity
  FROM mf
),
fl AS (
  SELECT facility_id, year, has_p2_plan, has_p2_activity FROM (
    SELECT *, row_number() OVER (PARTITION BY facility_id
      ORDER BY year DESC NULLS LAST, npri_id ASC NULLS LAST, has_p2_plan DESC, has_p2_activity DESC) AS rn
    FROM p2 WHERE facility_id IS NOT NULL)
  WHERE rn = 1
),
en AS (
  SELECT d.facility_id, d.facility_name, d.province, d.naics_description, t.latest_year,
         t.latest_year_co2e_tonnes, t.trend AS three_year_emissions_trend_pct, t.flag AS trend_baseline_flag,
         CAST(coalesce(CAST(f.has_p2_plan AS INTEGER), 0) AS INTEGER) AS has_p2_plan,
         CAST(coalesce(CAST(f.has_p2_activity AS INTEGER), 0) AS INTEGER) AS has_p2_activity,
         f.facility_id IS NOT NULL AS has_record
  FROM dim d LEFT JOIN tr t ON t.facility_id = d.facility_id LEFT JOIN fl f ON f.facility_id = d.facility_id
),
gap AS (
  SELECT facility_id, facility_name, province, naics_description, latest_year, latest_year_co2e_tonnes,
         three_year_emissions_trend_pct, trend_baseline_flag, has_p2_plan, has_p2_activity, {_TIER} AS emitter_tier,
         has_record
  FROM en
),
pass_all AS (
  SELECT s.selection_id, g.* FROM dashboard_selections s, gap g
  WHERE {_member('s.provinces', 'g.province')} AND {_member('s.sectors', 'g.naics_description')}
    AND {_member('s.tiers', 'g.emitter_tier')} AND {_member('s.plan_flags', 'g.has_p2_plan')}
),
pass_ps AS (
  SELECT s.selection_id, g.*, {_member('s.plan_flags', 'g.has_p2_plan')} AS plan_ok FROM dashboard_selections s, gap g
  WHERE {_member('s.provinces', 'g.province')} AND {_member('s.sectors', 'g.naics_description')}
),
drill AS (
  SELECT selection_id, facility_name, province, naics_description, has_p2_plan,
         CAST(sum(latest_year_co2e_tonnes) AS DECIMAL(28,2)) AS total_co2e,
         CAST(sum(three_year_emissions_trend_pct) AS DECIMAL(20,2)) AS trend_sum
  FROM pass_all GROUP BY ALL
  HAVING sum(latest_year_co2e_tonnes) IS NOT NULL OR sum(three_year_emissions_trend_pct) IS NOT NULL
),
prov AS (
  SELECT province, count(*) AS facility_count, CAST(sum(latest_year_co2e_tonnes) AS DECIMAL(28,2)) AS total_co2e_tonnes,
         CAST(count(*) FILTER (WHERE has_p2_plan = 1) AS DOUBLE) / count(*) AS pct_with_p2_plan
  FROM en GROUP BY province
),
sect AS (
  SELECT naics_description, count(*) AS facility_count,
         CAST(sum(latest_year_co2e_tonnes) AS DECIMAL(28,2)) AS total_co2e_tonnes,
         CAST(avg(latest_year_co2e_tonnes) AS DOUBLE) AS avg_co2e_tonnes,
         CAST(count(*) FILTER (WHERE has_p2_plan = 1) AS DOUBLE) / count(*) AS pct_with_p2_plan,
         CAST(avg(three_year_emissions_trend_pct) AS DOUBLE) AS avg_3yr_trend_pct
  FROM en GROUP BY naics_description
),
tbg AS (
  SELECT year, gas_type, CAST(sum(quantity_co2e_tonnes) AS DECIMAL(28,2)) AS total_co2e_tonnes,
         count(DISTINCT facility_id) AS reporting_facility_count
  FROM gf GROUP BY year, gas_type
),
choices AS (
  SELECT DISTINCT province FROM gap WHERE emitter_tier = 'Top emitter (100kt+)' AND province IS NOT NULL
),
wanted AS (
  SELECT DISTINCT request_id, p AS province FROM (SELECT request_id, unnest(provinces) AS p FROM report_requests WHERE provinces IS NOT NULL)
  WHERE p IS NOT NULL
  UNION
  SELECT r.request_id, c.province FROM report_requests r, choices c WHERE r.provinces IS NULL
),
report AS (
  SELECT w.request_id, g.province, g.facility_name, g.naics_description, g.latest_year_co2e_tonnes,
         g.has_p2_plan, g.has_p2_activity,
         CAST(row_number() OVER (PARTITION BY w.request_id ORDER BY g.province ASC, g.latest_year_co2e_tonnes DESC NULLS LAST,
              g.facility_name ASC NULLS LAST, g.facility_id ASC) AS INTEGER) AS line_no
  FROM wanted w JOIN gap g ON g.province = w.province WHERE g.emitter_tier = 'Top emitter (100kt+)'
)
"""


def _q(body: str) -> str:
    return PRELUDE + body


# The same prelude with facility identity keyed by the name key instead of the stable ID.
PRELUDE_KEYED_BY_NAME = PRELUDE.replace(
    "FROM gas_reports\n),\nlatest AS",
    f"FROM (SELECT * REPLACE ({_name_key('facility_name')} AS ghgrp_id) FROM gas_reports)\n),\nlatest AS",
    1,
)

_HEADLINE_ROW = """SELECT '{key}' AS identity_key, (SELECT count(*) FROM dim) AS facilities,
       count(*) FILTER (WHERE latest_year_co2e_tonnes >= 100000) AS top_emitters,
       count(*) FILTER (WHERE latest_year_co2e_tonnes >= 100000 AND has_p2_plan = 0) AS without_plan,
       round_even(100.0 * count(*) FILTER (WHERE latest_year_co2e_tonnes >= 100000 AND has_p2_plan = 0)
                  / NULLIF(count(*) FILTER (WHERE latest_year_co2e_tonnes >= 100000), 0), 1) AS pct_without_plan,
       count(*) FILTER (WHERE latest_year_co2e_tonnes >= 100000 AND NOT has_record) AS unmatched_top_emitters,
       round_even(100.0 * count(*) FILTER (WHERE latest_year_co2e_tonnes >= 100000 AND NOT has_record)
                  / NULLIF(count(*) FILTER (WHERE latest_year_co2e_tonnes >= 100000), 0), 1) AS unmatched_pct
    FROM en"""


PARSE_GAS_IDENTITY_SQL = _q(
    """SELECT ghgrp_id, year, facility_name, province, npri_id_p AS npri_id, naics_code, naics_description FROM gp"""
)

UNPIVOT_GAS_MEASURES_SQL = _q(
    """SELECT ghgrp_id, year, gas_type, CAST(quantity_tonnes AS DECIMAL(38,10)) AS quantity_tonnes,
       CAST(quantity_co2e_tonnes AS DECIMAL(38,10)) AS quantity_co2e_tonnes FROM unp"""
)

GAS_FACT_ROWS_SQL = _q("SELECT * FROM gf")

FACILITY_DIMENSION_SQL = _q(
    "SELECT facility_id, ghgrp_id, facility_name, npri_id, province, naics_code, naics_description FROM dim"
)

LATEST_FACILITY_ATTRIBUTES_SQL = _q(
    "SELECT ghgrp_id, latest_year, facility_name, npri_id, province, naics_code, naics_description FROM latest"
)

PARSE_MEASURE_VALUES_SQL = _q(
    f"""SELECT text, {_num('text')} AS value FROM (
      SELECT DISTINCT unnest([co2_tonnes, ch4_tonnes, ch4_co2e, n2o_tonnes, n2o_co2e, hfc_total_co2e,
                              pfc_total_co2e, sf6_tonnes, sf6_co2e]) AS text FROM gas_reports)
    WHERE text IS NOT NULL"""
)

CLEAN_NPRI_IDS_SQL = _q(
    f"""SELECT text, {_id('text')} AS npri_id FROM (
      SELECT npri_id AS text FROM gas_reports UNION SELECT npri_id FROM source_reports UNION SELECT npri_id FROM flat)
    WHERE text IS NOT NULL"""
)

SOURCE_CATEGORY_LABELS_SQL = _q(f"SELECT source_category, {_LABELS} AS label FROM (SELECT DISTINCT source_category FROM source_reports)")

SOURCE_FACT_ROWS_SQL = _q("SELECT * FROM sf")

SOURCE_REJECTS_SQL = _q(
    """SELECT ghgrp_id, reference_year, source_category, quantity_co2e_tonnes,
       CASE WHEN facility_id IS NULL THEN 'orphan_facility' ELSE 'blank_category' END AS reason
    FROM srck WHERE facility_id IS NULL OR source_category IS NULL"""
)

FLATTEN_REGISTRY_PAGES_SQL = _q("SELECT * FROM flat")

DEDUPE_REGISTRY_ROWS_SQL = _q("SELECT * FROM dd")

REGISTRY_MATCH_BY_ID_SQL = _q(
    "SELECT r.npri_id, r.year, r.facility_name, CAST(i.fid AS INTEGER) AS facility_id FROM rec r LEFT JOIN idl i ON r.npri_id = i.npri_id"
)

REGISTRY_MATCH_WITH_FALLBACK_SQL = _q("SELECT npri_id, year, facility_name, facility_id, match_method FROM mf")

CLEAN_REGISTRY_RECORDS_SQL = _q("SELECT * FROM p2")

REGISTRY_MATCH_AUDIT_SQL = _q(
    """SELECT count(*) AS total_records, count(*) FILTER (WHERE match_method = 'id') AS matched_by_id,
       count(*) FILTER (WHERE match_method = 'name') AS matched_by_name,
       count(*) FILTER (WHERE match_method IS NULL) AS unmatched FROM mf"""
)

LATEST_P2_FLAGS_SQL = _q("SELECT * FROM fl")

REGISTRY_FLAG_VALUES_SQL = _q(
    """SELECT npri_id, year, coalesce(has_p2_plan, true) AS has_p2_plan,
       coalesce(has_p2_activity, true) AS has_p2_activity FROM flat"""
)

FACILITY_NAME_KEYS_SQL = _q(
    f"""SELECT facility_name, {_name_key('facility_name')} AS name_key FROM (
      SELECT facility_name FROM gas_reports UNION SELECT facility_name FROM flat)"""
)

REGISTRY_MATCH_TIES_SQL = _q(
    f"""SELECT 'id' AS kind, CAST(npri_id AS VARCHAR) AS value, count(*) AS facility_count, min(facility_id) AS chosen_facility_id
    FROM dim WHERE npri_id IS NOT NULL GROUP BY npri_id HAVING count(*) >= 2
    UNION ALL
    SELECT 'name', {_name_key('facility_name')}, count(*), max(facility_id) FROM dim GROUP BY 2 HAVING count(*) >= 2"""
)

FACILITY_YEARLY_TOTALS_SQL = _q("SELECT facility_id, year, CAST(total AS DECIMAL(28,2)) AS total_co2e_tonnes FROM yt")

LATEST_YEAR_TOTALS_SQL = _q(
    "SELECT facility_id, latest_year, CAST(latest_year_co2e_tonnes AS DECIMAL(28,2)) AS latest_total FROM tr"
)

PEAK_TOTALS_SQL = _q(
    """SELECT y.facility_id, CAST(pk.peak_total AS DECIMAL(28,2)) AS peak_total, CAST(min(y.year) AS SMALLINT) AS peak_year
    FROM yt y JOIN pk ON y.facility_id = pk.facility_id AND y.total = pk.peak_total GROUP BY y.facility_id, pk.peak_total"""
)

FACILITY_BASELINE_ASOF_SQL = _q(
    "SELECT facility_id, latest_year, base_year, CAST(base_total AS DECIMAL(28,2)) AS base_total FROM tr"
)

FACILITY_TRENDS_SQL = _q(
    """SELECT facility_id, latest_year, latest_year_co2e_tonnes, trend AS three_year_emissions_trend_pct,
       flag AS trend_baseline_flag FROM tr"""
)

LOW_BASE_FACILITIES_SQL = _q(
    """SELECT facility_id, facility_name, province, latest_year_co2e_tonnes, three_year_emissions_trend_pct
    FROM en WHERE trend_baseline_flag = 'low_base'"""
)

ENRICHED_FLAGS_SQL = _q("SELECT facility_id, has_p2_plan, has_p2_activity, has_record FROM en")

PLAN_GAP_ANALYSIS_SQL = _q("SELECT * EXCLUDE (has_record) FROM gap")

EMITTER_TIERS_SQL = _q(
    """SELECT emitter_tier, count(*) AS facility_count, CAST(sum(latest_year_co2e_tonnes) AS DECIMAL(28,2)) AS total_co2e_tonnes
    FROM gap GROUP BY emitter_tier"""
)

TOP_EMITTERS_SQL = _q(
    """SELECT facility_id, facility_name, province, naics_description, latest_year, latest_year_co2e_tonnes, has_p2_plan
    FROM en WHERE latest_year_co2e_tonnes >= 100000"""
)

TOP_EMITTERS_WITHOUT_PLAN_SQL = _q(
    """SELECT facility_id, facility_name, province, naics_description, latest_year, latest_year_co2e_tonnes, has_p2_plan,
       has_record FROM en WHERE latest_year_co2e_tonnes >= 100000 AND has_p2_plan = 0"""
)

TOP_EMITTER_HEADLINE_SQL = _q(
    """SELECT count(*) AS top_emitters, count(*) FILTER (WHERE has_p2_plan = 0) AS without_plan,
       round_even(100.0 * count(*) FILTER (WHERE has_p2_plan = 0) / count(*), 1) AS pct_without_plan
    FROM en WHERE latest_year_co2e_tonnes >= 100000 HAVING count(*) > 0"""
)

HEADLINE_MATCHED_ONLY_SQL = _q(
    """SELECT count(*) FILTER (WHERE has_record) AS matched_top_emitters,
       count(*) FILTER (WHERE has_record AND has_p2_plan = 0) AS matched_without_plan,
       round_even(100.0 * count(*) FILTER (WHERE has_record AND has_p2_plan = 0)
                  / NULLIF(count(*) FILTER (WHERE has_record), 0), 1) AS matched_pct_without_plan,
       count(*) FILTER (WHERE NOT has_record) AS unmatched_top_emitters,
       round_even(100.0 * count(*) FILTER (WHERE NOT has_record) / count(*), 1) AS unmatched_pct
    FROM en WHERE latest_year_co2e_tonnes >= 100000 HAVING count(*) > 0"""
)

UNMATCHED_TOP_EMITTERS_SQL = _q(
    """SELECT naics_description, count(*) AS facility_count, CAST(sum(latest_year_co2e_tonnes) AS DECIMAL(28,2)) AS total_co2e_tonnes
    FROM en WHERE latest_year_co2e_tonnes >= 100000 AND NOT has_record GROUP BY naics_description"""
)

SECTOR_SUMMARY_SQL = _q("SELECT * FROM sect")

PROVINCE_SUMMARY_SQL = _q("SELECT * FROM prov")

EMISSIONS_TREND_BY_GAS_SQL = _q("SELECT * FROM tbg")

SECTOR_RANKING_SQL = _q(
    """SELECT CAST(row_number() OVER (ORDER BY total_co2e_tonnes DESC NULLS LAST, naics_description ASC NULLS LAST) AS INTEGER) AS position,
       naics_description, total_co2e_tonnes, pct_with_p2_plan FROM sect"""
)

PROVINCE_PLAN_SHARE_SQL = _q(
    """SELECT province, pct_with_p2_plan, pct_with_p2_plan / NULLIF(sum(pct_with_p2_plan) OVER (), 0) AS share FROM prov"""
)

GAS_SERIES_BY_YEAR_SQL = _q(
    """SELECT CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS position, year,
       max(total_co2e_tonnes) FILTER (WHERE gas_type = 'CO2') AS co2,
       max(total_co2e_tonnes) FILTER (WHERE gas_type = 'CH4') AS ch4,
       max(total_co2e_tonnes) FILTER (WHERE gas_type = 'N2O') AS n2o,
       max(total_co2e_tonnes) FILTER (WHERE gas_type = 'HFC') AS hfc,
       max(total_co2e_tonnes) FILTER (WHERE gas_type = 'PFC') AS pfc,
       max(total_co2e_tonnes) FILTER (WHERE gas_type = 'SF6') AS sf6
    FROM tbg GROUP BY year"""
)

SLICER_VALUE_LISTS_SQL = _q(
    """SELECT slicer, value, CAST(row_number() OVER (PARTITION BY slicer ORDER BY value ASC NULLS FIRST) AS INTEGER) AS position
    FROM (
      SELECT DISTINCT 'province' AS slicer, province AS value FROM gap
      UNION SELECT DISTINCT 'sector', naics_description FROM gap
      UNION SELECT DISTINCT 'tier', emitter_tier FROM gap
      UNION SELECT DISTINCT 'plan', CAST(has_p2_plan AS VARCHAR) FROM gap)"""
)

DASHBOARD_FACILITY_TABLE_SQL = _q(
    """SELECT facility_id, facility_name, province, naics_description, latest_year, latest_year_co2e_tonnes,
       three_year_emissions_trend_pct, trend_baseline_flag, has_p2_plan, has_p2_activity = 1 AS has_p2_activity, emitter_tier
    FROM gap"""
)

REPORT_PROVINCE_CHOICES_SQL = _q(
    "SELECT CAST(row_number() OVER (ORDER BY province) AS INTEGER) AS position, province FROM choices"
)

TOP_EMITTERS_REPORT_SQL = _q("SELECT * FROM report")

GROUPED_REPORT_ROWS_SQL = _q(
    """SELECT DISTINCT request_id, province, 'header' AS row_type, 0 AS line_no, NULL::VARCHAR AS facility_name,
       NULL::VARCHAR AS naics_description, NULL::VARCHAR AS co2e_text, NULL::VARCHAR AS plan_text, NULL::VARCHAR AS activity_text
    FROM report
    UNION ALL
    SELECT request_id, province, 'detail', line_no, facility_name, naics_description,
       format('{:,}', CAST(round(latest_year_co2e_tonnes, 0) AS BIGINT)),
       CASE WHEN has_p2_plan = 1 THEN 'Yes' ELSE 'No' END, CASE WHEN has_p2_activity = 1 THEN 'Yes' ELSE 'No' END
    FROM report"""
)

SLICER_FILTERED_FACILITIES_SQL = _q("SELECT selection_id, facility_id FROM pass_all")

KPI_TOTAL_CO2E_SQL = _q(
    """SELECT s.selection_id, CAST(sum(p.latest_year_co2e_tonnes) AS DECIMAL(28,2)) AS total_co2e
    FROM dashboard_selections s LEFT JOIN pass_all p ON p.selection_id = s.selection_id GROUP BY s.selection_id"""
)

KPI_TOTAL_FACILITIES_SQL = _q(
    """SELECT s.selection_id, NULLIF(count(p.facility_id), 0) AS total_facilities
    FROM dashboard_selections s LEFT JOIN pass_all p ON p.selection_id = s.selection_id GROUP BY s.selection_id"""
)

KPI_PCT_TOP_WITHOUT_PLAN_SQL = _q(
    """SELECT s.selection_id,
       CAST(NULLIF(count(p.facility_id) FILTER (WHERE p.emitter_tier = 'Top emitter (100kt+)' AND p.has_p2_plan = 0), 0) AS DOUBLE)
       / NULLIF(count(p.facility_id) FILTER (WHERE p.emitter_tier = 'Top emitter (100kt+)' AND p.plan_ok), 0) AS pct_top_without_plan
    FROM dashboard_selections s LEFT JOIN pass_ps p ON p.selection_id = s.selection_id GROUP BY s.selection_id"""
)

KPI_AVG_TREND_SQL = _q(
    """SELECT s.selection_id, CAST(avg(p.three_year_emissions_trend_pct) AS DOUBLE) AS avg_trend
    FROM dashboard_selections s LEFT JOIN pass_all p ON p.selection_id = s.selection_id GROUP BY s.selection_id"""
)

FACILITY_DRILLDOWN_SQL = _q("SELECT * FROM drill")

DRILLDOWN_ORDER_SQL = _q(
    """SELECT selection_id,
       CAST(row_number() OVER (PARTITION BY selection_id ORDER BY has_p2_plan ASC, total_co2e DESC NULLS LAST,
            facility_name ASC NULLS LAST, province ASC NULLS LAST, naics_description ASC NULLS LAST) AS INTEGER) AS position,
       facility_name, province, naics_description, has_p2_plan, total_co2e, trend_sum
    FROM drill"""
)

SUMMARY_CROSS_FILTER_SQL = _q("SELECT selection_id, facility_id FROM pass_ps")

IDENTITY_FRAGMENTATION_SQL = _q(
    f"""SELECT ghgrp_id, count(DISTINCT {_name_key('facility_name')}) AS name_keys FROM gas_reports
    WHERE ghgrp_id IS NOT NULL GROUP BY ghgrp_id HAVING count(DISTINCT {_name_key('facility_name')}) >= 2"""
)

REPEATED_FACILITY_YEARS_SQL = _q(
    """SELECT ghgrp_id, year, sum(n) AS row_count, count(*) AS distinct_rows FROM (
      SELECT ghgrp_id, year, count(*) AS n FROM gp
      GROUP BY ghgrp_id, reference_year, facility_name, province, npri_id, naics_code, naics_description, company_name,
               co2_tonnes, ch4_tonnes, ch4_co2e, n2o_tonnes, n2o_co2e, hfc_total_co2e, pfc_total_co2e, sf6_tonnes,
               sf6_co2e, year
    ) GROUP BY ghgrp_id, year HAVING sum(n) >= 2"""
)

CONFLICTING_REGISTRY_FLAGS_SQL = _q(
    """SELECT npri_id, year, count(*) AS record_count, bool_or(coalesce(has_p2_plan, false)) AS any_plan FROM dd
    GROUP BY npri_id, year HAVING count(DISTINCT (has_p2_plan, has_p2_activity)) >= 2"""
)

NAME_VARIANTS_PER_FACILITY_SQL = _q(
    f"""SELECT d.facility_id, count(DISTINCT coalesce(g.facility_name, chr(0) || 'null')) AS name_texts,
       count(DISTINCT {_name_key('g.facility_name')}) AS name_keys
    FROM gas_reports g JOIN dim d ON g.ghgrp_id IS NOT DISTINCT FROM d.ghgrp_id GROUP BY d.facility_id"""
)

CLEANING_AUDIT_SQL = _q(
    """SELECT (SELECT count(*) FROM dim) AS facilities, (SELECT count(*) FROM gf) AS gas_rows,
       (SELECT count(*) FROM sf) AS source_rows,
       (SELECT count(*) FROM srck WHERE facility_id IS NULL) AS orphan_source_rows,
       (SELECT count(*) FROM srck WHERE facility_id IS NOT NULL AND source_category IS NULL) AS blank_category_rows,
       (SELECT count(*) FROM flat) - (SELECT count(*) FROM dd) AS registry_duplicates,
       NULLIF(GREATEST((SELECT count(*) FROM (SELECT DISTINCT facility_name FROM gas_reports)) - (SELECT count(*) FROM dim), 0), 0)
         AS name_variants"""
)

ORPHAN_FACT_ROWS_SQL = _q(
    """SELECT 'fact_emissions_by_gas' AS child_table, facility_id, year FROM gf WHERE facility_id IS NULL
       OR facility_id NOT IN (SELECT facility_id FROM dim)
    UNION ALL SELECT 'fact_emissions_by_source', facility_id, year FROM sf
       WHERE facility_id IS NULL OR facility_id NOT IN (SELECT facility_id FROM dim)
    UNION ALL SELECT 'fact_facility_enriched', facility_id, NULL::SMALLINT FROM en
       WHERE facility_id IS NULL OR facility_id NOT IN (SELECT facility_id FROM dim)"""
)

SOURCE_CATEGORY_TOTALS_SQL = _q(
    """SELECT year, source_category, CAST(sum(quantity_co2e_tonnes) AS DECIMAL(28,2)) AS total_co2e_tonnes,
       count(*) AS row_count, count(DISTINCT facility_id) AS reporting_facility_count
    FROM sf GROUP BY year, source_category"""
)

REGISTRY_COVERAGE_BY_PROVINCE_SQL = _q(
    """SELECT province, count(*) AS facility_count, count(*) FILTER (WHERE has_record) AS matched_facilities,
       CAST(count(*) FILTER (WHERE has_record) AS DOUBLE) / count(*) AS coverage,
       count(*) FILTER (WHERE NOT has_record AND emitter_tier = 'Top emitter (100kt+)') AS unmatched_top_emitters
    FROM gap GROUP BY province"""
)

FACILITY_NAME_HISTORY_SQL = _q(
    """SELECT d.facility_id, g.facility_name, min(g.year) AS first_year, max(g.year) AS last_year, count(*) AS report_rows
    FROM gp g JOIN dim d ON g.ghgrp_id IS NOT DISTINCT FROM d.ghgrp_id GROUP BY d.facility_id, g.facility_name"""
)

REQUIRED_GAS_COLUMNS_SQL = _q(
    """SELECT m.column_name AS "column", EXISTS (
         SELECT 1 FROM information_schema.columns c WHERE c.table_name = 'gas_reports' AND c.column_name = m.column_name
       ) AS present
    FROM (VALUES ('ghgrp_id', 1), ('reference_year', 2), ('facility_name', 3), ('province', 4), ('npri_id', 5),
                 ('naics_code', 6), ('naics_description', 7), ('co2_tonnes', 8), ('ch4_tonnes', 9), ('ch4_co2e', 10),
                 ('n2o_tonnes', 11), ('n2o_co2e', 12), ('hfc_total_co2e', 13), ('pfc_total_co2e', 14),
                 ('sf6_tonnes', 15), ('sf6_co2e', 16)) AS m(column_name, pos)"""
)

RAW_P2_FILE_ROUNDTRIP_SQL = _q(
    """SELECT NULLIF(npri_id, '') AS npri_id, NULLIF(ghgrp_id, '') AS ghgrp_id, NULLIF(year, '') AS year,
       NULLIF(company, '') AS company, NULLIF(facility_name, '') AS facility_name, NULLIF(city, '') AS city,
       NULLIF(province, '') AS province, NULLIF(naics_code, '') AS naics_code,
       NULLIF(naics_description, '') AS naics_description, NULLIF(report_type, '') AS report_type,
       CAST(has_p2_plan AS VARCHAR) AS has_p2_plan, CAST(has_p2_activity AS VARCHAR) AS has_p2_activity
    FROM flat"""
)

EXPORT_TOP_EMITTERS_REPORT_SQL = _q(
    """SELECT province, row_type, CAST(line_no AS VARCHAR) AS line_no, facility_name, naics_description,
       co2e_text, plan_text, activity_text
    FROM (
      SELECT DISTINCT request_id, province, 'header' AS row_type, 0 AS line_no, NULL::VARCHAR AS facility_name,
         NULL::VARCHAR AS naics_description, NULL::VARCHAR AS co2e_text, NULL::VARCHAR AS plan_text,
         NULL::VARCHAR AS activity_text
      FROM report
      UNION ALL
      SELECT request_id, province, 'detail', line_no, facility_name, naics_description,
         format('{:,}', CAST(round(latest_year_co2e_tonnes, 0) AS BIGINT)),
         CASE WHEN has_p2_plan = 1 THEN 'Yes' ELSE 'No' END, CASE WHEN has_p2_activity = 1 THEN 'Yes' ELSE 'No' END
      FROM report)
    WHERE request_id = (SELECT min(request_id) FROM report_requests)"""
)

CLEAN_EMISSIONS_FILES_SQL = _q(
    """SELECT 'dim_facility' AS table_name, count(*) AS row_count FROM dim
    UNION ALL SELECT 'fact_emissions_by_gas', count(*) FROM gf
    UNION ALL SELECT 'fact_emissions_by_source', count(*) FROM sf"""
)

PUBLISH_REPORTING_VIEWS_SQL = _q(
    """SELECT 'vw_p2_gap_analysis' AS view_name, count(*) AS row_count FROM gap
    UNION ALL SELECT 'vw_sector_summary', count(*) FROM sect
    UNION ALL SELECT 'vw_province_summary', count(*) FROM prov
    UNION ALL SELECT 'vw_emissions_trend_by_gas', count(*) FROM tbg"""
)

CONSTRAINT_VIOLATIONS_SQL = _q(
    """SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations FROM (
      SELECT 'dim_facility', 'facility_id', 'not_null', count(*) FILTER (WHERE facility_id IS NULL) FROM dim
      UNION ALL SELECT 'dim_facility', 'facility_name', 'not_null', count(*) FILTER (WHERE facility_name IS NULL) FROM dim
      UNION ALL SELECT 'dim_facility', 'ghgrp_id', 'max_length', count(*) FILTER (WHERE length(ghgrp_id) > 50) FROM dim
      UNION ALL SELECT 'dim_facility', 'facility_name', 'max_length', count(*) FILTER (WHERE length(facility_name) > 300) FROM dim
      UNION ALL SELECT 'dim_facility', 'province', 'max_length', count(*) FILTER (WHERE length(province) > 50) FROM dim
      UNION ALL SELECT 'dim_facility', 'naics_code', 'max_length', count(*) FILTER (WHERE length(naics_code) > 20) FROM dim
      UNION ALL SELECT 'dim_facility', 'naics_description', 'max_length', count(*) FILTER (WHERE length(naics_description) > 300) FROM dim
      UNION ALL SELECT 'dim_facility', 'facility_id', 'unique', count(facility_id) - count(DISTINCT facility_id) FROM dim
      UNION ALL SELECT 'fact_emissions_by_gas', 'facility_id', 'not_null', count(*) FILTER (WHERE facility_id IS NULL) FROM gf
      UNION ALL SELECT 'fact_emissions_by_gas', 'year', 'not_null', count(*) FILTER (WHERE year IS NULL) FROM gf
      UNION ALL SELECT 'fact_emissions_by_gas', 'gas_type', 'not_null', count(*) FILTER (WHERE gas_type IS NULL) FROM gf
      UNION ALL SELECT 'fact_emissions_by_gas', 'gas_type', 'max_length', count(*) FILTER (WHERE length(gas_type) > 20) FROM gf
      UNION ALL SELECT 'fact_emissions_by_gas', 'quantity_tonnes', 'range', count(*) FILTER (WHERE abs(quantity_tonnes) >= 10000000000000000) FROM gf
      UNION ALL SELECT 'fact_emissions_by_gas', 'quantity_co2e_tonnes', 'range', count(*) FILTER (WHERE abs(quantity_co2e_tonnes) >= 10000000000000000) FROM gf
      UNION ALL SELECT 'fact_emissions_by_source', 'facility_id', 'not_null', count(*) FILTER (WHERE facility_id IS NULL) FROM sf
      UNION ALL SELECT 'fact_emissions_by_source', 'year', 'not_null', count(*) FILTER (WHERE year IS NULL) FROM sf
      UNION ALL SELECT 'fact_emissions_by_source', 'source_category', 'not_null', count(*) FILTER (WHERE source_category IS NULL) FROM sf
      UNION ALL SELECT 'fact_emissions_by_source', 'source_category', 'max_length', count(*) FILTER (WHERE length(source_category) > 100) FROM sf
      UNION ALL SELECT 'fact_emissions_by_source', 'quantity_co2e_tonnes', 'range', count(*) FILTER (WHERE abs(quantity_co2e_tonnes) >= 10000000000000000) FROM sf
      UNION ALL SELECT 'fact_facility_enriched', 'facility_id', 'not_null', count(*) FILTER (WHERE facility_id IS NULL) FROM en
      UNION ALL SELECT 'fact_facility_enriched', 'facility_name', 'not_null', count(*) FILTER (WHERE facility_name IS NULL) FROM en
      UNION ALL SELECT 'fact_facility_enriched', 'facility_name', 'max_length', count(*) FILTER (WHERE length(facility_name) > 300) FROM en
      UNION ALL SELECT 'fact_facility_enriched', 'province', 'max_length', count(*) FILTER (WHERE length(province) > 50) FROM en
      UNION ALL SELECT 'fact_facility_enriched', 'naics_description', 'max_length', count(*) FILTER (WHERE length(naics_description) > 300) FROM en
      UNION ALL SELECT 'fact_facility_enriched', 'trend_baseline_flag', 'max_length', count(*) FILTER (WHERE length(trend_baseline_flag) > 20) FROM en
      UNION ALL SELECT 'fact_facility_enriched', 'latest_year_co2e_tonnes', 'range', count(*) FILTER (WHERE abs(latest_year_co2e_tonnes) >= 10000000000000000) FROM en
      UNION ALL SELECT 'fact_facility_enriched', 'three_year_emissions_trend_pct', 'range', count(*) FILTER (WHERE abs(three_year_emissions_trend_pct) >= 100000000) FROM en
      UNION ALL SELECT 'fact_facility_enriched', 'facility_id', 'unique', count(facility_id) - count(DISTINCT facility_id) FROM en
    ) AS v(table_name, column_name, rule, violations) WHERE violations > 0"""
)

HEADLINE_KEYED_BY_NAME_SQL = (
    f"SELECT * FROM ({PRELUDE}{_HEADLINE_ROW.format(key='ghgrp_id')})\nUNION ALL\n"
    f"SELECT * FROM ({PRELUDE_KEYED_BY_NAME}{_HEADLINE_ROW.format(key='name_key')})"
)

YEARLY_OUTLIERS_SQL = _q(
    """SELECT facility_id, year, total_co2e_tonnes, prev_year, prev_total, next_year, next_total,
       CASE WHEN prev_total > 0 AND next_total > 0 AND total_co2e_tonnes * 10 < prev_total AND total_co2e_tonnes * 10 < next_total THEN 'dip'
            WHEN prev_total > 0 AND next_total > 0 AND total_co2e_tonnes > prev_total * 10 AND total_co2e_tonnes > next_total * 10 THEN 'spike'
       END AS kind
    FROM (
      SELECT facility_id, year, CAST(total AS DECIMAL(28,2)) AS total_co2e_tonnes,
             lag(year) OVER w AS prev_year, CAST(lag(total) OVER w AS DECIMAL(28,2)) AS prev_total,
             lead(year) OVER w AS next_year, CAST(lead(total) OVER w AS DECIMAL(28,2)) AS next_total
      FROM yt WINDOW w AS (PARTITION BY facility_id ORDER BY year))
    WHERE kind IS NOT NULL"""
)

_ATTRIBUTE_FRAMES = """(
      SELECT facility_id, year, lag(year) OVER w AS previous_year,
             lag(province) OVER w AS prev_province, province,
             lag(naics_description) OVER w AS prev_sector, naics_description
      FROM (
        SELECT * FROM (
          SELECT d.facility_id, g.year, g.province, g.naics_description, row_number() OVER (
            PARTITION BY d.facility_id, g.year
            ORDER BY g.facility_name ASC NULLS LAST, g.npri_id_p ASC NULLS LAST, g.province ASC NULLS LAST,
                     g.naics_code ASC NULLS LAST, g.naics_description ASC NULLS LAST) AS rn
          FROM gp g JOIN dim d ON g.ghgrp_id IS NOT DISTINCT FROM d.ghgrp_id WHERE g.year IS NOT NULL)
        WHERE rn = 1)
      WINDOW w AS (PARTITION BY facility_id ORDER BY year))"""

FACILITY_ATTRIBUTE_CHANGES_SQL = _q(
    f"""SELECT facility_id, year, previous_year, 'province' AS attribute, prev_province AS previous_value, province AS value
    FROM {_ATTRIBUTE_FRAMES} WHERE previous_year IS NOT NULL AND prev_province IS DISTINCT FROM province
    UNION ALL
    SELECT facility_id, year, previous_year, 'sector', prev_sector, naics_description
    FROM {_ATTRIBUTE_FRAMES} WHERE previous_year IS NOT NULL AND prev_sector IS DISTINCT FROM naics_description"""
)

# The years that can be compared with the year before.
_COMPARED = "(SELECT DISTINCT year FROM yt WHERE year - 1 IN (SELECT year FROM yt))"

YEARLY_CHANGE_BY_SECTOR_SQL = _q(
    f"""SELECT CAST(year AS SMALLINT) AS year, naics_description,
       CAST(coalesce(sum(old), 0) AS DECIMAL(28,2)) AS previous_co2e, CAST(coalesce(sum(new), 0) AS DECIMAL(28,2)) AS co2e,
       CAST(coalesce(sum(new) FILTER (WHERE old IS NULL), 0) AS DECIMAL(28,2)) AS started,
       CAST(coalesce(-sum(old) FILTER (WHERE new IS NULL), 0) AS DECIMAL(28,2)) AS stopped,
       CAST(coalesce(sum(new - old) FILTER (WHERE new > old), 0) AS DECIMAL(28,2)) AS risen,
       CAST(coalesce(sum(new - old) FILTER (WHERE new < old), 0) AS DECIMAL(28,2)) AS fallen
    FROM (
      SELECT y.year, d.naics_description, a.total AS old, b.total AS new
      FROM {_COMPARED} y CROSS JOIN dim d
      LEFT JOIN yt a ON a.facility_id = d.facility_id AND a.year = y.year - 1
      LEFT JOIN yt b ON b.facility_id = d.facility_id AND b.year = y.year
      WHERE a.total IS NOT NULL OR b.total IS NOT NULL)
    GROUP BY year, naics_description"""
)

# Facility-years of top emitters and whether their newest record up to then has a plan.
_TOP_BY_YEAR = """(
      SELECT facility_id, year, coalesce(has_p2_plan, false) AS has_plan FROM (
        SELECT y.facility_id, y.year, p.has_p2_plan, row_number() OVER (PARTITION BY y.facility_id, y.year
          ORDER BY p.year DESC NULLS LAST, p.npri_id ASC NULLS LAST, p.has_p2_plan DESC) AS rn
        FROM yt y LEFT JOIN p2 p ON p.facility_id = y.facility_id AND p.year <= y.year
        WHERE y.total >= 100000)
      WHERE rn = 1)"""

PLAN_GAP_MOVEMENTS_SQL = _q(
    f"""SELECT CAST(year AS SMALLINT) AS year, CAST(facility_id AS INTEGER) AS facility_id,
       CASE WHEN listed THEN 'joined' ELSE 'left' END AS change,
       CASE WHEN off_total IS NULL THEN 'no report' WHEN off_total < 100000 THEN 'emissions' ELSE 'plan' END AS reason,
       CAST(old AS DECIMAL(28,2)) AS previous_co2e, CAST(new AS DECIMAL(28,2)) AS co2e
    FROM (
      SELECT y.year, d.facility_id, a.total AS old, b.total AS new, q.has_plan IS NOT DISTINCT FROM false AS listed,
             p.has_plan IS NOT DISTINCT FROM false AS was_listed,
             CASE WHEN q.has_plan IS NOT DISTINCT FROM false THEN a.total ELSE b.total END AS off_total
      FROM {_COMPARED} y CROSS JOIN dim d
      LEFT JOIN yt a ON a.facility_id = d.facility_id AND a.year = y.year - 1
      LEFT JOIN yt b ON b.facility_id = d.facility_id AND b.year = y.year
      LEFT JOIN {_TOP_BY_YEAR} p ON p.facility_id = d.facility_id AND p.year = y.year - 1
      LEFT JOIN {_TOP_BY_YEAR} q ON q.facility_id = d.facility_id AND q.year = y.year)
    WHERE listed <> was_listed"""
)

PLAN_OUTCOMES_SQL = _q(
    """, spans AS (
      SELECT a.facility_id, a.year, a.total AS before, b.total AS after, d.naics_description,
             (SELECT min(p.year) FROM p2 p WHERE p.facility_id = a.facility_id AND p.has_p2_plan) AS plan_year,
             a.facility_id IN (SELECT facility_id FROM p2 WHERE has_p2_plan AND facility_id IS NOT NULL) AS planned
      FROM yt a JOIN yt b ON b.facility_id = a.facility_id AND b.year = a.year + 3 JOIN dim d ON d.facility_id = a.facility_id
    )
    SELECT CAST(o.facility_id AS INTEGER) AS facility_id, CAST(any_value(o.plan_year) AS SMALLINT) AS plan_year,
       CAST(any_value(o.before) AS DECIMAL(28,2)) AS co2e_before, CAST(any_value(o.after) AS DECIMAL(28,2)) AS co2e_after,
       100 * CAST(any_value(o.after - o.before) AS DOUBLE) / NULLIF(CAST(any_value(o.before) AS DOUBLE), 0) AS change_pct,
       count(s.facility_id) AS peers,
       100 * CAST(sum(s.after - s.before) AS DOUBLE) / NULLIF(CAST(sum(s.before) AS DOUBLE), 0) AS peer_change_pct
    FROM spans o LEFT JOIN spans s ON NOT s.planned AND s.year = o.year AND s.naics_description IS NOT DISTINCT FROM o.naics_description
    WHERE o.plan_year = o.year GROUP BY o.facility_id"""
)

_VERSION = f"{_id('npri_id')}, {_year('year')}"

_VERSIONS = """WITH versions AS (
      SELECT r.npriID AS npri_id, r.ghgrpID AS ghgrp_id, r."year" AS year, r.facility AS facility_name, r.province.en AS province,
             r.naics.id AS naics_code, r.hasP2Plan AS has_p2_plan, r.hasP2Activity AS has_p2_activity, fetched_at, page_id, place
      FROM (SELECT fetched_at, page_id, unnest(data) AS r, generate_subscripts(data, 1) AS place FROM registry_pages))
    """

MERGE_REGISTRY_FETCHES_SQL = f"""{_VERSIONS}
    SELECT * EXCLUDE (page_id, place, newest) FROM (
      SELECT *, row_number() OVER (PARTITION BY {_VERSION} ORDER BY fetched_at DESC, page_id DESC, place DESC) AS newest FROM versions)
    WHERE newest = 1 OR {_id('npri_id')} IS NULL OR {_year('year')} IS NULL"""

REGISTRY_FLAG_CORRECTIONS_SQL = f"""{_VERSIONS}
    SELECT npri_id, year, fetched_at, has_p2_plan, has_p2_activity, previous_fetched_at, previous_has_p2_plan, previous_has_p2_activity FROM (
      SELECT *, lag(fetched_at) OVER w AS previous_fetched_at, lag(has_p2_plan) OVER w AS previous_has_p2_plan,
             lag(has_p2_activity) OVER w AS previous_has_p2_activity
      FROM (
        SELECT {_id('npri_id')} AS npri_id, {_year('year')} AS year, fetched_at, has_p2_plan, has_p2_activity,
               row_number() OVER (PARTITION BY {_VERSION}, fetched_at ORDER BY page_id DESC, place DESC) AS newest
        FROM versions WHERE {_id('npri_id')} IS NOT NULL AND {_year('year')} IS NOT NULL)
      WHERE newest = 1 WINDOW w AS (PARTITION BY npri_id, year ORDER BY fetched_at))
    WHERE previous_fetched_at IS NOT NULL
      AND (previous_has_p2_plan IS DISTINCT FROM has_p2_plan OR previous_has_p2_activity IS DISTINCT FROM has_p2_activity)"""

PLAN_GAP_BREAKDOWN_SQL = _q(
    """SELECT CASE grouping(naics_description, province) WHEN 0 THEN 'sector_province' WHEN 1 THEN 'sector' WHEN 2 THEN 'province' ELSE 'all' END AS level,
       naics_description, province, count(*) AS top_emitters, count(*) FILTER (WHERE has_p2_plan = 0) AS without_plan,
       round_even(100.0 * count(*) FILTER (WHERE has_p2_plan = 0) / count(*), 1) AS pct_without_plan,
       CAST(coalesce(sum(latest_year_co2e_tonnes) FILTER (WHERE has_p2_plan = 0), 0) AS DECIMAL(28,2)) AS co2e_without_plan
    FROM en WHERE latest_year_co2e_tonnes >= 100000
    GROUP BY GROUPING SETS ((naics_description, province), (naics_description), (province), ()) HAVING count(*) > 0"""
)

PLAN_GAP_HISTORY_SQL = _q(
    """SELECT CAST(year AS SMALLINT) AS year, count(*) AS top_emitters, count(*) FILTER (WHERE plan IS NOT TRUE) AS without_plan,
       count(*) FILTER (WHERE plan IS NULL) AS without_record,
       round_even(100.0 * count(*) FILTER (WHERE plan IS NOT TRUE) / count(*), 1) AS pct_without_plan
    FROM (
      SELECT year, (SELECT p.has_p2_plan FROM p2 p WHERE p.facility_id = yt.facility_id AND p.year <= yt.year
                    ORDER BY p.year DESC, p.npri_id ASC NULLS LAST, p.has_p2_plan DESC LIMIT 1) AS plan
      FROM yt WHERE total >= 100000)
    GROUP BY year"""
)

SOURCE_GAS_RECONCILIATION_SQL = _q(
    """SELECT facility_id, CAST(year AS SMALLINT) AS year, CAST(sum(gas) AS DECIMAL(28,2)) AS gas_total,
       CAST(sum(source) AS DECIMAL(28,2)) AS source_total, CAST(sum(source) - sum(gas) AS DECIMAL(28,2)) AS difference
    FROM (SELECT facility_id, year, quantity_co2e_tonnes AS gas, NULL AS source FROM gf
          UNION ALL SELECT facility_id, year, NULL, quantity_co2e_tonnes FROM sf)
    WHERE year IN (SELECT year FROM sf) GROUP BY facility_id, year"""
)

# DuckDB counts edited bytes, so accented letters become one byte each: capitals, which no key holds.
_ONE_BYTE = "translate({}, 'àâäçèéêëîïôöùûü', 'ABCDEFGHIJKLMNO')"

REGISTRY_MATCH_CANDIDATES_SQL = _q(
    f""", missing AS (
      SELECT facility_id, {_name_key('facility_name')} AS facility_name_key FROM dim
      WHERE facility_id NOT IN (SELECT facility_id FROM p2 WHERE facility_id IS NOT NULL)
    ), unlinked AS (
      SELECT DISTINCT npri_id, {_name_key('facility_name')} AS registry_name_key FROM mf WHERE facility_id IS NULL AND npri_id IS NOT NULL
    )
    SELECT facility_id, npri_id, facility_name_key, registry_name_key, CAST(distance AS INTEGER) AS distance FROM (
      SELECT *, row_number() OVER (PARTITION BY facility_id, npri_id ORDER BY distance, registry_name_key) AS nearest FROM (
        SELECT *, levenshtein({_ONE_BYTE.format('facility_name_key')}, {_ONE_BYTE.format('registry_name_key')}) AS distance
        FROM missing JOIN unlinked ON abs(length(facility_name_key) - length(registry_name_key)) <= 2
        WHERE facility_name_key <> '' AND registry_name_key <> '')
      WHERE distance <= 2)
    WHERE nearest = 1"""
)

DASHBOARD_CARDS_SQL = f"""SELECT selection_id, total_co2e, total_facilities, pct_top_without_plan, avg_trend
    FROM ({KPI_TOTAL_CO2E_SQL}) JOIN ({KPI_TOTAL_FACILITIES_SQL}) USING (selection_id)
    JOIN ({KPI_PCT_TOP_WITHOUT_PLAN_SQL}) USING (selection_id) JOIN ({KPI_AVG_TREND_SQL}) USING (selection_id)"""

_EXPORT_COLUMNS = (
    "ghgrp_id reference_year facility_name province npri_id naics_code naics_description co2_tonnes ch4_tonnes ch4_co2e "
    "n2o_tonnes n2o_co2e hfc_total_co2e pfc_total_co2e sf6_tonnes sf6_co2e total_co2e"
).split()

# The export files cut into fields, each with the comma or line end that follows it.
_LANDED = f"""WITH tokens AS (
      SELECT file_id, release, unnest(t) AS token, generate_subscripts(t, 1) AS pos
      FROM (SELECT file_id, release, regexp_extract_all(ltrim(content, chr(65279)), '(?:"(?:[^"]|"")*"|[^,\\n]*?)(?:,|\\r?\\n)') AS t FROM gas_exports)
    ), fields AS (
      SELECT file_id, release, pos, regexp_replace(token, '(,|\\r?\\n)$', '') AS raw,
             count(*) FILTER (WHERE token LIKE '%' || chr(10)) OVER (
               PARTITION BY file_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record
      FROM tokens
    ), placed AS (
      SELECT file_id, release, record, row_number() OVER (PARTITION BY file_id, record ORDER BY pos) AS place,
             NULLIF(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '') AS value
      FROM fields
    ), landed AS (
      SELECT any_value(p.release) AS release,
             {", ".join(f"max(p.value) FILTER (WHERE h.column_name = '{c}') AS {c}" for c in _EXPORT_COLUMNS)}
      FROM placed p JOIN placed n ON n.file_id = p.file_id AND n.place = p.place AND n.record = 0
      JOIN export_headers h ON h.header = n.value
      WHERE p.record > 0 GROUP BY p.file_id, p.record
    ), read AS (
      SELECT *, {_year('reference_year')} AS year, {_num('total_co2e')} AS stated,
             {" + ".join(f"coalesce({_num(c)}, 0)" for c in ("co2_tonnes", "ch4_co2e", "n2o_co2e", "hfc_total_co2e", "pfc_total_co2e", "sf6_co2e"))} AS gases
      FROM landed
    )
    """

LAND_GAS_EXPORTS_SQL = f"{_LANDED} SELECT * FROM landed"

MERGE_EXPORT_RELEASES_SQL = f"""{_LANDED} SELECT release, {", ".join(_EXPORT_COLUMNS)} FROM read r
    WHERE release = (SELECT max(n.release) FROM read n WHERE n.year = r.year)"""

STATED_TOTAL_MISMATCHES_SQL = f"""{_LANDED} SELECT release, ghgrp_id, year, stated_total, gas_total,
       CAST(stated_total - gas_total AS DECIMAL(28,2)) AS difference
    FROM (SELECT *, CAST(round(stated, 2) AS DECIMAL(28,2)) AS stated_total, CAST(round(gases, 2) AS DECIMAL(28,2)) AS gas_total FROM read)
    WHERE stated_total IS DISTINCT FROM gas_total"""

RELEASE_RESTATEMENTS_SQL = f"""{_LANDED}, totals AS (
      SELECT release, ghgrp_id, year, CAST(round(sum(gases), 2) AS DECIMAL(28,2)) AS total FROM read WHERE year IS NOT NULL GROUP BY ALL
    ), steps AS (
      SELECT release, lag(release) OVER (ORDER BY release) AS older FROM (SELECT DISTINCT release FROM landed)
    ), compared AS (
      SELECT DISTINCT s.release, s.older, n.year FROM steps s
      JOIN totals n ON n.release = s.release JOIN totals o ON o.release = s.older AND o.year = n.year
    ), sides AS (
      SELECT c.release, t.ghgrp_id, t.year, t.total AS new, NULL AS old FROM compared c JOIN totals t ON t.release = c.release AND t.year = c.year
      UNION ALL
      SELECT c.release, t.ghgrp_id, t.year, NULL, t.total FROM compared c JOIN totals t ON t.release = c.older AND t.year = c.year
    )
    SELECT release, ghgrp_id, year, CASE WHEN max(old) IS NULL THEN 'added' WHEN max(new) IS NULL THEN 'withdrawn' ELSE 'restated' END AS change,
       CAST(max(old) AS DECIMAL(28,2)) AS old_co2e, CAST(max(new) AS DECIMAL(28,2)) AS new_co2e
    FROM sides GROUP BY release, ghgrp_id, year HAVING max(old) IS DISTINCT FROM max(new)"""

ORACLE_SQL: dict[str, str] = {
    "plan_gap_breakdown": PLAN_GAP_BREAKDOWN_SQL,
    "plan_gap_history": PLAN_GAP_HISTORY_SQL,
    "source_gas_reconciliation": SOURCE_GAS_RECONCILIATION_SQL,
    "registry_match_candidates": REGISTRY_MATCH_CANDIDATES_SQL,
    "registry_flag_corrections": REGISTRY_FLAG_CORRECTIONS_SQL,
    "yearly_change_by_sector": YEARLY_CHANGE_BY_SECTOR_SQL,
    "plan_gap_movements": PLAN_GAP_MOVEMENTS_SQL,
    "plan_outcomes": PLAN_OUTCOMES_SQL,
    "merge_registry_fetches": MERGE_REGISTRY_FETCHES_SQL,
    "facility_attribute_changes": FACILITY_ATTRIBUTE_CHANGES_SQL,
    "headline_keyed_by_name": HEADLINE_KEYED_BY_NAME_SQL,
    "constraint_violations": CONSTRAINT_VIOLATIONS_SQL,
    "required_gas_columns": REQUIRED_GAS_COLUMNS_SQL,
    "export_top_emitters_report": EXPORT_TOP_EMITTERS_REPORT_SQL,
    "clean_emissions_files": CLEAN_EMISSIONS_FILES_SQL,
    "source_category_totals": SOURCE_CATEGORY_TOTALS_SQL,
    "registry_coverage_by_province": REGISTRY_COVERAGE_BY_PROVINCE_SQL,
    "facility_name_history": FACILITY_NAME_HISTORY_SQL,
    "parse_gas_identity": PARSE_GAS_IDENTITY_SQL,
    "unpivot_gas_measures": UNPIVOT_GAS_MEASURES_SQL,
    "gas_fact_rows": GAS_FACT_ROWS_SQL,
    "facility_dimension": FACILITY_DIMENSION_SQL,
    "latest_facility_attributes": LATEST_FACILITY_ATTRIBUTES_SQL,
    "parse_measure_values": PARSE_MEASURE_VALUES_SQL,
    "clean_npri_ids": CLEAN_NPRI_IDS_SQL,
    "source_category_labels": SOURCE_CATEGORY_LABELS_SQL,
    "source_fact_rows": SOURCE_FACT_ROWS_SQL,
    "source_rejects": SOURCE_REJECTS_SQL,
    "flatten_registry_pages": FLATTEN_REGISTRY_PAGES_SQL,
    "dedupe_registry_rows": DEDUPE_REGISTRY_ROWS_SQL,
    "registry_pages_stream": DEDUPE_REGISTRY_ROWS_SQL,
    "registry_match_by_id": REGISTRY_MATCH_BY_ID_SQL,
    "registry_match_with_fallback": REGISTRY_MATCH_WITH_FALLBACK_SQL,
    "registry_match_audit": REGISTRY_MATCH_AUDIT_SQL,
    "latest_p2_flags": LATEST_P2_FLAGS_SQL,
    "registry_flag_values": REGISTRY_FLAG_VALUES_SQL,
    "facility_name_keys": FACILITY_NAME_KEYS_SQL,
    "registry_match_ties": REGISTRY_MATCH_TIES_SQL,
    "plan_gap_analysis": PLAN_GAP_ANALYSIS_SQL,
    "emitter_tiers": EMITTER_TIERS_SQL,
    "top_emitters": TOP_EMITTERS_SQL,
    "top_emitters_without_plan": TOP_EMITTERS_WITHOUT_PLAN_SQL,
    "top_emitter_headline": TOP_EMITTER_HEADLINE_SQL,
    "headline_matched_only": HEADLINE_MATCHED_ONLY_SQL,
    "unmatched_top_emitters": UNMATCHED_TOP_EMITTERS_SQL,
    "sector_summary": SECTOR_SUMMARY_SQL,
    "province_summary": PROVINCE_SUMMARY_SQL,
    "emissions_trend_by_gas": EMISSIONS_TREND_BY_GAS_SQL,
    "sector_ranking": SECTOR_RANKING_SQL,
    "report_province_choices": REPORT_PROVINCE_CHOICES_SQL,
    "top_emitters_report": TOP_EMITTERS_REPORT_SQL,
    "grouped_report_rows": GROUPED_REPORT_ROWS_SQL,
    "identity_fragmentation": IDENTITY_FRAGMENTATION_SQL,
    "repeated_facility_years": REPEATED_FACILITY_YEARS_SQL,
    "conflicting_registry_flags": CONFLICTING_REGISTRY_FLAGS_SQL,
    "name_variants_per_facility": NAME_VARIANTS_PER_FACILITY_SQL,
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "orphan_fact_rows": ORPHAN_FACT_ROWS_SQL,
}
