"""Sinks, the table store, the registry stream, distributed ordering and plan shape."""

import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from plangap import schemas
from plangap.operators import identity, registry
from plangap.operators.ordering import latest_per_key, ordered_position
from plangap.plans import emissions, reports
from plangap.plans.stages import Stages
from plangap.session import new_work_dir
from plangap.sources.readers import read_input
from plangap.sources.store import TableStore
from plangap.streaming.registry_stream import ingest_registry_pages, read_ingested


def test_store_append_and_failed_append(spark):
    store = TableStore(spark, new_work_dir(spark, "store-test"))
    store.create("t", schemas.FACT_GAS_STORED)
    assert store.read("t").count() == 0
    facts = spark.createDataFrame([(1, 2020, "CO2", 1.0, 1.0)], "facility_id int, year smallint, gas_type string, quantity_tonnes double, quantity_co2e_tonnes double")
    from plangap.operators.cleaning import conform

    typed = conform(facts, schemas.FACT_GAS)
    emissions.append_facts(store, "t", typed)
    emissions.append_facts(store, "t", typed)
    ids = [r.row_id for r in store.read("t").orderBy("row_id").collect()]
    assert len(ids) == 2 and ids[0] < ids[1]
    with pytest.raises(ValueError):
        store.append("t", facts)  # wrong types: rejected before any write
    failing = typed.withColumn("quantity_tonnes", F.raise_error("boom").cast("decimal(18,2)"))
    with pytest.raises(Exception):
        emissions.append_facts(store, "t", failing)
    assert store.read("t").count() == 2
    with pytest.raises(AnalysisException):
        store.write("t", typed)  # a stored table is never overwritten


def test_stream_restart_gives_the_batch_result(spark, sf_small):
    pages = read_input(spark, sf_small, "registry_pages")
    landing = new_work_dir(spark, "landing")
    root = new_work_dir(spark, "stream-test")
    ids = sorted(r.page_id for r in pages.select("page_id").collect())
    # Land the pages in two runs; the second also re-lands the first page (a re-fetch).
    first, second = ids[: len(ids) // 2 or 1], ids[len(ids) // 2 or 1 :] + ids[:1]
    for group in [first, second]:
        pages.where(F.col("page_id").isin(group)).repartition(2).write.mode("append").parquet(landing)
        # Each call is a restart that resumes from the checkpoint.
        ingest_registry_pages(spark, landing, f"{root}/out", f"{root}/ck", max_files_per_trigger=1)
    streamed = sorted(map(tuple, read_ingested(spark, f"{root}/out").collect()), key=str)
    batch = sorted(map(tuple, registry.dedupe_registry(registry.flatten_registry(pages)).collect()), key=str)
    assert streamed == batch


@pytest.mark.parametrize("num_partitions", [7, None])
def test_ordered_position_matches_row_number(spark, num_partitions):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, 1, 2, 3]), rnd.choice([None, "a", "b", "c"]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, s string, id int").repartition(13)
    got = ordered_position(df, [("s", False), ("id", True)], partition_by=["g"], num_partitions=num_partitions)
    w = Window.partitionBy("g").orderBy(F.col("s").asc_nulls_last(), F.col("id").desc())
    want = df.withColumn("expected", F.row_number().over(w)).select("id", "expected")
    joined = got.join(want, "id")
    assert joined.count() == 3000
    assert joined.where(F.col("position") != F.col("expected")).count() == 0


def test_latest_per_key_breaks_ties_deterministically(spark):
    df = spark.createDataFrame(
        [("k", 2020, "b"), ("k", 2021, None), ("k", 2021, "z"), ("k", 2021, "a"), (None, None, "x"), (None, 2000, "y")],
        "key string, year int, v string",
    )
    got = {r.key: (r.year, r.v) for r in latest_per_key(df, ["key"], [("year", True), ("v", False)], ["year", "v"]).collect()}
    assert got == {"k": (2021, "a"), None: (2000, "y")}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        reports.top_emitter_headline,
        reports.top_emitters_report,
        emissions.gas_fact_rows,
    ],
)
def test_plans_have_no_python_or_cross_products(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan, bad


def test_scan_prunes_columns(spark, sf_small):
    facts = emissions.gas_fact_rows(spark, sf_small)
    text = facts._jdf.queryExecution().executedPlan().toString()
    assert "company_name" not in text


def test_dimension_keys_are_dense(spark, sf_small):
    dim = identity.facility_dimension(read_input(spark, sf_small, "gas_reports"))
    n = dim.count()
    stats = dim.agg(F.min("facility_id"), F.max("facility_id"), F.countDistinct("facility_id")).first()
    assert tuple(stats) == (1, n, n)


def test_approx_counts_stay_close(spark, sf_mid):
    exact = {(r.year, r.gas_type): r.reporting_facility_count for r in reports.emissions_trend_by_gas(spark, sf_mid).collect()}
    approx = {(r.year, r.gas_type): r.reporting_facility_count for r in reports.approx_reporting_facilities(spark, sf_mid).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n
        assert abs(approx[k] - n) <= 0.05 * n


def test_raw_csv_export_with_bom_and_bilingual_headers(spark):
    from plangap.config import GAS_EXPORT_HEADERS
    from plangap.operators.cleaning import select_mapped
    from plangap.sources.readers import read_raw_csv

    # A made-up two-row export in the publisher's layout, with a byte-order mark.
    headers = list(GAS_EXPORT_HEADERS) + ["Total Emissions (tonnes CO2e)"]
    body = ['G1,2021,"Acme, Inc.",Alberta,12,211110,Oil,100.5,,,,,,,,,,100.5', 'G2,2022.0,Mill,Quebec,0,322,Paper,NA,1,28,,,,,,,,28']
    folder = new_work_dir(spark, "raw-csv")
    import os

    os.makedirs(folder)
    with open(f"{folder}/export.csv", "w", encoding="utf-8-sig") as f:
        f.write(",".join(f'"{h}"' for h in headers) + "\n" + "\n".join(body) + "\n")
    raw = read_raw_csv(spark, folder)
    mapped = select_mapped(raw, GAS_EXPORT_HEADERS)
    rows = {r.ghgrp_id: r for r in mapped.collect()}
    assert list(mapped.columns) == list(GAS_EXPORT_HEADERS.values())
    assert rows["G1"].facility_name == "Acme, Inc." and rows["G2"].reference_year == "2022.0"


def test_json_pages_read_as_pages(spark):
    import json
    import os

    folder = new_work_dir(spark, "json-pages")
    os.makedirs(folder)
    # A made-up search response with one complete and one sparse record.
    page = {"recordsTotal": 2, "data": [
        {"npriID": "7", "ghgrpID": None, "year": "2020", "company": "C", "facility": "F", "city": "X",
         "province": {"en": "Ontario"}, "naics": {"id": "1", "en": "N"}, "reportType": {"en": "R"},
         "hasP2Plan": True, "hasP2Activity": None},
        {"npriID": "8", "year": "2021", "facility": None, "province": None, "naics": None, "reportType": None},
    ]}
    with open(f"{folder}/page-1.json", "w") as f:
        json.dump(page, f, indent=2)
    from plangap.sources.readers import read_registry_pages

    flat = registry.flatten_registry(read_registry_pages(spark, folder, fmt="json"))
    rows = {r.npri_id: r for r in flat.collect()}
    assert rows["7"].province == "Ontario" and rows["7"].has_p2_plan is True and rows["7"].has_p2_activity is None
    assert rows["8"].province is None and rows["8"].naics_code is None


def _folder_text(path: str) -> list[str]:
    import glob

    lines = []
    for f in sorted(glob.glob(f"{path}/part-*")):
        with open(f, encoding="utf-8") as fh:
            lines += fh.read().splitlines()[1:]  # each part file repeats the header
    return lines


def test_report_export_is_identical_on_rerun(spark, sf_small):
    from plangap.operators import reporting
    from plangap.plans.reports import export_report

    s = Stages(spark, sf_small)
    one = s.requests.where("request_id = 1")
    grouped = reporting.grouped_report(reporting.top_emitters_report(s.gap, one))
    first, second = new_work_dir(spark, "export-a"), new_work_dir(spark, "export-b")
    back = export_report(grouped, first)
    export_report(grouped, second)
    assert _folder_text(first) == _folder_text(second)
    assert back.count() == grouped.count()


def test_append_gas_facts_keeps_both_loads(spark, sf_small):
    stored = emissions.append_gas_facts(spark, sf_small)
    facts = emissions.gas_fact_rows(spark, sf_small)
    n = facts.count()
    assert stored.count() == 2 * n
    ids = stored.agg(F.countDistinct("row_id"), F.count(F.lit(1)), F.min("row_id")).first()
    assert ids[0] == ids[1] and ids[2] is not None
    ordered = [r.row_id for r in stored.select("row_id").orderBy("row_id").collect()]
    assert ordered == sorted(ordered)
    without_ids = sorted((tuple(r) for r in stored.drop("row_id").collect()), key=repr)
    assert without_ids == sorted((tuple(r) for r in facts.unionByName(facts).collect()), key=repr)


def test_report_run_date_is_the_injected_utc_time(spark, sf_small):
    import datetime as dt

    now = dt.datetime(2026, 12, 31, 23, 30, tzinfo=dt.timezone(dt.timedelta(hours=-5)))
    row = reports.report_run_date(spark, sf_small, now=now).first()
    assert row.run_date == "2027-01-01"
    assert row.load_timestamp.strftime("%Y-%m-%d %H:%M") in {"2027-01-01 04:30", "2026-12-31 23:30"}
