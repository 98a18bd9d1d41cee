"""Hand-worked cases: plan gap by level and year, file reconciliation, restarts of the store and the stream."""

import datetime as dt
from decimal import Decimal

import pytest

from plangap import schemas
from plangap.operators import identity, reporting
from plangap.plans import registry, streams
from plangap.session import new_work_dir, shared_root
from plangap.sources.store import TableStore, current_run, new_run, publish, published_runs


def test_breakdown_levels_and_null_groups(spark):
    rows = [("a", "x", 200000.0, 0), ("a", "x", 100000.0, 1), ("a", None, 150000.0, 0), (None, "x", 99999.99, 0), (None, "y", 300000.0, 1)]
    table = spark.createDataFrame(rows, "naics_description string, province string, latest_year_co2e_tonnes double, has_p2_plan int")
    table = table.withColumn("latest_year_co2e_tonnes", table.latest_year_co2e_tonnes.cast("decimal(18,2)"))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reporting.plan_gap_breakdown(table).collect()}
    assert got == {
        ("sector_province", "a", "x"): (2, 1, 50.0, Decimal("200000.00")),
        ("sector_province", "a", None): (1, 1, 100.0, Decimal("150000.00")),
        ("sector_province", None, "y"): (1, 0, 0.0, Decimal("0.00")),
        ("sector", "a", None): (3, 2, 66.7, Decimal("350000.00")),
        ("sector", None, None): (1, 0, 0.0, Decimal("0.00")),
        ("province", None, "x"): (2, 1, 50.0, Decimal("200000.00")),
        ("province", None, None): (1, 1, 100.0, Decimal("150000.00")),
        ("province", None, "y"): (1, 0, 0.0, Decimal("0.00")),
        ("all", None, None): (4, 2, 50.0, Decimal("350000.00")),
    }
    assert reporting.plan_gap_breakdown(table.limit(0)).count() == 0


def test_history_uses_the_record_known_in_that_year(spark):
    yearly = spark.createDataFrame([(1, 2010, 1e5), (1, 2012, 2e5), (2, 2012, 3e5), (3, 2012, 5.0), (4, 2013, 1e5)], "facility_id int, year int, total_co2e_tonnes double")
    records = [(1, 2011, 7, True), (1, 2011, 8, False), (1, 2013, 7, False), (2, 2013, 9, True), (2, None, 1, True), (4, 2009, 3, False), (None, 2009, 3, True)]
    clean = spark.createDataFrame(records, "facility_id int, year int, npri_id int, has_p2_plan boolean")
    got = {tuple(r) for r in reporting.plan_gap_history(yearly, clean).collect()}
    assert got == {(2010, 1, 1, 1, 100.0), (2012, 2, 1, 1, 50.0), (2013, 1, 1, 0, 100.0)}


def test_reconciliation_keeps_one_sided_years_of_the_source_file(spark):
    kind = "facility_id int, year int, quantity_co2e_tonnes decimal(18,2)"
    d = Decimal
    gas = spark.createDataFrame([(1, 2022, d("5.00")), (1, 2022, d("2.50")), (2, 2022, d("1.00")), (2, 2010, d("9.00"))], kind)
    source = spark.createDataFrame([(1, 2022, d("7.50")), (3, 2022, None), (4, None, d("1.00"))], kind)
    got = {tuple(r) for r in reporting.source_gas_reconciliation(gas, source).collect()}
    assert got == {(1, 2022, d("7.50"), d("7.50"), d("0.00")), (2, 2022, d("1.00"), None, None), (3, 2022, None, None, None)}


def test_null_source_ids_belong_to_the_null_facility(spark):
    dim = spark.createDataFrame([(1, None), (2, "G1")], "facility_id int, ghgrp_id string")
    source = spark.createDataFrame([(None, "2022", "EC_WasteEmissions", "1"), ("G9", "2022", "x", "2")], "ghgrp_id string, reference_year string, source_category string, quantity_co2e_tonnes string")
    assert [r.facility_id for r in identity.source_fact_rows(source, dim).collect()] == [1]
    assert [r.ghgrp_id for r in identity.source_rejects(source, dim).collect()] == ["G9"]


def test_only_published_runs_are_seen(spark):
    root = new_work_dir(spark, "runs")
    assert current_run(spark, root) is None and published_runs(spark, root).count() == 0
    for rows in (3, 5):
        store = TableStore(spark, new_run(root))
        store.write("t", spark.range(rows))
        publish(spark, root, store.root, row_counts={"t": rows})
    TableStore(spark, new_run(root)).write("t", spark.range(9))  # stops before it is published
    assert TableStore(spark, current_run(spark, root)).read("t").count() == 5
    assert [(r.run_no, r.row_counts) for r in published_runs(spark, root).orderBy("run_no").collect()] == [(1, {"t": 3}), (2, {"t": 5})]


def page(i: int, names: list[str]):
    record = lambda n: {"npriID": "1", "ghgrpID": None, "year": "2020", "facility": n, "province": {"en": "ON"}, "naics": None, "hasP2Plan": True}
    return {"page_id": i, "fetched_at": dt.datetime(2024, 1, 1), "start_offset": 0, "records_total": 2, "data": [record(n) for n in names]}


@pytest.mark.parametrize("single_file", [True, False])
def test_stream_reads_a_file_or_a_folder_and_resumes(spark, tmp_path, single_file):
    table = f"{tmp_path}/registry_pages.parquet"
    write = lambda path, *pages: spark.createDataFrame(list(pages), schemas.REGISTRY_PAGE).coalesce(1).write.mode("append").parquet(path)
    if single_file:
        write(f"{tmp_path}/made", page(1, ["A", "B"]), page(2, ["B", "C"]))
        next(tmp_path.glob("made/*.parquet")).rename(table)
    else:
        write(table, page(1, ["A", "B"]))
        write(table, page(2, ["B", "C"]))
    root = new_work_dir(spark, "stream")
    names = lambda: sorted(r.facility_name for r in streams.registry_pages_stream(spark, str(tmp_path), root).collect())
    assert names() == ["A", "B", "C"]
    if not single_file:
        write(table, page(3, ["C", "D"]))
        assert names() == ["A", "B", "C", "D"] == sorted(r.facility_name for r in registry.dedupe_registry_rows(spark, str(tmp_path)).collect())


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"
        getConf = lambda self: self
        get = lambda self, key, default=None: default
        getCheckpointDir = lambda self: None

    class Session:
        sparkContext = Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(Session())
