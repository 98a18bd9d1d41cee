"""Hand-worked changes between years, and stored histories that take loads in any order. All rows are made up."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from plangap import schemas
from plangap.operators import changes
from plangap.operators import registry as registry_ops
from plangap.plans import registry
from plangap.session import new_work_dir


def yearly(spark, rows):
    return spark.createDataFrame([(f, y, D(t)) for f, y, t in rows], "facility_id int, year smallint, total_co2e_tonnes decimal(28,2)")


def records(spark, rows):
    return spark.createDataFrame(rows, "facility_id int, npri_id bigint, year smallint, has_p2_plan boolean")


def dimension(spark, sectors):
    return spark.createDataFrame(list(sectors.items()), "facility_id int, naics_description string")


def test_sector_changes_add_up(spark):
    # 2013 is missing for everybody, so neither 2013 nor 2014 is compared.
    totals = yearly(spark, [(1, 2010, 10), (1, 2011, 7), (2, 2010, 5), (2, 2012, 6), (3, 2011, 4), (3, 2012, 9), (4, 2011, -1), (4, 2012, -1), (1, 2014, 3)])
    got = {tuple(r)[:2]: tuple(map(int, tuple(r)[2:])) for r in changes.yearly_change_by_sector(totals, dimension(spark, {1: "a", 2: "a", 3: None, 4: None})).collect()}
    assert got == {
        (2011, "a"): (15, 7, 0, -5, 0, -3), (2011, None): (0, 3, 3, 0, 0, 0),
        (2012, "a"): (7, 6, 6, -7, 0, 0), (2012, None): (3, 8, 0, 0, 5, 0),
    }
    assert all(new == old + sum(parts) for old, new, *parts in got.values())
    assert changes.yearly_change_by_sector(totals.limit(0), dimension(spark, {1: "a"})).count() == 0


def test_movements_and_their_reasons(spark):
    big = 100000
    totals = yearly(spark, [(1, 2010, big), (1, 2011, big), (1, 2012, big), (2, 2011, big), (3, 2010, 5), (3, 2011, big), (3, 2012, 5), (4, 2010, big), (5, 2011, big), (5, 2012, big)])
    known = records(spark, [(1, 7, 2011, True), (1, 7, 2012, False), (5, 9, 2011, True), (5, 9, 2012, True), (None, 1, 2010, True), (4, 1, None, True)])
    got = {tuple(r)[:4] for r in changes.plan_gap_movements(totals, known).collect()}
    assert got == {
        (2011, 1, "left", "plan"), (2012, 1, "joined", "plan"), (2011, 2, "joined", "no report"), (2012, 2, "left", "no report"),
        (2011, 3, "joined", "emissions"), (2012, 3, "left", "emissions"), (2011, 4, "left", "no report"),
    }


def test_outcomes_beside_peers(spark):
    totals = yearly(spark, [(1, 2010, 100), (1, 2013, 50), (2, 2010, 10), (2, 2013, 20), (3, 2010, 30), (3, 2013, 30), (4, 2010, 10), (4, 2012, 9), (5, 2010, 0), (5, 2013, 8), (6, 2010, 7), (6, 2013, 7)])
    known = records(spark, [(1, 1, 2012, True), (1, 1, 2010, True), (1, 1, None, True), (1, 1, 2009, False), (5, 1, 2010, True), (6, 1, None, True), (4, 1, 2010, True)])
    sectors = dimension(spark, {1: "a", 2: "a", 3: "a", 4: "a", 5: None, 6: "a"})
    got = {r.facility_id: tuple(r)[1:] for r in changes.plan_outcomes(totals, known, sectors).collect()}
    # Facility 6 has had a plan in an unknown year: it has no plan year and is nobody's peer.
    assert got == {1: (2010, D(100), D(50), -50.0, 2, 25.0), 5: (2010, D(0), D(8), None, 0, None)}


def _page(i, day, rows):
    record = lambda npri, year, name, plan: {"npriID": npri, "year": year, "facility": name, "hasP2Plan": plan, "province": None, "naics": None}
    return {"page_id": i, "fetched_at": dt.datetime(2024, 1, day), "start_offset": 0, "records_total": 9, "data": [record(*r) for r in rows]}


def test_registry_fetches_in_any_order(spark):
    pages = [
        _page(1, 1, [("22", "2020", "old", True), ("0", "2020", "no id", True), ("0", "2020", "no id", True), ("5", "2020", "kept", False)]),
        _page(2, 3, [("22.0", "2020", None, None), ("22", "2021", "first", True), ("22", "2021", "second", False)]),
        _page(3, 2, [("22", "2020", "middle", True), ("7", None, "no year", True)]),
        _page(4, 3, []),
    ]
    want = sorted([("22.0", "2020", None, None), ("22", "2021", "second", False), ("5", "2020", "kept", False), ("7", None, "no year", True)] + [("0", "2020", "no id", True)] * 2, key=str)
    frame = lambda some: spark.createDataFrame(some, schemas.REGISTRY_PAGE)
    draw = random.Random(1)
    for turns in ([pages], [[p] for p in draw.sample(pages, 4)] + [[pages[0]], [pages[1]]]):
        root = new_work_dir(spark, "fetches")
        for some in turns:
            merged = registry.merge_fetches(frame(some), root)
        assert sorted((tuple(r) for r in merged.select("npri_id", "year", "facility_name", "has_p2_plan").collect()), key=str) == want
    assert merged.columns == ["npri_id", "ghgrp_id", "year", "facility_name", "province", "naics_code", "has_p2_plan", "has_p2_activity", "fetched_at"]


def test_flags_that_a_later_fetch_changes(spark):
    pages = [
        _page(1, 1, [("22", "2020", "a", True), ("5", "2020", "b", None), ("0", "2020", "c", True)]),
        _page(2, 1, [("22", "2020", "a", False)]),
        _page(3, 2, [("22.0", "2020", "a", False), ("5", "2020", "b", None), ("0", "2020", "c", False)]),
        _page(4, 3, [("22", "2020", "a", None), ("5", "2020", "b", True)]),
    ]
    out = registry_ops.flag_corrections(registry_ops.fetched_records(spark.createDataFrame(pages, schemas.REGISTRY_PAGE))).collect()
    got = {(r.npri_id, r.year, r.fetched_at.day, r.previous_fetched_at.day, r.previous_has_p2_plan, r.has_p2_plan) for r in out}
    assert got == {(22, 2020, 3, 2, False, None), (5, 2020, 3, 2, None, True)}
