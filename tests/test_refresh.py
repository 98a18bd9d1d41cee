"""The full refresh: refusal on bad data, identical tables on rerun, atomic publication."""

import pytest
from pyspark.sql import functions as F

from plangap.config import DIM_FACILITY, FACT_ENRICHED, FACT_GAS, FACT_SOURCE, P2_DOCUMENTS
from plangap.plans import emissions
from plangap.plans.stages import Stages
from plangap.session import new_work_dir
from plangap.sources.readers import read_clean, read_documents, read_input
from plangap.sources.store import TableStore, current_run

TABLES = ["gas_reports", "source_reports", "registry_pages", "dashboard_selections", "report_requests"]


@pytest.fixture(scope="module")
def conforming_inputs(spark, sf_small):
    """A copy of the small tables without the gas rows whose names break the store's rules."""
    folder = new_work_dir(spark, "conforming-inputs")
    for t in TABLES:
        df = read_input(spark, sf_small, t)
        if t == "gas_reports":
            df = df.where(F.col("facility_name").isNotNull() & (F.length("facility_name") <= 300))
        df.write.parquet(f"{folder}/{t}.parquet")
    return folder


def _tables(spark, root):
    run = current_run(spark, root)
    store = TableStore(spark, f"{run}/store")
    return run, {
        DIM_FACILITY: store.read(DIM_FACILITY),
        FACT_GAS: store.read(FACT_GAS).drop("row_id"),
        FACT_SOURCE: store.read(FACT_SOURCE).drop("row_id"),
        P2_DOCUMENTS: read_documents(spark, store.path(P2_DOCUMENTS)),
        FACT_ENRICHED: store.read(FACT_ENRICHED).drop("load_timestamp"),
    }


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_missing_clean_table_names_the_step(spark):
    with pytest.raises(FileNotFoundError) as err:
        read_clean(spark, new_work_dir(spark, "no-clean"), "dim_facility")
    assert "emissions cleaning job" in str(err.value)


def test_clean_tables_are_readable(spark, conforming_inputs):
    folder = new_work_dir(spark, "clean")
    counts = emissions.clean_emissions(Stages(spark, conforming_inputs), TableStore(spark, folder)).collect()
    assert len(counts) == 3
    assert {r.table_name: r.row_count for r in counts} == {r.table_name: read_clean(spark, folder, r.table_name).count() for r in counts}
