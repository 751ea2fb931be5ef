"""Write-back, ownership, staging counts and SQL over staged tables against plain Python on the typed rows."""

import pytest

from conftest import data_dir
from seedbank.plans import dataview_jobs as jobs

ACCESSION, INVENTORY, VIABILITY = jobs.STAGED_DATAVIEWS


@pytest.fixture(params=["sf0.001", "odd"], scope="module")
def source(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def typed(spark, source):
    return {name: [r.asDict() for r in jobs.typed_ingest(spark, source, name).collect()] for name in jobs.STAGED_DATAVIEWS}


@pytest.fixture(scope="module")
def staged(spark, source):
    return [r.asDict() for r in jobs.stage_append(spark, source).collect()]


@pytest.fixture(scope="module")
def fetched(spark, source):
    return {r.response_id: r.fetched_at for r in spark.read.parquet(f"{source}/dataview_response.parquet").select("response_id", "fetched_at").collect()}


def test_save_upsert(spark, source, staged, fetched):
    when = lambda r: (fetched[r["response_id"]], r["response_id"])
    current = {}
    for r in sorted(staged, key=lambda r: (*when(r), r["row_order"])):
        if r["accession_id"] > 0:
            current[r["accession_id"]] = r
    top = max(current, default=0)
    expected = {k: (r["accession_number"], False if k % jobs.HIDDEN_ACCESSION_DIVISOR == 0 else r["is_web_visible"], False) for k, r in current.items()}
    new = sorted((r for r in staged if r["accession_id"] < 0), key=lambda r: (*when(r), r["row_order"]))
    expected |= {top + k: (r["accession_number"], r["is_web_visible"], True) for k, r in enumerate(new, 1)}
    found = jobs.save_upsert(spark, source).collect()
    assert len(found) == len(expected) and {r.accession_id: tuple(r)[1:] for r in found} == expected


def test_transfer_ownership(spark, source, typed):
    chosen = {r["accession_id"] for r in typed[ACCESSION] if r["owned_by"] == jobs.CURATOR and r["accession_id"] is not None}
    lots = {r["inventory_id"] for r in typed[INVENTORY] if r["accession_id"] in chosen and r["inventory_id"] is not None}
    tests = {r["inventory_viability_id"] for r in typed[VIABILITY] if r["inventory_id"] in lots and r["inventory_viability_id"] is not None}
    found = jobs.transfer_ownership(spark, source).collect()
    assert {(r[0], r[1]) for r in found} == {(name, k) for name, keys in zip(jobs.STAGED_DATAVIEWS, (chosen, lots, tests)) for k in keys}


def test_extract_stage_counts(spark, source, typed, staged):
    rows = {r.dataview: r for r in jobs.dataview_extract_stage(spark, source).collect()}
    assert rows[ACCESSION].rows_staged == len(staged)
    for name in jobs.STAGED_DATAVIEWS:
        assert rows[name].status == "staged" and rows[name].rows_parsed == jobs.dataset_xml_scan(spark, source, name).count()
        assert len(typed[name]) >= rows[name].rows_staged == rows[name].rows_parsed - rows[name].rows_rejected


def test_staged_sql(spark, source, typed, staged):
    found = {tuple(r) for r in jobs.staged_sql(spark, source).collect()}
    lots = [r for r in typed[INVENTORY] if r["site_id"] == 2 and r["is_available"] and r["inventory_id"] is not None]
    expected = {}
    for a in staged:
        for r in lots:
            if r["accession_id"] == a["accession_id"]:
                n, total = expected.get((a["accession_id"], a["taxonomy_name"]), (0, None))
                more = r["quantity_on_hand"]
                expected[a["accession_id"], a["taxonomy_name"]] = (n + 1, total if more is None else (total or 0) + more)
    assert found == {(*k, *v) for k, v in expected.items()}


def test_staged_sql_with_quantities_beyond_the_decimal_range(spark):
    accessions = [(1, "Carex alpina"), (2, "Carex rubra")]
    lots = [(1, 1, "9" * 29), (2, 1, "9" * 29), (3, 2, "9" * 28), (4, 2, "1")]
    spark.createDataFrame(accessions, "accession_id int, taxonomy_name string").createOrReplaceTempView(ACCESSION)
    spark.createDataFrame(lots, "inventory_id int, accession_id int, quantity string").selectExpr(
        "*", "cast(quantity as decimal(38,9)) AS quantity_on_hand", "2 AS site_id", "true AS is_available"
    ).createOrReplaceTempView(INVENTORY)
    found = {r.accession_id: (r.lots, r.quantity) for r in spark.sql(jobs.STAGED_SQL, args={"site": 2, "available": True}).collect()}
    assert found == {1: (2, None), 2: (2, 10**28)}
