"""Jobs that run again after their source folder has changed, and changes that build on stored rows."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import data_dir
from seedbank.operators import changes, ledger
from seedbank.operators.dataviews import accession_stock_report
from seedbank.plans import dataview_jobs
from trialdata import branching, make_trials, treatment


def test_new_responses_are_parsed_and_purged_ones_leave(spark, tmp_path):
    source = data_dir("sf0.001")
    responses = spark.read.parquet(f"{source}/dataview_response.parquet")
    folder = str(tmp_path / "delivery")
    spark.read.parquet(f"{source}/dataview_field.parquet").write.parquet(f"{folder}/dataview_field.parquet")
    even = responses.where("response_id % 2 = 0")
    even.write.parquet(f"{folder}/dataview_response.parquet")
    whole = dataview_jobs.typed_ingest(spark, source).count()
    half = dataview_jobs.typed_ingest(spark, folder).count()
    assert 0 < half < whole
    first = dataview_jobs.extract_dataviews(spark, folder)
    responses.where("response_id % 2 = 1").write.mode("append").parquet(f"{folder}/dataview_response.parquet")
    spark.catalog.refreshByPath(folder)
    assert dataview_jobs.typed_ingest(spark, folder).count() == whole
    second = dataview_jobs.extract_dataviews(spark, folder)
    assert second[:1] == first and len(second) == 2
    assert spark.read.parquet(f"{second[1]}/responses").where("response_id % 2 = 0").isEmpty()
    current = dataview_jobs.dataview_current(spark, folder).count()
    even.write.mode("overwrite").parquet(f"{folder}/dataview_response.parquet")
    spark.catalog.refreshByPath(folder)
    assert dataview_jobs.typed_ingest(spark, folder).count() == half
    assert dataview_jobs.dataview_current(spark, folder).count() == current


def test_replaced_responses_count_once(spark, tmp_path):
    source, folder = data_dir("sf0.001"), str(tmp_path / "delivery")
    fields, responses = (spark.read.parquet(f"{source}/dataview_{name}.parquet") for name in ("field", "response"))
    fields.write.parquet(f"{folder}/dataview_field.parquet")
    responses.write.parquet(f"{folder}/dataview_response.parquet")
    jobs = (dataview_jobs.typed_ingest, dataview_jobs.apply_key_metadata, dataview_jobs.stage_append, dataview_jobs.dataview_current)
    before = [job(spark, folder).count() for job in jobs]
    later = responses.withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 1 DAY"))
    later.write.mode("overwrite").parquet(f"{folder}/dataview_response.parquet")
    spark.catalog.refreshByPath(folder)
    assert min(before) > 0 and [job(spark, folder).count() for job in jobs] == before


def test_keys_are_given_without_parsing_other_dataviews(spark, tmp_path):
    source, folder = data_dir("sf0.001"), str(tmp_path / "delivery")
    for name in ("field", "response"):
        spark.read.parquet(f"{source}/dataview_{name}.parquet").write.parquet(f"{folder}/dataview_{name}.parquet")
    alone = {tuple(r) for r in dataview_jobs.apply_key_metadata(spark, folder).collect()}
    (path,) = dataview_jobs.extract_dataviews(spark, folder, dataview_jobs.ACCESSION)
    assert {r.dataview for r in spark.read.parquet(f"{folder}/dataview_response.parquet").join(
        spark.read.parquet(f"{path}/responses"), "response_id").select("dataview").collect()} == {dataview_jobs.ACCESSION}
    dataview_jobs.typed_ingest(spark, folder)
    assert {tuple(r) for r in dataview_jobs.apply_key_metadata(spark, folder).collect()} == alone != set()


def test_staging_twice_doubles_every_row(spark, tmp_path):
    area = str(tmp_path / "area")
    once = dataview_jobs.stage_append(spark, data_dir("sf0.001"), area).count()
    assert dataview_jobs.stage_append(spark, data_dir("sf0.001"), area).count() == 2 * once > 0


def test_zero_total_fails_however_the_rows_are_read(spark):
    t = make_trials(spark, treatment=[treatment(1, 0)], inventory=[(1, 1, 0)], count=[(1, 3, 2, 0)])
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        ledger.viability_compat(t).count()


def test_names_may_not_merge(spark):
    with pytest.raises(changes.ChangeRefused):
        changes.cascade_rename(branching(spark), {"moisture": {"H2O": "wet", "agar": "wet"}})


def test_inventory_batches(spark):
    t = make_trials(
        spark,
        treatment=[treatment(k, 0, test_id=k) for k in range(1, 7)],
        inventory=[*((10, k, 5) for k in range(1, 7)), (12, 6, 1)],
        count=[(6, 3, 5, 0)],
    )
    rows = [
        (1, "delete", 1, 10, 1, None), (2, "insert", 1, 10, 1, 7),  # a correction
        (3, "insert", 2, 10, 2, 7),  # already there
        (4, "delete", 3, 11, 3, None),  # not there
        (5, "insert", 4, 11, 4, -1),
        (6, "insert", 5, 11, 1, 1),  # another trial's treatment
        (7, "delete", 6, 10, 6, None),  # its seeds have germinated
    ]
    requests = spark.createDataFrame(rows, "request_id long, op string, test_id long, inventory_id long, treatment_id long, seed_number int")
    decisions, inventory = changes.inventory_change(t, requests.withColumn("requested_at", F.lit("2024-01-01").cast("timestamp")))
    assert {r.test_id: r.first_rule for r in decisions.collect()} == {1: None, 2: "V2", 3: "missing", 4: "V6", 5: "V4", 6: "V10"}
    assert {(r.inventory_id, r.treatment_id): r.seed_number for r in inventory.collect()} == {(12, 6): 1} | {(10, k): 7 if k == 1 else 5 for k in range(1, 7)}


def test_stock_report(spark):
    accessions = spark.createDataFrame([(1, "A 1", "Carex"), (2, "A 2", None)], "accession_id int, accession_number string, taxonomy_name string")
    lots = spark.createDataFrame(
        [(1, 1, 5.0, True), (2, 1, None, False), (3, 9, 1.0, True)], "inventory_id int, accession_id int, quantity_on_hand double, is_available boolean"
    )
    tests = spark.createDataFrame(
        [(1, 1, "2024-01-02", 80.0), (2, 2, "2024-01-02", 90.0), (3, 2, None, 10.0), (4, 8, "2024-05-01", 1.0)],
        "inventory_viability_id int, inventory_id int, tested_date string, percent_viable double",
    ).withColumn("tested_date", F.col("tested_date").cast("timestamp_ntz"))
    report, orphans = accession_stock_report(accessions, lots, tests)
    got = {r.accession_id: tuple(r)[3:7] + (r.percent_viable,) for r in report.collect()}
    assert got == {1: (2, 1, 5, 3, 90.0), 2: (0, 0, None, 0, None)}
    assert {tuple(r) for r in orphans.collect()} == {("lot", 3), ("test", 4)}
