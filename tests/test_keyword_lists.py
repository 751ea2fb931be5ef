"""Keyword lists are stored once per delivery and give what a search through all rows gives."""

from pyspark.sql import functions as F

from conftest import data_dir
from seedbank import storage
from seedbank.operators import dataviews as dv
from seedbank.plans import dataview_jobs as jobs


def test_lists_grow_with_deliveries(spark, tmp_path):
    given = data_dir("sf0.001")
    responses = spark.read.parquet(f"{given}/dataview_response.parquet")
    spark.read.parquet(f"{given}/dataview_field.parquet").write.parquet(f"{tmp_path}/dataview_field.parquet")
    target, source = f"{tmp_path}/dataview_response.parquet", str(tmp_path)
    queries = ["carex", " Carex  ALPINUS ", "carex nowhere"]

    def check():
        staged = jobs.stage_append(spark, source)
        for query in queries:
            want = {r.accession_id for r in dv.keyword_search(staged, query, ["taxonomy_name", "accession_number", "note"], "accession_id").collect()}
            found = [r.accession_id for r in jobs.keyword_search(spark, source, query).collect()]
            assert len(found) == len(want) and set(found) == want
        return [storage.versions(spark, jobs.KEYWORDS, path) for path in jobs.Extracts(spark, source).paths]

    responses.where("response_id % 2 = 0").write.parquet(target)
    first = check()
    # The other half arrives, and some of the first responses are fetched again.
    again = F.when(F.col("response_id") % 4 == 0, F.expr("fetched_at + interval 1 day")).otherwise(F.col("fetched_at"))
    responses.withColumn("fetched_at", again).write.mode("overwrite").parquet(target)
    second = check()
    assert len(first) == 1 and len(second) == 2 and second[0] == first[0] and len(second[1]) == 1


def test_any_term_and_pushed_filter(spark, tmp_path):
    rows = [(1, "2024-01-01", 1, 10, "Carex alba", None), (1, "2024-01-01", 2, None, "Carex", "x"), (1, "2024-01-01", 3, 11, None, "ALBA\tcarex carex")]
    df = spark.createDataFrame(rows, "response_id long, fetched_at string, row_order int, k int, name string, note string")
    lists = storage.write_table(dv.keyword_lists(df, ["name", "note"], "k"), f"{tmp_path}/lists")
    assert sorted((r.term, r.k) for r in lists.collect()) == [("alba", 10), ("alba", 11), ("carex", 10), ("carex", 11)]
    assert {r.k for r in dv.search_lists(lists, "alba rubra", all_terms=False).collect()} == {10, 11}
    assert dv.search_lists(lists, "alba rubra").collect() == []
    found = dv.search_lists(lists, "alba carex")
    assert {r.k for r in found.collect()} == {10, 11}
    assert "EqualTo(term,alba)" in found._jdf.queryExecution().toString()
