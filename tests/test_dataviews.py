"""Dataview extraction: XML rows, typed conversion, keys, staging and curation."""

import datetime as dt
import decimal
import tempfile

import pytest

from conftest import data_dir
from seedbank.operators import dataviews as dv
from seedbank.plans import dataview_jobs
from seedbank.sources import dataviews as src

RESPONSE_SCHEMA = "response_id long, dataview string, fetched_at timestamp, payload string"


def payload(dataview, rows):
    """A made-up saved response: an inline schema, then one element per row."""
    head = (f'<?xml version="1.0" encoding="utf-8"?><DataSet xmlns="urn:test"><xs:schema id="NewDataSet">'
            f'<xs:element name="{dataview}"><xs:element name="k" msprop:is_primary_key="Y" /></xs:element>'
            f'</xs:schema><diffgr:diffgram><NewDataSet xmlns="">')
    body = "".join(
        f'<{dataview} diffgr:id="{dataview}{i}" msdata:rowOrder="{i}">'
        + "".join(("<%s/>" % k) if v == "" else f"<{k}>{v}</{k}>" for k, v in row.items() if v is not None)
        + f"</{dataview}>"
        for i, row in enumerate(rows)
    )
    return head + body + "</NewDataSet></diffgr:diffgram></DataSet>"


FIELDS = [
    src.Field("k", 1, "Int32", True),
    src.Field("flag", 2, "Boolean", False),
    src.Field("at", 3, "DateTime", False),
    src.Field("amount", 4, "Decimal", False),
    src.Field("ratio", 5, "Double", False),
    src.Field("label", 6, "String", False),
    src.Field("small", 7, "Int16", False),
    src.Field("big", 8, "Int64", False),
    src.Field("u16", 9, "UInt16", False),
    src.Field("u32", 10, "UInt32", False),
    src.Field("u64", 11, "UInt64", False),
]


def responses(spark, rows, dataview="view", response_id=1, fetched=dt.datetime(2024, 1, 1)):
    return spark.createDataFrame([(response_id, dataview, fetched, payload(dataview, rows))], RESPONSE_SCHEMA)


def test_type_map_and_set_aside_rows(spark):
    rows = [
        dict(k="1", flag="0", at="2020-01-02T03:04:05.678", amount="12.50", ratio="0.25", label="a&lt;b&amp;c",
             small="-32768", big="-9223372036854775808", u16="0", u32="0", u64="0"),
        dict(k="2", flag="1", at="2020-01-02T03:04:05", amount="79228162514264337593543950335", ratio=" 1e-3 ",
             label="  padded  ", small="32767", big="9223372036854775807", u16="65535", u32="4294967295",
             u64="18446744073709551615"),
        dict(flag="false", label=""),
        dict(flag="TRUE"),
        dict(k="5", small="40000"),
        dict(k="6", at="2024-02-30T00:00:00"),
        dict(k="7", amount="12,5"),
        dict(k="8", flag="Y"),
        dict(k="9", u16="-1"),
    ]
    scanned = src.dataset_xml_scan(responses(spark, rows), FIELDS, "view")
    typed, rejects = src.typed_ingest(scanned, FIELDS)
    got = {r.row_order: r for r in typed.collect()}
    assert sorted(got) == [0, 1, 2, 3]
    assert got[0].flag is False and got[1].flag is True and got[2].flag is False and got[3].flag is True
    assert got[0].at == dt.datetime(2020, 1, 2, 3, 4, 5)
    assert got[0].amount == decimal.Decimal("12.5")
    assert got[1].amount == decimal.Decimal("79228162514264337593543950335")
    assert got[0].ratio == 0.25 and got[1].ratio == 0.001
    assert got[0].label == "a<b&c" and got[1].label == "  padded  " and got[2].label == ""
    assert (got[0].small, got[1].small) == (-32768, 32767)
    assert (got[0].big, got[1].big) == (-(2**63), 2**63 - 1)
    assert (got[1].u16, got[1].u32, got[1].u64) == (65535, 2**32 - 1, decimal.Decimal(2**64 - 1))
    assert got[3].label is None and got[3].k is None
    assert sorted((r.row_order, r.column_name, r.value) for r in rejects.collect()) == [
        (4, "small", "40000"), (5, "at", "2024-02-30T00:00:00"), (6, "amount", "12,5"), (7, "flag", "Y"),
        (8, "u16", "-1"),
    ]


def test_character_references(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("a&#233;b&#x4E2D;&#65;&amp;#66;&lt;",), ("plain",), (None,)], "t string")
    got = [r.d for r in df.select(src.decode_xml_text(F.col("t")).alias("d")).collect()]
    assert got == ["aéb中A&#66;<", "plain", None]


def test_unsupported_type_names_the_column(spark):
    with pytest.raises(src.UnsupportedType, match="web_key"):
        src.typed_ingest(spark.createDataFrame([], "response_id long, row_order int, web_key string"),
                         [src.Field("web_key", 1, "Guid", False)])


def test_provisional_keys_and_refused_responses(spark):
    fields = [src.Field("k", 1, "Int32", True), src.Field("label", 2, "String", False)]
    good = responses(spark, [dict(k="1"), dict(k="2"), dict(label="new"), dict(label="newer")], response_id=1)
    clash = responses(spark, [dict(k="3"), dict(k="3")], response_id=2)
    rows, _ = src.typed_ingest(src.dataset_xml_scan(good.unionByName(clash), fields, "view"), fields)
    keyed = dv.apply_key_metadata(rows, fields)
    assert sorted((r.response_id, r.k, r.provisional) for r in keyed.collect()) == [
        (1, -2, True), (1, -1, True), (1, 1, False), (1, 2, False)
    ]
    assert keyed.schema["k"].metadata == {"is_primary_key": True}


def test_staging_creates_empty_tables_appends_and_checks_schema(spark):
    area = dv.StagingArea(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/staged")
    empty = spark.createDataFrame([], "k int, label string")
    assert area.append("view", empty).count() == 0
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, label string")
    area.append("view", rows)
    assert area.append("view", rows.select("label", "k")).count() == 4
    assert spark.sql("SELECT count(*) AS n FROM view").first().n == 4
    with pytest.raises(ValueError):
        area.append("view", spark.createDataFrame([(1,)], "k long"))


def test_scan_page_search_and_resolve(spark):
    df = spark.createDataFrame(
        [(i, i % 3, f"Carex {'alpinus' if i % 2 else 'rubra'}", f" n-{i % 4} ") for i in range(1, 21)],
        "k int, site int, name string, number string",
    )
    assert sorted(r.k for r in dv.dataview_scan(df, {"site": [1, 2], "k": 3}).collect()) == []
    assert sorted(r.k for r in dv.dataview_scan(df, {"site": 0}).collect()) == [3, 6, 9, 12, 15, 18]
    page = dv.dataview_page(df, "k", offset=5, limit=3).collect()
    assert [(r.position, r.k) for r in page] == [(6, 6), (7, 7), (8, 8)]
    everything = dv.dataview_page(df, "k", offset=18, limit=0).collect()
    assert sorted((r.position, r.k) for r in everything) == [(19, 19), (20, 20)]
    found = dv.keyword_search(df, "  ALPINUS   carex ", ["name"], "k").collect()
    assert sorted(r.k for r in found) == list(range(1, 21, 2))
    from pyspark.sql import functions as F

    resolved = dv.resolve_unique_keys(df, F.upper(F.trim(F.col("number"))), "k").collect()
    assert sorted((r.natural_key, r.status, r.candidates, r.k) for r in resolved) == [
        ("N-0", "ambiguous", 5, 4), ("N-1", "ambiguous", 5, 1), ("N-2", "ambiguous", 5, 2), ("N-3", "ambiguous", 5, 3)
    ]


def test_ids_of_parsed_responses_are_written_by_all_tasks(spark):
    paths = dataview_jobs.extract_dataviews(spark, data_dir("sf0.001"))
    parsed = spark.read.parquet(*[f"{path}/responses" for path in paths])
    assert len(parsed.inputFiles()) > len(paths)
    assert parsed.count() == src.read_responses(spark, data_dir("sf0.001")).count()


def test_current_rows_take_latest_fetch(spark):
    typed = spark.createDataFrame([(1, 0, 7, "old"), (2, 0, 7, "new"), (2, 1, 8, "x")],
                                  "response_id long, row_order int, k int, label string")
    fetched = spark.createDataFrame([(1, dt.datetime(2025, 1, 1)), (2, dt.datetime(2024, 1, 1))],
                                    "response_id long, fetched_at timestamp")
    got = sorted((r.k, r.response_id, r.label) for r in dv.current_rows(typed, fetched, "k").collect())
    assert got == [(7, 1, "old"), (8, 2, "x")]
