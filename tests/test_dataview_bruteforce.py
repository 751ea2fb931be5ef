"""XML extraction and typing agree with a plain-Python parse of the saved responses (odd tables)."""

import datetime as dt
import decimal
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq

from seedbank.plans import dataview_jobs
from conftest import data_dir

RANGES = {"Int16": (-(2**15), 2**15 - 1), "Int32": (-(2**31), 2**31 - 1), "Int64": (-(2**63), 2**63 - 1),
          "UInt16": (0, 2**16 - 1), "UInt32": (0, 2**32 - 1), "UInt64": (0, 2**64 - 1)}


def python_rows(folder, dataview):
    fields = [r for r in pq.read_table(f"{folder}/dataview_field.parquet").to_pylist() if r["dataview"] == dataview]
    fields = sorted({(r["ordinal"], r["column_name"], r["declared_type"]) for r in fields})
    out = []
    for resp in pq.read_table(f"{folder}/dataview_response.parquet").to_pylist():
        if resp["dataview"] != dataview:
            continue
        root = ET.fromstring(resp["payload"])
        for pos, row in enumerate(root.iter(dataview)):
            values = {}
            for child in row:
                values.setdefault(child.tag, child.text or "")
            out.append((resp["response_id"], pos, *[values.get(name) for _, name, _ in fields]))
    return fields, out


def convert(text, declared):
    """(ok, value) for one text value by the declared type."""
    if text is None:
        return True, None
    if declared == "String":
        return True, text
    t = text.strip()
    if declared in RANGES:
        if not re.fullmatch(r"[+-]?[0-9]+", t):
            return False, None
        v = int(t)
        lo, hi = RANGES[declared]
        return (lo <= v <= hi), v
    if declared == "Decimal":
        m = re.fullmatch(r"[+-]?([0-9]*)(\.[0-9]*)?", t)
        if not m or not re.search(r"[0-9]", t) or len(m.group(1).lstrip("0")) > 29:
            return False, None
        with decimal.localcontext(decimal.Context(prec=80)):
            return True, decimal.Decimal(t).quantize(decimal.Decimal("0.000000001"))
    if declared == "Double":
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
            return False, None
        return True, float(t)
    if declared == "Boolean":
        low = t.lower()
        return (low in ("true", "false", "1", "0")), low in ("true", "1")
    if declared == "DateTime":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?", t):
            return False, None
        try:
            return True, dt.datetime.strptime(t[:19], "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            return False, None
    raise TypeError(declared)


def test_scan_and_typing_match_python(spark):
    folder = data_dir("odd")
    for dataview in ("get_inventory", "get_accession", "get_viability_test"):
        fields, rows = python_rows(folder, dataview)
        scanned = dataview_jobs.dataset_xml_scan(spark, folder, dataview).collect()
        assert sorted(tuple(r) for r in scanned) == sorted(rows)
        want_typed, want_rejects = set(), set()
        for row in rows:
            converted = []
            bad = None
            for (_, name, declared), text in zip(fields, row[2:]):
                ok, value = convert(text, declared)
                if not ok and bad is None:
                    bad = (name, text)
                converted.append(value)
            if bad:
                want_rejects.add((row[0], row[1], *bad))
            else:
                want_typed.add((row[0], row[1], *converted))
        typed = {tuple(r) for r in dataview_jobs.typed_ingest(spark, folder, dataview).collect()}
        rejects = {tuple(r) for r in dataview_jobs.typed_ingest_rejects(spark, folder, dataview).collect()}
        assert rejects == want_rejects, dataview
        assert typed == want_typed, dataview


def typed_python(folder, dataview):
    """Typed rows by the Python rules: dict per row with response_id and row_order."""
    fields, rows = python_rows(folder, dataview)
    out = []
    for row in rows:
        converted = [convert(text, declared) for (_, _, declared), text in zip(fields, row[2:])]
        if all(ok for ok, _ in converted):
            out.append(dict(response_id=row[0], row_order=row[1],
                            **{name: value for (_, name, _), (_, value) in zip(fields, converted)}))
    return out


def fetched(folder):
    return {r["response_id"]: r["fetched_at"] for r in pq.read_table(f"{folder}/dataview_response.parquet").to_pylist()}


def current_python(rows, key, fetched_at):
    best = {}
    for r in rows:
        if r[key] is None:
            continue
        rank = (fetched_at[r["response_id"]], r["response_id"], r["row_order"])
        if r[key] not in best or rank > best[r[key]][0]:
            best[r[key]] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def test_curation_matches_python(spark):
    folder = data_dir("odd")
    when = fetched(folder)
    inventory = typed_python(folder, "get_inventory")
    current = current_python(inventory, "inventory_id", when)

    got = {(r.dataview, r.key_value): (r.response_id, r.row_order)
           for r in dataview_jobs.dataview_current(spark, folder).collect()}
    want = {}
    for name, key in (("get_accession", "accession_id"), ("get_inventory", "inventory_id"),
                      ("get_viability_test", "inventory_viability_id")):
        for k, r in current_python(typed_python(folder, name), key, when).items():
            want[(name, k)] = (r["response_id"], r["row_order"])
    assert got == want

    page = [(r.position, r.inventory_id) for r in dataview_jobs.dataview_page(spark, folder).collect()]
    ordered = sorted(current)
    assert page == [(i + 1, k) for i, k in enumerate(ordered) if 1000 <= i < 1250]

    scan = sorted((r.response_id, r.row_order) for r in dataview_jobs.dataview_scan(spark, folder).collect())
    assert scan == sorted((r["response_id"], r["row_order"]) for r in inventory
                          if r["site_id"] in (2, 5) and r["is_available"] is True)

    stats = {r.dataview: (r.rows, r.distinct_keys, r.min_key, r.max_key)
             for r in dataview_jobs.lookup_table_stats(spark, folder).collect()}
    keys = [r["inventory_id"] for r in inventory if r["inventory_id"] is not None]
    assert stats["get_inventory"] == (len(inventory), len(set(keys)), min(keys), max(keys))

    resolved = {r.natural_key: (r.status, r.candidates, r.inventory_id)
                for r in dataview_jobs.resolve_unique_keys(spark, folder).collect()}
    groups = {}
    for r in inventory:
        if r["inventory_id"] is not None and r["inventory_number"] is not None:
            groups.setdefault(r["inventory_number"].strip().upper(), set()).add(r["inventory_id"])
    assert resolved == {k: ("matched" if len(v) == 1 else "ambiguous", len(v), min(v)) for k, v in groups.items()}


def test_keyword_search_matches_python(spark):
    folder = data_dir("odd")
    staged = {(r.response_id, r.row_order): r for r in dataview_jobs.stage_append(spark, folder).collect()}
    terms = ["carex", "alpinus"]
    want = set()
    for r in staged.values():
        tokens = set()
        for text in (r.taxonomy_name, r.accession_number, r.note):
            if text is not None:
                tokens |= set(text.lower().split())
        if r.accession_id is not None and all(t in tokens for t in terms):
            want.add(r.accession_id)
    assert {r.accession_id for r in dataview_jobs.keyword_search(spark, folder).collect()} == want
