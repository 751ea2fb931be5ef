"""Dataview jobs: extract saved responses into typed, keyed, staged tables and curate them.

Each job takes a Spark session and the folder holding ``dataview_response``
and ``dataview_field``.
"""

from __future__ import annotations

import copy
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedbank import storage
from seedbank.operators import dataviews as dv
from seedbank.operators.germination import viability_tests
from seedbank.plans.snapshot import trial_snapshot
from seedbank.sources import dataviews as src

ACCESSION = "get_accession"
INVENTORY = "get_inventory"
VIABILITY = "get_viability_test"
STAGED_DATAVIEWS = (ACCESSION, INVENTORY, VIABILITY)

# Parameters of the example jobs.
SCAN_PARAMETERS = {"site_id": [2, 5], "is_available": [True]}
PAGE_OFFSET = 1000
PAGE_LIMIT = 250
SEARCH_QUERY = "Carex alpinus"
CURATOR = 1
NEW_OWNER = 2
HIDDEN_ACCESSION_DIVISOR = 7


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return src.read_responses(spark, source_dir), src.read_fields(spark, source_dir)


# Name under which parsed extracts are published; the suffix changes with the parsing rules.
EXTRACT = "dataview_extract-v3"


def _extract_key(fields: DataFrame, source_dir: str) -> str:
    """Extracts belong to a folder and to the declared columns they were parsed by."""
    declared = sorted(tuple(map(str, r)) for r in fields.distinct().collect())
    return f"{source_dir}#{hashlib.sha1(repr(declared).encode()).hexdigest()}"


def extract_dataviews(spark: SparkSession, source_dir: str, dataview: str | None = None) -> list[str]:
    """Parse the saved responses that no earlier extract holds; returns the paths of all extracts.

    With ``dataview``, a folder without extracts gets those of this dataview alone; they are kept
    apart from extracts of all dataviews, which take their place once there are any.

    An extract has the text, typed and set-aside rows of each dataview, and the responses they
    came from. A folder that gets new responses gets one more extract; changed declarations of
    the columns start afresh. Dataviews are independent, so they are parsed concurrently; one
    with an unsupported declared type gets text rows only.
    """
    from concurrent.futures import ThreadPoolExecutor

    responses, fields = _inputs(spark, source_dir)
    key = _extract_key(fields, source_dir)
    earlier = storage.versions(spark, EXTRACT, key)
    alone = dataview is not None and not earlier
    if alone:
        responses = responses.where(F.col("dataview") == dataview)
        key = f"{key}#{dataview}"
        earlier = storage.versions(spark, EXTRACT, key)
    if earlier:
        parsed = spark.read.parquet(*[f"{path}/responses" for path in earlier])
        responses = responses.join(parsed, ["response_id", "fetched_at"], "left_anti")
        if responses.select("response_id").isEmpty():
            return earlier
    # A response is one large text value and parsing it is the costly step, so
    # responses are spread over tasks by id before they are parsed.
    responses = responses.repartition(2 * spark.sparkContext.defaultParallelism, "response_id")
    names = [dataview] if alone else [r.dataview for r in fields.select("dataview").distinct().collect()]
    version, path = storage.new_version_path(spark, EXTRACT, key)
    # A response can be replaced under its id, so rows keep the time it was fetched.
    fetched = responses.select("response_id", "fetched_at")

    def one(name: str) -> None:
        declared = src.declared_fields(fields, name)
        text = storage.write_table(src.dataset_xml_scan(responses, declared, name).join(fetched, "response_id"), f"{path}/text/{name}")
        if src.first_unsupported(declared) is None:
            # Converting costs more than writing, so both kinds of rows come from one conversion.
            typed, rejects = src.set_aside(storage.materialize(src.convert_rows(text, declared), "converted"))
            storage.write_table(typed.join(fetched, "response_id"), f"{path}/typed/{name}")
            storage.write_table(rejects.join(fetched, "response_id"), f"{path}/rejects/{name}")

    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        list(pool.map(one, names))
    storage.write_table(fetched, f"{path}/responses")
    storage.publish(spark, EXTRACT, key, version, path)
    return [*earlier, path]


class Extracts:
    """The parsed responses of a folder, as one job sees them: it looks for new ones once."""

    def __init__(self, spark: SparkSession, source_dir: str, dataview: str | None = None):
        """With ``dataview``, only its rows may be asked for."""
        self.spark = spark
        self.responses, self.fields = _inputs(spark, source_dir)
        self.paths = extract_dataviews(spark, source_dir, dataview)

    def only(self, path: str) -> Extracts:
        """One extract alone, with all the responses that were parsed for it."""
        one = copy.copy(self)
        one.paths, one.responses = [path], self.spark.read.parquet(f"{path}/responses")
        return one

    def declared(self, dataview: str) -> list[src.Field]:
        return src.declared_fields(self.fields, dataview)

    def last_fetched(self) -> DataFrame:
        """Every response ever parsed, as it was last, also when it is no longer in the folder."""
        parsed = self.spark.read.parquet(*[f"{path}/responses" for path in self.paths])
        return parsed.groupBy("response_id").agg(F.max("fetched_at").alias("fetched_at"))

    def rows(self, kind: str, dataview: str, purged: bool = False) -> DataFrame:
        """Text, typed or set-aside rows of every response in the folder, and with ``purged`` of those no longer there."""
        wanted = self.last_fetched() if purged else self.responses.select("response_id", "fetched_at")
        rows = self.spark.read.parquet(*[f"{path}/{kind}/{dataview}" for path in self.paths])
        return rows.join(wanted, ["response_id", "fetched_at"], "left_semi").drop("fetched_at")

    def typed(self, dataview: str, kind: str = "typed", purged: bool = False) -> DataFrame:
        src.check_supported(self.declared(dataview))
        return self.rows(kind, dataview, purged)

    def key(self, dataview: str) -> str:
        return src.key_columns(self.declared(dataview))[0]

    def keyed_text(self, dataview: str) -> DataFrame:
        """Text rows with the key column converted, then keyed per response."""
        declared = self.declared(dataview)
        key_fields = [f for f in declared if f.is_primary_key]
        keys = self.rows("text", dataview).select("response_id", "row_order", *[f.name for f in key_fields])
        return dv.apply_key_metadata(src.typed_ingest(keys, key_fields)[0], declared)

    def typed_keyed(self, dataview: str) -> DataFrame:
        """Typed rows with the keys given to the text rows: rows set aside by either step are left out."""
        typed, keys = self.typed(dataview), src.key_columns(self.declared(dataview))
        keyed = self.keyed_text(dataview).select("response_id", "row_order", *keys)
        return typed.drop(*keys).join(keyed, ["response_id", "row_order"]).select(*typed.columns)

    def current(self, dataview: str) -> DataFrame:
        """The row of each key that was fetched last."""
        return dv.current_rows(self.typed(dataview), self.responses, self.key(dataview))


def dataset_xml_scan(spark: SparkSession, source_dir: str, dataview: str = INVENTORY) -> DataFrame:
    return Extracts(spark, source_dir).rows("text", dataview)


def typed_ingest(spark: SparkSession, source_dir: str, dataview: str = INVENTORY) -> DataFrame:
    return Extracts(spark, source_dir).typed(dataview)


def typed_ingest_rejects(spark: SparkSession, source_dir: str, dataview: str = INVENTORY) -> DataFrame:
    return Extracts(spark, source_dir).typed(dataview, "rejects")


def apply_key_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    return Extracts(spark, source_dir, ACCESSION).keyed_text(ACCESSION).select("response_id", "row_order", "accession_id", "provisional")


def _staging(spark: SparkSession) -> dv.StagingArea:
    return dv.StagingArea(spark, storage.scratch_path(spark, "staging"))


def stage_append(spark: SparkSession, source_dir: str, area: str | None = None) -> DataFrame:
    """Append every typed, keyed accession extract to the staging area at ``area``, a fresh one by default."""
    staging = dv.StagingArea(spark, area) if area else _staging(spark)
    return staging.append(ACCESSION, Extracts(spark, source_dir).typed_keyed(ACCESSION))


def dataview_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current row per key of each dataview; each current table is written, and the union returned.

    Keys whose responses have been purged from the folder keep their last row.
    """
    extracts = Extracts(spark, source_dir)
    version, path = storage.new_version_path(spark, "dataview_current", source_dir)
    parts = []
    for name in STAGED_DATAVIEWS:
        key = extracts.key(name)
        current = dv.current_rows(extracts.typed(name, purged=True), extracts.last_fetched(), key)
        written = storage.write_table(current, f"{path}/{name}")
        parts.append(written.select(
            F.lit(name).alias("dataview"), F.col(key).cast("bigint").alias("key_value"), "response_id", "row_order"
        ))
    storage.publish(spark, "dataview_current", source_dir, version, path)
    return reduce(DataFrame.unionByName, parts)


def dataview_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return dv.dataview_scan(typed_ingest(spark, source_dir, INVENTORY), SCAN_PARAMETERS)


def dataview_page(spark: SparkSession, source_dir: str) -> DataFrame:
    page = dv.dataview_page(Extracts(spark, source_dir).current(INVENTORY), "inventory_id", PAGE_OFFSET, PAGE_LIMIT)
    return page.select("position", "inventory_id", "accession_id", "quantity_on_hand", "is_available", "site_id",
                       "owned_by")


def lookup_table_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    extracts = Extracts(spark, source_dir)
    return dv.lookup_table_stats({name: (extracts.typed(name), extracts.key(name)) for name in STAGED_DATAVIEWS})


# Name under which keyword lists are published; the suffix changes with the rules for tokens and keys.
KEYWORDS = "accession_keywords-v1"


def accession_keywords(extracts: Extracts) -> DataFrame:
    """The keyword lists of all accessions ever parsed; only extracts without lists are read for them."""
    spark, lists = extracts.spark, []
    for path in extracts.paths:
        published = storage.latest(spark, KEYWORDS, path)
        if published is None:
            one = extracts.only(path)
            rows = one.typed_keyed(ACCESSION).join(one.responses, "response_id")
            version, published = storage.new_version_path(spark, KEYWORDS, path)
            storage.write_table(dv.keyword_lists(rows, ["taxonomy_name", "accession_number", "note"], "accession_id"), published)
            storage.publish(spark, KEYWORDS, path, version, published)
        lists.append(published)
    return spark.read.parquet(*lists)


def keyword_search(spark: SparkSession, source_dir: str, query: str = SEARCH_QUERY) -> DataFrame:
    """Accessions whose name, number or note holds every term of ``query``, from stored keyword lists."""
    extracts = Extracts(spark, source_dir)
    found = dv.search_lists(accession_keywords(extracts), query)
    return found.join(extracts.responses, ["response_id", "fetched_at"], "left_semi").select("accession_id").distinct()


def resolve_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    natural = F.upper(F.regexp_replace(F.col("inventory_number"), r"^\s+|\s+$", ""))
    return dv.resolve_unique_keys(typed_ingest(spark, source_dir, INVENTORY), natural, "inventory_id")


def transfer_ownership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reassign the curator's accessions and their descendants, and write the changed tables."""
    extracts = Extracts(spark, source_dir)
    acc, inv, via = (extracts.typed(name) for name in STAGED_DATAVIEWS)
    chosen = acc.where((F.col("owned_by") == CURATOR) & F.col("accession_id").isNotNull()).select("accession_id")
    changed = dv.transfer_ownership(acc, inv, via, chosen, NEW_OWNER)
    version, path = storage.new_version_path(spark, "ownership", source_dir)
    out = storage.write_table(changed, f"{path}/changes")
    for name, rows, key in ((ACCESSION, acc, "accession_id"), (INVENTORY, inv, "inventory_id"),
                            (VIABILITY, via, "inventory_viability_id")):
        storage.write_table(dv.reassign_owner(rows, key, out.where(F.col("dataview") == name), NEW_OWNER),
                            f"{path}/{name}")
    storage.publish(spark, "ownership", source_dir, version, path)
    return out


def save_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write changed and new accessions back: keys replaced, provisional keys given real ids."""
    extracts = Extracts(spark, source_dir)
    responses, staged = extracts.responses, extracts.typed_keyed(ACCESSION)
    fetched = responses.select("response_id", "fetched_at")
    existing = staged.where(F.col("accession_id") > 0)
    current = dv.current_rows(existing, responses, "accession_id").withColumn(
        "is_web_visible",
        F.when(F.col("accession_id") % HIDDEN_ACCESSION_DIVISOR == 0, F.lit(False)).otherwise(F.col("is_web_visible")),
    ).withColumn("inserted", F.lit(False))
    top = current.agg(F.max("accession_id")).first()[0] or 0
    new = staged.where(F.col("accession_id") < 0).join(fetched, "response_id")
    numbered = dv.number_rows(new, ["fetched_at", "response_id", "row_order"], "_seq")
    inserted = numbered.withColumn("accession_id", (F.lit(top) + F.col("_seq")).cast("int")).withColumn(
        "inserted", F.lit(True)
    )
    cols = ["accession_id", "accession_number", "is_web_visible", "inserted"]
    result = current.select(*cols).unionByName(inserted.select(*cols))
    version, path = storage.new_version_path(spark, "accession", source_dir)
    out = storage.write_table(result, f"{path}/{ACCESSION}")
    storage.publish(spark, "accession", source_dir, version, path)
    return out


def dataview_extract_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage every dataview; report per dataview what was parsed, staged and set aside.

    Responses not parsed before are parsed and typed, then each
    supported dataview is keyed and appended to its staged table, with its
    set-aside rows written beside it. The report holds a few counts per
    dataview, gathered from aggregates of the written tables.
    """
    extracts = Extracts(spark, source_dir)
    names = [r.dataview for r in extracts.fields.select("dataview").distinct().orderBy("dataview").collect()]
    per_dataview = {r.dataview: r.n for r in extracts.responses.groupBy("dataview").agg(F.count(F.lit(1)).alias("n")).collect()}
    area = _staging(spark)
    report = []
    for name in names:
        parsed = extracts.rows("text", name).count()
        bad = src.first_unsupported(extracts.declared(name))
        if bad is not None:
            report.append((name, f"unsupported: {bad.name}", per_dataview.get(name, 0), parsed, 0, 0))
            continue
        staged = area.append(name, extracts.typed_keyed(name)).count()
        storage.write_table(extracts.rows("rejects", name), f"{area.path}/_set_aside/{name}")
        report.append((name, "staged", per_dataview.get(name, 0), parsed, staged, parsed - staged))
    schema = "dataview string, status string, responses bigint, rows_parsed bigint, rows_staged bigint, rows_rejected bigint"
    return spark.createDataFrame(report, schema)


def accession_stock_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per current accession its lots, quantity on hand and latest viability test.

    Lots without a current accession and tests without a current lot are written to a side table.
    """
    extracts = Extracts(spark, source_dir)
    current = [storage.materialize(extracts.current(name), "current_rows") for name in STAGED_DATAVIEWS]
    report, orphans = dv.accession_stock_report(*current)
    version, path = storage.new_version_path(spark, "accession_stock", source_dir)
    out = storage.write_table(report, f"{path}/report")
    storage.write_table(orphans, f"{path}/orphans")
    storage.publish(spark, "accession_stock", source_dir, version, path)
    return out


def trial_viability_save(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record what the trials found about the stored lots as new viability tests, with ids above the existing ones.

    The records are also written as responses of the viability dataview, in a folder that every
    dataview job takes as its source.
    """
    extracts = Extracts(spark, source_dir)
    key = extracts.key(VIABILITY)
    current = dv.current_rows(extracts.typed(VIABILITY, purged=True), extracts.last_fetched(), key)
    top = max(current.agg(F.max(key)).first()[0] or 0, 0)
    numbered = dv.number_rows(viability_tests(trial_snapshot(spark, source_dir)), ["test_id", "inventory_id"], "_seq")
    version, path = storage.new_version_path(spark, "trial_viability", source_dir)
    records = storage.write_table(numbered.withColumn(key, F.lit(top).cast("long") + F.col("_seq")), f"{path}/records")
    last = extracts.last_fetched().agg(F.max("response_id")).first()[0] or 0
    storage.write_table(
        src.write_responses(records, "_seq", extracts.declared(VIABILITY), VIABILITY, last), f"{path}/dataview_response.parquet"
    )
    storage.write_table(extracts.fields, f"{path}/dataview_field.parquet")
    storage.publish(spark, "trial_viability", source_dir, version, path)
    return records.select(key, "test_id", "inventory_id", "tested_date", "seeds_tested", "percent_viable")


# A quantity beyond the 29 integer digits of the column is NULL, as in the stock report.
STAGED_SQL = """
SELECT a.accession_id, a.taxonomy_name, count(i.inventory_id) AS lots, try_sum(i.quantity_on_hand) AS quantity
FROM get_accession a JOIN get_inventory i ON i.accession_id = a.accession_id
WHERE i.site_id = :site AND i.is_available = :available
GROUP BY a.accession_id, a.taxonomy_name
"""


def staged_sql(spark: SparkSession, source_dir: str, sql: str = STAGED_SQL, args: dict | None = None) -> DataFrame:
    """Stage the accession and inventory extracts, then run parameterised SQL across them."""
    area, extracts = _staging(spark), Extracts(spark, source_dir)
    for name in (ACCESSION, INVENTORY):
        area.append(name, extracts.typed_keyed(name))
    return spark.sql(sql, args=args if args is not None else {"site": 2, "available": True})
