"""Curation of staged dataview extracts: keys, staging, current rows, search and write-back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seedbank import storage
from seedbank.sources.dataviews import Field, key_columns


def apply_key_metadata(rows: DataFrame, fields: list[Field]) -> DataFrame:
    """Make the flagged key column the non-null, unique key of each response.

    Several flagged columns form one composite key. With a single ``Int32`` key,
    rows without a key get provisional ids -1, -2, ... in row order within their
    response; a response in which two rows share a key is refused whole. The key
    is recorded in the column metadata. Adds a ``provisional`` column.
    """
    keys = key_columns(fields)
    single_int = len(keys) == 1 and next(f for f in fields if f.name == keys[0]).declared_type == "Int32"
    key_present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    clashing = (
        rows.where(key_present)
        .groupBy("response_id", *keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("response_id")
        .distinct()
    )
    ok = rows.join(clashing, "response_id", "left_anti")
    if single_int:
        k = keys[0]
        # Numbering is per response; one response is one fetched page.
        missing = Window.partitionBy("response_id", F.col(k).isNull()).orderBy("row_order")
        ok = ok.withColumn("provisional", F.col(k).isNull()).withColumn(
            k, F.when(F.col(k).isNull(), -F.row_number().over(missing)).otherwise(F.col(k)).cast("int")
        )
    else:
        ok = ok.where(key_present).withColumn("provisional", F.lit(False))
    for k in keys:
        ok = ok.withMetadata(k, {"is_primary_key": True})
    return ok


class StagingArea:
    """Named tables staged for SQL, kept as parquet under one directory.

    Appends match columns by name and fail on a schema mismatch. A table exists
    as soon as it is first appended to, even with no rows, and is registered as
    a temporary view under its name.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def append(self, name: str, df: DataFrame) -> DataFrame:
        if storage.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
            current = self.table(name)
            have = {(f.name, f.dataType) for f in current.schema.fields}
            new = {(f.name, f.dataType) for f in df.schema.fields}
            if have != new:
                raise ValueError(f"schema of {name} does not match the staged table")
            df = df.select(*current.columns)
        df.write.mode("append").parquet(f"{self.path}/{name}")
        staged = self.table(name)
        staged.createOrReplaceTempView(name)
        return staged


def current_rows(typed: DataFrame, responses: DataFrame, key: str) -> DataFrame:
    """The current row per non-null key: from the latest fetch (ties: larger response_id, then row_order).

    A ``max_by`` aggregate, so repeated fetches of one key are combined map-side.
    """
    fetched = responses.select("response_id", "fetched_at")
    rows = typed.where(F.col(key).isNotNull()).join(fetched, "response_id")
    return rows.groupBy(key).agg(
        F.max_by(F.struct(*[c for c in typed.columns if c != key]), F.struct("fetched_at", "response_id", "row_order"))
        .alias("_row")
    ).select(key, "_row.*")


def dataview_scan(df: DataFrame, params: dict[str, object]) -> DataFrame:
    """Rows whose columns take one of the listed values: IN within a parameter, AND across parameters.

    A scalar parameter is a one-item list. ``isin`` reaches the Parquet scan as a
    pushed filter.
    """
    cond = F.lit(True)
    for column, values in params.items():
        listed = list(values) if isinstance(values, (list, tuple, set)) else [values]
        cond = cond & F.col(column).isin(listed)
    return df.where(cond)


def number_rows(df: DataFrame, order_by: list[str], name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in the order of ``order_by`` without a single-partition window.

    Rows are range partitioned on the order and numbered within each partition;
    each partition is then offset by the sizes of the partitions before it (a
    small table with one row per partition).
    """
    spark = df.sparkSession
    parts = max(1, spark.sparkContext.defaultParallelism)
    path = storage.scratch_path(spark, "numbered")
    df.repartitionByRange(parts, *order_by).withColumn("_part", F.spark_partition_id()).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_part").orderBy(*order_by))
    ).write.parquet(path)
    numbered = spark.read.parquet(path)
    offsets = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0)).alias("_off")
    )
    return numbered.join(offsets, "_part").withColumn(name, (F.col("_off") + F.col("_rn")).cast("int")).drop(
        "_part", "_rn", "_off"
    )


def dataview_page(df: DataFrame, order_by: str, offset: int = 0, limit: int = 0) -> DataFrame:
    """One page of ``df`` ordered by a unique key, with 1-based ``position``; ``limit=0`` means all rows."""
    if limit == 0:
        return number_rows(df, [order_by]).where(F.col("position") > offset)
    page = df.orderBy(order_by).offset(offset).limit(limit)
    # The page holds at most ``limit`` rows, so numbering it in one window is cheap.
    return page.withColumn("position", (F.lit(offset) + F.row_number().over(Window.orderBy(order_by))).cast("int"))


def lookup_table_stats(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows, distinct keys and key range of each table; ``tables`` maps name to (rows, key column)."""
    return reduce(
        DataFrame.unionByName,
        [
            df.agg(
                F.lit(name).alias("dataview"),
                F.count(F.lit(1)).alias("rows"),
                F.countDistinct(F.col(key)).alias("distinct_keys"),
                F.min(F.col(key).cast("bigint")).alias("min_key"),
                F.max(F.col(key).cast("bigint")).alias("max_key"),
            )
            for name, (df, key) in tables.items()
        ],
    )


def _tokens(c: Column, ignore_case: bool) -> Column:
    text = F.lower(c) if ignore_case else c
    return F.coalesce(F.filter(F.split(text, r"\s+"), lambda t: F.length(t) > 0), F.array().cast("array<string>"))


def keyword_search(
    df: DataFrame, query: str, columns: list[str], key: str, all_terms: bool = True, ignore_case: bool = True,
    offset: int = 0, limit: int = 0,
) -> DataFrame:
    """Distinct non-null ``key`` values of rows holding every (or any) term of ``query``.

    Terms and values are split at white space (and lower-cased unless
    ``ignore_case`` is False); a term matches a whole token of any listed
    column. With ``offset`` or ``limit`` the result is one page ordered by the key.
    """
    terms = [t for t in (query.lower() if ignore_case else query).split() if t]
    tokens = F.array_distinct(F.flatten(F.array(*[_tokens(F.col(c), ignore_case) for c in columns])))
    term_array = F.array(*[F.lit(t) for t in terms]).cast("array<string>")
    if all_terms:
        match = F.size(F.array_except(term_array, tokens)) == 0
    else:
        match = F.arrays_overlap(term_array, tokens)
    found = df.where(F.col(key).isNotNull() & match).select(key).distinct()
    if offset or limit:
        return dataview_page(found, key, offset, limit).drop("position")
    return found


_ROW = ["response_id", "fetched_at", "row_order"]


def keyword_lists(df: DataFrame, columns: list[str], key: str) -> DataFrame:
    """The rows that hold each token of ``columns``, case ignored: term, the row's place and its non-null ``key``.

    Rows are sorted by term over all files, so that a search reads only the parts of files
    that hold its terms. The list of a frequent term spreads over several files.
    """
    tokens = F.array_distinct(F.flatten(F.array(*[_tokens(F.col(c), True) for c in columns])))
    lists = df.where(F.col(key).isNotNull()).select(F.explode(tokens).alias("term"), *_ROW, key)
    return lists.repartitionByRange("term", *_ROW).sortWithinPartitions("term", *_ROW)


def search_lists(lists: DataFrame, query: str, all_terms: bool = True) -> DataFrame:
    """Rows of ``keyword_lists`` that hold every (or any) term of ``query``; a row can come once for each term.

    The rarest term's list is taken first and narrowed by the others.
    """
    terms = sorted(set(query.lower().split()))
    if not terms:
        raise ValueError("the query has no terms")
    wanted = lists.where(F.col("term").isin(terms))
    if not all_terms:
        return wanted
    sizes = {r.term: r["count"] for r in wanted.groupBy("term").count().collect()}
    rarest, *others = sorted(terms, key=lambda term: sizes.get(term, 0))
    found = lists.where(F.col("term") == rarest)
    for term in others:
        found = found.join(lists.where(F.col("term") == term), _ROW, "left_semi")
    return found


def resolve_unique_keys(df: DataFrame, natural: Column, key: str) -> DataFrame:
    """Resolve natural keys to surrogate ids: matched (one id) or ambiguous (several; smallest given)."""
    rows = df.where(F.col(key).isNotNull() & natural.isNotNull()).select(natural.alias("natural_key"), key)
    return rows.groupBy("natural_key").agg(
        F.countDistinct(key).alias("candidates"), F.min(key).alias(key)
    ).select(
        "natural_key",
        F.when(F.col("candidates") == 1, F.lit("matched")).otherwise(F.lit("ambiguous")).alias("status"),
        "candidates",
        key,
    )


def transfer_ownership(
    accession: DataFrame, inventory: DataFrame, viability: DataFrame, chosen: DataFrame, new_owner: int,
    include_descendants: bool = True,
) -> DataFrame:
    """Rows whose owner changes: dataview, key_value, old_owner (smallest non-null), new_owner.

    ``chosen`` has accession_id. With descendants, inventory rows of those
    accessions and viability rows of those inventory rows follow, through
    semi joins down the keys. Each step's keys are found once and read again by the next.
    """
    chosen = storage.materialize(chosen.select("accession_id").distinct(), "chosen-accessions")
    acc_keys = chosen.select(F.col("accession_id").cast("bigint").alias("key_value")).distinct()
    parts = [("get_accession", accession.select(F.col("accession_id").cast("bigint").alias("key_value"), "owned_by"),
              acc_keys)]
    if include_descendants:
        inv_rows = inventory.join(chosen.select("accession_id"), "accession_id", "left_semi")
        inv_keys = storage.materialize(inv_rows.where(F.col("inventory_id").isNotNull()).select(
            F.col("inventory_id").cast("bigint").alias("key_value")
        ).distinct(), "chosen-lots")
        via_rows = viability.join(inv_keys.select(F.col("key_value").cast("int").alias("inventory_id")),
                                  "inventory_id", "left_semi")
        via_keys = storage.materialize(via_rows.where(F.col("inventory_viability_id").isNotNull()).select(
            F.col("inventory_viability_id").cast("bigint").alias("key_value")
        ).distinct(), "chosen-tests")
        parts.append(("get_inventory",
                      inventory.select(F.col("inventory_id").cast("bigint").alias("key_value"), "owned_by"), inv_keys))
        parts.append(("get_viability_test",
                      viability.select(F.col("inventory_viability_id").cast("bigint").alias("key_value"), "owned_by"),
                      via_keys))
    out = []
    for name, rows, keys in parts:
        owners = rows.join(keys, "key_value", "left_semi").groupBy("key_value").agg(F.min("owned_by").alias("old_owner"))
        out.append(keys.join(owners, "key_value", "left").select(
            F.lit(name).alias("dataview"), "key_value", F.col("old_owner").cast("int").alias("old_owner"),
            F.lit(new_owner).cast("int").alias("new_owner"),
        ))
    return reduce(DataFrame.unionByName, out)


def reassign_owner(rows: DataFrame, key: str, changed: DataFrame, new_owner: int) -> DataFrame:
    """``rows`` with owned_by set to ``new_owner`` where the key is in ``changed`` (key_value)."""
    hit = changed.select(F.col("key_value").alias("_k"), F.lit(True).alias("_hit"))
    joined = rows.join(hit, F.col(key).cast("bigint") == F.col("_k"), "left")
    return joined.select(
        *[F.when(F.col("_hit"), F.lit(new_owner).cast("int")).otherwise(F.col(c)).alias(c) if c == "owned_by"
          else F.col(c) for c in rows.columns]
    )


def accession_stock_report(accessions: DataFrame, lots: DataFrame, tests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stock per accession from current rows, and the lots and tests that belong to none.

    Tests are summed per lot and lots per accession before each join, so no join multiplies rows.
    """
    by_lot = tests.groupBy("inventory_id").agg(
        F.count("*").alias("tests"),
        F.max(
            F.when(F.col("tested_date").isNotNull(), F.struct("tested_date", "inventory_viability_id", "percent_viable"))
        ).alias("latest"),
    )
    quantity = F.col("quantity_on_hand").cast("decimal(38,9)")
    by_accession = (
        lots.join(by_lot, "inventory_id", "left")
        .groupBy("accession_id")
        .agg(
            F.count("*").alias("lots"),
            F.count_if("is_available").alias("available_lots"),
            F.try_sum(quantity).alias("quantity"),
            F.coalesce(F.sum("tests"), F.lit(0)).alias("tests"),
            F.max("latest").alias("latest"),
        )
    )
    none = F.lit(0).cast("bigint")
    report = accessions.select("accession_id", "accession_number", "taxonomy_name").join(by_accession, "accession_id", "left").select(
        "accession_id",
        "accession_number",
        "taxonomy_name",
        *(F.coalesce(c, none).alias(c) for c in ("lots", "available_lots")),
        "quantity",
        F.coalesce("tests", none).alias("tests"),
        F.col("latest.tested_date").alias("last_tested"),
        F.col("latest.percent_viable").cast("double").alias("percent_viable"),
    )
    orphans = lots.join(accessions, "accession_id", "left_anti").select(F.lit("lot").alias("kind"), F.col("inventory_id").alias("id")).unionByName(
        tests.join(lots, "inventory_id", "left_anti").select(F.lit("test").alias("kind"), F.col("inventory_viability_id").alias("id"))
    )
    return report, orphans
