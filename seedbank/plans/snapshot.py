"""Clean the trial tables and publish them as one snapshot version.

Cleaning works on whole tables. Identical rows are collapsed (the extra copies
are counted as repeated). Each distinct row is then checked against the row
rules, the key rule and the reference rules, and the first rule it breaks is
recorded. Parents are settled before children: vocabularies and tests, then
treatments, then inventory, transfers and counts, so a child is kept only if
its parent was kept.

Every table is written once, partitioned by ``outcome`` (``kept`` or
``quarantined``), with the number of copies and the rule. The snapshot is
published after all eight tables are written; readers see either the previous
snapshot or the complete new one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seedbank import storage
from seedbank.sources.trials import read_raw_trials
from seedbank.trials import (
    COUNT,
    DESCRIBED,
    INVENTORY,
    KEYS,
    LIGHT,
    MOISTURE,
    NON_NEGATIVE,
    REQUIRED,
    SCHEMAS,
    SUBSTRATE,
    TEST,
    TRANSFER,
    TREATMENT,
    TRIAL_TABLES,
    VOCABULARIES,
    VOCABULARY_REFERENCES,
    Trials,
)

# Name under which snapshots are published; the suffix changes whenever the
# cleaning rules or the stored layout change, so older snapshots are not reused.
DATASET = "trials-v1"

# Rule codes recorded for quarantined rows, in the order they are tested.
RULE_NOT_NULL = "V1"
RULE_DUPLICATE_KEY = "V2"
RULE_MISSING_PARENT = "V3"
RULE_FOREIGN_TEST = "V4"
RULE_BLANK_TEXT = "V5"
RULE_NEGATIVE = "V6"
RULE_PHOTOPERIOD = "V7"


def is_blank(c: Column) -> Column:
    """Empty, or spaces only (U+0020). NULL, tabs and other white space pass."""
    return F.length(F.btrim(c, F.lit(" "))) == 0


def photoperiod_ok(day_length: Column, night_temp: Column) -> Column:
    """24 h of light with no night temperature, or 1-23 h with one."""
    return ((day_length == 24) & night_temp.isNull()) | (day_length.between(1, 23) & night_temp.isNotNull())


def row_rule(name: str) -> Column:
    checks: list[tuple[Column, str]] = [
        (reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED[name]]), RULE_NOT_NULL)
    ]
    if name in DESCRIBED:
        checks.append((is_blank(F.col("description")), RULE_BLANK_TEXT))
    if name in NON_NEGATIVE:
        checks.append((reduce(lambda a, b: a | b, [F.col(c) < 0 for c in NON_NEGATIVE[name]]), RULE_NEGATIVE))
    if name == TREATMENT:
        checks.append((~photoperiod_ok(F.col("day_length"), F.col("night_temp")), RULE_PHOTOPERIOD))
    return F.coalesce(*[F.when(cond, F.lit(rule)) for cond, rule in checks])


def _flag(df: DataFrame, parent: DataFrame, on: dict[str, str], flag: str) -> DataFrame:
    """Left-join a boolean ``flag`` that is true where the parent row exists.

    Parents are kept rows, whose key columns are unique, so the join cannot
    multiply child rows and needs no distinct step.
    """
    keys = parent.select(*[F.col(p).alias(c) for c, p in on.items()]).withColumn(flag, F.lit(True))
    return df.join(keys, list(on), "left")


def classify(df: DataFrame, name: str, parent_checks: list[tuple[DataFrame, dict[str, str], str]]) -> DataFrame:
    """Distinct rows of ``df`` with ``copies``, the first broken ``rule`` and ``outcome``.

    ``parent_checks`` lists (kept parent table, child column -> parent column, rule).
    """
    cols = list(SCHEMAS[name].fieldNames())
    # Rows are dealt and sorted by key once, in the order that the join with their treatments needs. Copies and
    # holders of the same key are then neighbours, and a task never holds a table of its rows in memory.
    key = sorted(KEYS[name], key=lambda c: c != "treatment_id")
    dealt = df.repartition("treatment_id" if "treatment_id" in key else F.col(key[0]))
    equal = Window.partitionBy(*key, *(c for c in cols if c not in key)).orderBy(key[0])
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = dealt.withColumns({"copies": F.count(F.lit(1)).over(whole), "_copy": F.row_number().over(equal)}).where("_copy = 1")
    keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    rows = rows.withColumn("_dup", keyed & (F.count(F.lit(1)).over(Window.partitionBy(*key)) > 1))
    rules = [row_rule(name), F.when(F.col("_dup"), F.lit(RULE_DUPLICATE_KEY))]
    flags = []
    for i, (parent, on, rule) in enumerate(parent_checks):
        flag = f"_parent{i}"
        rows = _flag(rows, parent, on, flag)
        flags.append(flag)
        rules.append(F.when(F.col(flag).isNull(), F.lit(rule)))
    return rows.select(
        *cols,
        "copies",
        F.coalesce(*rules).alias("rule"),
    ).withColumn("outcome", F.when(F.col("rule").isNull(), F.lit("kept")).otherwise(F.lit("quarantined")))


def kept(classified: DataFrame, name: str) -> DataFrame:
    """The clean rows of a stored table; tables written by a change hold no others."""
    if "outcome" not in classified.columns:
        return classified.select(*SCHEMAS[name].fieldNames())
    return classified.where(F.col("outcome") == "kept").select(*SCHEMAS[name].fieldNames())


def load_trials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the trial tables of ``source_dir``, publish a snapshot and return its load statistics.

    Columns: table_name, rows_read, rows_kept, rows_repeated, rows_quarantined.
    """
    raw = read_raw_trials(spark, source_dir)
    version, path = storage.new_version_path(spark, DATASET, source_dir)
    written: dict[str, DataFrame] = {}

    def settle(name: str, parent_checks) -> DataFrame:
        classified = classify(raw.table(name), name, parent_checks)
        written[name] = storage.write_table(classified, f"{path}/{name}", ["outcome"])
        return kept(written[name], name)

    # Tables of one generation do not depend on each other, so their jobs run
    # concurrently; the scheduler shares the cluster between them.
    def settle_all(jobs: dict[str, list]) -> dict[str, DataFrame]:
        with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
            futures = {name: pool.submit(settle, name, checks) for name, checks in jobs.items()}
            return {name: f.result() for name, f in futures.items()}

    first = settle_all({name: [] for name in (TEST, *VOCABULARIES)})
    tests = first[TEST]
    vocab = {name: first[name] for name in VOCABULARIES}
    treatments = settle(
        TREATMENT,
        [(tests, {"test_id": "id"}, RULE_MISSING_PARENT)]
        + [(vocab[table], {column: "name"}, RULE_MISSING_PARENT) for column, table in VOCABULARY_REFERENCES],
    )
    settle_all(
        {
            INVENTORY: [(treatments, {"treatment_id": "id"}, RULE_MISSING_PARENT)],
            COUNT: [(treatments, {"treatment_id": "id"}, RULE_MISSING_PARENT)],
            TRANSFER: [
                (treatments, {"source_id": "id", "test_id": "test_id"}, RULE_FOREIGN_TEST),
                (treatments, {"target_id": "id", "test_id": "test_id"}, RULE_FOREIGN_TEST),
            ],
        }
    )
    stats = reduce(
        DataFrame.unionByName,
        [
            written[name].agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows_read"),
                F.count(F.when(F.col("outcome") == "kept", 1)).alias("rows_kept"),
                F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("rows_repeated"),
                F.count(F.when(F.col("outcome") == "quarantined", 1)).alias("rows_quarantined"),
            )
            for name in TRIAL_TABLES
        ],
    )
    stats = storage.write_table(stats.coalesce(1), f"{path}/_load_stats")
    storage.publish(spark, DATASET, source_dir, version, path)
    return stats


def table_paths(spark: SparkSession, path: str) -> dict[str, str]:
    """Where the snapshot at ``path`` keeps each table: a change writes only the tables it changes."""
    if storage.exists(spark, f"{path}/_tables/_SUCCESS"):
        return {r.table_name: r.path for r in spark.read.parquet(f"{path}/_tables").collect()}
    return {name: f"{path}/{name}" for name in TRIAL_TABLES}


def read_snapshot(spark: SparkSession, path: str) -> Trials:
    return Trials.from_tables(
        {name: kept(spark.read.parquet(where), name) for name, where in table_paths(spark, path).items()}
    )


class StaleSnapshot(ValueError):
    """Changes were judged on a snapshot that another change has already replaced."""


def publish_changes(
    spark: SparkSession, dataset: str, source_dir: str, tables: dict[str, DataFrame], base: str | None = None
) -> tuple[str, dict[str, DataFrame]]:
    """Publish the snapshot that follows from changing some tables of the one at ``base``.

    ``tables`` has the changed trial tables, and any others to write beside them, such as decisions.
    The new version is a complete snapshot: its list of tables names the base's files for those
    left as they were. Given a ``base``, the version is its only successor, and changes judged on one
    that has a successor are refused. Without one, the version branches off the delivered snapshot.
    Returns the new snapshot's path, which every trial job takes as its source, and the tables written.
    """
    successor = f"{base}/_successor"
    if base and storage.exists(spark, successor):
        raise StaleSnapshot(f"{base} has been replaced; judge the changes on the newest snapshot")
    version, path = storage.new_version_path(spark, dataset, source_dir)
    written = {name: storage.write_table(df, f"{path}/{name}") for name, df in tables.items()}
    paths = table_paths(spark, base or snapshot_path(spark, source_dir))
    paths |= {name: f"{path}/{name}" for name in tables if name in TRIAL_TABLES}
    storage.write_table(spark.createDataFrame(list(paths.items()), "table_name string, path string").coalesce(1), f"{path}/_tables")
    if base and not storage.claim(spark, successor):
        raise StaleSnapshot(f"{base} was replaced while its changes were written")
    storage.publish(spark, dataset, source_dir, version, path)
    return path, written


def quarantined(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Quarantined rows of one table of the current snapshot, with their rule and copies."""
    path = snapshot_path(spark, source_dir)
    return spark.read.parquet(f"{path}/{name}").where(F.col("outcome") == "quarantined").drop("outcome")


def snapshot_path(spark: SparkSession, source_dir: str) -> str:
    """The delivered snapshot of a source folder; the path of a published snapshot stands for itself."""
    if storage.exists(spark, f"{source_dir}/_tables/_SUCCESS") or storage.exists(spark, f"{source_dir}/_load_stats/_SUCCESS"):
        return source_dir
    path = storage.latest(spark, DATASET, source_dir)
    if path is None:
        load_trials(spark, source_dir)
        path = storage.latest(spark, DATASET, source_dir)
    return path


def trial_snapshot(spark: SparkSession, source_dir: str) -> Trials:
    """The clean snapshot of ``source_dir``, loading it first if there is none.

    ``source_dir`` may also be the path of a snapshot that a change published.
    """
    return read_snapshot(spark, snapshot_path(spark, source_dir))


def highest_treatment_id(spark: SparkSession, source_dir: str) -> int:
    """The largest treatment id in any snapshot of ``source_dir``; 0 if none ever had a treatment.

    One aggregate over the id column of all published versions.
    """
    snapshot_path(spark, source_dir)
    tables = [f"{path}/{TREATMENT}" for path in storage.versions(spark, DATASET, source_dir)]
    return highest_id([kept(spark.read.parquet(p), TREATMENT) for p in tables])


def highest_delivered_id(spark: SparkSession, source_dir: str, table: str) -> int:
    """The largest id that a delivery of ``source_dir`` ever used in this table, in rows set aside too."""
    snapshot_path(spark, source_dir)
    return highest_id([spark.read.parquet(f"{path}/{table}") for path in storage.versions(spark, DATASET, source_dir)])


def highest_id(tables: list[DataFrame]) -> int:
    """The largest ``id`` in any of the tables; 0 if they are empty."""
    return reduce(DataFrame.unionByName, [t.select("id") for t in tables]).agg(F.max("id")).first()[0] or 0
