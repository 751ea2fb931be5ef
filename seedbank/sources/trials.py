"""Typed readers for the trial tables.

A table is read with its own file schema, then projected onto the declared
schema in one ``select``: present columns are cast (ids widen to ``bigint``),
absent columns take their declared default, or NULL where there is none.
An explicit NULL in the data stays NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedbank.trials import DEFAULTS, SCHEMAS, TRIAL_TABLES, Trials


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one parquet table of ``source_dir`` as it is stored."""
    return spark.read.parquet(table_path(source_dir, name))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared schema of trial table ``name``."""
    present = set(df.columns)
    defaults = DEFAULTS.get(name, {})
    cols = []
    for field in SCHEMAS[name].fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_raw_trials(spark: SparkSession, source_dir: str) -> Trials:
    """The eight trial tables as delivered, typed but not cleaned."""
    return Trials.from_tables({name: conform(read_table(spark, source_dir, name), name) for name in TRIAL_TABLES})
