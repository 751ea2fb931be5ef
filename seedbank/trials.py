"""The trial data model: table names, declared schemas, keys and row rules."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

TEST = "germ_test"
MOISTURE = "germ_moisture"
SUBSTRATE = "germ_substrate"
LIGHT = "germ_light"
TREATMENT = "germ_treatment"
INVENTORY = "germ_inventory"
TRANSFER = "germ_transfer"
COUNT = "germ_count"

VOCABULARIES = (MOISTURE, SUBSTRATE, LIGHT)
TRIAL_TABLES = (TEST, MOISTURE, SUBSTRATE, LIGHT, TREATMENT, INVENTORY, TRANSFER, COUNT)

_VOCABULARY_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("description", T.StringType())]
)

# Declared column types of every trial table; ids are 64-bit.
SCHEMAS: dict[str, T.StructType] = {
    TEST: T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("description", T.StringType()),
            T.StructField("start_date", T.DateType()),
        ]
    ),
    MOISTURE: _VOCABULARY_SCHEMA,
    SUBSTRATE: _VOCABULARY_SCHEMA,
    LIGHT: _VOCABULARY_SCHEMA,
    TREATMENT: T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("test_id", T.LongType()),
            T.StructField("control", T.BooleanType()),
            T.StructField("start_day", T.IntegerType()),
            T.StructField("moisture", T.StringType()),
            T.StructField("substrate", T.StringType()),
            T.StructField("day_length", T.IntegerType()),
            T.StructField("day_light", T.StringType()),
            T.StructField("day_temp", T.IntegerType()),
            T.StructField("night_temp", T.IntegerType()),
            T.StructField("description", T.StringType()),
        ]
    ),
    INVENTORY: T.StructType(
        [
            T.StructField("inventory_id", T.LongType()),
            T.StructField("treatment_id", T.LongType()),
            T.StructField("seed_number", T.IntegerType()),
        ]
    ),
    TRANSFER: T.StructType(
        [
            T.StructField("test_id", T.LongType()),
            T.StructField("source_id", T.LongType()),
            T.StructField("target_id", T.LongType()),
            T.StructField("seed_number", T.IntegerType()),
        ]
    ),
    COUNT: T.StructType(
        [
            T.StructField("treatment_id", T.LongType()),
            T.StructField("count_day", T.IntegerType()),
            T.StructField("germinated", T.IntegerType()),
            T.StructField("discarded", T.IntegerType()),
        ]
    ),
}

# Values that a column takes when the source does not carry the column at all.
# An explicit NULL in the source stays NULL.
DEFAULTS: dict[str, dict[str, object]] = {
    TREATMENT: {"control": False, "day_length": 24},
    INVENTORY: {"seed_number": 0},
    TRANSFER: {"seed_number": 0},
    COUNT: {"germinated": 0, "discarded": 0},
}

# Primary keys.
KEYS: dict[str, tuple[str, ...]] = {
    TEST: ("id",),
    MOISTURE: ("name",),
    SUBSTRATE: ("name",),
    LIGHT: ("name",),
    TREATMENT: ("id",),
    INVENTORY: ("inventory_id", "treatment_id"),
    TRANSFER: ("source_id", "target_id"),
    COUNT: ("treatment_id", "count_day"),
}

# Columns that may not be NULL.
REQUIRED: dict[str, tuple[str, ...]] = {
    TEST: ("id",),
    MOISTURE: ("name",),
    SUBSTRATE: ("name",),
    LIGHT: ("name",),
    TREATMENT: (
        "id",
        "test_id",
        "control",
        "start_day",
        "moisture",
        "substrate",
        "day_length",
        "day_light",
        "day_temp",
    ),
    INVENTORY: ("inventory_id", "treatment_id", "seed_number"),
    TRANSFER: ("test_id", "source_id", "target_id", "seed_number"),
    COUNT: ("treatment_id", "count_day", "germinated", "discarded"),
}

# Columns that must not be negative.
NON_NEGATIVE: dict[str, tuple[str, ...]] = {
    TREATMENT: ("start_day",),
    INVENTORY: ("seed_number",),
    TRANSFER: ("seed_number",),
    COUNT: ("germinated",),
}

# Tables with a free-text description that must not be empty or blank.
DESCRIBED = (TEST, MOISTURE, SUBSTRATE, LIGHT, TREATMENT)

# Treatment columns that name a vocabulary entry.
VOCABULARY_REFERENCES = (("moisture", MOISTURE), ("substrate", SUBSTRATE), ("day_light", LIGHT))


@dataclass(frozen=True)
class Trials:
    """The eight trial tables as DataFrames."""

    test: DataFrame
    moisture: DataFrame
    substrate: DataFrame
    light: DataFrame
    treatment: DataFrame
    inventory: DataFrame
    transfer: DataFrame
    counts: DataFrame

    _BY_TABLE = {
        TEST: "test",
        MOISTURE: "moisture",
        SUBSTRATE: "substrate",
        LIGHT: "light",
        TREATMENT: "treatment",
        INVENTORY: "inventory",
        TRANSFER: "transfer",
        COUNT: "counts",
    }

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Trials":
        return cls(**{attr: tables[name] for name, attr in cls._BY_TABLE.items()})

    def table(self, name: str) -> DataFrame:
        return getattr(self, self._BY_TABLE[name])

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, attr) for name, attr in self._BY_TABLE.items()}

    def with_tables(self, **changes: DataFrame) -> "Trials":
        return replace(self, **changes)

    def for_test(self, test_id: int | None) -> "Trials":
        """Narrow the bundle to one test; ``None`` keeps every test."""
        if test_id is None:
            return self
        treatment = self.treatment.where(self.treatment.test_id == test_id)
        ids = treatment.select("id")
        return self.with_tables(
            test=self.test.where(self.test.id == test_id),
            treatment=treatment,
            inventory=self.inventory.join(ids.withColumnRenamed("id", "treatment_id"), "treatment_id", "left_semi"),
            transfer=self.transfer.where(self.transfer.test_id == test_id),
            counts=self.counts.join(ids.withColumnRenamed("id", "treatment_id"), "treatment_id", "left_semi"),
        )


    def for_tests(self, tests: DataFrame) -> "Trials":
        """Narrow the bundle to the tests listed in ``tests`` (a test_id column), by semi joins."""
        treatment = self.treatment.join(tests.select("test_id"), "test_id", "left_semi")
        ids = treatment.select(treatment.id.alias("treatment_id"))
        return self.with_tables(
            test=self.test.join(tests.select(tests.test_id.alias("id")), "id", "left_semi"),
            treatment=treatment,
            inventory=self.inventory.join(ids, "treatment_id", "left_semi"),
            transfer=self.transfer.join(tests.select("test_id"), "test_id", "left_semi"),
            counts=self.counts.join(ids, "treatment_id", "left_semi"),
        )


TRIAL_FIELDS = [f.name for f in fields(Trials)]
