"""The count feed as a Structured Streaming job.

Submissions arrive in ``count_feed``. Each is judged, in received_at order
(ties: feed_id) or in the order its file arrived, against the stored counts plus
those admitted before it:

1. ``unknown_treatment`` – no treatment has its treatment_id;
2. ``invalid_value`` – germinated or discarded is NULL, or germinated is negative;
3. ignored when its count key is already held with equal values, and
   ``duplicate_key`` when it is held with other values;
4. ``overcount`` – with it added, some treatment of its test has negative
   available seeds as of its count day;
5. otherwise admitted.

Rules 1-3 need no order and run as joins. Only rule 4 is sequential, because
an admitted count lowers balances for later submissions. Two facts keep that
sequential part small. Admitted counts only ever lower balances, so if a
submission is refused for overcount, any later one for the same key with at
least as many seeds is refused too; per key, only submissions that lower the
smallest seed count seen so far can be the first admitted (the candidates).
And the first admitted submission of a key settles every later one. So the
in-order replay runs per test over candidates only: at most one per key and
distinct value, however often a count is re-sent. The replay is a Python
function over the test's balance per treatment and day; everything else stays
in Spark. Submissions that are no candidates follow from the one admitted before them.

Each micro-batch is processed by ``foreachBatch``, which reads the trials that the
batch touches. Admitted counts, rejected submissions and ignored ones are three
tables, written under ``batch_id=<n>`` with overwrite, so a replayed batch replaces
its own output, and a batch reads only the output of earlier batches: after a
restart from the checkpoint, no submission is lost or counted twice. A feed_id seen
in an earlier batch is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seedbank import storage
from seedbank.operators import ledger
from seedbank.operators.balances import Balances
from seedbank.operators.changes import trial_buckets
from seedbank.trials import Trials

FEED_SCHEMA = (
    "feed_id long, treatment_id long, count_day int, germinated int, discarded int, observer string, "
    "received_at timestamp"
)

DELIVERY_SCHEMA = "file_id long, feed_id long, arrived_at timestamp"

ADMITTED = "admitted"
IGNORED = "ignored"
STORED = "stored"

_VALUES = ["feed_id", "treatment_id", "count_day", "germinated", "discarded"]


def _values(column: pa.ChunkedArray) -> list:
    """A column as a list, by way of numpy: many times faster than value by value."""
    if not (column.null_count and pa.types.is_integer(column.type)):
        return column.to_numpy().tolist()
    values = column.fill_null(0).to_numpy().astype(object)
    values[column.is_null().to_numpy()] = None
    return values.tolist()


def rows(table: pa.Table, columns: list[str]) -> Iterable[tuple]:
    return zip(*(_values(table.column(c)) for c in columns), strict=True)


def of_tests(table: pa.Table, test: str, columns: list[str]) -> Callable[[int], np.ndarray]:
    """Finds the rows of a test, given its id, as an array of these whole-number ``columns``."""
    table = table.sort_by(test)
    tests = table.column(test).to_numpy()
    values = np.column_stack([table.column(c).to_numpy().astype(np.int64) for c in columns])
    return lambda wanted: values[slice(*np.searchsorted(tests, [wanted, wanted + 1]))]


def _replayer(order: list[str], returned: list[str]):
    """Decides the candidates of a bucket of tests one after the other in this ``order``."""

    def replay(candidates: pa.Table, base: pa.Table) -> pa.Table:
        candidates = candidates.sort_by([(c, "ascending") for c in ("test_id", *order)])
        booked = of_tests(base, "base_test", ["tid", "day", "amount", "flow_rows"])
        columns = ["test_id", "treatment_id", "start_day", "count_day", "germinated", "discarded"]
        out = []
        for test, own in groupby(rows(candidates, columns), itemgetter(0)):
            own, before = list(own), booked(test)
            treatments, starts, days = np.array([r[1:4] for r in own], np.int64).T
            days = np.concatenate([before[:, 1], days, np.maximum(starts, days)])
            balances = Balances(np.concatenate([before[:, 0], treatments]), days, before)
            held: dict[tuple[int, int], tuple[int, int]] = {}
            for _, treatment, start, day, *values in own:
                there = held.get((treatment, day))
                if there is not None:
                    out.append(IGNORED if there == (*values,) else "duplicate_key")
                elif balances.count(treatment, start, day, values[0]):
                    held[treatment, day] = (*values,)
                    out.append(ADMITTED)
                else:
                    out.append("overcount")
        return candidates.append_column("decision", pa.array(out, pa.string())).select(returned)

    return replay


def bookings(t: Trials, stored: DataFrame) -> DataFrame:
    """What changes a treatment's balance on a day: its lots and transfers, each a flow booking, and ``stored`` counts."""
    amount = F.when(F.col("kind") == ledger.MOVED_OUT, -F.col("amount")).otherwise(F.col("amount"))
    flows = ledger.ledger(t).where(F.col("kind").isin(*ledger.FLOW_KINDS)).select(
        F.col("test_id").alias("base_test"), F.col("id").alias("tid"), F.col("effective_day").alias("day"), amount.alias("amount"), F.lit(1).alias("flow_rows")
    )
    counts = stored.select(
        F.col("test_id").alias("base_test"), F.col("treatment_id").alias("tid"), F.greatest("start_day", "count_day").alias("day"),
        (-F.col("germinated")).cast("bigint").alias("amount"), F.lit(0).alias("flow_rows"),
    )
    return flows.unionByName(counts).fillna(0, ["amount"])


RECEIVED = ("received_at", "feed_id")
ARRIVED = ("arrived_at", "file_id", "received_at", "feed_id")


def settle(t: Trials, submissions: DataFrame, order: tuple[str, ...] = RECEIVED, times: DataFrame | None = None, keep_stored: bool = False) -> DataFrame:
    """Each submission once, with its ``test_id``, ``start_day`` and ``decision``; NULL where only a replay can tell.

    ``candidate`` marks those left open that can be the first admitted of their key: they have fewer seeds than
    all before them. ``followed`` tells whether others of the key come later in this ``order``, whose last
    column is feed_id. ``times`` lists when (an array, in the unit of received_at) other changes to a test may
    have raised its balances; then only submissions between two such times are compared.

    Submissions meet their treatment in a join. Stored counts come along as rows, so that all of a count key are
    neighbours there: nothing is shuffled again to find stored values, copies or candidates. The join looks up the
    treatments of a partition in memory, so submissions are sorted only once, by count key.

    With ``keep_stored``, the stored counts of known treatments are returned too, with the decision ``stored``.
    """
    treatments = t.treatment.select(F.col("id").alias("treatment_id"), "test_id", "start_day")
    if times is not None:
        treatments = treatments.join(times, "test_id", "left")
    stored = t.counts.select("treatment_id", "count_day", "germinated", "discarded", F.lit(True).alias("_stored"))
    met = submissions.withColumn("_stored", F.lit(False)).unionByName(stored, allowMissingColumns=True).join(treatments.hint("shuffle_hash"), "treatment_id", "left")
    since = []
    if times is not None:
        since = ["_since"]  # rises with received_at, so both windows below read the same sorted rows
        met = met.withColumn("_since", F.coalesce(F.size(F.filter("times", lambda x: x <= F.col("received_at"))), F.lit(0))).drop("times")
    # Stored counts have no time and no feed_id, so they come first.
    of_key = Window.partitionBy("treatment_id", "count_day").orderBy(*since, *order)
    earlier = of_key.rowsBetween(Window.unboundedPreceding, -1)
    of_run = Window.partitionBy("treatment_id", "count_day", *since).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    valid_value = F.col("germinated").isNotNull() & (F.col("germinated") >= 0) & F.col("discarded").isNotNull()
    seeds = F.when(valid_value & ~F.col("_stored"), F.col("germinated"))
    known = met.withColumns({
        "_g": F.max(F.when(F.col("_stored"), F.col("germinated"))).over(earlier),
        "_d": F.max(F.when(F.col("_stored"), F.col("discarded"))).over(earlier),
        "_copy": F.coalesce(F.lag("feed_id").over(of_key) == F.col("feed_id"), F.lit(False)),
        "followed": F.lead("feed_id").over(of_key).isNotNull(),
        "_lowest": F.min(seeds).over(of_run),
    })
    wanted = ~F.col("_stored") & ~F.col("_copy")
    if keep_stored:
        wanted |= F.col("_stored") & F.col("test_id").isNotNull()
    return known.where(wanted).withColumn(
        "decision",
        F.when(F.col("_stored"), F.lit(STORED))
        .when(F.col("test_id").isNull(), F.lit("unknown_treatment"))
        .when(~valid_value, F.lit("invalid_value"))
        .when((F.col("_g") == F.col("germinated")) & (F.col("_d") == F.col("discarded")), F.lit(IGNORED))
        .when(F.col("_g").isNotNull(), F.lit("duplicate_key")),
    ).withColumn(
        "candidate", F.col("decision").isNull() & (F.col("_lowest").isNull() | (F.col("germinated") < F.col("_lowest")))
    ).drop("_g", "_d", "_copy", "_stored", "_lowest", *since)


def split_stored(settled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Submissions, and the stored counts that ``settle`` kept among them."""
    stored = F.coalesce(F.col("decision") == STORED, F.lit(False))
    return settled.where(~stored), settled.where(stored)


def resolve(staged: DataFrame, replayed: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """All submissions that ``settle`` staged with their decision, given the ``replayed`` candidates with theirs.

    An open submission that is no candidate follows from the admitted one of its key, if that came before it.
    """
    key = ["treatment_id", "count_day"]
    arrived = F.struct(*order)
    first = replayed.where((F.col("decision") == ADMITTED) & F.col("followed")).select(
        *key, F.struct("germinated", "discarded", arrived.alias("arrived")).alias("_first")
    )
    same = (F.col("germinated") == F.col("_first.germinated")) & (F.col("discarded") == F.col("_first.discarded"))
    rest = staged.where(F.col("decision").isNull() & ~F.col("candidate")).join(first.hint("merge"), key, "left").withColumn(
        "decision",
        F.when(F.col("_first.arrived") < arrived, F.when(same, F.lit(IGNORED)).otherwise(F.lit("duplicate_key"))).otherwise(F.lit("overcount")),
    )
    cols = [*_VALUES, "decision", *(c for c in order if c != "feed_id")]
    parts = [staged.where(F.col("decision").isNotNull()), replayed, storage.materialize(rest.select(*cols), "later-counts")]
    return reduce(DataFrame.unionByName, [part.select(*cols) for part in parts])


def judge(t: Trials, submissions: DataFrame, order: tuple[str, ...] = RECEIVED) -> DataFrame:
    """Decide every submission against the counts of ``t``, in this ``order``.

    Returns feed_id, treatment_id, count_day, germinated, discarded, decision
    (admitted, ignored or a rejection reason) and the other columns of ``order``.
    """
    extra = [c for c in order if c not in _VALUES]
    # Texts such as the observer's name stay behind.
    settled = storage.materialize(settle(t, submissions.select(*_VALUES, *extra), order, keep_stored=True), "settled-counts")
    staged, stored = split_stored(settled)
    chances = staged.where("candidate").select("test_id", "start_day", *_VALUES, *extra, "followed")
    # Whole tests are bucketed so that one grouped-map call handles many tests.
    candidates, buckets = trial_buckets(chances, "test_id", rows=chances.count())
    base = bookings(t, stored).withColumn("_bucket", F.pmod(F.xxhash64("base_test"), F.lit(buckets)))
    decided = staged.select(*_VALUES, *extra, "followed", "decision")
    replay = _replayer(list(order), decided.columns)
    replayed = candidates.groupBy("_bucket").cogroup(base.groupBy("_bucket")).applyInArrow(replay, decided.schema)
    return resolve(staged, storage.materialize(replayed, "replayed-counts"), order)


class CountStream:
    """State of one count stream: admitted, rejected and ignored submissions per micro-batch, and the live status.

    With ``feed``, the stream brings files' lists of messages (file_id, feed_id, arrived_at), whose
    contents are in that table, and submissions are judged in the order the files arrived.
    """

    def __init__(self, spark: SparkSession, snapshot: Trials, state_dir: str, feed: DataFrame | None = None):
        self.spark = spark
        self.snapshot = snapshot
        self.state_dir = state_dir.rstrip("/")
        self.feed = feed
        self.order = ARRIVED if feed is not None else RECEIVED

    def _table(self, name: str, before: int = 2**62) -> DataFrame | None:
        """What batches before this one wrote to the table; None if there is nothing yet."""
        path = f"{self.state_dir}/{name}"
        if not storage.exists(self.spark, f"{path}/batch_id=*"):
            return None
        return self.spark.read.parquet(path).where(F.col("batch_id") < before)

    def _write(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        path = f"{self.state_dir}/{name}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _submissions(self, batch: DataFrame) -> DataFrame:
        """The messages of a batch; one that several files list comes with the first of them."""
        if self.feed is None:
            return batch.drop("observer")
        first = batch.groupBy("feed_id").agg(F.min(F.struct("arrived_at", "file_id")).alias("file"))
        return storage.materialize(self.feed.drop("observer").join(first.select("feed_id", "file.*").hint("merge"), "feed_id"), "count-batch")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        for name in ("counts", "quarantine", "ignored"):
            earlier = self._table(name, batch_id)
            if earlier is not None:
                batch = batch.join(earlier.select("feed_id"), "feed_id", "left_anti")
        batch = self._submissions(batch)
        treatments = self.snapshot.treatment.select(F.col("id").alias("treatment_id"), "test_id")
        touched = storage.materialize(
            treatments.join(batch.select("treatment_id").distinct(), "treatment_id", "left_semi").select("test_id").distinct(), "touched-tests"
        )
        counts, admitted = self.snapshot.counts, self._table("counts", batch_id)
        if admitted is not None:
            counts = counts.unionByName(admitted.select(*counts.columns))
        state = self.snapshot.with_tables(counts=counts).for_tests(touched)
        # Balances read these tables many times, so they are narrowed to the touched tests and the columns read once.
        state = state.with_tables(treatment=state.treatment.select("id", "test_id", "start_day"))
        state = state.with_tables(**{
            name: storage.materialize(getattr(state, name), f"touched-{name}") for name in ("treatment", "inventory", "transfer", "counts")
        })
        decided = judge(state, batch, self.order)
        extra = [c for c in self.order if c not in RECEIVED]
        key = ["feed_id", "treatment_id", "count_day"]
        new = self._write(decided.where(F.col("decision") == ADMITTED).select(*key, "germinated", "discarded", *extra), "counts", batch_id)
        refused = decided.where(~F.col("decision").isin(ADMITTED, IGNORED))
        self._write(refused.select(*key, F.col("decision").alias("reason"), *extra), "quarantine", batch_id)
        self._write(decided.where(F.col("decision") == IGNORED).select(*key, *extra), "ignored", batch_id)
        after = state.with_tables(counts=state.counts.unionByName(new.select(*state.counts.columns)))
        self._write(ledger.seed_status(after), "status", batch_id)

    def run(self, path: str, max_files_per_trigger: int | None = None) -> None:
        """Process everything available at ``path``, then stop."""
        reader = self.spark.readStream.schema(FEED_SCHEMA if self.feed is None else DELIVERY_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (
            reader.parquet(path)
            .writeStream.foreachBatch(lambda df, batch_id: self.process(df, batch_id))
            .option("checkpointLocation", f"{self.state_dir}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def decisions(self) -> DataFrame:
        """Every submission judged so far: ``decision`` is admitted, ignored or the reason for its rejection."""
        columns = ["feed_id", *(["file_id"] if self.feed is not None else []), "batch_id"]
        named = {"counts": F.lit(ADMITTED), "quarantine": F.col("reason"), "ignored": F.lit(IGNORED)}
        tables = [self._outcomes(name).select(*columns, decision.alias("decision")) for name, decision in named.items()]
        return reduce(DataFrame.unionByName, tables)

    def _outcomes(self, name: str) -> DataFrame:
        found = self._table(name)
        if found is None:
            raise ValueError("the stream has had no input yet")
        return found

    def admitted(self) -> DataFrame:
        return self._outcomes("counts").select("feed_id", "treatment_id", "count_day", "germinated", "discarded")

    def quarantine(self) -> DataFrame:
        return self._outcomes("quarantine").select("feed_id", "treatment_id", "count_day", "reason")

    def status(self) -> DataFrame:
        """The balances after all processed batches: each trial's from the last batch that touched it."""
        start = ledger.seed_status(self.snapshot)
        written = self._table("status")
        if written is None:
            return start
        last = written.groupBy("test_id").agg(F.max("batch_id").alias("batch_id"))
        return start.join(last, "test_id", "left_anti").unionByName(written.join(last, ["test_id", "batch_id"], "left_semi").select(*start.columns))


__all__ = ["CountStream", "bookings", "judge", "of_tests", "resolve", "rows", "settle", "split_stored"]
