"""Lineage over the transfer graph.

Transfers are weighted directed edges between treatments. In clean data the
graph is acyclic because every edge moves seeds to a later start day, but the
operators here do not rely on that: paths never repeat a treatment, and
reachability keeps the fewest hops per pair, so cycles terminate.

Every graph walk is a loop of equi-joins between a frontier and the edge
table. Each round's frontier is written to a scratch table before the next
round, which keeps the query plan short and lets a lost executor recompute only
the current round.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedbank import storage
from seedbank.trials import Trials


def terminal_treatments(t: Trials) -> DataFrame:
    """Treatments that receive a transfer and send none: test_id, id."""
    targets = t.transfer.select("test_id", F.col("target_id").alias("id")).distinct()
    sources = t.transfer.select(F.col("source_id").alias("id"))
    return targets.join(sources, "id", "left_anti").select("test_id", "id")


def rounds(spark: SparkSession, first: DataFrame, step, purpose: str) -> DataFrame:
    """Run ``step`` from ``first`` until a round is empty; return all rounds.

    Each round is written under ``round=<n>`` of one scratch table, so the next
    round starts from files rather than from the whole plan so far.
    """
    path = storage.scratch_path(spark, purpose)
    frontier_df = first
    n = 0
    while True:
        frontier_df.write.mode("errorifexists").parquet(f"{path}/round={n}")
        frontier = spark.read.parquet(f"{path}/round={n}")
        if frontier.isEmpty():
            break
        n += 1
        frontier_df = step(frontier, spark.read.parquet(path), n)
    return spark.read.parquet(path).drop("round")


def lineage_paths(t: Trials) -> DataFrame:
    """Every path of two or more treatments that ends at a terminal treatment.

    Columns: test_id, terminal_id, head_id, path (origin first). Paths never
    repeat a treatment, so every suffix of a listed path is listed too.
    """
    edges = t.transfer.select("source_id", "target_id")
    terminals = terminal_treatments(t)
    first = terminals.join(edges, terminals.id == edges.target_id).select(
        "test_id",
        F.col("id").alias("terminal_id"),
        F.col("source_id").alias("head_id"),
        F.array("source_id", "target_id").alias("path"),
    )

    def step(frontier: DataFrame, _all: DataFrame, _n: int) -> DataFrame:
        return (
            frontier.join(edges, frontier.head_id == edges.target_id)
            .where(~F.array_contains("path", F.col("source_id")))
            .select("test_id", "terminal_id", F.col("source_id").alias("head_id"),
                    F.array_prepend("path", F.col("source_id")).alias("path"))
        )

    return rounds(t.transfer.sparkSession, first, step, "lineage-paths")


def _cyclic_tests(t: Trials) -> DataFrame:
    """Tests whose transfers form a cycle: test_id.

    A cycle has a transfer that does not lead to a later start day, so only tests with
    such a transfer are searched.
    """
    start = t.treatment.select("id", "start_day")
    backward = (
        t.transfer.join(start.toDF("source_id", "source_day"), "source_id")
        .join(start.toDF("target_id", "target_day"), "target_id")
        .where(F.coalesce(F.col("source_day") >= F.col("target_day"), F.lit(True)))
        .select("test_id").distinct()
    )
    edges = t.transfer.join(backward, "test_id", "left_semi").select(
        F.col("source_id").alias("src"), F.col("target_id").alias("dst")
    )
    core = _cyclic_core(t.transfer.sparkSession, edges.distinct())
    return t.transfer.join(core.select(F.col("src").alias("source_id")), "source_id", "left_semi").select("test_id").distinct()


def _ranked_steps(transfer: DataFrame) -> DataFrame:
    """Each treatment by its number of transfers from an origin: step, node, before, rank.

    Of the paths with as many transfers, ``before`` is the last but one treatment on the smallest,
    and ``rank`` orders the smallest paths of one step. A path is smaller if the path without its
    last treatment is, so ranks settle all ties and no path is carried along. Ranks come from the
    row order of sorted ranges, which needs no window over a trial. Transfers must have no cycle.
    """
    edges = transfer.select("source_id", "target_id")
    sources, targets = edges.select(F.col("source_id").alias("node")), edges.select(F.col("target_id").alias("node"))
    origins = sources.distinct().join(targets, "node", "left_anti").select(
        F.lit(0).alias("step"), "node", F.lit(None).cast("long").alias("before"), F.col("node").alias("rank")
    )

    def step(frontier: DataFrame, _all: DataFrame, n: int) -> DataFrame:
        reached = frontier.join(edges, frontier.node == edges.source_id).groupBy(F.col("target_id").alias("node")).agg(
            F.min(F.struct("rank", F.col("source_id").alias("before"))).alias("best")
        )
        return (
            reached.select("node", "best.*")
            .repartitionByRange("rank", "node")
            .sortWithinPartitions("rank", "node")
            .select(F.lit(n).alias("step"), "node", "before", F.monotonically_increasing_id().alias("rank"))
        )

    return rounds(transfer.sparkSession, origins, step, "ranked-steps")


# Steps that are traced back in one plan before the paths are written out.
_STEPS_PER_PLAN = 12


def _longest_without_cycles(t: Trials, transfer: DataFrame) -> DataFrame:
    """The longest path to each terminal treatment along ``transfer``, traced back from its end."""
    steps = _ranked_steps(transfer)
    terminals = terminal_treatments(t).withColumnRenamed("id", "node")
    ends = storage.materialize(steps.join(terminals, "node").groupBy("test_id", "node").agg(F.max("step").alias("step")), "method-ends")
    begun = ends.select("test_id", F.col("node").alias("terminal_id"), "node", F.array().cast("array<bigint>").alias("path"), "step")
    paths = begun.where("false").drop("step")
    deepest = ends.agg(F.max("step")).first()[0] or 0
    for n in range(deepest, -1, -1):
        here = steps.where(F.col("step") == n).select("node", "before")
        paths = paths.unionByName(begun.where(F.col("step") == n).drop("step")).join(here, "node").select(
            "test_id", "terminal_id", F.col("before").alias("node"), F.array_prepend("path", F.col("node")).alias("path")
        )
        if n and n % _STEPS_PER_PLAN == 0:
            paths = storage.materialize(paths, "methods")
    return paths.select("test_id", "terminal_id", "path")


def longest_method(t: Trials, test_id: int | None = None) -> DataFrame:
    """Per terminal treatment, its longest path; ties go to the smallest path.

    Treatments are ranked step by step from the origins, and only the chosen paths are built. In
    tests with a cycle, where paths can block each other, all paths are walked and compared.
    """
    t = t.for_test(test_id)
    cyclic = storage.materialize(_cyclic_tests(t), "cyclic-tests")
    if cyclic.isEmpty():
        return _longest_without_cycles(t, t.transfer)
    # The two walks are many small jobs each and do not depend on each other.
    with ThreadPoolExecutor(1) as pool:
        walk = pool.submit(lineage_paths, t.with_tables(transfer=t.transfer.join(cyclic, "test_id", "left_semi")))
        rest = _longest_without_cycles(t, t.transfer.join(cyclic, "test_id", "left_anti"))
        every = walk.result()
    best = every.groupBy("test_id", "terminal_id").agg(
        F.min(F.struct((-F.size("path")).alias("neg_len"), F.col("path").alias("path"))).alias("best")
    )
    return rest.unionByName(best.select("test_id", "terminal_id", F.col("best.path").alias("path")))


def shortest_hops(spark: SparkSession, starts: DataFrame, edges: DataFrame, purpose: str) -> DataFrame:
    """Breadth-first reachability with the fewest hops.

    ``starts`` has (origin, node, hops) with one hops value for all rows;
    ``edges`` has (src, dst). Returns (origin, node, hops) for every node reachable
    from an origin, with the least hops. Each round keeps only pairs not seen
    before, so the walk stops after the longest shortest path.
    """
    edges = edges.select("src", "dst").distinct()
    first = starts.groupBy("origin", "node").agg(F.min("hops").alias("hops"))

    def step(frontier: DataFrame, seen: DataFrame, _n: int) -> DataFrame:
        reached = frontier.join(edges, frontier.node == edges.src).select(
            "origin", F.col("dst").alias("node"), (F.col("hops") + 1).alias("hops")
        )
        return (
            reached.join(seen.select("origin", "node"), ["origin", "node"], "left_anti")
            .groupBy("origin", "node")
            .agg(F.min("hops").alias("hops"))
        )

    return rounds(spark, first, step, purpose).select("origin", "node", F.col("hops").cast("int").alias("hops"))


def treatment_descendants(t: Trials) -> DataFrame:
    """All (id, descendant_id) pairs joined by one or more transfers, with the fewest hops."""
    spark = t.transfer.sparkSession
    edges = t.transfer.select(F.col("source_id").alias("src"), F.col("target_id").alias("dst"))
    starts = edges.select(F.col("src").alias("origin"), F.col("dst").alias("node"), F.lit(1).alias("hops"))
    reach = shortest_hops(spark, starts, edges, "descendants")
    tests = t.treatment.select(F.col("id").alias("origin"), "test_id")
    return reach.join(tests, "origin").select(
        "test_id", F.col("origin").alias("id"), F.col("node").alias("descendant_id"), "hops"
    )


def _cyclic_core(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The edges left after repeatedly dropping edges whose source receives nothing or whose target sends nothing.

    A node with no incoming or no outgoing edge cannot lie on a cycle, and
    neither can its edges. Peeling such edges round by round leaves only the
    strongly connected parts and the edges between them; in an acyclic graph
    nothing is left. Each round is written out, and the loop stops when a round
    removes no edge.
    """
    path = storage.scratch_path(spark, "cyclic-core")
    current = edges
    count = None
    n = 0
    while True:
        senders = current.select(F.col("src").alias("dst")).distinct()
        receivers = current.select(F.col("dst").alias("src")).distinct()
        trimmed = current.join(receivers, "src", "left_semi").join(senders, "dst", "left_semi").select("src", "dst")
        trimmed.write.parquet(f"{path}/round={n}")
        trimmed = spark.read.parquet(f"{path}/round={n}")
        size = trimmed.count()
        if size == count or size == 0:
            return trimmed
        current, count, n = trimmed, size, n + 1


def _largest_upstream(edges: DataFrame) -> DataFrame:
    """Each node with the largest id among itself and the nodes that lead to it: node, colour."""
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    colours, total = nodes.withColumn("colour", F.col("node")), None
    while True:
        colours = storage.materialize(colours, "colours")
        # Colours only grow, so an unchanged sum means that none changed.
        reached = colours.agg(F.sum(F.col("colour").cast("decimal(38,0)"))).first()[0]
        if reached == total:
            return colours
        total = reached
        passed_on = edges.join(colours, edges.src == colours.node).select(F.col("dst").alias("node"), "colour")
        colours = colours.unionByName(passed_on).groupBy("node").agg(F.max("colour").alias("colour"))


def _edges_on_cycles(edges: DataFrame) -> DataFrame:
    """The edges inside strongly connected parts, given a graph's cyclic core.

    Nodes of one part have the same largest id upstream of them, and downstream. Edges between
    nodes that differ in either are dropped until both colourings drop none. Then one node leads to all others
    of its part and back, so that every edge left lies on a cycle.
    """
    size, unchanged = edges.count(), 0
    while size and unchanged < 2:
        colours = _largest_upstream(edges)
        same = (
            edges.join(colours.toDF("src", "src_colour"), "src")
            .join(colours.toDF("dst", "dst_colour"), "dst")
            .where("src_colour = dst_colour")
        )
        # The next colouring runs against the edges.
        edges = storage.materialize(same.select(F.col("dst").alias("src"), F.col("src").alias("dst")), "cycle-edges")
        left = edges.count()
        unchanged = unchanged + 1 if left == size else 0
        size = left
    return edges


def transfer_cycles(transfer: DataFrame) -> DataFrame:
    """Treatments on a directed cycle of transfers, with the length of the shortest one.

    Uses every edge with both ends present, whatever its test or seeds. The
    walk runs only within the strongly connected parts of the graph, of which valid
    trials have none, so its cost follows the faulty part of the data rather than all of it.
    """
    spark = transfer.sparkSession
    edges = (
        transfer.where(F.col("source_id").isNotNull() & F.col("target_id").isNotNull())
        .select(F.col("source_id").alias("src"), F.col("target_id").alias("dst"))
        .distinct()
    )
    # Reversed edges have the same cycles, so their direction does not matter here.
    parts = _edges_on_cycles(_cyclic_core(spark, edges))
    starts = parts.select(F.col("src").alias("origin"), F.col("dst").alias("node"), F.lit(1).alias("hops"))
    reach = shortest_hops(spark, starts, parts, "cycles")
    return reach.where(F.col("origin") == F.col("node")).select(
        F.col("origin").alias("id"), F.col("hops").alias("cycle_length")
    )


def seed_provenance(t: Trials) -> DataFrame:
    """For every treatment, the lots whose seeds can have reached it, with the fewest transfers.

    A lot reaches the treatments it stocks (0 hops) and, through transfers that
    carry seeds (seed_number > 0), everything downstream of them.
    """
    spark = t.transfer.sparkSession
    starts = t.inventory.select(
        F.col("inventory_id").alias("origin"), F.col("treatment_id").alias("node"), F.lit(0).alias("hops")
    )
    edges = t.transfer.where(F.col("seed_number") > 0).select(
        F.col("source_id").alias("src"), F.col("target_id").alias("dst")
    )
    reach = shortest_hops(spark, starts, edges, "provenance")
    tests = t.treatment.select(F.col("id").alias("node"), "test_id")
    return reach.join(tests, "node").select(
        "test_id", F.col("node").alias("id"), F.col("origin").alias("inventory_id"), "hops"
    )


def method_outcomes(t: Trials, methods: DataFrame, status: DataFrame) -> DataFrame:
    """Length, seeds stocked at the origin, seeds germinated along and seeds left at the end of each method."""
    steps = methods.select("test_id", "terminal_id", "path", F.explode("path").alias("tid"))
    germ = t.counts.groupBy(F.col("treatment_id").alias("tid")).agg(
        F.sum(F.col("germinated").cast("bigint")).alias("g")
    )
    along = steps.join(germ, "tid", "left").groupBy("terminal_id").agg(
        F.coalesce(F.sum("g"), F.lit(0)).cast("bigint").alias("germinated_along")
    )
    stocked = t.inventory.groupBy(F.col("treatment_id").alias("head")).agg(
        F.sum(F.col("seed_number").cast("bigint")).alias("s")
    )
    base = methods.select("test_id", "terminal_id", F.size("path").alias("length"), F.col("path")[0].alias("head"))
    left_over = status.select(F.col("id").alias("terminal_id"), F.col("available").alias("terminal_available"))
    return (
        base.join(stocked, "head", "left")
        .join(along, "terminal_id", "left")
        .join(left_over, "terminal_id", "left")
        .select(
            "test_id", "terminal_id", F.col("length").cast("int").alias("length"),
            F.coalesce("s", F.lit(0)).cast("bigint").alias("head_stocked"),
            F.coalesce("germinated_along", F.lit(0)).cast("bigint").alias("germinated_along"),
            F.col("terminal_available").cast("bigint").alias("terminal_available"),
        )
    )


def regime(day_temp, night_temp):
    """Temperature regime text: day temperature, then '/night' when there is a night temperature."""
    return F.when(night_temp.isNull(), day_temp.cast("string")).otherwise(
        F.concat(day_temp.cast("string"), F.lit("/"), night_temp.cast("string"))
    )


def method_sequences(t: Trials, outcomes: DataFrame, methods: DataFrame) -> DataFrame:
    """Methods grouped by their sequence of temperature regimes.

    Columns: sequence, methods (paths), stocked (sum of head_stocked), germinated (sum of germinated_along).
    """
    steps = methods.select("terminal_id", F.posexplode("path").alias("pos", "tid"))
    temps = t.treatment.select(F.col("id").alias("tid"), regime(F.col("day_temp"), F.col("night_temp")).alias("r"))
    seqs = steps.join(temps, "tid").groupBy("terminal_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "r"))), lambda x: x["r"]).alias("sequence")
    )
    return (
        seqs.join(outcomes, "terminal_id")
        .groupBy("sequence")
        .agg(
            F.count(F.lit(1)).alias("methods"),
            F.sum("head_stocked").cast("bigint").alias("stocked"),
            F.sum("germinated_along").cast("bigint").alias("germinated"),
        )
    )
