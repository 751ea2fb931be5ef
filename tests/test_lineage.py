"""Terminal treatments, paths, longest methods, reachability and cycles."""

import random

from seedbank.operators import lineage
from trialdata import branching, make_trials, seasonal, treatment


def edges_trial(spark, edges):
    ids = sorted({i for e in edges for i in e})
    return make_trials(
        spark,
        test=[(1, None, None)],
        treatment=[treatment(i, 7 * i) for i in ids],
        transfer=[(1, s, e, 1) for s, e in edges],
    )


def methods(df):
    return sorted(tuple(r.path) for r in df.collect())


def test_longest_methods_of_branching_trial(spark):
    assert methods(lineage.longest_method(branching(spark))) == [(1, 2, 3, 5), (1, 2, 4)]


def test_longest_methods_of_seasonal_trial(spark):
    assert methods(lineage.longest_method(seasonal(spark))) == [(5, 6, 7, 8, 9, 10), (11, 12, 13, 14, 15, 16)]


def test_ties_go_to_the_smallest_path(spark):
    t = edges_trial(spark, [(1, 2), (1, 3), (2, 4), (3, 4)])
    assert methods(lineage.longest_method(t)) == [(1, 2, 4)]


def test_many_ways_between_treatments(spark):
    """Twelve splits and merges give 2 ** 12 longest paths; the smallest one takes every first branch."""
    edges = [e for k in range(0, 36, 3) for e in ((k, k + 1), (k, k + 2), (k + 1, k + 3), (k + 2, k + 3))]
    t = edges_trial(spark, edges)
    assert methods(lineage.longest_method(t)) == [tuple(k for k in range(37) if k % 3 < 2)]


def test_longest_methods_around_a_cycle(spark):
    t = edges_trial(spark, [(1, 2), (2, 3), (3, 2), (2, 4), (3, 4)])
    assert methods(lineage.longest_method(t)) == [(1, 2, 3, 4)]


def test_paths_include_every_suffix(spark):
    paths = methods(lineage.lineage_paths(branching(spark)))
    assert paths == sorted([(2, 4), (1, 2, 4), (3, 5), (2, 3, 5), (1, 2, 3, 5)])


def test_terminals(spark):
    assert sorted(r.id for r in lineage.terminal_treatments(branching(spark)).collect()) == [4, 5]


def test_paths_stop_on_a_cycle(spark):
    t = edges_trial(spark, [(1, 2), (2, 1), (2, 3)])
    assert methods(lineage.lineage_paths(t)) == [(1, 2, 3), (2, 3)]


def test_descendants_with_fewest_hops(spark):
    t = edges_trial(spark, [(1, 2), (2, 3), (1, 3), (3, 4)])
    got = sorted((r.id, r.descendant_id, r.hops) for r in lineage.treatment_descendants(t).collect())
    assert got == [(1, 2, 1), (1, 3, 1), (1, 4, 2), (2, 3, 1), (2, 4, 2), (3, 4, 1)]


def test_cycles_and_self_loops(spark):
    t = edges_trial(spark, [(1, 2), (2, 1), (2, 3), (3, 4), (4, 2), (5, 5), (6, 7)])
    got = sorted((r.id, r.cycle_length) for r in lineage.transfer_cycles(t.transfer).collect())
    assert got == [(1, 2), (2, 2), (3, 3), (4, 3), (5, 1)]


def test_provenance_follows_only_seed_carrying_edges(spark):
    t = branching(spark)
    got = sorted((r.id, r.inventory_id, r.hops) for r in lineage.seed_provenance(t).collect())
    assert got == [(1, 1, 0), (1, 2, 0), (2, 1, 1), (2, 2, 1), (3, 1, 2), (3, 2, 2), (4, 1, 2), (4, 2, 2)]


def python_methods(edges):
    """The longest path to each treatment that sends nothing, smallest first among equals."""
    before = {}
    for source, target in edges:
        before.setdefault(target, []).append(source)

    def paths(node, seen):
        yield (node,)
        for source in before.get(node, []):
            if source not in seen:
                yield from (p + (node,) for p in paths(source, seen | {source}))

    ends = set(before) - {source for source, _ in edges}
    return sorted(min(paths(end, {end}), key=lambda p: (-len(p), p)) for end in ends)


def test_longest_methods_match_python(spark):
    """Thirty random trials at once, every fifth with transfers back to earlier treatments."""
    rng = random.Random(5)
    treatments, transfers, want = [], [], []
    for test in range(1, 31):
        ids = rng.sample(range(100 * test, 100 * test + 99), 9)  # ids do not follow the order of transfers
        edges = {tuple(ids[k] for k in sorted(rng.sample(range(9), 2))) for _ in range(13)}
        if test % 5 == 0:
            edges |= {(t, s) for s, t in rng.sample(sorted(edges), 2)}
        treatments += [treatment(i, 7 * k, test_id=test) for k, i in enumerate(ids)]
        transfers += [(test, s, e, 1) for s, e in edges]
        want += python_methods(edges)
    t = make_trials(spark, test=[(k, None, None) for k in range(1, 31)], treatment=treatments, transfer=transfers)
    assert methods(lineage.longest_method(t)) == sorted(want)


def test_long_chains_are_traced_to_their_origin(spark):
    chain = list(range(30, 0, -1))
    t = make_trials(
        spark, test=[(1, None, None)], treatment=[treatment(i, 40 - i) for i in chain],
        transfer=[(1, s, e, 1) for s, e in zip(chain, chain[1:])],
    )
    assert methods(lineage.longest_method(t)) == [tuple(chain)]


def test_no_transfers_no_methods(spark):
    t = make_trials(spark, test=[(1, None, None)], treatment=[treatment(1, 0)])
    assert methods(lineage.longest_method(t)) == []


def test_cycles_match_python(spark):
    """Cyclic parts linked by one-way transfers, whose treatments reach each other in one direction only."""
    rng = random.Random(8)
    edges = {(10 * part + rng.randrange(7), 10 * part + rng.randrange(7)) for part in range(6) for _ in range(9)}
    edges |= {(10 * part + rng.randrange(7), 10 * (part + 1) + rng.randrange(7)) for part in range(5) for _ in range(3)}

    def shortest(start):
        frontier, seen, n = {start}, set(), 0
        while frontier:
            frontier, n = {e for s, e in edges if s in frontier} - seen, n + 1
            if start in frontier:
                return n
            seen |= frontier
        return None

    want = sorted((v, shortest(v)) for v in {x for e in edges for x in e} if shortest(v))
    t = edges_trial(spark, sorted(edges))
    assert sorted((r.id, r.cycle_length) for r in lineage.transfer_cycles(t.transfer).collect()) == want
