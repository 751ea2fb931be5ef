"""The corpus jobs against plain versions of them, on small tables with odd rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from seedbank.llm.decontamination import find_contamination, remove_contamination
from seedbank.llm.packing import pack_documents
from seedbank.llm.quality_rules import host_rates, keep_good_documents, quality_verdicts
from seedbank.llm.repeated_passages import remove_repeated_passages
from seedbank.llm.simhash import allocate_thresholds, close_pairs, group_bits, keep_one_of_each, near_duplicates
from seedbank.llm.tokenfiles import Codebook, code_lengths, read_token_files, write_token_files

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
COLUMNS = "doc_id long, text string, source string, found int, kept string, node int"


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    """Invented prose with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared, own = prose(70), [prose(rng.randint(5, 300)) for _ in range(40)]
    near = own[3].split()
    near[0] = "Changed"
    rows = [
        *own,
        own[3],
        " ".join(near),
        own[4] + "\n" + shared,
        shared + " " + own[5],
        prose(20) + " " + shared[:200],
        "the " * 400,
        "the " * 300,
        "",
        None,
        "\n \t",
        "Ünïcode  “quotes” and spaces\r\n\r\nDon't 12,5 <|endoftext|> 漢字 🙂🙂",
        "x" * 50_000,
        "A line\nA line\nA line\nanother # line % here",
    ]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the jobs use themselves, one row without an id and one without a source."""
    rows = [(k, t, None if k == 1 else f"s{k % 3}", k, "yes", 1) for k, t in texts.items()]
    return spark.createDataFrame([*rows, (None, "a row without an id", "s1", 0, "no", 2)], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def expected_ids(texts, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    return {k: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4") for k, t in texts.items()}


def test_packing_holds_every_token_once(docs, empty, texts):
    ids = expected_ids({**texts, None: "a row without an id"}, 1)
    pieces = pack_documents(docs, tokenizer_file(), length=256, block_tokens=3000).collect()
    for p in pieces:
        assert p.ids == ids[p.doc_id][p.start : p.start + p.length].tobytes() and p.doc_tokens == len(ids[p.doc_id])
    covered = Counter()
    for p in pieces:
        covered[p.doc_id] += p.length
    assert covered == {k: len(v) for k, v in ids.items()}
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert max(filled.values()) == 256
    assert sum(n < 256 for n in filled.values()) <= docs.rdd.getNumPartitions()
    assert pack_documents(empty, tokenizer_file()).count() == 0


def test_token_files_round_trip(spark, docs, empty, texts, tmp_path):
    ids = expected_ids({**texts, None: "a row without an id"}, 2)
    write_token_files(docs.unionByName(docs.where("doc_id = 7")), str(tmp_path / "a"), tokenizer_file())
    rows = sorted(read_token_files(spark, str(tmp_path / "a")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *sorted([*texts, 7])]
    start = 0
    for r in rows:
        assert r.ids == ids[r.doc_id].tobytes() and r.start == start
        start += len(r.ids) // 4
    write_token_files(empty, str(tmp_path / "b"), tokenizer_file())
    assert read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55])
    assert code_lengths(counts).tolist() == [9, 9, 8, 7, 6, 5, 4, 3, 2, 1]
    for longest in (4, 5, 9):
        lengths = code_lengths(counts, longest)
        assert lengths.max() <= longest and (0.5**lengths).sum() == 1
    ids = np.array([5, 70_000, 9])
    book = Codebook(ids, code_lengths(np.array([1, 1, 5])))
    raw, _, starts = book.encode(np.array([9, 9, 5, 70_000]), np.array([3, 1]))
    assert len(starts) == 2 and book.decode(raw, np.array([0, 8]), np.array([3, 1])).tolist() == [9, 9, 5, 70_000]


def test_contamination_matches_plain_search(spark, docs, empty, texts):
    items = [("7", " ".join(texts[3].split()[5:30])), ("12", "The"), ("3", None), ("4", ""), ("7b", texts[9].upper()), ("12", "the")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    windows = {}
    for item, text in items:
        w = word.findall((text or "").translate(LOWER))
        size = min(13, len(w))
        for k in range(len(w) - size + 1 if size else 0):
            windows.setdefault(tuple(w[k : k + size]), set()).add(item)
    for most_words in (5_000_000, 40):
        got = {r.doc_id: r for r in find_contamination(docs, benchmark, most_words=most_words).collect()}
        for k, text in texts.items():
            w, hit, found = word.findall((text or "").translate(LOWER)), set(), set()
            for size in {len(x) for x in windows}:
                for at in range(len(w) - size + 1):
                    if names := windows.get(tuple(w[at : at + size])):
                        hit.update(range(at, at + size))
                        found |= names
            assert (got[k].n_words, got[k].n_hit, got[k].items) == (len(w), len(hit), sorted(found))
            assert got[k].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))
    clean = remove_contamination(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(not r.contaminated for r in got.values())
    cut = {r.doc_id: r.text for r in remove_contamination(docs, benchmark, remove="spans").collect()}
    assert set(cut) == {*texts, None} and cut[45].split() == [] and cut[0] == texts[0]
    assert remove_contamination(docs, benchmark.limit(0)).count() == docs.count()
    assert find_contamination(empty, benchmark).count() == 0


def test_repeated_passages_match_plain_search(docs, empty, texts):
    for window in (50, 7):
        seen, expected = {}, {}
        for k, text in texts.items():
            w, gone = SPACED.findall(text or ""), set()
            for at in range(len(w) - window + 1):
                if seen.setdefault(tuple(w[at : at + window]), k) < k:
                    gone.update(range(at, at + window))
            expected[k] = (" ".join(x for n, x in enumerate(w) if n not in gone), len(w), len(gone))
        got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(docs, window).collect()}
        assert got.pop(None) == ("a row without an id", 5, 0)
        assert got == expected
    assert remove_repeated_passages(empty).count() == 0


def test_fingerprint_groups_match_plain_search(docs, empty, texts):
    import xxhash

    prints = {}
    for k, text in texts.items():
        w = SPACED.findall((text or "").translate(LOWER))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[a : a + 4]).encode(), 42) for a in range(max(1, len(w) - 3))] if w else []
        prints[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    rows = near_duplicates(docs).where("doc_id is not null").collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in rows} == {k: (prints[k], group[k]) for k in texts}
    kept = keep_one_of_each(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(group.values()))
    assert near_duplicates(empty).count() == 0


def test_close_pairs_are_complete(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 300, dtype=np.int64)
    flipped = [int(x) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 7), replace=False)) for x in base]
    values = sorted({*map(int, base), *flipped})
    expected = {(a, b) for k, a in enumerate(values) for b in values[k + 1 :] if (a ^ b).bit_count() <= 4}
    got = close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    assert {(r.a, r.b) for r in got} == expected and len(got) == len(expected)


def test_close_pairs_keep_fingerprints_out_of_the_driver(spark, tmp_path):
    values = np.random.default_rng(4).integers(0, 1 << 63, 500, dtype=np.int64).tolist()
    spark.createDataFrame([(v,) for v in values], "fingerprint long").write.parquet(f"{tmp_path}/prints")
    pairs = close_pairs(spark.read.parquet(f"{tmp_path}/prints"))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_thresholds_fit_the_pigeonhole_principle():
    together = np.full((64, 64), 0.25) + np.eye(64) * 0.25
    for parts in (1, 2, 3, 5):
        groups = group_bits(together, parts)
        assert sorted(b for g in groups for b in g) == list(range(64))
        _, thresholds = allocate_thresholds(groups, np.diag(together), 4, 100_000)
        assert sum(thresholds) == 4 - parts + 1 and min(thresholds) >= -1


def test_quality_counts_match_plain_ones(docs, empty, texts):
    got = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    for k, text in texts.items():
        w = SPACED.findall(text or "")
        seen = Counter(tuple(w[a : a + 3]) for a in range(len(w) - 2))
        again = {a + n for a in range(len(w) - 2) if seen[tuple(w[a : a + 3])] > 1 for n in range(3)}
        lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        r = got[k]
        assert r[1:6] == (len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(w) < 50 or 100 * len(again) > 50 * len(w)) and r.kept <= (not r.base_failed)
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in got.values())
    assert quality_verdicts(empty).count() == 0


def test_a_bad_host_is_judged_by_all_rules(spark):
    good = " ".join(f"word{k}" for k in range(80))
    rows = [(k, "too short" if k % 10 else good, "bad") for k in range(100)]
    rows += [(1000 + k, good, f"host{k % 20}") for k in range(400)] + [(5000, good, None)]
    marked = " ".join(f"word{k}#" for k in range(80))
    rows += [(6001, marked, "bad"), (6002, marked, "host1")]
    kept = {r.doc_id for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == {*range(0, 100, 10), *range(1000, 1400), 5000, 6002}


def test_few_documents_do_not_condemn_a_host(spark):
    rows = [("new", True)] + [(f"h{k % 30}", k % 300 == k % 30) for k in range(3000)]
    rates = {r.host: r.fails for r in host_rates(spark.createDataFrame(rows, "host string, fails boolean"), "host").collect()}
    assert rates["new"] < 0.75 and abs(rates["h3"] - 0.1) < 0.02


def test_chance_in_small_hosts_is_no_difference_between_them(spark):
    rng = random.Random(4)
    rows = [(f"h{k % 1000}", rng.random() < 0.3) for k in range(3000)]
    rates = host_rates(spark.createDataFrame(rows, "host string, fails boolean"), "host")
    assert rates.where("fails > 0.5").count() == 0


def test_first_and_last_lines_are_whole(spark):
    texts = ["a\r\nb\r\na\r\n", "  a\nb\n  a", "a\nb\na ", None]
    rows = quality_verdicts(spark.createDataFrame([(k, t, "s") for k, t in enumerate(texts)], "doc_id long, text string, source string"))
    assert {r.doc_id: r.n_dup_lines for r in rows.collect()} == {0: 1, 1: 1, 2: 0, 3: 0}
