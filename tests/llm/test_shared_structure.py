"""URL verdicts, the tree of conversation beginnings and source divergence against plain versions of them."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from seedbank.llm.conversation_tree import conversation_tree, ordered_turns, share_beginnings
from seedbank.llm.queries import SITE_RULES
from seedbank.llm.source_divergence import level_products, source_divergence
from seedbank.llm.tree_contraction import subtree_totals
from seedbank.llm.url_filters import SiteRule, host_and_path, judge_urls, mine_token_rules

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TURNS = "conv_id long, turn int, role string, text string, part string, a int"


def plain_tree(rows):
    """All beginnings by their turns themselves."""
    own = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns, key=lambda t: (t[0], t[1], t[2].encode(), t[3].encode()))] for c, turns in own.items()}
    built = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 9
        built[c] = tuple(own.get(c - c % 5, [])[:h] + turns[h:])
    nodes = defaultdict(list)
    for c, turns in built.items():
        for d in range(len(turns) + 1):
            nodes[turns[:d]].append(c)
    below = defaultdict(list)
    for key in nodes:
        if key:
            below[key[:-1]].append(key)
    totals = {}
    for key in sorted(nodes, key=len, reverse=True):
        saved = (len(nodes[key]) - 1) * len(key[-1][1].encode()) if key else 0
        totals[key] = (sum(totals[k][0] for k in below[key]) or 1, saved + sum(totals[k][1] for k in below[key]))
    return {
        (min(c), len(key), min(nodes[key[:-1]]) if key else None, len(c), len(below[key]), *totals[key],
         hashlib.sha256(",".join(map(str, sorted(x for x in c if len(built[x]) == len(key)))).encode()).hexdigest())
        for key, c in nodes.items()
    }


def test_conversation_tree(spark):
    rng = random.Random(3)
    rows = []
    for c in range(60):
        for turn in range(rng.choice([1, 2, 5, 9, 12])):
            rows.append((c, turn, rng.choice(["user", "assistant"]), f"turn {turn} é" if rng.random() < 0.7 else str(rng.random()), "x", 1))
    rows += [(c, t, "user", f"copy {t}", "x", 1) for c in range(100, 140) for t in range(3)]
    rows += [(200, t, "user", f"long {t}", "x", 1) for t in range(1500)] + [(201, t, None, f"long {t}", "x", 1) for t in range(1100)]
    rows += [(300, None, "user", None, "x", 1), (300, 1, None, "b", "x", 1), (300, 1, None, "a", "x", 1), (300, 1, None, "a", "x", 1), (None, 0, "user", "no id", "x", 1)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, TURNS)
    found = conversation_tree(*share_beginnings(ordered_turns(table))).collect()
    assert len(found) == len(set(map(tuple, found))) and set(map(tuple, found)) == plain_tree(rows)
    assert conversation_tree(*share_beginnings(ordered_turns(table.limit(0)))).collect() == []


def test_subtree_totals_of_random_trees(spark):
    rng = random.Random(4)
    up, depth = [None, None], [0, 0]
    for k in range(2, 400):
        up.append(k - 1 if rng.random() < 0.8 else rng.randrange(k))
        depth.append(depth[up[k]] + 1)
    kids, totals = Counter(up), list(range(400))
    for k in sorted(range(400), key=lambda k: -depth[k]):
        if up[k] is not None:
            totals[up[k]] += totals[k]
    node = lambda k: None if k is None else (k, depth[k])
    kind = "struct<id:long,depth:long>"
    tree = spark.createDataFrame([(node(k), node(up[k]), kids[k], k) for k in range(400)], f"node {kind}, up {kind}, kids long, v long")
    found = subtree_totals(tree, ["v"]).collect()
    assert len(found) == 400 and all(r.v == totals[r.node.id] for r in found)
    assert subtree_totals(tree.limit(0), ["v"]).collect() == []


def plain_divergence(rows, least=3, most=200):
    texts = [((lang or "", source or ""), re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))) for _, text, lang, source in rows]
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for (lang, source), terms in texts:
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    kept = {lang: sorted(t for t, n in c.items() if n >= least) for lang, c in docs.items()}

    def rates(lang, n):
        total = sum(n[t] for t in kept[lang]) + len(kept[lang])
        return {t: 1 + 10**9 * (n[t] + 1) // total for t in kept[lang]}

    own = {g: rates(g[0], n) for g, n in counts.items()}
    whole = {lang: rates(lang, sum((n for g, n in counts.items() if g[0] == lang), Counter())) for lang in kept}
    price = lambda p, q: (p - q) ** 2 // q
    out = set()
    for (lang, source), p in own.items():
        pairs = {other: sum(price(p[t], q[t]) for t in p) for (l, other), q in own.items() if l == lang and other != source}
        terms = {t: price(p[t], whole[lang][t]) for t in p if counts[lang, source][t] and p[t] > whole[lang][t]}
        for part, values, limit in (("pair", pairs, None), ("term", terms, most)):
            ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:limit]
            out |= {(lang, source, part, item, value, k) for k, (item, value) in enumerate(ranked, 1)}
    return out


def test_source_divergence(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdeÉñ漢", k=rng.randint(1, 4))) for _ in range(150)]
    rows = [
        (k, " ".join(rng.choices(words, [1 / (i + 1) for i in range(150)], k=rng.randint(0, 400))), rng.choice(["en", "fr", None]), f"s{rng.randrange(90) if k % 2 else 0}")
        for k in range(300)
    ]
    rows += [(400, None, "en", None), (401, "The don't-stop x2y é.É", "en", "s1"), (402, "one", "de", "a"), (403, "two", "de", "b"), (404, "", "it", "a"), (None, "The THE", "en", "s1")]
    columns = "doc_id long, text string, lang string, source string"
    docs = spark.createDataFrame(rows, columns).selectExpr("*", "1 AS n", "'x' AS term", "2 AS at")
    found = source_divergence(docs, most_terms=20).collect()
    expected = plain_divergence(rows, most=20)
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert source_divergence(docs.limit(0)).collect() == []


def test_level_products_of_frequent_terms():
    rng = np.random.default_rng(1)
    counts = (rng.pareto(0.4, (300, 5)) * 10).astype(np.int64) % 10**12
    totals = counts.sum(0) + 300
    rates = [[1 + 10**9 * (int(n) + 1) // int(t) for n, t in zip(row, totals)] for row in counts]
    expected = [[sum((r[a] - r[b]) ** 2 // r[b] for r in rates) for b in range(5)] for a in range(5)]
    assert level_products(counts, totals, 5).tolist() == expected


def test_host_and_path(spark):
    urls = {
        "https://WWW.Example.ORG/en/1?x=/y#z": ("www.example.org", "/en/1"), "http://a.b": ("a.b", ""), "http://a.b?c://d/e": ("a.b", ""),
        "//a.b/c": ("", ""), None: ("", ""), "": ("", ""), "x\ny://É.com/É\n/": ("É.com", "/É\n/"), "http:///p": ("", "/p"),
    }
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: (r.h, r.p) for r in table.select("url", *(c.alias(n) for c, n in zip(host_and_path(table.url), "hp"))).collect()} == urls


@pytest.fixture(scope="module")
def pages(spark):
    """Invented URLs of sites under three endings."""
    rng = random.Random(8)
    urls = [
        f"https://{rng.choice(['www', 'blog'])}.s{rng.randrange(9)}.example.{end}/{rng.choice(['en', 'fr', 'de', 'es'])}/{rng.randrange(1, 999)}"
        for end in ("com", "org", "net") for _ in range(300)
    ]
    urls += [None, "", "no url", "http://org/", "http://org", "http://xorg/", "http://example.org/es/" + "long/" * 3000] + ["http://a.example.org/es/" + "/".join(map(chr, range(97, 123)))] * 50
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' AS host", "1 AS tokens", "'y' AS rule")


def test_url_verdicts(pages):
    found = {r.page_id: r for r in judge_urls(pages, SITE_RULES).collect()}
    assert len(found) == pages.count()
    for page in pages.collect():
        row = found[page.page_id]
        fits = [r for r in SITE_RULES if f".{row.host}".endswith(f".{r.host}") and row.path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        assert row.rule == (best and best.host + best.path)
        if best:
            assert row.verdict == best.verdict
        else:  # all Spanish pages known are blocked, and no other kind
            assert row.verdict == ("block" if row.path.startswith("/es/") else "allow"), row


def test_token_rules_equal_counting(spark):
    rng = random.Random(2)
    judged = []
    for _ in range(500):
        tokens = {t for t in "abcdef" if rng.random() < 0.4}
        sure = {"a", "b"} <= tokens or "f" in tokens
        judged.append((sorted(tokens), "block" if sure and rng.random() < 0.97 else "allow"))
    rules = mine_token_rules(spark.createDataFrame(judged, "tokens array<string>, verdict string"), 0.02, 0.9)
    assert {frozenset("ab"), frozenset("f")} <= {r.tokens for r in rules if r.verdict == "block"}
    for r in rules:
        having = [v for t, v in judged if r.tokens <= set(t)]
        assert r.support == having.count(r.verdict) >= 10 and abs(r.confidence - having.count(r.verdict) / len(having)) < 1e-9


def test_token_rules_use_every_token(spark):
    rng = random.Random(6)
    judged = []
    for _ in range(600):
        own = {t for t in "xyz" if rng.random() < 0.5}
        # Twelve tokens tell more alone than x, y or z, which are sure only together; forty more always come together.
        block = own == set("xyz") or rng.random() < 0.3
        tokens = own | {f"hint{k}" for k in range(12) if own != set("xyz") and rng.random() < (0.5 if block else 0.2)}
        judged.append((sorted(tokens | {f"long{k}" for k in range(40) if len(own) == 1}), "block" if block else "allow"))
    rules = mine_token_rules(spark.createDataFrame(judged, "tokens array<string>, verdict string"), 0.05, 0.95)
    assert (frozenset("xyz"), "block", 1.0) in {r[:3] for r in rules}


def test_urls_without_rules_or_rows(pages):
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), [SiteRule("block", "org")]).collect() == []
