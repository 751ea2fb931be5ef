"""The jobs that learn: held-out accuracy, patterns against plain ones, and pages with known text."""

import random
import re


from seedbank.llm.licences import find_licences, fit_licence_model
from seedbank.llm.page_text import Page, extract_page_text
from seedbank.llm.personal_data import KINDS, find_personal_data, find_spans, fit_skip_chain, mask_personal_data, pattern_spans
from seedbank.llm.quality_classifier import fit_quality_model, held_out, score_quality

WORDS = ["stone", "river", "light", "under", "small", "garden", "winter", "seven", "of", "the", "and", "slowly"]


def prose(rng, n=80):
    return " ".join(rng.choices(WORDS, k=n)).capitalize() + "."


def test_quality_scores_of_held_out_documents(spark):
    rng = random.Random(2)
    texts = [prose(rng) if k % 4 else " ".join(w + "###" for w in prose(rng).upper().split()) for k in range(1200)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (5000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(0, 1200, 3)] + [(None, 1)], "doc_id long, quality int")
    model = fit_quality_model(docs, labels)
    assert abs(model.prior - 0.75) < 0.12
    scores = score_quality(docs, model)
    assert scores.count() == 1202 and scores.where("score between 0 and 1").count() == 1202
    tested = scores.where("doc_id < 1200").where(held_out(scores.doc_id)).collect()
    assert sum((r.score >= 0.3) == (r.doc_id % 4 > 0) for r in tested) >= 0.98 * len(tested) > 0
    unlearned = score_quality(docs, fit_quality_model(docs, labels.limit(0)))
    assert {r.score for r in unlearned.collect()} == {0.5}


def plain_spans(text):
    """The patterns as they are usually written, slow on long runs."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    patterns = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(patterns) for m in re.finditer(p, text) if ok(m[0]))


def test_patterns_match_plain_ones():
    rng = random.Random(1)  # strings made up for the test
    parts = ["1", "25", "4", "0", "999", ".", ".", ".", "+", "+1 ", "-", " ", "(", ")", "@", "@", "a", "b.c", "%", "4111111111111111", "192.0.2.1", "\n", "é"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        assert [(s.start, s.kind, s.end) for s in pattern_spans(text)] == plain_spans(text)


def test_repeats_in_other_forms_are_found(spark):
    """Invented numbers and addresses."""
    texts = [
        "Call +1 (212) 555-0142 today. " + "Words between. " * 200 + "Again: 212-555-0142, not 777-123-4567.",
        "Write to anna.b42@mail.example.com. The user anna.b42 came at 10:22, user other77 too.",
        "Card 4111 1111 1111 1111, that is 4111.1111.1111.1111, and order 1234567890123456.",
        "Host 192.0.2.17 and id 98765432.",
        "Nothing here in 2024.",
        "",
        None,
    ]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[3])], "doc_id long, text string")
    model = fit_skip_chain(docs)
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end], s.by_pattern) for s in r.spans] for r in find_personal_data(docs, model).where("doc_id is not null").collect()}
    assert found[0] == [("phone", "+1 (212) 555-0142", True), ("phone", "212-555-0142", False)]
    assert found[1] == [("email", "anna.b42@mail.example.com", True), ("email", "anna.b42", False)]
    assert found[2] == [("card", "4111 1111 1111 1111", True), ("card", "4111.1111.1111.1111", False)]
    assert found[3] == [("ip", "192.0.2.17", True)] and found[4] == found[5] == found[6] == []
    masked = {r.doc_id: r.text for r in mask_personal_data(docs, model).where("doc_id is not null").collect()}
    assert masked[3] == "Host [ip] and id 98765432." and masked[4] == texts[4] and masked[6] is None
    assert find_personal_data(docs.limit(0), fit_skip_chain(docs.limit(0))).count() == 0
    assert find_spans("1." * 100_000 + "@" * 1000 + "+1" + "-" * 100_000, model)[0] is not None and len(KINDS) == 4


def test_repeats_of_any_letters_and_length_are_found(spark):
    """Invented names and addresses."""
    model = fit_skip_chain(spark.createDataFrame([], "doc_id long, text string"))
    added = lambda text: [text[s.start : s.end] for s in find_spans(text, model)[1]]
    assert added("Ask jane.doe@example.com. Later Jane.Doe wrote, and john.doe read it. Signed: jane.doe.") == ["Jane.Doe", "jane.doe"]
    assert added("Ask jane.doe@example.com." + " Then jane.doe came." * 40) == ["jane.doe"] * 40
    assert added("Host 10.0.0.1, in the file 10-0-0-1 2024, not 10-0-0-2 or 10001.") == ["10-0-0-1"]
    assert added("Call +1 (212) 555-0142, that is 212-555-0142 2024.") == ["212-555-0142"]
    assert added("Write to info@example.com for more info.") == []


def page(body, extra=""):
    return (
        f"<html><head><title>T</title><style>p>a{{}}</style></head><body><nav>Menu <a href='/'>Home</a></nav>{extra}"
        f'<div class="post-12 main"><h1>Head</h1>{body}</div><div id="comments"><p>A reader&#39;s opinion, which is long enough to count.</p></div>'
        "<footer>&copy; us</footer></body>"
    )


def test_page_text(spark):
    body = "<p>One &amp; <b>t</b>wo\n three<br>four<p>five<script>var a='</p><p>no';</script><form>Name <input></form><div class=ad>Buy</div>"
    full = "Head One & two three four five"
    assert Page(page(body)).text(None) == full
    rows = [(k, "http://a.example.org/x", page(body + "<p>" + "more words " * 20)) for k in range(5)]
    # This page's sidebar outweighs its text, but its host's pages agree on the container.
    rows += [(5, "https://A.example.org:80/y", page("<p>Short.", "<div class=box>" + "links and offers " * 50 + "</div>"))]
    rows += [(6, None, page(body)), (7, "no url", None), (8, "http://b.example.org", ""), (9, "http://b.example.org", "plain < text <!-- open")]
    got = {r.page_id: r.text for r in extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == full + " " + "more words " * 19 + "more words"
    assert (got[5], got[6], got[7], got[8], got[9]) == ("Head Short.", full, "", "", "plain < text")


def test_elements_around_an_article_are_no_furniture():
    text = "<h1>Head</h1><p>" + "The article. " * 9
    full = "Head" + " The article." * 9
    for start, end in [
        ('<body class="has-sidebar">', "</body>"),
        ('<body><article class="post comments-open">', "</article>"),
        ('<body><div class="sidebar page">', "</div>"),
        ('<body><div id="comments"><main>', "</main></div>"),
        ("<body><form action=/><label>Find</label><input><select><option>All</select>", "<button>Go</button></form>"),
    ]:
        assert Page(f'{start}<div class="ad">Buy</div>{text}<div class="sidebar">Side</div>{end}').text(None) == full


def test_articles_in_unlike_parts_are_whole(spark):
    lead, more = "<section class=lead>" + "lead " * 65 + "</section>", "<section class=more>" + "more " * 35 + "</section>"
    links = "<div class=box><a href=/a>One</a> | <a href=/b>Two</a></div>"
    assert Page(f"<body>{links}<div class=x>{lead}{more}</div>").text(None) == ("lead " * 65 + "more " * 35).strip()
    body = "<div class=body>" + "text " * 50 + "</div>"
    pages = [links + body] * 5 + [f"<h1>Head</h1><p>Intro.</p>{body}"] * 2 + [f"<article>Alone. {body}</article>", f"{links}<div class=story>Other.</div><div class=body><a>Link</a></div>"]
    rows = [(k, "http://a.example.org/x", f"<body>{x}</body>") for k, x in enumerate(pages)]
    got = {r.page_id: r.text for r in extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = ("text " * 50).strip()
    assert [got[k] for k in range(9)] == [text] * 5 + [f"Head Intro. {text}"] * 2 + [f"Alone. {text}", "Other."]


def test_licences(spark):
    rng = random.Random(3)
    texts = [prose(rng) for _ in range(200)]
    texts += [
        "Intro.\nReleased under the MIT License.\n" + prose(rng),
        "Licensed under the Apache License, Version 2.0. Thanks",
        "The data is licensed under a Creative Commons Attribution-ShareAlike 3.0 License",
        "Licensed under CC BY-NC 4.0.\nThis work is licensed under the GNU General Public License, version 3.",
        "My fishing license was renewed in the new version of the rules.",
        "",
        None,
        "Licensed under either the Apache License, Version 2.0 or the MIT license",
        "Licensed under CC BY 4.0. " + prose(rng) + " Released under the GNU GPL. " + prose(rng) + " Licensed under the MPL 2.0. " + prose(rng),
        "Released under MIT, BSD or GPL.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Licensed under the GPL, version 2 or later.",
        "Title\n\n\nThis work is licensed under a Creative Commons Attribution-\nShareAlike 4.0 International License.\n\n" + prose(rng),
        "This library is free software; you can redistribute it under the terms of the GNU Lesser\nGeneral Public License as published by the Free Software Foundation.",
        "Licensed under the GNU Affero General Public License, version 3.",
        "Licensed under CC BY-NC-SA 4.0.",
        "The photos are available under CC BY-ND 4.0.",
        "This code is not licensed under the MIT License.",
        "This code is no longer released under the GNU GPL. It is released under the ISC License.",
        "Released under CC0 1.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "Text: CC BY-SA 4.0. Software: licensed under the LGPL or the MPL 2.0.",
    ]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = find_licences(docs, fit_licence_model(docs))
    assert found.count() == len(texts)
    assert {r.doc_id: r.families for r in found.where("size(families) > 0").collect()} == {
        200: ["MIT"],
        201: ["Apache"],
        202: ["CC-BY-SA"],
        203: ["CC-BY-NC", "GPL"],
        207: ["Apache", "MIT"],
        208: ["CC-BY", "GPL", "MPL"],
        209: ["BSD", "GPL", "MIT"],
        210: ["BSD"],
        211: ["GPL"],
        212: ["CC-BY-SA"],
        213: ["LGPL"],
        214: ["AGPL"],
        215: ["CC-BY-NC-SA"],
        216: ["CC-BY-ND"],
        218: ["ISC"],
        219: ["CC0"],
        220: ["CC-BY-NC-ND"],
        221: ["CC-BY-SA", "LGPL", "MPL"],
    }
    assert [n.line for n in found.where("doc_id = 200").first().notices] == [1]
    assert [n.line for n in found.where("doc_id = 212").first().notices] == [3]
    plan = found._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow", plan)
