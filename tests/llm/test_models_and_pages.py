"""Licence scans, language and quality models, page text and reply links on small made-up inputs."""

import random
import time
from collections import Counter

from bimarts.llm import language, quality
from bimarts.llm.licences import PHRASES, TEMPLATES, Automaton, scan_licences, words_of
from bimarts.llm.quotes import link_quotes
from bimarts.llm.webpages import main_text, parse, settle


def test_notices_are_told_from_their_relatives(spark):
    gnu = """This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} as
    published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.
    It is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the licence for more details."""
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    texts = {
        "lgpl-2.1": gnu.format("Lesser General Public License", "2.1"),
        "lgpl-3.0": gnu.format("Lesser General Public License", "3"),
        "agpl-3.0": gnu.format("Affero General Public License", "3"),
        "gpl,gpl-2.0": gnu.format("General Public License", "2"),
        "gpl,gpl-3.0": gnu.format("General Public License", "3"),
        "gpl": gnu.format("General Public License", "1"),
        "cc-by-4.0": cc.format(""),
        "cc-by-nc-4.0": cc.format("-NonCommercial"),
        "cc-by-nc-sa-4.0": cc.format("-NonCommercial-ShareAlike"),
        "cc-by-nd-4.0": cc.format("-NoDerivatives"),
        "": "Creative Commons Attribution-NonCommercial 4.0",
    }
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in scan_licences(docs).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts)


def test_matched_runs_equal_trying_all_of_them():
    rng = random.Random(8)
    for _ in range(200):
        templates = [rng.choices(range(4), k=rng.randint(3, 12)) for _ in range(3)]
        text = rng.choices(range(5), k=30)

        def stands(run):
            return {t: i + len(run) for t, own in enumerate(templates) for i in range(len(own), -1, -1) if own[i : i + len(run)] == run}

        want = []
        for end in range(3, 31):
            start = min((a for a in range(end) if stands(text[a:end])), default=end)
            if end - start >= 3 and (end == 30 or not stands(text[start : end + 1])):
                want.append((start, end - start, stands(text[start:end])))
        automaton = Automaton(templates, [])
        assert [(a, n, automaton.ends[state]) for a, n, state in automaton.stream(text, 3)[1]] == want


def test_licence_phrases_and_notices(spark):
    texts = {
        1: "Under the MIT License. mit  license; CC-BY",
        2: "intro words " + TEMPLATES["isc"].replace("any purpose", "every purpose") + " outro",
        3: "gnu general public gnu general public license",
        4: None,
        5: "",
        6: "permission is hereby the apache of license",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in scan_licences(docs).collect()}
    for key, text in texts.items():
        words = words_of(text or "")
        places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.encode().split()]
        starts = [i for i, _ in places]
        expected = len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))
        assert tuple(got[key])[1:6] == expected
    assert got[2].labels == "isc" and got[2].spans[0].start == 2 and 0.8 < got[2].score <= 1
    assert got[1].labels == "cc-by,mit" and got[4].labels == got[5].labels == got[6].labels == ""


def test_language_of_held_out_texts(spark):
    # Invented languages: each has its own syllables.
    rng = random.Random(8)
    syllables = {"aa": ["ka", "mo", "ti", "ru"], "bb": ["sch", "ein", "ung", "der"], "cc": ["ción", "ado", "que", "los"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[x], k=3)) for _ in range(30)), x) for i in range(300) for x in [rng.choice(list(syllables))]]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "123 !?", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.predict(docs, language.fit(docs.filter("doc_id < 150"))).collect()}
    assert all(found[i].lang_pred == x for i, _, x in rows if i >= 150)
    assert found[900].lang_pred == found[901].lang_pred == "und" and not found[901].accepted
    untaught = language.predict(docs, language.fit(docs.limit(0))).collect()
    assert len(untaught) == len(found) and {(r.lang_pred, r.score, r.accepted) for r in untaught} == {("und", 0.0, False)}


def test_quality_grades_of_held_out_texts(spark):
    rng = random.Random(9)
    marks = {0: ["nasty"], 1: ["$$$"], 2: []}
    rows = []
    for i in range(900):
        grade = rng.choice([0, 1, 2, 2])
        words = [f"w{rng.randint(0, 300)}" for _ in range(rng.randint(20, 200))] + marks[grade] * 2
        rng.shuffle(words)
        rows.append((i, " ".join(words), grade, 1.0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int, p_top double")
    model = quality.fit(docs, docs.filter("doc_id < 600").select("doc_id", "grade"))
    rated = quality.rate(docs.filter("doc_id >= 600"), model).collect()
    assert sum((r.p_top >= 0.5) == (r.grade == 2) for r in rated) > 0.97 * len(rated)
    means = [sum(r.expected_grade for r in rated if r.grade == g) / sum(r.grade == g for r in rated) for g in (0, 1, 2)]
    assert means == sorted(means)
    odd = spark.createDataFrame([(1, None), (1, None), (2, "")], "doc_id long, text string")
    assert quality.rate(odd, model).filter("p_top between 0 and 1").count() == 3
    assert quality.rate(odd, quality.fit(docs.limit(0), docs.select("doc_id", "grade"))).filter("p_top = 0.5").count() == 3


def test_page_text_keeps_articles_and_drops_what_the_site_repeats(spark):
    article = "<article><h1>A &amp; B</h1><p>Some <b>bo</b>ld&nbsp;text<br>here.<p>Shared passage.<aside>Advert</aside></article>"
    page = "<html><head><title>T</title><script>var t='</p>'</script></head><body><nav><a>Home</a></nav>{}<footer>&copy; x</footer></body></html>"
    rows = [(i, "http://a.org/1", page.format(article)) for i in range(30)]
    # These pages have no article element; their site repeats one box on all of them.
    rows += [(i, "http://b.org/2", f"<body><div>Read our rules</div><div><p>Story {i}</p></div></body>") for i in range(100, 130)]
    rows += [(200, None, None), (201, "b", ""), (202, "http://c.org", "plain <b>text"), (202, "http://c.org", "plain <b>text")]
    got = sorted((r.page_id, r.text) for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    expected = [(i, "A & B Some bold text here. Shared passage.") for i in range(30)] + [(i, f"Story {i}") for i in range(100, 130)]
    assert got == expected + [(200, ""), (201, ""), (202, "plain text"), (202, "plain text")]


def test_names_of_what_surrounds_a_page_do_not_empty_it():
    story = "<article><div class='entry-header'><h1>Title</h1></div><p>Story</p><div class='share'>Share it</div></article>"
    side = "<div class='sidebar'>Other news</div>"
    around = ["<div class='has-sidebar'>{}</div>", "<div id='page-menu layout'>{}</div>", "<form>{}</form>", "<div class='no-sidebar'><form>{}</form></div>"]
    for outer in around:
        for body, text in ((story, ["Title", "Story"]), ("<p>A story without an article element</p>", ["A story without an article element"])):
            page = parse("<body>" + outer.format(body + side) + "<form>Search</form></body>")
            assert settle(page, set()) == text


def test_only_whole_names_mark_text_that_is_not_the_page_s_own():
    kept = "<p class='text-navy'>One</p><div id='related-work'>two</div><div class='notice-of-motion'>thr<img src='x'>ee</div>"
    gone = "<div class='user-responses'>Great!</div><div class='ad-slot-3'>Buy</div><ol class='comments'><article>I agree</article></ol>"
    for page in (f"<article>{kept}{gone}</article>", f"<article>{kept}</article>{gone}", kept + "<div class='comments'>" + "Long comment. " * 50 + "</div>"):
        assert settle(parse(page), set()) == ["One", "two", "three"]


def test_deeply_nested_pages_parse_in_linear_time():
    n = 50_000
    began = time.process_time()
    assert settle(parse("<div>" * n + "x" + "</div>" * n), set()) == ["x"]
    assert settle(parse("<div class='ad'>" * n + "x</i>" * n), set()) == []
    assert time.process_time() - began < 20


def test_boxes_are_deleted_by_the_pages_of_their_host_that_hold_them(spark):
    rng = random.Random(4)
    boxes = [f"<div><b>Box {i}</b><p>of the site</p></div>" for i in range(12)]
    pages = [(i, f"http://{rng.choice('ab')}.org/{i}", rng.sample(range(12), rng.randint(0, 5))) for i in range(150)]
    rows = [(i, url, "<body>" + "".join(boxes[b] for b in own) + f"<form><p>Story {i}</p></form></body>") for i, url, own in pages]
    times = Counter((url[7], b) for _, url, own in pages for b in own)
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), many=16).collect()}
    assert 0 < sum(n >= 16 for n in times.values()) < len(times)
    for i, url, own in pages:
        # "of the site" is in every box, so it goes wherever it stands; a form is the page's own if it has half of what is left.
        left = [f"Box {b}" for b in own if times[url[7], b] < 16]
        story = [f"Story {i}"] if 2 * len(f"Story{i}") >= len("".join(left + [f"Story {i}"]).replace(" ", "")) else []
        assert got[i] == " ".join(left + story)


def test_replies_are_linked_through_their_quotes(spark):
    # Chat turns made up for this test.
    rows = [
        (1, 0, "user", "Where is the key?\nIt was here."),
        (1, 1, "helper", "On Monday, someone wrote:\n> Where is  the KEY?\n> It was here.\n\nUnder the mat."),
        (1, 2, "user", "> nobody said this\nWhat?"),
        (1, 3, "user", ">> Where is the key?\n> Under the mat.\nThanks."),
        (1, None, None, None),
        (2, 0, "user", "> Under the mat.\nother talk"),
    ]
    got = link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    by = {(r.conv_id, r.turn): (r.text, r.reply_to, r.thread, r.depth, r.n_quoted, r.n_linked) for r in got}
    assert by == {
        (1, 0): ("Where is the key?\nIt was here.", None, 0, 0, 0, 0),
        (1, 1): ("Under the mat.", 0, 0, 1, 1, 1),
        (1, 2): ("What?", None, 2, 0, 1, 0),
        (1, 3): ("Thanks.", 1, 0, 2, 2, 2),
        (1, None): (None, None, None, 0, 0, 0),
        (2, 0): ("other talk", None, 0, 0, 1, 0),
    }


def test_wrapped_shortened_and_short_quotes_find_the_latest_original(spark):
    # Mails made up for this test.
    plan = "We could meet at the old station on Friday evening and walk to the river from there."
    rows = [
        (1, 0, "a", plan), (1, 1, "b", "Thanks."), (1, 2, "c", "Something else.\nThanks."),
        (1, 3, "a", "> We could meet at the old station on Friday\n> evening and walk to the river\n> from there.\nYes."),
        (1, 4, "b", "> thanks\nYou are welcome."), (1, 5, "c", "> [...] on Friday evening and walk to the river [...]\nToo far."),
        (1, 6, "a", "Thanks."), (1, 7, "b", "> Too far.\n>> walk to the river from there\n> Thanks.\nWell."),
    ]
    rows += [(2, i, "x", "Ok." if i % 2 else "> Ok.\nGo on.") for i in range(300)]
    got = link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)).collect()
    first = {r.turn: (r.reply_to, r.n_quoted, r.n_linked) for r in got if r.conv_id == 1}
    assert first == {
        0: (None, 0, 0), 1: (None, 0, 0), 2: (None, 0, 0), 3: (0, 1, 1), 4: (2, 1, 1), 5: (0, 1, 1), 6: (None, 0, 0), 7: (6, 3, 3),
    }
    assert all(r.reply_to == (r.turn - 1 if r.turn % 2 == 0 and r.turn else None) for r in got if r.conv_id == 2)
