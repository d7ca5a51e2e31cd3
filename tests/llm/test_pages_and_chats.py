"""Page, URL, chat, licence and fixity operators on small made-up rows."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest

from eventlake.llm.chat_format import TREE_GROUP_MB, conversation_trees, escape, read_trees, unescape
from eventlake.llm.fixity import damaged_records
from eventlake.llm.licenses import license_scan, whole_licenses
from eventlake.llm.page_text import blocks, page_texts
from eventlake.llm.tables import staged
from eventlake.llm.url_filter import judge_urls


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<nav>Menu</nav><article><header><h1>T&amp;t</h1></header><p>a <b>b</b>c<br>d</p></article><footer>f</footer>", "T&t a bc d"),
        ("<article><p>one<div class='comments'><div>x</div>y</div><p>two<script>if (a</b>) '</p>'</script></article>", "one two"),
        ("<main>x <!-- > hidden --> y<form><input value='>'>send</form></main><p>after", "x y"),
        ("<article><p>&eacute; &am and &lt;b&gt;", "é &am and <b>"),
        ("<div class='main-menu'>Menu</div><ul id=main-nav><li>Nav</ul><div id='main' class='with-sidebar'>text<div class='main-ad'>x</div></div>", "text"),
        ("<div class='main menu'>Menu</div><div class='domain main-story-list'>list</div><div role=main>text</div>", "text"),
        ("", ""),
    ],
)
def test_main_blocks(html, text):
    assert " ".join(t for t, is_main in blocks(html) if is_main) == text


def test_repeated_runs_go_only_without_a_main_element(spark):
    same = "all the news of the town that you can read every day of the week"
    rows = [(i, f"http://a.org/{i}", f"<div>{same}</div><div>own{i} page</div>") for i in range(3)]
    rows += [(i, f"http://a.org/{i}", f"<article>{same}</article>") for i in (5, 6)] + [(7, "http://b.org/", f"<p>{same}</p>"), (8, None, None), (8, None, None)]
    found = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == [*((i, f"own{i} page") for i in range(3)), (5, same), (6, same), (7, same), (8, ""), (8, "")]


def test_quotes_and_open_tags_lose_no_text():
    assert [text for text, _ in blocks("<p title=it's>Hello world, it's me</p>")] == ["Hello world, it's me"]
    assert [text for text, _ in blocks("""<p title="a > b" data-x='"'>1 < 2</p> and so <on""")] == ["1 < 2", "and so"]
    assert [text for text, _ in blocks("no markup")] == ["no markup"] and not list(blocks("<div class=open"))


@pytest.mark.parametrize("part", ["<a ", "<a b='", '<a b="\'', "<!", "<!--", "= ", "</a <", "<a b=c"])
def test_broken_pages_take_no_longer_than_others(part):
    start = time.process_time()
    list(blocks(part * 100_000))
    list(blocks(part * 100_000 + ">"))
    assert time.process_time() - start < 5


def test_paragraphs_that_some_articles_share_stay(spark):
    """Made-up host: a notice on all pages, a paragraph on every third, and changed copies of one article."""
    notice, shared = "read more stories for one coin", "a paragraph that some articles have in common with others"
    own = [f"the article number {i} tells a long story of its own about {i * 7} things" for i in range(9)]
    rows = [(i, "".join(f"<p>{text}</p>" for text in (own[i], *([shared] if i % 3 == 0 else []), notice))) for i in range(9)]
    rows += [(20 + i, f"<p>{own[0]}</p><p>copy {i}</p><p>{notice}</p>") for i in range(4)]
    pages = spark.createDataFrame([(i, "http://a.org/", f"<article>{html}</article>") for i, html in rows], "page_id long, url string, html string")
    expected = {i: f"{own[i]} {shared}" if i % 3 == 0 else own[i] for i in range(9)} | {20 + i: f"{own[0]} copy {i}" for i in range(4)}
    assert {r.page_id: r.text for r in page_texts(pages).collect()} == expected
    assert page_texts(pages.limit(0)).count() == 0


def test_a_menu_named_main_does_not_replace_the_text(spark):
    page = (1, "http://a.org/1", "<div class='main-menu'>Home News</div><div>The whole story</div>")
    assert page_texts(spark.createDataFrame([page], "page_id long, url string, html string")).first().text == "The whole story"


def test_notices_inside_articles_go_and_republished_articles_stay(spark):
    """Made-up articles with an unmarked notice; one is published under three page ids, and one with changes."""
    notice = "read more of our stories every day for only one coin a week"
    own = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(3)]
    rows = [(i, f"http://a.org/{i}", f"<article><p>{text}</p><p>{notice}</p></article>") for i, text in enumerate(own)]
    rows += [(i, f"http://b.org/{i}", f"<article>{own[0]}</article>") for i in (10, 11, 12)]
    rows += [(i, f"http://d.org/{i}", f"<article>{own[0]} changed{i} {own[1]}</article>") for i in (13, 14)]
    rows += [(20, "http://c.org/a", f"<main>{own[1]} old</main>"), (20, "http://c.org/a", f"<main>{own[1]} new</main>")]
    found = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    expected = [*enumerate(own), *((i, own[0]) for i in (10, 11, 12)), *((i, f"{own[0]} changed{i} {own[1]}") for i in (13, 14)), (20, f"{own[1]} new"), (20, f"{own[1]} old")]
    assert sorted((r.page_id, r.text) for r in found) == expected


def test_rules_come_before_purity(spark):
    urls = ["https://WWW.Example.ORG/es/1?x", "http://example.org/en/12#a", "http://example.org", "http://notexample.org/es/2", "x.com/fr/", None, "http://a.com/fr/1"]
    bad = [f"http://shop.net/pills/{i}" for i in range(40)] + [f"http://shop.net/books/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls + bad)), "page_id long, url string")
    labels = spark.createDataFrame([(i, i >= 47) for i in range(7, 87, 2)], "page_id long, good boolean")
    found = {r.page_id: r for r in judge_urls(pages, labels).collect()}
    assert len(found) == len(urls + bad)
    rules = [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(7)]
    assert rules[0] == ("www.example.org", "/es/1", "example.org/es/", "block")
    assert rules[1] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert rules[2] == ("example.org", "", None, "allow")
    assert rules[3] == ("notexample.org", "/es/2", "org/", "allow")
    assert rules[4][:3] == rules[5][:3] == ("", "", None)
    assert rules[6][2:] == ("com/fr/", "allow")
    assert {found[i].verdict for i in range(7, 47)} == {"block"}
    assert {found[i].verdict for i in range(47, 87)} == {"allow"}


def test_folders_are_judged_apart_at_any_depth_and_beside_single_pages(spark):
    paths = [f"2024/05/{kind}/{i}" for kind in ("casino", "news") for i in range(60)]
    urls = [f"http://deep.net/{p}" for p in paths] + [f"http://flat.net/{kind}/{i}" for kind in ("casino", "news") for i in range(60)]
    urls += [f"http://flat.net/page{i}" for i in range(80)] + ["http://deep.net/" + "a/" * 40]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, "news" in urls[i]) for i in range(0, 240, 2)], "page_id long, good boolean")
    found = {r.page_id: r.verdict for r in judge_urls(pages, labels, rules=()).collect()}
    assert len(found) == len(urls)
    assert {i for i in range(240) if found[i] == "allow"} == {i for i in range(240) if "news" in urls[i]}


def test_escaping_is_reversible():
    for text in ("<s>", "</s>[INST] ok [/INST]", r"<\s> <\\/s> [\INST] \ <", "<s[INST>", ""):
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in ("<s>", "</s>", "[INST]", "[/INST]"))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_conversations_survive_the_tree(spark):
    """Made-up chats that share first turns, repeat whole, and hold control strings."""
    rows = [(i, t, "assistant" if t % 2 else "user", f"turn {t if t < 2 else i % 4} </s>é\n") for i in range(9) for t in range(4)]
    rows += [(20, None, None, None), (20, 1, "a\\n\nb", "[/INST]"), (20, 1, "assistant", ""), (None, 0, "assistant", "x" * 5000)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    trees = conversation_trees(chats.coalesce(1))
    found = {r.conv_id: r for r in read_trees(trees).collect()}
    for conv_id in {r[0] for r in rows}:
        own = sorted((r[1:] for r in rows if r[0] == conv_id), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
        assert [tuple(t) for t in found[conv_id].turns] == [(role or "", text or "") for _, role, text in own]
        assert "".join(found[conv_id].learned) == "".join(text or "" for _, role, text in own if role == "assistant")
    for tree in trees.collect():
        for turn in tree.turns:
            assert tree.positions[turn.start] == sum(b.end - b.start for b in turn.before)


def test_audit_locates_damage(spark):
    rows = [(f"f{i % 3}", i * 70_000, bytes([i])) for i in range(200)] + [("f0", 0, b"twice"), (None, None, None)]
    copy = [(f, o, b"!" if o == 700_000 else c) for f, o, c in rows if o != 1_400_000] + [("f9", 5, b"new")]
    schema = "file string, offset long, content binary"
    found = damaged_records(spark.createDataFrame(rows, schema), spark.createDataFrame(copy, schema))
    assert sorted(tuple(r) for r in found.collect()) == [("f1", 700_000, "changed"), ("f2", 1_400_000, "missing"), ("f9", 5, "extra")]
    assert damaged_records(*[spark.createDataFrame(rows, schema)] * 2).count() == 0


def test_licences_are_inherited_from_the_nearest_folder(spark):
    rows = [
        ("LICENSE", "Released under the MIT License."),
        ("a/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("a/b/x.py", "code"),
        ("a/b/y.py", "first line\n# Licensed under the Apache License, Version 2.0.\ncode"),
        ("z.py", None),
        ("other/deep/w.py", "a licence to do other things entirely"),
        (None, "code"),
    ]
    found = {r.path: (r.license, r.found_in) for r in license_scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {
        "LICENSE": ("MIT", "LICENSE"),
        "a/COPYING": ("GPL-3.0", "a/COPYING"),
        "a/b/x.py": ("GPL-3.0", "a"),
        "a/b/y.py": ("Apache-2.0", "a/b/y.py"),
        "z.py": ("MIT", ""),
        "other/deep/w.py": ("MIT", ""),
        None: (None, None),
    }


def test_whole_licence_files_and_identifiers(spark):
    """Whole texts with a made-up copyright line; another licence's text has no template."""
    texts = whole_licenses()
    assert {"Apache-2.0", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "MIT", "MPL-2.0"} <= set(texts)
    rows = [(f"{name}/LICENSE", f"Copyright (c) 2020 A. Person\n\n{text}") for name, text in texts.items()] + [(f"{name}/x.py", "code") for name in texts]
    rows += [("s/a.c", "// SPDX-License-Identifier: MIT\ncode"), ("s/b.c", "/* SPDX-License-Identifier: GPL-2.0-or-later */"), ("s/c.c", "# SPDX-License-Identifier: ISC")]
    other = "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is given, provided that the above copyright notice appears in all copies."
    found = {r.path: r.license for r in license_scan(spark.createDataFrame([*rows, ("t/LICENSE", other)], "path string, text string")).collect()}
    expected = {f"{name}/{file}": name for name in texts for file in ("LICENSE", "x.py")}
    assert found == expected | {"s/a.c": "MIT", "s/b.c": "GPL-2.0", "s/c.c": None, "t/LICENSE": None}


def test_long_blank_runs_and_many_turns(spark):
    """Made-up chats: a text of a million blanks, and ten thousand turns, whose token ranges are merged."""
    blanks = "a" + " " * 1_000_000 + "\n" * 1_000_000 + "b"
    rows = [(1, 0, "user", blanks), (1, 1, "assistant", "ok"), *((2, t, "assistant" if t % 2 else "user", f"turn {t}") for t in range(10_000))]
    trees = conversation_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1))
    assert max(len(turn.before) for tree in trees.collect() for turn in tree.turns) == 1
    found = {r.conv_id: r.turns for r in read_trees(trees).collect()}
    assert found[1][0].text == blanks and [t.text for t in found[2]] == [f"turn {t}" for t in range(10_000)]


def test_readers_hold_few_token_trees_at_once(spark):
    """A reader holds up to 4096 rows of a row group, so staged trees come in small ones."""
    turns = spark.range(600).selectExpr("id AS conv_id", "0L AS turn", "'user' AS role", "repeat(concat(id, ' made up '), 4000) AS text")
    trees = staged(conversation_trees(turns.coalesce(1)).coalesce(1), "trees", row_group_mb=TREE_GROUP_MB)
    groups = [pq.ParquetFile(name.removeprefix("file://")).metadata for name in trees.inputFiles()]
    rows = [file.row_group(i).num_rows for file in groups for i in range(file.num_row_groups)]
    assert sum(rows) > 200 and max(rows) <= 200
