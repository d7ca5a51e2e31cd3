"""Document operators against plain Python versions, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eventlake.llm.decontamination import benchmark_passages
from eventlake.llm.mixing import mix_sources, sainte_lague
from eventlake.llm.near_duplicates import near_duplicates, without_near_duplicates
from eventlake.llm.quality import marked_texts, ngram_counts, ngrams, quality
from eventlake.llm.repeated_passages import without_repeats
from eventlake.llm.tables import connected

DOCUMENT = "doc_id long, text string, source string, n_words string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: random ones, copies, changed copies, shared passages, and odd rows."""
    rng = random.Random(3)
    words = [f"w{i}É" if i % 7 == 0 else f"W{i}" for i in range(400)]

    def text(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    shared, texts = text(45), []
    for i in range(120):
        base = text(rng.randrange(5, 160))
        texts.append(base)
        if i % 6 == 0:
            texts.append(base)
        if i % 5 == 0:
            changed = base.split(" ")
            changed[rng.randrange(len(changed))] = "changed"
            texts.append("\n".join([" ".join(changed), ""]))
        if i % 4 == 0:
            texts.append(f"{text(9)}\t{shared}\n{text(12)}")
    texts += [None, "", " \n\t ", "one", "one two", "same " * 300, "é" * 5000, text(20_000)]
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 3}", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (5, "another text under a known id", "s0", None, None), (None, shared, "s1", None, None)], DOCUMENT)


def shingles(text: str | None, size: int) -> frozenset:
    words = WORD.findall((text or "").lower())
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def test_near_duplicates_equal_all_pairs(documents):
    rows = [r for r in documents.collect()]
    sets = [shingles(r.text, 3) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((rows[i].doc_id for i, h in enumerate(group) if h == g and rows[i].doc_id is not None), default=None) for g in group}
    expected = Counter((r.doc_id, len(s), smallest[g], r.doc_id == smallest[g]) for r, s, g in zip(rows, sets, group, strict=True))
    assert Counter(map(tuple, near_duplicates(documents, 3, 85).collect())) == expected


def test_one_document_of_each_group_stays(documents):
    kept = without_near_duplicates(documents, 3, 85)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in near_duplicates(documents, 3, 85).where("kept").distinct().collect()]
    assert {r.doc_id for r in kept.collect()} == set(ids)


def test_large_groups_are_compared_across_blocks(spark, monkeypatch):
    """Made-up chain: each text is close to its neighbours only, and blocks hold four texts."""
    monkeypatch.setattr("eventlake.llm.near_duplicates.BLOCK", 4)
    rows = [(i, " ".join(f"x{k}" for k in range(4 * i, 4 * i + 120))) for i in range(30)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    assert {r.component_id for r in found.collect()} == {0}


def test_connected_finds_the_smallest_id(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 101), (103, 101), (7, 7)]
    found = {r.id: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {100: 100, 101: 100, 103: 100}


def test_repeated_passages_equal_a_plain_version(documents):
    found = without_repeats(documents).selectExpr("document.doc_id", "document.text", "n_words", "n_removed", "kept_text").collect()

    def order(doc_id: int | None) -> int:
        return 2**63 if doc_id is None else doc_id

    first: dict = {}
    for r in found:
        words = WORD.findall(r.text or "")
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            first[window] = min(first.get(window, (2**63, 2**63)), (order(r.doc_id), k))
    for r in found:
        words, gone = WORD.findall(r.text or ""), set()
        for k in range(len(words) - 19):
            if first[tuple(words[k : k + 20])] < (order(r.doc_id), k):
                gone.update(range(k, k + 20))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (r.n_words, r.n_removed, r.kept_text) == (len(words), len(gone), kept)
    assert any(r.n_removed for r in found)


def test_removed_passages_leave_line_breaks(spark):
    """Made-up texts: a passage at the start, in the middle, at the end, twice in a row, and as all of a text."""
    passage = " ".join(f"p{i}" for i in range(25))
    texts = [f"a\n{passage}", f"{passage}\nb  c", f"a b\n\n{passage} c\td", f"é {passage}\n", f"x {passage}\n{passage}\ny\n", passage, None, " \n"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.kept_text for r in without_repeats(rows, layout=True).select("document.doc_id", "kept_text").collect()}
    assert found == {0: texts[0], 1: "b  c", 2: "a b\n\nc\td", 3: "é", 4: "x\ny\n", 5: "", 6: "", 7: " \n"}


def test_benchmark_passages_equal_a_plain_version(spark, documents):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    texts = [r.text for r in documents.orderBy("doc_id").collect() if r.text and len(r.text) > 200][:6]
    items = [(i, " ".join(t.split()[2:25]).upper() if i % 2 else t) for i, t in enumerate(texts)]
    items += [(90, "Same, same!"), (91, "w14é"), (92, None), (93, "..."), (None, "one two"), (90, "Same, same!")]
    windows: dict = {}

    def lower(text: str | None) -> list[str]:
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for item, text in items:
        words = lower(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).update([] if item is None else [str(item)])
    found = benchmark_passages(documents, spark.createDataFrame(items, "item_id long, text string"))
    for r in found.collect():
        words, hit, ids = lower(r.document.text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if (window := tuple(words[k : k + size])) in windows:
                    hit.update(range(k, k + size))
                    ids |= windows[window]
        runs = zip(r.found.hits[::2], r.found.hits[1::2], strict=True)
        assert (r.found.n_words, {i for a, b in runs for i in range(a, b)}, r.found["items"]) == (len(words), hit, sorted(ids))


def test_large_benchmarks_are_searched_in_parts(spark, documents, monkeypatch):
    items = spark.createDataFrame([(i, r.text) for i, r in enumerate(documents.limit(8).collect())], "item_id long, text string")
    whole = Counter(str(r) for r in benchmark_passages(documents, items).select("document.doc_id", "found").collect())
    monkeypatch.setattr("eventlake.llm.decontamination.PART_BYTES", 1000)
    assert Counter(str(r) for r in benchmark_passages(documents, items).select("document.doc_id", "found").collect()) == whole


def test_quality_counts_equal_a_plain_version(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    judged = quality(documents, labels)
    assert judged.select("quality.*").columns[5:7] == ["base_failed", "kept"]
    for r in judged.collect():
        text = r.document.text or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        again = {i for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for i in range(k, k + 5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed)
        assert tuple(r.quality)[:6] == expected
        assert r.quality.kept is not failed  # without trusted documents only the fixed rules decide
        assert r.document.kept in ("clash", None)


def test_every_ngram_is_counted_by_itself(spark, documents, monkeypatch):
    monkeypatch.setattr("eventlake.llm.quality.GATHERED", 500)
    trusted = np.arange(0, 100, 3)
    seen, chosen = Counter(), Counter()
    for r in documents.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        found = Counter([*words, *zip(words, words[1:], strict=False)])
        seen += found
        chosen += found if r.doc_id in trusted else Counter()
    counts = {r.ngram: (r.seen, r.trusted) for r in ngram_counts(documents, trusted).collect()}
    assert counts.pop(None) == (seen.total(), chosen.total())
    listed = [name for name in seen if isinstance(name, str) or chosen[name] > 1]
    assert Counter(counts.values()) == Counter((seen[name], chosen[name]) for name in listed)


def test_quality_rejects_text_unlike_the_trusted(spark):
    """Held-out accuracy on made-up texts, some with words that no trusted text has."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=80) + (rng.choices(["vile", "nasty"], k=4) if i % 5 == 0 else []))) for i in range(1500)]
    labels = [(i, 1, int(i % 5 == 0)) for i in range(0, 1500, 2)]
    found = quality(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    kept = {r.doc_id: r.kept for r in found.select("document.doc_id", "quality.kept").collect()}
    unseen = [i for i in range(1500) if i % 2]
    assert sum(kept[i] for i in unseen if i % 5 == 0) <= 0.05 * 150
    assert sum(kept[i] for i in unseen if i % 5) >= 0.95 * 600


def test_quality_learns_from_every_trusted_document(spark, monkeypatch):
    """Each made-up text has a word of its own, twice; the counts must have those of all trusted texts."""
    documents = spark.range(210_000).selectExpr("id AS doc_id", "concat('u', id, ' u', id) AS text")
    labels = documents.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    totals = []

    def counted(documents, trusted):
        totals.append(trusted.count())
        return ngram_counts(documents.limit(10), trusted.limit(10))

    monkeypatch.setattr("eventlake.llm.quality.ngram_counts", counted)
    quality(documents, labels)
    assert totals[0] == 210_000


def test_thresholds_come_from_every_trusted_document(spark, monkeypatch):
    """Each trusted text is scored once, as a model of all the others would score it."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefgh", k=9) + rng.choices(["rare", "odd", "new"], k=rng.randrange(3))) for _ in range(30)]
    texts += [" ".join(rng.choices("abxyz", k=30)) for _ in range(60)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    everything, scored = [], []

    def scores(texts, ratios, share):
        everything.append(ratios.value)
        scored.extend(r.text for r in texts.collect())
        return 0.0, 0.0

    monkeypatch.setattr("eventlake.llm.quality._thresholds", scores)
    quality(documents, spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int"))
    assert Counter(scored) == Counter(texts[:30])

    model = everything[0]
    hashes, text, single = ngrams(pa.array(texts))
    counted = [Counter(hashes[text == i].tolist()) for i in range(90)]
    seen, trusted = sum(counted, Counter()), sum(counted[:30], Counter())
    hashes, text, single = ngrams(pa.array(texts[:30]))
    own = model.without_own(hashes, text, single)
    listed = np.flatnonzero(model.of(hashes))
    assert len(listed)
    for i in listed:
        name, of_text = int(hashes[i]), counted[text[i]]
        left = trusted[name] - of_text[name]
        rest = np.log((left + 1) / ((seen[name] - of_text[name]) * model.share + 1))
        expected = 0 if abs(rest) < 0.7 or (i >= single and left < 2) else rest
        assert own[i] == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("slots", [7, 1 << 26])
def test_texts_are_marked_by_their_own_labels(spark, monkeypatch, slots):
    """Also where the hashes of many ids are equal."""
    monkeypatch.setattr("eventlake.llm.quality.SLOTS", slots)
    rows = [(i, f"text {i}") for i in [*range(60), 5, 6]] + [(None, "no id")]
    labels = [(i, int(i % 3 == 0), int(i % 4 == 0)) for i in range(40)] + [(3, 0, 0), (9, 1, 0), (None, 1, 0), (500, 1, 0)]
    found = marked_texts(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    good = {i for i in range(40) if i % 3 == 0 and i % 4 and i != 3}
    assert Counter(map(tuple, found.collect())) == Counter((i in good, text) for i, text in rows)


def test_mix_meets_targets_and_limits(documents):
    rows = mix_sources(documents).collect()
    assert len(rows) == documents.count()
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    total, targets = sum(r["size"] for r in rows), {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - target) <= 200
    assert Counter(map(tuple, mix_sources(documents).collect())) == Counter(map(tuple, rows))


def test_sources_without_words_have_no_part_in_the_mix(spark):
    rows = [(i, "one two three " * 50, "full") for i in range(9)] + [(10, None, "bare"), (11, "", "bare"), (12, " \n", "bare"), (13, None, None)]
    schema = "doc_id long, text string, source string"
    found = {r.doc_id: r for r in mix_sources(spark.createDataFrame(rows, schema)).collect()}
    assert sorted(found) == [r[0] for r in rows]
    assert all((found[i].target, found[i].taken) == (0, 0) for i in range(10, 14))
    assert abs(sum(found[i].taken for i in range(9)) - found[0].target) <= 200
    assert [r.taken for r in mix_sources(spark.createDataFrame(rows[9:], schema)).collect()] == [0] * 4


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(5)
    rows = [(g, p, float(rng.randrange(0, 500) ** 2), seats) for g, seats in enumerate([0, 1, 7, 40, 1000]) for p in range(g + 2)]
    found = sainte_lague(spark.createDataFrame(rows, "g int, p int, w double, seats int"), "g", "p", "w", "seats")
    got = {(r.g, r.p): r.quota for r in found.collect()}
    for group, seats in {(r[0], r[3]) for r in rows}:
        quotients = sorted(((r[2] / (2 * k + 1), r[1]) for r in rows if r[0] == group for k in range(seats)), key=lambda q: (-q[0], q[1]))
        expected = Counter(p for _, p in quotients[:seats])
        assert {p: n for (g, p), n in got.items() if g == group and n} == expected


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (near_duplicates(empty), without_repeats(empty), benchmark_passages(empty, items), quality(empty, labels), mix_sources(empty)):
        assert found.count() == 0
