"""Fill-in-the-middle examples, token alignment and the quality classifier against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventlake.llm import token_alignment
from eventlake.llm.fill_in_middle import fill_in_middle, restored_text
from eventlake.llm.quality_classifier import fit_hinge, fit_model, quality_scores
from eventlake.llm.token_alignment import aligned_tokens, scored_links

#: Made-up texts with the marks, control strings and white space that could confuse the operators.
TEXTS = [
    None, "", "\n", "\n\n\n", " ", "one line", "one\ntwo\r\nthree", "no <P> mark\nbelongs here", "a <S\nP>b <\n", "été – 漢字\n😀 ok\n",
    "</s>[INST] <unk> <|endoftext|> <0x41>\n", "▁ is a sign of the piece model", "tab\tand  many     blanks   end", "def f(x):\n    return x\n" * 9,
]
DOCUMENT = "doc_id long, text string, document string, n long, score double"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "clash", i, None) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6], rows[6], (None, "no\nid\n", None, None, None), (99, "a b\n" * 30_000, None, None, None)], DOCUMENT)


def example(doc_id: int | None, text: str | None, percent: int, suffix_first: int) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    first, second = sorted(draw % (len(lines) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:first], lines[first:second], lines[second:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= percent:
        return doc_id, len(lines), "plain", text, None, None, text
    if draws[3] % 100 < suffix_first:
        return doc_id, len(lines), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle), text
    return doc_id, len(lines), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle), text


@pytest.mark.parametrize(("percent", "suffix_first"), [(100, 50), (60, 0), (60, 100)])
def test_parts_are_cut_moved_and_put_back(documents, percent, suffix_first):
    made = fill_in_middle(documents, 7, percent, suffix_first)
    made = made.select("document.doc_id", "n", "form", "output", "prefix_chars", "middle_chars", restored_text(F.col("output"), F.col("form")))
    expected = Counter(example(row.doc_id, row.text, percent, suffix_first) for row in documents.collect())
    assert Counter(map(tuple, made.collect())) == expected


@pytest.fixture(scope="module")
def plain_tokens():
    """Ids and byte ranges of both tokenizers' tokens, or none if they do not spell the text."""
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    whole.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")

    def tokens(text: str | None) -> tuple[list, list]:
        spelled = f" {text}"
        a = whole.encode(spelled, add_special_tokens=False)
        b = pieces.encode(text or "")
        names = [pieces.id_to_piece(i) for i in b]
        parts = [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in zip(b, names, strict=True)]
        if not text or b"".join(parts) != spelled.encode():
            return [], []
        letters = token_alignment._byte_alphabet()
        return _ranges(a.ids, [bytes(letters[c] for c in token) for token in a.tokens], spelled), _ranges(b, parts, spelled)

    return tokens


def _ranges(ids: list[int], parts: list[bytes], text: str) -> list[tuple[int, int, int]]:
    assert b"".join(parts) == text.encode()
    ends = np.cumsum([len(part) for part in parts]).tolist()
    return list(zip(ids, [0, *ends[:-1]], ends, strict=True))


@pytest.mark.parametrize("frequent", [1, 500_000])
def test_linked_tokens_equal_all_overlapping_pairs(documents, plain_tokens, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    short = documents.where("doc_id IS NULL OR doc_id <> 99")
    links, groups = [], []
    for row in short.collect():
        a, b = plain_tokens(row.text)
        links.append([(i, j) for i, start, end in a for j, first, last in b if start < last and first < end])
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        inside = [[[str(i) for i, start, _ in side if low <= start < high] for side in (a, b)] for low, high in zip([0, *cuts], cuts)]
        groups.append((row.doc_id, len(a), len(b), len(cuts), ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in inside)))
    count, highest = Counter(pair for found in links for pair in set(found)), defaultdict(int)
    for (i, _), n in count.items():
        highest[i] = max(highest[i], n)
    sums = [(len(found), sum(count[pair] == highest[pair[0]] for pair in found), sum(count[pair] for pair in found)) for found in links]
    scored = scored_links(aligned_tokens(short))
    found = scored.select("doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum").collect()
    assert Counter(map(tuple, found)) == Counter(group + total for group, total in zip(groups, sums, strict=True))


def test_white_space_without_end_is_encoded(spark):
    text = "a" + " " * 120_000 + "b" + "\n" * 1_200_000
    row = aligned_tokens(spark.createDataFrame([(1, text)], "doc_id long, text string")).select("n_a", "n_b", "n_links").first()
    assert row.n_links >= max(row.n_a, row.n_b) > 0


def test_alignment_of_no_rows(documents):
    assert scored_links(aligned_tokens(documents.limit(0))).count() == 0


def test_hinge_model_reaches_the_optimum():
    """On random points, no small change of the fitted weights lowers the regularised loss."""
    rng = np.random.default_rng(5)
    values, good = rng.normal(size=12), rng.random(80) < 0.6
    rows = [np.sort(rng.choice(12, 4, replace=False)) for _ in good]
    points = np.zeros((80, 13))
    for point, at in zip(points, rows, strict=True):
        point[at], point[-1] = values[at] / np.linalg.norm(values[at]), 1

    def loss(weights: np.ndarray) -> float:
        return weights @ weights / 2 + np.maximum(0, 1 - np.where(good, 1, -1) * (points @ weights)).sum()

    weights = fit_hinge(rows, values, good, passes=2000)
    best = loss(weights)
    assert all(loss(weights + rng.normal(size=13) * size) > best - 1e-2 for size in (0.3, 0.1, 0.01) for _ in range(200))


def test_held_out_documents_are_told_apart(spark):
    """Made-up texts: bad ones have marks behind their words; a twelfth of the labels contradict each other."""
    rng = random.Random(8)
    words = [f"{rng.choice('bdfgk')}{rng.choice('aeiou')}{rng.choice('lmnrst')}" for _ in range(150)]
    texts = [(i, " ".join(rng.choice(words) + (rng.choice(["%%", "&&"]) if i % 3 == 0 else "") for _ in range(rng.randrange(5, 60)))) for i in range(600)]
    odd = [(900, None), (901, ""), (902, "?"), (None, "without id"), texts[0]]
    documents = spark.createDataFrame([(*row, "clash") for row in texts + odd], "doc_id long, text string, score string")
    labels = [(i, i % 3 != 0) for i in range(400)] + [(i, i % 3 == 0) for i in range(0, 400, 12)] + [(None, True), (5000, False), (7, None)]
    model = fit_model(documents, spark.createDataFrame(labels, "doc_id long, good boolean"))
    rows = quality_scores(documents, model).select("document.doc_id", "score").collect()
    assert len(rows) == len(texts) + len(odd) and all(0 <= row.score <= 1 for row in rows)
    held_out = [row for row in rows if row.doc_id is not None and 400 <= row.doc_id < 900]
    assert np.mean([(row.score > 0.5) == (row.doc_id % 3 != 0) for row in held_out]) > 0.97
    assert len({row.score for row in rows if row.doc_id in (900, 901)}) == 1


def test_scores_without_labels_of_both_kinds(spark):
    documents = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, True)], "doc_id long, good boolean")
    assert {r.score for r in quality_scores(documents, fit_model(documents, labels.limit(0))).collect()} == {0.5}
    assert {round(r.score, 6) for r in quality_scores(documents, fit_model(documents, labels)).collect()} == {round(2 / 3, 6)}
    assert quality_scores(documents.limit(0), fit_model(documents.limit(0), labels)).count() == 0
