"""Quality rules: fixed rules on repetition and length, then a likelihood ratio against trusted documents.

The likelihood ratio compares two multinomials over hashed n-grams (words,
punctuation runs and word pairs): the trusted documents' and the whole
corpus's. Every n-gram is counted by its own 64-bit hash, however large the
corpus is; word pairs count only if trusted documents share them. One that the corpus uses much more often than the trusted
documents do speaks against a document. Two sums judge it, both normalised by
its length: the mean over all n-grams (boilerplate, tables, shouting), and the
sum of the strongly negative words over the square root of the length, which a
few abusive words in a long clean text still move.

All trusted documents give the counts, and the scores of all of them set the two
thresholds, so that all but a stated share of trusted text passes. For that, each is
scored as if the counts had been made without it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.tables import staged
from eventlake.llm.words import WHITE_SPACE, Words, byte_values, column, mix, slices, split_words

#: Different n-grams that a task counts before it passes the counts on.
GATHERED = 1 << 22
#: Added to both counts of an n-gram, so that rare ones say little.
PRIOR = 1.0
#: A word speaks strongly against a document from this log ratio on.
STRONG = -1.5
#: Log ratios nearer to 0 count as 0. No n-gram that the corpus has once can be further off: log(2) is less.
#: So the model holds only n-grams of which the trusted texts have two or would be expected to have one.
#: It grows with the vocabulary of the corpus, and every task holds it.
OFF_ZERO = 0.7

#: Bits of the map that tells trusted documents from others by a hash of their ids.
SLOTS = 1 << 26
#: The model keeps trusted counts up to this one. From there on, one text more or less hardly matters.
MANY = 127

_ASCII = bytes(range(128))
_ALNUM = bytes(c for c in _ASCII if chr(c).isalnum())
_WORDS = byte_values(WHITE_SPACE)
_LINES = byte_values(b"\n")
_LETTERS = byte_values(bytes(c for c in _ASCII if c not in _ALNUM), lower=True)
_MARKS = byte_values(_ALNUM + WHITE_SPACE + bytes(range(128, 256)))
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

METRICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, mean_ratio double, strong_ratio double"
_NAMES = [part.split()[0] for part in METRICS.split(", ")]


def _text_of(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))


def _per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[at[1:]] - sums[at[:-1]]


def base_rules(texts: pa.Array) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of a slice of texts, and whether they fail the fixed rules."""
    words = split_words(texts, _WORDS)
    count, at = np.diff(words.first), words.text_at
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[words.starts] += 1
    edges[words.ends] -= 1
    characters = (words.data & 0xC0) != 0x80
    lines = split_words(texts, _LINES)
    with_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_text = _text_of(lines)[with_word]
    _, first = np.unique(mix(lines.hashes[with_word] + line_text.astype(np.uint64)), return_index=True)
    repeated_lines = np.bincount(line_text, minlength=len(count)) - np.bincount(line_text[first], minlength=len(count))

    windows, start = words.windows(5)
    text = _text_of(words)
    _, which, found = np.unique(mix(windows + text[start].astype(np.uint64)), return_inverse=True, return_counts=True)
    start = start[found[which] > 1]
    cover = np.zeros(len(text) + 1, np.int64)
    np.add.at(cover, start, 1)
    np.add.at(cover, start + 5, -1)
    repeated = np.bincount(text[np.cumsum(cover[:-1]) > 0], minlength=len(count))
    return {
        "n_words": count,
        "word_chars": _per_text(characters & (np.cumsum(edges[:-1], dtype=np.int8) > 0), at),
        "n_symbols": _per_text(_SYMBOLS[words.data], at),
        "n_dup_lines": repeated_lines,
        "n_repeat_words": repeated,
        "base_failed": (count < 10) | (100 * repeated > 20 * count),
    }


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Hash and text of every n-gram of a slice; the single words and punctuation runs come first, and their number."""
    letters, marks = split_words(texts, _LETTERS), split_words(texts, _MARKS)
    pairs, at = letters.windows(2)
    text = _text_of(letters)
    hashes = np.concatenate([letters.hashes, marks.hashes, pairs])
    return hashes, np.concatenate([text, _text_of(marks), text[at]]), len(text) + len(marks.hashes)


@dataclass
class Ratios:
    """Log ratios of trusted to corpus frequency, by n-gram hash in ascending order; all others are 0.

    ``trusted`` has how often trusted texts have each n-gram (at most ``MANY``), ``share`` the trusted part of all n-grams.
    """

    hashes: np.ndarray
    values: np.ndarray
    trusted: np.ndarray | None = None
    share: float = 0.0

    def of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.values[at], 0)

    def without_own(self, hashes: np.ndarray, text: np.ndarray, single: int) -> np.ndarray:
        """The log ratios that trusted texts would get if each had not been counted (arguments as from :func:`ngrams`).

        Those that count as 0 in the model stay 0.
        """
        ratio = self.of(hashes).astype(float)
        at = np.flatnonzero(ratio)
        _, which, found = np.unique(mix(hashes[at] + text[at].astype(np.uint64)), return_inverse=True, return_counts=True)
        own, known = found[which], self.trusted[np.searchsorted(self.hashes, hashes[at])].astype(np.int64) if len(at) else at
        at, own, known = (part[known < MANY] for part in (at, own, known))
        left = known - own
        corpus = (known + PRIOR) / np.exp(ratio[at]) - own * self.share
        rest = np.log((left + PRIOR) / corpus)
        ratio[at] = np.where((np.abs(rest) < OFF_ZERO) | ((at >= single) & (left < 2)), 0, rest)
        return ratio


def ratio_scores(texts: pa.Array, ratios: Ratios, counted: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The two length-normalised scores of each text; 0 for texts without n-grams.

    ``counted`` texts are trusted ones that the ratios come from; their own part is taken out.
    """
    hashes, text, single = ngrams(texts)
    ratio, n = ratios.without_own(hashes, text, single) if counted else ratios.of(hashes), len(texts)
    total = np.maximum(np.bincount(text, minlength=n), 1)
    words = np.maximum(np.bincount(text[:single], minlength=n), 1)
    strong = np.where(ratio[:single] <= STRONG, ratio[:single], 0)
    return np.bincount(text, ratio, n) / total, np.bincount(text[:single], strong, n) / np.sqrt(words)


def marked_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """All texts (trusted, text). Trusted are those whose labels all say good and not toxic.

    Texts are not shuffled to meet their labels. The ids are, and leave a bitmap of bounded size over
    their hashes, which every task gets. Only texts whose hash trusted and other documents share are joined with the labels.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    good = labels.groupBy(doc_id).agg(F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("trusted"))
    good = staged(good.where("trusted AND doc_id IS NOT NULL"), "trusted-ids")
    texts = documents.select(doc_id, F.col("text").cast("string").alias("text"))
    slot, trusted = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)), F.coalesce("trusted", F.lit(False))

    slots = texts.select("doc_id").join(good, "doc_id", "left").groupBy(slot.alias("slot"))
    slots = slots.agg(F.max(trusted).alias("some"), F.min(trusted).alias("all")).where("some")
    place = F.bitmap_bit_position("slot")
    bits = (F.bitmap_construct_agg(F.when(kind, place)).alias(name) for name, kind in (("sure", F.col("all")), ("mixed", ~F.col("all"))))
    maps = staged(slots.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(*bits), "trusted-map")

    def has(name: str) -> Column:
        place = F.bitmap_bit_position(slot)
        byte = F.conv(F.hex(F.substring(F.col(name), (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
        return F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))

    near = texts.join(F.broadcast(maps), F.bitmap_bucket_number(slot) == F.col("part"), "left")
    mixed = near.where(has("mixed")).select("doc_id", "text").join(good, "doc_id", "left")
    return near.where(~has("mixed")).select(has("sure").alias("trusted"), "text").union(mixed.select(trusted.alias("trusted"), "text"))


def _summed(parts: list[np.ndarray]) -> np.ndarray:
    """Add up the counts of equal n-grams. Rows: hash, times seen, times seen in trusted texts."""
    rows = np.concatenate(parts, axis=1)
    rows = rows[:, np.argsort(rows[0])]
    first = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]])[: rows.shape[1]])
    return np.stack([rows[0, first], *(np.add.reduceat(row, first) if len(first) else row for row in rows[1:])])


def _counts(texts: DataFrame, pick: Callable) -> DataFrame:
    """Count n-grams of texts (trusted, text): ngram, seen, trusted; the row without an ngram has the totals.

    All texts add to ``seen``, those marked as trusted also to ``trusted``. ``pick`` gets a slice of texts. It returns
    each n-gram's hash and text, and which n-grams to list; the totals have all.
    """

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            marks, texts = batch.column(0).to_numpy(zero_copy_only=False), column(batch, "text")
            for start, end in slices(texts):
                hashes, text, listed = pick(texts[start:end])
                good = marks[start:end][text].astype(np.uint64)
                rows = np.stack([hashes, np.ones_like(hashes), good])
                yield _summed([rows[:, listed]]), rows[1:].sum(axis=1).astype(np.int64)

    def rows(counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(row.view(np.int64)) for row in counts], ["ngram", "seen", "trusted"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, new, total = np.empty((3, 0), np.uint64), [], np.zeros(2, np.int64)
        for part, sums in gathered(batches):
            new.append(part)
            total += sums
            if sum(p.shape[1] for p in new) >= max(GATHERED // 4, known.shape[1]):
                known, new = _summed([known, *new]), []
                if known.shape[1] >= GATHERED:
                    yield rows(known)
                    known = known[:, :0]
        yield rows(_summed([known, *new]))
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), *(pa.array([n]) for n in total)], ["ngram", "seen", "trusted"])

    counts = texts.mapInArrow(count, "ngram long, seen long, trusted long")
    return counts.groupBy("ngram").agg(F.sum("seen").alias("seen"), F.sum("trusted").alias("trusted"))


def ngram_counts(documents: DataFrame, trusted: DataFrame | np.ndarray) -> DataFrame:
    """How often the corpus and its trusted documents have each n-gram (ngram, seen, trusted); the row without an ngram has the totals.

    ``trusted`` has the trusted documents and ``documents`` the others; or it has the ids of a few trusted ones among
    ``documents``. Most word pairs of a corpus occur once, and moving them all would take more room than the texts. So pairs are
    listed only if the trusted documents have them twice or more: natural phrases, which speak for a text.
    """
    if isinstance(trusted, np.ndarray):
        chosen = F.coalesce(F.col("doc_id").isin(trusted.tolist()), F.lit(False))
        documents, trusted = documents.where(~chosen), documents.where(chosen)
    others, trusted = (
        texts.select(F.lit(mark).alias("trusted"), F.col("text").cast("string").alias("text")) for mark, texts in ((False, documents), (True, trusted))
    )

    def only_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, slice]:
        words = split_words(texts, _LETTERS)
        pairs, at = words.windows(2)
        return pairs, _text_of(words)[at], slice(None)

    common = _counts(trusted, only_pairs).where("ngram IS NOT NULL AND trusted > 1").select("ngram")
    common = staged(common, "pairs")
    common = np.sort(common.toArrow()["ngram"].to_numpy().view(np.uint64))
    common = documents.sparkSession.sparkContext.broadcast(Ratios(common, np.ones(len(common), bool)))

    def words_and_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, text, single = ngrams(texts)
        listed = np.ones(len(hashes), bool)
        listed[single:] = common.value.of(hashes[single:])
        return hashes, text, listed

    return _counts(others.union(trusted), words_and_pairs)


def _fit(others: DataFrame, trusted: DataFrame) -> Ratios:
    """The n-grams whose log ratio of trusted to corpus frequency is clearly off zero."""
    counts = staged(ngram_counts(others, trusted).where("ngram IS NULL OR seen > 1"), "ngrams")
    total = counts.where("ngram IS NULL").first()
    if not total or not total.trusted:
        return Ratios(np.empty(0, np.uint64), np.empty(0), np.empty(0, np.int8))
    share = total.trusted / total.seen
    ratio = F.log((F.col("trusted") + PRIOR) / (F.col("seen") * share + PRIOR)).cast("float").alias("ratio")
    known = F.least("trusted", F.lit(MANY)).cast("byte").alias("trusted")
    table = counts.where("ngram IS NOT NULL").select("ngram", ratio, known).where(F.abs("ratio") >= OFF_ZERO).toArrow()
    hashes = table["ngram"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Ratios(hashes[order], table["ratio"].to_numpy()[order], table["trusted"].to_numpy()[order], share)


def _thresholds(trusted: DataFrame, ratios, share: float) -> tuple[float, float]:
    """The scores that all but ``share`` of the trusted texts exceed."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = column(batch, "text")
            for start, end in slices(texts):
                scores = ratio_scores(texts[start:end], ratios.value, counted=True)
                yield pa.RecordBatch.from_arrays([pa.array(s) for s in scores], ["mean", "strong"])

    scores = staged(trusted.select("text").mapInArrow(score, "mean double, strong double"), "scores")
    below = int(share * (scores.count() - 1)) + 1
    limits = (scores.select(name).orderBy(name).limit(below).agg(F.max(name)).first()[0] for name in ("mean", "strong"))
    return tuple(-np.inf if limit is None else limit for limit in limits)


def _judge(ratios, limits: tuple[float, float]) -> Callable:
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document = batch.column(0)
            texts = document.field("text").fill_null("")
            for start, end in slices(texts):
                found = base_rules(texts[start:end])
                found["mean_ratio"], found["strong_ratio"] = ratio_scores(texts[start:end], ratios.value)
                good = (found["mean_ratio"] >= limits[0]) & (found["strong_ratio"] >= limits[1])
                found["kept"] = good & ~found["base_failed"]
                rows = pa.StructArray.from_arrays([pa.array(found[name]) for name in _NAMES], _NAMES)
                yield pa.RecordBatch.from_arrays([document[start:end], rows], ["document", "quality"])

    return judge


def quality(documents: DataFrame, labels: DataFrame, lost_share: float = 0.002) -> DataFrame:
    """Judge every document: its whole row as ``document``, and the counts, scores and verdict as ``quality``.

    ``labels`` (doc_id, quality, toxic) names trusted documents: those that
    every label calls good and none toxic. All of them are used. About ``lost_share`` of trusted text
    falls below each of the two thresholds.

    A null or empty text has no words and fails the fixed rules. Without
    trusted documents only the fixed rules decide. Repeated rows are judged
    each for itself. Further columns of ``documents`` stay inside ``document``,
    whatever their names.
    """
    texts = marked_texts(documents, labels)
    trusted = texts.where("trusted")
    ratios = documents.sparkSession.sparkContext.broadcast(_fit(texts.where("NOT trusted"), trusted))
    judge = _judge(ratios, _thresholds(trusted, ratios, lost_share))
    rows = documents.withColumn("text", F.col("text").cast("string")).select(F.struct("*").alias("document"))
    schema = f"document {rows.schema['document'].dataType.simpleString()}, quality struct<{METRICS.replace(' ', ':').replace(',:', ',')}>"
    return rows.mapInArrow(judge, schema)
