"""Removal of passages that an earlier document, or the same one earlier, has word for word.

A passage repeats if a window of 20 words does. Looking up every window of the
corpus would move more data than the texts themselves, so windows are filtered
first: each one is represented by its smallest 10-word phrase, about one phrase
for six words. Equal windows have equal phrases, so only windows whose phrase
occurs twice or more are looked up for their first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.tables import staged
from eventlake.llm.words import Words, byte_values, column, combine, slices, split_words

_VALUES = byte_values()
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Windows that a task gathers before it passes on each one's first occurrence.
GATHERED = 1 << 21


def _sliding(values: np.ndarray, size: int, pick=np.minimum) -> np.ndarray:
    """The smallest of each ``size`` neighbours."""
    out, width = values, 1
    while width < size:
        step = min(width, size - width)
        out = pick(out[:-step], out[step:])
        width += step
    return out


class Phrases:
    """The phrases of a slice of texts and the windows they stand for."""

    def __init__(self, words: Words, window: int, phrase: int) -> None:
        last = np.repeat(words.first[1:], np.diff(words.first))
        n = max(len(words.hashes) - window + 1, 0)
        self.span = window - phrase + 1
        self.inside = np.arange(window, window + n) <= last[:n]
        self.hashes = combine(words.hashes, phrase) if n else np.empty(0, np.uint64)
        self.smallest = _sliding(self.hashes, self.span) if n else self.hashes

    def chosen(self) -> np.ndarray:
        """First words of the phrases that stand for a window."""
        if not len(self.smallest):
            return np.empty(0, np.int64)
        own = np.where(self.inside, self.smallest, 0)
        edge = np.zeros(self.span - 1, np.uint64)
        most = _sliding(np.concatenate([edge, own, edge]), self.span, np.maximum)
        return np.flatnonzero((most == self.hashes) & (most > 0))

    def windows(self, repeated: np.ndarray) -> np.ndarray:
        """First words of the windows whose phrase is among the ``repeated`` ones."""
        if not len(self.smallest):
            return np.empty(0, np.int64)
        values = np.full(len(self.hashes), _NONE)
        values[repeated] = self.hashes[repeated]
        return np.flatnonzero(self.inside & (_sliding(values, self.span) == self.smallest))


def _positions(lists: pa.Array, words: Words) -> np.ndarray:
    """Positions inside texts, listed for each text, as positions in the slice."""
    counts = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy().astype(np.int64) + np.repeat(words.first[:-1], counts)


def _repeated_phrases(keyed: DataFrame, window: int, phrase: int) -> DataFrame:
    """For each text key, where the phrases start that occur twice or more in the corpus."""

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = column(batch, "text"), batch.column(0).to_numpy()
            for start, end in slices(texts):
                words = split_words(texts[start:end], _VALUES)
                found = Phrases(words, window, phrase)
                at = found.chosen()
                text = np.searchsorted(words.first, at, "right") - 1
                columns = [found.hashes[at].view(np.int64), keys[start:end][text], (at - words.first[text]).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["phrase", "key", "at"])

    found = keyed.select("key", "text").mapInArrow(phrases, "phrase long, key long, at int")
    repeated = found.groupBy("phrase").agg(F.count("*").alias("n")).where("n > 1").select("phrase")
    repeated = staged(repeated, "phrases")
    return found.join(repeated, "phrase").groupBy("key").agg(F.collect_list("at").alias("repeated"))


def _first_windows(rows: DataFrame, window: int, phrase: int) -> DataFrame:
    """For each text key, where the looked-up windows start that occur nowhere earlier."""

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            texts, keys, ids = column(batch, "text"), batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for start, end in slices(texts):
                words = split_words(texts[start:end], _VALUES)
                at = Phrases(words, window, phrase).windows(_positions(batch.column(3)[start:end], words))
                text = np.searchsorted(words.first, at, "right") - 1
                hashes = combine(words.hashes, window)[at] if len(at) else np.empty(0, np.uint64)
                yield hashes.view(np.int64), ids[start:end][text], at - words.first[text], keys[start:end][text]

    def earliest(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
        order = np.lexsort(columns[::-1])
        hashes = columns[0][order]
        order = order[np.concatenate([[True], hashes[1:] != hashes[:-1]])] if len(order) else order
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c[order], t) for c, t in zip(columns, types, strict=True)], ["window", "doc_id", "at", "key"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for part in gathered(batches):
            parts.append(part)
            size += len(part[0])
            if size >= GATHERED:
                yield earliest(parts)
                parts, size = [], 0
        if parts:
            yield earliest(parts)

    found = rows.select("key", "order_id", "text", "repeated").where("repeated IS NOT NULL")
    found = found.mapInArrow(windows, "window long, doc_id long, at int, key long")
    first = found.groupBy("window").agg(F.min(F.struct("doc_id", "at", "key")).alias("first"))
    return first.groupBy("first.key").agg(F.collect_list("first.at").alias("first"))


def without_repeats(documents: DataFrame, window: int = 20, phrase: int = 10, layout: bool = False) -> DataFrame:
    """Remove each word covered by a window whose word sequence also starts earlier.

    Words are split at ASCII white space and compared unchanged. Earlier means
    in a document with a smaller doc_id, or earlier in the same one; documents
    without an id come last. Windows are judged on the input, not on what is left.

    Returns each whole row of ``documents`` as ``document``, with n_words,
    n_removed and ``kept_text``: the kept words joined by one blank, or with
    ``layout`` in their own white space, line breaks included. A null text
    has no words. Rows that repeat a doc_id count as versions of one document;
    rows that repeat its text too get equal results.
    """
    rows = documents.withColumn("text", F.col("text").cast("string")).select(F.struct("*").alias("document"))
    doc_id, text = F.col("document.doc_id").cast("long"), F.col("document.text")
    key, order_id = F.xxhash64(doc_id, text).alias("key"), F.coalesce(doc_id, F.lit(2**63 - 1)).alias("order_id")
    keyed = rows.select(key, order_id, text.alias("text"))
    repeated = staged(_repeated_phrases(keyed, window, phrase), "repeated-phrases")
    first = staged(_first_windows(keyed.join(repeated, "key"), window, phrase), "first-windows")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document = batch.column(0)
            texts = document.field("text").fill_null("")
            for start, end in slices(texts):
                words = split_words(texts[start:end], _VALUES)
                again = Phrases(words, window, phrase).windows(_positions(batch.column(1)[start:end], words))
                cover = np.zeros(len(words.hashes) + 1, np.int64)
                is_first = np.zeros(len(words.hashes) + 1, bool)
                is_first[_positions(batch.column(2)[start:end], words)] = True
                again = again[~is_first[again]]
                np.add.at(cover, again, 1)
                np.add.at(cover, again + window, -1)
                kept = np.cumsum(cover[:-1]) == 0
                columns = [np.diff(words.first), _removed(kept, words.first), _laid_out(words, kept) if layout else _joined(words, kept)]
                yield pa.RecordBatch.from_arrays([document[start:end], *map(pa.array, columns)], ["document", "n_words", "n_removed", "kept_text"])

    joined = rows.withColumn("key", key).join(repeated, "key", "left").join(first, "key", "left")
    schema = f"document {rows.schema['document'].dataType.simpleString()}, n_words long, n_removed long, kept_text string"
    return joined.select("document", "repeated", "first").mapInArrow(remove, schema)


def _removed(kept: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(~kept)])
    return sums[first[1:]] - sums[first[:-1]]


def _joined(words: Words, kept: np.ndarray) -> list[str]:
    """The kept words of each text, joined by one blank."""
    starts, ends, data = words.starts[kept], words.ends[kept], words.data
    lengths = ends - starts + 1
    out = np.full(int(lengths.sum()), ord(" "), np.uint8)
    at = np.cumsum(lengths) - lengths
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
    place = np.ones(len(out), bool)
    place[at + lengths - 1] = False
    out[place] = data[inside]
    counts = np.concatenate([[0], np.cumsum(kept)])[words.first]
    ends_at = np.concatenate([[0], np.cumsum(lengths)])[counts]
    return [out[a : max(a, b - 1)].tobytes().decode() for a, b in zip(ends_at[:-1], ends_at[1:], strict=True)]


def _laid_out(words: Words, kept: np.ndarray) -> list[str]:
    """Each text without its removed words. Of the white space on both sides of a gap, the one with more line breaks stays."""
    data, edges = words.data.tobytes(), np.flatnonzero(np.diff(np.concatenate([[True], kept, [True]]).astype(np.int8)))
    out = []
    for i, (first, last) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
        at, end, parts = int(words.text_at[i]), int(words.text_at[i + 1]), []
        inside = edges[np.searchsorted(edges, first, "right") : np.searchsorted(edges, last)].tolist()
        cuts = [first] * (first < last and not kept[first]) + inside + [last] * (first < last and not kept[last - 1])
        for a, b in zip(cuts[::2], cuts[1::2], strict=True):
            before = data[words.ends[a - 1] : words.starts[a]] if a > first else b""
            after = data[words.ends[b - 1] : words.starts[b]] if b < last else b""
            parts.append(data[at : words.ends[a - 1]] if a > first else b"")
            if a > first and b < last:
                parts.append(max(before, after, key=lambda gap: gap.count(b"\n")))
            at = int(words.starts[b]) if b < last else end
        out.append(b"".join([*parts, data[at:end]]).decode())
    return out
