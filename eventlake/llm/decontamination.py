"""Benchmark passages in documents, found by a Wu-Manber search over words.

The patterns are the 10-word windows of the benchmark items. A search position
looks at a block of two words: a shift table says how far the next pattern that
could end there is away, so most positions are never looked at. Where the shift
is zero, the window's fingerprint picks the patterns of its bucket, and their
words are compared with the document's.

Many stretches of text are searched in step, as arrays of positions. The
patterns are positions in the benchmark's own text, so they take about ten
times its size in memory, however many windows overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.tables import staged
from eventlake.llm.words import Words, byte_values, column, combine, mix, slices, split_words

#: Benchmark text that one search holds; larger benchmarks are searched for in turn.
PART_BYTES = 16 << 20
#: Windows that one search position covers at most.
STRETCH = 256

_VALUES = byte_values(bytes(c for c in range(128) if not chr(c).isalnum()), lower=True)
_FOUND = "struct<n_words:bigint,hits:array<int>,items:array<string>>"


def _texts(words: Words, first: int, last: int) -> tuple[bytes, ...]:
    data = words.data
    return tuple(data[a:b].tobytes().lower() for a, b in zip(words.starts[first:last], words.ends[first:last], strict=True))


def _blocks(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    return hashes[at] if size == 1 else mix(hashes[at - 1] * np.uint64(3) + hashes[at])


class Patterns:
    """Shift table and buckets for patterns of one length in words."""

    def __init__(self, length: int, source: Words, at: np.ndarray, items: np.ndarray) -> None:
        """A pattern starts at each word ``at`` of ``source`` and belongs to the item of that number (-1: none)."""
        self.length, self.block, self.source = length, min(2, length), source
        prints = combine(source.hashes, length)[at]
        order = np.lexsort((items, prints))
        prints, at, items = prints[order], at[order], items[order]
        new = np.ones(len(at), bool)
        new[1:] = prints[1:] != prints[:-1]
        listed = items >= 0
        listed[1:] &= new[1:] | (items[1:] != items[:-1])
        self.prints, self.at = prints[new], at[new].astype(np.int32)
        self.items = items[listed].astype(np.int32)
        before = np.concatenate([[0], np.cumsum(listed)])
        self.items_at = before[np.append(np.flatnonzero(new), len(at))].astype(np.int32)
        self.mask = np.uint64((1 << max(12, (8 * len(self.at)).bit_length())) - 1)
        self.shifts = np.full(int(self.mask) + 1, length - self.block + 1, np.uint8)
        for end in range(self.block - 1, length):
            # Ends come in ascending order, so the smallest shift is written last.
            self.shifts[_blocks(source.hashes, self.at + end, self.block) & self.mask] = length - 1 - end

    def items_of(self, pattern: int) -> np.ndarray:
        return self.items[self.items_at[pattern] : self.items_at[pattern + 1]]

    def occurrences(self, words: Words) -> Iterator[tuple[int, int]]:
        """First word and number of the pattern for every occurrence in a slice of texts."""
        counts = np.diff(words.first)
        long = np.flatnonzero(counts >= self.length)
        parts = (counts[long] - self.length) // STRETCH + 1
        at = np.repeat(words.first[long] + self.length - 1, parts)
        at += STRETCH * (np.arange(len(at)) - np.repeat(np.cumsum(parts) - parts, parts))
        end = np.minimum(at + STRETCH, np.repeat(words.first[long + 1], parts))
        ends = []
        while len(at):
            shift = self.shifts[_blocks(words.hashes, at, self.block) & self.mask]
            ends.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, end = at[at < end], end[at < end]
        starts = np.concatenate([np.empty(0, np.int64), *ends]) - self.length + 1
        if not len(starts):
            return
        windows = words.hashes[starts[:, None] + np.arange(self.length)]
        prints = combine(windows.ravel(), self.length)[:: self.length]
        place = np.searchsorted(self.prints, prints)
        place = np.minimum(place, len(self.prints) - 1)
        same = self.prints[place] == prints
        for start, pattern in zip(starts[same].tolist(), place[same].tolist(), strict=True):
            at = int(self.at[pattern])
            if _texts(words, start, start + self.length) == _texts(self.source, at, at + self.length):
                yield start, pattern


def _all_words(texts: pa.Array) -> Words:
    """The words of many texts, found slice by slice, which needs less memory than all at once."""
    parts, n_bytes, n_words = [], 0, 0
    for start, end in slices(texts):
        words = split_words(texts[start:end], _VALUES)
        parts.append((words.data, words.text_at[1:] + n_bytes, words.starts + n_bytes, words.ends + n_bytes, words.hashes, words.first[1:] + n_words))
        n_bytes, n_words = n_bytes + len(words.data), n_words + len(words.hashes)
    data, text_at, starts, ends, hashes, first = map(np.concatenate, zip(*parts, strict=True))
    return Words(data, np.append(0, text_at), starts.astype(np.int32), ends.astype(np.int32), hashes, np.append(0, first))


def compile_patterns(texts: pa.Array, items: np.ndarray, window: int) -> list[Patterns]:
    """Searches for the windows of benchmark texts, one for each pattern length. ``items`` has each text's item number, -1 for none."""
    if not len(texts):
        return []
    words = _all_words(texts)
    counts = np.diff(words.first)
    found = []
    for size in np.unique(np.minimum(counts[counts > 0], window)).tolist():
        at = words.windows(size)[1] if size == window else words.first[:-1][counts == size]
        found.append(Patterns(size, words, at, items[np.searchsorted(words.first, at, "right") - 1]))
    return found


def _search(rows: DataFrame, patterns) -> DataFrame:
    """Add what one set of patterns finds to the ``found`` column. ``patterns`` broadcasts the searches and the item names."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document, before = batch.column(0), batch.column(1).to_pylist()
            texts = document.field("text").fill_null("")
            for start, end in slices(texts):
                words = split_words(texts[start:end], _VALUES)
                cover = np.zeros(len(words.hashes) + 1, np.int64)
                items = [set((old or {}).get("items") or ()) for old in before[start:end]]
                for i, old in enumerate(before[start:end]):
                    hits = np.array((old or {}).get("hits") or (), np.int64) + words.first[i]
                    np.add.at(cover, hits[::2], 1)
                    np.add.at(cover, hits[1::2], -1)
                searches, names = patterns.value
                for search_for in searches:
                    for at, pattern in search_for.occurrences(words):
                        cover[at] += 1
                        cover[at + search_for.length] -= 1
                        items[int(np.searchsorted(words.first, at, "right")) - 1] |= {names[k].as_py() for k in search_for.items_of(pattern)}
                hit = np.cumsum(cover[:-1]) > 0
                found = []
                for i in range(end - start):
                    own = np.concatenate([[False], hit[words.first[i] : words.first[i + 1]], [False]])
                    edges = np.flatnonzero(own[1:] != own[:-1])
                    found.append({"n_words": len(own) - 2, "hits": edges.tolist(), "items": sorted(items[i])})
                yield pa.RecordBatch.from_arrays([document[start:end], pa.array(found, batch.schema.field(1).type)], ["document", "found"])

    return rows.mapInArrow(search, rows.schema)


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find every occurrence of a benchmark window in every document.

    Words are runs of letters and digits, with A-Z lower-cased; every
    character beyond ASCII counts as a letter. A window is ``window`` neighbouring words of
    an item; an item with fewer words is one window.

    Returns each whole row of ``documents`` as ``document``, and ``found``:
    n_words, hits (start and end of each run of covered words, in turn) and
    items (the ids with an occurring window, as sorted strings). Null texts
    have no words. An item without an id still covers words but is not listed.
    Repeated items count once, repeated documents each for themselves.
    """
    rows = documents.withColumn("text", F.col("text").cast("string")).select(F.struct("*").alias("document"), F.lit(None).cast(_FOUND).alias("found"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").distinct()
    parts = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PART_BYTES) + 1
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow()
        own = pa.RecordBatch.from_arrays([pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], pa.string()) for c in own.columns], own.column_names)
        names = own["item"].drop_null().unique()
        numbers = pc.index_in(own["item"], names).fill_null(-1).to_numpy()
        patterns = compile_patterns(column(own, "text"), numbers, window), names
        rows = _search(rows if part == 0 else staged(rows, "passages"), documents.sparkSession.sparkContext.broadcast(patterns))
    return rows
