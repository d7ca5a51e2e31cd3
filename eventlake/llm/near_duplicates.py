"""Groups of near-identical documents, found by a Hamming join of b-bit MinHash signatures.

A document is the set of its word shingles. Its signature has 48 symbols of 16
bits, each the low bits of one MinHash: two documents differ in a symbol with
probability 1 - similarity. The signature is cut into 8 chunks of 6 symbols.
Two signatures that differ in at most 15 symbols have a chunk with at most one
differing symbol (pigeonhole), so a key for each chunk and each left-out symbol
brings every such pair together. At a similarity of 0.85 about 7 symbols
differ; all 8 chunks fail with a probability of 6 in a million.

Documents that share a key are compared with one of them, the key's pivot, and
with the others of that pivot, always on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.tables import connected, staged
from eventlake.llm.words import byte_values, column, combine, mix, slices, split_words

CHUNKS, SYMBOLS = 8, 6
#: Documents compared with each other in one task; larger groups are split into such blocks.
BLOCK = 256
_FACTORS = mix(np.arange(1, CHUNKS * SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)
_CELLS = 1 << 24


def shingle_sets(texts: pa.Array, size: int) -> Iterator[list[np.ndarray]]:
    """For each slice of the texts, the sorted distinct shingle fingerprints of each text.

    A text with fewer than ``size`` words has its whole word sequence as one shingle.
    """
    values = byte_values(lower=True)
    for start, end in slices(texts):
        words = split_words(texts[start:end], values)
        shingles, at = words.windows(size)
        cut = np.searchsorted(at, words.first)
        sets = []
        for i in range(end - start):
            first, last = words.first[i], words.first[i + 1]
            short = 0 < last - first < size
            sets.append(combine(words.hashes[first:last], last - first) if short else np.unique(shingles[cut[i] : cut[i + 1]]))
        yield sets


def set_id(shingles: np.ndarray) -> int:
    """A fingerprint of a set of shingles."""
    return int(mix(shingles).sum(dtype=np.uint64).view(np.int64))


def signature_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of join keys for each non-empty set: its chunks with each symbol left out in turn."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    shingles = np.concatenate(sets)
    symbols = np.empty((len(sets), CHUNKS * SYMBOLS), np.uint64)
    for k, factor in enumerate(_FACTORS):
        ranks = shingles * factor
        ranks ^= ranks >> np.uint64(32)
        symbols[:, k] = np.minimum.reduceat(ranks, starts)
    symbols = mix(symbols) & np.uint64(0xFFFF)
    keys = np.empty_like(symbols)
    for k in range(CHUNKS * SYMBOLS):
        chunk = symbols[:, k // SYMBOLS * SYMBOLS : (k // SYMBOLS + 1) * SYMBOLS].copy()
        chunk[:, k % SYMBOLS] = 0x10000 + k
        keys[:, k] = combine(chunk.ravel(), SYMBOLS)[::SYMBOLS]
    return keys.view(np.int64)


def signatures(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Each document's set size, set fingerprint and join keys (both null without words)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch.column(0), 0
            for sets in shingle_sets(column(batch, "text"), shingle_words):
                full = [i for i, s in enumerate(sets) if len(s)]
                keys: list = [None] * len(sets)
                if full:
                    for i, row in zip(full, signature_keys([sets[i] for i in full]), strict=True):
                        keys[i] = row
                yield pa.RecordBatch.from_arrays(
                    [
                        ids[done : done + len(sets)],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                        pa.array(keys, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_id", "keys"],
                )
                done += len(sets)

    columns = documents.select(F.col("doc_id").cast("long"), "text")
    return columns.mapInArrow(describe, "doc_id long, n_shingles long, set_id long, keys array<long>")


def linked_sets(group: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its linked group, by exact Jaccard similarity."""
    sizes = np.array([len(s) for s in group])
    shingles, column_of = np.unique(np.concatenate(group), return_inverse=True)
    row_of = np.repeat(np.arange(len(group)), sizes)
    shared = np.zeros((len(group), len(group)))
    step = max(1, _CELLS // len(group))
    order = np.argsort(column_of, kind="stable")
    row_of, column_of = row_of[order], column_of[order]
    for start in range(0, len(shingles), step):
        a, b = np.searchsorted(column_of, (start, start + step))
        has = np.zeros((len(group), min(step, len(shingles) - start)), np.float32)
        has[row_of[a:b], column_of[a:b] - start] = 1
        shared += has @ has.T
    link = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    first = np.arange(len(group))
    while True:
        smaller = np.where(link, first[None, :], len(group)).min(1)
        smaller = smaller[smaller]
        if (smaller == first).all():
            return first
        first = smaller


def _compare(groups: DataFrame, keys: list[str], shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between the sets of each group of texts, enough to connect what is linked."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("set_id")
        sets = [s for part in shingle_sets(pa.array(rows["text"], pa.string()), shingle_words) for s in part]
        first = linked_sets(sets, percent)
        ids = rows["set_id"].to_numpy()
        found = first != np.arange(len(first))
        return pd.DataFrame({"a": ids[found], "b": ids[first[found]]})

    return groups.groupBy(*keys).applyInPandas(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Give each document the smallest doc_id that it is linked with, directly or through others.

    Two documents are linked if their sets of ``shingle_words``-word shingles
    (A-Z lower-cased, words split at ASCII white space) have a Jaccard
    similarity of at least ``percent`` / 100.

    Returns doc_id, n_shingles, component_id and kept for every row of
    ``documents`` (columns doc_id, text; others are ignored). Texts that are
    null or have no words are linked with nothing and kept. Rows that repeat a
    doc_id are judged each by its own text. A row without a doc_id is kept only
    if its whole group has none.
    """
    rows = staged(signatures(documents, shingle_words), "signatures")
    sets = rows.where("set_id IS NOT NULL").groupBy("set_id")
    sets = staged(sets.agg(F.min("doc_id").alias("doc_id"), F.any_value("keys").alias("keys")), "sets")

    # Millions of keys are shuffled here, so each carries only the fingerprint of its set.
    keyed = sets.select(F.explode("keys").alias("key"), "set_id")
    pivots = keyed.groupBy("key").agg(F.min("set_id").alias("pivot"), F.max("set_id").alias("last"))
    pivots = staged(pivots.where("pivot <> last").drop("last"), "pivots")
    members = staged(keyed.join(pivots, "key").select("pivot", "set_id").distinct(), "candidates")

    sizes = members.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    place = F.expr("IF(set_id = pivot, sequence(0, blocks - 1), array(CAST(pmod(xxhash64(set_id), blocks) AS INT)))")
    placed = members.join(sizes, "pivot").select("pivot", "set_id", "blocks", place.alias("places"))
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    wanted = sets.select("doc_id", "set_id").join(members, "set_id", "left_semi")
    texts = staged(_texts_of(texts, wanted, shingle_words), "candidate-texts")
    groups = placed.join(texts, "set_id").select("pivot", F.explode("places").alias("block"), "set_id", "text")
    links = staged(_compare(groups, ["pivot", "block"], shingle_words, percent), "pivot-links")
    roots = connected(links)

    split = placed.where("blocks > 1")
    if not split.isEmpty():
        links = links.union(_across_blocks(split, roots, texts, shingle_words, percent))
        roots = connected(links)

    named = sets.select("set_id", "doc_id").join(roots.withColumnRenamed("id", "set_id"), "set_id", "left")
    named = named.select("set_id", "doc_id", F.coalesce("root", "set_id").alias("root"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "root").select("set_id", "component_id")
    out = rows.drop("keys").join(named, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    out = out.select("doc_id", "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _texts_of(documents: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """One text for each wanted set. Where rows share a doc_id, the one that has the set."""
    found = documents.join(wanted, documents["doc_id"].eqNullSafe(wanted["doc_id"])).select("set_id", "text")

    def matching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (s for part in shingle_sets(column(batch, "text"), shingle_words) for s in part)
            right = [len(s) > 0 and set_id(s) == i for s, i in zip(sets, batch.column(0).to_pylist(), strict=True)]
            yield batch.filter(pa.array(right, pa.bool_()))

    return found.mapInArrow(matching, "set_id long, text string")


def _across_blocks(split: DataFrame, roots: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links that cross the blocks of a large group.

    Members already linked with their pivot need no more links among each
    other. The rest, in blocks of their own, meet every block of the group.
    """
    root_of = roots.withColumnRenamed("id", "set_id")
    pivot_root = roots.selectExpr("id AS pivot", "root AS pivot_root")
    known = split.join(root_of, "set_id", "left").join(pivot_root, "pivot", "left")
    joined = F.coalesce("root", "set_id") == F.coalesce("pivot_root", "pivot")
    rest = known.where(~joined).select("pivot", "set_id", "blocks")
    parts = rest.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    rest = rest.join(parts, "pivot").withColumn("part", F.expr("CAST(pmod(xxhash64(set_id, 1), parts) AS INT)"))
    rest = rest.select("pivot", "part", F.expr("explode(sequence(0, blocks - 1))").alias("block"), "set_id")
    whole = split.join(parts, "pivot").where("set_id <> pivot")
    whole = whole.select("pivot", F.expr("explode(sequence(0, parts - 1))").alias("part"), F.col("places")[0].alias("block"), "set_id")
    groups = rest.union(whole).join(texts, "set_id")
    return staged(_compare(groups, ["pivot", "part", "block"], shingle_words, percent), "block-links")


def without_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id.

    Rows that repeat a kept document's doc_id and text count as copies too.
    All columns of ``documents`` stay.
    """
    kept = near_duplicates(documents, shingle_words, percent).where("kept").select("doc_id").distinct()
    same = documents["doc_id"].cast("long").eqNullSafe(kept["doc_id"])
    return documents.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
