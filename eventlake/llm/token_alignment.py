"""Alignment of two tokenizers: which tokens of one cover the same text as which tokens of the other.

A text is encoded by a byte-level vocabulary and by a piece vocabulary. Each token ends at
some byte of the text. Places where tokens of both end cut the text into groups: they are
the intersection of two dictionaries from end to token number, and in order they slice both lists of ids.
Within a group, tokens whose bytes overlap are linked.

How many documents link a pair of ids tells how well these two stand for each other. Few pairs make up most
links, so pairs that hold more than a fixed share of all links, of which there can be only so many, are
broadcast; all others are joined by a shuffle, in which no pair can then be large.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.chat_format import PATTERN
from eventlake.llm.tables import staged
from eventlake.llm.words import column, slices

#: Most pairs of ids that are broadcast.
FREQUENT_PAIRS = 500_000

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a:int,b:int,times:int>>"
#: Runs of white space from this length on are encoded another way.
LONG_BLANKS = 50_000

_NAMES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]
_LONG_BLANKS = re.compile(rf"(?<!\s)\s{{{LONG_BLANKS}}}")
_SPACE = "▁"


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is visible, else one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = count(256)
    return {chr(byte if byte in visible else next(others)): byte for byte in range(256)}


class Tokenizers:
    """Both tokenizers, and the bytes of each of their tokens.

    The byte-level vocabulary must number its merges in order, as is usual. It is then also a table of ranks for ``tiktoken``,
    which gives the same ids several times faster, but cannot take white space without end.
    """

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_str(byte_level)
        self._whole.encode_special_tokens = True  # their strings in a text are ordinary text
        self._pieces = SentencePieceProcessor(model_proto=pieces)
        alphabet = _byte_alphabet()
        vocabulary = self._whole.get_vocab(with_added_tokens=False)
        ranks = {bytes(map(alphabet.__getitem__, token)): i for token, i in vocabulary.items() if alphabet.keys() >= set(token)}
        self._ranks = Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes_a = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            self.bytes_a[i] = token
        names = self._pieces.id_to_piece(list(range(self._pieces.get_piece_size())))
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self._pieces.is_byte(i) else name.replace(_SPACE, " ").encode() for i, name in enumerate(names)]

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """The ids of a text behind a blank; none if the pieces do not spell it, or if it is empty."""
        b = self._pieces.encode(text, num_threads=1)
        if not text or b"".join(map(self.bytes_b.__getitem__, b)) != f" {text}".encode():
            return [], []
        if len(text) >= LONG_BLANKS and _LONG_BLANKS.search(text):
            return self._whole.encode(f" {text}", add_special_tokens=False).ids, b
        return self._ranks.encode_ordinary(f" {text}"), b


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Match two tokenizations of one text by the bytes where their tokens end.

    Returns where groups of tokens that cover the same bytes end in both lists, and the linked tokens of both.
    """
    at_a, at_b = dict(zip(ends_a.tolist(), count(1))), dict(zip(ends_b.tolist(), count(1)))
    common = sorted(at_a.keys() & at_b.keys())
    cuts_a, cuts_b = (np.fromiter(map(at.__getitem__, common), np.int64, len(common)) for at in (at_a, at_b))
    # Expand all groups at once: two tokens that overlap do so up to the nearer of their ends, so there is a link for every end.
    ends = np.concatenate([ends_a, np.delete(ends_b, cuts_b - 1)])
    return cuts_a, cuts_b, np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)


def in_groups(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> np.ndarray:
    """The items of both lists, each group's of ``a`` before its ones of ``b``."""
    out = np.empty(len(a) + len(b), a.dtype)
    sizes_a, sizes_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
    out[np.arange(len(a)) + np.repeat(cuts_b - sizes_b, sizes_a)] = a
    out[np.arange(len(b)) + np.repeat(cuts_a, sizes_b)] = b
    return out


def aligned_tokens(documents: DataFrame, byte_level_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """Align the tokens of every whole text of ``documents`` (doc_id, text).

    ``byte_level_path`` names a byte-level vocabulary (JSON), ``pieces_path`` a piece model; by default those in
    the folder TOKENIZER_DIR. Returns doc_id, the numbers of tokens, groups and links, the ``groups`` as text
    (``a1,a2|b1;a3|b2`` for two groups of ids) and the distinct linked id pairs with their number in the text.
    Texts that are null, empty or not spelled by their tokens have no tokens, groups or links. Repeated rows are
    aligned each for itself.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level_path or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    with open(pieces_path or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        files = documents.sparkSession.sparkContext.broadcast((byte_level, file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(*files.value)
        size_a, size_b = (np.array([len(token) for token in tokens]) for tokens in (tokenizers.bytes_a, tokenizers.bytes_b))
        # Each id as text with what follows it: a comma, or the end of its side of a group.
        shown = [f"{i}{sign}" for sign in ",|;" for i in range(max(len(size_a), len(size_b)))]
        kinds = len(shown) // 3

        def row(text: str) -> tuple:
            a, b = (np.array(ids, np.int64) for ids in tokenizers.encode(text))
            cuts_a, cuts_b, linked_a, linked_b = align(np.cumsum(size_a[a]), np.cumsum(size_b[b]))
            links, times = np.unique(a[linked_a] << 32 | b[linked_b], return_counts=True)
            a[cuts_a - 1] += kinds
            b[cuts_b - 1] += 2 * kinds
            groups = "".join(map(shown.__getitem__, in_groups(a, b, cuts_a, cuts_b).tolist()))
            return len(a), len(b), len(cuts_a), len(linked_a), groups[:-1], links, times

        for batch in batches:
            texts = column(batch, "text")
            for start, end in slices(texts):
                *columns, links, times = zip(*map(row, texts[start:end].to_pylist()), strict=True)
                pairs, n = np.concatenate(links), [0, *accumulate(map(len, links))]
                linked = [pa.array(values.astype(np.int32)) for values in (pairs >> 32, pairs & 0xFFFFFFFF, np.concatenate(times))]
                lists = pa.ListArray.from_arrays(pa.array(n, pa.int32()), pa.StructArray.from_arrays(linked, ["a", "b", "times"]))
                columns = [pa.array(values, kind) for values, kind in zip(columns, [pa.int64()] * 4 + [pa.string()], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:end], *columns, lists], _NAMES)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id long, {ALIGNED}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many rows of ``aligned`` link each pair of ids (a, b, n_docs), and whether no other pair of ``a`` is in more."""
    pairs = staged(aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("n_docs")), "token-pairs")
    highest = pairs.groupBy("a").agg(F.max("n_docs").alias("highest"))
    return pairs.join(highest, "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("highest")).alias("best"))


def scored_links(aligned: DataFrame) -> DataFrame:
    """Judge each row's links by the counts of their pairs over all rows.

    ``aligned`` is a written table with the column ``links`` of :func:`aligned_tokens`. Its other columns are returned with
    ``n_best``, the links whose pair is the most common one of its first id (ties included), and
    ``count_sum``, the sum of all links' counts. Rows without links have 0 in both.
    """
    aligned = staged(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = staged(pair_counts(aligned), "pair-counts")
    total = counts.agg(F.sum("n_docs")).first()[0] or 0
    frequent = F.col("n_docs") * FREQUENT_PAIRS > total  # true for fewer than FREQUENT_PAIRS pairs, as they share the total
    links = aligned.select("_row", F.inline("links"))
    common = F.broadcast(counts.where(frequent))
    rare = links.join(F.broadcast(counts.where(frequent).select("a", "b")), ["a", "b"], "left_anti").join(counts.where(~frequent), ["a", "b"])
    sums = (F.sum(F.col("times") * F.col("best").cast("long")).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
    parts = [part.groupBy("_row").agg(*sums) for part in (links.join(common, ["a", "b"]), rare)]
    scores = parts[0].union(parts[1]).groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("links").join(scores, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
