"""Conversations as token trees: shared initial turns are stored once.

Conversations are sorted by their turns, so those that begin alike are
neighbours, and packed into trees of bounded size. A tree lists the tokens of its
turns depth-first. Each turn names the token ranges of the turns before it: a
token attends to those and to the earlier tokens of its own turn. Its position
counts from the start of the conversation.

An assistant turn reads ``<s>text</s>``, any other ``[INST]role``, a line feed,
``text[/INST]``. The four control strings are single tokens. In texts they are
written with a backslash after the first character, and one more if there are some
already, so the original text can always be restored.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")
#: Tokens after which a tree takes no further conversation.
TREE_TOKENS = 16_384
#: Parquet row groups for trees: a tree is a large row, and readers take thousands of rows of a row group at once.
TREE_GROUP_MB = 1
#: How the byte-pair vocabulary expects texts to be split.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer runs of white space are encoded in pieces of this length, as the encoder cannot take them whole.
BLANKS = 50_000

_LONG_BLANKS = re.compile(rf"(?<!\s)\s{{{BLANKS},}}")
_ESCAPE = re.compile(r"(<|\[)(\\*)(?=/?s>|/?INST\])")
_UNESCAPE = re.compile(r"(<|\[)\\(\\*)(?=/?s>|/?INST\])")
_TREE = (
    "tokens array<int>, positions array<int>, loss array<boolean>, turns array<struct<start:int,end:int,before:array<struct<start:int,end:int>>>>, "
    "conversations array<struct<conv_id:bigint,last_turn:int>>"
)


def escape(text: str) -> str:
    """Write control strings in a text so that they are no longer any."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _UNESCAPE.sub(r"\1\2", text)


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Byte-pair ranks of a ``.tiktoken`` file; by default the multilingual one in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _encoding(ranks: dict[bytes, int]):
    import tiktoken

    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={text: len(ranks) + i for i, text in enumerate(CONTROLS)})


def _encode(encoding, text: str) -> list[int]:
    """The tokens of a text; control strings in it are ordinary text."""
    cuts = [at for run in _LONG_BLANKS.finditer(text) for at in range(run.start() + BLANKS, run.end() + 1, BLANKS)]
    return [token for start, end in zip([0, *cuts], [*cuts, len(text)], strict=True) for token in encoding.encode_ordinary(text[start:end])]


def _before(last: dict | None) -> list[dict]:
    """The token ranges of a turn and all turns before it; neighbours are one range."""
    if not last:
        return []
    *ranges, end = [*last["before"], {"start": last["start"], "end": last["start"]}]
    if ranges and ranges[-1]["end"] == last["start"]:
        end = ranges.pop()
    return [*ranges, {"start": end["start"], "end": last["end"]}]


def _turn_tokens(encoding, role: str, text: str) -> tuple[list[int], list[bool]]:
    start, end, instruct, answer = (encoding.encode_single_token(c) for c in CONTROLS)
    body = _encode(encoding, escape(text))
    if role == "assistant":
        return [start, *body, end], [False, *[True] * len(body), False]
    head = _encode(encoding, escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n")
    return [instruct, *head, *body, answer], [False] * (len(head) + len(body) + 2)


class _Tree:
    """A prefix tree of conversations that come in sorted order."""

    def __init__(self) -> None:
        self.row: dict = {name: [] for name in ("tokens", "positions", "loss", "turns", "conversations")}
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, encoding, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        row = self.row
        for turn in turns[shared:]:
            tokens, loss = _turn_tokens(encoding, *turn)
            last = row["turns"][self.path[-1][1]] if self.path else None
            first = row["positions"][last["end"] - 1] + 1 if last else 0
            start = len(row["tokens"])
            row["turns"].append({"start": start, "end": start + len(tokens), "before": _before(last)})
            row["tokens"] += tokens
            row["loss"] += loss
            row["positions"] += range(first, first + len(tokens))
            self.path.append((turn, len(row["turns"]) - 1))
        row["conversations"].append({"conv_id": conv_id, "last_turn": self.path[-1][1]})


def conversation_trees(conversations: DataFrame, vocabulary: dict[bytes, int] | None = None) -> DataFrame:
    """Pack all conversations (rows conv_id, turn, role, text) into token trees.

    Turns are ordered by ``turn`` (nulls first), then role and text; repeated rows are turns of
    their own. A null role or text is empty; rows without a conv_id form one conversation. One row per
    tree: tokens, positions, loss (assistant text only), turns with the ranges of the turns
    before them, and the last turn of each conversation. Write them with a ``parquet.block.size`` of TREE_GROUP_MB.
    """
    ranks = conversations.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    whole = whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select("conv_id", "turns")
    schema = pa.schema([("tokens", pa.list_(pa.int32())), ("positions", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_()))])
    span = [("start", pa.int32()), ("end", pa.int32())]
    schema = schema.append(pa.field("turns", pa.list_(pa.struct([*span, ("before", pa.list_(pa.struct(span)))]))))
    schema = schema.append(pa.field("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())]))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, tree = _encoding(ranks.value), _Tree()
        for batch in batches:
            for conv_id, turns in zip(batch.column(0), batch.column(1), strict=True):
                tree.add(encoding, conv_id.as_py(), [(t["role"], t["text"]) for t in turns.as_py()])
                if len(tree.row["tokens"]) >= TREE_TOKENS:
                    yield pa.RecordBatch.from_pylist([tree.row], schema)
                    tree = _Tree()
        if tree.row["conversations"]:
            yield pa.RecordBatch.from_pylist([tree.row], schema)

    return whole.mapInArrow(pack, _TREE)


def read_trees(trees: DataFrame, vocabulary: dict[bytes, int] | None = None) -> DataFrame:
    """Restore every conversation from token trees.

    Returns conv_id, ``formatted`` (its text with control strings), turns (role and text, as they
    were) and ``learned`` (the texts under the loss mask, as they were).
    """
    ranks = trees.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("turns", turn), ("learned", pa.list_(pa.string()))])

    def read_turn(formatted: str) -> dict:
        if formatted.startswith(CONTROLS[0]):
            return {"role": "assistant", "text": unescape(formatted[len(CONTROLS[0]) : -len(CONTROLS[1])])}
        role, _, text = formatted[len(CONTROLS[2]) : -len(CONTROLS[3])].partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        return {"role": role, "text": unescape(text)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in batches:
            for tree in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):  # one at a time: a batch may have hundreds
                texts, learned = [], []
                for t in tree["turns"]:
                    tokens, loss = (tree[name][t["start"] : t["end"]] for name in ("tokens", "loss"))
                    texts.append(encoding.decode(tokens))
                    learned.append(unescape(encoding.decode([token for token, own in zip(tokens, loss, strict=True) if own])))
                at, at_end = ({t[side]: i for i, t in enumerate(tree["turns"])} for side in ("start", "end"))
                for conversation in tree["conversations"]:
                    last = tree["turns"][conversation["last_turn"]]
                    path = [i for span in last["before"] for i in range(at[span["start"]], at_end[span["end"]] + 1)] + [conversation["last_turn"]]
                    row = {"conv_id": conversation["conv_id"], "formatted": "".join(texts[i] for i in path)}
                    row |= {"turns": [read_turn(texts[i]) for i in path], "learned": [learned[i] for i in path]}
                    yield pa.RecordBatch.from_pylist([row], schema)

    return trees.mapInArrow(read, "conv_id long, formatted string, turns array<struct<role:string,text:string>>, learned array<string>")
