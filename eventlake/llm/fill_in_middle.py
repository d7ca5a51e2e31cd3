"""Fill-in-the-middle examples: cut a document at two line ends and move its middle to the end.

One regular expression matches a whole text as a repeated line. The ``regex``
library keeps every repetition of a group, so that one match gives the number of
lines and all places where the text may be cut. Spark does the rest: it draws the two
cuts and the order of the parts from a hash of the document's id, so reruns agree.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")

# Possessive, as a line never has to be matched in another way.
_LINES = regex.compile(r"((?>[^\n]*+\n|[^\n]++))*+")
_CUTS = StructType([StructField(name, LongType()) for name in ("n", "first", "second")])


@F.arrow_udf(_CUTS)
def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Lines of each text, and the ends of two of them, picked by two random numbers (0: before the first line)."""
    rows = []
    for text, *numbers in zip(texts, one, other, strict=True):
        ends = _LINES.fullmatch(text.as_py()).ends(1)
        n = len(ends)
        first, second = sorted(number.as_py() % (n + 1) for number in numbers)
        rows.append((n, ends[first - 1] if first else 0, ends[second - 1] if second else 0))
    columns = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(values, pa.int64()) for values in columns], _CUTS.names)


def fill_in_middle(documents: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Rearrange each whole text of ``documents`` (doc_id, text).

    Returns each row as ``document``, the number of lines ``n``, the ``form``, the ``output``
    and the characters of the ``prefix`` and ``middle`` (null if plain). Forms:

    - ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    - ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, for ``suffix_first_percent`` of the rest
    - ``plain``: the text as it is, if it is empty, contains one of the marks, or is not among
      the ``percent`` to rearrange

    A null text is empty. Rows with one doc_id are cut at the same line numbers; those without one draw
    their numbers from the seed alone. Further columns stay inside ``document``, whatever their names.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("document.doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = documents.select(F.struct("*").alias("document"))
    rows = rows.select("document", F.coalesce(F.col("document.text").cast("string"), F.lit("")).alias("text"), F.array(*draws).alias("draws"))
    rows = rows.withColumn("cut", _cuts("text", F.col("draws")[0], F.col("draws")[1]))

    first, second = F.col("cut.first"), F.col("cut.second")
    marked = F.lit(False)
    for mark in MARKS:
        marked |= F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | marked | (F.col("draws")[2] % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("draws")[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    prefix = F.substr("text", F.lit(1), first)
    middle = F.substr("text", first + 1, second - first)
    suffix = F.substr("text", second + 1)
    psm = F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)
    spm = F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)
    moved = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        "document",
        F.col("cut.n").alias("n"),
        "form",
        F.when(F.col("form") == "psm", psm).when(F.col("form") == "spm", spm).otherwise(F.col("text")).alias("output"),
        F.when(moved, first).alias("prefix_chars"),
        F.when(moved, second - first).alias("middle_chars"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The document's text, rebuilt from a fill-in-the-middle example and its form."""
    part = F.split(output, "|".join(MARKS), 4)  # an empty part, then those behind each mark
    in_order = F.when(form == "psm", F.concat(part[1], part[3], part[2])).otherwise(F.concat(part[2], part[3], part[1]))
    return F.when(form == "plain", output).otherwise(in_order)
