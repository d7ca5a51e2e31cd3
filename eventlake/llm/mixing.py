"""Mix sources to target weights in blocks of equal size, with Sainte-Laguë apportionment.

Documents are dealt to shards by a seeded hash and laid end to end in a seeded
order; each shard is cut into blocks of equal word counts. The highest
quotients weight / (2k - 1) give every source, and in it every shard, a whole number
of blocks. A shard takes its blocks once or more as a whole, and for the rest
an evenly spread choice with a seeded start. Everything is DataFrame
expressions; no step needs all documents of a source together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.tables import staged

#: Words in a block, and in a shard at least; a source has at most MOST_SHARDS shards.
BLOCK_WORDS, SHARD_WORDS, MOST_SHARDS = 100, 1 << 17, 4096
WORD = r"[^\x20\x09-\x0D]+"


def targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``source_no``, ``weight`` and ``target`` to a table of sources and their sizes.

    Sources in code point order (null last) have the ``weights`` in turn. They
    share ``share`` times the total size by weight. No target exceeds ``most``
    times its source's size; the excess goes to the others by weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", "source_no")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cap = F.col("source_size") * most
    sources = sources.withColumn("source_no", F.row_number().over(in_order))
    sources = sources.withColumn("weight", F.array(*map(F.lit, weights))[(F.col("source_no") - 1) % len(weights)].cast("double"))
    sources = sources.withColumn("ratio", cap / F.col("weight"))
    full_before = F.coalesce(F.sum(cap).over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - full_before) / weight_left
    sources = sources.withColumn("level", level)
    level = F.max(F.when(F.col("ratio") > F.col("level"), F.col("level"))).over(everything)
    target = F.least(cap, F.coalesce(level * F.col("weight"), cap))
    return sources.withColumn("target", target.cast("double")).drop("ratio", "level")


def sainte_lague(parties: DataFrame, group: str, party: str, weight: str, seats: str) -> DataFrame:
    """Give each group's ``seats`` to its parties by the highest quotients weight / (2k - 1).

    Returns group, party and ``quota``. Rounded shares are right up to a few
    seats; only the quotients of seats near the cut are ranked, about four for
    each party, not one for every seat.
    """
    own = Window.partitionBy(group)
    share = F.col(weight) * F.col(seats) / F.sum(weight).over(own)
    rounded = parties.withColumn("share", F.coalesce(share, F.lit(0.0))).withColumn("quota", F.floor(F.col("share") + 0.5))
    rounded = rounded.withColumn("over", F.sum("quota").over(own) - F.col(seats)).withColumn("n", F.count("*").over(own))
    near = F.ceil((F.abs("over") + F.col("n")) * F.col(weight) / F.sum(weight).over(own)) + 1
    rounded = rounded.withColumn("near", near).select(group, party, weight, "quota", "over", "near")
    edge = rounded.where(f"over <> 0 AND {weight} > 0").withColumn("i", F.explode(F.sequence(F.lit(1), F.col("near"))))
    seat = F.when(F.col("over") > 0, F.col("quota") - F.col("i") + 1).otherwise(F.col("quota") + F.col("i"))
    edge = edge.withColumn("seat", seat).where("seat > 0")
    quotient = F.signum("over") * F.col(weight) / (2 * F.col("seat") - 1)
    edge = edge.withColumn("rank", F.row_number().over(own.orderBy(quotient, party, "seat"))).where("rank <= abs(over)")
    changes = edge.groupBy(group, party).agg(F.sum(-F.signum("over")).cast("long").alias("change"))
    quota = F.col("quota") + F.coalesce("change", F.lit(0))
    return rounded.join(changes, [group, party], "left").select(group, party, quota.alias("quota"))


def _taken_before(at: Column) -> Column:
    """Words taken from a shard before a word position in it."""
    chosen = lambda block: F.floor((block + F.col("phase")) * F.col("extra") / F.col("blocks")) - F.floor(F.col("phase") * F.col("extra") / F.col("blocks"))
    block = F.floor(at / F.col("width"))
    inside = (chosen(block + 1) - chosen(block)) * (at - block * F.col("width"))
    return F.col("whole") * at + chosen(block) * F.col("width") + inside


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """Say for each document how many of its words the mix takes, repeats counted.

    ``documents`` has doc_id, text and source. A document's size is its number
    of words (null texts: 0). See :func:`targets` for ``weights``, ``share``
    and ``most``. Each source's taken words differ from its target by a few blocks of
    BLOCK_WORDS words at most, and no document is taken more than ``most``
    times, rounded up. Equal input and seed give an equal mix.

    Returns doc_id, source, size, source_size, target and taken for every
    row. A null source is a source like any other.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = staged(documents.select("doc_id", "source", words.alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = targets(sources, weights, share, most)
    parts = F.least(F.lit(MOST_SHARDS), F.floor(F.col("source_size") / SHARD_WORDS) + 1)
    sources = staged(sources.withColumn("shards", parts), "sources").withColumnRenamed("source", "name")

    placed = sized.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name", "weight")
    placed = placed.withColumn("place", F.xxhash64("doc_id", "size", F.lit(seed)))
    placed = placed.withColumn("shard", F.pmod("place", "shards"))
    # Shards without a word have no blocks to take.
    shards = placed.where("size > 0").groupBy("source_no", "shard").agg(F.sum("size").alias("shard_size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    shards = shards.withColumn("blocks", F.ceil(F.col("shard_size") / BLOCK_WORDS))
    shards = staged(shards.withColumn("width", F.ceil(F.col("shard_size") / F.col("blocks"))), "shards")

    wanted = shards.groupBy("source_no").agg(F.sum("blocks").alias("blocks"), F.first("source_size").alias("size"), F.first("target").alias("target"))
    wanted = wanted.withColumn("wanted", F.coalesce(F.col("blocks") * F.col("target") / F.col("size"), F.lit(0.0))).withColumn("all", F.lit(0))
    wanted = wanted.withColumn("seats", F.round(F.sum("wanted").over(Window.partitionBy("all"))))
    seats = sainte_lague(wanted, "all", "source_no", "wanted", "seats").select("source_no", F.col("quota").alias("seats"))
    quotas = sainte_lague(shards.join(seats, "source_no"), "source_no", "shard", "blocks", "seats")
    shards = shards.drop("source_size", "target").join(quotas, ["source_no", "shard"])
    shards = shards.withColumn("quota", F.least(F.col("quota"), F.floor(F.col("blocks") * most)))
    shards = shards.withColumn("whole", F.floor(F.col("quota") / F.col("blocks"))).withColumn("extra", F.col("quota") % F.col("blocks"))
    shards = shards.withColumn("phase", F.pmod(F.xxhash64("source_no", "shard", F.lit(seed)), "blocks"))

    laid = Window.partitionBy("source_no", "shard").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("end", F.sum("size").over(laid)).join(shards, ["source_no", "shard"], "left")
    taken = F.when(F.col("size") > 0, _taken_before(F.col("end")) - _taken_before(F.col("end") - F.col("size"))).otherwise(0)
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_texts(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """The mix of :func:`mix_sources` with the text of each document, so that a trainer can read it as it is.

    A document's ``taken`` words are its whole text as often as it fits, then
    the first words of it. Rows with equal doc_id, source and text share what they take evenly,
    rounded down. Other columns of ``documents`` are ignored.
    """
    rows = documents.select("doc_id", "source", "text", F.xxhash64("doc_id", "source", "text").alias("key"))
    mixed = mix_sources(rows.select(F.col("key").alias("doc_id"), "source", "text"), weights, share, most, seed)
    taken = F.floor(F.sum("taken") / F.count("*")).cast("long").alias("taken")
    mixed = mixed.groupBy(F.col("doc_id").alias("key")).agg(*(F.first(name).alias(name) for name in ("size", "source_size", "target")), taken)
    return rows.join(mixed, "key").select("doc_id", "source", "size", "source_size", "target", "taken", "text")
