"""Fixity audit of WARC replicas with Merkle trees over record offsets.

The hashes of a file's records, in the order of their offsets, are hashed by
offset ranges, those again by ranges of ranges, up to one root per file. Two
replicas compare their roots first and then only the children of nodes that differ,
so an audit of equal replicas looks at one hash per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.tables import staged

#: Bits of offset that the lowest ranges (1 MiB) and each level above them add.
RANGE_BITS, LEVEL_BITS = 20, 6


def warc_record(url: Column, body: Column) -> Column:
    """A WARC response record with its header, as bytes."""
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")), F.lit("\r\nContent-Length: "))
    text = F.coalesce(body, F.lit(""))
    return F.concat(head, F.octet_length(text).cast("string"), F.lit("\r\n\r\n"), text, F.lit("\r\n\r\n")).cast("binary")


def _parents(nodes: DataFrame, bits: int) -> DataFrame:
    """Hash the nodes of each offset range, in order."""
    children = F.transform(F.sort_array(F.collect_list(F.struct("node", "hash"))), lambda c: F.concat_ws(":", c["node"], c["hash"]))
    return nodes.groupBy("file", F.shiftright("node", bits).alias("node")).agg(F.sha2(F.array_join(children, ","), 256).alias("hash"))


def merkle_tree(records: DataFrame, levels: int) -> list[DataFrame]:
    """All levels of a replica's trees, records first; columns file, node and hash."""
    content = F.sha2(F.coalesce("content", F.lit(b"")), 256)
    hashed = records.select("file", F.col("offset").cast("long").alias("node"), content.alias("hash"))
    own = hashed.groupBy("file", "node").agg(F.sha2(F.array_join(F.sort_array(F.collect_list("hash")), ","), 256).alias("hash"))
    tree = [staged(own, "record-hashes")]
    for level in range(levels):
        tree.append(staged(_parents(tree[-1], LEVEL_BITS if level else RANGE_BITS), "range-hashes"))
    return tree


def damaged_records(replica: DataFrame, other: DataFrame) -> DataFrame:
    """Compare two replicas (rows file, offset, content) and locate the records that differ.

    Returns file, offset and status: ``changed``, ``missing`` (not in ``other``) or
    ``extra`` (only in ``other``). Null content equals empty content; rows
    that repeat a file and offset are compared as one record with all their contents. Rows
    without a file or an offset are one file, or one record, of their own.
    """
    no_file, no_offset = F.coalesce("file", F.lit("")).alias("file"), F.coalesce("offset", F.lit(0)).alias("offset")
    replica, other = (r.select(no_file, no_offset, "content") for r in (replica, other))
    longest = replica.select("offset").union(other.select("offset")).agg(F.max("offset")).first()[0] or 0
    levels = 1 + max(0, -(-(int(longest).bit_length() - RANGE_BITS) // LEVEL_BITS))
    ours, theirs = merkle_tree(replica, levels), merkle_tree(other, levels)
    differ = None
    for level in range(levels, -1, -1):
        a, b = (tree[level].withColumnRenamed("hash", name) for tree, name in ((ours, "a"), (theirs, "b")))
        if differ is not None:
            bits = LEVEL_BITS if level else RANGE_BITS
            parent = differ.select("file", F.col("node").alias("parent"))
            a, b = (t.withColumn("parent", F.shiftright("node", bits)).join(parent, ["file", "parent"], "left_semi").drop("parent") for t in (a, b))
        differ = staged(a.join(b, ["file", "node"], "full").where("NOT (a <=> b)"), "differing-nodes")
    status = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("changed")
    return differ.select("file", F.col("node").alias("offset"), status.alias("status"))
