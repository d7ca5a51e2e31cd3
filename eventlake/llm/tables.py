"""Intermediate tables in the shared folder, and groups of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import work_area

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str, row_group_mb: int = 128) -> DataFrame:
    """Write ``df`` once to the session's shared folder and return the written table.

    Later steps read the files, so a lost executor costs them nothing that was
    already computed. The shuffle files behind the table go as soon as it is
    written. A join with a written table can also split hot keys, which Spark
    does not do right behind an aggregation.

    A reader holds up to 4096 rows of a Parquet row group at once, so tables
    of large rows need small row groups.
    """
    spark = df.sparkSession
    path, before = work_area(spark, name), spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.option("parquet.block.size", row_group_mb << 20).parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """Group linked ids: one row (id, root) per id in ``links`` (columns a, b).

    Alternates two steps until nothing changes: each id hands its larger
    neighbours to the smallest id it knows, then its smaller ones. That turns
    any group into a star around its smallest id in few passes. No step holds
    the neighbours of an id together.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, state = staged(pairs, "links"), None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        smallest = staged(smallest, "links")
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = staged(larger.where("a <> b").distinct(), "links")
        smallest = staged(larger.groupBy("a").agg(F.min("b").alias("m")), "links")
        smaller = larger.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        pairs = staged(smaller.where("a <> b").distinct(), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if now == state:
            return pairs.selectExpr("a AS id", "b AS root").union(pairs.selectExpr("b AS id", "b AS root").distinct())
        state = now
