"""Turn raw documents into a training mix: filter, remove copies and benchmark text, then weigh the sources.

Each stage takes (spark, docs, tables folder) and returns a DataFrame. ``run`` writes
each stage's result to the session's shared folder and hands the written table to the
next stage, so a lost executor never repeats an earlier stage.

Null and empty texts fail the quality rules, so they leave at the first stage. Repeated
rows count as copies. An empty table gives an empty mix. Further columns of the documents
stay up to the last stage, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.decontamination import benchmark_passages
from eventlake.llm.mixing import mixed_texts
from eventlake.llm.near_duplicates import without_near_duplicates
from eventlake.llm.quality import quality
from eventlake.llm.repeated_passages import without_repeats
from eventlake.llm.tables import staged


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; ``labels`` says which ones are trusted."""
    judged = quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.where("quality.kept").select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def first_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has, line breaks kept; those with nothing left go."""
    found = without_repeats(docs, layout=True).where("n_words = 0 OR n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("document.text"))
    changed = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.char_length("kept_text")).otherwise(F.col("document.n_chars")).cast("long")}
    return found.select(*(changed.get(name, F.col(f"document.`{name}`")).alias(name) for name in docs.columns))


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the ``benchmark`` items."""
    found = benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("found.hits") == 0).select("document.*")


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The text of each document, and how many words of it the mix takes."""
    return mixed_texts(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", first_passages),
    ("benchmark passages", unseen_documents),
    ("source mix", weighted_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the mix."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
