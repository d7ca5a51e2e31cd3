"""Reports over the document tables, one function of (spark, tables folder) each.

They run the operators of this package over whole tables and reduce what those
return to counts and digests, which are easy to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.decontamination import benchmark_passages
from eventlake.llm.fill_in_middle import fill_in_middle, restored_text
from eventlake.llm.mixing import mix_sources
from eventlake.llm.near_duplicates import near_duplicates
from eventlake.llm.page_text import page_texts
from eventlake.llm.quality import quality
from eventlake.llm.quality_classifier import fit_model, quality_scores
from eventlake.llm.repeated_passages import without_repeats
from eventlake.llm.token_alignment import aligned_tokens, scored_links


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, scores and verdict of the quality rules for each document."""
    judged = quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select("document.doc_id", "quality.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many words lie in benchmark passages, and of which items."""
    found = benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = F.expr("aggregate(found.hits, 0L, (n, at) -> at - n)")  # ends minus starts, as their number is even
    return found.select(
        "document.doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with weights 3, 1, 2 takes."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a digest of the rest."""
    found = without_repeats(_table(spark, folder, "documents"))
    return found.select("document.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document: three-word shingles, a similarity of 0.85."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=3, percent=85)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length."""
    found = page_texts(_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers cover each document together, and how common its linked pairs are."""
    aligned = aligned_tokens(_table(spark, folder, "documents"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    scored = scored_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as a fill-in-the-middle example: its form, its parts' lengths, and digests of it and of the restored text."""
    made = fill_in_middle(_table(spark, folder, "documents").select("doc_id", "text"))
    restored = restored_text(F.col("output"), F.col("form"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    return made.select("document.doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier's score of each document. It learns from four fifths of the labelled ids; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", (F.col("quality") == 1).alias("good"))
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scored = quality_scores(documents, fit_model(documents, labels)).select("document.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
