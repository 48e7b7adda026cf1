"""Queries that run each operator on a snapshot and return one flat row per document or result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, trim

from tapewright.llm.importance import resample, select_target_documents
from tapewright.llm.jaccard_join import find_near_duplicate_groups
from tapewright.llm.license_scan import scan_licenses
from tapewright.llm.mixing import mix_sources, proportional_weights
from tapewright.llm.neighbours import nearest_neighbours
from tapewright.llm.packing import pack_documents
from tapewright.llm.quality_rules import evaluate_quality
from tapewright.llm.substring_dedup import remove_repeated_spans
from tapewright.llm.toxicity import score_toxicity, train_toxicity


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table: `documents`, `labels` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 25% holdout split, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents; report counts and a hash of the kept text."""
    deduplicated = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), window=50
    )
    normalized_text = trim(regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of licence mentions and the notices detected in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base_places) AS LONG) AS n_base",
        "CAST(array_min(base_places.start) AS LONG) AS first_word",
        "CAST(array_max(base_places.start) AS LONG) AS last_word",
        "array_join(sort_array(array_distinct(base_places.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and flag outliers for its language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot so that every prefix keeps the corpus's source proportions."""
    return mix_sources(read_table(spark, data_dir, "documents"), proportional_weights)


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and report each piece with a token id checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), window=1024, end_id=0
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with Jaccard similarity >= 0.85 on four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality, and flag the sampled ones.

    The sampling fraction is the fraction of high-quality labels, or 1 if there are no labels.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    [fraction] = labels.selectExpr("coalesce(avg(CAST(quality = 1 AS INT)), 1)").first()
    resampled = resample(
        docs, select_target_documents(docs, labels.filter("quality = 1")), fraction
    )
    return resampled.withColumn("held_out", is_held_out())


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"), k=10)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (col("score") >= 0.3).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
