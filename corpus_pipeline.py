"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last return documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tapewright.llm.frames import filter_by_doc_ids, store
from tapewright.llm.jaccard_join import drop_near_duplicates
from tapewright.llm.mixing import (
    sort_in_stream_order,
    mix_sources,
    proportional_weights,
)
from tapewright.llm.packing import pack_documents
from tapewright.llm.quality_rules import evaluate_quality
from tapewright.llm.queries import read_table
from tapewright.llm.secret_scan import redact_secrets

# A document's position in the mixed stream. The packing stage follows this order.
SLOT_COLUMN = "stream_slot"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return filter_by_doc_ids(docs, evaluate_quality(docs).filter("kept"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave all documents, weighting each source by its share of the documents."""
    return sort_in_stream_order(
        docs, mix_sources(docs, proportional_weights), slot_as=SLOT_COLUMN
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into 1024-token sequences, per stream segment if they were mixed."""
    return pack_documents(
        docs, order=SLOT_COLUMN if SLOT_COLUMN in docs.columns else None
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a snapshot's `documents` table, writing each output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
