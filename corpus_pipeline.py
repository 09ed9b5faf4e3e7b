"""Corpus pipeline from raw documents to training token ids: filter, deduplicate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from offblock.llm import bpe
from offblock.llm.frames import WORD_PATTERN, working_table
from offblock.llm.jobs import TRAINING_MIX, WORD_TOKENIZER, read_documents
from offblock.llm.line_chunks import remove_repeated_chunks
from offblock.llm.near_duplicates import NearDuplicates
from offblock.llm.quality import QualityRules
from offblock.llm.segments import resolve_tokenizer_path
from offblock.sources.stored import discard, interim_tables


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty texts."""
    return _to_documents(QualityRules().clean(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks and drop documents that have no words left as a result.

    Documents whose text was already null or empty are kept with an empty text.
    """
    deduplicated = remove_repeated_chunks(docs)
    return _to_documents(
        deduplicated.where(
            (col("n_removed_chunks") == 0) | col("text").rlike(WORD_PATTERN)
        )
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group, and all rows with no words or no id."""
    return _to_documents(NearDuplicates().drop(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the training mix. Null counts as a source, and null text as empty."""
    return _to_documents(TRAINING_MIX.sample(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids and the SHA-256 of its decoded text; null text has no tokens."""
    texts = docs.select("doc_id", "text", "lang", "source")
    encoded = bpe.round_trip(texts, resolve_tokenizer_path(WORD_TOKENIZER), packed=True)
    return encoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory.

    Each stage's output is materialized in the shared directory and deleted once the next is written.
    """
    docs = raw_docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with interim_tables(spark) as keep:
            result = keep(working_table(stage(spark, docs, sf_dir), name))
        if docs is not raw_docs:
            discard(docs)
        docs = result
    return docs


def _to_documents(df: DataFrame) -> DataFrame:
    return df.select(
        "doc_id", "text", "lang", "source", length("text").cast("long").alias("n_chars")
    )
