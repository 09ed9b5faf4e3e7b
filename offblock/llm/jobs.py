"""Jobs that run each corpus operator on a data directory and return one row per document or page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, regexp_replace, sha2, trim
from pyspark.sql.types import StructType

from offblock.llm import bpe, token_files
from offblock.llm.line_chunks import remove_repeated_chunks
from offblock.llm.mixing import Mixture
from offblock.llm.near_duplicates import NearDuplicates
from offblock.llm.quality import QualityRules
from offblock.llm.repeated_passages import remove_repeated_passages
from offblock.llm.segments import resolve_tokenizer_path
from offblock.llm.site_templates import SiteTemplates
from offblock.llm.urls import ALLOW, BLOCK, apply_url_rules
from offblock.sources.files import allocate_scratch_folder
from offblock.sources.tables import create_literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

TRAINING_MIX = Mixture(weights=(5, 2, 1), epochs=1.5, max_epochs=2)
URL_RULES = (
    {"verdict": ALLOW, "host": "com", "path": "/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/en/"},
    {"verdict": ALLOW, "host": "www.example.com", "path": "/en/"},
    {"verdict": BLOCK, "host": "net", "path": "/es/"},
    {"verdict": BLOCK, "host": "net", "path": "/fr/"},
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return _read(spark, f"{data_dir}/documents.parquet", DOCUMENTS_SCHEMA)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages table from ``data_dir``."""
    return _read(spark, f"{data_dir}/pages.parquet", PAGES_SCHEMA)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read and cast the columns in ``schema``. Missing columns are skipped, as jobs need only a subset."""
    df = spark.read.parquet(path)
    available_fields = [
        field for field in StructType.fromDDL(schema) if field.name in df.columns
    ]
    return df.select(
        *[col(field.name).cast(field.dataType) for field in available_fields]
    )


def cluster_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of four-word shingles, marking each cluster's first as kept."""
    return NearDuplicates(shingle_words=4).classes(read_documents(spark, data_dir))


def extract_page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, excluding the site template."""
    articles = SiteTemplates().extract(read_pages(spark, data_dir))
    n_chars = length("text").cast("long").alias("n_chars")
    return articles.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_template_blocks"
    )


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return TRAINING_MIX.allocate(read_documents(spark, data_dir))


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    rules = create_literal_table(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return apply_url_rules(
        read_pages(spark, data_dir).select("page_id", "url"), rules
    ).drop("url")


def run_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return bpe.round_trip(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), packed=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that appear earlier in the corpus from each document."""
    return remove_repeated_chunks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed line counts and whether it passes the filter."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return QualityRules().assess(docs).drop("text", "clean_text")


def run_token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents to token files, read them back, and return each document's offset and checksum."""
    folder = folder or allocate_scratch_folder(spark, "tokens")
    tokenizer_file = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        read_documents(spark, data_dir), folder, tokenizer_file, end_id=0
    )
    tokenized_docs = token_files.read_documents(spark, folder, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def run_passage_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document and return a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
