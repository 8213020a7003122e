"""The operators applied to the tables of a folder, with production parameters.

Every function takes the session and a folder of Parquet tables, works on all
rows and whole texts, and returns one row per document, piece or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import (
    exact_dedup,
    hard_negatives,
    language_id,
    line_index,
    mixing,
    packing,
    ranked_search,
    repeated_spans,
    secret_spans,
    simhash,
    token_files,
    warc,
)
from salesflow.llm.storage import fresh_folder
from salesflow.llm.tokenizing import default_tokenizer_file


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files and read each one back."""
    folder = fresh_folder(spark, "token-files")
    token_files.write_token_files(_documents(spark, sf_dir), folder, default_tokenizer_file(), end_id=0)
    return token_files.read_token_files(spark, folder)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in as few sequences of 1024 ids as best fit finds."""
    return packing.pack_documents(_documents(spark, sf_dir), default_tokenizer_file(), size=1024, end_id=2)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group and fate of every document under exact deduplication."""
    return exact_dedup.exact_copies(_documents(spark, sf_dir)).drop("text_key")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cell, sampling rate and draw of every document, with tempered
    margins."""
    return mixing.mixing_report(_documents(spark, sf_dir))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 13-word windows that a
    document with a smaller id holds too."""
    return repeated_spans.remove_repeats(_documents(spark, sf_dir), window=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and component of every document: 4-word shingles, at most 4
    differing bits."""
    return simhash.near_copies(_documents(spark, sf_dir), words=4, distance=4).select("doc_id", "fingerprint", "component_id")


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by known shape, a digest of the spans
    of known shapes, and all spans as ``kind:start:end``."""
    found = secret_spans.find_secrets(_documents(spark, sf_dir))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives and read every record back."""
    folder = fresh_folder(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder, least_revisit=1000)
    return warc.read_archives(spark, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, by a model that a fifth of them is held out of."""
    docs = _documents(spark, sf_dir)
    held_out = language_id.held_out(F.col("doc_id"))
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def embedding_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding: ten for each of its five positives.

    Every seventh row counts under the next label, so that clusters mix."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    usable = hard_negatives.usable_vectors(vectors, F.col("vec_id"), F.col("embedding"), label)
    return hard_negatives.mine_hard_negatives(usable, F.col("vec_id") % 100 == 0)


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.best_documents(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), count=50)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the lines that three or more hold."""
    docs = _documents(spark, sf_dir)
    index = line_index.add_documents(line_index.empty_index(spark, least_documents=3, least_length=20), docs)
    return line_index.remove_repeated_lines(docs, index).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
