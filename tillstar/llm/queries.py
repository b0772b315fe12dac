"""The text jobs over a folder of tables, each returning one DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.boilerplate_lines import drop_boilerplate_lines
from tillstar.llm.byte_bpe import decode_documents, encode_documents
from tillstar.llm.decontamination import contaminated
from tillstar.llm.divergence import source_divergence
from tillstar.llm.lm_scoring import score_documents
from tillstar.llm.packing import pack_documents
from tillstar.llm.quality_classifier import learn, score_quality
from tillstar.llm.simhash import near_duplicates
from tillstar.llm.suffix_dedup import drop_repeated_strings
from tillstar.llm.surrogates import with_surrogates
from tillstar.llm.window_dedup import drop_repeated_windows


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document keeps once passages of 20 words seen earlier are gone."""
    kept = drop_repeated_windows(_documents(spark, sf_dir), width=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document keeps once strings of 50 bytes in older documents are gone."""
    kept = drop_repeated_strings(_documents(spark, sf_dir), width=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates(_documents(spark, sf_dir), shingle=4, distance=4)


def packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 4096 tokens."""
    pieces = pack_documents(_documents(spark, sf_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def lm_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of them, by a hash of the id, is not learned from."""
    return score_documents(_documents(spark, sf_dir), held_out="crc32(CAST(doc_id AS STRING)) % 5 = 1")


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document keeps once the lines that its site repeats are gone, however few pages hold them."""
    kept = drop_boilerplate_lines(_documents(spark, sf_dir), least_pages=2, least_kept=0)
    return kept.select("doc_id", "source", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is of good quality; a fifth of the ids is not learned from."""
    fold = "coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, false)"
    documents, labels = _documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_quality(documents, learn(documents, labels.where(f"NOT {fold}"), "quality"))
    return scored.selectExpr("doc_id", f"{fold} AS held_out", "score", "int(score >= 0.3) AS predicted")


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return contaminated(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pii_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced.  The key serves samples only: keep a secret one for real data."""
    return with_surrogates(_documents(spark, sf_dir), key=b"sample surrogates")


def byte_bpe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    decoded = decode_documents(encode_documents(_documents(spark, sf_dir)))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What sets the sources of each language apart."""
    return source_divergence(_documents(spark, sf_dir))
