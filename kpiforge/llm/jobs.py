"""Corpus jobs: each reads whole tables below a folder and returns one row per document, piece or page.

Vocabulary files come from the folder that ``TOKENIZER_DIR`` names. Texts that an operator rewrites are given as SHA-256
digests, so that results can be compared without moving the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.decontamination import benchmark_hits
from kpiforge.llm.html_text import page_texts
from kpiforge.llm.line_dedup import drop_shared_lines
from kpiforge.llm.near_duplicates import near_duplicate_groups
from kpiforge.llm.packing import pack_documents
from kpiforge.llm.personal_data import EXACT, KINDS, personal_data
from kpiforge.llm.quality import document_quality
from kpiforge.llm.quality_classifier import quality_scores
from kpiforge.llm.repeated_passages import remove_repeated_passages
from kpiforge.llm.resampling import resampling_ranks
from kpiforge.llm.secret_scan import BASE_RULES, RULES, SecretLedger, document_secrets
from kpiforge.llm.spans import spans_text
from kpiforge.llm.token_counts import document_token_counts
from kpiforge.llm.vocabularies import tokenizer_path
from kpiforge.session import new_run_dir

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of 20 characters or more that three documents share stay only in the last of them."""
    kept = drop_shared_lines(_table(spark, base_dir, "documents"), min_docs=3, min_chars=20)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, tokenizer fertility and verdict of each document."""
    return document_quality(_table(spark, base_dir, "documents"), tokenizer_path(PIECE_MODEL))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words left in each document without passages of 35 words or more that occur elsewhere."""
    cut = remove_repeated_passages(_table(spark, base_dir, "documents"), size=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2,048 tokens, each with the corpus' mixture of sources."""
    pieces = pack_documents(_table(spark, base_dir, "documents"), tokenizer_path(BYTE_RANKS), window=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
                         "source")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles, and the document of each that stays."""
    return near_duplicate_groups(_table(spark, base_dir, "documents"), words=5, percent=85)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of benchmark items."""
    hits = benchmark_hits(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), window=10)
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def page_extraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible text of each web page in its layout."""
    return page_texts(_table(spark, base_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact token count of each document and whether it exceeds 2,048."""
    return document_token_counts(_table(spark, base_dir, "documents"), tokenizer_path(WORD_VOCABULARY), limit=2048)


def _digest(spans: str, counted: list[str], kinds: list[str]) -> list[Column]:
    """Number of spans of each counted kind, a digest of those spans, and all spans as text."""
    base = F.filter(spans, lambda s: s["kind"].isin(counted))
    found_kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(spans) - F.size(F.array_remove(found_kinds, kind))).cast("long").alias(f"n_{kind}") for kind in counted]
    return [*counts, F.sha2(spans_text(base, kinds), 256).alias("base_sha256"), spans_text(spans, kinds).alias("spans")]


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail and IP addresses, cards, phone numbers and further likely personal data of each document."""
    found = personal_data(_table(spark, base_dir, "documents"))
    return found.select("doc_id", *_digest("spans", list(EXACT), KINDS))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of each document; equal texts are scanned once."""
    ledger = SecretLedger(spark, new_run_dir(spark, "secret-ledger"))
    found = document_secrets(_table(spark, base_dir, "documents"), ledger)
    return found.select("doc_id", *_digest("secrets", [rule.name for rule in BASE_RULES], [rule.name for rule in RULES]))


def importance_resampling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents scored by likeness to the benchmark's texts, with 5 % of those of 20 words or more drawn."""
    return resampling_ranks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), percent=5, min_words=20)


def learned_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learned quality of each document; a fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, base_dir, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = quality_scores(_table(spark, base_dir, "documents"), labels, threshold=0.3)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
