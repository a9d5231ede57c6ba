"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)``. Its result is written as Parquet and read again as the next stage's
documents. All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.decontamination import benchmark_hits
from kpiforge.llm.jobs import BYTE_RANKS, PIECE_MODEL
from kpiforge.llm.line_dedup import drop_shared_lines
from kpiforge.llm.near_duplicates import near_duplicate_groups
from kpiforge.llm.packing import pack_documents
from kpiforge.llm.quality import keep_good_documents
from kpiforge.llm.vocabularies import tokenizer_path
from kpiforge.session import checkpointed


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or aren't text of their language.

    A null or empty text is too short; repeated rows are judged alike; an empty table stays empty.
    """
    return keep_good_documents(docs, tokenizer_path(PIECE_MODEL))


def without_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop lines that three or more documents share, but for their last document.

    A null text becomes an empty one, and ``n_chars`` is counted anew. Repeated rows of one id count as one document and lose
    the same lines; an empty table stays empty.
    """
    kept = drop_shared_lines(docs, carry=tuple(docs.columns))
    fresh = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return kept.select(*[fresh.get(name, F.col("carried").getField(name)).alias(name) for name in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Documents without words have no duplicates and stay; so does an empty table. Ids are unique.
    """
    groups = near_duplicate_groups(docs, words=5, percent=80)
    return docs.join(groups.filter("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark.

    Null and empty texts hold none and stay; repeated rows stay or go together; an empty table stays empty.
    """
    hits = benchmark_hits(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return docs.join(hits.filter("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Fill sequences of 2,048 tokens with the sources in proportion.

    A null or empty text is its end token alone; repeated rows are packed each on its own; an empty table gives no pieces.
    """
    return pack_documents(docs, tokenizer_path(BYTE_RANKS))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_shared_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents below ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, base_dir))
    return docs
