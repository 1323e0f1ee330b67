"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, root), where ``docs`` has the columns of the documents table and
``root`` is the folder of the stored tables, and works on all that the stage before it kept. A
stage's result is written and read again before the next one starts, so a lost executor costs
at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.line_dedup import WORD, without_repeated_lines
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.packing import packed
from ledgerlens.llm.quality import machine_of, quality_score
from ledgerlens.llm.tokenizer_files import read_tokenizer
from ledgerlens.operators.common import is_small, saved
from ledgerlens.session import new_work_dir

NEAR_DUPLICATE = 80  # percent of shared shingles from which one of two documents is enough


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return docs.filter(quality_score(F.col("text"), machine_of(spark, root)) >= 0.5)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without later copies of passages; those left without any text go."""
    kept = without_repeated_lines(docs).filter((F.col("_removed") == 0) | F.col("text").rlike(WORD))
    length = F.when(F.col("_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).alias("n_chars")
    return kept.select(*[length if c == "n_chars" else F.col(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id."""
    copies = saved(near_duplicate_groups(docs, NEAR_DUPLICATE).filter("not kept").select("doc_id").distinct())
    copies = F.broadcast(copies) if is_small(copies) else copies
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All remaining documents in training sequences of 2048 tokens, one row per piece."""
    return packed(docs, read_tokenizer(None, "word_bpe_49k.json"), keep_words=False)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_passages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed sequences."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
