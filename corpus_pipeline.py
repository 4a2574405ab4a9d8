"""Turns raw documents into packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.packing import default_tokenizer_file, packed_pieces, piece_digests
from queuecast.llm.quality_rules import passing_documents
from queuecast.llm.simhash import one_of_each_group
from queuecast.llm.substrings import without_shared_passages
from queuecast.llm.tables import TEXT, free_name, landed, written
from queuecast.llm.toxicity import clean_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return clean_documents(docs, landed(spark, sf_dir, "labels"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the certified cutoffs."""
    return passing_documents(docs, landed(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each_group(docs, shingle=3, radius=2)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that another document keeps; one that held nothing else goes."""
    removed = free_name(docs, "n_removed_words")
    cut = without_shared_passages(docs, removed_col=removed)
    return cut.where((F.col(removed) == 0) | F.col(TEXT).rlike(r"\S")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of sequences of 1024 token ids."""
    return piece_digests(packed_pieces(docs, default_tokenizer_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("shared_passages", cut_shared_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read back before the next."""
    docs = landed(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
