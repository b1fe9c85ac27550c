"""Turn raw documents into a tokenized, mixed training corpus.

Each stage takes ``(spark, docs, folder)``, works on all documents that the
stage before it kept, and returns a DataFrame.  All but the last return the
columns of the documents.  ``run`` writes every stage's result in the shared
checkpoint folder and reads it again, so a lost executor never costs more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.llm import bpe, exact_dedup, mixing, quality, similarity_join
from flowscope.llm.common import read_documents
from flowscope.sources.stage import Workspace
from flowscope.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, trained on ``labels``, takes for poor."""
    model = quality.train_quality(read_documents(spark, folder), spark.read.parquet(table_path(folder, "labels")))
    return quality.keep_good(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of similar texts."""
    return similarity_join.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share, in shuffled order."""
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode each text, and decode the ids again as the text that a model will see."""
    return bpe.round_trip(docs, bpe.read_ranks(spark)).select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    workspace, docs = Workspace(spark), read_documents(spark, folder)
    for number, (_, stage) in enumerate(STAGES):
        docs = workspace.stage(stage(spark, docs, folder), f"stage{number}")
    return docs
