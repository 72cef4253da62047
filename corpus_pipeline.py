"""Turns raw documents into training batches, one stage after the other.

Each stage gets what its predecessor kept, written as Parquet in between, so a stage
that fails can start again from files:

1. languages: texts without a recognisable language go.
2. near_duplicates: of each group of near-copies, one document stays.
3. benchmark_passages: documents that repeat benchmark items go.
4. batches: the rest is dealt to training batches of similar length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import find_passages, is_contaminated
from tillroll.llm.languages import UNDETERMINED, identify, learn_languages
from tillroll.llm.packing import pack_texts
from tillroll.llm.similar_sets import without_copies
from tillroll.llm.stored import stored
from tillroll.sources.tables import read_table


def _beside(docs: DataFrame) -> DataFrame:
    """The texts with their whole rows beside them, so that no new column replaces one of theirs."""
    return docs.select("text", F.struct(*docs.columns).alias("_row"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters (null and empty ones too) and those between two languages.

    Without any labelled text no language can be told apart, and all documents stay.
    """
    model = learn_languages(docs)
    if model is None:
        return docs
    said = identify(_beside(docs), model)
    return said.where((F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous")).select("_row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document of the smallest id in each group of near-copies."""
    return without_copies(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more stands in benchmark items."""
    found = find_passages(_beside(docs), read_table(spark, data_dir, "benchmark"))
    return found.where(~is_contaminated()).select("_row.*")


def deal_to_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's place in a batch; see `pack`."""
    return pack_texts(docs)


STAGES = [
    ("languages", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_passages", drop_benchmark_copies),
    ("batches", deal_to_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the batches."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
