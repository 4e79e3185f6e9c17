"""From raw documents to sampled token ids, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables; its result is written and read again before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nbflow.llm import mixing, pieces, quality, simhash, suffixes
from nbflow.plans.common import fresh_dir, materialize
from nbflow.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.filter_documents(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each SimHash group."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out strings that an earlier document already has; documents that
    consist of nothing else go."""
    cut = suffixes.remove_repeats(docs).where(F.length("text") > 0)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source up to its share, good documents first or repeatedly."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled SentencePiece ids of the mixed documents."""
    return pieces.encode_samples(docs, pieces.model_path())


STAGES = [
    ("quality rules", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("suffix-array dedup", cut_repeated_strings),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    work = fresh_dir(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{work}/stage-{number}")
    return docs
