"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.jobs import BYTE_BPE, LINE_RULE, read_table
from retailflow.llm.line_dedup import drop_repeated_lines
from retailflow.llm.packing import pack_documents
from retailflow.llm.quality import STANDARD_POLICY, filter_by_policy
from retailflow.llm.simhash import drop_near_duplicates
from retailflow.llm.tokenizer import vocabulary_path
from retailflow.workspace import discard, materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return filter_by_policy(docs, STANDARD_POLICY)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by at least five documents. Rows left with no lines are kept."""
    return drop_repeated_lines(docs, LINE_RULE)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per SimHash group."""
    return drop_near_duplicates(docs, shingle_words=3, distance=2)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ids into 1,024-token sequences. Empty text yields only the EOS id."""
    packed_df = pack_documents(docs, vocabulary_path(BYTE_BPE), window=1024, end_id=0)
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result for the next stage."""
    docs, previous_dfs = read_table(spark, sf_dir), []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        discard(*previous_dfs)
        previous_dfs = [docs]
    return docs
