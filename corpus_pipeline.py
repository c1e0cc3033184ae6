"""From raw documents to training sequences: each stage's result is written as
Parquet and read again by the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mostrador.llm import stages
from mostrador.llm.staging import stage

STAGES = [
    ("quality classifier", stages.keep_good),
    ("n-gram Jaccard join", stages.keep_one_of_each),
    ("secret scans", stages.hide_secrets),
    ("mixing sources", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, function in STAGES[:-1]:
        docs = stage(function(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
