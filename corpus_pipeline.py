"""Build a training corpus: filter, deduplicate, decontaminate, mix and encode documents.

Each stage works on all that its predecessor kept. Its result is written before the next
one starts, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propledger.llm import queries
from propledger.operators.joins import materialize

STAGES = [
    ("quality classifier", queries.drop_low_quality),
    ("n-gram Jaccard join", queries.drop_similar),
    ("benchmark decontamination", queries.drop_contaminated),
    ("mixing sources to target weights", queries.mix),
    ("token-ID / binary output", queries.encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the last stage's table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.split()[0].lower())
    return docs
