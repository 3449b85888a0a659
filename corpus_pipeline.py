"""From raw documents to training sequences, in five stages.

Each stage is a function of (spark, docs, tables) whose result is written as
Parquet to the cluster's shared folder and read again as the next one's
documents, so a stage starts from files and a lost executor costs only tasks of
the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdclens.llm.contamination import without_leaks
from cdclens.llm.neighbours import one_of_each
from cdclens.llm.packing import packed_stage
from cdclens.llm.repeats import with_first_copies
from cdclens.llm.texts import read_documents, saved
from cdclens.llm.toxicity import without_toxic

STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", with_first_copies),
    ("near duplicates", one_of_each),
    ("decontamination", without_leaks),
    ("packing", packed_stage),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Take the documents through all stages; returns the packed pieces."""
    docs = read_documents(spark, tables)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
