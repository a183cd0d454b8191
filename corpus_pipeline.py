"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and is written to
the shared work folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast.llm.language_id import keep_known_languages
from zonecast.llm.packing import pack_kept_documents
from zonecast.llm.quality_rules import keep_good_documents
from zonecast.llm.simhash import keep_one_of_each_group
from zonecast.llm.tables import table, written

STAGES = [
    ("quality rules", keep_good_documents),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("sequence packing", pack_kept_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
