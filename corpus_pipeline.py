"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder) that works on everything its
predecessor kept and returns the documents that stay, with their columns; the last
returns where each piece of a document lies in the training sequences.  run() writes each stage's
result as Parquet in the session's shared checkpoint folder and reads it again, so
a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failcast.llm.line_dedup import drop_repeated_lines
from failcast.llm.mixing import by_position, mix_sources
from failcast.llm.near_dedup import near_duplicates
from failcast.llm.packing import pack_documents
from failcast.llm.toxicity import score_toxicity, train_toxicity
from failcast.session import ensure_checkpoint_dir


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a model trained on the folder's labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").cast("int"))
    model = train_toxicity(docs, labels)
    return score_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, without the lines that another one holds already; n_chars follows the text."""
    out = drop_repeated_lines(docs)
    return out.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    gone = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, so that sources come near their target weights."""
    out = mix_sources(docs, F.array("source"), by_position).where("copies > 0")
    return out.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequence and offset of each piece of each document."""
    return pack_documents(docs)


STAGES = [("toxicity", keep_clean), ("line_dedup", drop_lines), ("near_dedup", keep_one_copy), ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs, base = spark.read.parquet(f"{folder}/documents.parquet"), f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
