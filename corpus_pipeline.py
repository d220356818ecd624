"""From raw documents to tokens for training: filter, deduplicate, mix and encode.

    python -c "import corpus_pipeline as p; p.run(spark, tables_dir)"

Each stage takes what the one before kept, with the columns of ``documents``; the last gives pieces.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.mixing import mix_documents
from meterline.llm.near_text import keep_one_each
from meterline.llm.pieces import MODEL_FILE, encode
from meterline.llm.quality import classify
from meterline.llm.repeats import remove_repeats
from meterline.llm.tables import read
from meterline.sources.workspace import shared_dir


def accept_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that read like the trusted ones of their language."""
    return classify(docs, read(spark, tables_dir, "labels")).filter("accepted").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return keep_one_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take from each source its share of the mix, repeating documents where it needs more."""
    return mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts with the model in the folder that TOKENIZER_DIR names."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("quality", accept_quality),
    ("near_copies", drop_near_copies),
    ("repeats", cut_repeats),
    ("mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is a Parquet table in a new folder of the shared one."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
