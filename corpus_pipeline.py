"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept.  Its result is
written as Parquet and read again, so a lost executor never reaches back past
the last finished stage.  A stage's files go once the next stage is written.

Null and empty texts count as empty ones: the quality model judges them like an
empty line, they are nobody's copy, and packed they are a single end mark.  Of
equal documents the one with the smallest id stays.  Without documents there
are no sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from monthwise.llm.packing import pack_documents, word_tokenizer
from monthwise.llm.quality import good_documents
from monthwise.llm.repeats import without_repeats
from monthwise.llm.similar import without_near_copies
from monthwise.session import checkpoint_root
from monthwise.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents of low quality, by a model fitted to the labels of the data folder."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest id."""
    return without_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages out of texts that stand in an earlier document too."""
    return without_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the texts into token sequences for training."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of the data folder and returns the packed sequences.

    These are stored in a new folder under ``spark.checkpoint.dir``, which is the caller's to remove.
    """
    docs = read_table(spark, sf_dir, "documents")
    root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    before = None
    for name, stage in STAGES:
        folder = f"{root}/{name}"
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
        if before:  # written by this run and read for the last time
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(before)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        before = folder
    return docs
