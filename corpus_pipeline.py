"""From raw documents to token ids: quality rules, near-duplicates, repeated passages, leaks, encoding."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonframe.llm import decontamination, graph_dedup, piece_codec, quality, simhash
from carbonframe.llm.texts import read_table
from carbonframe.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that pass the quality rules."""
    good = quality.measure_quality(docs).where("kept").select(F.col("doc_id").alias("_good_id"))
    return docs.join(good, docs["doc_id"].eqNullSafe(good["_good_id"]), "left_semi")


def keep_distinct(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def cut_repeated(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without the passages that an earlier one has; all rows stay."""
    cut = graph_dedup.drop_repeated_passages(docs, carry=docs.columns)
    kinds = {field.name: field.dataType for field in docs.schema}
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(kinds.get("n_chars", "long"))}
    return cut.select(*[new.get(name, F.col("carried")[name]).alias(name) for name in docs.columns])


def keep_unseen(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that overlap no benchmark item."""
    return decontamination.drop_leaking(docs, read_table(spark, location, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The SentencePiece ids of every text."""
    return piece_codec.encode_documents(docs, piece_codec.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_distinct),
    ("repeated passages", cut_repeated),
    ("benchmark leaks", keep_unseen),
    ("encoding", encode),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over ``documents``; each is written to the shared folder and read by the next."""
    docs = read_table(spark, location, "documents")
    for number, (_, stage) in enumerate(STAGES):
        folder = work_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, location).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
