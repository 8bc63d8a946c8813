"""Ready-made jobs over a folder of tables: each takes (spark, location) and returns a DataFrame.

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonframe.llm import chat, decontamination, graph_dedup, phrases, piece_codec, piece_counts, quality, secret_scan, simhash, suffix_dedup, token_shards, toxicity
from carbonframe.llm.texts import SPACE, read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Every document's toxicity score, by a model that learns from two of three labelled documents."""
    docs = read_table(spark, location, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, location, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.train(toxicity.pick_examples(docs, labels))
    scores = toxicity.score_documents(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Documents that overlap a benchmark item, with the item and the extent of the overlap."""
    return decontamination.find_leaks(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's fingerprint and the component of near-duplicates that it belongs to."""
    return simhash.near_duplicates(read_table(spark, location, "documents"))


def quality_measures(spark: SparkSession, location: str) -> DataFrame:
    """Every document's measures and the verdict of the quality rules."""
    return quality.measure_quality(read_table(spark, location, "documents"))


def training_order(spark: SparkSession, location: str) -> DataFrame:
    """All documents as token ids, in shards of the shuffled training order."""
    vocabulary = piece_counts.read_vocabulary(_tokenizer("byte_bpe_50k.tiktoken"))
    return token_shards.training_shards(spark, read_table(spark, location, "documents"), vocabulary)


def repeated_strings(spark: SparkSession, location: str) -> DataFrame:
    """What every document loses when 100-byte strings are kept only where they first occur."""
    found = suffix_dedup.drop_repeated_strings(read_table(spark, location, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's SentencePiece ids, decoded again as a check."""
    return piece_codec.encode_documents(read_table(spark, location, "documents"), piece_codec.load_pieces(_tokenizer("piece_bpe_32k.model")))


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """What every document loses when 13-word passages are kept only in the first document that has them."""
    found = graph_dedup.drop_repeated_passages(read_table(spark, location, "documents"))
    words = F.btrim(F.regexp_replace("text", f"{SPACE}+", " "), F.lit(" "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Every document's number of words and of tokens by greedy longest match."""
    return piece_counts.count_tokens(read_table(spark, location, "documents"), piece_counts.read_vocabulary(_tokenizer("byte_bpe_50k.tiktoken")))


def formatted_conversations(spark: SparkSession, location: str) -> DataFrame:
    """What the formatted conversations say when read back: turns, text under the loss mask, length."""
    return chat.check_round_trip(read_table(spark, location, "conversations"))


def secrets_found(spark: SparkSession, location: str) -> DataFrame:
    """Every document's secrets as kind:start:end, with counts and a digest of those of the base rules."""
    found = secret_scan.find_secrets(read_table(spark, location, "documents"))
    base = [rule.kind for rule in secret_scan.BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(kinds: list[str]) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(kinds))

    counts = [F.size(of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in base]
    digest = F.sha2(listed(of_kinds(base)).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def collocations(spark: SparkSession, location: str) -> DataFrame:
    """Each language's phrases whose words belong together, best first."""
    return phrases.mine_phrases(read_table(spark, location, "documents"))
