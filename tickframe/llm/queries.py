"""The corpus queries: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import (
    chat,
    embedding_dedup,
    exact_dedup,
    language_id,
    mixing,
    near_dedup,
    page_text,
    pieces,
    quality_classifier,
    quality_rules,
    repeated_passages,
    text_stats,
    token_alignment,
    whitening,
)
from tickframe.session import scratch_dir, written_table


PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _remainder(modulus: int) -> Column:
    """Of the checksum of the document's id: splits documents for learning and for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Each conversation formatted, with digests of what reads back from the result."""
    rendered = chat.render(chat.fold(chat.log_of_turns(conversations)))
    read = rendered.select(
        "conv_id", "formatted", chat.parse(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: chat.unescape(s["text"])), "")
        .alias("trained"))
    line_pairs = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line_pairs, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the row that stays for its text, judged against a new digest index."""
    folder = scratch_dir(spark, "digest_index")
    index = exact_dedup.open_index(spark, folder.rsplit("/", 1)[-1].replace("-", "_"), folder)
    found = exact_dedup.deduplicate(_table(spark, data_dir, "documents"), index)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix whose sources weigh 1, 2, 3, repeating."""
    docs = _table(spark, data_dir, "documents")
    mixed = mixing.mix(docs, mixing.alternating_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    learned = language_id.learn(docs.where(_remainder(3) != 1))
    return language_id.identify(docs, learned).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score", "languages")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    judged = quality_rules.judge(text_stats.with_statistics(_table(spark, data_dir, "documents")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "good_probability")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text; the model lies in TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return pieces.encode_texts(_table(spark, data_dir, "documents"), model)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of quality label 1, learned from three quarters of the labels."""
    stats = text_stats.with_statistics(_table(spark, data_dir, "documents"))
    features = written_table(quality_classifier.with_features(stats), "quality-features")
    labels = _table(spark, data_dir, "labels").where(_remainder(4) != 2).select("doc_id", F.col("quality").alias("label"))
    score = quality_classifier.fit(features, labels).score()
    return features.select("doc_id", (_remainder(4) == 2).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate component: three-word shingles, 85 percent in common."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), words=3, percent=85)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurred earlier in the corpus, and a digest of the rest."""
    return repeated_passages.remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_text", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level tokens and the pieces of every document line up; both models lie in TOKENIZER_DIR."""
    models = os.environ["TOKENIZER_DIR"]
    found = token_alignment.align_texts(_table(spark, data_dir, "documents"),
                                        os.path.join(models, BYTE_LEVEL_TOKENIZER), os.path.join(models, PIECE_MODEL))
    return found.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.when(F.col("n_groups") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the eight directions in which embeddings differ most, each scaled to variance 1."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"), n_components=8, steps=1024, offset=100_000)


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with the others of its label at a cosine of 0.93 or more."""
    return embedding_dedup.near_duplicates(_table(spark, data_dir, "embeddings"), threshold=0.93)
