"""From raw documents to training ids.

Each stage takes the documents that the stage before it kept and returns
documents again; the last one returns their piece ids. Every stage's result is
written and read back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import exact_dedup, language_id, mixing, near_dedup, pieces
from tickframe.llm.queries import PIECE_MODEL
from tickframe.session import scratch_dir, written_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told, with that language as ``lang``; texts without a letter go."""
    # The columns travel as one struct, so none can clash with the result's.
    whole = docs.select("text", F.struct(*docs.columns).alias("document"))
    found = language_id.identify(whole, language_id.learn(docs), keep=["document"])
    return (found.where(F.col("lang_pred") != language_id.UNDETERMINED)
            .select(F.col("document").withField("lang", F.col("lang_pred")).alias("document")).select("document.*"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    rows = _keyed(docs)
    folder = scratch_dir(spark, "digest_index")
    index = exact_dedup.open_index(spark, os.path.basename(folder).replace("-", "_"), folder, _key_type(rows))
    return _without(rows, exact_dedup.deduplicate(_to_judge(rows), index, id_col="key"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    rows = _keyed(docs)
    return _without(rows, near_dedup.near_duplicates(_to_judge(rows), id_col="key"))


def _keyed(docs: DataFrame) -> DataFrame:
    """``document`` (a row of ``docs``) and its own number ``row``: ids may be null or repeated.

    Written, so that a row has the same number whenever it is read.
    """
    return written_table(docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("row")), "rows")


def _to_judge(rows: DataFrame) -> DataFrame:
    """``key`` and ``text``. Keys sort by document id, null last, so that of equal rows the one with the smallest id stays."""
    doc_id = F.col("document.doc_id")
    return rows.select(F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), "row").alias("key"), F.col("document.text").alias("text"))


def _key_type(rows: DataFrame) -> str:
    return _to_judge(rows).schema["key"].dataType.simpleString()


def _without(rows: DataFrame, judged: DataFrame) -> DataFrame:
    # Written, so that Spark knows its size: a short list of rows is broadcast.
    dropped = written_table(judged.where("NOT kept").select("key.row"), "dropped")
    return rows.join(dropped, "row", "left_anti").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of each source as often as its target weight asks for."""
    rows = _keyed(docs)
    to_mix = rows.select("document.doc_id", "document.text", "document.source", "row")
    mixed = mixing.mix(to_mix, mixing.alternating_weights(docs), row_col="row")
    return mixing.emit(rows, mixed, id_col="row").select("document.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document; the model lies in TOKENIZER_DIR."""
    return pieces.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
