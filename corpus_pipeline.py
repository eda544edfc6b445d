"""From raw documents to token ids of a training mix.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir) and returns a
DataFrame with the columns of ``docs``; the last returns token ids.  ``run`` writes every
stage's result to the shared checkpoint folder and starts the next stage from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, exact_dedup, language, mixing, simhash
from tessera.session import read_table, scratch_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts whose language can't be told: those without letters and those with an uncertain prediction."""
    return docs.where(language.predict(F.col("text"), language.fit(docs))["accepted"])


def _named(docs: DataFrame) -> DataFrame:
    """The documents with ``_name``, which orders by id, null last, and differs wherever ids or texts do."""
    name = F.struct(F.col("doc_id").isNull().alias("none"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("print"))
    return docs.withColumn("_name", name)


def first_of_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of all documents with the same text up to white space; a repeated row stays once."""
    named = _named(docs)
    kept = named.join(exact_dedup.exact_copies(named, id_col="_name").where("kept").select("_name", "group_size"), "_name")
    once = kept.where("group_size > 1").dropDuplicates(["_name"])
    return kept.where("group_size = 1").unionByName(once).select(*docs.columns)


def first_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    named = _named(docs)
    groups = simhash.near_copies(named, id_col="_name", shingle=3, distance=2)
    return named.join(groups.where("_name = component_id").select("_name"), "_name", "left_semi").select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights; a document taken twice gives two rows."""
    mixed = mixing.mixed_documents(_named(docs), id_col="_name")
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids, exact): the byte-level token ids of every text, and whether they decode to it."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = bpe.encode(docs.select("text", F.struct("doc_id", F.xxhash64("text").alias("print")).alias("key")), ranks, id_col="key")
    back = bpe.decode(coded, ranks, id_col="key")
    same = F.xxhash64(F.decode("bytes", "UTF-8")) == F.col("key.print")
    return back.select("key.doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", same.alias("exact"))


STAGES = [
    ("language", known_language),
    ("exact copies", first_of_equal_texts),
    ("near copies", first_of_near_copies),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
