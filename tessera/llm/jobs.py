"""The operators of this package applied to the tables of a data folder.

Every job takes (spark, data_dir) and covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, exact_dedup, language, licenses, line_chunks, markov, mixing, nearest, phrases, set_join, simhash, urls, whitening
from tessera.session import read_table


def _remainder(parts: int) -> Column:
    """A document's fold: the checksum of its id, written as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _ranks() -> dict[bytes, int]:
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of 1.5 times the corpus takes of each document, sources weighing 5, 2, 1 in turn."""
    return mixing.mix_sizes(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    return nearest.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.license_notices(read_table(spark, data_dir, "documents"))


def sequence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document under a language model that learns from all but fold 0 of 10."""
    held = _remainder(10) == 0
    docs = read_table(spark, data_dir, "documents")
    scores = markov.sequence_scores(docs, ~held)
    return scores.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; fold 2 of 4 is never learned from and shows the accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held = _remainder(4) == 2
    found = docs.select("doc_id", held.alias("held_out"), language.predict(F.col("text"), language.fit(docs.where(~held))).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    ranks = _ranks()
    coded = bpe.decode(bpe.encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the first one with the same text up to white space, and whether it stays."""
    return exact_dedup.exact_copies(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL under the library's default rules."""
    return urls.url_verdicts(read_table(spark, data_dir, "pages"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its fingerprint over three-word shingles and the group of near copies it belongs to."""
    return simhash.near_copies(read_table(spark, data_dir, "documents"), shingle=3, distance=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of several lines that an earlier document has too."""
    return line_chunks.without_repeated_passages(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return whitening.whitened(read_table(spark, data_dir, "embeddings"), k=32)


def similar_shingle_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its group of texts that share 90 % of their three-word shingles."""
    return set_join.near_sets(read_table(spark, data_dir, "documents"), shingle=3, percent=90)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep company most."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
