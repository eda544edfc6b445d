"""Near-duplicates by SimHash fingerprints and covering locality-sensitive hashing.

A covering family for distance r has 2**(r+1) - 1 bit masks, built so that any r bit
positions are left out by at least one mask.  Two fingerprints within r bits therefore agree
on all bits of some mask and meet in that mask's table: no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.graph import components
from tessera.llm.words import word_pieces
from tessera.session import checkpointed

SEED = 42
BUCKET = 2048  # fingerprints of one bucket that a task compares directly


def simhash(text: bytes, shingle: int) -> int:
    """Signed 64-bit SimHash of a text: a bit is 1 if over half of all shingle hashes have it."""
    ones, total, before = np.zeros(64, np.int64), 0, []
    for piece in word_pieces(text):
        words = before + piece
        before = words[-(shingle - 1) :] if shingle > 1 else []
        if len(words) >= shingle:
            joined = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
            hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in joined), np.uint64)
            total += len(hashes)
            for part in np.array_split(hashes, len(hashes) // 65536 + 1):
                ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    if not total and before:
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(before), SEED)).view(np.int64))
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, print) for every row; a text without words has print 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_py() or b"", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "print"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, print long")


def covering_masks(distance: int) -> list[int]:
    """2**(distance+1) - 1 masks of half the bits; any ``distance`` positions are all absent from one of them."""
    size = 2 ** (distance + 1)
    codes = np.random.default_rng(SEED).permutation(64) % size  # each bit position's vector over GF(2)
    masks = [sum(1 << i for i, c in enumerate(codes) if (int(c) & v).bit_count() % 2) for v in range(1, size)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _link_bucket(distance: int):
    """Links that join each value of a bucket to the smallest value of its component: fewer links than values."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(rows["print"].to_numpy())
        near = np.concatenate([np.bitwise_count(part[:, None] ^ values) <= distance for part in np.array_split(values, len(values) // 256 + 1)])
        label = np.arange(len(values))
        while True:
            least = np.array([label[row].min() for row in near])
            least = least[least]
            if (least == label).all():
                break
            label = least
        return pd.DataFrame({"a": values[label], "b": values})[values[label] != values]

    return run


def _links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct prints that join all pairs within ``distance`` bits, directly or through others."""
    masks = covering_masks(distance)
    places = F.array(*[F.struct(F.lit(m).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("key")) for m in masks])
    entries = prints.select("print", F.inline(places))
    buckets = entries.groupBy("mask", "key").agg(F.count("*").alias("n"), F.min("print").alias("a"), F.max("print").alias("b")).where("n > 1").transform(checkpointed)
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    twos = buckets.where("n = 2").where(apart <= distance).select("a", "b")
    members = entries.join(buckets.where("n > 2").select("mask", "key", "n"), ["mask", "key"])
    small = members.where(F.col("n") <= BUCKET).groupBy("mask", "key").applyInPandas(_link_bucket(distance), "a long, b long")
    # Prints of a larger bucket are within the distance exactly if flipping half as many bits of each can make them equal.
    flips = [sum(1 << i for i in c) for k in range(distance // 2 + 1) for c in combinations(range(64), k)]
    flips = F.filter(F.array(*[F.lit(f - (1 << 64) if f >> 63 else f) for f in flips]), lambda f: f.bitwiseAND(F.col("mask")) == 0)
    between = members.where(F.col("n") > BUCKET).select("mask", "print", F.explode(flips).alias("flip"))
    between = between.withColumn("middle", F.col("print").bitwiseXOR(F.col("flip")))
    least = between.groupBy("mask", "middle").agg(F.min("print").alias("a"), F.max("print").alias("top")).where("a != top").drop("top")
    large = between.join(least, ["mask", "middle"]).select("a", F.col("print").alias("b"))
    return twos.unionByName(small).unionByName(large)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """(id, fingerprint, component_id): one row per row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits (an
    even number); ``component_id`` is the smallest id that links lead to.  Null and empty
    texts have fingerprint 0, which is linked like any other; null ids never name a
    component that holds another id.  Equal fingerprints are merged before any comparison,
    so a group of copies costs as much as one text.
    """
    if distance % 2 or distance < 0:
        raise ValueError("distance must be an even number of bits")
    prints = fingerprints(docs, id_col, text_col, shingle).transform(checkpointed)
    distinct = prints.groupBy("print").agg(F.min("id").alias("least")).transform(checkpointed)
    roots = components(_links(distinct.select("print"), distance)).withColumnRenamed("node", "print")
    rooted = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    names = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("print", "component_id")
    return prints.join(names, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
