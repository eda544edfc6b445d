"""Mixing sources to target weights, in blocks of a fixed number of words.

Each source's words, in a shuffled order of its documents, are packed into blocks.  A source
gets as many slots of the mix as its target has blocks; every slot is thrown into a random
output shard, so a shard's source counts are multinomial while their sums meet the targets.
A pseudorandom permutation of the source's block numbers says which block a slot takes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import seeded_uniform
from tessera.llm.words import SPACE
from tessera.operators.ordering import with_position
from tessera.session import checkpointed

BLOCK = 64  # words
SHARD = 4096  # slots of an output shard, on average
STEP = 10_000  # numbers that one row counts up at a time
PRIMES = (8_388_593, 8_388_587)  # steps of the permutations; no block count is a multiple of both and below their product


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total: float, most: float) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in order of code points, null last, take ``weights`` in turn and share
    ``total`` times all sizes.  A target stops at ``most`` times its source's size, and the
    excess goes to the others by weight.  Since targets only grow as others stop, this ends
    at one common level per unit of weight, found in as many rounds as sources stop anew.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("unnamed", F.col("source").isNull())
    placed = with_position(sums, ["unnamed", "source"], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    placed = placed.withColumn("weight", weight).transform(checkpointed)
    roof, level, stopped = F.col("source_size") * float(most), 0.0, -1
    while True:
        full = roof <= F.col("weight") * level
        now = placed.agg(
            F.sum("source_size").alias("all"), F.count_if(full).alias("stopped"),
            F.sum(F.when(full, roof).otherwise(0.0)).alias("held"), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if now.stopped == stopped or not now.open:
            break
        stopped, level = now.stopped, (total * now.all - now.held) / now.open
    return placed.select("source", "source_size", F.least(roof, F.col("weight") * level).alias("target"))


def _count_up(rows: DataFrame, n: str, name: str) -> DataFrame:
    """Each row once for every number from 0 below column ``n``; large counts spread over tasks."""
    parts = rows.withColumn("_part", F.explode(F.expr(f"sequence(0, greatest({n} - 1, 0) div {STEP})"))).where(f"{n} > 0")
    parts = parts.repartition(*[F.col(c) for c in ("source", "_part")])
    last = f"least({n}, (_part + 1) * {STEP}) - 1"
    return parts.withColumn(name, F.explode(F.expr(f"sequence(_part * {STEP}, {last})"))).drop("_part")


def mixed_pieces(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: Sequence[float], total: float, most: int, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and the pieces of them that make up the mix.

    Sizes: (row, id, source, size, source_size, target), one row per row of ``docs``.
    Pieces: (row, id, shard, slot, pass, start, words): words ``start`` up to ``start +
    words`` of a document, in one slot of one shard; a document has at most ``most`` passes.
    """
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    ordered = with_position(sizes.withColumn("drawn", seeded_uniform(seed, "id")), ["drawn", "id", "size"], "offset", ["source"], weight="size")
    ordered = ordered.withColumn("row", F.monotonically_increasing_id()).drop("drawn").transform(checkpointed)
    targets = source_targets(ordered, weights, total, most).transform(checkpointed)
    sized = ordered.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")

    span = F.expr(f"sequence(offset div {BLOCK}, (offset + size - 1) div {BLOCK})")
    held = ordered.where("size > 0").withColumn("block", F.explode(span))
    start = F.greatest(F.col("block") * BLOCK - F.col("offset"), F.lit(0))
    stop = F.least((F.col("block") + 1) * BLOCK - F.col("offset"), F.col("size"))
    held = held.select("row", "id", "source", "block", start.alias("start"), (stop - start).alias("words"))

    counts = targets.where("source_size > 0").withColumn("blocks", F.expr(f"(source_size + {BLOCK - 1}) div {BLOCK}"))
    counts = counts.withColumn("slots", F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long"))
    shards = math.ceil((counts.agg(F.sum("slots").alias("n")).first().n or 1) / SHARD)
    slots = _count_up(counts.select("source", "blocks", "slots"), "slots", "slot")
    stride = F.when(F.col("blocks") % PRIMES[0] != 0, PRIMES[0]).otherwise(PRIMES[1])
    turned = (F.col("slot") % F.col("blocks") * stride + F.pmod(F.xxhash64(F.lit(seed), "source"), F.col("blocks"))) % F.col("blocks")
    slots = slots.select(
        "source", "slot", turned.alias("block"), F.expr("slot div blocks").alias("pass"),
        F.floor(seeded_uniform(seed, F.lit("shard"), "source", "slot") * shards).alias("shard"),
    )
    named = lambda rows: rows.withColumn("named", F.coalesce("source", F.lit(""))).withColumn("unnamed", F.col("source").isNull()).drop("source")
    # Counted up from a few rows, the slots look small to the planner; they are as many as the mix has blocks.
    return sized, named(held).join(named(slots).hint("merge"), ["unnamed", "named", "block"]).select("row", "id", "shard", "slot", "pass", "start", "words")


def mix_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: Sequence[float] = (5, 2, 1), total: float = 1.5, most: int = 2) -> DataFrame:
    """(id, source, size, source_size, target, taken): the words that the mix takes of each row of ``docs``.

    A null text has size 0 and nothing is taken of it; null is a source of its own.  No
    row is taken more than ``most`` times.  The result depends on ids, sources and sizes
    only; rows that repeat an id with its text may swap their shares.
    """
    sized, pieces = mixed_pieces(docs, id_col, text_col, source_col, weights, total, most)
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return sized.join(taken, "row", "left").select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: Sequence[float] = (5, 2, 1), total: float = 1.5, most: int = 2) -> DataFrame:
    """The mix as documents: the columns of ``docs``, one row per document and pass over it.

    A pass that takes a whole document leaves its text as it is; one that takes a part has
    that part's words, in order, with single blanks between them.  ``id_col`` must be
    unique; documents with a null id or without words are not part of a mix.
    """
    sized, pieces = mixed_pieces(docs, id_col, text_col, source_col, weights, total, most)
    parts = pieces.groupBy("id", "pass").agg(F.array_sort(F.collect_list(F.struct("start", "words"))).alias("parts"), F.sum("words").alias("n"))
    passes = parts.join(sized.select("id", "size"), "id").select(F.col("id").alias("_mix_id"), (F.col("n") == F.col("size")).alias("_mix_whole"), F.col("parts").alias("_mix_parts"))
    words = F.split(F.regexp_replace(text_col, f"^{SPACE}", ""), SPACE)
    cut = F.array_join(F.flatten(F.transform("_mix_parts", lambda p: F.slice(F.col("_mix_words"), p["start"].cast("int") + 1, p["words"].cast("int")))), " ")
    joined = docs.join(passes, F.col(id_col) == F.col("_mix_id")).withColumn("_mix_words", F.when(~F.col("_mix_whole"), words))
    return joined.withColumn(text_col, F.when(F.col("_mix_whole"), F.col(text_col)).otherwise(cut)).select(*docs.columns)
