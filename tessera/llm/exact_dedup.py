"""Exact duplicates by an exchange of compressed fingerprints.

Senders (runs of rows) hash every text, sort the hashes and send each owner of a hash range
its share as a Golomb code.  Owners answer with one bit per hash: seen elsewhere or not.
Only texts whose hash may have a twin are then shuffled and compared byte by byte, so unique
texts never leave the task that reads them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.marks import ROW_BITS, mark, marked
from tessera.llm.words import SPACE
from tessera.session import checkpointed

SENDER_ROWS = 1 << 18  # hashes that one message set covers
OWNER_HASHES = 1 << 20  # hashes that one owner gets on average
SPARE_BITS = 8  # hash bits beyond log2(rows): one unique text in 2**8 is sent for nothing


def golomb_encode(values: np.ndarray, k: int) -> bytes:
    """Sorted values as Golomb-Rice codes of their gaps: all quotients in unary, then all remainders in ``k`` bits."""
    gaps = np.diff(values.astype(np.int64), prepend=0)
    unary = np.zeros(int((gaps >> k).sum()) + len(gaps), np.uint8)
    unary[np.cumsum((gaps >> k) + 1) - 1] = 1
    rest = (gaps[:, None] >> np.arange(k) & 1).astype(np.uint8)
    return np.packbits(np.concatenate([unary, rest.ravel()])).tobytes()


def golomb_decode(code: bytes, n: int, k: int) -> np.ndarray:
    """The ``n`` sorted values of :func:`golomb_encode`."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    ends = np.flatnonzero(bits)[:n]
    start = int(ends[-1]) + 1 if n else 0
    rest = bits[start : start + n * k].reshape(n, k).astype(np.int64) @ (1 << np.arange(k, dtype=np.int64))
    return np.cumsum((np.diff(ends, prepend=-1) - 1 << k) + rest)


def _bitmap(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _flags(bitmap: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8), count=n).astype(bool)


def _messages(width: int, owner_bits: int):
    """One row per sender and owner: each distinct hash once, and a bit for those that the sender itself holds twice."""
    low = width - owner_bits

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, counts = np.unique(rows["hash"].to_numpy(), return_counts=True)
        owners, starts = np.unique(hashes >> low, return_index=True)
        out = []
        for owner, own, n in zip(owners, np.split(hashes, starts[1:]), np.split(counts, starts[1:])):
            k = max(0, low - max(0, int(math.log2(len(own)))))
            code = golomb_encode(own & (1 << low) - 1, k)
            out.append((int(owner), int(rows["row"].iloc[0]), len(own), k, code, _bitmap(n > 1)))
        return pd.DataFrame(out, columns=["owner", "sender", "n", "k", "code", "twice"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= SENDER_ROWS:
                yield pack(pd.concat(held))
                held, size = [], 0
        if size:
            yield pack(pd.concat(held))

    return run


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """An owner's answer to each sender: a bit per hash, set if another sender has it too."""
    sent = [golomb_decode(m.code, m.n, m.k) for m in messages.itertuples()]
    hashes, counts = np.unique(np.concatenate(sent), return_counts=True)
    shared = hashes[counts > 1]
    return messages[["owner", "sender"]].assign(elsewhere=[_bitmap(np.isin(s, shared)) for s in sent])


def _suspects(low: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for m in batch.itertuples():
                marked = _flags(m.elsewhere, m.n) | _flags(m.twice, m.n)
                yield pd.DataFrame({"hash": golomb_decode(m.code, m.n, m.k)[marked] + (m.owner << low)})

    return run


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256): one row per row of ``docs``.

    Texts are equal when they are identical after each run of white space becomes one
    blank; a null text counts as empty.  The row with the smallest id stays; ids that are
    null come last, and of rows that repeat an id with its text exactly one stays.  An
    empty table gives an empty result.
    """
    spaced = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACE, " ")
    texts = docs.select(F.col(id_col).alias("id"), spaced.alias("spaced"))
    digest = texts.select(
        F.monotonically_increasing_id().alias("row"), "id",
        F.unhex(F.sha2("spaced", 256)).alias("sha"), F.xxhash64("spaced").alias("full"),
    ).transform(checkpointed)
    rows = digest.count()
    width = max(ROW_BITS + 6, math.ceil(math.log2(max(rows, 2))) + SPARE_BITS)
    owner_bits = max(0, math.ceil(math.log2(max(rows, 1) / OWNER_HASHES)))
    cut = lambda full: F.shiftrightunsigned(full, 64 - width).alias("hash")
    digest = digest.select("row", "id", "sha", cut(F.col("full")))

    messages = digest.select("row", "hash").mapInPandas(
        _messages(width, owner_bits), "owner long, sender long, n int, k int, code binary, twice binary"
    ).transform(checkpointed)
    answers = messages.groupBy("owner").applyInPandas(_answer, "owner long, sender long, elsewhere binary")
    suspects = messages.join(answers, ["owner", "sender"]).mapInPandas(_suspects(width - owner_bits), "hash long")
    marks = mark(suspects, width)

    compared = marked(texts.select("spaced", cut(F.xxhash64("spaced"))), marks, width)
    equal = compared.groupBy("spaced").agg(F.count("*").alias("n")).where("n > 1").select(F.unhex(F.sha2("spaced", 256)).alias("sha"))
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("first")
    groups = marked(digest, marks, width).groupBy("sha").agg(first, F.count("*").alias("group_size")).join(equal, "sha").transform(checkpointed)
    return digest.join(groups, "sha", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )
