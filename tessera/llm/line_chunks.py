"""Repeated passages: lines of over 50 words together that occurred before.

Every line forms a chunk with the next one, and a long line also forms one by itself.  A
repeated passage consists of overlapping chunks that all occurred before, so it is found
from its first line to its last wherever it stands.  Chunks that occur again are compared
byte by byte.  The first occurrence of every line stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from tessera.llm.marks import mark, marked
from tessera.session import checkpointed

LONG = 50  # a passage has more words, in one line or in several
DOCS = 100  # documents cut at a time, which bounds the memory for their chunks
SPAN = StructType().add("start", IntegerType()).add("lines", IntegerType())
LEFT = StructType().add("text", StringType()).add("removed", ArrayType(SPAN))


def chunks(text: str) -> Iterator[tuple[int, int, str]]:
    """(first line, lines, text) of each long line, and of each line up to the next that is not blank."""
    lines = text.split("\n")
    filled = [i for i, line in enumerate(lines) if line and not line.isspace()]
    for i in filled:
        if len(lines[i].split(None, LONG)) > LONG:
            yield i, 1, lines[i]
    for i, after in pairwise(filled):
        yield i, after + 1 - i, "\n".join(lines[i : after + 1])


def _digest(chunk: str) -> bytes:
    return blake2b(chunk.encode(), digest_size=32).digest()


def _hash(digest: bytes) -> int:
    return int.from_bytes(digest[:8]) >> 1


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [_hash(_digest(chunk)) for text in batch["text"] for _, _, chunk in chunks(text.as_py() or "")]
        yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64())], ["hash"])


def _cut(with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, DOCS) for i in range(0, batch.num_rows, DOCS)):
                rows = [(i, *chunk) for i, text in enumerate(part["text"]) for chunk in chunks(text.as_py() or "")]
                at, start, lines, texts = zip(*rows) if rows else ((), (), (), ())
                digests = [_digest(text) for text in texts]
                columns = {
                    "doc": part["doc"].take(pa.array(at, pa.int32())), "start": pa.array(start, pa.int32()), "lines": pa.array(lines, pa.int32()),
                    "digest": pa.array(digests, pa.binary()), "hash": pa.array(map(_hash, digests), pa.int64()),
                }
                if with_text:
                    columns["chunk"] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return run


def passages(lines: list[str], spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """(first line, line after the last) of each run of overlapping spans with over ``LONG`` words, in order."""
    runs: list[list[int]] = []
    for start, end in sorted(spans):
        if runs and start < runs[-1][1]:
            runs[-1][1] = max(end, runs[-1][1])
        else:
            runs.append([start, end])
    return [(start, end) for start, end in runs if sum(len(line.split()) for line in lines[start:end]) > LONG]


@F.pandas_udf(LEFT)
def _without(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
    """Texts without the passages that their repeated chunks, (start, lines), form; and those passages."""
    out = []
    for text, spans in zip(texts, found):
        if spans is None:
            out.append((text, []))
            continue
        lines = text.split("\n")
        gone = passages(lines, [(s["start"], s["start"] + s["lines"]) for s in spans])
        borders = [0, *(x for span in gone for x in span), len(lines)]
        kept = [line for a, b in zip(borders[::2], borders[1::2]) for line in lines[a:b]]
        out.append(("\n".join(kept), [{"start": a, "lines": b - a} for a, b in gone]))
    return pd.DataFrame(out, columns=["text", "removed"])


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, n_lines, removed_lines, removed), one row per row of ``docs``.

    The occurrence in the document with the smallest id stays (null ids come last), within
    a document the first.  ``removed`` has the (start, lines) spans taken out.  Rows that
    repeat an id with its text count as one document and are treated alike; a null text
    stays null.
    """
    # A digest stands for a row, so that both readings of the table name it alike.  A null id is told from a first line.
    doc = F.unhex(F.sha2(F.concat_ws("\n", F.col(id_col).isNull().cast("string"), F.col(id_col).cast("string"), F.col(text_col)), 256))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), doc.alias("row"))
    named = texts.select(F.struct(F.col("id").isNull().alias("none"), "id", "row").alias("doc"), "text")
    schema = f"doc {named.schema['doc'].dataType.simpleString()}, start int, lines int, digest binary, hash long"
    place = F.struct("doc", "start")

    again = named.select("text").mapInArrow(_hashes, "hash long").groupBy("hash").count().where("count > 1")
    marks = mark(again, 63)
    found = marked(named.mapInArrow(_cut(False), schema), marks, 63).drop("hash").transform(checkpointed)
    compared = marked(named.mapInArrow(_cut(True), f"{schema}, chunk string"), marks, 63)
    equal = compared.groupBy("digest", "chunk").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    equal = equal.select("digest", "first").transform(checkpointed)
    spans = found.join(equal, "digest").where(place != F.col("first")).groupBy(F.col("doc.row").alias("row"))
    spans = spans.agg(F.collect_set(F.struct("start", "lines")).alias("found")).transform(checkpointed)
    left = texts.join(spans, "row", "left").select("id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"), _without("text", "found").alias("left"))
    return left.select(
        F.col("id").alias(id_col), F.col("left.text").alias(text_col), "n_lines",
        F.aggregate("left.removed", F.lit(0), lambda n, s: n + s["lines"]).cast("long").alias("removed_lines"), "left.removed",
    )
