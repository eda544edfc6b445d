"""Reviews exported to and imported from record files of feature maps and sequence examples."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from tessera.plans.reviews import review_ingest
from tessera.session import scratch_path
from tessera.sources import messages as M
from tessera.sources import records as R


@F.pandas_udf(Ty.BinaryType())
def _example_bytes(review_id: pd.Series, film_id: pd.Series, label: pd.Series, split: pd.Series, text: pd.Series) -> pd.Series:
    out = []
    for rid, fid, lab, sp, tx in zip(review_id, film_id, label, split, text):
        out.append(M.encode_example({
            "review_id": ("int64", [int(rid)]),
            "film_id": ("int64", [int(fid)]),
            "label": ("int64", [] if pd.isna(lab) else [int(lab)]),
            "split": ("bytes", [sp.encode("utf-8")]),
            "text_clean": ("bytes", [tx.encode("utf-8")]),
        }))
    return pd.Series(out)


def export_rows(clean: DataFrame, path: str, shards: int = 10, compression: str = "none") -> DataFrame:
    """Serialize each review as a feature map and write ``shards`` record files; returns (review_id, shard, n_bytes)."""
    R.register(clean.sparkSession)
    ex = clean.select(
        "review_id", F.pmod(F.xxhash64("review_id"), F.lit(shards)).cast("int").alias("shard"),
        _example_bytes("review_id", "film_id", "label", "split", "text_clean").alias("value"),
    )
    written = ex.repartition(shards, "shard")
    written.select("shard", "value").write.format("records").mode("append").option("path", path).option("compression", compression).save()
    return ex.select("review_id", "shard", F.octet_length("value").cast("int").alias("n_bytes"))


def export_examples(spark: SparkSession, data_dir: str, shards: int = 10, compression: str = "none") -> DataFrame:
    """Clean reviews written as feature-map records into numbered shard files."""
    path = scratch_path(spark, "review-records")
    return export_rows(review_ingest(spark, data_dir), path, shards, compression)


# Feature spec of the review records: name -> (kind, fixed length or None for variable, default).
REVIEW_SPEC = {
    "review_id": ("int64", 1, None),
    "film_id": ("int64", 1, None),
    "label": ("int64", 1, -1),
    "split": ("bytes", 1, None),
    "text_clean": ("bytes", 1, None),
    "tokens": ("bytes", None, None),
}

_PARSED = Ty.StructType([
    Ty.StructField("review_id", Ty.LongType()), Ty.StructField("film_id", Ty.LongType()), Ty.StructField("label", Ty.LongType()),
    Ty.StructField("split", Ty.StringType()), Ty.StructField("text", Ty.StringType()), Ty.StructField("tokens", Ty.ArrayType(Ty.StringType())),
])


def _fixed(feats, name, kind, length, default):
    got_kind, vals = feats.get(name, ("empty", []))
    if not vals:
        if default is None:
            raise ValueError(f"missing required feature {name}")
        return default
    if got_kind != kind or len(vals) != length:
        raise ValueError(f"feature {name}: expected {length} {kind}, got {len(vals)} {got_kind}")
    return vals[0]


@F.pandas_udf(_PARSED)
def _parse_reviews(values: pd.Series) -> pd.DataFrame:
    rows = []
    for v in values:
        f = M.decode_example(bytes(v))
        rows.append({
            "review_id": _fixed(f, "review_id", "int64", 1, None),
            "film_id": _fixed(f, "film_id", "int64", 1, None),
            "label": _fixed(f, "label", "int64", 1, -1),
            "split": _fixed(f, "split", "bytes", 1, None).decode("utf-8"),
            "text": _fixed(f, "text_clean", "bytes", 1, None).decode("utf-8"),
            "tokens": [b.decode("utf-8") for b in f.get("tokens", ("bytes", []))[1]],
        })
    return pd.DataFrame(rows, columns=[f.name for f in _PARSED.fields])


def import_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read record shards in parallel (one task per file) and parse them by the review spec."""
    R.register(spark)
    raw = spark.read.format("records").option("path", path).load()
    p = raw.select(_parse_reviews("value").alias("r"))
    return p.select("r.*")


def import_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews exported as records, then loaded back as typed columns."""
    path = scratch_path(spark, "review-records")
    export_rows(review_ingest(spark, data_dir), path).count()
    return import_rows(spark, path)


# ---------------------------------------------------------------- sequence examples
def sentences(text):
    """Sentences (cut after . ! ? followed by white space) as lists of white-space separated tokens."""
    parts = F.split(text, r"(?<=[.!?])(?=\s)")
    return F.transform(parts, lambda s: F.filter(F.split(s, r"\s+"), lambda t: t != ""))


@F.pandas_udf(Ty.BinaryType())
def _sequence_bytes(review_id: pd.Series, film_id: pd.Series, label: pd.Series, content: pd.Series) -> pd.Series:
    out = []
    for rid, fid, lab, sents in zip(review_id, film_id, label, content):
        ctx = {"review_id": ("int64", [int(rid)]), "film_id": ("int64", [int(fid)]), "label": ("int64", [] if pd.isna(lab) else [int(lab)])}
        lists = {"content": [("bytes", [t.encode("utf-8") for t in s]) for s in sents]}
        out.append(M.encode_sequence_example(ctx, lists))
    return pd.Series(out)


_SEQ = Ty.StructType([
    Ty.StructField("review_id", Ty.LongType()), Ty.StructField("film_id", Ty.LongType()),
    Ty.StructField("label", Ty.ArrayType(Ty.LongType())), Ty.StructField("content", Ty.ArrayType(Ty.ArrayType(Ty.StringType()))),
])


@F.pandas_udf(_SEQ)
def _parse_sequences(values: pd.Series) -> pd.DataFrame:
    rows = []
    for v in values:
        ctx, lists = M.decode_sequence_example(bytes(v))
        rows.append({
            "review_id": ctx["review_id"][1][0], "film_id": ctx["film_id"][1][0], "label": list(ctx.get("label", ("int64", []))[1]),
            "content": [[b.decode("utf-8") for b in s] for _, s in lists.get("content", [])],
        })
    return pd.DataFrame(rows, columns=["review_id", "film_id", "label", "content"])


def sequence_example_roundtrip(spark: SparkSession, data_dir: str, shards: int = 10) -> DataFrame:
    """Reviews as context (ids, label) plus per-sentence token lists, written as records and read back."""
    R.register(spark)
    clean = review_ingest(spark, data_dir)
    enc = clean.select(
        F.pmod(F.xxhash64("review_id"), F.lit(shards)).cast("int").alias("shard"),
        _sequence_bytes("review_id", "film_id", "label", sentences(F.col("text_clean"))).alias("value"),
    )
    path = scratch_path(spark, "review-sequences")
    enc.repartition(shards, "shard").write.format("records").mode("append").option("path", path).save()
    raw = spark.read.format("records").option("path", path).load()
    return raw.select(_parse_sequences("value").alias("r")).select("r.*")
