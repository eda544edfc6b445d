"""Tab-separated sentence pairs: ingest, vocabularies, id lists, pair encodings and corruptions."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from tessera.functions.hashing import seeded_uniform
from tessera.functions.text import codepoints, from_codepoints, standardize_tokens, strip_whitespace
from tessera.operators import text as T
from tessera.operators.ordering import seeded_order, with_position
from tessera.session import read_table, scratch_path
from tessera.sources.messages import Person
from tessera.tables import stored, write_version

SEED = 42
TRAIN_SHARE = 0.84
SEQ_LEN = 50
START, END = "startofseq", "endofseq"


def ingest_pairs(raw: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """(pairs, quarantine): lines with exactly one tab and two non-empty sides, with a seeded train/valid split."""
    line = F.translate("line", "¡¿", "")
    d = raw.select("pair_id", F.split(line, "\t", -1).alias("_p"))
    src, tgt = strip_whitespace(F.col("_p")[0]), strip_whitespace(F.col("_p")[1])
    reason = F.when(F.size("_p") != 2, "tab count").when((src == "") | (tgt == ""), "empty side")
    d = d.select("pair_id", reason.alias("reason"), F.when(F.size("_p") == 2, src).alias("source"), F.when(F.size("_p") == 2, tgt).alias("target"))
    bad = d.where(F.col("reason").isNotNull()).select("pair_id", "reason")
    good = d.where(F.col("reason").isNull()).select("pair_id", "source", "target")
    n = good.count()
    cut = int(math.floor(TRAIN_SHARE * n + 0.5))
    ordered = seeded_order(good, ["pair_id"], seed, pos_col="_p")
    pairs = ordered.select("pair_id", "source", "target", F.when(F.col("_p") < cut, "train").otherwise("valid").alias("split"))
    return pairs, bad


def sentence_pair_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sentence pairs (inverted marks removed) with a seeded 84% train / 16% valid split."""
    return ingest_pairs(read_table(spark, data_dir, "sentence_pairs"))[0]


def load_sentence_pairs(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the tables ``pairs`` and ``quarantine``, rejected lines with their reason, at ``folder``; returns the pairs.

    By default ``folder`` is a new one in the shared folder.
    """
    folder = folder or scratch_path(spark, "sentence-pairs")
    pairs, bad = ingest_pairs(read_table(spark, data_dir, "sentence_pairs"))
    write_version(bad, f"{folder}/quarantine")
    return stored(pairs, f"{folder}/pairs")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentence_pair_ingest(spark, data_dir)


def translation_vocabularies(pairs: DataFrame, cap: int = 1000) -> tuple[DataFrame, DataFrame]:
    """Source and target vocabularies fitted on train pairs only (targets wrapped in start and end markers)."""
    train = pairs.where(F.col("split") == "train")
    src = T.build_vocabulary(train.select(F.col("source").alias("t")), "t", cap)
    tgt = T.build_vocabulary(train.select(F.concat_ws(" ", F.lit(START), "target", F.lit(END)).alias("t")), "t", cap)
    return src, tgt


def encode_targets(pairs: DataFrame, source_ids: dict[str, int], target_ids: dict[str, int], length: int = SEQ_LEN) -> DataFrame:
    """The pairs with ``src_ids``, ``dec_in`` (start + target) and ``label`` (target + end), each of ``length`` ids."""

    def ids(text, table):
        return T.pad_or_cut(T.encode_tokens(standardize_tokens(text), table), length)

    return pairs.select(
        "*",
        ids(F.col("source"), source_ids).alias("src_ids"),
        ids(F.concat_ws(" ", F.lit(START), "target"), target_ids).alias("dec_in"),
        ids(F.concat_ws(" ", "target", F.lit(END)), target_ids).alias("label"),
    )


def translation_targets(spark: SparkSession, data_dir: str, length: int = SEQ_LEN, folder: str | None = None) -> DataFrame:
    """Encoder input, decoder input (start + target) and decoder label (target + end) as id lists of ``length``.

    The vocabularies are saved as the tables ``source`` and ``target`` at ``folder`` (by default a new one in the shared folder).
    """
    folder = folder or scratch_path(spark, "translation-vocabularies")
    pairs = _pairs(spark, data_dir)
    src_v, tgt_v = (stored(v, f"{folder}/{name}") for v, name in zip(translation_vocabularies(pairs), ("source", "target")))
    coded = encode_targets(pairs, T.vocabulary_map(src_v), T.vocabulary_map(tgt_v), length)
    return coded.select("pair_id", "split", "src_ids", "dec_in", "label")


def encode_sentence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source ids, separator 2000, target ids + 1000, separator, right-padded to the longest list, with segments and mask."""
    pairs = _pairs(spark, data_dir)
    src_v, tgt_v = translation_vocabularies(pairs)
    sm, tm = T.vocabulary_map(src_v), T.vocabulary_map(tgt_v)
    s = T.encode_tokens(standardize_tokens(F.col("source")), sm)
    t = F.transform(T.encode_tokens(standardize_tokens(F.col("target")), tm), lambda i: i + 1000)
    d = pairs.select("pair_id", s.alias("_s"), t.alias("_t"))
    d = d.select("pair_id", F.concat("_s", F.array(F.lit(2000)), "_t", F.array(F.lit(2000))).alias("_ids"), F.size("_s").alias("_ns"))
    width = d.agg(F.max(F.size("_ids"))).first()[0] or 0
    ids = T.pad_or_cut(F.col("_ids"), width)
    n = F.size("_ids")
    idx = F.sequence(F.lit(0), F.lit(max(width, 1) - 1))
    seg = F.transform(idx, lambda i: F.when((i > F.col("_ns")) & (i < n), 1).otherwise(0))
    mask = F.transform(idx, lambda i: F.when(i < n, 1).otherwise(0))
    return d.select("pair_id", ids.alias("ids"), F.slice(seg, 1, width).alias("segment"), F.slice(mask, 1, width).alias("mask"))


def repeat_and_batch(spark: SparkSession, data_dir: str, repeats: int = 3, batch_size: int = 32) -> DataFrame:
    """pair_ids in ascending order repeated ``repeats`` times and cut into consecutive batches."""
    ids = with_position(_pairs(spark, data_dir).select("pair_id"), ["pair_id"])
    n = ids.count()
    rep = ids.select("pair_id", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("_e"), "pos")
    item = F.col("_e") * F.lit(n) + F.col("pos")
    g = rep.groupBy((item / batch_size).cast("long").alias("batch_id")).agg(
        F.array_sort(F.collect_list(F.struct(item.alias("i"), F.col("pair_id")))).alias("_b")
    )
    return g.select("batch_id", F.transform("_b", lambda s: s["pair_id"]).alias("pair_ids"))


def corrupt_rows(pairs: DataFrame, seed: int = SEED) -> DataFrame:
    """Each source as a positive (1.0) and a copy with one code point replaced from the alphabet as a negative (0.0).

    Without pairs there are no rows.
    """
    cps = pairs.select("pair_id", codepoints(F.col("source")).alias("_c"))
    alphabet = sorted(r.c for r in cps.select(F.explode("_c").alias("c")).distinct().collect())  # at most all of Unicode
    positives = pairs.select("pair_id", F.lit(1.0).alias("label"), F.col("source").alias("text"))
    if pairs.isEmpty():
        return positives
    if len(alphabet) < 2:
        raise ValueError("need at least two distinct characters")
    a = F.lit(alphabet)
    pos = F.floor(seeded_uniform(seed, F.col("pair_id"), F.lit(1)) * F.size("_c")).cast("int")
    d = cps.withColumn("_pos", pos).withColumn("_orig", F.element_at("_c", F.col("_pos") + 1))
    d = d.withColumn("_oi", F.array_position(a, F.col("_orig")) - 1)
    j = F.floor(seeded_uniform(seed, F.col("pair_id"), F.lit(2)) * F.lit(len(alphabet) - 1)).cast("int")
    d = d.withColumn("_rep", F.element_at(a, F.when(j < F.col("_oi"), j).otherwise(j + 1) + 1))
    changed = F.concat(F.slice("_c", 1, F.col("_pos")), F.array("_rep"), F.slice("_c", F.col("_pos") + 2, F.size("_c")))
    neg = d.select("pair_id", F.lit(0.0).alias("label"), from_codepoints(changed).alias("text"))
    return positives.unionByName(neg)


def corrupt_negatives(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """A balanced labelled set: every source sentence, and a copy with exactly one character changed."""
    return corrupt_rows(_pairs(spark, data_dir), seed)


def _bigrams(cps):
    """Adjacent code-point pairs as 'a,b' strings; the list enters only as zipped arguments."""
    n = F.size(cps)
    pairs = F.arrays_zip(F.slice(cps, 1, n - 1).alias("a"), F.slice(cps, 2, n - 1).alias("b"))
    return F.transform(pairs, lambda z: F.concat_ws(",", z["a"].cast("string"), z["b"].cast("string")))


def grammar_classifier(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Tell real sentences from one-character corruptions with character-bigram rarity features and logistic regression.

    Features per text: the number of its bigrams never seen in train positives, and the
    smallest and mean log count of its bigrams.  Accuracy is reported per split.
    """
    pairs = _pairs(spark, data_dir)
    rows = corrupt_rows(pairs, seed).join(pairs.select("pair_id", "split"), "pair_id")
    rows = rows.withColumn("_rk", F.xxhash64("pair_id", "label"))
    rows = rows.withColumn("_cps", codepoints(F.col("text")))
    grams = rows.select("_rk", "split", "label", F.explode(F.when(F.size("_cps") >= 2, _bigrams(F.col("_cps")))).alias("g"))
    table = grams.where((F.col("split") == "train") & (F.col("label") == 1.0)).groupBy("g").agg(F.log(F.count(F.lit(1)).cast("double")).alias("lc"))
    j = grams.join(table, "g", "left")
    feats = j.groupBy("_rk").agg(
        F.count(F.when(F.col("lc").isNull(), 1)).cast("double").alias("unseen"),
        F.coalesce(F.min("lc"), F.lit(-1.0)).alias("min_lc"),
        F.coalesce(F.avg("lc"), F.lit(-1.0)).alias("mean_lc"),
    )
    data = rows.drop("_cps").join(feats, "_rk", "left").na.fill(0.0, ["unseen", "min_lc", "mean_lc"])
    data = VectorAssembler(inputCols=["unseen", "min_lc", "mean_lc"], outputCol="x").transform(data).cache()
    model = LogisticRegression(featuresCol="x", labelCol="label", maxIter=50).fit(data.where(F.col("split") == "train"))
    p = model.transform(data)
    return p.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


# ---------------------------------------------------------------- protocol-buffer columns
_PERSON = Ty.StructType([
    Ty.StructField("name", Ty.StringType()), Ty.StructField("id", Ty.IntegerType()), Ty.StructField("email", Ty.ArrayType(Ty.StringType())),
])


@F.pandas_udf(Ty.BinaryType())
def encode_person_column(s: pd.DataFrame) -> pd.Series:
    """Serialize (name, id, email) structs as Person messages."""
    people = s.astype(object).where(s.notna(), None)
    return pd.Series([
        Person(name=name, id=None if number is None else int(number), email=email).SerializeToString()
        for name, number, email in zip(people["name"], people["id"], people["email"])
    ])


@F.pandas_udf(_PERSON)
def decode_person_column(b: pd.Series) -> pd.DataFrame:
    """Parse Person messages back into (name, id, email); NULL gives a struct of NULLs."""
    people = [None if data is None else Person.FromString(data) for data in b]
    rows = [(None, None, None) if p is None else (p.name, p.id, list(p.email)) for p in people]
    return pd.DataFrame(rows, columns=["name", "id", "email"])


def message_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person(name = source, id = pair_id mod 2^31, email = [target]) serialized, then decoded back."""
    pairs = _pairs(spark, data_dir)
    built = F.struct(F.col("source").alias("name"), F.pmod("pair_id", F.lit(2**31)).cast("int").alias("id"), F.array("target").alias("email"))
    enc = pairs.select("pair_id", encode_person_column(built).alias("encoded"))
    dec = enc.select("pair_id", "encoded", decode_person_column("encoded").alias("_d"))
    return dec.select("pair_id", "encoded", F.col("_d.name").alias("name"), F.col("_d.id").alias("id"), F.col("_d.email").alias("email"))
