"""Film reviews: ingestion, named splits, vocabularies, token ids, TF-IDF and pooled vectors.

Input table ``reviews(review_id, film_id, split, label, rating, text, submitted_at,
ingested_at)``; about 1% of rows are delivered twice and one film holds a large share of
all rows, so nothing here groups or windows by film except the top-k query, whose window
is limited map-side before the shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import codepoints, from_codepoints, standardize_tokens, strip_whitespace
from tessera.operators import text as T
from tessera.operators.dedup import latest_per_key
from tessera.operators.ordering import with_position
from tessera.session import read_table, scratch_path
from tessera.tables import read_newest, stored, write_version

VOCAB_SIZE = 1000
GOOD_SPLITS = ("train", "test", "unsup")


def distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows with exact re-deliveries removed."""
    return read_table(spark, data_dir, "reviews").distinct()


# ---------------------------------------------------------------- ingestion
def _bad_reason():
    blank = F.col("text").isNull() | (strip_whitespace(F.col("text")) == "")
    return (
        F.when(blank, "empty text")
        .when(~F.col("split").isin(*GOOD_SPLITS), "unknown split")
        .when(F.col("label").isNotNull() & ~F.col("label").isin(0, 1), "bad label")
    )


def ingest_reviews(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one clean row per review_id, and bad rows with a reason."""
    d = raw.distinct().withColumn("_reason", _bad_reason())
    bad = d.where(F.col("_reason").isNotNull()).select("review_id", "split", "label", "text", F.col("_reason").alias("reason"))
    good = d.where(F.col("_reason").isNull()).drop("_reason")
    good = good.withColumn(
        "text_clean", F.replace(strip_whitespace(F.col("text")), F.lit("<br />"), F.lit(" "))
    )
    good = good.select("review_id", "film_id", "split", "label", "rating", "text_clean", "submitted_at", "ingested_at", "text")
    return latest_per_key(good, ["review_id"], [F.col("ingested_at"), F.col("text")]).drop("text"), bad


def review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean review table: one row per review_id that has a good row."""
    return ingest_reviews(read_table(spark, data_dir, "reviews"))[0].drop("ingested_at")


def review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct review rows rejected at ingestion, with the reason."""
    return ingest_reviews(read_table(spark, data_dir, "reviews"))[1]


def load_reviews(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge a load of reviews into the review table at ``folder`` and return the whole table.

    Of stored and loaded rows of a review the latest ingested wins, whichever load comes
    first; loading the same rows again changes nothing.  ``folder`` gets the tables
    ``reviews``, partitioned by split, and ``quarantine``, the load's bad rows with their
    reason.  By default it is a new folder in the shared one.
    """
    folder = folder or scratch_path(spark, "reviews")
    clean, bad = ingest_reviews(read_table(spark, data_dir, "reviews"))
    write_version(bad, f"{folder}/quarantine")
    both = read_newest(spark, f"{folder}/reviews", clean.schema).unionByName(clean)
    merged = latest_per_key(both, ["review_id"], [F.col("ingested_at"), F.col("text_clean")])
    return stored(merged, f"{folder}/reviews", "split").drop("ingested_at")


REVIEW_INGEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM reviews),
g AS (SELECT *, trim(regexp_replace(text, '^\\s+|\\s+$', '', 'g')) AS t0 FROM d
      WHERE text IS NOT NULL AND regexp_replace(text, '^\\s+|\\s+$', '', 'g') <> ''
        AND split IN ('train', 'test', 'unsup') AND (label IS NULL OR label IN (0, 1))),
r AS (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC, text DESC) AS rn FROM g)
SELECT review_id, film_id, split, label, rating,
  replace(regexp_replace(text, '^\\s+|\\s+$', '', 'g'), '<br />', ' ') AS text_clean, submitted_at
FROM r WHERE rn = 1
"""


# ---------------------------------------------------------------- named splits
def labelled_parts(distinct_rows: DataFrame) -> DataFrame:
    """The labelled rows of the splits train and test, with ``part``: train90, valid10 or test.

    Training rows are cut in order of review_id, then text (null first).
    """
    rows = distinct_rows.where(F.col("label").isNotNull() & F.col("split").isin("train", "test"))
    train = rows.where(F.col("split") == "train")
    cut = int(math.floor(0.9 * train.count() + 0.5))
    # Only ids are put in order, then the texts of the one id at the cut.
    first = with_position(train.select("review_id"), ["review_id"], pos_col="_p").where(F.col("_p") == cut).first()
    early = F.lit(True)
    if first is not None:
        same = F.col("review_id").eqNullSafe(F.lit(first.review_id))
        before = F.lit(False) if first.review_id is None else F.col("review_id").isNull() | (F.col("review_id") < first.review_id)
        place = cut - train.where(before).count()
        early = before
        if place:
            text = with_position(train.where(same).select("text"), ["text"], pos_col="_p").where(F.col("_p") == place).first().text
            early = before | same & (F.lit(False) if text is None else F.col("text").isNull() | (F.col("text") < text))
    part = F.when(F.col("split") == "test", "test").when(F.coalesce(early, F.lit(False)), "train90").otherwise("valid10")
    return rows.withColumn("part", part)


def split_reviews(distinct_rows: DataFrame) -> DataFrame:
    """Labelled rows as train90 / valid10 (by order of review_id and text) and test; text and label unchanged."""
    return labelled_parts(distinct_rows).select("review_id", F.col("part").alias("split"), "text", "label")


def review_split_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled reviews as train90 / valid10 / test with text and label."""
    return split_reviews(distinct_reviews(spark, data_dir))


REVIEW_SPLIT_LOAD_SQL = """
WITH d AS (SELECT DISTINCT * FROM reviews WHERE label IS NOT NULL),
t AS (SELECT review_id, text, label, row_number() OVER (ORDER BY review_id, text NULLS FIRST) - 1 AS p,
        count(*) OVER () AS n FROM d WHERE split = 'train')
SELECT review_id, CASE WHEN p < floor(0.9 * n + 0.5) THEN 'train90' ELSE 'valid10' END AS split, text, label FROM t
UNION ALL
SELECT review_id, 'test' AS split, text, label FROM d WHERE split = 'test'
"""


def train_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train90 rows of the named splits; the training rows are written once, as finding the cut reads them several times."""
    rows = distinct_reviews(spark, data_dir).where((F.col("split") == "train") & F.col("label").isNotNull())
    rows = stored(rows.select("review_id", "split", "label", "text"), scratch_path(spark, "training-reviews"))
    return split_reviews(rows).where(F.col("split") == "train90")


# ---------------------------------------------------------------- vocabulary and ids
def review_vocabulary(spark: SparkSession, data_dir: str, cap: int = VOCAB_SIZE) -> DataFrame:
    """At most ``cap`` entries from train90 text: 0 padding, 1 '[UNK]', then by count desc, token desc."""
    return T.build_vocabulary(train_reviews(spark, data_dir), "text", cap)


def fit_review_vocabulary(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The review vocabulary, saved as a table at ``folder`` (by default a new one in the shared folder)."""
    return stored(review_vocabulary(spark, data_dir), folder or scratch_path(spark, "review-vocabulary"))


_STD = "list_filter(string_split_regex(regexp_replace(translate({c}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[!-/:-@\\[-`{{-~]', '', 'g'), '\\s+'), lambda x: x <> '')"

REVIEW_VOCABULARY_SQL = f"""
WITH tr AS ({REVIEW_SPLIT_LOAD_SQL}),
toks AS (SELECT unnest({_STD.format(c='text')}) AS token FROM tr WHERE split = 'train90'),
c AS (SELECT token, count(*) AS count FROM toks WHERE token NOT IN ('', '[UNK]') GROUP BY token),
top AS (SELECT token, count, row_number() OVER (ORDER BY count DESC, token DESC) + 1 AS token_id FROM c)
SELECT 0 AS token_id, '' AS token, 0 AS count UNION ALL SELECT 1, '[UNK]', 0
UNION ALL SELECT CAST(token_id AS INTEGER), token, count FROM top WHERE token_id < 1000
"""


def review_token_ids(spark: SparkSession, data_dir: str, length: int | None = None) -> DataFrame:
    """Every distinct review as a list of vocabulary ids, ragged or padded/cut to ``length``."""
    vocab = T.vocabulary_map(review_vocabulary(spark, data_dir))
    out = distinct_reviews(spark, data_dir).select("review_id", "split", T.encode_tokens(standardize_tokens(F.col("text")), vocab).alias("ids"))
    out = out.withColumn("n_tokens", F.size("ids"))
    if length is not None:
        out = out.withColumn("ids", T.pad_or_cut(F.col("ids"), length))
    return out


def decode_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id lists back to text: padding dropped, unknown shown as '[UNK]', tokens joined by one space."""
    ids = review_token_ids(spark, data_dir)
    rev = T.vocabulary_map(review_vocabulary(spark, data_dir), key="token_id", value="token")
    words = T.look_up(F.filter("ids", lambda i: i != 0), rev, None, "string")
    return ids.select("review_id", F.array_join(words, " ").alias("decoded"))


def review_multi_hot(spark: SparkSession, data_dir: str, mode: str = "count", width: int = VOCAB_SIZE) -> DataFrame:
    """Fixed-width count (or presence) vectors of each review's ids."""
    ids = review_token_ids(spark, data_dir)
    presence = mode == "presence"

    @F.pandas_udf("array<int>")
    def bincount(col: pd.Series) -> pd.Series:
        import numpy as np

        def one(a):
            v = np.bincount(np.asarray(a, dtype=np.int64), minlength=width)[:width]
            return (v > 0).astype(np.int32) if presence else v.astype(np.int32)

        return col.map(one)

    return ids.select("review_id", bincount("ids").alias("vec"))


def sequence_masks(spark: SparkSession, data_dir: str, length: int = 20) -> DataFrame:
    """Padding mask and combined padding-and-causal mask of each padded id list."""
    ids = review_token_ids(spark, data_dir, length)
    d = ids.select("review_id", F.transform("ids", lambda i: i != 0).alias("pad_mask"))
    idx = F.sequence(F.lit(0), F.lit(length - 1))
    # Each row's pad mask enters the nested lambdas as an argument, computed once per row.
    rows = F.zip_with(idx, F.array_repeat("pad_mask", length), lambda i, pm: F.zip_with(idx, pm, lambda j, p: (j <= i) & p))
    return d.select("review_id", "pad_mask", rows.alias("combined"))


def token_set_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union, difference and intersection of the id sets of tokens 0-49 and 50-99."""
    ids = review_token_ids(spark, data_dir)
    a = F.array_distinct(F.slice("ids", 1, 50))
    b = F.array_distinct(F.slice("ids", 51, 50))
    common = F.array_sort(F.array_intersect(a, b))
    return ids.select(
        "review_id",
        F.array_sort(F.array_union(a, b)).alias("union_ids"),
        F.array_sort(F.array_except(a, b)).alias("a_minus_b"),
        common.alias("common"),
        F.size(common).alias("n_common"),
        (F.size(common) > 0).alias("overlap"),
    )


# ---------------------------------------------------------------- TF-IDF
def tfidf_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, token, count, weight) for every distinct review row, with its row key ``_row``.

    Texts are dealt out by review once and kept, so neither their tokens nor the weights move again
    unless the IDF table is too large for every task to hold.
    """
    dealt = T.row_key(read_table(spark, data_dir, "reviews")).repartition("review_id")
    rows = dealt.distinct().select("_row", "review_id", "split", "label", "text").persist()
    train = split_reviews(rows).where(F.col("split") == "train90")
    idf = stored(T.idf_table(train, "text")[0].select("token", "idf"), scratch_path(spark, "review-idf"))
    mean_idf = idf.agg(F.avg("idf")).first()[0] or 0.0
    toks = rows.select("_row", "review_id", F.explode(standardize_tokens(F.col("text"))).alias("token"))
    counts = toks.groupBy("_row", "review_id", "token").agg(F.count(F.lit(1)).alias("count"))
    known = F.when(F.col("idf").isNotNull(), F.col("token"))
    cells = counts.join(idf, "token", "left").groupBy(
        "_row", "review_id", F.coalesce(known, F.lit(T.UNK)).alias("token"), F.coalesce("idf", F.lit(float(mean_idf))).alias("idf")
    ).agg(F.sum("count").cast("int").alias("count"))
    return cells.select("_row", "review_id", "token", "count", (F.col("count") * F.col("idf")).alias("weight"))


def review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts times smoothed IDF learned on train90; unseen tokens pooled as '[UNK]' with the mean IDF."""
    return tfidf_cells(spark, data_dir).drop("_row")


REVIEW_TFIDF_SQL = f"""
WITH tr AS ({REVIEW_SPLIT_LOAD_SQL}),
t90 AS (SELECT * FROM tr WHERE split = 'train90'),
n AS (SELECT count(*) AS n FROM t90),
dfq AS (SELECT token, count(*) AS df FROM (SELECT unnest(list_distinct({_STD.format(c='text')})) AS token FROM t90) GROUP BY token),
idf AS (SELECT token, ln(1 + n.n / (1.0 + df)) AS idf FROM dfq, n),
mean AS (SELECT avg(idf) AS m FROM idf),
d AS (SELECT DISTINCT * FROM reviews),
dk AS (SELECT *, row_number() OVER () AS rk FROM d),
toks AS (SELECT rk, review_id, unnest({_STD.format(c='text')}) AS token FROM dk),
c AS (SELECT rk, review_id, token, count(*) AS cnt FROM toks GROUP BY ALL),
j AS (SELECT c.*, idf.idf FROM c LEFT JOIN idf USING (token))
SELECT review_id, token, CAST(cnt AS INTEGER) AS count, cnt * idf AS weight FROM j WHERE idf IS NOT NULL
UNION ALL
SELECT review_id, '[UNK]' AS token, CAST(sum(cnt) AS INTEGER) AS count, sum(cnt) * (SELECT m FROM mean) AS weight
FROM j WHERE idf IS NULL GROUP BY rk, review_id
"""


# ---------------------------------------------------------------- vectors
def embedding_table(spark: SparkSession, size: int = 1000, width: int = 8) -> DataFrame:
    """A fixed id-to-vector table: vec[j] = sin(id * (j + 1))."""
    return spark.range(size).select(
        F.col("id").cast("int").alias("token_id"),
        F.transform(F.sequence(F.lit(1), F.lit(width)), lambda j: F.sin(F.col("id") * j)).alias("vec"),
    )


def embedding_lookup(spark: SparkSession, data_dir: str, length: int = 20) -> DataFrame:
    """Each review's 20 padded ids mapped to vectors of a fixed table, in token order; unknown ids give NULL."""
    vectors = T.vocabulary_map(embedding_table(spark), "token_id", "vec")
    ids = review_token_ids(spark, data_dir, length)
    return ids.select("review_id", T.look_up(F.col("ids"), vectors, None, "array<double>").alias("vectors"))


def positional_encoding(spark: SparkSession, data_dir: str, width: int = 8) -> DataFrame:
    """Each review's token vectors plus sine and cosine values of their position, which tell a model the token order.

    Slots 2i and 2i + 1 turn with wavelength 2 pi 10000^(2i / width).  Null vectors stay null.
    """
    def value(position: Column, slot: Column) -> Column:
        angle = position / F.pow(F.lit(10000.0), (slot - slot % 2) / F.lit(width))
        return F.when(slot % 2 == 0, F.sin(angle)).otherwise(F.cos(angle))

    encoded = F.transform("vectors", lambda vector, p: F.transform(vector, lambda x, slot: x + value(p, slot)))
    return embedding_lookup(spark, data_dir).select("review_id", encoded.alias("encoded"))


def word_vector_table(vocab: DataFrame, width: int = 50) -> DataFrame:
    """Fixed word vectors for the vocabulary tokens: vec[j] = cos(0.1 * (token_id + 1) * (j + 1))."""
    return vocab.where(F.col("token_id") >= 2).select(
        "token",
        F.transform(F.sequence(F.lit(1), F.lit(width)), lambda j: F.cos(F.lit(0.1) * (F.col("token_id") + 1) * j)).alias("vec"),
    )


def pool_sentences(rows: DataFrame, words: DataFrame) -> DataFrame:
    """Sum of known word vectors over sqrt(n_known) per row (NULL when no token is known).

    ``words`` (token, vec) goes to the tasks whole: it is as large as a capped vocabulary.
    """
    vectors = {token: np.array(vec) for token, vec in T.vocabulary_map(words, "token", "vec").items()}

    @F.pandas_udf("n_known int, embedding array<double>")
    def pooled(texts: pd.Series) -> pd.DataFrame:
        known = [[vectors[t] for t in tokens if t in vectors] if tokens is not None else [] for tokens in texts]
        means = [sum(found) / math.sqrt(len(found)) if found else None for found in known]
        return pd.DataFrame({"n_known": [len(found) for found in known], "embedding": means})

    return rows.select("review_id", pooled(standardize_tokens(F.col("text"))).alias("p")).select("review_id", "p.*")


def sentence_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pooled word-vector embedding per review."""
    return pool_sentences(distinct_reviews(spark, data_dir), word_vector_table(review_vocabulary(spark, data_dir)))


# ---------------------------------------------------------------- other review jobs
def top_reviews_per_film(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k longest clean reviews of each film (code points), ties to the smaller review_id.

    The rank filter becomes a map-side ``WindowGroupLimit``, so a hot film is cut to k
    rows per partition before its rows meet.
    """
    clean = review_ingest(spark, data_dir).select("film_id", "review_id", F.length("text_clean").alias("length"))
    w = Window.partitionBy("film_id").orderBy(F.desc("length"), F.asc("review_id"))
    ranked = clean.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("film_id", F.col("rank").cast("int"), "review_id", F.col("length").cast("int"))


TOP_REVIEWS_PER_FILM_SQL = f"""
WITH c AS ({REVIEW_INGEST_SQL}),
r AS (SELECT film_id, review_id, length(text_clean) AS length,
        row_number() OVER (PARTITION BY film_id ORDER BY length(text_clean) DESC, review_id) AS rank FROM c)
SELECT film_id, CAST(rank AS INTEGER) AS rank, review_id, CAST(length AS INTEGER) AS length FROM r WHERE rank <= 3
"""


def unicode_codepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text as code points, its length in characters and UTF-8 bytes, and the rebuilt text."""
    d = distinct_reviews(spark, data_dir)
    cps = codepoints(F.col("text"))
    out = d.select("review_id", cps.alias("codepoints"), F.length("text").alias("n_chars"), F.octet_length("text").alias("n_bytes"))
    return out.withColumn("rebuilt", F.when(F.col("codepoints").isNotNull(), from_codepoints(F.col("codepoints"))))


def film_hash_buckets(spark: SparkSession, data_dir: str, buckets: int = 64) -> DataFrame:
    """Each distinct film id in one of ``buckets`` fixed hash buckets (no fitting)."""
    from tessera.functions.hashing import stable_bucket

    films = read_table(spark, data_dir, "reviews").select("film_id").distinct()
    return films.select("film_id", stable_bucket(F.col("film_id"), buckets).alias("bucket"))


def film_index(train_rows: DataFrame) -> DataFrame:
    """(film_id, film_index): films ranked from 1 by train rows desc, film_id desc."""
    counts = train_rows.groupBy("film_id").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("_neg_n", -F.col("n")).withColumn("_neg_id", -F.col("film_id"))
    ranked = with_position(counts, ["_neg_n", "_neg_id"], pos_col="_p")
    return ranked.select("film_id", (F.col("_p") + 1).alias("film_index"))


def _indexed_films(spark: SparkSession, data_dir: str, folder: str | None) -> DataFrame:
    """Distinct reviews with their film's index, null for films without train rows; saves the index at ``folder``."""
    rows = distinct_reviews(spark, data_dir)
    index = stored(film_index(rows.where(F.col("split") == "train")), folder or scratch_path(spark, "film-index"))
    return rows.select("review_id", "film_id").join(index, "film_id", "left")


def film_id_lookup(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Frequency-ranked film index learned on train rows; films without train rows map to 0.

    The index is saved as a table at ``folder`` (by default a new one in the shared folder).
    """
    index = F.coalesce("film_index", F.lit(0)).cast("int")
    return _indexed_films(spark, data_dir, folder).select("review_id", "film_id", index.alias("film_index"))


def film_unknown_buckets(spark: SparkSession, data_dir: str, buckets: int = 5, folder: str | None = None) -> DataFrame:
    """The same index after ``buckets`` reserved values, over which films without train rows are spread by their id.

    A model can so learn something about unknown films without giving all of them one value.
    """
    index = F.coalesce(F.col("film_index") + (buckets - 1), F.pmod("film_id", F.lit(buckets)))
    return _indexed_films(spark, data_dir, folder).select("review_id", "film_id", index.cast("long").alias("film_index"))


FILM_ID_LOOKUP_SQL = """
WITH d AS (SELECT DISTINCT * FROM reviews),
idx AS (SELECT film_id, CAST(row_number() OVER (ORDER BY count(*) DESC, film_id DESC) AS INTEGER) AS film_index
        FROM d WHERE split = 'train' GROUP BY film_id)
SELECT d.review_id, d.film_id, coalesce(idx.film_index, 0) AS film_index FROM d LEFT JOIN idx USING (film_id)
"""
