import math

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import codepoints, from_codepoints, standardize_tokens
from tessera.operators import text as T
from tessera.plans import reviews as RV
from tests.oracle import assert_same

ORACLE_CASES = [
    (RV.review_ingest, RV.REVIEW_INGEST_SQL),
    (RV.review_split_load, RV.REVIEW_SPLIT_LOAD_SQL),
    (RV.review_vocabulary, RV.REVIEW_VOCABULARY_SQL),
    (RV.review_tfidf, RV.REVIEW_TFIDF_SQL),
    (RV.top_reviews_per_film, RV.TOP_REVIEWS_PER_FILM_SQL),
    (RV.film_id_lookup, RV.FILM_ID_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for d in (sf001, odd):
        assert_same(job(spark, d), d, sql)


def test_vocabulary_small_case(spark):
    texts = spark.createDataFrame([("To be",), ("!(to be)",), ("That's the question",), ("Be, be, be.",)], "text string")
    vocab = {r["token_id"]: r["token"] for r in T.build_vocabulary(texts, "text", 1000).collect()}
    assert [vocab[i] for i in range(7)] == ["", "[UNK]", "be", "to", "the", "thats", "question"]
    m = T.vocabulary_map(T.build_vocabulary(texts, "text", 1000))
    enc = spark.createDataFrame([("Be good!",), ("Question: be or be?",)], "text string").select(
        T.pad_or_cut(T.encode_tokens(standardize_tokens(F.col("text")), m), 4).alias("ids")
    )
    assert [r["ids"] for r in enc.collect()] == [[2, 1, 0, 0], [6, 2, 1, 2]]


def test_codepoints_round_trip(spark):
    df = spark.createDataFrame([("Café",), ("Coffee",), ("caffè",), ("咖啡",), ("",), (None,)], "t string")
    rows = df.select(F.length("t").alias("n"), codepoints(F.col("t")).alias("c")).collect()
    assert [r["n"] for r in rows[:4]] == [4, 6, 5, 2]
    assert rows[4]["c"] == [] and rows[5]["c"] is None
    back = df.select("t", from_codepoints(codepoints(F.col("t"))).alias("r")).collect()
    assert all(r["t"] == r["r"] for r in back[:5])


def test_decode_law_and_multi_hot(spark, sf001):
    ids = RV.review_token_ids(spark, sf001)
    mh = RV.review_multi_hot(spark, sf001).limit(50).collect()
    assert all(len(r["vec"]) == 1000 and r["vec"][0] == 0 for r in mh)
    dec = RV.decode_token_ids(spark, sf001)
    std = RV.distinct_reviews(spark, sf001).select("review_id", F.array_join(standardize_tokens(F.col("text")), " ").alias("s"))
    joined = ids.where(~F.array_contains("ids", 1)).join(dec, "review_id").join(std, "review_id")
    assert joined.where("decoded <> s").count() == 0


def test_token_set_ops_small(spark):
    df = spark.createDataFrame([([2, 3, 5, 7] + [0] * 46 + [7, 9, 0, 0],)], "ids array<int>")
    a = F.array_distinct(F.slice("ids", 1, 50))
    b = F.array_distinct(F.slice("ids", 51, 50))
    r = df.select(F.array_sort(F.array_except(a, b)).alias("d"), F.array_sort(F.array_intersect(a, b)).alias("i")).first()
    assert r["d"] == [2, 3, 5] and r["i"] == [0, 7]


def test_a_vocabulary_may_have_more_than_100000_entries(spark):
    words = {f"word{i}": i for i in range(150_000)}
    texts = spark.createDataFrame([("word149999 word7 none",), (None,)], "text string")
    assert [r.ids for r in texts.select(T.encode_tokens(F.split("text", " "), words).alias("ids")).collect()] == [[149_999, 7, 1], []]


def test_unknown_films_share_the_reserved_indices(spark, tiny):
    known = {r.film_id: r.film_index for r in RV.film_id_lookup(spark, tiny).collect()}
    found = RV.film_unknown_buckets(spark, tiny).collect()
    assert len(found) == RV.distinct_reviews(spark, tiny).count()
    for r in found:
        assert r.film_index == (known[r.film_id] + 4 if known[r.film_id] else r.film_id % 5)


def test_positions_are_added_to_token_vectors(spark, tiny):
    plain = {r.review_id: r.vectors for r in RV.embedding_lookup(spark, tiny).limit(5).collect()}
    encoded = {r.review_id: r.encoded for r in RV.positional_encoding(spark, tiny).where(F.col("review_id").isin(*plain)).collect()}
    for review, vectors in plain.items():
        for p, vector in enumerate(vectors):
            for slot, x in enumerate(vector):
                angle = p / 10000 ** (slot // 2 * 2 / 8)
                assert encoded[review][p][slot] == pytest.approx(x + (math.cos(angle) if slot % 2 else math.sin(angle)))


def test_token_vectors_follow_the_ids(spark, tiny):
    ids = {(r.review_id, tuple(r.ids)) for r in RV.review_token_ids(spark, tiny, 20).collect()}
    found = RV.embedding_lookup(spark, tiny).collect()
    assert len(found) == RV.distinct_reviews(spark, tiny).count()
    by_review = {review: row for review, row in ids}
    for r in found[:20]:
        for token, vector in zip(by_review[r.review_id], r.vectors, strict=True):
            assert vector == pytest.approx([math.sin(token * (j + 1)) for j in range(8)])


def test_pooled_sentences(spark):
    # Reviews and word vectors made up for the test.
    rows = spark.createDataFrame([(1, "Good, good film"), (1, "unknown"), (2, None), (3, "bad")], "review_id long, text string")
    words = spark.createDataFrame([("good", [1.0, 2.0]), ("film", [3.0, -1.0]), ("bad", [0.5, 0.0])], "token string, vec array<double>")
    found = sorted((r.review_id, r.n_known, r.embedding) for r in RV.pool_sentences(rows, words).where("n_known > 0").collect())
    assert found[0][:2] == (1, 3) and found[0][2] == pytest.approx([5 / 3**0.5, 3 / 3**0.5])
    assert found[1] == (3, 1, [0.5, 0.0])
    none = RV.pool_sentences(rows, words).where("n_known = 0").collect()
    assert len(none) == 2 and all(r.embedding is None for r in none)


def test_repeated_ids_at_the_cut_are_split_by_text(spark):
    # Made-up rows: nine of ten go to train90, so the cut falls inside the rows of id 2.
    rows = [(1, "a")] + [(2, t) for t in (None, *"bcdefghi")]
    made = spark.createDataFrame([(i, "train", 1, t) for i, t in rows], "review_id long, split string, label int, text string")
    got = {(r.review_id, r.text): r.split for r in RV.split_reviews(made).collect()}
    assert [k for k, part in got.items() if part == "valid10"] == [(2, "i")]
