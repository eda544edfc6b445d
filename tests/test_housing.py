import csv
import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.models.linear import fit_huber
from tessera.operators import encoders as E
from tessera.operators.ordering import seeded_order
from tessera.plans import housing as H
from tessera.plans import housing_models as HM
from tests.oracle import assert_same


@pytest.mark.parametrize("job,sql", [(H.housing_csv_ingest, H.HOUSING_CSV_INGEST_SQL), (H.income_quantile_bins, H.INCOME_QUANTILE_BINS_SQL)])
def test_matches_sql(spark, sf001, odd, job, sql):
    for d in (sf001, odd):
        assert_same(job(spark, d), d, sql)


def test_parse_defaults_and_reasons(spark):
    # Lines made up for the test, including malformed ones.
    lines = [
        ("x/my_train_00.csv", 0, H.HEADER),
        ("x/my_train_00.csv", 1, "4.2083,44.0,5.3232,0.9171,846.0,2.3370,37.47,-122.2,2.782"),
        ("x/my_train_00.csv", 2, " ,44.0,5.3,0.9,846.0,2.3,37.4,-122.2,2.7\r"),
        ("x/my_train_00.csv", 3, "1,2,3,4,5,6,7,8,"),
        ("x/my_train_00.csv", 4, "1,2,nan,4,5,6,7,8,9"),
        ("x/my_train_00.csv", 5, "1.2.3,2,3,4,5,6,7,8,9"),
        ("x/my_train_00.csv", 6, "1,2,3"),
        ("x/my_train_00.csv", 7, ""),
    ]
    df = spark.createDataFrame(lines, "path string, line_no int, line string")
    out = {r["line_no"]: r for r in H.parse_lines(df).collect()}
    assert 0 not in out
    assert out[1]["features"][0] == 4.2083 and out[1]["y"] == 2.782 and out[1]["split"] == "train"
    assert out[2]["features"][0] == 0.0 and out[2]["reason"] is None
    assert out[3]["reason"] == "empty label"
    assert out[4]["reason"] == "bad number" and out[5]["reason"] == "bad number"
    assert out[6]["reason"] == "field count" and out[7]["reason"] == "field count"


def test_shard_sizes_and_files(spark, sf001, tmp_path):
    assigned = H.shard_assignment(H.housing_csv_ingest(spark, sf001))
    sizes = assigned.groupBy("split", "shard").count().collect()
    for split, k in H.SHARDS.items():
        n = sum(r["count"] for r in sizes if r["split"] == split)
        got = sorted((r["shard"], r["count"]) for r in sizes if r["split"] == split)
        want = [(s, n // k + (1 if s < n % k else 0)) for s in range(k) if n // k + (1 if s < n % k else 0) > 0]
        assert got == want
    out = str(tmp_path / "shards")
    files = H.write_csv_shards(assigned, out)
    assert len(files) == sum(1 for _ in sizes)
    back = []
    for f in sorted(glob.glob(os.path.join(out, "my_*.csv"))):
        with open(f) as fh:
            rows = list(csv.reader(fh))
        assert ",".join(rows[0]) == H.HEADER
        back += [tuple(float(x) for x in r) for r in rows[1:]]
    src = [tuple(r["features"]) + (r["y"],) for r in H.housing_csv_ingest(spark, sf001).collect()]
    assert sorted(back) == sorted(src)


def test_seeded_order_is_partition_independent(spark, sf001):
    train = H.housing_csv_ingest(spark, sf001).select("path", "line_no")
    a = {(r["path"], r["line_no"]): r["pos"] for r in seeded_order(train, ["path", "line_no"], 7).collect()}
    b = {(r["path"], r["line_no"]): r["pos"] for r in seeded_order(train.repartition(5), ["path", "line_no"], 7).collect()}
    assert a == b and sorted(a.values()) == list(range(len(a)))


def test_shuffle_and_split_laws(spark, sf001):
    sh = H.shuffle_rows(spark, sf001)
    per = sh.groupBy("epoch").agg(F.min("pos").alias("lo"), F.max("pos").alias("hi"), F.count("*").alias("n"), F.countDistinct("pos").alias("d")).collect()
    assert all(r["lo"] == 0 and r["hi"] == r["n"] - 1 and r["d"] == r["n"] for r in per)
    e = {r["epoch"]: r for r in sh.where("pos = 0").collect()}
    assert len({(r["path"], r["line_no"]) for r in e.values()}) > 1
    sp = {r["new_split"]: r["count"] for r in H.split_random(spark, sf001).groupBy("new_split").count().collect()}
    n = sum(sp.values())
    test = -(-n // 4)
    assert sp["test"] == test and sp["valid"] == -(-(n - test) // 4)


def test_quantile_edges_small(spark):
    df = spark.createDataFrame([(float(a), i) for i, a in enumerate([10, 93, 57, 18, 37, 5])], "v double, k int")
    edges = E.quantile_edges(df, "v", ["k"], 3)
    assert edges == [10.0, 37.0]
    bins = [r["b"] for r in df.orderBy("k").select(E.bucketize("v", edges).alias("b")).collect()]
    assert bins == [1, 2, 2, 1, 2, 0]
    assert [r["b"] for r in df.orderBy("k").select(E.bucketize("v", [18.0, 50.0]).alias("b")).collect()] == [0, 2, 2, 1, 1, 0]


def test_interleave_order(spark, sf001):
    rows = H.interleaved_shard_read(spark, sf001).orderBy("pos").collect()
    ranks = {r["path"]: r["rank"] for r in H.list_shard_files(spark, sf001).collect()}
    assert [r["pos"] for r in rows] == list(range(len(rows)))
    first = [ranks[r["path"]] for r in rows[:5]]
    assert first == [0, 1, 2, 3, 4]


def test_training_feed_and_sampling(spark, sf001):
    feed = H.housing_training_feed(spark, sf001)
    n = feed.count()
    assert feed.select("path", "line_no").distinct().count() == n
    assert feed.agg(F.max("batch_id")).first()[0] == (n - 1) // 32
    stats = feed.select(F.posexplode("x")).groupBy("pos").agg(F.avg("col").alias("m")).collect()
    assert all(abs(r["m"]) < 1e-9 for r in stats)
    sb = H.sample_batches(spark, sf001, steps=200)
    assert sb.count() == 200 and all(len(r["rows"]) == 32 for r in sb.limit(5).collect())


def test_models_accept(spark, sf001, tmp_path):
    lin = {r["split"]: r for r in HM.housing_linear_fit(spark, sf001).collect()}
    assert lin["valid"]["mse"] < lin["valid"]["baseline_mse"] and lin["test"]["mse"] < lin["test"]["baseline_mse"]
    nl = {r["split"]: r for r in HM.housing_nonlinear_fit(spark, sf001).collect()}
    assert nl["test"]["mse"] <= nl["test"]["linear_mse"] * 1.05
    sr = HM.housing_model_save_reload(spark, sf001)
    assert sr.where("pred_saved <> pred_loaded").count() == 0 and sr.count() == lin["test"]["n_rows"]


def test_huber_model_has_the_least_loss(spark, sf001):
    found = {r.split: r for r in HM.housing_huber_fit(spark, sf001).collect()}
    assert set(found) == {"train", "valid", "test"} and found["train"].huber <= found["train"].linear_huber
    train = H.housing_csv_ingest(spark, sf001).where("split = 'train'")
    model = fit_huber(train, "features", "y", HM.fit_housing_linear(train))
    # At the least loss, errors cut at one are at right angles to every input.
    pull = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("y") - model.predict("features")))
    slopes = train.select(F.avg(pull), *[F.avg(pull * model.standardized("features")[i]) for i in range(8)]).first()
    assert max(map(abs, slopes)) < 1e-8


@pytest.mark.parametrize("paired", [HM.PAIRED_AREAS, 0])
def test_area_model_equals_normal_equations(spark, sf001, monkeypatch, paired):
    monkeypatch.setattr(HM, "PAIRED_AREAS", paired)
    found = {r.split: r for r in HM.housing_area_fit(spark, sf001).collect()}
    rows = H.housing_csv_ingest(spark, sf001).select("split", "features", "y").toPandas()
    x = np.array(rows["features"].tolist())
    areas = [f"{a}:{b}" for a, b in np.floor(x[:, 6:8])]
    train = (rows["split"] == "train").to_numpy()
    x = (x - x[train].mean(0)) / x[train].std(0)
    known = sorted({a for a, t in zip(areas, train) if t})
    x = np.c_[x, [[a == k for k in known] for a in areas], np.ones(len(x))].astype(float)
    cost = np.diag([0.01] * (x.shape[1] - 1) + [0.0])
    y = rows["y"].to_numpy()
    weights = np.linalg.solve(x[train].T @ x[train] / train.sum() + cost, x[train].T @ y[train] / train.sum())
    for split, row in found.items():
        chosen = (rows["split"] == split).to_numpy()
        assert abs(row.mse - np.mean((y - x @ weights)[chosen] ** 2)) < 1e-6
        assert row.n_unseen == sum(c and a not in known for c, a in zip(chosen, areas))


def test_area_model_needs_no_pass_for_each_improvement(spark, sf001):
    spark.sparkContext.setJobGroup("area-model", "jobs of one fit")
    HM.housing_area_fit(spark, sf001)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("area-model")) < 30


def test_area_model_parses_the_lines_once(spark, sf001, monkeypatch):
    fit, kept = HM.fit_housing_linear, []
    monkeypatch.setattr(HM, "fit_housing_linear", lambda parsed: kept.append(parsed.is_cached) or fit(parsed))
    HM.housing_area_fit(spark, sf001)
    assert kept == [True]
