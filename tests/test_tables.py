"""Tables that jobs leave behind, read again after reruns and later loads."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.plans import housing, reviews
from tessera.tables import read_newest, write_version


def same(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b.select(a.columns)).isEmpty()


def test_an_unfinished_version_is_never_read(spark, tmp_path):
    folder, rows = str(tmp_path / "t"), spark.range(3)
    assert read_newest(spark, folder, rows.schema).isEmpty()
    write_version(rows, folder)
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")  # as if stopped before the end
    write_version(spark.range(2), folder)
    spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert same(read_newest(spark, folder, rows.schema), rows)


def test_an_older_load_does_not_replace_newer_reviews(spark, tiny, tmp_path):
    given = spark.read.parquet(f"{tiny}/reviews.parquet").where("text is not null").limit(1)
    load = lambda name, text, day: given.withColumns({
        "review_id": F.lit(1).cast("long"), "text": F.lit(text), "ingested_at": F.lit(dt.datetime(2020, 1, day)).cast("timestamp_ntz"),
    }).write.parquet(str(tmp_path / name / "reviews.parquet"))
    load("newer", "second", 2)
    load("older", "first", 1)
    for name in ("newer", "older"):
        found = reviews.load_reviews(spark, str(tmp_path / name), str(tmp_path / "out"))
    assert [r.text_clean for r in found.collect()] == ["second"]


def test_exported_shards_hold_every_row(spark, tiny, tmp_path):
    out = str(tmp_path / "shards")
    placed = housing.housing_shard_export(spark, tiny, out)
    lines = spark.read.text(f"{out}/my_*.csv").where(F.col("value") != housing.HEADER)
    assert lines.count() == placed.count() == housing.housing_csv_ingest(spark, tiny).count()
