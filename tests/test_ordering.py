from pyspark.sql import functions as F

from tessera.operators.ordering import with_position


def test_positions_do_not_depend_on_the_partition_count(spark):
    rows = spark.range(3000).select(F.col("id"), (F.col("id") * 7919 % 3001).alias("k"), F.when(F.col("id") % 3 > 0, "hot").alias("g"))
    rows = rows.withColumn("w", F.col("id") % 5)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    seen = []
    try:
        for n in (4, 3000):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            plain = with_position(rows, ["k"], "p")
            grouped = with_position(plain, ["k"], "q", group_cols=["g"])
            seen.append(sorted(map(tuple, with_position(grouped, ["k"], "s", group_cols=["g"], weight="w").collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert seen[0] == seen[1]
    place, total = {}, {}
    for p, r in enumerate(sorted(seen[0], key=lambda r: r[1])):
        assert r[4:] == (p, place.get(r[2], 0), total.get(r[2], 0))
        place[r[2]] = place.get(r[2], 0) + 1
        total[r[2]] = total.get(r[2], 0) + r[3]
