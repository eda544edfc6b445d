"""House-value CSV shards: ingest, export, ordered reads, shuffles, splits and model fits.

Input table ``housing_lines(path, line_no, line)`` holds the raw lines of CSV shard files
``.../my_{train|valid|test}_NN.csv`` (line 0 is the header).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import seeded_uniform
from tessera.operators import encoders as E
from tessera.operators.ordering import seeded_order, shares_split, with_position
from tessera.session import checkpointed, read_table, scratch_path
from tessera.tables import stored, write_version

HEADER = "MedInc,HouseAge,AveRooms,AveBedrms,Population,AveOccup,Latitude,Longitude,MedianHouseValue"
N_FEATURES = 8
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SHARDS = {"train": 20, "valid": 10, "test": 10}
SEED = 42


# ---------------------------------------------------------------- parsing
def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into (path, line_no, split, features, y, reason); reason is NULL for good lines."""
    data = lines.where(F.col("line_no") != 0)
    split = F.regexp_extract("path", r"my_([A-Za-z]+)_[0-9]+\.csv$", 1)
    fields = F.transform(F.split("line", ",", -1), lambda f: F.regexp_replace(f, r"^\s+|\s+$", ""))
    d = data.select("path", "line_no", split.alias("split"), fields.alias("_f"))
    bad_number = F.exists("_f", lambda f: (f != "") & ~f.rlike(NUMBER))
    reason = (
        F.when(F.size("_f") != N_FEATURES + 1, "field count")
        .when(F.element_at("_f", N_FEATURES + 1) == "", "empty label")
        .when(bad_number, "bad number")
    )
    feats = F.transform(F.slice("_f", 1, N_FEATURES), lambda f: F.when(f == "", 0.0).otherwise(f.try_cast("double")))
    return d.select(
        "path", "line_no", "split",
        F.when(reason.isNull(), feats).alias("features"),
        F.when(reason.isNull(), F.element_at("_f", N_FEATURES + 1).try_cast("double")).alias("y"),
        reason.alias("reason"),
    )


def housing_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid data lines parsed into eight features (empty as 0.0) and a label, with their split."""
    p = parse_lines(read_table(spark, data_dir, "housing_lines"))
    return p.where(F.col("reason").isNull()).drop("reason")


def housing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid data lines with the reason they were rejected."""
    p = parse_lines(read_table(spark, data_dir, "housing_lines"))
    return p.where(F.col("reason").isNotNull()).select("path", "line_no", "reason")


def load_housing(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the tables ``parsed``, partitioned by split, and ``quarantine`` at ``folder``; returns the parsed rows.

    By default ``folder`` is a new one in the shared folder.
    """
    folder = folder or scratch_path(spark, "housing")
    write_version(housing_quarantine(spark, data_dir), f"{folder}/quarantine")
    return stored(housing_csv_ingest(spark, data_dir), f"{folder}/parsed", "split")


_PARSE_SQL = """
WITH l AS (SELECT path, line_no, regexp_extract(path, 'my_([A-Za-z]+)_[0-9]+\\.csv$', 1) AS split,
             list_transform(string_split(line, ','), lambda f: regexp_replace(f, '^\\s+|\\s+$', '', 'g')) AS f
           FROM housing_lines WHERE line_no <> 0),
v AS (SELECT * FROM l WHERE len(f) = 9 AND f[9] <> ''
        AND len(list_filter(f, lambda x: x <> '' AND NOT regexp_matches(x, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'))) = 0)
"""

HOUSING_CSV_INGEST_SQL = _PARSE_SQL + """
SELECT path, line_no, split, list_transform(f[1:8], lambda x: CASE WHEN x = '' THEN 0.0 ELSE CAST(x AS DOUBLE) END) AS features,
  CAST(f[9] AS DOUBLE) AS y FROM v
"""


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing_csv_ingest(spark, data_dir)


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir).where(F.col("split") == "train")


# ---------------------------------------------------------------- shard export
def shard_assignment(parsed: DataFrame, shards: dict[str, int] = SHARDS) -> DataFrame:
    """Contiguous shards per split: the first n mod k shards get one extra row; line 0 is the header."""
    ordered = with_position(parsed, ["path", "line_no"], pos_col="_p", group_cols=["split"])
    n = ordered.groupBy("split").agg(F.count(F.lit(1)).alias("_n"))
    k = F.create_map(*[x for s, c in shards.items() for x in (F.lit(s), F.lit(c))])
    d = ordered.join(n, "split").withColumn("_k", F.element_at(k, F.col("split")))
    q = (F.col("_n") / F.col("_k")).cast("long")
    r = F.col("_n") % F.col("_k")
    big = r * (q + 1)
    p = F.col("_p")
    shard = F.when(p < big, (p / (q + 1)).cast("long")).otherwise(r + ((p - big) / q).cast("long"))
    line = F.when(p < big, p % (q + 1)).otherwise((p - big) % q) + 1
    return d.select("split", shard.cast("int").alias("shard"), line.cast("int").alias("line_no"),
                    F.col("path").alias("src_path"), F.col("line_no").alias("src_line_no"), "features", "y")


def housing_shard_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the splits as 20 / 10 / 10 numbered CSV shards and return where each parsed row went.

    ``folder`` must not exist yet; by default it is a new one in the shared folder.
    """
    assigned = checkpointed(shard_assignment(_parsed(spark, data_dir)))
    write_csv_shards(assigned, folder or scratch_path(spark, "housing-shards"))
    return assigned.drop("features", "y")


def write_csv_shards(assigned: DataFrame, out_dir: str) -> list[str]:
    """Write ``my_{split}_{NN}.csv`` files with the header, rows in shard order, to the new folder ``out_dir``.

    Each shard is written by one task (hash partitioned by file name, sorted by line);
    then each part file is renamed to its shard name and the partition folder that this
    write created is removed.
    """
    spark = assigned.sparkSession
    name = F.format_string("my_%s_%02d", F.col("split"), F.col("shard"))
    cols = [F.col("features")[i].cast("string").alias(h) for i, h in enumerate(HEADER.split(",")[:-1])]
    rows = assigned.select(name.alias("file"), "line_no", *cols, F.col("y").cast("string").alias("MedianHouseValue"))
    (
        rows.repartition("file").sortWithinPartitions("file", "line_no").drop("line_no")
        .write.partitionBy("file").option("header", True).csv(out_dir)
    )
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    written = []
    for st in fs.listStatus(root):
        dname = st.getPath().getName()
        if not (st.isDirectory() and dname.startswith("file=")):
            continue
        parts = [s.getPath() for s in fs.listStatus(st.getPath()) if s.getPath().getName().endswith(".csv")]
        target = jvm.org.apache.hadoop.fs.Path(out_dir.rstrip("/") + "/" + dname[5:] + ".csv")
        if parts:
            fs.rename(parts[0], target)
            written.append(str(target))
        fs.delete(st.getPath(), True)
    return sorted(written)


# ---------------------------------------------------------------- ordered reads
def list_shard_files(spark: SparkSession, data_dir: str, split: str = "train", seed: int = SEED) -> DataFrame:
    """Distinct shard paths of a split with a rank in a seeded random order of the path strings."""
    paths = read_table(spark, data_dir, "housing_lines").select("path").distinct()
    paths = paths.where(F.regexp_extract("path", r"my_([A-Za-z]+)_[0-9]+\.csv$", 1) == split)
    ranked = seeded_order(paths, ["path"], seed, pos_col="_p")
    return ranked.select("path", F.col("_p").cast("int").alias("rank"))


def interleave_lines(lines: DataFrame, ranks: DataFrame, cycle: int = 5) -> DataFrame:
    """Round-robin over groups of ``cycle`` files by rank: one line per file per round, headers skipped."""
    data = lines.where(F.col("line_no") != 0).join(ranks, "path")
    per_file = Window.partitionBy("path").orderBy("line_no")
    data = data.withColumn("_i", F.row_number().over(per_file)).withColumn("_g", (F.col("rank") / cycle).cast("int"))
    ordered = with_position(data, ["_g", "_i", "rank"], pos_col="pos")
    return ordered.select("pos", "path", "line_no", "line")


def interleaved_shard_read(spark: SparkSession, data_dir: str, cycle: int = 5) -> DataFrame:
    """Data lines of the train shards in round-robin order over groups of files."""
    lines = read_table(spark, data_dir, "housing_lines")
    return interleave_lines(lines, list_shard_files(spark, data_dir), cycle)


# ---------------------------------------------------------------- training feeds
def fit_feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population mean and deviation of each feature slot over train rows (0 deviation -> 1)."""
    return E.fit_moments(_train(spark, data_dir), "features")


def housing_training_feed(spark: SparkSession, data_dir: str, seed: int = SEED, batch_size: int = 32, folder: str | None = None) -> DataFrame:
    """Standardized train rows in one seeded order, numbered and cut into batches of ``batch_size``.

    The moments are saved as a table at ``folder`` for later scoring (by default a new one in the shared folder).
    """
    means, stds = E.moments_lists(stored(fit_feature_moments(spark, data_dir), folder or scratch_path(spark, "housing-moments")))
    train = _train(spark, data_dir).select("path", "line_no", E.standardize_array("features", means, stds).alias("x"), "y")
    ordered = seeded_order(train, ["path", "line_no"], seed)
    return ordered.select((F.col("pos") / batch_size).cast("long").alias("batch_id"), "pos", "path", "line_no", "x", "y")


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = SEED, epochs: int = 3) -> DataFrame:
    """A fresh seeded permutation of the train rows for each epoch."""
    train = _train(spark, data_dir).select("path", "line_no")
    rep = train.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    ordered = seeded_order(rep, ["path", "line_no"], seed, group_cols=["epoch"])
    return ordered.select("epoch", "pos", "path", "line_no")


def split_random(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Seeded split of all parsed rows: ceil(25%) test, then ceil(25%) of the rest valid, the rest train."""
    rows = _parsed(spark, data_dir).select("path", "line_no")
    return shares_split(rows, ["path", "line_no"], seed, [("test", 0.25), ("valid", 0.25)], "train", split_col="new_split")


def sample_batches(spark: SparkSession, data_dir: str, steps: int = 1000, batch_size: int = 32, seed: int = SEED) -> DataFrame:
    """``steps`` batches of ``batch_size`` train rows drawn uniformly with replacement from a seed."""
    train = with_position(_train(spark, data_dir).select("path", "line_no"), ["path", "line_no"], pos_col="_p")
    n = train.count()
    draws = spark.range(steps * batch_size).select(
        (F.col("id") / batch_size).cast("int").alias("step"),
        (F.col("id") % batch_size).cast("int").alias("slot"),
        F.floor(seeded_uniform(seed, F.col("id")) * n).cast("long").alias("_p"),
    )
    j = draws.join(train, "_p")
    g = j.groupBy("step").agg(F.array_sort(F.collect_list(F.struct("slot", "path", "line_no"))).alias("_r"))
    return g.select("step", F.transform("_r", lambda s: F.struct(s["path"].alias("path"), s["line_no"].alias("line_no"))).alias("rows"))


def income_quantile_bins(spark: SparkSession, data_dir: str, bins: int = 3) -> DataFrame:
    """Equal-frequency bins of median income learned on train rows, applied to every parsed row."""
    parsed = _parsed(spark, data_dir).withColumn("value", F.col("features")[0])
    edges = E.quantile_edges(parsed.where(F.col("split") == "train"), "value", ["path", "line_no"], bins)
    return parsed.select("path", "line_no", "split", "value", E.bucketize("value", edges).alias("bin"))


INCOME_QUANTILE_BINS_SQL = HOUSING_CSV_INGEST_SQL.replace("SELECT path, line_no, split, list_transform", ", p AS (SELECT path, line_no, split, list_transform", 1).rstrip() + """)
, t AS (SELECT features[1] AS v, row_number() OVER (ORDER BY features[1], path, line_no) AS r, count(*) OVER () AS n FROM p WHERE split = 'train')
, e AS (SELECT max(CASE WHEN r = (n + 2) // 3 THEN v END) AS e1, max(CASE WHEN r = (2 * n + 2) // 3 THEN v END) AS e2 FROM t)
SELECT path, line_no, split, features[1] AS value,
  CAST((CASE WHEN features[1] >= e.e1 THEN 1 ELSE 0 END) + (CASE WHEN features[1] >= e.e2 THEN 1 ELSE 0 END) AS INTEGER) AS bin
FROM p, e
"""
