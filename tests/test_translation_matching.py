from pyspark.sql import functions as F

from tessera.plans import translation_matching as TM
from tessera.plans.translation import sentence_pair_ingest


def test_valid_pairs_are_told_from_mismatched_ones(spark, sf001):
    got = TM.translation_match(spark, sf001).collect()
    valid = {r.pair_id: r for r in sentence_pair_ingest(spark, sf001).where("split = 'valid'").collect()}
    assert sorted((r.pair_id, r.label) for r in got) == sorted((i, label) for i in valid for label in (0, 1))
    assert all((r.target == valid[r.pair_id].target) == (r.label == 1) and r.source == valid[r.pair_id].source for r in got)
    assert sum((r.score > 0.5) == (r.label == 1) for r in got) >= 0.75 * len(got)


def test_other_targets_have_as_many_words_if_there_are_any(spark):
    # Made-up pairs; the only target of three words is repeated, and the split "valid" has one target.
    rows = [(1, "a", "x y", "train"), (2, "b", "z w", "train"), (3, "c", "x y", "train"), (4, "d", "p q r", "train"), (5, "e", "p q r", "train"), (6, "f", "x", "valid"), (7, "g", "x", "valid")]
    made = spark.createDataFrame(rows, "pair_id long, source string, target string, split string")
    got = {r.pair_id: r.target for r in TM.mismatched(made).collect()}
    assert got[1] == got[3] == "z w" and got[2] == "x y"
    assert got[4] in ("x y", "z w") and got[5] in ("x y", "z w") and set(got) == {1, 2, 3, 4, 5}
    assert got == {r.pair_id: r.target for r in TM.mismatched(made.repartition(5, F.rand(1))).collect()}
