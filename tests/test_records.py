import gzip
import io
import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import review_records as RR
from tessera.plans import reviews as RV
from tessera.sources import messages as M
from tessera.sources import records as R


def _crc_by_bit(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def test_crc32c_of_every_length():
    assert R.crc32c(b"123456789") == 0xE3069283
    data = os.urandom(3000)
    for size in (0, 1, 2, 3, 4, 5, 1023, 1024, 1025, 1026, 2049, 3000):
        assert R.crc32c(data[:size]) == _crc_by_bit(data[:size])


def test_frames_and_damaged_frames():
    blob = R.frame(b"abc") + R.frame(b"")
    assert list(R.read_frames(io.BytesIO(blob))) == [b"abc", b""]
    # Cut short or with one byte changed on purpose.
    for bad in (blob[:-1], blob[:5], blob[:13], b"\x01" + blob[1:], blob[:12] + b"x" + blob[13:]):
        with pytest.raises(ValueError):
            list(R.read_frames(io.BytesIO(bad)))


def test_example_round_trip():
    features = {"a": ("int64", [1, -2, 3]), "b": ("bytes", [b"x", b"yz"]), "c": ("float", [0.5]), "d": ("int64", [])}
    assert M.decode_example(M.encode_example(features)) == features
    sequence = {"id": ("int64", [7])}, {"s": [("bytes", [b"a", b"b"]), ("bytes", [b"c"])], "none": []}
    assert M.decode_sequence_example(M.encode_sequence_example(*sequence)) == sequence


def test_example_bytes_are_a_known_message():
    # Field 1 (features) of one map entry: name "a", then an integer list holding 5, packed.
    assert M.encode_example({"a": ("int64", [5])}) == bytes.fromhex("0a0c0a0a0a01611205" + "1a030a0105")


def test_export_import_law(spark, tiny, tmp_path):
    clean = RV.review_ingest(spark, tiny)
    path = (tmp_path / "rec").as_uri()
    meta = RR.export_rows(clean, path, shards=4, compression="gzip")
    assert meta.count() == clean.count()
    files = sorted(os.listdir(tmp_path / "rec"))
    assert files and all(f.endswith(".records.gz") for f in files) and len(files) <= 4
    with gzip.open(tmp_path / "rec" / files[0], "rb") as fh:
        assert len(list(R.read_frames(fh))) > 0
    back = RR.import_rows(spark, path)
    j = back.join(clean.withColumnRenamed("label", "src_label"), "review_id")
    assert back.count() == clean.count()
    bad = j.where((F.col("text") != F.col("text_clean")) | (F.col("label") != F.coalesce(F.col("src_label").cast("long"), F.lit(-1))))
    assert bad.count() == 0


def test_sequence_law(spark, tiny):
    out = RR.sequence_example_roundtrip(spark, tiny, shards=3)
    clean = RV.review_ingest(spark, tiny)
    j = out.join(clean, "review_id")
    joined = F.array_join(F.flatten("content"), " ")
    collapsed = F.regexp_replace(F.regexp_replace("text_clean", r"\s+", " "), r"^ | $", "")
    assert j.where(joined != collapsed).count() == 0 and out.count() == clean.count()
