"""Byte-level BPE: encode whole texts to token ids and decode ids to bytes.

The vocabulary is a rank file (a base64 token and its rank per line).  It is written out as a
sentencepiece BPE model whose pieces are the tokens, one character per byte, scored by
negative rank: joining the best-scored pair first is joining the lowest-ranked pair first.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

# Contractions, letters, numbers, other signs (each with one blank before), then white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for texts below U+0250, in the classes of the faster standard module.
_LETTER, _NUMBER, _BLANK = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
_LATIN = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_BLANK}{_LETTER}{_NUMBER}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+"
)
_BEYOND_LATIN = re.compile("[^\0-ɏ]")
_BYTE_CHARS = {b: chr(0x100 + b) for b in range(256)}
KNOWN_PIECES = 400_000  # encoded pre-tokens that a task remembers before it starts anew
BATCH = 512  # documents whose ids are held at once


@lru_cache(1)
def _other_unicode() -> dict[int, str]:
    """Characters that ``regex`` and the tokenizer library class differently (their Unicode versions differ), each with a stand-in."""
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    table: dict[int, str] = {}
    for kind, stand_in in ((r"\p{L}", "ª"), (r"\p{N}", "²")):
        ours = set(regex.findall(kind, every))
        library = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        theirs = set(bytes(library.encode_ordinary(every)).decode())
        table |= {ord(c): "￿" for c in ours - theirs if ord(c) not in table}
        table |= {ord(c): stand_in for c in theirs - ours}
    return table


def pre_tokens(text: str) -> list[str]:
    """The text cut by :data:`SPLIT`; joined again, the parts give the text."""
    if not _BEYOND_LATIN.search(text):
        return _LATIN.findall(text)
    return [text[m.start() : m.end()] for m in regex.finditer(SPLIT, text.translate(_other_unicode()))]


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file on this machine; as large as the vocabulary."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def model_bytes(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model with piece ids equal to ranks."""
    model = proto.ModelProto()
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        model.pieces.add(piece=token.decode("latin1").translate(_BYTE_CHARS), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.normalizer_spec.name = "identity"
    for option in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
        setattr(model.normalizer_spec, option, False)
    return model.SerializeToString()


class Encoder:
    """Encodes texts to packed 32-bit ids; remembers a bounded number of pre-tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("ranks must count from 0 without gaps")
        self.ranks = ranks
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(ranks))
        self.known: dict[str, bytes] = {}

    def learn(self, found: set[str]) -> None:
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        rest = []
        for part in found - self.known.keys():
            raw = part.encode()
            if raw in self.ranks:
                self.known[part] = np.int32(self.ranks[raw]).tobytes()
            else:
                rest.append((part, raw.decode("latin1").translate(_BYTE_CHARS)))
        for (part, _), ids in zip(rest, self.pieces.encode([p for _, p in rest], num_threads=1)):
            self.known[part] = np.array(ids, np.int32).tobytes()

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        parts = [pre_tokens(t) if t else [] for t in texts]
        self.learn(set().union(*parts))
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): the token ids of every whole text, without special tokens.  Null and empty texts have no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for whole in batches:
            for start in range(0, len(whole), BATCH):
                batch = whole.slice(start, BATCH)
                packed = encoder(batch.column(1).to_pylist())
                offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id") -> DataFrame:
    """(id, ids, bytes): each id list with the bytes that its tokens stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: t for t, rank in shared.value.items()}.__getitem__
        for whole in batches:
            for start in range(0, len(whole), BATCH):
                batch = whole.slice(start, BATCH)
                texts = [b"".join(map(token, ids.values.to_numpy().tolist())) for ids in batch.column(1)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["id", "ids", "bytes"])

    rows = encoded.select(F.col(id_col).alias("id"), "ids")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>, bytes binary").withColumnRenamed("id", id_col)
