"""Texts with nearly equal sets of word shingles, by a grouped prefix join.

Shingles have one global order, rare ones first.  Two sets that are similar enough share a
shingle among their first few, so only sets that do so are compared.  Texts with the same
first shingles and size form a group: groups stand for their members when candidates are
sought and when pairs are ruled out by size and by the shingles shared; members of the
pairs left are verified shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.grams import find_words, mix, text_batches
from tessera.llm.graph import components
from tessera.llm.marks import mark, marked
from tessera.session import checkpointed

CELL_BITS = 22  # shingles are counted in 2**22 cells by their hash; the counts only set the order
CELL_PARTS = 64
FEW = 32  # groups that share a token and are compared pair by pair
MEMBERS = 1024  # sets that are compared with each other at once
ENTRIES = 1 << 22  # shingles that they have together, and those of one task
COLUMNS = 8192
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(data: np.ndarray, borders: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the distinct shingles of each text; one with fewer words is a single shingle."""
    words = find_words(data, borders)
    text, hashes = words.piece - 1, words.hash
    first = np.searchsorted(text, np.arange(len(borders) - 1))
    count = np.diff(first, append=len(text))
    found = []
    for n in range(1, width + 1):
        at = first[count == n] if n < width else np.flatnonzero(text[width - 1 :] == text[: len(text) - width + 1]) if len(text) >= width else first[:0]
        joined = hashes[at]
        for i in range(1, n):
            joined = joined * _FACTOR + hashes[at + i]
        found.append((text[at], mix(joined, n)))
    text, hashes = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def _frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """For each cell a number from 0 to 255 that grows with the logarithm of its count over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for _, data, borders in text_batches(batch.column(0)):
                total += np.bincount((shingle_sets(data, borders, width)[1] >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(total))
        packed = [pa.compress(part.tobytes(), "zstd", asbytes=True) for part in np.split(total, CELL_PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(CELL_PARTS), pa.int32()), pa.array(packed)], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = (1 << CELL_BITS) // CELL_PARTS
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[part] = totals.get(part, 0) + np.frombuffer(pa.decompress(packed, 8 * size, "zstd", asbytes=True), np.int64)
        levels = [np.rint(4 * np.log2(t + 1)).astype(np.uint8).tobytes() for t in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array(levels, pa.binary())], ["part", "levels"])

    parts = texts.mapInArrow(count, "part int, counts binary").repartition("part").mapInArrow(add, "part int, levels binary")
    levels = dict(parts.collect())
    empty = bytes((1 << CELL_BITS) // CELL_PARTS)
    return np.frombuffer(b"".join(levels.get(i, empty) for i in range(CELL_PARTS)), np.uint8)


def _ordered_sets(column: pa.Array, width: int, levels: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, borders, tokens, digests) for runs of texts.

    A token is a shingle's hash with its frequency in the upper bits, so the rising order of
    numbers is the global order.  Tokens ``borders[i]`` to ``borders[i + 1]`` belong to text i.
    """
    for row, data, ends in text_batches(column):
        text, hashes = shingle_sets(data, ends, width)
        level = levels[(hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)].astype(np.uint64)
        tokens = level << np.uint64(55) | hashes >> np.uint64(9)
        yield row, np.searchsorted(text, np.arange(len(ends))), tokens[np.lexsort((tokens, text))]


def _digest(tokens: np.ndarray, borders: np.ndarray, salt: int) -> pa.Array:
    """One number for each set: a sum over its members."""
    sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(mix(tokens, salt), out=sums[1:])
    return pa.array((sums[borders[1:]] - sums[borders[:-1]]).view(np.int64))


def _prefixes(width: int, percent: int, levels: np.ndarray):
    """Size, first tokens, and digests of the whole set and of the group, for every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, borders, tokens in _ordered_sets(batch["text"], width, levels):
                size = np.diff(borders)
                length = _prefix_length(size, percent)
                ends = np.concatenate([[0], np.cumsum(length)])
                first = tokens[np.arange(ends[-1]) + np.repeat(borders[:-1] - ends[:-1], length)]
                group = [pa.array(mix(_digest(first, ends, salt).to_numpy().view(np.uint64), 0) + size.astype(np.uint64)).view(pa.int64()) for salt in (3, 4)]
                own = batch.slice(row, len(size))
                yield pa.RecordBatch.from_arrays(
                    [
                        own["id"], own["hash"], pa.array(size), _digest(tokens, borders, 1), _digest(tokens, borders, 2), *group,
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(first.view(np.int64))),
                    ],
                    ["id", "hash", "n", "s1", "s2", "g1", "g2", "first"],
                )

    return run


def _prefix_length(size, percent: int):
    """Sets of this size that are similar enough to another share one of this many first tokens with it."""
    return size - (size * percent + 99) // 100 + (size > 0)


def _whole_sets(width: int, levels: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, borders, tokens in _ordered_sets(batch["text"], width, levels):
                sets = [tokens[a:b].tobytes() for a, b in zip(borders, borders[1:])]
                yield pa.RecordBatch.from_arrays([_digest(tokens, borders, 1), _digest(tokens, borders, 2), pa.array(sets, pa.binary())], ["s1", "s2", "tokens"])

    return run


def common(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets share; a set with itself: those that it shares with any other."""
    out = np.zeros((len(sets), len(sets)), np.float32)
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    again = tokens[1:] == tokens[:-1]
    shared = np.concatenate([again, [False]]) | np.concatenate([[False], again]) if len(tokens) else np.empty(0, bool)
    tokens, owner = tokens[shared], owner[shared]
    column = np.cumsum(np.diff(tokens, prepend=tokens[:1]) != 0)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, (low, low + COLUMNS))
        has = np.zeros((len(sets), int(column[b - 1]) - low + 1), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        out += has @ has.T
    return out


def _linked(block: pd.DataFrame, percent: int) -> pd.DataFrame | None:
    """Links between the sets of one block whose first common token is the block's: (node, root, links)."""
    token = np.uint64(block["token"].iloc[0])
    sets = [np.frombuffer(t, np.uint64) for t in block["tokens"]]
    size = np.array([len(s) for s in sets])
    _, lead, group = np.unique(block["g"].to_numpy(), return_index=True, return_inverse=True)
    # Groups first: by the tokens that they share among their first ones.
    length = _prefix_length(size[lead], percent)
    firsts = [sets[i][:n] for i, n in zip(lead, length)]
    last = np.array([f[-1] for f in firsts])
    rest = size[lead] - length
    most = common(firsts) + np.where(last[:, None] <= last, rest[:, None], rest)
    enough = lambda shared, n: (100 + percent) * shared.astype(np.int64) >= percent * (n[:, None] + n)
    pairs = enough(most, size[lead]) & (common([f[f < token] for f in firsts]) == 0)
    # Members of one group share all first tokens, and meet at the first of them.
    np.fill_diagonal(pairs, [f[0] == token for f in firsts])
    # Then members: all tokens.
    near = pairs[np.ix_(group, group)]
    np.fill_diagonal(near, False)
    if block["i"].iloc[0] != block["j"].iloc[0]:
        chunk = block["chunk"].to_numpy()
        near &= chunk[:, None] != chunk
    at = np.flatnonzero(near.any(axis=0))
    if not len(at):
        return None
    near = near[np.ix_(at, at)] & enough(common([sets[i] for i in at]), size[at])
    root = np.arange(len(at))
    while True:
        least = np.minimum(root, np.where(near, root, len(at)).min(axis=1))
        least = least[least]
        if (least == root).all():
            break
        root = least
    node = block["node"].to_numpy()[at]
    out = pd.DataFrame({"node": node, "root": node[root], "links": near @ block["copies"].to_numpy()[at]})
    return out[out["links"] > 0]


def _compare(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = [_linked(block, percent) for _, block in rows.groupby(["token", "i", "j"], sort=False)]
        return pd.concat([pd.DataFrame({"node": [], "root": [], "links": []}, dtype="int64"), *(f for f in found if f is not None)])

    return run


def _candidates(groups: DataFrame, percent: int) -> DataFrame:
    """(token, g, n, sets): groups by the tokens at which they may meet a partner, in themselves or in another group.

    Where few groups share a token, their pairs are listed, judged by size and by the number
    of first tokens that they share, and meet at the first of these.  At a frequent token all
    groups meet, save those whose tokens before it would already rule out any partner.
    """
    hashed = F.xxhash64("token").bitwiseAND(F.lit(2**63 - 1)).alias("hash")
    entries = groups.select("g", "sets", "n", F.array_max("first").alias("last"), F.posexplode("first").alias("at", "token"))
    shared = entries.groupBy("token").agg(F.count("*").alias("met"), F.min("n").alias("least"), F.sum("sets").alias("all"))
    shared = shared.where(F.col("all") > 1).drop("all").transform(checkpointed)
    entries = marked(entries.select("*", hashed), mark(shared.select(hashed), 63), 63).drop("hash").join(shared, "token").transform(checkpointed)

    a, b = (entries.where(F.col("met") <= FEW).select("token", *[F.col(c).alias(c + side) for c in ("g", "n", "last")]) for side in "ab")
    fits = 100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")
    pairs = a.join(b, "token").where(F.col("ga") < F.col("gb")).where(fits)
    pairs = pairs.groupBy("ga", "gb", "na", "nb", "lasta", "lastb").agg(F.count("*").alias("common"), F.min("token").alias("token"))
    size = F.when(F.col("lasta") <= F.col("lastb"), F.col("na")).otherwise(F.col("nb"))
    most = F.col("common") + F.ceil(size * percent / 100) - 1
    # If both share frequent tokens too, those are not counted here.
    frequent = entries.where(F.col("met") > FEW).select("g").distinct().withColumn("more", F.lit(True))
    for side in "ab":
        pairs = pairs.join(frequent.select(F.col("g").alias("g" + side), F.col("more").alias("more" + side)), "g" + side, "left")
    enough = ((100 + percent) * most >= percent * (F.col("na") + F.col("nb"))) | (F.col("morea") & F.col("moreb"))
    pairs = pairs.where(enough).select("token", F.explode(F.array("ga", "gb")).alias("g"))
    smallest = F.greatest("least", F.ceil(F.col("n") * percent / 100))
    before = F.col("at") <= F.col("n") - F.ceil(percent * (smallest + F.col("n")) / (100 + percent))
    meet = entries.where((F.col("met") > FEW) | (F.col("sets") > 1)).where(before).select("token", "g")
    meet = meet.unionByName(pairs).distinct()
    return meet.join(groups.select("g", "n", "sets"), "g").select("token", "g", "n", "sets").transform(checkpointed)


def near_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, percent: int = 90) -> DataFrame:
    """(id, n_shingles, component_id, n_links): one row per row of ``docs``.

    Two rows are linked when their sets of shingles share at least ``percent`` % of their
    union.  ``component_id`` is the smallest id that links lead to, ``n_links`` the number of
    other rows linked directly.  Null and empty texts have no shingles and no links; a null
    id never names a component that holds another id; each row that repeats an id counts.
    Shingles are told apart by 55 bits of a hash and their frequency.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
        F.xxhash64(text_col).bitwiseAND(F.lit(2**63 - 1)).alias("hash"),
    )
    levels = _frequencies(texts.select("text"), shingle)
    kind = texts.schema["id"].dataType.simpleString()
    keys = texts.mapInArrow(
        _prefixes(shingle, percent, levels), f"id {kind}, hash long, n long, s1 long, s2 long, g1 long, g2 long, first array<long>"
    ).transform(checkpointed)

    # Equal sets are one node, and nodes with equal first tokens and size one group.
    same = [F.first(c).alias(c) for c in ("hash", "n", "g1", "g2", "first")]
    nodes = keys.where("n > 0").groupBy("s1", "s2").agg(F.min("id").alias("least"), F.count("*").alias("copies"), *same)
    nodes = nodes.withColumn("node", F.monotonically_increasing_id()).transform(checkpointed)
    groups = nodes.groupBy("g1", "g2").agg(F.count("*").alias("sets"), F.first("n").alias("n"), F.first("first").alias("first"))
    groups = groups.withColumn("g", F.monotonically_increasing_id()).transform(checkpointed)

    entries = _candidates(groups, percent)
    # Tokens with the same groups give the same candidates: the first of them stands for all.
    postings = entries.groupBy("token").agg(
        F.sum("sets").alias("sets"), F.sum(F.col("sets") * F.col("n")).alias("entries"),
        F.bit_xor(F.xxhash64("g")).alias("x"), F.bit_xor(F.xxhash64("g", F.lit(1))).alias("y"),
    ).where("sets > 1")
    chunks = F.ceil(F.greatest(F.col("sets") / MEMBERS, F.col("entries") / ENTRIES)).alias("chunks")
    buckets = postings.groupBy("x", "y", "sets", "entries").agg(F.min("token").alias("token")).select("token", chunks).transform(checkpointed)
    placed = entries.select("g", "token").join(buckets, "token").join(groups.select("g", "g1", "g2"), "g")
    placed = placed.join(nodes.drop("first", "least"), ["g1", "g2"]).select("token", "chunks", "g", "node", "copies", "n", "s1", "s2", "hash").transform(checkpointed)

    # Only candidates need whole sets.
    wanted = placed.select("node", "s1", "s2", "hash").distinct().transform(checkpointed)
    read = marked(texts.select("text", "hash"), mark(wanted.select("hash"), 63), 63).select("text")
    sets = read.mapInArrow(_whole_sets(shingle, levels), "s1 long, s2 long, tokens binary").join(wanted, ["s1", "s2"])
    sets = sets.groupBy("node").agg(F.first("tokens").alias("tokens")).transform(checkpointed)

    # A large bucket is cut into chunks, and each two of them meet in a block.
    chunk = F.pmod(F.xxhash64("node"), "chunks")
    blocks = placed.withColumn("chunk", chunk).withColumn("other", F.explode(F.expr("sequence(0, chunks - 1)")))
    blocks = blocks.select("token", "g", "node", "copies", "n", "chunk", F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j"))
    tasks = (blocks.agg(F.sum("n")).first()[0] or 0) // ENTRIES + 1
    part = F.pmod(F.xxhash64("token", "i", "j"), F.lit(16 * tasks)).alias("part")
    found = blocks.join(sets, "node").select(part, "token", "i", "j", "chunk", "g", "node", "copies", "tokens")
    found = found.groupBy("part").applyInPandas(_compare(percent), "node long, root long, links long").transform(checkpointed)

    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = nodes.select("node", "s1", "s2", "least", "copies").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = named.join(named.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    named = named.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    named = named.select("s1", "s2", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.lit(True).alias("has"))
    return keys.join(named, ["s1", "s2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
