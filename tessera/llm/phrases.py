"""Phrases whose words keep company, counted on a weighted de Bruijn graph.

Every word position is an edge: the phrase of up to four words that starts there, leading
from the phrase's first words to its last ones.  An edge is shorter where a piece of text
ends, or where no frequent pair or triple of words goes on.  Edges that always follow each other form
one path, which leaves a task as a single row.  Adding up the edges that leave a shorter
phrase, with the shorter edges that end in it, gives that phrase's count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.grams import Words, find_words, mix, text_batches
from tessera.llm.marks import bits, held, mark
from tessera.session import checkpointed

BLANKS, BREAKS = b" \t", b".,;:!?\n\v\f\r"
LONGEST = 4  # words of a phrase at most
BYTES = 8 << 20  # text that one piece of the graph covers


def _lang_words(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, Words, np.ndarray, np.ndarray]]:
    """(first row, bytes, borders, words, text of each word, pairs) for runs of texts; words of two languages differ.

    ``pairs`` has a hash for each word and the next; 0 where the next is in another piece.
    """
    langs = batch["lang"].dictionary_encode()
    salts = np.array([hash_name(lang) for lang in langs.dictionary.to_pylist()] or [0], np.uint64)
    for row, data, borders in text_batches(batch["text"], BYTES):
        words = find_words(data, borders, BLANKS, BREAKS)
        text = np.searchsorted(borders, words.start, "right") - 1
        own = mix(words.hash + salts[np.asarray(langs.indices)[row + text]])
        pairs = np.zeros(len(own), np.uint64)
        joined = words.piece[1:] == words.piece[:-1]
        pairs[:-1][joined] = (mix(own[:-1] + np.uint64(1)) + own[1:])[joined] | np.uint64(1)
        yield row, data, borders, words._replace(hash=own), text, pairs


def hash_name(name: str) -> int:
    """64 bits for a short name, the same in every process."""
    data = np.frombuffer(name.encode(), np.uint8)
    return int(mix(find_words(data, np.array([0, len(data)]), b"").hash, 1)[0]) if len(data) else 0


def _upper(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes) >> np.uint64(1)


def _triples(words: Words, pairs: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word and the next may be a frequent pair, and a hash for it and the next two; 0 unless both pairs may be."""
    on = (pairs > 0) & held(_upper(pairs), frequent, 63)
    triples = np.zeros(len(on), np.uint64)
    at = np.flatnonzero(on[:-1] & on[1:])
    triples[at] = mix(pairs[at] + np.uint64(2)) + words.hash[at + 2] | np.uint64(1)
    return on, triples


def _either(on: np.ndarray) -> np.ndarray:
    """Which words are in a pair, given those that begin one."""
    return on | np.concatenate([[False], on[:-1]])


def _counted(frequent: np.ndarray | None):
    """Hashes of pairs with their counts; once the frequent pairs are known, those of triples and of the words in such pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, words, _, pairs in _lang_words(batch):
                wanted = [pairs[pairs > 0]]
                if frequent is not None:
                    on, triples = _triples(words, pairs, frequent)
                    wanted = [triples[triples > 0], words.hash[_either(on)]]
                for hashes in wanted:
                    found, counts = np.unique(_upper(hashes), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["hash", "n"])

    return run


def _same(values: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each group of positions the value they all have, or -1."""
    low, high = (f.reduceat(values[order], starts) for f in (np.minimum, np.maximum))
    return np.where(low == high, low, -1)


def paths(edge: np.ndarray, goes_on: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first position, edges, count) of the unary paths that hold each distinct edge once.

    ``edge`` numbers the edge at each position, and ``goes_on`` tells whether the next
    position continues the same piece.  Two edges are on one path when each is always the
    other's neighbour.
    """
    after, before = np.full(len(edge), -1), np.full(len(edge), -1)
    after[:-1][goes_on[:-1]] = edge[1:][goes_on[:-1]]
    before[1:][goes_on[:-1]] = edge[:-1][goes_on[:-1]]
    order = np.argsort(edge, kind="stable")
    starts = np.flatnonzero(np.diff(edge[order], prepend=-1))
    next_one, last_one = _same(after, order, starts), _same(before, order, starts)
    opens = (last_one < 0) | (next_one[last_one] != np.arange(len(starts)))
    at = np.flatnonzero(opens[edge])
    length = np.diff(at, append=len(edge))
    first = np.isin(at, order[starts])
    return at[first], length[first], np.diff(starts, append=len(edge))[edge[at[first]]]


def _graph(frequent: np.ndarray, parts: np.ndarray):
    """Paths of the phrases that may be frequent, and each language's number of words as a path without text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, borders, words, text, pairs in _lang_words(batch):
                per_text = np.bincount(text, minlength=len(borders) - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].slice(row, len(per_text)), pa.nulls(len(per_text), pa.string()), pa.array(per_text * 0), pa.array(per_text)],
                    ["lang", "path", "edges", "n"],
                )
                on, triples = _triples(words, pairs, frequent)
                three = (triples > 0) & held(_upper(triples), parts, 63)
                kept = _either(on) | held(_upper(words.hash), parts, 63)
                at = np.flatnonzero(kept)
                if not len(at):
                    continue
                # The edge at a word goes on for as long as pairs and triples may be frequent.
                four = three.copy()
                four[:-1] &= three[1:]
                edge, size = words.hash[at], np.ones(len(at), np.int64)
                for i, more in enumerate((on, three, four), 1):
                    more = more[at]
                    edge = np.where(more, mix(edge + np.uint64(i)) + words.hash[np.minimum(at + i, len(on) - 1)], edge)
                    size += more
                _, edge = np.unique(edge, return_inverse=True)
                # A path ends where a pair follows that makes no triple: all its phrases reach up to four words or its end.
                goes_on = on.copy()
                goes_on[:-1] &= three[:-1] | ~on[1:]
                first, edges, n = paths(edge, goes_on[at])
                last = at[first + edges - 1] + size[first + edges - 1] - 1
                low = words.start[at[first]]
                high = np.minimum(np.append(words.start, len(data))[last + 1], borders[text[last] + 1])
                raw = data.tobytes().lower()
                found = [raw[a:b].rstrip(BLANKS + BREAKS) for a, b in zip(low.tolist(), high.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].take(pa.array(row + text[last])), pa.array(found, pa.binary()).cast(pa.string()), pa.array(edges), pa.array(n)],
                    ["lang", "path", "edges", "n"],
                )

    return run


def _words(first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def phrase_counts(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, f) of all phrases that occur ``least`` times or more, and (lang, n) words of each language.

    ``texts`` has columns lang and text (binary).
    """

    def frequent(pairs: np.ndarray | None = None) -> np.ndarray:
        hashes = texts.mapInArrow(_counted(pairs), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
        return bits(mark(hashes.where(F.col("n") >= least), 63))

    pairs = frequent()
    graph = texts.mapInArrow(_graph(pairs, frequent(pairs)), "lang string, path string, edges long, n long").transform(checkpointed)
    totals = graph.where("path is null").groupBy("lang").agg(F.sum("n").alias("n"))
    split = graph.where("path is not null").select("lang", "n", "edges", F.split("path", "[ \t]+").alias("words"))
    edges = split.select("n", "lang", "words", F.explode(F.sequence(F.lit(1), F.col("edges").cast("int"))).alias("at"))
    # A phrase's count is what flows out of it, by longer edges that begin with it, and what ends in it.
    reach = F.least(F.lit(LONGEST), F.size("words") - F.col("at") + 1)
    shorter = edges.select("n", "lang", "words", "at", F.explode(F.sequence(F.lit(1), reach)).alias("size"))
    counts = shorter.groupBy("lang", _words(F.col("at"), F.col("size")).alias("phrase"), "size").agg(F.sum("n").alias("f"))
    return counts.where(F.col("f") >= least).transform(checkpointed), totals


def collocations(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 30, covered: int = 80, top: int = 2000
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of two to four words of each language.

    Words are split at blanks and tabs, phrases end at punctuation and line breaks; A-Z count
    as a-z.  ``a`` counts a phrase, ``l`` and ``r`` the parts of its weakest cut, ``n`` all words.  A phrase
    is left out when a longer one covers ``covered`` % of its occurrences.  A null language is
    "und", null texts are empty, and rows that repeat count each time.
    """
    lang = F.coalesce(F.col(lang_col), F.lit("und")).alias("lang")
    counts, totals = phrase_counts(docs.select(lang, F.col(text_col).cast("binary").alias("text")), least)
    found = counts.where("size > 1").withColumn("words", F.split("phrase", " "))

    cuts = found.select("lang", "phrase", "words", "size", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _words(1, F.col("k")).alias("left"), _words(F.col("k") + 1, F.col("size")).alias("right"))
    l, r = (counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(side[0])) for side in ("left", "right"))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    score = F.call_function("div", exact("a") * F.lit(2_000_000).cast("decimal(7,0)"), exact("l") + exact("r"))
    scored = cuts.join(l, ["lang", "left"]).join(r, ["lang", "right"]).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = found.where("size > 2").select("lang", "words", "size", "f", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("lang", "words", "f", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("at"))
    longer = inner.groupBy("lang", _words(F.col("at"), F.col("length")).alias("phrase")).agg(F.max("f").alias("longer"))
    left = weakest.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = left.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
