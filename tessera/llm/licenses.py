"""Licence notices in whole texts, by a positional index of rare words.

Licence notices are short templates, each with a key phrase that must stand in a text.  The
corpus says how rare each licence word is.  A text is searched only for the rarest word of
each key phrase; where one stands, the phrase's next rarest word must stand at the right
distance, then the whole phrase, and last the template's other words are compared in place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import lower_ascii

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence's label, the usual wording of its notice and the part of it that is a must."""

    label: str
    wording: str
    phrase: str

    @property
    def lead(self) -> int:
        """Words of the wording before the phrase."""
        return len(self.wording[: self.wording.index(self.phrase)].split())


# Phrases that name a kind of licence by themselves.
PHRASES = [
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
]
# Usual wordings of licence notices, in lower case and without punctuation.
NOTICES = [
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted free of charge"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
]


def _found(notice: Notice, rarity: dict[str, int]) -> Column:
    """Starts of a notice's phrase, from the positions ``hits`` of rare words in ``words``."""
    phrase = notice.phrase.split()
    first, second = sorted(range(len(phrase)), key=lambda i: (rarity.get(phrase[i], 0), i))[:2]
    at = lambda place: F.get("words", place)
    starts = F.transform(F.filter("hits", lambda p: at(p) == phrase[first]), lambda p: p - first)
    starts = F.filter(starts, lambda s: (s >= 0) & (at(s + second) == phrase[second]))
    return F.filter(starts, lambda s: F.slice("words", F.greatest(s, F.lit(0)) + 1, len(phrase)) == F.array(*map(F.lit, phrase)))


def _likeness(notice: Notice, starts: Column) -> Column:
    """The largest share of the notice's wording that stands in place around one of ``starts``."""
    wording = notice.wording.split()

    def share(start: Column) -> Column:
        place = lambda i: start + (i - notice.lead)
        same = [F.when((place(i) >= 0) & (F.get("words", F.greatest(place(i), F.lit(0))) == w), 1).otherwise(0) for i, w in enumerate(wording)]
        return sum(same[1:], same[0]) / F.lit(float(len(wording)))

    return F.coalesce(F.array_max(F.transform(starts, share)), F.lit(0.0))


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_base, first_word, last_word, base_labels, labels, score), one row per row of ``docs``.

    ``n_base``, ``first_word`` and ``last_word`` count the places of :data:`PHRASES` and give
    their first and last start, in words from 0.  ``labels`` also has those of
    :data:`NOTICES`; ``score`` is the best match's share of words in place.  A null text
    counts as empty; texts without a notice have empty labels and score 0.
    """
    words = F.regexp_extract_all(lower_ascii(F.coalesce(F.col(text_col), F.lit(""))), F.lit(WORD), 0)
    texts = docs.select(F.col(id_col).alias("id"), words.alias("words"))
    every = PHRASES + NOTICES
    vocabulary = sorted({w for n in every for w in n.phrase.split()})
    present = texts.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
    rarity = {r.word: r["count"] for r in present.groupBy("word").count().collect()}  # a row per licence word at most
    rarest = sorted({min(n.phrase.split(), key=lambda w: rarity.get(w, 0)) for n in every})

    hits = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(rarest), i)))
    found = texts.withColumn("hits", hits).select("id", F.size("words").cast("long").alias("n_words"), "words", "hits")
    for i, notice in enumerate(every):
        found = found.withColumn(f"at{i}", _found(notice, rarity))
    base, names = F.concat(*[F.col(f"at{i}") for i in range(len(PHRASES))]), lambda notices: F.array_join(
        F.array_sort(F.array_distinct(F.array_compact(F.array(*[F.when(F.size(f"at{i}") > 0, n.label) for i, n in enumerate(notices)])))), ","
    )
    return found.select(
        F.col("id").alias(id_col), "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base).cast("long").alias("first_word"), F.array_max(base).cast("long").alias("last_word"),
        names(PHRASES).alias("base_labels"), names(every).alias("labels"),
        F.greatest(*[_likeness(n, F.col(f"at{i}")) for i, n in enumerate(every)]).alias("score"),
    )
