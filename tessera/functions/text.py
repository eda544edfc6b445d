"""Text standardisation and character-level column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"
# Every ASCII punctuation character: ! " # $ % & ' ( ) * + , - . / : ; < = > ? @ [ \ ] ^ _ ` { | } ~
ASCII_PUNCT_CLASS = r"[!-/:-@\[-`{-~]"


def lower_ascii(text: Column) -> Column:
    """Lower-case only A-Z; accented and other letters are left as they are."""
    return F.translate(text, UPPER_ASCII, LOWER_ASCII)


def standardize_tokens(text: Column) -> Column:
    """ASCII lower-case, delete ASCII punctuation, split on white space, drop empty tokens.

    A NULL text gives NULL; callers that need an empty list wrap it in ``coalesce``.
    """
    cleaned = F.regexp_replace(lower_ascii(text), ASCII_PUNCT_CLASS, "")
    return F.filter(F.split(cleaned, r"\s+"), lambda t: t != "")


def codepoints(text: Column) -> Column:
    """Unicode code points of a string, from its UTF-32 (big-endian) encoding.

    The hex form is cut into 8-digit chunks by one regular-expression pass; the per-chunk
    lambda sees only its own chunk, so the work is linear in the text length.
    """
    hexed = F.hex(F.encode(text, "UTF-32"))
    chunks = F.regexp_extract_all(hexed, F.lit("([0-9A-F]{8})"), 1)
    return F.when(text.isNotNull(), F.transform(chunks, lambda c: F.conv(c, 16, 10).cast("int")))


def from_codepoints(cps: Column) -> Column:
    """Rebuild a string from code points (inverse of :func:`codepoints`)."""
    hexed = F.array_join(F.transform(cps, lambda c: F.lpad(F.hex(c), 8, "0")), "")
    return F.decode(F.unhex(hexed), "UTF-32")


def strip_whitespace(text: Column) -> Column:
    """Remove white space at both ends (spaces, tabs, carriage returns and newlines)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
