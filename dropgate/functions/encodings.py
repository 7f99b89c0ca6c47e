"""Encoding detection and decoding for non-UTF-8 files."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, decode, lit, substr, substring, when

from dropgate.functions.csv_text import drop_byte_order_mark

LATIN_1 = "ISO-8859-1"

# Encoding -> (byte-order mark, byte pattern for one non-surrogate code unit or surrogate pair).
_UTF_16 = {
    "UTF-16LE": (b"\xff\xfe", r".[^\xd8-\xdf]|.[\xd8-\xdb].[\xdc-\xdf]"),
    "UTF-16BE": (b"\xfe\xff", r"[^\xd8-\xdf].|[\xd8-\xdb].[\xdc-\xdf]."),
}


def guess_encoding(content: Column) -> Column:
    """Detect UTF-16 from its byte-order mark, or fall back to Latin-1, which decodes any bytes."""
    prefix = substring(content, 1, 2)
    bom_matches = [when(prefix == lit(bom), name) for name, (bom, _) in _UTF_16.items()]
    return coalesce(*bom_matches, lit(LATIN_1))


def decode_as(content: Column, encoding: Column) -> Column:
    """Decode ``content`` and strip its byte-order mark. Return null if it is malformed.

    ``decode`` raises on malformed input, so one bad file could fail the whole job. To prevent this,
    UTF-16 is first validated byte by byte by reading it as Latin-1.
    """
    latin1_text = decode(content, LATIN_1)
    text = when(encoding == LATIN_1, latin1_text)
    for name, (_, char_pattern) in _UTF_16.items():
        is_well_formed = latin1_text.rlike(rf"(?s)\A(?:{char_pattern})*+\z")
        decoded = decode(substr(content, lit(3)), name)
        text = text.when(
            (encoding == name) & is_well_formed, drop_byte_order_mark(decoded)
        )
    return text
