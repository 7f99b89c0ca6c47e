"""Regex-based expressions that split a column of CSV text into records and fields.

Spark's CSV reader requires a fixed column count and applies one header to all files, so it cannot
report actual field counts or detect files with reordered columns. These expressions support both.

CSV dialect: records end at LF, CRLF, a lone CR or the end of input. A field that starts with a
double quote extends to its closing quote or the end of input, and quotes inside it are escaped by
doubling. Other quotes and all backslashes are literal. Whitespace is not trimmed.

All quantifiers are possessive, which keeps matching linear and avoids stack overflows on large
fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    is_valid_utf8,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring_index,
    transform,
    when,
)

from dropgate.functions.text import BYTE_ORDER_MARK

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\r\n]*+'
_FIELDS = rf"{_FIELD}(?:,{_FIELD})*+"
_RECORD_END = r"(?:\r\n?+|\n|\z)"
_RECORD = rf"(?!\z){_FIELDS}{_RECORD_END}"

# A record known to be complete even in partial input: it has closed quotes and a line terminator.
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\r\n]*+'
_CLOSED_RECORD = rf"{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+(?:\r\n?+|\n)"


def drop_byte_order_mark(text: Column) -> Column:
    return substr(text, when(text.startswith(BYTE_ORDER_MARK), 2).otherwise(1))


def decode_utf8(content: Column) -> Column:
    """Decode UTF-8 bytes and strip any leading byte-order mark. Return null if malformed."""
    text = content.cast("string")
    return when(is_valid_utf8(text), drop_byte_order_mark(text))


def has_records(text: Column, min_count: int) -> Column:
    """Check whether the text contains at least ``min_count`` records, including empty lines."""
    return text.rlike(rf"\A(?:{_RECORD}){{{min_count}}}+")


def record_at(text: Column, index: int) -> Column:
    """Return the record at a zero-based index (counting empty lines), or an empty string."""
    return regexp_extract(text, rf"\A(?:{_RECORD}){{{index}}}+({_FIELDS})", 1)


def skip_empty_lines(text: Column) -> Column:
    return regexp_replace(text, r"\A[\r\n]++", "")


def skip_header(text: Column) -> Column:
    """Return the text after the first non-empty record."""
    return regexp_replace(text, rf"\A[\r\n]*+{_FIELDS}{_RECORD_END}", "")


def through_first_record(text: Column) -> Column:
    """Return the text through the first non-empty record's line terminator, or null if absent."""
    return nullif(regexp_extract(text, rf"\A[\r\n]*+{_CLOSED_RECORD}", 0), lit(""))


def ends_in_quotes(text: Column) -> Column:
    """Check whether newline-terminated text ends inside a quoted field."""
    return ~text.rlike(rf"\A(?:{_CLOSED_RECORD})*+\z")


def split_blocks(text: Column, max_records: int) -> Column:
    """Split the text at record boundaries into blocks of at most ``max_records`` records."""
    return regexp_extract_all(text, lit(rf"(?:{_RECORD}){{1,{max_records}}}+"), 0)


def split_csv_records(text: Column, keep_empty: bool = False) -> Column:
    """Split the text into records without their line terminators."""
    lookahead = r"(?!\z)" if keep_empty else r"(?![\r\n]|\z)"
    return regexp_extract_all(text, lit(rf"{lookahead}({_FIELDS}){_RECORD_END}"), 1)


def count_data_records(text: Column) -> Column:
    """Count the non-empty records after the header by reducing each to a single character."""
    records = skip_empty_lines(skip_header(text))
    return length(regexp_replace(records, rf"{_RECORD}[\r\n]*+", ".")).cast("bigint")


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. An empty line yields an empty array."""
    comma_prefixed = when(record == "", record).otherwise(concat(lit(","), record))
    return transform(
        regexp_extract_all(comma_prefixed, lit(f",({_FIELD})"), 1), _unquote
    )


def _unquote(field: Column) -> Column:
    """Unquote and unescape a field, preserving any text after the closing quote."""
    inner, suffix = (
        regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT})"?+(.*)', i) for i in (1, 2)
    )
    unescaped = concat(replace(inner, lit('""'), lit('"')), suffix)
    between_quotes = substring_index(substr(field, lit(2)), '"', 1)
    is_plain = octet_length(between_quotes) + 2 == octet_length(field)
    return (
        when(~field.startswith('"'), field)
        .when(is_plain, between_quotes)
        .otherwise(unescaped)
    )
