"""Test the CSV parsing expressions against Python's csv module."""

import csv
import io
from itertools import product

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, flatten, transform

from dropgate.functions import csv_text
from tests.support.awkward import BOM
from tests.support.tables import make_dataframe

fields = st.text('ab ,"\n\r\\é🌿', max_size=6)
tables = st.lists(st.lists(fields, max_size=4), max_size=8)


def parse(spark, texts, records_per_block=3):
    """Parse each text into a list of records, splitting it into blocks first as ingestion does."""

    def parse_block(block):
        return transform(
            csv_text.split_csv_records(block, keep_empty=True), csv_text.split_fields
        )

    blocks = csv_text.split_blocks(col("text"), records_per_block)
    df = make_dataframe(spark, "id int, text string", enumerate(texts))
    parsed_df = df.select("id", flatten(transform(blocks, parse_block)))
    return [records for _, records in sorted(parsed_df.collect())]


def parse_with_csv_module(text):
    return list(csv.reader(io.StringIO(text, newline="")))


@given(st.lists(tables, min_size=20), st.sampled_from(["\n", "\r\n"]), st.booleans())
def test_csv_records_round_trip(spark, input_tables, line_end, quote_all):
    texts = []
    for records in input_tables:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end, quoting=int(quote_all)).writerows(
            records
        )
        texts.append(buffer.getvalue())
    assert parse(spark, texts) == input_tables


@given(st.lists(st.text('a,"\n\r ', max_size=14), min_size=200))
def test_parsing_arbitrary_text_matches_csv_module(spark, texts):
    assert parse(spark, texts) == [parse_with_csv_module(text) for text in texts]


def test_utf8_decoding_matches_python(spark):
    boundary_bytes = bytes.fromhex(
        "00 41 7f 80 8f 90 9f a0 bb bf c0 c1 c2 df e0 ed ef f0 f4 f5 ff"
    )
    bodies = [
        bytes(sequence)
        for length in range(5)
        for sequence in product(boundary_bytes, repeat=length)
    ]

    def decode_with_python(body):
        try:
            return body.decode().removeprefix(BOM)
        except UnicodeDecodeError:
            return None

    df = make_dataframe(spark, "body binary", [(body,) for body in bodies])
    actual = df.select(
        "body", csv_text.decode_utf8(col("body")).alias("text")
    ).toArrow()
    assert actual["text"].to_pylist() == list(
        map(decode_with_python, actual["body"].to_pylist())
    )


def test_parses_very_large_fields_and_records(spark):
    long_field = "x,\n" * 400_000
    many_quotes = '"' * 400_000
    wide_record = ",".join(["a"] * 100_000)
    text = f'"{long_field}","{many_quotes * 2}"\n{wide_record}\n'
    assert parse(spark, [text]) == [[[long_field, many_quotes], ["a"] * 100_000]]


def test_separates_header_from_data_records(spark):
    texts = ['\r\n\n"a\nb",c\r\n\n1\n2', "a\n", "", "\n"]
    text = col("text")
    actual_df = make_dataframe(
        spark, "text string", [(text,) for text in texts]
    ).select(
        csv_text.record_at(text, 0),
        csv_text.skip_header(text),
        csv_text.count_data_records(text),
        csv_text.has_records(text, 2),
    )
    assert actual_df.collect() == [
        ("", "\n1\n2", 2, True),
        ("a", "", 0, False),
        ("", "", 0, False),
        ("", "", 0, False),
    ]
