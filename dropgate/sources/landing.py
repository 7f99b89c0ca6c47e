"""Read files from storage as rows of ``object_key``, ``modified_at`` and ``body``.

``read_objects`` and ``read_landing_zone`` return one row per file with its full contents, like a
stored files table, and ``stream_files`` streams files as they arrive. The latter two read regular
files with Spark's built-in file source. Batch jobs use ``Pieces`` instead, which are built from a
single listing and split large files to limit memory use.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    decode,
    explode,
    is_valid_utf8,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    nullif,
    octet_length,
    regexp_instr,
    replace,
    sequence,
    substr,
    url_decode,
    when,
)

from dropgate.functions import csv_text
from dropgate.functions.keys import INPUT_PREFIX, folder_name, input_folder, is_csv
from dropgate.functions.text import BYTE_ORDER_MARK
from dropgate.sources.folders import read_parquet_folders
from dropgate.sources.hadoop import (
    filter_existing_paths,
    exists,
    qualify_path,
    verbatim,
)
from dropgate.sources.objects import (
    LISTING_SCHEMA,
    MAX_NAME_BYTES,
    list_objects,
    read_ranges,
)
from dropgate.sources.scratch import materialize

# A task holds about ten copies of a piece in memory while decoding and splitting it.
PIECE_BYTES = 8 * 2**20

_LINE_SEARCH_BYTES = 2**16
_FILE_COLUMNS = ("object_key", "modified_at", "size_bytes")
_OBJECT_COLUMNS = ("object_key", "modified_at", "body")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Spark's file sources skip these names, and Hadoop can't open a name with a colon.
_SPARK_IGNORED_PATH_PATTERN = r"/[_./]|\._COPYING_(/|\z)|:"


@dataclass(frozen=True)
class Pieces:
    """File contents ready for record parsing, wrapped because a row may be only part of a file.

    A large CSV file spans several ``rows``. Each is split at record boundaries and starts with the
    file's header, so it parses like a small file; ``repeats_header`` flags all but the first. A
    large file that is certain to be rejected carries only enough data to fail validation: an empty
    body if it lacks the CSV extension, or one invalid chunk if it isn't UTF-8.
    """

    rows: DataFrame
    is_cut: bool

    @classmethod
    def of(cls, files: "DataFrame | Pieces") -> "Pieces":
        return files if isinstance(files, Pieces) else cls(files, is_cut=False)


def get_landing_prefixes(*days: date) -> list[str]:
    """Return the drop folder prefixes for ``days``, or the landing zone prefix if none are given."""
    return [input_folder(day) for day in days] or [INPUT_PREFIX]


def list_landing_zone(spark: SparkSession, root: str, *days: date) -> DataFrame:
    """List key, modification time and size of files in ``<root>/input``, optionally by ``days``."""
    return list_objects(spark, root, *get_landing_prefixes(*days))


def read_landing_zone(spark: SparkSession, root: str, *days: date) -> DataFrame:
    """Read the contents of the files in ``list_landing_zone``. Fails on any file over 2 GB.

    Spark's file source only opens files whose contents are used, but it keeps the listing on the
    driver and starts a task for every few dozen files. For large file counts, use ``read_objects``.
    """
    prefixes = get_landing_prefixes(*days)
    folders = filter_existing_paths(
        spark, [f"{root}/{prefix}" for prefix in set(prefixes)]
    )
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    regular_df = _filter_regular_files(reader.load(list(map(verbatim, folders))), root)
    skipped_df = list_objects(spark, root, *prefixes).filter(
        _is_skipped_by_file_source()
    )
    return regular_df.unionByName(_read_whole_files(skipped_df, root))


def read_objects(spark: SparkSession, root: str, *prefixes: str) -> DataFrame:
    """Read every file under ``prefixes`` in full. Fails on any file over 2 GB.

    Files are listed eagerly, so every step of a run sees the same snapshot even as more arrive.
    The listing is distributed across tasks, and the task count doesn't grow with the file count.
    """
    return _read_whole_files(list_objects(spark, root, *prefixes), root)


def read_pieces(spark: SparkSession, root: str, *prefixes: str) -> Pieces:
    """Read files of any size under ``prefixes`` as pieces for record parsing."""
    return read_listed(list_objects(spark, root, *prefixes), root)


def read_listed(files: DataFrame, root: str) -> Pieces:
    """Read exactly the files in a materialized listing as pieces for record parsing."""
    is_large = col("size_bytes") > PIECE_BYTES
    needs_split = is_large & is_csv(col("object_key"))
    read_size = when(is_large, 0).otherwise(col("size_bytes"))
    unsplit_df = _read_whole_files(
        files.filter(~needs_split).withColumn("size_bytes", read_size), root
    )
    large_csv_df = files.filter(needs_split)
    if large_csv_df.isEmpty():
        return Pieces(unsplit_df, is_cut=False)

    ranges_df = materialize(
        _split_at_record_boundaries(_scan_chunks(large_csv_df, root)), "pieces"
    )
    body = concat(coalesce("header", lit(b"")), "body")
    pieces_df = read_ranges(ranges_df, root).withColumn("body", body)
    flagged_df = pieces_df.select(
        *_OBJECT_COLUMNS, isnotnull("header").alias("repeats_header")
    )
    return Pieces(
        unsplit_df.withColumn("repeats_header", lit(False)).unionByName(flagged_df),
        is_cut=True,
    )


def stream_files(spark: SparkSession, root: str, *days: date) -> DataFrame:
    """Stream regular files from all date folders, or those of ``days``, with Spark's file source.

    Each file is emitted once regardless of age. Overwriting an existing key doesn't emit it again.
    """
    folder_glob = "{" + ",".join(map(folder_name, days)) + "}" if days else "[0-9]*"
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files = reader.options(recursiveFileLookup="true", maxFileAge="100000d").load(
        f"{verbatim(root)}/{INPUT_PREFIX}{folder_glob}"
    )
    return _filter_regular_files(files, root, max_bytes=PIECE_BYTES)


def stream_skipped_files(spark: SparkSession, root: str, *days: date) -> DataFrame:
    """Stream the hidden, empty and large files ``stream_files`` skips, as ``read_listed`` input.

    The folders are listed at call time, and only the skipped files are recorded in a log.
    """
    log_path = f"{root}/overlooked"
    listing_df = list_landing_zone(spark, root, *days)
    skipped_df = listing_df.filter(
        _is_skipped_by_file_source() | (col("size_bytes") > PIECE_BYTES)
    )
    new_df = skipped_df.join(
        read_parquet_folders(spark, log_path, LISTING_SCHEMA), "object_key", "left_anti"
    )
    if not exists(spark, log_path) or not new_df.isEmpty():
        new_df.hint("rebalance").write.mode("append").parquet(log_path)
    return spark.readStream.schema(LISTING_SCHEMA).parquet(verbatim(log_path))


def _is_skipped_by_file_source() -> Column:
    return (col("size_bytes") == 0) | _has_unsupported_name(col("object_key"))


def _has_unsupported_name(key: Column) -> Column:
    latin1_key = decode(key.cast("binary"), "ISO-8859-1")
    return latin1_key.rlike(
        f"{_SPARK_IGNORED_PATH_PATTERN}|/[^/]{{{MAX_NAME_BYTES + 1}}}"
    )


def _filter_regular_files(
    files: DataFrame, root: str, max_bytes: int | None = None
) -> DataFrame:
    """Exclude files matching ``_is_skipped_by_file_source``. ``_metadata`` filters open no files."""
    prefix_length = len(qualify_path(files.sparkSession, root).rstrip("/")) + 1
    # Unlike ``path``, ``_metadata.file_path`` is percent-encoded, but plus signs are not escaped.
    decoded_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    size = col("_metadata.file_size")
    is_regular = (size > 0) & ~_has_unsupported_name(
        substr(decoded_path, lit(prefix_length + 1))
    )
    return files.filter(
        is_regular & (size <= max_bytes) if max_bytes else is_regular
    ).select(
        substr("path", lit(prefix_length + 1)).alias("object_key"),
        col("modificationTime").alias("modified_at"),
        col("content").alias("body"),
    )


def _read_whole_files(files: DataFrame, root: str) -> DataFrame:
    ranges_df = files.withColumns(
        {"start": lit(0).cast("bigint"), "end": col("size_bytes")}
    )
    return read_ranges(ranges_df, root).select(*_OBJECT_COLUMNS)


def _file_window() -> WindowSpec:
    """Return a per-file window. It holds one small row per piece: 131,072 for a 1 TiB file."""
    return Window.partitionBy("object_key").orderBy("start")


def _add_range_ends(ranges_df: DataFrame) -> DataFrame:
    in_bounds_df = ranges_df.filter(col("start") < col("size_bytes"))
    return in_bounds_df.withColumn(
        "end", coalesce(lead("start").over(_file_window()), "size_bytes")
    )


def _find_line_starts(offsets_df: DataFrame, root: str, search_bytes: int) -> DataFrame:
    """Add ``line_start``: the first line start within ``search_bytes`` after ``start``, or null."""
    start = col("start")
    ranges_df = offsets_df.select(
        *_FILE_COLUMNS, start, least(start + search_bytes, "size_bytes").alias("end")
    )
    line_end = regexp_instr(decode("body", "ISO-8859-1"), lit(r"\n|\r(?=[^\n])"))
    line_start = when(start == 0, start).otherwise(start + nullif(line_end, lit(0)))
    starts_df = read_ranges(ranges_df, root).select(
        *_FILE_COLUMNS, start, line_start.alias("line_start")
    )
    return materialize(starts_df, "line-starts")


def _scan_chunks(files: DataFrame, root: str) -> DataFrame:
    """Split files at line boundaries and scan each chunk for both possible initial quote states."""
    start = col("start")
    offsets = sequence(lit(0), col("size_bytes") - 1, lit(PIECE_BYTES))
    offsets_df = files.withColumn("start", explode(offsets))
    first_pass_df = _find_line_starts(
        offsets_df, root, min(_LINE_SEARCH_BYTES, PIECE_BYTES)
    )
    fallback_df = _find_line_starts(
        first_pass_df.filter("line_start IS NULL"), root, PIECE_BYTES + 1
    )
    starts_df = first_pass_df.unionByName(fallback_df).select(
        *_FILE_COLUMNS, col("line_start").alias("start")
    )

    raw_text = col("body").cast("string")
    text = when(start == 0, csv_text.drop_byte_order_mark(raw_text)).otherwise(raw_text)
    chunks_df = read_ranges(_add_range_ends(starts_df.distinct()), root).withColumn(
        "text", text
    )
    quoted_text = concat(lit('"'), "text")
    chunk_metadata_df = chunks_df.select(
        *_FILE_COLUMNS,
        "start",
        "end",
        is_valid_utf8(raw_text).alias("is_utf8"),
        when(start == 0, csv_text.through_first_record(col("text"))).alias("header"),
        csv_text.ends_in_quotes(col("text")).alias("opens_quotes"),
        csv_text.ends_in_quotes(quoted_text).alias("stays_in_quotes"),
        (octet_length(csv_text.through_first_record(quoted_text)) - 1).alias(
            "quoted_rest"
        ),
    )
    return materialize(chunk_metadata_df, "chunks")


def _ends_in_quotes() -> Column:
    """Return whether a chunk ends inside a quoted field, given the preceding chunks.

    A chunk either preserves the incoming quote state, toggles it, or resets it to a fixed value.
    The result is the state after the most recent reset, with all later toggles applied.
    """
    opens_quotes = col("opens_quotes")
    stays_quoted = col("stays_in_quotes")
    is_toggled = count_if(opens_quotes & ~stays_quoted).over(_file_window()) % 2 == 1
    base_state = last(
        when(opens_quotes == stays_quoted, opens_quotes != is_toggled), True
    ).over(_file_window())
    return coalesce(base_state, lit(False)) != is_toggled


def _split_at_record_boundaries(chunks_df: DataFrame) -> DataFrame:
    """Return the byte range of each piece, with the ``header`` to prepend to all but the first.

    A file that isn't valid UTF-8 can't be parsed, so only its first invalid chunk is returned.
    """
    start = col("start")
    whole_file_window = Window.partitionBy("object_key")
    chunks_df = chunks_df.withColumns(
        {
            "first_bad": F.min(when(~col("is_utf8"), start)).over(whole_file_window),
            "header": F.max("header").over(whole_file_window),
            "ends_in_quotes": _ends_in_quotes(),
        }
    )
    starts_in_quotes = lag("ends_in_quotes", default=False).over(_file_window())
    record_start = when(~starts_in_quotes, start).otherwise(start + col("quoted_rest"))
    is_splittable = isnull("first_bad") & (isnotnull("header") | (start == 0))
    boundaries_df = chunks_df.filter(is_splittable).withColumn("start", record_start)
    header = when(start > 0, concat(lit(BYTE_ORDER_MARK), "header")).cast("binary")
    pieces_df = _add_range_ends(
        boundaries_df.select(*_FILE_COLUMNS, "start", header.alias("header")).distinct()
    )
    invalid_df = chunks_df.filter(start == col("first_bad")).select(
        *_FILE_COLUMNS, "start", "end"
    )
    return pieces_df.unionByName(invalid_df, allowMissingColumns=True)
