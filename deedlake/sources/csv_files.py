"""CSV readers and writers that preserve field values exactly."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    sequence,
    sqrt,
    struct,
    when,
)
from pyspark.sql.types import StructType

from deedlake.functions.csv_lines import (
    field_positions,
    is_blank,
    split_fields,
    strip_line_ending,
)
from deedlake.functions.logic import all_not_null
from deedlake.functions.text import matches
from deedlake.operators.phases import add_optimizer_barrier
from deedlake.operators.skew import LookupTable, max_group_rows
from deedlake.session import batched_listing
from deedlake.workspace import materialize

CSV_COMPRESSION = "spark.deedlake.csvCompression"

# RFC 4180 quoting and microsecond timestamps, with the writer's default whitespace trimming disabled.
_DIALECT = {
    "escape": '"',
    # If this is unset, the parser drops NUL characters adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}

# A line never contains a line feed, so these options make Spark's CSV reader return each line as one raw field.
_WHOLE_LINE_OPTIONS = {"lineSep": "\n", "sep": "\n\n", "quote": "\n", "escape": "\n"}

Paths = str | list[str]


class UnreadableSourceError(RuntimeError):
    """The source is missing or contains no CSV files."""


def overwrite_csv(
    df: DataFrame, path: str, *, header: bool, compressed: bool = False
) -> None:
    """Overwrite a CSV directory. CSV cannot distinguish empty strings from nulls, so both read back as null."""
    compression = _compression_options(df.sparkSession) if compressed else {}
    df.write.mode("overwrite").options(**_DIALECT, **compression).csv(
        path, header=header, lineSep="\n"
    )


def _compression_options(spark: SparkSession) -> dict[str, str | int]:
    """Return compression options. Gzip is not splittable, so files are capped at the per-task row limit."""
    return {
        "compression": spark.conf.get(CSV_COMPRESSION, "gzip"),
        # Higher levels are slower and barely improve the compression ratio.
        "zlib.compress.level": "FOUR",
        "maxRecordsPerFile": max_group_rows(spark),
    }


def read_export(
    spark: SparkSession, path: str, schema: StructType, *, line_breaks: bool = True
) -> DataFrame:
    """Read headerless `overwrite_csv` output with an explicit schema, failing on any malformed record."""
    return _build_csv_reader(spark, line_breaks).csv(
        path, schema, mode="FAILFAST", lineSep="\n"
    )


def read_as_text(
    spark: SparkSession,
    paths: Paths,
    *,
    line_breaks: bool = False,
    line_end: str | None = None,
) -> DataFrame:
    """Read files with a common header as string columns. A mismatched header fails the read.

    If `line_end` is not set, a carriage return is also treated as a line separator.
    """
    return _build_csv_reader(spark, line_breaks).csv(
        paths, header=True, enforceSchema=False, lineSep=line_end
    )


def read_inferred(
    spark: SparkSession, paths: Paths, *, line_breaks: bool = False
) -> DataFrame:
    """Read files with a common header, inferring the schema in an extra pass.

    Intended for exploration. Ingestion should read strings instead: inference drops leading zeros, and one
    dirty value changes the type of a whole column.
    """
    return _build_csv_reader(spark, line_breaks).csv(
        paths, header=True, inferSchema=True, enforceSchema=False
    )


def _build_csv_reader(spark: SparkSession, line_breaks: bool) -> DataFrameReader:
    """Build a CSV reader. Allowing multiline fields makes files unsplittable, so each is read by one task."""
    reader = spark.read.options(**_DIALECT)
    return reader.options(multiLine=True, lineSep="\n") if line_breaks else reader


def read_text_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files recursively, returning each `line` with its `file` and a sortable `position`.

    Lines are split on line feeds only, so lines from a CRLF file keep their trailing carriage return.
    """
    try:
        with batched_listing(spark):
            lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    except AnalysisException as error:
        raise UnreadableSourceError(
            f"Cannot read CSV files at {paths}: {error}"
        ) from error
    position = struct(
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
    )
    return lines.select(
        col("_metadata.file_path").alias("file"),
        position.alias("position"),
        col("value").alias("line"),
    )


def read_with_per_file_headers(
    spark: SparkSession,
    paths: Paths,
    columns: Sequence[str],
    *per_file_columns: Column,
    allow_empty: bool = False,
) -> DataFrame:
    """Read files with differing headers, resolving `columns` by name in each file.

    Spark's reader applies one file's header to all files. Instead, a lightweight first pass finds each file's
    header, and a second pass parses the lines, split by split, and maps fields to columns. Missing and empty
    fields become null, unknown and extra fields are ignored, and a duplicate name resolves to its first
    occurrence. Carriage returns are preserved, except at line ends in a file whose first line ends with one.
    `per_file_columns` are additional columns, evaluated once per file from the path in the `file` column.
    """
    scan_df = materialize(
        _scan_headers_and_skipped_lines(read_text_lines(spark, paths)), "notable-lines"
    )
    layouts = LookupTable.of(_resolve_file_layouts(scan_df, columns), ["file"])
    if not allow_empty and layouts.table.isEmpty():
        raise UnreadableSourceError(f"There is no CSV file with a header at {paths}")

    lines = _read_data_lines(spark, paths).unionByName(_restore_skipped_lines(scan_df))
    file_lookup = layouts.only("_places", "_is_crlf", *per_file_columns)
    # A file that arrives between the two passes has no layout yet, so it is skipped until the next read.
    lines = file_lookup.attach(lines, "inner").withColumn(
        "line", strip_line_ending(col("line"), col("_is_crlf"))
    )
    return parse_csv_lines(lines.drop("file", "_is_crlf"), columns)


def parse_csv_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each non-blank `line` into `columns` using the positions in `_places`, then append the other columns."""
    split_df = add_optimizer_barrier(
        lines.where(~is_blank(col("line"))).withColumn(
            "line", split_fields(col("line"))
        )
    )
    fields = [
        nullif(get("line", col("_places")[index] - 1), lit("")).alias(name)
        for index, name in enumerate(columns)
    ]
    return add_optimizer_barrier(
        split_df.select(*fields, *lines.drop("line", "_places").columns)
    )


def _scan_headers_and_skipped_lines(lines: DataFrame) -> DataFrame:
    """Find each file's `first` line with visible text and the distinct lines Spark skips (`passed_over`).

    Spark's CSV reader treats a line of tabs or other control characters as blank. We keep it as a one-field record.
    """
    line = col("line")
    is_skipped = (F.ascii(line) <= ord(" ")) & matches(line, r"[\x00- ]*")
    return (
        lines.where(~is_blank(line) & ((col("position.block") == 0) | is_skipped))
        .groupBy("file", when(is_skipped, line).alias("passed_over"))
        .agg(
            F.min(struct("position", "line")).alias("first"), count("*").alias("copies")
        )
    )


def _resolve_file_layouts(scan_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the positions of `columns` (`_places`) and a CRLF flag for each file that has a header."""
    first_line = col("first.line")
    is_crlf = col("first.line").endswith("\r")
    header = strip_line_ending(first_line, is_crlf)
    headers_df = (
        scan_df.where(~is_blank(header))
        .groupBy("file")
        .agg(F.min("first").alias("first"))
    )
    positions = field_positions(split_fields(header), columns)
    return headers_df.select(
        "file", positions.alias("_places"), is_crlf.alias("_is_crlf")
    )


def _read_data_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    reader = spark.read.schema("line string").options(**_WHOLE_LINE_OPTIONS)
    with batched_listing(spark):
        lines = reader.csv(paths, header=True, recursiveFileLookup=True)
    return lines.select(col("_metadata.file_path").alias("file"), "line")


def _restore_skipped_lines(scan_df: DataFrame) -> DataFrame:
    """Return one row per occurrence of each skipped line, exploding in two steps to avoid large arrays."""
    copies, start = col("copies"), col("start")
    step = ceil(sqrt(copies))
    chunks = scan_df.where(all_not_null("passed_over")).withColumn(
        "start", explode(sequence(lit(0), copies - 1, step))
    )
    exploded_df = chunks.withColumn(
        "copy", explode(sequence(start, least(start + step, copies) - 1))
    )
    return exploded_df.select("file", col("passed_over").alias("line"))
