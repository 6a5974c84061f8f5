"""Read and restore deliveries, the numbered CSV files that the source drops into a landing directory.

A delivery is a landing directory entry whose name ends in its `file_id`: a file such as `sales_17.csv`,
or a directory such as `file_id=17` whose part files each start with the header. Deliveries are archived as a
table of lines, with the columns `file_id`, `line_no` and `line`.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    first,
    floor,
    format_string,
    greatest,
    inline,
    lit,
    regexp_extract,
    struct,
    when,
)

from deedlake.functions.csv_lines import (
    field_positions,
    is_blank,
    split_fields,
    strip_line_ending,
)
from deedlake.operators.ordered import OrderedGroups, running_sum
from deedlake.operators.skew import all_groups_fit_in_task, lookup_join, max_group_rows
from deedlake.session import shuffle_partitions
from deedlake.sources.csv_files import (
    UnreadableSourceError,
    parse_csv_lines,
    read_with_per_file_headers,
    read_text_lines,
)
from deedlake.sources.storage import Storage, escape_glob
from deedlake.sources.tables import create_local_dataframe
from deedlake.workspace import materialize

# Matches the trailing number in an entry name. A hyphen counts as a minus sign only after an equals sign.
_FILE_ID_PATTERN = r"((?:(?<==)-)?[0-9]+)(?:\.[A-Za-z][A-Za-z0-9]*)*$"


@dataclass(frozen=True)
class Deliveries:
    """A set of deliveries in a landing directory, with entry names keyed by `file_id`."""

    spark: SparkSession
    landing: str
    entries: dict[int, str]

    @classmethod
    def find(cls, spark: SparkSession, landing_dir: str) -> "Deliveries":
        """List a landing directory, skipping hidden entries. Raise if a file ID is missing or duplicated."""
        storage = Storage(spark)
        if not storage.exists(landing_dir):
            raise UnreadableSourceError(f"There is no landing folder at {landing_dir}")
        entries: dict[int, str] = {}
        for name in storage.names(landing_dir):
            if name.startswith(("_", ".")):
                continue
            id_match = re.search(_FILE_ID_PATTERN, name)
            if not id_match or entries.setdefault(int(id_match[1]), name) != name:
                raise ValueError(
                    f"The name of {landing_dir}/{name} does not end in a number of its own."
                )
        return cls(spark, landing_dir.rstrip("/"), entries)

    def only(self, selected_df: DataFrame) -> "Deliveries":
        """Return the subset of deliveries listed in `selected_df`, which has at most one row per delivery."""
        file_ids = sorted(
            row.file_id for row in selected_df.select("file_id").collect()
        )
        return Deliveries(
            self.spark,
            self.landing,
            {file_id: self.entries[file_id] for file_id in file_ids},
        )

    def file_ids(self) -> DataFrame:
        """Return the deliveries' file IDs as a DataFrame."""
        return create_local_dataframe(
            self.spark, [(file_id,) for file_id in self.entries], "file_id bigint"
        )

    def records(self, columns: Sequence[str]) -> DataFrame:
        """Read all records as strings with their `file_id`, resolving columns against each file's header."""
        file_id = self._file_id_of("file").alias("file_id")
        return read_with_per_file_headers(
            self.spark, self._paths, columns, file_id, allow_empty=True
        )

    def lines(self) -> DataFrame:
        """Read all lines, including blank ones, in the archive schema. Large files are read in splits.

        Headers in later part files are dropped if they duplicate the first part's header.
        """
        lines = read_text_lines(self.spark, self._paths).select(
            "file", "position.*", "line"
        )
        # Serial numbers depend on how splits are packed into tasks, so materialize them before use.
        lines = materialize(lines, "lines")
        has_text = ~is_blank(strip_line_ending(col("line"), lit(True)))
        blocks = lines.groupBy("file", "block").agg(
            F.min("serial").alias("first"),
            count("*").alias("n"),
            F.min(when(has_text, struct("serial", "line"))).alias("opening"),
        )
        window = Window.partitionBy("file_id").orderBy("file", "block")
        header = first("opening.line", ignorenulls=True)
        earlier_header = header.over(window.rowsBetween(Window.unboundedPreceding, -1))
        is_file_start = (col("block") == 0) & (col("opening.serial") == col("first"))
        duplicate_header_flag = when(
            is_file_start & (col("opening.line") == earlier_header), 1
        ).otherwise(0)
        blocks = blocks.withColumn("file_id", self._file_id_of("file")).withColumn(
            "repeated", duplicate_header_flag
        )

        first_serial = col("first") + col("repeated")
        n_lines = col("n") - col("repeated")
        offsets = blocks.select(
            *("file", "block", "file_id"),
            first_serial.alias("from_serial"),
            (F.sum(n_lines).over(window) - n_lines + 1 - first_serial).alias("shift"),
            header.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ).alias("header"),
        )
        offsets = offsets.withColumn("is_crlf", col("header").endswith("\r")).drop(
            "header"
        )
        joined_df = lookup_join(lines, offsets, ["file", "block"], "inner").where(
            col("serial") >= col("from_serial")
        )
        line = strip_line_ending(col("line"), col("is_crlf")).alias("line")
        return joined_df.select(
            "file_id", (col("serial") + col("shift")).alias("line_no"), line
        )

    @property
    def _paths(self) -> list[str]:
        return [escape_glob(f"{self.landing}/{name}") for name in self.entries.values()]

    def _file_id_of(self, path_column: str) -> Column:
        depth = Storage(self.spark).depth(self.landing)
        entry_name = regexp_extract(
            path_column, rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/([^/]+)", 1
        )
        return regexp_extract(entry_name, _FILE_ID_PATTERN, 1).cast("bigint")


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return each archived file's first non-blank line as `header_no`, `header_line` and its column `names`."""
    first_line = F.min(struct("line_no", "line"))
    return (
        lines.where(~is_blank(col("line")))
        .groupBy("file_id")
        .agg(
            first_line["line_no"].alias("header_no"),
            first_line["line"].alias("header_line"),
            (count("*") - 1).alias("n_records"),
        )
        .withColumn("names", split_fields(col("header_line")))
    )


def parse_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse archived lines into string columns with their `file_id`, using each file's own header."""
    layouts = extract_headers(lines).select(
        "file_id", "header_no", field_positions(col("names"), columns).alias("_places")
    )
    data_lines = lookup_join(lines, layouts, ["file_id"], "inner").where(
        col("line_no") > col("header_no")
    )
    return parse_csv_lines(data_lines.select("file_id", "line", "_places"), columns)


def restore_deliveries(lines: DataFrame, landing_dir: str) -> None:
    """Restore archived deliveries to a new landing directory, with one `file_id=N` subdirectory each.

    A delivery too large for one task is split into multiple part files.
    """
    if all_groups_fit_in_task(lines, ["file_id"]):
        parts, partition_by = lines, ["file_id"]
    else:
        parts = _split_into_part_files(lines, max_group_rows(lines.sparkSession))
        partition_by = ["file_id", "part"]
    sorted_df = parts.repartition(
        shuffle_partitions(lines.sparkSession), *partition_by
    ).sortWithinPartitions(*partition_by, "line_no")
    sorted_df.select(*partition_by, "line").write.partitionBy(*partition_by).text(
        landing_dir
    )


def _split_into_part_files(lines: DataFrame, lines_per_part: int) -> DataFrame:
    """Split each file into parts of up to `lines_per_part` data lines, repeating the header in each part."""
    joined_df = lookup_join(
        lines,
        extract_headers(lines).select("file_id", "header_no", "header_line"),
        ["file_id"],
    )
    data_line_flag = when(col("line_no") > col("header_no"), 1).otherwise(0)
    numbered = OrderedGroups.of(joined_df, ["file_id"], ["line_no"]).calculate(
        place=running_sum(data_line_flag)
    )
    data_line_index = greatest(col("place") - 1, lit(0))
    current_line = struct("line_no", "line")
    header = struct(col("header_no").alias("line_no"), col("header_line").alias("line"))
    is_part_start = (data_line_index > 0) & (data_line_index % lines_per_part == 0)
    return numbered.result().select(
        "file_id",
        format_string("%09d", floor(data_line_index / lines_per_part)).alias("part"),
        inline(
            when(is_part_start, array(header, current_line)).otherwise(
                array(current_line)
            )
        ),
    )
