"""Validate and read third-party CSV files, using each file's own header.

Spark's CSV reader is unsuitable here: it applies one header to all files, infers a single line
ending per file, silently accepts malformed quotes and encodings, and reads each file in a single
task in multiline mode. This module works from a DataFrame of byte ranges (splits) instead, so
large files are validated and read in parallel, and records are numbered without a shuffle.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    array_size,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    get,
    isnull,
    lag,
    last,
    lead,
    lit,
    map_from_arrays,
    posexplode,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from findling.functions.csv_cells import (
    is_decimal,
    is_integer,
    null_if_missing,
    parse_cell,
)
from findling.operators.positions import with_positions
from findling.runtime import materialize, parallelism
from findling.sources import csv_pieces

REQUIRED_COLUMNS = ("title", "subtitle")
SPLIT_BYTES = 8 << 20
_SPLITS_PER_TASK = 16


class CsvFiles:
    """A set of validated CSV files. The constructor scans each file once.

    ``files`` has one row per file with its ``path`` and ``n_bytes``; any other columns, such as
    the url, are passed through to the results. Files are UTF-8, with or without a byte order mark.
    Records end with LF, CRLF or CR, blank lines are skipped, and whitespace is preserved.
    """

    def __init__(
        self,
        files: DataFrame,
        required: Sequence[str] = REQUIRED_COLUMNS,
        piece_bytes: int = SPLIT_BYTES,
    ):
        total_bytes, max_bytes = files.selectExpr(
            "coalesce(sum(n_bytes), 0)", "coalesce(max(n_bytes), 0)"
        ).first()
        self._labels = [column for column in files.columns if column != "n_bytes"]
        self._n_tasks = max(
            parallelism(files.sparkSession),
            math.ceil(total_bytes / SPLIT_BYTES / _SPLITS_PER_TASK),
        )
        splits = files.where(f"n_bytes <= {piece_bytes}").selectExpr(
            *self._labels, "0L AS start", "n_bytes AS stop"
        )
        if max_bytes > piece_bytes:
            splits = splits.unionByName(
                self._cut_between_records(
                    files.where(f"n_bytes > {piece_bytes}"), piece_bytes
                )
            )
        self._pieces = materialize(self._check(splits, required))

    def report(self) -> DataFrame:
        """Return one row per file with its ``header``, ``n_lines``, ``n_records`` and rejection ``reason``, if any.

        The reason is the first of bad_encoding, open_quote, missing_column and long_record that applies.
        """
        return self._pieces.where("start = 0").select(
            *self._labels, "reason", "header", "n_lines", "n_records"
        )

    def unusable(self) -> DataFrame:
        """Return the :meth:`report` rows for files that failed validation."""
        return self.report().where("reason IS NOT NULL")

    def records(self, number_by: Sequence[str] = ()) -> DataFrame:
        """Return one row per record of the valid files: zero-based ``record_no``, ``cells`` and the file's ``header``.

        If given, ``number_by`` must uniquely identify a file; ``position`` then numbers all records in that order.
        """
        splits = self._pieces.where("reason IS NULL AND n_own_records > 0")
        numbering_exprs = ["first_record_no + pos AS record_no"]
        if number_by:
            splits = with_positions(
                splits, [*number_by, "start"], "first_position", weight="n_own_records"
            )
            numbering_exprs.append("first_position + pos AS position")
        schema = StructType(
            [*splits.schema, *StructType.fromDDL("records array<array<string>>")]
        )
        return (
            self._share_out(splits)
            .mapInArrow(_read_splits, schema)
            .select("*", posexplode("records").alias("pos", "cells"))
            .selectExpr(*self._labels, *numbering_exprs, "header", "cells")
        )

    def read(self, schema: str) -> DataFrame:
        """Like :meth:`records`, but parse the cells into the columns of ``schema``. Unparsable cells become null."""
        fields = StructType.fromDDL(schema)
        typed_columns = (
            parse_cell(cell(field.name), field.dataType).alias(field.name)
            for field in fields
        )
        return self.records().select(*self._labels, "record_no", *typed_columns)

    def column_types(self) -> DataFrame:
        """Return one row per column of each valid file, with an ``inferred_type`` based on all of its values.

        Integer columns with no missing values are integer, other numeric columns and all-null columns
        are float, and everything else, including any column of a file without records, is string.
        """
        value = col("value")
        type_counts = (
            self.records()
            .select("path", posexplode("cells").alias("column_no", "value"))
            .withColumn("value", null_if_missing(value))
            .groupBy("path", "column_no")
            .agg(
                count(value).alias("n_present"),
                count_if(is_integer(value)).alias("n_integers"),
                count_if(is_decimal(value)).alias("n_decimals"),
            )
        )
        columns = (
            self.report()
            .where("reason IS NULL")
            .select("*", posexplode("header").alias("column_no", "name"))
        )
        return columns.join(type_counts, ["path", "column_no"], "left").selectExpr(
            *self._labels,
            "column_no",
            "name AS column_name",
            """CASE WHEN n_records = 0 THEN 'string'
                    WHEN n_integers = n_records THEN 'integer'
                    WHEN n_decimals <=> n_present THEN 'float'
                    ELSE 'string' END AS inferred_type""",
            "n_records - coalesce(n_present, 0) AS n_missing",
        )

    def _cut_between_records(self, files: DataFrame, piece_bytes: int) -> DataFrame:
        """Return splits of about ``piece_bytes`` aligned to record boundaries (based on Ge et al., SIGMOD 2019).

        A block's final quote state is either independent of its initial state, or is that state,
        possibly flipped. The state after a block is therefore the parity of the flips since the
        last independent block, which is computed from two running aggregates.

        A file with an unclosed quote is invalid, and its entire remainder may be one cell. It is split
        at line boundaries instead, which is enough to count lines and validate the encoding.
        """
        blocks = files.selectExpr(
            "*", f"explode(sequence(0L, n_bytes - 1, {piece_bytes}L)) AS start"
        )
        blocks = self._share_out(
            blocks.selectExpr("*", f"least(start + {piece_bytes}, n_bytes) AS stop")
        )
        file_window = Window.partitionBy("path").orderBy("start")
        full_file_window = file_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        flip = expr("int(ends_open_if_closed)")
        is_state_known = expr("ends_open_if_closed = ends_open_if_open OR start = 0")
        return (
            blocks.withColumn(
                "states",
                _inspect_splits(csv_pieces.quote_states, csv_pieces.QUOTE_STATES_TYPE),
            )
            .select("*", "states.*")
            .withColumn("flips", F.sum(flip).over(file_window))
            .withColumn(
                "flips_undone",
                F.max(when(is_state_known, col("flips") - flip)).over(file_window),
            )
            .withColumn("ends_open", expr("(flips - flips_undone) % 2 = 1"))
            .withColumn("starts_open", lag("ends_open", 1, False).over(file_window))
            .withColumn("never_closes", last("ends_open").over(full_file_window))
            .withColumn(
                "first_record",
                expr(
                    "IF(starts_open AND NOT never_closes, start_if_open, start_if_closed)"
                ),
            )
            .where("first_record IS NOT NULL")
            .withColumn(
                "stop", coalesce(lead("first_record").over(file_window), "n_bytes")
            )
            .selectExpr(*self._labels, "first_record AS start", "stop")
        )

    def _check(self, splits: DataFrame, required: Sequence[str]) -> DataFrame:
        """Annotate each split with its file's validation result and its own record offset and count."""
        file_window = Window.partitionBy("path").orderBy("start")
        full_file_window = file_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        has_missing_column = array_size(array_except(lit(list(required)), "header")) > 0
        reason = (
            when(bool_or("own.bad_encoding").over(full_file_window), "bad_encoding")
            .when(bool_or("own.open_quote").over(full_file_window), "open_quote")
            .when(isnull("header") | has_missing_column, "missing_column")
            .when(
                F.max("own.widest").over(full_file_window) > array_size("header"),
                "long_record",
            )
        )
        return (
            self._share_out(splits)
            .withColumn(
                "own",
                _inspect_splits(csv_pieces.summarise, csv_pieces.SPLIT_SUMMARY_TYPE),
            )
            .withColumns(
                {
                    "header": first("own.first_row", ignorenulls=True).over(
                        full_file_window
                    ),
                    "n_lines": F.sum("own.n_lines").over(full_file_window),
                    "n_rows": F.sum("own.n_rows").over(full_file_window),
                    "rows_before": F.sum("own.n_rows").over(file_window)
                    - col("own.n_rows"),
                }
            )
            .withColumn("reason", reason)
            .selectExpr(
                *splits.columns,
                "reason",
                "header",
                "n_lines",
                "IF(reason IS NULL, n_rows - 1, NULL) AS n_records",
                "greatest(rows_before - 1, 0) AS first_record_no",
                "own.n_rows - int(rows_before = 0) AS n_own_records",
            )
        )

    def _share_out(self, splits: DataFrame) -> DataFrame:
        """Repartition splits with a partition count based on total file size rather than row count."""
        return splits.repartition(self._n_tasks, "path", "start")


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return the ``path`` and ``n_bytes`` of the non-empty files under the given paths or glob patterns."""
    return (
        spark.read.format("binaryFile")
        .load(list(paths))
        .selectExpr("path", "length AS n_bytes")
    )


def select_landed_files(sources: DataFrame, *label_cols: str) -> DataFrame:
    """Select the sources that have a landed file, in the input format of :class:`CsvFiles`."""
    return sources.where("path IS NOT NULL").select(*label_cols, "path", "n_bytes")


def cell(name: Column | str) -> Column:
    """Return the cell in the first column called ``name``, or null if the value or column is missing."""
    return null_if_missing(
        get("cells", (array_position("header", name) - 1).cast("int"))
    )


def cells_by_column_name() -> Column:
    """Return a map from each of the file's column names to the record's cell."""
    column_names = array_distinct("header")
    return map_from_arrays(column_names, transform(column_names, cell))


def _inspect_splits(
    inspect_fn: Callable[[str, int, int], dict], result_type: pa.StructType
) -> Column:
    @arrow_udf(from_arrow_type(result_type))
    def inspect_batch(paths: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    inspect_fn, paths.to_pylist(), starts.to_pylist(), stops.to_pylist()
                )
            ),
            result_type,
        )

    return inspect_batch("path", "start", "stop")


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append each split's records as a column, yielding batches of about ``SPLIT_BYTES`` of input."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            batch["stop"].to_numpy() - batch["start"].to_numpy()
        )
        _, offsets, counts = np.unique(
            cumulative_bytes // SPLIT_BYTES, return_index=True, return_counts=True
        )
        for splits in map(batch.slice, offsets, counts):
            records = [
                csv_pieces.read_rows(split["path"], split["start"], split["stop"])[
                    -split["n_own_records"] :
                ]
                for split in splits.select(
                    ["path", "start", "stop", "n_own_records"]
                ).to_pylist()
            ]
            yield splits.append_column(
                "records", pa.array(records, pa.list_(pa.list_(pa.string())))
            )
