"""Stage source files with one typed column per CSV header name."""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from findling.errors import FindlingError
from findling.functions.csv_cells import is_decimal, is_integer
from findling.sources.csv_files import CsvFiles, cells_by_column_name
from findling.sources.staging import stage_records

MAX_COLUMNS = 2000

# Map inferred types to Spark SQL types.
SQL_TYPES = {"integer": "bigint", "float": "double", "string": "string"}


class SourceColumn(NamedTuple):
    """A source column's header ``name``, inferred ``type`` and staged column name (``stored_as``).

    Headers may be empty, differ only in case or collide with ``id``, so they cannot be used directly as column names.
    """

    name: str
    type: str
    stored_as: str


def infer_columns(
    files: CsvFiles, max_columns: int = MAX_COLUMNS
) -> list[SourceColumn]:
    """Infer the schema of the usable, non-empty files, using every record of the files containing each column.

    Whole-number columns without nulls are integer, or string if a value overflows 64 bits. Other numeric and all-null
    columns are float, and the rest are string. Raises ``FindlingError`` if there are more than ``max_columns`` columns.
    """
    value = col("value")
    all_integers = count_if(is_integer(value)) == count("*")
    type_expr = (
        when(all_integers & (count(value.try_cast("long")) == count("*")), "integer")
        .when(~all_integers & (count_if(is_decimal(value)) == count(value)), "float")
        .otherwise("string")
    )
    cells_df = files.records().select(
        explode(cells_by_column_name()).alias("name", "value")
    )
    column_types = sorted(
        cells_df.groupBy("name").agg(type_expr).limit(max_columns + 1).collect()
    )
    if len(column_types) > max_columns:
        raise FindlingError(
            f"the source files have more than {max_columns} different columns"
        )

    columns: dict[str, SourceColumn] = {}
    for name, inferred_type in column_types:
        stored_as = "source_" + re.sub("[^a-z0-9]+", "_", name.lower())
        while stored_as in columns:
            stored_as += f"_{len(columns)}"
        columns[stored_as] = SourceColumn(name, inferred_type, stored_as)
    return list(columns.values())


def stage_typed(files: CsvFiles, columns: list[SourceColumn]) -> DataFrame:
    """Stage each record with its positional ``id``, ``metadata`` and typed ``columns``. Missing cells become null."""
    typed_cols = (
        col("source")[column.name].cast(SQL_TYPES[column.type]).alias(column.stored_as)
        for column in columns
    )
    return stage_records(files).select("id", "metadata", *typed_cols)


def unpivot_typed_columns(
    staged_df: DataFrame, columns: list[SourceColumn]
) -> DataFrame:
    """Unpivot to one row per staged record and source column, with the value in its ``<type>_value`` column."""

    def build_cell_struct(
        name: str | None, column_type: str | None, stored_as: str | None
    ) -> Column:
        value_cols = (
            (col(stored_as) if type_name == column_type else lit(None))
            .cast(sql_type)
            .alias(f"{type_name}_value")
            for type_name, sql_type in SQL_TYPES.items()
        )
        labels = {"column_name": name, "column_type": column_type}
        return struct(
            *(lit(label).cast("string").alias(key) for key, label in labels.items()),
            *value_cols,
        )

    # The placeholder element gives the array its type even when there are no columns.
    cells = array(
        *(build_cell_struct(*column) for column in columns),
        build_cell_struct(None, None, None),
    )
    return staged_df.select("id", inline(F.slice(cells, 1, len(columns))))
