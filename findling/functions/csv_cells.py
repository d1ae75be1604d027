"""CSV cell parsing: detect missing values, numbers and dates."""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, DateType, FractionalType, IntegralType

# Missing-value markers. These match the pandas defaults because the exports are produced with pandas.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def null_if_missing(cell: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~cell.isin(*MISSING_MARKERS), cell)


def is_integer(cell: Column) -> Column:
    """Check whether the cell consists of ASCII digits with an optional sign."""
    return cell.rlike(_INTEGER_PATTERN)


def is_decimal(cell: Column) -> Column:
    """Check whether the cell is a decimal number with an optional sign and exponent."""
    return cell.rlike(_DECIMAL_PATTERN)


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Parse the cell as ``data_type``, or return null. Unlike a plain cast, this rejects padding and partial dates."""
    for base_type, pattern in (
        (IntegralType, _INTEGER_PATTERN),
        (FractionalType, _DECIMAL_PATTERN),
        (DateType, _DATE_PATTERN),
    ):
        if isinstance(data_type, base_type):
            return when(cell.rlike(pattern), cell.try_cast(data_type))
    return cell.try_cast(data_type)
