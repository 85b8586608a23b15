"""Typed rows from raw CSV export lines.

The exports arrive as text lines (file name, line number, line).  Parsing them
with column expressions instead of a file reader keeps the file name and line
number of every row, lets one pass report bad lines per file, and never fails
the job on a malformed value.

Rules:

* line 1 of every file is a header, whatever its text;
* fields are separated by commas outside double quotes; a quoted field may hold
  commas, and a doubled quote inside quotes is one quote;
* field *i* fills column *i*; missing trailing fields are NULL, extra ones are
  ignored; an empty field is NULL;
* a value that is not valid for its column type is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One field after its leading comma, up to the next comma outside double quotes; a
# quote that never closes is ordinary text.  Possessive repeats run without
# recursion, so a field may be of any length.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"|")*+)'
_QUOTED = r'(?s)^"[^"]*+(?:""[^"]*+)*+"\z'
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INTEGER = r"^[+-]?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def split_fields(line: Column) -> Column:
    """Array of the raw (still quoted) fields of a CSV line.

    A comma is put in front of the line so that every field, the first one
    included, is matched together with the comma that opens it; no match is
    ever empty, which keeps the regex scan from skipping a leading empty field.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip the quotes of a quoted field and undouble inner quotes; '' becomes NULL."""
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(field.rlike(_QUOTED), inner).otherwise(field)
    return F.nullif(value, F.lit(""))


def parse_value_sql(text: str, dtype: T.DataType) -> str:
    """SQL that parses column ``text`` (unquoted, NULL if empty) into ``dtype``; NULL when invalid.

    Written as SQL text so that a wide export (44 columns) is one projection
    built in a single call.
    """
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DateType):
        return f"CASE WHEN {text} RLIKE r'{_DATE}' THEN try_cast({text} AS DATE) END"
    if isinstance(dtype, T.TimestampType):
        # Read as UTC whatever the session time zone.
        return f"CASE WHEN {text} RLIKE r'{_TIMESTAMP}' THEN try_cast(concat({text}, 'Z') AS TIMESTAMP) END"
    if isinstance(dtype, T.BooleanType):
        return f"CASE WHEN lower({text}) = 'true' THEN true WHEN lower({text}) = 'false' THEN false END"
    if isinstance(dtype, T.IntegerType):
        return f"CASE WHEN {text} RLIKE r'{_INTEGER}' THEN try_cast({text} AS INT) END"
    if isinstance(dtype, T.LongType):
        # Any decimal number, rounded half-up to a whole number within 64 bits.
        return f"CASE WHEN {text} RLIKE r'{_NUMBER}' THEN try_cast(try_cast({text} AS DECIMAL(38,0)) AS BIGINT) END"
    if isinstance(dtype, T.DoubleType):
        # A decimal number that fits a double (1e999 does not).
        value = f"try_cast({text} AS DOUBLE)"
        return f"CASE WHEN {text} RLIKE r'{_NUMBER}' AND abs({value}) < CAST('Infinity' AS DOUBLE) THEN {value} END"
    raise TypeError(f"no CSV rule for {dtype}")


def _field(fields: Column, i: int) -> Column:
    # Element i (0-based) or NULL past the end of the line.
    return F.get(fields, i)


def field_texts(line: Column) -> Column:
    """Array of the unquoted field texts of a line (NULL for empty fields).

    One lambda unquotes every field, which keeps the generated code small
    however many columns the export has.
    """
    return F.transform(split_fields(line), unquote)


def parse_lines(lines: DataFrame, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """Typed rows for every data line (all lines but line 1), keyed by file_name and line_no."""
    fields = lines.where(F.col("line_no") != 1).select(
        "file_name", "line_no", field_texts(F.col("line")).alias("__texts")
    )
    texts = fields.select(
        "file_name",
        "line_no",
        *(_field(F.col("__texts"), i).alias(f"__t{i}") for i in range(len(columns))),
    )
    return texts.selectExpr(
        "file_name",
        "line_no",
        *(f"{parse_value_sql(f'__t{i}', dtype)} AS `{name}`" for i, (name, dtype) in enumerate(columns)),
    )


def audit_lines(
    lines: DataFrame, columns: list[tuple[str, T.DataType]], header: str
) -> DataFrame:
    """Per file: data lines, short and long lines, lines with an invalid value, header check."""
    width = len(columns)
    split = lines.select(
        "file_name",
        "line_no",
        "line",
        field_texts(F.col("line")).alias("__texts"),
    )
    texts = split.select(
        "file_name",
        "line_no",
        "line",
        F.size("__texts").alias("__n"),
        *(_field(F.col("__texts"), i).alias(f"__t{i}") for i in range(width)),
    )
    # One flag per typed column: a value is present but does not parse.
    checks = [
        f"(__t{i} IS NOT NULL AND ({parse_value_sql(f'__t{i}', dtype)}) IS NULL)"
        for i, (_, dtype) in enumerate(columns)
        if not isinstance(dtype, T.StringType)
    ]
    flagged = texts.selectExpr("file_name", "line_no", "line", "__n", f"array({', '.join(checks)}) AS __bad")
    is_data = F.col("line_no") != 1
    n = F.col("__n")
    any_bad = F.array_contains(F.col("__bad"), True)
    return flagged.groupBy("file_name").agg(
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & (n < width)).alias("short_lines"),
        F.count_if(is_data & (n > width)).alias("long_lines"),
        F.count_if(is_data & any_bad).alias("bad_lines"),
        F.coalesce(F.bool_or(F.when(~is_data, F.col("line") == header)), F.lit(False)).alias(
            "header_ok"
        ),
    )
