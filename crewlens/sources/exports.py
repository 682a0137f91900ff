"""Parse and validate CSV export lines against each export's schema.

Spark's CSV reader is permissive: it closes unbalanced quotes, pads short lines and trims numbers.
Malformed HR records must be quarantined instead, so lines are split and validated with native
column expressions. Everything runs in the JVM without a shuffle.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from crewlens.functions.parsing import strict_cast
from crewlens.functions.reuse import evaluate_once
from crewlens.schemas import (
    DATE,
    DOUBLE,
    EXPORT_LINES,
    EXPORT_RECORDS,
    INT,
    LONG,
    STRING,
)

HEADER_LINE = 1

# Matches one field and its trailing comma; commas inside quotes are part of the field.
_FIELD_PATTERN = r'\G((?:[^,"]++|"[^"]*+")*+),'

# Fast path: a line whose fields all match these patterns is valid and skips per-field validation.
_SIMPLE_FIELD_PATTERNS = {
    STRING: '(?:"[^"]*+"|[^,"]*+)',
    INT: "[0-9]{0,9}+",
    LONG: "[0-9]{0,18}+",
    DOUBLE: r"(?:[0-9]{1,18}+(?:\.[0-9]++)?)?",
    DATE: "(?:[12][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8]))?",
}


def is_data_line() -> Column:
    """Return a predicate that excludes headers and empty lines."""
    return (col("line_no") != HEADER_LINE) & (col("line") != "")


def validate_lines(
    lines: DataFrame, exports: Sequence[str] = tuple(EXPORT_RECORDS)
) -> DataFrame:
    """Validate the data lines of the given exports, adding `fields`, `reason` and `bad_column`.

    Headers and empty lines are skipped. `reason` is null for valid lines. Otherwise it is the first
    failed check: 'bad_shape' (unbalanced quotes or wrong field count), 'missing_id' or 'bad_value'.
    For 'bad_value', `bad_column` names the first column with an invalid number or date.
    """
    export = col("export_name")
    line = col("line")
    fields = col("fields")
    expected_field_count = _apply_rule_by_export(exports, len)
    invalid_column = _apply_rule_by_export(
        exports,
        lambda schema: when(
            ~_is_simple_line(schema), _first_invalid_column(fields, schema)
        ),
    )
    structural_error = when(
        fields.isNull() | (size(fields) != expected_field_count), "bad_shape"
    ).when(get(fields, 0).isNull(), "missing_id")
    return (
        lines.where(export.isin(*exports) & is_data_line())
        .withColumn("fields", evaluate_once(_split_fields(line)))
        .withColumn("bad_column", when(structural_error.isNull(), invalid_column))
        .withColumn(
            "reason",
            coalesce(
                structural_error, when(col("bad_column").isNotNull(), "bad_value")
            ),
        )
    )


def parse_export_rows(
    lines: DataFrame, export: str, kept: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Parse one export's valid lines into typed columns, passing through the `kept` columns."""
    typed_columns = [
        get("fields", index).try_cast(column.dataType).alias(column.name)
        for index, column in enumerate(EXPORT_RECORDS[export])
    ]
    return (
        validate_lines(lines, [export])
        .where(col("reason").isNull())
        .select(*kept, *typed_columns)
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, with their rejection reason."""
    return (
        validate_lines(
            lines.where(~_apply_rule_by_export(EXPORT_RECORDS, _is_simple_line))
        )
        .where(col("reason").isNotNull())
        .select(*EXPORT_LINES.names, "reason", "bad_column")
    )


def _apply_rule_by_export(
    exports: Iterable[str], rule: Callable[[StructType], Column | int]
) -> Column:
    """Apply `rule` to each line using the schema of that line's export."""
    export = col("export_name")
    return coalesce(
        *(when(export == name, rule(EXPORT_RECORDS[name])) for name in exports)
    )


def _is_simple_line(record: StructType) -> Column:
    pattern = ",".join(_SIMPLE_FIELD_PATTERNS[column.dataType] for column in record)
    return col("line").rlike(rf"\A(?!,){pattern}\z")


def _split_fields(line: Column) -> Column:
    """Split a CSV line into fields, with empty fields as null. Return null on unbalanced quotes."""
    has_balanced_quotes = regexp_count(line, lit('"')) % 2 == 0
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    values = when(~line.contains('"'), split(line, ",")).when(
        has_balanced_quotes, transform(quoted_fields, _unquote)
    )
    return transform(values, lambda value: when(value != "", value))


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)


def _first_invalid_column(fields: Column, record: StructType) -> Column:
    checks = []
    for index, column in enumerate(record):
        if column.dataType != STRING:
            raw_value = get(fields, index)
            is_invalid = (
                raw_value.isNotNull() & strict_cast(raw_value, column.dataType).isNull()
            )
            checks.append(when(is_invalid, column.name))
    return coalesce(*checks)
