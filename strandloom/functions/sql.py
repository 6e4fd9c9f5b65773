"""General SQL expressions: literals, percentages and text fields."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*texts: str) -> list[Column]:
    """Columns for ``agg`` and other methods that do not take expression text."""
    return [F.expr(text) for text in texts]


def quoted(value: str) -> str:
    """A string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted_list(values: Iterable[str]) -> str:
    """Comma-separated string literals, for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(quoted, values))


def string_array(values: Iterable[str]) -> str:
    """An array literal that has the type ``array<string>`` even when it is empty."""
    return f"CAST(array({quoted_list(values)}) AS array<string>)"


def double_literal(value: float) -> str:
    """A double literal. A bare ``0.01`` would be a decimal and follow other arithmetic."""
    return f"{float(value)!r}D"


def percent(part: str, whole: str) -> str:
    """A ratio of counts as a percentage with two decimals; null for a zero divisor.

    It is computed in decimals, so that exact halves always go up.
    """
    ratio = (
        f"try_divide(100 * CAST({part} AS decimal(19)), CAST({whole} AS decimal(19)))"
    )
    return f"CAST(round({ratio}, 2) AS double)"


def display_count(column: str) -> str:
    """A count shown as ``1,234,567``."""
    return f"format_number({column}, 0)"


def display_percent(column: str) -> str:
    """A percentage shown as ``12.30%``."""
    return f"if({column} IS NULL, NULL, format_string('%.2f%%', {column}))"


def try_parse(text: str, data_type: str) -> str:
    """A text field as a value of ``data_type``; null if it cannot be read as one."""
    if data_type == "string":
        return text
    value = f"try_cast({text} AS {data_type})"
    return f"nanvl({value}, NULL)" if data_type == "double" else value


def parse_count(value: str) -> str:
    """A count that may be written like ``12.00``; null for anything else."""
    number = f"try_cast({value} AS double)"
    return f"if({number} % 1 = 0, try_cast({number} AS bigint), NULL)"


def csv_field(column: str) -> str:
    """A value as one CSV field, in quotes where it needs them. Null is the empty field."""
    text = f"coalesce(CAST({column} AS string), '')"
    in_quotes = f"""concat('"', replace({text}, '"', '""'), '"')"""
    return f"""if({text} RLIKE r'[",\\r\\n]', {in_quotes}, {text})"""


def split_lines(text: str) -> str:
    """The lines of a whole file, with either kind of line end."""
    return rf"split({text}, r'\r?\n')"


def from_json_strict(text: str, schema: str) -> str:
    """A JSON object read with a schema. A cut file gives null instead of its leading fields."""
    return f"if(json_object_keys({text}) IS NULL, NULL, from_json({text}, {quoted(schema)}))"


def split_distinct_items(column: str) -> str:
    """The distinct, trimmed, non-empty items of a list that is joined with semicolons."""
    return f"array_distinct(array_remove(split(trim({column}), ' *; *'), ''))"
