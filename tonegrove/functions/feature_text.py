"""Serialize and parse vectors as `[a, b]` strings, and extract fields from CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    concat,
    concat_ws,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    rlike,
    split,
    when,
)

# Patterns for vector elements and CSV fields. A field is fully quoted or has no quotes or commas.
# Possessive quantifiers keep matching linear and avoid stack overflows on long input.
NUMBER_PATTERN = (
    r"[+-]?+(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:e[+-]?+[0-9]++)?+|nan|infinity|inf)"
)
VECTOR_PATTERN = (
    rf"(?i)\A[\[\]]*+ *+{NUMBER_PATTERN} *+(?:, *+{NUMBER_PATTERN} *+)*+[\[\]]*+\z"
)
FIELD_PATTERN = r'("[^"]*+"|[^",]*+)'
THREE_FIELDS_PATTERN = rf"\A{FIELD_PATTERN},{FIELD_PATTERN},{FIELD_PATTERN}\z"
TWO_OR_THREE_FIELDS_PATTERN = (
    rf"\A{FIELD_PATTERN},{FIELD_PATTERN}(?:,{FIELD_PATTERN})?\z"
)


def format_feature_text(vector: Column) -> Column:
    """Serialize a vector as an `[a, b]` string at full precision; a null vector stays null."""
    values = array_join(vector.cast("array<string>"), ", ", "None")
    return concat(lit("["), values, lit("]"))


def restore_feature_text(text: Column | str) -> Column:
    """Losslessly deserialize `format_feature_text` output, including empty vectors and nulls."""
    tokens = array_remove(split(btrim(text, lit("[]")), ","), "")
    return tokens.try_cast("array<double>")


def parse_feature_text(text: Column | str, strict: bool = False) -> Column:
    """Vector text from any writer as `array<double>`.

    Brackets at both ends are ignored, and every comma-separated piece must be a decimal number,
    nan, inf or infinity. Other text gives null, or fails the job if `strict`.
    """
    normalized = regexp_replace(btrim(text, lit("[]")), "[+-](?=[nN])", "")
    values = split(normalized, ",").cast("array<double>")
    parsed = when(rlike(text, lit(VECTOR_PATTERN)), values)
    if strict:
        return parsed.otherwise(raise_error(concat_ws(" ", lit("Not a vector:"), text)))
    return parsed


def extract_csv_field(line: Column | str, pattern: str, position: int) -> Column:
    """Extract and unquote the field at 1-based `position`; empty if `pattern` does not match."""
    return btrim(regexp_extract(line, pattern, position), lit('"'))
