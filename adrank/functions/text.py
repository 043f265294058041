"""String helpers for ids and CSV lines. Comparisons are always exact, by code point."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    translate,
    trim,
    when,
)

# Matches one CSV field, either quoted (with quotes escaped by doubling) or unquoted. Possessive
# quantifiers keep matching linear in time and avoid stack overflows on long lines.
CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
CSV_RECORD_PATTERN = rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+\z"


def is_non_empty(text: Column) -> Column:
    """Check whether a string is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def is_padded(text: Column) -> Column:
    """Check whether a string has a leading or trailing space."""
    return text.startswith(" ") | text.endswith(" ")


def normalize_id(text: Column) -> Column:
    """Trim spaces and uppercase ASCII letters, for detecting near-matching ids."""
    return translate(trim(text), ascii_lowercase, ascii_uppercase)


def parse_csv_line(line: Column) -> Column:
    """Parse a CSV line into an array of fields, or null if its quoting is malformed.

    Spark's ``from_csv`` silently repairs malformed quoting and needs a schema up front, whereas
    each delivered file must be validated strictly against its own header.
    """

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        unescaped = replace(inner, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({CSV_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(CSV_RECORD_PATTERN), transform(raw_fields, unquote)
    )
