"""Column expressions that parse raw CSV records into typed values.

``from_csv`` maps fields by position to a single schema, does not report a record's field count and
rejects ``2008.0`` as an integer. Deliveries vary in column order and must be rejected if they have
extra fields, so records are split and cast with string functions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DecimalType, StringType

# Tokens parsed as null: the empty string and the pandas default NA values.
MISSING_VALUE_TOKENS = (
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

# Possessive quantifiers avoid backtracking and stack overflows on long inputs.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT})?+[^,]*+'
_NUMBER = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_PLAIN_INTEGER = r"\A-?+[0-9]{1,18}+(?:\.0)?+\z"
_ONLY_DIGITS = r"\A[0-9]++(?:,[0-9]++)*+\z"


def split_fields(record: Column) -> Column:
    """Split a record into unquoted, untrimmed fields.

    Quotes in a quoted field are escaped by doubling, and an unclosed quote extends to the end of
    the record. Backslashes, and quotes inside an unquoted field, are treated as literals.
    """
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"))
    unquoted = transform(raw_fields, _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a record starting with ``line`` continues on the next line."""
    return line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def closes_mid_field(line: Column) -> Column:
    """Check whether a quoted field continuing into ``line`` has text after its closing quote."""
    return line.rlike(rf'\A{_QUOTED_TEXT}"[^,\r]')


def cast_values(fields: Column, kind: DataType) -> Column:
    """Cast each element of an array of string fields to the data type ``kind``.

    Missing-value tokens become null, as do malformed numbers: non-numeric text, out-of-range
    values and fractional values for an integer type.
    """
    if isinstance(kind, StringType):
        return transform(fields, lambda text: when(_is_present(text), text))
    parse = _parse_float if isinstance(kind, DecimalType) else _parse_integer
    only_digits = array_join(fields, ",").rlike(_ONLY_DIGITS)
    return when(only_digits, fields.try_cast(ArrayType(kind))).otherwise(
        transform(fields, lambda text: parse(text, kind))
    )


def count_non_missing(fields: Column) -> Column:
    """Count the fields that are not missing-value tokens."""
    return size(F.filter(fields, _is_present))


def _is_present(text: Column) -> Column:
    return ~text.isin(*MISSING_VALUE_TOKENS)


def _unquote(field: Column) -> Column:
    quoted_text = regexp_extract(field, rf'\A"({_QUOTED_TEXT})', 1)
    trailing_text = regexp_replace(field, rf'\A"{_QUOTED_TEXT}"?', "")
    to_next_quote = substring_index(substr(field, lit(2)), '"', 1)
    return (
        when(~field.startswith('"'), field)
        .when(octet_length(field) == octet_length(to_next_quote) + 2, to_next_quote)
        .otherwise(concat(replace(quoted_text, lit('""'), lit('"')), trailing_text))
    )


def _parse_float(text: Column, kind: DecimalType) -> Column:
    # Check the magnitude as a double first: a decimal cast would expand 1e-999999999 in full.
    magnitude = F.abs(text.try_cast("double"))
    value = when(magnitude < 1e-20, lit(0).cast(kind)).when(
        magnitude < 1e20, text.try_cast(kind)
    )
    return when(text.rlike(_NUMBER), value)


def _parse_integer(text: Column, kind: DataType) -> Column:
    # A number is an integer if and only if rounding preserves all of its significant digits.
    rounded = _parse_float(text, DecimalType(19, 0)).try_cast("long")
    return (
        when(text.rlike(_PLAIN_INTEGER), substring_index(text, ".", 1).cast("long"))
        .when(
            _significant_digits(text) == _significant_digits(rounded.cast("string")),
            rounded,
        )
        .try_cast(kind)
    )


def _significant_digits(number: Column) -> Column:
    return btrim(regexp_replace(number, "[eE].*|[^0-9]", ""), lit("0"))
