"""CSV field handling on single lines, with Spark's regular-expression functions.

A field that starts with a double quote is quoted: it runs to the next quote
that is not doubled, ``""`` inside stands for one quote, and commas inside do
not split.  Records never span lines; a line that ends inside a quoted field
is reported so that its whole file can be failed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, preceded by its separating comma (the line is prefixed with a
# comma so that every match consumes at least one character).  Alternative 1
# is a complete quoted field (plus any text glued after the closing quote);
# alternative 2 is everything up to the next comma.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'
# A field that opens a quote and closes it.
_QUOTED_COMPLETE = r'^"[^"]*+(?:""[^"]*+)*+"[^,]*+\z'
# Splits a quoted field into its inner text and any glued tail.
_QUOTED_PARTS = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"(.*)\z'

# Values read as missing: the default missing-value tokens of the CSV reader
# the original loader used (exact, case-sensitive, untrimmed matches).
NA_TOKENS = [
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
]

# Integer text: optional sign, decimal digits, optionally '.' and only zeros.
INTEGER_TEXT = r"^[+-]?[0-9]+(\.0*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_fields(line: Column | str) -> Column:
    """Fields of a line as written, quotes still in place (array<string>)."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_FIELD), 1)


def ends_inside_quotes(fields: Column) -> Column:
    """True when some field opens a quote that the line never closes."""
    return F.exists(fields, lambda f: f.startswith('"') & ~f.rlike(_QUOTED_COMPLETE))


def unquote_fields(fields: Column) -> Column:
    """Remove the quoting of quoted fields and undouble inner quotes."""

    def one(f: Column) -> Column:
        inner = F.regexp_extract(f, _QUOTED_PARTS, 1)
        tail = F.regexp_extract(f, _QUOTED_PARTS, 2)
        return F.when(
            f.startswith('"') & f.rlike(_QUOTED_COMPLETE),
            F.concat(F.regexp_replace(inner, '""', '"'), tail),
        ).otherwise(f)

    return F.transform(fields, one)


def first_field(line: Column | str) -> Column:
    """The first field of a line, unquoted; the others are not looked at."""
    return F.get(unquote_fields(F.array(F.regexp_extract(F.concat(F.lit(","), _col(line)), _FIELD, 1))), 0)


def missing_to_null(value: Column | str) -> Column:
    """NULL for the missing-value tokens, the text unchanged otherwise."""
    v = _col(value)
    return F.when(~v.isin(NA_TOKENS), v)


def integer_ok(value: Column | str) -> Column:
    """True for NULL or conforming integer text within the 64-bit range."""
    v = _col(value)
    return v.isNull() | integer_value(v).isNotNull()


def integer_value(value: Column | str) -> Column:
    """The bigint of conforming integer text ('12.0' is 12), else NULL."""
    v = _col(value)
    # Once the shape matches, the integer is the text before any '.'.
    whole = F.substring_index(v, ".", 1)
    return F.when(v.rlike(INTEGER_TEXT), whole.try_cast("bigint"))
