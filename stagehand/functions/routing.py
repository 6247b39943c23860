"""Feed configuration: which landing file goes to which stage table.

A feed is a filename pattern, a target table, whether files carry a header
row, and the typed data columns bound by position.  The first feed whose
pattern matches the whole file name wins; matching is case-sensitive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LANDING_PREFIX = "stage/"


@dataclass(frozen=True)
class Feed:
    table: str
    pattern: str
    has_header: bool
    columns: tuple[tuple[str, str], ...]

    @property
    def width(self) -> int:
        return len(self.columns)

    @property
    def java_pattern(self) -> str:
        """The pattern anchored to the whole name, with '.' matching any character."""
        body = self.pattern
        if body.startswith("^"):
            body = body[1:]
        if body.endswith("$"):
            body = body[:-1]
        return r"(?s)\A(?:" + body + r")\z"


# A column whose lower-cased name contains this text holds timestamps, which
# are parsed to UTC whatever the feed.
DATETIME_NAME_MARK = "datetime"


def column_kinds(names: tuple[str, ...], integer_columns: tuple[str, ...] = ()) -> tuple[tuple[str, str], ...]:
    """Kinds of a feed's columns, bound by position.

    Names containing 'datetime' (any case) are timestamps; the declared
    integer columns are bigint; everything else is text.
    """
    kinds = []
    for name in names:
        if DATETIME_NAME_MARK in name.lower():
            kinds.append((name, "timestamp"))
        elif name in integer_columns:
            kinds.append((name, "bigint"))
        else:
            kinds.append((name, "string"))
    return tuple(kinds)


# The three feeds of the HR landing bucket, in matching order.  Patterns are
# matched against the file name with the landing prefix removed.
DEFAULT_FEEDS: tuple[Feed, ...] = (
    Feed(
        "departments",
        r"^departments_.*\.csv$",
        False,
        column_kinds(("id", "department_name"), ("id",)),
    ),
    Feed(
        "hired_employees",
        r"^hired_employees_.*\.csv$",
        False,
        column_kinds(
            ("id", "employee_name", "hire_datetime", "department_id", "job_id"),
            ("id", "department_id", "job_id"),
        ),
    ),
    Feed(
        "jobs",
        r"^jobs.*\.csv$",
        False,
        column_kinds(("id", "job_name"), ("id",)),
    ),
)

# Lineage columns every stage table carries after its data columns.
LINEAGE_COLUMNS = (
    ("load_file_name", "string"),
    ("load_timestamp", "timestamp_ntz"),
    ("load_row_number", "bigint"),
)

# At most this many fields beyond a feed's data columns are tolerated (they
# are ignored); wider records fail their file.
SURPLUS_FIELDS = len(LINEAGE_COLUMNS)


def feed_for(table: str, feeds: tuple[Feed, ...] = DEFAULT_FEEDS) -> Feed:
    for feed in feeds:
        if feed.table == table:
            return feed
    raise KeyError(table)


def file_name_of(key: Column) -> Column:
    """The key with every landing prefix removed, not only the leading one."""
    return F.replace(key, F.lit(LANDING_PREFIX), F.lit(""))


def target_table(file_name: Column, feeds: tuple[Feed, ...] = DEFAULT_FEEDS) -> Column:
    """The first feed table whose pattern matches the whole file name, else NULL."""
    expr = F.lit(None).cast("string")
    for feed in reversed(feeds):
        expr = F.when(file_name.rlike(feed.java_pattern), F.lit(feed.table)).otherwise(expr)
    return expr


def route_key(key: Column, feeds: tuple[Feed, ...] = DEFAULT_FEEDS) -> tuple[Column, Column, Column]:
    """(file_name, target_table, reason) for an object key.

    Keys outside the landing prefix are skipped as 'outside_prefix'; keys no
    feed matches are skipped as 'no_feed'.
    """
    inside = key.startswith(LANDING_PREFIX)
    name = F.when(inside, file_name_of(key))
    table = F.when(inside, target_table(file_name_of(key), feeds))
    reason = (
        F.when(~inside, F.lit("outside_prefix"))
        .when(table.isNull(), F.lit("no_feed"))
        .otherwise(F.lit(None).cast("string"))
    )
    return name, table, reason
