"""The wire format of a click: ``user;epoch milliseconds``, optionally followed by extra fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    lit,
    nullif,
    pmod,
    regexp_extract,
    rlike,
    split_part,
    substring_index,
    when,
)

from footfall.functions.epoch import floor_to
from footfall.settings import SECOND_MS

SEPARATOR = ";"

# Captures the second field if it is an integer. A cast alone would also accept spaces and newlines.
_TIMESTAMP_PATTERN = r"\A[^;]*+;([+-]?[0-9]++)(?:;|\z)"


def parse_user_key(line: Column | str) -> Column:
    """Extract the user key verbatim. It may be empty and is never trimmed or normalized."""
    return substring_index(line, SEPARATOR, 1)


def parse_event_ms(line: Column | str) -> Column:
    """Parse the event time in epoch milliseconds, or return null if the line is malformed."""
    # A failed cast incurs the cost of an exception, so null out non-matching fields before casting.
    return nullif(regexp_extract(line, _TIMESTAMP_PATTERN, 1), lit("")).try_cast(
        "bigint"
    )


def get_parse_error(line: Column | str) -> Column:
    """Return the error code for a malformed line, or null if the line is valid."""
    return (
        when(isnull(line), "null_line")
        .when(split_part(line, lit(SEPARATOR), lit(2)) == "", "no_time")
        .when(~rlike(line, lit(_TIMESTAMP_PATTERN)), "not_integer")
        .when(parse_event_ms(line).isNull(), "out_of_range")
    )


def user_key(user_id_col: str = "user_id") -> Column:
    """Cast a user id to the string key used in lines, leaderboards and the bot set."""
    return col(user_id_col).cast("string")


def parse_user_id(key_col: str = "user_key") -> Column:
    """Parse a key as a numeric user id. Non-canonical keys such as '07' or ' 7' yield null."""
    user_id = col(key_col).try_cast("bigint")
    return when(user_id.cast("string") == col(key_col), user_id)


def encode_line(key: Column, event_ms: Column | str) -> Column:
    """Encode a click as a line. The event time is in milliseconds, floored to whole seconds."""
    return concat(key, lit(SEPARATOR), floor_to(event_ms, SECOND_MS).cast("string"))


def partition_for_key(key: Column, num_partitions: int) -> Column:
    """Hash a key to a topic partition, co-locating equal keys and spreading others evenly."""
    return pmod(F.hash(key), lit(num_partitions))
