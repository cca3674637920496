"""Format- and length-preserving pseudonymization of dates.

Dates from 1900 to 2099 are permuted. If the new date would change the text length or parse as a
different format, it is permuted again until it is valid. This is cycle walking (Black and Rogaway,
2002), which yields a permutation of the valid dates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    concat_ws,
    date_add,
    datediff,
    day,
    element_at,
    floor,
    get,
    length,
    lit,
    printf,
    sequence,
    split,
    struct,
    substring,
    transform,
    when,
    year,
)

from footfall.llm.feistel import FeistelCipher, let

# The years 1900 to 2099 span 73,049 days, which is the product of these two radices.
_MIN_DATE = "1900-01-01"
_DAY_RADICES = [17, 4297]
# At least nine dates per year are valid, so the probability of a longer walk is below 1e-22.
_MAX_CYCLE_WALK_STEPS = 2048

# English month names.
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]

# Maps each printf format (arguments: year, month, day, month name) to its field order.
# If a string matches several formats, the first one takes precedence.
_DATE_FORMATS = {
    "%1$d-%2$02d-%3$02d": "ymd",
    "%1$d/%2$02d/%3$02d": "ymd",
    "%3$02d.%2$02d.%1$d": "dmy",
    "%2$02d/%3$02d/%1$d": "mdy",
    "%3$02d/%2$02d/%1$d": "dmy",
    "%3$d.%2$d.%1$d": "dmy",
    "%2$d/%3$d/%1$d": "mdy",
    "%3$d/%2$d/%1$d": "dmy",
    "%4$s %3$d, %1$d": "mdy",
    "%3$d %4$s %1$d": "dmy",
    "%4$.3s %3$d, %1$d": "mdy",
    "%3$d %4$.3s %1$d": "dmy",
}

_YEAR_PATTERN = r"(?:19|20)\d\d"
_MONTH_NAME_PATTERN = "(?=[A-S])(?:{})".format("|".join(_MONTHS + _SHORT_MONTHS))
DATE_PATTERN = (
    rf"{_YEAR_PATTERN}(?:-\d\d-|/\d\d/)\d\d"
    rf"|(?:(?<!\d\.)\d\d?\.\d\d?\.|\d\d?/\d\d?/|\d\d? {_MONTH_NAME_PATTERN} |{_MONTH_NAME_PATTERN} \d\d?, ){_YEAR_PATTERN}"
)


def _write(date: Column, date_format: Column) -> Column:
    month_name = element_at(lit(_MONTHS), F.month(date))
    return printf(date_format, year(date), F.month(date), day(date), month_name)


def _read(text: Column) -> Column:
    """Parse a three-part date string into ``day`` and ``spelling`` (format), or null if invalid."""

    def parse_part(part: Column) -> Column:
        month = array_position(lit(_SHORT_MONTHS), substring(part, 1, 3))
        return coalesce(part.try_cast("int"), month)

    def build_candidates(parts: Column) -> Column:
        dates_by_order = {
            order: concat_ws(
                "-", *(parts[order.index(unit)] for unit in "ymd")
            ).try_cast("date")
            for order in set(_DATE_FORMATS.values())
        }
        pairs = (
            struct(
                dates_by_order[order].alias("day"), lit(date_format).alias("spelling")
            )
            for date_format, order in _DATE_FORMATS.items()
        )
        return array(*pairs)

    candidates = let(
        transform(split(text, r"\W+"), parse_part).cast("array<string>"),
        build_candidates,
    )
    return get(
        F.filter(
            candidates,
            lambda candidate: _write(candidate.day, candidate.spelling) == text,
        ),
        0,
    )


def _permute_day(date: Column, cipher: FeistelCipher) -> Column:
    min_date = lit(_MIN_DATE).cast("date")
    radix = _DAY_RADICES[1]
    day_offset = datediff(date, min_date)
    offset_digits = array(floor(day_offset / radix), day_offset % radix)
    permuted = cipher.permute(offset_digits, lit(_DAY_RADICES), "date")
    return let(
        permuted, lambda digits: date_add(min_date, digits[0] * radix + digits[1])
    )


def date_pseudonym(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a string matching ``DATE_PATTERN``, or return null if it is not a real date.

    The first four formats can represent every date, so a date gets the same pseudonym in all four.
    """

    def cycle_walk(parsed: Column) -> Column:
        def preserves_format(text: Column) -> Column:
            return (length(text) == length(value)) & (
                _read(text).spelling == parsed.spelling
            )

        def build_state(date: Column) -> Column:
            return struct(
                date.alias("day"),
                let(_write(date, parsed.spelling), preserves_format).alias("fits"),
            )

        def step(state: Column, _: Column) -> Column:
            return when(state.fits, state).otherwise(
                let(_permute_day(state.day, cipher), build_state)
            )

        initial_state = struct(parsed.day.alias("day"), lit(False).alias("fits"))
        steps = sequence(lit(1), lit(_MAX_CYCLE_WALK_STEPS))
        pseudonym = aggregate(
            steps, initial_state, step, lambda state: _write(state.day, parsed.spelling)
        )
        return when(parsed.isNotNull(), pseudonym)

    return let(_read(value), cycle_walk)
