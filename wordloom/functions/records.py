"""Column expressions for exported ``phrase<TAB>count`` records.

Two readings exist.  The model build is strict: a record is valid only when it
has exactly one TAB, an integer count after it and a single-spaced phrase before
it.  The SQL table over the files is lenient: the phrase is the text before the
first TAB and a count that is not an integer reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly one TAB and an optional minus sign and digits after it; the phrase is
# not checked.  \z, not $, so a trailing line terminator does not pass.
WELL_FORMED_COUNT = r"^[^\t]*\t-?[0-9]+\z"

# The lenient count field: an optional sign and digits only.
LENIENT_COUNT = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_phrase(record: Column | str) -> Column:
    """Text before the first TAB; the whole record when it has none."""
    return F.substring_index(_col(record), "\t", 1)


def record_count_field(record: Column | str) -> Column:
    """Text between the first TAB and the next TAB or the end; NULL without a TAB."""
    record = _col(record)
    rest = F.when(F.instr(record, "\t") > 0,
                  F.substring(record, F.instr(record, "\t") + 1, F.lit(1 << 30)))
    return F.substring_index(rest, "\t", 1)


def _int64(text: Column) -> Column:
    # try_cast yields NULL, not an error, for values outside the signed 64-bit range.
    return text.try_cast("bigint")


def strict_count(record: Column | str) -> Column:
    """The count of a record as BIGINT, or NULL when the record is not well-formed."""
    record = _col(record)
    return F.when(record.rlike(WELL_FORMED_COUNT), _int64(record_count_field(record)))


def is_well_formed(record: Column | str) -> Column:
    """True when the record has one TAB and an in-range integer count."""
    return strict_count(record).isNotNull()


def is_valid_record(record: Column | str) -> Column:
    """True when the record can feed the model: well-formed and single-spaced.

    Plain string tests check the spaces: a pattern that repeats a group for each
    word overflows the stack on phrases of some thousand words.
    """
    phrase = record_phrase(record)
    return (is_well_formed(record) & ~phrase.startswith(" ") & ~phrase.endswith(" ")
            & ~phrase.contains("  "))


def lenient_count(record: Column | str) -> Column:
    """The count as the SQL table reads it: an in-range signed integer, else NULL."""
    field = record_count_field(record)
    return F.when(field.rlike(LENIENT_COUNT), _int64(field))


def rejection_reason(record: Column | str) -> Column:
    """A short label naming the first rule an invalid record breaks; NULL if valid."""
    record = _col(record)
    tabs = F.length(record) - F.length(F.regexp_replace(record, "\t", ""))
    phrase = record_phrase(record)
    field = record_count_field(record)
    return (F.when(tabs == 0, F.lit("no tab"))
            .when(tabs > 1, F.lit("extra tab field"))
            .when(field == "", F.lit("empty count"))
            .when(~field.rlike(r"^-?[0-9]+\z"), F.lit("count not an integer"))
            .when(_int64(field).isNull(), F.lit("count out of 64-bit range"))
            .when(phrase.startswith(" ") | phrase.endswith(" "), F.lit("outer space in phrase"))
            .when(phrase.contains("  "), F.lit("double space in phrase")))
