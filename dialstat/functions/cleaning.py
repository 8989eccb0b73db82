"""Native column cleaners for dirty telecom text.

Every function maps ``Column -> Column`` with built-in Spark expressions, so the
work stays inside whole-stage code generation and never crosses into Python.
Malformed text becomes NULL instead of failing the job, which is what an ANSI
session would otherwise do with plain casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Day-first call start time: d/M/yyyy H:m:s with one- or two-digit fields.
DAY_FIRST_TIMESTAMP = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"
# Strict ISO calendar date, four-two-two digits, nothing around it.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
# Daily call file name carrying its batch day: call_histories_yyyyMMdd.csv
BATCH_FILE_DATE = r"(\d{8})\.csv$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits(c: ColumnOrName) -> Column:
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def digits_as_long(c: ColumnOrName, strict: bool = False) -> Column:
    """Keep the ASCII digits of the text and read them as a base-10 ``long``.

    ``60s``, `` 60 `` and ``0060`` give 60; signs and separators are dropped
    too, so ``-5`` gives 5 and ``01:30`` gives 130. NULL input, text without a
    digit and values beyond the ``long`` range give NULL, or raise an error
    when ``strict`` is set.
    """
    digits = _digits(c)
    value = F.when(digits != "", digits).try_cast("bigint")
    if strict:
        value = F.when(value.isNull(), F.raise_error(F.concat(F.lit("not a number: "), F.coalesce(_col(c), F.lit("NULL"))))).otherwise(value)
    return value


def digits_as_id(c: ColumnOrName) -> Column:
    """Keep the ASCII digits of an identifier and drop its leading zeros.

    At least one digit survives (``000`` gives ``0``) and the value stays a
    string, so 15-digit IMEIs never overflow. Text without a digit gives NULL.
    """
    stripped = F.regexp_extract(_digits(c), r"^0*([0-9]+)$", 1)
    return F.when(stripped != "", stripped)


def parse_day_first_timestamp(c: ColumnOrName) -> Column:
    """Parse ``d/M/yyyy H:m:s`` into a zoneless ``timestamp_ntz``.

    The layout is checked with one pattern; the calendar date and the clock
    fields are then validated by the date parser (31/02, hour 24, minute or
    second 60 give NULL), and the timestamp is that day plus the time of day,
    so no session time zone or daylight-saving gap can shift it. Any other
    layout, surrounding spaces and words give NULL.

    Text failing the layout check is replaced by NULL before any field is
    read, so no cast ever sees a malformed value (a failing cast is costly
    even when it returns NULL).
    """
    s = _col(c)
    checked = F.when(s.rlike(DAY_FIRST_TIMESTAMP), s)
    day = F.try_to_date(checked, "d/M/yyyy H:m:s")
    clock = F.substring_index(checked, " ", -1)
    hour = F.substring_index(clock, ":", 1).try_cast("int")
    minute = F.substring_index(F.substring_index(clock, ":", 2), ":", -1).try_cast("int")
    second = F.substring_index(clock, ":", -1).try_cast("int")
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour, minute, second)


def strict_iso_date(c: ColumnOrName) -> Column:
    """A ``date`` only when the text is exactly ``yyyy-MM-dd`` naming a real day."""
    s = _col(c)
    return F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def batch_date_of_file(c: ColumnOrName) -> Column:
    """Batch day named by a daily file, ``call_histories_yyyyMMdd.csv`` -> date."""
    digits = F.regexp_extract(_col(c), BATCH_FILE_DATE, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def _strip(c: Column) -> Column:
    # Removes leading and trailing white space of any kind, not only blanks.
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def call_hour(c: ColumnOrName) -> Column:
    """Hour of day, 0-23, of a call start time."""
    return F.hour(_col(c))


def is_working_hour(c: ColumnOrName, first_hour: int = 8, last_hour: int = 17) -> Column:
    """True when the start hour lies in ``[first_hour, last_hour]`` inclusive.

    With the defaults this covers 08:00:00 to 17:59:59 on every day of the
    week. NULL start times give NULL, which conditional counts skip.
    """
    return F.hour(_col(c)).between(first_hour, last_hour)


def normal_phone_number(c: ColumnOrName) -> Column:
    """Trim white space and write a ``+84`` country prefix as the leading zero."""
    t = _strip(_col(c))
    return F.when(t.startswith("+84"), F.concat(F.lit("0"), F.substring(t, 4, 1 << 30))).otherwise(t)


def fold_location(c: ColumnOrName) -> Column:
    """Trim surrounding white space and upper-case a cell name.

    Characters keep their number: one whose upper-case form is longer, as that
    of the German sharp s, stays as it is.
    """
    name = _strip(_col(c))
    letters = F.regexp_extract_all(name, F.lit("(?s)."), F.lit(0))
    one_by_one = F.array_join(F.transform(letters, lambda x: F.when(F.length(F.upper(x)) == 1, F.upper(x)).otherwise(x)), "")
    # Only other letters than these can grow, and taking a name apart is slow.
    return F.when(name.rlike(r"\A[\x00-\x7F]*\z"), F.upper(name)).otherwise(one_by_one)
