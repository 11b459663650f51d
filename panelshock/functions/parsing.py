"""Column expressions that turn raw text into typed values.

All parsers are lenient in the same way: text that is not a valid value
becomes NULL instead of an error, whatever the session's ANSI setting. The
only strict parser, :func:`strict_iso_date`, fails the job on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelshock.functions.columns import as_column

# Digits with an optional sign and an optional fractional part; a dot is always a decimal point.
_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Day first, then month, one or two digits each, and a four-digit year.
_DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# The white space characters of a regular expression's \s: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_outer_space(c) -> Column:
    """Removes leading and trailing white space of any kind (tabs and newlines too)."""
    return F.btrim(as_column(c), F.lit(WHITE_SPACE))


def remove_white_space(c) -> Column:
    """Removes every white space character."""
    return F.translate(as_column(c), WHITE_SPACE, "")


def decimal_number(c) -> Column:
    """Parses decimal-number text to a finite double; anything else is NULL.

    Spark's own ``try_cast`` accepts ``nan``, ``Infinity`` and a trailing ``d``;
    checking the text first keeps those out.
    """
    text = strip_outer_space(c)
    value = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def price_number(c) -> Column:
    """Parses a price cell: removes every comma (thousands separator), then :func:`decimal_number`."""
    return decimal_number(F.translate(as_column(c), ",", ""))


def day_label_date(c) -> Column:
    """Parses a workbook day header to a date.

    All white space is removed first, so ``04/ 01/ 2021`` reads as 4 January 2021.
    The day always comes first (``d/M/yyyy``); labels that are not a real date that
    way are read as ISO ``yyyy-MM-dd``; anything else (``31/02/2021``, notes columns)
    is NULL.
    """
    text = remove_white_space(c)
    day_first = F.when(text.rlike(_DAY_FIRST_PATTERN), F.try_to_date(text, "d/M/yyyy"))
    iso = F.when(text.rlike(_ISO_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
    return F.coalesce(day_first, iso)


def iso_date(c) -> Column:
    """Parses ISO ``yyyy-MM-dd`` text (outer white space ignored); anything else is NULL."""
    text = strip_outer_space(c)
    return F.when(text.rlike(_ISO_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def strict_iso_date(c, what: str = "date") -> Column:
    """Parses ISO date text and fails the job on non-empty text that is not a date.

    NULL and empty text give NULL. The failure is raised inside the plan, by the
    task that meets the bad row, so no extra pass over the data is needed.
    """
    col = as_column(c)
    parsed = iso_date(col)
    bad = col.isNotNull() & (strip_outer_space(col) != "") & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"unreadable {what}: "), col))).otherwise(parsed)


def with_price(df: DataFrame, source: str, out: str) -> DataFrame:
    """Adds column ``out``: :func:`price_number` of ``source``, computed in stages.

    Each stage is its own projection, so the cleaned text and the cast value are
    computed once per row; inside one nested expression Spark would recompute them
    in every conditional branch that uses them.
    """
    text, value = f"_{out}_text", f"_{out}_value"
    return (
        df.withColumn(text, strip_outer_space(F.translate(F.col(source), ",", "")))
        .withColumn(value, F.when(F.col(text).rlike(_DECIMAL_PATTERN), F.col(text).try_cast("double")))
        .withColumn(out, F.when(F.abs(F.col(value)) != F.lit(float("inf")), F.col(value)))
        .drop(text, value)
    )


def with_day(df: DataFrame, source: str, out: str) -> DataFrame:
    """Adds column ``out``: :func:`day_label_date` of ``source``, the white space
    removed once in a projection of its own."""
    text = f"_{out}_text"
    day_first = F.when(F.col(text).rlike(_DAY_FIRST_PATTERN), F.try_to_date(F.col(text), "d/M/yyyy"))
    iso = F.when(F.col(text).rlike(_ISO_PATTERN), F.try_to_date(F.col(text), "yyyy-MM-dd"))
    return df.withColumn(text, remove_white_space(F.col(source))).withColumn(out, F.coalesce(day_first, iso)).drop(text)


def month_start(c) -> Column:
    """First day of the date's month."""
    return F.trunc(as_column(c), "month")
