"""Column expressions that parse and clean the raw catalogue and ratings fields.

Every function here returns a ``Column`` built from Spark's built-in functions, so
the work stays inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode white space plus the four
# ASCII information separators (0x1c-0x1f), which Java's (?U)\s leaves out.
SPACE_CLASS = r"[\s\x1c-\x1f]"
_LEADING_TRAILING_SPACE = rf"(?U)^{SPACE_CLASS}+|{SPACE_CLASS}+$"

# A plain decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), an optional exponent, surrounded by optional white space.
_NUMBER = rf"(?U)^{SPACE_CLASS}*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?{SPACE_CLASS}*$"
# How nearly all ratings are written; looked up first because that is much cheaper than _NUMBER.
_USUAL_NUMBERS = [f"{half / 2:.1f}" for half in range(1, 11)] + [str(whole) for whole in range(1, 6)]
# Words that a float parser turns into NaN or an infinity.
_NON_FINITE = rf"(?iU)^{SPACE_CLASS}*[+-]?(nan|inf|infinity){SPACE_CLASS}*$"
# A release year: exactly four decimal digits in parentheses.
_YEAR_GROUP = r"\(([0-9]{4})\)"
# Unix seconds written as an integer, optionally with a '.0' suffix.
_EPOCH_SECONDS = r"^-?[0-9]+(\.0)?$"
# The last second, before or after 1970, that a timestamp with microseconds can hold.
_LAST_SECOND = 9_223_372_036_853

MIN_RATING = 0.5
MAX_RATING = 5.0


def strip_space(c: Column) -> Column:
    """Removes leading and trailing white space of any kind, tabs included."""
    return F.regexp_replace(c, _LEADING_TRAILING_SPACE, "")


def is_number(text: Column) -> Column:
    """True when the text is a plain decimal number (see ``_NUMBER``)."""
    return text.rlike(_NUMBER)


def is_non_finite_word(text: Column) -> Column:
    """True for 'nan', 'inf', 'infinity' in any case and with an optional sign."""
    return text.rlike(_NON_FINITE)


def rating_value(text: Column) -> Column:
    """The rating as a double when it is a plain number, else null."""
    usual = F.when(text.isin(_USUAL_NUMBERS), text.try_cast("double"))
    return usual.when(is_number(text), strip_space(text).try_cast("double"))


def rating_reason(text: Column) -> Column:
    """Why a rating field fails: null when it is a valid rating.

    'not_a_number' for text that is no number, 'out_of_range' for numbers outside
    [0.5, 5.0] and for NaN and the infinities.
    """
    value = rating_value(text)
    return (
        F.when(value.isNotNull() & value.between(MIN_RATING, MAX_RATING), F.lit(None).cast("string"))
        .when(value.isNotNull() | is_non_finite_word(text), F.lit("out_of_range"))
        .otherwise(F.lit("not_a_number"))
    )


def year_digits(title: Column) -> Column:
    """The digits of the first '(dddd)' group of a title, or '' when there is none."""
    return F.regexp_extract(title, _YEAR_GROUP, 1)


def title_year(title: Column) -> Column:
    """Release year from the first '(dddd)' group, else null."""
    digits = year_digits(title)
    return F.when(digits != "", digits.try_cast("int"))


def title_clean(title: Column) -> Column:
    """Removes every copy of the first '(dddd)' text and strips; titles without one stay as they are."""
    digits = year_digits(title)
    group = F.concat(F.lit("("), digits, F.lit(")"))
    return F.when(digits != "", strip_space(F.replace(title, group, F.lit("")))).otherwise(title)


def split_labels(genres: Column) -> Column:
    """Splits a genres field on every '|', keeping empty labels."""
    return F.split(genres, r"\|", -1)


def genre_set(genres: Column) -> Column:
    """Distinct labels in code-point order, joined with '|'. '' stays ''."""
    return F.array_join(F.array_sort(F.array_distinct(split_labels(genres))), "|")


def review_key(user_id: Column, movie_id: Column) -> Column:
    """'r' + user id + '_' + movie id; repeats when the pair repeats."""
    return F.concat(F.lit("r"), user_id, F.lit("_"), movie_id)


def event_time(rated_at: Column) -> Column:
    """rated_at as a UTC timestamp when it is whole Unix seconds (a '.0' suffix allowed), else null.

    Seconds that no timestamp can hold are null too.
    """
    seconds = F.regexp_replace(rated_at, r"\.0$", "").try_cast("bigint")
    held = seconds.between(-_LAST_SECOND, _LAST_SECOND)
    return F.when(rated_at.rlike(_EPOCH_SECONDS) & held, F.timestamp_seconds(F.when(held, seconds)))


# Release eras: (label, first year, first year after) - left-closed ranges.
ERAS = (
    ("<1980", 1900, 1980),
    ("1980-1989", 1980, 1990),
    ("1990-1999", 1990, 2000),
    ("2000-2009", 2000, 2010),
    ("2010-2019", 2010, 2020),
    (">=2020", 2020, 2025),
)


def era_label(year: Column, eras=ERAS) -> Column:
    """The era whose range holds the year; null for a null year or one outside every era."""
    expr = F.lit(None).cast("string")
    for label, start, end in reversed(eras):
        expr = F.when((year >= start) & (year < end), F.lit(label)).otherwise(expr)
    return expr


def underscore_spaces(label: Column) -> Column:
    """Replaces each space by '_', as in the count_ and avg_rating_ feature names."""
    return F.replace(label, F.lit(" "), F.lit("_"))


# The same white space as SPACE_CLASS, written for RE2 (DuckDB) in reference SQL.
SPACE_CLASS_SQL = r"[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
STRIP_SQL = rf"'^{SPACE_CLASS_SQL}+|{SPACE_CLASS_SQL}+$'"
NUMBER_SQL = rf"'^{SPACE_CLASS_SQL}*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?{SPACE_CLASS_SQL}*$'"
NON_FINITE_SQL = rf"'(?i)^{SPACE_CLASS_SQL}*[+-]?(nan|inf|infinity){SPACE_CLASS_SQL}*$'"
ERA_SQL = """CASE WHEN year >= 1900 AND year < 1980 THEN '<1980'
     WHEN year >= 1980 AND year < 1990 THEN '1980-1989'
     WHEN year >= 1990 AND year < 2000 THEN '1990-1999'
     WHEN year >= 2000 AND year < 2010 THEN '2000-2009'
     WHEN year >= 2010 AND year < 2020 THEN '2010-2019'
     WHEN year >= 2020 AND year < 2025 THEN '>=2020' END"""
