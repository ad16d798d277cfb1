"""Column expressions for splitting raw lines and texts.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors.  The splitting rules follow the
feeds' plain formats: tab- or comma-separated fields with no quoting, and
texts whose tokens are separated by the space character U+0020 only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"
COMMA = ","
SPACE = " "

# Time layouts of the feeds: tweets and crawl lines carry a trailing 'Z',
# user posts carry none; both are read as UTC.
UTC_Z_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
UTC_NAIVE_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value: str | Column, sep: str) -> Column:
    """Split at every separator, keeping empty and trailing fields."""
    return F.split(col(value), sep, -1)


def field(fields: str | Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split line, null when the line is shorter."""
    return F.get(col(fields), i)


def tokens(text: str | Column) -> Column:
    """Space-separated tokens with empty pieces dropped; null text gives []."""
    return F.array_remove(F.split(F.coalesce(col(text), F.lit("")), SPACE), "")


def corpus_words(text: str | Column) -> Column:
    """Word-vector training words of a text.

    Trailing spaces are removed, then the text is split at every space, so
    leading and inner runs of spaces leave empty strings that stay as words.
    An empty or all-space text gives an empty list.
    """
    trimmed = F.rtrim(F.coalesce(col(text), F.lit("")))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, SPACE, -1)
    )


def hashtags(text: str | Column) -> Column:
    """Tokens of a text that start with '#', unchanged, in order, with repeats."""
    return F.filter(tokens(text), lambda t: t.startswith("#"))


def first_token(s: str | Column) -> Column:
    """First non-empty space-separated token (null when there is none)."""
    return F.get(tokens(s), 0)


def has_non_space(s: str | Column) -> Column:
    """True when the string holds a character other than the space."""
    return F.coalesce(F.size(tokens(s)) > 0, F.lit(False))


def fold_hashtag(tag: str | Column) -> Column:
    """Fold case and punctuation out of a tag: '#CityPulse!' -> '#citypulse'.

    Drops every character that is not a Unicode letter, decimal digit or '_'
    (leading '#' included), lower-cases the rest and puts one '#' in front.
    A tag with nothing left folds to '#'.
    """
    core = F.regexp_replace(col(tag), r"[^\p{L}\p{Nd}_]", "")
    # Their full lower case depends on the place in the word or has two characters.
    core = F.lower(F.translate(core, "İΣ", "iσ"))
    return F.concat(F.lit("#"), core)


def utc_time_z(s: str | Column) -> Column:
    """Parse 'YYYY-MM-DDTHH:MM:SSZ' as UTC; anything else gives null."""
    c = col(s)
    return F.when(
        c.rlike(UTC_Z_PATTERN),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )


def utc_time_naive(s: str | Column) -> Column:
    """Parse 'YYYY-MM-DDTHH:MM:SS' as UTC; anything else gives null."""
    c = col(s)
    return F.when(
        c.rlike(UTC_NAIVE_PATTERN),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )


def digits_to_int(s: str | Column) -> Column:
    """An all-digit string as INT; empty, signed, non-digit or too large gives null."""
    c = col(s)
    return F.when(c.rlike(r"\A[0-9]+\z"), c.try_cast("int"))
