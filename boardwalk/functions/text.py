"""Text expressions for posting normalisation.

Whitespace follows Python's ``str.isspace``: U+0009..U+000D, U+001C..U+001F,
U+0085 and every Unicode separator (category Z).  Java's ``\\s`` is narrower,
so the class is spelled out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# One whitespace character, as Python's str.isspace() defines it.
WS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
# A comma, optional whitespace, two capitals, then a non-word character or the end.
STATE_CODE = r",[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*[A-Z]{2}([^\p{L}\p{N}_]|$)"
# An HTML tag: '<', one or more characters other than '>', '>'.
TAG = r"<[^>]+>"
# Substrings that mark a location as US, compared lower-cased.
US_HINTS = ("us", "u.s.", "united states")
# Role families: substrings of the lower-cased title.
ROLE_FAMILIES = {
    "DS": ("data scientist", "data science", "analytics"),
    "DE": ("data engineer",),
    "MLE": ("machine learning", "ml engineer", "mle"),
}


def strip(c: Column) -> Column:
    """Remove whitespace at both ends (Python's ``str.strip()``)."""
    return F.regexp_replace(c, rf"^{WS}+|{WS}+$", "")


def clean_html(html: Column) -> Column:
    """Tags become one space, whitespace runs collapse to one space, ends trimmed.

    Entities stay encoded; after the collapse every whitespace run is a single
    ASCII space, so a plain space trim finishes the job.
    """
    no_tags = F.regexp_replace(F.coalesce(html, F.lit("")), TAG, " ")
    return F.trim(F.regexp_replace(no_tags, f"{WS}+", " "))


def is_us_location(location: Column, hints: Sequence[str] = US_HINTS) -> Column:
    """Loose US test: a lower-cased substring hint, or ', XX' as a state code."""
    low = F.lower(location)
    hinted = None
    for hint in hints:
        term = low.contains(hint)
        hinted = term if hinted is None else (hinted | term)
    coded = location.rlike(STATE_CODE)
    test = coded if hinted is None else (hinted | coded)
    return F.coalesce((location != F.lit("")) & test, F.lit(False))


def job_text(title: Column, location: Column, description: Column) -> Column:
    """Title, then location and description when non-empty, joined by blank lines."""
    sep = F.lit("\n\n")
    return F.concat(
        title,
        F.when(location != "", F.concat(sep, location)).otherwise(F.lit("")),
        F.when(description != "", F.concat(sep, description)).otherwise(F.lit("")),
    )


def content_hash(title: Column, location: Column, description: Column) -> Column:
    """Hex SHA-256 of ``title|location|description`` (both pipes always present)."""
    return F.sha2(F.concat(title, F.lit("|"), location, F.lit("|"), description), 256)


def role_family(title: Column, family: str) -> Column:
    """True when the lower-cased title contains one of the family's substrings."""
    low = F.lower(title)
    out = None
    for needle in ROLE_FAMILIES[family]:
        term = low.contains(needle)
        out = term if out is None else (out | term)
    return F.coalesce(out, F.lit(False))


# ISO 8601 date or date-time, optionally with fractional seconds and an offset.
ISO_DATETIME = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
)
# Extra formats read as midnight UTC.
DATE_FORMATS = ("MMMM d, yyyy", "M/d/yyyy")


def parse_posted_at(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """ISO 8601 (offset honoured, none means UTC) or one of ``formats``; else null."""
    iso = F.when(text.rlike(ISO_DATETIME), F.try_to_timestamp(text))
    tries = [iso] + [F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats]
    return F.coalesce(*tries)
