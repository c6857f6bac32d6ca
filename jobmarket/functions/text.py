"""String helpers shared by ingestion, curation and the audits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the separators U+001C to U+001F. Spark's `trim` and `\s` cover only a few.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regex. Java matches this form three times faster than the list above.
WHITESPACE_PATTERN = r"[\p{Z}\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85]+"

# The Russian alphabet only: Uzbek letters such as ў and қ need no translation.
RUSSIAN_LETTER_PATTERN = "[А-яЁё]"

LIST_SEPARATOR = ";"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def default_if_empty(text: Column | str, default: str) -> Column:
    """Replace nulls and empty strings with ``default``. Whitespace-only strings are preserved."""
    return F.coalesce(null_if_empty(text), F.lit(default))


def clean_text(text: Column | str) -> Column:
    """Collapse consecutive whitespace to one space and trim. Return null if the result is empty."""
    return null_if_empty(F.trim(F.regexp_replace(text, WHITESPACE_PATTERN, " ")))


def has_russian_letter(text: Column | str) -> Column:
    return F.rlike(text, F.lit(RUSSIAN_LETTER_PATTERN))


def split_list(text: Column | str) -> Column:
    """Split on ``;`` and strip each element, keeping empty strings and duplicates."""
    return F.transform(F.split(text, LIST_SEPARATOR), strip)


def join_list(items: Column | str) -> Column:
    """Join array elements with ``;``. A null array yields an empty string."""
    return F.concat_ws(LIST_SEPARATOR, items)
