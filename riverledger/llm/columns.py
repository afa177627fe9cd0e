"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def sanitize_text(col_name: str = "text") -> Column:
    """Convert nulls to empty strings and malformed UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(col_name), F.lit("")).alias(col_name)


def count_matches(text: Column, pattern: str) -> Column:
    """Return the number of regex matches as a long."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def extract_host(url_col: str) -> Column:
    """Extract the lowercase host from a URL. A bare hostname is accepted, and null yields the empty string."""
    return F.coalesce(F.regexp_extract(F.lower(url_col), _HOST_PATTERN, 1), F.lit(""))


def null_safe_join_key(col_name: str) -> Column:
    """Encode a column as a non-null string join key, so that nulls match only each other."""
    return F.coalesce(F.concat(F.lit("="), F.col(col_name).cast("string")), F.lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
