"""Locale-independent text helpers."""

import posixpath
import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

PREVIEW_LENGTH = 100


def ascii_lower(text: str) -> str:
    """Build SQL that lowercases only the ASCII letters in ``text``."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def ascii_upper(text: str) -> str:
    """Build SQL that uppercases only the ASCII letters in ``text``."""
    return f"translate({text}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


def preview(text: Column | str) -> Column:
    """Return the first ``PREVIEW_LENGTH`` characters, for display alongside the full text."""
    return F.substring(text, 1, PREVIEW_LENGTH)


def digest(payload: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, used to count distinct payloads of any size."""
    return F.unhex(F.sha2(payload, 256))


def glob_to_regex(pattern: str) -> str:
    """Convert a glob to a regular expression. ``*`` and ``?`` never match a slash."""
    wildcards = {"*": "[^/]*", "?": "[^/]"}
    return "".join(
        wildcards.get(char) or re.escape(char) for char in posixpath.normpath(pattern)
    )


def matches_glob(path: Column | str, pattern: str) -> Column:
    return F.regexp_like(path, F.lit(rf"^{glob_to_regex(pattern)}\z"))
