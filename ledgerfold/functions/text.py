"""Normalisation of free-text keys."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_replace,
    sha2,
    substring,
    translate,
    trim,
)

FILE_STEM_PATTERN = r"[A-Za-z0-9_]+-[0-9a-f]{24}"


def fold(text: Column | str) -> Column:
    """Trim spaces and uppercase ASCII letters. Unlike ``upper``, this leaves non-ASCII letters unchanged."""
    return translate(trim(text), string.ascii_lowercase, string.ascii_uppercase)


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def file_stem(key: Column) -> Column:
    """Build a file name that is safe on any file system and unique per key, including null and empty keys.

    The name is a readable slug followed by a hash of the full key to prevent collisions.
    """
    sanitised = btrim(regexp_replace(key, "[^A-Za-z0-9]+", "_"), lit("_"))
    slug = coalesce(empty_as_null(substring(sanitised, 1, 60)), lit("unnamed"))
    digest = sha2(coalesce(concat(lit("="), key), lit("")), 256)
    return concat(slug, lit("-"), substring(digest, 1, 24))
