"""Parse and encode individual CSV records using RFC 4180 quoting.

Spark's ``from_csv`` silently repairs malformed quoting and needs the column count up front, and ``to_csv``
quotes fields unnecessarily. These expressions are strict for both reading and writing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)


@dataclass(frozen=True)
class Dialect:
    """CSV format options.

    Attributes:
        separator: The field delimiter.
        quote: The character that encloses a quoted field.
        escape: The character that escapes a quote, or itself, in a quoted field. By default quotes are doubled.
        quote_all: Whether to quote every field on write, rather than only those that need it.
        terminator: The record terminator. On read, LF and CRLF are interchangeable, and any other terminator
            ends a record wherever it appears.
        multiline: Whether a quoted field may contain LF or CRLF. Disabling this makes reads cheaper.
    """

    separator: str = ","
    quote: str = '"'
    escape: str | None = None
    quote_all: bool = False
    terminator: str = "\n"
    multiline: bool = True

    def __post_init__(self) -> None:
        if (
            len(self.separator) != 1
            or len(self.quote) != 1
            or self.separator == self.quote
        ):
            raise ValueError(
                "separator and quote must be two different single characters"
            )
        if self.escape is not None and (
            len(self.escape) != 1 or self.escape in (self.separator, self.quote)
        ):
            raise ValueError(
                "escape must be a single character other than the separator and the quote"
            )
        if not self.terminator:
            raise ValueError("terminator must not be empty")


STANDARD = Dialect()


def is_well_formed(line: Column, dialect: Dialect = STANDARD) -> Column:
    """Check that each field is either fully quoted with inner quotes escaped, or has no quotes or line breaks."""
    return line.rlike(rf"\A{_record_pattern(dialect)}\z")


def split_records(text: Column, dialect: Dialect = STANDARD) -> Column:
    """Split LF-terminated text into records. A line that doesn't start a well-formed record is its own record."""
    return regexp_extract_all(
        text, lit(rf"({_record_pattern(dialect)}\r?|[^\n]*+)\n"), 1
    )


def split_cells(line: Column, dialect: Dialect = STANDARD) -> Column:
    """Split a record into unquoted, untrimmed fields, or return null if malformed. An empty line has one field."""
    separator = _escape_regex(dialect.separator)
    raw_cells = regexp_extract_all(
        concat(line, lit(dialect.separator)),
        lit(f"({_cell_pattern(dialect)}){separator}"),
        1,
    )
    unquoted_cells = transform(raw_cells, lambda cell: _unquote(cell, dialect))
    is_plain = ~_contains_any(line, dialect.quote + "\r\n")
    return when(is_plain, split(line, separator)).when(
        is_well_formed(line, dialect), unquoted_cells
    )


def encode_line(cells: Sequence[Column], dialect: Dialect = STANDARD) -> Column:
    """Encode string columns as one CSV record without a terminator. Nulls are written as empty fields."""

    def encode_cell(cell: Column) -> Column:
        text = coalesce(cell, lit(""))
        if dialect.quote_all:
            return _quote(text, dialect)
        needs_quotes = _contains_any(text, dialect.separator + dialect.quote + "\r\n")
        return when(needs_quotes, _quote(text, dialect)).otherwise(text)

    return concat_ws(dialect.separator, *map(encode_cell, cells))


def _quote(text: Column, dialect: Dialect) -> Column:
    quote = lit(dialect.quote)
    if dialect.escape:
        text = replace(text, lit(dialect.escape), lit(dialect.escape * 2))
    return concat(
        quote,
        replace(text, quote, lit((dialect.escape or dialect.quote) + dialect.quote)),
        quote,
    )


def _unquote(cell: Column, dialect: Dialect) -> Column:
    inner = substring(cell, 2, length(cell) - 2)
    unescaped = regexp_replace(
        inner, f"{_escape_regex(dialect.escape or dialect.quote)}(.)", "$1"
    )
    return when(cell.startswith(dialect.quote), unescaped).otherwise(cell)


def _contains_any(text: Column, characters: str) -> Column:
    return reduce(or_, (text.contains(character) for character in characters))


def _record_pattern(dialect: Dialect) -> str:
    cell = _cell_pattern(dialect)
    return f"(?:{cell})(?:{_escape_regex(dialect.separator)}(?:{cell}))*+"


def _cell_pattern(dialect: Dialect) -> str:
    # Possessive quantifiers stop Java's regex engine from recursing and overflowing the stack on long fields.
    separator, quote, escape = map(
        _escape_regex,
        (dialect.separator, dialect.quote, dialect.escape or dialect.quote),
    )
    return rf"{quote}(?:[^{quote}{escape}]++|{escape}[{quote}{escape}])*+{quote}|[^{quote}{separator}\r\n]*+"


def _escape_regex(character: str) -> str:
    return character if character.isalnum() else "\\" + character
