"""Column expressions that parse the raw text exports.

The exports were written for a JVM reader that split lines with ``String.split`` (which drops
trailing empty fields), parsed ids with ``Integer.parseInt`` (an optional sign and ASCII
digits, nothing else, within 32-bit range) and trimmed names with ``String.trim`` (which strips
every character from U+0000 to U+0020). These expressions reproduce those rules with Spark
built-ins only, so parsing stays inside whole-stage code generation.

Regular expressions end in ``\\z`` rather than ``$``: in Java ``$`` also matches before a final
line terminator, which would let a line ending in ``\\r`` or ``\\n`` pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An id or count: optional sign, ASCII digits.
INT_TOKEN = r"[+-]?[0-9]+"
# A play line: three such tokens separated by single spaces; trailing spaces are ignored.
PLAY_LINE = rf"^{INT_TOKEN} {INT_TOKEN} {INT_TOKEN} *\z"
# An alias line: two tokens separated by one tab; trailing tabs are ignored.
ALIAS_LINE = rf"^{INT_TOKEN}\t{INT_TOKEN}\t*\z"
# Characters String.trim removes from both ends of a name.
JAVA_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def int32_token(token: Column) -> Column:
    """``token`` as an int when it is an optional sign and ASCII digits within 32-bit range."""
    return F.when(token.rlike(rf"^{INT_TOKEN}\z"), token.try_cast("int"))


def java_trim(text: Column) -> Column:
    """Strip characters U+0000 to U+0020 from both ends, leaving every other character."""
    return F.regexp_replace(text, JAVA_TRIM, "")


def play_line_fields(value: Column) -> tuple[Column, Column, Column]:
    """(user_id, artist_id, play_count) of a play line, all null when its shape is wrong.

    A field that overflows 32 bits is null by itself, so a line is valid only when none of
    the three is null.
    """
    parts = F.when(value.rlike(PLAY_LINE), F.split(value, " "))
    return (
        F.get(parts, 0).try_cast("int"),
        F.get(parts, 1).try_cast("int"),
        F.get(parts, 2).try_cast("int"),
    )


def alias_line_fields(value: Column) -> tuple[Column, Column]:
    """(bad_id, good_id) of an alias line, null when the line is invalid."""
    parts = F.when(value.rlike(ALIAS_LINE), F.split(value, "\t"))
    return F.get(parts, 0).try_cast("int"), F.get(parts, 1).try_cast("int")


def name_line_fields(value: Column) -> tuple[Column, Column]:
    """(artist_id, name) of an artist name line; artist_id is null when the line is invalid.

    The id is the text before the first tab; the name is everything after it, trimmed like
    ``String.trim``. Inner tabs and all other characters stay in the name.
    """
    tab = F.instr(value, "\t")
    artist_id = F.when(tab > 0, int32_token(F.substring_index(value, "\t", 1)))
    name = F.when(tab > 0, java_trim(F.substr(value, tab + 1)))
    return artist_id, name
