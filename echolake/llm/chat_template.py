"""Column expressions for rendering and parsing the chat template.

A turn is ``<turn>ROLE<text>TEXT</turn>`` followed by a newline. In roles and text, backslashes are
doubled, and a backslash is inserted after any ``<`` that starts a delimiter or a special token
``<|...|>``. This prevents content from opening or closing a turn, and the escaping is lossless.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN = "<turn>"
BODY = "<text>"
CLOSE = "</turn>\n"


def escape(text: Column) -> Column:
    """Escape backslashes, template delimiters and special tokens."""
    return F.regexp_replace(text, r"(\\|<(?=/?turn>|text>|\|))", r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape` for one escaped string or a concatenation of escaped strings."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def header(role: Column) -> Column:
    """Render the role header that precedes a turn's text."""
    return F.concat(F.lit(OPEN), escape(role), F.lit(BODY))


def parse(conversation: Column) -> Column:
    """Parse a rendered conversation into an array of turns with ``role`` and ``text`` fields."""

    def parse_turn(raw_turn: Column) -> Column:
        parts = F.split(F.substr(raw_turn, F.lit(len(OPEN) + 1)), BODY, 2)
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(F.array_remove(F.split(conversation, CLOSE), ""), parse_turn)
