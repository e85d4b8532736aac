"""String column expressions for whitespace tokenisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters that separate tokens: space, tab, line feed, carriage
# return, form feed and vertical tab.  No-break space is part of a word.
WHITESPACE_RUN = "[ \\t\\n\\r\\f\\x0B]+"


def whitespace_tokens(line: Column | str) -> Column:
    """Split a line on runs of whitespace, keeping empty leading/trailing tokens.

    An empty line gives one empty token, a whitespace-only line two.
    """
    col = F.col(line) if isinstance(line, str) else line
    return F.split(col, WHITESPACE_RUN, -1)


def text_lines(text: Column | str) -> Column:
    """Cut a text into lines at line feeds; the pieces keep other whitespace."""
    col = F.col(text) if isinstance(text, str) else text
    return F.split(col, "\n", -1)
