"""Line and word splitting with the console demo's rules.

Words come from splitting a line on the single space character only, like
Java's ``String.split(" ")``: leading and inner empty words are kept, trailing
empty words are dropped, an empty line gives one empty word and a line made
only of spaces gives none.  Tabs and other white space are ordinary
characters.  Lengths count Unicode code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_words(line) -> Column:
    """``array<string>`` of the words of a line (see module docstring)."""
    s = _col(line)
    stripped = F.rtrim(s)  # rtrim removes trailing U+0020 only
    return F.when((s != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(stripped, " ", -1)
    )


def code_points(text) -> Column:
    """Length in Unicode code points."""
    return F.length(_col(text)).cast("int")


def text_line_array(text) -> Column:
    """Split a text at every ``\\n``; ``k`` newlines give ``k + 1`` lines, carriage returns kept."""
    return F.split(_col(text), "\n", -1)
