"""Column expressions for text that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The six ASCII white-space characters that separate words.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def whole_text(name: str) -> Column:
    """The text column as a string; NULL counts as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def without_blanks(text: Column) -> Column:
    return F.translate(text, BLANKS, "")


def words_of(text: Column) -> Column:
    """Array of the text's words, in order."""
    return F.filter(F.split(text, BLANK_RUN), lambda word: word != "")
