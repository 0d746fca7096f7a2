"""Column expressions on texts that run inside Spark's own code."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"


def whole_text(text: Column | str) -> Column:
    """The text as a string; null counts as empty."""
    return F.coalesce((F.col(text) if isinstance(text, str) else text).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; lower() does just that where all characters are ASCII."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def broadcast_if_small(side: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """Mark one side of a join for broadcast if counting shows that it has few rows; else Spark shuffles it."""
    return F.broadcast(side) if side.limit(most_rows + 1).count() <= most_rows else side


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id isn't in ``dropped``, whose one column names that id; rows without an id stay."""
    return docs.join(broadcast_if_small(dropped.distinct()), dropped.columns, "left_anti").select(docs.columns)
