"""Readers for the text tables and small column expressions that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.sources.tables import read_table

DOCUMENTS = "documents"
LABELS = "labels"
PAGES = "pages"
EMBEDDINGS = "embeddings"

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Characters beside A-Z that have a lower-case form: letters, letter-like numbers and circled letters.
OTHER_CAPITALS = r"[\p{Lu}\p{Lt}\p{Nl}\p{So}&&[^A-Z]]"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DOCUMENTS)


def text_or_empty(column: str = "text") -> Column:
    """The text column, NULL read as an empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone.

    `lower` does just that for a text without other capitals, many times faster than `translate`.
    """
    plain = (F.octet_length(text) == F.length(text)) | ~text.rlike(OTHER_CAPITALS)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
