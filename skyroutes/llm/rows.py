"""Telling the rows of a table of documents apart where ids repeat."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key() -> Column:
    """A number for each pair of ``doc_id`` and ``text``; only rows that are equal in both share one."""
    return F.xxhash64("doc_id", "text")
