"""Plain-text sources: books as tables of lines.

A book arrives either as a table with one row per line (``book_id``,
``line_no``, ``line``) or as plain-text files. Both come out as the same
``(book_id, line)`` frame, so the text statistics never care where the lines
came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_book_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of book lines (``book_id, line_no, line``)."""
    return spark.read.parquet(path)


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read plain-text files as lines, one book per file.

    Spark's text reader splits at LF, CR LF and CR, like Hadoop's
    ``textFile``. ``book_id`` is a 64-bit hash of the file path, so the same
    file always gets the same id without a global numbering pass.
    """
    return (spark.read.text(path)
            .select(F.xxhash64(F.input_file_name()).alias("book_id"), F.col("value").alias("line")))


def split_text_to_lines(texts: DataFrame, text_col: str = "text", id_col: str | None = None) -> DataFrame:
    """Split a column of whole texts into one row per line (at LF, CR LF or CR).

    ``book_id`` comes from ``id_col`` when given. A text that ends with a line
    break does not get an extra empty last line, matching the file reader.
    """
    body = F.regexp_replace(F.col(text_col), r"(\r\n|\r|\n)$", "")
    lines = F.split(body, r"\r\n|\r|\n")
    ident = F.col(id_col).cast("bigint") if id_col else F.xxhash64(F.col(text_col))
    return texts.where(F.col(text_col).isNotNull()).select(ident.alias("book_id"), F.explode(lines).alias("line"))
