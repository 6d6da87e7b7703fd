"""Sources: flight records (Parquet, CSV files, raw CSV lines) and book text."""
from skyroutes.sources.text import read_book_lines, read_text_lines, split_text_to_lines

__all__ = [
    "read_book_lines",
    "read_text_lines",
    "split_text_to_lines",
]
