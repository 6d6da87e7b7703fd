"""Flight and text sources on small inputs the tests build, dirt included.

All flight lines below are made up for the tests.
"""

import os
import tempfile

from skyroutes.functions.columns import FLIGHT_COLUMNS
from skyroutes.sources.text import read_text_lines, split_text_to_lines

HEADER = ",".join(FLIGHT_COLUMNS)


def record(day=1, carrier="AA", num=10, origin="ATL", dest="BOS", arr_delay="5", distance="946", extra=""):
    values = ["2007", "1", str(day), "1", "700", "700", "900", "900", carrier, str(num), "N1", "120", "120", "100",
              arr_delay, "0", origin, dest, distance, "5", "10", "0", "NA", "0", "NA", "NA", "NA", "NA", "NA"]
    return ",".join(values) + extra


def test_text_sources(spark):
    folder = tempfile.mkdtemp(prefix="skyroutes-text-")
    with open(os.path.join(folder, "book.txt"), "w", newline="") as f:
        f.write("\ufeffuno dos\r\n\r\ntres\n")
    lines = read_text_lines(spark, folder)
    # The text reader drops the byte-order mark at the start of a file.
    assert [r.line for r in lines.collect()] == ["uno dos", "", "tres"]
    assert lines.select("book_id").distinct().count() == 1
    texts = spark.createDataFrame([(7, "a b\nc\r\nd\n")], "doc_id long, text string")
    split = split_text_to_lines(texts, id_col="doc_id")
    assert [(r.book_id, r.line) for r in split.collect()] == [(7, "a b"), (7, "c"), (7, "d")]
