"""Folders of raw CSV files in mixed encodings, read line by line without changing anything.

Files are split like any other text, so a large one is read by many tasks.  No
UTF-8 character contains a line feed; a file is therefore valid UTF-8 exactly if
each of its lines is.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.session import materialize

#: What Windows-1252 has in place of the control characters 0x80 to 0x9F, in order; a space marks unused codes.
WINDOWS_1252 = "€ ‚ƒ„…†‡ˆ‰Š‹Œ Ž  ‘’“”•–—˜™š›œ žŸ"


def from_windows_1252(data: Column) -> Column:
    """Bytes in Windows-1252 as text; unused codes become U+FFFD."""
    codes = "".join(map(chr, range(0x80, 0xA0)))
    return F.translate(F.decode(data, "ISO-8859-1"), codes, WINDOWS_1252.replace(" ", "�"))


def _local_path(path: Column) -> Column:
    """The path of a file's address, without its file system and with its escaped characters."""
    return F.url_decode(F.replace(F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line after the first of every CSV file below `folder`: path, row_no, encoding, names and cells.

    A file is read as UTF-8 if it is valid, else as Windows-1252.  Only a line
    feed ends a line.  `path` is relative to the folder and `row_no` starts at
    1; names (line 1) and cells are split on commas, and otherwise left as they are.
    """
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(folder, lineSep="\n")
    lines = lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), F.col("value").cast("binary").alias("data"),
    )
    # Stored once, as the numbers of lines must be the same below.
    lines = materialize(lines, "raw-lines")
    text = F.col("data").cast("string")
    blocks = lines.groupBy("file", "block").agg(F.min("id").alias("first"), F.count("*").alias("n"), F.bool_and(F.is_valid_utf8(text)).alias("valid"))
    file = Window.partitionBy("file")
    before = F.sum("n").over(file.orderBy("block").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    blocks = blocks.select("file", "block", (before - F.col("first")).alias("shift"), F.bool_and("valid").over(file).alias("valid"))
    decoded = F.when(F.col("valid"), text).otherwise(from_windows_1252(F.col("data")))
    rows = lines.join(blocks, ["file", "block"]).select("file", "valid", (F.col("id") + F.col("shift")).alias("row_no"), F.split(decoded, ",", -1).alias("cells"))
    names = rows.where("row_no = 0").select("file", F.col("cells").alias("names"))
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    path = _local_path(F.col("file"))
    relative = F.when(path.startswith(root), F.substring(path, F.lit(len(root) + 1), F.length(path))).otherwise(path)
    return rows.where("row_no > 0").join(names, "file").select(
        relative.alias("path"), "row_no", F.when(F.col("valid"), "UTF-8").otherwise("Windows-1252").alias("encoding"), "names", "cells"
    )
