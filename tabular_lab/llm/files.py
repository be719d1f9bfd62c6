"""Write binary files from a DataFrame and read them back, on any store that Spark can reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: An empty skippable Zstandard frame. Spark's text writer puts it after each file's content,
#: where readers of Zstandard files pass over it.
FILE_END = b"P*M\x18\x00\x00\x00\x00"


def write_files(contents: DataFrame, content: str, folder: str) -> None:
    """Write each row's binary ``content`` as one file of ``folder``, followed by FILE_END.

    The text writer passes bytes through unchanged and commits each task's files once, so a
    retried task leaves no second copy.
    """
    raw: Column = F.col(content).cast("string")
    (
        contents.select(raw.alias("value"))
        .write.option("maxRecordsPerFile", 1)
        .option("lineSep", FILE_END.decode("ascii"))
        .text(folder)
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row (path, length, content) for each file that write_files left in ``folder``."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).filter("length > 0")
