"""Text sources and sinks: lines in and out of files, rows as JSON lines.

These are the file forms of a socket text source (one string per line-feed delimited
record) and of a print sink (one text line per record).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps are written with all six fraction digits so that they read back to the
# same microsecond.
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_lines(spark: SparkSession, path: str, streaming: bool = False,
               line_sep: str = "\n") -> DataFrame:
    """One row (``value``) per record of the text files under ``path``, split at
    ``line_sep`` only: a carriage return stays part of its line."""
    reader = spark.readStream if streaming else spark.read
    return reader.option("lineSep", line_sep).option("wholetext", "false").text(path)


def as_lines(df: DataFrame) -> DataFrame:
    """A single ``value`` column: strings as they are, other rows as JSON objects."""
    fields = df.schema.fields
    if len(fields) == 1 and isinstance(fields[0].dataType, T.StringType):
        return df.select(F.col(fields[0].name).alias("value"))
    return df.select(F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("value"))


def write_lines(df: DataFrame, path: str, single_writer: bool = False,
                mode: str = "errorifexists") -> None:
    """Write each row as one text line (see ``as_lines``). One file only on request:
    a single writer is one task for the whole output."""
    lines = as_lines(df)
    if single_writer:
        lines = lines.repartition(1)
    lines.write.mode(mode).option("lineSep", "\n").text(path)


def write_json_lines(df: DataFrame, path: str, read_back: bool = False,
                     mode: str = "errorifexists") -> DataFrame | None:
    """Write rows as JSON lines; with ``read_back`` return the rows parsed from the files."""
    write_lines(df, path, mode=mode)
    if read_back:
        spark = df.sparkSession
        return spark.read.schema(df.schema).options(**JSON_OPTIONS).json(path)
    return None
