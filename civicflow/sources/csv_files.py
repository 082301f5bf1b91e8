"""Delivered CSV files as tables of text: quote-aware records, with columns bound by each file's own header.

A file is one row that holds its whole text, so a record may span lines and every file can have other columns in another order.
Records are cut out with column expressions in the task that reads the file; everything after that is one row for each
record.  Spark holds a text value of up to about a gigabyte; larger exports must be delivered in parts.

Fields are separated by commas.  One that starts with a quote runs to the closing quote and may hold commas, line breaks and doubled
quotes.  Records end in LF or CRLF, the last one perhaps in nothing; empty lines and a leading byte-order mark are passed over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.text import normalize_header_name
from civicflow.schemas import RAW_COLUMNS

# Possessive repeats never look back, so long fields take neither stack nor repeated scans.
QUOTED = r'"((?:[^"]++|"")*+)"([^,\n]*+)'
FIELD = r'(?:"(?:[^"]++|"")*+"[^,\n]*+|[^",\n][^,\n]*+|)'
RECORD = rf"{FIELD}(?:,{FIELD})*+(?:\n|\z)"


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, file_name, received_at, content) of all files under a path; a file counts as received when it was last changed."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"), F.col("value").alias("content"))


def _fields(record: Column) -> Column:
    """The fields of a record as they stand in the file.  The comma put before the first one makes all alike."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), F.lit(1))


def _value(field: Column) -> Column:
    """A field without its quotes."""
    inner = F.replace(F.regexp_extract(field, QUOTED, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, QUOTED, 2))).otherwise(field)


def parse_csv_files(files: DataFrame) -> DataFrame:
    """(file_path, columns, records, fault) for each file: normalised column names and the fields of every later record.

    ``fault`` is ``unclosed_quote`` or ``record_too_long`` (more fields than the header) for files that can't be read, else NULL.
    """
    text = F.regexp_replace("content", r"\A\x{FEFF}", "")
    cut = files.select("file_path", text.alias("text"), F.regexp_extract_all(text, F.lit(RECORD), F.lit(0)).alias("lines"))
    lines = F.filter(F.transform("lines", lambda x: F.regexp_replace(x, r"\r?\n\z", "")), lambda x: x != "")
    split = cut.select("file_path", F.transform(lines, _fields).alias("records"), (F.array_join("lines", "") != F.col("text")).alias("unclosed"))
    header = F.coalesce(F.get("records", F.lit(0)), F.array().cast("array<string>"))
    named = split.withColumn("columns", F.transform(header, lambda x: normalize_header_name(_value(x))))
    too_long = F.exists("records", lambda r: F.size(r) > F.size("columns"))
    return named.select("file_path", "columns", F.slice("records", 2, F.greatest(F.size("records"), F.lit(1))).alias("records"),
                        F.when(F.col("unclosed"), "unclosed_quote").when(too_long, "record_too_long").alias("fault"))


def csv_rows(parsed: DataFrame) -> DataFrame:
    """One row for each record of the readable files, with ``line_no`` in file order (the header is 1) and the export
    columns as text.  Columns that the file or the record lacks are NULL, further ones are left out."""
    rows = parsed.where("fault IS NULL").select("file_path", "columns", F.posexplode("records").alias("at", "fields"))
    return rows.select("file_path", (F.col("at") + 2).cast("long").alias("line_no"),
                       *[_value(F.get("fields", F.array_position("columns", F.lit(c)).cast("int") - 1)).alias(c) for c in RAW_COLUMNS])


def missing_columns(parsed: DataFrame, needed: list[str]) -> DataFrame:
    """(file_path, missing) for files whose header lacks some of ``needed``."""
    missing = F.array_except(F.array(*map(F.lit, needed)), "columns")
    return parsed.select("file_path", missing.alias("missing")).where(F.size("missing") > 0)
