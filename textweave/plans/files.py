"""Jobs over stored raw files: charset audit, Latin-1 rewriting, mail CSV exports,
column-oriented JSON, line corpora and stop-word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textweave.session import run_folder
from textweave.sources import files as RF
from textweave.sources.tables import read_table

JSON_COLUMN_TYPES = {"a": "bigint", "b": "double", "c": "boolean", "d": "string"}


def raw_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_files")


def encoding_audit(spark: SparkSession, root: str) -> DataFrame:
    """Charset label, decoded text and files-per-label count for every raw file."""
    return RF.encoding_audit(raw_files(spark, root))


def transcode_latin1(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Files that are not valid UTF-8, decoded as ISO-8859-1: path, UTF-8 byte length
    and text.  Each is also written as UTF-8 under its own path in ``out_root``, by default
    a new folder under the session's checkpoint folder."""
    converted = RF.latin1_to_utf8(raw_files(spark, root))
    out_root = out_root or run_folder(spark, "utf8-files")
    RF.write_text_files(converted, out_root).write.format("noop").mode("overwrite").save()
    return converted


def mail_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed message rows from the mail export CSV files."""
    return RF.mail_csv(raw_files(spark, root).filter(F.col("path").endswith(".csv")))


def json_columns_scan(spark: SparkSession, root: str) -> DataFrame:
    """Rows from column-oriented JSON files."""
    return RF.json_columns(raw_files(spark, root).filter(F.col("path").endswith(".json")), JSON_COLUMN_TYPES)


def text_lines_scan(spark: SparkSession, root: str) -> DataFrame:
    """One document per non-empty stripped line of the line-corpus files."""
    return RF.text_lines(raw_files(spark, root).filter(F.col("path").contains("/lines/")))


def stop_list_union(spark: SparkSession, root: str) -> DataFrame:
    """Distinct words of all stored stop-word lists with the number of lists."""
    return RF.stop_list_union(raw_files(spark, root).filter(F.col("path").endswith(".lst")))


STOP_LIST_UNION_SQL = """
WITH f AS (SELECT path, decode(content) AS t FROM raw_files WHERE ends_with(path, '.lst')),
w AS (SELECT DISTINCT path, trim(unnest(string_split_regex(t, '\\r?\\n')), ' ' || chr(9) || chr(10) || chr(13)) AS word FROM f)
SELECT word, count(*)::BIGINT AS n_lists FROM w WHERE word <> '' GROUP BY word
"""

TEXT_LINES_SCAN_SQL = """
WITH f AS (SELECT path, string_split_regex(decode(content), '\\r?\\n') AS lines FROM raw_files
           WHERE contains(path, '/lines/')),
l AS (SELECT path, (g.i - 1)::INT AS line_no, trim(lines[g.i], ' ' || chr(9) || chr(10) || chr(13)) AS text
      FROM f, LATERAL (SELECT unnest(range(1, len(lines) + 1)) AS i) g)
SELECT * FROM l WHERE text <> ''
"""
