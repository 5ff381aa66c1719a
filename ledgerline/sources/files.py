"""Reading CSV files from a folder (a landing folder or an export).

Two readers. read_csv uses Spark's own CSV reader with the fixed five-column
schema: the header is skipped, columns bind by position, and a field that does
not parse becomes null while the row is kept. text_lines turns the files into
the (file_name, line_no, line) layout the line loader and the landing-folder
audits work on, so they run on real files as well as on stored lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.feed import with_normalized_days
from ledgerline.sources.schema import SALES_SCHEMA


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV files at `path` in the sales schema, dates as written."""
    return (
        spark.read.schema(SALES_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def load_csv(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """read_csv with every date replaced by its normalized day."""
    return with_normalized_days(read_csv(spark, path), strict)


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line of each file at `path`: file_name, line_no (from 1), line.

    Each file is read whole by one task (wholetext) so its lines can be numbered;
    dropped files are small, and many files spread over many tasks. The final
    line feed does not make an extra empty line; a carriage return before a line
    feed stays on its line, as in the stored lines.
    """
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file_name"), F.col("value"))
    return numbered_lines(files)


def text_file_stream(spark: SparkSession, path: str) -> DataFrame:
    """The same for text files as they are dropped in a folder, with the time each was written as arrived_at."""
    files = spark.readStream.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_modification_time").alias("arrived_at"), F.col("value")
    )
    return numbered_lines(files)


def numbered_lines(files: DataFrame) -> DataFrame:
    """The lines of whole files' texts in the column `value`; other columns stay. An empty file has none."""
    kept = [c for c in files.columns if c != "value"]
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    lines = files.select(*kept, F.when(F.col("value") == "", F.array()).otherwise(F.split(body, "\n", -1)).alias("_lines"))
    return lines.select(*kept, F.posexplode("_lines").alias("_pos", "line")).select(
        *kept, (F.col("_pos") + 1).cast("long").alias("line_no"), "line"
    )
