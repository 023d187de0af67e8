"""Readers for raw action and order files."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.parsing import parse_strict_json
from rankflow.sources.schemas import APP_ACTIONS, SOURCE_COLUMNS, TRADE_ORDERS, to_ddl

# RFC 4180: quotes inside a quoted value are doubled, and there is no other escape character.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_action_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every line of the JSON Lines files in ``<input_dir>/load_date=<yyyyMMdd>/``.

    Returns load_date, file, line and the parsed ``action``, which is null unless the line is
    exactly one JSON object whose values match the schema.
    """
    lines_df = spark.read.schema("line string").text(input_dir)
    is_input_empty = "load_date" not in lines_df.columns and not lines_df.inputFiles()
    load_date = F.lit(None) if is_input_empty else F.col("load_date")
    return lines_df.select(
        load_date.cast("long").alias("load_date"),
        F.col("_metadata.file_path").alias("file"),
        "line",
        parse_strict_json(F.col("line"), to_ddl(APP_ACTIONS)).alias("action"),
    )


def read_order_extracts(
    spark: SparkSession, input_dir: str, line_sep: str | None = None
) -> DataFrame:
    """Read orders from the CSV files in ``<input_dir>/imp_date=<yyyyMMdd>/``.

    An empty field is null and a quoted one, ``""``, is an empty string. ``unparsed`` holds the raw
    text of records that do not match the schema. A mismatched header raises an error.

    Set ``line_sep`` explicitly for files with CRLF line endings. With auto-detection, the parser
    also converts CRLF to LF inside quoted values.
    """
    return spark.read.csv(
        input_dir,
        schema=to_ddl({**TRADE_ORDERS, "unparsed": "string"}),
        columnNameOfCorruptRecord="unparsed",
        enforceSchema=False,
        multiLine=True,
        lineSep=line_sep,
        # Empty strings are read as null by default, so use a sentinel that appears in no file.
        nullValue=uuid.uuid4().hex,
        **CSV_DIALECT,
    )


def read_stream(
    spark: SparkSession,
    table_name: str,
    input_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the source table's schema."""
    reader = spark.readStream.schema(to_ddl(SOURCE_COLUMNS[table_name]))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)
