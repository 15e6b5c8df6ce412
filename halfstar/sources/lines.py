"""Read and parse ``::``-delimited text files with no header or quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    left,
    length,
    lit,
    size,
    split,
    trim,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from halfstar.sources.files import HadoopPath, list_input_files
from halfstar.sources.tables import create_small_table

DELIMITER = "::"
STATUS_ACCEPTED = "ok"

# Up to 18 digits always fit in a 64-bit integer.
_INTEGER_PATTERN = "[0-9]{1,18}"
_DECIMAL_PATTERN = rf"-?{_INTEGER_PATTERN}(?:\.[0-9]+)?"
# Rating line fields: user, movie, rating and timestamp. Each may be space-padded, empty or NA.
_RATING_LINE_PATTERN = DELIMITER.join(
    f" *+(?:{pattern}|NA)? *+"
    for pattern in (
        _INTEGER_PATTERN,
        _INTEGER_PATTERN,
        _DECIMAL_PATTERN,
        _INTEGER_PATTERN,
    )
)
_RATING_FIELDS = {
    "user_id": "long",
    "movie_id": "long",
    "rating": "double",
    "ts": "long",
}


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def drop_carriage_returns(lines_df: DataFrame) -> DataFrame:
    """Strip the single trailing carriage return that a CRLF line ending leaves in ``line``."""
    line = col("line")
    return lines_df.withColumn(
        "line", when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    )


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read a folder of text files into ``file_name`` and ``line`` columns, using a batch or streaming reader.

    Only LF and CRLF terminate a line; a lone carriage return is treated as data. One byte-order mark (BOM) at the
    start of a file is stripped as the encoding signature. Any other BOM stays in its line and reaches the parser.
    """
    text_df = reader.text(str(folder), lineSep="\n")
    return drop_carriage_returns(
        text_df.select("_metadata.file_name", col("value").alias("line"))
    )


def list_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` and ``reason`` for each entry in a folder that :func:`read_lines` skips.

    Only the file listing is inspected. Spark's own ``_SUCCESS`` markers and ``.crc`` checksums are not reported.
    """
    folder_path = HadoopPath(spark, folder)
    hidden_names = (
        name
        for name in folder_path.names("{[_.]*,*._COPYING_}")
        if name != "_SUCCESS" and not name.endswith(".crc")
    )
    hidden_rows = [
        (f"{folder_path.absolute()}/{name}", "hidden_name") for name in hidden_names
    ]
    all_files_df = list_input_files(
        spark.read.text(str(folder), recursiveFileLookup=True)
    )
    nested_files_df = all_files_df.join(
        list_input_files(spark.read.text(str(folder))), "path", "left_anti"
    )
    return create_small_table(spark, hidden_rows, "path string, reason string").union(
        nested_files_df.selectExpr("path", "'in_subfolder'")
    )


def parse_ratings(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into ``user_id``, ``movie_id``, ``rating``, ``ts`` and ``status`` columns.

    The status is ``field_count`` if the line does not have exactly four fields, ``bad_value``
    if a field is not a plain number, empty or ``NA``, and ``ok`` otherwise. All four values
    are null for rejected lines. Ratings are not validated against the rating scale here.
    """
    fields = col("_fields")
    # Limit the split to one extra field, which is enough to detect lines with too many.
    split_df = lines_df.withColumn(
        "_fields", split("line", DELIMITER, len(_RATING_FIELDS) + 1)
    )
    status = (
        when(_matches_fully(col("line"), _RATING_LINE_PATTERN), STATUS_ACCEPTED)
        .when(size(fields) == len(_RATING_FIELDS), "bad_value")
        .otherwise("field_count")
    )
    value_cols = [
        when(
            col("status") == STATUS_ACCEPTED,
            trim(get(fields, position)).try_cast(data_type),
        ).alias(name)
        for position, (name, data_type) in enumerate(_RATING_FIELDS.items())
    ]
    return split_df.withColumn("status", status).select(
        *lines_df.columns, *value_cols, "status"
    )


def parse_movies(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into ``movie_id``, ``title``, ``genres`` and ``status`` columns.

    Lines are split on the first two delimiters only, so ``genres`` holds the rest of the line.
    A missing title or genres field becomes an empty string. An id that is not a plain number
    becomes null and sets the status to ``bad_id``.
    """
    raw_id, title, genres = (get("_fields", position) for position in range(3))
    has_valid_id = _matches_fully(raw_id, f" *+{_INTEGER_PATTERN} *+")
    return lines_df.withColumn("_fields", split("line", DELIMITER, 3)).select(
        *lines_df.columns,
        when(has_valid_id, trim(raw_id).try_cast("long")).alias("movie_id"),
        coalesce(title, lit("")).alias("title"),
        coalesce(genres, lit("")).alias("genres"),
        when(has_valid_id, STATUS_ACCEPTED).otherwise("bad_id").alias("status"),
    )


def nullify_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Set ``line`` to null on accepted rows to save space, since the typed columns hold the same data."""
    return parsed_df.withColumn(
        "line", when(col("status") != STATUS_ACCEPTED, col("line"))
    )


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that parsed successfully."""
    return parsed_df.filter(col("status") == STATUS_ACCEPTED)


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their source columns and rejection ``reason``."""
    rejected_df = parsed_df.filter(col("status") != STATUS_ACCEPTED).withColumnRenamed(
        "status", "reason"
    )
    return rejected_df.drop(*_RATING_FIELDS, "title", "genres")
