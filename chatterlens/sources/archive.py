"""Read and write the archive, a folder of JSON Lines files with one post or notice per line.

An archive file is either a plain file or, when it is too large for one task to write, a partition
folder ``file_name=<name>`` of consecutive part files. One archive may contain both layouts.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    replace,
    substr,
    substring,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from chatterlens.functions.columns import ColumnOrName, as_column
from chatterlens.functions.payloads import STANDARD_JSON, json_object_sql, parse_post
from chatterlens.schemas import POST_FIELDS, Fields
from chatterlens.sources import files

_SERIAL_LENGTH = 13
_FOLDER_PREFIX = "file_name="


def is_finalized(file_name: ColumnOrName) -> Column:
    """Check whether a file is finalized, meaning its name ends in a dot and 13 characters."""
    return substring(as_column(file_name), -_SERIAL_LENGTH - 1, 1) == "."


def _url_decode(encoded: Column) -> Column:
    return url_decode(replace(encoded, lit("+"), lit("%2B")))


def _source_file_name() -> Column:
    """Return the name of the archive file that each line is read from."""
    parent_folder = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    # Decode twice: the folder name is escaped as a partition value, then the whole path as a URI.
    partition_value = _url_decode(
        _url_decode(substr(parent_folder, lit(len(_FOLDER_PREFIX) + 1)))
    )
    base_name = _url_decode(col("_metadata.file_name"))
    return when(parent_folder.startswith(_FOLDER_PREFIX), partition_value).otherwise(
        base_name
    )


def _read_lines_with_file_name(
    reader: DataFrameReader | DataStreamReader, path: str, finished_only: bool
) -> DataFrame:
    lines = reader.text(path, recursiveFileLookup=True)
    if finished_only:
        # Spark pushes this filter down to the file listing, so in-progress files are never opened.
        lines = lines.filter(is_finalized(_source_file_name()))
    return lines.select(
        _source_file_name().alias("file_name"), col("value").alias("line")
    )


def read_archive_lines(
    spark: SparkSession, path: str, finished_only: bool = True
) -> DataFrame:
    """Read ``file_name``, ``line`` and ``line_no``, a struct sort key for line order in a file."""
    lines = _read_lines_with_file_name(spark.read, path, finished_only)
    sort_key = "struct(_metadata.file_name, _metadata.file_block_start, monotonically_increasing_id())"
    return lines.withColumn("line_no", expr(sort_key))


def stream_archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream ``file_name`` and ``line``, reading each finalized file once as it appears."""
    return _read_lines_with_file_name(
        spark.readStream.option("maxFileAge", "36500d"), path, finished_only=True
    )


def read_post_archive(
    spark: SparkSession,
    path: str,
    fields: Fields = POST_FIELDS,
    finished_only: bool = True,
) -> DataFrame:
    """Parse each line into a typed row, which is all null if it is not a valid JSON object."""
    lines = _read_lines_with_file_name(spark.read, path, finished_only)
    return lines.select(inline(array(parse_post("line", fields))))


def warn_if_no_finalized_files(spark: SparkSession, path: str) -> None:
    """Warn if the archive has lines, but only in files whose names mark them as in progress."""
    if read_archive_lines(spark, path).isEmpty():
        if not read_archive_lines(spark, path, finished_only=False).isEmpty():
            warnings.warn(
                f"no file in {path} is named as a finished one is", stacklevel=2
            )


def write_finalized_file(lines: DataFrame, path: str, stem: str, serial: int) -> None:
    """Write lines as one archive file, unless that file already exists.

    The file is written to a hidden staging folder and then renamed, so it appears atomically.
    """
    spark = lines.sparkSession
    target_path = f"{path}/{_FOLDER_PREFIX}{stem}.{serial:0{_SERIAL_LENGTH}}"
    if not files.exists(spark, target_path):
        staging_folder = files.ManagedFolder(spark, path, "_draft")
        lines.write.text(staging_folder.path)
        files.rename(spark, staging_folder.path, target_path)


def read_archive_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read all fields from the finalized files. Schema inference costs an extra pass."""
    finalized_glob = f"{path}/*.{'?' * _SERIAL_LENGTH}"
    return spark.read.json(finalized_glob, recursiveFileLookup=True, **STANDARD_JSON)


def register_post_table(spark: SparkSession, name: str, path: str) -> None:
    """Register the archive in the catalog as a view of posts, unless the name already exists.

    Every non-blank line of every file becomes a row, which is all null if it is not a JSON object.
    Files are read in place, and each query sees those present at query time. A view is used because
    Spark's JSON tables parse truncated lines permissively and cache their file listing.
    """
    escaped_path = files.qualify_path(spark, path).replace("`", "``")
    spark.sql(f"""CREATE VIEW IF NOT EXISTS {name} AS
        SELECT inline(array({json_object_sql("value", POST_FIELDS)}))
        FROM text.`{escaped_path}` WITH (recursiveFileLookup = 'true')
        WHERE value RLIKE r'\\S'""")
