"""Read and write review files as text: one row per line for JSON Lines, one row per file for replay files."""

import math
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_substr,
    replace,
    struct,
    translate,
    try_url_decode,
    url_encode,
    xxhash64,
)

from tonemill.operators.joins import lookup
from tonemill.operators.ordering import with_running_total
from tonemill.session import empty_frame, listing_settings, materialize, set_defaults
from tonemill.sources.folders import Folder, NumberedFolders

ARRAY_FILE_BYTES = 8 * 1024 * 1024

_LINES_PER_PART = 10_000
_SUCCESS_MARKER = "_SUCCESS"
_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _file_name() -> Column:
    return col("_metadata.file_path").alias("file_name")


def _select_lines_with_split(text_df: DataFrame, file_name: Column) -> DataFrame:
    split = struct("_metadata.file_path", "_metadata.file_block_start").alias("split")
    return text_df.select(
        file_name.alias("file_name"), split, col("value").alias("line_text")
    )


def find_skipped_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name`` and ``status`` for the empty or hidden files under ``path`` that Spark silently skips."""
    skipped_files = []
    for uri, size in Folder(spark, path).files():
        name = posixpath.basename(uri)
        if name != _SUCCESS_MARKER and (not size or name.startswith(("_", "."))):
            skipped_files.append((uri, "hidden_name" if size else "empty_file"))
    schema = "file_name string, status string"
    return (
        spark.createDataFrame(skipped_files, schema)
        if skipped_files
        else empty_frame(spark, schema)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` as ``line_id``, ``file_name``, ``line_no`` and ``line_text``."""
    return number_lines(
        _select_lines_with_split(
            spark.read.text(path, lineSep="\n", recursiveFileLookup=True), _file_name()
        )
    )


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Replace ``split`` with ``line_id`` and ``line_no``. The input rows must still be in read order.

    Large files are read in parallel. Lines are numbered within each split and offset by the line counts
    of the preceding splits, so the numbering is independent of split boundaries.
    """
    lines = materialize(
        raw_lines.withColumn("read_order", monotonically_increasing_id())
    )
    split_key = ["file_name", "split"]
    splits = lines.groupBy(*split_key).agg(
        F.min("read_order").alias("first_read"), count("*").alias("lines")
    )
    splits = with_running_total(splits, split_key, "lines", "lines_before").withColumn(
        "lines_before_file", F.min("lines_before").over(Window.partitionBy("file_name"))
    )
    line_id = col("lines_before") + col("read_order") - col("first_read") + 1
    return lookup(lines, splits, split_key, spread_by="read_order").select(
        line_id.alias("line_id"),
        "file_name",
        (line_id - col("lines_before_file")).alias("line_no"),
        "line_text",
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as one row of ``file_id``, ``file_name`` and ``file_text``."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(
        xxhash64(_file_name()).alias("file_id"),
        _file_name(),
        col("value").alias("file_text"),
    )


def write_json_lines(lines: DataFrame, output_dir: str) -> None:
    """Write the JSON strings in ``line_text`` to a new directory as JSON Lines files."""
    lines.select(translate("line_text", "\r\n", "  ")).write.text(output_dir)


def write_json_arrays(
    lines: DataFrame, output_dir: str, file_bytes: int = ARRAY_FILE_BYTES
) -> None:
    """Write the JSON strings in ``line_text`` to a new directory, one array of about ``file_bytes`` per file."""
    total_bytes = lines.agg(F.sum(octet_length("line_text"))).first()[0] or 1
    buckets = lines.groupBy(
        pmod(xxhash64("line_id"), lit(math.ceil(total_bytes / file_bytes)))
    )
    json_array = concat(
        lit("["), array_join(collect_list("line_text"), ",\n"), lit("]")
    )
    buckets.agg(json_array.alias("array")).select("array").write.option(
        "maxRecordsPerFile", 1
    ).text(output_dir)


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the text files arriving in a directory as ``file_name``, ``split`` and ``line_text``.

    Each file is identified by its path and never spans micro-batches. The exception is the output of
    :func:`write_lines_as_files`: part files in a ``file_name=<name>`` partition are treated as one file with
    that name, and are only guaranteed to share a micro-batch when ``files_per_batch`` is unset.
    """
    reader = spark.readStream.schema("value string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The source relists the directory on every start and micro-batch, using this session's current settings.
    set_defaults(spark, listing_settings(spark))
    text_df = reader.text(input_dir, lineSep="\n", recursiveFileLookup=True)
    original_name = regexp_substr(_file_name(), lit("(?<=/file_name=)[^/]+(?=/[^/]+$)"))
    # The name is encoded three times: by write_lines_as_files, as a partition value, and as a URI.
    for _ in range(3):
        original_name = try_url_decode(original_name)
    original_name = replace(original_name, lit(_EMPTY_PARTITION_VALUE), lit(""))
    return _select_lines_with_split(text_df, coalesce(original_name, _file_name()))


def write_lines_as_files(lines: DataFrame, output_dir: str) -> None:
    """Atomically write rows of ``file_name``, ``line_no`` and ``line_text`` to a directory as text files.

    Large files are written as part files by multiple tasks. The part file names sort in line order.
    """
    spark = lines.sparkSession
    part_index = floor(col("line_no") / _LINES_PER_PART)
    sorted_lines = (
        lines.withColumn("file_name", url_encode("file_name"))
        .repartitionByRange(
            spark.sparkContext.defaultParallelism, "file_name", part_index
        )
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line_text")
    )
    NumberedFolders(spark, output_dir, "delivery").add(
        sorted_lines.write.partitionBy("file_name").text
    )
