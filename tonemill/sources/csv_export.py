"""Lossless CSV exports.

The files are RFC 4180 CSV in UTF-8 with a header. Null is an empty field and the empty string is
``""``. Files are stored at the top level of the export directory, so CSV readers see only the current export.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tonemill.errors import TonemillError
from tonemill.sources.folders import Folder

# Multiline CSV files are not splittable on read, so cap their size.
ROWS_PER_FILE = 500_000
REPLACED_FOLDER = "_replaced"

_EXPORT_FILE_GLOB = f"export-{'[0-9a-f]' * 32}-*.csv"
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def export_csv(df: DataFrame, export_dir: str) -> None:
    """Write ``df`` to ``export_dir`` as CSV, replacing the previous export.

    The previous files are archived in ``REPLACED_FOLDER``, which readers ignore, only after the new
    files are fully staged. Nothing is deleted, and unrelated files are left untouched.
    """
    folder = Folder(df.sparkSession, export_dir)
    export_id = uuid.uuid4().hex
    staging_dir = folder.stage(
        df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv
    )
    part_files = Folder(df.sparkSession, f"{folder.path}/{staging_dir}").names("*.csv")
    for name in folder.names(_EXPORT_FILE_GLOB):
        folder.move(name, f"{staging_dir}/{name}.replaced")
    for index, part_file in enumerate(part_files):
        folder.move(f"{staging_dir}/{part_file}", f"export-{export_id}-{index:05d}.csv")
    Folder(df.sparkSession, f"{folder.path}/{REPLACED_FOLDER}").create()
    folder.move(staging_dir, f"{REPLACED_FOLDER}/by-{export_id}")


def read_export(
    spark: SparkSession, export_dir: str, schema: StructType | str
) -> DataFrame:
    """Read the current CSV export from ``export_dir``."""
    if Folder(spark, export_dir).last_name(_EXPORT_FILE_GLOB) is None:
        raise TonemillError(f"There is no export in {export_dir}")
    # Spark reads any field that equals nullValue as null, quoted or not. With a unique sentinel value,
    # only unquoted empty fields are null. The default charToEscapeQuoteEscaping would drop U+0000.
    lossless_options = {
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
        "charToEscapeQuoteEscaping": '"',
    }
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, **lossless_options)
    return reader.csv(export_dir, pathGlobFilter=_EXPORT_FILE_GLOB)
