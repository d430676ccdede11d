"""Convert legacy ARC web archives to WARC, deduplicating payloads.

Executors stream the archives record by record. The first pass extracts capture metadata, Spark selects
an original for each payload, and the second pass writes one WARC file per ARC file. Only metadata is
shuffled, never payloads.
"""

import gzip
import io
import itertools
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonemill.llm.archive_records import (
    ArcRecord,
    CorruptArchiveError,
    read_arc,
    read_warc,
    sha1_base32,
    split_http,
    serialize_warc_record,
)
from tonemill.llm.frames import checkpoint_step
from tonemill.sources.folders import Folder

CAPTURE_SCHEMA = (
    "archive string, record_id string, url string, date string, http_head string, "
    "payload_digest string, payload_bytes bigint"
)
RECORD_SCHEMA = (
    f"{CAPTURE_SCHEMA}, record_type string, refers_to string, payload binary"
)
REPORT_SCHEMA = "archive string, warc_file string, n_records bigint, n_revisits bigint, error string"

_BATCH_BYTES = 4 << 20
_ROW_BYTES = 500
_CORRUPTION_ERRORS = (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error)


@contextmanager
def _open_archive(uri: str) -> Iterator[io.BufferedIOBase]:
    fs, path = FileSystem.from_uri(uri)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), 1 << 16
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(b"\x1f\x8b")
            else stream
        )


def write_archive(
    folder_uri: str, name: str, records: Iterable[bytes], compression_level: int = 1
) -> None:
    """Write each record as a separate gzip member, so that it can be indexed by offset.

    Output goes to a temporary file that is renamed on completion, so task retries do not create duplicates.
    """
    fs, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for record in records:
            stream.write(gzip.compress(record, compression_level, mtime=0))
    fs.move(temp_path, f"{folder}/{name}")


def _list_archives(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    options = {
        "pathGlobFilter": f"*.{{{extension},{extension}.gz}}",
        "recursiveFileLookup": "true",
    }
    return (
        spark.read.format("binaryFile")
        .load(folder, **options)
        .select(col("_metadata.file_path").alias("archive"))
    )


def _flat_map_archives(archives: DataFrame, generate_rows, schema: str) -> DataFrame:
    """Flat-map ``generate_rows`` over the archives, passing each row's columns as keyword arguments."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for archive in itertools.chain.from_iterable(
            batch.to_struct_array() for batch in batches
        ):
            for row in generate_rows(**archive.as_py()):
                buffer.append(row)
                buffered_bytes += _ROW_BYTES + len(row.get("payload") or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return archives.mapInArrow(apply, schema)


def _read_valid_records(
    archive: str, errors: list[str]
) -> Iterator[tuple[str, ArcRecord]]:
    """Yield ``(record_id, record)`` until the first corruption error, which is appended to ``errors``.

    IDs are derived from the archive URI and record index, so they are stable across passes.
    """
    with _open_archive(archive) as stream:
        try:
            for index, record in enumerate(read_arc(stream)):
                yield f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{index}').urn}>", record
        except _CORRUPTION_ERRORS as exc:
            errors.append(str(exc))


def _read_captures(archive: str) -> Iterator[dict]:
    for record_id, record in _read_valid_records(archive, []):
        if record.record_type != "warcinfo":
            yield {
                "archive": archive,
                "record_id": record_id,
                "url": record.url,
                "date": record.date,
                "http_head": record.http_head.decode("latin-1"),
                "payload_digest": sha1_base32(record.payload),
                "payload_bytes": len(record.payload),
            }


def _convert_archive(
    archive: str, revisits: list[dict] | None, target: str, compression_level: int
) -> Iterator[dict]:
    originals = {
        revisit["record_id"]: revisit["original"] for revisit in revisits or []
    }
    stem = posixpath.basename(archive).removesuffix(".gz").removesuffix(".arc")
    name = f"{stem}-{sha1_base32(archive.encode())[:12].lower()}.warc.gz"
    errors, counter = [], itertools.count()
    records = zip(_read_valid_records(archive, errors), counter)
    converted = (
        serialize_warc_record(record, record_id, originals.get(record_id))
        for (record_id, record), _ in records
    )
    write_archive(target, name, converted, compression_level)
    counts = {"n_records": next(counter), "n_revisits": len(originals)}
    yield {
        "archive": archive,
        "warc_file": name,
        "error": errors[0] if errors else None,
    } | counts


def convert_archives(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
    compression_level: int = 1,
) -> DataFrame:
    """Write a ``.warc.gz`` file to ``target`` for each ``.arc`` or ``.arc.gz`` file under ``source``.

    Payloads of at least ``min_revisit_bytes`` bytes are deduplicated: one capture is stored as the
    original and the rest become revisit records. Empty payloads and duplicate captures get no special
    handling. The original is the capture with the lowest ``precedence``, an expression over
    ``CAPTURE_SCHEMA`` that defaults to the date; ties are broken by record ID. Reruns overwrite the
    same files.

    Runs eagerly and returns one ``REPORT_SCHEMA`` row per archive. A corrupt archive is converted up to
    the point of corruption, which is reported in ``error``. Zero-byte files are skipped, and a folder
    without archives returns no rows.
    """
    output = Folder(spark, target)
    output.create()
    archives = _list_archives(spark, source, "arc")
    captures = _flat_map_archives(archives, _read_captures, CAPTURE_SCHEMA).where(
        col("payload_bytes") >= min_revisit_bytes
    )
    candidate = struct(
        (col("date") if precedence is None else precedence).alias("rank"),
        "record_id",
        "url",
        "date",
    )
    payload_keys = ["payload_digest", "payload_bytes"]
    captures = checkpoint_step(
        captures.select("archive", *payload_keys, candidate.alias("claim"))
    )
    originals = captures.groupBy(*payload_keys).agg(
        F.min("claim").alias("original"), count("*").alias("captures")
    )
    revisits = captures.select("archive", *payload_keys, "claim.record_id").join(
        checkpoint_step(originals.where(col("captures") > 1)), payload_keys
    )
    revisits = revisits.where(col("record_id") != col("original.record_id")).groupBy(
        "archive"
    )
    revisits = revisits.agg(
        collect_list(struct("record_id", "original")).alias("revisits")
    )
    conversion_inputs = archives.join(revisits, "archive", "left").repartition(
        max(1, archives.count())
    )
    convert = partial(
        _convert_archive, target=output.uri(), compression_level=compression_level
    )
    return checkpoint_step(
        _flat_map_archives(conversion_inputs, convert, REPORT_SCHEMA)
    )


def _read_warc_rows(archive: str, with_payloads: bool) -> Iterator[dict]:
    with _open_archive(archive) as stream:
        for headers, block in read_warc(stream):
            is_http = headers.get("content-type", "").startswith("application/http")
            http_head, payload = split_http(block) if is_http else (b"", block)
            is_revisit = headers.get("warc-type") == "revisit"
            declared_digest = headers.get("warc-payload-digest", "").removeprefix(
                "sha1:"
            )
            yield {
                "archive": archive,
                "record_id": headers.get("warc-record-id"),
                "url": headers.get("warc-target-uri"),
                "date": headers.get("warc-date"),
                "http_head": http_head.decode("latin-1"),
                "payload_digest": (
                    declared_digest if is_revisit else sha1_base32(payload)
                ),
                "payload_bytes": None if is_revisit else len(payload),
                "record_type": headers.get("warc-type"),
                "refers_to": headers.get("warc-refers-to"),
                "payload": payload if with_payloads and not is_revisit else None,
            }


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``folder`` into one ``RECORD_SCHEMA`` row per record.

    Revisit records have a payload digest but a null payload and size; ``refers_to`` holds the ID of
    the original record. A corrupt file fails the job.
    """
    read_rows = partial(_read_warc_rows, with_payloads=with_payloads)
    return _flat_map_archives(
        _list_archives(spark, folder, "warc"), read_rows, RECORD_SCHEMA
    )
