"""Write web pages to WARC archives, and read archives back even if they are corrupt.

All I/O uses Spark's built-in sink and source, so any file system that Spark supports will work,
and failed or retried tasks leave no partial or duplicate archives.
"""

import codecs
import gzip
import re
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from tickwake.llm.columns import apply_row_udf, text_bytes, sanitize_text
from tickwake.llm.warc_records import (
    MAX_RECORD_BYTES,
    Gap,
    Record,
    compute_digest,
    format_record,
    recover_records,
)
from tickwake.operators.joins import join_lookup

_ENTRIES_SCHEMA = (
    "archive string, offset bigint, length bigint, damage string, record_type string,"
    " record_id string, date string, url string, page_id bigint, refers_to bigint,"
    " payload_digest string, payload_bytes bigint, payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_LENGTH = re.compile(rb"(?i)\r\ncontent-length:[ \t]*([0-9]{1,18})\b")
_COMPRESSION_LEVEL = 3
_ENTRIES_PER_BATCH = 512
_PAYLOAD_BYTES_PER_BATCH = 1 << 24
# Config keys for the PassthroughCodec file extension, in unshaded and shaded Hadoop builds.
_PASSTHROUGH_SETTINGS = (
    "io.compress.passthrough.extension",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension",
)


def write_archives(
    pages: DataFrame,
    folder: str,
    least_revisit_bytes: int = 0,
    records_per_archive: int = 10_000,
    captured_at: datetime | None = None,
) -> None:
    """Write one gzipped record per row of ``page_id``, ``url`` and ``html`` into a new ``folder``.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``least_revisit_bytes``
    are deduplicated: the page with the largest id is written as a response record, and the others
    as revisit records that refer to it and have no payload.

    Null HTML is treated as empty. A null or empty URL becomes ``about:blank``, and invalid URL
    characters are percent-encoded. Null ids sort lowest, and rows tied for the largest id are all
    written as responses. Empty input produces a folder with no archives.

    Archives are written to a sibling staging directory and committed with a single rename to
    ``folder``, so an interrupted run publishes no partial output.
    """
    spark = pages.sparkSession
    staging_dir = f"{folder.rstrip('/')}.unfinished-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path
    file_system = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    if file_system.exists(path(folder)):
        raise FileExistsError(folder)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        text_bytes("html").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        hashed_pages.where(F.length("payload") >= least_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("page"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .selectExpr(
            "content", "page.page_id AS original_id", "page.url AS original_url"
        )
    )
    gzip_member = apply_row_udf(
        lambda: partial(_build_gzip_member, date),
        "binary",
        *(
            F.col(name).cast("string")
            for name in ("page_id", "url", "original_id", "original_url")
        ),
        F.col("payload"),
    )
    # The text sink writes bytes unchanged; its line separator restores each member's final NUL.
    (
        join_lookup(hashed_pages, originals, ["content"], "left", spread_by="page_id")
        .select(gzip_member.cast("string"))
        .write.option("maxRecordsPerFile", records_per_archive)
        .text(staging_dir, compression="none", lineSep="\0")
    )
    part_files = [
        status.getPath()
        for status in file_system.listStatus(path(staging_dir))
        if status.getLen()
    ]
    renames = [
        (file, path(staging_dir, file.getName().replace(".txt", ".warc.gz")))
        for file in part_files
    ]
    for src, dst in [*renames, (path(staging_dir), path(folder))]:
        if not src.equals(dst) and not file_system.rename(src, dst):
            raise OSError(f"could not rename {src.toString()}")


def read_archives(
    spark: SparkSession,
    folder: str,
    with_payloads: bool = True,
    largest_record: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read all valid records and quarantined gaps from the ``.warc`` and ``.warc.gz`` files.

    ``archive``, ``offset`` and ``length`` give each row's byte range. A gap (a range with no valid
    record) has only these and ``damage``, the failure reason; reading resumes at the next valid
    record. A record has null ``damage``, plus ``record_type``, ``record_id``, ``date``, ``url``,
    ``page_id``, ``refers_to`` (a revisit's original page), ``payload_digest``, ``payload_bytes``
    (for a revisit, both describe the original payload) and ``payload``, each null if missing.

    Archives are read in parallel. Each is streamed through one task, a record at a time, so
    archive size is unlimited. Records over ``largest_record`` bytes are reported as gaps; set
    this limit according to task memory. A leading byte order mark is skipped and excluded from
    offsets.
    """
    schema = DataType.fromDDL(_ENTRIES_SCHEMA)
    lines = _read_raw_lines(spark, folder, ".warc").union(
        _read_raw_lines(spark, folder, ".warc.gz")
    )
    parse_batches = partial(
        _parse_archives, to_arrow_schema(schema), with_payloads, largest_record
    )
    return lines.mapInArrow(parse_batches, schema)


def quarantine_log(entries: DataFrame) -> DataFrame:
    """Return the quarantined byte ranges from the output of :func:`read_archives`."""
    return entries.where("damage IS NOT NULL").select(
        "archive", "offset", "length", "damage"
    )


def _build_gzip_member(
    date: str,
    page_id: str | None,
    url: str,
    original_id: str | None,
    original_url: str | None,
    payload: bytes,
) -> bytes:
    """Serialise a page's WARC record as a gzip member, omitting the trailing NUL byte."""
    digest = compute_digest(payload)
    http_head = _HTTP_HEAD % len(payload)

    def make_record_id(target_id: str | None, target_url: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_url} {target_id} {date} {digest}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _as_uri(url),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id not in (None, page_id):
        payload = b""
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original_id, original_url),
            "WARC-Refers-To-Target-URI": _as_uri(original_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original_id,
        }
    member = gzip.compress(
        format_record(fields, http_head + payload), _COMPRESSION_LEVEL, mtime=0
    )
    # The last byte is the size's high byte. From 16 MiB up, append an empty member to end in NUL.
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _as_uri(url: str) -> str:
    return quote(url, safe=string.punctuation) or "about:blank"


def _read_raw_lines(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Read each file's raw bytes in order, split on line feeds, with the file path and size."""
    # This codec stops Spark from splitting files or decompressing them, which fails on corruption.
    passthrough_options = {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        **dict.fromkeys(_PASSTHROUGH_SETTINGS, "." + extension.rpartition(".")[2]),
    }
    lines = spark.read.options(**passthrough_options).text(
        folder, lineSep="\n", pathGlobFilter=f"*{extension}", recursiveFileLookup=True
    )
    return lines.selectExpr(
        "_metadata.file_path", "_metadata.file_size", "binary(value) AS line"
    )


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], bytes]]:
    """Yield each file's ``(path, size)`` and rejoined lines per :func:`_read_raw_lines` batch."""
    for batch in batches:
        run_ends = pc.run_end_encode(batch["file_path"]).run_ends.to_pylist()
        for start, end in pairwise([0, *run_ends]):
            file_key = (
                batch["file_path"][start].as_py(),
                batch["file_size"][start].as_py(),
            )
            yield file_key, b"\n".join(batch["line"][start:end].to_numpy(False))


def _reassemble_file(parts: Iterator[bytes], size: int) -> Iterator[bytes]:
    """Yield a file's bytes in chunks, using its ``size`` to detect a trailing line feed."""
    for index, part in enumerate(parts):
        yield (chunk := b"\n" + part if index else part)
        size -= len(chunk)
    if size in (1, len(codecs.BOM_UTF8) + 1):
        yield b"\n"
    elif size not in (0, len(codecs.BOM_UTF8)):
        raise OSError("an archive was split, inflated or changed while it was read")


def _parse_archives(
    schema: pa.Schema,
    with_payloads: bool,
    largest_record: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for (path, size), chunks in groupby(_iter_file_chunks(batches), itemgetter(0)):
        for entry in recover_records(
            _reassemble_file(map(itemgetter(1), chunks), size), largest_record
        ):
            rows.append(_entry_to_row(path, entry, with_payloads))
            buffered_bytes += len(rows[-1].get("payload") or b"")
            if (
                len(rows) == _ENTRIES_PER_BATCH
                or buffered_bytes > _PAYLOAD_BYTES_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _entry_to_row(archive: str, entry: Record | Gap, with_payload: bool) -> dict:
    location = {"archive": archive, "offset": entry.offset, "length": entry.length}
    if isinstance(entry, Gap):
        return location | {"damage": entry.reason}
    fields = entry.fields
    payload_size = len(entry.payload)
    if is_revisit := fields["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(entry.http_head)
        payload_size = length_match and int(length_match[1])
    return location | {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_id(fields.get("page-id", "")),
        "refers_to": _parse_id(fields.get("refers-to-page-id", "")),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload_bytes": payload_size,
        "payload": entry.payload if with_payload and not is_revisit else None,
    }


def _parse_id(text: str) -> int | None:
    is_int64 = re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None
