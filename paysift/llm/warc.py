"""Write WARC archives, normalise whole-file gzip, and read records by offset.

An archive compressed as a single gzip stream can only be read sequentially. ``normalize_archives``
decompresses it once and rewrites every record as its own gzip member, with a sidecar offset index,
so any task can fetch any record. Duplicate payloads can become revisit records in the same pass.

Payloads are never shuffled. Files are published atomically, and a retried task writes the same file
names. Folders must be on a file system that is shared by all executors and accessible to Arrow.
"""

import hashlib
import itertools
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysift.llm import warc_format
from paysift.llm.warc_format import (
    END_OF_RECORD,
    Draft,
    format_header,
    parse_header,
    split_header,
)
from paysift.operators.joins import salted_join
from paysift.runtime import materialize, shuffle_partitions
from paysift.sources import files

RECORDS_PER_ARCHIVE = 100_000
BYTES_PER_BATCH = 4 << 20
INDEX_SUFFIX = ".idx"
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, url string"

_GZIP_WBITS = 31
_MANIFEST_SCHEMA = """archive string, record_id string, page_id long, url string, payload_digest string,
    payload_bytes long"""
_REPORT_SCHEMA = "source string, archive string, records long, bytes long"
_RECORD_SCHEMA = """archive string, offset long, record_id string, record_type string, page_id long,
    url string, payload_digest string, payload_bytes long, refers_to long, payload binary"""


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    bytes_per_archive: int = 1 << 30,
) -> DataFrame:
    """Write one response record per row to archives with fast, single-stream gzip compression.

    Returns the manifest: ``archive, record_id, page_id, url, payload_digest, payload_bytes``. The
    payload is the UTF-8 encoded HTML, or empty for null. Rows with null or duplicate ids are
    written normally. Empty input writes no files. The writer rolls over to a new archive after
    ``bytes_per_archive`` uncompressed bytes.
    """
    folder = files.make_folder(pages.sparkSession, folder)
    df = pages.selectExpr(
        "bigint(page_id)", "make_valid_utf8(url) AS url", "binary(html)"
    )
    write = partial(
        _write_pages, folder=folder, captured_at=captured_at, limit=bytes_per_archive
    )
    return materialize(_map_rows(df, write, _MANIFEST_SCHEMA))


def with_revisits(manifest: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Return one row per ``archive``, listing its records with duplicate payloads in ``revisits``.

    Among identical payloads of at least ``min_bytes``, the record with the smallest ``page_id`` is
    the original. Null ids sort last, and the record id breaks ties.
    """
    sort_key = "struct(page_id IS NULL AS nameless, page_id, record_id, url)"
    originals = (
        manifest.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.expr(f"min({sort_key})").alias("original"), F.count("*").alias("uses"))
        .where("uses > 1")
    )
    revisit = F.expr(
        "IF(record_id != original.record_id, struct(record_id, original), NULL)"
    )
    joined = salted_join(manifest, originals, ["payload_digest"])
    return joined.groupBy("archive").agg(F.collect_list(revisit).alias("revisits"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the paths of a folder's ``.warc`` and ``.warc.gz`` files in an ``archive`` column."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(files.escape_glob(folder)).selectExpr(
        "_metadata.file_path AS archive"
    )


def normalize_archives(archives: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Rewrite each file in ``archive`` into ``folder``, one gzip member per record, with an index.

    Returns ``source, archive, records, bytes`` for each file; null paths are skipped. Records are
    copied byte for byte and streamed in chunks regardless of size, except those in the optional
    ``revisits`` column, whose payload is replaced by a reference to the original. The sidecar has
    one JSON line per record. A corrupt file fails the job with its path in the error message, and
    no output is published for that file.
    """
    spark = archives.sparkSession
    selected = archives.select(*{"archive", "revisits"}.intersection(archives.columns))
    repartitioned = selected.dropna(subset="archive").repartition(
        shuffle_partitions(spark)
    )
    rewrite = partial(
        _normalize_file, folder=files.make_folder(spark, folder), level=level
    )
    return materialize(_map_rows(repartitioned, partial(map, rewrite), _REPORT_SCHEMA))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's location, id, type and URL from a folder's sidecar index files."""
    reader = spark.read.schema(INDEX_SCHEMA).option(
        "pathGlobFilter", f"*{INDEX_SUFFIX}"
    )
    return reader.json(files.escape_glob(folder), mode="FAILFAST")


def fetch_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records listed in ``index`` by offset from the archives in ``folder``.

    ``payload`` excludes any HTTP headers, and ``payload_digest`` and ``payload_bytes`` are computed
    from it. A revisit record has no payload and reports the digest and size of the original, whose
    ``page_id`` is in ``refers_to``.
    """
    fetch = partial(
        _fetch_entries, folder=files.qualify_path(index.sparkSession, folder)
    )
    return _map_rows(index.select("archive", "offset", "length"), fetch, _RECORD_SCHEMA)


def _map_rows(df: DataFrame, func, schema_ddl: str) -> DataFrame:
    """Apply ``func`` to each partition's row iterator and emit the output in bounded batches."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 16)
            for batch in batches
            for start in range(0, len(batch), 16)
        )
        buffer, buffered_bytes = [], 0
        for row in func(row for chunk in chunks for row in chunk.to_pylist()):
            buffer.append(row)
            buffered_bytes += 512 + len(row.get("payload", b""))
            if buffered_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(map_partition, schema_ddl)


def _write_pages(
    pages: Iterable[dict], folder: str, captured_at: str, limit: int
) -> Iterator[dict]:
    """Write a partition's pages to archives and yield their manifest entries.

    File names include a hash of the record ids, so task attempts that receive different rows never
    overwrite each other's output.
    """
    partition_id = TaskContext.get().partitionId()
    records = (
        _build_response_record(page, (partition_id, i), captured_at)
        for i, page in enumerate(pages)
    )
    for first in records:
        compressor = zlib.compressobj(1, wbits=_GZIP_WBITS)
        entries, size, hasher = [], 0, hashlib.sha1()
        with Draft(folder) as archive:
            for entry, record in itertools.chain([first], records):
                archive.write(compressor.compress(record))
                entries.append(entry)
                hasher.update(entry["record_id"].encode())
                size += len(record)
                if size >= limit or len(entries) >= RECORDS_PER_ARCHIVE:
                    break
            name = f"part-{partition_id:05d}-{hasher.hexdigest()[:16]}.warc.gz"
            archive.write(compressor.flush())
            archive.publish(name)
        yield from ({"archive": f"{folder}/{name}", **entry} for entry in entries)


def _build_response_record(
    page: dict, position: tuple[int, int], captured_at: str
) -> tuple[dict, bytes]:
    payload = page["html"] or b""
    url = warc_format.target_uri(page["url"])
    digest = warc_format.payload_digest(payload)
    record_key = f"{url} {captured_at} {page['page_id']} {digest} {position}"
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_header += b"Content-Length: %d\r\n\r\n" % len(payload)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + len(payload),
    }
    entry = {
        "record_id": fields["WARC-Record-ID"],
        "page_id": page["page_id"],
        "url": url,
        "payload_digest": digest,
        "payload_bytes": len(payload),
    }
    return entry, b"".join([format_header(fields), http_header, payload, END_OF_RECORD])


def _normalize_file(job: dict, folder: str, level: int) -> dict:
    source = job["archive"]
    originals = {
        revisit["record_id"]: revisit["original"]
        for revisit in job.get("revisits") or ()
    }
    stem = unquote(posixpath.basename(source)).removesuffix(".gz").removesuffix(".warc")
    name = (
        f"{stem.lstrip('._')}-{hashlib.sha1(source.encode()).hexdigest()[:12]}.warc.gz"
    )
    count = 0
    with Draft(folder) as archive, Draft(folder) as sidecar:
        try:
            for entry in _rewrite_records(source, archive, originals, level):
                line = json.dumps({"archive": name, **entry})
                sidecar.write(f"{line}\n".encode())
                count += 1
        except (EOFError, OSError, ValueError, zlib.error) as error:
            raise ValueError(f"cannot normalise {source}: {error}") from error
        archive.publish(name)
        sidecar.publish(name + INDEX_SUFFIX)
    return {"source": source, "archive": name, "records": count, "bytes": archive.size}


def _rewrite_records(
    source: str, archive: Draft, originals: dict, level: int
) -> Iterator[dict]:
    """Append each record of the source as its own gzip member, and yield its index entry."""
    with warc_format.inflated(source) as stream:
        for header, fields, block in warc_format.read_records(stream):
            record_id, record_type = fields.get("warc-record-id"), fields.get(
                "warc-type"
            )
            if record_id in originals:
                block = [split_header(next(block, b""))[0]]
                header, record_type = (
                    _format_revisit_header(fields, originals[record_id], block[0]),
                    "revisit",
                )
            offset, compressor = archive.size, zlib.compressobj(
                level, wbits=_GZIP_WBITS
            )
            for chunk in itertools.chain([header], block, [END_OF_RECORD]):
                archive.write(compressor.compress(chunk))
            archive.write(compressor.flush())
            yield {
                "offset": offset,
                "length": archive.size - offset,
                "record_id": record_id,
                "record_type": record_type,
                "url": fields.get("warc-target-uri"),
            }


def _format_revisit_header(
    fields: dict[str, str], original: dict, http_header: bytes
) -> bytes:
    return format_header(
        {
            "WARC-Type": "revisit",
            "WARC-Record-ID": fields["warc-record-id"],
            "WARC-Date": fields.get("warc-date"),
            "WARC-Target-URI": fields.get("warc-target-uri"),
            "WARC-Page-ID": fields.get("warc-page-id"),
            "WARC-Payload-Digest": fields.get("warc-payload-digest"),
            "WARC-Profile": warc_format.REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Page-ID": original["page_id"],
            "Content-Type": fields.get("content-type"),
            "Content-Length": len(http_header),
        }
    )


def _fetch_entries(entries: Iterable[dict], folder: str) -> Iterator[dict]:
    for name, group in itertools.groupby(entries, key=lambda entry: entry["archive"]):
        with warc_format.open_file(f"{folder}/{quote(name)}") as archive:
            for entry in group:
                member = archive.read_at(entry["length"], entry["offset"])
                yield entry | _parse_record(zlib.decompress(member, _GZIP_WBITS))


def _parse_record(record: bytes) -> dict:
    header, body = split_header(record)
    fields = parse_header(header)
    http_header = b""
    payload = body.removesuffix(END_OF_RECORD)
    if fields.get("content-type", "").startswith("application/http"):
        http_header, payload = split_header(payload)
    if fields.get("warc-type") == "revisit":
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        size = _parse_int(parse_header(http_header).get("content-length"))
    else:
        digest = warc_format.payload_digest(payload)
        size = len(payload)
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": _parse_int(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "payload_digest": digest,
        "payload_bytes": size,
        "refers_to": _parse_int(fields.get("warc-refers-to-page-id")),
        "payload": payload,
    }


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None
