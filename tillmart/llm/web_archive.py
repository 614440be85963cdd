"""Write and read web archives packaged as ZIP files (WACZ) without extracting them.

A package contains WARC files as uncompressed members under ``archive/`` and CDXJ indexes under
``indexes/``. Reading has two steps: `read_index` turns the packages' directories and indexes into
a table of byte ranges, which can be filtered, and `read_records` fetches just those ranges.
"""

import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import lru_cache, partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillmart.llm import tasks, warc, zip_directory
from tillmart.llm.stored_rows import AddressableRows
from tillmart.llm.zip_directory import DamagedArchiveError
from tillmart.operators.joins import join_lookup
from tillmart.storage import Folder
from tillmart.workspace import materialize, staging_scope

_TEXT, _NUMBER = pa.string(), pa.int64()
PACKAGE_SCHEMA = pa.schema({"name": _TEXT, "n_records": _NUMBER})
INDEX_ENTRY_SCHEMA = pa.schema(
    {"package": _TEXT, "offset": _NUMBER, "length": _NUMBER}
    | dict.fromkeys(["url", "timestamp", "mime", "digest"], _TEXT)
)
RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["record_id", "record_type", "url", "date"], _TEXT)
    | {"page_id": _NUMBER, "refers_to": _NUMBER, "payload": pa.binary()}
)

_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdx"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
# Bytes of a package assigned to each task, and the target size of each range request.
_TASK_BYTES, _REQUEST_BYTES = 16 * 2**20, 2**20


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 100,
    package_bytes: int = 2**30,
    package_records: int = 100_000,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder of WACZ packages.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is
    written as a response and the others as revisits of it. Null html is treated as empty, a null
    url becomes ``about:blank``, and spaces and control characters in a url are percent-encoded.
    Duplicate rows produce duplicate records, a row with a null id is always a response, and other
    columns are ignored. ``captured_at`` is in UTC.
    """
    uri = tasks.create_output_folder(pages.sparkSession, folder)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.sha2(payload, 256).alias("digest")
    size = F.length(payload).alias("size")
    with staging_scope():
        stored_pages = AddressableRows(pages.select("page_id", "url", "html"))
        # Identify and write revisits using only digests to avoid shuffling payloads.
        digests = materialize(
            stored_pages.frame.select(
                "page_id", "url", digest, size, stored_pages.address.alias("address")
            )
        )
        duplicate_digests = materialize(
            digests.where(F.col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
            .where("copies > 1")
            .drop("copies")
        )
        revisits = materialize(
            join_lookup(digests, duplicate_digests, "digest").where(
                "original != page_id"
            )
        )
        responses = stored_pages.frame.where(
            ~stored_pages.is_among(revisits.select("address"))
        )
        responses = responses.select(
            "page_id", "url", digest, size, payload.alias("payload")
        )
        records = responses.unionByName(
            revisits.drop("address"), allowMissingColumns=True
        )
        write_partition = partial(
            _write_packages, uri, captured_at, package_bytes, package_records
        )
        manifest = tasks.map_batches(
            records, write_partition, from_arrow_schema(PACKAGE_SCHEMA)
        )
        manifest.write.mode("append").parquet(f"{folder}/manifest")


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the URI of each ``package`` in a folder.

    A folder created by `write_packages` has a manifest, which excludes output from failed tasks.
    Without a manifest, all ``.wacz`` files are listed recursively.
    """
    root = Folder(spark, folder)
    if root.child("manifest").exists():
        manifest = spark.read.schema(from_arrow_schema(PACKAGE_SCHEMA)).parquet(
            f"{folder}/manifest"
        )
        return manifest.select(
            F.concat(F.lit(f"{root.uri()}/"), "name").alias("package")
        )
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files.select(F.col("path").alias("package"))


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per indexed record, with its location (``package``, ``offset``, ``length``)
    and index metadata (``url``, ``timestamp``, ``mime``, ``digest``).

    For a revisit, ``original`` is the byte range of a record in any package that has its payload,
    or null if there is none. A corrupt package raises `DamagedArchiveError` in its task.
    """
    packages = packages.repartition(max(packages.count(), 1))
    entries = materialize(
        tasks.map_batches(
            packages, _read_indexes, from_arrow_schema(INDEX_ENTRY_SCHEMA)
        )
    )
    is_revisit = F.col("mime").eqNullSafe(warc.REVISIT_MIME)
    revisits = entries.where(is_revisit)
    non_revisits = entries.where(~is_revisit)
    originals = (
        non_revisits.join(revisits.select("digest").distinct(), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min(F.struct("package", "offset", "length")).alias("original"))
    )
    resolved_revisits = join_lookup(revisits, originals, "digest", "left")
    return non_revisits.unionByName(resolved_revisits, allowMissingColumns=True)


def read_records(index: DataFrame) -> DataFrame:
    """Read the records for the given `read_index` rows, with the columns of `RECORD_SCHEMA`.

    A revisit gets its original's ``payload``, and the original's page id as ``refers_to``; both
    are null if the original is missing. Only byte ranges are shuffled, so a large package is split
    across many tasks, and a payload with many revisits is re-read wherever it is needed.
    """
    split_id = F.expr(f"offset div {_TASK_BYTES}")
    # Index rows are much smaller than their records, so Spark would choose too few partitions.
    bytes_to_read = F.col("length") + F.zeroifnull("original.length")
    num_partitions = (
        2 * (index.agg(F.sum(bytes_to_read)).first()[0] or 0) // _TASK_BYTES + 1
    )
    ranges = (
        index.select("package", "offset", "length", "original")
        .repartition(num_partitions, "package", split_id)
        .sortWithinPartitions("package", "offset")
    )
    return tasks.map_batches(ranges, _read_ranges, from_arrow_schema(RECORD_SCHEMA))


def _write_packages(
    uri: str,
    captured_at: datetime,
    max_bytes: int,
    max_records: int,
    batches: tasks.Batches,
) -> tasks.Batches:
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    pages = tasks.iter_rows(batches)
    for first_page in pages:
        # Use unique file names so task attempts cannot overwrite each other's output.
        name = f"pages-{uuid.uuid4().hex}.wacz"
        index_lines = []
        size = 0
        checksum = hashlib.sha256()
        with tasks.create_file(f"{uri}/{name}") as file, zipfile.ZipFile(
            file, "w"
        ) as package:
            with package.open(_WARC_MEMBER, "w", force_zip64=True) as member:
                for page in chain([first_page], pages):
                    record, entry = _format_page(page, date)
                    index_lines.append(
                        warc.format_index_line(timestamp, entry | {"offset": size})
                    )
                    checksum.update(record)
                    size += member.write(record)
                    if size >= max_bytes or len(index_lines) >= max_records:
                        break
            index = "".join(sorted(index_lines)).encode()
            package.writestr(_INDEX_MEMBER, index)
            resources = [
                (_WARC_MEMBER, size, checksum),
                (_INDEX_MEMBER, len(index), hashlib.sha256(index)),
            ]
            package.writestr(
                "datapackage.json", _format_datapackage_json(resources, date)
            )
        yield pa.record_batch([[name], [len(index_lines)]], schema=PACKAGE_SCHEMA)


def _format_page(page: dict, date: str) -> tuple[bytes, dict]:
    """Return the serialised WARC record and the index entry for a page."""
    url = _INVALID_URI_CHAR_PATTERN.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    is_revisit = page["original"] is not None
    digest = f"sha256:{page['digest']}"
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % page["size"]
    if is_revisit:
        headers["WARC-Profile"] = warc.SAME_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = _make_record_id(page["original"], digest, date)
    record = warc.format_record(
        headers, http_header if is_revisit else http_header + page["payload"]
    )
    return record, {
        "url": url,
        "mime": warc.REVISIT_MIME if is_revisit else "text/html",
        "status": 200,
        "digest": digest,
        "length": len(record),
        "filename": _WARC_MEMBER.removeprefix("archive/"),
    }


def _make_record_id(page_id: int | None, digest: str, date: str) -> str:
    """Build a deterministic record id, so a revisit can reference its original without a lookup.

    A page with no id gets a random record id.
    """
    name = f"{page_id} {digest} {date}"
    return f"<{(uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_URL, name)).urn}>"


def _format_datapackage_json(members: list[tuple], date: str) -> str:
    resources = [
        {
            "name": path.split("/")[-1],
            "path": path,
            "hash": f"sha256:{checksum.hexdigest()}",
            "bytes": size,
        }
        for path, size, checksum in members
    ]
    metadata = {"profile": "data-package", "wacz_version": "1.1.1", "created": date}
    return json.dumps(metadata | {"resources": resources}, indent=2)


def _read_indexes(packages: tasks.Batches) -> tasks.Batches:
    for row in tasks.iter_rows(packages):
        with tasks.open_file(row["package"]) as file:
            try:
                yield from _to_record_batches(
                    (entry | row for entry in _iter_index_entries(file)),
                    INDEX_ENTRY_SCHEMA,
                )
            except DamagedArchiveError as error:
                raise DamagedArchiveError(f"{row['package']}: {error}") from error


def _iter_index_entries(file: pa.NativeFile) -> Iterator[dict]:
    """Yield the entries of every index in a package, with offsets relative to the package start."""
    members = list(zip_directory.iter_members(file))
    archives = {
        member.name.removeprefix("archive/"): (
            zip_directory.read_data_offset(file, member),
            member,
        )
        for member in members
        if member.name.startswith("archive/") and member.method == zip_directory.STORED
    }
    indexes = [m for m in members if re.fullmatch(r"indexes/.+\.cdxj?(\.gz)?", m.name)]
    if not indexes:
        raise DamagedArchiveError("the package has no index")
    for index in indexes:
        chunks = zip_directory.iter_member_chunks(file, index)
        if index.name.endswith(".gz"):
            chunks = zip_directory.inflate(chunks, zip_directory.GZIP)
        for entry in filter(None, map(warc.parse_index_line, _lines(chunks))):
            offset = int(entry["offset"])
            length = int(entry["length"])
            data_offset, archive = archives.get(entry["filename"], (0, None))
            if archive is None or not 0 <= offset <= archive.packed_size - length:
                raise DamagedArchiveError(
                    f"no stored member holds the record of {entry}"
                )
            yield entry | {"offset": data_offset + offset, "length": length}


def _lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *complete_lines, remainder = (remainder + chunk).split(b"\n")
        yield from complete_lines
    yield remainder


def _read_ranges(ranges: tasks.Batches) -> tasks.Batches:
    @lru_cache(maxsize=8)
    def read_original(package: str, offset: int, length: int) -> warc.Record:
        with tasks.open_file(package) as file:
            return warc.Record.parse(file.read_at(length, offset))

    def build_output_row(row: dict, data: bytes) -> dict:
        record = source = warc.Record.parse(data)
        if is_revisit := record.headers.get("warc-type") == "revisit":
            source = row["original"] and read_original(**row["original"])
        return {
            "record_id": record.headers.get("warc-record-id"),
            "record_type": record.headers.get("warc-type"),
            "url": record.headers.get("warc-target-uri"),
            "date": record.headers.get("warc-date"),
            "page_id": _parse_page_id(record),
            "refers_to": _parse_page_id(source) if is_revisit and source else None,
            "payload": source and source.payload(),
        }

    return _to_record_batches(
        (
            build_output_row(*fetched)
            for fetched in _fetch_byte_ranges(tasks.iter_rows(ranges))
        ),
        RECORD_SCHEMA,
    )


def _fetch_byte_ranges(ranges: Iterable[dict]) -> Iterator[tuple[dict, bytes]]:
    """Yield each of the sorted ranges with its bytes, coalescing nearby ranges into one request."""
    for package, package_ranges in groupby(ranges, itemgetter("package")):
        with tasks.open_file(package) as file:
            for _, request_ranges in groupby(
                package_ranges, lambda row: row["offset"] // _REQUEST_BYTES
            ):
                rows = list(request_ranges)
                start = rows[0]["offset"]
                data = file.read_at(
                    max(r["offset"] + r["length"] for r in rows) - start, start
                )
                for row in rows:
                    yield row, data[
                        row["offset"] - start : row["offset"] - start + row["length"]
                    ]


def _parse_page_id(record: warc.Record) -> int | None:
    text = record.headers.get("warc-page-id", "")
    return int(text) if re.fullmatch(r"-?[0-9]{1,19}", text) else None


def _to_record_batches(rows: Iterable[dict], schema: pa.Schema) -> tasks.Batches:
    """Group rows into record batches bounded in both row count and payload size."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += 1024 + len(row.get("payload") or b"")
        if size >= 4 * tasks.SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
