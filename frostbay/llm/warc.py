"""Read and write web pages as WARC 1.1 archives, with deduplicated payloads and lookup by URL.

`records/` holds `.warc.gz` files with one gzip member per record, and `index/` the capture index,
which is written last. Readers go through the index, so files from failed tasks are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    str_to_map,
    struct,
    substring_index,
    to_json,
    when,
)

from frostbay.llm.archive_files import SharedFolder, read_gzip_member
from frostbay.llm.capture_index import (
    find_captures,
    site_ranges,
    url_key,
    url_range,
    write_index,
)
from frostbay.llm.lookups import join_lookup
from frostbay.llm.relations import (
    repartition_for_parallelism,
    text_bytes,
    text_or_empty,
)
from frostbay.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_partitions,
    iter_rows,
    slice_by_bytes,
)
from frostbay.workspace import materialize

MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BREAK, _BLANK_LINE = "\r\n", b"\r\n\r\n"
_MAX_FILE_RECORDS = 100_000
# Records that start in the same byte range of a file are read by one task.
_READ_BYTES = 1 << 18


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    max_file_bytes: int = 1 << 30,
    block_lines: int = 1000,
) -> None:
    """Write a record for each row of `page_id`, `url` and `html` to a new folder, and index them.

    Payloads of at least `MIN_REVISIT_BYTES` are deduplicated: the page with the lowest id becomes
    the response record and the others become revisits of it. Null ids sort last, ties are broken
    by a hash of the URL, and duplicate rows produce duplicate records. Null html is an empty
    payload, a null or empty URL is recorded as `about:blank`, and other columns are ignored.
    """
    folder = SharedFolder.of(pages.sparkSession, f"{path}/records")
    capture_ts = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    records = _with_originals(_build_captures(pages)).select(
        url_key(col("uri")).alias("key"),
        _format_record(f"{capture_ts:%Y-%m-%dT%H:%M:%SZ}").alias("record"),
    )
    write_partition = partial(_write_records, folder, max_file_bytes)
    locations = map_partitions(
        records, write_partition, "key string, file string, offset long, length long"
    )
    write_index(materialize(locations), f"{path}/index", block_lines)


def read_urls(urls: DataFrame, path: str) -> DataFrame:
    """Read the records whose URL key matches that of any input `url`, returning each once.

    The columns are `page_id`, `url`, `record_type`, `payload_bytes`, `payload_digest`, `payload`,
    `refers_to` and `refers_to_url`. A revisit has a null `payload` and references the response that
    stores it. Size and digest come from the headers for revisits and are computed from the payload
    for responses.
    """
    return _read(
        find_captures(urls.select(url_range(_target_uri())), f"{path}/index"), path
    )


def read_sites(hosts: DataFrame, path: str) -> DataFrame:
    """Like `read_urls`, but match all URLs on each `host` or its subdomains, on any port."""
    captures = find_captures(hosts.select(site_ranges(col("host"))), f"{path}/index")
    return _read(captures.distinct(), path)


def with_payloads(records: DataFrame, path: str) -> DataFrame:
    """Fill in each revisit's payload from the response it references, or null if not found."""
    revisits = materialize(records.where("record_type = 'revisit'").drop("payload"))
    referenced = read_urls(revisits.select(col("refers_to_url").alias("url")), path)
    payloads = referenced.where("record_type = 'response'").select(
        "payload_digest", "payload"
    )
    unique_payloads = payloads.dropDuplicates(["payload_digest"])
    row_bytes = F.length("payload") + 100
    resolved_revisits = join_lookup(
        revisits, unique_payloads, ["payload_digest"], row_bytes, "left"
    )
    return records.where("record_type = 'response'").unionByName(resolved_revisits)


def _target_uri() -> Column:
    """Sanitize the URL to prevent header injection."""
    uri = make_valid_utf8(text_or_empty("url"))
    for character in "\r\n\t ":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(uri, lit("")), lit("about:blank"))


def _build_captures(pages: DataFrame) -> DataFrame:
    """Build captures with content-derived ids, so revisits can reference records across tasks."""
    payload = text_bytes("html")
    captures = pages.select(
        "page_id",
        _target_uri().alias("uri"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    record_hash = md5(to_json(struct("page_id", "uri", "digest")))
    urn = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.*)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return captures.withColumn("record_id", urn)


def _with_originals(captures: DataFrame) -> DataFrame:
    """Add `original`, the response that a capture revisits, or null."""
    sort_key = struct(isnull("page_id").alias("is_last"), "page_id", "record_id", "uri")
    originals = (
        captures.where(F.length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    is_revisit = col("original.record_id") != col("record_id")
    joined = join_lookup(
        captures, originals, ["digest"], octet_length("original.uri") + 200, "left"
    )
    return joined.withColumn("original", when(is_revisit, col("original")))


def _format_record(date: str) -> Column:
    """Serialize a WARC record. Revisit records end after the HTTP header."""
    is_revisit = isnotnull("original")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.length("payload"),
        },
    )
    block = when(is_revisit, http_header).otherwise(concat(http_header, "payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": col("original.page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(block),
    }
    return concat(_format_header("WARC/1.1", fields), block, lit(_BLANK_LINE))


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Serialize a header block, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat_ws(_BREAK, lit(first_line), *lines, lit(_BREAK)).cast("binary")


def _write_records(
    folder: SharedFolder, max_file_bytes: int, batches: Batches
) -> Iterator[Columns]:
    records = iter_rows(
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["record"])
    )
    for first in records:
        locations = []
        with folder.create(".warc.gz") as file:
            for key, record in chain([first], records):
                locations.append((key, *file.append(record)))
                if file.size >= max_file_bytes or len(locations) == _MAX_FILE_RECORDS:
                    break
        keys, offsets, lengths = zip(*locations)
        yield {
            "key": keys,
            "file": [file.name] * len(keys),
            "offset": offsets,
            "length": lengths,
        }


def _read(captures: DataFrame, path: str) -> DataFrame:
    locations = captures.select("file", "offset", "length")
    split_index = floor(col("offset") / _READ_BYTES)
    partitioned = repartition_for_parallelism(
        locations, "file", split_index
    ).sortWithinPartitions("file", "offset")
    read_partition = partial(
        _read_records, SharedFolder.of(captures.sparkSession, f"{path}/records")
    )
    return _parse_records(
        map_partitions(
            partitioned, read_partition, "warc string, http string, payload binary"
        )
    )


def _read_records(folder: SharedFolder, batches: Batches) -> Iterator[Columns]:
    """Yield each record's WARC header, HTTP header and payload, in batches of about `SLICE_BYTES`."""
    for file_name, locations in groupby(iter_rows(batches), itemgetter(0)):
        with folder.open(file_name) as file:
            records = (
                read_gzip_member(file, offset, length)
                for _, offset, length in locations
            )
            for first in records:
                rows, batch_bytes = [], 0
                for record in chain([first], records):
                    rows.append(record.removesuffix(_BLANK_LINE).split(_BLANK_LINE, 2))
                    if (batch_bytes := batch_bytes + len(record)) >= SLICE_BYTES:
                        break
                yield dict(zip(("warc", "http", "payload"), zip(*rows)))


def _parse_records(records: DataFrame) -> DataFrame:
    headers = records.withColumns(
        {name: str_to_map(name, lit(_BREAK), lit(": ")) for name in ("warc", "http")}
    )
    warc = col("warc")
    payload = when(warc["WARC-Type"] == "response", col("payload"))
    declared_bytes = col("http")["Content-Length"].cast("long")
    declared_digest = substring_index(warc["WARC-Payload-Digest"], ":", -1)
    return headers.select(
        warc["Page-ID"].cast("long").alias("page_id"),
        warc["WARC-Target-URI"].alias("url"),
        warc["WARC-Type"].alias("record_type"),
        coalesce(F.length(payload), declared_bytes).alias("payload_bytes"),
        coalesce(sha2(payload, 256), declared_digest).alias("payload_digest"),
        payload.alias("payload"),
        warc["Refers-To-Page-ID"].cast("long").alias("refers_to"),
        warc["WARC-Refers-To-Target-URI"].alias("refers_to_url"),
    )
