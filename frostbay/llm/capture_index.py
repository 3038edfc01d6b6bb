"""A two-level index mapping URLs to record locations.

Captures are sorted by a key that starts with the reversed host, so a site and its subdomains are
adjacent. Each sorted partition is written as an index file of compressed blocks of lines, followed
by a sparse block index with one line per block. The `files/` manifest lists each file's key range
and block index location. A lookup binary-searches the manifest, then a block index, and reads only
the blocks that can match.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    inline,
    left,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    reverse,
    sha2,
    sort_array,
    split,
    struct,
    substring_index,
    trim,
    when,
)

from frostbay.llm.archive_files import SharedFolder, read_gzip_member
from frostbay.llm.relations import (
    sort_across_partitions,
    bind_once,
    repartition_for_parallelism,
)
from frostbay.llm.tasks import Batches, Columns, map_batches, map_partitions, iter_rows

_CAPTURE_COLUMNS = ("key", "file", "offset", "length")
_CAPTURE_SCHEMA = "key string, file string, offset long, length long"
_INDEX_FILE_SCHEMA = (
    "first_key string, last_key string, file string, offset long, length long"
)
_ROUTED_RANGE_SCHEMA = "file string, offset long, length long, low string, high string"

# Skips the scheme and user info; captures the host, port, path and query.
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#]*?)\.?(:[0-9]*)?(?![^/?#])([^?#]*)\??([^#]*)"
_MAX_KEY_CHARS = 512
_MAX_UNICODE_CHAR = "\U0010ffff"


def url_key(url: Column) -> Column:
    """`http://www.Example.org:80/a/?z=1&b=2#top` has the key `org,example)/a?b=2&z=1`.

    A null URL has the key of an empty one. The end of an overlong key is replaced by its digest.
    """
    normalized = lower(trim(make_valid_utf8(coalesce(url, lit("")))))
    host, port, path, query = (
        regexp_extract(normalized, _URL_PATTERN, group) for group in range(1, 5)
    )
    key = concat(
        array_join(reverse(split(regexp_replace(host, r"^www\d*\.", ""), r"\.")), ","),
        when(port.isin(":", ":80", ":443"), "").otherwise(port),
        lit(")/"),
        btrim(path, lit("/")),
        when(query == "", "").otherwise("?"),
        array_join(sort_array(split(query, "&")), "&"),
    )

    def truncate_key(full_key: Column) -> Column:
        truncated = concat(left(full_key, lit(_MAX_KEY_CHARS)), sha2(full_key, 256))
        return when(F.length(full_key) <= _MAX_KEY_CHARS, full_key).otherwise(truncated)

    return bind_once(key, truncate_key)


def url_range(url: Column) -> list[Column]:
    """Return the key range matching a single URL, for use with `find_captures`."""
    return [url_key(url).alias("low"), url_key(url).alias("high")]


def site_ranges(host: Column) -> Column:
    """Generate two key range rows covering all URLs of a host and its subdomains on any port."""
    reversed_host = substring_index(url_key(host), ")", 1)
    ranges = [
        struct(
            concat(reversed_host, lit(low_suffix)).alias("low"),
            concat(reversed_host, lit(high_suffix + _MAX_UNICODE_CHAR)).alias("high"),
        )
        for low_suffix, high_suffix in ((")", ","), (":", ":"))
    ]
    return inline(array(*ranges))


def write_index(captures_df: DataFrame, path: str, block_lines: int = 1000) -> None:
    """Write an index of (`key`, `file`, `offset`, `length`) rows to a new directory at `path`.

    Captures for a hot key can span any number of blocks and files.
    """
    sorted_df = sort_across_partitions(
        captures_df.select(*_CAPTURE_COLUMNS), "key", "file", "offset"
    )
    write_partition = partial(
        _write_index_file, SharedFolder.of(captures_df.sparkSession, path), block_lines
    )
    map_partitions(sorted_df, write_partition, _INDEX_FILE_SCHEMA).write.parquet(
        f"{path}/files"
    )


def find_captures(ranges: DataFrame, path: str) -> DataFrame:
    """Return the captures in each distinct key range from `low` to `high`, inclusive."""
    spark = ranges.sparkSession
    # Safe to collect: one row per partition of the write job, with keys of bounded length.
    manifest_rows = (
        spark.read.schema(_INDEX_FILE_SCHEMA).parquet(f"{path}/files").collect()
    )
    files = sorted(map(tuple, manifest_rows))
    routed_df = map_batches(
        ranges.select("low", "high").distinct(),
        partial(_route_ranges, files),
        _ROUTED_RANGE_SCHEMA,
    )
    partitioned_df = repartition_for_parallelism(
        routed_df, "file"
    ).sortWithinPartitions("file", "low")
    return map_partitions(
        partitioned_df,
        partial(_search_index_blocks, SharedFolder.of(spark, path)),
        _CAPTURE_SCHEMA,
    )


def _write_index_file(
    folder: SharedFolder, block_lines: int, batches: Batches
) -> Iterator[Columns]:
    captures = iter_rows(batches)
    blocks = iter(lambda: list(islice(captures, block_lines)), [])
    if not (first_block := next(blocks, None)):
        return
    with folder.create(".index.gz") as writer:
        block_index = [
            (block[0][0], block[-1][0], *writer.append(_encode_json_lines(block)))
            for block in chain([first_block], blocks)
        ]
        offset, length = writer.append(_encode_json_lines(block_index))
    yield {
        "first_key": [block_index[0][0]],
        "last_key": [block_index[-1][1]],
        "file": [writer.name],
        "offset": [offset],
        "length": [length],
    }


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Binary-search sorted `(first_key, last_key, ...)` entries for those overlapping a range."""
    start = bisect_left(entries, low, key=itemgetter(1))
    return entries[start : bisect_right(entries, high, start, key=itemgetter(0))]


def _route_ranges(files: Sequence[tuple], ranges: pa.RecordBatch) -> Columns:
    routes = [
        (*index_location, low, high)
        for low, high in iter_rows([ranges])
        for _, _, *index_location in _find_overlapping_entries(files, low, high)
    ]
    return _columns(("file", "offset", "length", "low", "high"), routes)


def _search_index_blocks(folder: SharedFolder, batches: Batches) -> Iterator[Columns]:
    matches = _iter_matching_lines(folder, batches)
    while chunk := list(islice(matches, 10_000)):
        yield _columns(_CAPTURE_COLUMNS, chunk)


def _iter_matching_lines(folder: SharedFolder, batches: Batches) -> Iterator[list]:
    """Yield matching index lines. Ranges are sorted, so caching the last block avoids rereads."""
    for (name, *index_location), ranges in groupby(
        iter_rows(batches), itemgetter(0, 1, 2)
    ):
        with folder.open(name) as file:
            read_lines = lru_cache(maxsize=1)(partial(_read_json_lines, file))
            block_index = read_lines(*index_location)
            for *_, low, high in ranges:
                for _, _, offset, length in _find_overlapping_entries(
                    block_index, low, high
                ):
                    lines = read_lines(offset, length)
                    start = bisect_left(lines, low, key=itemgetter(0))
                    yield from lines[
                        start : bisect_right(lines, high, start, key=itemgetter(0))
                    ]


def _encode_json_lines(entries: Sequence[Sequence]) -> bytes:
    return "".join(json.dumps(entry) + "\n" for entry in entries).encode()


def _read_json_lines(file: pa.NativeFile, offset: int, length: int) -> list[list]:
    return [
        json.loads(line) for line in read_gzip_member(file, offset, length).splitlines()
    ]


def _columns(names: Sequence[str], rows: Sequence[Sequence]) -> Columns:
    return {name: [row[idx] for row in rows] for idx, name in enumerate(names)}
