"""A two-level index of web captures, keyed by URL with the host reversed so that a site's pages sort together.

Spark sorts the captures by key into shards. A shard is a file of gzip blocks of JSON lines, followed by a sparse
block index: the first key, last key and byte range of each block. A lookup binary-searches the shards, then their
block indexes, and reads only the blocks that can contain the key.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, chain
from operator import itemgetter

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayput.llm.blobs import MemberReader, MemberWriter
from stayput.llm.rows import map_rows
from stayput.llm.texts import as_text
from stayput.llm.warc import CAPTURE_FIELDS, NO_URL, read_records
from stayput.operators.lookup import lookup_join
from stayput.session import materialized
from stayput.sources.files import Folder, escape_glob

BLOCK_CAPTURES = 1024
MAX_SHARDS = 200_000

# Entry schema for both index levels: a key range and the location of the gzip member that covers it.
ENTRY_FIELDS = (
    "first_key string, last_key string, shard string, offset long, length long"
)

_URL_PATTERN = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*?)(:[0-9]*)?([/?][^#]*)?(?:#.*)?\z"
_MAX_UNICODE_CHAR = "\U0010ffff"


def url_key(url: Column | str) -> Column:
    """``https://www.Example.org:443/a?b#c`` becomes ``org,example)/a?b``. Null has the key of the empty url.

    A url has the same key whether it is given plainly or percent-encoded, as the archives' headers have it.
    """
    encoded_url = F.regexp_replace(_percent_encode(as_text(url)), f"^{NO_URL}$", "")
    host, port, path = (
        F.regexp_extract(encoded_url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    labels = F.split(F.regexp_replace(F.lower(host), r"^www\.|\.$", ""), r"\.")
    port_suffix = F.regexp_replace(port, "^:(80|443)?$", "")
    return F.concat(
        F.array_join(F.reverse(labels), ","),
        port_suffix,
        F.lit(")/"),
        F.regexp_replace(path, "^/", ""),
    )


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in ``folder``. The ``shards`` table, written last, is the manifest of committed files."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls, captures: DataFrame, folder: str, block_captures: int = BLOCK_CAPTURES
    ) -> "CaptureIndex":
        """Index all captures in a new directory, writing one shard per shuffle partition.

        The sort key includes the archive and offset, so a frequently captured URL is spread across many shards.
        """
        root = Folder(captures.sparkSession, folder).path
        sort_cols = "key", "archive", "offset"
        keyed_df = captures.select(
            url_key("url").alias("key"), "page_id", "url", "archive", "offset", "length"
        )
        sorted_df = keyed_df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        map_rows(
            sorted_df, partial(_write_shard, root, block_captures), ENTRY_FIELDS
        ).write.parquet(f"{root}/shards")
        return cls(captures.sparkSession, folder)

    def find(
        self, urls: DataFrame, url_col: str = "url", prefix: bool = False
    ) -> DataFrame:
        """Return each capture, once, whose key equals a key from ``urls``, or starts with it if ``prefix`` is set."""
        root = Folder(self.spark, self.folder).path
        shards = (
            self.spark.read.schema(ENTRY_FIELDS)
            .parquet(escape_glob(f"{root}/shards"))
            .take(MAX_SHARDS + 1)
        )
        if len(shards) > MAX_SHARDS:
            raise ValueError(
                f"the index has more than {MAX_SHARDS} shards; build it with fewer shuffle partitions"
            )
        shard_index = self.spark.sparkContext.broadcast(sorted(map(tuple, shards)))

        # Sort the keys so that shards are accessed in order: each task reads only a few block indexes, once each.
        keys = (
            urls.select(url_key(url_col).alias("low"))
            .distinct()
            .repartitionByRange("low")
            .sortWithinPartitions("low")
        )
        ranges = keys.withColumn(
            "high", F.concat("low", F.lit(_MAX_UNICODE_CHAR if prefix else ""))
        )
        schema = "low string, high string, shard string, offset long, length long"
        blocks = map_rows(ranges, partial(_find_blocks, root, shard_index), schema)
        # A single key can span many blocks, so repartition by block to avoid skew.
        by_block = blocks.repartition("shard", "offset").sortWithinPartitions(
            "shard", "offset"
        )
        captures = map_rows(by_block, partial(_search_blocks, root), CAPTURE_FIELDS)
        return captures.distinct() if prefix else captures

    def read_pages(
        self,
        urls: DataFrame,
        archive_dir: str,
        url_col: str = "url",
        prefix: bool = False,
    ) -> DataFrame:
        """Read ``page_id``, ``url`` and ``html`` from ``archive_dir`` for every capture returned by :meth:`find`.

        Revisit records resolve to the HTML of the original response, which is read once for all of its revisits, or
        to null if that response is not in this index. HTML that was archived as null is returned as an empty string.
        """
        is_response = F.col("record_type") == "response"
        records = materialized(
            read_records(self.find(urls, url_col, prefix), archive_dir)
        )
        revisits = records.filter(~is_response).drop("html")
        responses = read_records(
            self.find(revisits, "refers_to_url"), archive_dir
        ).filter(is_response)
        payloads = materialized(
            responses.select("payload_digest", "html").dropDuplicates(
                ["payload_digest"]
            )
        )
        resolved = lookup_join(revisits, payloads, ["payload_digest"])
        return (
            records.filter(is_response)
            .unionByName(resolved)
            .select("page_id", "url", "html")
        )


def _percent_encode(url: Column) -> Column:
    def encode_chunk(chunk: Column) -> Column:
        return F.when(chunk.rlike("[!-~]"), chunk).otherwise(
            F.regexp_replace(F.hex(chunk), "..", "%$0")
        )

    chunks = F.regexp_extract_all(url, F.lit("[!-~]+|[^!-~]+"), 0)
    return F.when(
        url.rlike("[^!-~]"), F.array_join(F.transform(chunks, encode_chunk), "")
    ).otherwise(url)


def _write_shard(
    folder: str, block_captures: int, captures: Iterator[dict]
) -> Iterator[tuple]:
    if (first := next(captures, None)) is None:
        return
    with closing(MemberWriter(folder, ".index.gz")) as writer:
        block_index = []
        for block in batched(chain([first], captures), block_captures):
            byte_range = writer.append(
                _encode_json_lines([list(capture.values()) for capture in block])
            )
            block_index.append(
                [block[0]["key"], block[-1]["key"], writer.name, *byte_range]
            )
        byte_range = writer.append(_encode_json_lines(block_index))
    yield block_index[0][0], block_index[-1][1], writer.name, *byte_range


def _encode_json_lines(lines: Sequence[Sequence]) -> bytes:
    return "".join(f"{json.dumps(line)}\n" for line in lines).encode()


def _read_lines(
    reader: MemberReader, shard: str, offset: int, length: int
) -> list[list]:
    return json.loads(
        b"[%b]" % b",".join(reader.read(shard, offset, length).splitlines())
    )


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str, last_key: int = 1
) -> Sequence[Sequence]:
    """Binary-search sorted entries for those overlapping ``[low, high]``. Each entry starts with its first key."""
    return entries[
        bisect_left(entries, low, key=itemgetter(last_key)) : bisect_right(
            entries, high, key=itemgetter(0)
        )
    ]


def _find_blocks(
    folder: str, shard_index: Broadcast, ranges: Iterator[dict]
) -> Iterator[tuple]:
    with closing(MemberReader(folder)) as reader:
        read_block_index = lru_cache(maxsize=4)(partial(_read_lines, reader))
        for low, high in map(itemgetter("low", "high"), ranges):
            for shard in _find_overlapping_entries(shard_index.value, low, high):
                for block in _find_overlapping_entries(
                    read_block_index(*shard[2:]), low, high
                ):
                    yield low, high, *block[2:]


def _search_blocks(folder: str, requests: Iterator[dict]) -> Iterator[tuple]:
    with closing(MemberReader(folder)) as reader:
        read_block = lru_cache(maxsize=4)(partial(_read_lines, reader))
        for request in requests:
            lines = read_block(request["shard"], request["offset"], request["length"])
            for line in _find_overlapping_entries(
                lines, request["low"], request["high"], last_key=0
            ):
                yield tuple(line[1:])
