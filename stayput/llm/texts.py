"""Utilities for processing Arrow batches of texts in bounded-size chunks and tokenizing them into words."""

from collections.abc import Callable, Iterator, Sequence
from itertools import repeat
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 2048

# Matches the seed of Spark's xxhash64, so that a word has the same hash in Python and in SQL.
HASH_SEED = 42


def as_text(column: Column | str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing null with the empty string."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice a batch into chunks of about ``CHUNK_BYTES`` without splitting a text. A longer text gets its own chunk."""
    offsets = np.append(0, np.cumsum(as_numpy(pc.binary_length(texts))))
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def per_text(
    kernel: Callable[[pa.Array], Sequence[Any]], fields: str, text: Column | str
) -> Column:
    """Compute a struct of ``fields`` for each text. ``kernel`` takes a chunk of texts and returns one array per field.

    The result is a column expression, so it needs no shuffle or join key and cannot collide with other columns. Task
    memory scales with the chunk size or the longest text, not with the partition size.
    """
    schema = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(schema)

    def apply(texts: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for chunk in iter_chunk_slices(texts):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(kernel(texts[chunk]), arrow_type, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(columns, fields=list(arrow_type)))
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, schema)(as_text(text))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in order: each word's ``vocabulary`` index (``codes``) and text index (``owners``)."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace: the space character and U+0009 to U+000D."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = as_numpy(pc.binary_length(tokens)) > 0
    encoded = pc.dictionary_encode(tokens)
    text_indices = as_numpy(pc.list_parent_indices(token_lists))[is_word]
    codes = as_numpy(encoded.indices)[is_word].astype(np.int64)
    return TokenizedTexts(
        encoded.dictionary,
        codes,
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string."""
    hashes = map(
        xxhash.xxh64_intdigest,
        as_numpy(strings.cast(pa.large_binary())),
        repeat(HASH_SEED),
    )
    return np.fromiter(hashes, np.uint64, len(strings))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator, a bijective mixing function on unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as 0-based integer codes, assigned in order of first appearance."""
    return as_numpy(pc.dictionary_encode(pa.array(values)).indices).astype(np.int64)


def as_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
