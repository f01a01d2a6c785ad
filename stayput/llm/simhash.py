"""Near-duplicate detection with SimHash (Charikar, 2002), using a grid index over per-segment bit counts.

Each fingerprint is split into 32 two-bit segments and mapped to a point whose coordinates are their bit counts. The
Manhattan distance between two points is a lower bound on the Hamming distance between their fingerprints, so a range
join on the points has no false negatives.

Points within distance ``d`` differ on at most ``d`` axes. The axes are assigned to groups round-robin, and one grid of
unit cells is built for each combination of ``d`` excluded groups, so two such points share a cell in at least one grid.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, count, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayput.llm.components import component_roots, union_sets
from stayput.llm.texts import HASH_SEED, as_numpy, per_text
from stayput.operators.lookup import lookup_join
from stayput.session import materialized

NUM_SEGMENTS = 32
LOW_BITS_MASK = 0x5555555555555555
SHINGLE_BATCH_SIZE = 1 << 15

# Probability that two random segments have the same bit count: (1 + 4 + 1) / 16.
SEGMENT_COLLISION_PROBABILITY = 0.375

# Grids are refined until each point has about this many random collisions, or the grid count would exceed MAX_GRIDS.
TARGET_RANDOM_COLLISIONS = 64
MAX_GRIDS = 256

TILE_KEYS = ("cell", "low", "high")


@dataclass(frozen=True)
class SimHashRule:
    """Settings for SimHash near-duplicate detection.

    Texts match if the fingerprints of their ``shingle``-word shingles are within Hamming distance ``max_distance``.
    Cells with more than ``stripe_points`` points are split across tasks to reduce skew, without affecting the result.
    """

    shingle: int = 3
    max_distance: int = 3
    stripe_points: int = 512

    def __post_init__(self):
        if (
            self.shingle < 1
            or self.stripe_points < 1
            or not 0 <= self.max_distance < NUM_SEGMENTS
        ):
            raise ValueError(
                f"shingle and stripe_points must be positive, and max_distance below {NUM_SEGMENTS}"
            )


def fingerprint(
    text: Column | str = "text", shingle_size: int = SimHashRule.shingle
) -> Column:
    """Compute the 64-bit SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Text shorter than ``shingle_size`` words is treated as
    a single shingle. Text that is null or has no words gets fingerprint 0.
    """
    return per_text(
        partial(_compute_fingerprints, shingle_size), "fingerprint long", text
    )["fingerprint"]


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    rule: SimHashRule = SimHashRule(),
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Texts without words are matched like any other, and repeated rows are duplicates of each other. Null ids are
    excluded from the minimum, so ``component_id`` is null only if every id in the component is null. Other columns are
    ignored, and empty input returns no rows.

    Fingerprints are shuffled, never the text. Identical fingerprints are deduplicated before the search, and a task
    emits no more edges than it has points, regardless of how many pairs match.
    """
    hashes = materialized(
        docs.select(
            docs[id_column].alias("id"), fingerprint(text, rule.shingle).alias("node")
        )
    )
    nodes = materialized(hashes.groupBy("node").agg(F.min("id").alias("id")))
    roots = component_roots(build_spanning_edges(nodes.select("node"), rule))
    nodes_with_roots = materialized(
        nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    component_ids = materialized(
        nodes_with_roots.groupBy("root").agg(F.min("id").alias("component_id"))
    )
    node_components = materialized(
        lookup_join(nodes_with_roots.drop("id"), component_ids, ["root"]).drop("root")
    )
    return lookup_join(hashes, node_components, ["node"]).select(
        F.col("id").alias(id_column), F.col("node").alias("fingerprint"), "component_id"
    )


def build_spanning_edges(
    nodes: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Return edges (``node``, ``parent``) between distinct fingerprints, with ``parent < node``.

    The edges produce the same connected components as the full set of near-duplicate pairs.
    """
    return (
        assign_tiles(nodes, rule)
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS)
        .withColumn("point", _unary_encode(F.col("node")))
        .mapInArrow(
            partial(_link_partition, rule.max_distance), "node long, parent long"
        )
    )


def assign_tiles(nodes: DataFrame, rule: SimHashRule = SimHashRule()) -> DataFrame:
    """Assign each ``node`` to its comparison tiles. Every near-duplicate pair shares at least one tile.

    A segment's most likely bit count is 1, so a grid's central cells are skewed with dissimilar fingerprints. Skewed
    cells are therefore split by the raw fingerprint bits on the grid's axes. No matches are lost, since at least one
    grid excludes every segment in which a near-duplicate pair differs. Subcells that are still too large are
    hash-partitioned into stripes, and each pair of stripes forms a tile.
    """

    def find_skewed_cells(df: DataFrame) -> DataFrame:
        n_stripes = F.ceil(F.count("*") / rule.stripe_points).cast("int")
        return materialized(
            df.groupBy("cell").agg(n_stripes.alias("stripes")).filter("stripes > 1")
        )

    node, mask = F.col("node"), F.col("mask")
    masks = F.array(
        *[
            F.lit(bits).cast("long")
            for bits in grid_masks(nodes.count(), rule.max_distance)
        ]
    )
    points = nodes.select(node, F.explode(masks).alias("mask"))
    points = points.withColumn(
        "cell", F.xxhash64(mask, _unary_encode(node).bitwiseAND(mask))
    )
    subcell = F.when(F.col("stripes") > 1, F.xxhash64("cell", node.bitwiseAND(mask)))
    split_df = lookup_join(points, find_skewed_cells(points), ["cell"]).withColumn(
        "cell", F.coalesce(subcell, "cell")
    )
    return (
        lookup_join(
            split_df.select("node", "cell"),
            find_skewed_cells(split_df.filter("stripes > 1")),
            ["cell"],
        )
        .fillna({"stripes": 1})
        .withColumn("own", F.pmod(F.hash("node"), "stripes"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("stripes") - 1)))
        .select(
            "node",
            "own",
            "cell",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
        )
    )


def grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return one signed 64-bit mask per grid, selecting the axes that the grid uses."""
    n_groups = max_distance + 1
    while n_groups < NUM_SEGMENTS and comb(n_groups + 1, max_distance) <= MAX_GRIDS:
        n_axes = NUM_SEGMENTS * (1 - max_distance / n_groups)
        if (
            n_axes >= NUM_SEGMENTS / 2
            and n_points * SEGMENT_COLLISION_PROBABILITY**n_axes
            <= TARGET_RANDOM_COLLISIONS
        ):
            break
        n_groups += 1
    masks = [
        sum(
            0b11 << 2 * axis
            for axis in range(NUM_SEGMENTS)
            if axis % n_groups not in excluded_groups
        )
        for excluded_groups in combinations(range(n_groups), max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _unary_encode(bits: Column) -> Column:
    """Encode each segment's bit count in unary (00, 01, 11), so that Hamming distance equals Manhattan distance."""
    low = bits.bitwiseAND(LOW_BITS_MASK)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _compute_fingerprints(shingle_size: int, texts: pa.Array) -> tuple[np.ndarray]:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row_idx, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        window_size = min(shingle_size, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(window_size))),
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
        bit_counts = np.zeros(64, np.int64)
        while digests := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
            bit_counts += (
                np.unpackbits(np.frombuffer(digests, np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        fingerprint_bits[row_idx] = 2 * bit_counts > len(words) - window_size + 1
    return (np.packbits(fingerprint_bits).view(">i8").astype(np.int64),)


def _link_partition(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges for complete tiles, buffering each batch's last tile because it may continue in the next batch."""
    buffered = []
    for batch in batches:
        points = pa.concat_batches([*buffered, batch])
        tile_ids = _compute_tile_ids(points)
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        buffered = [points[last_tile_start:]]
        if last_tile_start:
            yield _link_tiles(points[:last_tile_start], max_distance)
    for points in buffered:
        yield _link_tiles(points, max_distance)


def _compute_tile_ids(points: pa.RecordBatch) -> np.ndarray:
    key_changes = [np.diff(as_numpy(points[key])) != 0 for key in TILE_KEYS]
    return np.append(0, np.cumsum(np.any(key_changes, axis=0)))


def _link_tiles(points: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Build spanning edges by comparing each tile's points at increasing row offsets, vectorized across all tiles."""
    tile_ids = _compute_tile_ids(points)
    nodes = as_numpy(points["node"])
    stripe_ids = as_numpy(points["own"])
    bits = nodes.view(np.uint64)
    unary_codes = as_numpy(points["point"]).view(np.uint64)
    is_single_stripe = as_numpy(points["low"]) == as_numpy(points["high"])
    remaining_in_tile = (
        np.searchsorted(tile_ids, tile_ids, "right") - np.arange(len(tile_ids)) - 1
    )
    active = roots = np.arange(len(tile_ids))
    for offset in count(1):
        active = active[remaining_in_tile[active] >= offset]
        if not len(active):
            break
        candidates = active[
            np.bitwise_count(unary_codes[active] ^ unary_codes[active + offset])
            <= max_distance
        ]
        candidates = candidates[
            is_single_stripe[candidates]
            | (stripe_ids[candidates] != stripe_ids[candidates + offset])
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
            <= max_distance
        ]
        roots = union_sets(roots, matches, matches + offset)
    non_roots = np.flatnonzero(nodes != nodes[roots])
    endpoints = nodes[non_roots], nodes[roots[non_roots]]
    return pa.record_batch(
        {"node": np.maximum(*endpoints), "parent": np.minimum(*endpoints)}
    )
