"""Detects benchmark contamination by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only SQL functions.

The fingerprint of a word window is the minimum hash of its k-grams. Identical windows have identical fingerprints and
adjacent windows usually share one, so a text is represented by about a fifth of its k-grams with no false negatives.
Fingerprint matches are extended to full windows, which are verified by exact comparison.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayput.llm.texts import as_text
from stayput.operators.lookup import lookup_join
from stayput.session import materialized

# All ASCII characters except digits and lowercase letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Benchmark fingerprints are broadcast as a bitmap of at most this many 64-bit rows, regardless of benchmark size.
BITMAP_ROWS = 1 << 20

SEGMENT_WORDS = 512


@dataclass(frozen=True)
class ContaminationRule:
    """Matching parameters. A window is ``window`` consecutive words of a benchmark item, or the whole item if shorter.

    A document is contaminated if matching windows cover at least ``1 / one_in`` of its words.
    ``gram``, the k-gram size in words, affects the cost of the search but not its result.
    """

    window: int = 13
    one_in: int = 20
    gram: int = 5

    def __post_init__(self):
        if min(self.window, self.one_in, self.gram) < 1:
            raise ValueError("window, one_in and gram must be positive")

    def span_for(self, length: Column) -> Column:
        """Return the window prefix length to fingerprint. Short items round down to a power of two to share spans."""
        powers = [
            F.when(length >= 1 << power, 1 << power)
            for power in range(self.window.bit_length())
        ]
        return F.coalesce(F.when(length == self.window, length), *reversed(powers))

    def gram_for(self, span: Column) -> Column:
        return F.least(F.lit(self.gram), F.shiftright(span, 1) + 1)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return one row per row of ``docs``, even if ids are null or duplicated, with the ``keep`` columns and:

    - ``n_words``, the word count, and ``n_hit``, those covered by a window of ``benchmark`` (``item_id``, ``text``);
    - ``spans``, the maximal ranges of matched words, as zero-based ``start`` and exclusive ``end``;
    - ``items``, the distinct ids of the matched items, as sorted strings;
    - ``contaminated``.

    Words are sequences of digits, ASCII letters (case-insensitive) and non-ASCII characters. Null and empty texts have
    no words and never match. An item with a null id matches words but is not listed, a duplicate item is listed
    once, and an empty benchmark matches nothing. Other columns in either table are ignored.

    Texts are scanned once, without truncation, and never shuffled: tasks emit only the words around candidate matches.
    """
    windows = materialized(_build_benchmark_windows(benchmark, rule))
    spans = [span for (span,) in windows.select("span").distinct().collect()] or [
        rule.window
    ]
    candidates = materialized(
        _prefilter_fingerprints(
            _compute_fingerprints(docs, keep, text, spans, rule), windows, rule
        )
    )

    lengths = materialized(
        windows.groupBy("span", "fingerprint").agg(
            F.collect_set("length").alias("lengths")
        )
    )
    seeds = candidates.filter("context IS NOT NULL").drop("kept", "n_words", "is_first")
    passages = _extend_seed_matches(
        lookup_join(seeds, lengths, ["span", "fingerprint"], "inner")
    )
    matches = (
        lookup_join(passages, windows.select("passage", "item"), ["passage"], "inner")
        .groupBy("row")
        .agg(
            F.collect_set(F.struct("start", "end")).alias("hits"),
            F.collect_set("item").alias("items"),
        )
        .select(
            "row",
            F.array_sort("items").alias("items"),
            _covered_positions("hits").alias("positions"),
        )
        .select("row", "items", _contiguous_ranges("positions").alias("spans"))
    )

    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        rule.one_in * F.col("n_hit") >= F.col("n_words")
    )
    return (
        candidates.filter("is_first")
        .select("row", "kept", "n_words")
        .join(matches, "row", "left")
        .withColumns({name: F.coalesce(name, F.array()) for name in ("spans", "items")})
        .withColumn("n_hit", n_hit)
        .select(
            "kept.*",
            "n_words",
            "n_hit",
            "spans",
            "items",
            is_contaminated.alias("contaminated"),
        )
    )


def _tokenize(column: str) -> Column:
    text = as_text(column)
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text))
    return F.array_remove(
        F.split(
            lowered.otherwise(
                F.translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
            ),
            SEPARATORS,
        ),
        "",
    )


def _start_positions(values: Column | str, length: Column) -> Column:
    """Return the 1-based start positions of all sliding windows of ``length`` values."""
    last_start = F.size(values) - length + 1
    return F.when(last_start > 0, F.sequence(F.lit(1), last_start)).otherwise(F.array())


def _ngram_hashes(words: Column | str, gram: Column) -> Column:
    return F.transform(
        _start_positions(words, gram),
        lambda start: F.xxhash64(F.slice(words, start, gram)),
    )


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each item's distinct windows: a ``passage`` of ``length`` words, fingerprinted on the first ``span``."""
    length, span = F.col("length"), F.col("span")
    windows = F.transform(
        _start_positions("words", length), lambda start: F.slice("words", start, length)
    )
    fingerprint = F.array_min(
        _ngram_hashes(F.slice("run", 1, span), rule.gram_for(span))
    )
    return (
        benchmark.select(
            F.col("item_id").cast("string").alias("item"),
            _tokenize("text").alias("words"),
        )
        .withColumn("length", F.least(F.size("words"), F.lit(rule.window)))
        .filter(length > 0)
        .select(
            "item",
            "length",
            rule.span_for(length).alias("span"),
            F.explode(windows).alias("run"),
        )
        .select(
            "item",
            "length",
            "span",
            F.array_join("run", " ").alias("passage"),
            fingerprint.alias("fingerprint"),
        )
        .distinct()
    )


def _compute_fingerprints(
    docs: DataFrame,
    keep: Sequence[str],
    text: str,
    spans: Sequence[int],
    rule: ContaminationRule,
) -> DataFrame:
    """Compute winnowed fingerprints for every span, each with its position (``place``) in its segment's ``words``.

    Segments overlap so that every window is fully contained in one, and rows stay small regardless of text length.
    Every document has exactly one row flagged ``is_first``, even if it has no fingerprint.
    """
    span = F.col("span")
    width = F.col("width")
    position = F.col("place")
    offsets = F.sequence(
        F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(SEGMENT_WORDS)
    )
    segments = F.transform(
        offsets,
        lambda offset: F.slice("words", offset + 1, SEGMENT_WORDS + rule.window - 1),
    )
    # Emit a new fingerprint when the minimum hash belongs to the k-gram that just left or entered the sliding
    # window. Each fingerprint therefore covers at most ``width`` windows.
    outgoing = F.get("grams", position - 2)
    overlap_min = F.col("stayed")
    incoming = F.get("grams", position + width - 2)
    is_new = F.coalesce(
        (position == 1) | (F.least(outgoing, incoming) <= overlap_min), F.lit(True)
    )
    is_first = (
        (span == min(spans))
        & (F.col("segment") == 0)
        & (F.coalesce(position, F.lit(1)) == 1)
    )
    return (
        docs.select(F.struct(*keep).alias("kept"), _tokenize(text).alias("words"))
        .withColumns(
            {
                "row": F.monotonically_increasing_id(),
                "n_words": F.size("words").cast("long"),
            }
        )
        .select(
            "row",
            "kept",
            "n_words",
            F.posexplode_outer(segments).alias("segment", "words"),
        )
        .withColumn("span", F.explode(F.lit(list(spans))))
        .withColumns(
            {"width": span - rule.gram_for(span) + 1, "gram": rule.gram_for(span)}
        )
        .withColumn("grams", _ngram_hashes("words", F.col("gram")))
        .withColumn(
            "place",
            F.explode_outer(
                F.slice(_start_positions("grams", width), 1, SEGMENT_WORDS)
            ),
        )
        .withColumn("stayed", F.array_min(F.slice("grams", position, width - 1)))
        .filter(is_new)
        .withColumns(
            {"fingerprint": F.least(overlap_min, incoming), "is_first": is_first}
        )
    )


def _prefilter_fingerprints(
    fingerprints: DataFrame, windows: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Drop fingerprints that are absent from the benchmark bitmap, always retaining each document's first row.

    Candidate matches get ``context``, the words their windows can cover, and its ``start`` offset in the text.
    """
    slot = F.pmod(F.shiftright("fingerprint", 6), F.lit(BITMAP_ROWS)).alias("slot")
    bit_mask = F.expr("shiftleft(1L, int(fingerprint & 63))")
    bitmap = windows.groupBy(slot).agg(F.bit_or(bit_mask).alias("bits"))
    is_candidate = F.col("bits").bitwiseAND(bit_mask) != 0
    context = F.when(
        is_candidate, F.slice("words", F.col("place"), F.col("width") + rule.window - 1)
    )
    start = F.col("segment") * SEGMENT_WORDS + F.col("place") - 1
    return (
        fingerprints.select("*", slot)
        .join(F.broadcast(bitmap), "slot", "left")
        .filter(is_candidate | F.col("is_first"))
        .withColumns({"start": start, "context": context})
        .select(
            "row",
            "kept",
            "n_words",
            "is_first",
            "span",
            "width",
            "fingerprint",
            "start",
            "context",
        )
    )


def _extend_seed_matches(seeds: DataFrame) -> DataFrame:
    """Expand each fingerprint match into all of its candidate document passages, with their word positions."""
    length, shift = F.col("length"), F.col("shift")
    start = F.col("start") + shift
    passage = F.array_join(F.slice("context", shift + 1, length), " ")
    return (
        seeds.withColumn("length", F.explode("lengths"))
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
        .filter(shift + length <= F.size("context"))
        .select(
            "row",
            start.alias("start"),
            (start + length).alias("end"),
            passage.alias("passage"),
        )
    )


def _covered_positions(hits: str) -> Column:
    """Return the sorted, distinct word positions covered by the intervals."""
    positions = F.flatten(
        F.transform(hits, lambda hit: F.sequence(hit["start"], hit["end"] - 1))
    )
    return F.sort_array(F.array_distinct(positions))


def _contiguous_ranges(positions: str) -> Column:
    """Merge sorted positions into maximal contiguous ranges in linear time, comparing only adjacent elements."""

    def find_bounds(step: int) -> Column:
        return F.filter(
            positions,
            lambda position, index: ~F.get(positions, index + step).eqNullSafe(
                position + step
            ),
        )

    return F.zip_with(
        find_bounds(-1),
        find_bounds(1),
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
