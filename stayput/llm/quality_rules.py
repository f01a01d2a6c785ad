"""Document quality rules: count-based heuristics and line-level boilerplate classification."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayput.llm.chain_crf import ChainCrf, fit_chain_crf
from stayput.llm.texts import (
    TokenizedTexts,
    as_numpy,
    as_text,
    factorize,
    per_text,
    split_words,
)

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# Words commonly found in the boilerplate around an article.
BOILERPLATE_WORDS = """advertisement cookies copyright license licensed login newsletter policy privacy reserved rights
subscribe terms unsubscribe""".split()

QUALITY_RESULT_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,"
    " kept boolean, content_share double, boilerplate_lines array<int>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Limits on a document's word count, percentage of words in repeated n-grams, and content fraction."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_content_share: float = 0.5


class _Lines(NamedTuple):
    """Non-blank lines of a batch of texts. ``words.owners`` maps words to lines, and ``owners`` maps lines to texts."""

    words: TokenizedTexts
    owners: np.ndarray
    numbers: np.ndarray
    is_duplicate: np.ndarray
    word_chars: np.ndarray
    symbols: np.ndarray

    @property
    def is_first(self) -> np.ndarray:
        return np.diff(self.owners, prepend=-1) != 0


@dataclass(frozen=True)
class LineLabeller:
    """Conditional random field (CRF) over a document's lines, where label 1 means boilerplate."""

    crf: ChainCrf

    def judge(
        self,
        text: Column | str = "text",
        thresholds: QualityThresholds = QualityThresholds(),
    ) -> Column:
        """Return a struct of quality metrics for the text, splitting words on ASCII whitespace:

        - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and ``SYMBOLS`` matches;
        - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
        - ``n_repeat_words``: number of words covered by an 8-gram that occurs more than once in the text;
        - ``base_failed``: whether the text is too short or too repetitive;
        - ``boilerplate_lines``: zero-based indices of the boilerplate lines;
        - ``content_share``: fraction of ``word_chars`` outside the boilerplate lines;
        - ``kept``: whether the text passes the base checks and has enough content.

        Null or blank text has all counts 0 and fails. Lines with tied label scores are classified as content. Each
        result is computed from the full text, independently of other rows and columns.
        """
        return per_text(
            partial(_evaluate_quality, self.crf, thresholds),
            QUALITY_RESULT_FIELDS,
            text,
        )


def train_line_labeller(
    labelled_docs: DataFrame, max_documents: int = 2000
) -> LineLabeller:
    """Train on up to ``max_documents`` hash-sampled rows of ``text`` and per-line ``boilerplate`` flags.

    Rows without exactly one flag per line are ignored, and null flags are treated as content. If there is no
    training data, the labeller classifies every line as content.
    """
    train_df = labelled_docs.select(as_text("text").alias("text"), "boilerplate")
    train_df = train_df.filter(F.size("boilerplate") == F.size(F.split("text", "\n")))
    sample = (
        train_df.orderBy(F.xxhash64("text", "boilerplate"))
        .limit(max_documents)
        .toArrow()
    )
    texts, flags = (column.combine_chunks() for column in sample.columns)
    lines = _split_lines(texts)
    labels = as_numpy(flags.values.fill_null(False))[
        as_numpy(flags.offsets)[lines.owners] + lines.numbers
    ]
    return LineLabeller(
        fit_chain_crf(_features(lines), lines.is_first, labels.astype(int))
    )


def _split_lines(texts: pa.Array) -> _Lines:
    lines = pc.split_pattern(texts, "\n")
    words = split_words(lines.flatten())
    has_word = words.per_text > 0
    words = words._replace(
        owners=(np.cumsum(has_word) - 1)[words.owners],
        per_text=words.per_text[has_word],
    )
    text_indices = as_numpy(pc.list_parent_indices(lines))[has_word]
    line_numbers = np.flatnonzero(has_word) - as_numpy(lines.offsets)[text_indices]

    is_duplicate = np.ones(len(text_indices), bool)
    is_duplicate[
        np.unique(
            factorize(lines.flatten())[has_word] * len(texts) + text_indices,
            return_index=True,
        )[1]
    ] = False
    word_chars = _sum_per_line(words, pc.utf8_length(words.vocabulary))
    symbol_counts = _sum_per_line(
        words, pc.count_substring_regex(words.vocabulary, SYMBOLS)
    )
    return _Lines(
        words, text_indices, line_numbers, is_duplicate, word_chars, symbol_counts
    )


def _sum_per_line(words: TokenizedTexts, values: pa.Array) -> np.ndarray:
    """Sum ``values``, which has one entry per vocabulary word, over the words of each line."""
    return np.add.reduceat(
        as_numpy(values)[words.codes],
        np.cumsum(words.per_text) - words.per_text,
        dtype=np.int64,
    )


def _features(lines: _Lines) -> np.ndarray:
    """Compute each line's boilerplate indicators as per-word ratios, both raw and weighted by log word count.

    All indicators except the ``BOILERPLATE_WORDS`` match are language-independent.
    """
    words = lines.words
    vocabulary = lines.words.vocabulary
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    counts = [
        np.minimum(lines.symbols, words.per_text),
        np.bincount(words.owners[repeats_previous], minlength=len(words.per_text)),
        _sum_per_line(
            words,
            pc.and_(
                pc.utf8_is_upper(vocabulary), pc.greater(pc.utf8_length(vocabulary), 2)
            ),
        ),
        _sum_per_line(words, pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))),
        _sum_per_line(
            words, pc.match_substring_regex(vocabulary, r"[!?#*$%&|<>=~^_+]{2}")
        ),
        _sum_per_line(
            words,
            pc.is_in(
                pc.ascii_rtrim(pc.ascii_lower(vocabulary), ".,:!"),
                pa.array(BOILERPLATE_WORDS),
            ),
        ),
    ]
    ratios = np.column_stack([words.per_text, *counts]) / words.per_text[:, None]
    return np.column_stack(
        [ratios, ratios * np.log(words.per_text)[:, None], lines.is_duplicate]
    )


def _count_repeated_ngram_words(
    codes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the words covered by repeated 8-grams in each text.

    Uses prefix doubling to assign collision-free ids to 2-, 4- and 8-grams from the ids of their two halves.
    """
    ngram_ids = factorize(codes * n_texts + text_indices)
    length = 1
    starts = np.arange(len(codes))
    while length < REPEAT_WINDOW:
        # An n-gram can only repeat if both of its halves do, which quickly prunes most candidates.
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        id_by_start = np.full(len(codes) + length, -1)
        id_by_start[starts[is_repeated]] = ngram_ids[is_repeated]
        starts = starts[is_repeated & (id_by_start[starts + length] >= 0)]
        starts = starts[text_indices[starts] == text_indices[starts + length]]
        ngram_ids = factorize(
            id_by_start[starts] * len(codes) + id_by_start[starts + length]
        )
        length = 2 * length
    starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    newly_covered = np.minimum(np.diff(starts, prepend=-length), length)
    return np.bincount(text_indices[starts], newly_covered, n_texts).astype(np.int64)


def _evaluate_quality(
    crf: ChainCrf, thresholds: QualityThresholds, texts: pa.Array
) -> tuple:
    lines = _split_lines(texts)
    is_boilerplate = crf.decode(_features(lines), lines.is_first)

    def sum_per_text(line_values: np.ndarray) -> np.ndarray:
        return np.bincount(lines.owners, line_values, len(texts)).astype(np.int64)

    n_words = sum_per_text(lines.words.per_text)
    word_chars = sum_per_text(lines.word_chars)
    n_repeated = _count_repeated_ngram_words(
        lines.words.codes, lines.owners[lines.words.owners], len(texts)
    )
    base_failed = (n_words < thresholds.min_words) | (
        100 * n_repeated > thresholds.max_repeat_percent * n_words
    )
    content_share = sum_per_text(lines.word_chars * ~is_boilerplate) / np.maximum(
        word_chars, 1
    )
    passed = ~base_failed & (content_share >= thresholds.min_content_share)
    offsets = np.append(0, np.cumsum(sum_per_text(is_boilerplate))).astype(np.int32)
    boilerplate_lines = pa.ListArray.from_arrays(
        offsets, lines.numbers[is_boilerplate].astype(np.int32)
    )
    counts = (
        n_words,
        word_chars,
        sum_per_text(lines.symbols),
        sum_per_text(lines.is_duplicate),
        n_repeated,
    )
    return *counts, base_failed, passed, content_share, boilerplate_lines
