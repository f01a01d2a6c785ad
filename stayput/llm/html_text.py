"""Main-text extraction using shallow block features and a decision tree (Kohlschütter, Fankhauser and Nejdl, 2010)."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayput.llm.html_blocks import text_blocks
from stayput.llm.texts import as_text
from stayput.session import materialized

_NODE_LINE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Split:
    """Decision tree node that routes a block to ``low`` if its feature is at most ``threshold``, else to ``high``.

    Leaves are booleans indicating whether the block is content.
    """

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


@dataclass(frozen=True)
class BlockTree:
    """Trained decision tree, applied as a SQL expression over each page's block array to avoid a shuffle."""

    root: Split | bool

    def main_text(self, html: Column | str = "html") -> Column:
        """Extract the page's content blocks in order, joined by newlines.

        Character references are decoded, and whitespace or ``<br>`` within a block collapses to one space. Null
        pages and pages without content return an empty string. There is no page length limit. The result is
        independent of other rows and columns, so duplicate rows produce the same text.
        """

        def extract_content(blocks: Column, has_main: Column) -> Column:
            content_blocks = F.filter(
                blocks,
                lambda _, index: _decide(self.root, _features(blocks, index, has_main)),
            )
            return F.array_join(content_blocks["text"], "\n")

        return _with_page_context(text_blocks(html), extract_content)


def train_block_tree(labelled_pages: DataFrame, max_depth: int = 8) -> BlockTree:
    """Train a block classifier on a DataFrame with ``html`` and ``main_text`` columns.

    A block is labelled as content if it matches a line of ``main_text``. Nulls in either column are treated as empty
    strings. If there are no training blocks, the tree classifies every block as content.
    """

    def build_examples(blocks: Column, has_main: Column) -> Column:
        def build_example(block: Column, index: Column) -> Column:
            is_content = F.array_contains(F.col("lines"), block["text"]).cast("double")
            return F.struct(
                F.array(*_features(blocks, index, has_main)).alias("values"),
                is_content.alias("label"),
            )

        return F.transform(blocks, build_example)

    lines = F.split(as_text("main_text"), "\n")
    pages = labelled_pages.select(
        text_blocks("html").alias("blocks"), lines.alias("lines")
    )
    train_df = materialized(
        pages.select(F.inline(_with_page_context(F.col("blocks"), build_examples)))
    )
    if train_df.isEmpty():
        return BlockTree(True)
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=128, impurity="entropy", seed=0
    )
    model = classifier.fit(
        train_df.select(array_to_vector("values").alias("features"), "label")
    )
    return BlockTree(_parse_tree(_NODE_LINE.finditer(model.toDebugString)))


def _with_page_context(
    blocks: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to the blocks and a flag for main-content markup, evaluating both only once per page."""

    def bind(page_blocks: Column) -> Column:
        has_main = F.exists(
            page_blocks, lambda block: block["in_main"] & ~block["in_furniture"]
        )
        return F.transform(
            F.array(has_main), lambda bound_has_main: func(page_blocks, bound_has_main)
        )[0]

    return F.transform(F.array(blocks), bind)[0]


def _features(blocks: Column, index: Column, has_main: Column) -> list[Column]:
    """Return a block's markup flags, plus the word count and link density of the block and its two neighbours."""
    block = F.get(blocks, index)
    is_article_headline = block["in_main"] & block["is_headline"]
    in_boilerplate_region = (block["in_furniture"] & ~is_article_headline) | (
        has_main & ~block["in_main"]
    )
    text_stats = [
        F.get(blocks, index + offset)[name]
        for offset in (0, -1, 1)
        for name in ("words", "link_density")
    ]
    values = [in_boilerplate_region, block["in_main"], block["is_prose"], *text_stats]
    return [F.coalesce(value.cast("double"), F.lit(0.0)) for value in values]


def _decide(node: Split | bool, features: Sequence[Column]) -> Column:
    if isinstance(node, bool):
        return F.lit(node)
    is_low = features[node.feature] <= node.threshold
    return F.when(is_low, _decide(node.low, features)).otherwise(
        _decide(node.high, features)
    )


def _parse_tree(matches: Iterator[re.Match]) -> Split | bool:
    """Parse the tree from MLlib's debug string, which lists nodes in preorder."""
    feature, threshold, leaf = next(matches).groups()
    return (
        float(leaf) == 1
        if leaf
        else Split(
            int(feature), float(threshold), _parse_tree(matches), _parse_tree(matches)
        )
    )
