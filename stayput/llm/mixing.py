"""Temperature mixing of sources, in SQL functions only.

A source's weight is its share of the tokens raised to an exponent, and normalised: 1 keeps the corpus as it is and 0
makes all sources equal. Each source then fills its part of the token budget with epochs over its blocks of documents,
which every epoch takes in a new order.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from stayput.llm.texts import as_text
from stayput.operators.lookup import lookup_join
from stayput.operators.running import running_totals
from stayput.session import materialized

# One job evaluates every midpoint that the next few halvings of the interval can ask for.
HALVINGS_PER_JOB = 7
BISECTION_JOBS = 4

ADDED_COLUMNS = ("n_tokens", "weight", "epoch", "block", "position")


@dataclass(frozen=True)
class MixPolicy:
    """How far to flatten the sources, and how many tokens to draw.

    The exponent is lowered from 1 until the weights reach ``target_entropy`` bits or the smallest source would be
    repeated for more than ``max_epochs``. The default target lies three quarters of the way from the corpus's own
    entropy to that of equal weights, and the default ``token_budget`` is the size of the corpus.
    """

    target_entropy: float | None = None
    max_epochs: float = 4.0
    token_budget: int | None = None
    block_documents: int = 64
    seed: int = 0

    def __post_init__(self):
        if (
            self.max_epochs <= 0
            or self.block_documents < 1
            or (self.token_budget or 0) < 0
        ):
            raise ValueError(
                "max_epochs and block_documents must be positive, and token_budget not negative"
            )


def word_count(text: Column | str = "text") -> Column:
    """The words between ASCII white space; 0 for null."""
    return F.regexp_count(as_text(text), F.lit(r"\S+")).cast("long")


def source_weights(totals: DataFrame, policy: MixPolicy = MixPolicy()) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget`` to a row per source with its ``tokens``; sources without any go.

    The sources stay on the executors, so there may be as many of them as there are hosts on the web. It is an
    error if the budget exceeds ``max_epochs`` of the whole corpus, since no exponent could then keep the limit.
    """
    totals = materialized(totals.filter("tokens > 0"))
    exponent, norm, budget = 1.0, 1.0, 0
    if natural := next(iter(_mixtures(totals, [1.0])), None):
        budget = natural.tokens if policy.token_budget is None else policy.token_budget
        if budget > policy.max_epochs * natural.tokens:
            raise ValueError(
                f"{budget} tokens are more than {policy.max_epochs} epochs of {natural.tokens}"
            )
        chosen = _bisect_exponent(totals, natural, budget, policy)
        exponent, norm = chosen.exponent, chosen.norm
    weight = F.pow("tokens", exponent) / norm
    return totals.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": F.round(weight * budget).cast("long"),
        }
    )


def mix_sources(
    docs: DataFrame,
    policy: MixPolicy = MixPolicy(),
    tokens: Column | None = None,
    source: str = "source",
    id_column: str = "doc_id",
) -> DataFrame:
    """One row for each time a document is drawn: its columns and, in place of any of the same name,

    - ``n_tokens``, given by ``tokens`` or else the words of ``text``, and its source's ``weight``;
    - ``epoch``, from 0, and ``block``;
    - ``position``, from 0 to about 1: sorted by it, blocks stay together and every source is spread over the run.

    A source's last epoch stops at the document boundary nearest to its budget. Null is a source like any other.
    A null text or count is no tokens; such a row is drawn with its block, unless its source has no token at all.
    Rows that agree in source, id and length, such as repeated rows, are drawn or left together. A document
    is never cut, however long, and a table without tokens gives no draws.

    The draws depend on the seed but not on partitioning. Texts are not shuffled while the sources fit a broadcast.
    """
    n_tokens = F.greatest(
        (word_count() if tokens is None else tokens).cast("long"), F.lit(0)
    )
    own_columns = [
        docs[f"`{name}`"] for name in docs.columns if name.lower() not in ADDED_COLUMNS
    ]
    rows = docs.select(
        F.struct(*own_columns).alias("document"),
        F.to_json(F.array(docs[source])).alias("source"),
        docs[id_column].alias("id"),
        n_tokens.alias("n_tokens"),
    ).select(
        "document",
        "source",
        "n_tokens",
        F.xxhash64(F.lit(policy.seed), "id", "n_tokens").alias("ticket"),
    )

    sizes = materialized(rows.drop("document"))
    blocks = F.ceil(F.count("*") / policy.block_documents)
    totals = sizes.groupBy("source").agg(
        F.sum("n_tokens").alias("tokens"), blocks.alias("blocks")
    )
    plan = materialized(
        source_weights(totals, policy).withColumn(
            "last_epoch", F.expr("budget div tokens")
        )
    )
    plan = materialized(plan.join(_cuts(sizes, plan, policy.seed), "source", "left"))

    turn = _epoch_sort_key(policy.seed, "last_epoch")
    cut_turn = F.col("cut_turn")
    in_last_epoch = (turn < cut_turn) | (
        (turn == cut_turn) & (F.col("ticket") <= F.col("cut_ticket"))
    )
    draws = F.col("last_epoch") + F.when(in_last_epoch, 1).otherwise(0)
    position = (
        (F.col("epoch") + _epoch_sort_key(policy.seed, "epoch") / 2.0**64 + 0.5)
        * F.col("tokens")
        / F.col("budget")
    )
    return (
        _join_sampling_plan(rows, plan)
        .select(
            "*",
            F.posexplode(F.array_repeat(F.lit(True), draws.cast("int"))).alias(
                "epoch", "drawn"
            ),
        )
        .withColumn("position", position)
        .select("document.*", *ADDED_COLUMNS)
    )


def _mixtures(totals: DataFrame, exponents: list[float]) -> list[Row]:
    """For each exponent in order: the weights' ``entropy`` in bits, and the most weight that one token carries."""
    raised = F.pow("tokens", "exponent")
    norm = F.sum(raised)
    mixtures = totals.select(
        "tokens", F.explode(F.lit(exponents)).alias("exponent")
    ).groupBy("exponent")
    return sorted(
        mixtures.agg(
            norm.alias("norm"),
            (F.log2(norm) - F.sum(raised * F.log2(raised)) / norm).alias("entropy"),
            (F.max(raised / F.col("tokens")) / norm).alias("token_weight"),
            F.sum("tokens").alias("tokens"),
            F.count("*").alias("sources"),
        ).collect()
    )


def _bisect_exponent(
    totals: DataFrame, natural: Row, budget: int, policy: MixPolicy
) -> Row:
    """The mixture of the least exponent within both limits. Entropy and repetition fall as the exponent rises."""
    target = policy.target_entropy
    if target is None:
        target = natural.entropy + 0.75 * (math.log2(natural.sources) - natural.entropy)

    def is_allowed(mixture: Row) -> bool:
        return (
            mixture.entropy <= target
            and budget * mixture.token_weight <= policy.max_epochs
        )

    best, width, steps = natural, 1.0, 1 << HALVINGS_PER_JOB
    for _ in range(BISECTION_JOBS):
        width /= steps
        below = [best.exponent - step * width for step in range(1, steps + 1)]
        best = next(filter(is_allowed, _mixtures(totals, below)), best)
        if best.exponent == 0:
            break
    return best


def _epoch_sort_key(seed: int, epoch: str) -> Column:
    """The number by which an epoch orders a source's blocks."""
    return F.xxhash64(F.lit(seed), "source", F.col(epoch).cast("long"), "block")


def _join_sampling_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    return lookup_join(rows, plan, ["source"], "inner").withColumn(
        "block", F.pmod("ticket", "blocks")
    )


def _cuts(sizes: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Where each source's last epoch ends: first the block, from the blocks' sums, then the document within it."""
    placed = _join_sampling_plan(sizes, plan).withColumns(
        {
            "turn": _epoch_sort_key(seed, "last_epoch"),
            "wanted": F.col("budget") % F.col("tokens"),
        }
    )
    blocks = materialized(
        placed.groupBy("source", "turn", "wanted").agg(F.sum("n_tokens").alias("size"))
    )
    stretches = ["shiftright(turn, 54)"]
    last_blocks = materialized(
        running_totals(blocks, ["source"], ["turn"], {"through": "size"}, stretches)
        .filter("through - size < wanted AND wanted <= through")
        .selectExpr("source", "turn", "wanted - (through - size) AS room")
    )
    through = F.sum("size").over(Window.partitionBy("source").orderBy("ticket"))
    return (
        lookup_join(
            placed.select("source", "turn", "ticket", "n_tokens"),
            last_blocks,
            ["source", "turn"],
            "inner",
        )
        .groupBy("source", "turn", "room", "ticket")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("fits", through - F.col("size") / 2 <= F.col("room"))
        .groupBy("source", F.col("turn").alias("cut_turn"))
        .agg(F.max(F.when(F.col("fits"), F.col("ticket"))).alias("cut_ticket"))
    )
