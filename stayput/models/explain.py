"""Feature attribution: explain each score by the static features that increase it most."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.models.ensemble import Ensemble

N_FACTORS = 3


def score_and_explain(
    df: DataFrame, model: Ensemble, keep_cols: Sequence[str], top_n: int = N_FACTORS
) -> DataFrame:
    """Return ``keep_cols`` with each row's ``score`` and ``top_factors``, in one Arrow pass and without a shuffle.

    A feature's contribution is the score minus the score with that feature replaced by its training mean.
    The factors are the ``top_n`` ``(name, contribution)`` pairs by contribution, with ties at nine decimal places
    broken by name. Only the trees use static features, so the network runs once per row and its term cancels out.
    """
    ranked_expr = """sort_array(transform(names, (name, index) -> struct(
                    -round((p[0] - p[index + 1]) / 2, 9) AS weakness,
                    name,
                    (p[0] - p[index + 1]) / 2 AS contribution)))"""
    return df.select(
        *keep_cols,
        model.network.probability().alias("p_lstm"),
        model.trees.probabilities(with_means=True).alias("p"),
        F.lit(list(model.trees.feature_names)).alias("names"),
    ).selectExpr(
        *keep_cols,
        # Use a single-row generator so predicate pushdown cannot copy the result into a later filter and recompute it.
        f"""inline(array(struct(
                (p[0] + p_lstm) / 2 AS score,
                transform(slice({ranked_expr}, 1, {top_n}), one -> struct(one.name, one.contribution)) AS top_factors)))""",
    )
