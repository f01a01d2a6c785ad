"""Column expressions for risk levels and score explanation factors."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayput.functions.json_values import strict_from_json_sql


@dataclass(frozen=True)
class RiskThresholds:
    """Minimum scores for the medium and high risk levels."""

    medium: float = 0.4
    high: float = 0.7

    def __post_init__(self) -> None:
        if not 0 <= self.medium <= self.high <= 1:
            raise ValueError(
                f"thresholds must satisfy 0 <= medium <= high <= 1, got {self}"
            )


def risk_level(
    score: str = "score", thresholds: RiskThresholds = RiskThresholds()
) -> Column:
    """Classify a score as ``high``, ``medium`` or ``low``. Return null unless it is in ``[0, 1]``."""
    return F.expr(f"""CASE WHEN {score} > 1 THEN NULL
                 WHEN {score} >= {thresholds.high} THEN 'high'
                 WHEN {score} >= {thresholds.medium} THEN 'medium'
                 WHEN {score} >= 0 THEN 'low' END""")


def explanation_factors(explanation: str = "explanation") -> Column:
    """Parse a JSON explanation into ``(name, contribution)`` structs, skipping malformed elements."""
    fields_sql = "try_variant_get(item, '$.name') AS name, try_variant_get(item, '$.contribution') AS contribution"
    variant_array_sql = (
        f"try_variant_get(try_parse_json({explanation}), '$', 'array<variant>')"
    )
    # JSON with duplicate keys cannot be parsed as a variant, so fall back to parsing each element separately.
    element_sql = strict_from_json_sql("item", "name variant, contribution variant")
    fallback_sql = f"transform({strict_from_json_sql(explanation, 'array<string>')}, item -> {element_sql})"
    return F.expr(
        f"""transform(
                filter(coalesce(transform({variant_array_sql}, item -> struct({fields_sql})), {fallback_sql}),
                       item -> schema_of_variant(item.name) = 'STRING'
                           AND schema_of_variant(item.contribution) RLIKE '^(BIGINT|DOUBLE|DECIMAL)'),
                item -> struct(string(item.name) AS name, double(item.contribution) AS contribution))"""
    )


def strongest_factor(factors: str) -> Column:
    """Return the factor with the highest contribution, breaking ties by ascending name, or null if there is none."""
    return F.expr(
        f"""aggregate({factors}, get({factors}, 0), (best, factor) ->
                IF(factor.contribution > best.contribution
                   OR factor.contribution = best.contribution AND factor.name < best.name, factor, best))"""
    )
