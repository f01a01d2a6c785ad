"""Checks for database-style constraints that Parquet does not enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of their target table."""


def require_primary_key(df: DataFrame, key_cols: Sequence[str]) -> None:
    """Raise ``ConstraintError`` if any key column is null or any key is duplicated."""
    is_invalid = " OR ".join(
        ["count > 1", *(f"{column} IS NULL" for column in key_cols)]
    )
    n_invalid, example = (
        df.groupBy(*key_cols)
        .count()
        .filter(is_invalid)
        .selectExpr("count(*)", "min(struct(*))")
        .first()
    )
    if n_invalid:
        raise ConstraintError(
            f"{n_invalid} null or repeated values of ({', '.join(key_cols)}), such as {example.asDict()}"
        )
