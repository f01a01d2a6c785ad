"""The checks a message must pass before it is sent."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayput.functions.json_values import json_string_at
from stayput.functions.text import contains_any


@dataclass(frozen=True)
class Guardrails:
    """Message validation rules: a maximum length in Unicode code points and a list of banned phrases."""

    max_chars: int = 250
    banned: Sequence[str] = ("guaranteed", "free forever", "무조건")

    def verdict(self, message_col: str = "message") -> Column:
        """Return the first failed check (``empty``, ``banned``, then ``too_long``), or ``ok`` if all pass."""
        return (
            F.when(
                F.col(message_col).isNull() | ~F.col(message_col).rlike(r"[^ \t\r\n]"),
                "empty",
            )
            .when(contains_any(message_col, self.banned), "banned")
            .when(F.char_length(message_col) > self.max_chars, "too_long")
            .otherwise("ok")
        )


def check_logged_messages(
    action_log: DataFrame, guardrails: Guardrails = Guardrails()
) -> DataFrame:
    """Return the length and guardrail verdict of every message in the action log."""
    return (
        action_log.filter("action_type = 'message'")
        .select("id", json_string_at("payload", "$.params.text").alias("message"))
        .select(
            "id",
            F.char_length("message").alias("n_chars"),
            guardrails.verdict().alias("verdict"),
        )
    )
