"""Match and tokenise English and Korean text, with ASCII-only case folding and no Unicode normalisation."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII letters, digits and precomposed Hangul syllables.
TOKEN_PATTERN = "[a-z0-9가-힣]+"


def contains_any(text: str, phrases: Sequence[str]) -> Column:
    """Check whether the text contains any of ``phrases``, ignoring ASCII case."""
    if not phrases:
        return F.lit(False)
    return F.expr(text).rlike("(?i)" + "|".join(map(re.escape, phrases)))


def tokens(text: str) -> Column:
    """Split text into lowercase tokens, preserving order and duplicates."""
    lowercased = F.translate(
        F.expr(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(TOKEN_PATTERN), 0)
