"""Detect credentials in text using three fixed regex patterns and a compression-based novelty score.

A candidate is a value found after ``key =`` or ``Bearer``, in a private-key block, or with a known token prefix. Its
*novelty* is its marginal compressed size per input byte when Zstandard is primed with the surrounding text and a
dictionary of identifiers. Variable names and placeholders consist of known substrings and compress well; keys do not.

A candidate with no letters, or with only lowercase, uppercase or capitalized words, may be prose or a date. It is
scored only if it has a contiguous run of ``min_length`` lowercase letters, uppercase letters or digits, and appears in
an explicit context. Every context is explicit except ``Basic`` and a sensitive name (other than a command-line option)
followed by just a space or "is". As a result, ``pass = xkqz-jvbw-pmfh`` and ``the password is xkqzjvbwpmfh`` are
skipped, while a long ordinary word assigned to a sensitive name can be a false positive.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column

from stayput.llm.texts import as_numpy, per_text

SECRET_KINDS = ("assign", "access", "hex", "novel")
PATTERN_KINDS = SECRET_KINDS[:3]
REDACTED = "[SECRET]"

# Maps each pattern kind to (regex, minimum secret length). The regex's last group captures the secret.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

SENSITIVE_NAME = (
    r"(?:auth|credential|key|pass|pwd|secret|session|signature|token)[a-z0-9_]{0,24}"
)

# Context that immediately precedes a candidate: a sensitive name (variable, command-line option or XML element), an
# HTTP authentication scheme, or the username in a URL.
SENSITIVE_CONTEXT = (
    rf"""(?i:{SENSITIVE_NAME}["']?\]?(?:[ \t]{{0,8}}(?::=|=>|[:=])[ \t]{{0,8}}| is | |>)"""
    r"""|bearer |basic |://[a-z0-9_.-]{0,64}:)["'`]?"""
)
CANDIDATE_CHARACTER = r"[A-Za-z0-9+/_.=~!#$%^&*-]"

# Candidates identified by format alone: the body of a PEM private key (including inside a string literal), and tokens
# with a common issuer prefix or a JSON Web Token prefix.
PRIVATE_KEY_BLOCK = r"PRIVATE KEY-----(?:\s|\\[rn])+((?:[A-Za-z0-9+/]{16,}(?:\s|\\[rn])+)*[A-Za-z0-9+/=]+)"
PREFIXED_TOKEN = r"\b((?:AIza|eyJ|gh[oprsu]_|github_pat_|glpat-|hf_|npm_|pypi-|[rs]k_live_|sk-|xox[abprs]-)[A-Za-z0-9_.-]{20,})"

# Words commonly used in identifiers and placeholders.
IDENTIFIERS = tuple(
    """access account address admin application authentication authorization backend base64 bearer bucket cache callback
    certificate changeme client config configuration connection context credentials current customer database decrypt
    default description development dummy encoded encryption endpoint environ environment example expired factory file
    function generate getenv handler hashed header here identifier insert instance internal key length local localhost
    login manager master message method model name number object options parameter password path placeholder primary
    private production project property provider public random redacted refresh replace request required response
    sample secret security server service session settings sha256 shared signature signing source staging storage
    string system template test testing token update user username validation value variable version your
    access_token client_secret my_secret_key your_api_key_here your_token_here
    0123456789 1234567890 abcdefghijklmnopqrstuvwxyz""".split()
)

# Zstandard does not search for matches in a block's last bytes, and stores the block uncompressed unless it shrinks
# enough. Appending this padding keeps the compressed sizes comparable.
_PADDING = bytes(64)
# Values are compressed in chunks too short for entropy coding, which would shrink even random hex digits by half.
_STRETCH = 32
_COMPRESSION_LEVEL = 7

_PLAIN_WORDS = re.compile(
    r"(?:[^A-Za-z0-9]*+(?:[A-Z]?[a-z]++|[A-Z]++)(?![A-Za-z0-9]))*+[^A-Za-z0-9]*+|[^A-Za-z]*+"
)
_PROSE_CONTEXT = re.compile(rf"""(?ai)(?:{SENSITIVE_NAME}(?: is)?|basic) ["'`]?""")
_OPTION_START = re.compile(r"--[A-Za-z0-9_-]*\Z")
_OPTION_LOOKBACK_CHARS = 64


class Span(NamedTuple):
    """A detected secret's kind and location, as zero-based code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class NoveltyRule:
    """Settings for compression-based secret detection.

    A candidate is reported if it has at least ``min_length`` characters and adds at least ``min_novelty`` compressed
    bytes per input byte. The compression dictionary holds ``identifiers`` and ``context`` characters on either side.
    """

    min_length: int = 12
    min_novelty: float = 0.7
    context: int = 256
    identifiers: Sequence[str] = IDENTIFIERS


def find_secrets(
    text: Column | str = "text",
    rule: NoveltyRule = NoveltyRule(),
    with_names: bool = False,
) -> Column:
    """Return an array of all secret spans (``kind``, ``start``, ``end``), sorted by start, then ``SECRET_KINDS`` order.

    A span covers only the secret. If ``with_names`` is true, ``assign`` spans cover the full match, including the name.
    Each pattern is matched independently, left to right, so spans of different kinds may overlap. A ``novel`` span is
    added unless a pattern match already covers it.
    Null or empty text has no spans. The result depends on no other row or column, so duplicate rows get the same spans.
    """
    fields = "spans array<struct<kind: string, start: int, end: int>>"
    return per_text(partial(_find_spans_batch, rule, with_names), fields, text)["spans"]


def redact_secrets(
    text: Column | str = "text",
    rule: NoveltyRule = NoveltyRule(),
    marker: str = REDACTED,
) -> Column:
    """Replace each group of overlapping secret spans with one ``marker``. Return null if the text has no secrets."""
    return per_text(partial(_redact_batch, rule, marker), "text string", text)["text"]


class Scanner:
    """Secret scanner that holds the compiled patterns and the identifiers in common naming conventions."""

    def __init__(self, rule: NoveltyRule = NoveltyRule(), with_names: bool = False):
        self._rule = rule
        self._group = 0 if with_names else 1
        self._patterns = [
            (kind, re.compile(regex, re.ASCII), min_len)
            for kind, (regex, min_len) in PATTERNS.items()
        ]
        value_regex = f"({CANDIDATE_CHARACTER}{{{rule.min_length},}})"
        candidate_regexes = (
            PRIVATE_KEY_BLOCK,
            SENSITIVE_CONTEXT + value_regex,
            PREFIXED_TOKEN,
        )
        self._candidates = [re.compile(regex, re.ASCII) for regex in candidate_regexes]
        self._any = "|".join(
            [*(regex for regex, _ in PATTERNS.values()), *candidate_regexes]
        )
        self._unbroken = re.compile(
            "|".join(
                f"[{chars}]{{{rule.min_length}}}" for chars in ("a-z", "A-Z", "0-9")
            )
        )

        words = rule.identifiers
        case_variants = (
            "_".join(words),
            "_".join(words).upper(),
            "-".join(words),
            "".join(map(str.title, words)),
        )
        self._identifiers = " ".join(case_variants)

    def scan_all(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
        """Yield (row index, text, spans) for each text with secrets, prefiltering with a single combined regex."""
        for row_idx in np.flatnonzero(
            as_numpy(pc.match_substring_regex(texts, self._any))
        ).tolist():
            text = texts[row_idx].as_py()
            if spans := self.scan(text):
                yield row_idx, text, spans

    def scan(self, text: str) -> list[Span]:
        spans = [
            Span(kind, *match.span(self._group))
            for kind, pattern, min_len in self._patterns
            for match in pattern.finditer(text)
            if len(match[1]) >= min_len
        ]
        covered = np.zeros(len(text), bool)
        for span in spans:
            covered[span.start : span.end] = True
        for match in chain.from_iterable(
            pattern.finditer(text) for pattern in self._candidates
        ):
            value = match[1].rstrip(".")
            start = match.start(1)
            end = match.start(1) + len(value)
            if (
                len(value) < self._rule.min_length
                or covered[start:end].all()
                or self._reads_as_prose(match)
            ):
                continue
            if self.novelty(text, start, end) >= self._rule.min_novelty:
                spans.append(Span("novel", start, end))
                covered[start:end] = True
        return sorted(
            spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind))
        )

    def _reads_as_prose(self, match: re.Match) -> bool:
        if not _PLAIN_WORDS.fullmatch(match[1]):
            return False
        text, start = match.string, match.start()
        is_option = _OPTION_START.search(
            text, max(start - _OPTION_LOOKBACK_CHARS, 0), start
        )
        is_explicit = is_option or not _PROSE_CONTEXT.fullmatch(
            text, start, match.start(1)
        )
        return not (is_explicit and self._unbroken.search(match[1]))

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the marginal compressed size per input byte of ``text[start:end]``.

        Other occurrences of the value are masked in the context first, since they would artificially lower its score.
        """
        value = text[start:end]
        window = self._rule.context
        contexts = (
            text[max(start - window - len(value), 0) : start],
            text[end : end + window + len(value)],
        )
        before, after = (
            context.replace(value, " " * len(value)) for context in contexts
        )
        dictionary_text = f"{self._identifiers}\n{after[:window]}\n{before[max(len(before) - window, 0) :]}"
        dictionary = zstandard.ZstdCompressionDict(
            dictionary_text.encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        compress = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dictionary, write_content_size=False
        ).compress
        chunks = [
            "",
            *(value[i : i + _STRETCH] for i in range(0, len(value), _STRETCH)),
        ]
        baseline_size, *compressed_sizes = (
            len(compress(chunk.encode() + _PADDING)) for chunk in chunks
        )
        return sum(size - baseline_size for size in compressed_sizes) / len(value)


def _find_spans_batch(
    rule: NoveltyRule, with_names: bool, texts: pa.Array
) -> tuple[list[list[Span]]]:
    spans_by_row = {
        row_idx: spans
        for row_idx, _, spans in Scanner(rule, with_names).scan_all(texts)
    }
    return ([spans_by_row.get(row_idx, []) for row_idx in range(len(texts))],)


def _redact_batch(
    rule: NoveltyRule, marker: str, texts: pa.Array
) -> tuple[list[str | None]]:
    redacted = [None] * len(texts)
    for row_idx, text, spans in Scanner(rule).scan_all(texts):
        parts, offset = [], 0
        for span in spans:
            if span.start >= offset:
                parts += [text[offset : span.start], marker]
            offset = max(offset, span.end)
        redacted[row_idx] = "".join([*parts, text[offset:]])
    return (redacted,)
