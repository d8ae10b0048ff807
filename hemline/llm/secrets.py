"""Detect and redact credentials in documents.

Three plain regex patterns report anything that looks like a credential. Other base64 or hex strings
are decoded and reported only if they parse as a private key or a signed token. This leaves images,
certificates and public keys intact, and detects private keys even without their PEM header and footer.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hemline.llm.batches import as_bytes, iter_text_slices, configure_arrow_batch_size
from hemline.llm.key_formats import (
    decode_base64,
    is_signed_jwt,
    detect_private_key_format,
)
from hemline.llm.spans import replace_spans

_ASSIGNMENT_PATTERN = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
# Each entry is (kind, pattern, capture group to check, minimum length of that group).
_PLAIN_PATTERNS = (
    ("assign", re.compile(_ASSIGNMENT_PATTERN, re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]{24,}"), 0, 24),
)
PLAIN_KINDS = tuple(kind for kind, *_ in _PLAIN_PATTERNS)

# Encoded data may be line-wrapped with literal newlines or with the escaped newlines of a JSON string.
_LINE_WRAP_PATTERN = r"(?:[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*)"
_BASE64_LINE_PATTERN = re.compile(r"(?:(?<!\\)|(?![nr]))[A-Za-z0-9+/_-]+={0,2}")
_BASE64_BLOCK_PATTERN = re.compile(
    rf"(?:(?<!\\)|(?![nr]))(?:[A-Za-z0-9+/_-]{{40,}}+{_LINE_WRAP_PATTERN}?)++[A-Za-z0-9+/_-]*+={{0,2}}"
)
_HEX_RUN_PATTERN = re.compile(r"(?:[0-9A-Fa-f]{2}[: ]?){38,}[0-9A-Fa-f]{2}")
_JWT_PATTERN = re.compile(r"(?<![\w-])e[wy][\w-]{10,}+\.[\w-]++\.[\w-]{40,}+", re.ASCII)
# Every secret the patterns above can report also matches this prefilter, which RE2 runs in linear time.
_PREFILTER_PATTERN = rf"{_ASSIGNMENT_PATTERN}|AKIA|[0-9a-f]{{24}}|[A-Za-z0-9+/_-]{{40}}|(?:[0-9A-Fa-f]{{2}}[: ]?){{20}}"

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

Span = tuple[str, int, int]


def find_secrets(documents: DataFrame) -> DataFrame:
    """Scan ``text`` and add a ``secrets`` column: an array of ``kind``, ``start`` and exclusive ``end``.

    Offsets are in code points, and spans are sorted by start. Kinds in :data:`PLAIN_KINDS` cover the full
    match of a plain pattern and sort first on ties. The validated kinds are ``signed_token`` and
    ``<encoding>_private_key``, which are also detected inside an extra layer of base64.

    Every row, including duplicates, is scanned independently and in full, without a shuffle. Null text
    yields no secrets, and an existing ``secrets`` column is replaced.
    """

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([spans for _, spans in _scan_batch(texts)], _SPANS_TYPE)

    configure_arrow_batch_size(documents.sparkSession)
    return documents.withColumn("secrets", scan("text"))


def redact_secrets(documents: DataFrame, replacement: str = "[REDACTED]") -> DataFrame:
    """Replace each :func:`find_secrets` span in ``text`` with ``replacement``, preserving all rows and other data."""

    @F.arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        scan_results = (
            (text, [span[1:] for span in spans]) for text, spans in _scan_batch(texts)
        )
        return pa.array(
            [
                replace_spans(text, spans, replacement) if spans else None
                for text, spans in scan_results
            ],
            pa.string(),
        )

    configure_arrow_batch_size(documents.sparkSession)
    return documents.withColumn("text", F.coalesce(redact_or_null("text"), "text"))


def scan_text(text: str) -> list[Span]:
    """Return the spans of all secrets in ``text``, sorted by start offset."""
    plain_spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in _PLAIN_PATTERNS
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return sorted(
        [*plain_spans, *dict.fromkeys(_find_validated_secrets(text))],
        key=lambda span: span[1],
    )


def _scan_batch(texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
    """Yield each text with its secret spans. Texts that fail the prefilter skip decoding and are yielded as empty."""
    candidates = pc.if_else(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, None
    )
    for text in (
        raw.decode(errors="replace")
        for text_slice in iter_text_slices(candidates)
        for raw in as_bytes(text_slice)
    ):
        yield text, scan_text(text) if text else []


def _find_validated_secrets(text: str) -> Iterator[Span]:
    for match in _JWT_PATTERN.finditer(text):
        if is_signed_jwt(match[0]):
            yield "signed_token", *match.span()
    for match in _HEX_RUN_PATTERN.finditer(text):
        if kind := detect_private_key_format(bytes.fromhex(match[0].replace(":", ""))):
            yield kind, *match.span()
    for block in _BASE64_BLOCK_PATTERN.finditer(text):
        yield from _find_secrets_in_base64_block(
            list(_BASE64_LINE_PATTERN.finditer(text, *block.span()))
        )


def _find_secrets_in_base64_block(lines: list[re.Match]) -> Iterator[Span]:
    """Try decoding the lines as one value, then without the last line (which may be prose), then individually."""
    for candidate_lines in (lines, lines[:-1]):
        if len(candidate_lines) > 1 and (
            kind := _classify_encoded_secret(
                "".join(line[0] for line in candidate_lines)
            )
        ):
            yield kind, candidate_lines[0].start(), candidate_lines[-1].end()
            return
    for line in lines:
        if kind := _classify_encoded_secret(line[0]):
            yield kind, *line.span()


def _classify_encoded_secret(encoded: str) -> str | None:
    """Decode hex or base64 and return the kind of private key or of the first nested secret, if any."""
    try:
        decoded = bytes.fromhex(encoded)
    except ValueError:
        decoded = decode_base64(encoded)
    kind = detect_private_key_format(decoded)
    if kind is None and decoded.isascii():
        return next(
            (
                nested_kind
                for nested_kind, *_ in _find_validated_secrets(decoded.decode())
            ),
            None,
        )
    return kind
