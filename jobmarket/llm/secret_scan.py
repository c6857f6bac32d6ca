"""Detect credentials in text by pattern matching and structural validation.

Regexes match assignments to sensitive names, access key ids and long hexadecimal strings. A base64
or hex string cannot be classified by pattern alone, so it is reported as a ``private_key`` or
``signed_token`` only after it has been decoded and parsed as one.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from jobmarket.llm.key_formats import (
    decode_base64,
    detect_encrypted_key_format,
    detect_private_key_format,
    detect_signed_token_format,
)
from jobmarket.llm.tasks import apply_arrow_udf, iter_chunks

TEXT_CHUNK_BYTES = 4 * 2**20

# Maps each kind to its regex and the minimum length of the last capture group.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        12,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile("([0-9a-f]{16,})"), 16),
}
PATTERN_KINDS = list(PATTERNS)
PRIVATE_KEY = "private_key"
SIGNED_TOKEN = "signed_token"

ARMOURED_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----((?:[^-]++|-(?!----))++)-----END \1-----"
)
LINE_BREAK = re.compile(r"[\r\n]|\\[rn]")
ARMOUR_CHECKSUM = re.compile(r"=[A-Za-z0-9+/]{4}$")
# Two or more long base64 lines without ASCII armour, plus the start of the next line.
WRAPPED_BASE64 = re.compile(
    r"(?<![A-Za-z0-9+/])((?:[A-Za-z0-9+/]{48,80}+\r?\n[ \t]*+){2,}+)[A-Za-z0-9+/]{0,80}+=*"
)
# Prefilter: every encoded key or signed token has at least 48 characters from this alphabet.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.-]{48,}+=*")
BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{48,}+=*")
HEXADECIMAL = re.compile(r"(?:0x)?((?:[0-9A-Fa-f]{2})++)")
# JWT-style token: three base64 segments, the first starting like an encoded JSON object.
TOKEN = re.compile(r"(?<![\w-])(?=((e[wy][\w-]++)\.[\w-]*+\.([\w-]++)))", re.ASCII)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    structure: str | None


FINDINGS_TYPE = pa.list_(
    pa.struct(zip(Finding._fields, [pa.string(), *[pa.int32()] * 2, pa.string()]))
)


def find_secrets(text: Column | str) -> Column:
    """Return all secret spans, ordered by start and then kind. Null or empty text has no spans.

    Each pattern yields its leftmost non-overlapping matches, excluding those below its minimum
    length. ``structure`` holds the format a span was validated as, and is null for pattern-only
    matches. Secret values are never copied into the result.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks(texts, TEXT_CHUNK_BYTES)
        return pa.array(
            [scan_text(value or "") for chunk in chunks for value in chunk.to_pylist()],
            FINDINGS_TYPE,
        )

    return_type = "array<struct<kind: string, start: int, end: int, structure: string>>"
    return apply_arrow_udf(scan_batch, return_type, text)


def scan_text(text: str) -> list[Finding]:
    pattern_findings = [
        Finding(kind, *match.span(), None)
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    return sorted(
        [*pattern_findings, *_find_validated_secrets(text)],
        key=lambda finding: finding.start,
    )


def _find_validated_secrets(text: str) -> Iterator[Finding]:
    """Yield validated secrets from multiline blocks and the single-line strings between them."""
    offset = 0
    for block in sorted(
        [*_scan_armoured_blocks(text), *_scan_wrapped_blocks(text)],
        key=lambda finding: finding.start,
    ):
        if block.start >= offset:
            yield from _scan_encoded_runs(text, offset, block.start)
            yield block
            offset = block.end
    yield from _scan_encoded_runs(text, offset, len(text))


def _scan_armoured_blocks(text: str) -> Iterator[Finding]:
    for block in ARMOURED_BLOCK.finditer(text):
        lines = [line.partition(":") for line in LINE_BREAK.split(block[2])]
        headers = {name.strip(): value.strip() for name, colon, value in lines if colon}
        content = "".join(
            part for line, colon, _ in lines if not colon for part in line.split()
        )
        data = decode_base64(ARMOUR_CHECKSUM.sub("", content))
        key_format = detect_private_key_format(data)
        if not key_format and block[1].endswith("PRIVATE KEY"):
            key_format = detect_encrypted_key_format(headers.get("DEK-Info", ""), data)
        if key_format:
            yield Finding(PRIVATE_KEY, *block.span(), key_format)


def _scan_wrapped_blocks(text: str) -> Iterator[Finding]:
    for block in WRAPPED_BASE64.finditer(text):
        first_line, *_, last_line = block[1].split()
        # Text after a full-width line may be the final base64 line or an unrelated word; try both.
        candidates = (
            (block[0], block[1]) if len(last_line) >= len(first_line) else (block[1],)
        )
        for candidate in map(str.rstrip, candidates):
            data = decode_base64("".join(candidate.split()))
            if finding := _classify_decoded_span(
                data, block.start(), block.start() + len(candidate)
            ):
                yield finding
                break


def _scan_encoded_runs(text: str, start: int, end: int) -> Iterator[Finding]:
    for candidate in CANDIDATE.finditer(text, start, end):
        for token in TOKEN.finditer(text, *candidate.span()):
            if token_format := detect_signed_token_format(
                header=token[2], signature=token[3]
            ):
                yield Finding(SIGNED_TOKEN, *token.span(1), token_format)
        for run in BASE64_RUN.finditer(text, *candidate.span()):
            hex_match = HEXADECIMAL.fullmatch(run[0])
            data = bytes.fromhex(hex_match[1]) if hex_match else decode_base64(run[0])
            if finding := _classify_decoded_span(data, *run.span()):
                yield finding


def _classify_decoded_span(data: bytes, start: int, end: int) -> Finding | None:
    """Classify a span by its decoded bytes, returning None if they contain no key or token."""
    if key_format := detect_private_key_format(data):
        return Finding(PRIVATE_KEY, start, end, key_format)
    # Config files often wrap an entire key file or token in a second layer of encoding.
    nested = next(_find_validated_secrets(data.decode("latin-1")), None)
    return nested and Finding(nested.kind, start, end, f"encoded-{nested.structure}")
