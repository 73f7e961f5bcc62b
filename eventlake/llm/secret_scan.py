"""Detect secrets by pattern matching and by low compressibility.

Zstandard is primed with a dictionary of common identifiers, followed by the context around a
candidate. Identifiers and placeholders consist of substrings it has already seen, so they add few
bytes to the output. A randomly generated secret adds close to the maximum entropy of its alphabet.
"""

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.blocks import Fields, sanitise_text, with_computed_fields
from eventlake.storage import unique_name

MIN_NOVELTY = 0.95

# Known secret formats, as kind -> (pattern, minimum secret length). Each pattern's only capture
# group is the secret.
_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
)
_SECRET_FORMATS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN + r"([A-Za-z0-9+/_.=-]+)", re.ASCII), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}

_CANDIDATE_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# Cues that mark a sensitive context: credential keywords (including inside snake_case and camelCase
# names), well-known token prefixes, and the userinfo part of a URL.
_CUE_WORD_PATTERN = (
    "apikey|auth|authorization|bearer|credential|key|passphrase|passwd|password|pwd|secret"
    "|signature|token"
)
_CUE_PREFIX_PATTERN = r"\b(?:gh[opsu]_|glpat-|sk[-_]|xox[abp]-)|://[\w.%+-]{1,64}:"
_CUE_PATTERN = re.compile(
    rf"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:(?:{_CUE_WORD_PATTERN})s?)"
    rf"(?:(?![A-Za-z])|(?<=[a-z])(?=[A-Z]))|{_CUE_PREFIX_PATTERN}",
    re.ASCII,
)
# A candidate within this many characters after a cue is sensitive even if it is outside the cue's
# value, e.g. in line-wrapped prose.
_MAX_CUE_DISTANCE = 32
# Separators allowed between two parts of a secret: punctuation, whitespace and escaped line breaks.
_SEPARATOR_PATTERN = re.compile(r"(?:\\[nrt]|[^A-Za-z0-9])*+")
# Matches a non-blank line. A list item's dash counts as indentation.
_LINE_PATTERN = re.compile(r"^(?P<indent>(?:[ \t]|- )*+)\S.*", re.MULTILINE | re.ASCII)
_BRACKET_PATTERN = re.compile(r"[][(){}]")
_CONTEXT_CHARS = 256
# Appended to every compressor input. Without the zeros, a short input would be stored uncompressed
# and its end never matched. Without the alphabet, new code table entries would inflate a
# candidate's cost.
_PADDING = bytes(64) + f"{string.ascii_letters}{string.digits}+/_-=".encode()[::-1]
# Cheap prefilter that matches wherever a known format or a cue can match.
_PREFILTER_PATTERN = (
    rf"(?i:{_CUE_WORD_PATTERN})|{_CUE_PREFIX_PATTERN}|AKIA|[0-9a-f]{{24}}"
)

# Words commonly found in identifiers and placeholders.
_IDENTIFIER_WORDS = """
    access account address admin api application argument authentication authorization bearer
    bucket buffer builder cache callback certificate change client config configuration connection
    context controller create credentials current customer data database decode default delete
    development directory dummy encode encryption endpoint environment error example exception
    expiration factory field file from generate get handler hash header here identifier index
    input insert instance internal key length load local manager message method name number object
    options output parameter password path placeholder private production properties provider
    public read redacted refresh replace repository request resource response result sample secret
    security server service session settings signature signing storage store string system test
    timeout token type update user validate value variable version with write your
""".split()


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_secrets(
    documents: DataFrame,
    *,
    min_novelty: float = MIN_NOVELTY,
    whole_assignments: bool = False,
) -> DataFrame:
    """Add ``secrets``: spans of ``kind``, ``start`` and exclusive ``end``, in 0-based code points.

    The kinds are ``assign`` (a value assigned to a password, secret, token or API key), ``access``
    (an access key id), ``hex`` (24 or more hex digits) and ``novel``. A novel string matches no
    known format, appears in a sensitive context, and compresses to at least ``min_novelty`` times
    the bits of a random string; its later occurrences are also reported. Spans are sorted by start,
    then by kind in the order above. With ``whole_assignments``, an ``assign`` span starts at the
    keyword instead of the value.

    A cue, such as the word "key", marks the rest of its line and its entire value as sensitive. A
    string separated from a sensitive one only by punctuation and whitespace is also sensitive.

    Null and empty texts have no secrets, and long texts are never truncated. Rows are scanned
    independently. All rows and columns are preserved, except that an existing ``secrets`` column
    is replaced.
    """
    scanner = _Scanner(min_novelty, whole_assignments)
    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return with_computed_fields(
        documents, [sanitise_text()], lambda texts: {"secrets": scanner(texts)}, schema
    )


def redact_secrets(
    documents: DataFrame,
    *,
    placeholder: str = "[REDACTED]",
    min_novelty: float = MIN_NOVELTY,
) -> DataFrame:
    """Replace the secrets that ``find_secrets`` detects in ``text`` with a placeholder.

    Overlapping or adjacent spans share one placeholder. All rows and columns are preserved. Null
    texts and texts without secrets are returned unchanged.
    """
    scanner = _Scanner(min_novelty)
    redacted_col = f"redacted_{unique_name()}"

    def redact(texts: pa.Array) -> Fields:
        redacted_texts = [
            (
                placeholder.join(_split_around_spans(text.as_py(), spans))
                if spans
                else None
            )
            for text, spans in zip(texts, scanner(texts))
        ]
        return {redacted_col: redacted_texts}

    redacted = with_computed_fields(
        documents, [sanitise_text()], redact, f"{redacted_col} string"
    )
    return redacted.withColumn("text", F.coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def _split_around_spans(text: str, spans: list[Span]) -> list[str]:
    parts = [text[: spans[0].start]]
    cursor = spans[0].end
    for _, start, end in spans:
        if start > cursor:
            parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return [*parts, text[cursor:]]


class _Scanner:
    def __init__(self, min_novelty: float, whole_assignments: bool = False):
        self.min_novelty = min_novelty
        self.whole_assignments = whole_assignments

    @cached_property
    def compressor(self) -> zstandard.ZstdCompressor:
        snake = "_".join(_IDENTIFIER_WORDS)
        case_variants = [
            snake,
            snake.upper(),
            snake.replace("_", "-"),
            snake.title().replace("_", ""),
        ]
        content = "\n".join(case_variants).encode() + bytes(range(32, 127))
        zstd_dict = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        return zstandard.ZstdCompressor(
            level=15, dict_data=zstd_dict, write_content_size=False
        )

    def __call__(self, texts: pa.Array) -> list[list[Span]]:
        spans_by_row = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
            text = texts[row].as_py()
            known_spans = sorted(
                _match_known_formats(text), key=lambda span: span.start
            )
            output_spans = (
                _match_known_formats(text, whole=True)
                if self.whole_assignments and known_spans
                else known_spans
            )
            spans_by_row[row] = sorted(
                [*output_spans, *self.novel(text, known_spans)],
                key=lambda span: span.start,
            )
        return spans_by_row

    def novel(self, text: str, known_spans: list[Span]) -> Iterator[Span]:
        cues = [cue.span() for cue in _CUE_PATTERN.finditer(text)]
        known_starts = [span.start for span in known_spans]
        running_max_ends = [0, *accumulate((span.end for span in known_spans), max)]
        candidates = list(_CANDIDATE_PATTERN.finditer(text)) if cues else []
        value_spans = list(_find_cued_value_spans(text, cues)) if candidates else []
        last_end, reported = None, set()
        for candidate in candidates:
            start, end = candidate.span()
            is_sensitive = (
                _overlaps_or_precedes(value_spans, start, end)
                or _overlaps_or_precedes(cues, start - _MAX_CUE_DISTANCE, end)
                or (last_end and _SEPARATOR_PATTERN.fullmatch(text, last_end, start))
            )
            last_end = end if is_sensitive or candidate[0] in reported else None
            if running_max_ends[bisect_left(known_starts, start + 1)] >= end:
                continue
            if candidate[0] in reported or (
                is_sensitive and self.novelty(text, start, end) >= self.min_novelty
            ):
                reported.add(candidate[0])
                yield Span("novel", start, end)

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bits a string adds to its context, relative to a random string.

        Copies of the string are removed from the context so that repetition can't hide a secret.
        """
        value = text[start:end]
        context = text[max(start - _CONTEXT_CHARS, 0) : end + _CONTEXT_CHARS].replace(
            value, ""
        )
        added_bytes = self.compressed_size(
            f"{context}\n{value}"
        ) - self.compressed_size(f"{context}\n")
        bits_per_char = 4 if re.fullmatch(r"[0-9A-Fa-f-]+", value) else 6
        return 8 * added_bytes / (bits_per_char * len(value))

    def compressed_size(self, text: str) -> int:
        return len(self.compressor.compress(text.encode() + _PADDING))


def _overlaps_or_precedes(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Return whether any of the sorted spans overlaps ``[start, end)`` or ends at ``start``."""
    index = bisect_left(spans, (end,))
    return index > 0 and spans[index - 1][1] >= start


def _find_cued_value_spans(
    text: str, cues: list[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for the rest of each cue's line and its value's continuation lines.

    A value continues on lines that are indented further, are inside an open bracket or
    ASCII-armoured (PEM) block, or start with a candidate.
    """
    cue_indent = inf
    bracket_depth = 0
    in_pem_block = False
    in_value = False
    for line in _LINE_PATTERN.finditer(text):
        (start, end), indent = line.span(), len(line["indent"])
        if indent <= cue_indent:
            cue_indent = inf
        is_wrapped = in_value and _CANDIDATE_PATTERN.match(
            text, _SEPARATOR_PATTERN.match(text, start, end).end()
        )
        is_continuation = (
            indent > cue_indent or bracket_depth or in_pem_block or is_wrapped
        )
        line_cues = cues[bisect_left(cues, (start,)) : bisect_left(cues, (end,))]
        in_value = bool(is_continuation or line_cues)
        if not in_value:
            continue
        if line_cues:
            cue_indent = min(cue_indent, indent)
        if not is_continuation:
            start = line_cues[0][0]
        for bracket in _BRACKET_PATTERN.findall(text, start, end):
            bracket_depth = (
                bracket_depth + 1 if bracket in "([{" else max(bracket_depth - 1, 0)
            )
        header_pos = line[0].rfind("-----BEGIN")
        footer_pos = line[0].rfind("-----END")
        if header_pos != footer_pos:
            in_pem_block = header_pos > footer_pos
        yield start, end


def _match_known_formats(text: str, whole: bool = False) -> Iterator[Span]:
    for kind, (pattern, min_length) in _SECRET_FORMATS.items():
        for match in pattern.finditer(text):
            if len(match[1]) >= min_length:
                yield Span(kind, *match.span(0 if whole else 1))
