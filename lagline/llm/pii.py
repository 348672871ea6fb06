"""Detect PII and credentials by expanding anchor matches.

A single Aho-Corasick pass finds the anchors: at-signs, URL schemes, digits and keywords. At each anchor,
a small parser scans outward to the boundaries of the value and validates it. Parsers never rescan input
they have consumed, so the runtime is linear in the text length and spans of the same kind never overlap.
"""

import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lagline.llm.batches import map_texts

PII_KINDS = ("email", "ip", "card", "phone", "url", "iban", "account", "secret")

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = frozenset(string.ascii_letters) | _DIGITS
_UPPER_ALPHANUMERIC = frozenset(string.ascii_uppercase) | _DIGITS
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | frozenset("._%+-")
_HOST_LABEL_CHARS = _ALPHANUMERIC | frozenset("-")
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_URL_CHARS = _ALPHANUMERIC | frozenset("-._~:/?#[]@!$&'()*+,;=%")
_SECRET_CHARS = _ALPHANUMERIC | frozenset("-_+/=.")
_KEYWORD_SEPARATORS = frozenset(" \t:=#.\"'")

_URL_SCHEMES = (
    "http",
    "https",
    "ftp",
    "sftp",
    "ssh",
    "postgres",
    "postgresql",
    "mysql",
    "mongodb",
    "redis",
)
_ACCOUNT_KEYWORDS = (
    "account",
    "account no",
    "account number",
    "acct",
    "ssn",
    "passport no",
    "passport number",
)
_SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
    "access_key",
    "private_key",
)

# Common access key prefixes, mapped to the minimum number of characters that must follow.
_KEY_PREFIXES = {
    "AKIA": 16,
    "ghp_": 36,
    "github_pat_": 22,
    "sk_live_": 16,
    "xoxb-": 16,
    "AIza": 35,
}


class ParseResult(NamedTuple):
    """The range consumed by a parser. Only valid results are reported as spans."""

    start: int
    end: int
    valid: bool


# Arguments: the text, the anchor's start and end, and `floor`, the end of the previous result of the same kind.
Parser = Callable[[str, int, int, int], ParseResult | None]


def _forward(text: str, pos: int, allowed: frozenset[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, allowed: frozenset[str], floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_groups(
    text: str, pos: int, allowed: frozenset[str], separators: str, limit: int = -1
) -> tuple[list[str], int]:
    """Return up to `limit` runs of allowed characters delimited by single separators, and the last run's end offset."""
    groups, end = [], pos
    while len(groups) != limit and (stop := _forward(text, pos, allowed)) > pos:
        groups.append(text[pos:stop])
        end, pos = stop, stop + 1
        if stop == len(text) or text[stop] not in separators:
            break
    return groups, end


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_word_start(text: str, pos: int) -> bool:
    return pos == 0 or not text[pos - 1].isalnum()


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    span_start = _scan_backward(text, start, _EMAIL_LOCAL_CHARS, floor)
    labels, span_end = _scan_groups(text, end, _HOST_LABEL_CHARS, ".")
    return (
        ParseResult(span_start, span_end, True)
        if span_start < start and len(labels) > 1
        else None
    )


def _parse_ip(text: str, start: int, end: int, floor: int) -> ParseResult:
    octets, span_end = _scan_groups(text, start, _DIGITS, ".", 4)
    return ParseResult(
        start,
        span_end,
        len(octets) == 4
        and all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets),
    )


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    groups, span_end = _scan_groups(text, start, _DIGITS, " -")
    digits = "".join(groups)
    return ParseResult(
        start, span_end, 13 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_end = _scan_backward(
        text, _forward(text, end, _PHONE_CHARS), _PHONE_CHARS - _DIGITS, end
    )
    return ParseResult(
        start,
        span_end,
        9 <= sum(char in _DIGITS for char in text[start:span_end]) <= 15,
    )


def _parse_url(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a URL, which counts as PII only if it has userinfo before the host."""
    if not _is_word_start(text, start):
        return None
    host_end = _forward(text, end, _URL_CHARS - frozenset("/?#"))
    user, _, host = text[end:host_end].rpartition("@")
    if not (user and host):
        return None
    return ParseResult(
        start,
        _scan_backward(
            text, _forward(text, host_end, _URL_CHARS), frozenset(".,;:!?)'"), end
        ),
        True,
    )


def _parse_iban(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an IBAN. It may be written in groups, so take the longest run of groups with a valid checksum."""
    span_start = _forward(text, end, _KEYWORD_SEPARATORS)
    if span_start == end or not _is_word_start(text, start):
        return None
    groups, _ = _scan_groups(text, span_start, _UPPER_ALPHANUMERIC, " ", 9)
    while groups:
        iban = "".join(groups)
        well_formed = (
            15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit()
        )
        if (
            well_formed
            and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
        ):
            return ParseResult(span_start, span_start + len(" ".join(groups)), True)
        groups.pop()
    return None


def _parse_account(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    span_start = _forward(text, end, _KEYWORD_SEPARATORS)
    groups, span_end = _scan_groups(text, span_start, _DIGITS, " -")
    return (
        ParseResult(span_start, span_end, 6 <= sum(map(len, groups)) <= 20)
        if groups and _is_word_start(text, start)
        else None
    )


def _parse_assigned_secret(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    """Parse a value of at least eight characters assigned to a keyword. Unquoted alphabetic values are ignored."""
    span_start = _forward(text, end, _KEYWORD_SEPARATORS)
    separator = text[end:span_start]
    if not ("=" in separator or ":" in separator):
        return None
    span_end = _scan_backward(
        text, _forward(text, span_start, _SECRET_CHARS), frozenset("."), span_start
    )
    quoted = separator[-1] in "\"'" and text[span_end : span_end + 1] == separator[-1]
    return (
        ParseResult(span_start, span_end, True)
        if span_end - span_start >= 8
        and (quoted or not text[span_start:span_end].isalpha())
        else None
    )


def _parse_prefixed_key(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    if text[start:end] not in _KEY_PREFIXES or not _is_word_start(text, start):
        return None
    span_end = _forward(text, end, _HOST_LABEL_CHARS | frozenset("_"))
    return ParseResult(
        start, span_end, span_end - end >= _KEY_PREFIXES[text[start:end]]
    )


# (kind, parser, anchors) entries. Anchors must be lowercase.
_ANCHORS: tuple[tuple[str, Parser, Iterable[str]], ...] = (
    ("email", _parse_email, "@"),
    ("ip", _parse_ip, string.digits),
    ("card", _parse_card, string.digits),
    ("phone", _parse_phone, [f"+{digit}" for digit in string.digits]),
    ("url", _parse_url, [f"{scheme}://" for scheme in _URL_SCHEMES]),
    ("iban", _parse_iban, ["iban"]),
    ("account", _parse_account, _ACCOUNT_KEYWORDS),
    ("secret", _parse_assigned_secret, _SECRET_KEYWORDS),
    ("secret", _parse_prefixed_key, [prefix.lower() for prefix in _KEY_PREFIXES]),
)


class PiiScanner:
    def __init__(self):
        parsers_by_anchor = defaultdict(list)
        for kind, parser, anchors in _ANCHORS:
            for anchor in anchors:
                parsers_by_anchor[anchor].append((kind, parser))
        self._automaton = ahocorasick.Automaton()
        for anchor, parsers in parsers_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), parsers))
        self._automaton.make_automaton()

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return the (kind, start, end) spans of each text, sorted by kind and then start."""
        return list(
            map(self._scan, texts.to_pylist(), pc.ascii_lower(texts).to_pylist())
        )

    def _scan(self, text: str, lowered: str) -> list[tuple[str, int, int]]:
        consumed, spans = dict.fromkeys(PII_KINDS, 0), []
        for last_pos, (length, parsers) in self._automaton.iter(lowered):
            start = last_pos + 1 - length
            for kind, parser in parsers:
                if start >= consumed[kind] and (
                    result := parser(text, start, last_pos + 1, consumed[kind])
                ):
                    consumed[kind] = result.end
                    if result.valid:
                        spans.append((kind, result.start, result.end))
        return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))


def _redact_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def detect_pii(docs: DataFrame, redact: bool = False) -> DataFrame:
    """Return `doc_id` and the PII `spans` (kind, start, end) for each document.

    With `redact`, also return `text` with each span replaced by a `<KIND>` placeholder.

    Offsets are in code points and end-exclusive. Spans are sorted in `PII_KINDS` order and then by start.
    Spans of different kinds may overlap, in which case they are redacted as one. A value that fails
    validation, such as a card number with a bad checksum, is skipped entirely. Null or empty text has no
    spans. Every input row produces an output row, including duplicates and null ids. No shuffle is needed.
    """

    def init_worker():
        scanner = PiiScanner()

        def scan_batch(texts: pa.Array) -> list[list]:
            spans = scanner.spans(texts)
            return (
                [spans, list(map(_redact_spans, texts.to_pylist(), spans))]
                if redact
                else [spans]
            )

        return scan_batch

    spans_schema = "spans array<struct<kind string, start bigint, end bigint>>"
    return map_texts(
        docs, init_worker, f"{spans_schema}, text string" if redact else spans_schema
    )
