"""PII detection: an Aho-Corasick pass finds anchors in a text, and a parser for each PII kind expands them to spans.

Each parser receives an anchor span and ``min_start``, the end offset of the previous candidate of the same kind. It
scans outwards from the anchor and returns ``(start, end, is_valid)``, or None if there is no candidate. Anchors inside
a candidate are skipped even if it failed validation, which keeps the running time linear in the text length.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa

from hemline.llm.kernels.tokens import as_bytes

_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DIGITS = frozenset(string.digits)
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IPV4_TAIL = re.compile(r"(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_TAIL = re.compile(r"[ ().0-9-]+[0-9]")
_USER_INFO = re.compile(r"[^\s/@:]*+:[^\s/@]++(?=@)")
_ASSIGNED_VALUE = re.compile(r"""["']?[ \t]{0,3}[:=][ \t]{0,3}["']?([^\s"',;<>]++)""")
_ACCOUNT_PREFIX = re.compile(r"(?: (?:number|no\.?))?[ :=#]{1,4}", re.IGNORECASE)
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_ADDRESS_PREFIX = re.compile(r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][\w'-]*){1,3}\Z")
_ADDRESS_PREFIX_WORDS = 4
_HEX = frozenset(string.hexdigits)
_COLON_GROUPS = re.compile(r"(?::[0-9A-Fa-f]*+){2,}+(?:\.[0-9]++)*+")
_BEARER_TOKEN = re.compile(r"[A-Za-z0-9_~+/-]++(?:\.[A-Za-z0-9_~+/-]++)*+=*+")

_Candidate = tuple[int, int, bool] | None
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def _parse_email(text: str, start: int, end: int, min_start: int) -> _Candidate:
    span_start = _scan_backward(_EMAIL_LOCAL_CHARS, text, start, min_start)
    domain = _DOMAIN.match(text, end)
    return (span_start, domain.end(), True) if domain and span_start < start else None


def _parse_ipv4(text: str, start: int, end: int, min_start: int) -> _Candidate:
    span_start = _scan_backward(_DIGITS, text, start, min_start)
    tail = _IPV4_TAIL.match(text, start)
    if not tail or span_start == start:
        return None
    octets = [
        octet.lstrip("0").zfill(3) for octet in text[span_start : tail.end()].split(".")
    ]
    return (
        span_start,
        tail.end(),
        all(len(octet) == 3 and octet <= "255" for octet in octets),
    )


def _parse_card(text: str, start: int, end: int, min_start: int) -> _Candidate:
    if not (number := _DIGIT_GROUPS.match(text, start)):
        return None
    digits = _extract_digits(number[0])[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return start, number.end(), 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _parse_phone(text: str, start: int, end: int, min_start: int) -> _Candidate:
    tail = _PHONE_TAIL.match(text, end)
    return tail and (
        start,
        tail.end(),
        9 <= len(_extract_digits(text[start : tail.end()])) <= 15,
    )


def _parse_url_credentials(
    text: str, start: int, end: int, min_start: int
) -> _Candidate:
    user_info = _USER_INFO.match(text, end)
    return user_info and (*user_info.span(), True)


def _parse_secret(text: str, start: int, end: int, min_start: int) -> _Candidate:
    if not (assignment := _ASSIGNED_VALUE.match(text, end)):
        return None
    value = assignment[1].strip(string.punctuation)
    return *assignment.span(1), len(value) >= 6 and not value.isalpha()


def _parse_bearer_token(text: str, start: int, end: int, min_start: int) -> _Candidate:
    token = _BEARER_TOKEN.match(text, end)
    return token and (*token.span(), len(token[0]) >= 16 and not token[0].isalpha())


def _parse_ipv6(text: str, start: int, end: int, min_start: int) -> _Candidate:
    if not (tail := _COLON_GROUPS.match(text, start)):
        return None
    left = _scan_backward(_HEX, text, start, min_start)
    right = tail.end()
    is_delimited = not (
        text[left - 1 : left].isalnum() or text[right : right + 1].isalnum()
    )
    try:
        # Require a digit and a long first group to avoid matching source code identifiers such as Face::add.
        is_plausible = int(ipaddress.IPv6Address(text[left:right])) >> 120 > 0 and bool(
            _extract_digits(text[left:right])
        )
    except ValueError:
        is_plausible = False
    return left, right, is_delimited and is_plausible


def _parse_iban(text: str, start: int, end: int, min_start: int) -> _Candidate:
    """Parse an IBAN anchored at its first check digit, which follows the two-letter country code."""
    if start - 2 < min_start or not (iban := _IBAN.match(text, start - 2)):
        return None
    code = iban[0].replace(" ", "")
    return (
        *iban.span(),
        int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97 == 1,
    )


def _parse_account(text: str, start: int, end: int, min_start: int) -> _Candidate:
    if text[start - 1 : start].isalpha() or not (
        prefix := _ACCOUNT_PREFIX.match(text, end)
    ):
        return None
    number = _DIGIT_GROUPS.match(text, prefix.end())
    return number and (*number.span(), 7 <= len(_extract_digits(number[0])) <= 20)


def _parse_address(text: str, start: int, end: int, min_start: int) -> _Candidate:
    if not text[start + 1].isupper() or text[end : end + 1].isalnum():
        return None
    search_start = start
    for _ in range(_ADDRESS_PREFIX_WORDS):
        search_start = max(text.rfind(" ", min_start, search_start), min_start)
    prefix = _ADDRESS_PREFIX.search(text, search_start, start)
    return prefix and (prefix.start(), end, True)


# Entries are (kind, parser, lowercase anchors). This order breaks ties between spans with the same start offset.
_PARSERS = [
    ("email", _parse_email, ["@"]),
    ("ip", _parse_ipv4, [f".{digit}" for digit in string.digits]),
    ("card", _parse_card, list(string.digits)),
    ("phone", _parse_phone, [f"+{digit}" for digit in string.digits]),
    ("ipv6", _parse_ipv6, [f":{char}" for char in "0123456789abcdef:"]),
    ("login", _parse_url_credentials, ["://"]),
    (
        "secret",
        _parse_secret,
        [
            "password",
            "passwd",
            "secret",
            "token",
            "apikey",
            "api_key",
            "api-key",
            "access_key",
        ],
    ),
    ("secret", _parse_bearer_token, ["bearer "]),
    ("account", _parse_iban, list(string.digits)),
    (
        "account",
        _parse_account,
        ["iban", "account", "acct", "ssn", "social security", "passport"],
    ),
    (
        "address",
        _parse_address,
        [" street", " avenue", " road", " boulevard", " lane", " drive"],
    ),
    ("address", _parse_address, [" st.", " ave.", " rd.", " blvd.", " ln.", " dr."]),
]
KINDS = tuple(dict.fromkeys(kind for kind, _, _ in _PARSERS))


def find_spans(texts: pa.Array) -> pa.Array:
    return pa.array([spans for _, spans in _scan(texts, KINDS)], SPANS_TYPE)


def redact(texts: pa.Array, kinds: tuple[str, ...]) -> pa.Array:
    """Replace PII spans with tags, returning null for texts with none. Overlapping spans use the first span's tag."""
    results = []
    for text, spans in _scan(texts, kinds):
        parts, cursor = [], 0
        for kind, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        results.append("".join([*parts, text[cursor:]]) if spans else None)
    return pa.array(results, texts.type)


def _scan(
    texts: pa.Array, kinds: tuple[str, ...]
) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
    automaton = ahocorasick.Automaton()
    for kind, parser, anchors in _PARSERS:
        for anchor in anchors if kind in kinds else ():
            automaton.add_word(
                anchor, [*automaton.get(anchor, []), (kind, parser, len(anchor))]
            )
    automaton.make_automaton()
    for raw in as_bytes(texts):
        text = raw.decode(errors="replace")
        cursors = dict.fromkeys(kinds, 0)
        spans = []
        for last, parsers in automaton.iter(raw.lower().decode(errors="replace")):
            for kind, parser, length in parsers:
                first = last + 1 - length
                if first >= cursors[kind] and (
                    candidate := parser(text, first, last + 1, cursors[kind])
                ):
                    start, cursors[kind], is_valid = candidate
                    if is_valid:
                        spans.append((kind, start, cursors[kind]))
        yield text, sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _scan_backward(
    allowed: frozenset[str], text: str, start: int, min_start: int
) -> int:
    while start > min_start and text[start - 1] in allowed:
        start -= 1
    return start


def _extract_digits(number: str) -> list[int]:
    return [int(char) for char in number if char in _DIGITS]
