"""Extract seed entities, candidate identifiers and their context words from a single text."""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from tunemill.llm.words import hash_ngrams, hash_words

# Seed kinds whose format can be validated. Access keys are also seeds, and any other PII is labeled
# as an identifier. Spans with the same start offset are sorted in this order.
BASE_KINDS = ("email", "ip", "card", "phone")
KEY, IDENTIFIER = "key", "identifier"
KINDS = (*BASE_KINDS, KEY, IDENTIFIER)

SLOT = "_"
CONTEXT_WORDS = (1, 2)
MIN_IDENTIFIER_LENGTH = 5

_EMAIL_LOCAL_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Stricter phone and card patterns that still match when another number is adjacent.
_EMBEDDED_NUMBER = re.compile(
    r"\+[0-9](?:[ ().-]{0,2}[0-9]){9,14}?(?=\.? [0-9])|\b[0-9]{14,19}\b"
)

# Common access key formats, and long lowercase hex strings in quotes.
_SECRET_KEY = re.compile(
    r"\bAKIA[0-9A-Z]{16}\b|\bgh[pousr]_[A-Za-z0-9]{36}\b|(?<=\")[0-9a-f]{32,}+(?=\")"
)

# Words are delimited by whitespace and most punctuation. Colons and equals signs are separate words.
_WORD_CHAR = r"""[^\x20\x09-\x0D=:"'(),;<>\[\]{}!?*#$%&|]"""
_WORD = re.compile(rf"{_WORD_CHAR}++|[=:]")
_WORD_IN_BYTES = re.compile(_WORD.pattern.encode())
_MAX_CONTEXT_LENGTH = 64

# A word containing a digit or an at sign, plus any trailing digit groups.
_CANDIDATE = re.compile(
    rf"(?<!{_WORD_CHAR}){_WORD_CHAR}*?[0-9@]{_WORD_CHAR}*+(?:(?<=[0-9])\)? \(?[0-9][0-9.-]*+(?!{_WORD_CHAR}))*+"
)
MENTION_PREFILTER = "[0-9@]"


class Span(NamedTuple):
    """A ``[start, end)`` range of code points. ``kind`` is None for unclassified candidates."""

    start: int
    end: int
    kind: str | None


def find_seed_spans(text: str) -> list[Span]:
    """Find each kind's leftmost non-overlapping matches that pass validation, in linear time."""
    spans = list(_find_emails(text))
    for kind, (pattern, is_valid) in _FORMAT_VALIDATORS.items():
        spans += (
            Span(*m.span(), kind) for m in pattern.finditer(text) if is_valid(m[0])
        )
    return spans


def extract_mentions(text: str) -> Iterator[tuple[Span, list[tuple[str, int]]]]:
    """Yield each seed, and each candidate not overlapping a seed, with its context patterns.

    Each pattern is a tuple of its text, such as ``phone : _``, and the hash of its context words.
    """
    spans = find_seed_spans(text)
    seed_mask = np.zeros(len(text), bool)
    for span in spans:
        seed_mask[span.start : span.end] = True
    for match in _EMBEDDED_NUMBER.finditer(text):
        match_slice = slice(*match.span())
        if not seed_mask[match_slice].any() and (
            match[0].startswith("+") or _is_card(match[0])
        ):
            spans.append(Span(*match.span(), IDENTIFIER))
            seed_mask[match_slice] = True
    for match in _CANDIDATE.finditer(text):
        start = match.start()
        end = match.start() + len(match[0].rstrip("."))
        if end - start >= MIN_IDENTIFIER_LENGTH and not seed_mask[start:end].any():
            spans.append(Span(start, end, None))

    words = list(_WORD.finditer(text)) if spans else []
    for span in spans:
        left = bisect_right(words, span.start, key=re.Match.end)
        right = bisect_left(words, span.end, key=re.Match.start)
        contexts = [
            (words[left - n : left], f"{{}} {SLOT}") for n in CONTEXT_WORDS if n <= left
        ]
        contexts += [
            (words[right : right + n], f"{SLOT} {{}}")
            for n in CONTEXT_WORDS
            if right + n <= len(words)
        ]
        yield span, [
            _build_pattern(ctx, fmt) for ctx, fmt in contexts if _is_valid_context(ctx)
        ]


def hash_contexts(text: bytes) -> np.ndarray:
    """Hash every word n-gram in the text that could be a pattern's context."""
    hashes = hash_words(_WORD_IN_BYTES.findall(text.lower()))
    return np.concatenate([hash_ngrams(hashes, n) for n in CONTEXT_WORDS]).view(
        np.int64
    )


def _is_valid_context(context: list[re.Match]) -> bool:
    return sum(word.end() - word.start() for word in context) <= _MAX_CONTEXT_LENGTH


def _build_pattern(context: list[re.Match], fmt: str) -> tuple[str, int]:
    words = [word[0].encode().lower() for word in context]
    context_hash = hash_ngrams(hash_words(words), len(words)).view(np.int64)
    return fmt.format(b" ".join(words).decode()), context_hash.item()


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans. Anchoring on the at sign avoids retrying every offset in a long word."""
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield Span(start, domain.end(), "email")


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = text.replace(" ", "").replace("-", "")
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(text: str) -> bool:
    return 10 <= sum(map(str.isdigit, text)) <= 15


def _is_secret_key(text: str) -> bool:
    return any(map(str.isdigit, text)) and any(map(str.isalpha, text))


_FORMAT_VALIDATORS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "ip": (_IP, _is_ip),
    "card": (_CARD, _is_card),
    "phone": (_PHONE, _is_phone),
    KEY: (_SECRET_KEY, _is_secret_key),
}
