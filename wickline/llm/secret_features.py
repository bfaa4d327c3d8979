"""Candidate detection and feature extraction for secret scanning."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise

Span = tuple[int, int]

# Words that are common in identifiers and placeholders, and rare in random strings.
DICTIONARY = frozenset(b"""
    abstract access account action adapter address admin api app application array auth backup base
    buffer build builder button cache callback change channel check class client cluster code column
    config connection container content context controller convert count create custom data database
    date default delete demo deploy dev document download dummy element enable encode enter error
    event example factory fake field file filter final format from function get group handler header
    helper here host image index info input insert instance internal item key layer length level
    list listener load local main manager map max message method model module name network new node
    none not null number object option output page parser password path placeholder process prod
    production project provider query queue read real record redacted release replace report request
    required resource response result sample secret server service session set size source stage
    start state status storage store stream string system table task test text the thread time todo
    token type update user util value version view window with worker write your
    """.split())

# Context keywords that indicate a secret, and those that indicate a harmless random-looking string.
SECRET_WORDS = frozenset(
    b"access apikey auth authorization bearer credential credentials key pass passphrase passwd "
    b"password private pwd secret token".split()
)
NON_SECRET_WORDS = frozenset(
    b"build checksum commit digest etag example fingerprint hash id integrity md order public "
    b"request revision serial sha trace uuid version".split()
)
# Prefixes of provider-issued API keys and of JWTs.
KEY_PREFIXES = tuple(b"AIza AKIA ASIA eyJ gho_ ghp_ glpat- sk- sk_ xox".split())

# Size of the context window on each side of a candidate.
CONTEXT_BYTES = 64

# Text that does not match this pattern cannot contain a candidate.
PREFILTER_PATTERN = r"[0-9=:<]|--|[a-z][A-Z]|A[KS]IA"

_KEY_BLOCK_HEADER = rb"-----BEGIN\ [A-Z0-9 ]{0,20}PRIVATE\ KEY(?:\ BLOCK)?-----\s*+"
# Match a private key block up to its END line or, if truncated, its last header or Base64 line.
_KEY_BLOCK = re.compile(
    rb"""
      %b ((?:(?!-----(?:BEGIN|END))[\s\S])*?\S) \s*+-----END
    | %b ((?:[\w-]++:\ [^\n]*+\s++)*+ [\w+/=\\]++ (?:\s*?\n\s*+[\w+/=]++(?![^\r\n]))*+)
    """ % (_KEY_BLOCK_HEADER, _KEY_BLOCK_HEADER),
    re.VERBOSE,
)
# Match the full value of an assignment, CLI option or XML element whose name suggests a secret.
_SECRET_NAME_PATTERN = rb"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth(?:orization)?)"
_NAMED_VALUE = re.compile(
    rb"""
      (?: %b (?:[_.A-Z0-9-][\w.-]{0,24})? ["']?\]? [ \t]*+ (?:=>|:=|=|:(?!//)) [ \t]*+
        | --[\w-]{0,24}? %b [ \t]++ (?!-) )
      (?:(?:Bearer|Basic)\ )?+
      (?: "((?:[^"\\\n]|\\.){4,}+)" | '((?:[^'\\\n]|\\.){4,}+)' | ([^\s"'][^\s]{5,}+) )
    | <[\w:.-]{0,24}? %b (?:\ [^<>]{0,80})? >\s*+ ([^<]{3,}?[^<\s]) \s*+</
    """ % (_SECRET_NAME_PATTERN, _SECRET_NAME_PATTERN, _SECRET_NAME_PATTERN),
    re.VERBOSE,
)
_URL_PASSWORD = re.compile(rb"://[^\s:/@]{0,64}:([^\s/]{4,})@")
_DELIMITED_PATTERNS = (_KEY_BLOCK, _URL_PASSWORD, _NAMED_VALUE)

# Match any assigned value or long standalone string that consists only of token characters.
_TOKEN = re.compile(
    rb"""
      [=:]\ {0,2}["'] ([!#-&(-~]{6,}) ["']
    | [=:]\ {0,2} (?!//) ([A-Za-z0-9+/_.!@#$%^*~-]{8,}={0,2}) (?![\x80-\xFF:])
    | (?<![A-Za-z0-9+_]) ((?:eyJ[\w-]{1,4096}\.){0,2} [A-Za-z0-9+_][A-Za-z0-9+/_-]{15,}={0,2})
    """,
    re.VERBOSE,
)
# Match a variable reference, call or template placeholder, as opposed to a literal value.
_REFERENCE = re.compile(
    rb"""[$%]?[{(<\[].*|\$[A-Za-z_]+|[A-Za-z_.]+[.(\[][A-Za-z_.()\[\]"',;]*"""
)
_PLAIN_WORD = re.compile(rb"[A-Z]?[a-z]+|(?!A[KS]IA)[A-Z]+")
_WORD = re.compile(rb"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ASSIGNMENT_CONTEXT = re.compile(rb"""(?:[=:>]|--[\w-]+ )\s*["']?$""")
_PASSWORD_CONTEXT = re.compile(rb"(?i)(?:pass(?:word|wd|phrase)?|pwd)\W*$")
_URL_CONTEXT = re.compile(rb"://[^\s:/@]*:$")
_KEY_BLOCK_CONTEXT = re.compile(rb"KEY(?: BLOCK)?-----\s*$")
_LOWER, _UPPER, _DIGIT, _OTHER = range(4)
_CHAR_CLASS_TABLE = bytes(
    (
        _LOWER
        if char.islower()
        else _UPPER if char.isupper() else _DIGIT if char.isdigit() else _OTHER
    )
    for char in (bytes([byte]) for byte in range(256))
)
_CONTEXT_WORDS = 4
_WORD_LENGTHS = range(12, 2, -1)


def find_candidates(text: bytes) -> Iterator[tuple[Span, Span]]:
    """Yield each candidate's span and the span to redact if it is a secret.

    A key block, URL password or named value is a candidate in its entirety, and is also the
    redaction span of every token inside it. Redaction spans are either identical or disjoint.
    """
    return _match_candidates(text, 0, len(text), _DELIMITED_PATTERNS)


def extract_features(
    candidate: bytes, before: bytes, after: bytes, dictionary: frozenset
) -> list[float]:
    """Return a candidate's length, character, dictionary coverage and context features."""
    before, after = before[-CONTEXT_BYTES:], after[:CONTEXT_BYTES]
    features = [
        len(candidate),
        *_character_features(candidate),
        _dictionary_coverage(candidate, dictionary),
        candidate.startswith(KEY_PREFIXES),
        *_keyword_distances(_WORD.findall(before)[::-1]),
        *_keyword_distances(_WORD.findall(after)),
        *(
            bool(pattern.search(before))
            for pattern in (
                _ASSIGNMENT_CONTEXT,
                _PASSWORD_CONTEXT,
                _URL_CONTEXT,
                _KEY_BLOCK_CONTEXT,
            )
        ),
        before.endswith((b'"', b"'")),
        bool(_REFERENCE.fullmatch(candidate)),
    ]
    return list(map(float, features))


def _match_candidates(
    text: bytes, start: int, end: int, patterns: Sequence[re.Pattern]
) -> Iterator[tuple[Span, Span]]:
    """Apply ``patterns`` in priority order, each to the text that earlier ones did not match."""
    if not patterns:
        yield from ((token, token) for token in _find_token_spans(text, start, end))
        return
    for match in patterns[0].finditer(text, start, end):
        value_span = match.span(match.lastindex)
        yield from _match_candidates(text, start, match.start(), patterns[1:])
        yield from (
            (span, value_span)
            for span in sorted({value_span, *_find_token_spans(text, *value_span)})
        )
        start = match.end()
    yield from _match_candidates(text, start, end, patterns[1:])


def _find_token_spans(text: bytes, start: int, end: int) -> Iterator[Span]:
    for match in _TOKEN.finditer(text, start, end):
        is_standalone = match.lastindex == _TOKEN.groups
        if not (is_standalone and _PLAIN_WORD.fullmatch(match[match.lastindex])):
            yield match.span(match.lastindex)


def _character_features(candidate: bytes) -> list[float]:
    """Return character class ratios, transition rates and Shannon entropy."""
    length = max(len(candidate), 1)
    n_bigrams = max(len(candidate) - 1, 1)
    char_classes = candidate.translate(_CHAR_CLASS_TABLE)
    transitions = Counter(pairwise(char_classes))
    return [
        *(
            char_classes.count(char_class) / length
            for char_class in (_LOWER, _UPPER, _DIGIT, _OTHER)
        ),
        sum(n for (prev, curr), n in transitions.items() if prev != curr) / n_bigrams,
        transitions[_LOWER, _UPPER] / n_bigrams,
        (transitions[_DIGIT, _LOWER] + transitions[_DIGIT, _UPPER]) / n_bigrams,
        sum(0 <= curr - prev <= 1 for prev, curr in pairwise(candidate)) / n_bigrams,
        -sum(n / length * math.log2(n / length) for n in Counter(candidate).values()),
    ]


def _dictionary_coverage(candidate: bytes, dictionary: frozenset) -> float:
    """Return the fraction of bytes covered by dictionary words, using greedy longest match."""
    covered = 0
    for letters in re.findall(rb"[a-z]{3,}", candidate.lower()):
        pos = 0
        while pos < len(letters) - 2:
            prefixes = (letters[pos : pos + length] for length in _WORD_LENGTHS)
            word = next((prefix for prefix in prefixes if prefix in dictionary), b"")
            covered, pos = covered + len(word), pos + (len(word) or 1)
    return covered / max(len(candidate), 1)


def _keyword_distances(words: list[bytes]) -> list[int]:
    """Return the distances, in words, to the nearest secret and non-secret keywords."""
    context_words = [word.lower() for word in words[:_CONTEXT_WORDS]]
    return [
        next(
            (
                distance
                for distance, word in enumerate(context_words)
                if word in keywords
            ),
            _CONTEXT_WORDS,
        )
        for keywords in (SECRET_WORDS, NON_SECRET_WORDS)
    ]
