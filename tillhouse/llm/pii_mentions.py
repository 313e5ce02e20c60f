"""Extract candidate PII mentions from a text as the nodes of its skip-chain graph.

Candidates are the matches of four fixed rules, capitalised words, numbers with at least four digits, and
repeats of an email username. Features describe a token's shape, affixes and context.
The word lists here only define some of those features; the feature weights are learned.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import accumulate
from operator import attrgetter

import numpy as np
import regex

RULE_KINDS = ("email", "ip", "card", "phone")

# Cue words that indicate the type of the following token, in English, German, French and Spanish.
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Monsieur|Madame|Sr|Sra|Señor|Señora"
NAME_CUES = "my name is|name:|signed by|dear|regards,|sincerely,|ich heiße|je m'appelle|me llamo"
NUMBER_CUES = {
    "phone": "phone|telephone|tel|mobile|cell|fax|call|dial|whatsapp|telefon|handy|téléphone|teléfono|móvil",
    "card": "card|visa|mastercard|amex|kreditkarte|carte|tarjeta",
    "ending": "ending|ends|endet|terminant|termina",
    "other": "order|invoice|ticket|isbn|version|serial|tracking|ref|year|page|total|build",
}

NUMBER_SHAPES = {
    "date": r"\d{4}([.-])\d\d?\1\d\d?|\d\d?([.-])\d\d?\2\d{4}",
    "dialled": r"(?:\+\d{1,3} ?)?\(\d{2,4}\) ?\d{3,4}[ .-]\d{4}|\d{3}([.-])\d{3}\1\d{4}",
    "quads": r"\d{4}(?:[ -]\d{4}){3}",
    "plain": r"\d+",
    "grouped": ".+",
}
_LENGTH_BUCKETS = (4, 5, 7, 12, 20)

# Skip edges link tokens that are the same word or number, share their last four digits, or match part of an email.
SKIP_EDGE_KINDS = ("same", "last_four", "address")

# The optional domain and the lookbehind avoid retries within a run of characters without changing the matches.
_EMAIL_PATTERN = regex.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"
)
_IP_PATTERN = regex.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD_PATTERN = regex.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE_PATTERN = regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A number in a known format ends with that format, even if more digits follow. The fixed rules miss such numbers.
_NUMBER_PATTERN = regex.compile(
    rf"(?<![\w.+-])(?:(?:{NUMBER_SHAPES['dialled']}|{NUMBER_SHAPES['quads']}|\d{{12,}})(?!\d)"
    r"|\(?\d++(?:(?:\) ?|[ .-])(?!\d{12})\d++)*+)(?P<glued>\w?)"
)
_NAME_PATTERN = r"\p{Lu}[\p{L}\p{M}]*+(?:['’-]\p{Lu}[\p{L}\p{M}]*+)*+"
# Consecutive capitalised words. An initial may be followed by a period.
_PHRASE_PATTERN = regex.compile(
    rf"(?P<word>{_NAME_PATTERN})(?:(?:(?<=\p{{L}} \p{{Lu}})\.)? (?P<word>{_NAME_PATTERN}))*+"
)
_TITLES = frozenset(TITLES.split("|"))
_INTRODUCTIONS = tuple(NAME_CUES.split("|"))
_USERNAME_PATTERN = regex.compile(r"[A-Za-z0-9_%+-]++(?:\.[A-Za-z0-9_%+-]++)*+")
_NUMBER_CUE_PATTERN = regex.compile(
    "|".join(rf"\b(?P<{cue}>{words})\b" for cue, words in NUMBER_CUES.items()),
    regex.IGNORECASE,
)
_SHAPE_PATTERNS = {
    shape: regex.compile(pattern) for shape, pattern in NUMBER_SHAPES.items()
}
# A cue applies within this many characters before a number, but not across another number or a sentence boundary.
_CUE_WINDOW_CHARS = 30
_CUE_BOUNDARY_PATTERN = regex.compile(r"[0-9]|[.!?]\s+(?=\p{Lu})")


@dataclass(slots=True)
class Mention:
    """A graph node. ``keys`` holds (edge kind, value) pairs; mentions that share a key are linked by a skip edge."""

    start: int
    end: int
    features: tuple[str, ...]
    keys: Sequence[tuple[str, str]]
    rule: str | None = None
    # Features that also apply to the nodes linked to this one.
    evidence: tuple[str, ...] = ()


def find_rule_matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each rule's leftmost non-overlapping matches that pass its validation."""
    if "@" in text:
        yield from (
            ("email", *match.span())
            for match in _EMAIL_PATTERN.finditer(text)
            if match[1]
        )
    if not _has_digit(text):
        return
    for match in _IP_PATTERN.finditer(text):
        # Four significant digits are enough to detect an out-of-range octet.
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield "ip", *match.span()
    for match in _CARD_PATTERN.finditer(text):
        if 12 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield "card", *match.span()
    yield from (
        ("phone", *match.span())
        for match in _PHONE_PATTERN.finditer(text)
        if 9 <= len(_extract_digits(match[0])) <= 15
    )


def passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def find_mentions(text: str) -> list[Mention]:
    """Return all mentions sorted by start offset. Only rule matches may overlap."""
    rule_mentions = sorted(
        (_build_rule_mention(text, *match) for match in find_rule_matches(text)),
        key=lambda mention: mention.start,
    )
    starts = [mention.start for mention in rule_mentions]
    max_ends = list(accumulate((mention.end for mention in rule_mentions), max))
    email_parts = {
        value
        for mention in rule_mentions
        for edge_kind, value in mention.keys
        if edge_kind == "address"
    }
    mentions = list(rule_mentions)
    last_end = 0
    by_start = attrgetter("start")
    for mention in sorted(
        [
            *_find_username_mentions(text, email_parts),
            *_find_number_mentions(text),
            *_find_word_mentions(text, email_parts),
        ],
        key=by_start,
    ):
        num_preceding = starts and bisect_right(starts, mention.end - 1)
        if mention.start >= last_end and (
            not num_preceding or max_ends[num_preceding - 1] <= mention.start
        ):
            mentions.append(mention)
            last_end = mention.end
    return sorted(mentions, key=by_start)


def _build_rule_mention(text: str, kind: str, start: int, end: int) -> Mention:
    keys = (
        _number_keys(_extract_digits(text[start:end]))
        if kind in ("card", "phone")
        else []
    )
    if kind == "email":
        username = text[start:end].partition("@")[0].lower()
        # A username that is a plain word, such as "info", does not identify anyone on its own.
        distinctive_usernames = (
            [username] if len(username) >= 5 and not username.isalpha() else []
        )
        name_match = regex.fullmatch(r"([a-z]{3,})[._]([a-z]{3,})[0-9]*", username)
        keys = [
            ("address", value)
            for value in (
                *distinctive_usernames,
                *(name_match.groups() if name_match else ()),
            )
        ]
    return Mention(start, end, (), list(dict.fromkeys(keys)), kind, (f"rule={kind}",))


def _find_username_mentions(text: str, email_parts: set[str]) -> Iterator[Mention]:
    for match in _USERNAME_PATTERN.finditer(text) if email_parts else ():
        if match[0].lower() in email_parts and not match[0].isalpha():
            yield Mention(
                *match.span(), ("user_name",), [("address", match[0].lower())]
            )


def _find_number_mentions(text: str) -> Iterator[Mention]:
    for match in _NUMBER_PATTERN.finditer(text) if _has_digit(text) else ():
        digits = _extract_digits(match[0])
        if match["glued"] or len(digits) < _LENGTH_BUCKETS[0]:
            continue
        shape = next(
            shape
            for shape, pattern in _SHAPE_PATTERNS.items()
            if pattern.fullmatch(match[0])
        )
        length_bucket = _LENGTH_BUCKETS[bisect_right(_LENGTH_BUCKETS, len(digits)) - 1]
        context = _CUE_BOUNDARY_PATTERN.split(
            text[max(match.start() - _CUE_WINDOW_CHARS, 0) : match.start()]
        )[-1]
        cues = tuple(
            f"cue={cue.lastgroup}" for cue in _NUMBER_CUE_PATTERN.finditer(context)
        )
        features = f"shape={shape}", f"digits>={length_bucket}"
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            features += ("checks_out",)
        yield Mention(*match.span(), features, _number_keys(digits), evidence=cues[-1:])


def _find_word_mentions(text: str, email_parts: set[str]) -> Iterator[Mention]:
    vocabulary, end = set(text.split()), 0
    for start in np.flatnonzero(
        _get_uppercase_table()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    ).tolist():
        if start < end:
            continue
        phrase = _PHRASE_PATTERN.match(text, start, concurrent=False)
        left_context = text[max(start - _CUE_WINDOW_CHARS, 0) : start]
        words, end = phrase.captures(1), phrase.end()
        if left_context[-1:].isalnum():
            continue
        is_single = len(words) == 1
        cue, starts_sentence, context_features = _extract_context(
            left_context, text[end : end + _CUE_WINDOW_CHARS], is_single
        )
        if not is_single:
            context_features += f"head={words[-1]}", f"head_end={words[-1][-3:]}"
        # Capitalisation is a weak signal at the start of a sentence, so the word's other occurrences count too.
        position_evidence = (
            ("in_phrase",)
            if not is_single
            else () if starts_sentence else ("in_sentence",)
        )
        for index, (word_start, word_end) in enumerate(
            [(start, end)] if is_single else phrase.spans(1)
        ):
            word = words[index]
            lower = word.lower()
            margin = word_end - word_start + 4
            if (
                text.count(
                    word,
                    word_start - margin if word_start > margin else 0,
                    word_end + margin,
                )
                > 1
            ):
                features = ("doubled",)
            else:
                features = (
                    _spelling_features(word)
                    + context_features
                    + _position_features(starts_sentence, index, len(words))
                )
                features += (f"follows={words[index - 1]}",) if index else ()
            if lower in vocabulary:
                features += ("also_in_lower_case",)
            keys = (
                (("same", lower), ("address", lower))
                if lower in email_parts
                else (("same", lower),)
            )
            evidence = (
                (*position_evidence, f"cue={cue}")
                if cue and word not in _TITLES
                else position_evidence
            )
            yield Mention(word_start, word_end, features, keys, None, evidence)
            cue = (
                "title"
                if word in _TITLES
                else "introduction" if lower in _INTRODUCTIONS else cue
            )


@cache
def _get_uppercase_table() -> np.ndarray:
    """Return a mask of the uppercase code points. A table lookup is much faster than a regex search."""
    table = np.zeros(0x110000, bool)
    table[
        list(map(ord, regex.findall(r"\p{Lu}", "".join(map(chr, range(0x20000))))))
    ] = True
    return table


def _extract_context(
    left_context: str, right_context: str, is_single: bool
) -> tuple[str | None, bool, tuple[str, ...]]:
    """Return a phrase's preceding cue (if any), whether it starts a sentence, and its neighbouring-word features."""
    previous = (left_context.rsplit(None, 1) or [""])[-1]
    following = (right_context.split(None, 1) or ["."])[0]
    is_introduced = left_context.rstrip().lower().endswith(_INTRODUCTIONS)
    cue = (
        "title"
        if previous.rstrip(".") in _TITLES
        else "introduction" if is_introduced else None
    )
    starts_sentence = not cue and (
        not previous
        or left_context[-1] == "\n"
        or not (previous[-1].isalnum() or previous[-1] in ",:;(")
    )
    return (
        cue,
        starts_sentence,
        _neighbour_features(
            None if starts_sentence else previous, following, is_single
        ),
    )


@lru_cache(maxsize=1 << 15)
def _neighbour_features(
    previous: str | None, following: str, is_single: bool
) -> tuple[str, ...]:
    """Return neighbouring-word features, kept separate for single words and phrases because their signal differs."""
    kind = ("one" if previous else "first") if is_single else "many"
    following = following.lower().rstrip(".,") or following
    previous_feature = (
        f"{kind}_previous={previous.lower()}"
        if previous
        else f"whole_sentence={following == '.'}"
    )
    return (
        f"{kind}_next={following}",
        f"{kind}_next_in_ed={following.endswith('ed')}",
        previous_feature,
    )


@lru_cache(maxsize=1 << 10)
def _position_features(opening: bool, number: int, words: int) -> tuple[str, ...]:
    phrase_feature = "opens" if opening and not number else f"among={min(words, 5)}"
    return (
        f"place={opening},{min(number, 2)},{min(words - 1 - number, 2)}",
        phrase_feature,
    )


@lru_cache(maxsize=1 << 15)
def _spelling_features(word: str) -> tuple[str, ...]:
    shape = (
        "initial"
        if len(word) == 1
        else "capitals" if word.isupper() else "plain" if word.istitle() else "mixed"
    )
    affixes = f"start={word[:4]}", f"end={word[-3:]}"
    return (
        "title" if word in _TITLES else "word",
        f"is={word}",
        f"shape={shape}",
        *affixes,
    )


def _has_digit(text: str) -> bool:
    return any(map(text.__contains__, "0123456789"))


def _extract_digits(text: str) -> str:
    return "".join(filter("0123456789".__contains__, text))


def _number_keys(digits: str) -> list[tuple[str, str]]:
    return [
        ("last_four", digits[-4:]),
        *([("same", digits[-7:])] if len(digits) >= 7 else []),
    ]
