"""PII candidate generation. Strict patterns yield certain matches, and loose patterns yield ambiguous ones."""

import ipaddress
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "birth_date", "secret")

# Common top-level domains, used to distinguish obfuscated email addresses from ordinary prose.
COMMON_TLDS = ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk")

DIGITS = regex.compile("[0-9]+")
DIGIT_GROUP = regex.compile(r"\+?\([0-9]++\)|\+?[0-9]++")
MAX_DIGIT_GROUPS = 6


class Candidate(NamedTuple):
    """A possible PII span. ``checks_out`` is the result of kind-specific validation, such as a checksum."""

    kind: str
    start: int
    end: int
    checks_out: bool
    is_certain: bool = False


def _digits(value: str) -> str:
    return "".join(DIGITS.findall(value))


def luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_card(value: str) -> bool:
    digits = _digits(value)
    return 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return ipaddress.ip_address(value).version == 6
    except ValueError:
        return False


def _is_date(groups: list[str]) -> bool:
    smallest, middle, year = sorted(map(int, groups))
    return 1 <= smallest <= 12 and middle <= 31 and 1900 <= year <= 2100


def _classify_number(value: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(kind, is_valid)`` for each PII kind whose format the digit groups could match."""
    groups = DIGITS.findall(value)
    group_lengths = tuple(map(len, groups))
    n_digits = sum(map(len, groups))
    if 7 <= n_digits <= 15:
        yield "phone", n_digits >= 9
    if 13 <= n_digits <= 19 and set(value).isdisjoint("+(./"):
        yield "card", _is_card(value)
    if len(groups) == 4 and value == ".".join(groups):
        yield "ip", _is_ipv4(value)
    if group_lengths in ((3, 2, 4), (9,)) and value[0].isdigit():
        yield "ssn", not value.startswith(("000", "666", "9"))
    if len(groups) == 3 and 4 in (group_lengths[0], group_lengths[2]) and n_digits <= 8:
        yield "birth_date", _is_date(groups)


def _find_number_candidates(run: regex.Match) -> Iterator[Candidate]:
    """Yield candidates for each short range of consecutive digit groups, since adjacent numbers match as one run."""
    groups = [group.span() for group in DIGIT_GROUP.finditer(run.string, *run.span())]
    for i, (start, _) in enumerate(groups):
        for _, end in groups[i : i + MAX_DIGIT_GROUPS]:
            yield from (
                Candidate(kind, start, end, is_valid)
                for kind, is_valid in _classify_number(run.string[start:end])
            )


MatchHandler = Callable[[regex.Match], Iterator[Candidate]]


def _certain_match_handler(kind: str, validator: Callable[[str], bool]) -> MatchHandler:
    return lambda match: iter(
        [Candidate(kind, *match.span(), True, True)] if validator(match[0]) else []
    )


def _ambiguous_match_handler(
    kind: str, validator: Callable[[str], bool]
) -> MatchHandler:
    return lambda match: iter([Candidate(kind, *match.span(), validator(match[0]))])


def _has_common_tld(value: str) -> bool:
    return regex.split(r"\W", value.lower())[-1] in COMMON_TLDS


def _mixes_letters_and_digits(value: str) -> bool:
    return any(map(str.isalpha, value)) and any(map(str.isdigit, value))


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the matches of a regex.

    ``trigger`` is a cheap RE2 prefilter that must match for ``pattern`` to match, so most texts skip the full scan.
    """

    trigger: str
    pattern: str
    propose: MatchHandler

    def candidates(self, text: str) -> Iterator[Candidate]:
        for match in regex.finditer(self.pattern, text):
            yield from self.propose(match)


# The lookbehinds stop a pattern from retrying inside a run it already failed to match, which would take quadratic time.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        _certain_match_handler("email", bool),
    ),
    CandidateGenerator(
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _certain_match_handler("ip", _is_ipv4),
    ),
    CandidateGenerator(
        "[0-9]", r"[0-9]++(?:[ -][0-9]++)*+", _certain_match_handler("card", _is_card)
    ),
    CandidateGenerator(
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _certain_match_handler("phone", lambda value: 9 <= len(_digits(value)) <= 15),
    ),
    CandidateGenerator(
        "[0-9]",
        rf"(?<!\w)(?>{DIGIT_GROUP.pattern})(?!\p{{L}})(?:[ ./-]?(?>{DIGIT_GROUP.pattern})(?!\p{{L}}))*+",
        _find_number_candidates,
    ),
    CandidateGenerator(
        "@",
        r"(?<![\w.%+-])[\w.%+-]++(?:@| @ )[\w-]++(?:\.[\w-]++)*",
        _ambiguous_match_handler("email", _has_common_tld),
    ),
    CandidateGenerator(
        r"(?i)[\[({]at[\])}]| dot ",
        r"(?i)(?<![\w.+-])[\w.+-]++(?: ?[\[({]at[\])}] ?| at )[\w-]++(?:(?: ?[\[({]dot[\])}] ?| dot |\.)[\w-]++)+",
        _ambiguous_match_handler("email", _has_common_tld),
    ),
    CandidateGenerator(
        "[:=]",
        r"(?i)(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?![\w:])",
        _ambiguous_match_handler("ip", _is_ipv6),
    ),
    CandidateGenerator(
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        _ambiguous_match_handler("iban", lambda value: iban_remainder(value) == 1),
    ),
    CandidateGenerator(
        "[0-9]",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{20,}+={0,2}",
        _ambiguous_match_handler("secret", _mixes_letters_and_digits),
    ),
    CandidateGenerator(
        "[:=]",
        r"""[:=] ?["']?\K[^\s"',;]{6,}+""",
        _ambiguous_match_handler("secret", _mixes_letters_and_digits),
    ),
)
