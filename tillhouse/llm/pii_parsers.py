"""PII types, each defined by its anchor strings and a parser that expands an anchor to a span."""

import ipaddress
from collections.abc import Callable, Sequence
from string import ascii_letters, ascii_uppercase, digits, hexdigits
from typing import NamedTuple


class Anchor(NamedTuple):
    """Offsets of an anchor match. Text before `floor` is already consumed for this PII type."""

    start: int
    end: int
    floor: int


class Candidate(NamedTuple):
    """A span that matches the format of a PII type but may still fail validation."""

    start: int
    end: int
    is_valid: bool


class PiiKind(NamedTuple):
    """The lowercase anchor strings and the parser for a PII type."""

    anchors: Sequence[str]
    expand: Callable[[str, Anchor], Candidate | None]


_ALNUM = ascii_letters + digits
_CUE_SEPARATORS = " \t:=#.\"'"

# Standard digit groupings of card numbers, and the leading digits of the major card networks.
_CARD_GROUPS = ([4, 4, 4, 4], [4, 6, 5])
_CARD_NETWORK_DIGITS = "3456"

# API key prefixes of widely used web services.
_KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ghp_",
    "github_pat_",
    "glpat-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)


def _scan_right(text: str, pos: int, allowed: str) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_left(text: str, pos: int, allowed: str, floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _find_group_ends(
    text: str, pos: int, allowed: str, separators: str, most: int = -1
) -> list[int]:
    """Return the end offsets of `allowed` character runs from `pos`, joined by single separators."""
    ends = []
    while len(ends) != most and (end := _scan_right(text, pos, allowed)) > pos:
        ends.append(end)
        if not text.startswith(tuple(separators), end):
            break
        pos = end + 1
    return ends


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in digits]


def _is_word_start(text: str, pos: int) -> bool:
    return pos == 0 or not text[pos - 1].isalnum()


def _is_word_end(text: str, pos: int) -> bool:
    return not text[pos : pos + 1].isalnum()


def _parse_email(text: str, anchor: Anchor) -> Candidate | None:
    start = _scan_left(text, anchor.start, _ALNUM + "._%+-", anchor.floor)
    label_ends = _find_group_ends(text, anchor.end, _ALNUM + "-", ".")
    return (
        Candidate(start, label_ends[-1], True)
        if start < anchor.start and len(label_ends) > 1
        else None
    )


def _parse_ipv4(text: str, anchor: Anchor) -> Candidate | None:
    start = _scan_left(text, anchor.start, digits, anchor.floor)
    ends = _find_group_ends(text, start, digits, ".", most=4)
    if len(ends) < 4:
        return None
    octets = [octet.lstrip("0") for octet in text[start : ends[-1]].split(".")]
    return Candidate(
        start,
        ends[-1],
        all(len(octet) < 4 and int(octet or 0) <= 255 for octet in octets),
    )


def _is_card(text: str) -> bool:
    card_digits = _extract_digits(text)
    luhn_sum = sum(card_digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2]
    )
    return 13 <= len(card_digits) <= 19 and luhn_sum % 10 == 0


def _parse_card(text: str, anchor: Anchor) -> Candidate:
    end = _find_group_ends(text, anchor.start, digits, " -")[-1]
    return Candidate(anchor.start, end, _is_card(text[anchor.start : end]))


def _parse_embedded_card(text: str, anchor: Anchor) -> Candidate:
    """Parse a card number that adjacent digits, such as an expiry date, would otherwise invalidate."""
    start = anchor.start
    ends = _find_group_ends(text, start, digits, " -", most=5)
    group_sizes = [
        end - prev_end - 1 for prev_end, end in zip([start - 1, *ends], ends)
    ]
    follows_number = start > 1 and text[start - 1] in " -" and text[start - 2] in digits
    for num_groups, end in enumerate(ends if follows_number else ends[:-1], start=1):
        has_card_format = (
            group_sizes[:num_groups] in _CARD_GROUPS
            and text[start] in _CARD_NETWORK_DIGITS
        )
        if (num_groups == 1 or has_card_format) and _is_card(text[start:end]):
            return Candidate(start, end, True)
    return Candidate(start, ends[0], False)


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _parse_phone(text: str, anchor: Anchor) -> Candidate | None:
    end = _scan_left(
        text, _scan_right(text, anchor.end, digits + " ().-"), " ().-", anchor.end
    )
    if end < anchor.end + 2:
        return None
    return Candidate(anchor.start, end, _is_phone(text[anchor.start : end]))


def _parse_embedded_phone(text: str, anchor: Anchor) -> Candidate | None:
    """Parse a phone number followed by other digits, taking the longest valid prefix before a space."""
    full_match = _parse_phone(text, anchor)
    if not full_match or full_match.is_valid:
        return None
    number = text[anchor.start : min(full_match.end, anchor.start + 40)]
    while number := number.rpartition(" ")[0].rstrip(" ().-"):
        if _is_phone(number):
            return Candidate(anchor.start, anchor.start + len(number), True)
    return None


def _make_cued_number_parser(
    fewest: int, most: int
) -> Callable[[str, Anchor], Candidate | None]:
    """Build a parser for `fewest` to `most` digits, in any grouping, directly after a cue word."""

    def parse_number(text: str, anchor: Anchor) -> Candidate | None:
        start = _scan_right(text, anchor.end, _CUE_SEPARATORS)
        end = _scan_left(text, _scan_right(text, start, digits + " ()-"), " ()-", start)
        has_word_boundaries = _is_word_start(text, anchor.start) and _is_word_end(
            text, end
        )
        if (
            has_word_boundaries
            and fewest <= len(_extract_digits(text[start:end])) <= most
        ):
            return Candidate(start, end, True)
        return None

    return parse_number


def _parse_iban(text: str, anchor: Anchor) -> Candidate | None:
    start = _scan_right(text, anchor.end, _CUE_SEPARATORS)
    window = text[start : start + 43]
    for end in reversed(_find_group_ends(window, 0, ascii_uppercase + digits, " ")):
        iban = window[:end].replace(" ", "")
        if 15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit():
            if (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            ):
                return Candidate(start, start + end, True)
    return None


def _parse_ipv6(text: str, anchor: Anchor) -> Candidate:
    start = _scan_left(text, anchor.start, hexdigits, anchor.floor)
    end = _scan_right(text, anchor.end, hexdigits + ":")
    address = text[start:end]
    groups = [group for group in address.split(":") if group]
    if len(groups) < 3 or not (_is_word_start(text, start) and _is_word_end(text, end)):
        return Candidate(start, end, False)
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return Candidate(start, end, False)
    return Candidate(start, end, True)


def _parse_street_address(text: str, anchor: Anchor) -> Candidate | None:
    """Parse a house number and up to three capitalised words before a suffix such as Street."""
    if not _is_word_end(text, anchor.end):
        return None
    end = anchor.start
    for num_name_words in range(4):
        start = _scan_left(text, end, _ALNUM, anchor.floor)
        word = text[start:end]
        if num_name_words and word.isdigit():
            return Candidate(start, anchor.end, len(word) <= 5)
        if not word[:1].isupper() or start <= anchor.floor or text[start - 1] != " ":
            break
        end = start - 1
    return None


def _parse_url_credentials(text: str, anchor: Anchor) -> Candidate | None:
    """Parse the `user:password` between a URL's scheme and `@`."""
    end = _scan_right(text, anchor.end, _ALNUM + "-._~%!$&*+=:")
    user, _, password = text[anchor.end : end].partition(":")
    if user and password and text.startswith("@", end):
        return Candidate(anchor.end, end, True)
    return None


def _parse_secret(text: str, anchor: Anchor) -> Candidate | None:
    """Parse the value assigned to a key such as `token`. Short or digit-free values are invalid."""
    start = _scan_right(text, anchor.end, " \t:=\"'")
    if not {":", "="} & set(text[anchor.end : start]):
        return None
    end = _scan_left(
        text, _scan_right(text, start, _ALNUM + "-._~+/=!@#$%^&*"), ".", start
    )
    return Candidate(
        start, end, end - start >= 8 and bool(_extract_digits(text[start:end]))
    )


def _parse_access_key(text: str, anchor: Anchor) -> Candidate | None:
    """Parse an access key identified by its provider prefix, with no cue word required."""
    if not (
        text.startswith(_KEY_PREFIXES, anchor.start)
        and _is_word_start(text, anchor.start)
    ):
        return None
    end = _scan_right(text, anchor.end, _ALNUM + "-_")
    return Candidate(anchor.start, end, end - anchor.end >= 16)


def _parse_private_key(text: str, anchor: Anchor) -> Candidate | None:
    """Parse the Base64 body after a PEM private key header, even if the footer is missing."""
    start = _scan_right(text, anchor.end, " \r\n")
    end = _scan_left(text, _scan_right(text, start, _ALNUM + "+/=\r\n"), "\r\n", start)
    return Candidate(start, end, True) if end - start >= 64 else None


# These four PII types are detected by format alone.
BASIC_KINDS = ("email", "ip", "card", "phone")

KINDS = {
    "email": PiiKind(["@"], _parse_email),
    "ip": PiiKind([f"{digit}." for digit in digits], _parse_ipv4),
    "card": PiiKind(list(digits), _parse_card),
    "phone": PiiKind([f"+{digit}" for digit in digits], _parse_phone),
    "embedded_card": PiiKind(list(digits), _parse_embedded_card),
    "embedded_phone": PiiKind([f"+{digit}" for digit in digits], _parse_embedded_phone),
    "local_phone": PiiKind(
        ["tel:", "phone", "phone number", "telephone", "fax"],
        _make_cued_number_parser(7, 15),
    ),
    "account": PiiKind(
        ["account", "account no", "account number", "acct"],
        _make_cued_number_parser(6, 17),
    ),
    "ssn": PiiKind(["ssn", "social security number"], _make_cued_number_parser(9, 9)),
    "iban": PiiKind(["iban"], _parse_iban),
    "ipv6": PiiKind([":"], _parse_ipv6),
    "street": PiiKind(
        [" street", " avenue", " road", " boulevard", " lane"], _parse_street_address
    ),
    "login": PiiKind(["://"], _parse_url_credentials),
    "secret": PiiKind(
        ["token", "secret", "password", "passwd", "api_key", "apikey"], _parse_secret
    ),
    "access_key": PiiKind(
        [prefix.lower() for prefix in _KEY_PREFIXES], _parse_access_key
    ),
    "private_key": PiiKind(["private key-----"], _parse_private_key),
}
