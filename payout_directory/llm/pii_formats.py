"""PII entity kinds, each with its detection pattern, normalization, and surrogate generation and formatting."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from payout_directory.functions.binding import let
from payout_directory.llm.corpus import array_sum, collection_literal

# Cased letters and digits. Caseless scripts are excluded because they put no spaces around an address or a number.
ALNUM = r"\p{Ll}\p{Lu}\p{Nd}"

FEMALE_NAME = "female_name"
MALE_NAME = "male_name"
SURNAME = "surname"

_DIGITS = "0123456789"
_HEX = _DIGITS + "abcdef"
_PHONE_DIGITS = 10
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SECRET_LABEL = r"(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)[\"']? {0,2}[=:] {0,2}"
_HEX_GROUP = r"\p{XDigit}{1,4}+"
_SOME_HEX_GROUPS = rf"{_HEX_GROUP}(?::{_HEX_GROUP}){{0,6}}+"
_IPV6_GROUPS = 8
# Prefixes of global, link-local and unique local addresses. Any other hex word before "::" is more likely source code.
_IPV6_START = r"(?:[23]\p{XDigit}{3}|(?i:fe80|f[cd]\p{XDigit}{2})):"

# Street types in English, German, French, Spanish and Russian, and the particles that join them to a street name.
_STREET_EN = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive"
_STREET_DE = r"straße|strasse|str\.|gasse|allee"
_STREET_FR = "[Rr]ue|[Aa]venue|[Bb]oulevard|[Ii]mpasse"
_STREET_ES = "[Cc]alle|[Aa]venida|[Pp]aseo"
_STREET_RU = r"ул\.|улица|проспект"
_PARTICLE = "de|des|du|del|la|las|los"
_STREET_NAME = (
    rf"\p{{Lu}}\p{{Ll}}++(?:[ -](?!(?:{_STREET_ES}) )\p{{Lu}}\p{{Ll}}++){{0,2}}"
)
_HOUSE = r"[1-9]\d{0,4}+[A-Za-z]?"
_STREET_KEYWORDS = rf"(?:(?<!\p{{L}})(?:{_STREET_EN}|{_STREET_FR}|{_STREET_ES}|{_STREET_RU}|{_PARTICLE})|{_STREET_DE})(?!\p{{L}})"


@dataclass(frozen=True)
class Script:
    """Letters and suffixes for generating names in one script. ``feminine`` matches feminine surname forms."""

    name: str
    vowels: str
    consonants: str
    endings: dict[str, Sequence[str]]
    feminine: str = "(?!)"
    feminine_endings: Sequence[str] = ("",)


# Common letters and name suffixes. The last script is the fallback for letters from unlisted scripts.
SCRIPTS = (
    Script(
        "Cyrillic",
        "аеиоу",
        "бвгдзклмнпрст",
        {
            FEMALE_NAME: ["ина", "ана", "ия"],
            MALE_NAME: ["ир", "ан", "ий"],
            SURNAME: ["ов", "ев", "ин"],
        },
        "(?:ова|ева|ёва|ина|ая)$",
        ["ова", "ева", "ина"],
    ),
    Script(
        "Greek",
        "αεηιου",
        "βγδκλμνπρστ",
        {
            FEMALE_NAME: ["ία", "ίνη", "ούλα"],
            MALE_NAME: ["ίας", "άκος", "ής"],
            SURNAME: ["άκης", "ίδης", "άτος"],
        },
        "[^ςσ]$",
        ["άκη", "ίδου", "άτου"],
    ),
    Script(
        "Latin",
        "aeiou",
        "bcdfghklmnprstvz",
        {
            FEMALE_NAME: ["ina", "ella", "ia"],
            MALE_NAME: ["an", "ius", "o"],
            SURNAME: ["er", "son", "ley", "ini"],
        },
    ),
)


@dataclass(frozen=True)
class EntityKind:
    """Detection and replacement rules for one kind of PII entity.

    * ``value(mention)``: normalize a mention to the canonical value shared by all variants of the entity.
    * ``draw(value, seed, slack)``: generate a surrogate of the same type. Higher ``slack`` widens the value space.
    * ``spell(mention, surrogate)``: format the surrogate to match the mention.
    """

    name: str
    pattern: str | None
    value: Callable[[Column], Column]
    draw: Callable[[Column, Column, int], Column]
    spell: Callable[[Column, Column], Column]


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _seeded_choice(choices: Sequence[str], seed: Column, index: Column) -> Column:
    return collection_literal(list(choices), "array<string>")[
        F.pmod(F.xxhash64(seed, index), F.lit(len(choices))).cast("int")
    ]


def _scramble(text: Column, seed: Column, alphabets: dict[str, str]) -> Column:
    """Replace each character that matches a pattern with one from that pattern's alphabet, preserving case."""

    def replace_char(char: Column, index: Column) -> Column:
        lower = F.lower(char)
        candidates = (
            F.when(lower.rlike(pattern), _seeded_choice(alphabet, seed, index))
            for pattern, alphabet in alphabets.items()
        )
        return let(
            F.coalesce(*candidates, char),
            lambda new_char: F.when(char == lower, new_char).otherwise(
                F.upper(new_char)
            ),
        )

    return F.array_join(F.transform(_split_characters(text), replace_char), "")


def _scramble_text(text: Column, seed: Column) -> Column:
    vowels = {f"[{script.vowels}]": script.vowels for script in SCRIPTS}
    consonants = {
        rf"\p{{Is{script.name}}}": script.consonants for script in SCRIPTS[:-1]
    }
    return _scramble(
        text,
        seed,
        {r"\p{Nd}": _DIGITS, **vowels, **consonants, r"\p{L}": SCRIPTS[-1].consonants},
    )


def _generate_digits(value: Column, seed: Column, slack: int = 0) -> Column:
    return _scramble(value, seed, {r"\d": _DIGITS})


def _generate_hex(value: Column, seed: Column, slack: int = 0) -> Column:
    return _scramble(value, seed, {r"\d": _DIGITS, "[a-f]": _HEX[len(_DIGITS) :]})


def _generate_email(value: Column, seed: Column, slack: int) -> Column:
    without_tld = F.concat(F.lit("ba" * slack), F.regexp_replace(value, "[^.]+$", ""))
    return F.concat(
        _scramble_text(without_tld, seed), F.substring_index(value, ".", -1)
    )


def _generate_ipv4(value: Column, seed: Column, slack: int) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count unless ``slack`` is nonzero."""

    def generate_octet(original: Column, index: Column) -> Column:
        octet_ranges = collection_literal(
            [[0, 256], [1, 9], [10, 90], [100, 124]], "array<array<int>>"
        )
        range_start, range_size = (
            octet_ranges[F.lit(0) if slack else F.length(original)][i] for i in (0, 1)
        )
        return (range_start + F.pmod(F.xxhash64(seed, index), range_size)).cast(
            "string"
        )

    return F.array_join(F.transform(F.split(value, r"\."), generate_octet), ".")


def _generate_ipv6(value: Column, seed: Column, slack: int) -> Column:
    """Generate an IPv6 address with zeros in exactly the same positions, so it can be compressed like the original."""
    return _scramble(value, seed, {"[1-9]": _DIGITS[1:], "[a-f]": _HEX[len(_DIGITS) :]})


def _generate_street(value: Column, seed: Column, slack: int) -> Column:
    return F.regexp_replace(_scramble_text(value, seed), r"(?<!\d)0", "1")


def _generate_card(value: Column, seed: Column, slack: int) -> Column:
    """Generate a card number with the same first digit (the card network) and a valid Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        doubled = F.translate(F.reverse(payload), _DIGITS, "0246813579")
        terms = F.transform(
            _split_characters(F.reverse(payload)),
            lambda digit, i: F.when(i % 2 == 0, doubled.substr(i + 1, F.lit(1)))
            .otherwise(digit)
            .cast("int"),
        )
        return F.concat(
            payload, F.pmod(-array_sum(terms, "int"), F.lit(10)).cast("string")
        )

    middle_digits = _generate_digits(value.substr(F.lit(2), F.length(value) - 2), seed)
    return let(F.concat(value.substr(1, 1), middle_digits), append_check_digit)


def _generate_iban(value: Column, seed: Column, slack: int) -> Column:
    """Generate an IBAN with the same country code and valid ISO 13616 check digits."""
    country = value.substr(1, 2)

    def update_mod97(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    def build_iban(account: Column) -> Column:
        remainder = F.aggregate(
            _split_characters(F.concat(account, country, F.lit("00"))),
            F.lit(0),
            update_mod97,
        )
        return F.concat(
            country, F.lpad((98 - remainder).cast("string"), 2, "0"), account
        )

    alphabets = {r"\d": _DIGITS, "[a-z]": SCRIPTS[-1].consonants}
    account = _scramble(value.substr(F.lit(5), F.length(value)), seed, alphabets)
    return let(account, build_iban)


def _generate_secret(value: Column, seed: Column, slack: int) -> Column:
    padded = F.concat(value, F.lit("0" * slack))
    return F.when(
        value.rlike(r"\A\p{XDigit}+\z"), _generate_hex(padded, seed)
    ).otherwise(_scramble_text(padded, seed))


def _generate_name(kind: str, value: Column, seed: Column, slack: int) -> Column:
    """Build a name from same-script syllables and a gendered suffix, since a list of real names would soon run out."""

    def generate_in_script(script: Script) -> Column:
        def generate_letter(index: Column) -> Column:
            return F.when(
                index % 2 == 0, _seeded_choice(script.vowels, seed, index)
            ).otherwise(_seeded_choice(script.consonants, seed, index))

        suffix = _seeded_choice(script.endings[kind], seed, F.lit(0))
        if kind == SURNAME:
            feminine_suffix = _seeded_choice(script.feminine_endings, seed, F.lit(0))
            suffix = F.when(value.rlike(script.feminine), feminine_suffix).otherwise(
                suffix
            )
        return F.concat_ws(
            "",
            F.transform(F.sequence(F.lit(1), F.lit(3 + 2 * slack)), generate_letter),
            suffix,
        )

    by_script = (
        F.when(value.rlike(rf"\p{{Is{script.name}}}"), generate_in_script(script))
        for script in SCRIPTS[:-1]
    )
    return F.coalesce(*by_script, generate_in_script(SCRIPTS[-1]))


def _strip_formatting(mention: Column) -> Column:
    return F.regexp_replace(mention, "[^0-9A-Z]", "")


def _subscriber_digits(mention: Column) -> Column:
    """Normalize a phone number to its digits without the country code, which is therefore never replaced."""
    return F.right(
        _strip_formatting(F.regexp_replace(mention, r"\A\+\d{1,3}(?=\D)", "")),
        F.lit(_PHONE_DIGITS),
    )


def _expand_ipv6(mention: Column) -> Column:
    """Expand an IPv6 address to all eight groups, in lowercase and without leading zeros."""
    address = F.regexp_replace(F.lower(mention), "::$", "::0")
    zeros = F.repeat(F.lit("0:"), _IPV6_GROUPS - F.regexp_count(address, F.lit(":")))
    return F.regexp_replace(
        F.replace(address, F.lit("::"), F.concat(F.lit(":"), zeros)), r"\b0+(?=\w)", ""
    )


def _match_ipv6_format(mention: Column, surrogate: Column) -> Column:
    """Format an IPv6 surrogate with the mention's zero compression, leading zeros and case."""
    groups = F.split(mention, ":")

    def format_group(original: Column, index: Column) -> Column:
        n_omitted = F.when(
            index >= F.array_position(groups, ""), _IPV6_GROUPS - F.array_size(groups)
        ).otherwise(0)
        return F.lpad(
            F.split(surrogate, ":")[index + n_omitted], F.length(original), "0"
        )

    formatted = F.array_join(F.transform(groups, format_group), ":")
    return F.when(mention == F.lower(mention), formatted).otherwise(F.upper(formatted))


def _tokenize_street(mention: Column) -> Column:
    """Split an address into keywords (street types and particles, which are never replaced) and single characters."""
    return F.regexp_extract_all(mention, F.lit(f"{_STREET_KEYWORDS}|."), 0)


def _normalize_street(mention: Column) -> Column:
    """Map each token to one character. Keywords share a placeholder, so abbreviated and full forms compare equal."""

    def normalize_token(token: Column) -> Column:
        return F.when(F.length(token) > 1, "_").otherwise(F.lower(token).substr(1, 1))

    return F.array_join(F.transform(_tokenize_street(mention), normalize_token), "")


def _match_street_format(mention: Column, surrogate: Column) -> Column:
    def replace_token(token: Column, new_char: Column) -> Column:
        return F.when(F.length(token) > 1, token).otherwise(
            _match_case(token, new_char)
        )

    return F.array_join(
        F.zip_with(
            _tokenize_street(mention), _split_characters(surrogate), replace_token
        ),
        "",
    )


def _match_format(mention: Column, surrogate: Column) -> Column:
    """Replace the mention's trailing digits and letters with the surrogate's, preserving punctuation."""

    def replace_char(char: Column, index: Column) -> Column:
        n_remaining = F.length(
            _strip_formatting(mention.substr(index + 1, F.length(mention)))
        )
        should_replace = (_strip_formatting(char) != "") & (
            n_remaining <= F.length(surrogate)
        )
        return F.when(
            should_replace, surrogate.substr(-n_remaining, F.lit(1))
        ).otherwise(char)

    return F.array_join(F.transform(_split_characters(mention), replace_char), "")


def _match_case(mention: Column, surrogate: Column) -> Column:
    return (
        F.when(mention == F.lower(mention), surrogate)
        .when(mention == F.upper(mention), F.upper(surrogate))
        .otherwise(F.initcap(surrogate))
    )


# Earlier patterns take precedence at the same position. Names have no pattern because they are detected from context.
ENTITY_KINDS = (
    EntityKind(
        "email",
        rf"[{ALNUM}][{ALNUM}._%+-]{{0,255}}+@[{ALNUM}-]++(?:\.[{ALNUM}-]++)*\.[\p{{Ll}}\p{{Lu}}]{{2,}}+",
        F.lower,
        _generate_email,
        _match_case,
    ),
    EntityKind(
        "ipv4",
        rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
        F.lower,
        _generate_ipv4,
        _match_case,
    ),
    EntityKind(
        "ipv6",
        rf"(?:{_HEX_GROUP}:){{7}}{_HEX_GROUP}"
        rf"|(?={_IPV6_START})(?!(?:{_HEX_GROUP}::?){{7}}\p{{XDigit}}){_SOME_HEX_GROUPS}::(?:{_SOME_HEX_GROUPS})?",
        _expand_ipv6,
        _generate_ipv6,
        _match_ipv6_format,
    ),
    EntityKind(
        "card",
        r"(?=\d)(?<!\d\.)(?:\d{15,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
        _strip_formatting,
        _generate_card,
        _match_format,
    ),
    EntityKind(
        "social_security",
        r"\d{3}-\d{2}-\d{4}",
        _strip_formatting,
        _generate_digits,
        _match_format,
    ),
    EntityKind(
        "phone",
        r"(?=[\d+(])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,11})",
        _subscriber_digits,
        _generate_digits,
        _match_format,
    ),
    EntityKind(
        "iban",
        r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4})(?: ?\d[A-Z\d]{3}){2,6}(?: ?\d{1,3})?",
        _strip_formatting,
        _generate_iban,
        _match_format,
    ),
    EntityKind(
        "street_address",
        rf"{_HOUSE} (?:{_STREET_NAME} (?:{_STREET_EN})|(?:{_STREET_FR}) (?:(?:{_PARTICLE}) ){{0,2}}{_STREET_NAME})"
        rf"|(?:\p{{Lu}}\p{{Ll}}{{5,40}}+\.?+(?<={_STREET_DE})"
        rf"|(?=[CcAaPpуп])(?:{_STREET_ES}|{_STREET_RU}) (?:(?:{_PARTICLE}) ){{0,2}}{_STREET_NAME},?) {_HOUSE}",
        _normalize_street,
        _generate_street,
        _match_street_format,
    ),
    EntityKind(
        "secret",
        rf"(?<=[\"'])(?<={_SECRET_LABEL}[\"'])[^\s\"']{{6,}}+(?=[\"'])"
        r"|(?<=[\"'])\p{XDigit}{32,}+(?=[\"'])"
        rf"|(?<=[=:]|[=:] )(?<={_SECRET_LABEL})(?=[A-Za-z_/+-]{{0,64}}\d)[\w/+-]{{8,}}+"
        r"|AKIA[A-Z\d]{16}|gh[pousr]_\w{36,}+|sk-[\w-]{20,}+|eyJ[\w-]{8,4096}+\.[\w-]{8,}+\.[\w-]{8,}+",
        lambda mention: mention,
        _generate_secret,
        lambda mention, surrogate: surrogate,
    ),
    *(
        EntityKind(name, None, F.lower, partial(_generate_name, name), _match_case)
        for name in SCRIPTS[-1].endings
    ),
)


def dispatch_by_kind(
    kind: Column, build_expr: Callable[[EntityKind], Column]
) -> Column:
    """Select the expression for the ``ENTITY_KINDS`` entry named by the ``kind`` column."""
    return F.coalesce(
        *(
            F.when(kind == entity_kind.name, build_expr(entity_kind))
            for entity_kind in ENTITY_KINDS
        )
    )
