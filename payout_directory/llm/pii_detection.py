"""PII detection: identifiers are matched by regex, and person names by a title or a known given name."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from payout_directory.functions.binding import let
from payout_directory.llm.corpus import collection_literal
from payout_directory.llm.pii_formats import (
    ALNUM,
    FEMALE_NAME,
    ENTITY_KINDS,
    MALE_NAME,
    SURNAME,
)

# Titles and some of the most common given names in languages that use the Latin, Cyrillic and Greek scripts.
FEMALE_TITLES = "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Госпожа Κυρία".split()
MALE_TITLES = "Mr Herr Monsieur Señor Господин Κύριος".split()
NEUTRAL_TITLES = "Dr Prof".split()
FEMALE_NAMES = """
    Alice Ana Anna Barbara Camille Carmen Catherine Claire Claudia Elena Elizabeth Emily Emma Isabel Jane Jennifer
    Jessica Julia Laura Linda Lucía Maria María Marie Mary Monika Nathalie Olivia Patricia Sabine Sarah Sophie Susan
    Ursula Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна Αικατερίνη Ελένη Μαρία Σοφία
""".split()
MALE_NAMES = """
    Andreas Antonio Carlos Charles Daniel David François George Hans Jacques James Javier John José Joseph Juan Jürgen
    Klaus Luis Manuel Michael Michel Miguel Paul Peter Philippe Pierre Richard Robert Stefan Thomas William Wolfgang
    Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей Γιάννης Γιώργος Δημήτρης Νίκος
""".split()

_TITLES = FEMALE_TITLES + MALE_TITLES + NEUTRAL_TITLES
_NAME_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_IDENTIFIER_PATTERN = "|".join(kind.pattern for kind in ENTITY_KINDS if kind.pattern)
_OPEN = f"(?<![{ALNUM}])(?:"
_CLOSE = f")(?![{ALNUM}])"


def _build_gender_map(female: list[str], male: list[str]) -> dict[str, str]:
    return dict.fromkeys(female, FEMALE_NAME) | dict.fromkeys(male, MALE_NAME)


@dataclass(frozen=True)
class PiiDetector:
    """Regex-based PII detector. ``given_names`` maps each known given name to ``female_name`` or ``male_name``."""

    given_names: Mapping[str, str] = field(
        default_factory=lambda: _build_gender_map(FEMALE_NAMES, MALE_NAMES)
    )

    def finds_any(self, text: Column) -> Column:
        """Return whether the text contains a PII mention, or false if it is null."""
        return F.coalesce(
            text.rlike(f"{_OPEN}{_IDENTIFIER_PATTERN}|{self._person}{_CLOSE}"),
            F.lit(False),
        )

    def dissect(self, text: Column) -> Column:
        """Split text into a struct of ``mentions`` (``kind``, ``text``) and the ``gaps`` around and between them.

        Each word of a person's name is a separate mention, as is every other occurrence of that word in the text.
        """

        def split_on_mentions(name_kinds: Column) -> Column:
            def classify(mention: Column) -> Column:
                *pattern_kinds, context_kind = (
                    kind for kind in ENTITY_KINDS if kind.pattern
                )
                by_pattern = (
                    F.when(mention.rlike(rf"\A(?:{kind.pattern})\z"), kind.name)
                    for kind in pattern_kinds
                )
                by_name = F.get(
                    name_kinds["kind"],
                    F.array_position(name_kinds["word"], mention).cast("int") - 1,
                )
                mention_kind = F.coalesce(
                    by_name, *by_pattern, F.lit(context_kind.name)
                )
                return F.struct(mention_kind.alias("kind"), mention.alias("text"))

            words = F.array_distinct(F.sort_array(name_kinds["word"], asc=False))
            pattern = F.concat(
                F.lit(_OPEN),
                F.concat_ws("|", F.lit(_IDENTIFIER_PATTERN), words),
                F.lit(_CLOSE),
            )
            mentions = F.transform(F.regexp_extract_all(text, pattern, 0), classify)
            return F.struct(
                mentions.alias("mentions"), F.split(text, pattern).alias("gaps")
            )

        full_names = F.array_distinct(
            F.regexp_extract_all(text, F.lit(f"{_OPEN}{self._person}{_CLOSE}"), 0)
        )
        name_words = F.transform(
            full_names,
            lambda full_name: let(F.split(full_name, r"\.? "), self._name_words),
        )
        return let(F.flatten(name_words), split_on_mentions)

    @property
    def _person(self) -> str:
        given = "|".join(map(re.escape, self.given_names)) or "(?!)"
        titled = (
            rf"(?:(?:{'|'.join(_TITLES)})\.? ){{1,3}}+{_NAME_WORD}(?: {_NAME_WORD})?"
        )
        return rf"(?=\p{{Lu}}\S{{1,40}}+ \p{{Lu}})(?:{titled}|(?:(?:{given}) ){{1,3}}{_NAME_WORD})"

    def _name_words(self, tokens: Column) -> Column:
        """Classify each name word and its uppercase variant. Gender is inferred from the name, title or suffix."""
        words = F.filter(tokens, lambda word: ~word.isin(_TITLES))
        by_title = F.try_element_at(
            collection_literal(
                _build_gender_map(FEMALE_TITLES, MALE_TITLES), "map<string, string>"
            ),
            tokens[0],
        )

        def classify_word(word: Column, index: Column) -> Column:
            by_name = F.try_element_at(
                collection_literal(dict(self.given_names), "map<string, string>"), word
            )
            by_suffix = F.when(word.rlike("[aаяαη]$"), FEMALE_NAME).otherwise(MALE_NAME)
            is_surname = (index == F.array_size(words) - 1) & (
                (index > 0) | by_name.isNull()
            )
            kind = (
                F.when(is_surname, SURNAME)
                .otherwise(F.coalesce(by_name, by_title, by_suffix))
                .alias("kind")
            )
            return F.transform(
                F.array(word, F.upper(word)),
                lambda variant: F.struct(variant.alias("word"), kind),
            )

        return F.flatten(F.transform(words, classify_word))
