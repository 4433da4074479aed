"""Scan documents for license notices and SPDX identifier tags.

One Aho-Corasick automaton finds all phrases and tags in a single pass over a text's words. The
expression after each tag is then parsed and rated. No shuffle is required.
"""

from collections.abc import Mapping

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from tickerloom.llm.license_expressions import (
    RESTRICTIONS,
    UNKNOWN,
    MalformedExpression,
    RatedExpression,
    evaluate,
    get_restriction,
    to_postfix,
)
from tickerloom.llm.texts import map_texts

# Common license notice phrases, mapped to their labels.
NOTICES = {
    "all rights reserved": "all-rights-reserved",
    "apache license version 2": "apache-2",
    "apache license 2 0": "apache-2",
    "apache 2 0 license": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "under the bsd license": "bsd",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "creative commons attribution 4 0": "cc-by",
    "cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc0 1 0": "cc0",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "permission is hereby granted free of charge": "mit",
    "under the mit license": "mit",
    "mozilla public license": "mpl",
    "released into the public domain": "public-domain",
}

# Unversioned labels, dropped when a versioned label from the same family is also found.
_FAMILIES = ("agpl", "bsd", "epl", "gfdl", "gpl", "lgpl", "mpl")

_ALL_RIGHTS_RESERVED = NOTICES["all rights reserved"]
_SPDX_TAG = "spdx-license-identifier"
_MALFORMED_RATING = RatedExpression("malformed-spdx", UNKNOWN, ("malformed-spdx",))

# Lowercases A-Z and replaces non-alphanumeric ASCII with spaces, preserving byte offsets.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_FINDINGS_SCHEMA = (
    "n_words bigint, notices array<struct<phrase: string, label: string, word: bigint>>, "
    "tags array<struct<expression: string, restriction: double, word: bigint>>, "
    "labels array<string>, restriction double"
)


def _join_and_pad_words(words: list[bytes]) -> str:
    """Join words with single spaces and pad both ends, so that phrases match only on word boundaries."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


class LicenseScanner:
    """Finds and rates license notices and SPDX tags in texts."""

    def __init__(self, notices: Mapping[str, str], restrictions: Mapping[str, float]):
        self._notices = notices
        self._restrictions = restrictions
        self._automaton = ahocorasick.Automaton()
        for phrase in [*notices, _SPDX_TAG]:
            key = _join_and_pad_words(
                phrase.encode().translate(_NORMALIZATION_TABLE).split()
            )
            self._automaton.add_word(key, (len(key), phrase))
        self._automaton.make_automaton()

    def __call__(self, texts: list[bytes]) -> list[tuple]:
        return [self._scan(text) for text in texts]

    def _scan(self, text: bytes) -> tuple:
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        padded_text = _join_and_pad_words(words)
        notices, tag_positions, position, prev_start = [], [], 0, 0
        for start, phrase in sorted(
            (end + 1 - size, phrase)
            for end, (size, phrase) in self._automaton.iter(padded_text)
        ):
            position, prev_start = (
                position + padded_text.count(" ", prev_start, start),
                start,
            )
            if phrase == _SPDX_TAG:
                tag_positions.append(position)
            else:
                notices.append((phrase, self._notices[phrase], position))

        tags = self._read_tags(text, normalized, tag_positions)
        # A notice inside an expression, as in "MIT OR CC-BY-NC-4.0", is just an operand and is not rated separately.
        positions_in_tags = {
            position + offset
            for tag, position in tags
            for offset in range(_count_words(f"{_SPDX_TAG} {tag.expression}"))
        }
        effective_labels = {
            label for _, label, position in notices if position not in positions_in_tags
        }
        # "All rights reserved" is copyright boilerplate that often appears even when a license grants rights.
        if len(effective_labels) > 1 or any(
            tag is not _MALFORMED_RATING for tag, _ in tags
        ):
            effective_labels.discard(_ALL_RIGHTS_RESERVED)
        ratings = [
            get_restriction(label, self._restrictions) for label in effective_labels
        ]
        max_restriction = max(
            ratings + [tag.restriction for tag, _ in tags], default=0.0
        )
        labels = {label for _, label, _ in notices}.union(
            *[tag.licenses for tag, _ in tags]
        )
        labels -= {
            label.partition("-")[0] for label in labels if "-" in label
        }.intersection(_FAMILIES)
        return (
            len(words),
            notices,
            [(*tag[:2], position) for tag, position in tags],
            sorted(labels),
            max_restriction,
        )

    def _read_tags(
        self, text: bytes, normalized: bytes, tag_positions: list[int]
    ) -> list[tuple[RatedExpression, int]]:
        """Return each tag's rated expression and word position. Matches missing the hyphens or colon are skipped as prose."""
        if not tag_positions:
            return []
        in_word = np.frombuffer(normalized + b" ", np.uint8) != 0x20
        word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
        source = text.lower().decode("latin-1")
        rated_tags = []
        for position, end in zip(
            tag_positions,
            word_ends[np.array(tag_positions) + _count_words(_SPDX_TAG) - 1].tolist(),
        ):
            if source.endswith(f"{_SPDX_TAG}:", 0, end + 1):
                try:
                    rated_tags.append(
                        (
                            evaluate(to_postfix(source, end + 1), self._restrictions),
                            position,
                        )
                    )
                except MalformedExpression:
                    rated_tags.append((_MALFORMED_RATING, position))
        return rated_tags


def _count_words(text: str) -> int:
    return len(text.encode().translate(_NORMALIZATION_TABLE).split())


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    restrictions: Mapping[str, float] = RESTRICTIONS,
) -> DataFrame:
    """Return each document's ``n_words``, ``notices``, ``tags``, ``labels`` and ``restriction``.

    Words are runs of digits, letters and non-ASCII characters. A notice matches wherever its words appear
    consecutively, and each notice and tag records the zero-based position of its first word.

    All findings apply together, so ``restriction`` is the highest score, from 0.1 for public domain to 1 for
    "all rights reserved", which any license overrides. It is 0 if nothing is found, including for null or empty
    text. An unparseable tag is labeled ``malformed-spdx`` and rated as an unknown license. Each row is scanned
    independently and in full, in linear time, and no other columns are read.
    """
    return map_texts(
        docs, lambda: LicenseScanner(notices, restrictions), _FINDINGS_SCHEMA
    )
