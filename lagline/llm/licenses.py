"""Detect licence notices and SPDX tags in a single Aho-Corasick pass over the words of each batch."""

import math
from collections import defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lagline.llm.batches import map_texts
from lagline.llm.license_expressions import (
    CATEGORIES,
    evaluate_license_expression,
    get_restriction_level,
)
from lagline.llm.words import WordBatch

# Map each notice phrase, as lowercase words, to its licence label.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
PHRASES = BASE_PHRASES | {
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "attribution sharealike": "cc-by-sa",
    "attribution noncommercial": "cc-by-nc",
    "attribution noderivatives": "cc-by-nd",
    "cc0": "cc0",
    "into the public domain": "public-domain",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "apache license": "apache",
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "alle rechte vorbehalten": "reserved",
    "tous droits réservés": "reserved",
    "todos los derechos reservados": "reserved",
}

_SPDX_TAG = "spdx license identifier"

_OUTPUT_SCHEMA = (
    "n_words bigint, notices array<struct<word bigint, phrase string, label string>>,"
    "tags array<struct<word bigint, expression string, category string>>,"
    "labels array<string>, category string, score double"
)


class LicenseScanner:
    def __init__(self):
        self._automaton = ahocorasick.Automaton()
        for phrase in (*PHRASES, _SPDX_TAG):
            pattern = f" {phrase} ".encode().decode("latin-1")
            self._automaton.add_word(pattern, (len(pattern), phrase))
        self._automaton.make_automaton()

    def __call__(self, texts: pa.Array) -> tuple:
        words = WordBatch(texts)
        # Latin-1 decodes each byte to one character, so string indices line up with the words' byte offsets.
        matches = list(
            self._automaton.iter(" " + words.spaced.tobytes().decode("latin-1"))
        )
        starts = np.searchsorted(
            words.offsets, [end_idx + 1 - length for end_idx, (length, _) in matches]
        )
        matches_by_text = defaultdict(list)
        for start, text_idx, (_, (_, phrase)) in zip(
            starts.tolist(), words.text_of(starts).tolist(), matches
        ):
            if (stop := start + phrase.count(" ") + 1) <= words.first[text_idx + 1]:
                matches_by_text[text_idx].append((start, stop, phrase))
        return words.counts, *zip(
            *(
                self._summary(words, i, sorted(matches_by_text[i]))
                for i in range(len(texts))
            )
        )

    @staticmethod
    def _summary(
        words: WordBatch, text_idx: int, matches: list[tuple[int, int, str]]
    ) -> tuple:
        text_start = int(words.first[text_idx])
        notices = [
            (start - text_start, phrase, PHRASES[phrase])
            for start, _, phrase in matches
            if phrase != _SPDX_TAG
        ]
        labels = {label for _, _, label in notices}
        tags = []
        levels = []
        uncertainties = []

        # A phrase nested in a longer match, as in "lesser general public license", does not affect category or score.
        max_stop = 0
        for start, stop, phrase in sorted(
            matches, key=lambda match: (match[0], -match[1])
        ):
            if phrase != _SPDX_TAG and stop > max_stop:
                levels.append(get_restriction_level(PHRASES[phrase]))
                uncertainties.append(0.5 ** (stop - start))
            max_stop = max(max_stop, stop)

        tag_spans = [
            (start, stop) for start, stop, phrase in matches if phrase == _SPDX_TAG
        ]
        for i, (start, stop) in enumerate(tag_spans):
            next_tag_start = tag_spans[i + 1][0] if i + 1 < len(tag_spans) else None
            before_colon, colon, expression = words.rest_of_line(
                stop - 1, next_tag_start
            ).partition(":")
            if not colon or before_colon.strip():
                continue
            terms = evaluate_license_expression(expression)
            tags.append(
                (
                    start - text_start,
                    expression.strip(),
                    CATEGORIES[terms.level] if terms else None,
                )
            )
            if terms:
                labels |= terms.labels
                levels.append(terms.level)
                uncertainties.append(0.0)
        return (
            notices,
            tags,
            sorted(labels),
            CATEGORIES[max(levels)] if levels else None,
            1.0 - math.prod(uncertainties),
        )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, `notices`, `tags`, `labels`, `category` and `score`.

    A notice is an occurrence of a known phrase, ignoring case and punctuation. A tag is
    `SPDX-License-Identifier:` plus the rest of its line, and has a null category if the expression is
    malformed. Both include the zero-based index of their first word. `labels` lists the sorted licence families
    from both, `category` is the most restrictive of their `CATEGORIES`, and `score` is the confidence that the
    text declares licence terms: 1 with a valid tag; otherwise each word of a notice halves the uncertainty.

    A text with no notices or tags, including a null or empty one, has no labels, a null category and score 0.
    Every input row produces an output row, including duplicates and rows with a null id. No shuffle is needed.
    """
    return map_texts(docs, LicenseScanner, _OUTPUT_SCHEMA)
