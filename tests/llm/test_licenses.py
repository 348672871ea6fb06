import random
from collections import Counter

import pytest

from lagline.llm.license_expressions import CATEGORIES, evaluate_license_expression
from lagline.llm.licenses import BASE_PHRASES, scan_licenses
from lagline.llm.queries import license_findings
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    edge_case_rows,
    split_words,
)


@pytest.mark.parametrize(
    ("line", "category", "labels"),
    [
        ("MIT", "permissive", "mit"),
        (" GPL-2.0+ or mit */", "permissive", "gpl mit"),
        ("MIT OR GPL-3.0-only AND CC-BY-NC-4.0", "permissive", "cc-by-nc gpl mit"),
        ("(MIT OR GPL-3.0-only) AND CC-BY-NC-4.0", "restricted", "cc-by-nc gpl mit"),
        (
            "MIT AND GPL-2.0-only WITH Classpath-exception-2.0-->",
            "weak-copyleft",
            "gpl mit",
        ),
        (
            "Apache-2.0 WITH LLVM-exception AND AGPL-3.0 WITH x-exception",
            "weak-copyleft",
            "agpl apache",
        ),
        ("BSD-3-Clause AND LicenseRef-Own) and more prose", "unknown", "bsd other"),
        ("(" * 5000 + "0BSD" + ")" * 5000, "public-domain", "0bsd"),
    ],
    ids=lambda value: value[:30],
)
def test_evaluates_valid_expressions(line, category, labels):
    assert evaluate_license_expression(line) == (
        CATEGORIES.index(category),
        frozenset(labels.split()),
    )


@pytest.mark.parametrize(
    "line",
    [
        "",
        "MIT OR",
        "AND MIT",
        "(MIT",
        "()",
        "(MIT) WITH x",
        "MIT WITH (x)",
        "a WITH b WITH c",
    ],
)
def test_malformed_expressions_return_none(line):
    assert evaluate_license_expression(line) is None


def test_notices_and_spdx_tags_determine_category_and_score(spark):
    texts = [
        "GNU Lesser General\nPublic LICENSE",
        "// SPDX-License-Identifier: MIT OR GPL-2.0\nand CC0-1.0 parts",
        "SPDX-License-Identifier: (MIT",
        "Tous droits réservés. Released under the MIT License.",
        "an spdx license identifier is a tag; submit license",
    ]
    results = sorted(
        scan_licenses(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert [(row.labels, row.category, row.score) for row in results] == [
        (["gpl", "lgpl"], "weak-copyleft", 1 - 2**-4),
        (["cc0", "gpl", "mit"], "permissive", 1),
        ([], None, 0),
        (["mit", "reserved"], "reserved", 1 - 2**-5),
        ([], None, 0),
    ]
    assert [row.tags for row in results[1:3]] == [
        [(0, "MIT OR GPL-2.0", "permissive")],
        [(0, "(MIT", None)],
    ]
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_summary_matches_reference_search(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        "CC",
        "by",
        "cc-by",
        "byé",
        "all rights",
        "Reserved.",
        "general\npublic",
        "license",
        "nc",
        "é",
    ]
    rows = edge_case_rows() + [
        (n, " ".join(rng.choices(fragments, k=n % 20))) for n in range(300)
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        label_by_pos = {
            pos: label
            for phrase, label in BASE_PHRASES.items()
            for pos in range(len(words))
            if words[pos : pos + len(phrase.split())] == phrase.split()
        }
        match_bounds = min(label_by_pos, default=None), max(label_by_pos, default=None)
        expected[
            doc_id,
            len(words),
            len(label_by_pos),
            *match_bounds,
            ",".join(sorted(set(label_by_pos.values()))),
        ] += 1
    columns = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert (
        collect_multiset(license_findings(spark, str(tmp_path)), *columns) == expected
    )
