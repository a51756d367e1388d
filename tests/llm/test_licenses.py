from pathlib import Path

import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    replace_random_words,
    random_text,
)
from tests.support import values
from tickfolio.llm import queries
from tickfolio.llm.license_templates import TEMPLATES
from tickfolio.llm.licenses import LicenseScanConfig, scan_licenses


def collect_licenses(documents, *args):
    return {
        n: [match.license for match in matches]
        for n, matches in scan_licenses(documents, *args).collect()
    }


def test_detects_and_distinguishes_every_template_at_any_offset(corpus):
    notices = [
        (name, text, offset)
        for name, texts in TEMPLATES.items()
        for text in texts
        for offset in (0, 7, 31, 62)
    ]
    rows = [
        (n, f"{random_text(n, offset)} {text.upper()} {random_text(n, 9)}")
        for n, (_, text, offset) in enumerate(notices)
    ]
    assert collect_licenses(corpus(rows)) == {
        n: [name] for n, (name, _, _) in enumerate(notices)
    }


def test_variant_is_not_misclassified_as_base_license(corpus):
    notices = {
        "LGPL-3.0": "The work is licensed under the GNU Lesser General Public License (version 3)",
        "CC-BY-NC-SA-4.0": "Photo: Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "CC-BY-NC-ND-4.0": "This page is licensed under CC BY-NC-ND 4.0",
        "GPL-2.0": "// SPDX-License-Identifier: GPL-2.0-only",
    }
    assert collect_licenses(corpus(list(enumerate(notices.values())))) == {
        n: [name] for n, name in enumerate(notices)
    }


def test_distinguishes_unnamed_bsd_licenses_by_third_clause(corpus):
    second_clause = "the following disclaimer in the documentation and/or\n * other materials provided with the distribution."
    third_clause = f"3. {TEMPLATES['BSD-3-Clause'][1]}"
    disclaimer = (
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'
    )
    rows = [
        (2, f"{second_clause}\n *\n * {disclaimer}"),
        (3, f"{second_clause}\n * {third_clause}\n *\n * {disclaimer}"),
    ]
    assert collect_licenses(corpus(rows)) == {2: ["BSD-2-Clause"], 3: ["BSD-3-Clause"]}


def test_distinguishes_full_license_texts_with_and_without_appendix(corpus):
    full_texts = [
        (path.stem, path.read_text("utf-8"))
        for path in Path(__file__).with_name("license_texts").glob("*.txt")
    ]
    texts = full_texts + [
        (name, text.split("END OF TERMS AND CONDITIONS")[0])
        for name, text in full_texts
    ]
    detected = collect_licenses(
        corpus([(n, text) for n, (_, text) in enumerate(texts)])
    )
    all_rights_reserved = ["LicenseRef-All-Rights-Reserved"]
    assert full_texts and {n: sorted(names) for n, names in detected.items()} == {
        n: sorted([name] + all_rights_reserved * ("All rights reserved" in text))
        for n, (name, text) in enumerate(texts)
    }


def test_detects_reworded_notices_and_ignores_unsupported_licenses(corpus):
    notices = {
        "Distributed under the MIT License.": ["MIT"],
        "You may use it under the terms of the MIT license": ["MIT"],
        "Available under the Apache 2.0 license": ["Apache-2.0"],
        "Released under the GNU GPL v3": ["GPL-3.0"],
        "Text is available under CC BY-SA 4.0": ["CC-BY-SA-4.0"],
        "Distributed under the terms of the Artistic License": [],
        "Distributed under the Apache License, Version 1.1": [],
        "Text is available under CC BY-SA 3.0": [],
    }
    assert collect_licenses(corpus(list(enumerate(notices)))) == dict(
        enumerate(notices.values())
    )


def test_retrieval_and_verification_match_brute_force_containment(corpus):
    def get_shingles(text):
        words = text.split()
        return set(zip(words, words[1:], words[2:]))

    # A synthetic notice with an increasing number of words replaced.
    notice = random_text(1, 62)
    rows = [
        (
            n,
            f"{random_text(n + 500, n)} {replace_random_words(notice, n, n % 8)} {random_text(n + 900, 40)}",
        )
        for n in range(150)
    ]
    containment_by_id = {
        n: len(get_shingles(text) & get_shingles(notice)) / 60 for n, text in rows
    }
    results = scan_licenses(corpus(rows), {"own": [notice]}).collect()
    expected = {
        n: containment
        for n, containment in containment_by_id.items()
        if containment >= 0.8
    }
    assert {n: matches[0].containment for n, matches in results if matches} == expected
    assert 0.8 in expected.values() and len(expected) < len(rows)


def test_reports_match_positions_and_ignores_scattered_words(corpus):
    scattered_text = f"Released under the {random_text(3, 99)} under the MIT {random_text(4, 99)} the MIT License"
    rows = [
        (
            1,
            f"{random_text(2, 40_000)} All rights reserved. Released under the MIT License.",
        ),
        (2, scattered_text),
    ]
    assert values(scan_licenses(corpus(rows))) == [
        (
            1,
            [
                ("LicenseRef-All-Rights-Reserved", 1.0, 40_000, 40_002),
                ("MIT", 1.0, 40_003, 40_007),
            ],
        ),
        (2, []),
    ]


def test_lsh_band_count_bounds_worst_case_false_negative_rate():
    worst_similarity = 8 / (32 + 10 - 8)
    bands = LicenseScanConfig().bands(stride=16, template_size=10)
    assert (
        (1 - worst_similarity**2) ** bands
        <= 1e-4
        < (1 - worst_similarity**2) ** (bands - 1)
    )


def test_edge_cases_empty_tables_and_invalid_templates(corpus, no_broadcasts):
    assert collect_licenses(corpus(EDGE_CASE_ROWS)) == dict.fromkeys(
        get_texts_by_id(EDGE_CASE_ROWS), []
    )
    assert collect_licenses(corpus([])) == {}
    with pytest.raises(ValueError):
        scan_licenses(corpus([]), {"short": ["two words"]})


def test_sample_data_licenses_match_substring_search(spark, sample_dir):
    expected = [
        (
            doc_id,
            ",".join(
                name
                for name in sorted(TEMPLATES)
                if any(notice in text for notice in TEMPLATES[name])
            ),
        )
        for doc_id, text in values(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    ]
    assert (
        values(queries.document_licenses(spark, sample_dir), "doc_id", "licenses")
        == expected
    )
