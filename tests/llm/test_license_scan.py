"""Tests for license detection. The notices in this module are synthetic, based on the actual license texts."""

import textwrap
from collections import Counter

import pytest

from gatelag.llm import queries
from gatelag.llm.license_scan import (
    Match,
    LicenseMatcher,
    find_candidate_blocks,
    find_licenses,
    summarise_licenses,
    wording,
)
from gatelag.llm.license_templates import standard_templates
from tests.llm.support import (
    make_df,
    prose,
    stored,
    count_rows_by,
    with_conflicting_columns,
)

TEMPLATES = standard_templates()
MIT = next(
    template.wording
    for template in TEMPLATES
    if template.wording.startswith("Permission is hereby")
)


def matches(text: str, matcher: LicenseMatcher | None = None) -> list[Match]:
    matcher = matcher or LicenseMatcher(TEMPLATES)
    blocks = (
        " ".join(wording(text[start:end])) for start, end in find_candidate_blocks(text)
    )
    return [match for block in blocks for match in matcher.matches(block)]


def test_every_template_matches_standalone_and_as_embedded_comment():
    matcher = LicenseMatcher(TEMPLATES)
    for template in TEMPLATES:
        notice = " ".join(template.wording.split())
        comment = textwrap.fill(
            notice.upper(), 60, initial_indent=" * ", subsequent_indent=" * "
        )
        for text in (notice, f"{prose(150, 1)}\n{comment}\n{prose(150, 2)}"):
            assert [
                (match.license, match.differences) for match in matches(text, matcher)
            ] == [(template.license, [])]


@pytest.mark.parametrize(
    "text, licenses",
    [
        (
            "Available under the terms of the GNU Lesser General Public Licence v2.1.",
            {"LGPL-2.1"},
        ),
        (
            "Licensed under CC BY-NC-SA 4.0. Code is under the MIT License.",
            {"CC-BY-NC-SA-4.0", "MIT"},
        ),
        (
            f"Copyright 2020 A. Person. All rights reserved.\n\n{MIT}",
            {"LicenseRef-All-Rights-Reserved", "MIT"},
        ),
        ("Licensed under the GNU General Public License, version 7.", set()),
        ("This is not released under the MIT License.", set()),
        (MIT.replace("is hereby granted", "is not granted"), set()),
        ("She lost her driving license under the bridge, without permission.", set()),
    ],
    ids=range(7),
)
def test_matching_respects_license_name_version_and_negation(text, licenses):
    assert {match.license for match in matches(text)} == licenses


def test_match_reports_minor_wording_differences():
    (match,) = matches(MIT.replace("any person", "any company").replace(" merge,", ""))
    assert (match.license, match.differences) == (
        "MIT",
        ["person -> company", "merge ->"],
    )


def test_corpus_licenses_match_substring_search(spark, medium_dir):
    notices = {
        "Apache-2.0": "under the apache license, version 2.0",
        "CC-BY-NC-4.0": "under cc by-nc 4.0",
        "GPL-3.0": "under the gnu general public license, version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "under the mit license",
    }
    expected = Counter(
        (
            doc_id,
            ",".join(
                spdx_id
                for spdx_id, notice in notices.items()
                if notice in " ".join(text.lower().split())
            ),
        )
        for doc_id, text in stored(medium_dir, "documents", "doc_id", "text")
    )
    assert (
        count_rows_by(
            queries.document_licenses(spark, medium_dir), "doc_id", "licenses"
        )
        == expected
    )


def test_edge_case_rows(spark):
    long_text = f"{prose(200_000, 'long')}. "
    mixed_notice = "Under the MIT License. All rights reserved. "
    rows = [
        (1, None),
        (2, ""),
        (None, MIT),
        (3, mixed_notice * 2000),
        (4, long_text + MIT),
        (1, None),
    ]
    docs = with_conflicting_columns(make_df(spark, rows))
    assert count_rows_by(find_licenses(docs), "doc_id", "start", "category") == Counter(
        [
            (None, 0, "permissive"),
            (3, 0, "permissive"),
            (3, 0, "proprietary"),
            (4, len(long_text), "permissive"),
        ]
    )
    assert count_rows_by(summarise_licenses(docs), "doc_id", "category") == Counter(
        [
            (1, None),
            (1, None),
            (2, None),
            (None, None),
            (3, "proprietary"),
            (4, "permissive"),
        ]
    )


def test_empty_input(spark):
    assert summarise_licenses(make_df(spark, [])).collect() == []
