"""Tests for license detection. The notices and copyright holders surrounding the templates are fictional."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from roadpulse.llm.jobs import license_findings
from roadpulse.llm.license_templates import LICENSE_TEMPLATES
from roadpulse.llm.licenses import LicenseScanner, read_templates, with_licenses
from tests.llm.corpora import documents, make_edge_case_rows, sort_rows, prose


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner()


def test_each_template_in_prose_matches_only_its_own_license(scanner):
    for name, license_text in LICENSE_TEMPLATES:
        prefix = f"{prose(1, 40)}.\n"
        assert scanner.scan(f"{prefix}{license_text}\n{prose(2, 40)}") == [
            (name, 1, len(prefix), len(prefix + license_text))
        ]


def test_matching_tolerates_formatting_case_spelling_and_minor_edits(scanner):
    modified_text = (
        LICENSE_TEMPLATES[0][1]
        .replace("THE AUTHORS", "EXAMPLE LTD")
        .replace("license", "licence")
    )
    words = modified_text.swapcase().split()
    comment_block = "\n".join(
        "# " + "  ".join(words[start : start + 7]) for start in range(0, len(words), 7)
    )
    (match,) = scanner.scan(f"# Copyright 2020 Example Ltd\n{comment_block}\nimport os")
    assert match.license == "MIT"
    assert 0.95 < match.dice < 1


@pytest.mark.parametrize(
    ("before", "notice", "after", "name"),
    [
        ("This project is ", "licensed under the MIT License.", "", "MIT"),
        (
            "Copyright 2020 Acme Inc, ",
            "all rights reserved.",
            "",
            "LicenseRef-All-Rights-Reserved",
        ),
        (
            "Große ½ non-commercial ﬁles,",
            "released under CC BY-NC 4.0",
            " by their owners",
            "CC-BY-NC-4.0",
        ),
    ],
)
def test_detects_notice_inside_longer_sentence(scanner, before, notice, after, name):
    assert scanner.scan(before + notice + after) == [
        (name, 1, len(before), len(before + notice))
    ]


def test_detects_each_template_without_sentence_boundaries(scanner):
    for name, license_text in LICENSE_TEMPLATES:
        matches = scanner.scan(
            f"as we all know {' '.join(license_text.split()).rstrip('.')} and so on and so forth"
        )
        assert [(match.license, match.dice) for match in matches] == [(name, 1)]


def test_modified_license_takes_precedence_over_embedded_notice(spark):
    license_text = f"{prose(1, 100)} with all rights reserved by OWNER {prose(2, 100)}"
    scanner = LicenseScanner([*LICENSE_TEMPLATES, ("Long-1.0", license_text)])
    row = with_licenses(
        documents(spark, [(1, license_text.replace("OWNER", "Acme Inc"))]), scanner
    ).first()
    assert row.license == "Long-1.0"
    assert [match.license for match in row.matches] == [
        "Long-1.0",
        "LicenseRef-All-Rights-Reserved",
    ]


def test_notice_does_not_partially_match_another_license_version(scanner):
    for name in "CC BY 3.0", "CC BY-NC-SA 2.5", "the Apache License, Version 1.1":
        assert scanner.scan(f"This work is licensed under {name}.") == []


def test_ignores_text_that_only_mentions_a_license(scanner):
    assert (
        scanner.scan(
            "The MIT License is short. It was released under the school's name; all rights matter."
        )
        == []
    )


def test_length_bounds_never_prune_best_match():
    rng = random.Random(0)
    for _ in range(300):
        templates = [rng.choices("abc", k=rng.randint(2, 14)) for _ in range(4)]
        lines = [rng.choices("abcd", k=rng.randint(1, 6)) for _ in range(6)]
        words = sum(lines, [])
        spans = [
            words[start:end] for start, end in combinations(range(len(words) + 1), 2)
        ]
        best_dice = max(
            2
            * (Counter(pairwise(span)) & Counter(pairwise(template))).total()
            / (len(span) + len(template) - 2)
            for span in spans
            for template in templates
        )
        matches = LicenseScanner(
            [("x", " ".join(template)) for template in templates], 0.6
        ).scan("\n".join(map(" ".join, lines)))
        assert max((match.dice for match in matches), default=None) == (
            best_dice if best_dice >= 0.6 else None
        )


def test_ties_break_by_name_and_empty_template_matches_nothing():
    assert (
        LicenseScanner([("b", "free for all"), ("a", "Free for all!")])
        .scan("free for all")[0]
        .license
        == "a"
    )
    assert LicenseScanner([("a", "")]).scan("free for all") == []


def test_long_templates_from_directory_match_full_text_and_correct_version(
    spark, tmp_path
):
    clauses = [f"{prose(seed, 10)}." for seed in range(600)]
    original = "\n".join(clauses[:560])
    revised = "\n".join(clauses[:520] + clauses[560:])
    template_dir = tmp_path / "licences"
    template_dir.mkdir()
    (template_dir / "Long-1.0.txt").write_text(original)
    (template_dir / "Long-1.1").write_text(revised)
    prefix = f"{prose(1000, 40)}.\n"
    rows = [
        (1, prefix + original),
        (2, revised),
        (3, "\n".join(clauses[:280])),
        (4, "Released under the MIT License."),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    findings_df = license_findings(spark, str(tmp_path), str(template_dir))
    assert {
        row.doc_id: list(map(tuple, row.matches)) for row in findings_df.collect()
    } == {
        1: [("Long-1.0", 1.0, len(prefix), len(prefix + original))],
        2: [("Long-1.1", 1.0, 0, len(revised))],
        3: [],
        4: [("MIT", 1.0, 0, 31)],
    }
    with pytest.raises(ValueError, match="allowed"):
        read_templates(spark, str(template_dir), max_bytes=len(original))


def test_with_licenses_adds_best_match_and_all_matches_per_row(spark):
    licensed_row = (600, "All rights reserved. Released under the MIT License.")
    findings_df = with_licenses(
        documents(
            spark,
            [*make_edge_case_rows(), licensed_row, licensed_row],
            "license",
            "matches",
        )
    )
    actual = [
        (row.doc_id, row.license, row.dice, list(map(tuple, row.matches)))
        for row in findings_df.collect()
    ]
    expected_matches = [
        ("LicenseRef-All-Rights-Reserved", 1.0, 0, 20),
        ("MIT", 1.0, 21, 52),
    ]
    unlicensed_rows = [(doc_id, None, None, []) for doc_id, _ in make_edge_case_rows()]
    assert sort_rows(actual) == sort_rows(
        unlicensed_rows + [(600, "MIT", 1.0, expected_matches)] * 2
    )
