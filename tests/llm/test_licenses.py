"""Tests for license detection against a Python regex reference that resolves overlapping matches pairwise."""

from __future__ import annotations

import random
import re

import pytest

from adoptgauge.errors import InvalidSettingError
from adoptgauge.llm import queries, queries_sql
from adoptgauge.llm.license_rules import RULES, Priority, parse_rules
from adoptgauge.llm.licenses import scan_licenses
from tests.compare import assert_matches_sql
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_by_id,
    plain_words,
    get_query_plan,
    generate_words,
    with_extra_columns,
)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": [
        "apache-2.0",
        "llvm-exception",
    ],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "Dual: GPLv2 or BSD-3-Clause": ["bsd-3-clause", "gpl-2.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "https://creativecommons.org/licenses/by-nc-sa/3.0/": ["cc-by-nc-sa-3.0"],
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    "(c) 2031 A. Author. All rights reserved.": ["proprietary"],
    "All rights reserved.\n// Use of this source code is governed by a BSD-style license": [
        "bsd"
    ],
    "All Rights Reserved.\n#\n# Licensed under the Apache License, Version 2.0": [
        "apache-2.0"
    ],
    "All rights reserved. Licensed under the MIT License. Photos: all rights reserved.": [
        "mit",
        "proprietary",
    ],
    "Published under the Frobnicator Licence": ["unknown"],
    " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted": [
        "bsd"
    ],
    "Tous droits réservés.": ["proprietary"],
    "Distributed under the Frobnicator License": ["unknown"],
    "Er kam mit dem Hund, to submit licenses for an Apache helicopter.": [],
}


def brute_force(text, rules=RULES):
    normalized = f" {' '.join(plain_words(text))} "
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule.priority,
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]

    def suppresses(a, b):
        contains = a[0] <= b[0] and a[1] >= b[1] and (a[:2] != b[:2] or a[3] < b[3])
        return (a[2] > b[2] and a[0] < b[1] and b[0] < a[1]) or (
            a[2] == b[2] and contains
        )

    return sorted(
        (*m[:2], rules[m[3]].label, any(suppresses(other, m) for other in matches))
        for m in matches
    )


def detections(row):
    return sorted((d.start, d.end, d.label, d.suppressed) for d in row.detections)


def test_resolves_notice_to_most_specific_license(spark):
    scanned = collect_sorted_by_id(scan_licenses(make_documents_df(spark, NOTICES)))
    assert {row.text: row.licenses for row in scanned} == NOTICES
    assert [row.score for row in scanned[-4:]] == [1.0, 0.7, 0.3, 0.0]


def test_keyword_prefilter_drops_no_matches(spark):
    texts = [
        " ".join(random.Random(seed).choices(list(NOTICES), k=seed))
        for seed in range(12)
    ] + EDGE_CASE_TEXTS
    assert list(
        map(
            detections,
            collect_sorted_by_id(scan_licenses(make_documents_df(spark, texts))),
        )
    ) == list(map(brute_force, texts))


def test_resolves_overlaps_by_priority_containment_and_rule_order(spark):
    rule_specs = (
        "p AO bo\nq AO bo\nr BO co ao",
        "s CO ao\nt CO ao bo bo",
        "u BO bo co",
        "v AO ao ao",
    )
    rules = [
        rule
        for priority, spec in zip(Priority, rule_specs, strict=True)
        for rule in parse_rules(priority, spec)
    ]
    texts = [" ".join(generate_words(seed, 80, vocabulary=3)) for seed in range(20)]
    scanned = collect_sorted_by_id(
        scan_licenses(make_documents_df(spark, texts), rules)
    )
    assert list(map(detections, scanned)) == [
        brute_force(text, rules) for text in texts
    ]


def test_keywords_are_whole_words_required_by_rule_pattern():
    assert len(RULES) > 300
    for rule in RULES:
        required_pattern = rule.pattern
        while "(" in required_pattern:
            required_pattern = re.sub(
                r"\([^()]*\)(\?|\{[\d,]*\}\??)?", "", required_pattern
            )
        assert (
            "|" not in required_pattern
            and rule.keywords
            and set(rule.keywords) <= set(required_pattern.split())
        ), rule


def test_handles_long_texts_edge_case_ids_column_collisions_and_empty_input(spark):
    long_text = " ".join(generate_words(1, 100_000)) + " MIT license" * 3_000
    docs = with_extra_columns(
        make_documents_df(spark, [long_text, "gpl", "gpl"], [None, 1, 1]),
        "detections",
        "score",
        "words",
    )
    scanned = collect_sorted_by_id(scan_licenses(docs))
    assert [(row.n_words, len(row.detections), row.words) for row in scanned] == [
        (106_000, 3_000, "words"),
        (1, 1, "words"),
        (1, 1, "words"),
    ]
    assert scanned[0].detections[-1].start == 105_998
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_rejects_rule_without_keyword(spark):
    with pytest.raises(InvalidSettingError):
        scan_licenses(
            make_documents_df(spark, []), parse_rules(Priority.HINT, "any some words")
        )


def test_report_matches_reference_sql_without_python_udfs_or_shuffle(
    spark, sample, capsys
):
    report = queries.license_findings(spark, sample)
    assert not re.search("Exchange|Python|Arrow|Pandas", get_query_plan(report, capsys))
    assert_matches_sql(
        report.drop("labels", "score", "resolved_labels"),
        sample,
        queries_sql.BASE_LICENSE_POSITIONS,
    )
    assert {"gpl,gpl-3.0", "mit", "cc-by-nc-4.0"} <= {
        row.labels for row in report.select("labels").collect()
    }
