"""Tests for license detection, checking the filtered join against brute-force template matching."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from tallyworks.llm.licenses import scan_licenses
from tests.llm.support import make_documents_df, make_edge_case_rows
from tests.support.checks import assert_same_rows, lookup, rows


@pytest.mark.parametrize("tenths", [5, 8, 10])
def test_filtered_join_matches_brute_force(spark, tenths):
    rng = random.Random(tenths)
    vocabulary = [f"w{n}" for n in range(6)]
    templates = {f"t{n}": rng.choices(vocabulary, k=2 + n) for n in range(12)}

    def generate_block() -> list[str]:
        block = [*rng.choice(list(templates.values())), *rng.choices(vocabulary, k=9)]
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(block))
            block[pos:pos] = rng.choices([*vocabulary, "other"], k=rng.choice([1, 20]))
        return block

    def compute_containment(template: list[str], block: list[str]) -> float:
        template_bigrams = set(pairwise(template))
        block_bigrams = list(pairwise(block))
        window_size = 2 * len(template) - 2
        return max(
            len(template_bigrams & {*block_bigrams[start:][:window_size]})
            for start in range(len(block_bigrams))
        ) / len(template_bigrams)

    doc_blocks = [[generate_block() for _ in range(4)] for _ in range(40)]
    docs_df = make_documents_df(
        spark, enumerate(".\n".join(map(" ".join, blocks)) for blocks in doc_blocks)
    )
    template_texts = [
        (label, " ".join(template)) for label, template in templates.items()
    ]
    matches_df = scan_licenses(docs_df, template_texts, (), tenths / 10).selectExpr(
        "doc_id", "inline(matches)"
    )
    expected = [
        (doc_id, block_index, label, containment)
        for doc_id, blocks in enumerate(doc_blocks)
        for block_index, block in enumerate(blocks)
        for label, template in templates.items()
        if (containment := compute_containment(template, block)) >= tenths / 10
    ]
    assert expected
    assert_same_rows(matches_df.collect(), expected)


def test_labels_license_notices(spark):
    wrapped_mit_notice = (
        "# Permission is hereby granted, free of charge, to any person\n"
        "# obtaining a copy of this software and associated files\n"
        '# (the "Software"), to deal in the Software without restriction'
    )
    edited_gpl_notice = (
        " * Tally is free software; you may redistribute it and/or modify it under the terms of\n"
        " * the GNU General Public License as published by the Free Software Foundation; either\n"
        " * version 2 of the License, or (at your option) any later version."
    )
    expected_labels = {
        wrapped_mit_notice: ["mit"],
        "This work is licensed under the GNU General Public License, version 3.": [
            "gpl-3"
        ],
        "See the GNU Lesser General Public License, version 3.": ["lgpl-3"],
        "Licensed under CC BY-NC 4.0.\nAll rights reserved.": [
            "all-rights-reserved",
            "cc-by-nc",
        ],
        "All seats are reserved for members with voting rights.": [],
        "All rights were sold long ago, with some rights reserved.": [],
        "// SPDX-License-Identifier: GPL-2.0\nint x = 3;": ["gpl-2"],
        "# SPDX-License-Identifier: MPL-2.0": ["mpl-2"],
        "/* SPDX-License-Identifier: LGPL-2.1-or-later */": ["lgpl-2.1"],
        "nd. Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        edited_gpl_notice: ["gpl-2"],
        "Released under the BSD license.": [],
        "That is all.\nRights were sold.\n\nSeats are reserved.": [],
    }
    actual = lookup(
        scan_licenses(make_documents_df(spark, enumerate(expected_labels))),
        "doc_id",
        "labels",
    )
    assert actual == dict(enumerate(expected_labels.values()))


def test_reports_phrase_word_offsets_and_handles_edge_cases(spark):
    text = "pad " * 50_000 + "UNDER the\n\nmit_license; cc-by-nc, é cc by ncé CC BY NC"
    actual = rows(
        scan_licenses(make_documents_df(spark, [(0, text), *make_edge_case_rows(1)]))
    )
    _, n_words, phrase_matches, _, labels, score = actual.pop(2)
    assert phrase_matches == [
        (50_000, "mit"),
        (50_004, "cc-by-nc"),
        (50_011, "cc-by-nc"),
    ]
    assert (n_words, labels, score) == (50_014, ["cc-by-nc", "mit"], 1)
    assert [row[1] for row in actual] == [0, 2, 0, 4, 0, 0, 1, 2, 2, 6, 3, 2]
    assert all(row[2:] == ([], [], [], 0) for row in actual)
