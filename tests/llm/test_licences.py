"""Test licence detection on notices not seen in training. All documents are synthetic."""

from __future__ import annotations

import math

import pytest

from storelens.llm.licences import (
    UNKNOWN,
    LicenceModel,
    calibrate_model,
    fit_licence_model,
    scan_licences,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_rows, table

NOTICES = {
    "This library is distributed under the MIT licence.": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining a\n"
    "copy of this software and its documentation files, to deal in it freely.": "MIT",
    'Use is subject to the Apache License, Version 2.0 (the "License").': "Apache",
    "Our code is governed by a BSD-style license.": "BSD",
    "Covered by version 3 of the GNU GENERAL PUBLIC LICENSE.": "GPL",
    "See the GNU Lesser General Public License for more details.": "LGPL",
    "Hosted copies fall under the GNU Affero General Public License.": "AGPL",
    "Subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "Photo: CC BY 4.0": "CC-BY",
    "Shared under CC BY-SA 3.0.": "CC-BY-SA",
    "Licensed under CC BY-NC 2.5.": "CC-BY-NC",
    "© 2031 Nobody Ltd. All Rights Reserved.": "all-rights-reserved",
    "Licensed under the Wobble Research License.": UNKNOWN,
    "He lost his fishing license in public.": UNKNOWN,
    "An Apache helicopter flew over MIT.": UNKNOWN,
    "We reserved all the tables.": UNKNOWN,
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *map(prose, range(50)),
        *["Released under the MIT License."] * 50,
        None,
        "",
    ]
    return fit_licence_model(make_documents(texts))


def test_classifies_unseen_notices_and_rejects_hard_negatives(model):
    docs = make_documents(
        f"{prose(seed)}\n\n{text}\n\n{prose(seed)}" for seed, text in enumerate(NOTICES)
    )
    assert_rows(
        scan_licences(docs, model), "doc_id licence", enumerate(NOTICES.values())
    )


def test_scans_every_paragraph_of_long_document(model):
    text = f"All rights reserved.\n{prose(1, 30_000)}.\nReleased under the MIT License."
    (row,) = scan_licences(make_documents([text]), model).collect()
    assert row.licences == ["MIT", "all-rights-reserved"]
    assert [(finding.paragraph, finding.likeness) for finding in row.findings] == [
        (0, 1),
        (2, 1),
    ]
    assert (
        row.licence == max(row.findings, key=lambda finding: finding.probability).family
    )


def test_prediction_without_template_match_is_reported_but_not_assigned(model):
    docs = make_documents(["Redistribution and use in source and binary forms"])
    (row,) = scan_licences(docs, model).collect()
    assert row.licence == UNKNOWN and row.licences == []
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("BSD", False)
    ]


def test_calibration_corrects_overconfident_model():
    overconfident = LicenceModel(
        [UNKNOWN, "MIT"], [0.0, 0.0], {"mit": [0.0, 5.0]}, [[], [["mit"]]]
    )
    examples = [(1, ["mit"])] * 9 + [(0, ["mit"]), (0, []), (1, [])]
    calibrated = calibrate_model(
        overconfident, table("label int, ngrams array<string>", rows=examples)
    )
    log_odds = (
        calibrated.weights["mit"][1]
        + calibrated.intercepts[1]
        - calibrated.intercepts[0]
    )
    assert 1 / (1 + math.exp(-log_odds)) == pytest.approx(0.9, abs=0.03)


def test_scan_handles_edge_cases_and_empty_input():
    model = fit_licence_model(make_documents([]))
    rows = scan_licences(make_edge_case_documents("licence", "logits"), model).collect()
    assert [(row.licence, row.findings) for row in rows] == [(UNKNOWN, [])] * len(
        EDGE_CASE_ROWS
    )
    assert_conflicting_columns_preserved(rows)
    assert scan_licences(make_documents([]), model).isEmpty()
