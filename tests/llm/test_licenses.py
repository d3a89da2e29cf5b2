from __future__ import annotations

import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_prose,
    uses_python_udf,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.license_texts import HARD_NEGATIVES, TEMPLATES
from tillhouse.llm.licenses import UNKNOWN, fit_license_model, scan_licenses
from tillhouse.operators.frames import create_local_df

# Synthetic examples that are not in the classifier's training data.
HELD_OUT = {
    "This project is published under the MIT licence, see the file.": "MIT",
    "PERMISSION is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated\n"
    "documentation files, to deal in the Software": "MIT",
    "The code is provided under the Apache License, Version 2.0.": "Apache",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "Our tool comes under the GNU General Public License, version 2 or later.": "GPL",
    "The library is offered under the GNU Lesser General Public License.": "LGPL",
    "The server falls under the GNU Affero General Public License v3.": "AGPL",
    "Everything here is shipped under the BSD 3-Clause License.": "BSD",
    "Files are covered under the Mozilla Public License 2.0 only.": "MPL",
    "Photos are shared under CC BY 4.0 by their makers.": "CC-BY",
    "Text is offered under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "The data set is published under CC BY-NC 4.0 terms.": "CC-BY-NC",
    "Copyright 2031 Made Up Ltd. All rights reserved.": "proprietary",
    "I hereby say this work is dedicated to the public domain for good.": "public-domain",
    "He finished at MIT before he got a fishing license.": UNKNOWN,
    "An Apache helicopter flew over the general store.": UNKNOWN,
    "Released under the Made Up Community License.": UNKNOWN,
    "Human rights are not reserved for the few.": UNKNOWN,
    "Version 2.0 was released under great secrecy.": UNKNOWN,
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "All rights reserved.",
        *[generate_prose(rng, 80) for _ in range(200)],
    ]
    return fit_license_model(documents(spark, texts))


def test_classifies_held_out_examples_embedded_in_prose(spark, model):
    assert not set(HELD_OUT) & {
        *HARD_NEGATIVES,
        *[template.text for template in TEMPLATES],
    }
    rng = random.Random(2)
    texts = [
        f"{generate_prose(rng, 90)}\n{example}\n\n{generate_prose(rng, 90)}"
        for example in HELD_OUT
    ]
    scanned_df = scan_licenses(documents(spark, texts).repartition(1), model)
    assert (
        dict(
            zip(
                HELD_OUT,
                [
                    family
                    for _, family in collect_sorted_rows(
                        scanned_df, "doc_id", "license_family"
                    )
                ],
            )
        )
        == HELD_OUT
    )
    assert not uses_python_udf(scanned_df) and "Join" not in get_physical_plan(
        scanned_df
    )


def test_every_template_matches_its_own_license(spark, model):
    scanned_df = scan_licenses(
        documents(spark, [template.text for template in TEMPLATES]), model
    )
    expected = [
        (doc_id, template.family, template.license)
        for doc_id, template in enumerate(TEMPLATES)
    ]
    assert (
        collect_sorted_rows(scanned_df, "doc_id", "license_family", "license")
        == expected
    )


def test_model_is_sparse_and_defaults_to_unknown(model):
    weights = [weight for row in model.weights.values() for weight in row]
    assert min(weights) == 0 and weights.count(0) > 0.8 * len(weights)
    assert max(model.biases) < 0 and 0.5 <= model.threshold < 1


def test_finds_all_license_statements_in_long_text(spark, model):
    text = f"Released under the MIT License.\r\n{'filler ' * 200_000}.\nLicensed under CC BY-NC 4.0."
    (findings,) = (
        scan_licenses(documents(spark, [text]), model)
        .select("license_findings")
        .first()
    )
    assert [
        (finding.paragraph, finding.license, finding.confirmed) for finding in findings
    ] == [
        (0, "MIT", True),
        (2, "CC-BY-NC-4.0", True),
    ]
    unconfirmed = scan_licenses(
        documents(spark, ["It is under the MIT license"]), model, min_similarity=1
    ).first()
    assert (
        unconfirmed.license,
        [finding.confirmed for finding in unconfirmed.license_findings],
    ) == (UNKNOWN, [False])


def test_handles_edge_case_rows_and_empty_corpus(spark):
    rows = [(None, text, "mine", 1) for text in EDGE_CASE_TEXTS * 2]
    docs = create_local_df(
        spark, rows, "doc_id long, text string, findings string, license int"
    )
    empty_corpus_model = fit_license_model(docs.limit(0))
    scanned_df = scan_licenses(docs, empty_corpus_model)
    assert collect_sorted_rows(
        scanned_df, "findings", "license", "license_findings"
    ) == [("mine", UNKNOWN, [])] * len(rows)
    assert scan_licenses(docs.limit(0), empty_corpus_model).isEmpty()
