import numpy as np
import pytest

from tenderlens.llm import licences, queries
from tests.llm.corpora import (
    edge_case_rows,
    generate_text,
    uses_python_udf,
    read_table_rows,
    table,
)

# Synthetic examples that do not appear in the templates or the training data.
HELD_OUT_CASES = {
    "This library is distributed under the MIT licence, see COPYING.": "MIT",
    "Code in this folder is released under the Apache License 2.0.": "Apache",
    "# it under the terms of the GNU General Public\n# License version 2": "GPL",
    "Our fork is licensed under the GNU Lesser General Public License 2.1": "LGPL",
    "The server is released under the GNU Affero General Public License.": "AGPL",
    "// SPDX-License-Identifier: BSD-2-Clause": "BSD",
    "Photos are licensed under CC BY-SA 3.0 unless noted.": "CC-BY-SA",
    "Maps released under CC BY 2.5": "CC-BY",
    "LICENSED | UNDER | CC | BY-NC | 4.0.": "CC-BY-NC",
    "(c) 1999 Quillon Ltd. All Rights Reserved": "proprietary",
    "The tables are released under CC0.": "public-domain",
    "He lost his driving license last winter.": "unknown",
    "The general gave a public speech about rights.": "unknown",
    "Wir gehen mit dir und mit ihm.": "unknown",
    "A table was reserved for all of us.": "unknown",
    "Licensed under the Quillon Fair Use License.": "unknown",
    "Apache helicopters were released from the base.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return licences.train_model(licences.generate_example_paragraphs(spark))


def test_classifies_held_out_examples(spark, model):
    result_df = licences.scan_documents(
        table(spark, list(enumerate(HELD_OUT_CASES))), model
    )
    assert [row.licence for row in result_df.orderBy("doc_id").collect()] == list(
        HELD_OUT_CASES.values()
    )
    assert not uses_python_udf(result_df)


def test_probabilities_are_calibrated_on_unseen_variants(spark, model):
    unseen_rows = (
        licences.generate_example_paragraphs(spark, variants=16)
        .subtract(licences.generate_example_paragraphs(spark))
        .collect()
    )
    docs_df = table(spark, [(i, row.text) for i, row in enumerate(unseen_rows)])
    predictions = licences.classify_paragraphs(
        docs_df, model, min_probability=0
    ).collect()
    accuracy = np.mean(
        [row.family == unseen_rows[row.doc_id].family for row in predictions]
    )
    assert accuracy > 0.9
    assert np.mean([row.probability for row in predictions]) == pytest.approx(
        accuracy, abs=0.03
    )


def test_finds_licence_paragraphs_in_long_and_edge_case_documents(spark, model):
    long_text = f"{generate_text(1, 100_000)}.\nReleased under the MIT License.\n\n\n{generate_text(2, 500)} All rights reserved."
    rows = edge_case_rows() + [
        (1, long_text),
        (1, long_text),
        (None, "Licensed under CC BY-ND 4.0"),
    ]
    results = licences.scan_documents(table(spark, rows), model).collect()
    assert len(results) == len(rows)
    notices = [
        (row.doc_id, [(f.paragraph, f.family) for f in row.findings])
        for row in results
        if row.families
    ]
    assert sorted(notices, key=repr) == [
        *[(1, [(1, "MIT"), (2, "proprietary")])] * 2,
        (None, [(0, "CC-BY-ND")]),
    ]


def test_prediction_without_similar_template_is_unconfirmed(spark, model):
    templates = {"MIT": ["Permission is hereby granted, free of charge"]}
    docs_df = table(spark, [(1, "Released under the MIT License.")])
    row = licences.scan_documents(docs_df, model, templates=templates).first()
    assert (row.licence, row.findings[0].family, row.findings[0].confirmed) == (
        "unknown",
        "MIT",
        False,
    )


def test_document_licences_query_finds_all_notices_and_ignores_plain_prose(
    spark, tables
):
    family_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache",
        "GNU General": "GPL",
        "CC BY-NC": "CC-BY-NC",
    }
    family_by_phrase["All rights reserved"] = "proprietary"
    families_by_doc = {
        row.doc_id: set(row.families)
        for row in queries.document_licences(spark, tables).collect()
    }
    for doc_id, text, _ in read_table_rows(tables):
        assert families_by_doc[doc_id] >= {
            family for phrase, family in family_by_phrase.items() if phrase in text
        }
        assert (
            not families_by_doc[doc_id]
            or "licens" in text.lower()
            or "reserved" in text.lower()
        )
    assert set().union(*families_by_doc.values()) == set(family_by_phrase.values())


def test_scan_accepts_and_training_rejects_empty_input(spark, model):
    assert licences.scan_documents(table(spark, []), model).isEmpty()
    with pytest.raises(ValueError, match="at least one family"):
        licences.train_model(spark.createDataFrame([], "family string, text string"))
