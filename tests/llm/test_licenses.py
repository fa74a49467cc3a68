"""Test license classifier accuracy on held-out wording. The inline notices and sentences are synthetic."""

import re

import pytest

from revtide.llm import licenses, queries
from revtide.llm.license_notices import LICENSE_NAMES, NOTICES, OTHER_LICENSE_NAMES
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    get_query_plan,
    generate_text,
    read_sample_documents,
)
from tests.support import column, collect_rows

HELD_OUT = {
    "Widget is released under the MIT license, see the README.": "MIT",
    "// SPDX-License-Identifier: MIT": "MIT",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated "
    'documentation\nfiles (the "Software"), to deal in the Software without\nrestriction, including without '
    "limitation the rights to use, copy": "MIT",
    '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file': "Apache",
    "Our code is available under the Apache License 2.0.": "Apache",
    "Gadget is distributed under the BSD 3-Clause License.": "BSD",
    "This file is subject to the terms of the Mozilla Public License, version 2.0.": "MPL",
    "Tool is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public "
    "License as published by\nthe Free Software Foundation; either version 2": "GPL",
    "Distributed under the GNU General Public License, version 3 or later.": "GPL",
    "The bindings are licensed under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    "Photo by A. Person, licensed under CC BY 2.0.": "CC-BY",
    "Content is licensed under a Creative Commons Attribution 4.0 International licence.": "CC-BY",
    "Contributions licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "These notes are licensed under a Creative Commons Attribution-NonCommercial 3.0 License.": "CC-BY-NC",
    "The essay is licensed under CC BY-ND 4.0.": "CC-BY-ND",
    "The data set is dedicated to the public domain.": "public-domain",
    "© 2024 Example Corp. ALL RIGHTS RESERVED": "proprietary",
    "My fishing license expired, so I reserved a table instead.": "unknown",
    "The general public was released from the lockdown.": "unknown",
    "MIT released a study on Apache history.": "unknown",
    "Licensed under the Example Vendor Agreement, version 7.": "unknown",
    "Released under the Eclipse Public License 1.0.": "unknown",
    "They argued about rights in the domain of creative work.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return licenses.train_license_model(licenses.build_notice_examples(spark))


def detect_licenses(spark, model, texts):
    return column(
        licenses.scan_licenses(documents(spark, enumerate(texts)), model),
        "license",
        "doc_id",
    )


def test_classifies_held_out_wording(spark, model):
    texts = [
        f"{generate_text(n, 80)}.\n{text}\n\n{generate_text(-n, 30)}"
        for n, text in enumerate(HELD_OUT)
    ]
    predictions = dict(zip(HELD_OUT, detect_licenses(spark, model, texts)))
    misclassified = {
        text: family for text, family in predictions.items() if family != HELD_OUT[text]
    }
    assert len(misclassified) <= 2 and set(misclassified.values()) <= {
        "unknown"
    }, misclassified
    assert model.held_out_accuracy > 0.95


def test_license_name_determines_family_in_unseen_sentences(spark, model):
    templates = [
        "Our toolkit ships under {}.",
        "Reuse is allowed according to {}.",
        "Terms for this picture: {}",
    ]
    labelled_names = [
        (name, family)
        for family, names in {**LICENSE_NAMES, "unknown": OTHER_LICENSE_NAMES}.items()
        for name in names
    ]
    texts, families = zip(
        *(
            (template.format(name), family)
            for template in templates
            for name, family in labelled_names
        )
    )
    findings_df = licenses.classify_paragraphs(
        documents(spark, enumerate(texts)), model
    )
    predictions = dict(findings_df.select("doc_id", "family").collect())
    misclassified = [
        text
        for n, text in enumerate(texts)
        if predictions.get(n, "unknown") != families[n]
    ]
    assert len(misclassified) <= 0.05 * len(texts), misclassified


def test_calibration_requires_held_out_wordings(spark):
    with pytest.raises(ValueError, match="too few wordings"):
        licenses.train_license_model(
            licenses.build_notice_examples(spark).where("wording IS NULL")
        )


def test_detects_all_standard_notices(spark, model):
    family_by_notice = {
        text: family for family, texts in NOTICES.items() for text in texts
    }
    assert (
        dict(zip(family_by_notice, detect_licenses(spark, model, family_by_notice)))
        == family_by_notice
    )


def test_detects_licenses_in_sample_documents(spark, data_dir):
    marker_by_family = {
        "MIT": "Released under the MIT License",
        "Apache": "Licensed under the Apache License",
        "GPL": "licensed under the GNU General Public License",
        "CC-BY-NC": "Licensed under CC BY-NC",
        "proprietary": "All rights reserved",
    }
    texts = dict(read_sample_documents(data_dir))
    findings = collect_rows(queries.license_findings(spark, data_dir))
    assert len(findings) == len(texts) and {row["license"] for row in findings} == {
        "unknown",
        *marker_by_family,
    }
    for row in findings:
        assert row["families"] == ",".join(
            sorted(
                family
                for family, marker in marker_by_family.items()
                if marker in texts[row["doc_id"]]
            )
        )


def test_handles_multiple_notices_ties_and_unconfirmed_findings(spark, model):
    paragraphs = [
        "Hello.",
        "All rights reserved.",
        "All rights reserved.",
        "The MIT License.",
        "GNU Affero AGPL.",
    ]
    docs_df = documents(spark, [(1, "\n".join(paragraphs))] * 2)
    findings = (
        licenses.classify_paragraphs(docs_df, model)
        .select("paragraph", "family", "confirmed")
        .collect()
    )
    confirmed = [(1, "proprietary", True), (2, "proprietary", True), (3, "MIT", True)]
    assert sorted(findings) == [*confirmed, (4, "AGPL", False)]
    summary_df = licenses.scan_licenses(docs_df, model).select(
        "license", "paragraph", "families", "n_unconfirmed"
    )
    assert summary_df.collect() == [("proprietary", 1, "MIT,proprietary", 1)] * 2


def test_edge_case_rows_produce_no_false_positives(spark, model):
    rows = [
        *make_edge_case_documents(),
        (
            None,
            generate_text(5, 20_000).replace("\n", " ")
            + " Released under the MIT License.",
        ),
    ]
    scanned_df = licenses.scan_licenses(documents(spark, rows), model)
    assert scanned_df.count() == len(rows)
    flagged_df = scanned_df.where("license != 'unknown' OR n_unconfirmed > 0")
    assert flagged_df.select("doc_id", "license").collect() == [(None, "MIT")]
    assert detect_licenses(spark, model, []) == []


def test_query_plan_has_no_python_udfs(spark, model, small_data_dir, capsys):
    docs_df = queries.read_text_table(spark, small_data_dir, "documents")
    assert not re.search(
        "Python|Pandas|Arrow",
        get_query_plan(licenses.scan_licenses(docs_df, model), capsys),
    )
