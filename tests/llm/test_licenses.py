import textwrap

import pytest

from starshelf.llm.licenses import LicenseModel, document_licenses, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted, get_sample_data_dir

# Synthetic license statements and hard negatives, none of which appear in the training data.
HELD_OUT_STATEMENTS = {
    "This project is licensed under the MIT license, see the file COPYING.": "mit",
    "// SPDX-License-Identifier: Apache-2.0": "apache",
    'Licensed under the Apache License, Version 2.0 (the "License");': "apache",
    "You can redistribute it under the terms of the GNU General Public Licence.": "gpl",
    "modify it under the terms of the GNU Lesser General Public License as published": "lgpl",
    "Our server is released under the GNU Affero General Public License v3.": "agpl",
    "The library is distributed under the BSD-3-Clause license.": "bsd",
    "Text is available under the Creative Commons Attribution-ShareAlike License.": "cc-by-sa",
    "Photo by Kim, licensed under CC BY 4.0": "cc-by",
    "PHOTOS ARE LICENSED UNDER CC BY-NC 2.0": "cc-by-nc",
    "© 2031 Example Press. All Rights Reserved": "proprietary",
    "The data are released under the CC0 waiver.": "public-domain",
    f"{generate_text(1, 40)} Released under the MIT License. {generate_text(2, 40)}": "mit",
    "They met at MIT while applying for a driving license.": "unknown",
    "The album was released under the name of another band.": "unknown",
    "We reserved a table, and all of us know our rights.": "unknown",
    "Is the GPL better than the others?": "unknown",
    "Taxis are licensed under the terms of the city code.": "unknown",
}

SAMPLE_STATEMENTS = {
    "All rights reserved.": "proprietary",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "Licensed under the Apache License, Version 2.0.": "apache",
    "Released under the MIT License.": "mit",
}


@pytest.fixture(scope="module")
def model(spark):
    return LicenseModel.train(
        spark.read.parquet(f"{get_sample_data_dir('sf0.01')}/documents.parquet")
    )


def test_classifies_held_out_statements_and_hard_negatives(spark, model):
    scanned_df = scan_licenses(documents(spark, enumerate(HELD_OUT_STATEMENTS)), model)
    assert collect_sorted(scanned_df, "doc_id", "license") == list(
        enumerate(HELD_OUT_STATEMENTS.values())
    )


def test_scans_all_paragraphs_and_selects_most_restrictive_family(spark, model):
    text = f"Released under the MIT License.\n{generate_text(0, 40_000)}\nAll rights reserved."
    (row,) = scan_licenses(documents(spark, [(1, text)]), model).collect()
    assert (row.license, row.families) == ("proprietary", ["proprietary", "mit"])
    assert [finding.paragraph for finding in row.findings] == [0, 1_001]
    assert all(
        finding.confirmed and finding.probability > 0.5 for finding in row.findings
    )


def test_line_wrapping_does_not_affect_classification(spark, model):
    texts = [
        textwrap.fill(text, width, break_long_words=False)
        for width in (1, 20, 45)
        for text in HELD_OUT_STATEMENTS
    ]
    scanned_df = scan_licenses(documents(spark, enumerate(texts)), model)
    assert collect_sorted(scanned_df, "doc_id", "license") == list(
        enumerate([*HELD_OUT_STATEMENTS.values()] * 3)
    )


def test_detects_each_statement_in_wrapped_header_once(spark, model):
    # Synthetic header. The blank line prevents its last words from matching as a statement.
    header = (
        "# All rights reserved.\r\n# This file is licensed under the\r\n# MIT License.\r\n"
        "# We know all rights\r\n\r\n# Reserved words follow."
    )
    (row,) = scan_licenses(documents(spark, [(1, header)]), model).collect()
    confirmed = [(f.family, f.paragraph, f.last) for f in row.findings if f.confirmed]
    assert confirmed == [("proprietary", 0, 0), ("mit", 1, 2)]


def test_edge_case_rows_have_unknown_license(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "word")]
    scanned_df = scan_licenses(with_conflicting_columns(documents(spark, rows)), model)
    assert collect_sorted(scanned_df, "license", "findings") == [("unknown", [])] * len(
        rows
    )


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, model):
    docs = spark.read.parquet(f"{get_sample_data_dir('sf0.001')}/documents.parquet")
    plan = get_physical_plan(scan_licenses(docs, model))
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert document_licenses(spark, str(tmp_path)).count() == 0


def test_sample_corpus(spark):
    def get_expected_license(text: str) -> str:
        return next(
            (family for line, family in SAMPLE_STATEMENTS.items() if line in text),
            "unknown",
        )

    sample_dir = get_sample_data_dir("sf0.01")
    docs = collect_sorted(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [(doc_id, get_expected_license(text)) for doc_id, text in docs]
    assert (
        collect_sorted(document_licenses(spark, sample_dir), "doc_id", "license")
        == expected
    )
