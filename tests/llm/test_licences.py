import pytest

from hemline.llm import queries
from hemline.llm.licences import (
    split_paragraphs,
    scan_licences,
    train_licence_classifier,
)
from tests.compare import assert_same_rows
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_markov_text,
    table,
    add_conflicting_columns,
)

# None of these notices matches a training template verbatim.
NOTICES = {
    "The code in this folder is released under the MIT licence; see the file COPYING.": "mit",
    ' * Licensed under the Apache License, Version 2.0 (the "License");\n * you may not use this file': "apache",
    "# Loom is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public "
    "License as published by\n# the Free Software Foundation, either version 2 or later.": "gpl",
    "This library is distributed under the terms of the GNU Lesser General Public License.": "lgpl",
    "Our server is licensed under the GNU Affero General Public License v3.": "agpl",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "Text is available under the Creative Commons Attribution-ShareAlike License; other terms may apply.": "cc-by-sa",
    "Photo by a weaver, licensed under CC BY-NC 2.0.": "cc-by-nc",
    "Figure 2 is licensed under CC BY 4.0 by its author.": "cc-by",
    "© 2021 Loom and Weft Ltd. ALL RIGHTS RESERVED": "proprietary",
    "These data are released under CC0.": "public-domain",
    "Each module is available under the Mozilla Public License.": "mpl",
}
NON_LICENCE_TEXTS = [
    "He lost his fishing license under the bridge.",
    "MIT researchers released a study of the general public.",
    "All tables are reserved tonight.",
    "The parser is licensed under the Eclipse Public License 2.0.",
    "This font is released under the Weaver Font Agreement.",
    "An Apache helicopter landed in the field.",
]
LICENCE_BY_NOTICE = {
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "All rights reserved.": "proprietary",
    "Released under the MIT License.": "mit",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Licensed under the Apache License, Version 2.0.": "apache",
}


@pytest.fixture(scope="module")
def corpus(spark, usual_corpus):
    return queries.read_table(spark, usual_corpus, "documents")


@pytest.fixture(scope="module")
def classifier(corpus):
    return train_licence_classifier(corpus)


def test_classifies_held_out_notices_without_false_positives(spark, classifier):
    texts = [
        f"{make_markov_text(30, 1)}.\n{text}\n\n{make_markov_text(30, 2)}"
        for text in (*NOTICES, *NON_LICENCE_TEXTS)
    ]
    results = (
        scan_licences(make_documents(spark, texts), classifier)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licence for row in results] == [
        *NOTICES.values(),
        *["unknown"] * len(NON_LICENCE_TEXTS),
    ]
    assert {row.paragraph for row in results} == {1, None}


def test_detected_families_match_corpus_notices(corpus, classifier):
    results_by_id = collect_by_id(scan_licences(corpus, classifier))
    for row in corpus.collect():
        families = sorted(
            family for notice, family in LICENCE_BY_NOTICE.items() if notice in row.text
        )
        assert results_by_id[row.doc_id].families == ",".join(families)


def test_unknown_probability_is_calibrated_and_notice_count_matches_full_classification(
    corpus, classifier
):
    classified_pdf = classifier.classify(split_paragraphs(corpus)).toPandas()
    assert classified_pdf.p_unknown.mean() == pytest.approx(
        1 - classified_pdf.confirmed.mean(), abs=0.02
    )
    notices_df = classifier.find_notices(corpus)
    assert notices_df.count() == classified_pdf.confirmed.sum() > 0
    assert "Python" not in notices_df._jdf.queryExecution().executedPlan().toString()


def test_scans_edge_case_long_and_duplicate_rows(spark, classifier):
    multi_licence_text = f"{make_markov_text(100_000, 1)}.\nAll rights reserved.\r\nReleased under the MIT License.\nAll rights reserved."
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, multi_licence_text)],
    )
    result_df = scan_licences(
        add_conflicting_columns(docs_df, "families", "probability", "features"),
        classifier,
    )
    expected = [(id_, "", 0) for id_ in (0, *range(len(EDGE_CASE_TEXTS)))] + [
        (None, "mit,proprietary", 3)
    ]
    assert_same_rows(
        result_df.select("doc_id", "families", "n_notices").collect(), expected
    )


def test_trains_on_custom_templates_with_empty_corpus(spark):
    templates = [
        ("house", "for use within the mill only"),
        ("unknown", "the mill is only for sale"),
    ]
    custom_classifier = train_licence_classifier(make_documents(spark, []), templates)
    assert (
        scan_licences(
            make_documents(spark, ["For use within the mill only!"]), custom_classifier
        )
        .first()
        .licence
        == "house"
    )
    assert scan_licences(make_documents(spark, []), custom_classifier).collect() == []
