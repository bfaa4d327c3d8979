"""The sample files and license text variations in this module are synthetic."""

import math
import random
import re

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from wickline.llm import queries
from wickline.llm.license_templates import NOTICE, TEMPLATES, LicenseTemplate
from wickline.llm.licenses import (
    LICENSE_WORD_PATTERN,
    fit_license_index,
    parse_template_text,
    with_licenses,
)

GPL_HEADER = """/* Frobnicate is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public
 * License as published by the Free Software Foundation, Inc.; either
 * version 2 of the License, or (at your option) any later version. */"""
BSD_START = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
#  * Redistributions of source code must retain the above copyright
#    notice, this list of conditions and the following disclaimer.
#  * Redistributions in binary form must reproduce the above copyright
#    notice, this list of conditions and the following disclaimer in the
#    documentation and/or other materials provided with the distribution.
"""
BSD_THIRD_CLAUSE = """#  * Neither the name of Example Ltd nor the names of its contributors
#    may be used to endorse or promote products derived from this software without specific
#    prior written permission. """
EXPECTED_LICENSES_BY_TEXT = {
    GPL_HEADER: {"gpl", "gpl-2.0"},
    GPL_HEADER.replace("GNU", "GNU Affero").replace("2", "3"): {"agpl-3.0"},
    GPL_HEADER.replace("version 2", "edition 2"): {"gpl"},
    BSD_START + "THIS SOFTWARE IS PROVIDED AS IS": {"bsd-2-clause"},
    BSD_START + BSD_THIRD_CLAUSE + "THIS SOFTWARE IS PROVIDED AS IS": {"bsd-3-clause"},
    "Photo: CC BY-NC-SA 4.0. All rights reserved": {
        "cc-by",
        "cc-by-nc-sa-4.0",
        "all-rights-reserved",
    },
    "// SPDX-License-Identifier: Apache-2.0": {"apache-2.0"},
    "General Public License, a license by MIT, to submit licenses, MİT License": set(),
    "Permission is hereby granted, free of charge, to park here on Sundays.": set(),
}


def extract_words(text):
    return re.findall(LICENSE_WORD_PATTERN, (text or "").encode().lower().decode())


def brute_force_license_matches(text, idf, min_score=0.7, slack=4):
    """Return the license matches found by checking every template at every word position."""
    words, matches = extract_words(text), []

    def occurs_near(phrase, pos, max_offset):
        starts = range(max(pos - max_offset, 0), pos + max_offset + 1)
        return any(words[start : start + len(phrase)] == phrase for start in starts)

    for label, kind, template_text in TEMPLATES:
        template_words, phrases = parse_template_text(template_text)
        first_offset, first_phrase = phrases[0]
        for start in (
            pos - first_offset
            for pos in range(len(words))
            if occurs_near(first_phrase, pos, 0)
        ):
            matched_words = [
                word
                for n, word in enumerate(template_words)
                if occurs_near([word], start + n, slack)
            ]
            score = sum(map(idf.get, matched_words)) / sum(map(idf.get, template_words))
            if score >= min_score and all(
                occurs_near(p, start + n, slack) for n, p in phrases
            ):
                end = min(start + len(template_words), len(words))
                matches.append((max(start, 0), end, label, kind, score))
    return [(*match[:4], pytest.approx(match[4])) for match in sorted(matches)]


def scan_licenses(spark, texts, **options):
    docs = make_texts_df(spark, enumerate(texts))
    return with_licenses(docs, fit_license_index(docs, **options)).collect()


def test_detects_headers_despite_comment_markers_and_small_edits(spark):
    rows = scan_licenses(spark, EXPECTED_LICENSES_BY_TEXT)
    assert {
        row.text: {match.label for match in row.licenses} for row in rows
    } == EXPECTED_LICENSES_BY_TEXT


def test_perturbed_templates_match_brute_force(spark):
    rng = random.Random(5)

    def perturb(template_text):
        words = parse_template_text(template_text)[0]
        for _ in range(rng.randint(0, len(words) // 6)):
            pos = rng.randrange(len(words))
            replacements = rng.choices(words, k=rng.randint(0, 3))
            words[pos : pos + rng.randint(0, 3)] = replacements
        return " ".join(words[rng.choice([0, 0, 1, 3]) :])

    template_texts = [
        template.wording
        for template in TEMPLATES
        for _ in range(1 + 9 * (template.kind == NOTICE))
    ]
    texts = [" ".join(map(perturb, rng.sample(template_texts, 2))) for _ in range(150)]
    docs = make_texts_df(spark, enumerate(texts))
    index = fit_license_index(docs)
    word_sets = [set(extract_words(text)) for text in texts]
    idf = {
        word: math.log(151 / (sum(word in s for s in word_sets) + 0.5))
        for word in index.idf
    }
    rows = with_licenses(docs, index).collect()
    assert [row.licenses for row in rows] == [
        brute_force_license_matches(text, idf) for text in texts
    ]
    assert sum(0.7 < match.score < 0.99 for row in rows for match in row.licenses) > 30


def test_indexes_words_with_lowest_document_frequency(spark):
    custom_templates = [
        LicenseTemplate(
            "house", NOTICE, "Use only [under the terms of our house rules], please"
        )
    ]
    docs = make_texts_df(
        spark, [(1, "under the terms of"), (2, "the terms of our"), (3, "under")]
    )
    assert set(fit_license_index(docs, custom_templates).postings()) == {
        "our",
        "house",
        "rules",
    }
    [row] = scan_licenses(
        spark,
        ["Only under the terms of our house rules, please!"],
        templates=custom_templates,
    )
    assert row.licenses == []
    for invalid_templates in ([], [LicenseTemplate("none", NOTICE, "no key phrase")]):
        with pytest.raises(ValueError):
            fit_license_index(docs, invalid_templates)


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(1, 100_000)} {'MIT license ' * 20_000}"
    rows = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS, long_text, "cc cc by by", "cc cc by by"]
    ]
    docs = with_conflicting_columns(
        make_texts_df(spark, rows), "word", "licenses", "n_words", "count"
    )
    *edge_case_rows, long_row, cc_row, duplicate_cc_row = with_licenses(
        docs, fit_license_index(docs)
    ).collect()
    assert [row.n_words for row in edge_case_rows] == [
        len(extract_words(text)) for text in EDGE_CASE_TEXTS
    ]
    assert all(row.licenses == [] for row in edge_case_rows)
    assert [match.start for match in long_row.licenses] == list(
        range(100_000, 140_000, 2)
    )
    assert (
        cc_row.licenses
        == duplicate_cc_row.licenses
        == [(1, 3, "cc-by", "mention", 1.0)]
    )
    assert_columns_preserved(edge_case_rows, "word", "count")
    assert scan_licenses(spark, []) == []


def test_query_matches_sql_without_python_udf_or_shuffle(spark, sample_dir, capsys):
    result = queries.license_findings(spark, sample_dir)
    assert_same_rows(
        result.drop("labels", "score"),
        run_sql(queries.LICENSE_MENTIONS_SQL, sample_dir),
    )
    labels = {row.labels for row in result.filter("score > 0").collect()}
    assert {"apache,apache-2.0", "cc-by,cc-by-nc-4.0", "gpl,gpl-3.0", "mit"} <= labels
    result.explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Exchange|from_json", plan)
    assert plan.count("regexp_extract_all") == 1
