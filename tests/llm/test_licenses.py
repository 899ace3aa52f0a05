"""Tests for license matching and inheritance on a synthetic file tree."""

import math
import random
import re
import textwrap
from collections import Counter

import pytest

from tallyhouse.llm import licenses
from tallyhouse.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tallyhouse.llm.licenses import UNRECOGNIZED, scan_licenses
from tests.builders import frame
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, with_conflicting_columns

APACHE_HEADER = """/*
 * Copyright 2020 Made-up Widgets
 *
 * Licensed under the Apache
 * License, Version 2.0 (the "License"); you may not use this file except in
 * compliance with the License. You may obtain a copy of the License at
 */
int main() {}"""

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "It is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "# SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "Copyright 2020 Made-up Widgets. All rights reserved.": ALL_RIGHTS_RESERVED,
    "All rights reserved.\nThis is released under the MIT license": "MIT",
    APACHE_HEADER: "Apache-2.0",
    "They lost their driving licence under the bridge.": None,
}


def make_files_df(spark, rows):
    return frame(spark, "doc_id long, path string, text string", rows)


def test_detects_notices_anywhere_in_text(spark):
    generator = TextGenerator()
    texts = [
        f"{generator.text(30)}\n{notice}\n{generator.text(30)}" for notice in NOTICES
    ]
    texts += [
        "# filler\n" * 100_000
        + f"{generator.text(50_000)}. Released under the MIT License.",
        *EDGE_CASE_TEXTS,
    ]
    result_df = scan_licenses(
        make_files_df(
            spark,
            [(doc_id, f"{doc_id}.txt", text) for doc_id, text in enumerate(texts)],
        )
    )
    assert_rows(
        result_df.select("doc_id", "license"),
        enumerate([*NOTICES.values(), "MIT", *[None] * len(EDGE_CASE_TEXTS)]),
    )


def test_detects_notices_without_license_or_copyright_keywords(spark):
    notices = [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
        "Released under CC BY-NC 4.0",
    ]
    rows = [(None, "LICENSE", "MIT License")]
    for i, notice in enumerate(notices):
        rows += [
            (1, f"{i}.py", f"# {notice}\npass"),
            (1, f"{i}.txt", f"{TextGenerator().text(30)}\n{notice}"),
        ]
        rows += [(1, f"{i}/LICENSE", notice), (2, f"{i}/beside", "plain text")]
    result_df = (
        scan_licenses(make_files_df(spark, rows))
        .where("doc_id IS NOT NULL")
        .select("doc_id", "license", "origin")
    )
    assert_rows(
        result_df,
        [(1, "CC-BY-NC-4.0", "own")] * 9 + [(2, "CC-BY-NC-4.0", "inherited")] * 3,
    )


def test_detects_wrapped_notices_without_per_line_comment_markers(spark):
    def wrap_template(license_id):
        template_text = max(
            (
                template_text
                for template_id, template_text in TEMPLATES
                if template_id == license_id
            ),
            key=len,
        )
        return "\n\n".join(
            textwrap.fill(clause, 60)
            for clause in re.split(r"(?<=[.:]) +", template_text)
        )

    generator = TextGenerator()
    copyright_notice = "Copyright 2020 Made-up Widgets\nAll rights reserved."
    layouts = ["/* {} */", '"""{}"""', "'''{}'''", "<!--\n{}\n-->", "\n{}\n"]
    cases = [
        (
            "\n".join(
                [
                    generator.text(400),
                    layout.format(f"{copyright_notice}\n\n{wrap_template(license_id)}"),
                    generator.text(400),
                ]
            ),
            license_id,
        )
        for license_id in ("GPL-3.0", "MIT", "BSD-2-Clause", "BSD-3-Clause")
        for layout in layouts
    ]
    newline_replacements = [("\n", "\r\n"), ("\n\n", "\n\n\n"), ("\n\n", "\n\n\n\n")]
    cases += [
        (text.replace(*replacement), license_id)
        for text, license_id in cases
        for replacement in newline_replacements
    ]
    cases.append(
        (
            f"{generator.text(400)}. {wrap_template('GPL-3.0')} {generator.text(400)}",
            "GPL-3.0",
        )
    )
    result_df = scan_licenses(
        make_files_df(
            spark,
            [(doc_id, f"{doc_id}.txt", text) for doc_id, (text, _) in enumerate(cases)],
        )
    )
    assert_rows(
        result_df.select("doc_id", "license"),
        enumerate(license_id for _, license_id in cases),
    )


def test_matches_custom_template_with_arbitrary_text(spark):
    result_df = scan_licenses(
        make_files_df(spark, [(1, "a", "Do as you please!")]),
        [("X", "do as you please")],
    )
    assert_rows(result_df.select("license", "similarity"), [("X", 1.0)])


@pytest.mark.parametrize("min_similarity", [0.3, 0.6, 1.0])
def test_prefiltered_results_match_exhaustive_scoring(
    spark, monkeypatch, min_similarity
):
    """The inputs are synthetic: templates with words randomly removed and appended."""
    rng = random.Random(2)
    keep_fractions = (0.2, 0.3, 0.4, 0.5, 0.6, 0.8, 1)
    texts = [
        [word for word in text.split() if rng.random() < fraction]
        for _, text in TEMPLATES
        for fraction in keep_fractions
    ]
    texts += [
        [*words, *rng.choices(["kalo", "mi", "dé", "7", "the"], k=rng.randint(1, 9))]
        for words in texts
    ]
    source_df = make_files_df(
        spark,
        [
            (doc_id, f"{doc_id}.txt", " ".join(words))
            for doc_id, words in enumerate(texts)
        ],
    )
    result_df = scan_licenses(source_df, min_similarity=min_similarity)
    for method_name in "has_key_term", "is_known_enough":
        monkeypatch.setattr(
            licenses._SimilarityPrefilter,
            method_name,
            lambda self, text: text.isNotNull(),
        )
    assert_rows(
        result_df,
        [
            tuple(row)
            for row in scan_licenses(source_df, min_similarity=min_similarity).collect()
        ],
    )


def test_every_template_is_its_own_best_match(spark):
    result_df = scan_licenses(
        make_files_df(
            spark, [(i, f"{i}/COPYING", text) for i, (_, text) in enumerate(TEMPLATES)]
        )
    )
    assert_rows(
        result_df.select("doc_id", "license", "similarity"),
        [(i, template[0], 1.0) for i, template in enumerate(TEMPLATES)],
    )


def test_similarity_matches_tf_idf_cosine(spark):
    def count_terms(text):
        words = re.findall("[a-z]+", text)
        return Counter([*words, *zip(words, words[1:])])

    def compute_normalized_tf_idf(text):
        doc_freq = {
            term: sum(
                term in count_terms(template_text) for _, template_text in templates
            )
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(3 / (1 + doc_freq[term])))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    templates = [
        ("A", "the alpha license of the alpha folk"),
        ("B", "the beta license"),
    ]
    text = "by the alpha license"
    cosine = sum(
        weight * compute_normalized_tf_idf(templates[0][1]).get(term, 0)
        for term, weight in compute_normalized_tf_idf(text).items()
    )
    result_df = scan_licenses(
        make_files_df(spark, [(1, "a", text)]), templates, min_similarity=0.1
    )
    assert_rows(result_df.select("license", "similarity"), [("A", cosine)])


def test_files_inherit_from_nearest_directory_with_license_file(spark, as_if_large):
    rng = random.Random(4)
    license_by_text = {
        "MIT License": "MIT",
        "ISC License": "ISC",
        "Ask us first.": UNRECOGNIZED,
    }
    directories = [
        "".join(rng.choices(["a/", "b/", "ab/"], k=rng.randint(1, 5)))
        for _ in range(200)
    ]
    license_text_by_dir = {
        directory: rng.choice(list(license_by_text)) for directory in directories[:12]
    }
    rows = [
        (None, f"{directory}LICENSE.md", text)
        for directory, text in license_text_by_dir.items()
    ]
    rows += [
        (doc_id, f"{directory}licensed.py", "plain text")
        for doc_id, directory in enumerate(directories)
    ]
    nearest_ancestors = [
        max(
            (
                ancestor
                for ancestor in license_text_by_dir
                if directory.startswith(ancestor)
            ),
            default=None,
        )
        for directory in directories
    ]
    expected = [
        (
            (
                doc_id,
                license_by_text[license_text_by_dir[ancestor]],
                "inherited",
                f"{ancestor}LICENSE.md",
            )
            if ancestor
            else (doc_id, None, None, None)
        )
        for doc_id, ancestor in enumerate(nearest_ancestors)
    ]
    result_df = scan_licenses(make_files_df(spark, rows)).where("doc_id IS NOT NULL")
    assert_rows(result_df.select("doc_id", "license", "origin", "found_in"), expected)


def test_handles_edge_case_paths_ties_and_duplicate_rows(spark):
    cases = [
        ((1, "LICENSE-MIT", "MIT License"), ("MIT", "own")),
        ((2, "LICENSE-ISC", "ISC License"), ("ISC", "own")),
        ((3, "/deep//down/file", None), ("ISC", "inherited")),
        ((3, "/deep//down/file", None), ("ISC", "inherited")),
        ((4, "own/file.c", APACHE_HEADER), ("Apache-2.0", "own")),
        ((None, "own/other.c", ""), ("ISC", "inherited")),
        ((5, "", "text"), ("ISC", "inherited")),
        ((6, None, "text"), (None, None)),
        ((7, None, "MIT License"), ("MIT", "own")),
        ((8, "empty/LICENSE", None), (UNRECOGNIZED, "own")),
    ]
    source_df = with_conflicting_columns(
        make_files_df(spark, [row for row, _ in cases]),
        "license",
        "directory",
        "passages",
    )
    result_df = scan_licenses(source_df).select("doc_id", "license", "origin")
    assert_rows(result_df, [(row[0], *expected) for row, expected in cases])


def test_distinguishes_license_files_from_code_by_filename(spark):
    license_filenames = "LICENSE.BSD LICENSE.APACHE2 MIT-LICENSE.txt COPYING.LESSER COPYING3 LICENSE-GPL-2.0.md Licence".split()
    other_filenames = "license.py license_check.py copyright-header.js licenses.json driving-license.txt".split()
    rows = [
        (None, f"{name}.d/{name}", "MIT License")
        for name in license_filenames + other_filenames
    ]
    rows += [
        (1, f"{name}.d/beside", "plain text")
        for name in license_filenames + other_filenames
    ]
    result_df = scan_licenses(make_files_df(spark, rows)).where("origin = 'inherited'")
    assert_rows(
        result_df.select("found_in"),
        [(f"{name}.d/{name}",) for name in license_filenames],
    )


def test_bundled_licenses_do_not_override_project_license(spark):
    bundled_license = "Apache License\nVersion 2.0, January 2004"
    cases = {
        f"Widgets are released under the MIT License.\n\n----\n\n{bundled_license}": "MIT",
        f"MIT License\n\nIt also holds:\n\n{bundled_license}": "MIT",
        f"All rights reserved.\r\n\r\n=====\r\n{bundled_license}": "Apache-2.0",
        "GNU General Public License\n=====\nVersion 2, June 1991": "GPL-2.0",
    }
    result_df = scan_licenses(
        make_files_df(
            spark,
            [(doc_id, f"{doc_id}/LICENSE", text) for doc_id, text in enumerate(cases)],
        )
    )
    assert_rows(result_df.select("doc_id", "license"), enumerate(cases.values()))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_files_df(spark, [])).collect() == []


def test_template_without_words_raises(spark):
    with pytest.raises(ValueError, match="no word"):
        scan_licenses(make_files_df(spark, []), [("X", "* * *")])
