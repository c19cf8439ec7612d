"""Test license scanning on a synthetic source tree, and its cosine similarities against a dense-vector reference."""

import math
import textwrap
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from depotlens.llm.license_templates import FULL_TEXTS, TEMPLATES, full_text
from depotlens.llm.licenses import built_in_templates, scan_licenses
from depotlens.llm.queries import license_report
from depotlens.operators.frames import literal_frame
from tests.llm.made_up import TextGenerator

FILES_SCHEMA = "doc_id long, path string, text string"
MIT = f"MIT License\n\nCopyright (c) 2020 A. Madeup\n\n{TEMPLATES['MIT'][-1]}"
APACHE_HEADER = (
    "// " + TEMPLATES["Apache-2.0"][-1].replace(". ", ".\n// ") + "\nint main() {}"
)

FILE_TREE_CASES = [
    ("a/LICENSE.txt", MIT, "MIT", "license_file", "a/LICENSE.txt"),
    ("a/main.c", "int main() {}", "MIT", "inherited", "a/LICENSE.txt"),
    ("a/main.c", "int main() {}", "MIT", "inherited", "a/LICENSE.txt"),
    ("/a//deep/er/empty.c", "", "MIT", "inherited", "a/LICENSE.txt"),
    (
        "a/license.py",
        "def has_driving_licence(person): pass",
        "MIT",
        "inherited",
        "a/LICENSE.txt",
    ),
    ("a/own.c", APACHE_HEADER, "Apache-2.0", "header", "a/own.c"),
    (
        "a/tag.c",
        "code\n" * 20_000 + "/* SPDX-License-Identifier: GPL-2.0 */",
        "GPL-2.0",
        "header",
        "a/tag.c",
    ),
    (
        "a/vendor/COPYING",
        TEMPLATES["BSD-3-Clause"][-1],
        "BSD-3-Clause",
        "license_file",
        "a/vendor/COPYING",
    ),
    ("a/vendor/x/y.c", None, "BSD-3-Clause", "inherited", "a/vendor/COPYING"),
    (
        "a/closed/LICENSE",
        "Ask our lawyers first.",
        "NOASSERTION",
        "license_file",
        "a/closed/LICENSE",
    ),
    ("a/closed/z.c", "code", "NOASSERTION", "inherited", "a/closed/LICENSE"),
    ("ab/main.c", "code", None, "none", None),
    (
        "two/LICENSE-B",
        "Released under the MIT License",
        "MIT",
        "license_file",
        "two/LICENSE-B",
    ),
    (
        "two/LICENSE-A",
        "Released under the ISC License",
        "ISC",
        "license_file",
        "two/LICENSE-A",
    ),
    ("two/main.c", "code", "ISC", "inherited", "two/LICENSE-A"),
    (
        "essay.md",
        "Prose.\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "header",
        "essay.md",
    ),
    (
        None,
        "Copyright 2021 Madeup Ltd. All rights reserved.",
        "LicenseRef-All-Rights-Reserved",
        "header",
        None,
    ),
    (None, None, None, "none", None),
]


@pytest.mark.usefixtures("as_if_large")
def test_resolves_licenses_across_source_tree(spark):
    files_df = literal_frame(
        spark, [(None, path, text) for path, text, *_ in FILE_TREE_CASES], FILES_SCHEMA
    )
    result_df = scan_licenses(
        files_df.withColumns({"license": lit(0), "folder": lit(0)})
    )
    rows = result_df.select("path", "license", "basis", "license_path").collect()
    assert Counter(map(tuple, rows)) == Counter(
        (path, *expected) for path, _, *expected in FILE_TREE_CASES
    )


def collect_licenses(spark, texts: list[str], filename: str = "main.c") -> list:
    files_df = literal_frame(
        spark,
        [(i, f"{i}/{filename}", text) for i, text in enumerate(texts)],
        FILES_SCHEMA,
    )
    return scan_licenses(files_df).orderBy("doc_id").collect()


def test_identifies_known_notices_and_returns_noassertion_for_near_matches(spark):
    # These wordings are in common use, and none of them is a template.
    known = {
        "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "# SPDX-License-Identifier: LGPL-2.1+": "LGPL-2.1",
        "This project is licensed under the terms of the MIT license.": "MIT",
        "Licensed under the Apache License 2.0, see the file beside this one.": "Apache-2.0",
        "Distributed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser "
        "General Public\nLicense version 2.1, as published by the Free Software Foundation.": "LGPL-2.1",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 License.": "CC-BY-SA-4.0",
    }
    unknown = [
        *(
            f"SPDX-License-Identifier: {name}"
            for name in ("BUSL-1.1", "EPL-2.0", "MIT-0", "MIT AND GPL-3.0")
        ),
        "Licensed under the Elastic License, Version 2.0",
        "Licensed under the Apache License, Version 1.1",
        "Licensed under the Business Source License",
        "Licensed under the GNU General Public License",
        *(
            f"Licensed under CC {terms}"
            for terms in ("BY-ND 4.0", "BY-NC-SA 4.0", "BY 3.0")
        ),
    ]
    expected = known | dict.fromkeys(unknown, "NOASSERTION")
    assert (
        dict(
            zip(
                expected,
                (row.license for row in collect_licenses(spark, list(expected))),
                strict=True,
            )
        )
        == expected
    )


def test_identifies_reformatted_full_texts_without_matching_related_licenses(spark):
    names = [name for name, (nearest, _) in FULL_TEXTS.items() if name == nearest]
    # Drop the last 10% of each text, rewrap it and prepend a dummy title line.
    truncated = [text[: len(text) * 9 // 10] for text in map(full_text, names)]
    rows = [
        (i, f"{i}/LICENSE", f"Madeup 1.0\n\n{textwrap.fill(text, 55)}")
        for i, text in enumerate(truncated)
    ]
    files_df = literal_frame(spark, rows, FILES_SCHEMA)
    excluded = ["MPL-1.1", "LGPL-2.1", "GPL-3.0"]
    assert [row.license for row in sorted(scan_licenses(files_df).collect())] == names
    actual = scan_licenses(
        files_df, built_in_templates(spark).filter(~col("license").isin(excluded))
    ).collect()
    assert [row.license for row in sorted(actual)] == [
        "NOASSERTION" if name in excluded else name for name in names
    ]


def test_report_recognizes_license_filenames_and_flags_files_for_review(spark):
    license_files = [
        "LICENSE.MIT",
        "MIT-LICENSE",
        "COPYING.GPL",
        "COPYING3",
        "mit-license.txt",
        "License-2.0.md",
    ]
    other_files = ["license.py", "license_checker.py", "sublicense", "LICENSES_OF_DOGS"]
    rows = [
        (i, f"{i}/{name}", "Ask our lawyers first.")
        for i, name in enumerate(license_files + other_files)
    ]
    report_df = license_report(
        literal_frame(spark, [*rows, (99, "a.c", APACHE_HEADER)], FILES_SCHEMA)
    ).orderBy("doc_id")
    expected = (
        [("license_file", True)] * len(license_files)
        + [("none", True)] * len(other_files)
        + [("header", False)]
    )
    assert report_df.select("basis", "needs_review").collect() == expected


def test_ambiguous_match_returns_noassertion(spark):
    shared_text = " ".join(TextGenerator(5).words(400))
    templates_df = literal_frame(
        spark,
        [(name, f"{shared_text} clause{name}") for name in "AB"],
        "license string, text string",
    )
    files_df = literal_frame(
        spark,
        [(0, "a/LICENSE", f"{shared_text} clauseA"), (1, "b/LICENSE", shared_text)],
        FILES_SCHEMA,
    )
    assert [
        row.license for row in sorted(scan_licenses(files_df, templates_df).collect())
    ] == ["NOASSERTION"] * 2
    assert [
        row.license
        for row in sorted(scan_licenses(files_df, templates_df, min_margin=0).collect())
    ] == ["A", "NOASSERTION"]


def test_multiline_notices_are_scored_as_one_unit(spark):
    # The file contents are synthetic.
    format_gpl = "Licensed under the GNU General Public License,\nversion {}.".format
    prose = TextGenerator(2).prose(400)
    mpl = "\n".join(textwrap.wrap(TEMPLATES["MPL-2.0"][-1], 70))
    layouts = [
        lambda notice: f"{notice}\n\n{prose}",
        lambda notice: f"{prose}\n{notice}\n{prose}",
        lambda notice: "code\n" * 20_000
        + textwrap.indent(notice, "// ")
        + "\n#include <a.h>",
        lambda notice: f"code\n/* {notice} */\ncode".replace("\n", "\r\n"),
        lambda notice: f"# Software for {prose}\n#\n"
        + textwrap.indent(notice, "# ")
        + "\ncode",
    ]
    notices = {"GPL-2.0": format_gpl(2), "GPL-3.0": format_gpl(3), "MPL-2.0": mpl}
    actual = collect_licenses(
        spark, [layout(notice) for layout in layouts for notice in notices.values()]
    )
    assert [(row.license, row.cosine) for row in actual] == [
        (name, 1.0) for name in notices
    ] * len(layouts)


def test_detects_license_grant_despite_surrounding_text(spark):
    # The file contents are synthetic.
    copyright_notice = "Copyright 2021 Madeup Ltd.\n\nAll rights reserved.\n\n"
    unpunctuated_text = " ".join(TextGenerator(3).words(900))
    bsd = copyright_notice + TEMPLATES["BSD-3-Clause"][-1].replace(". ", ".\n\n")
    expected = {
        bsd: "BSD-3-Clause",
        "// " + bsd.replace("\n", "\n// "): "BSD-3-Clause",
        f"{unpunctuated_text}\nLicensed under the GNU General Public License,\nversion 2.": "GPL-2.0",
        f"{unpunctuated_text}\nLicensed under the GNU General Public License,\nversion 3.": "GPL-3.0",
        f"{unpunctuated_text}\nReleased under the MIT License\n{unpunctuated_text}": "MIT",
    }
    assert [row.license for row in collect_licenses(spark, list(expected))] == list(
        expected.values()
    )


def test_nonstandard_license_file_is_scored_on_combined_statements(spark):
    # The file contents are synthetic.
    generator = TextGenerator(4)
    grant = "\n\nReleased under the MIT License."
    custom_terms = "\n\n".join(
        f"No permission for {generator.prose(12)}" for _ in range(100)
    )
    actual = collect_licenses(
        spark, [generator.prose(1200) + grant, custom_terms + grant], "LICENSE"
    )
    assert [row.license for row in actual] == ["MIT", "NOASSERTION"]


def test_cosine_similarity_matches_dense_reference_and_root_license_is_inherited(spark):
    generator = TextGenerator(1)
    templates = {name: generator.words(12) for name in "ABCD"}
    notices = [words[:8] + generator.words(5) for words in templates.values()]

    def count_terms(words: list[str]) -> Counter:
        return Counter([*words, *zip(words, words[1:], strict=False)])

    def compute_tfidf(words: list[str]) -> dict:
        doc_freqs = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        idf = {term: 1 + math.log(len(templates) / n) for term, n in doc_freqs.items()}
        weights = {
            term: (1 + math.log(n)) * idf.get(term, 1)
            for term, n in count_terms(words).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(first: list[str], second: list[str]) -> float:
        return sum(
            weight * compute_tfidf(second).get(term, 0)
            for term, weight in compute_tfidf(first).items()
        )

    rows = [(i, f"LICENSE-{i}", " ".join(words)) for i, words in enumerate(notices)] + [
        (9, "x/y", "")
    ]
    templates_df = literal_frame(
        spark,
        zip(templates, map(" ".join, templates.values())),
        "license string, text string",
    )
    actual = (
        scan_licenses(
            literal_frame(spark, rows, FILES_SCHEMA), templates_df, min_cosine=0
        )
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        max(
            (cosine_similarity(words, template), name)
            for name, template in templates.items()
        )
        for words in notices
    ]
    expected.append(max(expected))
    assert [row.license for row in actual] == [name for _, name in expected]
    assert [row.cosine for row in actual] == pytest.approx(
        [similarity for similarity, _ in expected], abs=1e-6
    )
