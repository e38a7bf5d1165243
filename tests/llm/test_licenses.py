"""Test license scanning on a synthetic source tree, and its cosine similarity against a reference TF-IDF."""

import math
from collections import Counter

import pytest

from readloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from readloom.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.corpus import (
    edge_case_rows,
    row_multiset,
    create_corpus_df,
    generate_text,
)

NO_LICENSE_MATCH = (None, None, None)


def source_with_license_header(name: str) -> str:
    notice = "\n".join(
        f" * {line.strip()}" for line in TEMPLATES[name][-1].splitlines()
    )
    return f"/* Copyright 2020 Example Org. All rights reserved.\n *\n{notice}\n */\nint main() {{ return 0; }}"


def test_files_declare_or_inherit_nearest_license(spark):
    mit_text = (
        f"MIT License\n\nCopyright (c) 2020 Example Org\n\n{TEMPLATES['MIT'][-1]}"
    )
    apache_source = "# SPDX-License-Identifier: Apache-2.0\nimport os"
    inherited_from_root = ("MIT", "inherited", "repo/LICENSE")
    cases = [
        ("repo/LICENSE", mit_text, "MIT", "license_file", "repo/LICENSE"),
        ("repo/a/b/c/deep.py", "pass", *inherited_from_root),
        ("repo/a/b/c/deep.py", "pass", *inherited_from_root),
        ("/repo//./null.py", None, *inherited_from_root),
        ("repo/license.py", "def check_license(key): pass", *inherited_from_root),
        (
            "repo/story.txt",
            "She lost her driving license under the bridge.",
            *inherited_from_root,
        ),
        (
            "repo/owned.c",
            "// Copyright Example. All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "header",
            "repo/LICENSE",
        ),
        ("repo/tagged.py", apache_source, "Apache-2.0", "header", "repo/LICENSE"),
        (
            "repo/vendor/COPYING.txt",
            TEMPLATES["GPL-2.0"][1],
            "GPL-2.0",
            "license_file",
            "repo/vendor/COPYING.txt",
        ),
        ("repo/vendor/x/lib.c", "", "GPL-2.0", "inherited", "repo/vendor/COPYING.txt"),
        ("repo/vendored/lib.c", "", *inherited_from_root),
        (
            "repo/own/LICENCE.md",
            "Ask our lawyers.",
            UNRECOGNISED,
            "license_file",
            "repo/own/LICENCE.md",
        ),
        ("repo/own/code.c", "x", UNRECOGNISED, "inherited", "repo/own/LICENCE.md"),
        (
            "tie/LICENSE-A",
            "Licensed under the MIT License",
            "MIT",
            "license_file",
            "tie/LICENSE-B",
        ),
        (
            "tie/LICENSE-B",
            "Licensed under the ISC License",
            "ISC",
            "license_file",
            "tie/LICENSE-B",
        ),
        ("tie/code.c", "x", "ISC", "inherited", "tie/LICENSE-B"),
        (
            "book.txt",
            f"{generate_text(0, 50_000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            None,
        ),
        ("memo.txt", "All rights reserved.", ALL_RIGHTS_RESERVED, "header", None),
        ("other/free.c", "x", *NO_LICENSE_MATCH),
        ("", "x", *NO_LICENSE_MATCH),
        (None, apache_source, "Apache-2.0", "header", None),
        *(
            (f"all/{name}.c", source_with_license_header(name), name, "header", None)
            for name in TEMPLATES
        ),
    ]
    rows = [(1, text, path) for path, text, *_ in cases] + [
        (*row, None) for row in edge_case_rows()
    ]
    expected = [(1, path, *result) for path, _, *result in cases] + [
        (row[0], None, *NO_LICENSE_MATCH) for row in edge_case_rows()
    ]
    assert row_multiset(
        scan_licenses(create_corpus_df(spark, rows, "path")).drop(
            "similarity", "directory_license"
        )
    ) == row_multiset(expected)


def test_license_file_detection_ignores_mentioned_or_bundled_licenses(spark):
    def join_paragraphs(*parts: str) -> str:
        return "\n\n".join(parts)

    gpl_excerpt = TEMPLATES["GPL-2.0"][1].partition(". ")[2]
    lgpl_title = "GNU Lesser General Public License, Version 2.1"
    bundled_notice = join_paragraphs(
        "This product bundles code under these terms:", TEMPLATES["BSD-3-Clause"][-1]
    )
    texts = {
        "Apache-2.0": join_paragraphs(
            "\n    Apache License\r\n  Version 2.0, January 2004",
            generate_text(1, 300),
            bundled_notice,
        ),
        "CC0-1.0": join_paragraphs(
            "Creative Commons Legal Code", "CC0 1.0 Universal", generate_text(2, 300)
        ),
        "GFDL-1.2": join_paragraphs(
            "GNU Free Documentation License\n=====\nVersion 1.2, November 2002",
            gpl_excerpt,
        ),
        "MPL-2.0": join_paragraphs(
            generate_text(3, 300), lgpl_title, *TEMPLATES["MPL-2.0"][2:]
        ),
        # When the title matches several licenses, the license terms disambiguate it.
        "BSD-3-Clause": join_paragraphs(
            "Licensed under the BSD License", bundled_notice
        ),
    }
    files_df = create_corpus_df(
        spark, [(0, text, f"{name}/LICENSE") for name, text in texts.items()], "path"
    )
    assert dict(scan_licenses(files_df).select("path", "license").collect()) == {
        f"{name}/LICENSE": name for name in texts
    }


def test_similarity_is_tfidf_cosine_with_corpus_wide_idf(spark):
    template = "use this under the blue license"
    texts = ["the the blue license applies", "the sky", "blue sky", "the"]
    files_df = create_corpus_df(
        spark, zip(range(4), texts, ["LICENSE", "a", "b/c", "b/d"]), "path"
    )
    scanned_df = scan_licenses(files_df, {"Blue": [template]}, min_similarity=0.1)

    def compute_tfidf(text: str) -> dict[str, float]:
        idf = {
            term: 1 + math.log(5 / (1 + sum(term in doc.split() for doc in texts)))
            for term in text.split()
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in Counter(text.split()).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * compute_tfidf(template).get(term, 0)
        for term, weight in compute_tfidf(texts[0]).items()
    )
    actual = scanned_df.select("license", "directory_license", "similarity").collect()
    assert actual == [("Blue", "Blue", pytest.approx(cosine))] * 4


def test_empty_input(spark):
    assert scan_licenses(create_corpus_df(spark, [], "path")).collect() == []
