"""License detection tests. All test files, authors and paths are synthetic."""

import math
import re
from collections import Counter
from importlib import resources

from placeknit.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_KEYWORDS,
    TEMPLATES,
)
from placeknit.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_in_plan,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

FILES_SCHEMA = "doc_id bigint, path string, text string"
GPL_HEADER = """\
/*
 * Copyright (C) 2020 A. Nonymous. All rights reserved.
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main() { return 0; }
"""


def terms(body):
    return Counter(
        re.findall(r"([^\W\d_]+|[0-9]+(?:\.[1-9][0-9]*)?)(?:\.0)?", body.lower())
    )


DOCUMENT_FREQUENCIES = Counter(
    term for variants in TEMPLATES.values() for term in terms(" ".join(variants))
)


def build_unit_vector(body):
    weights = {
        term: (1 + math.log(count))
        * (1 + math.log((1 + len(TEMPLATES)) / (1 + DOCUMENT_FREQUENCIES[term])))
        for term, count in terms(body).items()
    }
    norm = math.hypot(*weights.values())
    return {term: weight / norm for term, weight in weights.items()}


TEMPLATE_VECTORS = [
    (name, build_unit_vector(variant))
    for name, variants in TEMPLATES.items()
    for variant in variants
]


def find_best_license_match(body):
    """Return the best-matching license and its cosine similarity, assuming single-line notices."""
    vectors = [
        build_unit_vector(line)
        for line in body.split("\n")
        if any(keyword in line.lower() for keyword in LICENSE_KEYWORDS)
    ]
    scores = [
        (name, sum(weight * template.get(term, 0) for term, weight in vector.items()))
        for vector in vectors
        for name, template in TEMPLATE_VECTORS
    ]
    best_match = max(
        (score for score in scores if score[1] >= 0.6),
        key=lambda score: score[1],
        default=(None, None),
    )
    is_unknown = best_match[0] in (None, ALL_RIGHTS_RESERVED) and re.search(
        r"(?i)\blicensed under\b", body
    )
    return (UNRECOGNISED, 0.0) if is_unknown else best_match


def test_sample_matches_brute_force_without_python_udfs(spark, sample, sample_dir):
    files_df = spark.read.parquet(f"{sample_dir}/documents.parquet").withColumnRenamed(
        "source", "path"
    )
    expected = [
        (doc_id, *find_best_license_match(body))
        for doc_id, body in sample("documents", "doc_id", "text")
    ]
    assert {row[1] for row in expected} == {
        None,
        "MIT",
        "Apache-2.0",
        "GPL-3.0",
        "CC-BY-NC-4.0",
        ALL_RIGHTS_RESERVED,
    }
    columns = ["doc_id", "license", "score"]
    assert_no_python_in_plan(
        spark,
        lambda: assert_same_rows(scan_licenses(files_df)[columns].collect(), expected),
    )


def test_every_template_variant_matches_its_own_license(frame):
    templates = [
        (name, variant) for name, variants in TEMPLATES.items() for variant in variants
    ]
    # Use the name as a directory: a file named "Unlicense" would count as a license file, and its siblings would inherit from it.
    result_df = scan_licenses(
        frame([(0, f"{name}/a", variant) for name, variant in templates], FILES_SCHEMA)
    )
    assert_same_rows(
        collect_rows(result_df["path", "license", "score"]),
        [(f"{name}/a", name, 1.0) for name, _ in templates],
    )


def test_files_inherit_from_nearest_license_file(frame, large_cluster):
    mit_text = "Copyright (c) 2020 A. Nonymous\nAll rights reserved.\n\n" + TEMPLATES[
        "MIT"
    ][2].replace(", ", ",\n\n")
    trailing_notice_text = (
        text(generate_words(1, 50_000)) + "\n# SPDX-License-Identifier: Apache-2.0"
    )
    cases = [
        ("a/LICENSE", mit_text, "MIT", "license_file", "a/LICENSE"),
        ("a/COPYING.txt", "Ask us.", UNRECOGNISED, "license_file", "a/COPYING.txt"),
        ("a/license.py", "print('license')", "MIT", "inherited", "a/LICENSE"),
        ("/a//./b/c/deep.c", None, "MIT", "inherited", "a/LICENSE"),
        ("a/b/own.c", GPL_HEADER, "GPL-2.0", "notice", "a/b/own.c"),
        ("a/b/late.txt", trailing_notice_text, "Apache-2.0", "notice", "a/b/late.txt"),
        (
            "a/lib/Licence.md",
            TEMPLATES["ISC"][1],
            "ISC",
            "license_file",
            "a/lib/Licence.md",
        ),
        ("a/lib/x/y.c", "", "ISC", "inherited", "a/lib/Licence.md"),
        ("a/library/y.c", "", "MIT", "inherited", "a/LICENSE"),
        ("a/closed/LICENSE", None, UNRECOGNISED, "license_file", "a/closed/LICENSE"),
        ("a/closed/z.c", "", UNRECOGNISED, "inherited", "a/closed/LICENSE"),
        (
            "a/src/license_utils.py",
            "def check(): pass",
            "MIT",
            "inherited",
            "a/LICENSE",
        ),
        ("a/src/LICENSE.java", GPL_HEADER, "GPL-2.0", "notice", "a/src/LICENSE.java"),
        ("a/src/driver_license.txt", "Renew in May.", "MIT", "inherited", "a/LICENSE"),
        (
            "a/src/bare.c",
            "// Copyright (c) 2020. All rights reserved.",
            "MIT",
            "inherited",
            "a/LICENSE",
        ),
        (
            "a/old/COPYING.LIB",
            TEMPLATES["LGPL-2.1"][-1],
            "LGPL-2.1",
            "license_file",
            "a/old/COPYING.LIB",
        ),
        ("a/old/z.c", "", "LGPL-2.1", "inherited", "a/old/COPYING.LIB"),
        *(
            case
            for path in ("b/LICENSE.MIT", "c/MIT-LICENSE", "d/license-mit.txt")
            for case in [
                (path, mit_text, "MIT", "license_file", path),
                (f"{path[0]}/z.c", "", "MIT", "inherited", path),
            ]
        ),
        *(
            (
                f"a/{spdx_id}",
                f"All rights reserved.\nSPDX-License-Identifier: {spdx_id}",
                UNRECOGNISED,
                "notice",
                f"a/{spdx_id}",
            )
            for spdx_id in ("EPL-2.0", "BUSL-1.1", "SSPL-1.0")
        ),
        (
            "ab/z.c",
            "They lost their driving license under the bridge.",
            None,
            None,
            None,
        ),
        ("", "", None, None, None),
        (None, "All rights reserved.", ALL_RIGHTS_RESERVED, "notice", None),
        (None, None, None, None, None),
        *(
            ("a/hot/same.txt", body, "MIT", "inherited", "a/LICENSE")
            for body in EDGE_CASE_TEXTS * 3
        ),
    ]
    files_df = with_conflicting_columns(
        frame([(None, *case[:2]) for case in cases], FILES_SCHEMA),
        "license",
        "directory",
        "names",
    )
    result_df = scan_licenses(files_df)["path", "license", "origin", "license_path"]
    assert_same_rows(
        collect_rows(result_df), [(path, *expected) for path, _, *expected in cases]
    )


def test_license_file_is_classified_by_its_full_text(frame):
    paths = (resources.files("placeknit.llm") / "license_texts").iterdir()
    license_texts = {
        path.name.removesuffix(".txt"): path.read_text("utf-8") for path in paths
    }
    assert {"MPL-2.0", "CC0-1.0", "BSD-2-Clause", "BSD-3-Clause"} <= set(license_texts)
    # Synthetic additions: a copyright holder, and a line that on its own is an exact match for another license.
    header = "Copyright (c) 2020 A. Nonymous\nAll rights reserved.\n\n"
    footer = "\nIcons:\nLicensed under CC BY 4.0.\n"
    rows = [
        (0, f"{name}/{i}/{relative_path}", content)
        for name, body in license_texts.items()
        for i, full_text in enumerate([body, header + body + footer])
        for relative_path, content in [("LICENSE", full_text), ("src/main.c", "")]
    ]
    result_df = scan_licenses(frame(rows, FILES_SCHEMA))["path", "license"]
    assert_same_rows(
        collect_rows(result_df), [(path, path.split("/")[0]) for _, path, _ in rows]
    )


def test_empty_input(frame):
    assert collect_rows(scan_licenses(frame([], FILES_SCHEMA))) == []
