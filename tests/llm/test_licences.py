import random
import textwrap

from recallyard.llm.licence_templates import RIGHTS_RESERVED, default_templates
from recallyard.llm.licences import detect_licences, scan_licences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    prose,
    collect_sorted_rows,
)
from tests.support import make_df

MIT = "Released under the MIT License."
GPL = "This work is licensed under the GNU General Public License, version 3."


def detect_text_licences(spark, texts, **options):
    result_df = detect_licences(
        make_documents_df(spark, list(enumerate(texts))), **options
    )
    return [
        licence
        for _, licence in sorted(collect_sorted_rows(result_df, "doc_id", "licence"))
    ]


def test_detects_every_template_in_embedded_comment(spark):
    rng = random.Random(10)
    templates = default_templates()
    comments = [
        textwrap.indent(textwrap.fill(template, 40), " * ") for _, template in templates
    ]
    texts = [f"{prose(rng, 20)}\n{comment}\n{prose(rng, 99)}" for comment in comments]
    assert detect_text_licences(spark, texts) == [licence for licence, _ in templates]


def test_detects_licence_variants_and_ignores_ordinary_prose(spark):
    cases = {
        "This library is distributed under the terms of the MIT license": "MIT",
        "Copyright 2020 Example. All rights reserved.": RIGHTS_RESERVED,
        f"All rights reserved.\nWritten by Ada, Bo and Cy.\n{MIT}": "MIT",
        f"{prose(random.Random(11), 300_000)}\n{GPL}": "GPL-3.0",
        "The car was parked under the bridge, and the license of the owner had expired.": None,
        "This is free and it is in the hope that one of the names will be of use.": None,
    } | dict.fromkeys(EDGE_CASE_TEXTS)
    assert detect_text_licences(spark, list(cases)) == list(cases.values())


def test_custom_templates_replace_defaults(spark):
    custom_templates = [("House", "for use within our house only")]
    texts = ["For use within our house only!", MIT]
    assert detect_text_licences(spark, texts, templates=custom_templates) == [
        "House",
        None,
    ]


def test_files_inherit_from_nearest_licence_file(spark):
    cases = [
        ("a/LICENSE", MIT, "MIT", "a/LICENSE", False),
        ("a/x.py", "code", "MIT", "a/LICENSE", True),
        ("a/x.py", "code", "MIT", "a/LICENSE", True),
        ("/a//b/./c/y.py", None, "MIT", "a/LICENSE", True),
        ("a/own.py", GPL, "GPL-3.0", "a/own.py", False),
        ("a/lib/COPYING.txt", GPL, "GPL-3.0", "a/lib/COPYING.txt", False),
        ("a/lib/deep/z.c", "", "GPL-3.0", "a/lib/COPYING.txt", True),
        ("a/library/z.c", "", "MIT", "a/LICENSE", True),
        ("a/closed/LICENSE", "Ask us first.", None, "a/closed/LICENSE", False),
        ("a/closed/s.c", "", None, "a/closed/LICENSE", True),
        ("b/LICENSE-GPL", GPL, "GPL-3.0", "b/LICENSE-GPL", False),
        ("b/LICENSE-MIT", MIT, "MIT", "b/LICENSE-MIT", False),
        ("b/tie.c", "", "MIT", "b/LICENSE-MIT", True),
        ("c/license.py", "", None, None, False),
        ("", "", None, None, False),
        (None, MIT, "MIT", None, False),
        (None, "", None, None, False),
    ]
    files_df = make_df(
        spark, "doc_id bigint, path string, text string", [(1, *c[:2]) for c in cases]
    )
    actual = collect_sorted_rows(
        scan_licences(files_df), "path", "licence", "licence_path", "inherited"
    )
    assert actual == sort_rows((path, *expected) for path, _, *expected in cases)


def test_lists_all_licences_in_file_or_directory(spark):
    both_licences = ["GPL-3.0", "MIT"]
    cases = [
        (
            "a/mixed.c",
            f"{MIT} {prose(random.Random(14), 30)} {GPL} one two three four {MIT}",
            both_licences,
        ),
        ("a/plain.c", "code", []),
        ("b/LICENSE-GPL", GPL, ["GPL-3.0"]),
        ("b/LICENSE-MIT", MIT, ["MIT"]),
        ("b/dual.c", None, both_licences),
        ("b/own.c", MIT, ["MIT"]),
        ("b/closed/LICENSE", "Ask us first.", []),
        ("b/closed/s.c", "code", []),
    ]
    files_df = make_df(
        spark, "doc_id bigint, path string, text string", [(1, *c[:2]) for c in cases]
    )
    actual = collect_sorted_rows(scan_licences(files_df), "path", "all_licences")
    assert actual == sort_rows((path, licences) for path, _, licences in cases)
