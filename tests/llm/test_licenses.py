"""Test license detection and inheritance. All files, copyright holders and repositories are fictional."""

import posixpath
import textwrap

from logloom.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from logloom.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.corpora import TextGenerator

FULL_TEXTS = dict(reversed(TEMPLATES))


def collect_license_scan(spark, rows, *columns):
    scanned_df = scan_licenses(
        spark.createDataFrame(rows, "repo STRING, path STRING, text STRING")
    )
    return {
        row[:2]: row[2:]
        for row in scanned_df.select("repo", "path", *columns).collect()
    }


def test_detects_notices_in_comments_anywhere_in_file(spark):
    generator = TextGenerator(0)

    def embed_in_source_file(notice):
        comment = textwrap.indent(
            textwrap.fill(f"Copyright 2031 Example Works\n{notice}", 60), " * "
        )
        return f"{generator.prose(generator.choice([0, 3_000]))}\n/*\n{comment}\n */\nint main() {{}}"

    cases = [(name, embed_in_source_file(text)) for name, text in TEMPLATES]
    cases += [
        ("MIT", "Distributed under the terms of the MIT licence."),
        (
            "MIT",
            "Copyright Example. All rights reserved. Licensed under the MIT License.",
        ),
        (
            "BSD-3-Clause",
            FULL_TEXTS["BSD-3-Clause"].replace(
                "the copyright holder", "Example Works Ltd"
            ),
        ),
        ("GPL-2.0", FULL_TEXTS["GPL-2.0"].replace("This program", "Frobnicator")),
        (RIGHTS_RESERVED, "© 2031 Example. ALL RIGHTS RESERVED"),
        (
            None,
            "I lost the license to drive, and with it the rights to use the car of the firm.",
        ),
        (
            None,
            "The copyright of this version of the story is the subject of a public dispute.",
        ),
    ]
    actual = collect_license_scan(
        spark, [("r", f"{i}.c", text) for i, (_, text) in enumerate(cases)], "license"
    )
    assert [actual["r", f"{i}.c"][0] for i in range(len(cases))] == [
        name for name, _ in cases
    ]


def test_header_takes_precedence_and_inheritance_is_limited_to_same_repo_ancestors(
    spark,
):
    files = {
        ("r", "LICENSE"): (FULL_TEXTS["MIT"], ("MIT", "license_file", "LICENSE")),
        ("r", "./src//a.c"): (None, ("MIT", "inherited", "LICENSE")),
        ("r", "src/b.c"): (FULL_TEXTS["ISC"], ("ISC", "header", "src/b.c")),
        ("r", "src/license.c"): ("", ("MIT", "inherited", "LICENSE")),
        ("r", "lib/COPYING.txt"): (
            "Ask us first.",
            (UNRECOGNISED, "license_file", "lib/COPYING.txt"),
        ),
        ("r", "lib/x/c.c"): ("", (UNRECOGNISED, "inherited", "lib/COPYING.txt")),
        ("r", "library/d.c"): ("", ("MIT", "inherited", "LICENSE")),
        ("r", None): ("", (None, None, None)),
        ("other", "src/a.c"): ("", (None, None, None)),
        (None, "LICENSE-MIT"): (
            FULL_TEXTS["MIT"],
            ("MIT", "license_file", "LICENSE-MIT"),
        ),
        (None, "LICENSE-ISC"): (
            FULL_TEXTS["ISC"],
            ("ISC", "license_file", "LICENSE-ISC"),
        ),
        (None, "e.c"): ("", ("ISC", "inherited", "LICENSE-ISC")),
    }
    actual = collect_license_scan(
        spark,
        [(*key, text) for key, (text, _) in files.items()],
        "license",
        "license_origin",
        "license_path",
    )
    assert actual == {key: expected for key, (_, expected) in files.items()}


def test_inheritance_matches_brute_force_ancestor_lookup(spark, large_plans):
    generator = TextGenerator(1)
    folders = [
        "/".join(generator.choices("abc", k=generator.randrange(6))) for _ in range(200)
    ]
    license_by_folder = {
        folder: generator.choice(["MIT", "ISC", "MPL-2.0"])
        for folder in folders[:30]
        if folder
    }
    rows = [
        ("r", f"{folder}/LICENSE", FULL_TEXTS[name])
        for folder, name in license_by_folder.items()
    ]
    rows += [
        ("r", posixpath.join(folder, f"{i}.c"), "code")
        for i, folder in enumerate(folders)
    ]

    def find_nearest_license(path):
        folder = posixpath.dirname(path)
        return license_by_folder.get(folder) or (
            find_nearest_license(folder) if folder else None
        )

    assert collect_license_scan(spark, rows, "license") == {
        (repo, path): (find_nearest_license(path),) for repo, path, _ in rows
    }


def test_all_bundled_licenses_are_listed_and_inherited(spark):
    bundled_text = f"{FULL_TEXTS['MIT']} {'Bundled with it comes another made-up package. ' * 2} {FULL_TEXTS['GPL-3.0']}"
    actual = collect_license_scan(
        spark, [("r", "LICENSE", bundled_text), ("r", "a.c", "")], "all_licenses"
    )
    assert list(actual.values()) == [(["GPL-3.0", "MIT"],)] * 2
