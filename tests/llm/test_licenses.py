"""Tests for license detection. The copyright holders and the custom license are fictitious."""

import re
import textwrap
from pathlib import Path

import pytest

from lanemeter.llm.license_texts import ALL_RIGHTS_RESERVED, DIGESTS, TEXTS, known_texts
from lanemeter.llm.licenses import license_digests_query, scan_licenses
from tests.llm.brute_force import sha256
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    load_sample_texts,
)
from tests.support import make_df

SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def read_system_license(license_id: str) -> str:
    filenames = (
        license_id,
        license_id.removesuffix(".0"),
        license_id.partition("-")[0],
    )
    return next(
        SYSTEM_LICENSES_DIR / name
        for name in filenames
        if (SYSTEM_LICENSES_DIR / name).exists()
    ).read_text()


def rewrap_paragraphs(text: str, width: int) -> str:
    """Rewrap paragraphs to the given width, except those containing a copyright line."""
    return "\n\n".join(
        (
            paragraph
            if "Copyright" in paragraph
            else textwrap.fill(" ".join(paragraph.split()), width)
        )
        for paragraph in re.split(r"\n[\s*]*\n", text)
    )


def test_each_known_text_matches_only_its_own_license(spark):
    license_ids, texts = zip(*known_texts())
    actual = collect_by_id(scan_licenses(documents(spark, texts)), "licenses", "scope")
    assert actual == {
        doc_id: ([license_id], "document")
        for doc_id, license_id in enumerate(license_ids)
    }


def test_matching_ignores_formatting_but_rejects_changed_wording(spark):
    mit, bsd = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
    commented_mit = textwrap.fill(
        mit.upper(), 50, initial_indent=" * ", subsequent_indent=" * "
    )
    bsd_variant = (
        re.sub(r"\d\. ", "- ", bsd).replace("HOLDER", "OWNER").replace('"', "”")
    )
    notices = "# SPDX-License-Identifier: MIT\nAll rights reserved\nall rights reserved"
    cases = {
        f"/* Copyright (c) 2020 A. Body\r\n{commented_mit} */": (["MIT"], "document"),
        f"The MIT Licence\n© Somebody\n{mit.replace(' and ', ' & ')}": (
            ["MIT"],
            "document",
        ),
        f"Copyright 1999 X\nAll rights reserved.\n\n{bsd_variant}": (
            ["BSD-3-Clause"],
            "document",
        ),
        TEXTS["Apache-2.0"].replace("http", "https"): (["Apache-2.0"], "document"),
        f"{generate_text(0, 20)}\n \n{TEXTS['MPL-2.0']}\n\n{generate_text(1, 20)}": (
            ["MPL-2.0"],
            "paragraph",
        ),
        f"{EDGE_CASE_TEXTS[-1]}\n{notices}": ([ALL_RIGHTS_RESERVED, "MIT"], "line"),
        mit.replace("hereby granted", "not granted"): ([], None),
        f"{mit} The Software shall be used for Good.": ([], None),
        "It was never released under the MIT License.": ([], None),
        "Copyright 2020 Nobody": ([], None),
    }
    actual = collect_by_id(
        scan_licenses(documents(spark, [*cases, *EDGE_CASE_TEXTS])), "licenses", "scope"
    )
    assert actual == dict(
        enumerate([*cases.values(), *[([], None)] * len(EDGE_CASE_TEXTS)])
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="This system keeps no licence texts."
)
def test_detects_published_licenses_regardless_of_line_wrapping(spark):
    cases = {}
    for license_id, _ in DIGESTS:
        full_text = read_system_license(license_id)
        terms = "".join(full_text.partition("END OF TERMS AND CONDITIONS")[:2])
        for text in (
            full_text,
            terms,
            *(rewrap_paragraphs(terms, width) for width in range(60, 101, 5)),
        ):
            cases[text] = ([license_id], "document")
    for license_id in ("GPL-2.0", "GPL-3.0", "LGPL-2.1"):
        cases[read_system_license(license_id).partition("How to Apply")[2]] = (
            [license_id],
            "paragraph",
        )
    apache_header = read_system_license("Apache-2.0").partition(
        "third-party archives."
    )[2]
    cases[apache_header] = (["Apache-2.0"], "document")
    actual = collect_by_id(
        scan_licenses(documents(spark, list(cases))), "licenses", "scope"
    )
    assert actual == dict(enumerate(cases.values()))


def test_accepts_custom_license_catalog(spark):
    valid_rows = [
        ("B", "Do as you like."),
        ("A", "do as you like"),
        ("A", "DO AS YOU LIKE"),
    ]
    invalid_rows = [("C", None), ("D", "..."), (None, "Nothing")]
    catalog_df = make_df(
        spark, "license_id STRING, text STRING", valid_rows + invalid_rows
    )
    result_df = scan_licenses(
        documents(spark, ["Do as\nyou like!", "Nothing", None]), catalog_df
    )
    assert collect_by_id(result_df, "digest", "licenses") == {
        0: (sha256("do as you like"), ["A", "B"]),
        1: (sha256("nothing"), []),
        2: (sha256(""), []),
    }


def test_query_detects_license_notices_in_sample(spark, sample_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    assert collect_by_id(license_digests_query(spark, sample_dir), "licenses") == {
        doc_id: [
            license_id
            for notice, license_id in notices.items()
            if notice in text.split("\n")
        ]
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
