import hashlib
import textwrap

from ludex.llm import queries
from ludex.llm.license_catalog import FULL_TEXTS, known_licenses
from ludex.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, corpus, generate_text, table
from tests.support import table_rows

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
NOTICES = {
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def scan(spark, texts: list, catalog_df=None) -> list[tuple]:
    result_df = scan_licenses(
        corpus(spark, enumerate(texts)), catalog_df or known_licenses(spark)
    )
    return [(row.licenses, row.is_license) for row in sorted(result_df.collect())]


def test_full_text_match_ignores_formatting_but_not_wording(spark):
    # The copyright holders are fictional.
    respelled = (
        MIT.replace("sublicense", "sub-licence")
        .replace("HOLDERS", "OWNERS")
        .replace(" and to", " & to")
    )
    commented = textwrap.indent(textwrap.fill(respelled.upper(), 60), " * ").replace(
        "\n", "\r\n"
    )
    renumbered = (
        BSD.replace("1. ", " (a) ").replace("2. ", "* ").replace("3. ", "iii) ")
    )
    cases = {
        f"MIT License\n\nCopyright (c) 2020 Jo Example\n\n{MIT}": (["MIT"], True),
        f"/* © Example Ltd\r\n{commented}\r\n */": (["MIT"], True),
        f"Copyright 1999 Example\nAll rights reserved.\n{renumbered}": (
            ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
            True,
        ),
        f"{generate_text(1, 200_000)}\n#\n{MIT}\n\nmore\n// SPDX-License-Identifier: MPL-2.0": (
            ["MIT", "MPL-2.0"],
            False,
        ),
        MIT.replace("free of charge", "for a fee"): ([], False),
        f"{MIT} Not for resale.": ([], False),
        "This is not released under the MIT License.": ([], False),
    }
    assert scan(spark, [*cases, *EDGE_CASE_TEXTS]) == [
        *cases.values(),
        *[([], False)] * len(EDGE_CASE_TEXTS),
    ]


def test_supports_custom_catalog_too_large_to_broadcast(spark, as_if_huge):
    rows = [
        ("House", "Do as you like."),
        ("Twin", "do as YOU like"),
        ("Blank", "..."),
        (None, "one"),
        ("None", None),
    ]
    actual = scan(
        spark,
        ["Do, as you like!"] * 9 + ["", "one"],
        table(spark, rows, "license string, text string"),
    )
    assert actual == [(["House", "Twin"], True)] * 9 + [([], False)] * 2


def test_rows_with_same_id_are_treated_as_one_document(spark):
    rows = [
        (None, "Licensed under MIT"),
        (None, "x\nLicensed under ISC"),
        (1, "Some Licence."),
        (1, "Some Licence."),
    ]
    actual = {
        row.doc_id: row
        for row in scan_licenses(corpus(spark, rows), known_licenses(spark)).collect()
    }
    assert (actual[None].licenses, actual[1].digest) == (
        ["ISC", "MIT"],
        hashlib.sha256(b"somelicense").hexdigest(),
    )


def test_detects_license_notices_in_sample_documents(spark, store_dir):
    expected = {
        row["doc_id"]: sorted(
            {NOTICES[line] for line in row["text"].split("\n") if line in NOTICES}
        )
        for row in table_rows(store_dir, "documents")
    }
    assert {
        row.doc_id: row.licenses
        for row in queries.license_scan(spark, store_dir).collect()
    } == expected
