"""Test license detection on hand-labelled notices with fictional authors."""

import re

from shelfspark.llm import queries
from shelfspark.llm.license_rules import QUALIFIER_PATTERNS, RULES, SENTENCE_PATTERNS
from shelfspark.llm.license_scan import find_licenses
from tests.helpers import physical_plan
from tests.llm.corpora import (
    assert_rows_equal,
    make_corpus,
    edge_case_records,
    random_text,
)

GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
SOURCE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BINARY = " * 2. Redistributions in binary form must\n *    reproduce the above copyright notice.\n"
ENDORSEMENT = " * 3. Neither the name of Acme may be used to endorse or promote products derived from this software.\n"
MIT = "# Permission is hereby granted, free of charge,\n# to any person obtaining a copy of this software.\n#\n"
MIT_NOTICE = "# The above copyright notice and this permission notice shall be included in all copies."
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
ZLIB = """Permission is granted to anyone to use this software for any purpose, subject to these restrictions:

a. The origin of this software must not be misrepresented. If you use this software
   in a product, an acknowledgment would be appreciated but is not required.
b. Altered source versions must be plainly marked as such.
"""
ZLIB_NOTICE = (
    "c. This notice may not be removed or altered from any source distribution."
)

CASES = {
    GRANT
    + SOURCE
    + BINARY
    + ENDORSEMENT.replace("Acme", "Acme Inc.\n * nor others"): (
        ["BSD-3-Clause"],
        "permissive",
    ),
    GRANT + SOURCE + "Send a postcard to Acme Inc. " + BINARY[6:]: ([], "unknown"),
    f"{ISC} is hereby granted.": (["0BSD"], "permissive"),
    f"{ISC} is hereby granted, provided that the above copyright notice appears.": (
        ["ISC"],
        "permissive",
    ),
    ZLIB + ZLIB_NOTICE: (["Zlib"], "permissive"),
    ZLIB: ([], "unknown"),
    "     Apache License\n  Version 2.0, January 2004\n\nTerms and conditions": (
        ["Apache-2.0"],
        "permissive",
    ),
    "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": (
        ["LGPL-3.0"],
        "copyleft",
    ),
    "We compared the Apache License, Version 2.0 with the GNU General Public License.": (
        [],
        "none",
    ),
    "Acme licenses this file to you under the Apache License, Version 2.0.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "// Use of this source code is governed by a BSD-style\n// license.": (
        ["BSD"],
        "permissive",
    ),
    "Distributed under the Boost Software License, Version 1.0.": (
        ["BSL-1.0"],
        "permissive",
    ),
    "The contents of this file are subject to the Mozilla Public License Version 1.1.": (
        ["MPL-1.1"],
        "copyleft",
    ),
    "SPDX-License-Identifier: GFDL-1.3-or-later": (["GFDL-1.3-or-later"], "copyleft"),
    "SPDX-License-Identifier: EPL-2.0 OR BUSL-1.1": (
        ["EPL-2.0", "BUSL-1.1"],
        "restricted",
    ),
    "SPDX-License-Identifier: LicenseRef-Acme": ([], "unknown"),
    "Licensed under the Acme Community License.": ([], "unknown"),
    "Works distributed under this License stay free. Parts are provided under the same license.": (
        [],
        "none",
    ),
    GRANT + SOURCE + BINARY: (["BSD-2-Clause"], "permissive"),
    "Copyright Acme. All rights reserved.\n"
    + GRANT
    + SOURCE
    + BINARY
    + ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    GRANT + BINARY + SOURCE: ([], "unknown"),
    GRANT + SOURCE + "You must also send a postcard.\n" + BINARY: ([], "unknown"),
    MIT + MIT_NOTICE: (["MIT"], "permissive"),
    MIT: ([], "unknown"),
    "RELEASED   UNDER the mit\nLICENCE": (["MIT"], "permissive"),
    "This is not licensed under the MIT License.": ([], "none"),
    "She studied at MIT and lost her driving license. Version 2 is right.": (
        [],
        "none",
    ),
    "Licensed under the Apache License, Version 2.0 or the MIT license.": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "SPDX-License-Identifier: GPL-2.0+": (["GPL-2.0-or-later"], "copyleft"),
    "Distributed under the LGPLv2.1. Released under the MIT License.": (
        ["LGPL-2.1", "MIT"],
        "copyleft",
    ),
    "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
    "the Free Software Foundation; either version 3, or (at your option) any later version.": (
        ["GPL-3.0-or-later"],
        "copyleft",
    ),
    "In 2 parts, licensed under the GPL. 3 people wrote it.": (["GPL"], "copyleft"),
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License.": (
        ["CC-BY-NC-SA-3.0"],
        "restricted",
    ),
    "CC BY 4.0": (["CC-BY-4.0"], "permissive"),
    "This is free and unencumbered software released into the public domain.": (
        ["Unlicense"],
        "public_domain",
    ),
    "All rights reserved. All rights reserved.": (["All-Rights-Reserved"], "reserved"),
    f"{random_text(60_000, 1)} licensed under CC BY-ND 4.0": (
        ["CC-BY-ND-4.0"],
        "restricted",
    ),
    f"{random_text(9, 2)}. " * 5000
    + "Available under CC0.": (["CC0-1.0"], "public_domain"),
}


def test_rules_use_only_known_identifiers():
    assert {
        name for rule in RULES for name in rule.sequence
    } == SENTENCE_PATTERNS.keys() | QUALIFIER_PATTERNS.keys()


def test_classifies_license_notices_and_edge_cases(spark):
    records = [*enumerate(CASES), *edge_case_records()]
    result = find_licenses(make_corpus(spark, records)).select(
        "doc_id", "licenses", "category"
    )
    assert_rows_equal(
        result, [(doc_id, *CASES.get(text, ([], "none"))) for doc_id, text in records]
    )


def test_reports_unmatched_sentences(spark):
    result = find_licenses(
        make_corpus(spark, [(1, GRANT + BINARY + "Released under the ISC License.")])
    )
    expected = (
        1,
        ["bsd_grant", "bsd_binary", "under_isc"],
        ["ISC"],
        ["bsd_grant", "bsd_binary"],
        "unknown",
    )
    assert_rows_equal(result, [expected])
    assert find_licenses(make_corpus(spark, [])).count() == 0


def test_license_findings_on_full_dataset(spark, data_dir, documents):
    license_by_phrase = {
        "gnu general public license version 3": "GPL-3.0",
        "licensed under cc by nc 4 0": "CC-BY-NC-4.0",
        "released under the mit license": "MIT",
        "apache license version 2 0": "Apache-2.0",
        "all rights reserved": "All-Rights-Reserved",
    }

    def get_expected_license(text):
        normalized = " ".join(re.findall(r"\w+", (text or "").lower()))
        return next(
            (
                name
                for phrase, name in license_by_phrase.items()
                if phrase in normalized
            ),
            "",
        )

    expected = [(doc_id, get_expected_license(text)) for doc_id, text in documents]
    result = queries.license_findings(spark, data_dir)
    assert_rows_equal(result.select("doc_id", "licenses"), expected)
    assert not re.search("Python|Arrow|Pandas|Join", physical_plan(result))
