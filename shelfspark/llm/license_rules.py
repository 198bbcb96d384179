"""Licence sentence patterns and the rules that map sentence sequences to licences.

Sentence patterns are Java regular expressions matched against normalised text: lowercased, with
"licence" spelled "license" and each run of non-alphanumeric characters replaced by a single space.
"""

from __future__ import annotations

from dataclasses import dataclass

# Ordered from least to most restrictive. A document is assigned its most restrictive matching category.
CATEGORIES = (
    "none",
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "reserved",
)
NONE, PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, UNKNOWN, RESTRICTED, RESERVED = CATEGORIES

# Prefilter: every known sentence contains one of these keywords, so texts and sentences without any are skipped.
KEYWORD_PATTERN = (
    r"licen[cs]|right|domain|permission|redistribut|commons|under\b|cc\W{0,4}(?:by|0)"
    r"|software|source|advertis|reproduc"
)

_UNDER_PATTERN = (
    r"(?<!not )(?<!never )(?<!longer )"
    r"(?:(?:licensed|released|distributed|published|available|provided|modify (?:it|this document)|to you) under"
    r"(?: the terms of)?|license identifier)(?: either)?(?: the| an?)?"
)
_OR_UNDER_PATTERN = (
    rf"{_UNDER_PATTERN}(?: (?:\w+ ){{1,8}}?(?:or|and)(?: under)?(?: the)?)?"
)

# Sentences naming a licence not listed below get the identifier OTHER_LICENSE, which matches no rule.
OTHER_LICENSE = "under_other"
OTHER_LICENSE_PATTERN = rf"spdx license identifier \w|{_UNDER_PATTERN}(?: (?!(?:this|that|the|an?|any|such|same|other|of)\b)\w+){{1,5}} license"

# Clauses quoted from the licence texts.
_TERM_PATTERNS = {
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_keep_notice": r"the above copyright notice and this permission notice (?:\w+ ){0,5}shall be included",
    "boost_grant": r"permission is hereby granted free of charge to any person or organization obtaining a copy",
    "boost_keep_notice": r"the copyright notices in the software and this entire statement",
    "isc_grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "isc_keep_notice": r"or without fee is hereby granted provided that the above copyright notice",
    "bsd_grant": r"redistribution and use in source and binary forms",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_advertising": r"all advertising materials mentioning features or use",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "zlib_credit": r"if you use this software in a product an acknowledge?ment",
    "zlib_mark_changes": r"altered source versions must be plainly marked as such",
    "zlib_keep_notice": r"this notice may not be removed or altered from any source distribution",
    "unlicense_grant": r"this is free and unencumbered software",
    "public_domain": r"(?<!not )(?:released|dedicated|placed|is) (?:in|into|to) the public domain",
    "no_reproduction": r"no part of this \w+ may be reproduced",
    "rights_reserved": r"all rights reserved",
}

# Headings of full licence texts. The date distinguishes a heading from a mention of the licence.
_HEADING_PATTERNS = {
    "apache_2_heading": r"apache license version 2 0 january 2004",
    "gpl_2_heading": r"gnu general public license version 2 june 1991",
    "gpl_3_heading": r"gnu general public license version 3 29 june 2007",
    "lgpl_2_heading": r"gnu library general public license version 2 june 1991",
    "lgpl_2_1_heading": r"gnu lesser general public license version 2 1 february 1999",
    "lgpl_3_heading": r"gnu lesser general public license version 3 29 june 2007",
    "agpl_3_heading": r"gnu affero general public license version 3 19 november 2007",
    "gfdl_1_2_heading": r"gnu free documentation license version 1 2 november 2002",
    "gfdl_1_3_heading": r"gnu free documentation license version 1 3 3 november 2008",
}

# Notices that declare a licence by name.
_NOTICE_PATTERNS = {
    "under_mit": rf"{_OR_UNDER_PATTERN} mit",
    "under_isc": rf"{_OR_UNDER_PATTERN} isc",
    "under_zlib": rf"{_OR_UNDER_PATTERN} zlib",
    "under_boost": rf"{_OR_UNDER_PATTERN} (?:boost software license|bsl 1 0)",
    "under_bsd_0": rf"{_OR_UNDER_PATTERN} (?:0bsd|zero clause bsd)",
    "under_bsd_2": rf"{_OR_UNDER_PATTERN} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "under_bsd_3": rf"{_OR_UNDER_PATTERN} (?:bsd 3 clause|3 clause bsd|new bsd)",
    "under_bsd": rf"(?:{_OR_UNDER_PATTERN}|governed by a) bsd (?:style )?license",
    "under_apache": rf"{_OR_UNDER_PATTERN} apache",
    "under_mpl": rf"(?:{_OR_UNDER_PATTERN}|subject to(?: the terms of)? the) (?:mozilla public license|mpl)",
    "under_epl": rf"{_OR_UNDER_PATTERN} (?:eclipse public license|epl)",
    "under_odbl": rf"{_OR_UNDER_PATTERN} (?:open database license|odbl)",
    "under_gpl": rf"{_OR_UNDER_PATTERN}(?: gnu)? (?:general public license|gpl)",
    "under_lgpl": rf"{_OR_UNDER_PATTERN}(?: gnu)? (?:(?:lesser|library) general public license|lgpl)",
    "under_agpl": rf"{_OR_UNDER_PATTERN}(?: gnu)? (?:affero general public license|agpl)",
    "under_gfdl": rf"{_OR_UNDER_PATTERN}(?: gnu)? (?:free documentation license|gfdl)",
    "under_busl": rf"{_OR_UNDER_PATTERN} (?:business source license|busl)",
    "under_cc_by": rf"(?:{_OR_UNDER_PATTERN} |^)(?:cc by|creative commons attribution)",
    "under_cc0": rf"(?:{_OR_UNDER_PATTERN} |^)(?:cc0|creative commons (?:zero|cc0))",
    "under_unlicense": rf"{_OR_UNDER_PATTERN} unlicense",
}

SENTENCE_PATTERNS = _TERM_PATTERNS | _HEADING_PATTERNS | _NOTICE_PATTERNS

# Version and variant qualifiers. They only apply within a recognised sentence and are ignored elsewhere.
QUALIFIER_PATTERNS = {
    "v1": r"(?<![1-9] )1(?! [1-9]\b)",
    "v1_1": r"1 1",
    "v1_2": r"1 2",
    "v1_3": r"1 3",
    "v2": r"(?<!\b1 )2(?! [1-9]\b| clause)",
    "v2_1": r"2 1",
    "v3": r"(?<!\b1 )3(?! [1-9]\b| clause)",
    "v4": r"4(?! [1-9]\b| clause)",
    "or_later": r"or later|any later version",
    "non_commercial": r"nc|non ?commercial",
    "no_derivatives": r"nd|no ?deriv(?:ative)?s",
    "share_alike": r"sa|share ?alike",
}


@dataclass(frozen=True)
class LicenseRule:
    """A rule that maps a contiguous sequence of identifiers to a licence.

    Attributes:
        is_fallback: apply the rule only if no non-fallback rule matches. Needed because most open
            licences are preceded by an "all rights reserved" copyright line.
    """

    license: str
    category: str
    sequence: tuple[str, ...]
    is_fallback: bool = False


def _build_versioned_rules(
    name: str,
    category: str,
    prefix: tuple[str, ...],
    *versions: str,
    has_later: bool = False,
):
    """Yield rules for the given licence versions, then an unversioned rule for notices matching none of them."""
    for version in versions:
        versioned_sequence = (
            *prefix,
            "v" + version.removesuffix(".0").replace(".", "_"),
        )
        if has_later:
            yield LicenseRule(
                f"{name}-{version}-or-later",
                category,
                (*versioned_sequence, "or_later"),
            )
        yield LicenseRule(f"{name}-{version}", category, versioned_sequence)
    yield LicenseRule(name, category, prefix)


_BSD_CLAUSES = ("bsd_grant", "bsd_source", "bsd_binary")

# Rules are applied in order and consume their matches, so longer sequences must come before their prefixes.
RULES = (
    LicenseRule("MIT", PERMISSIVE, ("mit_grant", "mit_keep_notice")),
    LicenseRule("MIT", PERMISSIVE, ("under_mit",)),
    LicenseRule("BSL-1.0", PERMISSIVE, ("boost_grant", "boost_keep_notice")),
    LicenseRule("BSL-1.0", PERMISSIVE, ("under_boost",)),
    LicenseRule(
        "Zlib",
        PERMISSIVE,
        (
            "zlib_grant",
            "zlib_origin",
            "zlib_credit",
            "zlib_mark_changes",
            "zlib_keep_notice",
        ),
    ),
    LicenseRule("Zlib", PERMISSIVE, ("under_zlib",)),
    LicenseRule("ISC", PERMISSIVE, ("isc_grant", "isc_keep_notice")),
    LicenseRule("ISC", PERMISSIVE, ("under_isc",)),
    LicenseRule("0BSD", PERMISSIVE, ("isc_grant",)),
    LicenseRule("0BSD", PERMISSIVE, ("under_bsd_0",)),
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        (*_BSD_CLAUSES, "bsd_advertising", "bsd_endorsement"),
    ),
    LicenseRule("BSD-3-Clause", PERMISSIVE, (*_BSD_CLAUSES, "bsd_endorsement")),
    LicenseRule("BSD-3-Clause", PERMISSIVE, ("under_bsd_3",)),
    LicenseRule("BSD-2-Clause", PERMISSIVE, _BSD_CLAUSES),
    LicenseRule("BSD-2-Clause", PERMISSIVE, ("under_bsd_2",)),
    LicenseRule("BSD", PERMISSIVE, ("under_bsd",)),
    LicenseRule("Apache-2.0", PERMISSIVE, ("apache_2_heading",)),
    LicenseRule("GPL-2.0", COPYLEFT, ("gpl_2_heading",)),
    LicenseRule("GPL-3.0", COPYLEFT, ("gpl_3_heading",)),
    LicenseRule("LGPL-2.0", COPYLEFT, ("lgpl_2_heading",)),
    LicenseRule("LGPL-2.1", COPYLEFT, ("lgpl_2_1_heading",)),
    LicenseRule("LGPL-3.0", COPYLEFT, ("lgpl_3_heading",)),
    LicenseRule("AGPL-3.0", COPYLEFT, ("agpl_3_heading",)),
    LicenseRule("GFDL-1.2", COPYLEFT, ("gfdl_1_2_heading",)),
    LicenseRule("GFDL-1.3", COPYLEFT, ("gfdl_1_3_heading",)),
    *_build_versioned_rules("Apache", PERMISSIVE, ("under_apache",), "1.1", "2.0"),
    *_build_versioned_rules("MPL", COPYLEFT, ("under_mpl",), "1.1", "2.0"),
    *_build_versioned_rules("EPL", COPYLEFT, ("under_epl",), "1.0", "2.0"),
    *_build_versioned_rules("ODbL", COPYLEFT, ("under_odbl",), "1.0"),
    *_build_versioned_rules(
        "GPL", COPYLEFT, ("under_gpl",), "1.0", "2.0", "3.0", has_later=True
    ),
    *_build_versioned_rules(
        "LGPL", COPYLEFT, ("under_lgpl",), "2.0", "2.1", "3.0", has_later=True
    ),
    *_build_versioned_rules("AGPL", COPYLEFT, ("under_agpl",), "3.0", has_later=True),
    *_build_versioned_rules(
        "GFDL", COPYLEFT, ("under_gfdl",), "1.1", "1.2", "1.3", has_later=True
    ),
    *_build_versioned_rules("BUSL", RESTRICTED, ("under_busl",), "1.1"),
    *_build_versioned_rules(
        "CC-BY-NC-ND",
        RESTRICTED,
        ("under_cc_by", "non_commercial", "no_derivatives"),
        "2.0",
        "3.0",
        "4.0",
    ),
    *_build_versioned_rules(
        "CC-BY-NC-SA",
        RESTRICTED,
        ("under_cc_by", "non_commercial", "share_alike"),
        "2.0",
        "3.0",
        "4.0",
    ),
    *_build_versioned_rules(
        "CC-BY-NC", RESTRICTED, ("under_cc_by", "non_commercial"), "2.0", "3.0", "4.0"
    ),
    *_build_versioned_rules(
        "CC-BY-ND", RESTRICTED, ("under_cc_by", "no_derivatives"), "2.0", "3.0", "4.0"
    ),
    *_build_versioned_rules(
        "CC-BY-SA", COPYLEFT, ("under_cc_by", "share_alike"), "2.0", "3.0", "4.0"
    ),
    *_build_versioned_rules("CC-BY", PERMISSIVE, ("under_cc_by",), "2.0", "3.0", "4.0"),
    LicenseRule("CC0-1.0", PUBLIC_DOMAIN, ("under_cc0",)),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, ("unlicense_grant", "public_domain")),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, ("under_unlicense",)),
    LicenseRule("Public-Domain", PUBLIC_DOMAIN, ("public_domain",)),
    LicenseRule("All-Rights-Reserved", RESERVED, ("no_reproduction",)),
    LicenseRule(
        "All-Rights-Reserved", RESERVED, ("rights_reserved",), is_fallback=True
    ),
)
