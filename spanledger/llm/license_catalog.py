"""License sentence patterns, and the rules that map sentence sequences to licenses.

The patterns expect normalized sentences: lowercase, American spelling, punctuation replaced by
single spaces, and versions written as ``v 2`` or ``v 2.1``.
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "reserved",
)

# Keyword prefilter: sentences with none of these are unrelated to licensing and are never normalized.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "public domain",
    "creative",
    "acknowledg",
    "gpl",
    "cc0",
    "cc by",
    "cc-by",
    "apache",
    "bsd",
    "under mit",
)

# Patterns for negated license grants and for generic mentions of a license.
DENIAL_PATTERN = (
    r"(?:\bnot|\bnever|\bno longer|n t) (?:be |been )?"
    r"(?:licensed|released|distributed|published|available|provided) under\b"
)
MENTION_PATTERN = r"\blicensed?\b"


class LicenseRule(NamedTuple):
    """A rule that matches a license when its sentences appear consecutively and in order."""

    license: str
    terms: str
    sentences: tuple[str, ...]


_GRANT = (
    r"\b(?:(?:licensed|released|distributed|published|available|provided|modify it) under"
    r"(?: \S+){0,9}?|(?:governed by|covered by|subject to)(?: \S+){0,5}?"
    r"|(?:^license|license identifier)(?:(?: \S+){1,3} (?:or|and))?) "
)
_GNU = r"(?:gnu )?(?:%sgeneral public license|%sgpl)"
_VERSION = r"(?: [a-z]+){0,10}? %s(?![.\d])"
_CC = r"(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)"
_SA = r" (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv\w*)"
_GPL = r"(?<!lesser |library |affero )" + _GNU % ("", "")
_LGPL = _GNU % ("(?:lesser|library) ", "l")
_AGPL = _GNU % ("affero ", "a")

# The identifier, category and name pattern of each license in single-sentence grants.
_LICENSE_NAMES = (
    ("AGPL-3.0", "copyleft", _AGPL),
    ("LGPL-2.1", "copyleft", _LGPL + _VERSION % r"2\.1"),
    ("LGPL-3.0", "copyleft", _LGPL + _VERSION % "3"),
    ("LGPL", "copyleft", rf"{_LGPL}(?!{_VERSION % r'(?:2\.1|3)'})"),
    ("GPL-2.0", "copyleft", _GPL + _VERSION % "2"),
    ("GPL-3.0", "copyleft", _GPL + _VERSION % "3"),
    ("GPL", "copyleft", rf"{_GPL}(?!{_VERSION % '[23]'})"),
    ("MPL-2.0", "copyleft", r"(?:mozilla public license|mpl)(?: v)? 2"),
    ("EPL-2.0", "copyleft", r"(?:eclipse public license|epl)(?: v)? 2"),
    ("Apache-2.0", "permissive", r"apache(?: software)?(?: license)?(?: v)? 2"),
    ("MIT", "permissive", r"mit"),
    ("ISC", "permissive", r"isc"),
    ("BSD-3-Clause", "permissive", r"(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"),
    ("BSD-2-Clause", "permissive", r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    ("BSL-1.0", "permissive", r"(?:boost software license|bsl 1)"),
    ("CC-BY-NC-ND", "noncommercial", _CC + _NC + _ND),
    ("CC-BY-NC-SA", "noncommercial", _CC + _NC + _SA),
    ("CC-BY-NC", "noncommercial", f"{_CC}{_NC}(?!{_SA}|{_ND})"),
    ("CC-BY-ND", "no_derivatives", _CC + _ND),
    ("CC-BY-SA", "copyleft", _CC + _SA),
    ("CC-BY", "permissive", f"{_CC}(?!{_NC}|{_SA}|{_ND})"),
    ("CC0-1.0", "public_domain", r"(?:cc0|creative commons zero)"),
    ("Unlicense", "public_domain", r"unlicense"),
)

# Key phrases that identify the sentences of standard license texts and headers, in text order.
SENTENCES = {
    "copyright": r"\bcopyright (?:c |copyright )?\d{4}",
    "all_rights_reserved": r"\ball rights reserved\b",
    **{f"grant_{name}": rf"{_GRANT}{pattern}\b" for name, _, pattern in _LICENSE_NAMES},
    "or_later": r"\bany later version\b|\d or later\b",
    "apache_comply": r"you may not use this file except in compliance with the license",
    "apache_obtain": r"you may obtain a copy of the license at",
    "apache_as_is": r"distributed under the license is distributed on an as is basis",
    "apache_see": r"see the license for the specific language governing permissions",
    "gnu_no_warranty": r"distributed in the hope that it will be useful but without any warranty",
    "gnu_see": r"general public license for more details",
    "gnu_copy": r"you should have received a copy of the gnu",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"copyright notice and this permission notice shall be included in all copies",
    "mit_as_is": r"the software is provided as is without warranty of any kind",
    "isc_permission": r"permission to use copy modify and (?:or )?distribute this software for any",
    "isc_as_is": r"the software is provided as is and the authors? disclaims? all warranties",
    "bsd_permission": r"redistribution and use in source and binary forms with or without modif",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorse": r"used to endorse or promote products derived from this software",
    "bsd_as_is": r"as is and any express or implied warranties",
    "unlicense_release": r"free and unencumbered software released into the public domain",
    "public_domain": r"\b(?:is|hereby) (?:placed in|dedicated to|in) the public domain\b",
}

_BSD = ("bsd_permission", "bsd_source", "bsd_binary")

# A rule consumes the sentences it matches, so longer rules must precede their subsequences.
RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", (*_BSD, "bsd_advertising", "bsd_endorse")
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD, "bsd_endorse")),
    LicenseRule("BSD-2-Clause", "permissive", (*_BSD, "bsd_as_is")),
    LicenseRule("MIT", "permissive", ("mit_permission", "mit_notice")),
    LicenseRule("MIT-0", "permissive", ("mit_permission", "mit_as_is")),
    LicenseRule("ISC", "permissive", ("isc_permission", "isc_as_is")),
    LicenseRule("Unlicense", "public_domain", ("unlicense_release",)),
    *(
        LicenseRule(f"{name}-or-later", "copyleft", (f"grant_{name}", "or_later"))
        for name in ("AGPL-3.0", "LGPL-2.1", "LGPL-3.0", "GPL-2.0", "GPL-3.0")
    ),
    *(
        LicenseRule(name, category, (f"grant_{name}",))
        for name, category, _ in _LICENSE_NAMES
    ),
    LicenseRule("Public-Domain", "public_domain", ("public_domain",)),
    LicenseRule("All-Rights-Reserved", "reserved", ("all_rights_reserved",)),
)
