"""Patterns for known license sentences, and the rules that map them to licenses.

Each pattern must match a whole normalized sentence: lowercased, with every run of non-alphanumeric
characters collapsed to one space, and ``licence`` replaced by ``license``.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A rule that detects ``license`` when ``sentences`` appear in order and close together."""

    license: str
    category: str
    sentences: tuple[str, ...]


_VERSION = "(?:either )?(?:version |v ?)?"
_PUBLISHED = "(?:as published by the free software foundation )?"
_CC = "(?:cc by|creative commons attribution)"
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = " (?:nd|no ?deriv(?:ative)?s)"
_CC_VERSION = "(?: [1-4] [05])?(?: international| unported| generic)?"


def _build_gnu_pattern(long_name: str, short_name: str, version: str) -> str:
    name = f"(?:gnu )?(?:{long_name} public license(?: {short_name})?|{short_name})"
    return f"{name} ?{_PUBLISHED}{_VERSION}{version}"


# Maps each SPDX identifier to its category and a pattern for the license's name.
# More restrictive licenses come first.
_NAMED_LICENSES = {
    "CC-BY-NC-ND": ("noncommercial", _CC + _NC + _ND + _CC_VERSION),
    "CC-BY-NC-SA": ("noncommercial", _CC + _NC + _SA + _CC_VERSION),
    "CC-BY-NC": ("noncommercial", _CC + _NC + _CC_VERSION),
    "CC-BY-ND": ("no-derivatives", _CC + _ND + _CC_VERSION),
    "AGPL-3.0": ("copyleft", _build_gnu_pattern("affero general", "agpl", "3(?: 0)?")),
    "GPL-3.0": ("copyleft", _build_gnu_pattern("general", "gpl", "3(?: 0)?")),
    "GPL-2.0": ("copyleft", _build_gnu_pattern("general", "gpl", "2(?: 0)?")),
    "GPL": ("copyleft", "(?:gnu )?(?:general public license|gpl)"),
    "LGPL-3.0": ("copyleft", _build_gnu_pattern("lesser general", "lgpl", "3(?: 0)?")),
    "LGPL-2.1": ("copyleft", _build_gnu_pattern("lesser general", "lgpl", "2 1")),
    "GFDL": (
        "copyleft",
        f"(?:gnu free documentation license|gfdl)(?: {_VERSION}1 [1-3])?",
    ),
    "CC-BY-SA": ("copyleft", _CC + _SA + _CC_VERSION),
    "MPL-2.0": ("copyleft", f"(?:mozilla public license|mpl) {_VERSION}2(?: 0)?"),
    "EPL": ("copyleft", f"(?:eclipse public license|epl)(?: {_VERSION}[12] 0)?"),
    "Apache-2.0": (
        "permissive",
        f"apache (?:software )?(?:license )?{_VERSION}2(?: 0)?",
    ),
    "CC-BY": ("permissive", _CC + _CC_VERSION),
    "BSD-4-Clause": ("permissive", "(?:bsd 4 clause|4 clause bsd|original bsd)"),
    "BSD-3-Clause": (
        "permissive",
        "(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
    ),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    "MIT": ("permissive", "(?:mit|expat)"),
    "ISC": ("permissive", "isc"),
    "Zlib": ("permissive", "zlib"),
    "CC0-1.0": (
        "public-domain",
        "(?:cc0|creative commons (?:cc0|zero))(?: 1 0)?(?: universal)?",
    ),
    "Unlicense": ("public-domain", "unlicense"),
}

# Patterns for the text before and after the license name in a grant sentence.
GRANT_PREFIX = (
    "(?<![^ ])(?:"
    "(?:licensed|released|distributed|published|provided|available|modify it|modify this document)"
    " under (?:the terms (?:and conditions )?of )?"
    "|^this source code form is subject to the terms of "
    "|^spdx license identifier |^license )(?:the |an? )?"
)
GRANT_SUFFIX = "(?: (?:public )?license)?(?: (?:only|or|of the|the license|see|which|as|https?)(?: .*)?)?"

# A grant is ignored if one of these words precedes it in the sentence.
NEGATION = "(?<![^ ])(?:not|never|no|neither|if|whether|unless) "

# Sentences that grant a license by name, as a map from sentence id to license name pattern.
GRANTS = {f"grants:{name}": pattern for name, (_, pattern) in _NAMED_LICENSES.items()}

# Patterns for sentences from the license texts themselves.
CLAUSES = {
    "mit:grant": "permission is hereby granted free of charge to any person obtaining a copy .*",
    "mit:notice": "the above copyright notice and this permission notice .*shall be included in .*",
    "isc:grant": "permission to use copy modify and (?:or )?distribute this software for any "
    "purpose with or without fee is hereby granted provided that .*",
    "bsd:grant": "redistribution and use in source and binary forms with or without modification "
    "are permitted provided that .*",
    "bsd:source": "(?:\\d )?redistributions of source code must retain the above copyright .*",
    "bsd:binary": "(?:\\d )?redistributions in binary form must reproduce the above copyright .*",
    "bsd:advertising": "(?:\\d )?all advertising materials mentioning features or use of .*",
    "bsd:endorsement": "(?:\\d )?(?:neither )?the names? of .* to endorse or promote products .*",
    "zlib:grant": "permission is granted to anyone to use this software for any purpose including "
    "commercial applications .*",
    "zlib:origin": "(?:\\d )?the origin of this software must not be misrepresented.*",
    "apache:title": "apache license version 2 0 january 2004.*",
    "apache:terms": "terms and conditions for use reproduction and distribution",
    "agpl3:title": "gnu affero general public license version 3 19 november 2007.*",
    "gpl3:title": "gnu general public license version 3 29 june 2007.*",
    "gpl2:title": "gnu general public license version 2 june 1991.*",
    "lgpl3:title": "gnu lesser general public license version 3 29 june 2007.*",
    "lgpl2:title": "gnu lesser general public license version 2 1 february 1999.*",
    "gnu:verbatim": ".{0,120}everyone is permitted to copy and distribute verbatim copies of .*",
    "unlicense:release": "this is free and unencumbered software released into the public domain",
    "unlicense:freedom": "anyone is free to copy modify publish use compile sell or distribute .*",
    "no-warranty": "th(?:e|is) software is provided (?:by .{1,80} )?as is.*",
    "public-domain": "this \\w+ (?:is|has been) (?:hereby )?(?:\\w+ )?"
    "(?:in|into|to) the public domain",
    "rights-reserved": "(?:(?:copyright|c|\\d{4}) .{0,120})?all rights reserved",
}

_FULL_TEXTS = {
    "AGPL-3.0": ("agpl3:title", "gnu:verbatim"),
    "GPL-3.0": ("gpl3:title", "gnu:verbatim"),
    "GPL-2.0": ("gpl2:title", "gnu:verbatim"),
    "LGPL-3.0": ("lgpl3:title", "gnu:verbatim"),
    "LGPL-2.1": ("lgpl2:title", "gnu:verbatim"),
    "Apache-2.0": ("apache:title", "apache:terms"),
    "BSD-4-Clause": (
        "bsd:grant",
        "bsd:source",
        "bsd:binary",
        "bsd:advertising",
        "bsd:endorsement",
    ),
    "BSD-3-Clause": ("bsd:grant", "bsd:source", "bsd:binary", "bsd:endorsement"),
    "BSD-2-Clause": ("bsd:grant", "bsd:source", "bsd:binary"),
    "MIT": ("mit:grant", "mit:notice"),
    "ISC": ("isc:grant", "no-warranty"),
    "Zlib": ("zlib:grant", "zlib:origin"),
    "Unlicense": ("unlicense:release", "unlicense:freedom"),
}

LICENSE_RULES = (
    *(
        LicenseRule(name, category, sentences)
        for name, (category, _) in _NAMED_LICENSES.items()
        for sentences in (_FULL_TEXTS.get(name), (f"grants:{name}",))
        if sentences
    ),
    LicenseRule("Public-Domain", "public-domain", ("public-domain",)),
    LicenseRule("All-Rights-Reserved", "proprietary", ("rights-reserved",)),
)

# The first sentence of every rule contains at least one of these keywords.
LICENSE_KEYWORDS = (
    "licen",
    "under",
    "permission",
    "redistribution",
    "domain",
    "reserved",
    "subject",
)
