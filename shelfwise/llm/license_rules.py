"""Licence names and the signature rules made from them.

Patterns match normalised text: lower-case words of letters and digits, joined
by single blanks ("Apache License, Version 2.0" reads "apache license version
2 0"). ``LICENSES`` states per licence how its name is written, its identifier
in file headers, its page on the web and a sentence of its own text, each as a
pattern or None. ``signature_rules`` turns them into ordered rules.
"""

from __future__ import annotations

from typing import NamedTuple


class License(NamedTuple):
    label: str
    keyword: str          # every spelling of the name contains one of these words, split at "|"
    name: str
    identifier: str | None = None
    page: str | None = None
    sentence: tuple[str, str] | None = None   # keyword, pattern


class Rule(NamedTuple):
    name: str
    label: str
    priority: int         # lower goes first
    keyword: str          # the rule is tried only where one of these, split at "|", occurs
    pattern: str
    confidence: float


V = r"(?:version |v ?)?"


def _gnu(label: str, word: str, major: str, minor: str = "(?: 0)?") -> License:
    """A licence by its initials and version: "GPL v3", "GPLv3", "GPL3" or "GPL-3.0"."""
    return License(label, f"{word}|{word}v{major}|{word}{major}",
                   rf"(?:gnu )?(?:{word} {V}{major}|{word}v?{major}){minor}(?: or later| only)?")


LICENSES = [
    License("mit", "mit", r"mit(?: expat)?", "mit", r"opensource org licenses? mit",
            ("permission is hereby granted",
             r"permission is hereby granted free of charge to any person obtaining a copy")),
    License("mit-0", "mit", r"mit (?:no attribution|0)", "mit 0", r"opensource org licenses? mit 0"),
    License("x11", "x11", r"x11", "x11"),
    License("apache-2", "apache", rf"apache(?: software)?(?: license)? {V}2(?: 0)?", "apache 2 0",
            r"apache org licenses license 2 0",
            ("each contributor hereby grants",
             r"each contributor hereby grants to you a perpetual worldwide")),
    License("apache-1.1", "apache", rf"apache(?: software)?(?: license)? {V}1 1", "apache 1 1",
            r"apache org licenses license 1 1"),
    License("apache-1.0", "apache", rf"apache(?: software)?(?: license)? {V}1 0", "apache 1 0"),
    License("gpl-3", "gnu", rf"gnu general public license {V}3(?: 0)?", r"gpl 3 0(?: only| or later)?",
            r"gnu org licenses gpl 3 0",
            ("gnu general public license is a free copyleft",
             r"gnu general public license is a free copyleft license for software")),
    License("gpl-2", "gnu", rf"gnu general public license {V}2(?: 0)?", r"gpl 2 0(?: only| or later)?",
            r"gnu org licenses (?:old licenses )?gpl 2 0"),
    License("gpl-1", "gnu", rf"gnu general public license {V}1(?: 0)?", r"gpl 1 0(?: only| or later)?"),
    License("gpl", "gnu", r"gnu general public license", "gpl", r"gnu org licenses gpl"),
    _gnu("gpl-3", "gpl", "3"),
    _gnu("gpl-2", "gpl", "2"),
    License("gpl", "gpl", r"(?:gnu )?gpl"),
    License("lgpl-3", "gnu", rf"gnu lesser general public license {V}3(?: 0)?",
            r"lgpl 3 0(?: only| or later)?", r"gnu org licenses lgpl 3 0"),
    License("lgpl-2.1", "gnu", rf"gnu lesser general public license {V}2 1",
            r"lgpl 2 1(?: only| or later)?", r"gnu org licenses (?:old licenses )?lgpl 2 1"),
    License("lgpl-2", "gnu", rf"gnu library general public license {V}2(?: 0)?",
            r"lgpl 2 0(?: only| or later)?"),
    License("lgpl", "gnu", r"gnu (?:lesser|library) general public license", "lgpl",
            r"gnu org licenses lgpl"),
    _gnu("lgpl-3", "lgpl", "3"),
    _gnu("lgpl-2.1", "lgpl", "2", " 1"),
    _gnu("lgpl-2", "lgpl", "2"),
    License("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    _gnu("agpl-3", "agpl", "3"),
    License("agpl-3", "affero", rf"gnu affero general public license(?: {V}3(?: 0)?)?",
            r"agpl 3 0(?: only| or later)?", r"gnu org licenses agpl",
            ("remote network interaction", r"remote network interaction use with the gnu")),
    License("gfdl-1.3", "gnu", rf"gnu free documentation license {V}1 3", "gfdl 1 3",
            r"gnu org licenses fdl 1 3"),
    License("gfdl-1.2", "gnu", rf"gnu free documentation license {V}1 2", "gfdl 1 2"),
    License("gfdl", "gnu", r"gnu free documentation license", "gfdl", r"gnu org licenses fdl"),
    License("bsd-4-clause", "bsd", r"(?:4 clause|original|old) bsd|bsd 4 clause", "bsd 4 clause", None,
            ("advertising materials mentioning",
             r"all advertising materials mentioning features or use of this software")),
    License("bsd-3-clause", "bsd", r"(?:3 clause|new|modified|revised) bsd|bsd 3 clause", "bsd 3 clause",
            r"opensource org licenses? bsd 3 clause",
            ("endorse or promote products",
             r"may be used to endorse or promote products derived from this software")),
    License("bsd-2-clause", "bsd", r"(?:2 clause|simplified|freebsd) bsd|bsd 2 clause", "bsd 2 clause",
            r"opensource org licenses? bsd 2 clause",
            ("redistributions in binary form",
             r"redistributions in binary form must reproduce the above copyright notice")),
    License("0bsd", "bsd|0bsd", r"(?:zero clause|0 clause|free public) bsd|0bsd", "0bsd"),
    License("bsd", "bsd", r"bsd(?: style)?", None, r"opensource org licenses? bsd"),
    License("isc", "isc", r"isc", "isc", r"opensource org licenses? isc",
            ("permission to use copy modify and",
             r"permission to use copy modify and or distribute this software for any purpose")),
    License("mpl-2.0", "mozilla|mpl", rf"(?:mozilla public license|mpl) {V}2(?: 0)?", "mpl 2 0",
            r"mozilla org (?:en us )?mpl 2 0",
            ("subject to the terms of the mozilla",
             r"this source code form is subject to the terms of the mozilla public license")),
    License("mpl-1.1", "mozilla|mpl", rf"(?:mozilla public license|mpl) {V}1 1", "mpl 1 1", r"mozilla org mpl 1 1"),
    License("mpl", "mozilla|mpl", r"mozilla public license|mpl", "mpl", r"mozilla org mpl"),
    License("epl-2.0", "eclipse|epl", rf"(?:eclipse public license|epl) {V}2(?: 0)?", "epl 2 0",
            r"eclipse org legal epl 2 0"),
    License("epl-1.0", "eclipse|epl", rf"(?:eclipse public license|epl) {V}1(?: 0)?", "epl 1 0",
            r"eclipse org legal epl v10"),
    License("edl-1.0", "eclipse", rf"eclipse distribution license(?: {V}1 0)?", None,
            r"eclipse org org documents edl v10"),
    License("cddl-1.1", "distribution", rf"common development and distribution license {V}1 1", "cddl 1 1"),
    License("cddl-1.0", "distribution", rf"common development and distribution license(?: {V}1 0)?",
            "cddl 1 0", r"opensource org licenses? cddl"),
    License("cpl-1.0", "common", r"common public license(?: version 1 0)?", "cpl 1 0"),
    License("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?", "cc0 1 0",
            r"creativecommons org publicdomain zero 1 0",
            ("waived all copyright", r"waived all copyright and related or neighboring rights")),
    License("cc-by-nc-nd", "nc", r"cc by nc nd(?: \d \d)?", r"cc by nc nd \d \d",
            r"creativecommons org licenses by nc nd"),
    License("cc-by-nc-sa", "nc", r"cc by nc sa(?: \d \d)?", r"cc by nc sa \d \d",
            r"creativecommons org licenses by nc sa"),
    License("cc-by-nc", "nc", r"cc by nc(?: \d \d)?", r"cc by nc \d \d",
            r"creativecommons org licenses by nc"),
    License("cc-by-nd", "nd", r"cc by nd(?: \d \d)?", r"cc by nd \d \d",
            r"creativecommons org licenses by nd"),
    License("cc-by-sa", "sa", r"cc by sa(?: \d \d)?", r"cc by sa \d \d",
            r"creativecommons org licenses by sa"),
    License("cc-by", "cc", r"cc by(?: \d \d)?", r"cc by \d \d", r"creativecommons org licenses by"),
    License("cc-by-nc-nd", "creative",
            r"creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?"),
    License("cc-by-nc-sa", "creative", r"creative commons attribution non ?commercial share ?alike"),
    License("cc-by-nc", "creative", r"creative commons attribution non ?commercial"),
    License("cc-by-nd", "creative", r"creative commons attribution no ?deriv(?:ative)?s"),
    License("cc-by-sa", "creative", r"creative commons attribution share ?alike"),
    License("cc-by", "creative", r"creative commons attribution"),
    License("cc0-1.0", "creative", r"creative commons (?:zero|cc0)"),
    License("unlicense", "unlicense", r"unlicense", "unlicense", r"unlicense org",
            ("unencumbered software",
             r"this is free and unencumbered software released into the public domain")),
    License("wtfpl", "wtfpl", r"wtfpl", "wtfpl", r"wtfpl net"),
    License("zlib", "zlib", r"zlib(?: libpng)?", "zlib", r"zlib net zlib license",
            ("provided as is without any express",
             r"provided as is without any express or implied warranty in no event will the authors")),
    License("libpng", "libpng", r"libpng", "libpng 2 0"),
    License("bsl-1.0", "boost", r"boost software license(?: version 1 0)?", "bsl 1 0",
            r"boost org license 1 0"),
    License("busl-1.1", "business", r"business source license(?: 1 1)?", "busl 1 1", r"mariadb com bsl11"),
    License("sspl-1.0", "server", r"server side public license(?: version 1)?", "sspl 1 0"),
    License("elastic-2.0", "elastic", r"elastic license(?: 2 0)?", "elastic 2 0"),
    License("artistic-2.0", "artistic", r"artistic license 2 0", "artistic 2 0",
            r"opensource org licenses? artistic license 2 0"),
    License("artistic-1.0", "artistic", r"artistic license(?: 1 0)?", "artistic 1 0"),
    License("python-2.0", "python|psf", r"python software foundation|psf", "python 2 0",
            r"docs python org 3 license"),
    License("php-3.01", "php", r"php license(?: version 3 01?)?", "php 3 01", r"php net license"),
    License("ruby", "ruby", r"ruby license", "ruby"),
    License("postgresql", "postgresql", r"postgresql", "postgresql", r"postgresql org about licence"),
    License("openssl", "openssl", r"openssl", "openssl", r"openssl org source license"),
    License("ofl-1.1", "font", r"sil open font license(?: version 1 1| 1 1)?", "ofl 1 1",
            r"scripts sil org ofl"),
    License("odbl-1.0", "database", r"open (?:data commons )?database license(?: 1 0)?", "odbl 1 0",
            r"opendatacommons org licenses odbl"),
    License("odc-by-1.0", "commons", r"open data commons attribution", "odc by 1 0",
            r"opendatacommons org licenses by"),
    License("pddl-1.0", "dedication", r"public domain dedication and license", "pddl 1 0",
            r"opendatacommons org licenses pddl"),
    License("eupl-1.2", "union", rf"european union public licen[cs]e(?: {V}1 2)?", "eupl 1 2"),
    License("osl-3.0", "open", r"open software license(?: {V}3 0)?".replace("{V}", V), "osl 3 0",
            r"opensource org licenses? osl 3 0"),
    License("afl-3.0", "academic", r"academic free license(?: 3 0)?", "afl 3 0"),
    License("ms-pl", "microsoft", r"microsoft public license", "ms pl"),
    License("ms-rl", "microsoft", r"microsoft reciprocal license", "ms rl"),
    License("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)?", "ncsa"),
    License("upl-1.0", "universal", r"universal permissive license(?: {V}1 0)?".replace("{V}", V), "upl 1 0"),
    License("vim", "vim", r"vim", "vim"),
    License("beerware", "beer|beerware", r"beer ?ware", "beerware", None,
            ("buy me a beer", r"you can buy me a beer in return")),
    License("openrail", "rail|openrail", r"(?:creativeml |bigscience )?open ?rail(?: m)?", None),
    License("llama-2", "llama", r"llama 2 community license", None),
    License("llama-3", "llama", r"llama 3(?: \d)? community license", None),
]

#: Notices that name no licence of the table above.
GENERAL_RULES = [
    Rule("all rights reserved", "all-rights-reserved", 6, "rights reserved", r"all rights reserved", 0.8),
    Rule("public domain", "public-domain", 6, "public domain",
         r"(?:released into|dedicated to|in) the public domain", 0.7),
    Rule("no commercial use", "non-commercial", 7, "commercial|noncommercial",
         r"(?:for )?non ?commercial use only|no commercial use", 0.6),
    Rule("do not distribute", "no-redistribution", 7, "distribute|redistribution",
         r"do not (?:copy or )?distribute|redistribution is prohibited", 0.5),
]

GRANT = (r"(?:licen[sc]ed|released|distributed|published|available|provided)"
         r" (?:to you )?(?:under|according to) (?:the )?(?:terms of (?:the )?)?")


#: First words of identifiers that mean a licence wherever they stand with a version.
PLAIN_FAMILIES = {"gpl", "lgpl", "agpl", "gfdl", "mpl", "epl", "cddl", "eupl", "odbl", "sspl", "busl", "bsd", "cc", "cc0"}
#: Licences that others are often offered beside, as in "MIT or Apache-2.0".
PARTNERS = ["mit", "apache 2 0", "bsd 3 clause", "gpl 2 0", "gpl 3 0", "mpl 2 0"]
_JOINED = [f"{word} " if word else "" for word in ("", "and", "or")]
BEFORE_PARTNER = f"(?= (?:{'|'.join(_JOINED[1:])})?(?:{'|'.join(PARTNERS)}) )"
AFTER_PARTNER = "(?:" + "|".join(f"(?<= {p} {j})" for p in PARTNERS for j in _JOINED) + ")"


def signature_rules(licenses: list[License] | None = None) -> list[Rule]:
    """Up to seven rules per licence, most telling first: its identifier in a
    file header, its web page, a sentence of its text, a grant that names it,
    its name beside the word licence, and its identifier alone, if that is plain
    enough, or beside another licence's."""
    rules = []
    for entry in LICENSES if licenses is None else licenses:
        label, name = entry.label, f"(?:{entry.name})"
        if entry.identifier:
            rules.append(Rule(f"{label}: identifier", label, 1, "spdx license identifier",
                              f"spdx license identifier {entry.identifier}", 1.0))
        if entry.page:
            rules.append(Rule(f"{label}: page", label, 2, entry.page.split(" ", 1)[0],
                              entry.page, 0.9))
        if entry.sentence:
            rules.append(Rule(f"{label}: sentence", label, 3, *entry.sentence, 0.95))
        rules.append(Rule(f"{label}: grant", label, 4, entry.keyword,
                          f"{GRANT}{name}(?: licen[cs]e)?", 0.95))
        rules.append(Rule(f"{label}: name", label, 5, entry.keyword,
                          f"(?:{name} licen[cs]e|licen[cs]e {name})", 0.6))
        if entry.identifier:
            first = entry.identifier.split(" ", 1)[0]
            if first in PLAIN_FAMILIES and " " in entry.identifier:
                rules.append(Rule(f"{label}: version", label, 5, first, entry.identifier, 0.5))
            rules.append(Rule(f"{label}: choice", label, 5, first,
                              f"(?:{entry.identifier}){BEFORE_PARTNER}|(?={first} ){AFTER_PARTNER}(?:{entry.identifier})", 0.5))
    return rules + GENERAL_RULES
