"""Signature rules for licence detection: the base phrases, followed by all other rules in descending priority.

Patterns are regular expressions that match whole words in normalised text (lowercase, single-spaced), where "GPL-2.0+"
becomes "gpl 2 0". Keywords are words that every match contains, listed rarest first. Labels are lowercase SPDX
identifiers where available.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Rule(NamedTuple):
    """A detection pattern with its label, required keywords and priority for resolving overlaps."""

    priority: int
    label: str
    keywords: str
    pattern: str


# Priorities, highest first: machine-readable tag or URL, licence text excerpt, name with a version or variant,
# name only, rights statement, and generic phrase that may be part of any of these.
TOP_PRIORITY = TAG = 100
WORDING = 90
VERSIONED = 80
NAMED = 60
STATEMENT = 50
PHRASE = 40

_LICENSE = "licen[cs]e"
_VERSION = "(?:version |ver |v |v)?"
_GAP = "(?: [^ ]+){0,12}?"

BASE_RULES = (
    Rule(PHRASE, "cc-by", "cc by", "cc by"),
    Rule(PHRASE, "gpl", "license general public", "general public license"),
    Rule(PHRASE, "reserved", "reserved rights", "all rights reserved"),
)

_LICENSE_URLS = (
    ("apache-2.0", "apache org", "apache org licenses license 2 0"),
    ("apache-1.1", "apache org", "apache org licenses license 1 1"),
    ("mit", "opensource mit", "opensource org licenses? mit"),
    ("mit", "mit org", "mit license org"),
    ("bsd-2-clause", "opensource bsd", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource bsd", "opensource org licenses? bsd 3 clause"),
    ("isc", "opensource isc", "opensource org licenses? isc"),
    ("mpl-2.0", "mozilla mpl", "mozilla org (?:en us )?mpl 2 0"),
    ("mpl-1.1", "mozilla mpl", "mozilla org (?:en us )?mpl (?:mpl )?1 1"),
    ("epl-1.0", "eclipse legal", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse legal", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost org", "boost org license 1 0"),
    ("unlicense", "unlicense org", "unlicense org"),
    ("wtfpl", "wtfpl net", "wtfpl net"),
    ("cc0-1.0", "creativecommons zero", "creativecommons org publicdomain zero 1 0"),
    (
        "public-domain",
        "creativecommons mark",
        "creativecommons org publicdomain mark 1 0",
    ),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ofl-1.1", "ofl sil", "scripts sil org ofl"),
    ("php-3.01", "php net", "php net license 3 01"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("lppl", "lppl latex", "latex project org lppl"),
    (
        "artistic-2.0",
        "perlfoundation",
        "perlfoundation org artistic license (?:2 0|20)",
    ),
    (
        "unicode",
        "unicode org",
        "unicode org (?:copyright html|license txt|terms of use)",
    ),
    ("blueoak-1.0.0", "blueoakcouncil", "blueoakcouncil org license 1 0 0"),
)

_LICENSE_TEXTS = (
    (
        "mit",
        "hereby charge",
        "permission is hereby granted free of charge to any person obtaining a copy of this",
    ),
    (
        "mit",
        "portions substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium advertising",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("ncsa", "restriction deal", "to deal with the software without restriction"),
    (
        "bsl-1.0",
        "hereby organization",
        "hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "ofl-1.1",
        "hereby font",
        "hereby granted free of charge to any person obtaining a copy of the font software",
    ),
    (
        "unicode",
        "unicode obtaining",
        "to any person obtaining a copy of the unicode data files",
    ),
    (
        "isc",
        "hereby fee",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "hereby fee",
        "for any purpose with or without fee is hereby granted the software",
    ),
    (
        "hpnd",
        "hereby fee",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "hereby fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd",
        "redistribution binary",
        "redistribution and use in source and binary forms",
    ),
    (
        "bsd-3-clause",
        "endorse promote",
        f"neither the names? of{_GAP} nor{_GAP} may be used to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "mentioning advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent implied",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "apache-2.0",
        "compliance apache",
        f"apache license version 2 0{_GAP} may not use this file except in compliance",
    ),
    (
        "apache-2.0",
        "asf contributor",
        "to the apache software foundation asf under one or more contributor license",
    ),
    (
        "apache-1.1",
        "apache includes",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "openssl",
        "openssl toolkit",
        "software developed by the openssl project for use in the openssl toolkit",
    ),
    (
        "php-3.01",
        "php freely",
        "this product includes php software freely available from",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "beerware",
        "beer stuff",
        "you think this stuff is worth it you can buy me a beer",
    ),
    ("json", "evil software", "the software shall be used for good not evil"),
    ("blessing", "blessing legal", "in place of a legal notice here is a blessing"),
    (
        "mpl-2.0",
        "mpl distributed",
        "if a copy of the mpl was not distributed with this file",
    ),
    (
        "fsfap",
        "royalty medium",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited foundation",
        "the free software foundation gives unlimited permission to copy",
    ),
    (
        "gfdl",
        "invariant sections",
        "with no invariant sections (?:with )?no front cover texts",
    ),
    ("cddl", "cddl header", "cddl header start"),
    (
        "cc0-1.0",
        "waived copyright",
        "waived all copyright and related or neighbou?ring rights",
    ),
    ("artistic-or-gpl", "perl itself", "under the same terms as perl itself"),
    ("ruby", "ruby terms", "under the same terms as ruby"),
    (
        "sleepycat",
        "accompanied redistributions",
        "redistributions in any form must be accompanied by information",
    ),
    (
        "fair",
        "instrument works",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    (
        "cc-by",
        "unrestricted reproduction",
        "permits unrestricted use distribution and reproduction in any medium",
    ),
    (
        "cc-by-nc",
        "reproduction permits",
        "permits non ?commercial (?:re ?)?use distribution and reproduction",
    ),
    (
        "proprietary",
        "prohibited copying",
        "unauthori[sz]ed copying of this file via any medium is strictly prohibited",
    ),
)

_VERSIONED_NAMES = (
    ("apache-2.0", "apache", f"apache (?:software )?(?:{_LICENSE} )?{_VERSION}2 0"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:{_LICENSE} {_VERSION}2|{_VERSION}2 {_LICENSE})",
    ),
    ("apache-2.0", "asl", f"asl {_VERSION}2 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 1"),
    ("mit-0", "mit", f"mit (?:no attribution|0 {_LICENSE})"),
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "bsd zero", "(?:bsd zero clause|zero clause bsd)"),
    ("bsd-2-clause", "bsd clause", "(?:bsd (?:2|two) clause|(?:2|two) clause bsd)"),
    ("bsd-2-clause", "bsd simplified", f"simplified bsd {_LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("bsd-2-clause-patent", "bsd patent", "bsd (?:2 clause )?(?:plus )?patent"),
    ("bsd-3-clause", "bsd clause", "(?:bsd (?:3|three) clause|(?:3|three) clause bsd)"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd clear", f"(?:bsd 3 clause clear|clear bsd {_LICENSE})"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {_LICENSE})",
    ),
    ("mpl-2.0", "mozilla public", f"mozilla public {_LICENSE} {_VERSION}2(?: 0)?"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION}2(?: 0)?"),
    ("mpl-1.1", "mozilla public", f"mozilla public {_LICENSE} {_VERSION}1 1"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION}1 1"),
    ("epl-2.0", "eclipse public", f"eclipse public {_LICENSE} {_VERSION}2(?: 0)?"),
    ("epl-2.0", "epl", f"epl {_VERSION}2 0"),
    ("epl-1.0", "eclipse public", f"eclipse public {_LICENSE} {_VERSION}1(?: 0)?"),
    ("epl-1.0", "epl", f"epl {_VERSION}1 0"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION}1 2"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION}1 1"),
    ("cddl-1.0", "cddl", f"cddl {_VERSION}1 0"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION}1 1"),
    ("artistic-2.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION}2 0"),
    ("artistic-1.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION}1 0"),
    ("afl-3.0", "academic free", f"academic free {_LICENSE} (?:afl )?{_VERSION}3 0"),
    ("afl-2.1", "academic free", f"academic free {_LICENSE} (?:afl )?{_VERSION}2 1"),
    ("osl-3.0", "osl", f"osl {_VERSION}3 0"),
    (
        "ecl-2.0",
        "educational community",
        f"educational community {_LICENSE} {_VERSION}2 0",
    ),
    ("lppl-1.3c", "lppl", f"lppl {_VERSION}1 3c"),
    ("ofl-1.1", "font open", f"open font {_LICENSE} {_VERSION}1 1"),
    ("ofl-1.1", "ofl", f"ofl {_VERSION}1 1"),
    (
        "php-3.01",
        "php",
        f"(?:php {_LICENSE} {_VERSION}3 01|version 3 01 of the php {_LICENSE})",
    ),
    ("zpl-2.1", "zope public", f"zope public {_LICENSE} (?:zpl )?{_VERSION}2 1"),
    ("apsl-2.0", "apple source", f"apple public source {_LICENSE} {_VERSION}2 0"),
    ("cecill-2.1", "cecill", f"cecill {_VERSION}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {_LICENSE}) {_VERSION}2",
    ),
    ("cern-ohl-s-2.0", "cern ohl", "cern ohl s"),
    ("cern-ohl-w-2.0", "cern ohl", "cern ohl w"),
    ("cern-ohl-p-2.0", "cern ohl", "cern ohl p"),
    ("busl-1.1", "busl", "busl 1 1"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION}2(?: 0)?"),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cc0-1.0", "commons zero", "creative commons zero"),
    ("odbl-1.0", "odbl", "odbl"),
    ("odc-by-1.0", "odc", "odc by"),
    ("pddl-1.0", "dedication domain", f"public domain dedication and {_LICENSE}"),
    ("cdla-permissive", "cdla", "cdla permissive"),
    ("cdla-sharing", "cdla", "cdla sharing"),
    ("ogl-uk-3.0", "licence government", f"open government licence {_VERSION}3(?: 0)?"),
    ("ogl-canada-2.0", "licence canada", "open government licence canada"),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland (?:[^ ]+ )?namensnennung"),
    ("dl-de-zero-2.0", "datenlizenz", "datenlizenz deutschland (?:[^ ]+ )?zero"),
)

_NAMES = (
    ("mit", "mit", f"mit (?:style )?{_LICENSE}d?"),
    (
        "mit",
        "mit under",
        f"(?:{_LICENSE}d|released|distributed) under (?:the )?(?:terms of the )?mit",
    ),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}d?"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("bsl-1.0", "boost software", f"boost software {_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware", "beerware"),
    ("beerware", "ware beer", f"beer ware {_LICENSE}"),
    ("mpl", "mozilla public", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse public", f"eclipse public {_LICENSE}"),
    ("bsd-3-clause", "eclipse distribution", f"eclipse distribution {_LICENSE}"),
    ("cpl-1.0", "license common", "common public license"),
    ("cpal-1.0", "attribution common", f"common public attribution {_LICENSE}"),
    ("ipl-1.0", "ibm public", f"ibm public {_LICENSE}"),
    ("eupl", "eupl", "eupl"),
    ("eupl", "european union public", f"european union public {_LICENSE}"),
    ("cddl", "license development", "common development and distribution license"),
    (
        "artistic",
        "artistic",
        f"(?:perl|clarified|under the|terms of the) artistic {_LICENSE}",
    ),
    ("afl", "academic free", f"academic free {_LICENSE}"),
    ("osl", "license open software", "open software license"),
    ("ms-pl", "microsoft public", f"microsoft public {_LICENSE}"),
    ("ms-rl", "reciprocal microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("rpl", "reciprocal public", f"reciprocal public {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf-2.0", "python foundation", f"python software foundation {_LICENSE}"),
    ("psf-2.0", "psf", f"psf {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software |document |software and document )(?:notice and )?{_LICENSE}",
    ),
    ("upl-1.0", "permissive universal", f"universal permissive {_LICENSE}"),
    ("qpl-1.0", "license q", "q public license"),
    ("spl-1.0", "license sun", "sun public license"),
    ("sleepycat", "sleepycat", f"sleepycat {_LICENSE}"),
    ("nasa-1.3", "nasa agreement", "nasa open source agreement"),
    ("lppl", "latex project", f"latex project public {_LICENSE}"),
    ("ofl", "font open", f"open font {_LICENSE}"),
    ("zpl", "zope public", f"zope public {_LICENSE}"),
    ("cecill", "cecill", "cecill"),
    ("blueoak-1.0.0", "oak model", f"blue oak model {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("sspl-1.0", "sspl", "sspl"),
    ("sspl-1.0", "license server side", "server side public license"),
    ("busl-1.1", "license business", "business source license"),
    ("fsl", "license functional", "functional source license"),
    ("commons-clause", "commons clause", "commons clause"),
    ("openrail", "openrail", "openrail"),
    ("openrail", "creativeml", "creativeml open rail"),
    ("odbl-1.0", "license database", "open database license"),
    (
        "odc-by-1.0",
        "commons attribution data",
        f"open data commons attribution {_LICENSE}",
    ),
    ("cdla", "license community data", "community data license agreement"),
    ("ogl-uk", "licence government", "open government licence"),
    ("etalab", "ouverte licence", "licence ouverte"),
    ("nlod", "norwegian government", f"norwegian {_LICENSE} for open government data"),
    ("lal", "libre licence", "licence art libre"),
    ("lal", "license art", "free art license"),
    ("opubl-1.0", "license publication", "open publication license"),
    ("open-game", "license game", "open game license"),
)

_RIGHTS_STATEMENTS = (
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "réservés", "tous droits réservés"),
    ("reserved", "reservados derechos", "todos los derechos reservados"),
    ("reserved", "reservados direitos", "todos os direitos reservados"),
    ("reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "zastrzeżone", "wszelkie prawa zastrzeżone"),
    ("reserved", "förbehållna", "alla rättigheter förbehållna"),
    ("reserved", "защищены", "права защищены"),
    ("reserved", "reproduced part", f"no part of this{_GAP} may be reproduced"),
    (
        "reserved",
        "rewritten broadcast",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("reserved", "interdite reproduction", f"reproduction{_GAP} interdite"),
    ("reserved", "prohibida reproducción", "prohibida (?:su|la) reproducción"),
    ("reserved", "nachdruck", "nachdruck (?:verboten|nur mit genehmigung)"),
    ("some-rights-reserved", "reserved some", "some rights reserved"),
    ("public-domain", "reserved no", "no rights reserved"),
    (
        "public-domain",
        "domain public",
        "(?:is|are|released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("public-domain", "restrictions copyright", "no known copyright restrictions"),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("crown-copyright", "crown copyright", "crown copyright"),
    (
        "proprietary",
        "proprietary confidential",
        "(?:proprietary and confidential|confidential and proprietary)",
    ),
    ("proprietary", "agreement user", f"end user {_LICENSE} agreement"),
    ("proprietary", "licensed sold", "is licensed not sold"),
    (
        "non-commercial",
        "commercial only",
        "for (?:personal (?:and )?)?non commercial (?:use|purposes) only",
    ),
    ("non-commercial", "commercial not", "not for commercial use"),
    (
        "research-only",
        "purposes only",
        "for (?:research|academic|educational) purposes only",
    ),
    ("no-redistribution", "redistribute", "(?:do|may) not redistribute"),
    ("no-ai-training", "noai", "noai"),
    (
        "no-ai-training",
        "mining reserved",
        f"reserved including{_GAP} text and data mining",
    ),
    (
        "no-ai-training",
        "train used",
        "not be used to train (?:any )?(?:ai|artificial intelligence|machine learning)",
    ),
    ("creative-commons", "commons creative", "creative commons"),
)

# Licence families that share citation formats, as (abbreviation, keyword, name pattern, versions).
_GNU_FAMILIES = (
    ("agpl", "affero", f"affero (?:general public {_LICENSE}|gpl)", ("3.0",)),
    ("lgpl", "lesser", f"lesser (?:general public {_LICENSE}|gpl)", ("2.1", "3.0")),
    ("lgpl", "library", f"library general public {_LICENSE}", ("2.0",)),
    ("gpl", "general", f"general public {_LICENSE}", ("1.0", "2.0", "3.0")),
    ("gfdl", "documentation", f"free documentation {_LICENSE}", ("1.1", "1.2", "1.3")),
)

_CC_TERMS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv[a-z]*",
}
_CC_LICENSES = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _gnu_rules() -> Iterator[Rule]:
    for abbr, keyword, name, versions in _GNU_FAMILIES:
        yield Rule(NAMED, abbr, keyword, f"(?:gnu )?{name}")
        yield Rule(NAMED, abbr, abbr, abbr)
        for version in versions:
            label = f"{abbr}-{version}"
            number = version.replace(".0", "(?: 0|(?! 1 ))").replace(".", " ")
            yield Rule(
                TAG,
                label,
                "gnu licenses",
                f"gnu org licenses (?:old licenses )?{abbr} {number}",
            )
            yield Rule(
                VERSIONED,
                label,
                keyword,
                f"(?:gnu )?{name} (?:{abbr} )?{_VERSION}{number}",
            )
            yield Rule(
                VERSIONED,
                label,
                f"foundation {keyword}",
                f"{name} as{_GAP} foundation{_GAP} version {number}",
            )
            yield Rule(
                VERSIONED,
                label,
                f"gnu {keyword}",
                f"version {number} of the gnu {name}",
            )
            yield Rule(VERSIONED, label, abbr, f"{abbr} {_VERSION}{number}")
            yield Rule(VERSIONED, label, f"{abbr}v{version[0]}", f"{abbr}v{number}")


def _creative_commons_rules() -> Iterator[Rule]:
    for code in _CC_LICENSES:
        family = f"cc-{code.replace(' ', '-')}"
        name = " ".join(_CC_TERMS[term] for term in code.split())
        yield Rule(NAMED, family, f"cc {code}", f"cc {code}")
        yield Rule(NAMED, family, "attribution commons", f"creative commons {name}")
        for version in _CC_VERSIONS:
            label = f"{family}-{version}"
            number = version.replace(".", " ")
            yield Rule(
                TAG,
                label,
                f"creativecommons {code}",
                f"creativecommons org licenses {code} {number}",
            )
            yield Rule(VERSIONED, label, f"cc {code}", f"cc {code} {_VERSION}{number}")
            yield Rule(
                VERSIONED,
                label,
                "attribution",
                f"(?:creative commons )?{name} {_VERSION}{number}",
            )
            yield Rule(
                VERSIONED,
                label,
                "attribution",
                f"creative commons {name} {_LICENSE} {_VERSION}{number}",
            )


def _spdx_tag_rules(labels: set[str]) -> Iterator[Rule]:
    for label in sorted(labels):
        normalized_label = label.replace("-", " ").replace(".", " ")
        yield Rule(
            TAG,
            label,
            f"spdx {normalized_label}",
            f"spdx license identifier {normalized_label}",
        )


_LICENSE_REFERENCE_RULES = (
    *(Rule(TAG, *rule) for rule in _LICENSE_URLS),
    *(Rule(WORDING, *rule) for rule in _LICENSE_TEXTS),
    *(Rule(VERSIONED, *rule) for rule in _VERSIONED_NAMES),
    *dict.fromkeys(_gnu_rules()),
    *_creative_commons_rules(),
    *(Rule(NAMED, *rule) for rule in _NAMES),
)

RULES = (
    *BASE_RULES,
    *_spdx_tag_rules({rule.label for rule in _LICENSE_REFERENCE_RULES}),
    *_LICENSE_REFERENCE_RULES,
    *(Rule(STATEMENT, *rule) for rule in _RIGHTS_STATEMENTS),
)
