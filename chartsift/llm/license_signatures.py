"""Regex signatures for detecting licences and other terms of use.

Patterns match whole words in text normalised to lower-case words separated by single spaces, so "GPL-2.0+" becomes
"gpl 2 0". Keywords act as a prefilter: a pattern runs only on texts containing one of its keywords, so every match
must contain one. Labels follow SPDX identifiers, without a trailing ".0".
"""

from __future__ import annotations

from typing import NamedTuple


class Signature(NamedTuple):
    # None marks a false-positive pattern, which suppresses the matches it contains and is not reported.
    label: str | None
    # Space-separated prefilter keywords.
    keywords: str
    pattern: str
    priority: int
    confidence: float
    # Matches of a pinned signature are always reported, regardless of overlaps.
    pinned: bool = False


# In the patterns below, "~" stands for either spelling of "licence", "#" for the optional word before a version
# number, and "+later" for the phrases that extend a grant to later versions.
_SHORTHANDS = {
    "~": "licen[cs]e",
    "#": "(?:version |ver |v |v)?",
    "+later": "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
}

_PINNED_PATTERNS = [
    ("mit", "license", "under the mit license"),
    ("apache-2", "apache", "apache license version 2"),
    ("cc-by-nc", "nc", "cc by nc"),
]

_FALSE_POSITIVE_PATTERNS = [
    (
        None,
        "not",
        "not (?:licen[cs]ed|released|distributed|available) under (?:the |an? )?(?:[^ ]+ ){1,5}?~",
    ),
    (
        None,
        "not",
        "not (?:licen[cs]ed|released|distributed|available) under (?:the )?(?:gnu )?[al]?gpl(?: ?v?[123])?",
    ),
    (None, "domain", "(?:not|never|no longer) (?:yet )?in the public domain"),
    (None, "domain", "public domain (?:names?|registry|registrar|servers?)"),
    (None, "compatible incompatible", "[al]?gpl(?: ?v?[123])? (?:in)?compatible"),
    (
        None,
        "compatible incompatible",
        "(?:in)?compatible with the (?:gnu )?(?:[al]?gpl|general public ~)",
    ),
    (None, "cc", "cc by (?:e ?mail|fax|post|mistake|accident|default)"),
    (
        None,
        "commons",
        "creative commons (?:corporation|organi[sz]ation|foundation|summit|board)",
    ),
]

# Sentences from the licence texts and their standard headers.
_LICENSE_TEXT_PATTERNS = [
    (
        "mit",
        "obtaining",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "ofl-1.1",
        "font",
        "permission is hereby granted free of charge to any person obtaining a copy of the font",
    ),
    (
        "ofl-1.1",
        "font",
        "no modified version of the font software may use the reserved font name",
    ),
    (
        "bsl-1",
        "obtaining",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "fee",
        "for any purpose with or without fee is hereby granted the software is provided as is",
    ),
    (
        "hpnd",
        "fee",
        "distribute this software and its documentation for any purpose and without fee is hereby",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions of source code must retain the above copyright notice",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the name of (?:[^ ]+ ){1,20}?may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software must",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "apache-2",
        "compliance",
        "you may not use this file except in compliance with the ~",
    ),
    (
        "apache-2",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor ~",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    ("gpl", "copyleft", "the gnu general public ~ is a free copyleft ~"),
    (
        "gpl-1+",
        "either",
        "general public ~ as published by the free software foundation either #1 +later",
    ),
    (
        "gpl-2+",
        "either",
        "gnu general public ~ as published by the free software foundation either #2",
    ),
    (
        "gpl-3+",
        "either",
        "gnu general public ~ as published by the free software foundation either #3",
    ),
    (
        "gpl-2",
        "gnu",
        "gnu general public ~ as published by the free software foundation #2",
    ),
    (
        "gpl-3",
        "gnu",
        "gnu general public ~ as published by the free software foundation #3",
    ),
    (
        "lgpl-2+",
        "either",
        "library general public ~ as published by the free software foundation either #2",
    ),
    (
        "lgpl-2.1+",
        "lesser",
        "lesser general public ~ as published by the free software foundation either #2 1",
    ),
    (
        "lgpl-3+",
        "lesser",
        "lesser general public ~ as published by the free software foundation either #3",
    ),
    (
        "agpl-3+",
        "affero",
        "affero general public ~ as published by the free software foundation either #3",
    ),
    (
        "agpl-3",
        "remotely",
        "must prominently offer all users interacting with it remotely through a computer",
    ),
    (
        "gfdl",
        "invariant",
        "with no invariant sections no front cover texts and no back cover texts",
    ),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-2",
        "secondary",
        "this source code form is incompatible with secondary licenses",
    ),
    (
        "epl",
        "accompanying",
        "this program and the accompanying materials are made available under the terms of",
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
    ("cc0", "waived", "waived all copyright and related or neighbou?ring rights"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php", "php", "this product includes php software freely available from"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy (?:me|us) a beer in return",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "copying and distribution of this file (?:[^ ]+ ){1,9}?without royalty",
    ),
    (
        "fsful",
        "unlimited",
        "the free software foundation gives unlimited permission to copy",
    ),
    (
        "perl",
        "perl perl5",
        "under the same terms as (?:the )?perl(?: ?5)?(?: programming language system)? itself",
    ),
    ("ruby", "ruby", "under the same (?:terms|~) as ruby"),
    (
        "commons-clause",
        "sell",
        "the ~ does not grant to you the right to sell the software",
    ),
    (
        "elastic-2",
        "hosted",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "classpath-exception",
        "modules",
        "give you permission to link this library with independent modules",
    ),
    (
        "us-government-work",
        "government",
        "a work of the (?:u s|us|united states) (?:federal )?government",
    ),
    ("ogl-uk", "sector", "contains public sector information licensed under"),
]

# URLs of licence texts.
_URL_PATTERNS = [
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl (?:html|txt)"),
    ("gfdl", "fdl", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("epl-2", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1", "boost", "boost org license 1 0 txt"),
    ("unlicense", "unlicense", "unlicense org"),
    ("ofl-1.1", "ofl", "scripts sil org ofl"),
    ("cc-by", "creativecommons", "creativecommons org licenses by [1-4] [05]"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    (
        "cc-by-nc-nd",
        "creativecommons",
        "creativecommons org licenses by (?:nc nd|nd nc)",
    ),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
]

# Licence names that specify a version or variant.
_VERSION_PATTERNS = [
    ("mit", "spdx", "spdx ~ identifier mit(?! 0 )"),
    ("isc", "spdx", "spdx ~ identifier isc"),
    ("zlib", "spdx", "spdx ~ identifier zlib"),
    ("mit-0", "spdx attribution", "(?:spdx ~ identifier mit 0|mit no attribution)"),
    ("apache-2", "apache", "apache (?:(?:software |public )?~ )?#2(?: 0)?(?! [1-9] )"),
    ("apache-2", "asl alv2", "(?:asl #2 0|alv2)"),
    ("apache-1.1", "apache", "apache (?:software )?~ #1 1"),
    ("apache-1", "apache", "apache (?:software )?~ #1 0"),
    ("0bsd", "0bsd bsd", "(?:0bsd|bsd zero clause|zero clause bsd)(?: ~)?"),
    ("bsd-1-clause", "bsd", "(?:bsd (?:1|one) clause|(?:1|one) clause bsd)"),
    ("bsd-2-clause", "bsd", "(?:bsd (?:2|two) clause|(?:2|two) clause bsd)"),
    ("bsd-2-clause", "bsd freebsd", "(?:simplified bsd|freebsd) ~"),
    ("bsd-2-clause-patent", "bsd", "bsd (?:2 clause )?(?:plus )?patent"),
    ("bsd-3-clause", "bsd", "(?:bsd (?:3|three) clause|(?:3|three) clause bsd)"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised) bsd ~"),
    ("bsd-3-clause-clear", "bsd", "(?:bsd 3 clause clear|clear bsd ~)"),
    (
        "bsd-4-clause",
        "bsd",
        "(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd ~)",
    ),
    ("gpl-1", "gnu", "gnu general public ~ #1(?: 0)?"),
    ("gpl-2", "gnu", "gnu (?:general )?public ~ (?:gpl )?#2(?: 0)?"),
    ("gpl-3", "gnu", "gnu (?:general )?public ~ (?:gpl )?#3(?: 0)?"),
    ("gpl-2", "gnu", "version 2 of the gnu general public ~"),
    ("gpl-3", "gnu", "version 3 of the gnu general public ~"),
    ("gpl-2+", "gnu", "gnu general public ~ #2(?: 0)? +later"),
    ("gpl-3+", "gnu", "gnu general public ~ #3(?: 0)? +later"),
    ("gpl-1", "gpl gplv1", "(?:gpl #1|gplv1)(?: 0)?"),
    ("gpl-2", "gpl gpl2 gplv2", "(?:gpl #2|gplv?2)(?: 0)?"),
    ("gpl-3", "gpl gpl3 gplv3", "(?:gpl #3|gplv?3)(?: 0)?"),
    ("gpl-2+", "gpl gpl2 gplv2", "(?:gpl #2|gplv?2)(?: 0)? +later"),
    ("gpl-3+", "gpl gpl3 gplv3", "(?:gpl #3|gplv?3)(?: 0)? +later"),
    ("lgpl-2", "library", "library general public ~ #2(?: 0)?"),
    ("lgpl-2.1", "lesser", "lesser (?:general )?public ~ (?:lgpl )?#2 1"),
    ("lgpl-3", "lesser", "lesser (?:general )?public ~ (?:lgpl )?#3(?: 0)?"),
    ("lgpl-2.1+", "lesser", "lesser general public ~ #2 1 +later"),
    ("lgpl-3+", "lesser", "lesser general public ~ #3(?: 0)? +later"),
    ("lgpl-2", "lgpl lgplv2", "(?:lgpl #2|lgplv2)(?: 0)?"),
    ("lgpl-2.1", "lgpl lgplv2", "(?:lgpl #2|lgplv2) 1"),
    ("lgpl-3", "lgpl lgplv3", "(?:lgpl #3|lgplv3)(?: 0)?"),
    ("lgpl-2.1+", "lgpl lgplv2", "(?:lgpl #2|lgplv2) 1 +later"),
    ("lgpl-3+", "lgpl lgplv3", "(?:lgpl #3|lgplv3)(?: 0)? +later"),
    ("agpl-1", "affero", "affero general public ~ #1(?: 0)?"),
    ("agpl-3", "affero", "affero (?:general public ~|gpl) (?:agpl )?#3(?: 0)?"),
    ("agpl-3", "agpl agplv3", "(?:agpl #3|agplv3)(?: 0)?"),
    ("agpl-3+", "agpl agplv3", "(?:agpl #3|agplv3)(?: 0)? +later"),
    ("gfdl-1.1", "gnu gfdl", "(?:gnu free documentation ~|gfdl) #1 1"),
    ("gfdl-1.2", "gnu gfdl", "(?:gnu free documentation ~|gfdl) #1 2"),
    ("gfdl-1.3", "gnu gfdl", "(?:gnu free documentation ~|gfdl) #1 3"),
    ("mpl-1", "mozilla mpl", "(?:mozilla public ~|mpl) #1 0"),
    ("mpl-1.1", "mozilla mpl", "(?:mozilla public ~|mpl) #1 1"),
    ("mpl-2", "mozilla mpl", "(?:mozilla public ~|mpl) #2(?: 0)?"),
    ("epl-1", "eclipse epl", "(?:eclipse public ~|epl) #1 0"),
    ("epl-2", "eclipse epl", "(?:eclipse public ~|epl) #2 0"),
    (
        "cddl-1",
        "distribution cddl",
        "(?:common development and distribution ~|cddl) #1 0",
    ),
    (
        "cddl-1.1",
        "distribution cddl",
        "(?:common development and distribution ~|cddl) #1 1",
    ),
    ("eupl-1.1", "european eupl", "(?:european union public ~|eupl) #1 1"),
    ("eupl-1.2", "european eupl", "(?:european union public ~|eupl) #1 2"),
    ("artistic-1", "artistic", "artistic (?:~ )?#1 0"),
    ("artistic-2", "artistic", "artistic (?:~ )?#2 0"),
    ("afl-2.1", "academic afl", "(?:academic free ~|afl) #2 1"),
    ("afl-3", "academic afl", "(?:academic free ~|afl) #3 0"),
    ("osl-3", "software osl", "(?:open software ~|osl) #3 0"),
    ("ecl-2", "educational ecl", "(?:educational community ~|ecl) #2 0"),
    ("apsl-2", "apple apsl", "(?:apple public source ~|apsl) #2 0"),
    ("zpl-2.1", "zope zpl", "(?:zope public ~|zpl) #2 1"),
    ("lppl-1.3", "latex lppl", "(?:latex project public ~|lppl) #1 3[abc]?"),
    ("ofl-1.1", "font ofl", "(?:open font ~|ofl) #1 1"),
    ("busl-1.1", "business busl", "(?:business source ~|busl) #1 1"),
    ("elastic-2", "elastic elv2", "(?:elastic ~ #2(?: 0)?|elv2)"),
    (
        "mulanpsl-2",
        "mulan mulanpsl",
        "(?:mulan permissive software ~|mulan ?psl) #2(?: 0)?",
    ),
    ("cecill-2.1", "cecill", "cecill (?:~ )?#2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cc-by", "cc", "cc by (?:[1-4] [05]|~)"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc-sa", "nc", "cc by nc sa"),
    ("cc-by-nc-nd", "nc", "cc by (?:nc nd|nd nc)"),
    ("cc-by", "commons", "creative commons attribution"),
    ("cc-by-sa", "attribution", "(?:creative commons )?attribution share ?alike"),
    (
        "cc-by-nd",
        "attribution",
        "(?:creative commons )?attribution no ?deriv(?:s|atives|ative works)",
    ),
    ("cc-by-nc", "attribution", "(?:creative commons )?attribution non ?commercial"),
    (
        "cc-by-nc-sa",
        "attribution",
        "(?:creative commons )?attribution non ?commercial share ?alike",
    ),
    (
        "cc-by-nc-nd",
        "attribution",
        "(?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives?)",
    ),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by-sa",
        "namensnennung",
        "(?:creative commons )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        "(?:creative commons )?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-nd",
        "namensnennung",
        "(?:creative commons )?namensnennung keine ?bearbeitung(?:en)?",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "(?:creative commons )?attribution pas d(?: |’)utilisation commerciale",
    ),
    ("cc-by", "commons", "creative commons (?:atribución|reconocimiento)"),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:creative commons )?(?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:creative commons )?(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc0",
        "cc0 zero",
        "(?:cc0|(?:cc|creative commons) zero)(?: 1 0)?(?: universal)?(?: public domain dedication)?",
    ),
    ("cdla-permissive", "permissive", "(?:cdla|community data ~ agreement) permissive"),
    ("cdla-sharing", "sharing", "(?:cdla|community data ~ agreement) sharing"),
    ("ogl-uk-3", "government ogl", "(?:open government ~|ogl(?: uk)?) #3(?: 0)?"),
    ("ogl-canada", "canada", "(?:open government ~|ogl) canada"),
    (
        "dl-de-by-2",
        "datenlizenz dl",
        "(?:datenlizenz deutschland namensnennung|dl de by) #2 0",
    ),
    ("dl-de-zero-2", "datenlizenz dl", "(?:datenlizenz deutschland|dl de) zero #2 0"),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("polyform-shield", "polyform", "polyform shield"),
    (
        "pddl",
        "pddl commons",
        "(?:pddl|open data commons public domain dedication and ~)",
    ),
]

# Licence names without a version.
_NAME_PATTERNS = [
    (
        "mit",
        "license licence licensed licenced",
        "(?:mit|expat) (?:style )?licen[cs]ed?",
    ),
    ("mit", "license licence licencia", "(?:~|licencia) mit"),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("x11", "x11", "x11 ~"),
    ("isc", "isc", "(?:isc ~|~ isc)"),
    ("apache", "apache", "apache (?:software |style )?licen[cs]ed?"),
    ("bsd", "bsd", "(?:bsd (?:style |like )?licen[cs]ed?|~ bsd)"),
    ("gpl", "gnu", "gnu (?:general )?public ~"),
    ("gpl", "gpl", "(?:gnu gpl|gpl licen[cs]ed?|(?:under the|~) gpl)"),
    (
        "gpl",
        "gnu",
        "(?:licence publique générale|licencia pública general(?: de)?) gnu",
    ),
    ("lgpl", "lesser library", "(?:gnu )?(?:lesser|library) general public ~"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "affero agpl", "(?:(?:gnu )?affero (?:general public ~|gpl)|agpl)"),
    ("gfdl", "gnu gfdl", "(?:gnu free documentation ~|gnu fdl|gfdl)"),
    ("mpl", "mozilla", "mozilla public ~"),
    ("npl", "netscape", "netscape public ~"),
    ("epl", "eclipse", "eclipse public ~"),
    ("edl", "eclipse", "eclipse distribution ~"),
    ("cpl", "common", "common public ~"),
    ("cpal", "attribution", "common public attribution ~"),
    ("ipl", "ibm", "ibm public ~"),
    ("cddl", "distribution cddl", "(?:common development and distribution ~|cddl)"),
    ("eupl", "european eupl", "(?:european union public ~|eupl)"),
    ("cecill", "cecill", "cecill"),
    ("artistic", "artistic", "(?:under the|perl) artistic ~"),
    ("afl", "academic", "academic free ~"),
    ("osl", "software", "under the open software ~"),
    ("bsl-1", "boost", "boost software ~"),
    ("zlib", "zlib", "zlib (?:libpng )?~"),
    ("libpng", "libpng", "libpng ~"),
    ("curl", "curl", "curl ~"),
    ("openssl", "openssl ssleay", "(?:openssl|ssleay) ~"),
    ("openldap", "openldap", "openldap public ~"),
    ("postgresql", "postgresql", "postgresql ~"),
    ("psf", "python psf", "(?:python software foundation|psf) ~"),
    ("php", "php", "the php ~"),
    ("ruby", "ruby", "ruby (?:s )?~"),
    ("vim", "vim", "vim ~"),
    ("unicode", "unicode", "unicode (?:inc )?~"),
    ("w3c", "w3c", "w3c (?:software|document) (?:notice )?(?:and )?(?:document )?~"),
    ("ncsa", "ncsa", "ncsa open source ~"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("upl", "permissive", "universal permissive ~"),
    ("ms-pl", "microsoft pl", "(?:microsoft public ~|ms pl)"),
    ("ms-rl", "microsoft rl", "(?:microsoft reciprocal ~|ms rl)"),
    ("apsl", "apple", "apple public source ~"),
    ("qpl", "q", "q public ~"),
    ("rpl", "reciprocal", "reciprocal public ~"),
    ("sleepycat", "sleepycat", "sleepycat (?:public )?~"),
    ("blueoak", "oak", "blue oak model ~"),
    ("lppl", "latex", "latex project public ~"),
    ("ofl", "font", "open font ~"),
    ("cern-ohl", "cern", "cern (?:ohl|open hardware ~)"),
    ("unlicense", "unlicense", "(?:the|identifier|~) unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware beer", "beer ?ware ~"),
    ("hippocratic", "hippocratic", "hippocratic ~"),
    ("sspl", "server sspl", "(?:server side public ~|sspl)"),
    ("busl", "business", "business source ~"),
    ("fsl", "functional", "functional source ~"),
    ("elastic", "elastic", "elastic ~"),
    ("commons-clause", "commons", "commons clause"),
    (
        "openrail",
        "openrail rail responsible",
        "(?:openrail|open rail m|responsible ai ~)",
    ),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    (
        "creative-commons",
        "commons",
        "(?:creative commons (?:~|lizenz)|(?:licence|licencia) creative commons)",
    ),
    ("cc-by", "cc", "(?:under|~) (?:an? |the )?cc by"),
    ("odbl", "database odbl", "(?:open database ~|odbl)"),
    ("odc-by", "commons odc", "(?:open data commons attribution ~|odc by)"),
    ("ogl-uk", "government", "open government ~"),
    ("etalab", "ouverte etalab", "(?:licence ouverte|etalab (?:open ~|2 0))"),
    ("nlod", "norwegian nlod", "(?:norwegian ~ for open government data|nlod)"),
    ("free-art", "art", "(?:free art ~|licence art libre)"),
    ("open-publication", "publication", "open publication ~"),
    ("open-game", "game", "open game ~"),
    ("gutenberg", "gutenberg", "project gutenberg (?:tm )?~"),
]

# Rights notices that do not name a licence.
_NOTICE_PATTERNS = [
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "(?:work|file|code|text|image|software|book) is in the public domain",
    ),
    ("public-domain", "gemeinfrei", "ist gemeinfrei"),
    (
        "public-domain",
        "domaine dominio",
        "(?:est dans le domaine public|es de dominio público)",
    ),
    ("public-domain", "restrictions", "no known copyright restrictions"),
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous (?:les )?droits r(?:é|É|e)serv(?:é|É|e)s"),
    (
        "all-rights-reserved",
        "derechos",
        "(?:todos los derechos reservados|reservados todos los derechos)",
    ),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    (
        "proprietary",
        "proprietary",
        "(?:proprietary and confidential|confidential and proprietary)",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction|use) (?:[^ ]+ ){0,10}?prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|work|document) may be reproduced",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("proprietary", "agreement", "end user ~ agreement"),
    (
        "non-commercial",
        "commercial noncommercial",
        "for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "commercial use is (?:strictly )?(?:prohibited|forbidden|not permitted)",
    ),
    (
        "research-only",
        "research academic",
        "for (?:academic|research) (?:use|purposes) only",
    ),
    (
        "no-ai-training",
        "train training",
        "not be used (?:to train|for training) (?:ai|artificial|machine learning)",
    ),
    ("no-ai-training", "mining", "including (?:those )?for text and data mining"),
    ("no-ai-training", "noai noimageai", "no(?:image)?ai"),
    ("copyright", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9][0-9]"),
]


def _build_signatures(
    rules: list[tuple], priority: int, confidence: float, *, pinned: bool = False
) -> list[Signature]:
    def expand(pattern: str) -> str:
        for shorthand, expansion in _SHORTHANDS.items():
            pattern = pattern.replace(shorthand, expansion)
        return pattern

    return [
        Signature(label, keywords, expand(regex), priority, confidence, pinned)
        for label, keywords, regex in rules
    ]


STANDARD_SIGNATURES = (
    *_build_signatures(_FALSE_POSITIVE_PATTERNS, priority=60, confidence=0.0),
    *_build_signatures(_LICENSE_TEXT_PATTERNS, priority=50, confidence=0.98),
    *_build_signatures(_URL_PATTERNS, priority=40, confidence=0.95),
    *_build_signatures(_PINNED_PATTERNS, priority=30, confidence=0.9, pinned=True),
    *_build_signatures(_VERSION_PATTERNS, priority=30, confidence=0.9),
    *_build_signatures(_NAME_PATTERNS, priority=20, confidence=0.75),
    *_build_signatures(_NOTICE_PATTERNS, priority=10, confidence=0.6),
)
