"""Signature rules for license detection.

Each line holds a label and a regular expression. Patterns match normalised text (lowercase words separated by
single spaces), so "Apache-2.0" becomes "apache 2 0". Three conventions keep the lines short:

- a word in CAPITALS is a keyword: the rule runs only on texts that contain all of its keywords;
- `<lic>` is "license" or "licence";
- `<v>` is an optional "version", "ver" or "v" before a number.

Labels follow SPDX identifiers where available.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import IntEnum

SHORTHANDS = {"<lic>": "licen[cs]e", "<v>": "(version |ver |v ?)?"}


class Priority(IntEnum):
    """Specificity of a match. A detection is suppressed by an overlapping one of higher priority."""

    HINT = 0
    FAMILY = 1
    VERSION = 2
    WORDING = 3


CONFIDENCE = {
    Priority.HINT: 0.3,
    Priority.FAMILY: 0.7,
    Priority.VERSION: 0.9,
    Priority.WORDING: 1.0,
}


@dataclass(frozen=True)
class Rule:
    """A license pattern and the keywords a text must contain for it to match."""

    label: str
    priority: Priority
    pattern: str
    keywords: tuple[str, ...]


def parse_rules(priority: Priority, lines: str) -> tuple[Rule, ...]:
    """Parse lines in the notation from the module docstring into rules of the given priority."""
    rules = []
    for line in lines.strip().splitlines():
        label, pattern = line.split(maxsplit=1)
        keywords = tuple(
            word.lower() for word in re.findall(r"\b\d*[A-Z][A-Z\d]*\b", pattern)
        )
        for shorthand, expansion in SHORTHANDS.items():
            pattern = pattern.replace(shorthand, expansion)
        rules.append(Rule(label, priority, pattern.lower(), keywords))
    return tuple(rules)


# Sentences from the license texts and their standard notices.
LICENSE_TEXT_RULES = """
mit             permission is HEREBY granted free of charge to any person obtaining a copy of this software
mit             the above copyright notice and this permission notice shall be included in all copies or SUBSTANTIAL
isc             permission to use copy modify and (or )?DISTRIBUTE this software for any purpose with or without fee
hpnd            permission to use copy modify and DISTRIBUTE this software and its documentation for any purpose
bsd             REDISTRIBUTION and use in source and binary forms with or without modification are permitted
bsd             REDISTRIBUTIONS of source code must retain the above copyright notice
bsd             REDISTRIBUTIONS in binary form must reproduce the above copyright notice
bsd-3-clause    may (not )?be used to ENDORSE or promote products derived from this software without specific prior
bsd-4-clause    all ADVERTISING materials mentioning features or use of this software must display
apache-2.0      you may not use this file except in COMPLIANCE with the <lic> you may obtain a copy of the <lic> at
apache-2.0      terms and conditions for use REPRODUCTION and distribution
apache-2.0      licensed to the APACHE software foundation asf under one or more contributor <lic> agreements
gpl-2.0         GNU general public <lic> as published by the free software foundation (either )?version 2
gpl-3.0         GNU general public <lic> as published by the free software foundation (either )?version 3
gpl-3.0         is a free COPYLEFT <lic> for software and other kinds of works
lgpl-2.0        gnu LIBRARY general public <lic> as published by the free software FOUNDATION (either )?version 2
lgpl-2.1        gnu LESSER general public <lic> as published by the free software foundation (either )?version 2 1
lgpl-3.0        gnu LESSER general public <lic> as published by the free software foundation (either )?version 3
agpl-3.0        gnu AFFERO general public <lic> as published by the free software foundation (either )?version 3
agpl-3.0        is a free COPYLEFT <lic> for software and other kinds of works specifically designed to ensure
gfdl            with no INVARIANT sections no front cover texts and no back cover texts
mpl-2.0         if a copy of the MPL was not distributed with this file
mpl-2.0         this source code form is INCOMPATIBLE with secondary licenses
epl             the ACCOMPANYING program is provided under the terms of this eclipse public <lic>
cddl            include this CDDL header in each file
bsl-1.0         permission is HEREBY granted free of charge to any person or organization obtaining a copy
zlib            the origin of this software must not be MISREPRESENTED
zlib            altered source versions must be PLAINLY marked as such
unlicense       this is free and UNENCUMBERED software released into the public domain
cc0-1.0         has WAIVED all copyright and related or neighbou?ring rights
cc0-1.0         has DEDICATED the work to the public domain by waiving all
ofl             permission is HEREBY granted free of charge to any person obtaining a copy of the font software
artistic        (redistribute|modify) it under the same terms as PERL (5 )?itself
postgresql      for any purpose without fee and without a written agreement is HEREBY granted
json            the software shall be used for good not EVIL
beerware        you can buy (me|us) a BEER in return
fsfap           copying and distribution of this file with or without modification are permitted in any MEDIUM
fsful           the free software foundation gives UNLIMITED permission to copy
blessing        the author DISCLAIMS copyright to this source code in place of a legal notice here is a blessing
fair            usage of the works is permitted provided that this INSTRUMENT is retained with the works
ncsa            to deal with the software without RESTRICTION
unicode         permission is HEREBY granted free of charge to any person obtaining a copy of (the unicode )?data files
us-government   (is )?a work of the (united states|u s|us) (federal )?GOVERNMENT
proprietary     unauthori[sz]ed copying of this file via any MEDIUM is strictly prohibited
proprietary     no part of this (publication|book|work|document) may be REPRODUCED
"""

# Headers where "all rights reserved" is followed by a license grant. These suppress the `proprietary` match.
GRANT_RULES = """
bsd             all rights RESERVED REDISTRIBUTION and use in source and binary forms
bsd             all rights RESERVED use of this source code is GOVERNED by a bsd style <lic>
bsd             all rights RESERVED this source code is licensed under the BSD style <lic>
mit             all rights RESERVED use of this source code is GOVERNED by an? mit style <lic>
mit             all rights RESERVED (this source code is )?licensed under the MIT <lic>
apache-2.0      all rights RESERVED licensed under the APACHE <lic> version 2 0
apache-2.0      all rights RESERVED SPDX license identifier apache 2 0
"""

# License names, identifiers and URLs that specify a version or variant.
VERSION_RULES = """
apache-1.0      APACHE (software )?(<lic> )?<v>1 0
apache-1.1      APACHE (software )?(<lic> )?<v>1 1
apache-2.0      APACHE (software )?<lic> <v>2( 0)?
apache-2.0      APACHE <v>2 0( <lic>)?
apache-2.0      APACHE org licenses license 2 0
gpl-1.0         (gnu )?GENERAL PUBLIC <lic> (gpl )?<v>1( 0)?
gpl-2.0         (gnu )?GENERAL PUBLIC <lic> (gpl )?<v>2( 0)?
gpl-3.0         (gnu )?GENERAL PUBLIC <lic> (gpl )?<v>3( 0)?
gpl-2.0         version 2 of the GNU general public <lic>
gpl-3.0         version 3 of the GNU general public <lic>
gpl-2.0         (gnu )?GPL <v>2( 0)?
gpl-3.0         (gnu )?GPL <v>3( 0)?
gpl-2.0         GPLV2
gpl-3.0         GPLV3
lgpl-2.0        (gnu )?(library|lesser) GENERAL PUBLIC <lic> (lgpl )?<v>2( 0)?
lgpl-2.1        (gnu )?LESSER general public <lic> (lgpl )?<v>2 1
lgpl-3.0        (gnu )?LESSER general public <lic> (lgpl )?<v>3( 0)?
lgpl-2.0        LGPL <v>2( 0)?
lgpl-2.1        LGPL <v>2 1
lgpl-3.0        LGPL <v>3( 0)?
lgpl-2.0        LGPLV2
lgpl-2.1        LGPLV2 1
lgpl-3.0        LGPLV3
agpl-1.0        AFFERO general public <lic> <v>1( 0)?
agpl-3.0        (gnu )?AFFERO general public <lic> (agpl )?<v>3( 0)?
agpl-3.0        AGPL <v>3( 0)?
agpl-3.0        AGPLV3
gfdl-1.1        gnu FREE DOCUMENTATION <lic> <v>1 1
gfdl-1.2        gnu FREE DOCUMENTATION <lic> <v>1 2
gfdl-1.3        gnu FREE DOCUMENTATION <lic> <v>1 3
gfdl-1.2        GFDL <v>1 2
gfdl-1.3        GFDL <v>1 3
mpl-1.0         MOZILLA public <lic> <v>1 0
mpl-1.1         MOZILLA public <lic> <v>1 1
mpl-2.0         MOZILLA public <lic> <v>2( 0)?
mpl-1.1         MPL <v>1 1
mpl-2.0         MPL <v>2( 0)?
epl-1.0         ECLIPSE public <lic> <v>1( 0)?
epl-2.0         ECLIPSE public <lic> <v>2( 0)?
epl-1.0         EPL <v>1 ?0
epl-2.0         EPL <v>2 ?0
cddl-1.0        common DEVELOPMENT and DISTRIBUTION <lic> (cddl )?<v>1 0
cddl-1.1        common DEVELOPMENT and DISTRIBUTION <lic> (cddl )?<v>1 1
cddl-1.0        CDDL <v>1 0
cddl-1.1        CDDL <v>1 1
eupl-1.1        EUROPEAN UNION public <lic> (eupl )?<v>1 1
eupl-1.2        EUROPEAN UNION public <lic> (eupl )?<v>1 2
eupl-1.1        EUPL <v>1 1
eupl-1.2        EUPL <v>1 2
0bsd            0BSD
0bsd            (zero|0) clause BSD( <lic>)?
0bsd            BSD (zero|0) clause
bsd-1-clause    BSD (1|one) clause
bsd-2-clause    BSD (2|two) clause
bsd-2-clause    (2 clause|two clause|simplified) BSD( <lic>)?
bsd-2-clause    FREEBSD <lic>
bsd-3-clause    BSD (3|three) clause
bsd-3-clause    (3|three) clause BSD( <lic>)?
bsd-3-clause    (new|modified|revised) BSD <lic>
bsd-4-clause    BSD (4|four) clause
bsd-4-clause    (4 clause|four clause|original) BSD <lic>
bsd-2-clause-patent  BSD 2 clause (plus )?patent
bsd-3-clause-clear   BSD 3 clause clear
mit-0           MIT (0|no attribution)
artistic-1.0    ARTISTIC (<lic> )?<v>1 0
artistic-2.0    ARTISTIC (<lic> )?<v>2 0
afl-2.1         ACADEMIC free <lic> (afl )?<v>2 1
afl-3.0         ACADEMIC free <lic> (afl )?<v>3 0
afl-3.0         AFL <v>3 0
osl-2.1         OPEN SOFTWARE <lic> (osl )?<v>2 1
osl-3.0         OPEN SOFTWARE <lic> (osl )?<v>3 0
osl-3.0         OSL <v>3 0
ecl-2.0         EDUCATIONAL community <lic> <v>2 0
ecl-2.0         ECL 2 0
bsl-1.0         BOOST software <lic>( <v>1 0)?
bsl-1.0         BSL 1 0
busl-1.1        BUSINESS SOURCE <lic>( <v>1 1)?
busl-1.1        BUSL 1 1
elastic-2.0     ELASTIC <lic> <v>2( 0)?
elastic-2.0     ELV2
ofl-1.0         (sil )?open FONT <lic> <v>1 0
ofl-1.1         (sil )?open FONT <lic> <v>1 1
ofl-1.1         OFL <v>1 1
lppl-1.3        LATEX project public <lic> (either )?<v>1 3[a-c]?
lppl-1.3        LPPL <v>1 3[a-c]?
cecill-2.1      CECILL (<lic> )?<v>2 1
cecill-b        CECILL b
cecill-c        CECILL c
apsl-2.0        APPLE public source <lic> <v>2 0
zpl-2.1         ZOPE public <lic> (zpl )?<v>2 1
php-3.01        PHP <lic> <v>3 01
psf-2.0         PSF (<lic> )?<v>2( 0)?
upl-1.0         universal PERMISSIVE <lic>( upl)?( <v>1 0)?
mulanpsl-2.0    MULAN (psl|permissive software <lic>) <v>2( 0)?
blueoak-1.0.0   blue OAK model <lic>
odbl-1.0        ODBL <v>1 0
odc-by-1.0      ODC by( 1 0)?
odc-by-1.0      open data COMMONS attribution <lic>
pddl-1.0        public domain DEDICATION and <lic>
cdla-permissive CDLA permissive
cdla-sharing    CDLA sharing
ogl-uk-3.0      open GOVERNMENT <lic> <v>3( 0)?
etalab-2.0      licence OUVERTE (open licence )?<v>2 0
dl-de-by-2.0    DATENLIZENZ deutschland namensnennung <v>2 0
dl-de-zero-2.0  DATENLIZENZ deutschland zero <v>2 0
cc0-1.0         (creative commons )?CC0( 1 0)?( universal)?( public domain dedication)?
cc0-1.0         creative COMMONS zero
cc0-1.0         CREATIVECOMMONS org publicdomain zero
cc-pdm-1.0      CREATIVECOMMONS org publicdomain mark
cc-pdm-1.0      public DOMAIN mark
polyform-noncommercial   POLYFORM non ?commercial
polyform-small-business  POLYFORM small business
classpath-exception      CLASSPATH exception
llvm-exception           LLVM exceptions?
gcc-exception            GCC (runtime library )?exception
"""

# License names without a version.
FAMILY_RULES = """
mit             MIT license
apache          APACHE license
gpl             GENERAL PUBLIC license
mit             MIT (licence|licensed|style <lic>)
mit             (spdx license identifier|<lic>|licensed under( the)?) MIT(?! (0|no attribution|<lic>)( |$))
mit             OPENSOURCE org licenses? mit
mit             EXPAT <lic>
mit             MIT lizenz
apache          APACHE (licence|licensed|software <lic>)
gpl             GENERAL PUBLIC licence
gpl             (gnu )?GPL
gpl             licence PUBLIQUE g.n.rale gnu
gpl             LICENCIA p.blica general (de )?gnu
lgpl            (lesser|library) GENERAL PUBLIC <lic>
lgpl            LESSER gpl
lgpl            LGPL
agpl            AFFERO (general public <lic>|gpl)
agpl            AGPL
gfdl            FREE DOCUMENTATION <lic>
gfdl            GFDL
bsd             BSD (style )?<lic>d?
isc             ISC <lic>d?
isc             (spdx license identifier|<lic>) ISC
mpl             MOZILLA public <lic>
npl             NETSCAPE public <lic>
epl             ECLIPSE public <lic>
edl             ECLIPSE distribution <lic>
cpl             COMMON PUBLIC <lic>
cpal            common public ATTRIBUTION <lic>
ipl             IBM public <lic>
cddl            common DEVELOPMENT and DISTRIBUTION <lic>
cddl            CDDL
eupl            EUROPEAN UNION public <lic>
eupl            EUPL
artistic        ARTISTIC <lic>
afl             ACADEMIC free <lic>
osl             OPEN SOFTWARE <lic>
ms-pl           MICROSOFT public <lic>
ms-pl           MS PL
ms-rl           microsoft RECIPROCAL <lic>
rpl             RECIPROCAL public <lic>
apsl            APPLE public source <lic>
qpl             Q PUBLIC <lic>
spl             SUN public <lic>
lpl             LUCENT public <lic>
nasa            NASA open source agreement
ncsa            NCSA open source <lic>
zlib            ZLIB (libpng )?<lic>
libpng          LIBPNG <lic>
openssl         OPENSSL <lic>
openldap        OPENLDAP public <lic>
postgresql      POSTGRESQL <lic>
psf             PYTHON software foundation <lic>
php             PHP <lic>
ruby            RUBY (s )?<lic>
vim             VIM <lic>
curl            CURL <lic>
x11             (mit )?X11 <lic>
zpl             ZOPE public <lic>
sleepycat       SLEEPYCAT (public )?<lic>
w3c             W3C (software|document)( notice)?( and( document)?)? <lic>
unicode         UNICODE (data files and software )?<lic>
unlicense       (the )?UNLICENSE
wtfpl           WTFPL
beerware        BEERWARE
ofl             open FONT <lic>
ufl             UBUNTU font <lic>
lppl            LATEX project public <lic>
cecill          CECILL
sspl            SERVER SIDE public <lic>
sspl            SSPL
elastic         ELASTIC <lic>
commons-clause  COMMONS clause
hippocratic     HIPPOCRATIC <lic>
openrail        (creativeml |bigscience )?OPENRAIL( m)?
odbl            open DATABASE <lic>
odbl            ODBL
cdla            COMMUNITY DATA <lic> agreement
ogl             open GOVERNMENT <lic>
opl             open PUBLICATION <lic>
fal             FREE ART <lic>
fal             licence art LIBRE
cc              CREATIVE COMMONS
public-domain   (in|into|to) the PUBLIC DOMAIN
public-domain   GEMEINFREI
public-domain   dans le DOMAINE public
public-domain   (de|en el) DOMINIO p.blico
proprietary     all RIGHTS RESERVED
proprietary     alle rechte VORBEHALTEN
proprietary     tous DROITS r.serv.s
proprietary     todos los DERECHOS reservados
proprietary     tutti i DIRITTI riservati
proprietary     todos os DIREITOS reservados
proprietary     alle rechten VOORBEHOUDEN
proprietary     PROPRIETARY and confidential
proprietary     confidential and PROPRIETARY
proprietary     end user <lic> AGREEMENT
"""

# Phrases that indicate license terms without identifying a license.
HINT_RULES = """
unknown         LICENSED under( the)? [^ ]+
unknown         (released|distributed|published|available) UNDER (the|an?)( [^ ]+){1,6}? LICENSE
unknown         (released|distributed|published|available) UNDER (the|an?)( [^ ]+){1,6}? LICENCE
unknown         SPDX license identifier [^ ]+
unknown         see the (file )?LICENSE( file| txt| md)? for (more )?(details|information)
non-commercial  (for|only) non COMMERCIAL (use|purposes)
non-commercial  not for COMMERCIAL use
research-only   for (academic|research|educational) (use|purposes) ONLY
no-redistribution  (do not|may not) REDISTRIBUTE
"""

# Creative Commons licenses combine a few terms, and each can appear as a short code, a full name or a URL.
COMMONS_TERMS = {
    "nc": "non ?commercial",
    "nd": "no ?deriv(s|atives|ative works)",
    "sa": "share ?alike",
}
COMMONS_VARIANTS = ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd"))
COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _build_creative_commons_rules(versions: tuple[str, ...]) -> str:
    lines = []
    for terms in COMMONS_VARIANTS:
        term_patterns = [COMMONS_TERMS[term] for term in terms]
        forms = (
            ["(creative commons )?CC by", *terms],
            ["creative COMMONS ATTRIBUTION", *term_patterns],
        )
        for form in (*forms, ["CREATIVECOMMONS org licenses by", *terms]):
            for version in versions:
                label = "-".join(filter(None, ["cc-by", *terms, version]))
                lines.append(
                    " ".join([label, *form, version.replace(".", " ")]).strip()
                )
    return "\n".join(lines)


RULES = (
    *parse_rules(Priority.WORDING, LICENSE_TEXT_RULES),
    *parse_rules(Priority.WORDING, GRANT_RULES),
    *parse_rules(Priority.VERSION, VERSION_RULES),
    *parse_rules(Priority.VERSION, _build_creative_commons_rules(COMMONS_VERSIONS)),
    *parse_rules(Priority.FAMILY, FAMILY_RULES),
    *parse_rules(Priority.FAMILY, _build_creative_commons_rules(("",))),
    *parse_rules(Priority.HINT, HINT_RULES),
)
