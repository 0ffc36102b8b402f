"""Signatures of licences, matched against lower-case words joined by spaces.

Each line of ``NAMES`` has an SPDX identifier, a word that every match holds,
and a regular expression for the ways in which texts name the licence. Two more
signatures per identifier are built by rule: its SPDX tag and its address on the
usual licence pages. ``GRANTS`` has sentences of the licence texts themselves.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Signature(NamedTuple):
    """Of findings at the same place the one with the highest priority counts."""

    priority: int
    confidence: float
    label: str
    keyword: str
    pattern: str


# Plain names, reported wherever they stand, whatever else is found there.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))

NAMES = """
0BSD | 0bsd | (?:bsd )?0bsd licen[cs]e
0BSD | zero | (?:bsd )?zero clause bsd(?: licen[cs]e)?
AAL | attribution | attribution assurance licen[cs]e
AFL-1.2 | academic | academic free licen[cs]e (?:version |v ?)?1 2
AFL-2.1 | academic | academic free licen[cs]e (?:version |v ?)?2 1
AFL-3.0 | academic | academic free licen[cs]e(?: (?:version |v ?)?3 0)?
AGPL-1.0 | affero | affero general public licen[cs]e (?:version |v ?)?1(?: 0)?
AGPL-3.0 | affero | (?:gnu )?affero general public licen[cs]e(?: (?:version |v ?)?3(?: 0)?)?
AGPL-3.0 | agpl | (?:gnu )?agpl (?:version |v ?)?3(?: 0)?
AGPL-3.0 | agplv3 | (?:gnu )?agplv3(?: 0)?
Apache-1.0 | apache | apache (?:software )?licen[cs]e (?:version |v ?)?1 0
Apache-1.1 | apache | apache (?:software )?licen[cs]e (?:version |v ?)?1 1
Apache-2.0 | apache | apache (?:software )?licen[cs]e (?:version |v ?)?2(?: 0)?
APL-1.0 | adaptive | adaptive public licen[cs]e(?: (?:version |v ?)?1 0)?
APSL-2.0 | apple | apple public source licen[cs]e(?: (?:version |v ?)?2 0)?
Artistic-1.0 | artistic | artistic licen[cs]e(?: (?:version |v ?)?1 0)?
Artistic-2.0 | artistic | artistic licen[cs]e (?:version |v ?)?2(?: 0)?
Beerware | beer | beer ware licen[cs]e
Beerware | beerware | beerware licen[cs]e
BlueOak-1.0.0 | oak | blue oak model licen[cs]e(?: 1 0 0)?
BSD-1-Clause | clause | (?:bsd )?(?:1|one) clause (?:bsd )?licen[cs]e
BSD-2-Clause | bsd | (?:simplified bsd|bsd (?:2|two) clause|(?:2|two) clause bsd) licen[cs]e
BSD-2-Clause | freebsd | freebsd licen[cs]e
BSD-3-Clause | bsd | (?:(?:new|modified|revised) bsd|bsd (?:3|three) clause|(?:3|three) clause bsd) licen[cs]e
BSD-3-Clause-Clear | bsd | clear bsd licen[cs]e
BSD-4-Clause | bsd | (?:original bsd|bsd (?:4|four) clause|(?:4|four) clause bsd) licen[cs]e
BSD | berkeley | berkeley software distribution(?: style)? licen[cs]e
BSD | bsd | bsd (?:style )?licen[cs]e
BSL-1.0 | boost | boost software licen[cs]e(?: (?:version |v ?)?1 0)?
BUSL-1.1 | business | business source licen[cs]e(?: (?:version |v ?)?1 1)?
CAL-1.0 | cryptographic | cryptographic autonomy licen[cs]e(?: (?:version |v ?)?1 0)?
CATOSL-1.1 | trusted | computer associates trusted open source licen[cs]e(?: 1 1)?
CC-BY-1.0 | cc | cc by 1 0
CC-BY-2.0 | cc | cc by 2 0
CC-BY-2.5 | cc | cc by 2 5
CC-BY-3.0 | cc | cc by 3 0
CC-BY-4.0 | cc | cc by 4 0
CC-BY-4.0 | commons | creative commons attribution 4 0(?: international)?(?: public)?(?: licen[cs]e)?
CC-BY-NC-2.0 | cc | cc by nc 2 0
CC-BY-NC-3.0 | cc | cc by nc 3 0
CC-BY-NC-4.0 | cc | cc by nc 4 0
CC-BY-NC-4.0 | commons | creative commons attribution non ?commercial 4 0(?: international)?(?: public)?(?: licen[cs]e)?
CC-BY-NC-ND-3.0 | cc | cc by nc nd 3 0
CC-BY-NC-ND-4.0 | cc | cc by nc nd 4 0
CC-BY-NC-SA-3.0 | cc | cc by nc sa 3 0
CC-BY-NC-SA-4.0 | cc | cc by nc sa 4 0
CC-BY-ND-3.0 | cc | cc by nd 3 0
CC-BY-ND-4.0 | cc | cc by nd 4 0
CC-BY-SA-2.0 | cc | cc by sa 2 0
CC-BY-SA-3.0 | cc | cc by sa 3 0
CC-BY-SA-4.0 | cc | cc by sa 4 0
CC-BY-SA-4.0 | commons | creative commons attribution share ?alike 4 0(?: international)?(?: public)?(?: licen[cs]e)?
CC0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?(?: licen[cs]e)?
CDDL-1.0 | distribution | common development and distribution licen[cs]e(?: (?:version |v ?)?1 0)?
CDDL-1.1 | distribution | common development and distribution licen[cs]e (?:version |v ?)?1 1
CDLA-Permissive-2.0 | permissive | community data licen[cs]e agreement permissive(?: (?:version |v ?)?2 0)?
CDLA-Sharing-1.0 | sharing | community data licen[cs]e agreement sharing(?: (?:version |v ?)?1 0)?
CECILL-2.1 | cecill | cecill(?: free software)? licen[cs]e(?: (?:version |v ?)?2 1)?
CECILL-B | cecill | cecill b(?: free software)? licen[cs]e
CECILL-C | cecill | cecill c(?: free software)? licen[cs]e
CPAL-1.0 | attribution | common public attribution licen[cs]e(?: (?:version |v ?)?1 0)?
CPL-1.0 | common | common public licen[cs]e(?: (?:version |v ?)?1 0)?
ECL-2.0 | educational | educational community licen[cs]e(?: (?:version |v ?)?2 0)?
EFL-2.0 | eiffel | eiffel forum licen[cs]e(?: (?:version |v ?)?2)?
Elastic-2.0 | elastic | elastic licen[cs]e(?: (?:version |v ?)?2 0)?
EPL-1.0 | eclipse | eclipse public licen[cs]e (?:version |v ?)?1 0
EPL-2.0 | eclipse | eclipse public licen[cs]e(?: (?:version |v ?)?2 0)?
EUPL-1.1 | european | european union public licen[cs]e (?:version |v ?)?1 1
EUPL-1.2 | european | european union public licen[cs]e(?: (?:version |v ?)?1 2)?
Fair | fair | fair licen[cs]e
FSFAP | permissive | (?:gnu|fsf) all permissive licen[cs]e
FTL | freetype | freetype (?:project )?licen[cs]e
GFDL-1.2 | documentation | (?:gnu )?free documentation licen[cs]e (?:version |v ?)?1 2
GFDL-1.3 | documentation | (?:gnu )?free documentation licen[cs]e(?: (?:version |v ?)?1 3)?
GPL-1.0 | general | (?:gnu )?general public licen[cs]e (?:version |v ?)?1(?: 0)?
GPL-2.0 | general | (?:gnu )?general public licen[cs]e (?:version |v ?)?2(?: 0)?
GPL-2.0 | gpl | (?:gnu )?gpl (?:version |v ?)?2(?: 0)?
GPL-2.0 | gplv2 | (?:gnu )?gplv2(?: 0)?
GPL-3.0 | general | (?:gnu )?general public licen[cs]e (?:version |v ?)?3(?: 0)?
GPL-3.0 | gpl | (?:gnu )?gpl (?:version |v ?)?3(?: 0)?
GPL-3.0 | gplv3 | (?:gnu )?gplv3(?: 0)?
HPND | historical | historical permission notice and disclaimer(?: licen[cs]e)?
ICU | icu | icu licen[cs]e
IJG | jpeg | independent jpeg group licen[cs]e
IPL-1.0 | ibm | ibm public licen[cs]e(?: (?:version |v ?)?1 0)?
ISC | isc | isc licen[cs]e
LGPL-2.0 | library | (?:gnu )?library general public licen[cs]e(?: (?:version |v ?)?2(?: 0)?)?
LGPL-2.1 | lesser | (?:gnu )?lesser general public licen[cs]e (?:version |v ?)?2 1
LGPL-2.1 | lgpl | (?:gnu )?lgpl (?:version |v ?)?2 1
LGPL-2.1 | lgplv2 | (?:gnu )?lgplv2 1
LGPL-3.0 | lesser | (?:gnu )?lesser general public licen[cs]e(?: (?:version |v ?)?3(?: 0)?)?
LGPL-3.0 | lgpl | (?:gnu )?lgpl (?:version |v ?)?3(?: 0)?
LGPL-3.0 | lgplv3 | (?:gnu )?lgplv3(?: 0)?
LPL-1.02 | lucent | lucent public licen[cs]e(?: (?:version |v ?)?1 02)?
LPPL-1.3c | latex | latex project public licen[cs]e(?: (?:version |v ?)?1 3c)?
MirOS | miros | miros licen[cs]e
MIT | mit | (?:the )?mit licen[cs]e
MIT | expat | expat licen[cs]e
MIT-0 | attribution | mit no attribution licen[cs]e
Motosoto | motosoto | motosoto (?:open source )?licen[cs]e
MPL-1.0 | mozilla | mozilla public licen[cs]e (?:version |v ?)?1 0
MPL-1.1 | mozilla | mozilla public licen[cs]e (?:version |v ?)?1 1
MPL-2.0 | mozilla | mozilla public licen[cs]e(?: (?:version |v ?)?2(?: 0)?)?
MS-PL | microsoft | microsoft public licen[cs]e
MS-RL | microsoft | microsoft reciprocal licen[cs]e
MulanPSL-2.0 | mulan | mulan permissive software licen[cs]e(?: (?:version |v ?)?2)?
NASA-1.3 | nasa | nasa open source agreement(?: 1 3)?
Naumen | naumen | naumen public licen[cs]e
NCSA | illinois | university of illinois (?:ncsa )?open source licen[cs]e
NGPL | nethack | nethack general public licen[cs]e
Nokia | nokia | nokia open source licen[cs]e
NPOSL-3.0 | profit | non profit open software licen[cs]e(?: 3 0)?
NTP | ntp | ntp licen[cs]e
OCLC-2.0 | oclc | oclc research public licen[cs]e(?: 2 0)?
ODbL-1.0 | database | open (?:data commons )?(?:open )?database licen[cs]e(?: (?:version |v ?)?1 0)?
OFL-1.1 | font | (?:sil )?open font licen[cs]e(?: (?:version |v ?)?1 1)?
OLDAP-2.8 | openldap | openldap public licen[cs]e(?: (?:version |v ?)?2 8)?
OpenSSL | openssl | openssl licen[cs]e
OSL-2.1 | open | open software licen[cs]e (?:version |v ?)?2 1
OSL-3.0 | open | open software licen[cs]e(?: (?:version |v ?)?3 0)?
PDDL-1.0 | dedication | public domain dedication and licen[cs]e(?: 1 0)?
PHP-3.01 | php | php licen[cs]e(?: (?:version |v ?)?3 01)?
PostgreSQL | postgresql | postgresql licen[cs]e
PSF-2.0 | python | python software foundation licen[cs]e(?: (?:version |v ?)?2)?
QPL-1.0 | public | q public licen[cs]e(?: (?:version |v ?)?1 0)?
RPL-1.5 | reciprocal | reciprocal public licen[cs]e(?: 1 5)?
RPSL-1.0 | realnetworks | realnetworks public source licen[cs]e(?: (?:version |v ?)?1 0)?
Ruby | ruby | ruby licen[cs]e
SimPL-2.0 | simple | simple public licen[cs]e(?: 2 0)?
Sleepycat | sleepycat | sleepycat licen[cs]e
SPL-1.0 | sun | sun public licen[cs]e(?: (?:version |v ?)?1 0)?
SSPL-1.0 | side | server side public licen[cs]e(?: (?:version |v ?)?1)?
Unicode-DFS-2016 | unicode | unicode (?:data files and software )?licen[cs]e(?: agreement)?
Unlicense | unlicense | (?:the )?unlicense
UPL-1.0 | universal | universal permissive licen[cs]e(?: (?:version |v ?)?1 0)?
Vim | vim | vim licen[cs]e
VSL-1.0 | vovida | vovida software licen[cs]e(?: (?:version |v ?)?1 0)?
W3C | w3c | w3c software (?:notice and )?licen[cs]e
Watcom-1.0 | watcom | sybase open watcom public licen[cs]e(?: 1 0)?
WTFPL | wtfpl | wtfpl(?: licen[cs]e)?
X11 | x11 | x11 licen[cs]e
Xnet | net | x net licen[cs]e
Zlib | zlib | zlib(?: libpng)? licen[cs]e
ZPL-2.1 | zope | zope public licen[cs]e(?: (?:version |v ?)?2 1)?
"""

GRANTS = """
MIT | sublicense | publish distribute sublicense and or sell copies of the software
Apache-2.0 | compliance | you may not use this file except in compliance with the licen[cs]e
GPL-2.0 | published | under the terms of the gnu general public licen[cs]e as published by the free software foundation either version 2
GPL-3.0 | published | under the terms of the gnu general public licen[cs]e as published by the free software foundation either version 3
MPL-2.0 | mozilla | this source code form is subject to the terms of the mozilla public licen[cs]e v ?2 0
CC0-1.0 | waived | (?:has|have) waived all copyright and related or neighboring rights under (?:a )?public domain
Unlicense | unencumbered | free and unencumbered software released into the public domain
Unlicense | compile | anyone is free to copy modify publish use compile sell or distribute this software
BSD | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
BSD-3-Clause | endorse | nor the names of its contributors may be used to endorse or promote products derived from this software
BSD-4-Clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
ISC | fee | permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
0BSD | fee | permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted the software is provided as is
Zlib | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
Zlib | misrepresented | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
BSL-1.0 | organization | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this licen[cs]e
PostgreSQL | written | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
LGPL-2.1 | published | under the terms of the gnu lesser general public licen[cs]e as published by the free software foundation either version 2 1
LGPL-3.0 | published | under the terms of the gnu lesser general public licen[cs]e as published by the free software foundation either version 3
AGPL-3.0 | published | under the terms of the gnu affero general public licen[cs]e as published by the free software foundation either version 3
MIT | deal | obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense
NCSA | deal | obtaining a copy of this software and associated documentation files the software to deal with the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense
Apache-1.1 | apache | this product includes software developed by the apache software foundation
Apache-2.0 | irrevocable | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright licen[cs]e
GPL-2.0 | applies | this general public licen[cs]e applies to most of the free software foundation s software
GPL-3.0 | copyleft | the gnu general public licen[cs]e is a free copyleft licen[cs]e for software and other kinds of works
AGPL-3.0 | copyleft | the gnu affero general public licen[cs]e is a free copyleft licen[cs]e for software and other kinds of works
LGPL-2.1 | released | this is the first released version of the lesser gpl
LGPL-3.0 | incorporates | this version of the gnu lesser general public licen[cs]e incorporates the terms and conditions of version 3 of the gnu general public licen[cs]e
MPL-1.1 | mozilla | the contents of this file are subject to the mozilla public licen[cs]e version 1 1
MPL-2.0 | secondary | this source code form is incompatible with secondary licen[cs]es as defined by the mozilla public licen[cs]e
EPL-1.0 | eclipse | made available under the terms of the eclipse public licen[cs]e v ?1 0
EPL-2.0 | eclipse | made available under the terms of the eclipse public licen[cs]e (?:v ?)?2 0
CDDL-1.0 | distribution | the contents of this file are subject to the terms of the common development and distribution licen[cs]e
APSL-2.0 | apple | as defined in and that are subject to the apple public source licen[cs]e version 2 0
EUPL-1.2 | eupl | licen[cs]ed under the eupl (?:version |v ?)?1 2
Artistic-2.0 | establishes | this licen[cs]e establishes the terms under which a given free software package may be copied modified distributed and or redistributed
OFL-1.1 | font | this font software is licen[cs]ed under the sil open font licen[cs]e
OFL-1.1 | font | the goals of the open font licen[cs]e ofl are to stimulate worldwide development of collaborative font projects
GFDL-1.2 | document | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation licen[cs]e version 1 2
GFDL-1.3 | document | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation licen[cs]e version 1 3
LPPL-1.3c | latex | distributed and or modified under the conditions of the latex project public licen[cs]e
ODbL-1.0 | database | made available under the open database licen[cs]e
PDDL-1.0 | dedication | made available under the public domain dedication and licen[cs]e
CC0-1.0 | deed | the person who associated a work with this deed has dedicated the work to the public domain
PSF-2.0 | psf | psf hereby grants licensee a nonexclusive royalty free world wide licen[cs]e to reproduce
UPL-1.0 | condition | subject to the condition set forth below permission is hereby granted to any person obtaining a copy of this software associated documentation and or data
HPND | both | distribute this software and its documentation for any purpose and without fee is hereby granted provided that the above copyright notice appears? in all copies and that both
NTP | fee | distribute this software and its documentation for any purpose with or without fee is hereby granted
Unicode-DFS-2016 | unicode | permission is hereby granted free of charge to any person obtaining a copy of the unicode data files and any associated documentation
BlueOak-1.0.0 | infringe | each contributor licen[cs]es you to do everything with this software that would otherwise infringe that contributor s copyright in it
BUSL-1.1 | production | the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
Vim | vim | there are no restrictions on distributing unmodified copies of vim except that they must include this licen[cs]e text
BSD-2-Clause | interpreted | the views and conclusions contained in the software and documentation are those of the authors and should not be interpreted as representing official policies
Beerware | stuff | as long as you retain this notice you can do whatever you want with this stuff
FSFAP | medium | copying and distribution of this file with or without modification are permitted in any medium without royalty
IJG | jpeg | this software is based in part on the work of the independent jpeg group
OpenSSL | openssl | this product includes software developed by the openssl project for use in the openssl toolkit
PHP-3.01 | php | this product includes php software freely available from
"""
# One of these stands in every text that any signature matches.
ANCHORS = ("licens", "licenc", "spdx", "gpl", " cc by", "cc0", "wtfpl", "clause bsd", "creative commons",
           "public domain", "permission notice", "open source agreement", "redistribution and use",
           "endorse or promote", "advertising materials", "hereby granted", "misrepresented", "distribute this software",
           "this product includes", "based in part on the work", "views and conclusions", "retain this notice",
           "copying and distribution of this file")


def signatures() -> list[Signature]:
    found = [Signature(0, 0.5, label, words.split()[0], words) for label, words in PHRASES]
    lines = [[part.strip() for part in line.split("|", 2)] for line in NAMES.strip().splitlines()]
    found += [Signature(10, 0.9, label.lower(), keyword, pattern) for label, keyword, pattern in lines]
    for label in dict.fromkeys(line[0].lower() for line in lines):
        words = " ".join(re.findall("[0-9a-z]+", label))
        found.append(Signature(30, 1.0, label, "spdx", f"spdx licen[cs]e identifier {words}(?: only| or later)?"))
        found.append(Signature(20, 0.95, label, "org", f"(?:opensource|spdx) org licenses? {words}"))
    for line in GRANTS.strip().splitlines():
        label, keyword, pattern = (part.strip() for part in line.split("|", 2))
        found.append(Signature(40, 1.0, label.lower(), keyword, pattern))
    return found
