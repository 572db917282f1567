"""Signatures of software and content licences.

Patterns match texts of lower-case words with single blanks between them, so
``Apache-2.0`` reads ``apache 2 0``. Groups aren't nested: the longest plain part
of a pattern is its keyword.
"""

from __future__ import annotations

import re
from typing import NamedTuple

#: Passages of the licences themselves: ``label: pattern``.
PASSAGES = r"""
mit: permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation
mit: the above copyright notice and this permission notice shall be included in all copies or substantial portions
isc: permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided
0bsd: permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software
hpnd: permission to use copy modify and distribute this software and its documentation for any purpose(?: and)? without fee is hereby granted
bsd: redistributions of source code must retain the above copyright notice
bsd: redistributions in binary form must reproduce the above copyright notice
bsd-3: neither the name of(?: [^ ]+){1,12} may be used to endorse or promote products
bsd-3: names? of(?: [^ ]+){1,12} may not be used to endorse or promote products derived
bsd-4: all advertising materials mentioning features or use of this software must display
apache-1.1: the end user documentation included with the redistribution if any must include the following acknowledge?ment
apache-2: you may not use this file except in compliance with the license
apache-2: apache org licenses license 2 0
apache-2: each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
gpl: free software you can redistribute it and or modify it under the terms of the gnu general public license
gpl: the licenses for most software are designed to take away your freedom to share and change it
gpl-2: gnu general public license as published by the free software foundation version 2
gpl-2: gnu general public license as published by the free software foundation either version 2
gpl-3: gnu general public license as published by the free software foundation either version 3
gpl-3: the gnu general public license is a free copyleft license for software and other kinds of works
lgpl: free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
lgpl-2: gnu library general public license as published by the free software foundation either version 2
lgpl-2.1: gnu lesser general public license as published by the free software foundation either version 2 1
lgpl-3: gnu lesser general public license as published by the free software foundation either version 3
agpl-3: gnu affero general public license as published by the free software foundation either version 3
agpl-3: the gnu affero general public license is a free copyleft license for software and other kinds of works
gfdl: permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-1.1: the contents of this file are subject to the mozilla public license version 1 1
mpl-2: this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2: mozilla org mpl 2 0
epl-1: this program and the accompanying materials are made available under the terms of the eclipse public license v1 0
epl-2: this program and the accompanying materials are made available under the terms of the eclipse public license 2 0
cddl-1: the contents of this file are subject to the terms of the common development and distribution license
cpl-1: the accompanying program is provided under the terms of this common public license
eupl: licensed under the eupl
eupl: this european union public licence
artistic-2: everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed preamble this license establishes the terms
artistic-1: the intent of this document is to state the conditions under which a package may be copied
zlib: this software is provided as is without any express or implied warranty in no event will the authors be held liable
zlib: the origin of this software must not be misrepresented you must not claim that you wrote the original software
bsl-1: permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
unlicense: this is free and unencumbered software released into the public domain
unlicense: anyone is free to copy modify publish use compile sell or distribute this software
wtfpl: do what the fuck you want to
cc0: the person who associated a work with this deed has dedicated the work to the public domain
cc0: creativecommons org publicdomain zero
public-domain-mark: creativecommons org publicdomain mark
cc-by: creativecommons org licenses by [1-4]
cc-by-sa: creativecommons org licenses by sa
cc-by-nd: creativecommons org licenses by nd
cc-by-nc: creativecommons org licenses by nc [1-4]
cc-by-nc-sa: creativecommons org licenses by nc sa
cc-by-nc-nd: creativecommons org licenses by nc nd
ofl-1.1: this font software is licensed under the sil open font license
ofl-1.1: the goals of the open font license ofl are to stimulate worldwide development of collaborative font projects
ncsa: to deal with the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense
upl-1: subject to the condition set forth below permission is hereby granted to any person obtaining a copy of this software associated documentation and or data
python-2: python software foundation psf and the individual or organization licensee accessing and otherwise using
openssl: this product includes software developed by the openssl project for use in the openssl toolkit
php-3: this product includes php software freely available from
ruby: you may make and give away verbatim copies of the source form of the software without restriction
vim: there are no restrictions on distributing unmodified copies of vim
odbl-1: this database is made available under the open database license
odc-by-1: made available under the open data commons attribution license
pddl-1: made available under the public domain dedication and license
beerware: the beer ware license revision 42
json: the software shall be used for good not evil
sspl-1: make the functionality of the program or a modified version available to third parties as a service
elastic-2: you may not provide the software to third parties as a hosted or managed service
busl-1.1: the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use
commons-clause: the license does not grant to you the right to sell the software
proprietary: unauthori[sz]ed copying of this file via any medium is strictly prohibited
proprietary: no part of this (?:publication|work|book|document) may be reproduced
proprietary: may not be reproduced or transmitted in any form or by any means
"""

#: Names of the licences: ``label: pattern``.
NAMES = r"""
mit: mit licen[cs]e
mit: expat licen[cs]e
isc: isc licen[cs]e
0bsd: 0bsd(?: licen[cs]e)?
0bsd: zero clause bsd(?: licen[cs]e)?
bsd: bsd(?: style)? licen[cs]e
bsd-2: (?:simplified bsd|freebsd|2 clause bsd|two clause bsd|bsd 2 clause) licen[cs]e
bsd-3: (?:modified bsd|new bsd|revised bsd|3 clause bsd|three clause bsd|bsd 3 clause) licen[cs]e
bsd-4: (?:original bsd|4 clause bsd|bsd 4 clause) licen[cs]e
apache: apache(?: software)? licen[cs]e
apache-1.1: apache(?: software)? licen[cs]e(?: version| v)? 1 1
apache-2: apache(?: software)? licen[cs]e(?: version| v)? v?2(?: 0)?
gpl: (?:gnu )?general public licen[cs]e
gpl: gnu gpl
gpl-1: (?:gnu )?general public licen[cs]e(?: version| v)? v?1(?: 0)?
gpl-2: (?:gnu )?general public licen[cs]e(?: version| v)? v?2(?: 0)?
gpl-3: (?:gnu )?general public licen[cs]e(?: version| v)? v?3(?: 0)?
gpl-2: (?:gnu )?gpl(?: version| v)? ?v?2(?: 0)?
gpl-3: (?:gnu )?gpl(?: version| v)? ?v?3(?: 0)?
lgpl: (?:gnu )?(?:lesser|library) general public licen[cs]e
lgpl-2: (?:gnu )?library general public licen[cs]e(?: version| v)? v?2(?: 0)?
lgpl-2.1: (?:gnu )?lesser general public licen[cs]e(?: version| v)? v?2 1
lgpl-3: (?:gnu )?lesser general public licen[cs]e(?: version| v)? v?3(?: 0)?
lgpl: gnu lgpl
lgpl-2.1: (?:gnu )?lgpl(?: version| v)? ?v?2 1
lgpl-3: (?:gnu )?lgpl(?: version| v)? ?v?3(?: 0)?
agpl-3: (?:gnu )?affero general public licen[cs]e(?: version| v)?(?: v?3)?(?: 0)?
agpl-3: (?:gnu )?agpl(?: version| v)? ?v?3(?: 0)?
gfdl: (?:gnu )?free documentation licen[cs]e
mpl: mozilla public licen[cs]e
mpl-1.1: mozilla public licen[cs]e(?: version| v)? v?1 1
mpl-2: mozilla public licen[cs]e(?: version| v)? v?2(?: 0)?
epl-1: eclipse public licen[cs]e(?: version| v)? v?1(?: 0)?
epl-2: eclipse public licen[cs]e(?: version| v)? v?2(?: 0)?
epl: eclipse public licen[cs]e
cddl-1: common development and distribution licen[cs]e
cpl-1: common public licen[cs]e
ipl-1: ibm public licen[cs]e
eupl: european union public licen[cs]e
cecill: cecill(?: free software)? licen[cs]e
artistic-1: artistic licen[cs]e 1(?: 0)?
artistic-2: artistic licen[cs]e(?: version)? 2(?: 0)?
artistic: artistic licen[cs]e
zlib: zlib(?: libpng)? licen[cs]e
bsl-1: boost software licen[cs]e
unlicense: the unlicense
wtfpl: do what the fuck you want to public licen[cs]e
cc0: cc0(?: 1 0)?
cc0: cc zero(?: 1 0)?
cc0: creative commons zero
cc: creative commons licen[cs]e
cc-by: cc by(?: [1-4] [05])?
cc-by-sa: cc by sa(?: [1-4] [05])?
cc-by-nd: cc by nd(?: [1-4] [05])?
cc-by-nc: cc by nc(?: [1-4] [05])?
cc-by-nc-sa: cc by nc sa(?: [1-4] [05])?
cc-by-nc-nd: cc by nc nd(?: [1-4] [05])?
cc-by: creative commons attribution(?: [1-4] [05])?
cc-by-sa: creative commons attribution share ?alike(?: [1-4] [05])?
cc-by-nd: creative commons attribution no ?derivative(?:s| works)?(?: [1-4] [05])?
cc-by-nc: creative commons attribution non ?commercial(?: [1-4] [05])?
cc-by-nc-sa: creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?
cc-by-nc-nd: creative commons attribution non ?commercial no ?derivative(?:s| works)?(?: [1-4] [05])?
ofl-1.1: (?:sil )?open font licen[cs]e
ncsa: (?:university of illinois )?ncsa(?: open source)? licen[cs]e
upl-1: universal permissive licen[cs]e
python-2: (?:python software foundation|psf) licen[cs]e
openssl: openssl licen[cs]e
php-3: php licen[cs]e
ruby: ruby licen[cs]e
ms-pl: microsoft public licen[cs]e
ms-rl: microsoft reciprocal licen[cs]e
odbl-1: open database licen[cs]e
odc-by-1: open data commons attribution licen[cs]e
afl-3: academic free licen[cs]e
osl-3: open software licen[cs]e
sspl-1: server side public licen[cs]e
elastic-2: elastic licen[cs]e
busl-1.1: business source licen[cs]e
openrail: (?:open )?rail(?: m)? licen[cs]e
llama: llama(?: 2| 3)? community licen[cs]e
public-domain: public domain
proprietary: all rights reserved
"""

#: What stands before the name of a licence that is granted.
GRANT = r"(?:licen[cs]ed|released|distributed|available|published|provided|shared|covered) (?:under|by|with)(?: the)?(?: terms of)?(?: the)?(?: a)? "
#: Certainty of passages and file tags, of grants by name, and of names alone.
CERTAINTY = (1.0, 0.9, 0.5)
#: One of these is part of every match, the rarest words first.
STEMS = ("licen", "copyright", "redistribut", "unencumbered", "creativecommons", "creative", "reserved", "reproduced", "prohibited", "verbatim", "unmodified", "contributors", "advertising", "documentation", "domain", "mozilla", "gpl", "bsd", "cc", "fuck", "eupl", "software", "modified", "services", "products", "service")


class Rule(NamedTuple):
    priority: int
    label: str
    keyword: str
    pattern: str


def _plain_parts(pattern: str) -> list[str]:
    """What every match of ``pattern`` contains as it is."""
    return re.split(r"\([^)]*\)(?:\?|\{[^}]*\})?|\[[^]]*\](?:\?|\+)?|.\?", pattern)


def stem(rule: Rule) -> str:
    """The first of ``STEMS`` in ``rule``; its keyword if it has none."""
    parts = _plain_parts(rule.pattern)
    return next((s for s in STEMS if any(s in p for p in parts)), rule.keyword)


def _table(text: str) -> list[tuple[str, str]]:
    return [tuple(line.split(": ", 1)) for line in text.strip().splitlines()]


def signature_rules() -> list[Rule]:
    """All rules, the most certain first."""
    names = _table(NAMES)
    tags = [(label, f"spdx license identifier {label.replace('-', ' ').replace('.', ' ')}(?: 0)?") for label in dict.fromkeys(x for x, _ in names)]
    levels = ([*_table(PASSAGES), *tags], [(label, GRANT + p) for label, p in names], names)
    plain = [[max(_plain_parts(p), key=len) for _, p in rules] for rules in (levels[0], names, names)]
    return [Rule(i, label, word, p) for i, rules in enumerate(levels) for (label, p), word in zip(rules, plain[i], strict=True)]
