"""Signatures of licenses, in order of priority.

Patterns are matched against the words of a text in lower case, joined by single spaces, with
all punctuation gone: "GPL-2.0+" reads "gpl 2 0".  A line holds a label, a keyword without which
the pattern can't match, and the pattern.  Signatures of a higher section win over those of a
lower one where one lies within the other.
"""

IDENTIFIERS = """
mit | spdx | spdx license identifier mit
mit-0 | spdx | spdx license identifier mit 0
apache-2 | spdx | spdx license identifier apache 2 0
apache-1.1 | spdx | spdx license identifier apache 1 1
bsd-2 | spdx | spdx license identifier bsd 2 clause
bsd-3 | spdx | spdx license identifier bsd 3 clause
bsd-4 | spdx | spdx license identifier bsd 4 clause
0bsd | spdx | spdx license identifier 0bsd
gpl-1 | spdx | spdx license identifier gpl 1 0(?: only| or later)?
gpl-2 | spdx | spdx license identifier gpl 2 0(?: only| or later)?
gpl-3 | spdx | spdx license identifier gpl 3 0(?: only| or later)?
lgpl-2 | spdx | spdx license identifier lgpl 2 0(?: only| or later)?
lgpl-2.1 | spdx | spdx license identifier lgpl 2 1(?: only| or later)?
lgpl-3 | spdx | spdx license identifier lgpl 3 0(?: only| or later)?
agpl-3 | spdx | spdx license identifier agpl 3 0(?: only| or later)?
mpl-1.1 | spdx | spdx license identifier mpl 1 1
mpl-2 | spdx | spdx license identifier mpl 2 0
epl-1 | spdx | spdx license identifier epl 1 0
epl-2 | spdx | spdx license identifier epl 2 0
eupl | spdx | spdx license identifier eupl 1 [012]
cddl | spdx | spdx license identifier cddl 1 [01]
isc | spdx | spdx license identifier isc
zlib | spdx | spdx license identifier zlib
bsl-1 | spdx | spdx license identifier bsl 1 0
busl | spdx | spdx license identifier busl 1 1
unlicense | spdx | spdx license identifier unlicense
wtfpl | spdx | spdx license identifier wtfpl
artistic | spdx | spdx license identifier artistic [12] 0
python | spdx | spdx license identifier (?:psf|python) 2 0
postgresql | spdx | spdx license identifier postgresql
openssl | spdx | spdx license identifier openssl
ofl | spdx | spdx license identifier ofl 1 [01]
cc0 | spdx | spdx license identifier cc0 1 0
cc-by | spdx | spdx license identifier cc by [1234] [05]
cc-by-sa | spdx | spdx license identifier cc by sa [1234] [05]
cc-by-nd | spdx | spdx license identifier cc by nd [1234] [05]
cc-by-nc | spdx | spdx license identifier cc by nc [1234] [05]
cc-by-nc-sa | spdx | spdx license identifier cc by nc sa [1234] [05]
cc-by-nc-nd | spdx | spdx license identifier cc by nc nd [1234] [05]
ncsa | spdx | spdx license identifier ncsa
ms-pl | spdx | spdx license identifier ms pl
ms-rl | spdx | spdx license identifier ms rl
sspl | spdx | spdx license identifier sspl 1 0
vim | spdx | spdx license identifier vim
ruby | spdx | spdx license identifier ruby
"""

GRANTS = """
mit | mit | (?:released|licensed|distributed|available|published) under (?:the )?(?:terms of the )?mit licen[cs]e
mit | mit | subject to the (?:terms of the )?mit licen[cs]e
mit | charge | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | merge | to deal in the software without restriction including without limitation the rights to use copy modify merge publish
isc | isc | (?:released|licensed|distributed|available) under the isc licen[cs]e
isc | fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
apache-2 | apache | (?:released|licensed|distributed|available) under the (?:terms of the )?apache licen[cs]e version 2(?: 0)?
apache-2 | compliance | you may not use this file except in compliance with the license
apache-2 | apache | www apache org licenses license 2 0
apache-1.1 | apache | apache software license version 1 1
apache | apache | (?:released|licensed|distributed|available) under the apache licen[cs]e
bsd-2 | bsd | (?:released|licensed|distributed|available) under (?:the |a )?(?:simplified|2 clause|two clause|freebsd) bsd licen[cs]e
bsd-3 | bsd | (?:released|licensed|distributed|available) under (?:the |a )?(?:new|modified|revised|3 clause|three clause) bsd licen[cs]e
bsd-4 | bsd | (?:released|licensed|distributed|available) under (?:the |a )?(?:original|old|4 clause|four clause) bsd licen[cs]e
bsd | bsd | (?:released|licensed|distributed|available) under (?:the |a )?bsd(?: style)? licen[cs]e
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3 | endorse | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4 | advertising | all advertising materials mentioning features or use of this software must display the following acknowledg?ement
gpl-2 | gnu | under the terms of the gnu general public license as published by the free software foundation (?:either )?version 2
gpl-3 | gnu | under the terms of the gnu general public license as published by the free software foundation (?:either )?version 3
gpl | general | (?:released|licensed|distributed|available) under the (?:terms of the )?(?:gnu )?general public license
gpl | gpl | (?:released|licensed|distributed|available) under (?:the )?(?:terms of the )?(?:gnu )?gpl
lgpl-2.1 | lesser | under the terms of the gnu lesser general public license as published by the free software foundation (?:either )?version 2 1
lgpl-3 | lesser | under the terms of the gnu lesser general public license as published by the free software foundation (?:either )?version 3
lgpl-2 | library | under the terms of the gnu library general public license
agpl-3 | affero | under the terms of the gnu affero general public license
mpl-2 | mozilla | this source code form is subject to the terms of the mozilla public license v(?:ersion)? ?2 0
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
mpl | mozilla | (?:released|licensed|distributed|available) under the (?:terms of the )?mozilla public licen[cs]e
epl-1 | eclipse | under the terms of the eclipse public license v(?:ersion)? ?1 0
epl-2 | eclipse | under the terms of the eclipse public license v(?:ersion)? ?2 0
cddl | common | subject to the terms of the common development and distribution license
eupl | eupl | licensed under the eupl(?: version 1 [012])?
bsl-1 | boost | distributed under the boost software license version 1 0
zlib | altered | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | fuck | do what the fuck you want to public license
cc0 | waived | has waived all copyright and related or neighboring rights to this work
cc-by-nc-nd | creative | under a creative commons attribution non ?commercial no ?deriv(?:ative)?s
cc-by-nc-sa | creative | under a creative commons attribution non ?commercial share ?alike
cc-by-nc | creative | under a creative commons attribution non ?commercial
cc-by-nd | creative | under a creative commons attribution no ?deriv(?:ative)?s
cc-by-sa | creative | under a creative commons attribution share ?alike
cc-by | creative | under a creative commons attribution
cc-by-nc-nd | creativecommons | creativecommons org licenses by nc nd [1234] [05]
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa [1234] [05]
cc-by-nc | creativecommons | creativecommons org licenses by nc [1234] [05]
cc-by-nd | creativecommons | creativecommons org licenses by nd [1234] [05]
cc-by-sa | creativecommons | creativecommons org licenses by sa [1234] [05]
cc-by | creativecommons | creativecommons org licenses by [1234] [05]
cc0 | creativecommons | creativecommons org publicdomain zero 1 0
public-domain | creativecommons | creativecommons org publicdomain mark 1 0
public-domain | domain | (?:released|placed|dedicated|donated) (?:in|in ?to|to) the public domain
ofl | font | this font software is licensed under the sil open font license
busl | business | licensed under the business source license(?: 1 1)?
sspl | server | licensed under the server side public license
elastic-2 | elastic | licensed under the elastic license(?: 2 0)?
polyform | polyform | licensed under the polyform (?:noncommercial|small business|shield|strict|perimeter) license
commons-clause | commons | subject to the commons clause license condition
all-rights-reserved | rights | all rights (?:are )?reserved
all-rights-reserved | reproduced | no part of this (?:publication|book|work|document|site) may be reproduced
all-rights-reserved | consent | without the (?:prior |express |prior written |express written )?consent of the (?:author|publisher|copyright (?:holder|owner))s?
all-rights-reserved | permission | without the (?:prior |express |prior written |express written )?permission of the (?:author|publisher|copyright (?:holder|owner))s?
proprietary | proprietary | this (?:software|document|material|file) (?:is|contains) (?:confidential and )?proprietary
proprietary | confidential | proprietary and confidential
proprietary | unauthorized | unauthorized (?:copying|reproduction|distribution|use) (?:of this (?:file|software|document|material) )?(?:via any medium )?is (?:strictly )?prohibited
proprietary | unauthorised | unauthorised (?:copying|reproduction|distribution|use) (?:of this (?:file|software|document|material) )?(?:via any medium )?is (?:strictly )?prohibited
ogl-uk | government | contains public sector information licensed under the open government licence(?: v[123] 0)?
odbl | database | made available under the open database licen[cs]e
odc-by | attribution | made available under the open data commons attribution licen[cs]e
pddl | dedication | made available under the public domain dedication and licen[cs]e
gfdl | documentation | under the terms of the gnu free documentation license
openrail | openrail | (?:released|licensed|distributed|available) under the (?:creativeml |bigscience )?(?:bigcode )?openrail(?: m)? licen[cs]e
llama-community | llama | licensed under the (?:meta )?llama [23](?: [0-9])? community license
"""

NAMES = """
mit | mit | (?:the )?mit licen[cs]e(?: mit)?
mit | expat | expat licen[cs]e
x11 | x11 | x11 licen[cs]e
mit-0 | attribution | mit no attribution
apache-2 | apache | apache licen[cs]e (?:version |v)?2(?: 0)?
apache-2 | apache | apache 2 0
apache-2 | apache2 | apache2(?: 0)? licen[cs]e
apache-1.1 | apache | apache licen[cs]e (?:version |v)?1 1
apache | apache | apache(?: software)? licen[cs]e
bsd-2 | bsd | bsd 2 clause(?: licen[cs]e)?
bsd-3 | bsd | bsd 3 clause(?: licen[cs]e)?
bsd-4 | bsd | bsd 4 clause(?: licen[cs]e)?
bsd-2 | clause | (?:2|two) clause bsd(?: licen[cs]e)?
bsd-3 | clause | (?:3|three) clause bsd(?: licen[cs]e)?
0bsd | zero | zero clause bsd(?: licen[cs]e)?
bsd | bsd | bsd licen[cs]e
isc | isc | isc licen[cs]e
gpl-1 | gnu | gnu general public licen[cs]e (?:version |v)1
gpl-2 | gnu | gnu general public licen[cs]e (?:version |v)2
gpl-3 | gnu | gnu general public licen[cs]e (?:version |v)3
gpl | gnu | gnu general public licen[cs]e
gpl-2 | gplv2 | gplv2
gpl-3 | gplv3 | gplv3
gpl-2 | gpl | gpl (?:version )?2(?: 0)?
gpl-3 | gpl | gpl (?:version )?3(?: 0)?
lgpl-2.1 | lesser | gnu lesser general public licen[cs]e (?:version |v)2 1
lgpl-3 | lesser | gnu lesser general public licen[cs]e (?:version |v)3
lgpl | lesser | (?:gnu )?lesser general public licen[cs]e
lgpl-2 | library | gnu library general public licen[cs]e
lgpl-2.1 | lgplv2 | lgplv2(?: 1)?
lgpl-3 | lgplv3 | lgplv3
lgpl | lgpl | lgpl(?: (?:2 [01]|3(?: 0)?))?
agpl-3 | affero | (?:gnu )?affero general public licen[cs]e(?: (?:version |v)3)?
agpl-3 | agplv3 | agplv3
agpl-3 | agpl | agpl(?: 3(?: 0)?)?
mpl-1 | mozilla | mozilla public licen[cs]e (?:version |v)?1 0
mpl-1.1 | mozilla | mozilla public licen[cs]e (?:version |v)?1 1
mpl-2 | mozilla | mozilla public licen[cs]e (?:version |v)?2 0
mpl | mozilla | mozilla public licen[cs]e
epl-1 | eclipse | eclipse public licen[cs]e (?:version |v)?1 0
epl-2 | eclipse | eclipse public licen[cs]e (?:version |v)?2 0
epl | eclipse | eclipse public licen[cs]e
edl | eclipse | eclipse distribution licen[cs]e
cpl | common | common public licen[cs]e(?: (?:version |v)?1 0)?
ipl | ibm | ibm public licen[cs]e(?: (?:version |v)?1 0)?
cddl | common | common development and distribution licen[cs]e
eupl | european | european union public licen[cs]e
cecill | cecill | cecill (?:[bc] |v?[12] [01] )?(?:free software )?licen[cs]e
bsl-1 | boost | boost software licen[cs]e
zlib | zlib | zlib(?: libpng)? licen[cs]e
libpng | libpng | libpng licen[cs]e
openssl | openssl | openssl licen[cs]e
unlicense | unlicense | the unlicense
wtfpl | wtfpl | wtfpl
artistic-2 | artistic | artistic licen[cs]e (?:version |v)?2 0
artistic | artistic | (?:perl )?artistic licen[cs]e
python | python | python software foundation licen[cs]e
python | psf | psf licen[cs]e
php | php | php licen[cs]e(?: (?:version |v)?3 0[01]?)?
ruby | ruby | ruby licen[cs]e
vim | vim | vim licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
ncsa | ncsa | (?:university of illinois )?ncsa open source licen[cs]e
academic-3 | academic | academic free licen[cs]e(?: (?:version |v)?3 0)?
open-software-3 | open | open software licen[cs]e(?: (?:version |v)?3 0)?
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
ms-eula | microsoft | microsoft software licen[cs]e terms
apple | apple | apple public source licen[cs]e
qpl | public | q public licen[cs]e(?: (?:version |v)?1 0)?
sleepycat | sleepycat | sleepycat licen[cs]e
w3c | w3c | w3c software(?: notice)?(?: and)? licen[cs]e
unicode | unicode | unicode licen[cs]e(?: agreement)?
ofl | font | (?:sil )?open font licen[cs]e(?: (?:version |v)?1 [01])?
gfdl | documentation | (?:gnu )?free documentation licen[cs]e(?: (?:version |v)?1 [123])?
busl | business | business source licen[cs]e
sspl | server | server side public licen[cs]e
elastic-2 | elastic | elastic licen[cs]e(?: (?:version |v)?2 0)?
openrail | openrail | openrail(?: m)?
odbl | odbl | odbl(?: 1 0)?
odbl | database | open database licen[cs]e
odc-by | odc | odc by(?: 1 0)?
pddl | pddl | pddl
ogl-uk | government | open government licen[cs]e
etalab | etalab | licence ouverte etalab
dl-de-by | datenlizenz | datenlizenz deutschland (?:namensnennung|zero)
cc0 | cc0 | cc0(?: 1 0)?
cc0 | zero | creative commons zero
cc-by-nc-nd | cc | cc by nc nd(?: [1234] [05])?
cc-by-nc-sa | cc | cc by nc sa(?: [1234] [05])?
cc-by-nc | cc | cc by nc(?: [1234] [05])?
cc-by-nd | cc | cc by nd(?: [1234] [05])?
cc-by-sa | cc | cc by sa(?: [1234] [05])?
cc-by | cc | cc by(?: [1234] [05])?
cc-by-nc-nd | creative | creative commons attribution non ?commercial no ?deriv(?:ative)?s
cc-by-nc-sa | creative | creative commons attribution non ?commercial share ?alike
cc-by-nc | creative | creative commons attribution non ?commercial
cc-by-nd | creative | creative commons attribution no ?deriv(?:ative)?s
cc-by-sa | creative | creative commons attribution share ?alike
cc-by | creative | creative commons attribution(?: [1234] [05])?
creative-commons | creative | creative commons(?: licen[cs]e)?
creative-commons | creative | licence creative commons
creative-commons | lizenz | creative commons lizenz
creative-commons | licencia | licencia creative commons
all-rights-reserved | rechte | alle rechte vorbehalten
all-rights-reserved | droits | tous droits réservés
all-rights-reserved | derechos | todos los derechos reservados
public-domain | domain | in the public domain
public-domain | gemeinfrei | gemeinfrei
public-domain | domaine | domaine public
public-domain | dominio | dominio público
copyright-notice | copyright | copyright (?:c )?(?:19|20)[0-9][0-9]
"""
