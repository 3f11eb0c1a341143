"""Rules that recognise licenses by their texts, notices, names and addresses.

A line holds a label and a regular expression over lower-case words. A blank
stands for whatever separates two words, so ``apache 2 0`` also finds
``Apache-2.0``. Every rule has at least one whole word outside its groups: texts
without all such words are not searched for it. Sections go from the strongest evidence to the weakest; where
detections overlap, the earlier section wins, then the longer detection.
"""

from __future__ import annotations

TEXTS = r"""
mit                permission is hereby granted free of charge to any person obtaining a copy of this software
mit                the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit-0              permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided
isc                permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd               permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is
hpnd               permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
bsd-2-clause       redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution
bsd-3-clause       neither the names? of .{1,80}? nor the names of (?:its|their|the) contributors may be used to endorse or promote products
bsd-4-clause       all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3-clause-clear no express or implied licen[cs]es to any party s patent rights are granted by this licen[cs]e
bsd-3-clause-no-nuclear-license you acknowledge that this software is not designed licen[cs]ed or intended for use in the design construction operation or maintenance of any nuclear facility
apache-1.1         products derived from this software may not be called apache nor may apache appear in their name
apache-2.0         unless required by applicable law or agreed to in writing software distributed under the licen[cs]e is distributed on an as is basis
apache-2.0         subject to the terms and conditions of this licen[cs]e each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright licen[cs]e
gpl-1.0            this program is free software you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e as published by the free software foundation either version 1
gpl-2.0-or-later   under the terms of the gnu general public licen[cs]e as published by the free software foundation either version 2 of the licen[cs]e or at your option any later version
gpl-3.0-or-later   under the terms of the gnu general public licen[cs]e as published by the free software foundation either version 3 of the licen[cs]e or at your option any later version
gpl-2.0-only       under the terms of the gnu general public licen[cs]e version 2 as published by the free software foundation
gpl-2.0            the licen[cs]es for most software are designed to take away your freedom to share and change it by contrast the gnu general public licen[cs]e
gpl-3.0            the gnu general public licen[cs]e is a free copyleft licen[cs]e for software and other kinds of works
gpl-3.0            the licen[cs]es for most software and other practical works are designed to take away your freedom to share and change the works
lgpl-2.0           this is the first released version of the library gpl
lgpl-2.1           this is the first released version of the lesser gpl it also counts as the successor of the gnu library public licen[cs]e
lgpl-2.1-or-later  under the terms of the gnu lesser general public licen[cs]e as published by the free software foundation either version 2 1 of the licen[cs]e or at your option any later version
lgpl-3.0-or-later  under the terms of the gnu lesser general public licen[cs]e as published by the free software foundation either version 3 of the licen[cs]e or at your option any later version
lgpl-3.0           this version of the gnu lesser general public licen[cs]e incorporates the terms and conditions of version 3 of the gnu general public licen[cs]e
agpl-3.0           the gnu affero general public licen[cs]e is a free copyleft licen[cs]e for software and other kinds of works specifically designed to ensure cooperation with the community in the case of network server software
agpl-3.0-or-later  under the terms of the gnu affero general public licen[cs]e as published by the free software foundation either version 3 of the licen[cs]e or at your option any later version
gfdl               the purpose of this licen[cs]e is to make a manual textbook or other functional and useful document free in the sense of freedom
gfdl-1.3           permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation licen[cs]e version 1 3
gfdl-1.2           permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation licen[cs]e version 1 2
mpl-1.1            the contents of this file are subject to the mozilla public licen[cs]e version 1 1
mpl-2.0            this source code form is subject to the terms of the mozilla public licen[cs]e v 2 0
npl-1.1            the contents of this file are subject to the netscape public licen[cs]e version 1 1
cddl-1.0           the contents of this file are subject to the terms of the common development and distribution licen[cs]e
epl-1.0            this program and the accompanying materials are made available under the terms of the eclipse public licen[cs]e v1 0
epl-2.0            this program and the accompanying materials are made available under the terms of the eclipse public licen[cs]e (?:v )?2 0
cpl-1.0            the accompanying program is provided under the terms of this common public licen[cs]e
ipl-1.0            the accompanying program is provided under the terms of this ibm public licen[cs]e
osl-3.0            licen[cs]ed under the open software licen[cs]e version 3 0
afl-3.0            licen[cs]ed under the academic free licen[cs]e version 3 0
artistic-1.0       the intent of this document is to state the conditions under which a package may be copied such that the copyright holder maintains some semblance of artistic control
artistic-2.0       this licen[cs]e establishes the terms under which a given free software package may be copied modified distributed and or redistributed
zlib               this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software
zlib               altered source versions must be plainly marked as such and must not be misrepresented as being the original software
libpng             the png reference library is supplied as is
bsl-1.0            permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this licen[cs]e
unlicense          this is free and unencumbered software released into the public domain
unlicense          anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary
wtfpl              everyone is permitted to copy and distribute verbatim or modified copies of this licen[cs]e document and changing it is allowed as long as the name is changed
beerware           as long as you retain this notice you can do whatever you want with this stuff
cc0-1.0            the person who associated a work with this deed has dedicated the work to the public domain
cc0-1.0            to the extent possible under law .{1,80}? has waived all copyright and related or neighboring rights
ofl-1.1            this font software is licen[cs]ed under the sil open font licen[cs]e version 1 1
ofl-1.1            the goals of the open font licen[cs]e ofl are to stimulate worldwide development of collaborative font projects
python-2.0         python software foundation licen[cs]e version 2
python-2.0         psf hereby grants licen[cs]ee a nonexclusive royalty free world wide licen[cs]e
php-3.01           this product includes php software freely available from
openssl            this product includes software developed by the openssl project for use in the openssl toolkit
ssleay             this product includes cryptographic software written by eric young
ncsa               permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software without restriction
x11                except as contained in this notice the name of the x consortium shall not be used in advertising
curl               except as contained in this notice the name of a copyright holder shall not be used in advertising or otherwise to promote the sale
icu                permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction .{1,200}? provided that the above copyright notice s and this permission notice appear in all copies
unicode-dfs-2016   permission is hereby granted free of charge to any person obtaining a copy of the unicode data files and any associated documentation
w3c                by obtaining using and or copying this work you the licen[cs]ee agree that you have read understood and will comply with the following terms and conditions
postgresql         permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
ms-pl              if you bring a patent claim against any contributor over patents that you claim are infringed by the software
upl-1.0            subject to the condition set forth below permission is hereby granted to any person obtaining a copy of this software associated documentation and or data
sspl-1.0           if you make the functionality of the program or a modified version available to third parties as a service you must make the service source code available
busl-1.1           effective on the change date or the fourth anniversary of the first publicly available distribution
elastic-2.0        you may not provide the software to third parties as a hosted or managed service
commons-clause     the licen[cs]e does not grant to you the right to sell the software
eupl-1.2           licen[cs]ed under the eupl version 1 2
cecill-2.1         this software is governed by the cecill licen[cs]e under french law
odbl-1.0           this .{1,60}? is made available under the open database licen[cs]e
odc-by-1.0         this .{1,60}? is made available under the open data commons attribution licen[cs]e
pddl-1.0           this .{1,60}? is made available under the public domain dedication and licen[cs]e
ogl-uk-3.0         contains public sector information licen[cs]ed under the open government licen[cs]e v3 0
proprietary        no part of this (?:publication|book|work|document) may be reproduced
proprietary        unauthori[sz]ed (?:copying|reproduction|distribution) .{0,80}? is strictly prohibited
proprietary        this software is (?:the )?(?:confidential and )?proprietary
"""

NAMES = r"""
gpl-1.0            gnu general public licen[cs]e (?:v|version )1(?: 0)?
gpl-2.0            gnu general public licen[cs]e (?:v|version )2(?: 0)?
gpl-2.0-or-later   gnu general public licen[cs]e (?:v|version )2(?: 0)? or (?:any )?later
gpl-3.0            gnu general public licen[cs]e (?:v|version )3(?: 0)?
gpl-3.0-or-later   gnu general public licen[cs]e (?:v|version )3(?: 0)? or (?:any )?later
gpl                gnu general public licence
gpl                gnu gpl
gpl-2.0            gpl (?:v|version )?2(?: 0)?
gpl-2.0            gplv2
gpl-2.0-only       gpl 2 0 only
gpl-2.0-or-later   gpl 2 0 or later
gpl-3.0            gpl (?:v|version )?3(?: 0)?
gpl-3.0            gplv3
gpl-3.0-only       gpl 3 0 only
gpl-3.0-or-later   gpl 3 0 or later
lgpl               gnu (?:lesser|library) general public licen[cs]e
lgpl-2.0           gnu library general public licen[cs]e (?:v|version )2(?: 0)?
lgpl-2.1           gnu lesser general public licen[cs]e (?:v|version )2 1
lgpl-3.0           gnu lesser general public licen[cs]e (?:v|version )3(?: 0)?
lgpl               gnu lgpl
lgpl-2.1           lgpl (?:v|version )?2 1
lgpl-2.1           lgplv2 1
lgpl-2.1-only      lgpl 2 1 only
lgpl-2.1-or-later  lgpl 2 1 or later
lgpl-3.0           lgpl (?:v|version )?3(?: 0)?
lgpl-3.0           lgplv3
lgpl-3.0-only      lgpl 3 0 only
lgpl-3.0-or-later  lgpl 3 0 or later
agpl               gnu affero general public licen[cs]e
agpl-3.0           gnu affero general public licen[cs]e (?:v|version )3(?: 0)?
agpl-3.0           agpl (?:v|version )?3(?: 0)?
agpl-3.0           agplv3
agpl-3.0-only      agpl 3 0 only
agpl-3.0-or-later  agpl 3 0 or later
gfdl               gnu free documentation licen[cs]e
gfdl-1.1           gfdl 1 1
gfdl-1.2           gfdl 1 2
gfdl-1.3           gfdl 1 3
apache             apache software licen[cs]e
apache             apache licence
apache-1.0         apache(?: software)? licen[cs]e (?:version )?1 0
apache-1.1         apache(?: software)? licen[cs]e (?:version )?1 1
apache-2.0         apache(?: software)? licen[cs]e (?:v|version )?2(?: 0)?
apache-2.0         apache 2 0
apache-2.0         apache v?2 licen[cs]e
mit                mit licence
mit                (?:under|uses?) the mit licen[cs]e
mit                expat licen[cs]e
mit-0              mit no attribution
mit-0              mit 0
isc                isc licen[cs]e
bsd                bsd(?: style)? licen[cs]e
bsd                berkeley software distribution licen[cs]e
0bsd               zero clause bsd
0bsd               0bsd
bsd-2-clause       bsd 2 clause
bsd-2-clause       (?:2|two) clause bsd
bsd-2-clause       simplified bsd
bsd-2-clause       freebsd licen[cs]e
bsd-3-clause       bsd 3 clause
bsd-3-clause       (?:3|three) clause bsd
bsd-3-clause       (?:new|revised|modified) bsd licen[cs]e
bsd-4-clause       bsd 4 clause
bsd-4-clause       (?:4|four) clause bsd
bsd-4-clause       original bsd licen[cs]e
mpl                mozilla public licen[cs]e
mpl-1.0            mozilla public licen[cs]e (?:v|version )?1 0
mpl-1.1            mozilla public licen[cs]e (?:v|version )?1 1
mpl-2.0            mozilla public licen[cs]e (?:v|version )?2 0
mpl-1.1            mpl 1 1
mpl-2.0            mpl 2 0
cddl               common development and distribution licen[cs]e
cddl-1.0           cddl 1 0
cddl-1.1           cddl 1 1
epl                eclipse public licen[cs]e
epl-1.0            eclipse public licen[cs]e (?:v|version )?1 0
epl-2.0            eclipse public licen[cs]e (?:v|version )?2 0
epl-1.0            epl 1 0
epl-2.0            epl 2 0
edl-1.0            eclipse distribution licen[cs]e
cpl-1.0            common public licen[cs]e
ipl-1.0            ibm public licen[cs]e
eupl               european union public licen[cs]e
eupl-1.1           eupl 1 1
eupl-1.2           eupl 1 2
cecill             cecill licen[cs]e
cecill-b           cecill b
cecill-c           cecill c
artistic           artistic licen[cs]e
artistic-2.0       artistic licen[cs]e (?:version )?2 0
artistic-1.0       artistic licen[cs]e (?:version )?1 0
perl               same terms as perl itself
zlib               zlib licen[cs]e
libpng             libpng licen[cs]e
bsl-1.0            boost software licen[cs]e
bsl-1.0            bsl 1 0
busl-1.1           business source licen[cs]e
sspl-1.0           server side public licen[cs]e
elastic-2.0        elastic licen[cs]e
commons-clause     commons clause
unlicense          the unlicense
wtfpl              do what the fuck you want to public licen[cs]e
wtfpl              wtfpl
beerware           beerware licen[cs]e
beerware           beer ware licen[cs]e
ofl-1.1            sil open font licen[cs]e
ofl-1.1            ofl 1 1
python-2.0         psf licen[cs]e
python-2.0         python software foundation licen[cs]e
ruby               ruby licen[cs]e
ruby               same terms as ruby
php-3.01           php licen[cs]e
openssl            openssl licen[cs]e
ncsa               university of illinois open source licen[cs]e
ncsa               ncsa open source licen[cs]e
x11                x11 licen[cs]e
postgresql         postgresql licen[cs]e
vim                vim licen[cs]e
ms-pl              microsoft public licen[cs]e
ms-rl              microsoft reciprocal licen[cs]e
upl-1.0            universal permissive licen[cs]e
osl-3.0            open software licen[cs]e
afl-3.0            academic free licen[cs]e
w3c                w3c software notice and licen[cs]e
mulan-psl-2.0      mulan permissive software licen[cs]e
apsl-2.0           apple public source licen[cs]e
qpl-1.0            q public licen[cs]e
sleepycat          sleepycat licen[cs]e
blueoak-1.0.0      blue oak model licen[cs]e
cc0-1.0            cc0
cc0-1.0            cc0 1 0
cc0-1.0            creative commons zero
cc-by              creative commons attribution
cc-by-2.0          creative commons attribution 2 0
cc-by-2.5          creative commons attribution 2 5
cc-by-3.0          creative commons attribution 3 0
cc-by-4.0          creative commons attribution 4 0
cc-by-sa           creative commons attribution share ?alike
cc-by-nc           creative commons attribution non ?commercial
cc-by-nd           creative commons attribution no ?deriv(?:ative)?s?
cc-by-nc-sa        creative commons attribution non ?commercial share ?alike
cc-by-nc-nd        creative commons attribution non ?commercial no ?deriv(?:ative)?s?
cc-by-2.0          cc by 2 0
cc-by-2.5          cc by 2 5
cc-by-3.0          cc by 3 0
cc-by-4.0          cc by 4 0
cc-by-sa           cc by sa
cc-by-sa-2.0       cc by sa 2 0
cc-by-sa-3.0       cc by sa 3 0
cc-by-sa-4.0       cc by sa 4 0
cc-by-nc           cc by nc
cc-by-nc-2.0       cc by nc 2 0
cc-by-nc-3.0       cc by nc 3 0
cc-by-nc-4.0       cc by nc 4 0
cc-by-nd           cc by nd
cc-by-nd-3.0       cc by nd 3 0
cc-by-nd-4.0       cc by nd 4 0
cc-by-nc-sa        cc by nc sa
cc-by-nc-sa-3.0    cc by nc sa 3 0
cc-by-nc-sa-4.0    cc by nc sa 4 0
cc-by-nc-nd        cc by nc nd
cc-by-nc-nd-3.0    cc by nc nd 3 0
cc-by-nc-nd-4.0    cc by nc nd 4 0
odbl-1.0           open database licen[cs]e
odbl-1.0           odbl
odc-by-1.0         open data commons attribution
pddl-1.0           public domain dedication and licen[cs]e
cdla-permissive-2.0 community data licen[cs]e agreement permissive
cdla-sharing-1.0   community data licen[cs]e agreement sharing
ogl-uk-3.0         open government licen[cs]e
etalab-2.0         licence ouverte
"""

ADDRESSES = r"""
gpl                gnu org licen[cs]es gpl
gpl-2.0            gnu org licen[cs]es (?:old licen[cs]es )?gpl 2 0
gpl-3.0            gnu org licen[cs]es gpl 3 0
lgpl               gnu org (?:licen[cs]es|copyleft) lesser
agpl-3.0           gnu org licen[cs]es agpl
gfdl               gnu org (?:licen[cs]es|copyleft) fdl
apache-2.0         apache org licen[cs]es licen[cs]e 2 0
mit                opensource org licen[cs]es? mit
bsd-2-clause       opensource org licen[cs]es? bsd 2 clause
bsd-3-clause       opensource org licen[cs]es? bsd 3 clause
isc                opensource org licen[cs]es? isc
mpl-2.0            mozilla org mpl 2 0
mpl                mozilla org mpl
epl-2.0            eclipse org legal epl 2 0
epl-1.0            eclipse org legal epl v10
bsl-1.0            boost org licen[cs]e 1 0
unlicense          unlicense org
ofl-1.1            scripts sil org ofl
cc0-1.0            creativecommons org publicdomain zero 1 0
cc-pdm-1.0         creativecommons org publicdomain mark 1 0
cc-by              creativecommons org licen[cs]es by
cc-by-sa           creativecommons org licen[cs]es by sa
cc-by-nc           creativecommons org licen[cs]es by nc
cc-by-nd           creativecommons org licen[cs]es by nd
cc-by-nc-sa        creativecommons org licen[cs]es by nc sa
cc-by-nc-nd        creativecommons org licen[cs]es by nc nd
cc-by-3.0          creativecommons org licen[cs]es by 3 0
cc-by-4.0          creativecommons org licen[cs]es by 4 0
cc-by-sa-3.0       creativecommons org licen[cs]es by sa 3 0
cc-by-sa-4.0       creativecommons org licen[cs]es by sa 4 0
cc-by-nc-4.0       creativecommons org licen[cs]es by nc 4 0
odbl-1.0           opendatacommons org licen[cs]es odbl
"""

# Plain names, reported wherever they stand, also within a longer detection.
MENTIONS = """
gpl                gnu general public license
apache             apache license
cc-by              cc by
mit                mit license
"""

HINTS = r"""
public-domain      (?:in|into|to) the public domain
creative-commons   creative commons licen[cs]e
open-source        open source licen[cs]e
free-software      free software licen[cs]e
proprietary        all rights reserved
proprietary        proprietary licen[cs]e
proprietary        commercial licen[cs]e
"""

# Sections by priority, with how strongly one detection tells the license (0 to 1) and
# whether its detections stay whatever they stand in.
SECTIONS = [
    (TEXTS, 1.0, False),
    (NAMES, 0.9, False),
    (ADDRESSES, 0.8, False),
    (MENTIONS, 0.7, True),
    (HINTS, 0.3, False),
]
