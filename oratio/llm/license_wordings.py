"""What licences say themselves, so that their texts are known without a name.

Wordings are regular expressions over lower-case words with single blanks between them.
Each begins with ``KEY_WORDS`` plain words, by which texts are chosen before it is tried.
A wording that goes on to a later clause spans more words than its common beginning, and
so takes the place of what the beginning alone would say.
"""

from __future__ import annotations

KEY_WORDS = 4


def _until(start: str, words: int, end: str) -> str:
    """``start``, up to ``words`` words in which it doesn't begin again, and ``end``."""
    again = " ".join(start.split()[:KEY_WORDS])
    return f"{start} (?:(?!{again} )[^ ]+ ){{0,{words}}}?{end}"


_BSD = "redistribution and use in source and binary forms with or without modification(?: are|is)? permitted provided that the following conditions are met"
_ENDORSE = "endorse or promote products derived from this software"
_MIT = "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"
_DO_SO = "to whom the software is furnished to do so"
_ISC = "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
_MICROSOFT = "this license governs use of the accompanying software"

_PERMIT = "permission to use copy modify and distribute this software and its documentation"
_GNU_NOTICE = "is free software you can redistribute it and or modify it under the"
_ACKNOWLEDGE = "this product includes software developed by the"

#: Licences whose notice says that "the contents of this file are subject to" them, by label and name.
FILE_NOTICES = [
    ("mpl", "mozilla public"), ("npl", "netscape public"), ("cddl", "common development and distribution"), ("cpal", "common public attribution"),
    ("spl", "sun public"), ("sissl", "sun industry standards source"), ("rpsl", "realnetworks public source"), ("rpl", "reciprocal public"),
    ("erlpl", "erlang public"), ("nokos", "nokia open source"), ("sugarcrm", "sugarcrm public"), ("zimbra", "zimbra public"),
    ("interbase", "interbase public"), ("josl", "jabber open source"), ("rscpl", "ricoh source code public"),
]
#: Creative Commons licences by label and the conditions in their names.
COMMONS = [
    ("cc-by", ""), ("cc-by-sa", " share ?alike"), ("cc-by-nd", " no ?deriv(?:ative)?s"), ("cc-by-nc", " non ?commercial"),
    ("cc-by-nc-sa", " non ?commercial share ?alike"), ("cc-by-nc-nd", " non ?commercial no ?deriv(?:ative)?s"),
]

#: Label and wording. Of two that span the same words the first wins.
WORDINGS = [
    ("openssl", _until(_BSD, 300, "may not be called openssl")),
    ("php", _until(_BSD, 300, "may not be called php")),
    ("apache", _until(_BSD, 300, "may not be called apache")),
    ("bsd-4-clause", _until(_BSD, 120, "all advertising materials mentioning features or use of this software must display (?:[^ ]+ ){0,100}?" + _ENDORSE)),
    ("bsd-3-clause", _until(_BSD, 160, _ENDORSE)),
    ("bsd-2-clause", _until(_BSD, 100, "provided with the distribution this software is provided")),
    ("bsd", _BSD),
    ("openldap", "redistribution and use of this software and associated documentation (?:[^ ]+ )?with or without modification are permitted"),
    ("x11", _until(_MIT, 220, "except as contained in this notice the names? of")),
    ("json", _until(_MIT, 120, "the software shall be used for good not evil")),
    ("ncsa", _until(_MIT, 4, "to deal with the software without restriction (?:[^ ]+ ){0,60}?" + _DO_SO + " subject to the following conditions?")),
    ("mit-0", _until(_MIT, 60, _DO_SO + " the software is provided")),
    ("mit", _until(_MIT, 60, _DO_SO + " subject to the following conditions?")),
    ("mit", _MIT),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("ofl", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("upl", "permission is hereby granted to any person obtaining a copy of this software associated documentation and or data"),
    ("libpng", "permission is hereby granted to use copy modify and distribute this source code or portions hereof for any purpose"),
    ("0bsd", _ISC + " the software is provided"),
    ("isc", _ISC + " provided that the above copyright notice"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"),
    ("hpnd", "permission to use copy modify (?:and )?distribute (?:and sell )?this software and its documentation for any purpose (?:and |is hereby granted )?without fee"),
    ("w3c", "permission to copy modify and distribute this (?:software and its documentation|work) with or without modification for any purpose and without fee or royalty"),
    ("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "you just do what the fuck you want to"),
    ("beerware", "you think this stuff is worth it you can buy me a beer in return"),
    ("apache", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("mpl", "under intellectual property rights other than patent or trademark licensable by such contributor to use reproduce make available"),
    ("cddl", "any covered software that you distribute or otherwise make available in executable form must also be made available in source code form"),
    ("gpl", "you may copy and distribute verbatim copies of the program[^ ]*(?: s)? source code as you receive it"),
    ("gpl", "you may convey verbatim copies of the program[^ ]*(?: s)? source code as you receive it"),
    ("lgpl", "you may copy and distribute verbatim copies of the library[^ ]*(?: s)? complete source code as you receive it"),
    ("agpl", "your modified version must prominently offer all users interacting with it remotely through a computer network"),
    ("gfdl", "the purpose of this license is to make a manual textbook or other (?:functional and useful|written) document free"),
    ("sspl", "if you make the functionality of the program or a modified version available to third parties as a service"),
    ("elastic", "you may not provide the software to third parties as a hosted or managed service"),
    ("busl", "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work"),
    ("artistic", "the intent of this document is to state the conditions under which a package may be copied"),
    ("artistic", "this license establishes the terms under which a given free software package may be copied"),
    ("ruby", "you may make and give away verbatim copies of the source form of (?:the|this) software without restriction"),
    ("python", "psf hereby grants licensee a non ?exclusive royalty free world wide license"),
    ("msrl", _until(_MICROSOFT, 400, "reciprocal grants for any file you distribute")),
    ("mspl", _MICROSOFT + " if you use the software you accept this license"),
    ("qpl", "you may copy and distribute the software in unmodified form provided that the entire package"),
    ("cecill", "this agreement is a free software license agreement that is the result of discussions between its authors"),
    ("odbl", "terminable but only under section 9 license to use the database"),
    ("cc0", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders"),
    # Terms and notices of the GNU licences.
    ("agpl", _GNU_NOTICE + " terms of the gnu affero general public license"),
    ("lgpl", _GNU_NOTICE + " terms of the gnu (?:lesser|library) general public license"),
    ("gpl", _GNU_NOTICE + " terms of the gnu general public license"),
    ("perl", _GNU_NOTICE + " same terms as perl"),
    ("lgpl", "the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public licenses are intended"),
    ("gpl", "the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license is intended"),
    ("agpl", "the licenses for most software and other practical works are designed to take away your freedom to share and change the works by contrast our general public licenses are"),
    ("gpl", "the licenses for most software and other practical works are designed to take away your freedom to share and change the works by contrast the gnu general public license is"),
    ("lgpl", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("gpl", "you must cause any work that you distribute or publish that in whole or in part contains or is derived from the program"),
    ("lgpl", "a program that contains no derivative of any portion of the library but is designed to work with the library"),
    ("gpl-linking-exception", "linking this library statically or dynamically with other modules is making a combined work"),
    ("gfdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("fsfap", "copying and distribution of this file with or without modification are permitted in any medium without royalty"),
    ("fsful", "gives unlimited permission to copy and or distribute it"),
    # Licences that protect each file, and those with patent grants.
    ("apache", r"licensed under the apache license version \d \d the license you may not use this file except in compliance with the license"),
    ("apache", "you must give any other recipients of the work or derivative works a copy of this license"),
    ("apache", "you must cause any modified files to carry prominent notices stating that you changed the files"),
    ("apache", "this license does not grant permission to use the trade names trademarks service marks or product names of the licensor"),
    ("apache", _ACKNOWLEDGE + " apache software foundation"),
    ("mulan", "each contributor hereby grants to you a perpetual worldwide royalty free non exclusive irrevocable copyright license"),
    ("mulan", "licensed under mulan psl"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("mpl", "if a copy of the mpl was not distributed with this file you can obtain one"),
    ("mpl", "this source code form is incompatible with secondary licenses"),
    ("epl", "the accompanying program is provided under the terms of this eclipse public license"),
    ("cpl", "the accompanying program is provided under the terms of this common public license"),
    ("ipl", "the accompanying program is provided under the terms of this ibm public license"),
    ("lpl", "the accompanying program is provided under the terms of this lucent public license"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("edl", "this program and the accompanying materials are made available under the terms of the eclipse distribution license"),
    ("eupl", "this european union public licence the [^ ]*eupl[^ ]* applies to"),
    ("osl", "this open software license the license applies to any original work of authorship"),
    ("nposl", "this non profit open software license"),
    ("afl", "this academic free license the license applies to any original work of authorship"),
    ("apsl", "this file contains original code and or modifications of original code as defined in and that are subject to the apple public source license"),
    ("adobe-2006", "adobe systems incorporated grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("nasa", "defines the rights of use reproduction distribution modification and redistribution of certain computer software originally released by the united states government"),
    ("blueoak", "each contributor licenses you to do everything with this software that would otherwise infringe"),
    # Short permissive licences, some known by one sentence of theirs that stands alone in notices.
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mit", "use of this source code is governed by an mit style license"),
    ("sgi-b", _until(_MIT, 80, "including the dates of first publication and either this permission notice")),
    ("khronos", "permission is hereby granted free of charge to any person obtaining a copy of this software and or associated documentation files the materials"),
    ("unicode", "permission is hereby granted free of charge to any person obtaining a copy of (?:the unicode )?data files and any associated documentation"),
    ("bitstream-vera", "permission is hereby granted free of charge to any person obtaining a copy of the fonts accompanying this license"),
    ("mit-modern-variant", "permission is hereby granted without written agreement and without license or royalty fees to use copy modify and distribute this software"),
    ("efl", "permission is hereby granted to use copy modify and or distribute this package provided that"),
    ("bsd", "use of this source code is governed by a bsd style license"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "this code is derived from software contributed to berkeley"),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsd-3-clause-clear", "no express or implied licenses to any party s patent rights are granted by this license"),
    ("bsd-3-clause-no-nuclear", "you acknowledge that this software is not designed licensed or intended for use in the design construction operation or maintenance of any nuclear facility"),
    ("sleepycat", "redistributions in any form must be accompanied by information on how to obtain complete source code"),
    ("isc", "the software is provided as is and isc disclaims all warranties"),
    ("ntp", _PERMIT + " for any purpose with or without fee is hereby granted"),
    ("smlnj", _PERMIT + " for any purpose and without fee is hereby granted provided that the above copyright notice appear in all copies and that both the copyright notice and this permission notice and warranty disclaimer"),
    ("cmu-mach", _PERMIT + " is hereby granted provided that both the copyright notice and this permission notice appear in all copies"),
    ("libtiff", "permission to use copy modify distribute and sell this software and its documentation for any purpose is hereby granted without fee provided that i the above copyright notices"),
    ("mit-cmu", "by obtaining using and or copying this software and or its associated documentation you agree that you have read understood and will comply"),
    ("zlib", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("libpng", "the origin of this source code must not be misrepresented"),
    ("boost", "distributed under the boost software license"),
    ("tcl", "the authors hereby grant permission to use copy modify distribute and license this software"),
    ("netcdf", "access and use of this software shall impose the following obligations and understandings on the user"),
    ("miros", "provided that these terms and disclaimer and all copyright notices are retained or reproduced in an accompanying document"),
    ("fair", "usage of the works is permitted provided that this instrument is retained with the works"),
    ("aal", "must prominently display this gpg signed text in verifiable form"),
    ("multics", "this edition of the multics software materials and documentation is provided and donated to"),
    # Licences of single projects.
    ("openssl", _ACKNOWLEDGE + " openssl project"),
    ("openssl", "this product includes cryptographic software written by eric young"),
    ("xfree86", _ACKNOWLEDGE + " xfree86 project"),
    ("php", "this product includes php software"),
    ("zend", "this product includes the zend engine"),
    ("python", "beopen hereby grants licensee a non ?exclusive royalty free world wide license"),
    ("cnri-python", "cnri hereby grants licensee a non ?exclusive royalty free world wide license"),
    ("ijg", "this software is based in part on the work of the independent jpeg group"),
    ("ftl", "the freetype project is distributed in several archive packages"),
    ("vim", "there are no restrictions on distributing unmodified copies of vim"),
    ("info-zip", "for the purposes of this copyright and license info zip is defined as"),
    ("imagemagick", "obtain a copy of the license at https? (?:www )?imagemagick org"),
    ("zpl", "subject to the provisions of the zope public license"),
    ("lppl", "this work may be distributed and or modified under the conditions of the latex project public license"),
    ("lppl", "the latex project public license lppl is the primary license"),
    # Works given to the public.
    ("unlicense", "anyone is free to copy modify publish use compile sell or distribute this software"),
    ("wtfpl", "everyone is permitted to copy and distribute verbatim or modified copies of this license document"),
    ("cc0", "to the extent possible under law (?:[^ ]+ ){1,20}?waived all copyright and related or neighboring rights"),
    ("cc0", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("blessing", "the author disclaims copyright to this source code"),
    ("public-domain", "the copyright holder of this work release this work into the public domain"),
    ("public-domain", "has been placed in the public domain"),
    ("public-domain", "has been put into the public domain"),
    ("nist-pd", "this software was developed at the national institute of standards and technology by employees of the federal government"),
    ("pddl", "open data commons public domain dedication"),
    ("odc-by", "open data commons attribution license"),
    ("ogl", "public sector information licensed under the open government licence"),
    ("ogl", "you are free to copy publish distribute and transmit the information"),
    ("dl-de-by", "datenlizenz deutschland namensnennung version"),
    ("etalab", "licence ouverte open licence"),
    ("ofl", "this font software is licensed under the sil open font license"),
    ("ofl", "the goals of the open font license ofl are to stimulate worldwide development"),
    ("cern-ohl", "this source describes open hardware and is licensed under the cern ohl"),
    # Source that may be read but not used freely.
    ("elastic", "you may not move change disable or circumvent the license key functionality"),
    ("busl", "effective on the change date or the fourth anniversary of the first publicly available distribution"),
    ("busl", "the business source license this document or the license is not an open source license"),
    ("commons-clause", "the grant of rights under the license will not include and the license does not grant to you the right to sell"),
    ("polyform", "the licensor grants you a copyright license for the software to do everything you might do with the software"),
    *[(label, f"contents of this file are subject to the (?:terms of the )?{name} license") for label, name in FILE_NOTICES],
    *[(label, rf"licensed under a creative commons attribution{terms} \d \d") for label, terms in COMMONS],
    *[(label, rf"the terms and conditions of this creative commons attribution{terms} \d \d") for label, terms in COMMONS],
]
