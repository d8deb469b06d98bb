"""Known licence sentences and the sentence sequences that make up each licence notice."""

#: Identifier: sentence, in lower case with single spaces instead of punctuation.
SENTENCES = {
    "mit_short": "released under the mit license",
    "mit_under": "licensed under the mit license",
    "mit_grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files the software to deal in the software without restriction including without limitation the"
        " rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit"
        " persons to whom the software is furnished to do so subject to the following conditions"
    ),
    "mit_notice": (
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions"
        " of the software"
    ),
    "as_is_mit": (
        "the software is provided as is without warranty of any kind express or implied including but not limited to the"
        " warranties of merchantability fitness for a particular purpose and noninfringement"
    ),
    "isc_grant": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
        " granted provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "apache2_short": "licensed under the apache license version 2 0",
    "apache2_the": "licensed under the apache license version 2 0 the license",
    "apache2_compliance": "you may not use this file except in compliance with the license",
    "apache2_copy": "you may obtain a copy of the license at",
    "gpl3_work": "this work is licensed under the gnu general public license version 3",
    "gpl3_only": "this program is licensed under the gnu general public license version 3",
    "gpl_free": "this program is free software",
    "gpl2_later": (
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the"
        " free software foundation either version 2 of the license or at your option any later version"
    ),
    "gpl3_later": (
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the"
        " free software foundation either version 3 of the license or at your option any later version"
    ),
    "bsd_grant": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the"
        " following conditions are met"
    ),
    "bsd_source": (
        "redistributions of source code must retain the above copyright notice this list of conditions and the following"
        " disclaimer"
    ),
    "bsd_binary": (
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the"
        " following disclaimer in the documentation and or other materials provided with the distribution"
    ),
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd_names": (
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission"
    ),
    "mpl2_subject": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc_by4": "licensed under cc by 4 0",
    "cc_by4_work": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc_by_sa4": "licensed under cc by sa 4 0",
    "cc_by_nc4": "licensed under cc by nc 4 0",
    "cc0": "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "reserved": "all rights reserved",
    "library_free": "this library is free software",
    "boost_grant": (
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and"
        " accompanying documentation covered by this license the software to use reproduce display distribute execute and"
        " transmit the software and to prepare derivative works of the software and to permit third parties to whom the"
        " software is furnished to do so all subject to the following"
    ),
    "zlib_warranty": "this software is provided as is without any express or implied warranty",
    "zlib_liability": "in no event will the authors be held liable for any damages arising from the use of this software",
    # Titles of full texts and the lines after them.
    "apache_title": "apache license",
    "apache2_date": "version 2 0 january 2004",
    "gpl_title": "gnu general public license",
    "lgpl_title": "gnu lesser general public license",
    "agpl_title": "gnu affero general public license",
    "gnu2_date": "version 2 june 1991",
    "gnu21_date": "version 2 1 february 1999",
    "gnu3_date": "version 3 29 june 2007",
    "agpl3_date": "version 3 19 november 2007",
    "epl2_title": "eclipse public license v 2 0",
    "mpl2_title": "mozilla public license version 2 0",
    "boost_title": "boost software license version 1 0 august 17th 2003",
}

_GNU = {
    "gpl": ("GPL", "general", ("2", "3")),
    "lgpl": ("LGPL", "lesser general", ("2 1", "3")),
    "agpl": ("AGPL", "affero general", ("3",)),
}
#: What follows "licensed under the" in short notices, and the licence it means.
SHORT_NAMES = {
    **dict.fromkeys(["mit license", "mit licence", "mit"], "MIT"),
    **dict.fromkeys(["isc license", "isc"], "ISC"),
    **dict.fromkeys(
        ["apache license version 2 0", "apache license 2 0", "apache license v2 0", "apache 2 0 license", "apache 2 0", "apache 2 license"],
        "Apache-2.0",
    ),
    **dict.fromkeys(["bsd 2 clause license", "bsd 2 clause", "2 clause bsd license", "simplified bsd license"], "BSD-2-Clause"),
    **dict.fromkeys(["bsd 3 clause license", "bsd 3 clause", "3 clause bsd license", "new bsd license"], "BSD-3-Clause"),
    **dict.fromkeys(["mozilla public license 2 0", "mozilla public license version 2 0", "mozilla public license v 2 0", "mpl 2 0"], "MPL-2.0"),
}
for _name, _spdx, _versions in (("boost software license", "BSL", ("1 0",)), ("eclipse public license", "EPL", ("1 0", "2 0"))):
    for _version in _versions:
        _license = f"{_spdx}-{_version.replace(' ', '.')}"
        SHORT_NAMES[f"{_spdx.lower()} {_version}"] = _license
        SHORT_NAMES |= dict.fromkeys([f"{_name} {_v}{_version}" for _v in ("", "v ", "v", "version ")], _license)
SHORT_NAMES |= {"zlib license": "Zlib", "zlib": "Zlib", "unlicense": "Unlicense", "cc0 1 0": "CC0-1.0"}

#: The parts that Creative Commons licences consist of, by their short names.
_COMMONS = {"by": "attribution", "nc": "noncommercial", "nd": "noderivatives", "sa": "sharealike"}
for _parts in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd"):
    _full = " ".join(_COMMONS[x] for x in _parts.split())
    for _version, _region in (("4 0", "international"), ("3 0", "unported")):
        _license = f"CC-{_parts.replace(' ', '-').upper()}-{_version.replace(' ', '.')}"
        for _said in (f"cc {_parts} {_version}", f"creative commons {_full} {_version}", f"creative commons {_full} {_version} {_region}"):
            SHORT_NAMES[_said] = SHORT_NAMES[f"{_said} license"] = _license

_GNU_RULES = []
for _short, (_name, _kind, _versions) in _GNU.items():
    for _version in _versions:
        _number = _version.replace(" ", ".") if " " in _version else f"{_version}.0"
        _terms = f"you can redistribute it and or modify it under the terms of the gnu {_kind} public license"
        _key = f"{_short}{_version.replace(' ', '')}"
        _founded = "as published by the free software foundation"
        SENTENCES.setdefault(f"{_key}_later", f"{_terms} {_founded} either version {_version} of the license or at your option any later version")
        SENTENCES[f"{_key}_exact"] = f"{_terms} {_founded} version {_version}"
        SENTENCES[f"{_key}_exact_of"] = f"{_terms} {_founded} version {_version} of the license"
        SENTENCES[f"{_key}_exact_first"] = f"{_terms} version {_version} {_founded}"
        for _free in ("gpl_free", "library_free"):
            _GNU_RULES.append((f"{_name}-{_number}-or-later", [_free, f"{_key}_later"]))
            _GNU_RULES += [(f"{_name}-{_number}-only", [_free, f"{_key}_{x}"]) for x in ("exact", "exact_of", "exact_first")]
        _spoken = {_version, _number.replace(".", " ")}
        for _v in sorted(_spoken):
            for _full in (f"gnu {_kind} public license", f"gnu {_short}", _short):
                for _said in (f"{_full} version {_v}", f"{_full} v{_v}", f"{_full} {_v}", f"{_full}v{_v}"):
                    SHORT_NAMES[_said] = SHORT_NAMES[f"{_said} license"] = SHORT_NAMES[f"{_said} only"] = f"{_name}-{_number}-only"
                    SHORT_NAMES[f"{_said} or later"] = SHORT_NAMES[f"{_said} or any later version"] = f"{_name}-{_number}-or-later"

#: Licence and its sentences in order.  Earlier rules take their sentences first, so whole notices precede their parts.
RULES = [
    ("MIT", ["mit_grant", "mit_notice", "as_is_mit"]),
    ("MIT", ["mit_grant", "mit_notice"]),
    ("MIT", ["mit_short"]),
    ("MIT", ["mit_under"]),
    ("ISC", ["isc_grant"]),
    ("Apache-2.0", ["apache2_the", "apache2_compliance", "apache2_copy"]),
    ("Apache-2.0", ["apache2_the"]),
    ("Apache-2.0", ["apache2_short"]),
    *_GNU_RULES,
    ("GPL-3.0-only", ["gpl3_work"]),
    ("GPL-3.0-only", ["gpl3_only"]),
    ("BSD-4-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_advertising", "bsd_names"]),
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_names"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary"]),
    ("MPL-2.0", ["mpl2_subject"]),
    ("CC-BY-4.0", ["cc_by4"]),
    ("CC-BY-4.0", ["cc_by4_work"]),
    ("CC-BY-SA-4.0", ["cc_by_sa4"]),
    ("CC-BY-NC-4.0", ["cc_by_nc4"]),
    ("CC0-1.0", ["cc0"]),
    ("BSL-1.0", ["boost_title"]),
    ("BSL-1.0", ["boost_grant"]),
    ("Zlib", ["zlib_warranty", "zlib_liability"]),
    ("Apache-2.0", ["apache_title", "apache2_date"]),
    ("GPL-2.0-only", ["gpl_title", "gnu2_date"]),
    ("GPL-3.0-only", ["gpl_title", "gnu3_date"]),
    ("LGPL-2.1-only", ["lgpl_title", "gnu21_date"]),
    ("LGPL-3.0-only", ["lgpl_title", "gnu3_date"]),
    ("AGPL-3.0-only", ["agpl_title", "agpl3_date"]),
    ("EPL-2.0", ["epl2_title"]),
    ("MPL-2.0", ["mpl2_title"]),
    ("Unlicense", ["unlicense"]),
    ("all-rights-reserved", ["reserved"]),
    *((license, [f"under_{license}"]) for license in dict.fromkeys(SHORT_NAMES.values())),
]
