"""Default templates for license detection: standard headers, one-line notices and SPDX tags."""

from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice of at least three words. Words in {braces} are required to match and distinguish similar notices."""

    license: str
    text: str


# Standard notice text prescribed by each license.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
{endorse} or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the {Apache} License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_MOZILLA = """This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and {unencumbered} software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {{{name}}}
General Public License as published by the Free Software Foundation, either version {{{version}}} of the License, or
(at your option) any later version."""

# Name and version of each GNU license, keyed by SPDX identifier.
_GNU_LICENSES = {
    "GPL-2.0": ("GNU", "2"),
    "GPL-3.0": ("GNU", "3"),
    "LGPL-2.1": ("GNU Lesser", "2.1"),
    "LGPL-3.0": ("GNU Lesser", "3"),
    "AGPL-3.0": ("GNU Affero", "3"),
}

# Terms of each Creative Commons license, keyed by abbreviation.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Pairs of SPDX identifier and the license name used in one-line notices.
_LICENSE_NAMES = [
    ("MIT", "the {MIT License}"),
    ("ISC", "the {ISC License}"),
    ("BSD-2-Clause", "the {BSD 2}-Clause License"),
    ("BSD-3-Clause", "the {BSD 3}-Clause License"),
    ("Apache-2.0", "the {Apache} License, Version {2}.0"),
    ("MPL-2.0", "the {Mozilla} Public License, Version {2}.0"),
    ("Unlicense", "the {Unlicense}"),
    ("CC0-1.0", "{CC0} 1.0"),
    *(
        (spdx_id, f"the {{{name}}} General Public License, version {{{version}}}")
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        (f"CC-{abbreviation}-{version}", name)
        for (abbreviation, terms), version in product(
            _CREATIVE_COMMONS.items(), ("3.0", "4.0")
        )
        for name in (
            f"{{CC {abbreviation} {version}}}",
            f"a Creative Commons {{{terms} {version}}} License",
        )
    ),
]

_NOTICE_PREFIXES = ("Licensed under", "Released under", "This work is licensed under")

TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("BSD-2-Clause", _BSD_TWO_CLAUSES),
    LicenseTemplate("BSD-3-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate("Apache-2.0", _APACHE),
    LicenseTemplate("MPL-2.0", _MOZILLA),
    LicenseTemplate("Unlicense", _UNLICENSE),
    *(
        LicenseTemplate(spdx_id, _GNU.format(name=name, version=version))
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        LicenseTemplate(spdx_id, f"{prefix} {name}")
        for (spdx_id, name), prefix in product(_LICENSE_NAMES, _NOTICE_PREFIXES)
    ),
    *(
        LicenseTemplate(spdx_id, f"{{SPDX}}-License-Identifier: {{{spdx_id}}}")
        for spdx_id in dict(_LICENSE_NAMES)
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "{All rights reserved}"),
)
