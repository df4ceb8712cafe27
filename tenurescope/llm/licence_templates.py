"""Reference templates for licence detection, labelled by SPDX identifier."""

from collections.abc import Iterator
from importlib import resources
from typing import NamedTuple

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


class LicenceTemplate(NamedTuple):
    """One variant of a licence text or licence notice.

    `marks` are required phrases that distinguish the licence from related licences and other
    versions; a match must contain all their bigrams. If `runs_on` is true, the template is also
    matched inside surrounding text with a sliding window.
    """

    licence: str
    text: str
    marks: tuple[str, ...] = ()
    runs_on: bool = True


# Titles of the long licences whose full texts are bundled in `licence_texts`.
LICENCE_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "Artistic-1.0-Perl": 'The "Artistic License" Preamble',
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU GENERAL PUBLIC LICENSE Version 1, February 1989",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "MPL-1.1": "MOZILLA PUBLIC LICENSE Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}

# Licence families as (SPDX identifier prefix, full name, versions).
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
_LICENCE_FAMILIES = (
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
    ("Apache", "Apache License", ("1.0", "1.1", "2.0")),
    ("Artistic", "Artistic License", ("1.0", "2.0")),
    ("BSL", "Boost Software License", ("1.0",)),
    ("CC-BY", "Creative Commons Attribution", _CC_VERSIONS),
    ("CC-BY-NC", "Creative Commons Attribution-NonCommercial", _CC_VERSIONS),
    (
        "CC-BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ("4.0",),
    ),
    (
        "CC-BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivs",
        _CC_VERSIONS,
    ),
    (
        "CC-BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        _CC_VERSIONS,
    ),
    ("CC-BY-ND", "Creative Commons Attribution-NoDerivatives", ("4.0",)),
    ("CC-BY-ND", "Creative Commons Attribution-NoDerivs", _CC_VERSIONS),
    ("CC-BY-SA", "Creative Commons Attribution-ShareAlike", _CC_VERSIONS),
    ("CC0", "Creative Commons Zero", ("1.0",)),
    ("EPL", "Eclipse Public License", ("1.0", "2.0")),
    ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
    ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("LGPL", "GNU Library General Public License", ("2.0",)),
    ("MPL", "Mozilla Public License", ("1.0", "1.1", "2.0")),
)

# Full texts of short licences and standard file headers of long ones.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details.

You should have received a copy of the {name} along with this program.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_OLD_MOZILLA_HEADER = """
The contents of this file are subject to the {name} Version {version} (the "License"); you may not
use this file except in compliance with the License. You may obtain a copy of the License at
https://www.mozilla.org/MPL/
"""
_DOCUMENTATION_HEADER = """
Permission is granted to copy, distribute and/or modify this document under the terms of the {name},
Version {version} or any later version published by the Free Software Foundation; with no Invariant
Sections, no Front-Cover Texts, and no Back-Cover Texts.
"""
_BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_ADVERTISING = """
All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization.
"""
_BSD_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_SHORT_LICENCES = (
    LicenceTemplate("BSD-2-Clause", _BSD_GRANT + _BSD_DISCLAIMER, ("in binary form",)),
    LicenceTemplate(
        "BSD-3-Clause",
        f"{_BSD_GRANT}3.{_BSD_ENDORSEMENT}{_BSD_DISCLAIMER}",
        ("to endorse",),
    ),
    LicenceTemplate(
        "BSD-4-Clause",
        f"{_BSD_GRANT}3.{_BSD_ADVERTISING}4.{_BSD_ENDORSEMENT}{_BSD_DISCLAIMER}",
        ("advertising materials",),
    ),
    LicenceTemplate("ISC", _ISC, ("with or without fee", "permission notice appear")),
    LicenceTemplate("MIT", _MIT, ("free of charge", "following conditions")),
)

# Phrases that can appear between a verb such as "licensed" or "released" and the licence name.
_GRANT_PREFIXES = ("under", "under a", "under the", "under the terms of the")


def load_licence_text(spdx_id: str) -> str:
    """Load the full text of a licence listed in `LICENCE_TITLES`."""
    return (
        resources.files(__package__) / "licence_texts" / f"{spdx_id}.txt"
    ).read_text("utf-8")


def _header_templates(
    family: str, name: str, version: str
) -> Iterator[LicenceTemplate]:
    """Yield templates for the standard notice recommended by the licence's publisher, if any."""
    spdx_id = f"{family}-{version}"
    required_phrases = (f"{name} {version}",)
    if family.endswith("GPL"):
        text = _GNU_HEADER.format(name=name, version=version)
        yield LicenceTemplate(spdx_id, text, (name, f"either version {version}"))
        yield LicenceTemplate(
            spdx_id,
            text.replace("either ", ""),
            (name, f"Foundation, version {version}"),
        )
    elif family == "GFDL":
        yield LicenceTemplate(
            spdx_id,
            _DOCUMENTATION_HEADER.format(name=name, version=version),
            required_phrases,
        )
    elif family == "MPL":
        text = _MOZILLA_HEADER if version == "2.0" else _OLD_MOZILLA_HEADER
        yield LicenceTemplate(
            spdx_id, text.format(name=name, version=version), required_phrases
        )
    elif spdx_id == "Apache-2.0":
        yield LicenceTemplate(spdx_id, _APACHE_HEADER, required_phrases)
    elif family.startswith("CC"):
        path = (
            "publicdomain/zero"
            if family == "CC0"
            else f"licenses/{family.removeprefix('CC-')}"
        )
        url = f"creativecommons.org/{path.lower()}/{version}/"
        yield LicenceTemplate(spdx_id, url, (url,))
        yield LicenceTemplate(
            spdx_id, f"This work is licensed under {spdx_id}.", (spdx_id,)
        )
        yield LicenceTemplate(
            spdx_id,
            f"This work is licensed under a {name} {version} License.",
            required_phrases,
        )


def _statement_templates(spdx_id: str, *names: str) -> Iterator[LicenceTemplate]:
    """Yield templates for short licence statements: tags, bare names and "under <name>" grants."""
    for tag, runs_on in (
        (f"SPDX-License-Identifier: {spdx_id}", True),
        (f"License: {spdx_id}", False),
    ):
        yield LicenceTemplate(spdx_id, tag, (tag,), runs_on)
    yield LicenceTemplate(spdx_id, f"Licensed under {spdx_id}", (f"under {spdx_id}",))
    for name in names:
        yield LicenceTemplate(spdx_id, name, (name,), runs_on=False)
        yield from (
            LicenceTemplate(spdx_id, f"{prefix} {name}", (name,))
            for prefix in _GRANT_PREFIXES
        )


def _generate_templates() -> Iterator[LicenceTemplate]:
    for spdx_id, title in LICENCE_TITLES.items():
        yield LicenceTemplate(
            spdx_id, load_licence_text(spdx_id), (title,), runs_on=False
        )
        yield LicenceTemplate(spdx_id, title, (title,))
    notices = list(_SHORT_LICENCES)
    for spdx_id, *_ in _SHORT_LICENCES:
        yield from _statement_templates(spdx_id, f"{spdx_id} License")
    for family, name, versions in _LICENCE_FAMILIES:
        for version in versions:
            spdx_id = f"{family}-{version}"
            long_name = f"{name} {version}"
            notices += _header_templates(family, name, version)
            yield from _statement_templates(
                spdx_id,
                spdx_id,
                long_name,
                *[f"GNU {spdx_id}"] * name.startswith("GNU"),
            )
    # A notice's first paragraph is the grant, which often appears alone, so it gets its own
    # template. Skip BSD licences, where one variant's grant would also match the other variants.
    for notice in notices:
        yield notice
        if not notice.licence.startswith("BSD"):
            yield notice._replace(text=notice.text.partition("\n\n")[0])
    yield LicenceTemplate(ALL_RIGHTS_RESERVED, "All rights reserved.")


TEMPLATES = tuple(dict.fromkeys(_generate_templates()))
