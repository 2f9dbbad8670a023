"""Standard templates for licence detection: one-line notices, file headers and the full text of short licences.

Licences are named by their SPDX identifiers. The texts are the ones published by the licence stewards.
"""

import re
from pathlib import Path
from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """Reference text for a licence.

    ``marks`` lists required phrases, such as the licence name. A matching passage must contain all of their bigrams.
    """

    licence: str
    text: str
    marks: tuple[str, ...] = ()


def load_templates(folder: str) -> list[LicenceTemplate]:
    """Load one template per ``<licence>.txt`` file in a folder on the driver (the SPDX licence list layout)."""
    files = sorted(Path(folder).glob("*.txt"))
    if not files:
        raise FileNotFoundError(f"No licence texts (*.txt) in {folder}")
    return [
        LicenceTemplate(file.stem, file.read_text(encoding="utf-8", errors="replace"))
        for file in files
    ]


# Common one-sentence notice formats, and the licence names substituted into them.
_NOTICE_FORMATS = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "This work is licensed under {}.",
    "This project is licensed under the terms of {}.",
)
_LICENCE_NAMES = {
    "MIT": ["the MIT License"],
    "MIT-0": ["the MIT No Attribution License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "BSD-4-Clause": ["the BSD 4-Clause License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "Unlicense": ["the Unlicense"],
}

# Name and version of each GNU licence. Notices without a version map to a separate LicenseRef identifier.
_GNU_LICENCES = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_LICENCE_NAMES |= {
    licence: [
        f"the {name}, version {version}",
        f"the {licence.split('-')[0]}v{version}",
        f"the {licence}",
    ]
    for licence, (name, version) in _GNU_LICENCES.items()
}
_LICENCE_NAMES |= {
    f"LicenseRef-{acronym}": [f"the {acronym}"] for acronym in ("GPL", "LGPL", "AGPL")
}

_CREATIVE_COMMONS_LICENCES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_LICENCE_NAMES |= {
    f"CC-{terms}-4.0": [
        f"CC {terms} 4.0",
        f"a Creative Commons {full_name} 4.0 International License",
    ]
    for terms, full_name in _CREATIVE_COMMONS_LICENCES.items()
}

_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
    published by the Free Software Foundation, either version {version} of the License, or (at your option) any
    later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
    without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for
    more details. You should have received a copy of the {name} along with this program."""

_BSD_TEXT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS
    AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
    WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
    COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
    USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
    CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
    THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission."""

_BSD_ADVERTISING_CLAUSE = """
    3. All advertising materials mentioning features or use of this software must display the following
    acknowledgement: This product includes software developed by the organization."""

LICENCE_TEXTS = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
        KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
        ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
        FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
        OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
        OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "BSD-2-Clause": _BSD_TEXT.format(third_clause=""),
    "BSD-3-Clause": _BSD_TEXT.format(third_clause=_BSD_THIRD_CLAUSE),
    "BSD-4-Clause": _BSD_TEXT.format(
        third_clause=_BSD_ADVERTISING_CLAUSE + _BSD_THIRD_CLAUSE.replace("3.", "4.")
    ),
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    **{
        licence: _GNU_HEADER.format(name=name, version=version)
        for licence, (name, version) in _GNU_LICENCES.items()
    },
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# Phrases that distinguish a licence text from others with nearly identical wording.
_REQUIRED_PHRASES = {
    "BSD-3-Clause": ("endorse or promote",),
    "BSD-4-Clause": ("advertising materials",),
    "Apache-2.0": ("Apache License", "2.0"),
    "MPL-2.0": ("Mozilla Public License", "2.0"),
    **{
        licence: (name, f"version {version}")
        for licence, (name, version) in _GNU_LICENCES.items()
    },
}


def _build_notice_templates(licence: str) -> list[LicenceTemplate]:
    spdx_template = LicenceTemplate(
        licence, f"SPDX-License-Identifier: {licence}", (f"Identifier: {licence}",)
    )
    notice_templates = (
        LicenceTemplate(licence, fmt.format(name), _get_required_phrases(name))
        for name in _LICENCE_NAMES[licence]
        for fmt in _NOTICE_FORMATS
    )
    return [spdx_template, *notice_templates]


def _get_required_phrases(name: str) -> tuple[str, ...]:
    """Return the phrases that a notice for this licence name must contain.

    Notices are mostly boilerplate, so the name is required. "under the" distinguishes a notice from a mere mention.
    """
    return re.sub(r"^(the|a) (?=\w+\W)", "", name), *(
        ["under the"] if name.startswith("the ") else []
    )


STANDARD_TEMPLATES = (
    *(
        LicenceTemplate(licence, text, _REQUIRED_PHRASES.get(licence, ()))
        for licence, text in LICENCE_TEXTS.items()
    ),
    *(
        template
        for licence in _LICENCE_NAMES
        for template in _build_notice_templates(licence)
    ),
)
