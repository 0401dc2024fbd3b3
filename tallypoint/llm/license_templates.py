"""Templates for common license texts, their standard headers and one-line notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """A pattern in ``token_automata`` markup, with its license label and form (e.g. header)."""

    label: str
    form: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f"<<var;match={'|'.join(alternatives)}>>"


_HOLDER_NAME = "<<var;name=holder;match=.+>>"
_LICENSE = _one_of("license", "licence")
_AS_IS = _one_of("AS IS", "“AS IS”")
_COPYRIGHT = _optional(f"Copyright {_HOLDER_NAME}")

# The full texts of short permissive licenses.
_MIT = f"""
{_optional(f"{_optional('The')} MIT License {_optional('(MIT)')}")} {_COPYRIGHT}
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the {_one_of("Software", "“Software”")}), to deal in the Software
without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice {_optional("(including the next paragraph)")}
shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED {_AS_IS}, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
{_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO EVENT SHALL {_HOLDER_NAME} BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = f"""
{_optional("ISC License")} {_COPYRIGHT}
Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.
THE SOFTWARE IS PROVIDED {_AS_IS} AND {_HOLDER_NAME} {_one_of("DISCLAIMS", "DISCLAIM")} ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL {_HOLDER_NAME} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""

_BSD_CONDITIONS = f"""
{_COPYRIGHT}
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
{_optional("1.")} Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer.
{_optional("2.")} Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution.
"""

_BSD_NO_ENDORSEMENT = f"""
{_optional("3.")} Neither the name of {_HOLDER_NAME} nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = f"""
THIS SOFTWARE IS PROVIDED BY {_HOLDER_NAME} {_AS_IS} AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL {_HOLDER_NAME} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE.
"""

# The standard per-file headers of longer licenses.
_APACHE_HEADER = f"""
{_COPYRIGHT}
Licensed under the Apache License, Version 2.0 (the {_one_of("License", "“License”")}); you may not
use this file except in compliance with the License. You may obtain a copy of the License at
{_one_of("http", "https")}://www.apache.org/licenses/LICENSE-2.0
<<beginOptional>>
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an {_AS_IS} BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
<<endOptional>>
"""

_MOZILLA_HEADER = f"""
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
<<beginOptional>>
If a copy of the MPL was not distributed with this file, You can obtain one at
{_one_of("http", "https")}://mozilla.org/MPL/2.0/.
<<endOptional>>
"""

_UNLICENSE_HEADER = (
    "This is free and unencumbered software released into the public domain."
)

# GNU licenses as (abbreviation, qualifier before "General Public License", version).
_GNU_LICENSES = (
    ("gpl", "", "2"),
    ("gpl", "", "3"),
    ("lgpl", "Lesser", "2.1"),
    ("lgpl", "Lesser", "3"),
    ("agpl", "Affero", "3"),
)

# Creative Commons license codes and the full name of each license element.
_CC_LICENSES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CC_ELEMENTS = {
    "by": "Attribution",
    "sa": _one_of("ShareAlike", "Share Alike"),
    "nd": _one_of("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
    "nc": _one_of("NonCommercial", "Non-Commercial"),
}

# Other licenses as (label, SPDX identifier, name used in notices).
_NAMED_LICENSES = (
    ("mit", "MIT", f"MIT {_LICENSE}"),
    ("isc", "ISC", f"ISC {_LICENSE}"),
    (
        "bsd-2-clause",
        "BSD-2-Clause",
        _one_of("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
    ),
    (
        "bsd-3-clause",
        "BSD-3-Clause",
        _one_of("BSD 3-Clause", "3-Clause BSD", "New BSD"),
    ),
    ("unlicense", "Unlicense", "Unlicense"),
    ("cc0", "CC0-1.0", f"{_optional('Creative Commons')} CC0 {_optional('1.0')}"),
)


def _version_markup(version: str) -> str:
    variants = _one_of(f"version {version}", f"v{version}", f"v. {version}", version)
    return variants if "." in version else variants + _optional(".0")


def _mention_templates(label: str, spdx_id: str, name: str) -> list[Template]:
    """Build the templates for a license's SPDX tag and its "licensed under" notice."""
    subjects = _one_of(
        "work", "project", "software", "file", "code", "program", "library", "text"
    )
    verbs = _one_of(
        "licensed", "licenced", "released", "distributed", "published", "available"
    )
    notice = (
        f"{_optional(f'This {subjects} is')} {verbs} under {_optional('the terms of')}"
    )
    return [
        Template(label, "tag", f"SPDX-License-Identifier: {spdx_id}"),
        Template(
            label, "notice", f"{notice} {_optional(_one_of('the', 'a', 'an'))} {name}"
        ),
    ]


def _gnu_templates(abbreviation: str, qualifier: str, version: str) -> list[Template]:
    label = f"{abbreviation}-{version}"
    title = f"GNU {qualifier} General Public License"
    header = f"""
        is free software: you can redistribute it and/or modify it under the terms of the {title}
        as published by the Free Software Foundation, {_optional("either")} version {version}
        {_optional("of the License")} {_optional(", or (at your option) any later version")}
    """
    names = _one_of(
        title, f"GNU {abbreviation}", abbreviation, f"{title} {abbreviation}"
    )
    spdx_id = label if "." in version else f"{label}.0"
    _, compact_notice = _mention_templates(
        label, spdx_id, f"{_optional('GNU')} {abbreviation}v{version}"
    )
    mentions = _mention_templates(label, spdx_id, f"{names} {_version_markup(version)}")
    return [Template(label, "header", header), *mentions, compact_notice]


def _cc_templates(license_code: str) -> list[Template]:
    """Build the name and link templates for a Creative Commons license.

    A version or the word "license" must follow the name. Otherwise it would also match licenses
    with additional elements, such as CC BY matching CC BY-SA.
    """
    label = f"cc-{license_code}"
    versions = ("1.0", "2.0", "2.5", "3.0", "4.0")
    full_name = " ".join(_CC_ELEMENTS[element] for element in license_code.split("-"))
    suffix = _one_of(*versions, "license", "licence")
    return [
        Template(label, "name", f"CC {license_code} {suffix}"),
        Template(label, "name", f"Creative Commons {full_name} {suffix}"),
        Template(
            label,
            "link",
            f"creativecommons.org/licenses/{license_code}/{_one_of(*versions)}",
        ),
    ]


LICENSE_TEMPLATES = (
    Template("mit", "text", _MIT),
    Template("isc", "text", _ISC),
    Template("bsd-2-clause", "text", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template(
        "bsd-3-clause", "text", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER
    ),
    Template("apache-2", "header", _APACHE_HEADER),
    Template("mpl-2", "header", _MOZILLA_HEADER),
    Template("unlicense", "header", _UNLICENSE_HEADER),
    Template("all-rights-reserved", "notice", f"{_COPYRIGHT} All rights reserved."),
    *_mention_templates(
        "apache-2", "Apache-2.0", f"Apache {_optional(_LICENSE)} {_version_markup('2')}"
    ),
    *_mention_templates(
        "mpl-2",
        "MPL-2.0",
        f"{_one_of('Mozilla Public License', 'MPL')} {_version_markup('2')}",
    ),
    *(template for spec in _NAMED_LICENSES for template in _mention_templates(*spec)),
    *(template for spec in _GNU_LICENSES for template in _gnu_templates(*spec)),
    *(
        template
        for license_code in _CC_LICENSES
        for template in _cc_templates(license_code)
    ),
)
