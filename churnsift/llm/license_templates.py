"""License text templates, keyed by SPDX identifier.

Short licenses use their public text; long licenses use their standard notices.
"""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""
_MIT_CONDITIONS = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY
OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License."""
_APACHE_REST = """You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _build_notices(name: str) -> list[str]:
    prefixes = "Licensed", "Released", "This work is licensed"
    return [f"{prefix} under {name}." for prefix in prefixes]


def _gnu_templates(name: str, version: str) -> list[str]:
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the GNU {name} as published by the Free Software Foundation, either version {version} "
        "of the License, or (at your option) any later version."
    )
    return [header, *_build_notices(f"the GNU {name}, version {version}")]


def _creative_commons_templates(code: str, name: str) -> list[str]:
    long_name = f"a Creative Commons {name} 4.0 International License"
    return [*_build_notices(f"CC {code} 4.0"), *_build_notices(long_name)]


TEMPLATES: dict[str, list[str]] = {
    "MIT": [_MIT, f"{_MIT} {_MIT_CONDITIONS}", *_build_notices("the MIT License")],
    "ISC": [_ISC, *_build_notices("the ISC License")],
    "BSD-2-Clause": [
        f"{_BSD_CLAUSES} {_BSD_DISCLAIMER}",
        *_build_notices("the BSD 2-Clause License"),
    ],
    "BSD-3-Clause": [
        f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
        *_build_notices("the BSD 3-Clause License"),
    ],
    "Apache-2.0": [
        _APACHE,
        f"{_APACHE} {_APACHE_REST}",
        *_build_notices("the Apache License, Version 2.0"),
    ],
    "MPL-2.0": [_MPL, *_build_notices("the Mozilla Public License, Version 2.0")],
    **{
        spdx: _gnu_templates(*name_and_version)
        for spdx, name_and_version in _GNU_LICENSES.items()
    },
    **{
        f"CC-{code}-4.0": _creative_commons_templates(code, name)
        for code, name in _CREATIVE_COMMONS_LICENSES.items()
    },
    "CC0-1.0": [
        "This work is marked with CC0 1.0 Universal.",
        *_build_notices("CC0 1.0"),
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}
