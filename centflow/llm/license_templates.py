"""Text templates and phrases for detecting common licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license notice or passage and the label assigned to its matches.

    A fuzzy match must still contain the ``required`` words consecutively, since notices for
    different licenses often differ only in the license name.
    """

    label: str
    text: str
    required: str = ""


# License names matched as exact phrases, mapped to their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# (label, common name, part of the name unique to this license)
_LICENSE_NAMES = (
    ("mit", "the MIT License", "MIT"),
    ("apache", "the Apache License, Version 2.0", "Apache"),
    ("gpl", "the GNU General Public License", "GNU General"),
    ("lgpl", "the GNU Lesser General Public License", "Lesser General"),
    ("agpl", "the GNU Affero General Public License", "Affero"),
    ("mpl", "the Mozilla Public License", "Mozilla"),
    ("epl", "the Eclipse Public License", "Eclipse"),
    ("bsd", "the BSD License", "BSD"),
    ("bsd", "the BSD 3-Clause License", "BSD"),
    ("isc", "the ISC License", "ISC"),
    ("cc0", "CC0 1.0", "CC0"),
)
_LEAD_INS = ("Licensed under", "Released under", "Distributed under", "Available under")

# Abbreviations and full names of the six Creative Commons licenses.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} Public "
    "License as published by the Free Software Foundation"
)

# The opening text of each license or of its standard file header.
_PASSAGES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        "Apache",
    ),
    Template("gpl", _GNU_NOTICE.format("GNU General"), "GNU General"),
    Template("lgpl", _GNU_NOTICE.format("GNU Lesser General"), "Lesser General"),
    Template("agpl", _GNU_NOTICE.format("GNU Affero General"), "Affero"),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("all-rights-reserved", "All rights reserved"),
)

_NO_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING '
    "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
    "NONINFRINGEMENT. IN NO EVENT SHALL THE {} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
    "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
    "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE"
)

_GNU_NAMES = {
    "gpl": "GNU General",
    "lgpl": "GNU Lesser General",
    "agpl": "GNU Affero General",
}
_GNU_CLAUSES = (
    "is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {} Public "
    "License for more details",
    "You should have received a copy of the {} Public License along with this",
)

# Later clauses of the short licenses and file headers. Matching any one assigns its label.
_CLAUSES = (
    Template(
        "mit",
        "and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions",
    ),
    Template(
        "mit",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software",
    ),
    Template("mit", _NO_WARRANTY.format("AUTHORS OR COPYRIGHT HOLDERS")),
    Template(
        "bsd",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer",
    ),
    Template(
        "bsd",
        "Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution",
    ),
    Template(
        "bsd",
        "All advertising materials mentioning features or use of this software must display the "
        "following acknowledgement: This product includes software developed by",
    ),
    Template(
        "bsd",
        "Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written "
        "permission",
    ),
    Template(
        "bsd",
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY '
        "EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
        "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED",
    ),
    Template(
        "bsd",
        "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, "
        "INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT "
        "LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; "
        "OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN "
        "CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY "
        "WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE",
    ),
    Template(
        "isc",
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO '
        "THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS",
    ),
    Template(
        "isc",
        "IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
        "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
        "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING "
        "OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE",
    ),
    Template(
        "unlicense",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this "
        "software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means",
    ),
    Template(
        "unlicense",
        "In jurisdictions that recognize copyright laws, the author or authors of this software "
        "dedicate any and all copyright interest in the software to the public domain. We make "
        "this dedication for the benefit of the public at large and to the detriment of our heirs "
        "and successors. We intend this dedication to be an overt act of relinquishment in "
        "perpetuity of all present and future rights to this software under copyright law",
    ),
    Template("unlicense", _NO_WARRANTY.format("AUTHORS"), "THE AUTHORS BE LIABLE"),
    Template(
        "unlicense",
        "For more information, please refer to <https://unlicense.org>",
        "unlicense",
    ),
    Template(
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under "
        'the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
        "KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License",
    ),
    *(
        Template(label, clause.format(name), name)
        for label, name in _GNU_NAMES.items()
        for clause in _GNU_CLAUSES
    ),
)


def _build_notice_templates() -> list[Template]:
    names = list(_LICENSE_NAMES)
    for short_name, full_name in _CREATIVE_COMMONS.items():
        label = f"cc-{short_name.lower()}"
        names.append((label, f"CC {short_name} 4.0", f"CC {short_name}"))
        names.append(
            (
                label,
                f"a Creative Commons {full_name} 4.0 International License",
                full_name,
            )
        )
    return [
        Template(label, f"{prefix} {name}", required)
        for label, name, required in names
        for prefix in _LEAD_INS
    ]


TEMPLATES = (*_PASSAGES, *_CLAUSES, *_build_notice_templates())
