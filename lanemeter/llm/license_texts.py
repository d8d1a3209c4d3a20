"""Built-in licence catalogue: full texts of short licences, digests of long ones, and notices."""

from collections.abc import Iterator
from itertools import product

# The published text of each licence or standard header, without its copyright line.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "MIT": _MIT,
    "MPL-2.0": _MOZILLA_HEADER,
}

# Digests of the published texts of the long licences, precomputed by `licenses.catalogue_digests`.
# Where a licence has two, the second omits the appendix after "END OF TERMS AND CONDITIONS".
DIGESTS = (
    ("Apache-2.0", "2e395a8c89bc57e58e61b5f397a762ee419e61392201c30407f9347a02bfe64f"),
    ("Apache-2.0", "416d4a6acf40abac0d9fa18d09e28e47b226da55dc44df53ca3ea2ca49392a50"),
    (
        "Artistic-1.0-Perl",
        "0ce87c1a2f9de8bd07685d372028374149e71fffb4eab93598a4cdc00ed86780",
    ),
    ("CC0-1.0", "adf75bc38a3fbbdcbadda90b262623acbb176db40d4de0538e4bddaa4c7f8d2a"),
    ("GFDL-1.2", "f48e356f25fcd212122463ee8f7893f9f8067df767a6755dba15c164d5912553"),
    ("GFDL-1.3", "ca2db07a967fc8904a4a401a9b58a59b85088e0f7a9ab76d4e4fe2717f98a570"),
    ("GPL-1.0", "326887d99ec6863c22943838377f4db9152b391ed921a413f5ce7ea526cf3318"),
    ("GPL-1.0", "3bbb9a83821360a045b8734b716b851f9bea25d1e5465802c237803f26777784"),
    ("GPL-2.0", "a328eeed5257be8b8d896cfb41593b11b3a265312e5e404ee74c0c0754fed03a"),
    ("GPL-2.0", "ae6b656119af8904c47e325e1701ec09c17b7f73bd8c4cafe31a9064406d2f5c"),
    ("GPL-3.0", "8120b7556c73e6e75184a57ea74b3f166062c7ee43122bbd4f5c0026815b89b3"),
    ("GPL-3.0", "773e74a23850919c8f8664d82f4304139dcfee26541fb8c20113a4d422320b9c"),
    ("LGPL-2.0", "c968541311331ff53922466dfb8e570ed4bb18726864d4a955471b882ebe7daf"),
    ("LGPL-2.0", "fc8b3972eb565af08a6df704bb31f2e253c60367eb242e242af910a701a1bbd0"),
    ("LGPL-2.1", "3d5a385b197c25b664665cacf077febc64baf893b1a3f72d3b7c5f46e0192481"),
    ("LGPL-2.1", "d0e90193886bb93ac606af464fb7236524cd1d72b5a470d0f77598dcb70fe843"),
    ("LGPL-3.0", "828c3944cde1fc14c68737c9be14d8d0f4f13ab980f8a72364a0e64f72965525"),
    ("MPL-1.1", "3f91a6d3cc2d2838ffd49bb7f76001d91a192ddae78af59f067ed8b1845c3cf7"),
    ("MPL-2.0", "adf1a53404c10ffeccea9d6ff48c48b851618d74ab1b2263ff94a06ae3b7c46e"),
)

# Maps each SPDX identifier to the name used to cite the licence.
NAMES = {
    "0BSD": "BSD Zero Clause License",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Creative Commons Attribution-NonCommercial 4.0 International License",
    "CC-BY-ND-4.0": "Creative Commons Attribution-NoDerivatives 4.0 International License",
    "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC0-1.0": "CC0 1.0 Universal Public Domain Dedication",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "ISC": "ISC License",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License, Version 2.0",
}
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# A one-line notice combines one option from each tuple, followed by a licence name or identifier.
_NOTICE_PARTS = (
    ("", "This work is", "This software is", "This project is", "This file is"),
    ("licensed", "released", "distributed"),
    ("under", "under a", "under the", "under the terms of the"),
)

# Template for the standard GNU source file notice, and each licence's name and version to fill in.
_GNU_GRANT = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either {version} of the License,
or (at your option) any later version."""
_GNU = {
    license_id: name.split(", ")
    for license_id, name in NAMES.items()
    if name.startswith("GNU ")
}


def known_texts() -> Iterator[tuple[str, str]]:
    """Yield `(license_id, text)` for every variant of the built-in licence texts and notices."""
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for license_id, text in TEXTS.items():
        name = NAMES[license_id]
        for title in ("", name, f"The {name}", f"The {name} ({license_id})"):
            yield license_id, f"{title}\n\n{text}"
    for license_id, (name, version) in _GNU.items():
        for work_type in ("program", "library", "file"):
            yield license_id, _GNU_GRANT.format(
                work=work_type, name=name, version=version
            )
    for license_id, name in NAMES.items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for parts in product(*_NOTICE_PARTS, (name, license_id)):
            yield license_id, " ".join(parts)
