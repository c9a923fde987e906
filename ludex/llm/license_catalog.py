"""Built-in license catalog: the full text of common short licenses, plus one-line notices.

To match long licenses, such as those in the SPDX license list, append more ``license, text`` rows.
"""

from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_RIGHTS_RESERVED = "All rights reserved."

# License texts keyed by SPDX identifier.
FULL_TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_GRANT + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_GRANT + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": _MIT,
    "MPL-2.0": _MPL_HEADER,
}

# Short name, long name and versions of each license family referenced in notices.
_FAMILIES = (
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
    ("Apache", "Apache License", ["1.1", "2.0"]),
    ("EPL", "Eclipse Public License", ["1.0", "2.0"]),
    ("GFDL", "GNU Free Documentation License", ["1.2", "1.3"]),
    ("GPL", "GNU General Public License", ["2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("MPL", "Mozilla Public License", ["1.1", "2.0"]),
    ("CC0", "Creative Commons Zero", ["1.0"]),
    ("CC-BY", "Creative Commons Attribution", ["3.0", "4.0"]),
    ("CC-BY-SA", "Creative Commons Attribution-ShareAlike", ["3.0", "4.0"]),
    ("CC-BY-ND", "Creative Commons Attribution-NoDerivatives", ["3.0", "4.0"]),
    ("CC-BY-NC", "Creative Commons Attribution-NonCommercial", ["3.0", "4.0"]),
    (
        "CC-BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ["3.0", "4.0"],
    ),
    (
        "CC-BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ["3.0", "4.0"],
    ),
)
# Notices are the Cartesian product of these prefix lists, the license names and the suffixes.
_NOTICE_PREFIXES = (
    ["", "This project is", "This software is", "This work is"],
    ["distributed under", "licensed under", "released under"],
    ["", "a", "the"],
)
_NOTICE_SUFFIXES = ["", "License"]


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return a ``license, text`` row for every text variant in this catalog."""
    licenses, texts = zip(*_iter_license_texts())
    return spark.createDataFrame(pa.table({"license": licenses, "text": texts}))


def _license_names() -> dict[str, list[str]]:
    names = {spdx_id: [spdx_id] for spdx_id in FULL_TEXTS}
    for short, long, versions in _FAMILIES:
        for version in versions:
            variants = sorted({version, version.removesuffix(".0")})
            templates = [
                f"{short} {{}}",
                f"{short} v{{}}",
                f"{long} {{}}",
                f"{long} v{{}}",
                f"{long}, version {{}}",
            ]
            if short.startswith("CC"):
                variants, templates = [version], [
                    f"{short} {{}}",
                    f"{long} {{}}",
                    f"{long} {{}} International",
                ]
            names[f"{short}-{version}"] = [
                template.format(v) for template, v in product(templates, variants)
            ]
    return names


def _iter_license_texts() -> Iterator[tuple[str, str]]:
    yield "LicenseRef-All-Rights-Reserved", _RIGHTS_RESERVED
    for spdx_id, text in FULL_TEXTS.items():
        titles = [
            "",
            f"{spdx_id} License",
            f"The {spdx_id} License",
            f"The {spdx_id} License ({spdx_id})",
        ]
        yield from (
            (spdx_id, "\n".join(parts))
            for parts in product(titles, ["", _RIGHTS_RESERVED], [text])
        )
    for spdx_id, names in _license_names().items():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        yield from (
            (spdx_id, " ".join(parts))
            for parts in product(*_NOTICE_PREFIXES, names, _NOTICE_SUFFIXES)
        )
