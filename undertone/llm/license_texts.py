"""Full texts, standard headers and short notices of known licenses, keyed by SPDX identifier.

Long licenses are stored in ``license_files``, as published by their license stewards.
"""

from importlib.resources import files
from itertools import product

MIT = """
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

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""

BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted
"""

ISC_CONDITION = """
provided that the above copyright notice and this permission notice appear in all copies.
"""

ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not,
see <https://www.gnu.org/licenses/>.
"""

MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

UNLICENSE = """
This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to
this software under copyright law.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.

For more information, please refer to <https://unlicense.org>
"""

ASF_HEADER = """
Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.
See the NOTICE file distributed with this work for additional information regarding copyright
ownership. The ASF licenses this file to You under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License. You may obtain a copy of the
License at
"""

# Template for the first paragraph of a GNU header, and the licenses and versions that use it.
GNU_GRANT = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.
"""
GNU_LICENSES = {
    "GPL-2.0-or-later": ("General", "2"),
    "GPL-3.0-or-later": ("General", "3"),
    "LGPL-2.0-or-later": ("Library General", "2"),
    "LGPL-2.1-or-later": ("Lesser General", "2.1"),
    "LGPL-3.0-or-later": ("Lesser General", "3"),
    "AGPL-3.0-or-later": ("Affero General", "3"),
}

ALL_RIGHTS_RESERVED_TEXT = "All rights reserved."
# Copies of a long license often end at this line, omitting the instructions on how to apply it.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

SHORT_TEXTS = {
    "MIT": MIT,
    "BSD-2-Clause": BSD_CONDITIONS + BSD_DISCLAIMER,
    "BSD-3-Clause": BSD_CONDITIONS + BSD_NO_ENDORSEMENT + BSD_DISCLAIMER,
    "ISC": ISC_GRANT + ISC_CONDITION + ISC_DISCLAIMER,
    "0BSD": ISC_GRANT + ISC_DISCLAIMER,
    "Unlicense": UNLICENSE,
}
HEADERS = {
    "Apache-2.0": APACHE_HEADER,
    "GPL-3.0-or-later": GPL_HEADER,
    "MPL-2.0": MPL_HEADER,
}

# Alternative names for each license, in addition to its SPDX identifier.
LICENSE_ALIASES = {
    "MIT": (),
    "BSD-2-Clause": ("2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("3-Clause BSD", "New BSD"),
    "ISC": (),
    "0BSD": ("BSD Zero Clause", "Zero-Clause BSD"),
    "Unlicense": (),
    "Apache-2.0": ("Apache License 2.0", "Apache License, Version 2.0"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"),
    "GPL-2.0-only": ("GPL-2.0", "GPLv2", "GNU General Public License, version 2"),
    "GPL-3.0-only": ("GPL-3.0", "GPLv3", "GNU General Public License, version 3"),
    "GPL-3.0-or-later": (
        "GPLv3 or later",
        "GNU General Public License, version 3 or later",
    ),
    "LGPL-3.0-only": (
        "LGPL-3.0",
        "LGPLv3",
        "GNU Lesser General Public License, version 3",
    ),
    "AGPL-3.0-only": (
        "AGPL-3.0",
        "AGPLv3",
        "GNU Affero General Public License, version 3",
    ),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International",),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0 International",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International",),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
}

# One-line notices have the form "<subject> <verb> <article> <license name>".
NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
NOTICE_ARTICLES = ("", "a", "the")


def load_long_texts() -> dict[str, str]:
    """Load the full text of each license in ``license_files``, keyed by SPDX identifier."""
    license_files = sorted(
        files(__package__).joinpath("license_files").iterdir(), key=str
    )
    return {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in license_files
    }


def get_license_variants() -> dict[str, list[str]]:
    """Return the known text variants of each license, keyed by SPDX identifier."""
    variants = {
        "LicenseRef-All-Rights-Reserved": [ALL_RIGHTS_RESERVED_TEXT],
        "Apache-2.0": [ASF_HEADER],
    }

    def add_variants(identifier: str, *texts: str) -> None:
        variants[identifier] = list(
            dict.fromkeys([*variants.get(identifier, []), *texts])
        )

    for identifier, text in load_long_texts().items():
        terms, end_marker, _ = text.partition(END_OF_TERMS)
        add_variants(identifier, text, terms + end_marker, terms)
    for identifier, text in (SHORT_TEXTS | HEADERS).items():
        titles = product(
            ("", "The"), _get_license_names(identifier), ("", f"({identifier})")
        )
        lines = product(
            ["", *map(" ".join, titles)], ("", ALL_RIGHTS_RESERVED_TEXT), [text]
        )
        add_variants(identifier, *map("\n".join, lines))
    for identifier, header in HEADERS.items():
        add_variants(identifier, header.partition("\n\n")[0])
    for identifier, (name, version) in GNU_LICENSES.items():
        for work in ("program", "library"):
            add_variants(
                identifier, GNU_GRANT.format(work=work, name=name, version=version)
            )
    for identifier in LICENSE_ALIASES:
        add_variants(
            identifier,
            *map(
                " ".join,
                product(
                    NOTICE_SUBJECTS,
                    NOTICE_VERBS,
                    NOTICE_ARTICLES,
                    _get_license_names(identifier),
                ),
            ),
        )
    for identifier in variants:
        add_variants(identifier, f"SPDX-License-Identifier: {identifier}")
    return variants


def _get_license_names(identifier: str) -> list[str]:
    names = [identifier, *LICENSE_ALIASES[identifier]]
    return names + [f"{name} License" for name in names if "License" not in name]
