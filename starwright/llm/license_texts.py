"""Licence notices in common use, by SPDX identifier: short notices, file headers and licence texts.

Short licences are given in full. Long ones are given by their title and opening, which any
copy of them has.
"""

from __future__ import annotations

from collections.abc import Sequence

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so"""
_MIT_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE
AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING
FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_COPYING = "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."


def _gnu_header(name: str, version: str, later: bool) -> str:
    """The notice that the Free Software Foundation asks to put at the start of each file."""
    which = f"either version {version} of the License, or (at your option) any later version" if later else f"version {version} of the License"
    return (f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
            f"the Free Software Foundation, {which}. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
            "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. "
            f"See the GNU {name} for more details.")


def _gnu(short: str, name: str, version: str, date: str) -> dict[str, Sequence[str]]:
    number = version if "." in version else f"{version}.0"
    return {
        f"{short}-{number}-only": (
            f"This work is licensed under the GNU {name}, version {version}.", _gnu_header(name, version, False),
            f"GNU {name} Version {version}, {date} Copyright (C) Free Software Foundation, Inc. {_COPYING}",
            f"SPDX-License-Identifier: {short}-{number}-only"),
        f"{short}-{number}-or-later": (
            f"This work is licensed under the GNU {name}, version {version} or later.", _gnu_header(name, version, True),
            f"SPDX-License-Identifier: {short}-{number}-or-later"),
    }


def _creative_commons(code: str, name: str) -> dict[str, Sequence[str]]:
    return {f"CC-{code}-4.0": (
        f"Licensed under CC {code} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        f"Creative Commons {name} 4.0 International Public License By exercising the Licensed Rights (defined below), You accept and agree "
        f"to be bound by the terms and conditions of this Creative Commons {name} 4.0 International Public License",
        f"SPDX-License-Identifier: CC-{code}-4.0")}


NOTICES: dict[str, Sequence[str]] = {
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.", "Distributed under the MIT License.",
            "Available under the MIT License.", "Under the terms of the MIT License.", "This project is licensed under the MIT License.",
            f"{_MIT_GRANT}, subject to the following conditions: The above copyright notice and this permission notice shall be included "
            f"in all copies or substantial portions of the Software. {_MIT_WARRANTY}", "SPDX-License-Identifier: MIT"),
    "ISC": (_ISC, "Released under the ISC License.", "Licensed under the ISC License.", "SPDX-License-Identifier: ISC"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
        "SPDX-License-Identifier: Apache-2.0"),
    "BSD-2-Clause": ("Released under the 2-Clause BSD License.", f"{_BSD_TERMS} {_BSD_WARRANTY}", "SPDX-License-Identifier: BSD-2-Clause"),
    "BSD-3-Clause": (
        "Released under the 3-Clause BSD License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        f"{_BSD_TERMS} {_BSD_NAMES} {_BSD_WARRANTY}", "SPDX-License-Identifier: BSD-3-Clause"),
    **_gnu("GPL", "General Public License", "2", "June 1991"),
    **_gnu("GPL", "General Public License", "3", "29 June 2007"),
    **_gnu("LGPL", "Lesser General Public License", "2.1", "February 1999"),
    **_gnu("LGPL", "Lesser General Public License", "3", "29 June 2007"),
    **_gnu("AGPL", "Affero General Public License", "3", "19 November 2007"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Licensed under the Mozilla Public License, Version 2.0.",
                'Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity that creates, '
                "contributes to the creation of, or owns Covered Software.", "SPDX-License-Identifier: MPL-2.0"),
    **_creative_commons("BY", "Attribution"),
    **_creative_commons("BY-SA", "Attribution-ShareAlike"),
    **_creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC0-1.0": ("To the extent possible under law, the author has waived all copyright to this work.",
                "Creative Commons Legal Code CC0 1.0 Universal", "SPDX-License-Identifier: CC0-1.0"),
}
