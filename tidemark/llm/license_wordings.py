"""Usual wordings of license notices: short references, file headers and full texts."""

from __future__ import annotations

_MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
_MIT_REST = (
    '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
    "following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    'Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY "
    "CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE "
    "OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_BSD_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission."
)
_BSD_WARRANTY = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED '
    "TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR "
    "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
    "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS "
    "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF '
    "MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES "
    "WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF "
    "OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_ZLIB = (
    "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it "
    "freely, subject to the following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the "
    "original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not "
    "required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software. "
    "3. This notice may not be removed or altered from any source distribution."
)
_TERMS = "under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."


def _gnu(name: str, short: str, version: str, subject: str = "program") -> list[str]:
    return [
        f"This work is licensed under the GNU {name}, version {version}.",
        f"under {short} {version}",
        f"under the {short} {version}",
        f"under the {short}v{version}",
        f"This {subject} is free software: you can redistribute it and/or modify it " + _TERMS.format(name, version),
    ]


def _creative_commons() -> dict[str, list[str]]:
    parts = {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    found = {}
    for code in ("BY", "BY-NC", "BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        name = "-".join(["Attribution", *(parts[x] for x in code.split("-")[1:])])
        for version, region in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
            found[f"CC-{code}-{version}"] = [f"Licensed under CC {code} {version}.", f"This work is licensed under a Creative Commons {name} {version} {region} License."]
    return found


#: Wordings by SPDX identifier; ``BSD`` is any of its versions, ``proprietary`` a reservation of all rights.
WORDINGS = {
    "AGPL-3.0": _gnu("Affero General Public License", "AGPL", "3"),
    "0BSD": [f"{_ISC_GRANT}. {_ISC_WARRANTY}"],
    "Apache-2.0": [
        "Apache 2.0 license",
        "Apache License 2.0",
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:", "Released under the BSD License."],
    "BSD-2-Clause": ["the BSD 2-Clause License", f"{_BSD_GRANT} {_BSD_WARRANTY}"],
    "BSD-3-Clause": ["the BSD 3-Clause License", f"{_BSD_GRANT} {_BSD_ENDORSEMENT} {_BSD_WARRANTY}"],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation",
    ],
    **_creative_commons(),
    "CC0-1.0": ["Licensed under CC0 1.0.", "This work is licensed under a Creative Commons CC0 1.0 Universal License."],
    "EPL-1.0": ["Made available under the terms of the Eclipse Public License v1.0."],
    "EPL-2.0": ["Made available under the terms of the Eclipse Public License 2.0."],
    "GPL-2.0": _gnu("General Public License", "GPL", "2"),
    "GPL-3.0": _gnu("General Public License", "GPL", "3"),
    "ISC": [
        "Released under the ISC License.",
        _ISC_GRANT,
        f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies. {_ISC_WARRANTY}",
    ],
    "LGPL-2.0": _gnu("Library General Public License", "LGPL", "2", "library"),
    "LGPL-2.1": _gnu("Lesser General Public License", "LGPL", "2.1", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "LGPL", "3", "library"),
    "MIT": ["Released under the MIT License.", _MIT_GRANT, f"{_MIT_GRANT} {_MIT_REST}"],
    "MIT OR GPL-1.0-or-later": ["licensed under the MIT and GPL licenses"],
    "MPL-1.1": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "proprietary": ["All rights reserved."],
    "Zlib": ["Released under the zlib License.", _ZLIB],
}
