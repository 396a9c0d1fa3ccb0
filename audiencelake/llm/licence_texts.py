"""Licence texts and notices to look for, by SPDX identifier. Several texts may stand for one licence."""

#: The parts of the MIT licence; MIT-0 has no condition.
MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so"""
MIT_CONDITION = """
    The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""
MIT_DISCLAIMER = """
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
    LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
    SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
    OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
    DEALINGS IN THE SOFTWARE."""
#: The opening and the conditions of the BSD licences; BSD-2-Clause ends after the second.
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: ",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission.",
)
#: The GNU licences share one notice and differ in their name and version only.
GNU = (
    ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
GNU_NOTICE = """
    This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License
    as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
    version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
    implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more
    details."""
#: The full GNU licence texts begin with their name, version and years.
GNU_TITLES = (
    ("GPL-2.0", "General", "2, June 1991", "1989, 1991"), ("GPL-3.0", "General", "3, 29 June 2007", "2007"),
    ("LGPL-2.1", "Lesser General", "2.1, February 1999", "1991, 1999"), ("LGPL-3.0", "Lesser General", "3, 29 June 2007", "2007"),
    ("AGPL-3.0", "Affero General", "3, 19 November 2007", "2007"),
)
GNU_TITLE = """
    GNU {kind} Public License Version {version} Copyright (C) {years} Free Software Foundation, Inc. Everyone is
    permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."""
#: Terms and versions of the Creative Commons licences.
CC = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _cc_name(terms: str, version: str) -> str:
    words = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives" if version == "4.0" else "NoDerivs"}
    return f"{'-'.join(words[t] for t in terms.split('-'))} {version} {CC_VERSIONS[version]}"


#: Identifiers looked for in tag lines such as "SPDX-License-Identifier: MIT".
TAGGED = (
    "0BSD", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "EPL-1.0", "EPL-2.0", "ISC", "MIT", "MIT-0", "MPL-2.0", "Unlicense", "Zlib",
    *(name for name, _, _ in GNU), *(f"CC-{terms}-{version}" for terms in CC for version in ("1.0", *CC_VERSIONS)),
)

TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", f"{MIT_GRANT}, subject to the following conditions: {MIT_CONDITION} {MIT_DISCLAIMER}"),
    ("MIT-0", f"{MIT_GRANT}. {MIT_DISCLAIMER}"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License."""),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    *((f"BSD-{n}-Clause", text) for n in (2, 3) for text in (" ".join(BSD[:n + 1]), BSD[0] + " ".join(f"{i}. {BSD[i]}" for i in range(1, n + 1)))),
    ("ISC", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("Zlib", """
        This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
        liable for any damages arising from the use of this software. Permission is granted to anyone to use this
        software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject
        to the following restrictions: 1. The origin of this software must not be misrepresented; you must not claim
        that you wrote the original software. If you use this software in a product, an acknowledgment in the product
        documentation would be appreciated but is not required. 2. Altered source versions must be plainly marked as
        such, and must not be misrepresented as being the original software. 3. This notice may not be removed or
        altered from any source distribution."""),
    ("Unlicense", """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means."""),
    ("EPL-1.0", """
        This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0
        which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"""),
    ("EPL-2.0", """
        This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0
        which is available at https://www.eclipse.org/legal/epl-2.0/"""),
    *((name, GNU_TITLE.format(kind=kind, version=version, years=years)) for name, kind, version, years in GNU_TITLES),
    # Without the word SPDX, a tag of an unknown licence shares too little with any of these.
    *((name, f"License-Identifier: {name}") for name in TAGGED),
    *((name, f"This work is licensed under the GNU {kind} Public License, version {version}.") for name, kind, version in GNU),
    *((name, GNU_NOTICE.format(work=work, kind=kind, version=version)) for name, kind, version in GNU for work in ("program", "library")),
    ("MPL-2.0", """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    *((f"CC-{terms}-{version}", f"Licensed under CC {terms} {version}.") for terms in CC for version in CC_VERSIONS),
    *((f"CC-{terms}-{version}", f"This work is licensed under a Creative Commons {_cc_name(terms, version)} License.") for terms in CC for version in CC_VERSIONS),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Proprietary", "All rights reserved."),
    ("Proprietary", "This document is confidential and proprietary. Unauthorized copying or distribution is prohibited."),
)
