"""Standard notices and opening clauses of common licences, by SPDX identifier. Callers may supply custom templates."""

# Indicates that no licence is granted. Applies only when a file names no licence.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
    as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
    version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
    implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""
_GNU_TITLE = """{name} Version {version}, {date}. Copyright (C) Free Software Foundation, Inc. Everyone is permitted to
    copy and distribute verbatim copies of this license document, but changing it is not allowed."""
_GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
    "GFDL-1.2": ("GNU Free Documentation License", "1.2", "November 2002"),
    "GFDL-1.3": ("GNU Free Documentation License", "1.3", "3 November 2008"),
}

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
    "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
    MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
    notice and this permission notice shall be included in all copies or substantial portions of the Software. THE
    SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
    WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
    PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE."""
_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
    an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License."""
_APACHE_TITLE = """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR
    USE, REPRODUCTION, AND DISTRIBUTION"""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
    was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
    publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for
    any purpose, commercial or non-commercial, and by any means."""

# Licence names and prefixes used to build one-line notice templates.
_LICENSE_NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("MPL-1.1", "the Mozilla Public License, Version 1.1"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *(
        (spdx, f"the {name}, version {version}")
        for spdx, (name, version, _) in _GNU_LICENSES.items()
    ),
    *((f"CC-{code}-4.0", f"CC {code} 4.0") for code in _CREATIVE_COMMONS_TERMS),
    *(
        (f"CC-{code}-4.0", f"a Creative Commons {terms} 4.0 International License")
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
    ),
]
_NOTICE_PREFIXES = ("Licensed under", "Released under", "This work is licensed under")

TEMPLATES: list[tuple[str, str]] = [
    ("MIT", _MIT),
    ("ISC", _ISC),
    ("Apache-2.0", _APACHE_NOTICE),
    ("Apache-2.0", _APACHE_TITLE),
    ("BSD-2-Clause", _BSD.format(third_clause="")),
    ("BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
    ("MPL-2.0", _MOZILLA),
    ("Unlicense", _UNLICENSE),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    *(
        (spdx, text.format(name=name, version=version, date=date))
        for spdx, (name, version, date) in _GNU_LICENSES.items()
        for text in (_GNU_NOTICE, _GNU_TITLE)
    ),
    *(
        (spdx, f"{prefix} {name}.")
        for spdx, name in _LICENSE_NAMES
        for prefix in _NOTICE_PREFIXES
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in dict(_LICENSE_NAMES)),
    (RIGHTS_RESERVED, "All rights reserved."),
]
