"""Public licence texts, their standard headers and the usual one-line notices, by SPDX identifier.

The long texts lie in ``license_files``, each in a file named after its licence.
"""

import re
from importlib.resources import files

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

#: The names that notices use for each licence.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
SUBJECTS = ["", "This work is ", "This project is ", "This software is ", "This program is ", "This file is ", "This code is "]

APACHE = """{} under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License."""
APACHE_COPY = " You may obtain a copy of the License at"
APACHE_URL = " http://www.apache.org/licenses/LICENSE-2.0"
FOUNDATION = """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the
NOTICE file distributed with this work for additional information regarding copyright ownership. """
MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
BOOST = """Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at
http://www.boost.org/LICENSE_1_0.txt)"""
GNU = """{subject} is free software{colon} you can redistribute it and/or modify it under the terms of the GNU {kind}General
Public License as published by the Free Software Foundation{version}"""

#: Where the Free Software Foundation was or is, as its older licences say.
ADDRESS = re.compile(r"51 Franklin Street, Fifth Floor, Boston, MA\s+02110-1301\s+USA")
ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
             "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA"]


def _apache_headers() -> list[str]:
    mine, theirs = APACHE.format("Licensed"), [APACHE.format(f"The ASF licenses this file{to}") for to in (" to You", "")]
    whole = [mine, *theirs, *(FOUNDATION + text for text in theirs)]
    lines = [text.split(" you may not")[0] for text in (mine, *theirs)] + [theirs[0].split(" (the")[0]]
    return lines + [text + end for text in whole for end in ("", APACHE_COPY, APACHE_COPY + APACHE_URL)]


def _gnu_headers() -> list[tuple[str, str]]:
    headers = []
    for name, kind, number in (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"),
                               ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")):
        versions = [f", either version {number} of the License, or (at your option) any later version.",
                    f"; either version {number} of the License, or any later version.",
                    f", version {number}.", f", version {number} of the License.", f"; version {number} of the License only."]
        headers += [(name, GNU.format(subject=subject, colon=":", kind=kind, version=version)) for version in versions
                    for subject in ("This program", "This library", "This software", "This file", "This")]
    return headers


def _notices(name: str) -> list[str]:
    titles = [title for known in NAMES[name] for title in (known, f"the {known}")]
    under = [f"{subject}{verb} under {title}." for title in titles for subject in SUBJECTS
             for verb in ("licensed", "released", "distributed")]
    suffixes = ("", "-only", "-or-later", "+") if "GPL" in name else ("",)
    return under + [f"SPDX-License-Identifier: {name}{suffix}" for suffix in suffixes]


def _whole(name: str, text: str) -> list[str]:
    """A licence as it is, without the advice that follows its terms, and, if it is a short one without a title, under its names."""
    end = re.search(r"END OF TERMS AND CONDITIONS", text)
    texts = [text, text[:end.end()]] if end else [text]
    if ADDRESS.search(text):
        texts = [ADDRESS.sub(address, known) for known in texts for address in ADDRESSES]
    titles = [title for known in NAMES[name] for title in (known, f"The {known}")] if len(text) < 3000 else []
    return texts + [f"{title}\n\n{text}" for title in titles]


def _bsd(text: str) -> list[tuple[str, str]]:
    """Both licences with numbered and unnumbered clauses, and with one holder or several."""
    third = re.search(r"3\. Neither.*?\n\n", text, re.S)
    two = text.replace(third[0], "\n")
    texts = []
    for name, known in (("BSD-2-Clause", two), ("BSD-3-Clause", text),
                        ("BSD-3-Clause", text.replace("name of the copyright holder", "names of the copyright holders"))):
        for numbered in (known, re.sub(r"(?m)^\d\. ", "* ", known)):
            for first in ("HOLDERS AND", "HOLDER AND"):
                for second in ("HOLDER OR", "HOLDERS OR", "OWNER OR"):
                    texts.append((name, numbered.replace("HOLDERS AND", first).replace("HOLDER OR", second)))
    return texts


def _license_texts() -> list[tuple[str, str]]:
    stored = {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in files(__package__).joinpath("license_files").iterdir()
              if file.name.endswith(".txt")}
    known = [*_bsd(stored.pop("BSD-3-Clause")), ("MIT", MIT), ("ISC", ISC), *stored.items()]
    texts = [(name, text) for name, base in known for text in _whole(name, base)]
    texts += [("MIT", "The MIT License (MIT)\n\n" + MIT)]
    texts += [(name, text) for name in NAMES for text in _notices(name)]
    texts += [("Apache-2.0", text) for text in _apache_headers()] + _gnu_headers()
    texts += [("MPL-2.0", MOZILLA), ("BSL-1.0", BOOST)]
    texts += [(name, f"SPDX-License-Identifier: {pair}") for pair in ("MIT OR Apache-2.0", "Apache-2.0 OR MIT")
              for name in ("MIT", "Apache-2.0")]
    return list(dict.fromkeys(texts))


LICENSE_TEXTS = _license_texts()
