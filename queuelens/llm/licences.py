"""Licence scan: canonical digests of whole texts and of single lines, joined to those of known licences.

All work is DataFrame expressions, so it stays in the JVM.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.sources.tables import read_table

# Full texts of short licences.
LICENCE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.""",
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.""",
    "Zlib": """This software is provided 'as-is', without any express or implied
warranty. In no event will the authors be held liable for any damages
arising from the use of this software.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not
   claim that you wrote the original software. If you use this software
   in a product, an acknowledgment in the product documentation would be
   appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be
   misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution.""",
}
BSD_OPENING = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
BSD_CONDITIONS = [
    """Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution.""",
    """Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission.""",
]
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Digests of long licences, with http and with https links: of all words, and of the canonical text.
LICENCE_DIGESTS = {
    "Apache-2.0": [
        "ef36af97727268b60fb709836c24580bed9887f649dba6f0fd9ef4b18232fd25",
        "04e64e0427d80fdde16fa8415931bf2c09bc943f13ec322a09df188bf23a3543",
        "4db164cc277b72e3d03f4161513c53b32de1cf3a402162a025e00d038383a74f",
        "4a6318c7afd8feed8c4463ea5ae0f2f609d433928a8b17f31104c8e7743de2c5",
    ],
    "GPL-2.0": [
        "0bfb659bf7eeb9921df1446a6a93beba70e0dc947eec10a42d26bb310dccd498",
        "efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821",
    ],
    "GPL-3.0": [
        "0472008b2e64866eb1db6471e76fc0cc3cf742180a15ea30a01655e5d9952441",
        "9085ee283b8c84517846c5acafee37391c28bb825b7ecec4aaa90768f2f283b0",
        "7d478223d8fcde6480339b8bbaadacf6b93d7007d04a13fbd30f71a80fd981a0",
        "0d3c171c5c43c8ba6cb7c5850249fc6766dd85cca709271b31086b150e91716e",
    ],
    "LGPL-2.1": [
        "a9cc8dda4023821e198a2e1bee36afc3e68fce90828780c7bac37ffe33565e15",
        "4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891",
    ],
    "LGPL-3.0": [
        "ab1202917a49a52eb4671fc091c00933076c119053fff6e8b5849ca93d6b53b3",
        "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
        "3ce770135de37fc153de7af30789ebf6cf1e9ad54eb9b487647ea8aa9ccae9c2",
    ],
    "MPL-2.0": [
        "6fedd8db6adb0e102fc0f69b9e1501d2edaf25940e34910831cab46f9f5d4e4d",
        "4019e4c8fe9ede57c538b37b3332dc097a88c163e273bb6905d38316e63c2eb6",
    ],
    "CC0-1.0": [
        "cccf7894e1b9f4ba9f97728bf0c5baf9e07bc2ac93da7a51556451b1fb2b868e",
    ],
}

# One-line notices: an opening before a licence name.
OPENINGS = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "This software is licensed under",
    "This project is licensed under",
]
LICENCE_NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache-2.0"],
    "MIT": ["the MIT License", "MIT"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "BSD-3-Clause"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "BSD-2-Clause"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "MPL-2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "GPL-2.0"],
    "GPL-3.0": ["the GNU General Public License, version 3", "GPL-3.0"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "LGPL-3.0"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "AGPL-3.0"],
    "CC0-1.0": ["CC0 1.0"],
    **{f"CC-{kind}-4.0": [f"CC {kind} 4.0"] for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")},
}
# First lines of the headers that licences give for source files, and the line that names the licence.
HEADERS = {
    "Apache-2.0": ['Licensed under the Apache License, Version 2.0 (the "License");'],
    "MPL-2.0": [
        "License, v. 2.0. If a copy of the MPL was not distributed with this",
        "License, v. 2.0. If a copy of the MPL was not distributed with this file,",
    ],
}
# GNU headers name the version some lines below the licence.
GNU_HEADER = r"(?i)GNU\W+(?:(?:Lesser|Library|Affero)\W+)?General\W+Public\W+Licen[sc]e\W+as\W+published\W[^,;]{0,80}[,;]\W*(?:either\W+)?version\W+\d(?:\.\d)?"
GNU_LICENCES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
SPDX = "SPDX-License-Identifier:"

# A line with nothing but the name of a short licence.
TITLE = (
    r"(?:the )?(?:mit|isc|zlib|0bsd|(?:(?:new|modified|simplified) )?bsd)(?:[ -](?:[023]|zero|two|three)[ -]clause)?"
    r"(?: \"?(?:new|simplified)\"?(?: or \"?(?:revised|freebsd)\"?)?)? licen[sc]e(?: \((?:mit|isc|expat)\))?"
)

# Spellings that licence matching treats as equal, as lower-case words with single spaces.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "licence": "license",
    "merchantibility": "merchantability",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "sub license": "sublicense",
    "the regents and contributors": "the copyright holders and contributors",
    "the regents or contributors": "the copyright holder or contributors",
    "whilst": "while",
}

# What a line about the owner starts with. Wrapped sentences can start with the word copyright too.
OWNED = (
    r"(?:(?:Copyright|COPYRIGHT|copyright(?=\W*(?:\([cC]\)|©|\d)))\b(?!\W+(?i:notice|holder|owner|licen[sc]e))"
    r"|\([cC]\)(?=\W*\d)|©)"
)


def worded(text: Column) -> Column:
    """The words of a text in lower case, with equal spellings made one and single spaces between them."""
    text = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    # The BSD licence names its holder here.
    return F.regexp_replace(text, "neither the name of .+? nor the names of its", "neither the name of the copyright holder nor the names of its")


def canonical(text: Column) -> Column:
    """The words of a text without its lines of copyright and lines with only a licence's title."""
    bare = rf"(?i:all rights reserved|{TITLE})[^\p{{L}}\p{{N}}\n]*"
    return worded(F.regexp_replace(text, rf"(?m)^[^\p{{L}}\p{{N}}\n]*(?:{OWNED}[^\n]*|{bare})$", " "))


def known_licences(spark: SparkSession) -> DataFrame:
    """``digest`` and ``licence`` of the known texts and notices, a few hundred rows at most."""
    known = [(name, text) for name, text in LICENCE_TEXTS.items()]
    for opening, (licence, names) in product(OPENINGS, LICENCE_NAMES.items()):
        known += [(licence, f"{opening} {name}") for name in names]
    for licence, marks in product(("BSD-2-Clause", "BSD-3-Clause"), (("1.", "2.", "3."), ("*", "*", "*"))):
        conditions = [f"{mark} {text}" for mark, text in zip(marks, BSD_CONDITIONS[: int(licence[4])])]
        known.append((licence, "\n".join([BSD_OPENING, *conditions, BSD_DISCLAIMER])))
    known += [(licence, line) for licence, lines in HEADERS.items() for line in lines]
    for licence, (kind, version) in GNU_LICENCES.items():
        header = f"GNU {kind} Public License as published by the Free Software Foundation,"
        known += [(licence, f"{header} {either}version {version}") for either in ("", "either ")]
        known += [(licence, f"{SPDX} {licence}{end}") for end in ("-only", "-or-later", "+")]
    known += [(licence, f"{SPDX} {licence}") for licence in {*LICENCE_TEXTS, *LICENCE_NAMES, *GNU_LICENCES}]
    rows = F.array(*(F.struct(F.lit(licence).alias("licence"), F.lit(text).alias("text")) for licence, text in known))
    rows = spark.range(1).select(F.explode(rows).alias("known"))
    rows = rows.select(F.sha2(canonical(F.col("known.text")), 256).alias("digest"), "known.licence")
    long = [F.struct(F.lit(digest).alias("digest"), F.lit(name).alias("licence")) for name, all in LICENCE_DIGESTS.items() for digest in all]
    return rows.union(spark.range(1).select(F.inline(F.array(*long)))).distinct()


def licence_scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Name the licences that documents (``doc_id``, ``text``) are or state.

    Returns one row per row of ``docs``: ``doc_id``, ``digest`` (of the whole
    canonical text), ``licence`` (whose full text the document is, or null) and
    ``notices`` (sorted licences that a line of the text states). ``known`` has
    one licence per ``digest`` and must be small. A null text has a null digest;
    texts without letters and digits share the digest of an empty one, which is
    no licence. Repeated rows give repeated results.
    """
    listed = known.agg(F.map_from_entries(F.collect_list(F.struct("digest", "licence")))).scalar()
    # Only lines with one of these words can be a notice, so no others are digested.
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"(?i)licen[sc]ed|released|distributed|available"))
    identifiers = F.flatten(
        F.transform(F.regexp_extract_all("text", F.lit(rf"{SPDX}([^\n]*)"), F.lit(1)), lambda line: F.split(line, r"\s(?:OR|AND|WITH)\s"))
    )
    none = F.array().cast("array<string>")
    lines = F.concat(
        lines,
        F.when(F.contains(F.col("text"), F.lit(SPDX)), F.transform(identifiers, lambda name: F.concat(F.lit(SPDX), name))).otherwise(none),
        F.when(F.contains(F.col("text"), F.lit("GNU")), F.regexp_extract_all("text", F.lit(GNU_HEADER), F.lit(0))).otherwise(none),
    )
    stated = F.transform(lines, lambda line: F.element_at("known", F.sha2(canonical(line), 256)))
    # Long licences hold their own copyright lines, which belong to the text however it is wrapped.
    whole = F.when(F.col("text").rlike("(?i)licen[sc]e"), F.sha2(worded(F.col("text")), 256))
    scanned = docs.select("doc_id", F.col("text").cast("string"), listed.alias("known")).select(
        "doc_id",
        whole.alias("whole"),
        F.sha2(canonical(F.col("text")), 256).alias("digest"),
        F.coalesce(F.array_sort(F.array_distinct(F.array_compact(stated))), F.array().cast("array<string>")).alias("notices"),
    )
    wholes = known.select(F.col("digest").alias("whole"), F.col("licence").alias("whole_licence"))
    found = scanned.join(F.broadcast(known), "digest", "left").join(F.broadcast(wholes), "whole", "left")
    return found.select("doc_id", "digest", F.coalesce("licence", "whole_licence").alias("licence"), "notices")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document is or states."""
    return licence_scan(read_table(spark, folder, "documents"), known_licences(spark))
