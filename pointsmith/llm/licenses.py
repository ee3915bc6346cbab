"""Licence scans: canonical digests of entire texts, joined to the digests of known licences."""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsmith.operators.limits import bounded_broadcast

# Short texts; those of FILES are in the folder licence_texts. Copyright lines are left out, as the canonical form drops them.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
}

FILES = {"BSD-2-Clause": "BSD-2-Clause", "BSD-3-Clause": "BSD-3-Clause", "BSD-3-Clause-Regents": "BSD-3-Clause",
         "Apache-2.0": "Apache-2.0", "GPL-2.0": "GPL-2.0", "GPL-3.0": "GPL-3.0", "LGPL-3.0": "LGPL-3.0",
         "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0", "CC-BY-SA-4.0": "CC-BY-SA-4.0"}
END = "END OF TERMS AND CONDITIONS"

# Names by which one-line statements refer to a licence.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License", "ISC"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL v2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL v3", "GPL-3.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL v3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL v3", "AGPL-3.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "MPL 2.0", "MPL-2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
STATEMENTS = ["licensed under {}", "this work is licensed under {}", "this project is licensed under {}",
              "released under {}", "distributed under {}", "SPDX-License-Identifier: {}"]

# Spellings that mean the same in a licence: the left one is replaced by the right one.
SPELLINGS = [("licence", "license"), ("organisation", "organization"), ("merchantibility", "merchantability"),
             ("http://", "https://"), ("&", " and ")]
# The same for several words, which a line break may part.
PHRASES = [("sub license", "sublicense"), ("non infringement", "noninfringement"), ("non commercial", "noncommercial"),
           ("copyright owner", "copyright holder")]

# Headings above a licence, in canonical form.
TITLES = ["mit license(?: mit)?", "isc license(?: isc)?",
          "(?:[23] clause |new |modified |revised |simplified )*bsd (?:[23] clause )?(?:new |revised |simplified )?license",
          "apache license(?: version 2 0)?(?: january 2004)?(?: https www apache org licenses)?",
          "gnu (?:lesser |affero )?general public license(?: version [23])?(?: (?:[0-9]+ )?[a-z]+ [0-9]{4})?",
          "mozilla public license version 2 0", "creative commons legal code", "cc0 1 0 universal",
          "(?:creative commons )?attribution(?: sharealike| noncommercial)? 4 0 international(?: public license)?"]
# First words after a copyright notice that shares its line with the licence.
OPENINGS = "permission is hereby granted|permission to use|redistribution and use|everyone is permitted|licensed under"
NOTICE = (r"^(?:©|copyright (?:©|c) |(?:copyright|c) (?:[0-9]{4}|yyyy|year)|all rights reserved$)"
          rf"(?!.*(?:{OPENINGS}))")
HEAD = rf"^(?:(?:{'|'.join(TITLES)})(?: |$))*(?:(?:copyright|©) .{{1,300}}? (?={OPENINGS}))?"


def clean_lines(text: Column) -> Column:
    """The text's lines in lower case; lines that only state a copyright, or hold no letter or digit, are gone.

    Every run of characters other than letters, digits and line feeds is one space.
    """
    t = F.lower(F.coalesce(text, F.lit("")))
    for old, new in SPELLINGS:
        t = F.replace(t, F.lit(old), F.lit(new))
    lines = F.split(F.regexp_replace(t, r"[^\p{L}\p{N}\n©]+", " "), "\n")
    return F.filter(F.transform(lines, lambda x: F.trim(x)), lambda x: (x != "") & ~x.rlike(NOTICE))


def canonical(words: Column) -> Column:
    """Cleaned lines, joined by spaces, in the form that is compared: it does not depend on where lines wrapped.

    "The" is left out, phrases and holders' names have one spelling, and titles and a copyright notice at the start are gone.
    """
    t = F.trim(F.replace(F.concat(F.lit(" "), words, F.lit(" ")), F.lit(" the "), F.lit(" ")))
    for old, new in PHRASES:
        t = F.replace(t, F.lit(old), F.lit(new))
    t = F.regexp_replace(t, "neither name (?:of )?.{1,200}? nor names of", "neither name of copyright holder nor names of")
    return F.regexp_replace(t, HEAD, "")


def digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)


def _versions(text: str) -> set[str]:
    """The text as it is, without what stands around its terms, and each also without the numbers of its lists."""
    terms = text.partition(END)[0]
    whole = {text, terms, terms + END if END in text else text, max(re.split(r"\n=+\n", text), key=len)}
    return whole | {re.sub(r"(?m)^\s*\(?[0-9]+[.)]\s", "", t) for t in whole}


def known_licences(spark: SparkSession) -> DataFrame:
    """``license`` and ``text`` of the full texts and one-line statements above."""
    folder = resources.files("pointsmith.llm") / "licence_texts"
    full = [(k, t) for f, k in FILES.items() for t in _versions((folder / f"{f}.txt").read_text("utf-8"))]
    rows = [*TEXTS.items(), *full,
            *((k, s.format(n)) for k, names in NAMES.items() for n in names for s in STATEMENTS)]
    return spark.createDataFrame(rows, "license string, text string")


def scan(docs: DataFrame, known: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Licences found: one row per document, licence and part with ``doc_id``, ``license``, ``part``, ``digest``.

    ``part`` is ``text`` when the entire text is a known licence, else ``line``
    when one of its lines is one. ``known`` has ``license`` and ``text``. Null, empty
    and unlicensed texts give no row; repeated rows give one. Only digests take part in
    the join; the known ones are broadcast while there are few enough.
    """
    # A notice may share its line with other words when paragraphs, or the whole text, stand on one line.
    wraps = F.array("text", F.regexp_replace("text", r"(?<!\n)\n(?!\s*\n)", " "), F.replace("text", F.lit("\n"), F.lit(" ")))
    wanted = (known.select("license", F.explode(wraps).alias("text"))
              .select("license", canonical(F.array_join(clean_lines(F.col("text")), " ")).alias("_c"))
              .filter("_c <> ''").select("license", digest(F.col("_c")).alias("digest")).distinct())
    lines = docs.select(F.col(doc_id).alias("doc_id"), clean_lines(F.col(text)).alias("_l"))
    parts = F.concat(
        F.array(F.struct(F.lit("text").alias("part"), F.array_join("_l", " ").alias("c"))),
        F.when(F.size("_l") > 1, F.transform(F.array_distinct("_l"), lambda x: F.struct(
            F.lit("line").alias("part"), x.alias("c")))).otherwise(F.array().cast("array<struct<part:string,c:string>>")))
    return (lines.select("doc_id", F.inline(parts)).select("doc_id", "part", canonical(F.col("c")).alias("c")).filter("c <> ''")
            .select("doc_id", "part", digest(F.col("c")).alias("digest"))
            .join(bounded_broadcast(wanted), "digest").select("doc_id", "license", "part", "digest").distinct())
