"""Find licence texts by the digest of their canonical form."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmflow.llm.license_digests import KNOWN_DIGESTS
from crmflow.llm.texts import named
from crmflow.session import read_table

GRANT_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to
do so"""
AS_IS_MIT = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
GRANT_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
AS_IS_ISC = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
GRANT_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
NAMES_BSD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission."""
AS_IS_BSD = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING,
BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED
AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any
damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute
it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this
software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""
HEADER_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License."""
TERMS_APACHE = """You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions
and limitations under the License."""


def unnumbered(text: str) -> str:
    """The text with its list items marked by bullets, or not at all, instead of numbers."""
    return re.sub(r"(?m)^\d\. ", "", text)


#: Known licences by SPDX identifier: whole texts, and the one-line notices that stand for them.
KNOWN_TEXTS = [
    ("MIT", f"""{GRANT_MIT}, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
{AS_IS_MIT}"""),
    ("MIT-0", f"{GRANT_MIT}. {AS_IS_MIT}"),
    ("ISC", f"{GRANT_ISC}, provided that the above copyright notice and this permission notice appear in all copies. {AS_IS_ISC}"),
    ("0BSD", f"{GRANT_ISC}. {AS_IS_ISC}"),
    *((name, form(text.replace("HOLDER OR", f"{owner} OR"))) for form in (str, unnumbered) for owner in ("HOLDER", "OWNER")
      for name, text in (("BSD-2-Clause", f"{GRANT_BSD}\n{AS_IS_BSD}"), ("BSD-3-Clause", f"{GRANT_BSD}\n{NAMES_BSD}\n{AS_IS_BSD}"))),
    ("Zlib", ZLIB), ("Zlib", unnumbered(ZLIB)),
    ("Apache-2.0", HEADER_APACHE), ("Apache-2.0", f"{HEADER_APACHE} {TERMS_APACHE}"),
    ("Apache-2.0", f"{HEADER_APACHE} {TERMS_APACHE}".replace("http:", "https:")),
    ("Apache-2.0", HEADER_APACHE.partition(" you may")[0]),
    ("Apache-2.0", "The ASF licenses this file to You under the Apache License, Version 2.0"),
    ("MIT", "Licensed under the MIT License"), ("ISC", "Licensed under the ISC License"), ("Zlib", "Licensed under the zlib License"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"), ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"), ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0"),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2"),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3"),
    ("LGPL-2.1-only", "Licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0-only", "Licensed under the GNU Affero General Public License, version 3"),
    *((f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}") for version in ("3.0", "4.0")
      for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")),
    ("CC0-1.0", "Licensed under CC0 1.0"),
]

#: Lines that name an owner; they differ between copies of one licence.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n(©]*(?:copyright\b(?! holder| notice)|\(c\)|©|all rights reserved).*$"
COPYRIGHT_SIGNS = ("copyright", "(c)", "©", "all rights reserved")
#: Spellings that mean the same, in the order in which they are replaced: a part that the text must have, pattern,
#: replacement.  Punctuation is white space by then.
EQUIVALENTS = [
    ("licence", r"\blicence", "license"), ("sub license", r"\bsub license", "sublicense"),
    ("non ", r"\bnon (?=commercial|infringement)", "non"), ("and or", r"\band or\b", "or"),
    ("creative commons", r"\bcreative commons\b", "cc"), ("cc attribution", r"\bcc attribution\b", "cc by"),
    ("noncommercial", r"\bnoncommercial\b", "nc"), ("alike", r"\bshare ?alike\b", "sa"), ("deriv", r"\bno ?deriv(?:ative)?s\b", "nd"),
    ("general public license", r"\bgnu ((?:lesser |affero )?)general public license\b", "gnu $1gpl"),
    (" under ", r"^(?:this (?:work|software|document|file|program|project|code|text) is )?"
     r"(?:licensed|released|distributed|published|available) under (?:the )?(?:terms of (?:the )?)?", "under "),
    ("version ", r"\bversion (?=\d)", ""), ("license v", r"\blicense v(?=\d)", "license "), ("gpl v", r"\bgpl v(?=\d)", "gpl "),
    (" 0", r"(?<=\d) 0\b", ""),
    ("license ", r"^(?:(?:the|mit|expat|x11|isc|zlib|0?bsd|new|old|modified|revised|simplified|zero|no|attribution|[023]|two|three|clause|"
     r"license) ){1,9}(?=permission (?:is hereby granted|to use)|redistribution and use|this software is provided as is)", ""),
    ("under cc", r"(?<=^under cc [a-z ]{0,9}\d) (?:international )?license$", ""),
]


def replaced(text: Column, parts: tuple[str, ...], pattern: str, replacement: str) -> Column:
    """``text`` with ``pattern`` replaced; the pattern is only tried on texts that have one of ``parts``."""
    needed = reduce(Column.__or__, (text.contains(part) for part in parts))
    return F.when(needed, F.regexp_replace(text, pattern, replacement)).otherwise(text)


def unit_digests(text: Column) -> Column:
    """Canonical digests of a whole text, first, and of each of its lines.

    A digest is the SHA-256 of the text without case, punctuation, copyright
    lines and differences in spelling; it is null if nothing is left.  Each
    step runs inside ``transform``, which works out its input only once.
    """
    texts = F.transform(F.array(F.lower(text)), lambda t: replaced(t, COPYRIGHT_SIGNS, COPYRIGHT_LINE, ""))
    lines = F.transform(texts, lambda t: F.split(F.regexp_replace(t, r"[^\p{L}\p{N}\n]+", " "), "\n"))
    lines = F.transform(lines, lambda own: F.filter(F.transform(own, lambda line: F.trim(line)), lambda line: line != ""))
    units = F.flatten(F.transform(lines, lambda own: F.concat(F.array(F.array_join(own, " ")), own)))
    for part, pattern, replacement in EQUIVALENTS:
        units = F.transform(units, lambda u: replaced(u, (part,), pattern, replacement))
    return F.transform(units, lambda u: F.when(u != "", F.sha2(u.cast("binary"), 256)))


def license_scan(docs: DataFrame, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """Look up every document, and every line of it, among known licence texts.

    Returns a row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``digest`` of the whole text, ``text_license`` if the whole text is a known
    licence, and ``notices``, the sorted licences whose text is a whole line.
    Null texts and texts without a letter or digit have a null digest and match
    nothing.  Repeated rows each get a row.
    """
    table = docs.sparkSession.createDataFrame(known or KNOWN_TEXTS, "license string, text string")
    table = table.select("license", F.get(unit_digests(F.col("text")), F.lit(0)).alias("unit")).dropna()
    if known is None:
        digests = [(name, digest) for name, found in KNOWN_DIGESTS.items() for digest in found.split()]
        table = table.union(docs.sparkSession.createDataFrame(digests, "license string, unit string"))
    table = table.groupBy("unit").agg(F.min("license").alias("license"))
    text = F.coalesce(named("text").cast("string"), F.lit(""))
    rows = docs.select(named("doc_id").alias("doc_id"), F.xxhash64(text).alias("key"),
                       F.posexplode(unit_digests(text)).alias("place", "unit"))
    whole, license_ = F.col("place") == 0, F.col("license")
    found = rows.join(table, "unit", "left").groupBy("doc_id", "key").agg(
        F.count_if(whole).alias("rows"), F.max(F.when(whole, F.col("unit"))).alias("digest"),
        F.max(F.when(whole, license_)).alias("text_license"), F.array_sort(F.collect_set(F.when(~whole, license_))).alias("notices"))
    return found.select("doc_id", "digest", "text_license", "notices", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).drop("col")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document for known licences."""
    return license_scan(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
