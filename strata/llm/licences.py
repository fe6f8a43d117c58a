"""Finding licence texts by the digest of their canonical form.

A text in canonical form has no copyright lines, upper case, punctuation or
spelling variants, and its digest leaves out headings, the names of holders
and what follows the terms, so every copy of a licence has the same digest.
Whole texts are looked up in a table of known digests by a hash join; notices
are found as word sequences anywhere in a text, however its lines break.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce
from importlib.resources import files
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import column, text_of

_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ISC_END = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Licences published as files of their own, and the names that notices give them.
_PUBLISHED = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache License 2.0", "Apache 2.0"],
    "GPL-1.0": ["the GNU General Public License, version 1"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU General Public License v2", "the GNU GPL v2", "the GPL v2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU General Public License v3", "the GNU GPL v3", "the GPL v3", "the GPLv3"],
    "LGPL-2.0": ["the GNU Library General Public License, version 2"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the GNU Lesser General Public License v2.1", "the LGPL v2.1", "the LGPLv2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the GNU Lesser General Public License v3", "the LGPL v3", "the LGPLv3"],
    "MPL-1.1": ["the Mozilla Public License, version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "the CC0 1.0 Universal"],
}
_NAMES = _PUBLISHED | {
    "MIT": ["the MIT License", "an MIT License", "MIT License"],
    "ISC": ["the ISC License"],
    "0BSD": ["the BSD Zero Clause License", "the Zero-Clause BSD License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License", "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License",
                     "the Creative Commons Attribution-NonCommercial 4.0 International License"],
}
_GNU = "it under the terms of the GNU {} as published by the Free Software Foundation; {} of the License"
#: Notices that the licences themselves recommend.
_RECOMMENDED = {
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
} | {
    name: [_GNU.format(title, f"{which}version {version}") for which in ("", "either ")]
    for name, title, version in [
        ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"), ("LGPL-2.0", "Library General Public License", "2"),
        ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3")]
}


def published(name: str) -> str:
    """The whole text of a licence that has a file of its own."""
    return files("strata.llm").joinpath("licence_texts", f"{name}.txt").read_text("utf-8")


def _notices(name: str) -> list[str]:
    """One-line notices that put a work under a licence."""
    return [*(f"{verb} under {called}" for called in _NAMES[name] for verb in ("Licensed", "Released", "Distributed")),
            *_RECOMMENDED.get(name, []), f"SPDX-License-Identifier: {name}"]


_TEXTS = {
    "MIT": [_MIT],
    "ISC": [f"{_ISC}\n{_ISC_END}"],
    "0BSD": [f"{_ISC.split(', provided')[0]}.\n{_ISC_END}"],
    "BSD-2-Clause": [f"{_BSD}\n{_DISCLAIMER}"],
    "BSD-3-Clause": [f"{_BSD}\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n{_DISCLAIMER}"],
} | {name: [published(name)] for name in _PUBLISHED}
# Words that editions of the same licence differ in.
_TEXTS["ISC"].append(_TEXTS["ISC"][0].replace("and/or", "and"))
_TEXTS["GPL-2.0"].append(_TEXTS["GPL-2.0"][0].replace("GNU Lesser General", "GNU Library General"))
_TEXTS["GPL-2.0"] += [re.sub(r"GNU GENERAL PUBLIC LICENSE\s+(?=TERMS AND)", "", text) for text in _TEXTS["GPL-2.0"]]
#: Licence identifiers and the texts that stand for them.  Texts of one line are notices, which also count inside other texts.
KNOWN = {name: [*_TEXTS.get(name, []), *_notices(name)] for name in _NAMES}
#: Spellings that mean the same in licence texts.
SPELLINGS = {"licence": "license", "sub license": "sublicense", "non infringement": "noninfringement", "copyright owner": "copyright holder",
             "organisation": "organization", "favour": "favor", "whilst": "while", "per cent": "percent", "https": "http"}

_BSD_TITLE = r"(?:the )?(?:(?:new|modified|revised|simplified|original|[023] clause|zero clause) )*0?bsd(?: (?:new|or|modified|revised|simplified|[023] clause|zero clause))* license(?: 0?bsd)?"
#: Headings above the terms, with the publisher's address that some copies have there.
HEADING = "^(?:(?:" + "|".join([
    r"(?:the )?(?:mit|isc|expat|mit expat) license(?: (?:mit|isc|expat))?", _BSD_TITLE, "(?:software |copyright and )?license",
    r"(?:the )?apache license(?: version)?(?: 2 0)?(?: january 2004)?(?: http www apache org licenses)?",
    r"(?:the )?gnu (?:lesser |library )?general public license(?: (?:version|v) ?\d(?: \d)?)?(?: (?:february|june) \d{4})?",
    r"version \d(?: \d)? (?:february|june) \d{4}",
    r"(?:the )?mozilla public license(?: version)?(?: \d \d)?", "creative commons legal code", "cc0 1 0 universal",
    r"(?:51 franklin st(?:reet)?|59 temple place|675 mass ave)[a-z0-9 ]{1,50}? usa", "http fsf org",
]) + ") )+"
#: What each holder words in their own way: their names, and how conditions are numbered.
OWN_WORDS = ("(?<=neither the name of ).{1,100}?(?= nor the names of )|(?<=is provided by ).{1,100}?(?= as is )|(?<=in no event shall ).{1,100}?(?= be liable )"
             "|(?<= )[1-4abc] (?=redistributions |neither the name )")
#: Instructions for using a licence may follow these words.
END = " end of terms and conditions"


def canonical_lines(text: Column) -> Column:
    """The lines of a text as lower-case words alone, copyright lines as empty ones."""
    def plain(line: Column) -> Column:
        # Few lines name a copyright, and looking for the word costs less than the pattern.
        named = line.contains("copyright") | line.contains("©") | line.contains("all rights reserved")
        notice = r"^[^\p{L}]*(copyright\b|©).*(\(c\)|©|\d{4}|yyyy|<year>).*$|^\s*all rights reserved\.?\s*$"
        return F.when(named & line.rlike(notice), "").otherwise(F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " ")))
    return F.transform(F.split(F.lower(text), "\n"), plain)


def usual_spelling(plain: Column) -> Column:
    """Lower-case words with one spelling for each variant."""
    for variant, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(variant), F.lit(usual))
    return plain


def canonical(text: Column) -> Column:
    """All words of a text in canonical form, with one space between them and at both ends."""
    return usual_spelling(F.concat(F.lit(" "), F.array_join(F.array_remove(canonical_lines(text), ""), " "), F.lit(" ")))


def with_digest(texts: DataFrame) -> DataFrame:
    """Replace the canonical text ``plain`` by the ``digest`` of its terms."""
    kept = [column(c) for c in texts.columns if c != "plain"]
    terms = F.regexp_replace(F.trim(F.substring_index("plain", END, 1)), HEADING, "")
    own = F.when(F.contains("terms", F.lit("in no event shall")), F.regexp_replace("terms", OWN_WORDS, "")).otherwise(F.col("terms"))
    return texts.select(*kept, terms.alias("terms")).select(*kept, F.sha2(own, 256).alias("digest"))


def known_texts(spark: SparkSession, known: Mapping[str, list[str]] = KNOWN) -> list[Row]:
    """One row per known text with words: ``licence``, ``notice`` (whether it
    is one), ``words`` (the canonical text) and ``digest``."""
    rows = [(name, "\n" not in text.strip(), text) for name, texts in known.items() for text in texts]
    texts = spark.createDataFrame(rows, "licence string, notice boolean, text string").select("licence", "notice", canonical(F.col("text")).alias("plain"))
    texts = texts.filter("trim(plain) != ''").withColumn("words", F.col("plain"))
    return with_digest(texts).distinct().collect()


def notices_in(plain: Column, notices: Mapping[str, str]) -> Column:
    """The values of those ``notices`` (by canonical text) whose words stand in a canonical text."""
    none = F.array().cast("array<string>")
    if not notices:
        return none
    listed = F.array(*[F.struct(F.lit(words).alias("words"), F.lit(name).alias("name")) for words, name in notices.items()])
    found = F.array_distinct(F.filter(listed, lambda n: F.contains(plain, n["words"]))["name"])
    # Few texts speak of a licence, and looking for these words costs less than for each notice.
    hints = ["license", "released under", "distributed under"]
    if not all(any(hint in words for hint in hints) for words in notices):
        hints = [" "]
    return F.when(reduce(or_, map(plain.contains, hints)), found).otherwise(none)


def find_licences(docs: DataFrame, known: Mapping[str, list[str]] = KNOWN, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that are a known licence or carry a known notice.

    One row per key with a find: ``doc_id``, ``licence`` (of the whole text,
    else NULL) and ``notices`` (licences named by notices, in order of name).
    Repeated keys are reported together; NULL and empty texts match nothing.
    """
    spark, texts = docs.sparkSession, known_texts(docs.sparkSession, known)
    whole = spark.createDataFrame(list({(t["digest"], t["licence"]) for t in texts}), "digest string, licence string")
    plain = docs.select(column(key).alias("doc_id"), canonical(text_of(text)).alias("plain"))
    notices = notices_in(F.col("plain"), {t["words"]: t["licence"] for t in texts if t["notice"]})
    # The known texts are a fixed list of the caller's.
    found = with_digest(plain.withColumn("notices", notices)).join(F.broadcast(whole), "digest", "left")
    return found.filter(F.col("licence").isNotNull() | (F.size("notices") > 0)).groupBy("doc_id").agg(
        F.min("licence").alias("licence"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("notices")))).alias("notices"))
