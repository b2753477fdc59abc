"""Finding known licences by the digest of their canonical text.

The canonical text has lower case, no punctuation, no lines that name an owner, one
spelling of words that have several, and single spaces. A document is a licence
if its whole canonical text, without a title, has a known digest; it carries a notice
if one of its lines has. Texts are compared by hash joins on digests, in DataFrame
expressions. The folder license_texts has the full texts, by name.
"""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that licence comparison treats as one.
SPELLINGS = {"licence": "license", "sub license": "sublicense", "non commercial": "noncommercial",
             "copyright holder": "copyright owner", "organisation": "organization", "favour": "favor",
             "merchantibility": "merchantability", "per cent": "percent", "http ": "https "}

#: What licence texts have after "copyright" or "(c)". Lines may break before these words, so they name no owner.
_WORDING = (r"also|and|are|disclaimers?|doctrines|holders?|if|in|including|interests?|is|laws?|licen[cs]es?|like|line|more|"
            r"notices?|of|on|or|other|owners?|ownership|patent|permission|resulting|statement|the\s+(?:software|library)|"
            r"then|those|treaty")
_CLAUSE = r"representations|the\s+licenses|under|you\s+must"
#: Owners that stand in the licences themselves, where a line can go on after them.
_QUOTED = (r"(?:c\W+)?(?:[\d\W]*free\s+software\s+foundation|\W*year\W+(?:name\s+of\s+author|your\s+name)|"
           r"yyyy\W+name\s+of\s+copyright\s+owner)")
_OWNED = (rf"(?m)^[^\p{{L}}\p{{N}}\n]*(?:copyright\b(?!\W*(?:(?:{_WORDING})\b|{_QUOTED}|$))|"
          rf"\(c\)(?!\W*(?:(?:{_CLAUSE})\b|{_QUOTED}|$))|©)[^\n]*$")

#: Titles that may stand before a licence, in canonical form.
_TITLES = (r"^(?:(?:(?:the )?(?:(?:mit|expat|x11|isc|zlib|(?:(?:new|modified|revised|simplified) )?bsd(?: [23] clause)?)"
           r"(?: (?:new|revised|simplified|or))* )?license(?: (?:mit|expat|x11|isc|zlib))?|unlicense|bsd [23] clause|"
           r"copyright notice|all rights reserved) )+")

#: Parts that differ between copies of a licence, in canonical form: pattern and replacement.
_VARIABLE = [
    (r"copyright (?:c )?(?:\d{4} )+free software foundation inc (?:https fsf org )?", ""),
    (r"(?:51 franklin|59 temple|675 mass) (?:\S+ ){1,12}?usa ", ""),
    (r"copyright (?:c year (?:name of author|your name)|yyyy name of copyright owner) ", ""),
    (r"neither the names? of (?:\S+ ){1,20}?nor the names of", "neither the name of owner nor the names of"),
    (r"provided by (?:\S+ ){1,20}?and contributors as is", "provided by owner and contributors as is"),
    (r"in no event shall (?:\S+ ){1,20}?or contributors be", "in no event shall owner or contributors be"),
]

#: Notices and short licences in their published wording.
KNOWN = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""],
    "ISC": ["""
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
}


def canonical_lines(text: Column) -> Column:
    """The canonical text with its line breaks; lines that name an owner are empty."""
    lower = F.lower(text)
    owned = F.regexp_replace(lower, _OWNED, "")
    out = F.when(lower.contains("copyright") | lower.contains("(c)") | lower.contains("©"), owned).otherwise(lower)
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    for other, usual in SPELLINGS.items():
        out = F.replace(out, F.lit(other), F.lit(usual))
    return out


def _joined(lines: Column) -> Column:
    """Canonical lines as one line, without titles and what differs between copies of a licence."""
    out = F.trim(F.regexp_replace(lines, r" ?\n[ \n]*", " "))
    for other, usual in SPELLINGS.items():  # those that a line break parted
        if " " in other.strip():
            out = F.replace(out, F.lit(other), F.lit(usual))
    for pattern, usual in _VARIABLE:
        out = F.regexp_replace(out, pattern, usual)
    return F.regexp_replace(out, _TITLES, "")


def known_texts() -> list[tuple[str, str]]:
    """(license, text) of all notices and licences, also without appendix, preamble or the numbers of short lists."""
    known = [(name, text) for name, texts in KNOWN.items() for text in texts]
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        text = path.read_text("utf-8")
        forms = {text, re.sub(r"(END OF TERMS AND CONDITIONS).*", r"\1", text, flags=re.S)}
        if path.stem.startswith("CC-"):
            forms.add(re.sub(r".*={9,}\s*(Creative Commons Attribution.*?)={9,}.*", r"\1", text, flags=re.S))
        if len(text) < 3000:
            forms.add(re.sub(r"(?m)^\s*\d\.\s+", "", text))
        known += [(path.stem, form) for form in sorted(forms)]
    return known


def known_digests(texts: DataFrame) -> DataFrame:
    """(digest, license) of reference texts (license, text); a text that is known under two names keeps the lesser."""
    return texts.select(F.sha2(_joined(canonical_lines(F.col("text"))), 256).alias("digest"), "license").groupBy(
        "digest").agg(F.min("license").alias("license"))


def scan(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Per document: doc_id, digest of the whole canonical text, license (or null) and notices (sorted names).

    docs: doc_id (unique), text; other columns are ignored. known: reference
    texts (license, text), known_texts() if not given. A null text has no digest. Texts
    that are empty in canonical form match nothing.
    """
    spark = docs.sparkSession
    if known is None:
        names, texts = zip(*known_texts())
        known = spark.createDataFrame(pa.table({"license": names, "text": texts}))
    digests = known_digests(known)
    sizes = known.select(F.length(_joined(canonical_lines(F.col("text")))).alias("n")).agg(
        F.collect_set("n").alias("n")).scalar()
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    whole = lines.select("doc_id", F.sha2(_joined(F.col("lines")), 256).alias("digest"))
    # only lines as long as a known text are hashed
    single = lines.select("doc_id", F.explode(F.split("lines", "\n")).alias("line")).select(
        "doc_id", F.trim("line").alias("line")).where(F.array_contains(sizes, F.length("line")) & (F.col("line") != ""))
    notices = single.select("doc_id", F.sha2("line", 256).alias("digest")).join(digests, "digest").groupBy("doc_id").agg(
        F.array_sort(F.collect_set("license")).alias("notices"))
    empty = F.sha2(F.lit(""), 256)
    return whole.join(digests.where(F.col("digest") != empty), "digest", "left").join(notices, "doc_id", "left").select(
        "doc_id", "digest", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
