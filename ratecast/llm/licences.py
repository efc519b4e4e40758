"""Licences of whole texts, by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, holders' names and
British or American spelling. The canonical form drops all of that, so that a whole text
is recognised by joining its SHA-256 digest to a table of known ones. The one-line notices
that documents carry are whole texts of their own and are looked up in the same way.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known texts: SPDX identifier and digest of the canonical form, one per line.
KNOWN = Path(__file__).with_name("licence_digests.csv")

#: Notices that stand on a line of their own, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"),
    "GPL-2.0-only": ("This work is licensed under the GNU General Public License, version 2.", "SPDX-License-Identifier: GPL-2.0-only"),
    "GPL-3.0-only": ("This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-only"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "SPDX-License-Identifier: CC-BY-4.0"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "SPDX-License-Identifier: CC-BY-SA-4.0"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: CC-BY-NC-4.0"),
}

#: Spellings that count as the same, after lower-casing.
SPELLINGS = {"licence": "license", "organisation": "organization", "authoris": "authoriz", "recognis": "recogniz",
             "favour": "favor", "honour": "honor", "whilst": "while", "sub license": "sublicense", "non commercial": "noncommercial"}


#: A copyright notice among plain words: its sign, year or placeholder, then the holder up to
#: the next notice, to what licences go on with, or to the end. A list of many holders counts
#: if the grant follows it, and so does a notice that has only a name. Nothing here depends on
#: where lines break.
_MARKED = r"copyright (?:c|(?:19|20)\d\d|yyyy|year)\b|c (?:19|20)\d\d\b"
_GRANT = r"permission is hereby|permission to use|redistribution and use"
_GOES_ON = (
    rf"(?:{_MARKED}|{_GRANT}|permission is granted|everyone is permitted|licensed under|released under"
    r"|this (?:is|program|software|library|license|work|document|file|package|product))\b"
)
COPYRIGHT = rf"\b(?:(?:{_MARKED})(?:.{{0,300}}?(?=\b{_GOES_ON}|$)|.{{0,20000}}?(?=\b(?:{_GRANT})\b))|copyright .{{1,100}}?(?=\b(?:{_GRANT})\b))"


def canonical(text: Column) -> Column:
    """Lower case without punctuation and copyright notices, one spelling, single spaces."""
    plain = F.regexp_replace(F.replace(F.lower(text), F.lit("©"), F.lit(" c ")), r"[^\p{L}\p{N}]+", " ")
    for other, one in SPELLINGS.items():
        plain = F.replace(plain, F.lit(other), F.lit(one))
    return F.trim(F.regexp_replace(plain, COPYRIGHT, ""))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """``(digest, licence)`` of the texts and notices this module knows."""
    rows = [line.split(",") for line in KNOWN.read_text().split()]
    notices = spark.createDataFrame([(i, t) for i, texts in NOTICES.items() for t in texts], "licence string, text string")
    texts = spark.createDataFrame(rows, "licence string, digest string").select("digest", "licence")
    return texts.union(notices.select(digest(F.col("text")), "licence")).dropDuplicates(["digest"])


def licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``(doc_id, licence, notices, text_digest)`` for each row of ``docs``.

    ``licence`` is the known licence that the whole text is, else null; ``notices`` lists
    the licences named by lines that are a known notice, sorted and without repeats.
    ``known`` may add to or replace the table of digests; it is small and broadcast. Null
    and empty texts have no licence. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    known = F.broadcast(known_licences(docs.sparkSession) if known is None else known)
    digests = docs.select(
        "doc_id",
        digest(F.coalesce("text", F.lit(""))).alias("text_digest"),
        F.transform(
            F.filter(F.split("text", "\n"), lambda line: F.lower(line).rlike("licen[cs]e")), digest
        ).alias("lines"),
    )
    notices = (
        digests.select("doc_id", F.explode("lines").alias("digest"))
        .join(known, "digest")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("licence")).alias("notices"))
    )
    return (
        digests.join(known, F.col("text_digest") == F.col("digest"), "left")
        .join(notices, "doc_id", "left")
        .select("doc_id", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"), "text_digest")
    )
