"""Licence texts and notices found by the digest of their canonical form.

A text is brought into one spelling: lower case, no copyright notices, no punctuation,
one space between words, and one form for words that licences spell in several
ways. Its digest is then joined with the digests of known licences. Compared are
whole units, the full text of a document and each of its lines, never parts of
them. Where the lines of a full text end makes no difference. Only DataFrame functions are used.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names under which one-line notices mention a licence.
LICENCE_NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License", "ISC"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "BSD-3-Clause"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3", "GPL-3.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3", "AGPL-3.0"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}

#: What stands before the name in a notice.
NOTICE_OPENINGS = [
    "Licensed under", "Released under", "Distributed under", "Available under", "Published under",
    "This work is licensed under", "This work is released under", "This file is licensed under",
    "This project is licensed under", "This software is licensed under", "SPDX-License-Identifier:",
]

#: After this line, some licences explain how to apply them; copies often leave that out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

#: Patterns of words that licences spell in several ways, and the one form kept.
EQUIVALENT_SPELLINGS = [
    (r"licence", "license"), (r"favour", "favor"), (r"organisation", "organization"),
    (r"merchantibility", "merchantability"), (r"non infringement", "noninfringement"), (r"\bhttps\b", "http"),
    (r"\b(the|a) |\b(version |v)(?=\d)|(?<=\d) 0\b", ""),
]


#: The start of a copyright notice, as opposed to a sentence that begins with the word.
COPYRIGHT_NOTICE = r"(?i)^[\s/*#;-]*(copyright\W+(c\W|©|year|yyyy|\d{4})|copyright\b.{0,80}\b(19|20)\d\d\b|\(c\)|©)"


def _one_spelling(text: Column) -> Column:
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")
    for pattern, form in EQUIVALENT_SPELLINGS:
        words = F.regexp_replace(words, pattern, form)
    return words


def canonical_lines(text: Column) -> Column:
    """The lines of a text in one spelling, without empty ones and copyright notices."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: ~line.rlike(COPYRIGHT_NOTICE))
    words = F.split(_one_spelling(F.array_join(lines, "\n")), "\n")
    return F.filter(F.transform(words, lambda line: F.trim(line)), lambda line: line != "")


def canonical_text(text: Column) -> Column:
    """A whole text in one spelling, equal for licences that differ in line breaks, layout, holder or variant only.

    Paragraphs that begin with a copyright notice are left out. They end at blank lines,
    or with each line where a text has no blank lines."""
    text = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\r\n?", "\n"), F.lit(" \n"))
    parts = F.when(text.rlike(r"\n[ \t]*\n"), F.split(text, r"\n[ \t]*\n")).otherwise(F.split(text, "\n"))
    kept = F.array_join(F.filter(parts, lambda part: ~part.rlike(COPYRIGHT_NOTICE)), " ")
    words = _one_spelling(F.regexp_replace(kept, r"\s+", " "))
    return F.trim(F.regexp_replace(words, " +", " "))


def known_licences(spark: SparkSession) -> DataFrame:
    """``(digest, licence)`` of all known texts and notices, a few hundred rows whatever is scanned."""
    texts = [(path.name.removesuffix(".txt").removesuffix("-header"), path.read_text("utf-8"))
             for path in files("taxiflow.llm").joinpath("licences").iterdir() if path.name.endswith(".txt")]
    texts += [(licence, text[:text.index(END_OF_TERMS) + len(END_OF_TERMS)]) for licence, text in texts if END_OF_TERMS in text]
    texts += [(licence, f"{opening} {name}") for licence, names in LICENCE_NAMES.items()
              for name in names for opening in NOTICE_OPENINGS]
    known = spark.createDataFrame(texts, "licence string, text string")
    return (known.groupBy(F.sha2(canonical_text(F.col("text")), 256).alias("digest")).agg(F.min("licence").alias("licence")))


def licences_found(docs: DataFrame) -> DataFrame:
    """Known licences in every row of ``docs(doc_id, text)``.

    Returns ``doc_id, text_licence, licences``: the licence that the whole text is,
    or null, and all licences named by the text or one of its lines, in order. A
    null or empty text has none. Repeated rows give repeated results, other columns
    are ignored, and an empty table gives an empty result.
    """
    lines = docs.select("doc_id", F.sha2(canonical_text(F.col("text")), 256).alias("whole"), canonical_lines(F.col("text")).alias("lines"))
    each = F.array_distinct(F.transform("lines", lambda line: F.sha2(line, 256)))
    units = (lines.select("doc_id", "whole", each.alias("each"))
             .select("doc_id", "whole", F.explode(F.array_union("each", F.array("whole"))).alias("digest")))
    found = (units.join(F.broadcast(known_licences(docs.sparkSession)), "digest").groupBy("doc_id")
             .agg(F.max(F.when(F.col("digest") == F.col("whole"), F.col("licence"))).alias("text_licence"),
                  F.sort_array(F.collect_set("licence")).alias("licences")))
    return (docs.select("doc_id").join(found, "doc_id", "left")
            .select("doc_id", "text_licence", F.coalesce("licences", F.array().cast("array<string>")).alias("licences")))
