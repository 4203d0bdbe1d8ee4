"""Software and content licences named or quoted in texts.

A text is cut into sentences. Each sentence, in a normal form, is searched for
known licence sentences, which become identifiers; lists and headers without
full stops hold several. The sequence of identifiers is then matched against
rules, the more specific first. A notice of one sentence is a rule of length
one; a licence quoted in full is a rule of several sentences that must follow
each other in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known licence sentences in normal form: identifier and pattern. A group named v is a version.
SENTENCES = {
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies",
    "as-is": r"the software is provided as is without warranty of any kind",
    "no-liability": r"in no event shall the authors or copyright holders be liable",
    "isc-grant": r"permission to use copy modify and or distribute this software for any purpose with or without fee",
    "isc-as-is": r"the software is provided as is and the author disclaims all warranties",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-names": r"neither the name of .{1,200}? may be used to endorse or promote products",
    "bsd-as-is": r"this software is provided by .{1,200}? as is and any express or implied warranties",
    "apache-notice": r"licensed under the apache license version (?P<v>\d(?:\.\d)?)",
    "apache-named": r"(?:released|distributed|available|licensed) under the (?:terms of the )?apache license",
    "gpl-notice": r"(?:licensed|released|distributed|available) under the (?:terms of the )?gnu general public license(?: as published by the free software foundation)?(?: either)? version (?P<v>\d)",
    "gpl-free": r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public license(?:(?:(?! under the | mozilla ).){0,80}? version (?P<v>\d))?",
    "lgpl-notice": r"under the (?:terms of the )?gnu lesser general public license(?: as published by the free software foundation)?(?: either)? version (?P<v>\d(?:\.\d)?)",
    "agpl-notice": r"under the (?:terms of the )?gnu affero general public license(?: as published by the free software foundation)?(?: either)? version (?P<v>\d)",
    "mit-named": r"(?:released|distributed|available|licensed) under the (?:terms of the )?mit license",
    "bsd-named": r"(?:released|distributed|available|licensed) under the (?:terms of the )?(?P<v>[234]) clause bsd license",
    "isc-named": r"(?:released|distributed|available|licensed) under the (?:terms of the )?isc license",
    "mpl-notice": r"subject to the terms of the mozilla public license v(?:ersion)? ?(?P<v>\d\.\d)",
    "cc-notice": r"(?:licensed|released|available|distributed) under (?:a |the )?(?:cc|creative commons) (?P<v>(?:by|zero|0)(?: (?:nc|nd|sa))* \d\.\d)",
    "public-domain": r"this is free and unencumbered software released into the public domain",
    "spdx": r"spdx license identifier (?P<v>.+)",
}
#: Licence rules in the order in which they are tried: name, and the sentences that must follow each other.
RULES = [
    ("MIT", ("mit-grant", "mit-notice", "as-is", "no-liability")),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-as-is")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant", "isc-as-is")),
    ("GPL-{v}", ("gpl-notice",)), ("GPL-{v}", ("gpl-free",)), ("LGPL-{v}", ("lgpl-notice",)), ("AGPL-{v}", ("agpl-notice",)),
    ("Apache-{v}", ("apache-notice",)), ("Apache", ("apache-named",)),
    ("MIT", ("mit-named",)), ("MIT", ("mit-grant",)), ("BSD-{v}-Clause", ("bsd-named",)), ("BSD", ("bsd-grant",)),
    ("ISC", ("isc-named",)), ("ISC", ("isc-grant",)), ("MPL-{v}", ("mpl-notice",)), ("CC-{v}", ("cc-notice",)),
    ("Unlicense", ("public-domain",)), ("{v}", ("spdx",)),
]
#: Every known sentence holds one of these in its normal form, so a text without any is passed over.
MARKS = ("licen", "permission", "redistribution", "provided", "liable", "neither", "public domain",
         "creative commons", "cc by", "cc zero", "cc 0")
#: Other sentences that may stand between two sentences of one rule.
MOST_BETWEEN = 3

#: An SPDX tag with its expression is a sentence of its own, as only the spelling there tells where it ends.
_TAG = r"(?i:spdx[\W_]+licen[cs]e[\W_]+identifier)[\W_]+[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*"
_SENTENCE = re.compile(rf"{_TAG}|\S.*?(?:[.!?](?=\s|\Z)|\n\s*\n|(?={_TAG})|\Z)", re.S)
_MARKED = re.compile("|".join(mark.replace(" ", r"[\W_]+") for mark in MARKS))
_KNOWN = {name: re.compile(pattern) for name, pattern in SENTENCES.items()}


def normal_form(sentence: str) -> str:
    """Lower case, one spelling of licence, and single spaces for everything but letters, digits and inner dots."""
    words = re.sub(r"[^\w.+]+|_", " ", sentence.lower().replace("licence", "license"))
    return re.sub(r"\s+", " ", re.sub(r"\.(?!\w)|(?<!\w)\.", " ", words)).strip()


def known_sentences(sentence: str) -> list[tuple[int, str, str]]:
    """Place, identifier and version of all known sentences in a normal form; where two overlap, the one listed first counts."""
    found, free = [], [(0, len(sentence))]
    for name, pattern in _KNOWN.items():
        left = []
        for start, stop in free:
            for hit in pattern.finditer(sentence, start, stop):
                found.append((hit.start(), name, hit.groupdict().get("v") or ""))
                left.append((start, hit.start()))
                start = hit.end()
            left.append((start, stop))
        free = left
    return sorted(found)


def identify(text: str) -> list[tuple[int, str, str, int, int]]:
    """Known licence sentences of a text in order: (number of the sentence, identifier, version, start, stop)."""
    found = []
    for number, match in enumerate(_SENTENCE.finditer(text)):
        if _MARKED.search(match.group().lower()):
            found += [(number, name, version, match.start(), match.end())
                      for _, name, version in known_sentences(normal_form(match.group()))]
    return found


def apply_rules(found: list[tuple[int, str, str, int, int]]) -> list[dict]:
    """Licences of a sequence of known sentences: license, start and stop, in the order of the text."""
    free, licenses = list(enumerate(found)), []
    for license, wanted in RULES:
        k = 0
        while k + len(wanted) <= len(free):
            run = [r for _, r in free[k: k + len(wanted)]]
            if tuple(r[1] for r in run) == wanted and all(b[0] - a[0] <= MOST_BETWEEN + 1 for a, b in zip(run, run[1:])):
                version = next((r[2] for r in run if r[2]), "").upper().replace(" ", "-")
                licenses.append((free[k][0], {"license": license.format(v=version).strip("-"), "start": run[0][3], "stop": run[-1][4]}))
                del free[k: k + len(wanted)]
            else:
                k += 1
    return [license for _, license in sorted(licenses, key=lambda x: x[0])]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per text: id and licenses, an array of (license, start, stop) in the order of the text.

    Start and stop are those of the sentences that name the licence, in code points.

    ``docs`` has ``id`` and ``text``; further columns are ignored. Null, empty
    and unlicensed texts have an empty array; a licence named twice is listed
    twice.
    """
    schema = "id long, licenses array<struct<license:string,start:int,stop:int>>"
    listed = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                rows.append(apply_rules(identify(text)) if _MARKED.search((text or "").lower()) else [])
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "licenses": pa.array(rows, listed)})

    return docs.select("id", "text").mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of all documents: doc_id, n_licenses and each licence with its place in the text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return (scan_licenses(docs.select(F.col("doc_id").alias("id"), "text"))
            .select(F.col("id").alias("doc_id"), F.size("licenses").alias("n_licenses"), "licenses"))
