"""Licence notices in documents, ranked by compression and confirmed by wording.

A notice compresses much better when its own template serves as dictionary.  All
templates whose words are there are ranked by that and compared word by word,
which also tells versions and close relatives apart.  Short licences are known by
their whole text, long ones by their title and by the notice for source files.
"""

from __future__ import annotations

import difflib
import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.sources.tables import read_table

_GNU = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the "
        "GNU {}General Public License as published by the Free Software Foundation{} either version "
        "{} of the License")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: {}Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer. {}Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT "
        "HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT "
        "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE "
        "ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
        "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT "
        "NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; "
        "OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN "
        "CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY "
        "OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_NO_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used "
             "to endorse or promote products derived from this software without specific prior "
             "written permission. ")
# Published wordings of licence notices, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the "
            "Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not "
                   "use this file except in compliance with the License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", _GNU.format("program", ";", "", ";", "2")),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the "
                "terms of the GNU General Public License version 2 as published by the Free Software "
                "Foundation"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", _GNU.format("program", ":", "", ",", "3")),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.0", _GNU.format("library", ";", "Library ", ";", "2")),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-2.1", _GNU.format("library", ";", "Lesser ", ";", "2.1")),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", _GNU.format("program", ":", "Lesser ", ",", "3")),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", _GNU.format("program", ":", "Affero ", ",", "3")),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", _BSD.format("1. ", "2. ", "")),
    ("BSD-2-Clause", _BSD.format("", "", "")),
    ("BSD-3-Clause", _BSD.format("1. ", "2. ", "3. " + _NO_NAMES)),
    ("BSD-3-Clause", _BSD.format("", "", _NO_NAMES)),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of "
                "the Eclipse Public License v1.0 which accompanies this distribution"),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of "
                "the Eclipse Public License 2.0 which is available at"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of "
                "the Eclipse Public License v2.0 which accompanies this distribution"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)
# Every template holds one of these, and so does every block worth comparing.
TRIGGER = r"(?i)licen[sc]e|permission is hereby|permission to use|redistribut|unencumbered"
MOST_CHANGED = 0.15
WORD = re.compile(r"[^\s\"'`(),;:]+")
FOUND = "array<struct<license:string,start:int,end:int,saved:int,differences:array<string>>>"


def _words(text: str) -> list[tuple[str, int, int]]:
    return [(m[0].rstrip(".").lower(), m.start(), m.end()) for m in WORD.finditer(text)
            if any(map(str.isalnum, m[0]))]


class LicenseMatcher:
    """Compares blocks of text with every template."""

    def __init__(self, templates=TEMPLATES):
        self.templates = tuple(templates)
        self._ready = None

    def __getstate__(self):
        return {"templates": self.templates, "_ready": None}

    def _prepare(self):
        if self._ready is None:
            dictionaries = [zstandard.ZstdCompressionDict(
                text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                for _, text in self.templates]
            self._ready = (zstandard.ZstdCompressor(level=3),
                           [zstandard.ZstdCompressor(level=3, dict_data=d) for d in dictionaries],
                           [[w for w, _, _ in _words(text)] for _, text in self.templates])
        return self._ready

    def find(self, text: str) -> list[dict]:
        """Notices in a text, by position, each with how it departs from its template."""
        plain, with_template, wordings = self._prepare()
        reach = max(len(t) for _, t in self.templates) * 5 // 4
        found, done = [], 0
        for trigger in re.finditer(TRIGGER, text):
            if trigger.start() < done:
                continue
            start = max(done, trigger.start() - reach)
            block = text[start:trigger.end() + reach]
            near = _words(block)
            at = trigger.start() - start
            there = {w for w, _, _ in near}
            best = None
            sizes = []
            for i, (_, template) in enumerate(self.templates):
                # Each word that is nowhere near is a difference at least.
                if len(set(wordings[i]) - there) > MOST_CHANGED * len(wordings[i]):
                    continue
                # The part of the block that a notice of this length can cover.
                part = block[max(0, at - len(template)):at + len(template)].encode("utf-8", "replace")
                sizes.append((len(plain.compress(part)) - len(with_template[i].compress(part)), i))
            for saved, i in sorted(sizes, reverse=True):
                match = self._confirm(near, at, wordings[i])
                if match and (best is None or match[3] > best[3]):
                    best = (i, saved, match, match[3])
            if best:
                i, saved, (first, last, differences, _), _ = best
                done = start + last
                found.append({"license": self.templates[i][0], "start": start + first, "end": done,
                              "saved": saved, "differences": differences})
        return found

    @staticmethod
    def _confirm(block, at, wording):
        """Align a template's words around the trigger; None if too many differ."""
        centre = next((k for k, w in enumerate(block) if w[2] > at), len(block))
        near = block[max(0, centre - len(wording)):centre + len(wording)]
        pairs = difflib.SequenceMatcher(None, [w for w, _, _ in near], wording, False)
        same = [m for m in pairs.get_matching_blocks() if m.size]
        if not same:
            return None
        # A word that only happens to stand further off is no part of the notice.
        while len(same) > 1 and same[1].a - same[0].a - same[0].size > same[0].size:
            del same[0]
        while len(same) > 1 and same[-1].a - same[-2].a - same[-2].size > same[-1].size:
            del same[-1]
        first, last = same[0].a, same[-1].a + same[-1].size
        differences, a, b = [], first, 0
        for m in [*same, difflib.Match(last, len(wording), 0)]:
            differences += [f"- {w}" for w in wording[b:m.b]] + [f"+ {w}" for w, _, _ in near[a:m.a]]
            a, b = m.a + m.size, m.b + m.size
        numbers = any(any(c.isdigit() for c in w) for w in differences)
        if numbers or len(differences) > MOST_CHANGED * len(wording):
            return None
        # Twice, or a template with one word more would be as good as the right one.
        return near[first][1], near[last - 1][2], differences, len(wording) - 2 * len(differences)


def find_licenses(docs: DataFrame) -> DataFrame:
    """Add ``licenses``: the notices of each text, with positions in code points.

    Null and empty texts have none.  Texts without a licence word are not compared.
    """
    shared = docs.sparkSession.sparkContext.broadcast(LicenseMatcher())

    @F.pandas_udf(FOUND)
    def notices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.find(t) if t else [] for t in texts], dtype="object")

    candidate = F.when(F.regexp_like("text", F.lit(TRIGGER)), F.col("text"))
    return docs.withColumn("licenses", notices(candidate))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Find licence notices in all documents."""
    return find_licenses(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", F.array_join(F.array_sort(F.array_distinct("licenses.license")), ",")
        .alias("license_ids"), "licenses")
