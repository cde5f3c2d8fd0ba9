"""Licence scan by Dice coefficient over word bigrams, in built-in Spark functions only.

Every line of a text, and every paragraph of several lines, is normalised and compared with the
licence templates: as a whole, and by each window of a template's size inside it, so that a notice
is found within a longer line. Templates are notices, and the paragraphs of licence texts.

Segments of a and b word pairs have a Dice coefficient of at most 2 min(a, b) / (a + b), so a match
shares two thirds of a template's pairs at a threshold of 0.8. Some words stand in so many pairs of
each template that no match can do without all of them; a segment with none is left out before its
pairs are made. A pair that a segment repeats counts each time towards its size.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.llm.columns import let

_GNU_NOTICE = (
    "This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU "
    "{2} as published by the Free Software Foundation{3} either version {4} of the License, or (at your "
    "option) any later version."
)
_BSD_WARRANTY = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR "
    "IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND "
    "FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR "
    "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
    "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, "
    "DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER "
    "IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF "
    "THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

#: Licence notices and paragraphs of licence texts, by licence. Long licences stand with their
#: notices and the title of their text.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it."),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("proprietary", "All rights reserved."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, '
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions:",
    ),
    (
        "MIT",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    (
        "MIT",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT '
        "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
        "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, "
        "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT "
        "OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    (
        "BSD",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and "
        "the following disclaimer.",
    ),
    (
        "BSD",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
        "and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution.",
    ),
    (
        "BSD",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
        "or promote products derived from this software without specific prior written permission.",
    ),
    ("BSD", _BSD_WARRANTY),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
        "in all copies.",
    ),
    (
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License "
        'is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or '
        "implied. See the License for the specific language governing permissions and limitations under "
        "the License.",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-2.0-or-later", _GNU_NOTICE.format("program", ";", "General Public License", ";", 2)),
    ("GPL-3.0-or-later", _GNU_NOTICE.format("program", ":", "General Public License", ",", 3)),
    ("LGPL-2.1-or-later", _GNU_NOTICE.format("library", ";", "Lesser General Public License", ";", 2.1)),
    ("LGPL-3.0-or-later", _GNU_NOTICE.format("program", ":", "Lesser General Public License", ",", 3)),
    ("AGPL-3.0-or-later", _GNU_NOTICE.format("program", ":", "Affero General Public License", ",", 3)),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
        "the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "Unlicense",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in "
        "source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any "
        "means.",
    ),
]


def normalised(text: Column) -> Column:
    """Lower-case words of letters and digits, separated by single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def bigrams(words: Column) -> Column:
    """Pairs of consecutive words of a normalised text."""

    def pairs(split: Column) -> Column:
        following = F.slice(split, 2, F.size(split))
        firsts = F.slice(split, 1, F.size(split) - 1)
        return F.zip_with(firsts, following, lambda a, b: F.concat_ws(" ", a, b))

    return let(F.split(words, " "), pairs)


def needed_words(templates: list[list[str]], ratio: float) -> list[str]:
    """Words of which each match has one, if it shares the given part of a template's pairs."""
    chosen: set[str] = set()
    for pairs in sorted((set(pairs) for pairs in templates), key=len):
        while True:
            left = [pair for pair in pairs if chosen.isdisjoint(pair.split())]
            if len(left) < ratio * len(pairs):
                break
            words = Counter(word for pair in left for word in set(pair.split()))
            chosen.add(max(words, key=lambda word: (min(len(word), 7), words[word], word)))  # long words are rare
    return sorted(chosen)


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", threshold: float = 0.8) -> DataFrame:
    """One row per line or paragraph in which a template reaches the threshold.

    ``segment`` numbers the lines from 0, then the paragraphs of several lines. Of several templates
    the one that shares most pairs counts, then the later licence name. Null and empty texts and
    segments without a word pair match nothing; a repeated row gives its matches again. A paragraph
    counts if it matches more than each of its lines does.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame(TEMPLATES, "license string, notice string").select(
        "license", bigrams(normalised(F.col("notice"))).alias("pairs")
    )
    known = templates.collect()  # as many rows as TEMPLATES has
    ratio = threshold / (2 - threshold)
    all_templates = F.array(
        *(
            F.struct(
                F.lit(t["license"]).alias("license"),
                F.array(*map(F.lit, t["pairs"])).alias("pairs"),
                F.lit(math.ceil(threshold * len(t["pairs"]) - 1e-9)).alias("least"),
            )
            for t in known
        )
    )
    words = map(re.escape, needed_words([t["pairs"] for t in known], ratio))
    possible = rf"(?<![a-z0-9])(?:{'|'.join(words)})"
    lines = F.split("text", "\n")
    paragraphs = F.filter(F.split("text", r"\n\s*\n"), lambda p: F.contains(p, F.lit("\n")))
    texts = docs.where(F.lower("text").rlike(possible))
    segments = texts.select(id_column, F.posexplode(F.concat(lines, paragraphs)).alias("segment", "line"))

    def score(pairs: Column, template: Column) -> Column:
        shared = F.size(F.array_intersect(pairs, template["pairs"]))
        dice = 2.0 * shared / (F.size(pairs) + F.size(template["pairs"]))
        return F.struct(shared.alias("shared"), template["license"].alias("license"), dice.alias("dice"))

    def windows(pairs: Column, template: Column) -> Column:
        """Scores of the windows of the template's size that begin with one of its pairs and hold enough."""
        size = F.size(template["pairs"])
        places = F.transform(pairs, lambda pair, i: F.when(F.array_contains(template["pairs"], pair), i))

        def scores(places: Column) -> Column:
            dense = F.filter(places, lambda at, i: F.get(places, i + template["least"] - 1) - at < size)
            starts = F.array_distinct(F.transform(dense, lambda at: F.least(at, F.size(pairs) - size)))
            return F.transform(starts, lambda at: score(F.slice(pairs, at + 1, size), template))

        return let(F.filter(places, lambda at: at.isNotNull()), scores)

    def best(pairs: Column) -> Column:
        def comparable(template: Column) -> Column:
            shared, size = F.size(F.array_intersect(pairs, template["pairs"])), F.size(template["pairs"])
            return 2 * shared >= threshold * (F.least(F.size(pairs), size) + size)

        def scores(template: Column) -> Column:
            longer = F.size(pairs) > F.size(template["pairs"])
            whole = F.array(score(pairs, template))
            return F.when(longer, F.concat(whole, windows(pairs, template))).otherwise(whole)

        found = F.flatten(F.transform(F.filter(all_templates, comparable), scores))
        return F.array_max(F.filter(found, lambda match: match["dice"] >= threshold))

    def match(segment: Column) -> Column:
        return F.when(F.lower(segment).rlike(possible), let(bigrams(normalised(segment)), best))

    several = F.when(F.contains("line", F.lit("\n")), F.split("line", "\n"))
    in_lines = F.array_max(F.transform(several, match))["shared"]
    return (
        segments.withColumn("best", match(F.col("line")))
        .where(F.col("best").isNotNull())
        .where(F.col("best.shared") > F.coalesce(in_lines, F.lit(0)))
        .select(id_column, "segment", "best.license", "best.dice")
    )
