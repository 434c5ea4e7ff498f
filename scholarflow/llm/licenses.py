"""Find the license of every file: from its own header, or from the nearest directory above.

An SPDX line names the license itself. Otherwise a header is a run of sentences, or parts of them,
that consist mostly of words used in license templates. It is compared with each template by the
cosine of their sparse TF-IDF vectors, with document frequencies counted over all texts; if it
resembles none as a whole, its sentences are compared one by one. A file without a header of its own takes the license of the closest
directory above it that holds a recognized license file; the directories' paths are joined level
by level. Texts are read whole. Null and empty texts have no header.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Container, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf



def gnu_notices(name: str, number: str) -> tuple[str, ...]:
    """Customary notices of one GNU license. They differ only in name and number, so these decide."""
    terms = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation"
    later = f"{terms}, either version {number} of the License, or (at your option) any later version."
    rest = (
        " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."
    )
    copy = f" You should have received a copy of the GNU {name} along with this program. If not, "
    address = "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301, USA."
    return (
        f"This work is licensed under the GNU {name}, version {number}.",
        f"Licensed under the GNU {name} v{number}.",
        f"GNU {name} Version {number}",
        f"{terms}, version {number} of the License.",
        later,
        later + rest,
        later + rest + copy + "see https://www.gnu.org/licenses/.",
        later + rest + copy + address,
    )


BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. "
)
BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission. "
)
BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED '
    "TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR "
    "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
    "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS "
    "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

# Customary license notices, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
        '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
        "distribute, sublicense, and/or sell copies of the Software.",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", BSD_TERMS, BSD_TERMS + BSD_DISCLAIMER),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        BSD_TERMS + BSD_NAMES,
        BSD_TERMS + BSD_NAMES + BSD_DISCLAIMER,
    ),
    "GPL-2.0": gnu_notices("General Public License", "2"),
    "GPL-3.0": gnu_notices("General Public License", "3"),
    "LGPL-2.1": gnu_notices("Lesser General Public License", "2.1"),
    "LGPL-3.0": gnu_notices("Lesser General Public License", "3"),
    "AGPL-3.0": gnu_notices("Affero General Public License", "3"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
}
MIN_COSINE = 0.75
# Share of a sentence's words on one line that templates must use for it to belong to a header.
MIN_KNOWN = 0.7
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|copyright|notice)([.-].*)?$"

SPDX_LINE = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9][\w.+-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][\w.+-]*\)*)*)")
GNU_SUFFIX = re.compile(r"(GPL-[0-9.]+[0-9])(?:-only|-or-later|\+)")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+(?=[^a-z0-9\s])")
WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")


def template_vectors(weights: dict[str, float]) -> list[tuple[str, dict[str, float], float]]:
    found = []
    for name, texts in TEMPLATES.items():
        for text in texts:
            vector = {w: n * weights[w] for w, n in Counter(WORD.findall(text.lower())).items()}
            found.append((name, vector, math.sqrt(sum(v * v for v in vector.values()))))
    return found


def vocabulary() -> list[str]:
    return sorted({w for texts in TEMPLATES.values() for text in texts for w in WORD.findall(text.lower())})


def word_weights(texts: DataFrame, text: str) -> dict[str, float]:
    """Inverse document frequency of each template word over all rows of ``texts``.

    The result has one entry per template word, whatever the size of the table.
    """
    known = F.array(*map(F.lit, vocabulary()))
    words = F.array_intersect(F.split(F.lower(text), r"[^a-z0-9.]+|\.(?![0-9])"), known)
    counts = dict(texts.select(F.explode(words).alias("word")).groupBy("word").count().collect())
    total = texts.count()
    return {w: math.log((1 + total) / (1 + counts.get(w, 0))) + 1 for w in vocabulary()}


def best_template(header: Counter, weights: dict[str, float], templates: list) -> tuple[float, str]:
    """The highest cosine and its license; a word of no template weighs as the average one."""
    usual = sum(weights.values()) / len(weights)
    vector = {w: n * weights.get(w, usual) for w, n in header.items()}
    length = math.sqrt(sum(v * v for v in vector.values()))
    return max((sum(v * other.get(w, 0.0) for w, v in vector.items()) / length / norm, name) for name, other, norm in templates)


def headers(text: str, known: Container[str]) -> Iterator[list[list[str]]]:
    """Runs of sentences (lists of words) made mostly of ``known`` words; lines without words are skipped."""
    header: list[list[str]] = []
    fresh = True
    for line in text.split("\n"):
        for part in SENTENCE_END.split(line):
            words = WORD.findall(part.lower())
            if not words:
                fresh = True
            elif len(words) >= (1 if header else 3) and sum(w in known for w in words) >= MIN_KNOWN * len(words):
                if fresh or not header:
                    header.append([])
                header[-1] += words
                fresh = part.rstrip().endswith((".", "!", "?"))
            else:
                if header:
                    yield header
                header, fresh = [], True
    if header:
        yield header


def own_license(text: Column, weights: dict[str, float]) -> Column:
    """(license, score) of the text's best header, or null if none is close to a template."""

    @arrow_udf("struct<license:string,score:double>")
    def scan(texts: pa.Array) -> pa.Array:
        templates, seen = template_vectors(weights), {}

        def compared(words: list[str]) -> tuple[float, str]:
            key = tuple(words)
            if key not in seen:
                seen[key] = best_template(Counter(key), weights, templates)
            return seen[key]

        def license_of(text: str) -> dict | None:
            named = SPDX_LINE.search(text)
            if named:
                return {"license": GNU_SUFFIX.sub(r"\1", named[1]), "score": 1.0}
            best = (0.0, None)
            for header in headers(text, weights):
                score = compared([w for sentence in header for w in sentence])
                if score[0] < MIN_COSINE:
                    score = max(map(compared, header), key=lambda x: x[0])
                best = max(best, score, key=lambda x: x[0])
            return {"license": best[1], "score": best[0]} if best[0] >= MIN_COSINE else None

        found = [license_of(text.as_py() or "") for text in texts]
        return pa.array(found, pa.struct([("license", pa.string()), ("score", pa.float64())]))

    return scan(text)


def file_licenses(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """``files`` without ``text``, with columns license, score and license_from.

    ``license_from`` is the file's own path or the directory that the license is taken from; all
    three are null where no license applies. Paths are separated by ``/``. Of several recognized
    license files in one directory, the best score wins, then the first license by name.
    """
    weights = word_weights(files, text)
    name = F.substring_index(path, "/", -1)
    folder = F.when(F.instr(path, "/") > 0, F.substr(path, F.lit(1), F.length(path) - F.length(name) - 1)).otherwise("")
    columns = [c for c in files.columns if c not in (text, "license", "score", "license_from")]
    marked = files.select(*columns, own_license(F.col(text), weights).alias("_own"), folder.alias("_folder"), name.rlike(LICENSE_FILE).alias("_grants"))

    granted = marked.where("_grants and _own is not null").groupBy("_folder").agg(F.min(F.struct((-F.col("_own.score")).alias("rank"), F.col("_own.license").alias("license"))).alias("g"))
    parts = F.split("_folder", "/")
    above = F.when(F.col("_folder") == "", F.array(F.lit(""))).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    )
    nearest = (
        files.select(folder.alias("_folder")).where("_folder is not null").distinct()
        .select("_folder", F.explode(above).alias("above")).join(granted.withColumnRenamed("_folder", "above"), "above")
        .groupBy("_folder").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "g")).alias("n"))
        .select("_folder", F.struct(F.col("n.g.license").alias("license"), (-F.col("n.g.rank")).alias("score")).alias("_given"), F.col("n.above").alias("_from"))
    )
    own = F.col("_own").isNotNull()
    chosen = F.coalesce("_own", "_given")
    return marked.join(nearest, "_folder", "left").select(
        *columns, chosen["license"].alias("license"), chosen["score"].alias("score"), F.when(own, F.col(path)).otherwise(F.col("_from")).alias("license_from")
    )
