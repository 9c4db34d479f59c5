"""Finding licence texts in documents: winnowed fingerprints, then banded alignment.

Templates are cut into runs of words; of every window of run hashes the smallest
is kept, in an index from hash to template and position.  Runs
of a document that hit the index name a template and a diagonal.  Hits that
rise in both texts are chained, however much is inserted or missing between them.  Along each chain, the words of document and template are aligned within a
band, which gives the share of the template that is matched and where it stands.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache
from importlib.resources import files

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.llm.tables import corpus_table

GNU_HEADER = (
    "{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public License as published by "
    "the Free Software Foundation, either version {2} of the License, or (at your option) any later version. {0} is distributed in the hope "
    "that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
    "PURPOSE. See the GNU {1}General Public License for more details.")
#: Notices by which works state their licence, the headers of their files, and the openings of texts that are often quoted alone.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "Apache-2.0-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
                         "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
                         "law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES "
                         "OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
                         "limitations under the License.",
    "GPL-2.0-header": GNU_HEADER.format("This program", "", "2"),
    "GPL-3.0-header": GNU_HEADER.format("This program", "", "3"),
    "LGPL-2.1-header": GNU_HEADER.format("This library", "Lesser ", "2.1"),
    "LGPL-3.0-header": GNU_HEADER.format("This program", "Lesser ", "3"),
    "AGPL-3.0-header": GNU_HEADER.format("This program", "Affero ", "3"),
    "MPL-2.0-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
                      "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "MIT-opening": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                   "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
                   "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "BSD-opening": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                   "following conditions are met",
}
#: The whole terms of each licence, without the advice on how to apply them.
TEXTS = {f"{f.name.removesuffix('.txt')}-text": f.read_text("utf-8") for f in files("aidlens.llm").joinpath("licenses").iterdir() if f.name.endswith(".txt")}
TEMPLATES = NOTICES | TEXTS
RUN_WORDS = 3
WINDOW = 2
BAND = 4
LEAST_COVERAGE = 0.8
#: A chain that goes on within so many words loses one hit by the change; from further away it loses ``FAR_COST``,
#: so that only parts with more hits than chance gives are joined over any distance.
REACH = 200
FAR_COST = 5
WORD = re.compile(r"\w+")
SPAN = "array<struct<license:string,coverage:double,start:int,end:int>>"


def fingerprints(words: list[str]) -> list[tuple[int, int]]:
    """(hash, position) of the smallest run hash in every window, the last one among equals."""
    runs = [zlib.crc32(" ".join(words[i : i + RUN_WORDS]).encode("utf-8", "replace")) for i in range(len(words) - RUN_WORDS + 1)]
    kept = {max(range(at, min(at + WINDOW, len(runs))), key=lambda i: (-runs[i], i)) for at in range(max(1, len(runs) - WINDOW + 1)) if runs}
    return [(runs[i], i) for i in sorted(kept)]


def chains(hits: list[tuple[int, int]], least: int) -> list[list[tuple[int, int]]]:
    """Hits (place in text, place in template) joined in rising order, best chains first.

    A chain scores its hits less what its changes of diagonal cost.  The best earlier hit at any distance comes
    from a tree of running maxima over the places in the template.
    """
    hits, score, back, latest = sorted(hits, key=lambda h: (h[0], -h[1])), [], [], {}
    size = 1 + max(at for _, at in hits)
    best_before = [(0, -1)] * (size + 1)
    for k, (i, at) in enumerate(hits):
        best, via, apart = 1, latest.get(i - at, -1), REACH + 1
        if via >= 0:
            apart = i - hits[via][0]
        if apart <= REACH:
            best = score[via] + 1
        else:
            via = -1
        if apart > 2 * BAND:
            for j in range(k - 1, -1, -1):
                if i - hits[j][0] > REACH:
                    break
                if score[j] > best and i > hits[j][0] and 0 < at - hits[j][1] <= REACH:
                    best, via = score[j], j
            place = at
            while place:
                far, j = best_before[place]
                if far + 1 - FAR_COST > best:
                    best, via = far + 1 - FAR_COST, j
                place &= place - 1
        score.append(best)
        back.append(via)
        latest[i - at] = k
        place = at + 1
        while place <= size:
            best_before[place] = max(best_before[place], (best, k))
            place += place & -place
    used, found = set(), []
    for k in sorted(range(len(hits)), key=lambda k: -score[k]):
        chain = []
        while k >= 0 and k not in used:
            used.add(k)
            chain.append(hits[k])
            k = back[k]
        if len(chain) >= least:
            found.append(chain[::-1])
    return found


def align(text: list[str], template: list[str], chain: list[tuple[int, int]]) -> tuple[int, int, int]:
    """Longest common subsequence within ``BAND`` of the chain's diagonals: matched words, first and last of them in the text."""
    result, ends, firsts = (0, -1, -1), [], []
    (i, at), (last_i, last_at), following = chain[0], chain[-1], 0
    for i in range(max(0, i - at - BAND), min(len(text), last_i - last_at + len(template) + BAND)):
        while following < len(chain) and chain[following][0] <= i:
            following += 1
        near = {i - x + y for x, y in chain[max(0, following - 1) : following + 1]}
        places = {j for middle in near for j in range(max(0, middle - BAND), min(len(template), middle + BAND + 1)) if template[j] == text[i]}
        for j in sorted(places, reverse=True):
            n = bisect_left(ends, j)
            first = firsts[n - 1] if n else i
            if n == len(ends):
                ends.append(j)
                firsts.append(first)
                result = (n + 1, first, i)
            elif j < ends[n]:
                ends[n], firsts[n] = j, first
    return result


@lru_cache(maxsize=4)
def indexed(templates: tuple[tuple[str, str], ...]) -> tuple[dict, dict, dict, set]:
    """Words of each template, hits that a chain needs, the index of fingerprints, and the words that can begin a hit."""
    words = {name: WORD.findall(t.lower()) for name, t in templates}
    index, least, openings = defaultdict(list), {}, set()
    for name, template in words.items():
        kept = fingerprints(template)
        least[name] = max(1, len(kept) // 20)
        for value, at in kept:
            index[value].append((name, at))
            openings.add(template[at])
    return words, least, dict(index), openings


def license_spans(text: Column, templates: Mapping[str, str] = TEMPLATES, least: float = LEAST_COVERAGE) -> Column:
    """Licence texts in a document: name, matched share of the template, start and end in characters. Null counts as empty."""
    known = tuple(templates.items())

    def scan(text: str) -> list[tuple[str, float, int, int]]:
        words, needed, index, openings = indexed(known)
        found = list(WORD.finditer(text))
        own = [m[0].lower() for m in found]
        hits = defaultdict(list)
        for i, w in enumerate(own):
            if w in openings and i + RUN_WORDS <= len(own):
                for name, at in index.get(zlib.crc32(" ".join(own[i : i + RUN_WORDS]).encode("utf-8", "replace")), ()):
                    hits[name].append((i, at))
        spans = []
        for name, places in hits.items():
            for chain in chains(places, needed[name]) if len(places) >= needed[name] else ():
                matched, first, last = align(own, words[name], chain)
                if matched >= least * len(words[name]):
                    spans.append((matched, matched / len(words[name]), name, first, last, [i for i, _ in chain]))
        # Of texts inside each other, such as a licence and its opening, the one with most words matched counts.
        # What merely stands in a gap of another text, where that has no hits, counts as well.
        kept: list[tuple] = []
        for span in sorted(spans, key=lambda s: (-s[0], -s[1], s[2:5])):
            _, _, _, first, last, _ = span
            if not any(k[3] <= first and last <= k[4] and bisect_left(k[5], first - RUN_WORDS + 1) < bisect_right(k[5], last) for k in kept):
                kept.append(span)
        return sorted(((name, share, found[first].start(), found[last].end()) for _, share, name, first, last, _ in kept), key=lambda s: s[2:])

    def scan_all(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("license", "coverage", "start", "end"), s)) for s in scan(t or "")] for t in texts])

    scan_all.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(scan_all, SPAN)(text)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each licence text in a document: its name, matched share and place."""
    docs = corpus_table(spark, folder, "documents")
    return docs.select("doc_id", F.explode(license_spans(F.col("text"))).alias("s")).select("doc_id", "s.*")
