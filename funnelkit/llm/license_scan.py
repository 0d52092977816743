"""Find license notices by conditional compression against known wordings.

A block of text that needs far fewer bytes once a template is given as a raw zstandard dictionary
repeats that template's wording. Templates are ranked by the bytes they save; the first one whose exact differences in
words confirm it marks a notice. The notice alone is then ranked in the same way, since near wordings such as those of the
GNU licenses differ by a word, and the block without it is ranked again until nothing is confirmed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Public notices, by SPDX identifier where there is one.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "LGPL-3.0",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("proprietary", "All rights reserved."),
]
# Comment marks may stand between the words of a wrapped notice.
CUE = r"(?i)licen[cs]e|rights\W+reserved|permission\W+(is|to)\b|redistribution|public\W+domain"
BLANK_LINE = re.compile(r"\n[^\S\n]*\n")
AROUND = 500  # characters looked at on either side of a cue, within its paragraph
MAX_DIFFERENT = 0.1  # share of a template's words that may be missing or added

NOTICES = "array<struct<license:string, start:int, end:int, reduction:double, differences:array<string>>>"


def _words(text: str) -> list[tuple[str, int, int]]:
    return [(m[0].lower(), *m.span()) for m in re.finditer(r"\w+", text)]


class LicenseScanner:
    """Compressors for every template, made once per task."""

    def __init__(self, templates: list[tuple[str, str]]):
        # Long blocks are ranked in tiles, whose overlap holds any notice, also one with comment marks.
        self.overlap = 2 * max(len(text) for _, text in templates)
        self.tile = 3 * self.overlap
        self.plain = zstandard.ZstdCompressor(level=9, write_content_size=False)
        self.templates = [
            (name, [w for w, _, _ in _words(text)], zstandard.ZstdCompressor(level=9, write_content_size=False, dict_data=self._raw(text)))
            for name, text in templates
        ]

    @staticmethod
    def _raw(text: str) -> zstandard.ZstdCompressionDict:
        return zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)

    def blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Stretches of text around the cues; those that meet are one."""
        begin = end = -1
        for cue in re.finditer(CUE, text):
            a, b = max(0, cue.start() - AROUND), min(len(text), cue.end() + AROUND)
            for blank in BLANK_LINE.finditer(text, a, cue.start()):
                a = blank.end()
            blank = BLANK_LINE.search(text, cue.end(), b)
            b = blank.start() if blank else b
            if a <= end:
                end = max(end, b)
                continue
            if end >= 0:
                yield begin, end
            begin, end = a, b
        if end >= 0:
            yield begin, end

    def placements(self, template: list[str], block: list[tuple[str, int, int]]) -> Iterator[tuple[list[str], int, int]]:
        """Every place where the template fits: words missing (-) and added (+), and the span."""
        found = [w for w, _, _ in block]
        allowed = int(MAX_DIFFERENT * len(template))
        if (Counter(template) - Counter(found)).total() > allowed:
            return
        # So many differences leave one stretch of at least this length whole.
        least = -(-(len(template) - allowed) // (allowed + 1))
        whole = SequenceMatcher(None, template, found, autojunk=False)
        slack = len(template) // 4 + 1
        open_parts = [(0, len(found))]
        while open_parts:
            begin, end = open_parts.pop()
            if end - begin < len(template) - allowed:
                continue
            core = whole.find_longest_match(0, len(template), begin, end)
            if core.size < least:
                continue
            low = max(begin, core.b - core.a - slack)
            near = found[low : min(end, core.b - core.a + len(template) + slack)]
            fit = [m for m in SequenceMatcher(None, template, near, autojunk=False).get_matching_blocks() if m.size]
            kept = {i for m in fit for i in range(m.a, m.a + m.size)}
            matched = {i for m in fit for i in range(m.b, m.b + m.size)}
            a, b = fit[0].b, fit[-1].b + fit[-1].size
            changes = [f"-{w}" for i, w in enumerate(template) if i not in kept] + [f"+{near[i]}" for i in range(a, b) if i not in matched]
            if len(changes) <= allowed:
                a, b = low + a, low + b
                yield changes, block[a][1], block[b - 1][2]
            else:
                a, b = core.b, core.b + core.size
            open_parts += [(begin, a), (b, end)]

    def ranked(self, block: str) -> list[tuple[float, str, list[str]]]:
        """Templates with the share of bytes that they save on the block, most first.

        None is left out: in very repetitive text even a notice that is there saves next to nothing.
        """
        raw = block.lower().encode(errors="replace")
        alone = len(self.plain.compress(raw))
        saved = [(1 - len(compressor.compress(raw)) / alone, name, template) for name, template, compressor in self.templates]
        return sorted(saved, key=lambda r: -r[0])

    def first_confirmed(self, block: str) -> tuple[str, int, int, float, list[str]] | None:
        """The highest ranked template that stands in the block: license, span, reduction and differences."""
        words = _words(block)
        for reduction, name, template in self.ranked(block):
            fits = list(self.placements(template, words))
            if fits:
                changes, a, b = min(fits, key=lambda f: (len(f[0]), f[1]))
                return name, a, b, reduction, changes
        return None

    def scan(self, text: str | None) -> list[dict]:
        """The notices of one text, each with its license, span, size reduction and differences in words."""
        text = text or ""
        notices = []
        for begin, end in self.blocks(text):
            done = begin  # notices that start before this place are found
            for start in range(begin, max(begin + 1, end - self.overlap), self.tile - self.overlap):
                stop = min(end, start + self.tile)
                # Notices that start in the overlap are left to the next tile, which holds them whole.
                last = stop if stop == end else stop - self.overlap
                parts = [(max(start, done), stop)]
                while parts:
                    a, b = parts.pop()
                    found = self.first_confirmed(text[a:b]) if a < last else None
                    if not found:
                        continue
                    name, x, y, reduction, changes = found
                    x, y = a + x, a + y
                    # Without the text around it, the wording that fits best saves most.
                    alone = self.first_confirmed(text[x:y])
                    if alone:
                        name, from_x, to_x, reduction, changes = alone
                        x, y = x + from_x, x + to_x
                    if x < last:
                        notices.append({"license": name, "start": x, "end": y, "reduction": reduction, "differences": changes})
                        done = max(done, y)
                        parts.append((y, b))
                    parts.append((a, x))
        return sorted(notices, key=lambda n: n["start"])


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """docs with `notices`, every license notice found in the whole text (none: an empty array).

    A notice has the license's name, its character span, the share of bytes that its template saves,
    and the words that differ from the template. Null and empty texts have no notices. Rows stay as
    they are; a column named notices is replaced. Texts without a cue word do not leave the JVM.
    """
    columns = [c for c in docs.columns if c != "notices"]
    docs = docs.select(*columns)
    cued = docs.where(F.col("text").rlike(CUE))
    rest = docs.where(~F.coalesce(F.col("text").rlike(CUE), F.lit(False))).withColumn("notices", F.expr(f"cast(array() as {NOTICES})"))
    schema = rest.schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = LicenseScanner(templates)
        for batch in batches:
            yield batch.assign(notices=[scanner.scan(t) for t in batch["text"]])

    return cued.mapInPandas(run, schema).unionAll(rest)
