"""License notices in texts, found by conditional compression."""

from __future__ import annotations

import re
from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from flowscope.llm.common import text_slices

# Wording of common notices by SPDX identifier; pass your own to look for others.
TEMPLATES: list[tuple[str, str]] = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
                   "in compliance with the License. You may obtain a copy of the License at"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation, either version "
                         "3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published "
        "by the Free Software Foundation, {}version {} of the License{}.")
for _id, _name, _version in [
        ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
        ("LGPL-2.0", "Library General Public License", "2"), ("LGPL-2.1", "Lesser General Public License", "2.1"),
        ("LGPL-3.0", "Lesser General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3")]:
    if _id != "GPL-3.0":
        TEMPLATES.append((f"{_id}-or-later", _GNU.format(_name, "either ", _version, ", or (at your option) any later version")))
    TEMPLATES += [(f"{_id}-only", _GNU.format(_name, "", _version, "")),
                  (f"{_id}-only", _GNU.split(" as ")[0].format(f"{_name} version {_version}") +
                   " as published by the Free Software Foundation."),
                  *[(f"{_id}-only", f"under the GNU {_name}{v}") for v in (
                      f", version {_version}", f" v{_version}", *([f" v{_version}.0", f", version {_version}.0"] * (_version != "2.1")))]]
for _name, _versions in {"GPL": ["2", "3"], "LGPL": ["2.1", "3"], "AGPL": ["3"]}.items():
    TEMPLATES += [(f"{_name}-{_version if '.' in _version else _version + '.0'}-only", f"under {_the}{_name}{_gap}{_version}")
                  for _version in _versions for _the in ("", "the ") for _gap in ("v", " v", " version ", "-")]
for _id, _name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                   ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                   ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _version, _port in (("4.0", "International"), ("3.0", "Unported")):
        _old = _name.replace("NoDerivatives", "NoDerivs") if _version == "3.0" else _name
        TEMPLATES += [(f"CC-{_id}-{_version}", f"under a Creative Commons {_old} {_version} {_port} License"),
                      (f"CC-{_id}-{_version}", f"under the Creative Commons {_old} {_version} {_port} License"),
                      (f"CC-{_id}-{_version}", f"under a Creative Commons {_old} {_version} License"),
                      (f"CC-{_id}-{_version}", f"under the Creative Commons {_old} {_version} License"),
                      (f"CC-{_id}-{_version}", f"under CC {_id} {_version}"), (f"CC-{_id}-{_version}", f"under CC-{_id}-{_version}")]
TEMPLATES += [(_id, f"under the {_name}") for _id, _names in {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CDDL-1.0": ["Common Development and Distribution License, Version 1.0"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License, Version 1.0", "Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License 2.0"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}.items() for _name in _names]
TEMPLATES += [
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
                "this work."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software."),
]
# Words that tell licenses apart, like all words with a digit; "library" does so only in "Library General Public License".
TELLING = {"affero", "lesser", "noncommercial", "sharealike", "noderivatives", "noderivs"}
# The usual words of a notice.  They are rare elsewhere, so they are looked for first.
USUAL = r"licen[cs]ed?|unlicense|permission|permitted|redistribut\w*"
# Words that notices may have between "under the" and the name of the license; they are passed over.
PASSED = re.compile(r"(?i)\bunder\s+the\s+(terms\s+(?:and\s+conditions\s+)?of\s+the\s+)")
TAG = "SPDX-License-Identifier"
_NAME = r"\(*[A-Za-z0-9](?:[\w.:-]*\w)?\+?\)*"
TAGGED = re.compile(rf"(?i:{TAG}):[ \t]*({_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_NAME})*)")
# Licenses with the same opening differ in what stands between it and the disclaimer.
DISCLAIMER = r"(?i)\bsoftware\W+is\W+provided\b"
LATER = (r"(?i)\+|\W{0,9}\b(?:or|and)\W+(?:at\W+your\W+option\W+)?(?:any\W+)?(?:later|newer|higher)\b(?:\W+versions?\b)?")


def is_telling(word: str, following: str) -> bool:
    return bool(re.search(r"\d", word)) or word in TELLING or (word, following) == ("library", "general")


@dataclass
class Finding:
    license: str
    start: int
    end: int
    saved_bytes: int
    differences: int
    wording: str


class Scanner:
    """Compare the text around each cue with every template.

    ``tolerance`` is the share of a template's words that may be missing from
    a notice or stand between its words.  Words that tell licenses or their
    versions apart must all agree.  Cues are words of the templates, so many of
    each that a notice within the tolerance has at least one.
    """

    def __init__(self, templates: list[tuple[str, str]], tolerance: float = 0.1):
        self.tolerance = tolerance
        self.plain = zstandard.ZstdCompressor(level=3)
        self.templates = []
        for name, text in templates:
            # The dictionary must hold at least eight bytes.
            known = zstandard.ZstdCompressionDict(text.encode().ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words = self.words(text)
            self.templates.append((name, [w for w, _, _ in words], zstandard.ZstdCompressor(level=3, dict_data=known)))
        self.reach = max((len(words) for _, words, _ in self.templates), default=0)
        self.cues = sorted({cue for _, words, _ in self.templates for cue in self._cues(words)})
        self.parts = [cue.casefold() for cue in [TAG, *self.cues]]
        self.cue = re.compile(rf"(?i)(?<!\w)(?:{'|'.join(map(re.escape, [TAG, *self.cues]))})(?!\w)")

    def _cues(self, words: list[str]) -> list[str]:
        ranked = sorted(set(words), key=lambda w: (not re.fullmatch(USUAL, w), -len(w), w))
        return ranked[:int(self.tolerance * len(words)) + 1]

    @staticmethod
    def words(text: str, start: int = 0) -> list[tuple[str, int, int]]:
        passed = [m.span(1) for m in PASSED.finditer(text)]
        return [(m[0].lower(), m.start() + start, m.end() + start) for m in re.finditer(r"[\w.-]*\w", text)
                if not any(low <= m.start() < high for low, high in passed)]

    def scan(self, text: str | None) -> list[Finding]:
        """Every notice in ``text``, in order; notices do not overlap."""
        found: list[Finding] = []
        folded = (text or "").casefold()
        # Most texts have no cue at all, which plain searches find out much faster than the pattern.
        if not any(part in folded for part in self.parts):
            return found
        for cue in self.cue.finditer(text or ""):
            if found and cue.start() < found[-1].end:
                continue
            after = found[-1].end if found else 0
            best = self._tagged(text, cue) or self._match(text, cue, after)
            if best:
                found.append(best)
        return found

    @staticmethod
    def _tagged(text: str, cue: re.Match) -> Finding | None:
        """The license expression that an SPDX line names."""
        tag = TAGGED.match(text, cue.start())
        if not tag:
            return None
        name = tag[1]
        while name.count(")") > name.count("("):
            name = name[:name.rindex(")")]
        return Finding(name, tag.start(), tag.start(1) + len(name), 0, 0, "")

    @staticmethod
    def _settle(text: str, finding: Finding, words: list[str]) -> Finding:
        """Tell licenses apart that share the wording found, by what follows it."""
        later = re.compile(LATER).match(text, finding.end) if finding.license.endswith("-only") else None
        if later:
            finding.license, finding.end = finding.license.removesuffix("only") + "or-later", later.end()
        if words[:3] == ["redistribution", "and", "use"] and finding.license == "BSD-3-Clause":
            stop = re.compile(DISCLAIMER + r"|\bredistribution\W+and\W+use\b").search(text, finding.end)
            clauses = text[finding.end:stop.start() if stop else len(text)]
            if re.search(r"(?i)\badvertising\W+materials\b", clauses):
                finding.license = "BSD-4-Clause"
            elif stop and not re.search(r"(?i)\bendorse\W+or\W+promote\b", clauses):
                # Without any clause the notice is only quoted in part, and the usual license stays.
                for clause, name in (("binary", "BSD-2-Clause"), ("source", "BSD-1-Clause")):
                    if re.search(rf"(?i)\bredistributions\W+(?:of|in)\W+{clause}\b", clauses):
                        finding.license = name
                        break
        return finding

    def _match(self, text: str, cue: re.Match, after: int) -> Finding | None:
        # Take as many words on each side as the longest template has, reading outwards until they are complete.
        reach = 16 * max(1, self.reach)
        while True:
            low, high = max(after, cue.start() - reach), min(len(text), cue.end() + reach)
            block = self.words(text[low:high], low)
            at = next(i for i, (_, _, end) in enumerate(block) if end > cue.start())
            if (low == after or at > self.reach) and (high == len(text) or len(block) - at > self.reach + 1):
                break
            reach *= 2
        ranking = []
        for number, (name, words, compressor) in enumerate(self.templates):
            near = block[max(0, at - len(words)):at + len(words) + 1]
            if len(set(words).difference(w for w, _, _ in near)) > self.tolerance * len(words):
                continue
            data = text[near[0][1]:near[-1][2]].encode()
            saved = len(self.plain.compress(data)) - len(compressor.compress(data))
            ranking.append((-saved, number, near))
        for saved, number, near in sorted(ranking, key=lambda r: r[:2]):
            name, words, _ = self.templates[number]
            finding = self._confirm(text, name, words, near, -saved)
            if finding and finding.start < cue.end() and finding.end > cue.start():
                return self._settle(text, finding, words)
        return None

    def _confirm(self, text: str, name: str, words: list[str], near: list, saved: int) -> Finding | None:
        """The exact differences in wording between a template and the words ``near`` a cue, if few enough."""
        heard = [w for w, _, _ in near]
        runs = [r for r in SequenceMatcher(None, words, heard, autojunk=False).get_matching_blocks() if r.size]
        if not runs:
            return None
        first, last = runs[0].b, runs[-1].b + runs[-1].size
        missing = set(range(len(words))) - {i for r in runs for i in range(r.a, r.a + r.size)}
        added = set(range(first, last)) - {i for r in runs for i in range(r.b, r.b + r.size)}
        changes = [f"-{words[i]}" for i in sorted(missing)] + [f"+{heard[i]}" for i in sorted(added)]
        telling = any(is_telling(side[i], "".join(side[i + 1:i + 2])) for side, at in ((words, missing), (heard, added)) for i in at)
        if len(changes) > self.tolerance * len(words) or telling:
            return None
        return Finding(name, near[first][1], near[last - 1][2], saved, len(changes), " ".join(changes))


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                  tolerance: float = 0.1) -> DataFrame:
    """Find license notices in all whole texts: one row per notice.

    The words around each cue are compressed with every template as a raw
    dictionary, and the templates are ranked by how many bytes that saves.
    The best-ranked template whose wording differs little enough wins.  Lines
    with an SPDX identifier name their license themselves; they are reported
    whatever the templates, with no bytes saved.  A BSD notice that breaks off
    before its disclaimer counts as BSD-3-Clause.
    Returns ``doc_id``, ``license``, ``start`` and ``length`` in characters,
    ``saved_bytes``, ``differences`` and ``wording`` (missing words with a
    minus, added ones with a plus).  Null and empty texts have no notice, and
    repeated rows are each reported.
    """
    used = TEMPLATES if templates is None else templates

    def scan(batches):
        scanner = Scanner(used, tolerance)
        for batch in text_slices(batches):
            ids = batch.column("doc_id")
            rows = [(i, f) for i, text in enumerate(batch.column("text").to_pylist()) for f in scanner.scan(text)]
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array([i for i, _ in rows], pa.int64())), pa.array([f.license for _, f in rows], pa.string()),
                 pa.array([f.start for _, f in rows], pa.int64()), pa.array([f.end - f.start for _, f in rows], pa.int64()),
                 pa.array([f.saved_bytes for _, f in rows], pa.int64()),
                 pa.array([f.differences for _, f in rows], pa.int32()), pa.array([f.wording for _, f in rows], pa.string())],
                ["doc_id", "license", "start", "length", "saved_bytes", "differences", "wording"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").where("text is not null").mapInArrow(
        scan, f"doc_id {kind}, license string, start long, length long, saved_bytes long, differences int, wording string")
