"""Find license notices in documents by conditional compression.

Blocks of words around license terms are compressed once plainly and once with each template as a
raw zstandard dictionary. The templates that save most bytes are tried first, and one is confirmed
only by comparing its exact wording with the block. Short notices and SPDX lines, too short to compress, are found by
the names of their licenses and have no saved bytes.
"""

from __future__ import annotations

from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
# Notices by SPDX identifier, as projects and works usually print them.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
        "option) any later version.",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        BSD_NAMES,
        f"{BSD_CONDITIONS} 3. {BSD_NAMES}",
    ],
    "BSD-2-Clause": [BSD_CONDITIONS],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means.",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
}
# How short notices name a license. A space stands for any characters between words, V for "version" or "v".
GPL = r"(?:(?:gnu )?{0}gpl|gnu {1}general public license(?: {0}gpl)?) ?V{2}(?: or(?: any)? later(?: version)?)?"
CC = r"(?:cc|creative commons) (?:by|attribution){} ?V4\.0(?: international)?(?: license)?"
SHORT_NAMES = {
    "MIT": r"(?:mit|expat)(?: license)?",
    "Apache-2.0": r"apache(?: software)?(?: license)? ?V2(?:\.0)?(?: license)?",
    "GPL-3.0": GPL.format("", "", r"3(?:\.0)?"),
    "GPL-2.0": GPL.format("", "", r"2(?:\.0)?"),
    "LGPL-3.0": GPL.format("l", "lesser ", r"3(?:\.0)?"),
    "LGPL-2.1": GPL.format("l", "lesser ", r"2\.1"),
    "AGPL-3.0": GPL.format("a", "affero ", r"3(?:\.0)?"),
    "BSD-3-Clause": r"(?:(?:3|three) clause|new|modified|revised) bsd(?: license)?|bsd (?:3|three) clause(?: license)?",
    "BSD-2-Clause": r"(?:(?:2|two) clause|simplified) bsd(?: license)?|bsd (?:2|two) clause(?: license)?",
    "ISC": r"isc(?: license)?",
    "MPL-2.0": r"(?:mozilla public license|mpl) ?V2(?:\.0)?",
    "Unlicense": r"unlicense",
    "CC-BY-4.0": CC.format(""),
    "CC-BY-SA-4.0": CC.format(" (?:sa|share ?alike)"),
    "CC-BY-NC-4.0": CC.format(" (?:nc|non ?commercial)"),
    "CC-BY-ND-4.0": CC.format(" (?:nd|no ?derivatives)"),
    "EPL-2.0": r"(?:eclipse public license|epl) ?V2(?:\.0)?",
    "BSL-1.0": r"boost software license(?: ?V1\.0)?",
    "GPL": r"(?:(?:gnu )?gpl|gnu general public license)(?! ?V\d)",
    "CC0-1.0": r"(?:cc0|creative commons zero)(?: ?V1\.0)?(?: universal)?",
}
# Licenses that SPDX lines may name besides those above, without their endings "-only" and "-or-later".
SPDX_NAMES = frozenset(
    "0BSD AFL-3.0 AGPL-1.0 AGPL-3.0 Apache-1.0 Apache-1.1 Apache-2.0 Artistic-1.0 Artistic-2.0 BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause "
    "BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear BSD-4-Clause BSL-1.0 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-4.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-4.0 "
    "CC-BY-ND-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1 CECILL-2.1 CPL-1.0 ECL-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 "
    "GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 ISC LGPL-2.0 LGPL-2.1 LGPL-3.0 LPPL-1.3c MIT MIT-0 MPL-1.0 MPL-1.1 MPL-2.0 MS-PL MS-RL "
    "MulanPSL-2.0 NCSA ODbL-1.0 OFL-1.1 OpenSSL OSL-3.0 PostgreSQL PSF-2.0 Python-2.0 Unicode-3.0 Unlicense UPL-1.0 Vim W3C WTFPL X11 Zlib ZPL-2.1".split()
)
TERMS = r"(?i)licen[sc]e|copyright|permission|redistribut|endorse or promote|creative commons"
WORD = regex.compile(r"[\p{L}\p{N}]+(?:[-.][\p{L}\p{N}]+)*")
# Words that tell licenses apart: a notice that lacks one of its own or has one more is another license's.
NAMES = frozenset("mit apache gnu lesser affero bsd isc mozilla cc by by-sa by-nc by-nd cc0 attribution "
                  "attribution-sharealike attribution-noncommercial attribution-noderivatives".split())


VERSION = regex.compile(r"v?\d(?:\.\d+)*(?:-\p{L}+)?")


# What denies the words after it in the same sentence, with one more word between at most.
DENIAL = regex.compile(r"(?:\b(?:not|never|neither|nor|no longer)|n['’]t)\b[^.!?;:\p{L}]+(?:\p{L}+[^.!?;:\p{L}]+)?$", regex.I)
DENYING = frozenset(["not", "never", "no", "nor"])


def is_denied(text: str, start: int) -> bool:
    return bool(DENIAL.search(text[max(0, start - 60) : start]))


def short_notice() -> regex.Pattern:
    """Pattern of short notices; the group that matched, counted from 1, is the license's place in SHORT_NAMES."""
    names = "|".join(f"({name})" for name in SHORT_NAMES.values())
    lead = r"(?:\p{L}+ed |available )?under (?:(?:the|an?) )?(?:(?:terms|conditions) of (?:the )?)?|\blicense:\s*(?:the )?"
    # A line with nothing but the name of a license, such as a heading, is a notice too.
    heading = "|".join(f"({name})" for name in SHORT_NAMES.values())
    pattern = rf"(?:\b(?:{lead})(?:{names})|^[#*=\t]*(?:the )?(?=[^\n]*license)(?:{heading})(?=[#*=:.\t\r]*$))(?![\p{{L}}\p{{N}}]|[-.][\p{{L}}\p{{N}}])"
    pattern = pattern.replace("license", "licen[sc]e").replace("V", r"(?:(?:version|v)[\s.]{0,3})?")
    return regex.compile(pattern.replace(" ?", r"[^\p{L}\p{N}]{0,8}").replace(" ", r"[^\p{L}\p{N}]{1,8}"), regex.I | regex.M)


SHORT_NOTICE = short_notice()
SPDX_ID = r"[ \t(]*([\w.+-]+)(?:[ \t]+WITH[ \t]+[\w.+-]+)?[ \t)]*"
SPDX_LINE = regex.compile(rf"SPDX-License-Identifier:{SPDX_ID}(?:\b(?:AND|OR)\b{SPDX_ID})*")


def named_licenses(text: str) -> list[tuple[str, int, int]]:
    """Licenses that SPDX lines and short notices name, each with its character range."""
    named = []
    for line in SPDX_LINE.finditer(text):
        for start, end in line.spans(1) + line.spans(2):
            name = regex.sub(r"(?:-only|-or-later|\+)$", "", text[start:end])
            if name in SPDX_NAMES:
                named.append((name, start, end))
    names = list(SHORT_NAMES)
    found = [(names[(m.lastindex - 1) % len(names)], *m.span()) for m in SHORT_NOTICE.finditer(text)]
    return named + [notice for notice in found if not is_denied(text, notice[1])]


@dataclass(frozen=True)
class Template:
    license: str
    words: tuple[str, ...]
    dictionary: zstandard.ZstdCompressor


def wording(text: str) -> list[str]:
    return [m.group().lower() for m in WORD.finditer(text)]


def compile_templates(templates: dict[str, list[str]]) -> list[Template]:
    made = []
    for name, notices in templates.items():
        for notice in notices:
            raw = zstandard.ZstdCompressionDict(notice.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            made.append(Template(name, tuple(wording(notice)), zstandard.ZstdCompressor(level=3, dict_data=raw)))
    return made


def blocks(text: str, terms: regex.Pattern, margin: int) -> list[tuple[int, int]]:
    """Character ranges around the terms, ``margin`` characters to either side, joined where they meet.

    Ranges longer than twice the longest template are cut, with an overlap that holds any template.
    """
    joined: list[list[int]] = []
    for match in terms.finditer(text):
        start, end = max(0, match.start() - margin), min(len(text), match.end() + margin)
        if joined and start <= joined[-1][1]:
            joined[-1][1] = end
        else:
            joined.append([start, end])
    return [(at, min(at + 4 * margin, end)) for start, end in joined for at in range(start, max(start + 1, end - 2 * margin), 2 * margin)]


def tells_apart(word: str, template: tuple[str, ...]) -> bool:
    """Whether a word that the template lacks names another license, or another version where the template has one."""
    return word not in template and (word in NAMES or bool(VERSION.fullmatch(word)) and any(VERSION.fullmatch(w) for w in template))


def differences(template: tuple[str, ...], words: list[str], taken: set[int], most: float) -> tuple[int, int, int] | None:
    """First and last word of a place in the block with the template's wording, and the number of words that differ there.

    At most ``most`` words may differ. Places are tried from the longest match on.
    """
    passed = set(taken)
    # So few differences leave a match of this length at least.
    least = (len(template) - most) / (2 * int(most) + 1)
    while True:
        free = [w if i not in passed else "\0" for i, w in enumerate(words)]
        matcher = SequenceMatcher(None, template, free, autojunk=False)
        longest = matcher.find_longest_match()
        if not longest.size or longest.size < least:
            return None
        # Only words so near to the longest match that they can belong to the same copy are compared.
        start = max(0, longest.b - longest.a - len(template) // 5)
        end = longest.b - longest.a + len(template) + len(template) // 5
        place = place_in(template, free[start:end])
        if place and place[2] <= most:
            return start + place[0], start + place[1], place[2]
        passed.update(range(longest.b, longest.b + longest.size))


def place_in(template: tuple[str, ...], free: list[str]) -> tuple[int, int, int] | None:
    """Place of the template among a few words, unless a word there tells of another license."""
    matched = [m for m in SequenceMatcher(None, template, free, autojunk=False).get_matching_blocks() if m.size]
    if not matched:
        return None
    anchor = max(matched, key=lambda m: m.size)
    # Matches so far from the longest one that they can't belong to the same copy don't count.
    near = [m for m in matched if abs((m.b - m.a) - (anchor.b - anchor.a)) <= len(template) // 5]
    found = {template[m.a + k] for m in near for k in range(m.size)}
    if any(w not in found for w in template if w in NAMES or any(c.isdigit() for c in w)):
        return None
    first, last = near[0].b, near[-1].b + near[-1].size
    if any(tells_apart(w, template) for w in free[first:last]):
        return None
    copied = {m.b + k for m in near for k in range(m.size)}
    if any(free[i] in DENYING for i in range(first, last) if i not in copied):
        return None
    same = sum(m.size for m in near)
    return first, last, max(len(template), last - first) - same


def scan_text(text: str, templates: list[Template], terms: regex.Pattern, most_different: float) -> list[dict]:
    """Confirmed notices of one text, in the order in which they stand."""
    longest = max(sum(map(len, t.words)) + len(t.words) for t in templates)
    plain, found = zstandard.ZstdCompressor(level=3), {}
    for start, end in blocks(text, terms, longest):
        matches = list(WORD.finditer(text, start, end))
        words = [m.group().lower() for m in matches]
        block = text[start:end].lower().encode()
        size = len(plain.compress(block))
        ranked = sorted(((size - len(t.dictionary.compress(block)), k) for k, t in enumerate(templates)), key=lambda x: (-x[0], x[1]))
        taken: set[int] = set()
        for saved, k in ranked:
            template = templates[k]
            if saved <= 0:
                break
            while place := differences(template.words, words, taken, most_different * len(template.words)):
                first, last, different = place
                taken.update(range(first, last))
                span = matches[first].start(), matches[last - 1].end()
                if is_denied(text, span[0]):
                    continue
                found.setdefault(span, {"license": template.license, "start": span[0], "end": span[1], "saved_bytes": saved, "different_words": different})
    spans = list(found)
    for name, start, end in named_licenses(text):
        if all(end <= a or start >= b for a, b in spans):
            found[start, end] = {"license": name, "start": start, "end": end, "saved_bytes": 0, "different_words": 0}
    kept: list[dict] = []
    for match in sorted(found.values(), key=lambda m: (m["start"], -m["end"])):
        if not kept or match["start"] >= kept[-1]["end"]:
            kept.append(match)
    return kept


NOTICE = pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("saved_bytes", pa.int64()), ("different_words", pa.int64())])


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, most_different: float = 0.1) -> DataFrame:
    """``doc_id``, ``licenses`` (sorted, distinct) and ``notices`` for every document.

    A notice tells its license, its character range in the text, the bytes that its template saved
    and how many words differ from the template, at most ``most_different`` of it. Texts without a
    license term, empty and null texts have empty lists; they never leave the JVM. No shuffle.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        compiled, terms = compile_templates(templates), regex.compile(TERMS)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                notices = [scan_text(t, compiled, terms, most_different) if t else [] for t in part.column(1).to_pylist()]
                licenses = [sorted({n["license"] for n in found}) for found in notices]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(licenses, pa.list_(pa.string())), pa.array(notices, pa.list_(NOTICE))],
                    ["doc_id", "licenses", "notices"],
                )

    notice = "struct<license: string, start: bigint, end: bigint, saved_bytes: bigint, different_words: bigint>"
    candidates = docs.select("doc_id", F.when(F.col("text").rlike(TERMS), F.col("text")).alias("text"))
    return candidates.mapInArrow(run, f"doc_id {id_type}, licenses array<string>, notices array<{notice}>")
