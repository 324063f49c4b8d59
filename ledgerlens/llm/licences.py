"""Recognise licences by their sentences.

A text is cut into words; wherever a sentence, clause or line begins, the words
that follow are compared with a table of known licence sentences.  Comment signs,
line breaks, quotes and letter case don't matter, nor does whose name stands
where a sentence has its owner.  The identifiers found, in
text order, are then matched against ordered rules: a rule names the sentences
that must follow each other for a licence to apply.  A more specific rule
stands earlier and takes its sentences away from later ones.  A licence's full text
counts once, by its title, and takes the notice at its end with it.

A null or empty text has no licence.  Every document gives one row.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Names under which licences are cited in a notice, by licence identifier.
NAMES = {
    "MIT": ["MIT License", "MIT licence", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL version 3", "GPLv3", "GPL 3.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL version 2", "GPLv2", "GPL 2.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3", "LGPL 3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3", "AGPL 3.0"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "BSD-3-Clause"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "ISC": ["ISC License", "ISC"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}
# Openings of a notice; a name follows.
OPENINGS = ["Licensed under", "Released under", "Distributed under", "Published under", "Available under",
            "This work is licensed under", "This software is licensed under", "This project is licensed under",
            "This program is licensed under", "This file is licensed under", "This software is released under",
            "This project is released under", "This code is released under", "SPDX-License-Identifier:", "License:"]

# Sentences of the licences' own texts; <owner> stands for any name.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-warranty": "The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement",
    "bsd-conditions": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of <owner> nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "apache-notice": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-compliance": "you may not use this file except in compliance with the License",
    "gpl-redistribute-3": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-redistribute-2": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
}
# File headers of the other GNU licences: the name in the header, its version, and the licence.
GNU_HEADERS = [("Lesser", "3", "LGPL-3.0-or-later"), ("Lesser", "2.1", "LGPL-2.1-or-later"), ("Library", "2", "LGPL-2.0-or-later"),
               ("Affero", "3", "AGPL-3.0-or-later")]
SENTENCES |= {f"redistribute {licence} {thing}": f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} General Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version"
              for name, version, licence in GNU_HEADERS for thing in ("program", "library", "software", "file")}
# Titles of the licences' full texts, and the notice that the text itself recommends at its end.
TITLES = {
    "GPL-3.0": ("GNU General Public License Version 3, 29 June 2007", ("gpl-redistribute-3",)),
    "GPL-2.0": ("GNU General Public License Version 2, June 1991", ("gpl-redistribute-2",)),
    "LGPL-3.0": ("GNU Lesser General Public License Version 3, 29 June 2007", ()),
    "LGPL-2.1": ("GNU Lesser General Public License Version 2.1, February 1999", ("redistribute LGPL-2.1-or-later",)),
    "AGPL-3.0": ("GNU Affero General Public License Version 3, 19 November 2007", ("redistribute AGPL-3.0-or-later",)),
    "Apache-2.0": ("Apache License Version 2.0, January 2004", ("apache-notice", "apache-compliance")),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International Public License", ()),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International Public License", ()),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International Public License", ()),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0 International Public License", ()),
}
SENTENCES |= {f"title {licence}": title for licence, (title, _) in TITLES.items()}
SENTENCES |= {f"notice {licence} {i}.{j}.{k}": f"{opening} {the}{name}"
              for licence, names in NAMES.items() for i, name in enumerate(names)
              for j, opening in enumerate(OPENINGS) for k, the in enumerate(("", "the "))}

# Sentences in the order in which they must follow each other, and the licence they make.
RULES = [
    *(((f"title {licence}", *notice), licence) for licence, (_, notice) in TITLES.items() if notice),
    *(((f"title {licence}",), licence) for licence in TITLES),
    (("mit-grant", "mit-notice", "mit-warranty"), "MIT"),
    (("mit-grant", "mit-notice"), "MIT"),
    (("bsd-conditions", "bsd-source", "bsd-binary", "bsd-names"), "BSD-3-Clause"),
    (("bsd-conditions", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("isc-grant",), "ISC"),
    (("apache-notice", "apache-compliance"), "Apache-2.0"),
    (("apache-notice",), "Apache-2.0"),
    (("gpl-redistribute-3",), "GPL-3.0-or-later"),
    (("gpl-redistribute-2",), "GPL-2.0-or-later"),
    *(((f"redistribute {licence}",), licence) for _, _, licence in GNU_HEADERS),
    (("mpl-terms",), "MPL-2.0"),
    (("unlicense",), "Unlicense"),
    *(((f"notice {licence}",), licence) for licence in NAMES),
]

# Every known sentence has one of these, so a text without them needs no closer look.
STEMS = ("licens", "licenc", "permission", "redistribut", "warrant", "public domain", "available under", "released under",
         "distributed under", "published under")
_WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
_BREAK = re.compile(r"[\n.,!?;:|]")


def _words(text: str) -> tuple[str, ...]:
    return tuple(_WORD.findall(text.lower()))


# By their first two words: the sentences, each in the parts before and after an owner's name.
_KNOWN: dict[tuple[str, ...], list[tuple[list[tuple[str, ...]], str]]] = defaultdict(list)
for _name, _text in SENTENCES.items():
    _KNOWN[_words(_text)[:2]].append(([_words(part) for part in _text.split("<owner>")], " ".join(_name.split()[:2])))
for _group in _KNOWN.values():
    _group.sort(key=lambda s: -sum(map(len, s[0])))


class _Text:
    """The words of a text, and where given runs of words occur in it."""

    def __init__(self, words: list[str]):
        self.words = words
        self.known: dict[tuple[str, ...], list[int]] = {}

    def places(self, part: tuple[str, ...]) -> list[int]:
        if part not in self.known:
            self.known[part] = [i for i, w in enumerate(self.words) if w == part[0] and tuple(self.words[i : i + len(part)]) == part]
        return self.known[part]

    def end_of(self, parts: list[tuple[str, ...]], start: int) -> int | None:
        """The place behind the last word of a known sentence that begins at ``start``, if it does.

        An owner's name may have any length, but the sentence must not begin anew in it.
        """
        end = start + len(parts[0])
        if tuple(self.words[start:end]) != parts[0]:
            return None
        for part in parts[1:]:
            places, again = self.places(part), self.places(parts[0])
            at, later = bisect_right(places, end), bisect_right(again, start)
            if at == len(places) or (later < len(again) and again[later] < places[at]):
                return None
            end = places[at] + len(part)
        return end


def find_sentences(text: str | None) -> list[tuple[str, int, int]]:
    """Known sentences with their positions, in text order; of several that start together the longest counts."""
    low = (text or "").lower()
    if len(low) != len(text or ""):  # a few letters change length in lower case; positions must stay true
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    if not any(stem in low for stem in STEMS):
        return []
    marks = list(_WORD.finditer(low))
    words = [m[0] for m in marks]
    source, found, i = _Text(words), [], 0
    while i < len(words) - 1:
        group = _KNOWN.get((words[i], words[i + 1]))
        if group and (i == 0 or _BREAK.search(low, marks[i - 1].end(), marks[i].start())):
            for parts, name in group:
                end = source.end_of(parts, i)
                if end and (end == len(words) or re.search(r"[^\w ]", low[marks[end - 1].end() : marks[end].start()])):
                    found.append((name, marks[i].start(), marks[end - 1].end()))
                    i = end - 1
                    break
        i += 1
    return found


def match_rules(sentences: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Licences made by the sentences, with the stretch of text each one covers."""
    left, found = list(sentences), []
    for rule, licence in RULES:
        while True:
            taken, at = [], 0
            for name in rule:
                at = next((i for i in range(at, len(left)) if left[i][0] == name), len(left)) + 1
                taken.append(at - 1)
            if at > len(left):
                break
            found.append((licence, left[taken[0]][1], left[taken[-1]][2]))
            left = [s for i, s in enumerate(left) if i not in set(taken)]
    return sorted(found, key=lambda s: s[1:])


FOUND = T.StructType([
    T.StructField("licences", T.ArrayType(T.StructType([
        T.StructField("licence", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
    T.StructField("sentences", T.ArrayType(T.StringType())),
])


@F.udf(returnType=FOUND, useArrow=True)
def licences_in(text: str | None):
    """The licences of a text with their positions, and the identifiers of all known sentences in order."""
    sentences = find_sentences(text)
    return match_rules(sentences), [name for name, _, _ in sentences]


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per document: its licences in text order, each once, where they stand, and the sentences behind them."""
    found = docs.select("doc_id", licences_in("text").alias("f"))
    return found.select("doc_id", F.concat_ws(",", F.array_distinct("f.licences.licence")).alias("licences"),
                        F.col("f.licences").alias("spans"), F.col("f.sentences").alias("sentences"))
