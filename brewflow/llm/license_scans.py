"""Licence notices in texts, found by ordered signature rules.

Rules are patterns over a text's lower-case words, joined by single spaces, so
punctuation and line breaks don't matter.  A rule is tried only on texts that
hold one of its keywords, which turns nearly every text away without running a
pattern.  Where detections overlap, one that lies within another of the same
or a higher rank is dropped: "gpl" within a full GPL notice says nothing new.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from brewflow.llm.word_hashes import ASCII_MARKS, WordHasher, text_blocks

#: Phrases of which every place is reported: their keywords and labels.
PHRASES = {"cc by": ("cc", "cc-by"), "general public license": ("general", "gpl"),
           "all rights reserved": ("reserved", "reserved")}

#: label: (keywords, of which each way to write the name has one; the licence's name, as a pattern over words).
NAMES = {
    "0bsd": ("0bsd zero", r"0bsd|zero clause bsd"),
    "afl-3.0": ("academic", r"academic free license( v(ersion)?)?( 3( 0)?)?"),
    "agpl-3.0": ("affero", r"(gnu )?affero general public license( v(ersion)?)?( 3( 0)?)?"),
    "apache-1.1": ("apache", r"apache( software)? license( v(ersion)?)? 1 1"),
    "apache-2.0": ("apache", r"apache( software)?( license)?( v(ersion)?)? 2 0|apache( software)? license"),
    "artistic-2.0": ("artistic", r"artistic license( 2 0)?"),
    "bsd-2-clause": ("bsd freebsd", r"(simplified bsd|freebsd|bsd 2 clause|2 clause bsd)( license)?"),
    "bsd-3-clause": ("bsd", r"(new bsd|modified bsd|bsd 3 clause|3 clause bsd)( license)?"),
    "bsd": ("bsd", r"bsd( style)? license"),
    "bsl-1.0": ("boost", r"boost software license( v(ersion)?)?( 1 0)?"),
    "cc0-1.0": ("cc0", r"cc0( 1 0)?( universal)?"),
    "cc-by-nc-nd": ("cc", r"cc by nc nd( \d 0)?"),
    "cc-by-nc-sa": ("cc", r"cc by nc sa( \d 0)?"),
    "cc-by-nc": ("cc", r"cc by nc( \d 0)?"),
    "cc-by-nd": ("cc", r"cc by nd( \d 0)?"),
    "cc-by-sa": ("cc", r"cc by sa( \d 0)?"),
    "creative-commons": ("commons", r"creative commons( attribution)?( license)?"),
    "cddl-1.0": ("cddl", r"cddl( 1 0)?"),
    "cecill-2.1": ("cecill", r"cecill( free software license)?( v?2 1)?"),
    "epl-2.0": ("eclipse", r"eclipse public license( v(ersion)?)?( 2 0)?"),
    "eupl-1.2": ("european", r"european union public licen[cs]e( v(ersion)?)?( 1 2)?"),
    "gfdl": ("documentation", r"(gnu )?free documentation license"),
    "gpl-2.0": ("general", r"(gnu )?general public license( v(ersion)?)? 2( 0)?"),
    "gpl-3.0": ("general", r"(gnu )?general public license( v(ersion)?)? 3( 0)?"),
    "isc": ("isc", r"isc license"),
    "lgpl-2.1": ("lesser", r"(gnu )?lesser general public license( v(ersion)?)? 2 1"),
    "lgpl-3.0": ("lesser", r"(gnu )?lesser general public license( v(ersion)?)?( 3( 0)?)?"),
    "mit": ("mit expat", r"mit license|expat license"),
    "mpl-2.0": ("mozilla", r"mozilla public license( v(ersion)?)?( 2 0)?"),
    "ofl-1.1": ("sil", r"sil open font license( v(ersion)?)?( 1 1)?"),
    "postgresql": ("postgresql", r"postgresql license"),
    "public-domain": ("domain", r"(in|into|to) the public domain"),
    "python-2.0": ("python psf", r"(python software foundation|psf|python) license( v(ersion)?)?( 2)?"),
    "unlicense": ("unlicense", r"the unlicense"),
    "wtfpl": ("wtfpl", r"wtfpl"),
    "zlib": ("zlib", r"zlib( libpng)? license"),
}

#: Usual abbreviations, SPDX identifiers among them, in the same form.
ABBREVIATIONS = {
    "agpl-3.0": ("agpl agplv3", r"(agplv3|agpl (v ?|version )?3)( 0)?( only| or later)?"),
    "epl-1.0": ("epl", r"epl (v ?)?1 0"),
    "epl-2.0": ("epl", r"epl (v ?)?2 0"),
    "eupl-1.2": ("eupl", r"eupl (v ?)?1 2"),
    "gpl-2.0": ("gpl gplv2", r"(gplv2|gpl (v ?|version )?2)( 0)?( only| or later)?"),
    "gpl-3.0": ("gpl gplv3", r"(gplv3|gpl (v ?|version )?3)( 0)?( only| or later)?"),
    "lgpl-2.1": ("lgpl lgplv2", r"(lgplv2|lgpl (v ?|version )?2) 1( only| or later)?"),
    "lgpl-3.0": ("lgpl lgplv3", r"(lgplv3|lgpl (v ?|version )?3)( 0)?( only| or later)?"),
    "mpl-1.1": ("mpl", r"mpl (v ?)?1 1"),
    "mpl-2.0": ("mpl", r"mpl (v ?)?2 0"),
    "ofl-1.1": ("ofl", r"ofl (v ?)?1 1"),
}

#: Identifiers that are common words or names: they count only where a licence is declared.
IDENTIFIERS = {"artistic-2.0": "artistic 2 0", "bsl-1.0": "bsl 1 0", "afl-3.0": "afl 3 0", "isc": "isc", "mit": "mit",
               "postgresql": "postgresql", "python-2.0": "python 2 0", "unlicense": "unlicense", "zlib": "zlib"}
DECLARED = (r"(?:spdx license identifier|licen[cs]e|(?:licensed|released|distributed) under(?: the)?"
            r"|(?:0|only|later|clause|mit|isc|zlib) or) {name}")

#: Typical sentences of licences that don't name themselves: (label, keyword, pattern, rank).
REDISTRIBUTION = "redistribution and use in source and binary forms"
ENDORSE = r"(?: \S+){1,200}? used to endorse or promote products derived from this software"
BODIES = [
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy of this "
     "software and associated documentation files", 5),
    ("bsl-1.0", "permission", "permission is hereby granted free of charge to any person or organization obtaining a "
     "copy of the software and accompanying documentation covered by this license", 5),
    ("isc", "permission", "permission to use copy modify and( or)? distribute this software for any purpose with or "
     "without fee is hereby granted provided that the above copyright notice", 5),
    ("0bsd", "permission", "permission to use copy modify and( or)? distribute this software for any purpose with or "
     "without fee is hereby granted the software is provided", 5),
    ("bsd-2-clause", "redistribution", REDISTRIBUTION, 5),
    ("bsd-3-clause", "redistribution", REDISTRIBUTION + ENDORSE, 6),
    ("bsd-4-clause", "redistribution", REDISTRIBUTION + r"(?: \S+){1,150}? all advertising materials mentioning "
     "features or use of this software" + ENDORSE, 7),
    ("zlib", "warranty", "this software is provided as is without any express or implied warranty in no event will "
     "the authors be held liable", 5),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain", 5),
]

#: How a notice names its licence: pattern around the name, rank, confidence.
NOTICES = {
    "identifier": (r"spdx license identifier ({name})", 4, 1.0),
    "grant": (r"(?:is |are |be )?(?:re)?(?:licensed|distributed|released|available|published|provided)"
              r"(?: only)? (?:under|by)(?: the)?(?: terms of(?: the)?)? ({name})", 3, 0.95),
    "conditions": (r"(?:subject to|in compliance with|governed by|terms of)(?: the)? ({name})", 2, 0.9),
    "copy": (r"(?:copy|text) of the ({name})", 2, 0.7),
    "dual": (r"(?:either|or|and)(?: the)? ({name})", 1, 0.6),
    "name": (r"({name})", 1, 0.5),
}


WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
FIELDS = ["label", "first_word", "n_words", "confidence", "every_place"]
KIND = "label:string,first_word:long,n_words:long,confidence:double,every_place:boolean"


class Rule(NamedTuple):
    label: str
    #: Separated by spaces; what the pattern matches has one of them at least.
    keywords: str
    pattern: re.Pattern
    rank: int
    confidence: float
    #: Reported wherever it occurs, whatever else covers the place.
    every_place: bool


def signature_rules() -> list[Rule]:
    """The phrases, and each way to write a notice for each licence."""
    whole = lambda pattern: re.compile(rf"(?<!\S)(?:{pattern})(?!\S)".encode())
    rules = [Rule(label, keyword, whole(phrase), 0, 0.5, True)
             for phrase, (keyword, label) in PHRASES.items()]
    rules += [Rule(label, keyword, whole(body), rank, 0.95, False) for label, keyword, body, rank in BODIES]
    rules += [Rule(label, name.split()[0], whole(DECLARED.replace("{name}", name)), 4, 0.95, False)
              for label, name in IDENTIFIERS.items()]
    for label, (keyword, name) in [*NAMES.items(), *ABBREVIATIONS.items()]:
        for pattern, rank, confidence in NOTICES.values():
            rules.append(Rule(label, keyword, whole(pattern.replace("{name}", name)), rank, confidence, False))
    return rules


def detect(text: bytes, rules: list[Rule]) -> list[tuple[str, int, int, float, bool]]:
    """(label, first word, number of words, confidence, every_place) in a text."""
    words = b" ".join(WORDS.findall(text.lower()))
    found = [(rule, m.start(), m.end()) for rule in rules for m in rule.pattern.finditer(words)]
    found.sort(key=lambda x: (x[1], -x[2], -x[0].rank, x[0].label))
    # What starts no later and reaches as far covers a detection.  Going through
    # them by their start, the farthest end of each rank is all there is to keep.
    reach = [-1] * (1 + max((rule.rank for rule, _, _ in found), default=0))
    kept = []
    for rule, start, end in found:
        if rule.every_place:
            kept.append((rule, start, end))
        elif max(reach[rule.rank:]) < end:
            kept.append((rule, start, end))
            reach[rule.rank] = end
    kept.sort(key=lambda x: (x[1], x[2], x[0].label))
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == ord(" "))
    first = np.searchsorted(spaces, [start for _, start, _ in kept]).tolist()
    last = np.searchsorted(spaces, [end for _, _, end in kept]).tolist()
    return [(rule.label, at, to - at + 1, rule.confidence, rule.every_place)
            for (rule, _, _), at, to in zip(kept, first, last, strict=True)]


def licenses(text: Column) -> Column:
    """A struct of ``n_words`` and ``detections`` for a whole text.

    A detection has a label, first_word (from 0), n_words, confidence (0 to 1)
    and every_place.  NULL and empty texts have no words and no detections.
    """
    @F.arrow_udf(f"struct<n_words:long,detections:array<struct<{KIND}>>>")
    def scan(texts: pa.Array) -> pa.Array:
        rules, hasher = signature_rules(), WordHasher(ASCII_MARKS)
        names = sorted({word for rule in rules for word in rule.keywords.split()})
        joined = np.frombuffer("".join(names).encode(), np.uint8)
        keys, _ = hasher.words(joined, np.cumsum([0, *map(len, names)]))
        rows = []
        for _, data, offsets in text_blocks(texts):
            words, at = hasher.words(data, offsets)
            has = {}
            for place in np.flatnonzero(np.isin(words, keys)):
                row = int(np.searchsorted(at, place, "right")) - 1
                has.setdefault(row, set()).add(int(words[place]))
            for k in range(len(at) - 1):
                row = {"n_words": int(at[k + 1] - at[k]), "detections": []}
                if k in has:
                    near = {name for name, key in zip(names, keys.tolist(), strict=True) if key in has[k]}
                    found = detect(data[offsets[k]:offsets[k + 1]].tobytes(),
                                   [rule for rule in rules if not near.isdisjoint(rule.keywords.split())])
                    row["detections"] = [dict(zip(FIELDS, x, strict=True)) for x in found]
                rows.append(row)
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("detections", pa.list_(pa.struct(
            [("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()),
             ("confidence", pa.float64()), ("every_place", pa.bool_())])))]))

    return scan(text)
