"""Licence wording in texts, matched against marked-up templates.

A template is the wording of a licence or its notice.  ``[...]`` encloses words that
may be missing and ``{n}`` stands for up to n words of any kind, such as a name.  All
other words must stand in the text exactly, one after the other; case, punctuation
and line breaks don't count.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import common

#: Phrases that name a licence wherever their words stand together.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

_BSD_CONDITIONS = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met [1] redistributions of source code must retain the above copyright notice this list of "
    "conditions and the following disclaimer [2] redistributions in binary form must reproduce the above copyright notice "
    "this list of conditions and the following disclaimer in the documentation and or other materials provided with the "
    "distribution "
)
_BSD_NAMES = (
    "[3] neither the name of {12} nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission "
)
_BSD_DISCLAIMER = (
    "this software is provided by {12} as is and any express or implied warranties including but not limited to the implied "
    "warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {12} be liable for "
    "any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of "
    "substitute goods or services loss of use data or profits or business interruption however caused and on any theory of "
    "liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the "
    "use of this software even if advised of the possibility of such damage"
)

#: Wording by label: short notices, and the whole text of licences that are usually quoted in full.
TEMPLATES = {
    "mit": [
        "[this work is] [released] [licensed] [distributed] under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation "
        "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
        "permit persons to whom the software is furnished to do so subject to the following conditions the above "
        "copyright notice and this permission notice [including the next paragraph] shall be included in all copies or "
        "substantial portions of the software the software is provided as is without warranty of any kind express or "
        "implied including but not limited to the warranties of merchantability fitness for a particular purpose and "
        "noninfringement in no event shall the authors or copyright holders be liable for any claim damages or other "
        "liability whether in an action of contract tort or otherwise arising from out of or in connection with the "
        "software or the use or other dealings in the software",
    ],
    "apache-2": ["licensed under the apache license version 2 [0] [the license]"],
    "gpl-3": [
        "[licensed] [released] under the [terms of the] gnu general public license [as published by the free software "
        "foundation] [either] version 3"
    ],
    "gpl-2": [
        "[licensed] [released] under the [terms of the] gnu general public license [as published by the free software "
        "foundation] [either] version 2"
    ],
    "bsd-2-clause": [_BSD_CONDITIONS + _BSD_DISCLAIMER],
    "bsd-3-clause": [_BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER],
    "isc": [
        "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies the software is "
        "provided as is and {8} disclaims all warranties with regard to this software including all implied warranties of "
        "merchantability and fitness in no event shall {8} be liable for any special direct indirect or consequential "
        "damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract "
        "negligence or other tortious action arising out of or in connection with the use or performance of this software"
    ],
    "cc-by-nc": [
        "[this work is] licensed under [a] [the] cc by nc [4 0] [3 0]",
        "licensed under a creative commons attribution noncommercial {2} [international] license",
    ],
    "cc-by": ["licensed under a creative commons attribution {2} [international] license"],
    "all-rights-reserved": ["copyright [c] {8} all rights reserved"],
}

#: Lower case for A-Z and a space for every ASCII character that is no letter or digit.
_WORDS_ONLY = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


class Template:
    """A token automaton: states are positions in the wording, and optional parts can be skipped."""

    def __init__(self, wording: str):
        self.words: list[bytes | None] = []  # None is any word
        self.skips: dict[int, int] = {}  # from the start of an optional part to its end
        opened = 0
        for part in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", wording):
            if part == "[":
                opened = len(self.words)
            elif part == "]":
                self.skips[opened] = len(self.words)
            elif part[0] == "{":
                for _ in range(int(part[1:-1])):
                    self.skips[len(self.words)] = len(self.words) + 1
                    self.words.append(None)
            else:
                self.words.append(part.encode())
        #: Runs of words that every match holds: a text without one of them needs no closer look.
        fixed = re.sub(r"\[[^\]]*\]|\{\d+\}", "|", wording).split("|")
        self.needed = [b" " + " ".join(run.split()).encode() + b" " for run in fixed if run.strip()]

    def _open(self, state: int) -> list[int]:
        """``state`` and the states that skipping optional parts leads to."""
        states = [state]
        while states[-1] in self.skips:
            states.append(self.skips[states[-1]])
        return states

    def matches(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Start and end of the longest match from each start, the earliest first, without overlaps."""
        found, start = [], 0
        entries = {self.words[s] for s in self._open(0) if s < len(self.words)}
        while start < len(words):
            end = None
            if None in entries or words[start] in entries:
                states, at = set(self._open(0)), start
                while states:
                    if len(self.words) in states:
                        end = at
                    if at == len(words):
                        break
                    states = {n for s in states if s < len(self.words) and self.words[s] in (None, words[at]) for n in self._open(s + 1)}
                    at += 1
            if end:
                found.append((start, end))
            start = end or start + 1
        return found


def _scan(text: bytes | None, templates: dict[str, list[Template]]) -> tuple:
    words = (text or b"").translate(_WORDS_ONLY).split()
    plain = b" " + b" ".join(words) + b" "
    places, base = [], set()
    for phrase, label in PHRASES.items():
        wanted = b" " + phrase.encode() + b" "
        at, before, word = plain.find(wanted), 0, 0
        while at >= 0:
            word += plain.count(b" ", before, at)
            places.append(word)
            base.add(label)
            at, before = plain.find(wanted, at + 1), at
    spans = [
        (label, start, end)
        for label, wordings in templates.items()
        for template in wordings
        if all(run in plain for run in template.needed)
        for start, end in template.matches(words)
    ]
    covered = len(set().union(*[range(start, end) for _, start, end in spans]))
    labels = base | {label for label, _, _ in spans}
    return (
        len(words),
        len(places),
        min(places, default=None),
        max(places, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(labels)),
        covered / len(words) if words else 0.0,
        [{"label": label, "first_word": start, "end_word": end} for label, start, end in spans],
    )


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence phrases and notices in each whole text.

    n_base, first_word, last_word and base_labels describe the places of
    ``PHRASES``; labels adds the templates that match; score is the share of the
    text's words inside licence notices; notices lists each with its place.  Null
    and empty texts have no words, labels "" and score 0.
    """
    spans = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64())]))
    kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64(), spans]
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"]

    def scan(batches):
        templates = {label: [Template(w) for w in wordings] for label, wordings in TEMPLATES.items()}
        for ids, texts in common.text_batches(batches):
            if texts:
                columns = zip(*[_scan(text, templates) for text in texts])
                yield common.record_batch(pa.schema(list(zip(names, kinds))), ids, *columns)

    return documents.select(F.col(id_column).cast("long"), text_column).mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, notices array<struct<label: string, first_word: long, end_word: long>>",
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels and places for every document."""
    return scan_licenses(common.documents(spark, tables_dir)).drop("notices")
