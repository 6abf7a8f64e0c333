"""Licence recognition by sentences and rules.

Known licence sentences are normalised to their words and looked for in the words
of a text, which is thereby reduced to a sequence of sentence identifiers.  A licence is then a rule: an
ordered sequence of identifiers.  At each place of the sequence the longest rule
that matches wins, so the clauses of a long licence are not also reported as those
of a shorter one.

Where a sentence names a licence, any name, tag and version of ``NAMES`` may stand; the
identifier is then the licence, with ``-or-later`` where later versions may be used too.  A
name without a version gives the family, such as ``GPL``.  A name counts on its own if it
is called a license, as in "the MIT License".  It does not count in a denial ("not licensed
under the GPL"), nor where it only begins another name ("covered by MIT Technology Review").

Signs and line ends between words do not count, so a sentence may run over several
lines, with or without comment signs before them.
"""

from __future__ import annotations

import re
from itertools import islice

from pyspark.sql import DataFrame

from epipanel.llm.common import keep_in_worker, map_texts

#: Licences with versions: tag, names and versions.
FAMILIES = (
    ("GPL", ("GPL", "GNU GPL", "GNU General Public License"), ("1.0", "2.0", "3.0")),
    ("LGPL", ("LGPL", "GNU LGPL", "GNU Lesser General Public License", "GNU Library General Public License"), ("2.0", "2.1", "3.0")),
    ("AGPL", ("AGPL", "GNU AGPL", "GNU Affero General Public License"), ("1.0", "3.0")),
    ("Apache", ("Apache", "Apache License", "Apache Software License"), ("1.0", "1.1", "2.0")),
    ("MPL", ("MPL", "Mozilla Public License"), ("1.0", "1.1", "2.0")),
    ("EPL", ("EPL", "Eclipse Public License"), ("1.0", "2.0")),
    ("EUPL", ("EUPL", "European Union Public License"), ("1.0", "1.1", "1.2")),
    ("CDDL", ("CDDL", "Common Development and Distribution License"), ("1.0", "1.1")),
    ("BSL", ("BSL", "Boost Software License"), ("1.0",)),
    ("Artistic", ("Artistic", "Artistic License"), ("1.0", "2.0")),
    ("OFL", ("OFL", "SIL Open Font License"), ("1.0", "1.1")),
    ("CC0", ("CC0", "Creative Commons Zero", "Creative Commons CC0"), ("1.0",)),
    *(
        (f"CC-{tag}", (f"CC {tag}", f"Creative Commons {tag}", f"Creative Commons {name}"), ("1.0", "2.0", "2.5", "3.0", "4.0"))
        for tag, name in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
    ),
)

#: Licences without versions, and their names.
PLAIN = (
    ("MIT", ("MIT", "Expat License")),
    ("ISC", ("ISC",)),
    ("Zlib", ("zlib",)),
    ("Unlicense", ("Unlicense",)),
    ("0BSD", ("0BSD", "Zero-Clause BSD")),
    ("BSD-2-Clause", ("BSD-2-Clause", "BSD 2-Clause", "2-Clause BSD", "Two-Clause BSD", "Simplified BSD", "FreeBSD License")),
    ("BSD-3-Clause", ("BSD-3-Clause", "3-Clause BSD", "Three-Clause BSD", "New BSD", "Modified BSD", "Revised BSD")),
    ("BSD-4-Clause", ("BSD-4-Clause", "4-Clause BSD", "Original BSD")),
    ("BSD", ("BSD License", "BSD-style License")),
)


def _named() -> tuple[tuple[str, str], ...]:
    names = [(licence, name) for licence, forms in PLAIN for name in forms]
    for family, forms, versions in FAMILIES:
        names += [(family, name) for name in forms]
        for version in versions:
            short = version.removesuffix(".0")
            for name in forms:
                for number in {version, short}:
                    names += [(f"{family}-{version}", f"{name} {mark}{number}") for mark in ("", "v", "v ", "version ")]
                    names += [(f"{family}-{version}", f"version {number} of the {name}")]
                    if " " not in name:
                        names += [(f"{family}-{version}", f"{name}v{number}"), (f"{family}-{version}", f"{name}{number}")]
                    if name.startswith("GNU"):
                        published = f"{name} as published by the Free Software Foundation"
                        names += [(f"{family}-{version}", f"{full} either version {number}") for full in (name, published)]
                        names += [(f"{family}-{version}", f"{published} version {number}")]
    return tuple(names)


#: What licences are called in a sentence, with the licence first.
NAMES = _named()

#: Known licence sentences by identifier.  Several sentences may share one.  ``<name>``
#: stands for any of ``NAMES``, which then gives the identifier.
SENTENCES = (
    *(
        ("", f"{start} {article}<name>")
        for start in (
            "licensed under", "released under", "distributed under", "available under", "published under", "provided under",
            "covered by", "governed by", "subject to", "under the terms of", "subject to the terms of",
            "licensed under the terms of",
        )
        for article in ("", "the ", "a ")
    ),
    ("", "SPDX-License-Identifier: <name>"),
    ("", "License: <name>"),
    ("mit-grant", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit-notice", "The above copyright notice and this permission notice shall be included in all copies"),
    ("isc-grant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice"),
    ("isc-grant", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice"),
    ("zlib-origin", "The origin of this software must not be misrepresented; you must not claim that you wrote the original software"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("bsd-intro", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd-source", "Redistributions of source code must retain the above copyright notice"),
    ("bsd-binary", "Redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-names", "be used to endorse or promote products"),
    ("advertising", "All advertising materials mentioning features or use of this software must display the following"),
    *((licence, name if "License" in name else f"{name} License") for licence, name in NAMES),
)

#: Licences as ordered sequences of sentence identifiers.
RULES = (
    *((licence, (licence,)) for licence in sorted({licence for licence, _ in NAMES})),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant",)),
    ("Zlib", ("zlib-origin",)),
    ("Unlicense", ("unlicense",)),
    ("BSD-2-Clause", ("bsd-intro", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-intro", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-4-Clause", ("bsd-intro", "bsd-source", "bsd-binary", "advertising", "bsd-names")),
)

#: Words that decide where a known sentence may start.
OPENING = 3
_WORD = re.compile(r"[a-z0-9]+(?:[.][0-9]+)*")
_PART = re.compile(rf"<name>|{_WORD.pattern}")
_BETWEEN = r"\W+"
#: From a licence tag to the next one of the same expression.
_NEXT_TAG = re.compile(r"[\w.+-]*(?:[ \t]+with[ \t]+[\w.+-]+)?[ \t)]+(?:or|and)[ \t(]+")
#: From a licence's name to the next one of a choice.
_NEXT_NAME = re.compile(r"(?:\s+license)?,?\s+(?:or|and)\s+(?:the\s+)?")

#: After a version: later ones may be used as well.
_LATER = re.compile(r"(?:-or-later\b|\+|(?:\W+of\W+the\W+license)?\W+or\W+(?:at\W+your\W+option\W+)?(?:any\W+)?(?:later|newer)\b)")
#: Before a sentence: it denies what follows.
_DENIED = re.compile(r"(?:\b(?:not|never|no longer|cannot be)|n't)\s+(?:\w+\s+)?$")
#: Names that can only be those of a licence, and what may follow the others.
_CLEAR = re.compile(r"license|gpl|\d|clause|attribution|sharealike|derivatives|noncommercial")
_ENDED = re.compile(r"\s*(?:$|[^\w\s]|\n|(?:license[sd]?|terms|or|and|with|by|as|at|for|in|on|only|see|which|while|unless|if|but|except|since|from)\b)")


def _plain(text: str) -> str:
    """Lower case, and one spelling of licence; places stay as they are."""
    return text.lower().replace("licence", "license")


def sentence_words(sentence: str) -> tuple[str, ...]:
    return tuple(_PART.findall(_plain(sentence)))


def _tree(sentences) -> dict:
    """Sentences by their words, one level for each word; the identifier stands under the empty word."""
    root: dict = {}
    for name, sentence in sentences:
        node = root
        for word in sentence_words(sentence):
            node = node.setdefault(word, {})
        node[""] = name
    return root


def _openings(node: dict, words: int) -> str:
    """A pattern for the first words of all sentences of a tree."""
    if not words or not node.keys().isdisjoint(("", "<name>")):
        return ""
    return rf"{_BETWEEN}(?:" + "|".join(rf"{re.escape(word)}\b{_openings(node[word], words - 1)}" for word in sorted(node)) + ")"


class LicenceRules:
    """Finds licence sentences and the rules that their sequence matches."""

    def __init__(self, sentences=SENTENCES, rules=RULES, names=NAMES):
        self.tree, self.names = _tree(sentences), _tree(names)
        self.rules = sorted(rules, key=lambda rule: -len(rule[1]))
        self.most = max((len(rule) for _, rule in rules), default=0)
        self.start = re.compile(rf"\b(?={_openings(self.tree, OPENING).removeprefix(_BETWEEN)})") if self.tree else None
        self.licence_names = {licence for licence, _ in names}
        length = lambda table: max((len(sentence_words(sentence)) for _, sentence in table), default=0)
        self.longest = length(sentences) + length(names)

    def _ends(self, text: str, last: re.Match) -> bool:
        """Whether a licence's name is over after its last word."""
        return bool(_CLEAR.search(last.group()) or _ENDED.match(text, last.end()))

    def _match(self, tree: dict, text: str, at: int) -> tuple[str, int] | None:
        """Identifier and end of the longest sentence of a tree that starts at a place of a text."""
        words = list(islice(_WORD.finditer(text, at), self.longest))
        best, name = 0, ""
        open_ = [(tree, 0)]
        while open_:
            node, i = open_.pop()
            if "" in node and i > best and (node[""] not in self.licence_names or self._ends(text, words[i - 1])):
                best, name = i, node[""]
            if "<name>" in node:
                open_.append((self.names, i))
            if i < len(words) and words[i].group() in node:
                open_.append((node[words[i].group()], i + 1))
        return (name, words[best - 1].end()) if best else None

    def sentences(self, text: str | None) -> list[str]:
        """Identifiers of the known sentences of a text, in its order."""
        found: list[str] = []
        text = _plain(text or "")
        done = 0
        for match in self.start.finditer(text) if self.start else ():
            if match.start() < done:
                continue  # inside the sentence found last
            hit = self._match(self.tree, text, match.start())
            tag = text.startswith("spdx", match.start())
            denied = hit and hit[0] in self.licence_names and _DENIED.search(text, max(0, match.start() - 30), match.start())
            while hit:
                name, done = hit
                if name in self.licence_names and name[-1].isdigit() and _LATER.match(text, done):
                    name += "-or-later"
                if not denied:
                    found.append(name)
                more = (_NEXT_TAG if tag else _NEXT_NAME).match(text, done) if hit[0] in self.licence_names else None
                hit = self._match(self.names, text, more.end()) if more else None
        return found

    def licences(self, names: list[str]) -> list[str]:
        """Licences whose rules the identifiers match, in order, the longest first.

        A family is left out where one of its versions is named too.
        """
        found, at = [], 0
        while at < len(names):
            plain = [name.removesuffix("-or-later") for name in names[at : at + self.most]]
            for licence, rule in self.rules:
                if tuple(plain[: len(rule)]) == rule:
                    found.append(names[at] if licence == plain[0] else licence)
                    at += len(rule)
                    break
            else:
                at += 1
        return [name for name in found if not any(re.match(rf"{re.escape(name)}-\d", other) for other in found)]


def scan_licences(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", sentences=SENTENCES, rules=RULES
) -> DataFrame:
    """For each row of ``docs``: id, ``sentences`` (identifiers in order) and ``licences`` (different ones, sorted).

    Null and empty texts have none.  Repeated rows are scanned each; other columns
    are ignored.
    """

    def per_task():
        known = keep_in_worker(f"licences {sentences} {rules}", lambda: LicenceRules(sentences, rules))

        def handle(doc_id, text):
            names = known.sentences(text)
            return doc_id, names, sorted(set(known.licences(names)))

        return handle

    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {id_type}, sentences array<string>, licences array<string>"
    return map_texts(docs, [id_column, text_column], per_task, schema)
