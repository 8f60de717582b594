"""Licence scans: which licences a text grants or names.

Recognition works on sentences, not on whole licence files.  A text is cut into
sentences and each is normalised (case, punctuation, spacing, spelling of
"licence").  In a sentence two things count, wherever they stand in it: known
wording of licence texts, and a licence named in a statement such as "this
project is available under ...".  What was found, in the order of the text, is
then matched against rules; rules are tried in order, and sentences that a rule
has used are not used again.  A licence named in a statement needs no rule.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import batches as arrow

#: Known wording by identifier, as it is normalised.
SENTENCES = {
    "apache-2-use":
        "you may not use this file except in compliance with the license",
    "apache-2-as-is":
        "unless required by applicable law or agreed to in writing software distributed under the "
        "license is distributed on an as is basis without warranties or conditions of any kind "
        "either express or implied",
    "mit-grant":
        "permission is hereby granted free of charge to any person obtaining a copy of this "
        "software and associated documentation files the software to deal in the software without "
        "restriction including without limitation the rights to use copy modify merge publish "
        "distribute sublicense and or sell copies of the software and to permit persons to whom "
        "the software is furnished to do so subject to the following conditions",
    "mit-0-grant":
        "permission is hereby granted free of charge to any person obtaining a copy of this "
        "software and associated documentation files the software to deal in the software without "
        "restriction including without limitation the rights to use copy modify merge publish "
        "distribute sublicense and or sell copies of the software and to permit persons to whom "
        "the software is furnished to do so",
    "mit-condition":
        "the above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the software",
    "isc-grant":
        "permission to use copy modify and or distribute this software for any purpose with or "
        "without fee is hereby granted provided that the above copyright notice and this "
        "permission notice appear in all copies",
    "isc-grant-and":
        "permission to use copy modify and distribute this software for any purpose with or "
        "without fee is hereby granted provided that the above copyright notice and this "
        "permission notice appear in all copies",
    "0bsd-grant":
        "permission to use copy modify and or distribute this software for any purpose with or "
        "without fee is hereby granted",
    "bsd-grant":
        "redistribution and use in source and binary forms with or without modification are "
        "permitted provided that the following conditions are met",
    "bsd-source":
        "redistributions of source code must retain the above copyright notice this list of "
        "conditions and the following disclaimer",
    "bsd-binary":
        "redistributions in binary form must reproduce the above copyright notice this list of "
        "conditions and the following disclaimer in the documentation and or other materials "
        "provided with the distribution",
    "bsd-names":
        "be used to endorse or promote products derived from this software without specific prior "
        "written permission",
    "zlib-grant":
        "permission is granted to anyone to use this software for any purpose including commercial "
        "applications and to alter it and redistribute it freely subject to the following "
        "restrictions",
    "boost-grant":
        "permission is hereby granted free of charge to any person or organization obtaining a "
        "copy of the software and accompanying documentation covered by this license",
    "cc0-waiver": "waived all copyright and related or neighboring rights to",
    "unlicense":
        "this is free and unencumbered software released into the public domain",
    "cc0-title": "cc0 1 0 universal",
    "gnu-how-to-apply": "how to apply these terms to your new",
    "gnu-how-to-use": "how to use this license for your documents",
    "gnu-last-words": "permanent authorization for you to choose that version for the library",
}

#: Licences by SPDX name, each with the wording that must follow one another in this order.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT-0", ["mit-0-grant"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("0BSD", ["0bsd-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-grant"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("CC0-1.0", ["cc0-title"]),
    ("Unlicense", ["unlicense"]),
]

#: Where the text of a GNU licence ends, and how many sample notices follow.
GNU_ENDS = {"gnu-how-to-apply": 1, "gnu-how-to-use": 1, "gnu-last-words": 0}

#: What stands before the SPDX name in the identifiers of statements and headings that name a
#: licence.  A name that ends in "-" lacks its version.
NAMED, TITLE = "named:", "title:"
#: Names of licences, as they are normalised, by the SPDX name without its version; and the versions.
NAMES = [(stem, re.compile(rf"(?:{name})\b"), versions.split()) for stem, name, versions in [
    ("MIT-0", "mit 0|mit no attribution", ""),
    ("MIT", "(?:mit|expat|mit x11|x11 mit|mit expat)", ""),
    ("Apache", "apache(?: software| public)?|asl", "1.0 1.1 2.0"),
    ("0BSD", "0bsd|zero clause bsd|bsd zero clause", ""),
    ("BSD-3-Clause", "(?:new|modified|revised|3 clause|three clause) bsd|"
                     "bsd (?:3|three)(?: clause)?(?: new or revised| new| revised| modified)?", ""),
    ("BSD-2-Clause", "(?:simplified|freebsd|2 clause|two clause) bsd|"
                     "bsd (?:2|two)(?: clause)?(?: simplified| freebsd)?", ""),
    ("BSD-", "bsd", ""),
    ("ISC", "isc", ""),
    ("Zlib", "zlib(?: libpng)?", ""),
    ("Unlicense", "unlicense", ""),
    ("MPL", "mozilla public|mpl", "1.0 1.1 2.0"),
    ("EPL", "eclipse public|epl", "1.0 2.0"),
    ("EUPL", "european union public|eupl", "1.0 1.1 1.2"),
    ("CDDL", "common development and distribution|cddl", "1.0 1.1"),
    ("BSL", "boost software|boost", "1.0"),
    ("Artistic", "artistic", "1.0 2.0"),
    ("OFL", "(?:sil )?open font|(?:sil )?ofl", "1.0 1.1"),
    ("PSF", "python software foundation|psf", "2.0"),
    ("ODbL", "open (?:data commons open )?database|odbl", "1.0"),
    ("WTFPL", "wtfpl|do what the fuck you want to public", ""),
    ("CC0", "(?:creative commons )?(?:cc0|cc zero|zero)|creative commons public domain dedication", "1.0"),
    ("GFDL", "(?:gnu )?free documentation|gnu fdl|gfdl", "1.1 1.2 1.3"),
    ("AGPL", "(?:gnu )?affero (?:general public|gpl)|(?:gnu )?agpl", "3.0"),
    ("LGPL", "(?:gnu )?(?:lesser|library) (?:general public|gpl)|(?:gnu )?lgpl", "2.0 2.1 3.0"),
    ("GPL", "(?:gnu )?general public|(?:gnu )?gpl", "1.0 2.0 3.0"),
    ("CC", "(?:creative commons|cc) (?:by|attribution)(?: (?:nc|non ?commercial|sa|share ?alike|nd|"
           "no ?deriv(?:ative)?s?(?: works)?))*", "1.0 2.0 2.5 3.0 4.0"),
]]
#: GNU licences without a version allow every version, beginning with these.
GNU = {"GPL": "1.0", "LGPL": "2.0", "AGPL": "3.0", "GFDL": "1.1"}
NUMBER = r"(?:version |v ?)?(?P<number>\d(?: \d)?)\b(?! clause)"
LATER = (r"(?P<later> (?:or|and)(?: at your (?:option|choice))?(?: any)? (?:later|newer|greater|higher|above)"
         r"(?: versions?)?)?(?P<only> only)?")
#: What may follow a name: its kind, its short form, who publishes it, and its version.
AFTER = re.compile(
    r"(?: (?:software )?license)?(?: (?:[al]?gpl|mpl|epl|cddl|ofl))?(?: as published by the free software foundation)?"
    rf"(?: ?(?:either )?{NUMBER}(?: (?:of the license|international|unported|generic|universal))*{LATER})?"
    r"(?: licenses?)?(?:(?: \d\d?)? [a-z]+ \d{4})?(?: |$)")
#: A version that stands before the name.
BEFORE = re.compile(rf"(?:either )?{NUMBER}{LATER} of the ")
JOINED = re.compile(r"(?:(?:and|or|and or|as well as|at your option|the|a|an|either|both|under) )*")
#: Words that lead to the name of a licence; with a "not" before them they lead to none.
STATED = re.compile(
    r"\b(?P<no>(?:not|never|no longer|cannot|isn t|a work|works) (?:\w+ ){0,3}?)?"
    r"(?:under|subject to|governed by|covered by|licenses? (?:is|are)|license identifier|"
    r"licensed(?! under| to)) "
    r"(?:(?:the|a|an|either|both|terms?|conditions?|and|of|same|standard|permissive|free|open source|"
    r"license|licenses) )*")
#: What may stand before a name that is a heading or an entry of a list.
HEADING = re.compile(r"(?:(?:the|license|licenses|spdx|identifier) )*")

#: Every sentence that counts holds one of these, so texts without any need no cutting.
SIGNS = ("licen", "permi", "copyright", "public domain", "redistribut", "under", "subject", "govern",
         "covered", "cc0", "how to", "authoriz")

#: A sentence ends at a mark that white space follows, or at a line without words; "v. 2.0" goes on.
ENDS = re.compile(r"(?<!\bv)(?<!\bver)[.!?]+(?=\s|$)|\n[^\w\n]*(?=\n)", re.I)
NOT_WORD = re.compile(r"[\W_]+")
OR_LATER = re.compile(r"(?<=\d)\+")
#: Short names that their version is written to, as in GPLv3.
SHORT = re.compile(r"\b([al]?gpl|[me]pl|eupl|asl|apache)v?(?=\d)")

WORDING = re.compile(r"\b(?:" + "|".join(
    sorted(SENTENCES.values(), key=len, reverse=True)) + r")\b")
BY_TEXT = {sentence: name for name, sentence in SENTENCES.items()}


def normalised(sentence: str) -> str:
    """Lower case, words only, one spelling of licence; "2.0+" is "2.0 or later"."""
    words = OR_LATER.sub(" or later ", sentence.lower().replace("licence", "license"))
    words = SHORT.sub(r"\1 ", words)
    return NOT_WORD.sub(" ", words).strip()


def spdx(stem: str, name: str, versions: list[str], found: dict[str, str | None]) -> str:
    """The SPDX name, which ends in "-" if a version is needed and none is told."""
    if stem == "CC":
        parts = [("NC", r"nc|non ?comm"), ("ND", r"nd|no ?der"), ("SA", r"sa|share")]
        stem = "-".join(["CC-BY", *(part for part, sign in parts if re.search(rf"\b(?:{sign})", name))])
    if not versions:
        return stem
    number = (found["number"] or "").replace(" ", ".")
    number += ".0" if len(number) == 1 else ""
    if number not in versions:
        if len(versions) > 1 or stem in GNU:
            return f"{stem}-"
        number = versions[0]
    return f"{stem}-{number}" + (("-or-later" if found["later"] else "-only") if stem in GNU else "")


def names_at(words: str, at: int) -> tuple[list[str], int]:
    """Licences that are named one after the other from a place on, and where they end."""
    found = []
    while True:
        start = JOINED.match(words, at).end() if found else at
        before = BEFORE.match(words, start)
        start = before.end() if before else start
        named = [(match.end(), -i) for i, (_, name, _) in enumerate(NAMES)
                 if (match := name.match(words, start))]
        if not named:
            return found, at
        end, i = max(named)
        after = AFTER.match(words, end)
        if not after:
            return found, at
        stem, _, versions = NAMES[-i]
        found.append(spdx(stem, words[start:end], versions, (before or after).groupdict()))
        at = after.end()


def heading(words: str) -> list[str]:
    """Licences of a line or paragraph that is nothing but their names."""
    if "license" not in words:
        return []
    found, end = names_at(words, HEADING.match(words).end())
    return found if end == len(words) or words.startswith("http", end) else []


def in_sentence(sentence: str) -> list[str]:
    """Identifiers of what a sentence holds, in its order."""
    words = normalised(sentence)
    found = [(match.start(), BY_TEXT[match[0]]) for match in WORDING.finditer(words)]
    for match in STATED.finditer(words):
        if not match["no"]:
            found += [(match.start(), NAMED + name) for name in names_at(words, match.end())[0]]
    if not found:
        titles = heading(words) or [name for line in sentence.split("\n") for name in heading(normalised(line))]
        return [TITLE + name for name in titles]
    return [name for _, name in sorted(found, key=lambda x: x[0])]


def known_sentences(text: str) -> list[str]:
    """Identifiers of the known wording and the named licences in a text, in its order."""
    lowered = text.lower()
    if not any(sign in lowered for sign in SIGNS):
        return []
    return [name for sentence in ENDS.split(text) for name in in_sentence(sentence)]


def without_gnu_texts(identifiers: list[str]) -> list[str]:
    """Of a whole GNU licence only its title; other licences that its text speaks of grant nothing."""
    left: list[str] = []
    samples = 0
    for name in identifiers:
        if name in GNU_ENDS:
            titles = [i for i, x in enumerate(left) if x.startswith(TITLE) and not x.endswith("-")
                      and x[len(TITLE):].split("-")[0] in GNU]
            if titles:
                del left[titles[-1] + 1:]
                samples = GNU_ENDS[name]
        elif samples and name.startswith(NAMED):
            samples -= 1
        else:
            left.append(name)
    return left


def with_version(name: str, others: list[str]) -> str | None:
    """A name as SPDX has it; None if it lacks a version that another name tells."""
    if not name.endswith("-"):
        return name
    if any(other.startswith(name) and other[len(name):][:1].isdigit() for other in others):
        return None
    stem = name[:-1]
    return f"{name}{GNU[stem]}-or-later" if stem in GNU else f"LicenseRef-{stem}"


def matched(identifiers: list[str]) -> list[str]:
    """Licences that are named or whose rules are fulfilled, in the order in which they begin.

    Names that need a version and have none become LicenseRef-..., as SPDX
    writes licences that are not on its list.
    """
    left: list[str | None] = list(without_gnu_texts(identifiers))
    found: list[tuple[int, str]] = []
    for licence, wanted in RULES:
        at = 0
        while True:
            used = []
            for name in wanted:
                if name not in left[at:]:
                    break
                at = left.index(name, at) + 1
                used.append(at - 1)
            if len(used) < len(wanted):
                break
            for i in used:
                left[i] = None
            found.append((used[0], licence))
    found += [(i, name[len(NAMED):]) for i, name in enumerate(left)
              if name and name.startswith((NAMED, TITLE))]
    names = [licence for _, licence in sorted(found)]
    return list(dict.fromkeys(filter(None, (with_version(name, names) for name in names))))


def scanned(documents: DataFrame) -> DataFrame:
    """doc_id, licences (SPDX names) and sentences (identifiers) of every document.

    Both lists follow the text; a licence is listed once.  Null, empty and other
    texts without licence sentences have empty lists.  Columns other than doc_id
    and text are ignored; repeated rows are scanned each for itself.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.slices(batches):
            sentences = [known_sentences(text) for text in arrow.texts(batch.column("text"))]
            names = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([matched(x) for x in sentences], names),
                 pa.array(sentences, names)], ["doc_id", "licences", "sentences"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, licences array<string>, sentences array<string>")
