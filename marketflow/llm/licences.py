"""Licence recognition: known licence sentences in their order name the licences of a text.

Covered are Apache 2.0, MIT, ISC, BSD with two and three clauses, GPL 2 and 3, LGPL 2, 2.1 and 3, AGPL 3, MPL 2.0, EPL 1.0 and
2.0, the Unlicense, CC0 and CC BY, BY-SA and BY-NC 4.0, by their usual notices. Texts under other licences come back without one.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from marketflow.llm.batches import id_type, map_texts



def _free(thing: str, name: str, version: str) -> str:
    """The notice of the GNU licences that allows later versions."""
    return (f"this {thing} is free software you can redistribute it and or modify it under the terms of the gnu {name} as published by "
            f"the free software foundation either version {version} of the license or at your option any later version")


# Known sentences by identifier, in normalised form: lower case, letters and digits only, single spaces.
SENTENCES = {
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-notice-long": "licensed under the apache license version 2 0 the license",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at http www apache org licenses license 2 0",
    "apache-as-is": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "mit-notice": "released under the mit license",
    "mit-notice-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl3-notice-short": "licensed under the gnu general public license version 3",
    "gpl-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl-hope": "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "gpl2-notice": "this work is licensed under the gnu general public license version 2",
    "gpl2-notice-short": "licensed under the gnu general public license version 2",
    "gpl2-only": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license version 2 as published by the free software foundation",
    "lgpl2-free": _free("library", "library general public license", "2"),
    "lgpl21-free": _free("library", "lesser general public license", "2 1"),
    "lgpl21-free-program": _free("program", "lesser general public license", "2 1"),
    "lgpl3-free": _free("library", "lesser general public license", "3"),
    "lgpl3-free-program": _free("program", "lesser general public license", "3"),
    "agpl3-free": _free("program", "affero general public license", "3"),
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "epl1-notice": "this program and the accompanying materials are made available under the terms of the eclipse public license v1 0 which accompanies this distribution and is available at http www eclipse org legal epl v10 html",
    "epl2-notice": "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0 which is available at https www eclipse org legal epl 2 0",
    "epl2-notice-http": "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0 which is available at http www eclipse org legal epl 2 0",
    "epl2-notice-v": "this program and the accompanying materials are made available under the terms of the eclipse public license v2 0 which accompanies this distribution and is available at https www eclipse org legal epl v20 html",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by-nc-notice": "licensed under cc by nc 4 0",
    "cc-by-notice": "licensed under cc by 4 0",
    "cc-by-sa-notice": "licensed under cc by sa 4 0",
    "cc0-notice": "released under cc0 1 0",
}

# Licence rules: the sentences that must follow in this order; other text may stand between them.
RULES = (
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-notice-long", "apache-compliance")),
    ("Apache-2.0", ("apache-compliance", "apache-copy", "apache-as-is")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-licensed",)),
    ("MIT", ("mit-grant", "mit-condition")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0", ("gpl3-notice",)),
    ("GPL-3.0", ("gpl3-notice-short",)),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-hope")),
    ("GPL-2.0-or-later", ("gpl2-free", "gpl-hope")),
    ("GPL-2.0", ("gpl2-notice",)),
    ("GPL-2.0", ("gpl2-notice-short",)),
    ("GPL-2.0", ("gpl2-only",)),
    ("LGPL-2.0-or-later", ("lgpl2-free",)),
    ("LGPL-2.1-or-later", ("lgpl21-free",)),
    ("LGPL-2.1-or-later", ("lgpl21-free-program",)),
    ("LGPL-3.0-or-later", ("lgpl3-free",)),
    ("LGPL-3.0-or-later", ("lgpl3-free-program",)),
    ("AGPL-3.0-or-later", ("agpl3-free",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("EPL-1.0", ("epl1-notice",)),
    ("EPL-2.0", ("epl2-notice",)),
    ("EPL-2.0", ("epl2-notice-http",)),
    ("EPL-2.0", ("epl2-notice-v",)),
    ("Unlicense", ("unlicense",)),
    ("MPL-2.0", ("mpl-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC0-1.0", ("cc0-notice",)),
)
# A rule gives way to the one that extends it.
EXTENDED_BY = {"BSD-2-Clause": "BSD-3-Clause"}

_KNOWN = {text: name for name, text in SENTENCES.items()}
# The word sequences that known sentences begin with, themselves included.
_BEGINNINGS = {text[:m.start()] for text in _KNOWN for m in re.finditer(r" |$", text)}
# Known sentences begin and end at these places only: punctuation before white space, line ends, and numbers of list items.
_CUT = re.compile(r"[.;:!?](?=\s|$)|\n\s*(?:(?:dnl|rem|REM)\b)?|(?=\b\d\.\s+[A-Z])|(?<=\b\w\))\s")
_OTHER = re.compile(r"[^a-z0-9\n]+")
# BSD texts put their owner's name here.
_OWNER = re.compile(r"(?<=\bneither)\s+the\s+name\s+of\s.{1,200}?\snor\s", re.S)
# Words that every known sentence has one of; texts without any are done at once.
_HINT = re.compile(r"licen[sc]e|permi|copyright|redistribut|warrant|cc0|unencumbered", re.I)


def sentence_ids(text: str | None) -> list[str]:
    """Identifiers of the known sentences of a text in order.

    A known sentence may have punctuation inside, be wrapped over lines and stand in a comment, whose marks don't count. It
    begins and ends with a sentence, a line or a list item of the text. One that lies in another is named too.
    """
    if not text or not _HINT.search(text):
        return []
    plain = _OWNER.sub(" the name of the copyright holder nor ", _OTHER.sub(" ", _CUT.sub("\n", text).lower()))
    parts = [x for x in map(str.strip, plain.split("\n")) if x]
    found = []
    for i, held in enumerate(parts):
        while held in _BEGINNINGS:
            if held in _KNOWN:
                found.append(_KNOWN[held])
            i += 1
            if i == len(parts):
                break
            held += " " + parts[i]
    return found


def licences_of(ids: list[str]) -> list[str]:
    """Licences whose rule occurs in the sequence as a subsequence, by name."""
    out = set()
    for name, rule in RULES:
        rest = iter(ids)
        if all(s in rest for s in rule):
            out.add(name)
    return sorted(x for x in out if EXTENDED_BY.get(x) not in out)


def scan_licences(docs: DataFrame) -> DataFrame:
    """``sentences`` and ``licences`` of every document row; both are empty where none is known or text is null."""

    def make():
        def step(batch):
            ids = [sentence_ids(t) for t in batch.column("text").to_pylist()]
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.list_(pa.string())), pa.array(map(licences_of, ids), pa.list_(pa.string()))],
                ["doc_id", "sentences", "licences"])

        return step

    return map_texts(docs.select("doc_id", "text"), make, f"doc_id {id_type(docs)}, sentences array<string>, licences array<string>")
