"""Finding the licences that texts state, sentence by sentence.

Licence texts are made of stock sentences. Each sentence of a document is normalised and looked up; the
identifiers found, in order, are then matched against the rules that say which sequences make up a licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from apptrail.sources.tables import read_table

# Identifier and wording of each known sentence; case, punctuation and the name of the work do not matter.
SENTENCES = (
    ("apache-2", "Licensed under the Apache License, Version 2.0."),
    ("apache-2", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("apache-compliance", "you may not use this file except in compliance with the License."),
    ("apache-copy", "You may obtain a copy of the License at"),
    ("mit-name", "Released under the MIT License."),
    ("mit-name", "Licensed under the MIT License."),
    ("mit-grant", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("mit-notice", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("isc-grant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("bsd-grant", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("bsd-source", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    ("bsd-binary", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("bsd-endorse", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-2", "This work is licensed under the GNU General Public License, version 2."),
    ("gpl-3-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("gpl-2-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("lgpl-3-or-later", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("lgpl-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("lgpl-2-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("agpl-3-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("lgpl-3", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("lgpl-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("agpl-3", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("cc0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."),
    ("cc0", "Licensed under CC0 1.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("boost", "Distributed under the Boost Software License, Version 1.0."),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0."),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0."),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0."),
    ("cc-by", "Licensed under the Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "Licensed under the Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc", "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-nd", "Licensed under the Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("cc-by-nc-sa", "Licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("cc-by-nc-nd", "Licensed under the Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("apache-2", "Apache License Version 2.0, January 2004"),
    ("apache-2", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("gpl-3", "GNU General Public License Version 3, 29 June 2007"),
    ("gpl-2", "GNU General Public License Version 2, June 1991"),
    ("lgpl-3", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("agpl-3", "GNU Affero General Public License Version 3, 19 November 2007"),
)

# The licence that a sequence of sentences makes up. The first rule that fits wins, so longer ones come first.
RULES = (
    ("Apache-2.0", ("apache-2", "apache-compliance", "apache-copy")),
    ("Apache-2.0", ("apache-2", "apache-compliance")),
    ("Apache-2.0", ("apache-2",)),
    ("MIT", ("mit-name", "mit-grant", "mit-notice")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-name",)),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0-only", ("gpl-3",)),
    ("GPL-2.0-only", ("gpl-2",)),
    ("GPL-3.0-or-later", ("gpl-3-or-later",)),
    ("GPL-2.0-or-later", ("gpl-2-or-later",)),
    ("LGPL-3.0-or-later", ("lgpl-3-or-later",)),
    ("LGPL-2.1-or-later", ("lgpl-2.1-or-later",)),
    ("LGPL-2.0-or-later", ("lgpl-2-or-later",)),
    ("AGPL-3.0-or-later", ("agpl-3-or-later",)),
    ("LGPL-3.0-only", ("lgpl-3",)),
    ("LGPL-2.1-only", ("lgpl-2.1",)),
    ("AGPL-3.0-only", ("agpl-3",)),
    ("CC0-1.0", ("cc0",)),
    ("Unlicense", ("unlicense",)),
    ("BSL-1.0", ("boost",)),
    ("MPL-2.0", ("mpl-2",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-ND-4.0", ("cc-by-nd",)),
    ("CC-BY-NC-SA-4.0", ("cc-by-nc-sa",)),
    ("CC-BY-NC-ND-4.0", ("cc-by-nc-nd",)),
)

# Source files may name any of these licences by a tag.
TAGGED = tuple(dict.fromkeys(name for name, _ in RULES))
SENTENCES += tuple((f"tag {name}", f"SPDX-License-Identifier: {name}") for name in TAGGED)
RULES += tuple((name, (f"tag {name}",)) for name in TAGGED)

# Every known sentence has one of these before its first stop, so other sentences need no look-up.
SIGNS = re.compile("licen|permission|redistribut|copyright|free software|public domain|neither the name", re.IGNORECASE)


# What may stand in the gaps of known sentences (names of works and of their owners), and what is put there instead.
GAPS = tuple((re.compile(pattern), filled) for pattern, filled in (
    (r"^(?:\d+|[a-c]) (?=redistributions|neither)", ""),
    (r"^(?:[a-z0-9]+ ){1,8}?is free software\b", "this work is free software"),
    (r"^(?:[a-z0-9]+ ){1,8}?is licensed under\b", "licensed under"),
    (r"^licensed under an? ", "licensed under the "),
    (r"^(licensed under .*) see (?:the )?(?:license|copying)\b(?: [a-z0-9]+){0,6}$", r"\1"),
    (r"^neither the name of .* nor the names of (?:its|their|the) contributors\b", "neither the name of its owner nor the names of its contributors"),
    # A name with a stop in it ("Example Inc.") ends the part of the text; the sentence goes on in the next one.
    (r"^neither the name of (?!.* nor the names of ).*", "neither the name of"),
))


def normalise(sentence: str) -> str:
    """Lower-case letters and digits in single spaces, without list numbers, comment marks and names."""
    plain = " ".join(re.findall(r"[a-z0-9]+", sentence.lower()))
    for gap, filled in GAPS:
        plain = gap.sub(filled, plain)
    return plain


KNOWN = {normalise(text): name for name, text in SENTENCES}


# What a known sentence may begin with, up to each of its words.
BEGINNINGS = {known[: m.start()] for known in KNOWN for m in re.finditer(" ", known)}


def known_sentence(first: str, parts: Sequence[str], at: int) -> tuple[str | None, int]:
    """The longest known sentence made of ``first`` and the parts from ``at`` on, and where the text goes on.

    Known sentences may hold stops themselves ("free software: you can", "v. 2.0").
    """
    found, words = (None, at), normalise(first)
    while True:
        if words in KNOWN:
            found = (KNOWN[words], at)
        if words not in BEGINNINGS or at == len(parts):
            return found
        first, at = f"{first} {parts[at]}", at + 1
        words = normalise(first)


def sentence_ids(text: str | None) -> list[str]:
    """The identifiers of the known sentences of a text, in order.

    A sentence may be wrapped over several lines; a line that ends without a full stop may also be a
    sentence by itself.
    """
    parts, found, at = re.split(r"(?<=[.!?:;])(?<!License-Identifier:)\s+|\n\s*\n", text or ""), [], 0
    while at < len(parts):
        part, at = parts[at], at + 1
        if not SIGNS.search(part):
            continue
        whole, end = known_sentence(part, parts, at)
        if not whole:
            *lines, last = part.split("\n")
            found += [k for k in (KNOWN.get(normalise(line)) for line in lines) if k]
            whole, end = known_sentence(last, parts, at) if lines else (None, at)
        found += [whole] if whole else []
        at = end
    return found


def match_rules(ids: Sequence[str]) -> list[str]:
    """The licences that a sequence of identifiers states, in order and without repeats."""
    licences, at = [], 0
    while at < len(ids):
        name, used = next(((n, len(rule)) for n, rule in RULES if tuple(ids[at : at + len(rule)]) == rule), (None, 1))
        if name:
            licences.append(name)
        at += used
    return list(dict.fromkeys(licences))


def find_licences(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``sentences`` (identifiers in order) and ``licences``. Both are empty
    for null and empty texts and those that state no licence."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [sentence_ids(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "sentences": ids, "licences": [match_rules(i) for i in ids]})

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, sentences array<string>, licences array<string>"
    return docs.select("doc_id", "text").mapInPandas(scan, schema)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document states."""
    return find_licences(read_table(spark, root, "documents"))
