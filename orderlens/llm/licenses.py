"""Licence recognition by rules over known sentences.

Sentences that licence notices consist of have identifiers.  A text's words are
searched for whole known sentences, on one line or wrapped over several, also
inside comments.  A document's identifiers, in text order, are matched against
ordered rules, the most specific first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known licence sentences by identifier.
SENTENCES = {
    "mit-name": "MIT License",
    "mit-name-the": "The MIT License",
    "mit-released": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "apache-licensed": "Licensed under the Apache License, Version 2.0",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-warranty": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    "gpl-3-work": "This work is licensed under the GNU General Public License, version 3",
    "gpl-2-work": "This work is licensed under the GNU General Public License, version 2",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-author": "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission",
    "lgpl-2.1-free": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl-3-free": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "epl-2": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "mpl-source": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-nc-sa": "Licensed under CC BY-NC-SA 4.0",
    "cc-by-nd": "Licensed under CC BY-ND 4.0",
    "cc0": "Licensed under CC0 1.0",
}
#: Rules in order: licence and the identifiers that must follow each other.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-author")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-header", "apache-copy")),
    ("Apache-2.0", ("apache-header",)),
    ("Apache-2.0", ("apache-licensed",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-released",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-name",)),
    ("MIT", ("mit-name-the",)),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("GPL-2.0-or-later", ("gpl-2-free",)),
    ("GPL-3.0-only", ("gpl-3-work",)),
    ("GPL-2.0-only", ("gpl-2-work",)),
    ("LGPL-2.1-or-later", ("lgpl-2.1-free",)),
    ("LGPL-3.0-or-later", ("lgpl-3-free",)),
    ("AGPL-3.0-or-later", ("agpl-free",)),
    ("EPL-2.0", ("epl-2",)),
    ("Zlib", ("zlib-grant",)),
    ("ISC", ("isc-grant",)),
    ("MPL-2.0", ("mpl-source",)),
    ("Unlicense", ("unlicense",)),
    ("CC-BY-NC-SA-4.0", ("cc-by-nc-sa",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-ND-4.0", ("cc-by-nd",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC0-1.0", ("cc0",)),
)

# Source files often name their licence by a tag only.
TAGGED = tuple(dict.fromkeys(name for name, _ in RULES))
SENTENCES |= {f"tag-{name}": f"SPDX-License-Identifier: {name}" for name in TAGGED}
RULES += tuple((name, (f"tag-{name}",)) for name in TAGGED)
#: Words around a name that each notice fills in, and the name in the known sentence.
NAME_BETWEEN = ("neither the name of", "nor the names of its contributors", "the copyright holder")


def marked_lines(text: Column) -> Column:
    """Lower-case words with one space for everything between them, but line breaks kept.

    Comment marks at the start of lines go.  A sentence that ends at a full
    stop, question or exclamation mark before white space is followed by an
    empty line, like a paragraph.
    """
    lines = F.concat(F.lit("\n"), F.lower(text), F.lit("\n"))
    bare = F.regexp_replace(lines, r"\n[^\p{L}\p{N}\n]*+(?:(?:rem|dnl)(?![\p{L}\p{N}])[^\p{L}\p{N}\n]*+)?+", "\n")
    plain = F.regexp_replace(F.regexp_replace(bare, r"[.!?](?=\s)", "\n\n"), r"[^\p{L}\p{N}\n]+", " ")
    before, after = (words.replace(" ", r"\s{1,3}") for words in NAME_BETWEEN[:2])
    named = F.regexp_replace(plain, rf"({before})\s{{1,3}}(?:[\p{{L}}\p{{N}}]+\s{{1,3}}){{1,20}}?({after})", f"$1 {NAME_BETWEEN[2]} $2")
    return F.when(plain.contains("neither"), named).otherwise(plain)


def _known() -> dict[str, str]:
    """Identifiers by their sentence's words, the longest first.  A sentence with a full stop inside is known by its longest part."""
    words = {" ".join(re.findall(r"[^\W_]+", max(re.split(r"[.!?]+(?=\s|$)", text), key=len).lower())): i for i, text in SENTENCES.items()}
    return dict(sorted(words.items(), key=lambda known: -len(known[0])))


def known_sentences(text: Column) -> Column:
    """Identifiers of the known sentences in a text, in order.

    They begin and end where a line or a sentence does, and single line breaks inside them count as spaces.
    """
    known = _known()
    any_known = "|".join(words.replace(" ", r"(?: \n?|\n)") for words in known)
    found = F.regexp_extract_all(marked_lines(text), F.lit(rf"\n ?({any_known})(?= ?\n)"), F.lit(1))
    ids = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    return F.transform(found, lambda words: ids[F.regexp_replace(words, r"\s+", " ")])


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences that each whole text names.

    Returns one row per id: doc_id, licenses (distinct, in rule order) and
    sentence_ids (the known sentences found, in text order).  Texts without
    known sentences, null and empty ones have empty lists.  Rows that repeat an
    id are one document, and rows without an id are one as well.  Other columns
    are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = texts.select("doc_id", F.coalesce(known_sentences(F.col("text")), F.array().cast("array<string>")).alias("ids"))
    # Equal rows give one list; different texts of one id follow each other.
    grouped = found.groupBy("doc_id").agg(F.flatten(F.array_sort(F.collect_set("ids"))).alias("sentence_ids"))
    order = F.concat(F.lit(","), F.array_join("sentence_ids", ","), F.lit(","))
    matched = [F.when(order.contains(f",{','.join(ids)},"), F.lit(name)) for name, ids in RULES]
    licenses = F.array_distinct(F.array_compact(F.array(*matched)))
    # Three-clause texts also contain the two-clause sequence.
    licenses = F.when(F.array_contains(licenses, "BSD-3-Clause"), F.array_remove(licenses, "BSD-2-Clause")).otherwise(licenses)
    return grouped.select("doc_id", licenses.alias("licenses"), "sentence_ids")
