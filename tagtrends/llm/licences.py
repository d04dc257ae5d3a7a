"""Licence statements found by recognising sentences.

Known licence sentences have identifiers.  A text is cut into sentences, each
is normalised (lower case, letters and digits only, single spaces) and replaced
by its identifier or skipped.  Licences are then ordered runs of identifiers,
so text between two sentences of a licence does no harm, but a missing sentence
does.

Sentences end at ``.``, ``!`` or ``?`` before white space, but not after the ``v.`` of
a version, and at a ``:`` before a line that starts with a capital, a number or a list
letter.  Lines are read in two ways: once every line break ends a sentence, as in a
notice under a text, and once only a line without letters and digits does, as in a
licence wrapped to a line length.  Such a line may hold comment marks, so licences in
the comments of source files are read like others.

Only DataFrame functions are used, and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of public licence texts and notices, by identifier.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-short": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-use": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-copy-basis": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "apache-copy-at": "You may obtain a copy of the License at",
    "apache-address": "http://www.apache.org/licenses/LICENSE-2.0",
    "apache-basis": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "apache-see": "See the License for the specific language governing permissions and limitations under the License.",
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-share": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "gpl2-share": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-work": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "lgpl-share": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl-hope": "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "agpl-share": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "epl-terms": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "unlicense-domain": "This is free and unencumbered software released into the public domain.",
    "cc0-dedicated": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",
    "zlib-warranty": "This software is provided 'as-is', without any express or implied warranty.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "boost-notice": "Distributed under the Boost Software License, Version 1.0.",
    "rights-reserved": "All rights reserved.",
}

# Licences that source files name by a tag with their SPDX identifier.
TAGGED = """Apache-2.0 MIT ISC BSD-2-Clause BSD-3-Clause GPL-2.0-only GPL-2.0-or-later GPL-3.0-only GPL-3.0-or-later LGPL-2.1-only LGPL-2.1-or-later
LGPL-3.0-only LGPL-3.0-or-later AGPL-3.0-only AGPL-3.0-or-later MPL-2.0 EPL-2.0 Unlicense CC0-1.0 Zlib BSL-1.0 CC-BY-4.0 CC-BY-SA-4.0 CC-BY-NC-4.0""".split()
SENTENCES |= {f"spdx-{name}": f"SPDX-License-Identifier: {name}" for name in TAGGED}

# Licences and the runs of sentences that state them; any one of its rules is enough.
RULES = (
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-use", "apache-copy-basis", "apache-see")),
    ("Apache-2.0", ("apache-use", "apache-copy", "apache-basis", "apache-see")),
    ("Apache-2.0", ("apache-use", "apache-copy-at", "apache-address", "apache-basis", "apache-see")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-grant", "mit-condition", "mit-warranty")),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0", ("gpl3-notice",)),
    ("GPL-3.0-or-later", ("gpl-share", "gpl-hope")),
    ("GPL-2.0-or-later", ("gpl2-share", "gpl-hope")),
    ("MPL-2.0", ("mpl-terms",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-work",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-4.0", ("cc-by-work",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-work",)),
    ("LGPL-2.1-or-later", ("lgpl-share", "lgpl-hope")),
    ("AGPL-3.0-or-later", ("agpl-share", "gpl-hope")),
    ("EPL-2.0", ("epl-terms",)),
    ("Unlicense", ("unlicense-domain",)),
    ("CC0-1.0", ("cc0-dedicated",)),
    ("Zlib", ("zlib-warranty", "zlib-grant")),
    ("BSL-1.0", ("boost-notice",)),
    *((name, (f"spdx-{name}",)) for name in TAGGED),
    ("All-Rights-Reserved", ("rights-reserved",)),
)

# Every known sentence holds one of these, so texts without them need no cutting.
ANCHORS = "(?i)licen[cs]e|permission|copyright|warrant|redistribut|reserved|public domain"

SENTENCE_END = r"(?<=[.!?])(?<!\b[vV]\.)\s+|(?<=:)[^\S\n]*\n(?=[^\p{L}\p{N}]*(?:\p{Lu}|\p{N}|\p{L}[.)]))"
LINE_END = r"\n\s*"
PARAGRAPH_END = r"\n(?:[^\p{L}\p{N}\n]*\n)+"


def normalised(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def find_licences(docs: DataFrame, text: str = "text", rules: tuple = RULES, sentences: dict[str, str] = SENTENCES) -> DataFrame:
    """Add ``licences`` and ``licence_sentences`` to every row; columns of these names are replaced.

    Both are arrays without repeats, in rule order and in order of appearance, and
    are empty for null and empty texts and for texts that state no known licence.
    A licence whose whole run of sentences is part of a longer matched run, as
    BSD-2-Clause in BSD-3-Clause, is reported only as the longer one.
    """
    names = list(sentences)
    known = F.array(*[normalised(F.lit(sentences[n])) for n in names])
    body = docs[f"`{text}`"]

    def identified(ends: str) -> Column:
        ids = F.transform(F.split(body, ends), lambda s: F.array_position(known, normalised(s)).cast("int"))
        return F.filter(ids, lambda i: i > 0)

    # A run of identifiers is searched as text: each is written as <number>.
    as_run = lambda ids: F.array_join(F.transform(ids, lambda i: F.concat(F.lit("<"), i.cast("string"), F.lit(">"))), "")
    by_line, by_paragraph = identified(f"{SENTENCE_END}|{LINE_END}"), identified(f"{SENTENCE_END}|{PARAGRAPH_END}")
    kept = F.struct(*[docs[f"`{c}`"] for c in docs.columns if c not in ("licences", "licence_sentences")]).alias("kept")
    found = docs.select(kept, F.when(body.rlike(ANCHORS), F.struct(by_line.alias("a"), by_paragraph.alias("b"))).alias("_ids"))
    found = found.withColumn("_runs", F.concat(as_run(F.col("_ids.a")), F.lit(" "), as_run(F.col("_ids.b"))))

    def stated(name: str, run: tuple[str, ...]) -> Column:
        written = lambda r: "".join(f"<{names.index(x) + 1}>" for x in r)
        longer = [written(r) for other, r in rules if other != name and len(r) > len(run) and written(run) in written(r)]
        rest = F.col("_runs")
        for one in longer:
            rest = F.replace(rest, F.lit(one), F.lit(" "))
        return F.when(rest.contains(written(run)), F.lit(name))

    licences = F.array_distinct(F.array_compact(F.array(*[stated(*rule) for rule in rules])))
    ids = F.array_distinct(F.concat("_ids.a", "_ids.b"))
    labels = F.transform(ids, lambda i: F.element_at(F.array(*[F.lit(n) for n in names]), i))
    none = F.array().cast("array<string>")
    return found.select("kept.*", F.coalesce(F.when(F.col("_runs") != " ", licences), none).alias("licences"), F.coalesce(labels, none).alias("licence_sentences"))
