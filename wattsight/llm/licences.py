"""Licences named or quoted in documents, recognised sentence by sentence.

Every sentence of a text is normalised and looked up among known licence
sentences. A sentence that is none of them may still name a licence: as a
heading, in an identifier tag, or where it says what something is released
under. The identifiers found, in text order, are then matched with rules, each
an ordered sequence of identifiers. Wrapped lines, letter case and punctuation
do not matter, and other sentences may stand before or after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm.corpus import corpus_table, whole_text

#: Known licence sentences by identifier, as their licences print them.
SENTENCES = {
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"
    ],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"],
    "as-is-software": [
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT"
    ],
    "isc-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
    ],
    "apache-header": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License"
    ],
    "apache-as-is": [
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"
    ],
    "gpl-grant-3": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"
    ],
    "gpl-grant-2": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version"
    ],
    "gpl-no-warranty": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"
    ],
    "bsd-no-endorsement": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"
    ],
    "lgpl-grant-21": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version"
    ],
    "agpl-grant-3": [
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"
    ],
    "mpl-header": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "unlicense-grant": ["This is free and unencumbered software released into the public domain"],
    "rights-reserved": ["All rights reserved"],
}

#: Usual names of licences, by their SPDX identifier.
NAMES = {
    "MIT": ["MIT", "MIT License", "Expat License"],
    "Apache-2.0": ["Apache-2.0", "Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache 2", "Apache License v2.0", "Apache Software License 2.0"],
    "BSD-2-Clause": ["BSD-2-Clause", "BSD 2-Clause License", "2-clause BSD License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD-3-Clause", "BSD 3-Clause License", "3-clause BSD License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC", "ISC License"],
    "Zlib": ["Zlib", "zlib License"],
    "BSL-1.0": ["BSL-1.0", "Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "GPL-2.0-only": ["GPL-2.0-only", "GPL-2.0", "GPLv2", "GPL v2", "GNU GPL v2", "GNU General Public License v2.0", "GNU General Public License, version 2"],
    "GPL-2.0-or-later": ["GPL-2.0-or-later", "GPLv2 or later", "GNU General Public License, version 2 or later"],
    "GPL-3.0-only": ["GPL-3.0-only", "GPL-3.0", "GPLv3", "GPL v3", "GNU GPL v3", "GNU GPLv3", "GNU General Public License v3.0", "GNU General Public License, version 3"],
    "GPL-3.0-or-later": ["GPL-3.0-or-later", "GPLv3 or later", "GNU General Public License, version 3 or later"],
    "LGPL-2.1-only": ["LGPL-2.1-only", "LGPL-2.1", "LGPLv2.1", "GNU Lesser General Public License v2.1", "GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0-only": ["LGPL-3.0-only", "LGPL-3.0", "LGPLv3", "GNU LGPL v3", "GNU Lesser General Public License v3.0", "GNU Lesser General Public License, version 3"],
    "AGPL-3.0-only": ["AGPL-3.0-only", "AGPL-3.0", "AGPLv3", "GNU AGPL v3", "GNU Affero General Public License v3.0", "GNU Affero General Public License, version 3"],
    "MPL-2.0": ["MPL-2.0", "MPL 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "EPL-2.0": ["EPL-2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License - v 2.0"],
    "Unlicense": ["Unlicense", "The Unlicense"],
    "CC0-1.0": ["CC0-1.0", "CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-3.0": ["CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike 3.0", "Creative Commons Attribution-ShareAlike 3.0 Unported License"],
}

#: What stands before a licence's name in a notice, and every text with a notice holds one of these words.
GRANT = "(?:licen[sc]ed|released|distributed|redistributed|available|published|provided|covered|shared) (?:under|by|with)"
NOTICE_WORDS = "licen[sc]e|gpl|(?:released|distributed|available|published|provided|covered|shared)\\s+(?:under|by|with)"

#: Rules in order of precedence: licence, whole text or mention, and the sentences in their order.
RULES = [
    ("BSD-3-Clause", "text", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-no-endorsement"]),
    ("BSD-2-Clause", "text", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", "text", ["mit-grant", "mit-notice", "as-is-software"]),
    ("ISC", "text", ["isc-grant"]),
    ("Apache-2.0", "text", ["apache-header", "apache-as-is"]),
    ("GPL-3.0-or-later", "text", ["gpl-grant-3", "gpl-no-warranty"]),
    ("GPL-2.0-or-later", "text", ["gpl-grant-2", "gpl-no-warranty"]),
    ("LGPL-2.1-or-later", "mention", ["lgpl-grant-21"]),
    ("AGPL-3.0-or-later", "mention", ["agpl-grant-3"]),
    ("GPL-3.0-or-later", "mention", ["gpl-grant-3"]),
    ("GPL-2.0-or-later", "mention", ["gpl-grant-2"]),
    ("Apache-2.0", "mention", ["apache-header"]),
    ("MPL-2.0", "mention", ["mpl-header"]),
    ("Unlicense", "mention", ["unlicense-grant"]),
    *[(licence, "mention", [f"{licence}-name"]) for licence in NAMES],
    ("All-Rights-Reserved", "mention", ["rights-reserved"]),
]


def _normalised(sentence: Column) -> Column:
    """Everything but letters and digits becomes one space; none at the ends. A plus behind a version means later ones too."""
    return F.btrim(F.regexp_replace(F.regexp_replace(sentence, r"(?<=\d)\+", " or later"), r"[^\p{L}\p{N}]+", " "))


def telling_words(forms: list[str]) -> list[str]:
    """Words of which every normalised sentence holds one, so a text without them has none of the sentences."""
    words: list[str] = []
    for form in sorted(forms, key=len):
        if not any(word in form for word in words):
            words.append(max(form.split(), key=len))
    return words


def named_licence(sentence: Column, names: dict[str, list[str]]) -> Column:
    """``<licence>-name`` if a normalised sentence names a licence, else NULL.

    It does as a heading that begins with the name, after ``license`` or an
    identifier tag, or where it says that something is released under it.
    """
    forms = {_plain(form): f"{licence}-name" for licence, usual in names.items() for form in usual}
    ordered = sorted(forms, key=len, reverse=True)
    headings = [form for form in ordered if "licen" in form]
    grant = rf"(?<!\bnot ){GRANT} (?:(?:the|a|an|terms|conditions|and|of|version) )*"
    tag = "^(?:[a-z]+ )?(?:spdx license identifier|licen[sc]e) "
    name = F.regexp_extract(sentence, rf"(?:{grant}|{tag})({'|'.join(ordered)})(?= |$)", 1)
    heading = F.regexp_extract(sentence, rf"^(?:the )?({'|'.join(headings)})(?= |$)", 1)
    known = F.create_map(*[F.lit(x) for pair in forms.items() for x in pair])
    return F.element_at(known, F.when(name != "", name).otherwise(heading))


def sentence_identifiers(text: Column, sentences: dict[str, list[str]] = SENTENCES, names: dict[str, list[str]] | None = None) -> Column:
    """Identifiers of the known sentences of a text, in order, and of those that name one of the licences ``names``.

    A sentence ends at ``.``, ``!``, ``?`` or ``:`` followed by white space, or
    at an empty line; a colon after ``license`` or ``identifier`` and the point of ``v.`` end none. A
    sentence that is unknown as a whole is looked up line by line, which catches
    notices beside lines that lack their full stop.
    """
    known_forms = {_plain(form): name for name, forms in sentences.items() for form in forms if _plain(form)}
    telling = "|".join([*telling_words(list(known_forms)), *([NOTICE_WORDS] if names else [])])
    if not telling:
        return F.array().cast("array<string>")
    known = F.create_map(*[F.lit(x) for pair in known_forms.items() for x in pair]) if known_forms else None

    def identifier(sentence: Column) -> Column:
        plain = _normalised(sentence)
        return F.coalesce(*([F.element_at(known, plain)] if known_forms else []), *([named_licence(plain, names)] if names else []))

    text = F.lower(text)
    parts = F.split(text, r"(?<=[.!?:])(?<! v\.)(?<!(?:licen[sc]e|identifier)[\"']?:)\s+|\n\s*\n")

    def identifiers(part: Column) -> Column:
        lines = F.filter(F.transform(F.split(part, "\n"), identifier), lambda name: name.isNotNull())
        whole = identifier(part)
        return F.when(whole.isNotNull(), F.array(whole)).otherwise(lines)

    found = F.flatten(F.transform(F.filter(parts, lambda part: part.rlike(telling)), identifiers))
    return F.when(text.rlike(telling), found).otherwise(F.array().cast("array<string>"))


def _plain(sentence: str) -> str:
    return " ".join("".join(c if c.isalnum() else " " for c in sentence.lower()).split())


def licence_scan(
    documents: DataFrame, sentences: dict[str, list[str]] = SENTENCES, rules: list[tuple] = RULES, names: dict[str, list[str]] | None = NAMES
) -> DataFrame:
    """``doc_id, sentence_ids, licences, quoted``: one row per document.

    ``licences`` names each licence whose rule matches, in rule order, once;
    ``quoted`` those whose whole text stands in the document. A rule matches
    where its sentences follow each other with no other licence sentence in
    between. Null and empty texts have no licence. An empty table gives an
    empty result.
    """
    found = documents.select("doc_id", sentence_identifiers(whole_text(), sentences, names).alias("sentence_ids"))
    trail = F.concat(F.lit(" "), F.array_join("sentence_ids", " "), F.lit(" "))
    for ids in (ids for _, kind, ids in rules if kind == "text"):
        trail = F.replace(trail, F.lit(f" rights-reserved {' '.join(ids)} "), F.lit(f" {' '.join(ids)} "))

    def matching(kinds: tuple[str, ...]) -> Column:
        names = [F.when(F.contains(trail, F.lit(f" {' '.join(ids)} ")), name) for name, kind, ids in rules if kind in kinds]
        return F.array_distinct(F.array_compact(F.array(*names)))

    return found.select("doc_id", "sentence_ids", matching(("text", "mention")).alias("licences"), matching(("text",)).alias("quoted"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences of every row of ``documents``."""
    return licence_scan(corpus_table(spark, tables_dir, "documents"))
