"""Recognise licences in texts from their sentences.

A text is normalised (lower case, letters, digits and inner dots) with a mark
where a sentence or a line ends. Known licence sentences are found where they
lie between two marks, whatever marks are inside them, so wrapped lines, colons
and semicolons do not hide them. That gives a sequence of identifiers. Ordered
rules then name the licences: a rule is a run of identifiers, longer rules come
first, and a matched run is used up.

Only DataFrame functions. A text is handled within its row, so nothing is
shuffled; texts without any word that licences use are passed over early.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parts of known sentences that vary; <the> and <under> stand for the words before a licence's name.
GAP = r"[ \n]"
VARIABLE = {
    "<program>": r"[^\n]{1,80}?" + GAP,
    "<name>": r"(?s:.{1,300}?)" + GAP,
    "<the>": "(?:the[ \\n])?",
    "<under>": r"(?:(?:this|the)[ \n][a-z]+[ \n]is[ \n])?(?:licensed|released|distributed|published|available)[ \n]under[ \n](?:(?:the[ \n]terms[ \n]of[ \n])?(?:the|an?)[ \n])?",
}


def _named(*names: str) -> list[str]:
    """Sentences that are a licence's name or put something under it."""
    return [f"{before} {name}" for name in names for before in ("<the>", "<under>")]


# Known sentences by identifier. Case and punctuation do not matter.
SENTENCES = {
    "mit-name": _named("MIT License", "MIT License (MIT)"),
    "apache-name": [
        *_named("Apache License, Version 2.0", 'Apache License, Version 2.0 (the "License")', "Apache License 2.0", "Apache 2.0 License"),
        "Apache License Version 2.0, January 2004",
    ],
    "cc0-name": ["<under> CC0 1.0", *_named("CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"), "released into the public domain"],
    "reserved": ["All rights reserved"],
    "mit-grant": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    ],
    "mit-notice": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "The above copyright notice and this permission notice (including the next paragraph) shall be included in all copies or substantial portions of the Software.",
    ],
    "isc-grant": [
        f"Permission to use, copy, modify, {way} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
        for way in ("and/or", "and")
    ],
    "0bsd-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    ],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    ],
    "bsd-advert": ["All advertising materials mentioning features or use of this software must display the following acknowledgement:"],
    "bsd-endorse": [
        f"{start} <name> {verb} be used to endorse or promote products derived from this software without specific prior written permission."
        for start, verb in (("Neither the name of", "may"), ("Neither the names of", "may"), ("The name of", "may not"), ("The names of", "may not"))
    ],
    "apache-comply": ["you may not use this file except in compliance with the License."],
    "mpl2-name": [
        *_named("Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "epl2-name": [
        *_named("Eclipse Public License - v 2.0", "Eclipse Public License 2.0"),
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0 which is available at http://www.eclipse.org/legal/epl-2.0.",
    ],
    "boost-name": _named("Boost Software License, Version 1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    "zlib-grant": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    ],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
}
# Runs of identifiers and the licence they mean. Longer runs win.
RULES = [
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advert", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-name", "mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-name", "apache-comply"]),
    ("Apache-2.0", ["apache-name"]),
    ("MIT", ["mit-name"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("MPL-2.0", ["mpl2-name"]),
    ("EPL-2.0", ["epl2-name"]),
    ("BSL-1.0", ["boost-name"]),
    ("Zlib", ["zlib-grant"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0-name"]),
    ("all-rights-reserved", ["reserved"]),
]
# GNU licences: short and long name, version in texts and in the licence's identifier, date in the title.
GNU = [
    ("GPL", "General", "2", "2.0", "June 1991"), ("GPL", "General", "3", "3.0", "29 June 2007"), ("LGPL", "Library General", "2", "2.0", "June 1991"),
    ("LGPL", "Lesser General", "2.1", "2.1", "February 1999"), ("LGPL", "Lesser General", "3", "3.0", "29 June 2007"),
    ("AGPL", "Affero General", "3", "3.0", "19 November 2007"),
]
for short, long, version, number, date in GNU:
    key, full = f"{short.lower()}{version}", f"GNU {long} Public License"
    free = f"<program> is free software: you can redistribute it and/or modify it under the terms of the {full}"
    by = "as published by the Free Software Foundation"
    later = "or (at your option) any later version"
    names = [f"{full}, version {version}", f"{full} v{version}", f"{full} v{number}", f"{short}v{version}"]
    SENTENCES[f"{key}-name"] = [*_named(*dict.fromkeys(names)), f"{full} Version {version}, {date}"]
    SENTENCES[f"{key}-later"] = [
        f"{free} {by}, either version {version} of the License, {later}.", f"{free} {by}; version {version} of the License, {later}.",
        *_named(*[f"{name} or {end}" for name in dict.fromkeys(names) for end in ("later", "any later version", "(at your option) any later version")]),
    ]
    SENTENCES[f"{key}-only"] = [f"{free} {by}, version {version} of the License.", f"{free} {by}, version {version}.", f"{free} version {version} {by}."]
    RULES += [(f"{short}-{number}", [f"{key}-name"]), (f"{short}-{number}-or-later", [f"{key}-later"]), (f"{short}-{number}-only", [f"{key}-only"])]
for kind in ("", "-NonCommercial", "-ShareAlike", "-NoDerivatives", "-NonCommercial-ShareAlike", "-NonCommercial-NoDerivatives"):
    short = "BY" + kind.replace("NonCommercial", "NC").replace("ShareAlike", "SA").replace("NoDerivatives", "ND")
    for version, scope in (("4.0", "International"), ("3.0", "Unported")):
        key = f"cc-{short.lower()}-name" if version == "4.0" else f"cc-{short.lower()}-{version}-name"
        full = f"Creative Commons Attribution{kind} {version}"
        SENTENCES[key] = [f"<under> CC {short} {version}", *_named(f"{full} {scope} License", f"{full} {scope}", f"{full} License")]
        RULES.append((f"CC-{short}-{version}", [key]))
# Every known sentence has one of these words.
HINT = r"(?i)licen[cs]e|copyright|permission|redistribut|free\W+software|rights\W+reserved|public\W+domain|creative\W+commons|gplv|cc0|advertising"
# A line such as "SPDX-License-Identifier: (MIT OR Apache-2.0)", and one licence identifier in it.
EXPRESSION = r"(?i)SPDX-License-Identifier:[ \t]*([^\r\n]*)"
IDENTIFIER = r"^[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?"


def _marked(text: Column) -> Column:
    """Words of a text between single blanks, or line feeds where a sentence or a line ends; also one at each end."""
    marked = F.regexp_replace(F.concat(F.lit("\n"), F.lower(text), F.lit("\n")), r"""[.;:!?]["')\]”’]{0,3}\s""", "\n")
    plain = F.regexp_replace(marked, r"\.(?![\p{L}\p{N}])|(?<![\p{L}\p{N}])\.", " ")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}.\n]+", " ")
    return F.regexp_replace(plain, r" ?\n[ \n]*", "\n")


def _pattern(sentence: str) -> str:
    """Expression for a known sentence in a marked text."""
    parts = re.findall(r"<[a-z]+>|[^\W_]+(?:\.[^\W_]+)*", sentence)
    return "".join(VARIABLE.get(part) or re.escape(part.lower()) + GAP for part in parts).removesuffix(GAP)


def _expression_ids(line: Column) -> Column:
    """Identifiers of a licence expression, in order; whatever follows the expression is passed over.

    Identifiers and operators take turns. The expression ends at the first word
    that is out of turn or, like "MIT.", goes on after its identifier.
    """
    words = F.filter(F.split(F.translate(line, "()\t", "   "), " +"), lambda w: w != "")
    fits = lambda w, i: F.when(i % 2 == 0, w.rlike(IDENTIFIER + "$")).otherwise(F.upper(w).isin("AND", "OR", "WITH"))

    def named(w: Column, end: Column) -> Column:
        exception = lambda i: F.coalesce(F.upper(F.get(w, i - 1)) == "WITH", F.lit(False))
        return F.transform(w, lambda x, i: F.when((i <= end) & (i % 2 == 0) & ~exception(i), F.regexp_extract(x, IDENTIFIER, 0)).otherwise(""))

    def read(w: Column) -> Column:
        ends = F.transform(w, lambda x, i: F.when(~fits(x, i), i))
        return F.transform(F.array(F.coalesce(F.array_min(ends), F.size(w))), lambda end: named(w, end))[0]

    return F.filter(F.transform(F.array(words), read)[0], lambda x: x != "")


def _declared(text: Column) -> Column:
    """Licence identifiers in the SPDX lines of a text, in order; exceptions after WITH are left out."""
    ids = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(EXPRESSION), F.lit(1)), _expression_ids))
    ids = F.transform(ids, lambda x: F.regexp_replace(x, r"(?i)^([AL]?GPL-[0-9.]+)\+$", "$1-or-later"))
    return F.filter(ids, lambda x: ~F.upper(x).isin("NONE", "NOASSERTION"))


def known_sentences(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order, then "spdx:" and the licence for each one its SPDX lines name.

    Numbering such as "1." is skipped.
    """
    patterns = {name: [_pattern(form) for form in forms] for name, forms in SENTENCES.items()}
    # Of sentences that start alike, the longest counts.
    every = "|".join(sorted((p for forms in patterns.values() for p in forms), key=len, reverse=True))
    found = F.regexp_extract_all(_marked(text), F.lit(rf"(?<=\n)(?:{every})(?=\n)"), F.lit(0))
    named = lambda s: F.coalesce(*[F.when(s.rlike(rf"\A(?:{'|'.join(forms)})\z"), F.lit(name)) for name, forms in patterns.items()])
    return F.concat(F.transform(found, named), F.transform(_declared(text), lambda x: F.concat(F.lit("spdx:"), x)))


def licences(sentences: Column) -> Column:
    """Licences that the rules read from a sequence of sentence identifiers, each once, sorted."""
    start = F.struct(F.concat(F.lit(" "), F.array_join(sentences, "  "), F.lit(" ")).alias("rest"), F.array().cast("array<string>").alias("found"))
    ordered = sorted(RULES, key=lambda r: -len(r[1]))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(" " + "  ".join(run) + " ").alias("run")) for name, run in ordered])

    def apply(state: Column, rule: Column) -> Column:
        hit = F.contains(state["rest"], rule["run"])
        return F.struct(
            F.when(hit, F.replace(state["rest"], rule["run"], F.lit(" | "))).otherwise(state["rest"]).alias("rest"),
            F.when(hit, F.concat(state["found"], F.array(rule["name"]))).otherwise(state["found"]).alias("found"),
        )

    declared = F.transform(F.filter(sentences, lambda s: s.startswith("spdx:")), lambda s: F.substr(s, F.lit(6)))
    return F.aggregate(rules, start, apply, lambda state: F.array_sort(F.array_distinct(F.concat(state["found"], declared))))


def scan_licences(documents: DataFrame) -> DataFrame:
    """Documents that hold known licence sentences: ``doc_id``, ``sentences`` (identifiers in order) and ``licences``.

    ``licences`` is empty if the sentences complete no rule. Null and empty
    texts hold none and give no row; repeated rows are judged each on its own.
    """
    found = documents.select("doc_id", "text").where(F.col("text").rlike(HINT)).select("doc_id", known_sentences(F.col("text")).alias("sentences"))
    return found.where(F.size("sentences") > 0).withColumn("licences", licences(F.col("sentences")))
