"""Licence expressions in single lines, and texts that would exhaust a recursive matcher."""

import re

import pytest

from hashtide.llm.licence_scan import scan_licences

SCHEMA = "doc_id long, text string"

EXPRESSIONS = {
    "MIT": ["MIT"],
    "(MIT OR Apache-2.0)": ["MIT", "Apache-2.0"],
    "((MIT or Apache-2.0) AND BSD-3-Clause) */": ["MIT", "Apache-2.0", "BSD-3-Clause"],
    "GPL-2.0-only WITH Classpath-exception-2.0 OR EPL-2.0": ["GPL-2.0-only", "EPL-2.0"],
    "MIT. This file is OR was new": ["MIT"],
    "MIT and more words AND Zlib": ["MIT", "more"],
    "LGPL-2.1+ -->": ["LGPL-2.1-or-later"],
    "NONE": [],
    "-- OR MIT": [],
    "MIT AND": ["MIT"],
    "LicenseRef-" + "x" * 3000: ["LicenseRef-" + "x" * 3000],
}


def plain_reading(line):
    """The same rules as a loop over words."""
    out, words = [], re.sub(r"[()\t]", " ", line).split()
    for i, word in enumerate(words):
        if i % 2:
            if word.upper() not in ("AND", "OR", "WITH"):
                break
            continue
        found = re.match(r"[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?", word)
        if found and not (i and words[i - 1].upper() == "WITH"):
            out.append(found[0])
        if not found or found[0] != word:
            break
    out = [re.sub(r"(?i)^([AL]?GPL-[0-9.]+)\+$", r"\1-or-later", x) for x in out]
    return [x for x in out if x.upper() not in ("NONE", "NOASSERTION")]


def found(spark, lines):
    frame = spark.createDataFrame([(i, f"# SPDX-License-Identifier: {line}\ncode") for i, line in enumerate(lines)], SCHEMA)
    got = {r["doc_id"]: [s[5:] for s in r["sentences"] if s.startswith("spdx:")] for r in scan_licences(frame).collect()}
    return [got.get(i, []) for i in range(len(lines))]


def test_expressions(spark):
    assert found(spark, list(EXPRESSIONS)) == list(EXPRESSIONS.values()) == [plain_reading(e) for e in EXPRESSIONS]


def test_random_expressions(spark):
    import random

    rng = random.Random(1)
    parts = ["MIT", "GPL-3.0+", "and", "OR", "WITH", "(", ")", "x.", "-", "NONE", "Zlib", "\t"]
    lines = [" ".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(300)]
    assert found(spark, lines) == [plain_reading(e) for e in lines]


@pytest.mark.parametrize("text", [
    "SPDX-License-Identifier: " + " OR ".join(["MIT", "Zlib"] * 15_000),
    "SPDX-License-Identifier:" + " (" * 30_000 + "MIT OR Zlib" + ") " * 30_000,
    "MIT License." + " \n" * 500_000 + "SPDX-License-Identifier: Zlib",
    "licensed under " * 50_000 + "\nSPDX-License-Identifier: Zlib OR MIT",
])
def test_long_texts(spark, text):
    row = scan_licences(spark.createDataFrame([(1, text)], SCHEMA)).first()
    assert row["licences"] == ["MIT", "Zlib"]
