import itertools
import random
import re

from hashtide.llm import licence_scan
from hashtide.llm.licence_scan import scan_licences
from hashtide.llm.main_text import Block, Model, default_model, extract_main_text, label_blocks, leaf_blocks, main_text
from hashtide.llm.sample_pages import labelled_pages
from hashtide.llm.url_filter import Rule, filter_urls

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/a">Home</a></li>
<li><a href="/b">News</a></li></ul></nav><div class="ad">Buy now.</div><article><h1>Tea &amp; milk</h1><p><b>First   line
of it.<br><p>Second &lt;one&gt;.</p><div class="comments"><p>Nice read!</p></div></article><footer>&copy; Site &middot; All.</footer>"""


def test_blocks_of_broken_markup():
    texts = [b.text for b in leaf_blocks("<p>a<p>b</div><script>var x='<p>'</script>c &amp d<!-- x --><li>e<br>f<td")]
    assert texts == ["a", "b", "c & d", "e f"]


def test_held_out_layouts():
    right = total = 0
    for blocks, labels in labelled_pages(count=150, seed=99):
        right += sum(a == b for a, b in zip(label_blocks(blocks, default_model()), labels))
        total += len(labels)
    assert right / total > 0.97


def test_article_of_a_page(spark):
    rows = [(1, "u", PAGE, 5), (2, None, None, 5), (3, "u", "", 5), (4, "u", PAGE, 5)]
    got = {r["page_id"]: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")).collect()}
    want = "Tea & milk\nFirst line of it.\nSecond <one>."
    assert [got[i]["text"] for i in (1, 2, 3, 4)] == [want, "", "", want]
    assert got[1]["n_chars"] == len(want)
    assert main_text("<nav>x</nav>" * 3, default_model()) == ""


def test_missing_end_tags_keep_the_article():
    want = main_text(PAGE, default_model())
    assert want.startswith("Tea & milk")
    icon = '<svg class="icon" viewBox="0 0 1 1"/>'
    for page in (
        PAGE.replace("</head>", ""), PAGE.replace("</head><body>", ""), PAGE.replace("<nav>", f"{icon}<nav>"),
        PAGE.replace("<nav>", f"{icon}<nav><svg><text>x</text></svg>"), PAGE.replace("<nav>", "<nav><select><option>en"), PAGE.replace("<nav>", "<nav><iframe src='/x'>"),
    ):
        assert main_text(page, default_model()) == want, page


def test_plain_containers_and_inner_footers():
    page = "<body><div class='top'><a href='/'>Home</a> <a href='/n'>News</a></div><div class='text'>The bridge was closed on Monday. " \
        "It will open again in spring.<br><br>Buses run every hour until then.</div><div class='bottom'>Contact us</div></body>"
    assert main_text(page, default_model()) == "The bridge was closed on Monday. It will open again in spring. Buses run every hour until then."
    page = "<body><article><h1>Bridge closed</h1><p>The bridge was closed on Monday.</p><p>It will open again in spring.</p>" \
        "<footer><p>Filed under transport</p></footer></article></body>"
    assert main_text(page, default_model()) == "Bridge closed\nThe bridge was closed on Monday.\nIt will open again in spring."


def test_decoding_equals_the_best_of_all_labellings():
    rng = random.Random(8)
    for _ in range(60):
        blocks = [Block("x", [f"f{rng.randint(0, 4)}"]) for _ in range(rng.randint(1, 8))]
        model = Model({f"f{i}": rng.gauss(0, 1) for i in range(5)}, ((rng.gauss(0, 1), rng.gauss(0, 1)), (rng.gauss(0, 1), rng.gauss(0, 1))))

        def score(labels):
            own = sum(model.weights[b.features[0]] for b, label in zip(blocks, labels) if label)
            return own + sum(model.moves[a][b] for a, b in zip(labels, labels[1:]))

        assert label_blocks(blocks, model) == list(max(itertools.product((0, 1), repeat=len(blocks)), key=score))


def test_corpus_pages_keep_the_article_only(spark, small):
    """Compared with the text between the article tags, which all these pages have."""
    import html

    pages = spark.read.parquet(f"{small}/pages.parquet")
    got = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    for r in pages.collect():
        inner = re.search(r"<article>(.*)</article>", r["html"], re.S)[1]
        parts = [" ".join(html.unescape(re.sub("<[a-z/][^>]*>", " ", p)).split()) for p in re.split(r"</?(?:p|h1)>", inner)]
        assert got[r["page_id"]] == "\n".join(p for p in parts if p)


RULES = [Rule("block", "net", "/"), Rule("allow", "good.net", "/en/"), Rule("allow", "org", "/")]


def test_url_rules_and_model(spark):
    rng = random.Random(6)
    word = lambda letters: "".join(rng.choices(letters, k=12))
    rows = [(i, f"http://{word('abcde')}.org/{word('abcde')}", "x") for i in range(150)]
    rows += [(1000 + i, f"http://{word('vwxyz')}.net/{word('vwxyz')}", "x") for i in range(150)]
    rows += [(2000 + i, f"http://{word('abcde')}.com/{word('abcde')}", "x") for i in range(30)]
    rows += [(3000 + i, f"http://{word('vwxyz')}.com/{word('vwxyz')}", "x") for i in range(30)]
    rows += [(5000, None, "x"), (5001, "no scheme", "x"), (5002, "HTTP://Www.GOOD.Net/en/A?q#f", "x"), (5003, "x://net?a/b", "x"), (5004, "x://good.net/EN/", "x")]
    got = {r["page_id"]: r for r in filter_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), RULES).collect()}
    assert len(got) == len(rows)
    part = lambda i: (got[i]["host"], got[i]["path"], got[i]["rule"])
    assert [part(i) for i in (5000, 5001)] == [("", "", None)] * 2
    assert part(5002) == ("www.good.net", "/en/A", "good.net/en/") and got[5002]["verdict"] == "allow"
    assert part(5003) == ("net", "", None) and part(5004) == ("good.net", "/EN/", "net/")
    held_out = [got[i]["verdict"] == ("allow" if i < 3000 else "block") for i in got if 2000 <= i < 4000]
    assert sum(held_out) / len(held_out) > 0.95


def test_urls_without_examples_are_allowed(spark):
    frame = spark.createDataFrame([(1, "http://a.com/x"), (2, None)], "page_id long, url string")
    assert {r["verdict"] for r in filter_urls(frame, []).collect()} == {"allow"}
    assert filter_urls(frame.limit(0), RULES).count() == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""


def test_licences(spark, odd_documents):
    texts = [MIT, "Some prose.\nReleased under the MIT License.\nMore.", "no title\nLicensed under CC BY-NC 4.0.", "a licence for nothing", None, ""]
    texts += ["All rights reserved. Licensed under the Apache License, Version 2.0."]
    rows = [(i, t) for i, t in enumerate(texts)]
    got = {r["doc_id"]: r["licences"] for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: ["MIT"], 1: ["MIT"], 2: ["CC-BY-NC-4.0"], 6: ["Apache-2.0", "all-rights-reserved"]}
    assert scan_licences(odd_documents).count() == 0


GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# You should have received a copy of the GNU General Public License."""


def licences_of(spark, texts):
    rows = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {r["doc_id"]: r["licences"] for r in rows}
    return [got.get(i) for i in range(len(texts))]


def test_licence_sentence_with_a_colon_inside(spark):
    assert licences_of(spark, [GPL]) == [["GPL-3.0-or-later"]]


def test_wrapped_and_single_line_licences_in_one_text(spark):
    wrapped = "Licensed under the Apache License,\nVersion 2.0."
    line = "Files without a full stop\nLicensed under CC BY-NC 4.0.\n\n"
    assert licences_of(spark, [line + MIT, line + wrapped, MIT + "\n\n" + line]) == [["CC-BY-NC-4.0", "MIT"], ["Apache-2.0", "CC-BY-NC-4.0"], ["CC-BY-NC-4.0", "MIT"]]


# The holder is made up for the test.
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:

   * Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer.
   * Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the
distribution.
   * Neither the name of Example Inc. nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission."""


def test_common_licences(spark):
    notice = GPL.replace("software:", "software;").replace("Foundation, either", "Foundation; either")
    want = {
        BSD: ["BSD-3-Clause"],
        notice.replace("version 3", "version 2"): ["GPL-2.0-or-later"],
        GPL.replace("General", "Lesser General"): ["LGPL-3.0-or-later"],
        GPL.replace("GNU General", "GNU Affero General").replace("This program", "Example"): ["AGPL-3.0-or-later"],
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not": ["MPL-2.0"],
        "// SPDX-License-Identifier: (MIT OR GPL-2.0+ WITH Classpath-exception-2.0)\nint x;": ["GPL-2.0-or-later", "MIT"],
        "<!-- SPDX-License-Identifier: EPL-2.0 -->": ["EPL-2.0"],
        "All\nrights\nreserved.": ["all-rights-reserved"],
    }
    assert licences_of(spark, list(want)) == list(want.values())


def test_every_known_sentence_and_rule(spark):
    filled = lambda form: re.sub("<name>|<program>", "Example Inc", form).replace("<the>", "The").replace("<under>", "This work is licensed under the")
    forms = [(name, filled(form)) for name, some in licence_scan.SENTENCES.items() for form in some]
    assert [form for _, form in forms if not re.search(licence_scan.HINT, form)] == []
    rows = [(i, f"Some prose.\n{form}\nMore.") for i, (_, form) in enumerate(forms)]
    got = {r["doc_id"]: r["sentences"] for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(form, got.get(i)) for i, (name, form) in enumerate(forms) if got.get(i) != [name]] == []
    assert licences_of(spark, ["\n".join(filled(licence_scan.SENTENCES[x][0]) for x in run) for _, run in licence_scan.RULES]) == [[name] for name, _ in licence_scan.RULES]
