import re
from collections import Counter

from feedlens.llm import language_id, license_scan, line_quality, page_outcomes, url_filter

from .conftest import ODD, sentence


def counts_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_counts_match_a_plain_count(make_docs):
    rows = [*ODD, (20, "a b a b a b a"), (21, "# * $\n\n# * $\n<b>"), (22, "a b"), (23, "a b c a b c d"), (24, "w w w w")]
    got = line_quality.quality_verdicts(make_docs(rows)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    want = Counter((i, *counts_of(text or "")) for i, text in rows)
    assert Counter((r.doc_id, *(r[n] for n in names)) for r in got) == want
    assert line_quality.quality_verdicts(make_docs([])).count() == 0


def test_documents_of_common_lines_go_and_copies_stay(make_docs):
    menu = [sentence(900 + k, 12) for k in range(8)]
    shells = [(k, "\n".join([*menu, sentence(k, 10)])) for k in range(60)]
    pages = [(100 + k, "\n".join([menu[0], *(sentence(1000 * k + j, 15) for j in range(8))])) for k in range(40)]
    article = "\n".join(sentence(5000 + j, 15) for j in range(10))
    copies = [(200 + k, article) for k in range(60)]
    kept = {r.doc_id: r.kept for r in line_quality.quality_verdicts(make_docs([*shells, *pages, *copies])).collect()}
    assert not any(kept[i] for i, _ in shells)
    assert all(kept[i] for i, _ in [*pages, *copies])


def test_a_menu_is_common_on_small_and_very_large_hosts(spark, make_docs):
    menu = "\n".join(sentence(900 + k, 12) for k in range(8))
    shells = [(k, f"{menu}\n{sentence(k, 10)}") for k in range(30)]
    others = spark.range(1000, 7000).selectExpr(
        "id as doc_id", "concat('page ', id) as text", "'en' as lang", "'large' as source", "'' as keep_id", "'' as host"
    )
    docs = make_docs(shells, source="small").unionByName(make_docs(shells, source="large")).unionByName(others)
    got = line_quality.quality_verdicts(docs).where("doc_id < 1000").collect()
    assert len(got) == 60 and not any(r.kept for r in got)


def test_rows_that_share_an_id_are_judged_by_their_own_lines(make_docs):
    notice = sentence(900, 20)
    pages = [(k, f"{notice}\n{sentence(k, 80)}") for k in range(30)]
    again = [(i, f"{notice}\n{sentence(77, 80)}") for i in (50, None) for _ in range(6)]
    got = line_quality.quality_verdicts(make_docs([*pages, *again])).collect()
    assert len(got) == len(pages) + len(again)
    assert all(r.kept and r.n_common_words == 20 for r in got)


def test_licences_by_sentences_in_order(make_docs):
    names = license_scan.SENTENCES
    mit = ". ".join(names[n].capitalize() for n in ("mit_grant", "mit_notice", "as_is_mit")) + "."
    wrapped = re.sub(r"(\S+ \S+ \S+ \S+) ", r"\1\n", mit)
    rows = [
        (1, "A headline without a stop\nReleased under the MIT License.\nMore."),
        (2, mit),
        (3, f"Intro.\n{wrapped}"),
        (4, f"{names['gpl3_later']}. {names['gpl_free']}."),  # the wrong order
        (5, f"{names['gpl_free']}; {names['gpl3_later']}.\nAll rights reserved."),
        (6, "We love the MIT License and released it."),
        (7, None),
        (None, "Licensed under CC BY-NC 4.0."),
    ]
    found = {r.doc_id: r.licenses for r in license_scan.scan_licenses(make_docs(rows)).collect()}
    assert found == {
        1: ["MIT"],
        2: ["MIT"],
        3: ["MIT"],
        4: [],
        5: ["GPL-3.0-or-later", "all-rights-reserved"],
        6: [],
        7: [],
        None: ["CC-BY-NC-4.0"],
    }
    assert license_scan.scan_licenses(make_docs(ODD)).count() == len(ODD)
    assert license_scan.scan_licenses(make_docs([])).count() == 0


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
NAMES = """3. Neither the name of {} nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission."""
GNU = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as\npublished by the Free Software Foundation; {}."
LATER = "either version {} of the License, or (at your option)\nany later version"


def test_standard_notices_of_common_licences(make_docs):
    notices = [
        (BSD, "BSD-2-Clause"),
        (BSD + NAMES.format("the copyright holder"), "BSD-3-Clause"),
        (BSD + NAMES.format("Example Inc."), "BSD-3-Clause"),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not", "MPL-2.0"),
        (GNU.format("program", "General", "version 2"), "GPL-2.0-only"),
        (GNU.format("program", "General", LATER.format(2)), "GPL-2.0-or-later"),
        (GNU.format("library", "Lesser General", LATER.format("2.1")), "LGPL-2.1-or-later"),
        (GNU.format("program", "Affero General", LATER.format(3)), "AGPL-3.0-or-later"),
        ("This project is licensed under the MIT License.", "MIT"),
        ("This project is licensed under the MIT License - see the LICENSE.md file for details.", "MIT"),
        ("The library is released under the terms of the GNU LGPL v2.1 or later.", "LGPL-2.1-or-later"),
        ("Distributed under the BSD 3-Clause License.", "BSD-3-Clause"),
    ]
    got = license_scan.scan_licenses(make_docs([(k, text) for k, (text, _) in enumerate(notices)])).collect()
    assert {r.doc_id: r.licenses for r in got} == {k: [license] for k, (_, license) in enumerate(notices)}


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}


def test_url_rules_and_reputation(spark):
    urls = [
        ("http://EXAMPLE.com/en/x?q=1", "example.com", "/en/x", "example.com/en/", "block"),
        ("http://a.www.example.com/en/#t", "a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com", "example.com", "", None, "allow"),
        ("x://good.org/a://b", "good.org", "/a://b", None, "allow"),
        ("x://bad.org?a", "bad.org", "", None, "block"),
        ("x://new.org/", "new.org", "/", None, "allow"),
        ("no scheme/en", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(k, u[0], "x", "y") for k, u in enumerate(urls)], "page_id long, url string, host string, verdict string")
    rows = [("good.org", True)] * 50 + [("bad.org", False)] * 50 + [("once.org", False)] + [("fine.net", True)] * 200 + [("void.net", None)]
    outcomes = spark.createDataFrame(rows, "host string, good boolean")
    got = url_filter.filter_urls(pages, outcomes, RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [u[1:] for u in urls]
    share = {r.host: r for r in url_filter.host_reputation(outcomes).collect()}
    assert share["bad.org"].upper_share < 0.2 < 0.5 < share["once.org"].upper_share  # one page proves little
    assert share["good.org"].share > 0.9
    assert url_filter.filter_urls(pages, outcomes.limit(0), {}).where("verdict = 'block'").count() == 0


def test_new_hosts_are_judged_by_domain_or_suffix(spark):
    # Made-up sites: all of bad.co.uk's hosts are bad, and so are all domains below .zip.
    rows = [(f"h{k}.bad.co.uk", False) for k in range(50) for _ in range(3)] + [(f"h{k}.fine.co.uk", True) for k in range(50) for _ in range(3)]
    rows += [(f"site{k}.zip", False) for k in range(50) for _ in range(3)] + [("good.org", True)] * 20
    outcomes = spark.createDataFrame(rows, "host string, good boolean")
    verdicts = {"new.bad.co.uk": "block", "new.fine.co.uk": "allow", "other.co.uk": "allow", "new.zip": "block", "new.example": "allow", "h1.fine.co.uk": "allow"}
    pages = spark.createDataFrame([(k, f"http://{host}/") for k, host in enumerate(verdicts)] * 2, "page_id long, url string")
    got = url_filter.filter_urls(pages, outcomes, {}).collect()
    assert len(got) == 2 * len(verdicts) and {r.host: r.verdict for r in got} == verdicts
    assert url_filter.filter_urls(pages.limit(0), outcomes, {}).count() == 0


def test_posteriors_equal_a_plain_calculation(spark):
    pages = {"a.x.org": (9, 2), "b.x.org": (5, 5), "c.y.org": (7, 1), "d.z.net": (4, 4), "e.z.net": (30, 3)}
    rows = [(host, k < good) for host, (n, good) in pages.items() for k in range(n)]

    def sums(members):
        return tuple(map(sum, zip(*members)))

    def weight(members, p):
        spread = sum((k - n * p) ** 2 - n * p * (1 - p) for n, k in members)
        possible = sum(n * (n - 1) * p * (1 - p) for n, _ in members)
        return min(max(possible / spread - 1, 2), 1000) if spread > 0 else 1000

    n, k = sums(pages.values())
    known = {"": ((k + 1) / (n + 2), 0.0)}
    for depth in (1, 2, 3):
        members = {}
        for host, counts in pages.items():
            members.setdefault(".".join(host.split(".")[-depth:]), []).append(counts)
        members, above = {name: sums(m) for name, m in members.items()}, known
        known = {}
        for name, (n, k) in members.items():
            parent = name.partition(".")[2]
            p, doubt = above[parent]
            w = weight([m for other, m in members.items() if other.partition(".")[2] == parent], p)
            share = (k + p * w) / (n + w)
            known[name] = share, share * (1 - share) / (n + w + 1) + (w / (n + w)) ** 2 * doubt
    for r in url_filter.host_reputation(spark.createDataFrame(rows, "host string, good boolean")).collect():
        share, doubt = known[r.host]
        assert abs(r.share - share) < 1e-9 and abs(r.upper_share - min(share + 1.64 * doubt**0.5, 1)) < 1e-9


def test_page_outcomes(spark):
    text = "plain words in a row " * 10
    html = [f"<html><script>x {text}</script><p>short</p></html>", f"<p>{text}</p>", f"<p>{text.replace(' ', '%% ')}</p>", None, ""]
    pages = spark.createDataFrame([("http://a.b/", x) for x in html], "url string, html string")
    assert [r.good for r in page_outcomes.page_outcomes(pages).collect()] == [False, True, False, None, False]


def made_up_language(letters, seed, words):
    """Words over a language's own letters."""
    state, out = seed * 31 + 7, []
    for _ in range(words):
        state = (state * 1103515245 + 12345) % 2**31
        out.append("".join(letters[(state >> k) % len(letters)] for k in (3, 7, 11, 15)))
    return " ".join(out)


def test_languages_of_held_out_texts(spark, make_docs):
    letters = {"en": "abcdefgh", "de": "abcdefüß", "fr": "ijklmnéè", "es": "ijklmnñó", "it": "ijklmopq", "xx": "rstuvwyz"}
    rows = [(k, made_up_language(a, 100 * n + k, 40), lang, "s", None, None) for n, (lang, a) in enumerate(letters.items()) for k in range(60)]
    columns = "doc_id long, text string, lang string, source string, keep_id string, host string"
    docs = spark.createDataFrame(rows, columns)
    model = language_id.fit_languages(docs.where("doc_id < 40"))
    assert model.families == {"germanic": ["de", "en"], "romance": ["es", "fr", "it"], "xx": ["xx"]}
    got = language_id.identify_languages(docs.where("doc_id >= 40"), model).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.95 * len(got)
    assert all(0 <= r.score <= 1 for r in got)
    odd = language_id.identify_languages(make_docs([*ODD, (30, "123 !? 456")]), model).collect()
    assert {r.doc_id for r in odd if r.lang_pred == "und"} == {1, 2, 3, 30}
    assert language_id.fit_languages(make_docs(ODD)) is None
    assert {r.lang_pred for r in language_id.identify_languages(make_docs(ODD), None).collect()} == {"und"}
    assert language_id.identify_languages(make_docs([]), model).count() == 0


def test_tags_choices_titles_and_further_licences(make_docs):
    notices = [
        ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"]),
        ("// SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT", "Apache-2.0"]),
        ("SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0-or-later"]),
        ("Name: thing\nLicense: Apache-2.0\nVersion: 3", ["Apache-2.0"]),
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["MIT", "Apache-2.0"]),
        ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright", ["GPL-3.0-only"]),
        ("                                 Apache License\n                           Version 2.0, January 2004\n", ["Apache-2.0"]),
        (
            "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
            ["CC-BY-NC-ND-4.0"],
        ),
        ("Available under the Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
        (
            "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"
            " which is available at https://www.eclipse.org/legal/epl-2.0/",
            ["EPL-2.0"],
        ),
        ("We talked about the MIT License and the Apache License, Version 2.0, under an old tree.", []),
        ("The license: nobody read it. Choose MIT or Apache-2.0 under pressure.", []),
        ("A driving license: under the mat.", []),
    ]
    got = license_scan.scan_licenses(make_docs([(k, text) for k, (text, _) in enumerate(notices)])).collect()
    assert {r.doc_id: sorted(r.licenses) for r in got} == {k: sorted(licenses) for k, (_, licenses) in enumerate(notices)}
