import textwrap

from corpus_rows import frame, odd_texts, rows, with_clashes

from stellate.llm import licenses


def test_known_sentences_and_rules(spark):
    say = licenses.SENTENCES
    mit = f"Some heading\n{say['mit_grant']}:\n\n{say['mit_notice']}.\n\n{say['as_is']}."
    texts = odd_texts()
    start = len(texts)
    texts += [
        mit,
        mit.replace("of this software", "of this\nsoftware"),
        "Text before.\nLicensed under the Apache License, Version 2.0.\nText after. released under the mit license!",
        f"{say['bsd_grant']}: {say['bsd_source']}. {say['bsd_binary']}.",
        f"{say['mit_notice']}. And no grant.",
        "A text that speaks of licensed drivers under the MIT tower.",
        f"{say['cc0']}\n" * 3,
    ]
    found = {r["doc_id"] - start: (r["licenses"], r["unmatched"]) for r in rows(licenses.find_licenses(with_clashes(frame(spark, texts))))}
    assert found == {
        0: (["MIT"], []), 1: (["MIT"], []), 2: (["Apache-2.0", "MIT"], []), 3: (["BSD-2-Clause"], []),
        4: ([], ["mit_notice"]), 6: (["CC0-1.0"], []),
    }


def test_every_rule_is_reached_by_its_sentences(spark):
    texts = [". \n\n".join(licenses.SENTENCES[s].replace("@", "the holder") for s in sequence) for _, sequence in licenses.RULES]
    found = {r["doc_id"]: r for r in rows(licenses.find_licenses(frame(spark, texts)))}
    for i, (name, sequence) in enumerate(licenses.RULES):
        assert found[i]["licenses"] == [name] and found[i]["sentences"] == sequence


def test_wrapped_sentences_are_known(spark):
    known = [(name, say.replace("@", "Some & Sons")) for name, say in licenses.SENTENCES.items()]
    texts = [f"A Heading\n\n{textwrap.fill(say, width, break_long_words=False)}\n\nMore text" for width in (20, 33, 50, 72) for _, say in known]
    texts += [f"A Heading\n\n{say.replace(' ', chr(10))}.\nMore text" for _, say in known]
    found = {r["doc_id"]: r["sentences"] for r in rows(licenses.find_licenses(frame(spark, texts)))}
    assert found == {i: [known[i % len(known)][0]] for i in range(len(texts))}


def test_the_version_decides_between_gnu_licenses(spark):
    terms = "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation"
    texts = [
        f"{terms}; either version 2 of the License, or\n(at your option) any later version.",
        f"{terms}; version 2 of the License.",
        f"{terms}; either version 3 of the License, or\n(at your option) any later version.",
        f"{terms}, either version 3 of the License, or (at your option) any later version.",
        terms.replace("program", "library").replace("GNU", "GNU Lesser") + "; either\nversion 2.1 of the License, or (at your option) any later version.",
        terms.replace("GNU", "GNU Affero") + ", either version 3 of the\nLicense, or (at your option) any later version.",
    ]
    found = {r["doc_id"]: (r["licenses"], r["unmatched"]) for r in rows(licenses.find_licenses(frame(spark, texts)))}
    names = ["GPL-2.0-or-later", "GPL-2.0-only", "GPL-3.0-or-later", "GPL-3.0-or-later", "LGPL-2.1-or-later", "AGPL-3.0-or-later"]
    assert found == {i: ([name], []) for i, name in enumerate(names)}


def test_tags_name_licenses(spark):
    texts = [
        "// SPDX-License-Identifier: MIT\n#include <a.h>",
        "/* SPDX-License-Identifier: (GPL-2.0 WITH Linux-syscall-note) OR BSD-3-Clause */",
        "<!-- SPDX-License-Identifier: LGPL-2.1+ -->\nReleased under the MIT License.",
        "SPDX-License-Identifier: NONE",
        "SPDX-License-Identifier: Apache-2.0.\nSPDX-License-Identifier: Apache-2.0",
    ]
    found = {r["doc_id"]: r["licenses"] for r in rows(licenses.find_licenses(frame(spark, texts)))}
    assert found == {0: ["MIT"], 1: ["BSD-3-Clause", "GPL-2.0-only"], 2: ["LGPL-2.1-or-later", "MIT"], 4: ["Apache-2.0"]}


def test_empty_table(spark):
    assert licenses.find_licenses(frame(spark, ["a"]).limit(0)).count() == 0


def test_full_texts_and_open_names(spark):
    say = licenses.SENTENCES
    bsd = f"{say['bsd_grant']}:\n\n* {say['bsd_source']}.\n\n* {say['bsd_binary']}.\n\n"
    sample = "This program is free software: you can redistribute it and/or modify\n    it under the terms of the GNU General Public License as published by\n    the Free Software Foundation, either version 3 of the License, or\n    (at your option) any later version."
    texts = [
        bsd + "* " + say["bsd_endorse"].replace("@", "Acme Tools, Inc.") + ".",
        bsd + "* " + say["bsd_endorse"].replace("@", "the\nUniversity") + ".",
        bsd + "3. " + say["bsd_author"].replace("@", "the author") + ".",
        bsd,
        f"                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007\n\n{sample}\n",
        "                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007",
        "                    GNU AFFERO GENERAL PUBLIC LICENSE\n                       Version 3, 19 November 2007\n\n",
        "                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n\n",
        "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions\n",
    ]
    found = {r["doc_id"]: (r["licenses"], r["unmatched"]) for r in rows(licenses.find_licenses(frame(spark, texts)))}
    names = ["BSD-3-Clause"] * 3 + ["BSD-2-Clause", "GPL-3.0-only", "LGPL-3.0-only", "AGPL-3.0-only", "Apache-2.0", "MPL-2.0"]
    assert found == {i: ([name], []) for i, name in enumerate(names)}
