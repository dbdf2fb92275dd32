"""Licence detection by sentences and rules.

A text is reduced to its lower-case words and the bounds of its sentences. Known
licence sentences are found where all their words stand between two bounds, and
mapped to identifiers. A known sentence may leave a name open. Bounds inside do not matter, as a line feed before a
capitalised word may end a heading or just wrap a sentence. The identifiers
of a document, in order, are matched against ordered rules: a rule names a
licence and the sequence of sentences that grants it; what one rule has matched
is not matched again by the rules after it.

Only DataFrame functions are used. Results for odd input: documents without a
known sentence or tag (NULL and empty texts among them) are left out; known sentences
that no rule covers are reported as ``unmatched``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known sentences by identifier, as they stand in common licence texts and notices.
# NAME stands for up to NAME_WORDS words, the name of an organisation for example.
NAME, NAME_WORDS = "@", 16
SENTENCES = {
    "mit_grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit_notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "as_is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "mit_named": "Released under the MIT License",
    "mit_licensed": "Licensed under the MIT License",
    "isc_grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd_grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd_source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd_binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd_endorse": "Neither the name of @ nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache_grant": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache_named": "Licensed under the Apache License, Version 2.0",
    "apache_comply": "you may not use this file except in compliance with the License",
    "gpl2_named": "This work is licensed under the GNU General Public License, version 2",
    "gpl3_named": "This work is licensed under the GNU General Public License, version 3",
    "gpl_free": "This program is free software",
    "lgpl_free": "This library is free software",
    "bsd_author": "The name of @ may not be used to endorse or promote products derived from this software without specific prior written permission",
    "apache_title": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "mpl2_title": "Mozilla Public License Version 2.0",
    "mpl2_notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc_by": "Licensed under CC BY 4.0",
    "cc_by_sa": "Licensed under CC BY-SA 4.0",
    "cc_by_nc": "Licensed under CC BY-NC 4.0",
    "cc_by_nd": "Licensed under CC BY-ND 4.0",
    "cc_by_nc_sa": "Licensed under CC BY-NC-SA 4.0",
    "cc_by_nc_nd": "Licensed under CC BY-NC-ND 4.0",
    "epl1_notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution",
    "epl2_notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0",
    "epl2_v_notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0 which is available at http://www.eclipse.org/legal/epl-2.0",
    "epl2_accompanies": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0 which accompanies this distribution",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "boost_notice": "Distributed under the Boost Software License, Version 1.0",
    "zlib_grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
}

# The GNU licences share one notice. What it says of the version, often after a
# semicolon, belongs to the sentence, as it decides between the licences.
# Each version has the date that the title of its full text gives.
GNU_LICENSES = [
    ("GPL", "General", {"1": "February 1989", "2": "June 1991", "3": "29 June 2007"}),
    ("LGPL", "Library General", {"2": "June 1991"}),
    ("LGPL", "Lesser General", {"2": None, "2.1": "February 1999", "3": "29 June 2007"}),
    ("AGPL", "Affero General", {"3": "19 November 2007"}),
]
GNU_RULES, GNU_TITLES = [], []
for _short, _title, _versions in GNU_LICENSES:
    for _version, _date in _versions.items():
        _terms = f"you can redistribute it and/or modify it under the terms of the GNU {_title} Public License"
        _by = "as published by the Free Software Foundation"
        _name = f"{_short}-{_version if '.' in _version else _version + '.0'}"
        for _identifier, _license, _sentence in [
            ("or_later", "or-later", f"{_terms} {_by}; either version {_version} of the License, or (at your option) any later version"),
            ("only", "only", f"{_terms} {_by}; version {_version} of the License"),
            ("version_only", "only", f"{_terms} version {_version} as published by the Free Software Foundation"),
        ]:
            _identifier = f"{_title.split()[0].lower()}_gpl{_version}_{_identifier}"
            SENTENCES[_identifier] = _sentence
            _free = "lgpl_free" if _short == "LGPL" else "gpl_free"
            GNU_RULES += [(f"{_name}-{_license}", [_free, _identifier]), (f"{_name}-{_license}", [_identifier])]
        if _date:
            _heading = f"{_title.split()[0].lower()}_gpl{_version}_title"
            SENTENCES[_heading] = f"GNU {_title} Public License Version {_version}, {_date}"
            # The full text ends with a sample notice, which grants nothing beside it.
            _sample = [_free, f"{_title.split()[0].lower()}_gpl{_version}_or_later"]
            GNU_TITLES += [(f"{_name}-only", [_heading, *_sample]), (f"{_name}-only", [_heading])]

# Licences and the sentences that grant them, the more specific rules first.
RULES = [
    ("MIT", ["mit_grant", "mit_notice", "as_is"]),
    ("MIT", ["mit_grant", "mit_notice"]),
    ("ISC", ["isc_grant"]),
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_endorse"]),
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_author"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary"]),
    ("Apache-2.0", ["apache_title", "apache_grant", "apache_comply"]),
    ("Apache-2.0", ["apache_grant", "apache_comply"]),
    ("Apache-2.0", ["apache_title"]),
    ("MPL-2.0", ["mpl2_title", "mpl2_notice"]),
    ("MPL-2.0", ["mpl2_title"]),
    *GNU_TITLES,
    *GNU_RULES,
    ("MIT", ["mit_named"]),
    ("MIT", ["mit_licensed"]),
    ("Apache-2.0", ["apache_grant"]),
    ("Apache-2.0", ["apache_named"]),
    ("GPL-2.0-only", ["gpl2_named"]),
    ("GPL-3.0-only", ["gpl3_named"]),
    ("MPL-2.0", ["mpl2_notice"]),
    ("CC-BY-4.0", ["cc_by"]),
    ("CC-BY-SA-4.0", ["cc_by_sa"]),
    ("CC-BY-NC-4.0", ["cc_by_nc"]),
    ("CC-BY-ND-4.0", ["cc_by_nd"]),
    ("CC-BY-NC-SA-4.0", ["cc_by_nc_sa"]),
    ("CC-BY-NC-ND-4.0", ["cc_by_nc_nd"]),
    ("EPL-1.0", ["epl1_notice"]),
    ("EPL-2.0", ["epl2_notice"]),
    ("EPL-2.0", ["epl2_v_notice"]),
    ("EPL-2.0", ["epl2_accompanies"]),
    ("Unlicense", ["unlicense"]),
    ("BSL-1.0", ["boost_notice"]),
    ("Zlib", ["zlib_grant"]),
    ("CC0-1.0", ["cc0"]),
]

# A tag names licences by their SPDX identifiers, joined by AND and OR, each
# perhaps with an exception.
SPDX_ID = r"[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*\+?"
SPDX_TAG = rf"SPDX-License-Identifier:[ \t]*(\(*{SPDX_ID}\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*{SPDX_ID}\)*)*)"

# A sentence ends at a mark before white space, except within "v. 2"; at an
# empty line; or at a line feed before a capitalised word, as headings and
# notices often lack a full stop.
SENTENCE_END = r"(?<! v)[.!?;:]+(?=\s|$)|\n\s*\n|\n(?=\s*\p{Lu}\p{Ll})"


def bounded_words(text: Column) -> Column:
    """The lower-case words of a text, separated by a blank or, where a sentence ends, by a bar."""
    marked = F.regexp_replace(F.translate(text, "|", " "), SENTENCE_END, "|")
    words = F.regexp_replace(F.lower(marked), r"[^\p{L}\p{N}|]+", " ")
    return F.regexp_replace(F.concat(F.lit("|"), words, F.lit("|")), r" ?\|[ |]*", "|")


def known_sentences(text: Column) -> Column:
    """The identifiers of the known sentences in a text, in order."""
    known = {" ".join(re.findall(f"[a-z0-9{NAME}]+", sentence.lower())): name for name, sentence in SENTENCES.items()}
    words = bounded_words(text)
    for sentence in [s for s in known if NAME in s]:
        # Put the mark where the text has a name, so that one spelling of the sentence is left.
        before, after = (part.strip().replace(" ", "[ |]") for part in sentence.split(NAME))
        words = F.regexp_replace(words, rf"(?<=\|)({before}[ |])(?:[^ |]+[ |]){{1,{NAME_WORDS}}}?({after})(?=\|)", f"$1{NAME} $2")
    # Of two sentences with the same beginning, the longer one is tried first.
    either = "|".join(s.replace(" ", "[ |]") for s in sorted(known, key=len, reverse=True))
    found = F.regexp_extract_all(words, F.lit(rf"(?<=\|)(?:{either})(?=\|)"), F.lit(0))
    names = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    return F.transform(found, lambda sentence: F.element_at(names, F.translate(sentence, "|", " ")))


def tagged_licenses(text: Column) -> Column:
    """The licences that SPDX tags in a text name, with the GNU licences' older names made current."""
    tags = F.array_join(F.regexp_extract_all(text, F.lit(SPDX_TAG), F.lit(1)), " AND ")
    names = F.regexp_extract_all(F.regexp_replace(tags, rf"\sWITH\s+{SPDX_ID}", ""), F.lit(SPDX_ID), F.lit(0))
    names = F.filter(names, lambda name: ~name.isin("AND", "OR", "NONE", "NOASSERTION"))
    gnu = r"^([AL]?GPL-[0-9.]+)"
    return F.array_distinct(F.transform(
        names, lambda name: F.regexp_replace(F.regexp_replace(name, gnu + r"\+$", "$1-or-later"), gnu + "$", "$1-only")
    ))


def find_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, sentences (identifiers in order), licenses (sorted names, those of
    SPDX tags among them) and unmatched (identifiers no rule covers) of the
    documents with known sentences or tags."""
    text = F.col("text")
    found = docs.select("doc_id", known_sentences(text).alias("sentences"), tagged_licenses(text).alias("_names"))
    found = found.filter((F.size("sentences") > 0) | (F.size("_names") > 0))

    # The identifiers as text, each between its own pair of marks: |a||b||c|.
    rest = F.concat(F.lit("|"), F.array_join("sentences", "||"), F.lit("|"))
    rows = found.withColumn("_rest", rest)
    for name, sequence in RULES:
        sought = "|" + "||".join(sequence) + "|"
        there = F.contains(F.col("_rest"), F.lit(sought))
        rows = rows.select(
            "doc_id", "sentences",
            F.replace("_rest", F.lit(sought), F.lit("#")).alias("_rest"),
            F.when(there, F.array_union("_names", F.array(F.lit(name)))).otherwise(F.col("_names")).alias("_names"),
        )
    return rows.select(
        "doc_id", "sentences", F.array_sort("_names").alias("licenses"),
        F.regexp_extract_all("_rest", F.lit(r"\|([^|#]+)\|"), F.lit(1)).alias("unmatched"),
    )
