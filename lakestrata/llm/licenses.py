"""Recognizing licences in texts by the sentences that their notices consist of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Opening sentences of well-known licence notices, by licence and in the order in which they appear.
NOTICES = {
    "MIT": [
        ["Released under the MIT License."],
        ["Licensed under the MIT License."],
        ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
         "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    ],
    "Apache-2.0": [
        ["Licensed under the Apache License, Version 2.0."],
        ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    ],
    "GPL-3.0": [
        ["This work is licensed under the GNU General Public License, version 3."],
        ["you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    ],
    "GPL-2.0": [
        ["This work is licensed under the GNU General Public License, version 2."],
        ["you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."],
        ["you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."],
    ],
    "CC-BY-NC-4.0": [
        ["Licensed under CC BY-NC 4.0."],
        ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    ],
    "CC-BY-4.0": [
        ["Licensed under CC BY 4.0."],
        ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    ],
    "LGPL-2.1": [
        ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."],
    ],
    "LGPL-3.0": [
        ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
        ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version."],
    ],
    "MPL-2.0": [
        ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    ],
    "BSD": [
        ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    ],
    "ISC": [
        ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
        ["Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    ],
    "CC-BY-SA-4.0": [
        ["Licensed under CC BY-SA 4.0."],
        ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
        ["This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License."],
    ],
    "all-rights-reserved": [
        ["All rights reserved."],
    ],
}

# Short identifiers that files state in a line such as "SPDX-License-Identifier: MIT", by licence.
IDENTIFIERS = {
    "MIT": ["MIT"],
    "Apache-2.0": ["Apache-2.0"],
    "GPL-3.0": ["GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"],
    "GPL-2.0": ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later"],
    "LGPL-2.1": ["LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later"],
    "LGPL-3.0": ["LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"],
    "MPL-2.0": ["MPL-2.0"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    "ISC": ["ISC"],
    "CC-BY-4.0": ["CC-BY-4.0"],
    "CC-BY-SA-4.0": ["CC-BY-SA-4.0"],
    "CC-BY-NC-4.0": ["CC-BY-NC-4.0"],
}


def sentences(text: Column) -> Column:
    """Normalized sentences of a text: lower case, with one blank for whatever is not a letter or digit.

    A sentence ends at a period, colon, semicolon, exclamation or question mark before white space, and at a
    line without letters and digits, be it blank or only the mark of a comment. A copyright line with
    a year ends one too, as notices often follow it without a mark. Line breaks inside a sentence stay.
    """
    owned = F.regexp_replace(F.lower(text), r"(?md)^(?>[^\n]*?(?:copyright|\(c\)|©))(?>[^\n]*?[12]\d{3})[^\n.:;!?]*+(?=\n)", "$0\u0001")
    marked = F.regexp_replace(owned, r"[.:;!?]++(?=\s|$)|\n[^\p{L}\p{N}\n]*+(?=\n)", "\u0001")
    lines = F.regexp_replace(F.regexp_replace(marked, r"[^\p{L}\p{N}\n\u0001]+", " "), " ?\n ?", "\n")
    return F.filter(F.transform(F.split(lines, "\u0001"), lambda s: F.btrim(s, F.lit(" \n"))), lambda s: s != "")


def known_sentences(text: Column, known: list[str]) -> Column:
    """The sentences of a text that are ``known``, in order.

    One that spans lines counts as a whole, since notices are often wrapped. If it isn't known, each
    of its lines is looked at, since the line before a notice may lack a final mark.
    """
    def found(sentence: Column) -> Column:
        whole = F.translate(sentence, "\n", " ")
        return F.when(whole.isin(known), F.array(whole)).otherwise(F.filter(F.split(sentence, "\n"), lambda line: line.isin(known)))

    return F.flatten(F.transform(sentences(text), found))


def license_notices(docs: DataFrame, notices: dict[str, list[list[str]]] = NOTICES,
                    identifiers: dict[str, list[str]] = IDENTIFIERS) -> DataFrame:
    """Name the licences whose notices appear in each whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row for each input row:
    ``doc_id``, ``licenses`` (sorted names, none twice), ``n_sentences`` (licence sentences recognized) and
    ``has_license``. A null or empty text has none. Covered are the notices in ``notices``, reserved rights among
    them, and lines that state one of ``identifiers``.

    Notices are split into sentences as texts are, and each known sentence has a number. A text becomes the sequence of the numbers it contains, and a
    notice is found where its own sequence appears in it without a gap.
    """
    rules = [(name, "\n\n".join(rule)) for name, texts in notices.items() for rule in texts]
    rules = sorted(rules + [(name, f"SPDX-License-Identifier: {short}") for name, shorts in identifiers.items() for short in shorts])
    split = docs.sparkSession.range(1).select(F.array(*(sentences(F.lit(text)) for _, text in rules))).first()[0]
    known = sorted({s for rule in split for s in rule})
    number = {s: str(k) for k, s in enumerate(known)}
    numbers = F.create_map(*(F.lit(x) for pair in number.items() for x in pair))
    found = known_sentences(F.coalesce("text", F.lit("")), known)
    sequence = F.concat(F.lit(" "), F.array_join(F.transform("found", lambda s: F.element_at(numbers, s)), " "), F.lit(" "))
    hits = [F.when(F.contains(F.col("sequence"), F.lit(f" {' '.join(number[s] for s in rule)} ")), F.lit(name))
            for (name, _), rule in zip(rules, split)]
    return (docs.select("doc_id", found.alias("found")).select("doc_id", F.size("found").alias("n_sentences"), sequence.alias("sequence"))
            .select("doc_id", F.array_distinct(F.array_compact(F.array(*hits))).alias("licenses"), "n_sentences")
            .withColumn("has_license", F.size("licenses") > 0))
