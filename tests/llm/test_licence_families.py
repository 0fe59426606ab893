"""Licence scan on notices, tags and everyday sentences that it was not trained on."""

from deedflow.llm.licences import find_licences

#: Invented wordings of real notices, with the family each names.
NOTICES = [
    ("This library is made available under the GNU Affero General Public License.", "AGPL"), ("SPDX-License-Identifier: AGPL-3.0-or-later", "AGPL"),
    ("The code in this folder is under the Apache License, Version 2.0.", "Apache-2.0"), ("Use of this source code is governed by a BSD license.", "BSD"),
    ("Subject to the Boost Software License, Version 1.0.", "BSL-1.0"), ("All pictures are shared under CC BY-NC-SA 4.0.", "CC-BY-NC-SA"),
    ("Text is available under CC BY-SA 4.0.", "CC-BY-SA"), ("To the extent possible, the data are CC0 1.0 Universal.", "CC0-1.0"),
    ("SPDX-License-Identifier: CC0-1.0", "CC0-1.0"), ("Made available under the terms of the Eclipse Public License 2.0.", "EPL-2.0"),
    ("You may redistribute it under the GNU General Public License.", "GPL"), ("SPDX-License-Identifier: ISC", "ISC"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "ISC"),
    ("Covered by the GNU Lesser General Public License, version 3.", "LGPL"), ("This project uses the MIT License.", "MIT"),
    ("Source code form is subject to the Mozilla Public License, version 2.0.", "MPL-2.0"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"), ("SPDX-License-Identifier: Unlicense", "Unlicense")]
EVERYDAY = ["The restaurant applied for a liquor license.", "His hunting license ran out in May.", "Drivers must carry a license at all times.",
            "The nurse kept her license after the hearing.", "The singer took some license with the tune.", "Stolen license plates were found in the river.",
            "The market opens at nine and closes at five.", "Nobody knew who had left the gate open."]


def test_notices_and_everyday_sentences(spark):
    filler = [(1000 + i, " ".join(f"word{(i * 7 + k * k) % 97}" for k in range(30))) for i in range(300)]
    rows = [(i, t) for i, (t, _) in enumerate(NOTICES)] + [(100 + i, t) for i, t in enumerate(EVERYDAY)] + filler
    found = {}
    for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found.setdefault(r.doc_id, set()).add(r.family)
    right = [i for i, (_, family) in enumerate(NOTICES) if found.get(i) == {family}]
    wrong = {i: f for i, f in found.items() if i >= len(NOTICES)}
    missed = {t: found.get(i) for i, (t, _) in enumerate(NOTICES) if i not in right}
    assert len(right) >= 0.9 * len(NOTICES), missed
    assert len(right) >= 0.9 * len(found), (missed, wrong)
