"""Licence texts and names, and documents without any."""

import pytest

from tableworks.llm.licences import document_licences_job, licence_sentences, licences_of, match_rules

BSD = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 1. Redistributions of source code must retain the above copyright notice.
 2. Redistributions in binary form must reproduce the above copyright notice."""


NAMED = [
    ("Released under the GPL v3.", ["GPL-3.0"]),
    ("Available under CC BY 4.0.", ["CC-BY-4.0"]),
    ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"]),
    ("/* SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause) */", ["GPL-2.0-only", "BSD-3-Clause"]),
    ("name = x\nlicense = 'MIT'\n", ["MIT"]),
    ("License: MIT", ["MIT"]),
    ("Licensed under the BSD 3-Clause License", ["BSD-3-Clause"]),
    ("Apache License, Version 2.0 or MIT license at your option", ["Apache-2.0", "MIT"]),
    ("This is free and unencumbered software released into the\npublic domain.", ["Unlicense"]),
    ("Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it", ["Zlib"]),
    ("This program is made available under the terms of the Eclipse Public License 2.0", ["EPL-2.0"]),
    ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
    ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", ["CC0-1.0"]),
    ("Er kam mit der Lizenz. License: none of them, OR so they said", []),
]
RULES = [
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    ("words before Released under the MIT License.\nThis work is licensed under the GNU General Public License, version 3.", ["MIT", "GPL-3.0"]),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    (BSD, ["BSD-2-Clause"]),
    (BSD + "\nNeither the name of X nor the names of its contributors may be used to endorse or promote products.", ["BSD-3-Clause"]),
    ("redistribute it and/or modify it under the terms of the GNU General Public License as published; either version 2 of the License, or (at your option) any later version.", ["GPL-2.0-or-later"]),
    ("A driving license is no software licence.", []),
]


@pytest.mark.parametrize("text, licences", RULES + NAMED)
def test_rules(text, licences):
    assert match_rules(licence_sentences(text)) == licences


GNU = """This program is free software{} you can redistribute it and/or modify
# it under the terms of the GNU {} License as published by
# the Free Software Foundation{} {}version {} of the License{}.
#
# This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.  See the
# GNU {} License for more details.  You should have received a copy of the GNU {} License along with it."""
LATER = ", or\n# (at your option) any later version"


NOTICES = [
    (GNU.format(":", "General Public", ", either", "", 3, LATER, *["General Public"] * 2), ["GPL-3.0-or-later"]),
    (GNU.format(";", "General Public", ";", "", 2, "", *["General Public"] * 2), ["GPL-2.0"]),
    (GNU.format(";", "Lesser General Public", ";", "either ", 2.1, LATER, *["Lesser General Public"] * 2), ["LGPL-2.1-or-later"]),
    (GNU.format(":", "Affero General Public", ",", "either ", 3, LATER, *["Affero General Public"] * 2), ["AGPL-3.0-or-later"]),
    ("modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.", ["GPL-2.0"]),
    ("under the terms of version 2 of the GNU General Public License as published", ["GPL-2.0"]),
    ("Licensed under the GNU GPL v2 or later.", ["GPL-2.0-or-later"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.", ["MPL-2.0"]),
    ('The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License.', ["MPL-1.1"]),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
    ("This work is licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.", ["CC-BY-NC-SA-3.0"]),
    ('The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.', ["Apache-2.0"]),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all copies.", ["MIT"]),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice appears in all copies.", ["ISC"]),
    (BSD + "\n 3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived from this software.", ["BSD-3-Clause"]),
]


@pytest.mark.parametrize("text, licences", NOTICES)
def test_standard_notices(text, licences):
    assert match_rules(licence_sentences(text)) == licences


def test_nothing_is_left_out(spark, documents, folder):
    """All texts of the rules, and all documents, give the same as the rules alone."""
    known = RULES + NAMED + NOTICES
    rows = documents(*enumerate(text for text, _ in known))
    assert [r[0] for r in rows.select(licences_of(rows.text)["licences"]).collect()] == [licences for _, licences in known]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for r in docs.select("text", licences_of(docs.text)["licences"].alias("found")).collect():
        assert r.found == match_rules(licence_sentences(r.text or ""))


def test_documents(spark, documents, folder):
    docs = documents((1, None), (1, ""), (None, "Released under the MIT License."), (3, "x " * 100_000 + ". Licensed under CC BY 4.0.")).selectExpr("*", "1 as licences")
    rows = docs.select("doc_id", licences_of(docs["text"]).alias("f")).collect()
    assert [r.f.licences for r in rows] == [[], [], ["MIT"], ["CC-BY-4.0"]]
    found = document_licences_job(spark, folder)
    assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    named = {r[0] for r in spark.read.parquet(f"{folder}/documents.parquet").filter("text rlike '(?i)licensed under|released under the mit'").select("doc_id").collect()}
    assert {r.doc_id for r in found.filter("size(licences) > 0").collect()} == named
