"""Licence notices in short texts."""

import pytest

from cargolake.llm.licence_rules import RULES, SENTENCES
from cargolake.llm.licences import find_licences, licences_of


def test_rules_name_known_sentences():
    assert {name for _, rule in RULES for name in rule} == set(SENTENCES)
    named = {name: text.replace("<name>", "the copyright holder") for name, text in SENTENCES.items()}
    for licence, rule in RULES:
        text = "Copyright 2020 A.\n\n" + "\n\n".join(named[name] for name in rule)
        assert [(found[0], found[3]) for found in licences_of(text)] == [(licence, len(rule))]


def test_wrapped_text_with_lines_between():
    text = 'Some tool\nLicensed under the Apache License,\n  Version 2.0 (the "License"); you may not use this\n * file except in compliance with the License.\nmore'
    ((licence, start, end, size),) = licences_of(text)
    assert (licence, size) == ("Apache-2.0", 2)
    assert text[start:end].startswith("Licensed") and text[start:end].endswith("License.")
    assert licences_of("We talked about the MIT License. It was released.") == []


@pytest.mark.parametrize(
    ("notice", "licence"),
    [
        ("This project is licensed under the MIT License.", "MIT"),
        ("The source code is released under the terms of the Apache License 2.0.", "Apache-2.0"),
        ("This library is distributed under the GNU Lesser General Public License v2.1 or later.", "LGPL-2.1-or-later"),
        ("Licensed under AGPLv3.", "AGPL-3.0-only"),
        ("All data files are available under CC0 1.0.", "CC0-1.0"),
        ("    GNU GENERAL PUBLIC LICENSE\n      Version 3, 29 June 2007\n\n Copyright (C) 2007", "GPL-3.0-only"),
        ("Mozilla Public License Version 2.0\n==================================\n\n1. Definitions", "MPL-2.0"),
    ],
)
def test_usual_notices_and_titles(notice, licence):
    assert [found[0] for found in licences_of(f"Some tool.\n\n{notice}\n")] == [licence]
    assert licences_of("This project is licensed under the terms that its authors chose.") == []


@pytest.mark.parametrize("holder", ["Google Inc.", "Google", "the University of Example, Department of\n Things,", "the copyright holder"])
def test_bsd_texts_name_their_holder(holder):
    grant = "\n".join(SENTENCES[name] for name in ("bsd-grant", "bsd-source", "bsd-binary"))
    last = SENTENCES["bsd-no-endorsement"].replace("<name>", holder)
    assert [found[0] for found in licences_of(f"{grant}\n{last}\n")] == ["BSD-3-Clause"]
    assert [found[0] for found in licences_of(f"{grant}\n")] == ["BSD-2-Clause"]


@pytest.mark.parametrize(
    ("text", "licence"),
    [
        ("// SPDX-License-Identifier: MIT\n#include <stdio.h>\nint main() {}", "MIT"),
        ("/* SPDX-License-Identifier: GPL-2.0+ */\nint x;", "GPL-2.0-or-later"),
        ("# SPDX-License-Identifier: LGPL-2.1\nimport os", "LGPL-2.1-only"),
        (f"Foo is free software: {SENTENCES['gpl3-terms']}", "GPL-3.0-or-later"),
        ("Licensed under the MIT license, see LICENSE.", "MIT"),
    ],
)
def test_tags_and_named_programs(text, licence):
    assert [found[0] for found in licences_of(text)] == [licence]
    assert licences_of("# SPDX-License-Identifier: MIT OR Apache-2.0\nFoo is free software: try it.") == []


def test_odd_rows(spark):
    schema = "doc_id long, text string, licence string"
    notice = "Released under the MIT License."
    rows = [(None, None, "x"), (1, "", ""), (2, f"é {notice}", ""), (3, f"no stop\n{notice}\n" * 3, ""), (4, "a\n" * 50_000, "")]
    found = [(r.doc_id, r.licence) for r in find_licences(spark.createDataFrame(rows, schema)).collect()]
    assert found == [(3, "MIT")] * 3
    assert find_licences(spark.createDataFrame([], schema)).count() == 0
