"""Licence notices planted in made-up documents."""

from __future__ import annotations

from subscriber_reports.llm.licences import find_notices, train
from tests.llm.rows import ODD, documents, text

PLANTED = {
    40: ("MIT", "Released under the MIT license"),
    41: ("Apache-2.0", "licensed under the Apache License, version 2.0!"),
    42: ("GPL-3.0", "This work is licensed under the GNU General Public License version 3."),
    43: ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
}
# These only sound like a licence.
DECOYS = ["The driver was licensed under the new rules of the road.", "A public garden, free of charge for any person."]


def test_finds_planted_notices(spark):
    texts = [text(i, 20) + "\n" + text(i + 100, 30) for i in range(60)]
    for i, (_, notice) in PLANTED.items():
        texts[i] = f"{text(i, 20)}\n\n{notice}\n{text(i + 1, 20)}"
    docs = documents(spark, [*texts, *DECOYS, *ODD], paragraph="clash", licence="clash", tokens="clash")
    model = train(docs)
    found = find_notices(docs, model).collect()
    assert {r.doc_id: (r.licence, r.paragraph) for r in found} == {i: (name, 1) for i, (name, _) in PLANTED.items()}
    assert find_notices(docs.where("false"), model).count() == 0
    assert find_notices(docs, train(docs.where("false"))).where("doc_id = 40").count() == 1


# Licence headers as they stand in source files, wrapped and with comment marks.
WRAPPED = [
    ("MIT", """\
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, including without limitation the rights
 * to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"""),
    ("BSD", """\
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:"""),
    ("GPL-3.0", """\
// This program is free software: you can redistribute it and/or modify
// it under the terms of the GNU General Public License as published by
// the Free Software Foundation, either version 3 of the License, or
// (at your option) any later version."""),
]

_GNU = """\
 * This {0} is free software{1} you can redistribute it and/or modify it
 * under the terms of the {2} as published by the
 * Free Software Foundation{3} either version {4} of the License, or (at your
 * option) any later version."""
# Headers that differ in a few words.
ALIKE = [
    ("GPL-2.0", _GNU.format("program", ";", "GNU General Public License", ";", "2")),
    ("GPL-3.0", _GNU.format("program", ":", "GNU General Public License", ",", "3")),
    ("GPL-2.0", _GNU.format("file", ";", "GNU General Public License", ";", "2")),
    ("LGPL-2.1", _GNU.format("library", ";", "GNU Lesser General Public License", ";", "2.1")),
    ("LGPL-3.0", _GNU.format("program", ":", "GNU Lesser General Public License", ",", "3")),
    ("AGPL-3.0", _GNU.format("program", ":", "GNU Affero General Public License", ",", "3")),
    ("ISC", """\
// Permission to use, copy, modify, and/or distribute this software for any
// purpose with or without fee is hereby granted, provided that the above
// copyright notice and this permission notice appear in all copies."""),
    ("Apache-2.0", """\
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License."""),
]


def test_tells_similar_headers_apart(spark):
    texts = [text(i, 20) + "\n" + text(i + 100, 30) for i in range(60)]
    for i, (_, header) in enumerate(ALIKE):
        texts[2 * i] = f"{text(i, 12)}\n\n{header}\n\n{text(i + 1, 12)}"
        # The same on a single line, without comment marks.
        texts[2 * i + 1] = " ".join(line.strip(" *#/") for line in header.split("\n"))
    docs = documents(spark, texts)
    found = sorted((r.doc_id, r.licence) for r in find_notices(docs, train(docs)).collect())
    assert found == [(2 * i + k, name) for i, (name, _) in enumerate(ALIKE) for k in range(2)]


def test_finds_wrapped_notices(spark):
    texts = [text(i, 20) + "\n" + text(i + 100, 30) for i in range(60)]
    for i, (_, notice) in enumerate(WRAPPED):
        texts[i] = f"{text(i, 12)}\n\n{notice}\n\n{text(i + 1, 12)}"
    texts[9] = "\n".join(notice for _, notice in WRAPPED)
    docs = documents(spark, texts)
    found = sorted((r.doc_id, r.paragraph, r.licence) for r in find_notices(docs, train(docs)).collect())
    assert found == [*((i, 1, name) for i, (name, _) in enumerate(WRAPPED)), (9, 0, "MIT"), (9, 4, "BSD"), (9, 6, "GPL-3.0")]
