"""Licence detection: lists of licences, licence wording, and the resolution of overlaps."""

import random
import re

import pytest

from fareflow.llm import licenses


def found(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    return {r.doc_id: [(d.start, d.end, d.label, d.score) for d in r.detections]
            for r in licenses.find_licenses(frame).collect()}


def test_every_license_of_a_list(spark):
    lists = {
        "ISC License, GPL 2 License": ["isc", "gpl-2.0"],
        "BSD 3-Clause License\nMIT License": ["bsd-3-clause", "mit"],
        "ISC License GPL 2 License": ["isc", "gpl-2.0"],
        "License: MIT\nLicense: ISC": ["mit", "isc"],
        "Apache License, Version 2.0; MPL 2.0 license (GPLv3 license)": ["apache-2.0", "mpl-2.0", "gpl-3.0"],
    }
    got = found(spark, lists)
    assert {t: [label for _, _, label, _ in got[i]] for i, t in enumerate(lists)} == lists


OPENINGS = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal",
    "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided",
    "apache-2.0": "you may not use this file except in compliance with the License.",
    "gpl": "you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}


def test_opening_sentences(spark):
    got = found(spark, OPENINGS.values())
    for i, label in enumerate(OPENINGS):
        assert label in [d[2] for d in got[i]], label


def test_every_sentence_passes_the_gate():
    for _, keyword, words in licenses.SENTENCES:
        said = re.sub(r"\(\?:([^|)]*)[^)]*\)\??", r"\1", words).replace("[sc]", "c").replace("?", "").replace(
            ".{1,80}", "us")
        said = re.sub(r"\[1-4\] \[05\]", "4 0", said)
        assert re.search(licenses.GATE, said) and keyword in said, words


def plain(text):
    """Resolve overlaps one pair at a time."""
    marked = re.sub(r"\.(?=\s)", ",", text).translate(str.maketrans(dict.fromkeys(";|()", ",")))
    words = re.sub("^[ ,]+|[ ,]+$", "", re.sub(" ?,[ ,]*", ",", re.sub(r"[^0-9a-z,\x80-\U0010ffff]+", " ",
                                                                     marked.lower())))
    every = []
    for number, (priority, label, keyword, pattern, score) in enumerate(licenses.rules()):
        for m in re.finditer(pattern, words) if keyword in words.replace(",", " ") else ():
            start, end = (len(re.findall("[ ,]", words[:at])) for at in m.span())
            a = start + bool(re.match("licen[sc]e ", m[0]))
            b = end - bool(re.search(" licen[sc]e$", m[0]))
            every.append((a, -b, number, priority, start, end, label, score))
    every.sort()
    outer = [x for i, x in enumerate(every) if all(-y[1] < -x[1] for y in every[:i])]
    left = []
    for i, x in enumerate(outer):
        before = i and -outer[i - 1][1] >= x[0] and outer[i - 1][3] <= x[3]
        after = i + 1 < len(outer) and outer[i + 1][0] <= -x[1] and outer[i + 1][3] < x[3]
        if not before and not after:
            left.append(x[4:])
    return sorted(left)


@pytest.mark.parametrize("seed", [1, 2])
def test_overlaps_against_plain_python(spark, seed):
    """Texts are made up from pieces of licence names."""
    draw = random.Random(seed)
    pieces = ("license", "licence", "mit", "gpl", "2", "3.0", "v2", "apache", "version", "isc", "under the",
              "licensed", "released", "bsd 3-clause", "general public license", "terms of the", "SPDX-License-Identifier:",
              "see the", "cc by", "sa", "4.0", "creative commons attribution", "word", "public domain")
    texts = ["".join(draw.choice(pieces) + draw.choice([" ", " ", " ", ", ", "\n", ". ", " ("])
                     for _ in range(draw.randint(1, 40))) for _ in range(120)]
    got = found(spark, texts)
    for i, text in enumerate(texts):
        assert got[i] == plain(text), text
