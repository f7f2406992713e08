"""Find software and content licences in texts, by name or by their own wording.

The rules are regular expressions over the words of a text, in order of
priority: a machine-readable tag says more than a grant, a grant more than a
sentence of the licence text, and that more than a bare name. A rule is tried only where
its keyword occurs. Where detections overlap, one inside a longer one is dropped, and of
neighbours that overlap in part the one with the lower priority. The word licence next to
a name belongs to both sides of a list, so it doesn't count as overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.spans import occurrences, with_positions

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that always count, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Words are joined by spaces or, where a clause or an entry of a list ends, by commas.
BREAKS = ",;|()"
GAP = "[ ,]"
_V = r"(?:[ ,]version| ?v)? ?"
# (label, keyword, name of the licence in lower-case words)
LICENSES = (
    ("mit", "mit", r"mit"),
    ("mit", "expat", r"expat"),
    ("apache-2.0", "apache", rf"apache(?: software)?(?: license)?{_V}2(?: 0)?"),
    ("apache-1.1", "apache", rf"apache(?: software)?(?: license)?{_V}1 1"),
    ("gpl-2.0", "general public", rf"(?:gnu )?general public license{_V}2(?: 0)?"),
    ("gpl-2.0", "gpl", rf"(?:gnu )?gpl{_V}2(?: 0)?"),
    ("gpl-3.0", "general public", rf"(?:gnu )?general public license{_V}3(?: 0)?"),
    ("gpl-3.0", "gpl", rf"(?:gnu )?gpl{_V}3(?: 0)?"),
    ("lgpl-2.1", "lesser general", rf"(?:gnu )?lesser general public license{_V}2 1"),
    ("lgpl-2.1", "lgpl", rf"(?:gnu )?lgpl{_V}2 1"),
    ("lgpl-3.0", "lesser general", rf"(?:gnu )?lesser general public license{_V}3(?: 0)?"),
    ("lgpl-3.0", "lgpl", rf"(?:gnu )?lgpl{_V}3(?: 0)?"),
    ("agpl-3.0", "affero", rf"(?:gnu )?affero general public license{_V}3(?: 0)?"),
    ("agpl-3.0", "agpl", rf"(?:gnu )?agpl{_V}3(?: 0)?"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd)"),
    ("bsd-3-clause", "bsd", r"(?:modified bsd|new bsd|bsd 3 clause|3 clause bsd)"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)"),
    ("0bsd", "bsd", r"(?:0bsd|zero clause bsd)"),
    ("isc", "isc", r"isc"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("mpl-2.0", "mozilla", rf"mozilla public license{_V}2(?: 0)?"),
    ("mpl-2.0", "mpl", rf"mpl{_V}2(?: 0)?"),
    ("epl-2.0", "eclipse", rf"eclipse public license{_V}2(?: 0)?"),
    ("epl-2.0", "epl", rf"epl{_V}2(?: 0)?"),
    ("cddl-1.0", "cddl", rf"cddl{_V}1(?: 0)?"),
    ("eupl-1.2", "european union", rf"european union public licen[sc]e{_V}1 2"),
    ("artistic-2.0", "artistic", rf"artistic(?: license)?{_V}2(?: 0)?"),
    ("boost-1.0", "boost", rf"boost software(?: license)?(?:{_V}1 0)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("python-2.0", "python", r"python software foundation"),
    ("openssl", "openssl", r"openssl"),
    ("ofl-1.1", "open font", rf"(?:sil )?open font(?: license)?{_V}1 1"),
    ("odbl-1.0", "open database", r"open database"),
    ("cc0-1.0", "cc0", r"(?:creative commons )?cc0(?: 1 0)?"),
    ("cc-by", "cc by", r"cc by(?: [1-4] [05])?"),
    ("cc-by", "attribution", r"creative commons attribution(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by sa", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by-sa", "sharealike", r"creative commons attribution sharealike(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by nd", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd(?: [1-4] [05])?"),
)
# (form around a name, how sure a match is, words that every match has), by priority
FORMS = (
    (r"spdx license identifier {}(?: only| or later)?", 1.0, "licen[sc]e"),
    (r"(?:is |are )?(?:dual )?licensed under (?:the )?(?:terms of the )?{}(?: licen[sc]e)?", 0.95,
     "licen[sc]e"),
    (r"(?:released|published) under (?:the )?(?:terms of the )?{}(?: licen[sc]e)?", 0.9,
     "(?:released|published) under"),
    (r"(?:distributed|available) under (?:the )?(?:terms of the )?{}(?: licen[sc]e)?", 0.9,
     "(?:distributed|available) under"),
    (r"(?:subject to|see) the {}(?: licen[sc]e)?", 0.8, "(?:subject to|see) the"),
    (r"licen[sc]e {}", 0.7, "licen[sc]e"),
    (r"{} licen[sc]e", 0.7, "licen[sc]e"),
)
# (label, keyword, words) of sentences that stand in the licences themselves or in their notices.
SENTENCES = (
    ("mit", "any person obtaining", "permission is hereby granted free of charge to any person obtaining a copy "
     "of this software and associated documentation files"),
    ("mit", "sublicense and or sell", "to use copy modify merge publish distribute sublicense and or sell copies"),
    ("mit", "notice shall be included", "the above copyright notice and this permission notice shall be included in "
     "all copies or substantial portions"),
    ("x11", "x consortium", "the name of the x consortium shall not be used in advertising"),
    ("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without "
     "modification are permitted"),
    ("bsd", "source code must retain", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "binary form must reproduce", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", "endorse or promote", "neither the names? of .{1,80} may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising materials", "all advertising materials mentioning features or use of this software"),
    ("isc", "with or without fee", "permission to use copy modify and(?: or)? distribute this software for any "
     "purpose with or without fee is hereby granted"),
    ("boost-1.0", "person or organization", "permission is hereby granted free of charge to any person or "
     "organization obtaining a copy of the software"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("zlib", "altered source versions", "altered source versions must be plainly marked as such"),
    ("apache-2.0", "except in compliance", "you may not use this file except in compliance with the license"),
    ("apache-2.0", "express or implied", "distributed under the license is distributed on an as is basis without "
     "warranties or conditions of any kind either express or implied"),
    ("apache-2.0", "apache license version", "apache license version 2(?: 0)?"),
    ("gpl-2.0", "general public license v", "general public license v(?:ersion)? ?2(?: 0)?"),
    ("gpl-3.0", "general public license v", "general public license v(?:ersion)? ?3(?: 0)?"),
    ("mpl-2.0", "mozilla public license v", "mozilla public license v(?:ersion)? ?2(?: 0)?"),
    ("gpl", "gnu general public", "you can redistribute it and or modify it under the terms of the gnu general "
     "public license"),
    ("gpl-2.0", "either version 2", "published by the free software foundation either version 2 of the license"),
    ("gpl-3.0", "either version 3", "published by the free software foundation either version 3 of the license"),
    ("gpl", "guarantee your freedom", "is intended to guarantee your freedom to share and change"),
    ("lgpl", "gnu lesser general", "you can redistribute it and or modify it under the terms of the gnu lesser "
     "general public license"),
    ("agpl-3.0", "gnu affero", "you can redistribute it and or modify it under the terms of the gnu affero general "
     "public license"),
    ("gfdl", "gnu free documentation", "permission is granted to copy distribute and or modify this document under "
     "the terms of the gnu free documentation license"),
    ("mpl-2.0", "source code form", "this source code form is subject to the terms of the mozilla public license"),
    ("epl", "eclipse public", "made available under the terms of the eclipse public license"),
    ("cddl-1.0", "common development", "subject to the terms of the common development and distribution license"),
    ("eupl-1.2", "european union", "licensed under the european union public licen[sc]e"),
    ("artistic-2.0", "package", "everyone is permitted to copy and distribute verbatim copies of this license "
     "document but changing it is not allowed preamble this license establishes the terms under which a given free "
     "software package"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "do what the", "do what the fuck you want to public license"),
    ("python-2.0", "python software", "this license agreement is between the python software foundation"),
    ("openssl", "openssl toolkit", "developed by the openssl project for use in the openssl toolkit"),
    ("ms-pl", "microsoft public", "microsoft public license(?: ms pl)?"),
    ("ofl-1.1", "font software", "this font software is licensed under the sil open font license"),
    ("odbl-1.0", "open database", "made available under the open database license"),
    ("cc0-1.0", "waived all", "has waived all copyright and related or neighbou?ring rights"),
    ("cc-by", "creative commons attribution", "licensed under a creative commons attribution(?: [1-4] [05])?"
     "(?: international| unported)? license"),
    ("cc-by-sa", "attribution sharealike", "licensed under a creative commons attribution sharealike"),
    ("cc-by-nc", "attribution noncommercial", "licensed under a creative commons attribution noncommercial"),
    ("cc-by-nd", "attribution noderiv", "licensed under a creative commons attribution noderiv(?:ative)?s"),
    ("public-domain", "public domain", "(?:placed|released|dedicated) (?:in|into|to) the public domain"),
)
SENTENCE_SCORE = 0.85
SENTENCE_PRIORITY = 4  # after the forms that grant a licence
PHRASE_SCORE = 0.6
# Only texts with one of these are normalised: each form and each sentence needs one.
GATE = "(?i)" + "|".join(w.replace(" ", BETWEEN) for w in (
    "licen[sc]e", "(?:released|published|distributed|available) under", "(?:subject to|see) the", "permission",
    "redistribution", "public domain", "misrepresented", "plainly marked", "advertising", "sublicense",
    "endorse or promote", "guarantee your freedom", "waived all", "openssl toolkit"))
_START, _END = "(?<![^ ,])", "(?![^ ,])"


def rules() -> list[tuple[int, str, str, str, float]]:
    """(priority, label, keyword, pattern, score) of each rule, the surest first."""
    found = [(form + (form >= SENTENCE_PRIORITY), label, keyword, _START + text.format(name) + _END, score)
             for form, (text, score, _) in enumerate(FORMS)
             for label, keyword, name in LICENSES]
    found += [(SENTENCE_PRIORITY, label, keyword, _START + words.replace(" ", GAP) + _END, SENTENCE_SCORE)
              for label, keyword, words in SENTENCES]
    found.sort(key=lambda rule: rule[0])
    return found + [(len(FORMS) + 1, label, phrase, _START + phrase.replace(" ", GAP) + _END, PHRASE_SCORE)
                    for phrase, label in PHRASES.items()]


def _gaps(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, " ,", ""))


def normalised(text: Column) -> Column:
    """The words of a text in lower case, joined by single spaces or commas."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ended = F.regexp_replace(text, r"\.(?=\s)", ",")
    marked = F.translate(ended, upper + BREAKS, upper.lower() + "," * len(BREAKS))
    spaced = F.regexp_replace(marked, r"[\x00-\x2B\x2D-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")
    return F.regexp_replace(F.regexp_replace(spaced, " ?,[ ,]*", ","), "^[ ,]+|[ ,]+$", "")


def find_licenses(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, ``n_words`` and the licences it names.

    Words are runs of digits, letters A to Z in either case and characters beyond
    ASCII. ``places`` lists where the phrases of ``PHRASES`` stand, each as (start,
    label); ``detections`` lists what is left of the rules' matches after resolving
    overlaps, as (start, end, label, score). Positions count words from 0. Null and
    empty texts have no words, and every row of a repeated key has its own result.
    """
    normal = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).alias("n_words"),
        F.when(F.col(text).rlike(GATE), normalised(F.col(text))).alias("words")).withColumn(
        "plain", F.translate("words", ",", " "))

    every = F.array(*[F.struct(F.lit(i).alias("rule"), F.lit(k).alias("keyword"),
                               F.lit(pattern).alias("pattern"))
                      for i, (_, _, k, pattern, _) in enumerate(rules())])
    tried = F.filter(every, lambda r: F.contains(F.col("plain"), r["keyword"]))
    matches = F.flatten(F.transform(tried, lambda r: F.transform(
        occurrences(F.col("words"), r["pattern"], _gaps),
        lambda x: F.struct(r["rule"].alias("rule"), x["i"], x["gap"], x["size"],
                           x["match"].rlike("^licen[sc]e ").cast("int").alias("lead"),
                           x["match"].rlike(" licen[sc]e$").cast("int").alias("tail")))))
    found = normal.select("row", "key", "n_words", F.explode_outer(
        F.when(F.col("words").isNotNull(), matches)).alias("m")).select(
        "row", "key", "n_words", "m.*").repartition("row")
    priority, label, score = (F.get(F.lit([r[at] for r in rules()]), F.col("rule"))
                              for at in (0, 1, 4))
    placed = with_positions(found, "row", "rule").withColumns(
        {"priority": priority, "label": label, "score": score})
    phrase = F.struct("start", "label")
    detection = F.struct("start", "end", "label", "score")
    return _resolved(placed).groupBy("row").agg(
        F.first("key").alias(key), F.first("n_words").alias("n_words"),
        F.sort_array(F.collect_list(F.when(F.col("priority") == len(FORMS) + 1, phrase)))
        .alias("places"),
        F.sort_array(F.collect_list(F.when(F.col("stays"), detection))).alias("detections")).drop("row")


def _resolved(placed: DataFrame) -> DataFrame:
    """Mark in ``stays`` the detections that are left where some overlap.

    ``a`` and ``b`` limit a detection's words without the word licence at its ends.
    """
    named = placed.withColumns({"a": F.col("start") + F.col("lead"), "b": F.col("end") - F.col("tail")})
    order = Window.partitionBy("row").orderBy("a", F.desc("b"), "rule")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(1, Window.unboundedFollowing)
    outer = named.withColumn("outer", F.coalesce(F.max("b").over(before) < F.col("b"),
                                                 F.col("rule").isNotNull()))
    own = F.when(F.col("outer"), F.struct("a", "b", "priority"))
    near = outer.withColumns({"last": F.last(own, ignorenulls=True).over(before),
                              "next": F.first(own, ignorenulls=True).over(after)})
    beaten = (F.coalesce(F.expr("last.b >= a and last.priority <= priority"), F.lit(False))
              | F.coalesce(F.expr("next.a <= b and next.priority < priority"), F.lit(False)))
    return near.withColumn("stays", F.col("outer") & ~beaten)
