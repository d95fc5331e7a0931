from tallyhouse.llm import fingerprints, licenses, mixing, preferences, quality_model, quality_rules

# Notices, turns and junk below are made up for the tests.
PROSE = ("the river runs past the old mill and the people of the town walk along it every day. "
         "some of them stop at the bridge, and others go on to the market near the church. ")


def test_licences_are_named_and_other_text_is_not(spark):
    rows = [(1, "some text\nReleased under the MIT License.\nmore"), (2, "Licensed under CC BY-NC 4.0."), (3, None), (4, ""),
            (5, PROSE * 20), (6, "She renewed her driving license under the new terms of the city."), (7, "\n\n" + licenses.SENTENCES["gpl"][0]),
            (8, "x\n" * 5000 + "Licensed under the Apache License, Version 2.0.")]
    got = {r.doc_id: (r.families, [n.paragraph for n in r.notices])
           for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (["mit"], [1]), 2: (["cc-by-nc"], [0]), 3: ([], []), 4: ([], []), 5: ([], []), 6: ([], []),
                   7: (["gpl"], [2]), 8: (["apache"], [5000])}


# The customary headers, as source files carry them.
HEADERS = {
    "gpl": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "lgpl": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining
a copy of this software and associated documentation files (the
"Software"), to deal in the Software without restriction""",
    "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "public-domain": """This is free and unencumbered software released
into the public domain.""",
    "cc-by": """This work is licensed under a Creative Commons
Attribution 4.0 International License.""",
    "cc-by-sa": """This work is licensed under a Creative Commons
Attribution-ShareAlike 4.0 International License.""",
    "cc-by-nc": """This work is licensed under a Creative Commons
Attribution-NonCommercial 4.0 International License.""",
    "reserved": """Copyright (c) 2024 Some Company.
All rights reserved.""",
}


def test_licence_headers_are_named_on_one_line_or_many(spark):
    shapes = [lambda t: t, lambda t: t.replace("\n", " "), lambda t: "/*\n * " + t.replace("\n", "\n * ") + "\n */\nint x;",
              lambda t: "-- " + t.replace("\n", "\n-- "), lambda t: PROSE * 3 + t.replace("\n", " ") + " " + PROSE * 3]
    rows = [(f"{family} {n}", shape(text)) for family, text in HEADERS.items() for n, shape in enumerate(shapes)]
    numbered = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {rows[r.doc_id][0]: r.families for r in licenses.scan_licenses(numbered).collect()}
    assert got == {name: [name.split()[0]] for name, _ in rows}


def test_preferences_share_a_prompt_and_mask_what_is_not_learned(spark):
    turns = [("p", True, 0, "user", "hi"), ("p", True, 1, "assistant", "hello"), ("p", True, 2, "user", "a?"), ("p", True, 3, "assistant", "yes é"),
             ("p", False, 0, "user", "hi"), ("p", False, 1, "assistant", "hello"), ("p", False, 2, "user", "a?"), ("p", False, 3, "assistant", None),
             ("p", False, 3, "assistant", None), ("same", True, 0, "user", "x"), ("same", False, 0, "user", "x"), ("one side", True, 0, "user", "x"),
             (None, True, 0, "user", "x"), ("longer", True, 0, "user", "x"), ("longer", True, 1, "assistant", "y"), ("longer", False, 0, "user", "x")]
    got = {r.pair_id: r for r in preferences.format_preferences(
        spark.createDataFrame(turns, "pair_id string, chosen boolean, turn int, role string, text string")).collect()}
    assert set(got) == {"p", "longer"}
    p = got["p"]
    assert (p.shared_turns, p.prompt) == (3, "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\na?\n")
    assert [p.chosen[s.start:s.end] for s in p.chosen_learned] == ["yes é"]
    assert (p.rejected, [tuple(s) for s in p.rejected_learned]) == ("<|assistant|>\n\n", [(14, 14)])
    assert (got["longer"].chosen, got["longer"].rejected) == ("<|assistant|>\ny\n", "")


def test_notices_in_words_not_trained_on(spark):
    # Wordings that the model was not trained on.
    wanted = {
        "This file is part of a program: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation": ["agpl"],
        "Licensed under CC BY-ND 4.0.": ["cc-by-nd"], "These slides are shared under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
        "This software is not released under the MIT License.": [], "Distributed under the Apache 2.0 license.": ["apache"],
        "// SPDX-License-Identifier: MIT": ["mit"], "# SPDX-License-Identifier: Apache-2.0": ["apache"],
        "The code is available under the ISC License.": ["isc"], "Made available under the zlib License.": ["zlib"],
        "This content is made available under the Eclipse Public License 2.0": ["epl"], "Dedicated under CC0 1.0 by its author.": ["cc0"],
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided": ["isc"],
        "The general public may park under the bridge; a license is not needed.": [], "MIT students met in Boston.": []}
    rows = list(enumerate(wanted))
    got = {rows[r.doc_id][1]: r.families for r in licenses.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == wanted
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string, notices string")).count() == 0


def test_quality_model_separates_held_out_junk(spark):
    rows = [(i, " ".join(PROSE.split()[i % 9:][: 12 + i % 20]) + ".") for i in range(400)]
    rows += [(1000 + i, " ".join(w + "###" for w in PROSE.split()[i % 7:][:20])) for i in range(60)]
    rows += [(2000 + i, PROSE.upper()[i:i + 90] + "!!!!!") for i in range(60)] + [(3000, None), (3001, "")]
    got = {r.doc_id: r for r in quality_model.score_quality(
        spark.createDataFrame(rows, "doc_id long, text string"), training_documents=300).collect()}
    assert len(got) == len(rows)
    assert sum(got[i].kept for i in range(400)) >= 390
    assert sum(got[i].kept for i in got if i >= 1000) <= 6
    assert got[3000].score == got[3001].score == 0


def test_fingerprints_estimate_overlap_and_merge(spark):
    words = [f"w{i}" for i in range(900)]
    rows = [(1, " ".join(words[:600])), (2, " ".join(words[300:])), (3, None), (4, "a b"), (5, "a b"), (6, " ".join(words))]
    sketches = fingerprints.with_sketch(spark.createDataFrame(rows, "doc_id long, text string"), "text", "sketch")
    own = {r.doc_id: r.sketch for r in sketches.collect()}
    assert own[3] == [] and own[4] == own[5] and len(own[4]) == 1
    merged = fingerprints.merge_sketches(sketches.where("doc_id < 3").selectExpr("1 as k", "sketch"), ["k"], "sketch").first().sketch
    assert len(set(merged) & set(own[6])) > 0.9 * len(merged)  # all runs but those across the halves
    pairs = sketches.alias("a").crossJoin(sketches.alias("b")).where("a.doc_id < b.doc_id")
    a, b = pairs["a.sketch"], pairs["b.sketch"]
    near = {(r[0], r[1]): r[2:] for r in pairs.select("a.doc_id", "b.doc_id", fingerprints.resemblance(a, b),
                                                      fingerprints.containment(a, b), fingerprints.distinct_shingles(b)).collect()}
    assert abs(near[1, 2][0] - 1 / 3) < 0.15 and abs(near[1, 6][1] - 1) < 0.2 and abs(near[1, 6][2] - 896) < 250
    assert near[4, 5][0] == 1 and near[3, 4][0] == 0


def test_edited_likeness_wraps_around_and_handles_odd_texts(spark):
    rows = [(5, "abcdefgh"), (9, "é"), (2, None), (7, "xyzw" * 3)]
    got = {r.doc_id: r for r in fingerprints.edited_likeness(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    import hashlib
    edited = {2: "", 5: "abcdef" + "xy", 7: "xyzwxyzwx" + "é", 9: "é"}
    assert {k: r.edited_sha256 for k, r in got.items()} == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in edited.items()}
    assert fingerprints.edited_likeness(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_mix_meets_budgets_and_limits(spark):
    rows = [(i, "w " * (i % 50), f"s{i % 5}" if i % 5 else None, "x") for i in range(3000)] + [(9000 + i, "a b", "tiny", "x") for i in range(3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    mix = mixing.mix_sources(documents)
    taken, targets = {}, {}
    source = {r[0]: r[2] for r in rows}
    for r in mix.collect():
        assert 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        targets[source[r.doc_id]] = r.target
    total = sum(len((r[1] or "").split()) for r in rows)
    assert all(0 <= targets[s] - taken[s] < 1 for s in targets)
    assert targets["tiny"] == 12 and abs(sum(targets.values()) - 1.5 * total) < 1e-3
    assert abs(targets["s3"] / targets["s2"] - 2) < 1e-6
    assert targets["s1"] == 2 * sum(len(r[1].split()) for r in rows if r[2] == "s1")
    copies = mixing.take_mix(documents, mix)
    assert copies.columns == documents.columns
    assert sum(len(r.text.split()) for r in copies.collect()) == sum(taken.values())
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def _counts(text):
    words, lines = (text or "").split(), [x for x in (text or "").split("\n") if x.strip()]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in (i, i + 1, i + 2)}
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_quality_rules_count_and_reject(spark):
    texts = [None, "", "a b", "a a a a", "x y z x y z", "é\n\né\n \né", "#1 *|<> %&$"] + [
        " ".join(PROSE.split()[i % 7:] + [str((i + 1) * k) for k in range(40)]) for i in range(60)] + ["### " * 3 + " ".join(f"&{i}&&&" for i in range(90))]
    documents = spark.createDataFrame([(i, t, None if i % 2 else "en", "s", 1) for i, t in enumerate(texts)],
                                      "doc_id long, text string, lang string, source string, n_words int")
    got = {r.doc_id: r for r in quality_rules.judge_quality(documents).collect()}
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(t)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert all(got[i].kept for i in range(7, 67)) and not got[67].kept and not got[67].base_failed


def test_quality_rules_judge_small_sources_like_large_ones(spark):
    good = [" ".join(PROSE.split()[i % 7:] + [str((i + 1) * k) for k in range(40)]) for i in range(90)]
    junk = "### " * 3 + " ".join(f"&{i}&&&" for i in range(90))
    rows = [(i, t, "en", "large" if i < 60 else f"small {i // 3}") for i, t in enumerate(good)]
    rows += [(100, junk, "en", "large"), (101, junk, "en", "own"), (102, junk, "en", "small 20"), (103, junk, "xx", "own"), (104, junk, None, None),
             (105, good[0], "en", "other"), (106, good[1], "yy", None)]
    got = {r.doc_id: r.kept for r in quality_rules.judge_quality(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert {i for i, kept in got.items() if not kept} == {100, 101, 102, 103, 104}


def test_quality_rules_and_preferences_take_empty_tables(spark):
    assert quality_rules.judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
    turns = spark.createDataFrame([], "pair_id long, chosen boolean, turn int, role string, text string")
    assert preferences.format_preferences(turns).count() == 0
