"""Operators on single texts, held against plain Python.  All texts are made up."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm import bpe, languages, licenses, packing, personal_data, quality_rules, toxicity

ODD = [None, "", " ", "\n\n", "x", "a b " * 3000, "Ünïcödé     ½ 漢字 \x1c \x85", "0" * 30_000,
       "a." * 9000, "!" * 500]


def base_spans(text):
    """The same spans by plain patterns, without short cuts."""
    def luhn(digits):
        total = 0
        for i, d in enumerate(reversed(digits)):
            d = int(d) * (1 + i % 2)
            total += d - 9 if d > 9 else d
        return total % 10 == 0

    out = [("email", *m.span()) for m in
           re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
            if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return out


def test_entities_match_plain_patterns():
    rng = random.Random(5)
    parts = ["a", "b.c", "@", ".", "-", " ", "1", "255", "256", "+1", "(555) ", "4111 1111 1111 1111",
             "x@y.de", "10.0.0.1", "007", "_", "\n", "é", "+49 30 1234567", "%"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert personal_data.entities(text) == base_spans(text), text
    assert personal_data.entities("0" * 50_000 + "a@" * 20_000) == []


def test_terms_that_disclose_an_entity(documents):
    other = "some plain words that many of the other texts hold as well"
    rows = [(i, f"{w} {other} Zebulon wrote from zeb@mail.example.com {w[::-1]} yesterday {other}")
            for i, w in enumerate(["alpha", "bravo", "charlie", "delta"])]
    rows += [(10 + i, f"{other} yesterday text {i} wrote from") for i in range(60)]
    rows += [(99, None), (99, None), (None, "call +1 (555) 123-4567 now")]
    docs = documents(rows)
    found = {r["doc_id"]: r for r in personal_data.personal_data(docs).collect()}
    text = rows[0][1]
    assert [text[t["start"]:t["end"]] for t in found[0]["terms"]] == ["Zebulon"]
    assert found[12]["terms"] == [] and found[99]["spans"] == []
    clean = personal_data.redacted(docs)
    assert clean.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert "Zebulon" not in texts[0] and "[EMAIL]" in texts[0] and "alpha" in texts[0]
    assert texts[None] == "call [PHONE] now" and texts[12] == rows[6][1] and texts[99] is None
    assert clean.count() == len(rows)


def test_disclosing_terms_are_found_in_every_text(documents):
    far = "plain words that all of these texts hold " * 20
    rows = [(i, f"{w} {w[::-1]} Zebulon wrote from zeb@mail.example.com. {far} So said Zebulon")
            for i, w in enumerate(["alpha", "bravo", "charlie", "delta"])]
    rows += [(10 + i, f"{far} text {i} wrote from") for i in range(60)]
    rows += [(90, f"İİ {far} ZEBULON, again"), (91, "ask zebulon@mail.example.com")]
    docs = documents(rows)
    found = {r["doc_id"]: r["terms"] for r in personal_data.personal_data(docs).collect()}
    assert [rows[0][1][t["start"]:t["end"]] for t in found[0]] == ["Zebulon"] * 2
    assert [rows[-2][1][t["start"]:t["end"]] for t in found[90]] == ["ZEBULON"]
    assert found[91] == [] and found[10] == []
    assert not any("zebulon" in r["text"].lower() for r in personal_data.redacted(docs).collect())


def test_terms_of_rare_and_of_copied_entities(documents):
    plain = "some plain words that many of the other texts hold as well"
    rows = [(i, f"{plain} text {i} of these") for i in range(5000)]
    rows += [(7000, f"{plain} Quillon wrote from quill@mail.example.com"), (7001, f"{plain} Quillon")]
    rows += [(8000 + i, f"{plain} {'abc'[i % 3] * 5} Zebulon wrote from zeb@mail.example.com {plain}")
             for i in range(90)]
    found = {r["doc_id"]: r["terms"] for r in personal_data.personal_data(documents(rows)).collect()}
    texts = dict(rows)
    for i, name in ((7000, "Quillon"), (7001, "Quillon"), (8000, "Zebulon"), (8089, "Zebulon")):
        words = [texts[i][t["start"]:t["end"]] for t in found[i]]
        assert name in words and not {*words} & {*plain.split()}
    assert found[0] == []


def test_quality_measures_match_plain_python(documents):
    rng = random.Random(3)
    words = ["the", "of", "cat", "#", "$x", "dog,", "é", "house"]
    texts = ["".join(rng.choice(words) + rng.choice("   \n\t") for _ in range(rng.randint(0, 90)))
             for _ in range(150)] + ODD
    got = {r["doc_id"]: r for r in
           quality_rules.quality(documents(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        places = {}
        for k in range(len(found) - 7):
            places.setdefault(tuple(found[k:k + 8]), []).append(k)
        repeated = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(8)}
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"],
                row["n_repeat_words"]) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated)), text[:80]
        failed = len(found) < 20 or 100 * len(repeated) > 30 * len(found)
        assert row["base_failed"] == failed and not (failed and row["kept"])


def test_quality_filter_keeps_rows_whole(documents):
    good = " ".join(f"the cat number {i} sat on a mat" for i in range(9))
    docs = documents([(1, good), (1, good), (2, "too short"), (3, None)])
    kept = quality_rules.drop_low_quality(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 1]


def test_quality_in_other_languages_and_in_capitals(documents):
    texts = {
        "ru": "Мы долго шли по берегу реки и говорили о том что видели в городе на прошлой неделе "
              "но никто не хотел возвращаться домой",
        "el": "Το παλιό σπίτι της γιαγιάς είναι κοντά στο λιμάνι και κάθε καλοκαίρι τα παιδιά "
              "παίζουν με την άμμο για ώρες χωρίς να κουραστούν",
        "ar": "ذهب الأولاد إلى المدرسة في الصباح الباكر مع أصدقائهم ثم عادوا من هناك بعد الظهر "
              "وجلسوا على العشب الأخضر قرب النهر الكبير",
        "tr": "Eski ev bir tepenin üzerinde duruyor ve çocuklar her yaz orada oynamak için uzun "
              "yollardan geliyor bu yüzden köy çok neşeli oluyor",
        "en": "THE OLD HOUSE STOOD ON A HILL AND THE CHILDREN CAME EVERY SUMMER TO PLAY THERE "
              "WITH ALL OF THEIR FRIENDS FROM TOWN",
        "sw": "watoto wengi walikwenda shuleni asubuhi mapema pamoja rafiki zao kisha walirudi "
              "nyumbani jioni wakacheza mpira uwanjani karibu mto mkubwa sana wakafurahi",
        "hy": "երեխաները վաղ առավոտյան գնացին դպրոց իրենց ընկերների հետ հետո վերադարձան տուն "
              "երեկոյան խաղացին գնդակ մեծ գետի մոտ շատ ուրախ էին այդ օրը բոլորը միասին երգեցին",
    }
    rows = [(i, text, lang) for i, (lang, text) in enumerate(texts.items())]
    rows += [(50 + i, text) for i, (lang, text) in enumerate(texts.items()) if lang != "sw"]
    junk = " ".join(f"zxq{i}v" for i in range(30))
    found = quality_rules.quality(documents([*rows, (90, junk, "en"), (91, junk)])).collect()
    assert {r["doc_id"] for r in found if not r["kept"]} == {90, 91}


@pytest.mark.parametrize("text,expected", [
    ("Code here. Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    ("Released under the MIT License.", ["MIT"]),
    ("Licensed under the MIT License - see the LICENSE file for details", ["MIT"]),
    ("Released under MIT.", ["MIT"]), ("Creative Commons Zero 1.0 Universal", ["CC0-1.0"]),
    ("The talks were provided under MIT supervision.", []),
    ("A license to print money is no permission.", []),
    ("This is not licensed under the MIT license.", []), ("No longer under the GPLv3.", []),
    ("She studied at MIT and flew an Apache 2 in 1990.", []), ("Half of it is new.", []),
    ("", []), (None, []),
])
def test_licenses(documents, text, expected):
    assert licenses.licenses(documents([(1, text)])).first()["licenses"] == expected


GNU = """This program is free software; you can redistribute it and/or modify it under the terms of
the GNU {} Public
License as published by the Free Software Foundation; either
version {} of the License, or (at your option) any later version."""
AS_IS = '\n\nTHIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS" AND WITHOUT ANY WARRANTY.'
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice."""
NOTICES = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""" + AS_IS),
    ("BSD-2-Clause", BSD + AS_IS),
    ("BSD-3-Clause", BSD + """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.""" + AS_IS),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted.""" + AS_IS),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License."""),
    ("AGPL-3.0", GNU.format("Affero General", 3)), ("LGPL-3.0", GNU.format("Lesser General", 3)),
    ("LGPL-2.1", GNU.format("Lesser General", 2.1)), ("GPL-3.0", GNU.format("General", 3)),
    ("GPL-2.0", GNU.format("General", 2)),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    *((name, f"This work is licensed under a Creative Commons {title} 4.0 International License.")
      for name, title in (("CC-BY", "Attribution"), ("CC-BY-SA", "Attribution-ShareAlike"),
                          ("CC-BY-NC", "Attribution-NonCommercial"),
                          ("CC-BY-NC-SA", "Attribution-NonCommercial-ShareAlike"))),
    ("CC0-1.0", "Creative Commons Zero 1.0 Universal"),
    ("All-Rights-Reserved", "Copyright 2020 Example Ltd. All rights reserved."),
    ("MIT", "Licensed under the MIT License - see the LICENSE file for details"),
    ("MIT", "Released under MIT."), ("MIT", "Released under Expat."),
    ("MIT", "MIT License"), ("MIT", "License: MIT"), ("Apache-2.0", "Licensed under Apache 2.0"),
    ("Apache-2.0", "Licensed under the Apache-2.0 license."), ("GPL-3.0", "licensed under the GPLv3"),
    ("GPL-3.0", "GNU GPL v3"), ("GPL-2.0", "GPL-2.0"), ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-2-Clause", "Released under the Simplified BSD license, see below."),
    ("ISC", "License: ISC"), ("MPL-2.0", "Mozilla Public License 2.0"),
    ("AGPL-3.0", "GNU Affero General Public License v3.0"), ("LGPL-3.0", "LGPLv3"),
    ("LGPL-2.1", "Parts are under LGPL 2.1."), ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("EPL-1.0", "Available under the EPL 1.0"), ("Unlicense", "This is free: see the Unlicense."),
    *((name, f"Pictures: {name} 4.0") for name in ("CC-BY", "CC-BY-SA", "CC-BY-ND", "CC-BY-NC",
                                                   "CC-BY-NC-SA", "CC-BY-NC-ND")),
    ("MIT", "// SPDX-License-Identifier: MIT\nint main;"),
    ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0 */"),
]


def test_notices_of_every_license(documents):
    rows = licenses.licenses(documents([(i, text) for i, (_, text) in enumerate(NOTICES)])).collect()
    found = {r["doc_id"]: r["licenses"] for r in rows}
    assert [found[i] for i in range(len(NOTICES))] == [[name] for name, _ in NOTICES]
    assert {name for name, _ in licenses.RULES} - {"SPDX"} == {name for name, _ in NOTICES}
    seen = {i for r in rows for i in r["sentence_ids"]}
    assert {name for name, _ in licenses.SENTENCES} - seen <= {"no-liability"}
    tag = licenses.licenses(documents([(1, "SPDX-License-Identifier: (MIT OR Apache-2.0)")]))
    assert tag.first()["licenses"] == ["MIT", "Apache-2.0"]


def test_tokens_match_the_library(documents):
    spec = bpe.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    rng = random.Random(1)
    texts = ["don't I'LL 12345 ΣΑΣ İx", "a<|endoftext|>b <|startoftext|>", "ab" * 4000, "é ́",
             "".join(rng.choices("abcdeé '.\n", k=3000))] + ODD
    rows = bpe.encoded_documents(documents(list(enumerate(texts))), spec).collect()
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_merges_take_the_leftmost_lowest_rank():
    merges = {(1, 1): (0, 2), (2, 1): (1, 3), (2, 2): (2, 4)}
    assert bpe.merge_word([1] * 5, merges) == [2, 3]
    assert bpe.merge_word([1, 5, 1, 1], merges) == [1, 5, 2]
    assert bpe.merge_word([], merges) == [] and bpe.merge_word([1], merges) == [1]


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(0)
    for _ in range(200):
        score, doc = rng.normal(0, 3, (6, 3)), np.sort(rng.integers(0, 2, 6))

        def value(path):
            changes = sum(path[i] != path[i - 1] and doc[i] == doc[i - 1] for i in range(1, 6))
            return score[np.arange(6), path].sum() - 2 * changes

        best = max(value(np.array(p)) for p in np.ndindex(*[3] * 6))
        assert value(languages.viterbi(score, doc, 2.0)) == pytest.approx(best)


def test_languages_of_held_out_texts(spark, documents):
    """Two made-up languages and a third in another script."""
    rng = random.Random(2)
    parts = {"aa": ["ing", "the", "wh", "er"], "bb": ["eau", "ou", "que", "le"], "cc": ["да", "не"]}

    def text(lang, words=40):
        return " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(words))

    train = documents([(i, text(lang), lang) for i in range(30) for lang in parts] + [(1, None, "aa")])
    model = languages.fit_languages(train)
    mixed = text("aa", 10) + " " + text("bb", 30)
    tests = [(i, text(lang), lang) for i in range(20) for lang in parts] + [
        (90, mixed, "bb"), (91, None, "und"), (92, "12 - 3", "und"), (93, "", "und")]
    rows = documents(tests).select("doc_id", "lang", languages.languages(F.col("text"), model)
                                   .alias("found")).collect()
    assert all(r["found"]["lang"] == r["lang"] for r in rows)
    spans = next(r["found"]["spans"] for r in rows if r["doc_id"] == 90)
    assert [s["lang"] for s in spans] == ["aa", "bb"]
    assert spans[1]["end"] == len(mixed)
    nothing = languages.fit_languages(documents([(1, None, "aa")]))
    assert documents([(1, "x")]).select(languages.languages(F.col("text"), nothing)["lang"]).first()[0] == "und"


def test_rare_languages_are_learned(documents):
    rows = [(i, f"the word {i}", "aa") for i in range(3000)] + [(9000, "eau", "bb"), (9001, "да", "cc")]
    rows += [(9100 + i, "eau", "bb") for i in range(200)]
    assert languages.fit_languages(documents(rows), max_texts=20).languages == ["aa", "bb", "cc"]


def test_toxicity_of_held_out_texts(spark, documents):
    rng = random.Random(4)
    clean, bad = [f"w{i}" for i in range(50)], ["vile", "scum", "trashy", "trashing"]
    rows = [(i, " ".join(rng.choices(clean, k=30) + rng.choices(bad, k=2 + i % 3) * (i % 4 == 0)))
            for i in range(800)]
    docs = documents(rows + [(900, None), (900, None), (901, "")])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] +
                                   [(None, 1), (3, None)], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in toxicity.toxicity(docs, labels).collect()}
    wrong = [i for i in range(400, 800) if found[i]["toxic"] != (i % 4 == 0)]
    assert len(wrong) <= 4, [(i, found[i], rows[i][1][-40:]) for i in wrong]
    assert not found[900]["toxic"] and not found[901]["toxic"]
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert kept.count() == len(rows) + 3 - sum(found[i]["toxic"] for i in range(800))


def test_packing_places_every_token_once(documents):
    spec = bpe.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec)
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["word", "other", "x"], k=rng.randint(0, 150))) for _ in range(120)]
    texts += ["<|endoftext|> a", *ODD]
    docs = documents([(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, "a")])
    rows = packing.packed(docs, spec, size=64).collect()
    lengths = {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1
               for i, t in enumerate(texts)}
    for i, length in lengths.items():
        pieces = sorted((r["start"], r["length"]) for r in rows if r["doc_id"] == i)
        assert sum(n for _, n in pieces) == length * (2 if i == 0 else 1)
        assert all(n == 64 for start, n in pieces if start)
    taken = {}
    for row in rows:
        taken.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in taken.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(taken) <= -(-sum(r["length"] for r in rows) // 64) + 1


def test_packing_is_optimal_on_small_cases():
    def fewest(items, bins=()):
        if not items:
            return len(bins)
        item, rest = items[0], items[1:]
        options = [fewest(rest, (*bins[:k], b + item, *bins[k + 1:]))
                   for k, b in enumerate(bins) if b + item <= 20]
        return min([fewest(rest, (*bins, item)), *options])

    rng = random.Random(8)
    for _ in range(60):
        items = [rng.randint(1, 20) for _ in range(rng.randint(1, 7))]
        plan = packing.complete_bins({i: items.count(i) for i in items}, 20)
        assert sum(n for _, n in plan) == fewest(items)
        assert sorted(i for lengths, n in plan for i in lengths * n) == sorted(items)
