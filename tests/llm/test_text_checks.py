"""Secrets, line quality, benchmark leaks, licenses and line cleaning on small made-up texts."""

import math

import numpy as np
import pytest
from odd_documents import ODD_TEXTS, odd_documents

from yorumflow.llm.decontaminate import align, clean_documents, leaks
from yorumflow.llm.licenses import scan_licenses
from yorumflow.llm.line_quality import Chains, document_quality, good_documents
from yorumflow.llm.quality_rules import clean_lines
from yorumflow.llm.secret_scan import RANKS, common_words, find_secrets, guess_cost, redact, without_secrets


def test_known_formats_keep_their_rules():
    # Made-up credentials.
    assert find_secrets("é password=token: abcdefgh") == []
    assert find_secrets('API_KEY: "abc123"')[0] == ("assign", 0, 16)
    key = "AKIA" + "Z9" * 8
    assert find_secrets(f"é {key}") == [("access", 2, 22)]
    assert find_secrets("0123456789abcdef01234567 0123") == [("hex", 0, 24)]


def test_hard_to_guess_values_are_secrets():
    # Made-up credentials.
    assert ("guess", 5, 15) in find_secrets("pwd: x9$Kq!v7Lm, then")
    assert find_secrets("password: required") == [("assign", 0, 18)]
    assert guess_cost("password1999") < guess_cost("Password1999") < guess_cost("xkqpwvzr1999")
    assert guess_cost("aaaaaaaaaaaa") < 4 > guess_cost("qwertyuiop")
    assert guess_cost("") == 0
    assert redact("a pwd=x9$Kq!v7Lm b") == "a pwd=[secret] b"


def cheapest(value, ranks):
    """The least cost over all ways to cut a value into common words and single letters."""
    if not value:
        return 0.0
    cuts = [math.log10(26) + cheapest(value[1:], ranks)]
    cuts += [math.log10(ranks[value[:n]] + 1) + cheapest(value[n:], ranks) for n in range(3, len(value) + 1) if value[:n] in ranks]
    return min(cuts)


def test_guess_cost_is_the_least_over_all_cuts():
    ranks = {"par": 900, "parch": 20, "chment": 4, "ment": 700, "men": 3, "tor": 60}
    for value in ("parchment", "parmentor", "xparchtormen", "mentormentor", "nothing"):
        assert guess_cost(value, ranks) == pytest.approx(cheapest(value, ranks))


def test_words_of_the_corpus_are_no_secrets(spark):
    # Made-up credentials.
    texts = [*ODD_TEXTS, "The secret: maybe rest more.", "Maybe we rest, maybe not.", "pwd: zqkvjxwm"]
    docs = odd_documents(spark, texts)
    assert common_words(docs)["maybe"] == len(RANKS) + 1
    clean = [r.text for r in without_secrets(docs).orderBy("doc_id").collect()]
    assert clean == [*texts[:-1], "pwd: [secret]"]
    assert without_secrets(docs.limit(0)).count() == 0


def test_redaction_keeps_columns_and_nulls(spark):
    docs = odd_documents(spark, ODD_TEXTS)
    clean = without_secrets(docs)
    assert clean.columns == docs.columns
    assert [r.text for r in clean.orderBy("doc_id").collect()] == ODD_TEXTS


def test_marginals_equal_the_sum_over_all_labelings():
    rng = np.random.default_rng(1)
    good, links = rng.normal(size=7), rng.normal(size=(2, 2))
    lengths = np.array([3, 4])
    got, expected = Chains(lengths).marginals(good, links)
    pairs = np.zeros((2, 2))
    for first, n in ((0, 3), (3, 4)):
        total, ones, seen = 0.0, np.zeros(n), np.zeros((2, 2))
        for code in range(2**n):
            states = [code >> i & 1 for i in range(n)]
            steps = list(zip(states, states[1:], strict=False))
            weight = np.exp(sum(good[first + i] for i, s in enumerate(states) if s) + sum(links[s] for s in steps))
            total += weight
            ones += weight * np.array(states)
            for s in steps:
                seen[s] += weight
        assert np.allclose(got[first:first + n], ones / total)
        pairs += seen / total
    assert np.allclose(expected, pairs)


def test_held_out_quality(spark, data_dir):
    rows = document_quality(spark, f"{data_dir}/sf0.01").join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id")
    held = [(r.predicted, r.quality) for r in rows.where("held_out").collect()]
    assert sum(p == q for p, q in held) >= 0.95 * len(held) > 0


def test_quality_of_odd_texts(spark):
    docs = odd_documents(spark, ODD_TEXTS)
    labels = spark.createDataFrame([(i, None if i == 3 else i % 2) for i in range(9)], "doc_id long, quality int")
    assert good_documents(docs, labels).columns == docs.columns
    assert good_documents(docs, labels.limit(0)).count() == len(ODD_TEXTS)


ITEM = "the quick brown fox jumps over one lazy dog near an old stone bridge at dawn"


def test_leaks_are_found_and_clean_text_stays(spark):
    edited = ITEM.replace("lazy", "sleepy").replace(" old", "")
    texts = [*ODD_TEXTS, f"so {ITEM}.", f"{ITEM} and {ITEM}".upper(), f"x {edited} y", "the quick brown fox jumps. " * 3, "it was too short", "short, too"]
    docs = odd_documents(spark, texts)
    bench = spark.createDataFrame([(7, ITEM), (8, "too short"), (9, None)], "item_id int, text string")
    found = leaks(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found) == [(9, 7, 1), (10, 7, 0), (10, 7, 17), (11, 7, 1), (13, 8, 2)]
    kept = clean_documents(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(9), 12, 13, 14]
    assert leaks(docs, bench.limit(0)).count() == leaks(docs.limit(0), bench).count() == 0


def test_edited_copies_are_found_however_many_there_are(spark):
    words = ITEM.split()
    for at in (4, 8, 12):  # one run of four words stays
        words[at] = "changed"
    docs = odd_documents(spark, [f"{i} {' '.join(words[:15])}" for i in range(30)])
    bench = spark.createDataFrame([(7, " ".join(ITEM.split()[:15]))], "item_id int, text string")
    assert sorted(r.doc_id for r in leaks(docs, bench).collect()) == [*range(30)]


def edit_score(item, passage):
    """The best local alignment, from the definition: a table with one cell per pair of words."""
    table = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (2 if a == b else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table)) / (2 * len(item))


def test_every_passage_above_the_limit_is_found(spark):
    rng = np.random.default_rng(3)
    items = [[f"w{x}" for x in rng.integers(0, 60, size)] for size in (8, 9, 12, 16, 25, 40)]
    texts = []
    for number in range(600):  # made-up edits: words changed, added and left out at even or random places
        words, step = [], int(rng.integers(2, 7))
        for at, word in enumerate(items[number % len(items)]):
            kind = rng.integers(0, 3) if at % step == 0 or rng.random() < 0.05 else 3
            words += [["new"], ["new", word], [], [word]][kind]
        texts.append(" ".join(["x"] * int(rng.integers(0, 30)) + words + ["y"]))
    bench = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.score for r in leaks(odd_documents(spark, texts), bench).orderBy("score").collect()}
    scores = {(d, i): edit_score(item, text.split()) for d, text in enumerate(texts) for i, item in enumerate(items)}
    assert found == {pair: score for pair, score in scores.items() if score >= 0.6}
    assert 100 < len(found) < 600


def test_alignment_scores():
    def score(passage):
        return align(np.arange(6), np.array(["abcdef".find(c) for c in passage], dtype=int))

    assert score("xxabcdefxx") == (1, 2, 8)
    assert score("abcxdef") == (11 / 12, 0, 7)
    assert score("abxdef") == (9 / 12, 0, 6)
    assert score("") == (0, 0, 0)


def test_license_labels_and_places(spark):
    texts = [*ODD_TEXTS, "Ok.\nReleased under the MIT License. Under-the mit LICENSE", "Licensed under the GNU General Public License, version 3",
             "under the mitt license", "Kelvin CC BY-NC", "License: released, under MIT the"]
    rows = scan_licenses(odd_documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.places, r.base_labels, r.labels) for r in rows[9:]] == [
        ([2, 6], ["mit"], ["mit"]), ([], [], ["gpl-3"]), ([], [], []), ([1], ["cc-by-nc"], ["cc-by-nc"]), ([], [], ["mit"])]
    assert all(r.labels == [] and r.score == 0 for r in rows[:9])
    assert rows[0].n_words == 0 and rows[6].n_words == 4
    assert scan_licenses(odd_documents(spark, texts).limit(0)).count() == 0


def test_all_licenses_of_a_text_are_found(spark):
    gpl, mpl = "Licensed under the GNU General Public License, version 3", "subject to the terms of the Mozilla Public License, version 2.0"
    bsd = "Redistribution and use in source and binary forms, with or without\n# modification, are permitted"
    filler = " and so on" * 9
    texts = [f"{gpl}; parts are {mpl}.", f"{gpl}{filler}. {mpl}{filler}", gpl.replace("GNU", "GNU Affero"), bsd, f"x{filler}\n{filler} {bsd}{filler}",
             "Permission is\nhereby granted, free\nof charge, to any person\nobtaining a copy of\nthis software",
             "Er kam mit.\nLicensed under the Apache License, Version 2.0."]
    rows = scan_licenses(odd_documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == [["gpl-3", "mpl-2"], ["gpl-3", "mpl-2"], ["agpl-3"], ["bsd"], ["bsd"], ["mit"], ["apache-2"]]


def test_file_headers_and_identifiers(spark):
    header = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n"
              "# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.\n")
    cases = {
        header.format("General Public License", 3): ["gpl-3"], header.format("General Public License", 2): ["gpl-2"],
        header.format("Lesser General Public License", "2.1"): ["lgpl-2.1"], header.format("Affero General Public License", 3): ["agpl-3"],
        "// SPDX-License-Identifier: GPL-3.0-or-later\nint main() {}": ["gpl-3"], "/* SPDX-License-Identifier: MIT */": ["mit"],
        "# SPDX-License-Identifier: Apache-2.0": ["apache-2"], "SPDX-License-Identifier: LGPL-2.1-only": ["lgpl-2.1"],
        "SPDX-License-Identifier: BSD-3-Clause": ["bsd"], "You can modify the terms of the program at your option.": []}
    rows = scan_licenses(odd_documents(spark, list(cases))).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == list(cases.values())


def repeated_words(words):
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    return len({i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)})


def test_line_cleaning(spark):
    prose = "This line tells a short story about rivers and hills. It ends well.\n" * 1
    mixed = " ".join(f"w{i % 17}" for i in range(40)) + ". " + " ".join(f"v{i}" for i in range(30)) + "."
    texts = [*ODD_TEXTS, prose * 3, prose + "Nothing here is said again by anyone at all today.\nHome | News | Shop | Help", mixed]
    rows = clean_lines(odd_documents(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        words = (text or "").encode().split()
        words = [w.decode() for w in words]
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\v\f")]
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert row.n_repeat_words == repeated_words(words)
    assert [r.kept for r in rows[9:]] == [False, True, False]
    assert "Shop" not in rows[10].clean_text
    assert not any(r.kept for r in rows[:9])
