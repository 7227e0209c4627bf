"""Near-duplicate groups and repeated passages against brute force."""

import random

import pytest
from odd_documents import ODD_TEXTS, odd_documents

from yorumflow.llm.repeats import remove_repeats
from yorumflow.llm.simhash import document_groups, fingerprint, keep_one_per_group, near_groups, near_links


def smallest_reachable(prints):
    """Component of each fingerprint by comparing all pairs."""
    group = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for member in group[b]:
                    group[member] = group[a]
    return group


@pytest.mark.parametrize("crowd", [200, 1])
def test_groups_equal_all_pairs(spark, crowd, monkeypatch):
    monkeypatch.setattr("yorumflow.llm.simhash.near_links.__defaults__", (crowd,))
    random.seed(5)
    base = [random.getrandbits(64) for _ in range(4)]
    flips = [b ^ sum(1 << i for i in random.sample(range(64), n)) for b in base for n in (1, 2, 3, 4, 5) for _ in range(4)]
    prints = sorted({x - 2**64 if x >> 63 else x for x in base + flips})
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "doc_id long, fp long")
    group = smallest_reachable(prints)
    want = {p: min(prints.index(m) for m in group[p]) for p in prints}
    assert {r.fp: r.component_id for r in near_groups(rows).collect()} == want


@pytest.mark.parametrize("crowd", [200, 1])
def test_multiplied_rows_are_never_broadcast(spark, crowd):
    links = near_links(spark.createDataFrame([(0,), (1,), (7,)], "fp long"), crowd)
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark, [*ODD_TEXTS, "one"], [*range(len(ODD_TEXTS)), 4])
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 4, 6, 7, 8]
    assert keep_one_per_group(docs.limit(0)).count() == 0


def test_words_are_lower_case_ascii_runs():
    assert fingerprint("A  b\tC d") == fingerprint("a b c D")
    assert fingerprint("É b c") != fingerprint("é b c")
    assert fingerprint(None) == fingerprint(" \n") == 0


def brute_repeats(texts, length, keep_first):
    data = [(t or "").encode() for t in texts]
    places = {}
    for d, text in enumerate(data):
        for i in range(len(text) - length + 1):
            places.setdefault(text[i:i + length], []).append((d, i))
    out = []
    for d, text in enumerate(data):
        gone = set()
        for i in range(len(text) - length + 1):
            found = places[text[i:i + length]]
            if len(found) > 1 and not (keep_first and found[0] == (d, i)):
                gone |= set(range(i, i + length))
        out.append((d, len(text), len(gone), sum(i - 1 not in gone for i in gone), bytes(c for i, c in enumerate(text) if i not in gone)))
    return out


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeats_equal_brute_force(spark, keep_first):
    random.seed(3)
    words = [f"w{i}é" for i in range(3000)]
    shared = " ".join(random.sample(words, 90))
    prose = [" ".join(random.sample(words, 60)) for _ in range(5)]
    texts = [*ODD_TEXTS, prose[0] + shared, shared[3:] + prose[1], prose[2] + shared[:230], prose[3], prose[3], prose[4][:300] * 3]
    docs = odd_documents(spark, texts)
    got = remove_repeats(docs, keep_first=keep_first).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == brute_repeats(texts, 200, keep_first)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_every_document_has_a_group(spark, data_dir):
    rows = document_groups(spark, f"{data_dir}/sf0.001")
    assert rows.count() == spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").count()
