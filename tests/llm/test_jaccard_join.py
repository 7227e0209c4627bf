"""Similar sets of shingles against comparing all pairs; all texts are made up."""

import random

import pytest
from odd_documents import ODD_TEXTS, odd_documents

from yorumflow.llm import jaccard_join
from yorumflow.llm.jaccard_join import similar_documents


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate({i: " " for i in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_force(texts):
    sets = [shingles(t) for t in texts]
    near = [[j for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= 80 * len(a | b)] for a in sets]
    found = {}
    for i in range(len(sets)):
        todo, seen = [i], {i}
        while todo:
            for j in near[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        found[i] = (len(sets[i]), min(seen))
    return found


def made_up_texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = rng.choices(vocabulary, k=25)
    texts = [*ODD_TEXTS, "one TWO three", "One two  three", "a a a a a a a a a"]
    for size in (5, 7, 12, 15, 60, 100, 150, 200):
        for _ in range(3):
            base = rng.choices(vocabulary, k=size) + passage * (size > 20)
            texts.append(" ".join(base))
            for edits in (1, 1, 1, 2, 3, 5):  # from near copies to texts just apart
                copy = list(base)
                for _ in range(edits):
                    place = rng.randrange(len(copy))
                    copy[place:place + rng.choice((0, 1, 1))] = [rng.choice(vocabulary)]
                texts.append(" ".join(copy))
                base = copy if rng.random() < 0.5 else base  # chains of edits too
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("settings", [{}, {"boundary": 0, "sent_rows": 0, "frequent_from": 2}, {"boundary": 10**6, "frequent_from": 2}, {"boundary": 16}])
def test_components_equal_all_pairs(spark, settings):
    texts = made_up_texts()
    got = similar_documents(odd_documents(spark, texts), **settings).collect()
    want = brute_force(texts)
    assert len({c for _, c in want.values()}) < len(texts) - 40  # the texts do hold groups
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want and len(got) == len(texts)


def test_no_documents(spark):
    assert similar_documents(odd_documents(spark, [])).collect() == []


def test_repeated_rows_stay(spark):
    docs = odd_documents(spark, ["a b c d e f", "a b c d e f", None], [1, 1, 2])
    assert sorted(map(tuple, similar_documents(docs).collect())) == [(1, 2, 1), (1, 2, 1), (2, 0, 2)]


def test_families_of_edited_copies_are_not_compared_in_pairs(spark, monkeypatch):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(300):  # lightly edited copies, and others too far from all of them
        copy = list(base)
        for place in rng.sample(range(120), 1 if i % 3 else 7):
            copy[place] = f"x{rng.randrange(10**9)}"
        texts.append(" ".join(copy))
    candidates = []
    between = jaccard_join._between_parts

    def counted(*args):
        pairs = between(*args)
        candidates.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard_join, "_between_parts", counted)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(odd_documents(spark, texts)).collect()}
    assert got == brute_force(texts)
    assert candidates[0] < 3000  # a light and a heavy edit make 20,000 pairs
