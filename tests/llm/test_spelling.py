"""Spelling variants against a comparison of all words. The texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from riskpanel.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def plain(texts, ratio=2):
    low = {c: c + 32 for c in range(65, 91)}
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(low)))
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return sorted((w, str(form[w]), root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


def made_up(seed, vocabulary=60):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abÉéz") for _ in range(rng.randint(4, 9))) for _ in range(vocabulary)]
    for w in words[:30]:
        i = rng.randrange(len(w))
        words += [w[:i] + w[i + 1:], w[:i] + "q" + w[i + 1:], w[:i] + "ÿ" + w[i:], w + w[-1]]
    return [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=80)) for _ in range(60)]


LONG = "ab" * 10_000
ODD = [None, "", " ", "1234 ×÷×÷×", f"{LONG} {LONG}c {LONG[1:]} " * 4, "\U0001f600Hello hello, HELLO! hellos hellos hellos"] * 2


@pytest.mark.parametrize("texts", [made_up(1), made_up(2) + ODD, ODD])
def test_equals_comparing_all_words(spark, texts):
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    got = spelling.spelling_variants(docs.repartition(3)).collect()
    assert sorted((r.word, str(r.form), r.root, r.n, r.n_near, r.form_n) for r in got) == plain(texts)


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
