"""Collocations against a brute-force count of all phrases."""

import random
import re
from collections import Counter

import pytest

from reelframe.llm import phrases
from reelframe.llm.phrases import collocations


def brute_force(docs, least, longest, top):
    count, total = {}, Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, longest + 1):
                    if i + k <= len(words):
                        count.setdefault(lang, Counter())[tuple(words[i:i + k])] += 1
    out = []
    for lang, f in count.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        rows = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((score, a, " ".join(p), f[p[:k]], f[p[k:]]))
        rows.sort(key=lambda r: (-r[0], -r[1], r[2].encode()))
        out += [(lang, i, p, a, x, y, total[lang], s) for i, (s, a, p, x, y) in enumerate(rows[:top], 1)]
    return sorted(out)


def made_up_texts(seed, n=400):
    """Random words with set phrases in between, one of which opens a third of all texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["ÉTÉ", "été", "x\0y", "Ab"]
    fixed = ["in spite of", "New York", "a a a a a a", "one two three four five six"]
    for i in range(n):
        parts = ["in spite of all that we know"] if i % 3 == 0 else []
        for _ in range(rng.randrange(30)):
            parts.append(rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words[:rng.randrange(2, 44)]))
            parts.append(rng.choice([" "] * 9 + ["\t", ". ", ",", "\n", "  "]))
        yield rng.choice(["en", "en", "fr", None]), " ".join(parts)


@pytest.mark.parametrize("groups,size", [(64, 8 << 20), (3, 500)])
def test_collocations_match_brute_force(spark, monkeypatch, groups, size):
    monkeypatch.setattr(phrases, "LEAST_GROUPS", groups)
    monkeypatch.setattr(phrases, "TEXT_BYTES", size)
    docs = [*made_up_texts(groups), ("en", None), ("en", ""), (None, " . "), ("de", "Einmal nur")]
    found = collocations(spark.createDataFrame(docs, "lang string, text string"), least=8, top=300)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(docs, 8, 5, 300)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "lang string, text string, words int, hash long")
    assert collocations(empty).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert collocations(empty).count() == 0
