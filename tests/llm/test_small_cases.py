"""Operators against brute-force versions on small, odd rows made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelframe.llm import (contamination, fingerprints, jaccard, language, likelihood, lines, packing,
                           secrets, setjoin, substrings, toxicity)
from reelframe.llm.jaccard import near_duplicates
from reelframe.llm.setjoin import signatures
from reelframe.llm.text import ALNUM, NOT_SPACE, hash_words

DOCS = "doc_id long, text string, score string, n_words string"  # the last two clash with new columns


def words(n, seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    base = words(60, 1)
    near = base.replace(base.split()[30], "changed", 1)
    rows = [(1, base), (2, None), (3, ""), (4, near), (5, base), (5, base), (6, "one"), (7, " \n\t "),
            (8, words(3000, 2)), (9, f"{words(30, 3)}\n{base}\n{words(20, 4)}"), (10, "ÄÖ ß é " * 40),
            (11, "a" * 500), (None, words(40, 5))]
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def texts_by_id(df):
    return [(r.doc_id, r.text or "") for r in df.collect()]


def shingles(text, n, size):
    w = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w and size else set())


@pytest.mark.parametrize("fold", [ALNUM, NOT_SPACE])
def test_words_end_with_their_text(fold):
    texts = [b"one two", b"", b"two", b" three\n", b"one"]
    together = hash_words(texts, fold)
    alone = [hash_words([t], fold).hashes.tolist() for t in texts]
    assert [together.hashes[a:b].tolist() for a, b in zip(together.bounds[:-1], together.bounds[1:])] == alone
    assert [len(a) for a in alone] == [2, 0, 1, 1, 1]


def test_near_duplicates(odd_docs, no_docs):
    rows = [(i, t) for i, t in texts_by_id(odd_docs) if i is not None]
    sets = [shingles(t, 3, True) for _, t in rows]
    root = {i: i for i, _ in rows}
    for _ in rows:
        for (i, _), a in zip(rows, sets):
            for (j, _), b in zip(rows, sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = jaccard.near_duplicates(odd_docs.where("doc_id is not null"), 3, 80).collect()
    assert {r.doc_id: r.component_id for r in found} == root
    assert len(found) == len(rows)
    assert jaccard.near_duplicates(no_docs).count() == 0
    kept = jaccard.drop_near_duplicates(odd_docs, 3, 80)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, *root.values()}


def test_repeated_lines(odd_docs, no_docs):
    found = {(r.doc_id, r.removed_lines) for r in lines.remove_repeated_lines(odd_docs).collect()}
    assert {(1, 0), (2, 0), (4, 1), (5, 1), (9, 1), (None, 0)} <= found
    kept = [r.text for r in lines.remove_repeated_lines(odd_docs).where("doc_id = 9").collect()]
    assert kept == [f"{words(30, 3)}\n{words(20, 4)}"]
    assert lines.remove_repeated_lines(no_docs).count() == 0


def test_short_repeated_lines(spark):
    texts = ["Read more\n\n数据处理和语言模型训练\nRead", "Read  more\nRead less\n\n数据处理和语言模型训练", "a b c d\nRead\na b c d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.removed_lines) for r in lines.remove_repeated_lines(docs).collect()}
    assert found == {0: (texts[0], 0), 1: ("Read less\n", 2), 2: ("a b c d", 2)}


@pytest.mark.parametrize("window", [2, lines.WINDOW])
def test_repeated_lines_equal_all_pairs(spark, window):
    pick = random.Random(3)
    vocabulary = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(25):
        base = pick.choices(vocabulary, k=pick.choice([1, 3, 5, 12, 25, 60]))
        for _ in range(pick.choice([1, 4, 12])):
            texts.append(" ".join(pick.choice(vocabulary) if pick.random() < 0.08 else w for w in base))
    pick.shuffle(texts)
    docs = ["\n".join(texts[i:i + 5]) for i in range(0, len(texts), 5)]
    placed = [((i, j), set(t.split())) for i, d in enumerate(docs) for j, t in enumerate(d.split("\n"))]
    expected = {x for x, a in placed for y, b in placed if y < x and 100 * len(a & b) >= 80 * len(a | b)}
    rows = spark.createDataFrame([(i, i, d) for i, d in enumerate(docs)], "row long, key long, text string")
    found = lines.repeated_lines(rows.repartition(4), window=window).collect()
    assert {(r.row, n) for r in found for n in r.lines} == expected
    assert len(expected) > 50


def test_suffix_array():
    pick = random.Random(0)
    for _ in range(300):
        text = bytes(pick.choices(b"abc"[:pick.randint(1, 3)], k=pick.randint(0, 30))) * pick.randint(1, 3)
        assert substrings.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_bytes(odd_docs, no_docs):
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    seen, expected = set(), {}
    for i, text in sorted(texts_by_id(docs)):
        data = text.encode()
        gone = bytearray(len(data))
        for a in range(len(data) - 99):
            if data[a:a + 100] in seen:
                gone[a:a + 100] = b"\1" * 100
            seen.add(data[a:a + 100])
        expected[i] = bytes(b for b, g in zip(data, gone) if not g)
    found = {r.doc_id: bytes(r.kept) for r in substrings.remove_repeats(docs).collect()}
    assert found == expected
    assert substrings.remove_repeats(no_docs).count() == 0


def test_repeats_with_copied_rows_and_split_groups(spark, monkeypatch):
    monkeypatch.setattr(setjoin, "GROUP_BYTES", 600)
    passage = words(60, 1)[:160]
    texts = [words(20, i) + passage[i % 7:150 + i % 5] + words(20, 100 + i) for i in range(2, 40)]
    rows = [(i, t) for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string").repartition(5)
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        gone = {a + n for a in range(len(text) - 99) if text[a:a + 100] in seen for n in range(100)}
        seen |= {text[a:a + 100] for a in range(len(text) - 99)}
        expected[i] = "".join(c for n, c in enumerate(text) if n not in gone).encode()
    found = substrings.remove_repeats(docs).collect()
    assert len(found) == 76 and {r.doc_id: bytes(r.kept) for r in found} == expected


def test_benchmark_leaks(spark, odd_docs, no_docs):
    item = words(60, 1).split()
    items = spark.createDataFrame([("a", " ".join(item[5:25]).upper()), ("b", "one"), ("c", None), (None, "zz yy"),
                                   ("a", " ".join(item[5:25]))], "item_id string, text string")
    found = {r.doc_id: r for r in contamination.find_leaks(odd_docs, items).collect()}
    assert [tuple(s) for s in found[1].leaks] == [(5, 25)] and found[1].leaked_items == ["a"]
    assert found[6].leaked_items == ["b"] and found[2].leaks == [] and found[3].n_words == 0
    clean = contamination.remove_leaks(odd_docs, items)
    assert clean.columns == odd_docs.columns
    left = {r.doc_id: r.text for r in clean.collect()}
    assert left[1].split() == item[:5] + item[25:] and left[2] is None and 6 not in left
    assert contamination.find_leaks(no_docs, items).count() == 0
    assert contamination.find_leaks(odd_docs, items.limit(0)).where("size(leaks) > 0").count() == 0


def test_packing_round_trip(odd_docs, no_docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = odd_docs.dropDuplicates(["doc_id"])
    pieces = packing.pack_documents(docs, path, size=64).collect()
    for i, text in texts_by_id(docs):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [t for p in own for t in p.tokens] == tokenizer.encode(text, add_special_tokens=False).ids + [1]
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 64
    assert packing.pack_documents(no_docs, path).count() == 0


def test_best_fit_takes_the_tightest_window():
    pick = np.random.default_rng(1)
    lengths = pick.integers(1, 65, 300)
    window, _ = packing.best_fit_decreasing(lengths, 64)
    room: dict[int, int] = {}
    for i in np.argsort(-lengths, kind="stable").tolist():
        fits = [r for r in room.values() if r >= lengths[i]]
        assert room.get(int(window[i]), 64) == min(fits, default=64)
        room[int(window[i])] = room.get(int(window[i]), 64) - int(lengths[i])


def test_secrets(spark, no_docs):
    # all keys here are made up for the test
    key = "q8Zt3LxV0bN5rYw2KdP7"
    texts = ['é password: "hunter2hunter2"', "token=short", "id AKIA" + "B2" * 8, "0123456789abcdef" * 2,
             f"see {key} there", "internationalization_of_things", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    pick = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    samples = spark.createDataFrame([("".join(pick.choices(letters, k=20)), True) for _ in range(300)]
                                    + [(words(3, s).replace(" ", "_"), False) for s in range(300)],
                                    "value string, secret boolean")
    found = secrets.find_secrets(docs, secrets.train_markov(samples)).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.secrets] for r in found] == [
        [("assign", 2, 27)], [], [("access", 3, 23)], [("hex", 0, 32)], [("random", 4, 24)], [], [], []]
    nothing = secrets.train_markov(samples.limit(0))
    assert secrets.find_secrets(no_docs, nothing).count() == 0


def test_languages(spark, odd_docs):
    texts = {"en": "the cat and the dog went to the house", "de": "der hund und die katze gehen in das haus"}
    docs = spark.createDataFrame([(i, t, l) for i, (l, t) in enumerate(list(texts.items()) * 5)] + [(99, None, "en")],
                                 "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs)
    found = {r.text: r.lang_pred for r in language.identify_language(docs, profiles).collect()}
    assert found == {texts["en"]: "en", texts["de"]: "de", None: "und"}
    unknown = language.identify_language(odd_docs, language.learn_profiles(docs.limit(0))).collect()
    assert {(r.lang_pred, r.score) for r in unknown} == {("und", 0.0)}


def test_toxicity_and_group_names(spark, odd_docs):
    def distinct(text):
        return toxicity._distinct_words([text.encode()])[0]
    # labelled sentences made up for the test, in which toxic ones happen to name one group
    rows = [(f"{words(8, s)} rotten fool women", 1) for s in range(60)] + [(f"{words(8, s)} men", 0) for s in range(60, 200)]
    sets, labels = [distinct(t) for t, _ in rows], np.array([y for _, y in rows])
    fair, unfair = (toxicity.fit_words(sets, labels, fairness=f) for f in (5.0, 0.0))
    gap = [abs(np.diff(np.log(toxicity.score_words(m, [distinct("men"), distinct("women")])))[0]) for m in (fair, unfair)]
    assert gap[0] < 0.3 * gap[1]
    scores = toxicity.score_words(fair, [distinct("you rotten fool"), distinct("a kind word")])
    assert scores[0] > 0.5 > scores[1]
    scored = toxicity.score_toxicity(odd_docs, fair)
    assert sorted(scored.columns) == sorted(odd_docs.columns)
    assert all(0 <= r.score <= 1 for r in scored.collect())
    assert toxicity.drop_toxic(odd_docs, fair, 1.1).count() == odd_docs.count()


def test_likelihood_prefers_word_order(spark, odd_docs, no_docs):
    cycle = [f"w{i}" for i in range(30)]
    ordered = " ".join(cycle * 40)
    pick = random.Random(0)
    docs = spark.createDataFrame([(i, ordered) for i in range(60)], "doc_id long, text string")
    vocabulary = likelihood.count_words(docs)
    network = likelihood.train_network(docs, vocabulary)
    both = spark.createDataFrame([(1, ordered), (2, " ".join(pick.sample(cycle * 40, 1200))), (3, None)],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in likelihood.score_likelihood(both, vocabulary, network).collect()}
    assert found[1].log_likelihood > found[2].log_likelihood + 500
    assert found[3].n_words == 0 and found[3].log_likelihood == 0 and found[3].mean_log_likelihood is None
    assert likelihood.score_likelihood(odd_docs, vocabulary, network).count() == odd_docs.count()
    empty = likelihood.count_words(no_docs)
    assert likelihood.score_likelihood(no_docs, empty, likelihood.train_network(no_docs, empty)).count() == 0


def test_likelihood_tells_rare_words_apart(spark):
    frequent = [f"w{i}" for i in range(1100)]
    rows = [" ".join(frequent * 9)] * 2 + ["seldom " * 9 + "scarce " * 6] + [words(400, s) for s in range(20)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    vocabulary = likelihood.count_words(docs)
    assert len(vocabulary.words) > len(frequent)
    network = likelihood.train_network(docs, vocabulary)
    # all but the frequent words are made up for the test: two known ones, one spelled like others, one like none
    texts = [f"w1 w2 {w} w3 w4" for w in ("seldom", "scarce", "abcabdj", "zqxvkqz")]
    both = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.log_likelihood for r in likelihood.score_likelihood(both, vocabulary, network).collect()}
    assert len(set(found.values())) == 4
    assert found[2] > found[3] + 5


def test_fingerprints_estimate_similarity(spark):
    texts = [words(200, 9), words(150, 9) + " " + words(50, 10), words(200, 11), "", "one", "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = {r.doc_id: r.samples for r in fingerprints.fingerprints(docs).collect()}

    def pairs(text):
        w = text.split()
        return Counter(zip(w, w[1:]))
    a, b = pairs(texts[0]), pairs(texts[1])
    true = sum((a & b).values()) / sum((a | b).values())
    same = np.mean([x == y for x, y in zip(prints[0], prints[1])])
    assert abs(same - true) < 0.3 and prints[4] == prints[5] and prints[3] is None
    assert np.mean([x == y for x, y in zip(prints[0], prints[2])]) < 0.1
    following = {r.doc_id: r.next_key for r in fingerprints.with_next(docs).collect()}
    assert following == {i: (i + 1) % len(texts) for i in range(len(texts))}


def test_fingerprints_are_close_to_the_true_similarity(spark):
    texts = []
    for seed in range(40):
        base = words(300, seed).split() + ["again", "and"] * 20
        texts += [" ".join(base), " ".join(base[:260] + words(20, 100 + seed).split() + base[280:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = {r.doc_id: r.samples for r in fingerprints.fingerprints(docs).collect()}
    errors = []
    for i in range(0, len(texts), 2):
        a, b = (Counter(zip(t.split(), t.split()[1:])) for t in texts[i:i + 2])
        errors.append(np.mean([x == y for x, y in zip(prints[i], prints[i + 1])])
                      - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.05


def test_words_are_hashed_by_content():
    found = hash_words([b"Ab, cd", b"", b"cd ab"], ALNUM)
    assert found.bounds.tolist() == [0, 2, 2, 4]
    assert found.hashes[0] == found.hashes[3] and found.hashes[1] == found.hashes[2]


def test_words_may_hold_a_zero_byte(spark):
    docs = spark.createDataFrame([(1, "a\0b c d"), (2, "a b c d"), (3, "a\0b c d")], "doc_id long, text string")
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size=3, percent=90).collect()}
    assert rows == {1: (1, 1), 2: (2, 2), 3: (1, 1)}


def test_special_tokens_are_found_in_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path) as file:
        encode = packing.Encoder(file.read())
    whole = Tokenizer.from_file(path)
    for text in ("hello <|endoftext|> world", "a <|EndOfText|> b", "it's <|startoftext|>\u4e00"):
        assert np.frombuffer(encode(text), dtype="<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_nothing_is_toxic_without_labels(spark):
    docs = spark.createDataFrame([(1, "you idiot"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels)).count() == 2


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for size in (1, 5, 30, 400, 3000):
        base = np.unique(rng.integers(0, 1 << 63, size * 2, dtype=np.uint64))[:size]
        differ = size * (100 - percent) // (100 + percent)
        other = np.unique(np.concatenate([base[differ:], rng.integers(0, 1 << 63, differ, dtype=np.uint64)]))
        assert 100 * len(np.intersect1d(base, other)) >= percent * len(np.union1d(base, other))
        owner, found = signatures(np.concatenate([base, other]), np.array([len(base), len(other)]), percent)
        assert np.intersect1d(found[owner == 0], found[owner == 1]).size
        assert len(found) < 2 * size * (100 - percent) // 20 + 60


@pytest.mark.parametrize("percent, most", [(80, 0.4), (90, 0.2)])
def test_signatures_are_few(percent, most):
    rng = np.random.default_rng(7)
    sizes = rng.integers(100, 900, 200)
    sets = [np.sort(rng.integers(0, 2 ** 64, n, dtype=np.uint64)) for n in sizes]
    owner, _ = signatures(np.concatenate(sets), sizes, percent)
    assert len(owner) < most * sizes.sum()
