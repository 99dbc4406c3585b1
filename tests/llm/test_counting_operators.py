"""Whitening, repetition rules and phrase mining, compared with plain computations."""

import random
import re

import numpy as np
import pytest

from dayforge.llm.phrases import mine_phrases
from dayforge.llm.repetition import apply_rules, repeats, sorted_suffixes
from dayforge.llm.whitening import whiten
from tests.llm import plain

CLASHING = "n long, x string, w string, part int, repeats string, rank int"


def test_whitening_equals_a_plain_decomposition(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) / 4).astype("float32")
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist())]
    odd = [(900, None), (901, [0.5, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("-inf")] * 6), (904, []), (905, [1.0, 2.0])]
    table = spark.createDataFrame([(*r, 1, "x", "w", 1, "r", 1) for r in [*odd, *rows]], f"vec_id long, embedding array<float>, {CLASHING}")
    found = whiten(table.repartition(5), components=4).collect()
    x = np.array([[int(np.floor(1024 * float(c))) + 100_000 for c in v] for _, v in rows])
    assert sorted({(r.vec_id, r.component) for r in found}) == [(i, c) for i in range(300) for c in range(1, 5)] and len(found) == 4 * 301
    n, sums = len(x), x.sum(axis=0)
    deviation = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for (i, _), v in zip(rows, x)}
    assert all(int(r.deviation) == deviation[r.vec_id] and r.n == n for r in found)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    for c in range(1, 5):
        expected = centred @ directions[:, -c] / np.sqrt(values[-c])
        ours = {r.vec_id: r.whitened for r in found if r.component == c}
        sign = np.sign(expected[0] * ours[0])
        assert np.allclose([sign * ours[i] for i, _ in rows], expected, atol=1e-9)
        assert {round(r.explained, 9) for r in found if r.component == c} == {round(values[-c] / values.sum(), 9)}
    assert {r.identity_error for r in found}.pop() < 1e-9


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(spark.createDataFrame(rows, schema)).count() == 0
    line = whiten(spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(9)], schema)).collect()
    assert {r.component for r in line} == {1} and {round(r.explained, 9) for r in line} == {1.0}


def test_large_entries_stay_exact(spark):
    rows = [(1, [3e9, 0.0]), (2, [-3e9, 1.0]), (3, [0.0, 2.0])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    x = [[int(1024 * c) + 100_000 for c in v] for _, v in rows]
    sums = [sum(c) for c in zip(*x)]
    assert {int(r.deviation) for r in found if r.vec_id == 1} == {sum((3 * a - s) ** 2 for a, s in zip(x[0], sums))}


@pytest.mark.parametrize("seed", range(4))
def test_repeats_equal_a_plain_search(seed):
    draw = random.Random(seed)
    texts = [[str(draw.randrange(1 + size % 5)).encode() for _ in range(size)] for size in (0, 1, 2, 9, 30, 61, 5, 44)]
    texts += [texts[5] + texts[4] + texts[5], [b"a"] * 50]
    found = repeats(texts, (3, 8))
    longest = [plain.longest_repeats(t) for t in texts]
    assert found.tolist() == [[max(l, default=0), plain.covered(l, 3), plain.covered(l, 8)] for l in longest]


def test_suffix_array():
    tokens = np.array([3, 1, 3, 1, 3, 9])
    order, shared = sorted_suffixes(tokens)
    assert order.tolist() == sorted(range(6), key=lambda i: tokens[i:].tolist()) and shared.tolist() == [0, 2, 0, 3, 1, 0]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(1, 7))) for _ in range(n))


def test_rules(spark):
    verse = prose(1, 12)
    texts = {0: prose(2, 200), 1: None, 2: "", 3: " \n\t", 4: prose(3, 19), 5: prose(4, 20), 6: "\n".join([verse] * 9), 7: "spam " * 40}
    texts |= {8: prose(5, 300) + " " + prose(6, 40) + " x " + prose(6, 40), 9: prose(7, 60) + "\n# a | b $\n\n# a | b $\n# a | b $ \né 𝄞 <ß>"}
    texts |= {10: " \n".join(f"{prose(8, 6)} {i}" for i in range(30)), 11: prose(9, 30_000)}
    table = spark.createDataFrame([(i, t, 1, "x", "w", 1, "r", 1) for i, t in texts.items()], f"doc_id long, text string, {CLASHING}")
    found = {r.doc_id: r for r in apply_rules(table).collect()}
    assert {i for i, r in found.items() if r.kept} == {0, 5, 9, 11}
    assert {i for i, r in found.items() if r.base_failed} == {1, 2, 3, 4, 6, 7}
    for i, text in texts.items():
        words, lines = plain.WORD.findall(text or ""), [line for line in (text or "").split("\n") if plain.WORD.search(line)]
        counts = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines))
        assert (found[i].n_words, found[i].word_chars, found[i].n_symbols, found[i].n_dup_lines) == counts
        if len(words) < 1000:
            assert found[i].n_repeat_words == plain.covered(plain.longest_repeats(words), 8)
    assert apply_rules(table.limit(0)).count() == 0


@pytest.mark.parametrize("group_size", [1_000_000, 40])
def test_phrases_equal_plain_counts(spark, group_size):
    """Small groups divide crowded first words by the words after them."""
    draw = random.Random(8)
    words = "the sea The wind of old É ships und\tgrey . , \n ; water".split(" ")
    docs = [("en" if i % 3 else "fr", " ".join(draw.choices(words, weights=range(len(words), 0, -1), k=60))) for i in range(60)]
    docs += [("en", "a b " * 50), (None, "New  York City. " * 12), (None, None), ("de", ""), ("de", "einmal"), ("xx", ". ,\n")] + [("en", docs[1][1])] * 5
    table = spark.createDataFrame([(*d, 1, "x", "w", 1, "r", 1) for d in docs], f"lang string, text string, {CLASHING}").repartition(6)
    for longest in (3, 2) if group_size > 40 else (3,):
        found = {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in mine_phrases(table, longest, group_size=group_size, best=25).collect()}
        assert found == plain.phrases(docs, longest, best=25)
    assert mine_phrases(table.limit(0)).count() == 0
