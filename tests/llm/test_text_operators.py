"""Operators on texts, compared with plain computations over small tables with odd rows."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from dayforge.llm.decontaminate import find_benchmark
from dayforge.llm.language import identify_language
from dayforge.llm.mixing import mix_sources
from dayforge.llm.passages import remove_repeats
from dayforge.llm.pseudonyms import Feistel, luhn_digit, pseudonymised, replace_personal_data
from dayforge.llm.quality import score_quality
from dayforge.llm.secret_scan import redacted, scan_secrets
from dayforge.llm.simhash import fingerprint, near_duplicates, near_links
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, source string, taken string, fp string, language string"


def prose(seed, n, words="the sea wind carries old ships over grey water while small birds follow them home again today".split()):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + draw.choice(["", "", "s", "ly", "er"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, and odd texts."""
    shared, long = prose(1, 70), prose(2, 3000)
    out = {i: prose(100 + i, 40 + 9 * i) for i in range(12)}
    out |= {20: out[3], 21: out[3], 22: out[11] + " changed", 23: "one " + out[11], 24: long, 25: long + " " + shared}
    out |= {30: f"{prose(5, 30)} {shared} {prose(6, 20)}", 31: f"{shared}\n\n{prose(7, 9)}", 32: " ".join(shared.split()[9:62])}
    return out | {40: None, 41: "", 42: " \n\t ", 43: "A", 44: "a", 45: "é ß \x1f", 46: "word " * 130, 47: "word " * 60}


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}" if i % 7 else None, "x", "y", "z") for i, t in texts.items()], SCHEMA)


def test_near_duplicates(spark, texts):
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(table(spark, texts)).collect()}
    assert found == plain.near_groups(texts)
    assert near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_near_links_connect_chains_and_dense_groups(spark):
    """Steps of four bits link a chain end to end, and a dense group needs no link for every pair."""
    chain = [sum(0b1111 << 4 * j for j in range(i)) for i in range(17)]
    dense = [(0x5A5A << 40) ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(a)]
    values = [v - (1 << 64) if v >> 63 else v for v in {*chain, *dense}]
    links = near_links(spark.createDataFrame([(v,) for v in values], "fp long"), 4).collect()
    root = {v: v for v in values}

    def find(v):
        return v if root[v] == v else find(root[v])

    for a, b in links:
        root[find(a)] = find(b)
    assert len({find(v) for v in values}) == 2
    assert len(links) < len(dense) ** 2 / 8


def test_long_texts_are_fingerprinted_whole():
    text = prose(3, 70_000)
    assert fingerprint(text) & (1 << 64) - 1 == plain.fingerprint(text)


def test_repeated_passages(spark, texts):
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeats(table(spark, texts)).collect()}
    assert found == plain.without_repeats(texts)
    assert found[32][1] == 53 and found[20][1] == len(texts[3].split())
    assert remove_repeats(table(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("shard_bytes", [1 << 20, 400])
def test_benchmark_passages(spark, texts, shard_bytes):
    items = [(1, " ".join(texts[5].split()[7:30])), (2, "SEA, wind?!"), (3, None), (4, "..."), (10, texts[31]), (None, texts[6]), (5, "A"), (5, texts[7][:90])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark(table(spark, texts), benchmark, shard_bytes=shard_bytes)
    rows = {r.doc_id: (r.n_words, sum(r.spans[1::2]) - sum(r.spans[::2]), r["items"]) for r in found.collect()}
    expected = {i: plain.benchmark_hits(t, items) for i, t in texts.items()}
    assert rows == {i: (n, hit, [x for x in ids if x != "None"]) for i, (n, hit, ids) in expected.items()}
    assert find_benchmark(table(spark, texts), benchmark.limit(0)).where("size(spans) > 0").count() == 0
    assert find_benchmark(table(spark, texts).limit(0), benchmark, shard_bytes=shard_bytes).count() == 0


@pytest.mark.parametrize("shard_bytes", [1 << 20, 400])
def test_benchmark_passages_of_rows_without_an_id_of_their_own(spark, shard_bytes):
    texts = [prose(i, 60) for i in range(8)]
    benchmark = spark.createDataFrame([(i, t[:150]) for i, t in enumerate(texts[:6])], "item_id long, text string")
    rows = spark.createDataFrame([(None if i % 2 else 7, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = find_benchmark(rows, benchmark, shard_bytes=shard_bytes).collect()
    assert sorted((r.doc_id or 0, *r["items"]) for r in found) == [(0,), (0, "1"), (0, "3"), (0, "5"), (7,), (7, "0"), (7, "2"), (7, "4")]


def test_secrets(spark):
    """All credentials here are made up for the test."""
    digest = hashlib.sha256(b"made up").hexdigest()
    mixed = "q7Zx-Lp3Rk9_Tv2Wm8Yc4Hb6Nd"
    texts = {
        1: f"é𝄞 token = '{digest[:40]}' and AKIA{'Z9' * 8} end",
        2: "password: secret: abcdefghijklmnop", 3: "API_KEY=abcdefghijkl, apikey='short'", 4: None, 5: "",
        6: f"see {mixed} here", 7: "an-ordinary-hyphenated-expression and 2024-01-02-2024-01-03", 8: f"{digest} " * 300, 9: "AKIA" * 9,
    }
    rows = {r.doc_id: r for r in scan_secrets(table(spark, texts)).withColumn("clean", redacted(F.col("text"), F.col("secrets"))).collect()}
    for i, text in texts.items():
        assert [tuple(s) for s in rows[i].secrets if s.kind != "random"] == plain.known_secrets(text), i
    assert [(s.start, s.end, s.kind) for s in rows[6].secrets] == [(4, 4 + len(mixed), "random")]
    assert rows[7].secrets == [] and rows[7].clean == texts[7] and rows[4].clean is None
    assert rows[6].clean == "see [secret] here"
    assert rows[1].clean == "é𝄞 [secret]' and [secret] end"
    assert rows[8].clean == "[secret] " * 300


def test_secrets_in_very_long_texts(spark):
    """A made-up hash in 4 MB of words whose letters could all begin one, and many made-up short passwords."""
    digest = hashlib.sha256(b"made up").hexdigest()
    texts = {1: "bad cafe 12 " * 350_000 + digest, 2: "token=ab, " * 60_000 + "token=abcdefghijkl"}
    docs = spark.createDataFrame([(i, t, 5) for i, t in texts.items()], "doc_id long, text string, _known int")
    began = time.monotonic()
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in scan_secrets(docs).collect()}
    assert found == {1: [(4_200_000, 2, 4_200_064, "hex")], 2: [(600_000, 0, 600_018, "assign")]}
    assert time.monotonic() - began < 60 and scan_secrets(docs).columns == ["doc_id", "text", "_known", "secrets"]


def test_mix_reaches_targets_and_agrees_on_reruns(spark):
    sizes = {"a": 9000, "b": 400, "c": 20_000, "d": 7000, None: 3000, "empty": 0}
    rows = [(n, prose(n, 100), s) for s, total in sizes.items() for n in range(total // 100)] + [(0, None, "empty"), (1, "", "empty")]
    docs = spark.createDataFrame([(i, t, s) for i, (_, t, s) in enumerate(rows)], "doc_id long, text string, source string")
    mixed = mix_sources(docs, shard_words=3000).collect()
    expected = plain.target_shares(sorted(sizes.items(), key=lambda x: (x[0] is None, x[0] or "")))
    for source, target in expected.items():
        own = [r for r in mixed if r.source == source]
        assert own and all(r.target == pytest.approx(target) and r.source_size == sizes[source] for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 64
    assert len(mixed) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in mixed)
    assert sorted(map(tuple, mix_sources(docs.repartition(3), shard_words=3000).collect()), key=str) == sorted(map(tuple, mixed), key=str)
    assert mix_sources(docs.limit(0)).count() == 0


def test_languages(spark):
    """Text decides where there is some; otherwise declaration, address and host do."""
    german = "der die das und nicht ein schiff auf dem grauen meer mit kleinen vögeln".split()
    rows = [(i, prose(i, 60, german), "de", "www.haus.de") if i % 2 else (i, prose(i, 60), "en-GB", "news.example.org") for i in range(80)]
    rows += [(100, prose(7, 60, german), None, None), (101, prose(8, 60), "de", "www.haus.de"), (102, None, "en", None), (103, "12 !!", "de", "x.de"), (104, "кит плывет домой по морю " * 9, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, language string")
    found = identify_language(docs, F.col("lang"), F.col("language"), F.col("language"), ("de", "en"))
    got = {r.doc_id: (r.language, r.accepted) for r in found.collect()}
    assert all(got[i] == ("de" if i % 2 else "en", True) for i in range(80))
    assert got[100] == ("de", True) and got[101] == ("en", True)
    assert got[102] == got[103] == ("other", False) and not got[104][1]
    assert identify_language(docs.limit(0), F.col("lang"), F.col("lang"), F.col("lang")).count() == 0


def test_feistel_is_one_to_one():
    cipher = Feistel(b"key")
    for size in (1, 2, 10, 97, 1000):
        assert sorted(cipher.permute(v, size, "x") for v in range(size)) == list(range(size))


def test_pseudonyms_of_very_long_names():
    """Made-up e-mail names of 10,000 letters and of 10,000 digits."""
    cipher = Feistel(b"key")
    names = ["ab" * 5000, "ab" * 4999 + "ac", "12" * 5000, "x" * 64 + "1", "x" * 64 + "2"]
    new = [pseudonymised(f"{n}@a.example", cipher)[0].split("@")[0] for n in names]
    assert len(set(new)) == 5 and not set(new) & set(names)
    assert [re.sub("[a-z]", "a", re.sub(r"\d", "0", n)) for n in new] == [re.sub("[a-z]", "a", re.sub(r"\d", "0", n)) for n in names]


def test_pseudonyms_keep_format_and_links(spark):
    """All personal data here is made up for the test."""
    card = "4111 2222 3333 444"
    card += luhn_digit(card.replace(" ", ""))
    text = f"Ann.Lee7@mail.example.com, 10.20.30.40, {card}, +1 (212) 555-0147, 2024-02-29 or 29.02.2024; order 1234567890123456, v1.2.3, 2024-13-40"
    new, counts = pseudonymised(text, Feistel(b"key"))
    assert counts == {"email": 1, "address": 1, "card": 1, "phone": 1, "date": 2}
    parts = new.replace(";", ",").split(", ")
    assert parts[0][3] == "." and parts[0].endswith("@mail.example.com") and parts[0] != "Ann.Lee7@mail.example.com"
    digits = parts[2].replace(" ", "")
    assert luhn_digit(digits[:-1]) == digits[-1] and parts[2] != card and len(parts[2]) == len(card)
    first, second = parts[4].split(" or ")
    assert first.split("-") == second.split(".")[::-1] and first != "2024-02-29"
    assert parts[5:] == ["order 1234567890123456", "v1.2.3", "2024-13-40"]
    rows = {r.doc_id: r for r in replace_personal_data(table(spark, {1: text, 2: f"again {card}", 3: None, 4: ""}), b"key").collect()}
    assert rows[1].text == new and rows[2].text == f"again {parts[2]}" and rows[3].text is None and rows[4].n_card == 0
    assert pseudonymised(text, Feistel(b"other"))[0] != new


def test_phone_numbers_and_timestamps_in_all_forms():
    """All numbers here are made up for the test."""
    cipher = Feistel(b"key")
    forms = ["+12125550147", "+33 6 12 34 56 78", "+49 30 123456", "+44 (0)20 7946 0958", "+353-1-555-0147", "+290 12345", "+123456789012345", "(212) 555-0147"]
    for phone in forms:
        new, counts = pseudonymised(f"call {phone}, or 2024-01-15 at 5", cipher)
        assert counts["phone"] == counts["date"] == 1 and phone not in new, phone
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"call {phone}, or 2024-01-15 at 5")
    digits = lambda text: re.sub(r"\D", "", pseudonymised(text, cipher)[0])
    assert digits("+12125550147") == digits("+1 (212) 555-0147") and digits("+33612345678") == digits("+33 6 12 34 56 78")
    assert pseudonymised("+49 30 123456 2024-01-15", cipher)[1] == {"phone": 1, "date": 1}
    assert pseudonymised("+1234567 and +1234567890123456", cipher)[1]["phone"] == 0
    new, counts = pseudonymised("2024-01-15T10:30:00Z 2024-01-15Tea", cipher)
    assert counts["date"] == 1 and new.endswith("T10:30:00Z 2024-01-15Tea") and not new.startswith("2024-01-15")


def test_quality_on_held_out_texts(spark):
    """Good and bad texts, made up for the test, differ in words and in build."""
    rows = [(i, prose(i, 80) if i % 3 else " ".join(w.upper() + "!!" for w in prose(i, 80).split()), "en", "s", "", "", "") for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, *rows[0][2:]), (901, "", *rows[0][2:])], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(900, None), (901, 5)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, labels, F.col("doc_id") < 200).collect()}
    right = [(scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300)]
    assert sum(right) >= 95 and all(0 <= s <= 1 for s in scores.values()) and len(scores) == 302
    one_sided = score_quality(docs, labels.where("quality = 1"), F.lit(True)).agg(F.min("score")).first()[0]
    assert one_sided > 0.9
