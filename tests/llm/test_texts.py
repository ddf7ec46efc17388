"""Token counts, licenses, benchmark items, toxicity, mixing, surrogates and secrets."""

from __future__ import annotations

import ipaddress
import os
import random
import re
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storeroll.llm import decontamination, licenses, mixing, near_copies, secrets, surrogates, token_counts, toxicity
from tests.llm.rows import documents, odd_texts, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json"


def test_token_counts_equal_the_library(spark):
    chance = random.Random(1)
    every = [chr(i) for i in range(0x3000) if not 0xD800 <= i < 0xE000]
    texts = odd_texts() + ["a<|endoftext|>b <|endoftext|>", "it's  we'll\n\n x 12 ½!?", "  trailing   "]
    texts += ["".join(every[i : i + 64]) for i in range(0, len(every), 64)]
    texts += ["".join(chance.choice(every + [" ", "a", "\n"] * 2000) for _ in range(300)) for _ in range(200)]
    recent = map(chr, (0x558, 0x88F, 0x1C89, 0x323B0, 0x3FC3F))  # letters that only recent versions of Unicode have
    texts += [f"the{char}the {char}1 !{char}?" for char in recent]
    library = Tokenizer.from_file(tokenizer_file())
    found = {r.doc_id: tuple(r)[1:] for r in token_counts.count_tokens(documents(spark, texts), tokenizer_file()).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[i] == (len((text or "").encode()), n, n > 512), repr(text)[:80]


def test_licenses(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    texts = odd_texts() + [
        "The MIT\nLicense, the mit-license and MIT licenses",
        " ".join(["word"] * 63) + " general public LICENSE general public license",
        notice + " " + "x " * 50 + notice,
        "under CC BY-NC 4.0 this is licensed",
        "émit license of mit: License",
        "the of 2 0 version " * 40,
    ]
    found = {r.doc_id: r for r in licenses.find_licenses(documents(spark, texts)).collect()}
    phrases = [t for t in licenses.TEMPLATES if t.phrase]
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = sorted(
            (k, t.label) for t in phrases for k in range(len(words)) if tuple(words[k : k + len(t.words)]) == t.words
        )
        assert found[i].n_words == len(words)
        assert sorted((m.first_word, m.label) for m in found[i].matches if m.phrase) == places
    n = len(odd_texts())
    assert {m.label for m in found[n + 2].matches if not m.phrase} == {"apache"}
    assert {m.label for m in found[n + 3].matches} == {"cc-by-nc"}
    assert not found[n + 5].matches


def test_templates_of_any_length_equal_a_comparison_of_all_blocks(spark):
    chance = random.Random(8)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(chance.choices(vocabulary, k=n)) for n in (1, 32, 33, 250, 700)]
    rows = [(f"l{i}", text) for i, text in enumerate(texts)] + [("l1", texts[1]), ("none", " .,"), ("none", None), (None, "x")]
    wanted = licenses.templates_in(spark.createDataFrame(rows, "label string, text string"))
    assert [(t.label, len(t.words)) for t in wanted] == [("l0", 1), ("l1", 32), ("l2", 33), ("l3", 250), ("l4", 700)]
    docs = odd_texts()
    for _ in range(60):
        words = chance.choice(texts).split()
        for _ in range(chance.randrange(1 + len(words) // 4)):
            words[chance.randrange(len(words))] = chance.choice(["the", "w7"])
        docs.append(" ".join(["the"] * chance.randrange(900) + words + ["w5"] * chance.randrange(50)))
    found = {r.doc_id: r for r in licenses.find_licenses(documents(spark, docs), wanted).collect()}
    total = 0
    for i, text in enumerate(docs):
        words, expected = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()), []
        for t in wanted:
            whole = set(t.words)
            for start in range(0, len(words), t.stride):
                share = len(whole & set(words[start : start + 2 * t.stride])) / len(whole)
                expected += [(t.label, start, share)] * (share >= 0.9)
        assert sorted((m.label, m.first_word, m.containment) for m in found[i].matches) == sorted(expected)
        total += len(expected)
    assert total > 60


def test_whole_licenses(spark):
    """A copied license is found although its heading, its owner and a few words differ."""
    held = [t for t in licenses.TEMPLATES if len(t.words) > 60]
    assert {t.label for t in held} == {"bsd", "isc", "mit", "zlib"}
    texts = ["word " * 77 + "Copyright 2020 A. Person\n" + " ".join(t.words).replace("copyright", "(c)") + " more" * 90 for t in held]
    for t, row in zip(held, sorted(licenses.find_licenses(documents(spark, texts)).collect()), strict=True):
        assert {m.label for m in row.matches} == {t.label}


def distance(pattern, text):
    row = list(range(len(pattern) + 1))
    best = row[-1]
    for char in text:
        last, row[0] = row[0], 0
        for i, wanted in enumerate(pattern, 1):
            last, row[i] = row[i], min(row[i] + 1, row[i - 1] + 1, last + (wanted != char))
        best = min(best, row[-1])
    return best


def test_bit_parallel_distance():
    chance = random.Random(5)
    for _ in range(300):
        pattern, text = ("".join(chance.choices("abc", k=chance.randrange(1, n))) for n in (90, 120))
        assert decontamination.Pattern(pattern).closest(text)[0] == distance(pattern, text)


def test_benchmark_items(spark):
    items = [" ".join(prose(i, 12)) for i in range(20)] + [None, "", "short"]
    chance = random.Random(3)
    texts = odd_texts()
    for i, item in enumerate(items[:20]):
        chars = list(item)
        for _ in range(i % 7):
            chars[chance.randrange(len(chars))] = chance.choice(["", "z", "yy"])
        texts.append(" ".join(prose(50 + i, 40)) + "\n" + "".join(chars).upper() + "! " + " ".join(prose(80 + i, 9)))
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_items(documents(spark, texts), benchmark).collect()}
    plain = lambda xs: decontamination.plain(pa.array(xs, pa.string())).to_pylist()
    expected = {}
    for d, text in enumerate(plain(texts)):
        for i, item in enumerate(plain(items)):
            if int(decontamination.EDIT_RATE * len(item)) and len(text) < 5000:
                edits = distance(item, text)
                if edits <= int(decontamination.EDIT_RATE * len(item)):
                    expected[d, i] = edits
    assert found == expected and len(found) > 8
    docs = documents(spark, texts)
    clean = decontamination.without_items(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in found}
    assert decontamination.find_items(docs, benchmark.where("false")).count() == 0


def test_short_benchmark_items(spark):
    items = spark.createDataFrame([(0, "Pi day?"), (1, "中国的首都是哪里"), (2, "cat"), (3, "?!")], "item_id bigint, text string")
    texts = ["On pi day, we ate", "请问中国的首都是哪里呢？", "concatenate cats, bobcat", "cats: a cat", "pi days", "?!", "Cat", None]
    found = decontamination.find_items(documents(spark, texts), items).collect()
    assert sorted(tuple(r) for r in found) == [
        (0, 0, 0, "pi day"), (1, 1, 0, "中国的首都是哪里"), (3, 2, 0, "cat"), (6, 2, 0, "cat")
    ]
    assert {r.doc_id for r in decontamination.without_items(documents(spark, texts), items).collect()} == {2, 4, 5, 7}


def test_one_edit_in_a_benchmark_item_of_21_characters(spark):
    items = spark.createDataFrame([(0, "who painted guernica?"), (1, "who painted the mural")], "item_id bigint, text string")
    texts = ["Q: who painted guernika", "who painted guernica", "who paint guernika", "then who painted the murals"]
    found = decontamination.find_items(documents(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(0, 0, 1), (1, 0, 0), (3, 1, 0)]


def test_rows_with_one_doc_id_are_mixed_row_by_row(spark):
    docs = documents(spark, [" ".join(prose(i, 300)) for i in range(20)]).withColumn("doc_id", F.col("doc_id") % 5)
    mix = mixing.Mix(docs.unionByName(docs.where("n = 7 AND doc_id = 1")))
    rows = mix.documents().collect()
    assert len(rows) == 24 and all(r.size == 300 and r.taken <= 600 for r in rows)
    texts = mix.texts().collect()
    assert sum(len(r.text.split()) for r in texts) == sum(r.taken for r in rows)


def test_shards_have_equal_size(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 8)
    monkeypatch.setattr(mixing, "BLOCK", 16)
    shards = mixing.Mix(documents(spark, [" ".join(prose(i, 90)) for i in range(60)])).drawn().groupBy("shard").count().collect()
    sizes = [row["count"] for row in shards]
    assert len(sizes) > 20 and max(sizes) - min(sizes) <= 1


def test_toxicity_on_held_out_texts(spark):
    chance = random.Random(2)
    bad = ["grumblefoo", "zonkhead", "blatherskite"]  # made-up insults

    def text(toxic, n):
        words = prose(chance.random(), n, 800)
        for _ in range(chance.randrange(1, 8) if toxic else 0):
            words[chance.randrange(n)] = chance.choice(bad).upper() + "!"
        return " ".join(words)

    marked = [int(i % 8 == 0) for i in range(1600)]
    texts = [text(t, chance.choice([20, 200, 900])) for t in marked] + odd_texts()
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(marked[:800])] + [(3, None), (None, 1)], "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels)
    found = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    caught = [found[i].toxic for i in range(800, 1600) if marked[i]]
    assert sum(caught) >= 0.95 * len(caught)
    assert not any(found[i].toxic for i in range(800, 1600) if not marked[i])
    assert not any(found[i].toxic for i in range(1600, len(texts)))
    uses = {i: sum(texts[i].lower().count(word) for word in bad) for i in range(800, 1600) if marked[i]}
    mild, severe = ([found[i].severity for i, n in uses.items() if low <= n <= high] for low, high in ((1, 1), (6, 7)))
    assert np.mean(mild) + 0.5 < np.mean(severe)
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if not r.toxic}
    unlabelled = toxicity.train(docs, labels.where("false"))
    assert toxicity.score(docs, unlabelled).where("toxic").count() == 0


def test_mix_meets_targets(spark):
    sources = ("a", "a", "a", "b", None, "é", "c")
    texts = [" ".join(prose(i, 1 + i * 7 % 900)) for i in range(600)] + odd_texts()
    docs = documents(spark, texts, sources)
    mix = mixing.Mix(docs)
    rows = mix.documents().collect()
    sizes = {i: len(WORD.findall(text or "")) for i, text in enumerate(texts)}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    by_source = {}
    for r in rows:
        source = sources[r.doc_id % len(sources)]
        by_source.setdefault(source, [r.source_size, r.target, 0])[2] += r.taken
        assert r.taken <= 2 * r["size"]
    order = sorted(by_source, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    total, capped = 1.5 * sum(sizes.values()), set()
    while True:  # share out, cap, and share the excess again
        left = total - sum(2 * by_source[s][0] for s in capped)
        level = left / sum(weights[s] for s in order if s not in capped)
        new = {s for s in order if s not in capped and weights[s] * level > 2 * by_source[s][0]}
        if not new:
            break
        capped |= new
    for s, (size, target, taken) in by_source.items():
        assert target == pytest.approx(2 * size if s in capped else weights[s] * level)
        assert abs(taken - target) <= mixing.BLOCK
    assert sorted(map(tuple, mixing.Mix(docs).documents().collect())) == sorted(map(tuple, rows))


def test_mix_has_the_words_of_its_documents(spark):
    texts = [" ".join(prose(i, 300 + i)) for i in range(9)]
    parts = mixing.Mix(documents(spark, texts)).texts().collect()
    slots = {}
    for r in parts:
        words = r.text.split(" ")
        assert texts[r.doc_id].split(" ")[r["first"] : r["first"] + len(words)] == words
        slots[r.slot] = slots.get(r.slot, 0) + len(words)
    assert max(slots.values()) == mixing.BLOCK
    assert mixing.Mix(documents(spark, [None, ""])).documents().where("taken = 0").count() == 2
    assert mixing.Mix(documents(spark, texts).where("false")).texts().count() == 0


def test_permutations(spark):
    for n in (1, 2, 7, 500):
        rows = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(3)).alias("x")).collect()
        assert sorted(r.x for r in rows) == list(range(n))
    assert [r.x for r in rows] != list(range(500))


def is_address(text):
    try:
        return ipaddress.IPv4Address(text) is not None
    except ValueError:
        return False


# The persons, numbers and addresses below are made up.
def test_surrogates_keep_form_and_identity():
    s = surrogates.Surrogates(b"key")
    for kind, values in {
        "email": [f"anna.{i}@mail{j}.example.com" for i in range(40) for j in range(5)],
        "phone": [f"+1 (555) 555-{i:04}" for i in range(300)],
        "number": [f"41111111111{i:05}" for i in range(300)],
        "address": [f"{h}.{i}.{j}" for h in ("10.0", "192.168", "999.1") for i in range(10) for j in range(100, 130)],
    }.items():
        new = [s.of(kind, value) for value in values]
        assert len(set(new)) == len(values) and not any(a == b for a, b in zip(new, values, strict=True))
        assert new == [surrogates.Surrogates(b"key").of(kind, value) for value in values]
        for a, b in zip(new, values, strict=True):
            assert re.sub(r"\d", "0", re.sub("[a-z]", "a", a)) == re.sub(r"\d", "0", re.sub("[a-z]", "a", b))
            assert kind != "number" or surrogates._luhn(a) == surrogates._luhn(b)
            assert kind != "address" or is_address(a) == is_address(b)
    for names in surrogates.GIVEN_NAMES:
        assert sorted(map(s.word, names)) == sorted(names)
    assert s.of("email", "ANNA.1@mail1.example.com").lower() == s.of("email", "anna.1@mail1.example.com")


def test_personal_data_in_texts(spark):
    text = "Ms. Anna Kowalska (anna@mail.example, +1 (555) 555-0100) wrote. Kowalska paid with 4111 1111 1111 1111."
    texts = odd_texts() + [text, "again anna@mail.example", "version 1.2.3 of 2024-01-02, 12345 and Anna alone", "ask 8.8.4.4"]
    found = {r.doc_id: r for r in surrogates.replace_personal_data(documents(spark, texts), b"k").collect()}
    n = len(odd_texts())
    assert all(found[i].text == texts[i] and found[i].n_replaced == 0 for i in [*range(n), n + 2])
    new = found[n].text
    assert found[n].n_replaced == 5
    for gone in ("Anna", "Kowalska", "anna@", "555-0100", "4111"):
        assert gone not in new
    given, family = re.match(r"Ms\. (\w+) (\w+) \(", new).groups()
    assert given in surrogates.GIVEN_NAMES[0] and f"{family} paid" in new
    assert found[n + 1].text.split()[1] in new
    assert found[n + 3].n_replaced == 1 and re.fullmatch(r"ask \d\.\d\.\d\.\d", found[n + 3].text)


# The addresses and persons below are made up.
def test_personal_data_in_any_script():
    s = surrogates.Surrogates(b"key")
    for local in ("李雷", "محمد", "דוד", "राम", "สมชาย", "ゆき", "민수", "İŞÇİ", "ß", "٣٤", "ñ", "ვანო", "Ǆ", "𞤀𞤁"):
        text, n = s.replace(f"ask {local}@example.cn now")
        new = re.fullmatch(r"ask (.+)@.+\.cn now", text)[1]
        assert n == 1 and len(new) == len(local) and new != local
    for char in map(chr, range(sys.maxunicode + 1)):
        if char.isalnum():
            assert len(surrogates._place(surrogates._lower(char))[0]) > 1
    for name in ("James Miller", "Michael Brown", "William Jones", "José Ortega", "Jean-Pierre Dupont", "Юрий Орлов", "Νίκος Παππάς"):
        text, n = s.replace(f"then {name} wrote")
        assert n == 1 and not set(re.findall(r"\w+", name)) & set(re.findall(r"\w+", text))


# Persons and numbers are made up.
@pytest.mark.parametrize(
    "text, gone",
    [
        ("then James McDonald left", "James McDonald"),
        ("Mr. MacArthur and MacArthur", "MacArthur"),
        ("Mary Ann Smith-Jones wrote", "Mary Ann Smith Jones"),
        ("Mr. O'Brien, hello", "Brien"),
        ("signed JAMES MILLER", "JAMES MILLER"),
        ("ask Dr. van der Berg now", "Berg"),
        ("by James\nMiller", "James Miller"),
        ("联系人：李雷。", "李雷"),
        ("call 555.123.4567 now", "555.123.4567"),
        ("pay to DE89 3704 0044 0532 0130 00 today", "3704 0044 0532 0130"),
        ("from 2001:db8:85a3::8a2e:370:7334 on", "2001:db8:85a3::8a2e:370:7334 85a3 8a2e 7334"),
    ],
)
def test_whole_names_and_numbers_are_replaced(text, gone):
    new, n = surrogates.Surrogates(b"key").replace(text)
    assert n >= 1 and len(new.split()) == len(text.split())
    assert not [part for part in gone.split() if part in new]


def test_what_surrogates_leave_alone():
    s = surrogates.Surrogates(b"key")
    for text in ("Grace Period ends", "at 12:30:45 on 2024-01-02", "a::b and std::vector", "van der Waals force", "version 1.2.3.4.5", "中国的首都"):
        assert s.replace(text) == (text, 0)
    account = "GB82 WEST 1234 5698 7654 32"
    new = s.of("account", account)
    assert new != account and new[:2] == "GB" and surrogates.account_rest(new) == surrogates.account_rest(account) == 1


def test_words_next_to_a_finding(spark):
    texts = ["0123456789abcdef0", "Key: 0123456789abcdef0 End", None, ""]
    found = {r.doc_id: (r.place, r.before, r.after) for r in secrets.candidates(documents(spark, texts)).collect()}
    assert found == {0: (0, "", ""), 1: (1, "key", "end")}


# All credentials below are made up.
def test_secrets_of_many_forms_without_labels(spark):
    """Half of the documents hold a secret of one of six forms, the others something that looks alike."""
    chance = random.Random(4)
    some = lambda n, chars="0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ": "".join(chance.choices(chars, k=n))
    secret = [
        lambda: f'token = "{some(40, "0123456789abcdef")}"',
        lambda: f"aws AKIA{some(16, '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ')}",
        lambda: f"clone with ghp_{some(36)}",
        lambda: f'"api_key": "{some(32)}"',
        lambda: f"password: {some(7, 'abcdefgh')}{some(3, '0123456789')}",
        lambda: f"chat xoxb-{some(12, '0123456789')}-{some(24)}",
    ]
    decoy = ["number 4111111111111111", "the internationalisation", "see commit-message-guidelines", "the key idea", "token ring", "2024-01-02/2024-03-04"]
    texts = []
    for i in range(480):
        words = prose(i, 30, 300)
        words.insert(9, secret[i // 2 % 6]() if i % 2 else chance.choice(decoy))
        texts.append(" ".join(words))
    found = {r.doc_id for r in secrets.find_secrets(documents(spark, texts + odd_texts())).collect()}
    caught = [sum(i in found for i in range(480) if i % 2 and i // 2 % 6 == form) for form in range(6)]
    assert min(caught) >= 36  # of 40 each
    assert len([i for i in found if i % 2 == 0 or i >= 480]) <= 5


def test_secrets_after_an_observation(spark):
    """An observation makes the session one that can't be sent to tasks."""
    docs = documents(spark, [f'token = "{i * 0x9E3779B97F4A7C15F39CC0605CEDC835:040x}" and plain number 4111111111111{i:03}' for i in range(100, 140)])
    seen = Observation()
    docs.observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 40}
    near_copies.near_copies(docs).count()
    assert secrets.find_secrets(docs).count() == 40


def test_secrets_on_held_out_documents(spark):
    chance = random.Random(4)
    texts, truth = [], []
    for i in range(400):
        words = prose(i, 30, 300)
        truth.append(i % 4 == 0)
        digits = "".join(chance.choices("0123456789abcdef", k=40))  # a made-up credential
        decoy = chance.choice(["number 4111111111111111", "the internationalisation", "see commit-message-guidelines"])
        words.insert(9, f'token = "{digits}"' if truth[-1] else decoy)
        texts.append(" ".join(words))
    docs = documents(spark, texts + odd_texts())
    known = secrets.candidates(docs).where("doc_id < 200").selectExpr("*", "doc_id % 4 = 0 AND before = 'token' AS secret")
    found = secrets.find_secrets(docs, known)
    assert {r.doc_id for r in found.collect()} == {i for i, t in enumerate(truth) if t}
    assert secrets.find_secrets(docs, known.where("false")).count() == 0
