"""Text operators against brute force, on small invented texts with odd rows."""

import json
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from subscriberlake.llm import bpe, exact_dedup, ngram_join, packing, personal_data, quality, sharding, substring_dedup
from subscriberlake.llm.graph import connected_components


def invented_texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared passages, empty, NULL, odd white space and one long text."""
    pick = random.Random(5)
    words = [a + b for a in "bcdfgklm" for b in ("a", "e", "in", "or", "ÄT", " x")]
    
    def text(n):
        return " ".join(pick.choices(words, k=n))

    found = {i: text(pick.randint(1, 120)) for i in range(60)}
    passage = text(25)
    for i in range(60, 90):
        found[i] = text(30) + "\n" + passage + "\t" + text(30)
    base = text(200).split(" ")
    for i in range(90, 130):
        own = list(base)
        own[pick.randrange(200)] = "changed" + str(i)
        found[i] = " ".join(own)
    found |= {130: None, 131: "", 132: " \t\n ", 133: "one", 134: "One", 135: found[3], 136: found[3], 137: text(9000), 138: "a b c d e", 139: "A b c d e"}
    return found


@pytest.fixture(scope="module")
def texts():
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "keep", 1) for i, t in texts.items()] + [(None, "no id", "x", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, component string, n int").repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_repeated_passages(docs, texts, empty):
    first, expected = {}, set()
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    for i in sorted(words):
        for k in range(len(words[i]) - 11):
            first.setdefault(tuple(words[i][k : k + 12]), i)
    for i, w in words.items():
        gone = {j for k in range(len(w) - 11) if first[tuple(w[k : k + 12])] < i for j in range(k, k + 12)}
        expected.add((i, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    assert {tuple(r) for r in substring_dedup.remove_repeated_passages(docs, window=12).collect()} == expected
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_windows_with_one_hash_are_told_apart():
    class OneHash:
        def prefix(self, data):
            return None

        def spans(self, sums, start, end):
            return np.zeros(len(start), np.uint64)

    runs = [b"a b c d", b"b c x", b"c d e"]
    run, place = substring_dedup.earlier_windows(np.array([1, 2, 3]), runs, 2, OneHash())
    assert set(zip(run.tolist(), place.tolist())) == {(1, 0), (2, 0)}


@pytest.mark.parametrize("block", [4_000_000, 2_000])
def test_near_duplicates(docs, texts, empty, block):
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    got = {tuple(r) for r in ngram_join.near_duplicates(docs, block_shingles=block).collect()}
    assert got == {(i, len(s), label[i]) for i, s in sets.items()}
    if block > 2_000:
        assert ngram_join.near_duplicates(empty).count() == 0


def test_copies_in_other_partitions_are_compared_once(spark, monkeypatch):
    # Twelve invented documents in four partitions; each partition holds the same three texts.
    text = F.concat(F.lit("one two three four five six seven eight "), F.col("id") % 3)
    docs = spark.range(0, 12, 1, 4).select((11 - F.col("id")).alias("doc_id"), text.alias("text"))
    compared, candidates = [], ngram_join._candidates

    def counted(sets, percent):
        compared.append(sets.where("prefix IS NOT NULL").count())
        return candidates(sets, percent)

    monkeypatch.setattr(ngram_join, "_candidates", counted)
    assert {tuple(r) for r in ngram_join.near_duplicates(docs).collect()} == {(i, 5, i % 3) for i in range(12)}
    assert compared == [3]


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["component"] for r in connected_components(edges).collect()} == {0}


def test_exact_groups(docs, texts, empty):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    expected = {(i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert {tuple(r) for r in exact_dedup.exact_groups(docs).collect()} == expected
    assert exact_dedup.exact_groups(empty).count() == 0


def test_personal_data(spark, empty):
    # Invented addresses and numbers.
    text = "write to a.b@mail.example.org_c@x.y or +49 (30) 1234-5678, 10.0.0.256 1.2.3.4.5 card 4111 1111 1111 1111 4111"
    rows = [(1, text), (2, None), (3, "9" * 50_000 + "@" * 1000), (4, "")]
    found = {r["doc_id"]: r for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    spans = [(personal_data.KINDS[s["kind"]], text[s["start"] : s["end"]]) for s in found[1]["base"]]
    assert spans == [("email", "a.b@mail.example.org"), ("email", "_c@x.y"), ("ip", "1.2.3.4"), ("phone", "+49 (30) 1234-5678")]
    assert not any(found[i]["spans"] for i in (2, 3, 4))
    assert personal_data.personal_data(empty).count() == 0


def test_fixed_rules_equal_their_patterns():
    pick = random.Random(11)
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def valid(kind, span):
        digits = [int(d) for d in span if d.isdigit()]
        if kind == 1:
            return all(int(part) <= 255 for part in span.split("."))
        if kind == 2:
            doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == 0 or 9 <= len(digits) <= 15

    for _ in range(4000):
        text = "".join(pick.choices("a@.+ -(0123456789é", [2, 2, 4, 1, 2, 2, 1, 3, 3, 3, 3, 2, 2, 2, 2, 2, 2, 1], k=pick.randint(0, 80)))
        expected = [(k, *m.span()) for k, pattern in enumerate(patterns) for m in re.finditer(pattern, text) if valid(k, m[0])]
        assert personal_data.base_spans(text) == expected


def test_votes_accept_and_refuse_candidates(spark):
    # Invented addresses and numbers.
    plain = [f"write to a{i}@mail.example.org or call +49 (30) 1234-56{i:02} with {('card', 'number')[i % 2]} 4111 1111 1111 1111 now" for i in range(60)]
    refused = [f"order {4111111111111112 + 10 * i} came" for i in range(40)]
    mixed = ["cards 4111111111111111 5500005555555559", "call +1 (826) 555-4081 190.137.2.9 now", "mail jane @ mail.example.org today", "mail jane [at] mail.example.org today"]
    texts = plain + refused + mixed
    found = {r["doc_id"]: r for r in personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    added = {i: [texts[i][s["start"] : s["end"]] for s in r["spans"] if s not in r["base"]] for i, r in found.items()}
    assert [added[len(plain) + len(refused) + i] for i in range(4)] == [
        ["4111111111111111", "5500005555555559"], ["+1 (826) 555-4081"], ["jane @ mail.example.org"], ["jane [at] mail.example.org"]
    ]
    assert not any(added[i] for i in range(len(plain) + len(refused)))


def vocabulary(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as source:
        return source.read()


def test_encoding_equals_the_tokenizer_library(spark, texts, empty):
    from tokenizers import Tokenizer

    odd = ["ΑΣ İstanbul é Å", "it's 12a!! <|endoftext|>x <|startoftext|>", "aaaaaaaaaaaa \x1c\x00 b\u0085c", "hello hello"]
    plain = [t or "" for t in texts.values()] + odd
    words, library = vocabulary("word_bpe_49k.json"), Tokenizer.from_str(vocabulary("word_bpe_49k.json"))
    df = spark.createDataFrame(list(enumerate(plain)), "doc_id long, text string")
    for row in bpe.decode(bpe.encode(df, words), words).collect():
        ids = library.encode(plain[row["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(empty, words).count() == 0


def test_packing_keeps_every_token(spark, texts, empty):
    from tokenizers import Tokenizer

    blanks = ["a" + " " * 2_000_000 + "b <|endoftext|> c", "\n" * 1_000_000 + "x"]
    plain = [t or "" for t in texts.values()] + ["a <|endoftext|> b", "  x\n\n y ", *blanks]
    words = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_str(words)
    df = spark.createDataFrame(list(enumerate(plain)), "doc_id long, text string")
    rows = packing.pack(packing.token_pieces(df, words, 256, end_id=0), 256, group_pieces=60).collect()
    by_doc, by_sequence = defaultdict(dict), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]][r["piece"]] = np.frombuffer(r["ids"], "<u4").tolist()
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(plain):
        joined = [x for p in range(len(by_doc[i])) for x in by_doc[i][p]]
        assert joined == library.encode(text, add_special_tokens=False).ids + [0]
    for places in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack(packing.token_pieces(empty, words, 256, end_id=0), 256).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_needs_few_sequences(rule):
    lengths = np.minimum(np.random.default_rng(4).lognormal(5, 1.2, 20_000).astype(int) + 1, 2048)
    sequence, _ = packing.best_fit(lengths, (2048, 2048, 2048**2), (1.0, 1.0, 1.0), rule)
    assert len(np.unique(sequence)) <= -(-lengths.sum() // 2048) + 2


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_every_capacity(rule):
    lengths = np.random.default_rng(3).integers(1, 70, 3000)
    sequence, offset = packing.best_fit(lengths, (100, 4, 5000), (1.0, 0.5, 0.5), rule)
    for s in np.unique(sequence):
        own = lengths[sequence == s] if (sequence == s).sum() else []
        assert sum(own) <= 100 and len(own) <= 4 and (len(own) == 1 or sum(own**2) <= 5000)


def test_quality_on_held_out_texts(spark, empty):
    pick = random.Random(1)
    good = [" ".join(pick.choices(["the", "river", "and", "hill", "calm"], k=30)) for _ in range(200)]
    bad = [" ".join(w + "$$$" for w in pick.choices(["the", "river", "and", "hill"], k=30)) for _ in range(200)]
    rows = [(i, t) for i, t in enumerate(good + bad)] + [(900, None), (901, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(400)] + [(5, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit_quality_model(df, labels.where(~quality.held_out()))
    scored = df.select("doc_id", quality.held_out().alias("held"), quality.quality_score(model).alias("score")).collect()
    held = [r for r in scored if r["held"] and r["doc_id"] < 400]
    assert {zlib.crc32(str(r["doc_id"]).encode()) % 4 for r in held} == {2}
    assert all((r["score"] > 0.5) == (r["doc_id"] < 200) for r in held)
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert quality.fit_quality_model(empty, labels).slope == 0


def test_shards_fit_their_limit(spark, docs, empty, scratch):
    size = "coalesce(octet_length(text), 0)"
    rows = sharding.write_shards(docs.where("doc_id IS NOT NULL"), f"{scratch}/shards", 3000, ["doc_id"], size).collect()
    total, many = defaultdict(int), defaultdict(int)
    for r in rows:
        total[r["shard"]] += len((r["text"] or "").encode())
        many[r["shard"]] += 1
    assert len(rows) == 140 and all(total[s] <= 3000 or many[s] == 1 for s in total)
    assert all(r["shard_bytes"] == total[r["shard"]] for r in rows)
    assert not any(a != b and b.startswith(a) for a in total for b in total)
    assert sharding.write_shards(empty, f"{scratch}/none", 3000, ["doc_id"], size).count() == 0


def test_vocabulary_merges_build_on_earlier_ones():
    merges = json.loads(vocabulary("word_bpe_49k.json"))["model"]["merges"]
    made = {"".join(m): rank for rank, m in enumerate(merges)}
    assert all(made.get(part, -1) < rank for rank, pair in enumerate(merges) for part in pair)
