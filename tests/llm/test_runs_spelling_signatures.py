"""Repeated stretches, spelling variants and text fingerprints against brute force, on made-up texts."""

import random
from collections import Counter

import pytest

from subscriberlake.llm import periodic_runs, spelling, spot_signatures


def runs_by_scanning(words: list, least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(least, 2 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    found = {i: " ".join(pick.choices("abc"[: pick.randint(1, 3)], k=pick.randint(1, 70))) for i in range(150)}
    line = " ".join(f"w{i}" for i in range(900))
    return found | {200: None, 201: "", 202: " \n\t ", 203: "one", 204: "x " * 5000, 205: f"{line}\n{line}\t{line}", 206: "é " * 12, 207: found[3], 208: "  " * 12}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with a row without an id and columns named like results."""
    rows = [(i, t, "keep", 1) for i, t in texts.items()] + [(None, "a " * 20, "x", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, runs string, n int").repartition(4)


@pytest.mark.parametrize("least", [2, 12])
def test_repeated_stretches(docs, texts, least):
    got = {r.doc_id: r for r in periodic_runs.collapse_repeats(docs, least).collect()}
    assert set(got) == set(texts)
    for i, text in texts.items():
        words = (text or "").encode().split()
        runs = runs_by_scanning(words, least)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i].n_words == len(words)
        assert [tuple(r) for r in got[i].runs] == runs
        assert bytes(got[i].kept_text) == b" ".join(w for k, w in enumerate(words) if k not in dropped)


def test_empty_tables(docs):
    empty = docs.limit(0)
    assert periodic_runs.collapse_repeats(empty).count() == 0
    assert spelling.spelling_forms(spelling.word_counts(empty)).count() == 0
    assert spot_signatures.with_fingerprints(empty, "text").count() == 0


def edits(word: str, letters: set[str]) -> set[str]:
    heads = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in heads if b} | {a + c + b for a, b in heads for c in letters} | {a + c + b[1:] for a, b in heads if b for c in letters}


def test_spelling_forms(spark):
    pick = random.Random(11)
    counts = {"".join(pick.choices("abé", k=pick.randint(1, 6))): pick.choice([1, 2, 5, 25, 125, 126]) for _ in range(400)}
    rows = [(w, n, "x") for w, n in counts.items()] + [(None, 5, "x"), ("", 9, "x")]
    got = {r.word: r for r in spelling.spelling_forms(spark.createDataFrame(rows, "word string, n long, form string"), ratio=5).collect()}
    assert set(got) == set(counts)
    near = {w: (edits(w, set("abé")) & set(counts)) - {w} for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 5 * n else None
    assert sum(f is not None and form[f] is not None for f in form.values()) > 0
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        assert (got[w].n, got[w].n_near, got[w].form, got[w].form_n, got[w].root) == (n, len(near[w]), form[w], counts.get(form[w]), root)


def test_word_counts_take_whole_runs_of_letters(spark):
    rows = [(1, "Ärger ärger STRASSE straße"), (2, "strasse, Strasse9strasse_x"), (3, None), (4, "")]
    got = {r.word: r.n for r in spelling.word_counts(spark.createDataFrame(rows, "doc_id long, text string"), 5, 1).collect()}
    assert got == {"Ärger": 1, "ärger": 1, "strasse": 4, "straße": 1}


def chains_by_scanning(text: str) -> set[tuple]:
    tokens = [None, *spot_signatures.TOKEN.findall(text.lower())]
    content = [k for k, t in enumerate(tokens) if t is not None and t not in spot_signatures.ANCHORS]
    anchors = [k for k in range(len(tokens)) if k not in set(content)]
    chains = [tuple(tokens[k] for k in content if k > a)[:2] for a in anchors]
    return {c for c in chains if c}


def test_fingerprints_hold_the_chains_of_the_text(spark):
    pick = random.Random(2)
    words = ["the", "of", "der", "una", ".", "Tree", "house", "grün", "river", "x1"]
    texts = [" ".join(pick.choices(words, k=pick.randint(0, 40))) for _ in range(80)] + [None, "", "the of der", "lonely", "Lonely", "the a tree. " * 3000]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, mark string")
    marks = [r.mark for r in spot_signatures.with_fingerprints(frame, "mark").orderBy("id").collect()]
    chains = [chains_by_scanning(t or "") for t in texts]
    assert [len(m) // spot_signatures.DIGITS for m in marks] == [len(c) for c in chains]
    pairs = spark.createDataFrame([(i, j, marks[i], marks[j]) for i in range(len(texts)) for j in range(0, len(texts), 7)], "i int, j int, a string, b string")
    measured = pairs.select("i", "j", spot_signatures.likeness("a", "b").alias("all"), spot_signatures.likeness("a", "b", 0.5).alias("high"))
    for i, j, every, high in measured.collect():
        both, either = chains[i] & chains[j], chains[i] | chains[j]
        expected = len(both) / len(either) if either else 1.0
        assert every == pytest.approx(expected)
        assert high == pytest.approx(expected if expected >= 0.5 else 0.0)
