"""Spelling variants, vector codes and toxicity against brute force or held-out texts, all made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import floor, isfinite
from zlib import crc32

import pytest

from ledgerline.llm import spelling_variants, toxicity, vector_codes

DOCS = "doc_id long, text string, word string, n int"  # word and n are also names of result columns


def words_by_hand(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m.group().lower(), run)
            if doc_id is not None and (h := crc32(f"{doc_id}:{run}".encode())) % 199 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def variants_by_hand(rows):
    words = words_by_hand(rows)
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 5 * words[w] else None
    out = set()
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.add((w, forms[w], root, n, len(near[w]), words.get(forms[w])))
    return out


def test_variants_equal_all_pairs(spark):
    rng = random.Random(3)
    base = ["".join(rng.choice("abÉé") for _ in range(rng.randint(6, 8))) for _ in range(40)]
    text = []
    for word in base:
        text += [word] * 5 * rng.choice([1, 5, 30, 160])
        for _ in range(3):
            at = rng.randrange(len(word))
            text += [word[:at] + rng.choice(["", "a", word[at] + "b"]) + word[at + 1:]] * rng.choice([5, 6, 26])
    rng.shuffle(text)
    rows = [(i, " ".join(text[i::50])) for i in range(50)] + [(50, None), (51, ""), (None, "abbabb " * 7), (0, "aabbab" * 2000)]
    found = spelling_variants.group_variants(spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS)).collect()
    expected = variants_by_hand(rows)
    assert {tuple(r) for r in found} == expected
    assert len(found) == len(expected)
    assert any(root not in (word, form) for word, form, root, *_ in expected)
    assert spelling_variants.group_variants(spark.createDataFrame([], DOCS)).collect() == []


def codes_by_hand(rows):
    kept = [(i, [floor(256 * x) for x in v], label) for i, v, label in rows
            if v and all(x is not None and isfinite(x) for x in v)]
    size = len(kept[0][1]) // 16
    cut = [[v[p * size:(p + 1) * size] for p in range(16)] for _, v, _ in kept]
    first = sorted(range(len(kept)), key=lambda r: kept[r][0])[:64]
    books = [[cut[r][p] for r in first] for p in range(16)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))

    for _ in range(2):
        for p in range(16):
            members = defaultdict(list)
            for parts in cut:
                members[nearest(parts[p], books[p])[1]].append(parts[p])
            books[p] = [[sum(c) // len(members[i]) for c in zip(*members[i], strict=True)] if members[i] else entry
                        for i, entry in enumerate(books[p])]
    digest = sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    coded, totals = [], Counter()
    for (i, _, label), parts in zip(kept, cut, strict=True):
        found = [nearest(part, book) for part, book in zip(parts, books, strict=True)]
        coded.append((i, "".join(f"{entry:02x}" for _, entry in found), sum(d for d, _ in found), label))
        totals[label] += coded[-1][2]
    return sorted((i, code, error, totals[label], digest) for i, code, error, label in coded)


@pytest.mark.parametrize("step", [0.37, 1.0])
def test_codes_equal_plain_search(spark, step):
    rng = random.Random(5)
    # With whole steps many distances tie.
    rows = [(i, [rng.randint(-3, 3) * step for _ in range(48)], rng.choice([1, 2, None])) for i in range(300)]
    rows += [(900, None, 1), (901, [], 1), (902, [None] * 48, 1), (903, [float("nan")] * 48, 1), (904, [float("inf")] * 48, 2)]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, label int, code string, error int")
    found = sorted(tuple(r) for r in vector_codes.compress(vectors.repartition(5)).collect())
    assert found == codes_by_hand(rows)
    assert vector_codes.compress(vectors.limit(0)).collect() == []


def test_few_repeated_and_uneven_vectors(spark):
    rows = [(1, [1.0] * 16, 1), (1, [1.0] * 16, 1), (2, [0.5] * 20, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = vector_codes.compress(vectors).collect()
    assert sorted(r.vec_id for r in found) == [1, 1, 2]
    assert {r.error for r in found} == {0}


def made_up_texts(rng, n):
    """Texts of invented words; insults are a stem with a changing end, in one text of five."""
    syllables = ["ta", "ri", "mo", "ne", "lu", "sa", "ke", "do"]
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.randint(5, 200))]
        toxic = int(i % 5 == 0)
        if toxic:
            words[rng.randrange(len(words))] = "Grumpf" + "".join(rng.choices(syllables, k=2))
        yield i, " ".join(words), toxic


def test_toxicity_of_unseen_spellings(spark):
    rows = list(made_up_texts(random.Random(2), 1500))
    train, held = rows[:1000], rows[1000:]
    odd = [(2000, None), (2001, ""), (2002, " \n"), (2003, "tari mone " * 300000 + "Grumpfxyz"), (2003, "mone"), (None, "Grumpfkeke")]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in [*[r[:2] for r in rows], *odd]], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in train] + [(None, 1), (5, None), (2001, 0)], "doc_id long, toxic int")
    found = toxicity.score(docs, labels).collect()
    assert len(found) == len(rows) + len(odd)
    scores = defaultdict(list)
    for r in found:
        scores[r.doc_id].append(r.score)
    right = [(scores[i][0] >= 0.5) == bool(toxic) for i, _, toxic in held]
    assert sum(right) / len(right) > 0.97
    assert scores[2000] == scores[2001] == scores[2002]
    assert max(scores[2003]) > 0.5 > min(scores[2003])
    assert scores[None][0] > 0.5


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity.score(docs, labels).collect()] == [0.5, 0.5]
    assert toxicity.score(docs.limit(0), labels).collect() == []
