"""Operators on texts against brute-force versions, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from ledgerline.llm import (line_dedup, mixing, near_duplicates, packing, quality_classifier, quality_rules,
                            secret_scan, sharding, suffix_dedup)

SCHEMA = "doc_id long, text string, lang string, source string, label string, size int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> dict[int, str | None]:
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    base, shared = prose(120), prose(60)
    texts = {i: prose(rng.randint(12, 150)) for i in range(20)}
    near = base.split()
    near[60] = "changed"
    texts |= {20: None, 21: "", 22: " \n\t ", 23: "one", 24: "One", 25: base, 26: base, 27: " ".join(near),
              28: f"{prose(30)}\n{shared}\n{prose(30)}", 29: f"é{prose(30)}\n{shared}", 30: "ab " * 2000,
              31: prose(9000), 32: f"{prose(15)}\n{prose(5)}\n\n"}
    return texts


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 3 else "en", None if i == 4 else f"s{i % 3}", "x", 1) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_rules_count_as_a_plain_loop_does(docs, empty):
    found = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for doc_id, text in TEXTS.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)} if len(words) < 3000 \
            else set()
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = found[doc_id]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_repeat_words, row.n_dup_lines) == (len(again), len(lines) - len(set(lines)))
        assert not (row.base_failed and row.kept)
    assert quality_rules.judge(empty).count() == 0


def test_suffix_dedup_removes_what_a_set_of_strings_finds(docs, empty):
    seen, expected = set(), {}
    for doc_id, text in sorted(TEXTS.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        expected[doc_id] = bytes(c for c, g in zip(data, gone, strict=True) if not g)
    kept = {r.doc_id: bytes(r.kept) for r in suffix_dedup.without_repeats(docs).collect()}
    assert kept == expected
    assert suffix_dedup.without_repeats(empty).count() == 0


def _groups_by_all_pairs(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Size of every text's shingle set and the smallest id it is linked with."""
    sets = {}
    for doc_id, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    component, before = {i: i for i in sets}, None
    while component != before:
        before = dict(component)
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return {i: (len(s), component[i]) for i, s in sets.items()}


def test_near_duplicates_equal_all_pairs(docs, empty):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group(docs, 4).collect()}
    assert found == _groups_by_all_pairs(TEXTS)
    assert near_duplicates.group(empty).count() == 0


def test_near_duplicates_of_many_edits_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 7)
    rng = random.Random(8)
    base, texts = [f"w{i}" for i in range(150)], {}
    for doc_id in range(90):
        words = list(base)
        for place in rng.sample(range(150), rng.randint(1, 9)):
            words[place] = rng.choice(["x", f"y{doc_id}"])
        texts[doc_id] = " ".join(words)
    expected = _groups_by_all_pairs(texts)
    assert 3 < len({component for _, component in expected.values()}) < 60
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group(docs, 4).collect()} == expected


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r.node: r.component for r in near_duplicates.components(links).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 0), 101: 100}


def passages_by_hand(texts, least):
    """The (document, start, end) of all units that a plain loop in order of documents removes."""
    seen, removed = {}, []
    for doc_id, text in sorted((i, t) for i, t in texts if i is not None):
        run, runs = [], []
        for unit in re.finditer(r"[^\n.!?。！？]*[.!?。！？]+|[^\n.!?。！？]+", text or ""):
            key = " ".join(unit.group().lower().split())
            if not key:
                continue
            if seen.setdefault(key, (doc_id, unit.start())) != (doc_id, unit.start()):
                run.append((doc_id, *unit.span()))
            elif run:
                runs.append(run)
                run = []
        removed += [u for r in [*runs, run] if sum(end - start for _, start, end in r) >= least for u in r]
    return sorted(removed)


def test_repeated_passages_equal_a_plain_loop(spark, docs, empty):
    rng = random.Random(8)
    sentences = ["".join(rng.choices("ab cd", k=rng.randint(1, 40))) + rng.choice([".", "!", "。", "\n", "?\n"]) for _ in range(60)]
    texts = [(i, "".join(rng.choices(sentences, k=rng.randint(0, 12)))) for i in range(80)]
    texts += [(90, None), (91, ""), (None, "".join(sentences)), (92, "Read more.\n" * 300)]
    made = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, digest string").repartition(4)
    found = sorted((r.doc_id, r.start, r.end) for r in line_dedup.repeated_units(made, 50).collect())
    assert found == passages_by_hand(texts, 50)
    assert found
    left = {r.doc_id: r.text for r in line_dedup.without_repeated_passages(made, 50).collect()}
    for doc_id, text in texts:
        cuts = [(start, end) for i, start, end in found if i == doc_id]
        for start, end in reversed(cuts):
            text = text[:start] + text[end:]
        assert left[doc_id] == text
    texts = {r.doc_id: r.text for r in line_dedup.without_repeated_passages(docs).collect()}
    assert texts[26] == "" and texts[25] == TEXTS[25] and texts[20] is None
    assert texts[24] == TEXTS[24]  # one short line alone is no passage
    assert line_dedup.repeated_units(empty).count() == 0


def test_packing_is_a_round_trip(docs, empty):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    path = os.path.join(folder, packing.VOCABULARY)
    pieces = packing.pack(docs, path).collect()
    joined, windows = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        joined.setdefault(p.doc_id, []).extend(p.ids)
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert joined == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in TEXTS.items()}
    for window in windows.values():
        end = 0
        for offset, length in sorted(window):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    odd = ["a  b", " lead", "trail ", "a<|endoftext|>b c", "\n\n x\n y", "it's  o'k", "　x  y z"]
    assert [list(x) for x in packing.encoder(path)(odd)] == [plain.encode(t, add_special_tokens=False).ids for t in odd]
    assert packing.pack(empty, path).count() == 0


def test_sharding_balances_rows(docs, empty):
    rows = sharding.shard(docs, 4).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(rows) == len(TEXTS)
    assert sharding.shard(empty).count() == 0
    cells = {sharding.hilbert_index((x, y), 3): (x, y) for x in range(8) for y in range(8)}
    assert all(abs(cells[i][0] - cells[i + 1][0]) + abs(cells[i][1] - cells[i + 1][1]) == 1 for i in range(63))


def test_packing_takes_long_white_space():
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    odd = ["a" + " " * 1_000_000 + "b", " " * 20_000, "a\n" + "\t" * 10_000 + "\nb" + " " * 10_001, " " * 9_999 + "x", "a" + " " * 10_000 + "b"]
    assert [list(x) for x in packing.encoder(os.path.join(folder, packing.VOCABULARY))(odd)] == [
        plain.encode(t, add_special_tokens=False).ids for t in odd]


def test_mixing_loses_nothing_to_weights_of_zero(docs):
    capacity = {("d", "en", "a"): 100, ("d", "en", "b"): 100, ("d", "fr", "a"): 100, ("e", "fr", "b"): 100}
    budgets = mixing.leaf_budgets(capacity, 100, mixing.Mixture(domains={}, langs={"fr": 0.0}, sources={"b": 0.0}))
    assert budgets == {("d", "en", "a"): 100}
    none = mixing.Mixture(domains={}, langs={}, sources={}, other=0.0)
    assert mixing.mix(docs, none).count() == 0


def test_mixing_fills_siblings_first(docs, empty):
    assert mixing.fill(90, {"a": (1, 10), "b": (1, 100), "c": (1, 100)}) == {"a": 10, "b": 40, "c": 40}
    taken = mixing.mix(docs, mixing.Mixture(share=0.5, epochs=1)).collect()
    assert len({r.doc_id for r in taken}) == len(taken)
    assert all(r.tokens_before < r.budget for r in taken)
    assert mixing.mix(empty).count() == 0


def test_secret_scan_tells_secrets_from_identifiers(spark, empty):
    # Made up for the test: digests that stand for credentials and for commits.
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'we set api_key = "{digest(i)}" here' if i % 2 else f"see commit {digest(i)} here", "en", "repo", "", 1)
            for i in range(60)] + [(99, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r.doc_id for r in secret_scan.scan(docs).where("is_secret").collect()} == set(range(1, 60, 2))
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs).collect()}
    assert clean[1] == 'we set api_key = "[REDACTED]" here' and clean[2] == rows[2][1] and clean[99] is None
    assert secret_scan.scan(empty).count() == 0


def test_secret_scan_finds_bare_keys_and_passwords(spark):
    # All keys and passwords are made up for the test.
    rng = random.Random(3)
    key = lambda n: "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZ", k=n))
    block = "\n".join(key(64) for _ in range(3))
    hidden = {
        "upload with {} now": f"AKIA{key(16)}", "clone using {} please": f"ghp_{key(36)}",
        "db password: {}, then go": "h!2;x", 'a "password": "{}", b': "correct  horse staple",
        "PASSWORD='{}' run": "пароль", 'secretKey = "{}"; next': 'a\\"b.c', "-----BEGIN RSA PRIVATE KEY-----{}\n-----END": f"\n{block}",
        "go to x?a=1 with api_key={}": "q.r$t~1"}
    plain = ["the token: string of the user", "password = None", "token = os.environ['TOKEN']", "max_tokens = 4096",
             'password = ""', "the secret: string theory"]
    commits = [f"see commit {hashlib.sha1(str(i).encode()).hexdigest()} of the string" for i in range(200)]
    texts = [*(t.replace("{}", v) for t, v in hidden.items()), *plain, *commits]
    docs = spark.createDataFrame([(i, t, "en", "repo", "", 1) for i, t in enumerate(texts)], SCHEMA)
    clean = [r.text for r in secret_scan.redact(docs).orderBy("doc_id").collect()]
    assert clean == [*(t.replace("{}", secret_scan.REDACTED) for t in hidden), *plain, *commits]


def test_short_secrets_are_found_by_word_and_cut_in_place(spark):
    # Made up for the test.
    text = 'a  cat sat; password="cat",token="d 1 e" and\n pwd: z9 cat'
    docs = spark.createDataFrame([(1, text, "en", "repo", "", 1)], SCHEMA)
    found = {(r.word_index, r.value) for r in secret_scan.scan(docs).where("is_secret").collect()}
    assert found == {(3, "cat"), (3, "d 1 e"), (8, "z9")}
    assert secret_scan.redact(docs).first().text == (
        'a  cat sat; password="[REDACTED]",token="[REDACTED]" and\n pwd: [REDACTED] cat')


def test_classifier_on_held_out_rows(spark, docs, empty):
    rng = random.Random(1)
    good = lambda: " ".join("".join(rng.choices("aeioulnrst", k=5)) for _ in range(40)) + "."
    rows = [(i, good() if i % 2 else good().upper().replace(" ", "!! "), "en", "s", "", 1) for i in range(200)]
    made = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_classifier.score(made, labels).collect()}
    assert all((scores[i] >= 0.7) == bool(i % 2) for i in range(120, 200))
    assert quality_classifier.score(docs, labels.where("false")).where("score <> 0.5").count() == 0
    assert quality_classifier.score(empty, labels).count() == 0


def test_classifier_votes_as_a_plain_loop_does(spark):
    rng = random.Random(6)
    texts = {i: " ".join("".join(rng.choices("abcdeABC!?", k=rng.randint(2, 9))) for _ in range(rng.randint(3, 40))) for i in range(60)}
    labels = {i: int(rng.random() < 0.6) for i in range(40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    known = spark.createDataFrame(list(labels.items()), "doc_id long, quality int")
    found = {r.doc_id: r.score for r in quality_classifier.score(docs, known).collect()}
    space = quality_classifier.latent_space(np.stack([quality_classifier.terms(texts[i]) for i in labels]))
    unit = {i: v / np.linalg.norm(v) for i, v in ((i, quality_classifier.terms(t) @ space) for i, t in texts.items())}
    for i in texts:
        near = sorted(((float(unit[i] @ unit[j]), labels[j]) for j in labels), reverse=True)[:quality_classifier.NEIGHBOURS]
        total = sum(max(cosine, 0) for cosine, _ in near)
        assert found[i] == pytest.approx(sum(max(cosine, 0) * label for cosine, label in near) / total, abs=0.02)


def test_classifier_tells_words_from_random_letters():
    words = quality_classifier.terms("The cat sat on the mat and slept.")
    letters = quality_classifier.terms("Xqe jzk wvp fy qxz kqj vwx zpfkq.")
    assert words @ letters / np.linalg.norm(words) / np.linalg.norm(letters) < 0.9


def test_labelled_texts_are_sent_by_the_terms_they_have():
    rows = [quality_classifier.terms(TEXTS[i]) for i in (0, 20, 21, 23, 30, 31)]
    sent = [quality_classifier.packed(row) for row in rows]
    assert np.array_equal(quality_classifier.unpacked(sent), np.stack(rows))
    assert sum(len(part) for parts in sent for part in parts) < sum(row.nbytes for row in rows) / 4
