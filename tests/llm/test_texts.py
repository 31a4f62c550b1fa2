"""Operators on texts against plain Python versions; every text here is made up for the test."""

import hashlib
import os
import random
import re
import struct
import time
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from monthcast.llm import bpe, fingerprints, language_model, mixing, near_texts, pii, quality, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, spans int"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def made_up_texts():
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("aeioustrnlmdé", k=draw.randint(1, 8))) for _ in range(400)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 120))) for _ in range(40)]
    for text in texts[:15]:
        parts = text.split()
        for _ in range(3):
            changed = list(parts)
            changed[draw.randrange(len(parts))] = draw.choice(vocabulary)
            texts.append(" ".join(changed))
    shared = " ".join(draw.choices(vocabulary, k=60))
    texts += [f"{shared} {' '.join(draw.choices(vocabulary, k=90))}" for _ in range(8)]
    return [*texts, texts[0], texts[0].upper(), None, "", " \n\t", "one", "ONE", "a b c d", "x " * 3000, "Ünï\x0bcode 漢字 text"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", len(t or ""), "clash", i) for i, t in enumerate(made_up_texts())]
    rows += [rows[3], rows[3], (None, "no id", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_words_and_shingles_match_plain_python():
    texts = made_up_texts()
    hashes, first = words.word_hashes(pa.array(texts))
    codes, bounds = words.shingles(hashes, first, 5)
    seen = {}
    for i, text in enumerate(texts):
        own = split(text)
        assert len(own) == first[i + 1] - first[i]
        for word, code in zip(own, hashes[first[i] : first[i + 1]].tolist()):
            assert seen.setdefault(word, code) == code
        sets = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
        assert len(sets) == bounds[i + 1] - bounds[i]
    assert len(set(seen.values())) == len(seen)


def near_copies_by_brute_force(rows):
    sets = {}
    for i, text in rows:
        own = split(text)
        sets[i] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("group", [4096, 4])
def test_near_copies_match_brute_force(docs, monkeypatch, group):
    monkeypatch.setattr(near_texts, "GROUP_SETS", group)
    expected = near_copies_by_brute_force(enumerate(made_up_texts()))
    found = near_texts.near_copies(docs).collect()
    assert len(found) == docs.count()
    assert all((r.n_shingles, r.component_id) == expected[r.doc_id] for r in found if r.doc_id is not None)


def made_up_variants(draw, n, size, most_changed):
    """Sets made from one by leaving elements out and putting new ones in; not all of them are similar."""
    base, sets = draw.integers(0, 1 << 40, size), []
    for _ in range(n):
        kept = base[draw.random(size) > draw.random() * most_changed]
        sets.append(np.concatenate([draw.integers(0, 1 << 40, size - len(kept)), kept]))
    return sets


def test_large_groups_of_variants_are_linked_quickly():
    """Comparing these sets pair by pair takes minutes."""
    sets = made_up_variants(np.random.default_rng(3), 2500, 400, 0.35)
    begin = time.perf_counter()
    tree = near_texts.PrefixTree(sets, np.full(len(sets), 400))
    assert tree.link(np.arange(len(sets)))
    assert time.perf_counter() - begin < 20


def test_variants_of_one_text_rarely_need_a_tree():
    sets = made_up_variants(np.random.default_rng(3), 1500, 400, 0.35)
    links, labels, left = near_texts.settle(sets, np.full(len(sets), 400), np.arange(len(sets)))
    assert len(links) == len(sets) - len(set(labels.tolist())) > 0
    assert len(left) < len(sets) // 10


@pytest.mark.parametrize("nodes,columns,listed", [(1, 0, 1), (3, 5, 40), (128, 4096, 1 << 21)])
def test_links_join_exactly_the_similar_sets(monkeypatch, nodes, columns, listed):
    for name, value in (("NODES_AT_ONCE", nodes), ("MATRIX_ELEMENTS", columns), ("LISTED_AT_ONCE", listed)):
        monkeypatch.setattr(near_texts, name, value)
    draw = np.random.default_rng(4)
    sets = [s for size in (4, 30, 60) for s in made_up_variants(draw, 40, size, 0.4)]
    sets = [np.array(s) for s in sorted({tuple(s.tolist()) for s in sets})]
    expected, found, settled = ({i: i for i in range(len(sets))} for _ in range(3))

    def join(roots, i, j):
        low, high = sorted((roots[i], roots[j]))
        roots.update({k: low for k, r in roots.items() if r == high})

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(set(a.tolist()) & set(b.tolist()))
            if 100 * both >= 75 * (len(a) + len(b) - both):
                join(expected, i, j)
    for i, j in near_texts.PrefixTree(sets, np.array([len(s) for s in sets])).link(np.arange(len(sets))):
        join(found, i, j)
    monkeypatch.setattr(near_texts, "ROWS_AT_ONCE", nodes)
    for i, j in near_texts.linked_sets(sets, np.array([len(s) for s in sets]), np.arange(len(sets))):
        join(settled, i, j)
    assert settled == expected
    assert found == expected and len(set(found.values())) < len(sets)


def test_one_of_each_keeps_one_row_of_a_group(docs):
    kept = near_texts.one_of_each(docs)
    expected = near_copies_by_brute_force(enumerate(made_up_texts()))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({root for _, root in expected.values()})


def test_language_model_base_scores(docs):
    rows = [(r.doc_id, [*split(r.text), None]) for r in docs.collect()]
    out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, tokens in rows if not out(i) for w in tokens)
    total = sum(counts.values())
    expected = {i: (len(t), sum(counts[w] > 0 for w in t), sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t), out(i)) for i, t in rows}
    for r in language_model.score(docs).collect():
        n, known, base, held = expected[r.doc_id]
        assert (r.n_tokens, r.n_known, r.held_out, r.train_tokens) == (n, known, held, total)
        assert r.base_score == pytest.approx(base) and -1000 * n < r.score < 0


@pytest.mark.parametrize("held,hot_part,share_tokens", [(1_000_000, 4, 8_000_000), (20, 300, 500), (0, 4, 8_000_000)])
def test_language_model_scores(docs, monkeypatch, held, hot_part, share_tokens):
    for name, value in (("HELD_WORDS", held), ("HOT_PART", hot_part), ("SHARE_TOKENS", share_tokens)):
        monkeypatch.setattr(language_model, name, value)
    rows = [(r.doc_id, [None, *split(r.text), None]) for r in docs.collect()]
    learned = [t for i, t in rows if i is None or zlib.crc32(str(i).encode()) % 7 != 2]
    counts, pairs = Counter(w for t in learned for w in t[1:]), Counter(p for t in learned for p in zip(t, t[1:]))
    followers = Counter(before for before, _ in pairs)
    everything = sum(counts.values()) + len(counts) + 1

    def chance(before, word):
        alone = (counts[word] + 1) / everything
        if not counts[before]:
            return alone
        return (max(pairs[before, word] - 0.9, 0) + 0.9 * followers[before] * alone) / counts[before]

    assert all(sum(chance(b, w) for w in [*counts, "never seen"]) == pytest.approx(1) for b in list(followers)[:20])
    expected = {i: (len(t) - 1, sum(log10(chance(*p)) for p in zip(t, t[1:]))) for i, t in rows}
    base = {i: sum(log10((counts[w] + 1) / everything) for w in t[1:]) for i, t in rows}
    for r in language_model.score(docs).collect():
        n, score = expected[r.doc_id]
        assert r.base_score == pytest.approx(base[r.doc_id])
        # Probabilities are kept in steps of 12 / 255.
        assert r.score == pytest.approx(score, abs=n * 12 / 255 / 2 + 1e-9)


def test_long_words_take_the_same_merges_in_little_time():
    encoder = bpe.WordBpe(bpe.vocabulary_text())
    draw = random.Random(8)
    for letters in ("a", "ab", "etaoinshrdlu", "".join(map(chr, range(97, 123)))):
        for n in (1, 2, 3, 50, 700):
            parts = [encoder.inner[ord(c)] for c in draw.choices(letters, k=n)]
            assert encoder._merge_long(list(parts)) == encoder._merge_short(list(parts))
    begin = time.process_time()
    word = "".join(draw.choices("etaoinshrdlu", k=1_000_000))
    assert encoder.decode(encoder.encode(word)).replace(" ", "").replace(encoder.end, "") == word
    assert time.process_time() - begin < 60


def test_bpe_equals_the_tokenizers_library(docs):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("no vocabulary files")
    theirs = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    theirs.no_padding()
    theirs.no_truncation()
    ours = bpe.WordBpe(bpe.vocabulary_text())
    for text in [*made_up_texts(), "ΟΔΟΣ don't İ <|endoftext|>x<|EndOfText|>", "a\x1cb", "é ٣٤ 👍🏽!!"]:
        ids = theirs.encode(text or "", add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        assert ours.encode(text or "") == packed
        assert ours.decode(packed) == theirs.decode(ids, skip_special_tokens=False)
    assert bpe.round_trip(docs).count() == docs.count()
    texts = {r.doc_id: r.text for r in bpe.decode(bpe.encode(docs)).collect()}
    assert texts[0] == theirs.decode(theirs.encode(made_up_texts()[0], add_special_tokens=False).ids, skip_special_tokens=False)


def test_last_stage_of_the_pipeline_returns_token_ids(spark, docs):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("no vocabulary files")
    encoder = bpe.WordBpe(bpe.vocabulary_text())
    expected = sorted((str(r.doc_id), encoder.encode(r.text or "")) for r in docs.collect())
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in encoded) == expected


def test_personal_data(spark):
    # Addresses and numbers are invented.
    cases = {
        "é😀 a@b.co 1.2.3.4": "email:3:9,ip:10:17",
        "a@b.c_d@e.f": "email:0:5,email:5:11",
        "1.2.3.4.5.6.7.8 256.1.1.1": "ip:0:7,ip:8:15",
        "4111 1111 1111 1111": "card:0:19",
        "4111 1111 1111 1112": "",
        "+1 (499) 555-6503.": "phone:0:17",
        "GB82 WEST 1234 5698 7654 32": "iban:0:27",
        "GB82 WEST 1234 5698 7654 33": "",
        "ssn 123-45-6789": "id_number:4:15",
        "part 123-45-6789": "",
        "1" * 50_000: "",
        "a.b@c" + ".d" * 20_000: f"email:0:{5 + 40_000}",
        "": "",
        None: "",
    }
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(cases)], "doc_id long, text string, row string")
    found = {r.doc_id: r for r in pii.report(rows).collect()}
    for i, expected in enumerate(cases.values()):
        assert found[i].spans == expected
        base = ",".join(s for s in expected.split(",") if s.split(":")[0] in pii.BASE)
        assert found[i].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    clean = {r.doc_id: r for r in pii.redact(rows).collect()}
    assert clean[0].text == "é😀 [EMAIL] [IP]" and clean[13].text is None and clean[0].row == "x"


def test_edited_copies_and_their_likeness(docs):
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode()))
    expected = defaultdict(list)
    for (i, text), (_, after) in zip(rows, [*rows[1:], rows[0]]):
        n = len(text) // 4
        expected[i].append(hashlib.sha256((text[: len(text) - n] + after[:n]).encode()).hexdigest())
    found, prints = defaultdict(list), defaultdict(set)
    texts = dict(rows)
    for r in fingerprints.edit_likeness(docs).collect():
        found[r.doc_id].append(r.edited_sha256)
        prints[texts[r.doc_id]].add(r.fingerprint)
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    assert all(len(p) == 1 for p in prints.values())


def test_one_more_word_keeps_texts_of_any_length_alike():
    long = [t.split() for t in made_up_texts() if t and len(t.split()) > 130][:12]
    for n in (20, 30, 31, 32, 33, 60, 90, 126, 127, 128):
        shorter, longer = (fingerprints.fingerprints(pa.array([" ".join(t[:k]) for t in long])) for k in (n, n + 1))
        assert fingerprints.likeness(shorter, longer).mean() > 0.9


def test_samples_collide_as_often_as_the_weighted_jaccard_similarity(monkeypatch):
    monkeypatch.setattr(fingerprints, "SAMPLES", 4096)
    terms = words.mix(np.arange(1, 41, dtype=np.uint64))
    draw = np.random.default_rng(3)
    a, b = draw.integers(1, 6, 30).astype(float), draw.integers(1, 6, 30).astype(float)
    first = np.concatenate([a, np.zeros(10)])
    second = np.concatenate([np.zeros(10), b])
    expected = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    same = fingerprints.sample(terms[:30], a) == fingerprints.sample(terms[10:], b)
    assert same.mean() == pytest.approx(expected, abs=0.04)


def test_quality_separates_held_out_shouting(spark):
    plain = made_up_texts()[:60]
    rows = [(2 * i + k, f"{t.upper()}!! {t.upper()}!!" if k else t + ".", 1 - k) for i, t in enumerate(plain) for k in (0, 1)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (500, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(0, None)], "doc_id long, quality int")
    truth = {i: q for i, _, q in rows}
    found = quality.classify(docs, labels).collect()
    assert len(found) == len(rows) + 2 and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.held_out and r.doc_id in truth]
    assert held and sum(r.predicted == truth[r.doc_id] for r in held) >= 0.9 * len(held)
    assert quality.keep_good(docs, labels).columns == docs.columns


def test_raking_meets_all_targets():
    cells = [(s, lang, t, 10.0 + 7 * i * j + t) for i, s in enumerate("abc") for j, lang in enumerate(("en", "de")) for t in (0, 1)]
    targets = ({"a": 0.2, "b": 0.3, "c": 0.5}, {"en": 0.5, "de": 0.5}, {0: 0.25, 1: 0.75})
    mixture = mixing.rake(cells, targets)
    chances = np.array([mixture.chance(*c[:3]) for c in cells])
    tokens = chances * [c[3] for c in cells]
    assert chances.max() == pytest.approx(1)
    for k, target in enumerate(targets):
        for name, share in target.items():
            assert tokens[[c[k] == name for c in cells]].sum() / tokens.sum() == pytest.approx(share, abs=1e-4)


@pytest.mark.parametrize("stray", [1, 1_000_000])
def test_a_stray_class_does_not_thin_out_the_others(spark, stray):
    rows = [("a", "en", 0, 7_000_000_000), ("b", "en", 1, 1_000_000_000), ("", "en", 1, stray)]
    mixture = mixing.fit(spark.createDataFrame(rows, "source string, lang string, topic long, n_words long"))
    chances = np.array([mixture.chance(*r[:3]) for r in rows])
    tokens = np.array([r[3] for r in rows], dtype=float)
    assert chances[2] == 1 and chances[0] > 0.6 and chances[1] > chances[0]
    assert chances @ tokens / tokens.sum() == pytest.approx(mixing.KEEP, abs=1e-4)


def test_keeping_a_share_meets_targets_where_tokens_suffice():
    draw = np.random.default_rng(2)
    cells = [(s, lang, t, float(n)) for (s, lang, t), n in zip([(s, x, t) for s in "abcd" for x in ("en", "de", "fr") for t in range(4)], draw.integers(500, 1500, 48))]
    cells += [("e", "en", 0, 3.0), ("a", "sw", 1, 2.0), ("e", "sw", 2, 1.0), ("x", "en", 1, 900.0)]
    targets = ({"a": 0.3, "b": 0.2, "c": 0.2, "d": 0.2, "e": 0.1}, None, None)
    mixture = mixing.rake(cells, targets, keep=0.5)
    tokens = np.array([c[3] for c in cells])
    kept = np.array([mixture.chance(*c[:3]) for c in cells]) * tokens
    of = lambda name: kept[[c[0] == name for c in cells]].sum()
    assert kept.sum() / tokens.sum() == pytest.approx(0.5, abs=1e-4)
    assert of("e") == 4 and of("x") == 0
    assert of("a") / of("b") == pytest.approx(1.5, abs=1e-3) and of("b") == pytest.approx(of("d"), rel=1e-3)


def test_mixing_keeps_columns_and_repeats_exactly(docs):
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    ids = sorted(str(r.doc_id) for r in mixed.collect())
    planned = mixing.plan(docs)
    assert ids == sorted(str(r.doc_id) for r in planned.where("sampled").collect())
    assert planned.count() == docs.count()


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_texts.near_copies(none).count() == 0
    assert language_model.score(none).count() == 0
    assert pii.report(none).count() == 0
    assert fingerprints.edit_likeness(none).count() == 0
    assert mixing.mix(none).count() == 0
    labels = docs.sparkSession.createDataFrame([(-5, 1)], "doc_id long, quality int")
    assert quality.classify(none, labels).count() == 0
    # Labels that match no document teach nothing, so nothing is rejected.
    assert {(r.score, r.predicted) for r in quality.classify(docs, labels).collect()} == {(0.5, 1)}
    assert quality.keep_good(docs, labels).count() == docs.count()


@pytest.mark.parametrize("rows", [0, 1000])
def test_pipeline_runs_all_stages_in_a_chain(spark, docs, tmp_path, rows):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("no vocabulary files")
    docs.limit(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in docs.collect()}
    assert {r.doc_id for r in found} <= ids and bool(found) == bool(rows)
