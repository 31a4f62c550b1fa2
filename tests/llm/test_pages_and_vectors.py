"""Archives, main text, vectors and tries against plain Python versions; all pages are made up for the test."""

import hashlib
import io
import zipfile

import numpy as np
import pytest

from monthcast.llm import archives, components, main_text, near_vectors
from monthcast.llm.elias_fano import EliasFano, PairTrie


class Bytes:
    def __init__(self, data):
        self.data = data

    def read_at(self, length, offset):
        return self.data[offset : offset + length]


def test_zip_directories():
    for wide in (False, True):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_STORED) as z:
            with z.open("a/b.txt", "w", force_zip64=wide) as file:
                file.write(b"hello")
            z.writestr("é", b"x" * 10)
        data = Bytes(buffer.getvalue())
        members = archives.directory(data, len(data.data))
        assert set(members) == {"a/b.txt", "é"}
        assert data.read_at(members["a/b.txt"].size, archives.content_start(data, members["a/b.txt"])) == b"hello"
    with pytest.raises(ValueError):
        archives.directory(Bytes(b"no archive"), 10)


def test_zip64_end_record(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        for name in "abc":
            z.writestr(name, name * 3)
    data = Bytes(buffer.getvalue())
    assert b"PK\x06\x06" in data.data and set(archives.directory(data, len(data.data))) == set("abc")


def test_archived_pages_come_back(spark):
    long = "<p>long enough to be stored once, é</p>" * 5
    pages = [(3, "http://a.example/x y", long), (1, None, long), (2, "http://b.example/", "short"), (4, "u", "short"), (5, "u", None), (None, "u", long), (6, "u\n\r", "é\r\n\r\n")]
    found = archives.round_trip(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(found) == len(pages)
    for r in found:
        payload = (next(h for i, _, h in pages if i == r.page_id) or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        again = r.page_id in (3, None)
        assert (r.record_type, r.refers_to) == (("revisit", 1) if again else ("response", None))


PAGE = "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li>Menu</li></ul></nav><div class='top'>Same words</div>%s<footer>&copy;</footer></body></html>"


def test_main_text(spark):
    article = "<article><h1>Head &amp; more</h1><p><b>First\n  line.<br><p>Second <i>line</i></p><div class=\"comments\"><p>Nice!</p></div></article>"
    rows = [(1, "http://a.example/1", PAGE % article), (2, None, None), (3, "x", ""), (4, "y", "plain &lt; text"), (5, "y", "<p unclosed='")]
    rows += [(10 + i, "http://b.example/", PAGE % f"<div class='story'><p>Story {i} {'x' * i}</p></div>") for i in range(12)]
    found = {r.page_id: r for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text == "Head & more\nFirst line.\nSecond line" and found[1].n_chars == len(found[1].text)
    assert found[2].text == found[3].text == "" and found[4].text == "plain < text"
    # The repeated block is part of the host's frame, though nothing marks it.
    assert found[13].text == "Story 3 xxx"


@pytest.mark.parametrize("body", ["<div class='story'><p>%s</p></div>", "<article><h1>Head</h1><div class='story'><p>%s</p></div></article>"])
def test_an_article_copied_to_many_pages_does_not_remove_the_others(spark, body):
    stories = ["Copied"] * 36 + [f"Own {i}" for i in range(10)]
    rows = [(i, "http://c.example/", PAGE % f"<div class='date'>day {i}</div>{body % s}") for i, s in enumerate(stories)]
    found = {r.page_id: r.text.split("\n") for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(s in found[i] for i, s in enumerate(stories))


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(60, 8))
    points = np.vstack([base, base[:20] + 0.15 * draw.normal(size=(20, 8)), np.repeat(base[:1], 30, axis=0), base[5:6] * 1e-200, draw.normal(size=(1, 8)) * 1e200])
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 8), (1003, [float("nan")] * 8), (1004, [None] * 8), (1005, [float("inf")] + [1.0] * 7)]
    found = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = points / np.abs(points).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    root = np.arange(len(points))
    for _ in range(len(points)):
        root = np.array([root[row].min() for row in near])
    for i in range(len(points)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (near[i].sum() - 1, root[i], root[i] == i)
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)


def test_lower_levels_leave_out_more_pairs():
    draw = np.random.default_rng(3)
    points = draw.normal(size=(1200, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    first, second = points[::2], points[1::2]
    compared = []
    for radii in ((0.5,), (0.5, 0.25), (0.8, 0.4, 0.2)):
        for a, b in ((first, second), (first, first)):
            tree = near_vectors.CoverTree(a, radii)
            other = tree if a is b else near_vectors.CoverTree(b, radii)
            found, times = np.eye(len(a), dtype=bool) if a is b else np.zeros((len(a), len(b)), dtype=bool), np.zeros((len(a), len(b)), dtype=int)
            for rows, columns, linked in near_vectors.near_blocks(tree, other):
                found[np.ix_(rows, columns)] |= linked
                times[np.ix_(rows, columns)] += 1
            assert (found == (a @ b.T >= near_vectors.LEAST_COSINE)).all() and times.max() == 1
            compared.append(times.sum())
    assert compared[2] < compared[0] / 2 and compared[3] < compared[1] / 2, compared


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 100), (7, 7), (200, 50), (200, 60)]
    found = {r.node: r.root for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100, 200: 50, 50: 50, 60: 50}


@pytest.mark.parametrize("most", [1, 10, 1 << 20, 1 << 40, (1 << 64) - 1])
def test_elias_fano_round_trip(most):
    values = np.sort(np.random.default_rng(2).integers(0, most, 3000, dtype=np.uint64))
    assert (EliasFano.of(values).values() == values).all()
    assert len(EliasFano.of(values[:0]).values()) == 0
    assert (EliasFano.of(values[-1:]).values() == values[-1:]).all()


def test_pair_trie_finds_what_it_holds():
    draw = np.random.default_rng(4)
    pairs = np.unique(draw.integers(0, 50, 900, dtype=np.uint64) << np.uint64(32) | draw.integers(0, 300, 900, dtype=np.uint64))
    held, other = pairs[::2], pairs[1::2]
    split = lambda x: ((x >> np.uint64(32)).astype(np.uint32), x.astype(np.uint32))
    logs = -draw.random(len(held)) * 9
    trie = PairTrie(*split(held), logs)
    assert np.abs(trie.find(*split(held)) - logs).max() < 0.03
    assert np.isneginf(trie.find(*split(other))).all()


def test_pairs_of_near_blocks_come_once_and_without_a_shuffle_per_pair(spark, capsys):
    near = {0: [0, 1], 1: [0, 1, 2], 2: [1, 2]}
    rows = [(cell, cell * 100 + k, b"", b"", b"", near[cell]) for cell in near for k in range(3)]
    packed = spark.createDataFrame(rows, "cell long, block long, codes binary, counts binary, vectors binary, near array<long>")
    pairs = near_vectors._block_pairs(packed, 4)
    found = [tuple(sorted(r)) for r in pairs.select("block_a", "block_b").collect()]
    expected = {(a[1], b[1]) for a in rows for b in rows if a[1] <= b[1] and b[0] in near[a[0]]}
    assert len(found) == len(expected) and set(found) == expected
    pairs.explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" in plan and plan.count("Exchange") == 1
