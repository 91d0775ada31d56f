"""Vector codes, web archives and importance resampling against brute force and round trips.  All data are made up."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import numpy as np
import pytest
import zstandard

from clicklens.llm import importance, vector_codes, web_archive

# ------------------------------------------------------------ vector codes


def plain_kmeans(vectors: list[list[float]], parts: int, entries: int, rounds: int, scale: int):
    """Codes, errors and codebooks with Python integers and no bounds; ``vectors`` in order of their ids."""
    x = [[math.floor(scale * c) for c in v] for v in vectors]
    width = len(x[0]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for v in x]
    books = [[cut[i][p] for i in range(min(entries, len(cut)))] for p in range(parts)]

    def distance(a, b):
        return sum((i - j) ** 2 for i, j in zip(a, b))

    def nearest(part, book):
        return min(range(len(book)), key=lambda k: (distance(part, book[k]), k))

    for _ in range(rounds):
        for p in range(parts):
            groups = defaultdict(list)
            for v in cut:
                groups[nearest(v[p], books[p])].append(v[p])
            books[p] = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else old
                        for k, old in enumerate(books[p])]
    codes = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    return codes, [sum(distance(v[p], books[p][c[p]]) for p in range(parts)) for v, c in zip(cut, codes)], books


@pytest.mark.parametrize("n", [400, 5])
def test_vector_codes(spark, n):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 16))
    vectors = (centres[draw.integers(0, 6, n)] * 0.2 + draw.normal(size=(n, 16)) * 0.05).astype(np.float32).tolist()
    vectors[3] = vectors[1]
    rows = [(i * 7, v, None if i % 5 == 0 else i % 2, "x") for i, v in enumerate(vectors)]
    broken = [(1, None, 1, "x"), (2, [0.1] * 15 + [float("nan")], 1, "x"), (3, [float("inf")] * 16, 1, "x"),
              (4, [0.1] * 15 + [None], 0, "x")]
    table = spark.createDataFrame(rows + broken, "vec_id long, embedding array<float>, label int, code string").repartition(5)
    books = vector_codes.Codebooks(parts=4, entries=8, rounds=4, scale=4096)
    codes, last = vector_codes.compress(table, books)
    found = {row.vec_id: row for row in vector_codes.with_label_errors(codes).collect()}
    expected, errors, codebooks = plain_kmeans(vectors, 4, 8, 4, 4096)
    assert last.tolist() == codebooks
    by_label = Counter()
    for (_, _, label, _), error in zip(rows, errors):
        by_label[label] += error
    assert {i: (list(r.code), r.error, r.label_error) for i, r in found.items()} == {
        row[0]: (code, error, by_label[row[2]]) for row, code, error in zip(rows, expected, errors)}


def test_bounds_save_searches():
    draw = np.random.default_rng(1)
    rows = np.zeros(2000, vector_codes.row_type(1, 4))
    rows["x"][:, 0] = draw.normal(size=(2000, 4)) * 100 + draw.integers(0, 5, 2000)[:, None] * 3000
    rows["near"], rows["second"] = np.inf, -np.inf
    history = rows["x"][:8].swapaxes(0, 1)[None].astype(np.int64)
    assert vector_codes.assign(rows, history) == 2000
    history = np.concatenate([history, history + 1])
    assert vector_codes.assign(rows, history) < 1500
    every = vector_codes.squared(rows["x"][:, 0][:, None], history[-1, 0])
    assert (rows["code"][:, 0] == every.argmin(axis=1)).all()


def test_no_vectors(spark):
    codes, _ = vector_codes.compress(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    assert codes.collect() == []


# ------------------------------------------------------------ web archives

PAGES = "page_id long, url string, html string, bundle string"


def test_web_archives(spark, tmp_path):
    draw = random.Random(2)
    texts = [None, "", "<p>one</p>", "żółć\r\n\r\nWARC/1.1\r\n", "<p>one</p>", "x" * 300_000,
             *("".join(draw.choices("abc <>\n", k=draw.randint(1, 4000))) for _ in range(150))]
    texts += texts[2:60]
    rows = [(i * 3 - 9, None if i == 4 else f"http://site.example/{i} a?b=ł", t, "x") for i, t in enumerate(texts)]
    rows.append((rows[-1]))  # a repeated row
    pages = spark.createDataFrame(rows, PAGES).repartition(4)
    path = f"{tmp_path}/archive"
    web_archive.write_archives(pages, path, frame_bytes=20_000, bundle_bytes=30_000)
    got = web_archive.read_archives(spark, path).collect()
    latest = {}
    for page_id, _, html, _ in rows:
        latest[html or ""] = max(page_id, latest.get(html or "", page_id))
    expected = Counter()
    for page_id, _, html, _ in rows:
        raw, first = (html or "").encode(), latest[html or ""]
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        expected[page_id, len(raw), digest, *(("response", None, raw) if first == page_id else ("revisit", first, None))] += 1
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
                    None if r.payload is None else bytes(r.payload)) for r in got) == expected
    assert {urlsplit(r.url).scheme for r in got} == {"http", "urn"}

    names = {r.bundle for r in web_archive.read_index(spark, path).collect()}
    files = {f.name: f for f in (tmp_path / "archive" / "bundles").iterdir() if not f.name.startswith(".")}
    assert len(names) > 4 and set(files) == names
    # Any Zstandard reader takes the bundles, and unpacks what the seek table says.
    for name, file in files.items():
        with zstandard.ZstdDecompressor().stream_reader(file.read_bytes(), read_across_frames=True) as stream:
            whole = stream.read()
        bundle = web_archive.Bundle(f"{path}/bundles", name)
        assert b"".join(map(bundle.frame, range(len(bundle.sizes)))) == whole and whole.startswith(b"WARC/1.1\r\n")

    wanted = spark.createDataFrame([(p[0],) for p in rows[::7]] + [(10**6,)], "page_id long")
    assert {r.page_id: r.html for r in web_archive.fetch_pages(spark, path, wanted).collect()} == {
        p[0]: p[2] or "" for p in rows[::7]}
    with pytest.raises(FileExistsError):
        web_archive.write_archives(pages, path)


def test_short_payloads_are_stored_each_time(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab", "x"), (2, "u", "ab", "x"), (3, "u", "abc", "x"), (4, "u", "abc", "x")], PAGES)
    web_archive.write_archives(pages, f"{tmp_path}/a", min_revisit_bytes=3)
    assert {r.page_id: r.refers_to for r in web_archive.read_archives(spark, f"{tmp_path}/a", False).collect()} == {
        1: None, 2: None, 3: 4, 4: None}


def test_no_pages(spark, tmp_path):
    web_archive.write_archives(spark.createDataFrame([], PAGES), f"{tmp_path}/none")
    assert web_archive.read_archives(spark, f"{tmp_path}/none").collect() == []


@pytest.mark.parametrize("page_id", [0, 1, -1, 2**63 - 1, -2**63, None])
def test_record_uris_hold_page_ids(page_id):
    assert web_archive.page_of(web_archive.record_uri(page_id)) == (page_id if page_id != 0 else 0)


# ------------------------------------------------------------ importance resampling


def features(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return found, [" ".join(found[i:i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]


def plain_resample(rows, target, percent, min_words, buckets, seed):
    def count(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for text in texts for f in features(text)[1])

    s, t = count(r[1] for r in rows), count(target)
    all_s, all_t = sum(s.values()), sum(t.values())
    out = []
    for doc_id, text, *_ in rows:
        found, runs = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))
                     for b in (zlib.crc32(f.encode()) % buckets for f in runs))
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([doc_id, len(runs), weight, score, None, score is not None and len(found) >= min_words])
    enough = sorted((r for r in out if r[5]), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(enough[:percent * len(enough) // 100], 1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in out)


@pytest.mark.parametrize("percent", [5, 40, 100, 0])
def test_importance_resampling(spark, percent):
    draw = random.Random(9)
    words = ["alpha", "Beta", "gamma", "Łódź", "İx", "d1", "x-y", "日本"]
    rows = [(i, " ".join(draw.choices(words, k=draw.randint(0, 60))), 1, "x") for i in range(300)]
    rows += [(1000, None, 1, "x"), (1001, "", 1, "x"), (None, "alpha " * 50, 1, "x"), (1002, "beta " * 20_000, 1, "x")]
    rows += [rows[7]] * 30
    target = ["alpha beta gamma", None, "d1 x y 日本"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score long, rank string").repartition(5)
    found = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, 20, 100, 42)
    assert Counter(map(tuple, found.collect())) == plain_resample(rows, target, percent, 20, 100, 42)


def test_no_documents_to_draw_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(none, none).collect() == []
