"""Context-tree scores against brute force, boilerplate found by its surroundings, and the whole pipeline.
All texts are made up."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from clicklens.llm import context_tree, packing, quality, secret_scan, similarity_join
from clicklens.llm.tokens import TextEncoder


def sentence(draw: random.Random, n: int, letters: str = "abcdeorst") -> str:
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n)) + "."


# ------------------------------------------------------------ context trees

def tree_score(train: list[bytes], text: bytes, depth: int) -> float:
    """Log10 probability of a text and its end by context-tree weighting, straight from the definition."""
    counts = defaultdict(Counter)  # (context, bits decided) -> next bits
    longer = defaultdict(set)
    for data in train:
        data = bytes(depth) + data + b"\0"
        for i in range(depth, len(data)):
            bits = f"{data[i]:08b}"
            for d in range(depth + 1):
                context = data[i - d:i]
                for k in range(8):
                    counts[context, bits[:k]][bits[k]] += 1
                    if d < depth:
                        longer[context, bits[:k]].add(data[i - d - 1:i])

    known = {}

    def estimate(node) -> float:
        zeros, ones = counts[node]["0"], counts[node]["1"]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    def mixed(node) -> float:
        if node not in known:
            own = estimate(node)
            if len(node[0]) < depth:
                other = sum(mixed((context, node[1])) for context in longer[node])
                top = max(own, other)
                own = top + math.log((math.exp(own - top) + math.exp(other - top)) / 2)
            known[node] = own
        return known[node]

    total, data = 0.0, bytes(depth) + text + b"\0"
    for i in range(depth, len(data)):
        bits = f"{data[i]:08b}"
        for k in range(8):
            chance = None
            for d in range(depth, -1, -1):
                node = data[i - d:i], bits[:k]
                here = (counts[node][bits[k]] + 0.5) / (sum(counts[node].values()) + 1)
                weight = math.exp(estimate(node) - mixed(node)) / 2
                chance = here if chance is None else weight * here + (1 - weight) * chance
            total += math.log10(chance)
    return total


def test_scores_equal_brute_force(spark):
    draw = random.Random(2)
    texts = ["", "a", "äö", *(sentence(draw, draw.randint(1, 30), "abc") for _ in range(15))]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    assert 0 < sum(held) < len(texts)
    train = [text.encode() for text, out in zip(texts, held) if not out]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in context_tree.model_scores(frame).collect():
        expected = tree_score(train, texts[row.doc_id].encode(), context_tree.DEPTH)
        assert row.held_out == held[row.doc_id] and math.isclose(row.score, expected, rel_tol=1e-6)


# ------------------------------------------------------------ line rules

def test_boilerplate_is_found_by_its_surroundings(spark):
    draw = random.Random(7)
    footer = "Минди бару соле тинака веро."  # no phrase list knows it
    copied = [sentence(draw, 12) for _ in range(9)]
    rows = [(i, f"{sentence(draw, 40)}\n{sentence(draw, 40)}\n  {footer}\n{sentence(draw, 20)}") for i in range(30)]
    rows += [(100 + i, "\n".join(copied)) for i in range(60)] + [(200, None), (201, "\n\n")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert quality.common_lines(frame) == {quality.line_hash(footer)}
    found = {r.doc_id: r for r in quality.line_quality(frame).collect()}
    assert all(found[i].kept and footer not in found[i].clean_text for i in range(30))
    assert all(found[100 + i].kept and found[100 + i].clean_text == "\n".join(copied) for i in range(60))
    assert all(footer not in r.text for r in quality.keep_good_documents(frame).collect())


def test_punctuation_rules():
    listed = "buy cheap watches bags shoes " * 9
    assert not quality.line_passes(listed) and quality.line_passes(listed + "now.")
    assert quality.line_passes("คำ " * 50)  # a script without capitals may go without marks
    assert not quality.line_passes("---===~~~ a ~~~===---") and quality.line_passes("“Well,” she said, “no.”")


# ------------------------------------------------------------ near duplicates and the pipeline

def test_columns_may_have_any_names(spark):
    text = sentence(random.Random(1), 60)
    rows = [(1, text, 1, 2, "x"), (1, text, 1, 2, "y"), (2, text, 3, 4, "z"), (3, "other words", 5, 6, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, _first int, _rows int, `row` string")
    kept = similarity_join.keep_one_of_each(frame)
    assert kept.columns == frame.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_pipeline(spark, tmp_path):
    draw = random.Random(12)
    rows = {i: "\n".join(sentence(draw, 30) for _ in range(4)) for i in range(80)}
    item = sentence(draw, 40)
    rows |= {100: rows[3], 101: rows[4] + " more", 102: "too short", 103: None, 104: f"{rows[5][::-1]} {item}",
             105: "na " * 300}
    key = "".join(draw.choices("0123456789abcdef", k=40))  # a made-up secret
    rows[106] = f"{sentence(draw, 60)} {key} {sentence(draw, 60)}"
    spark.createDataFrame([(i, t, "en") for i, t in rows.items()], "doc_id long, text string, lang string").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokens = Counter()
    for piece in pieces:
        tokens[piece.doc_id] += piece.length
    assert set(tokens) == {*range(80), 106}
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    hidden = rows[106].replace(key, "[secret]")
    assert {i: n for i, n in tokens.items()} == {
        i: len(encoder.encode(hidden if i == 106 else rows[i])) // 4 + 1 for i in tokens}


def test_pipeline_learns_secrets_from_all_documents(spark, monkeypatch):
    # Keys made up for this test.
    rows = [(i, f"a{i:031x} is not x{i:05d}-other-page") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held, calibrate = [], secret_scan.CharacterNetwork.calibrate
    monkeypatch.setattr(secret_scan.CharacterNetwork, "calibrate",
                        lambda self, score, labels, count, recall: (held.append(count.sum()), calibrate(self, score, labels, count, recall)))
    hidden = corpus_pipeline.secrets(spark, docs, "").collect()
    assert all(r.text.startswith("[secret] is not") for r in hidden) and len(hidden) == 3000
    assert held == [secret_scan.labelled_findings(docs).count()] and held[0] > 5000


@pytest.mark.parametrize("n", [1, 40])
def test_neighbours_follow_bm25(n):
    """Each seed is followed by the unused documents of the highest BM25 score, computed word by word here."""
    import numpy as np
    draw = np.random.default_rng(n)
    docs = [draw.integers(0, 60, draw.integers(5, 40)) for _ in range(n)]
    mean = sum(map(len, docs)) / n

    def score(query, doc):
        total = 0.0
        for term in set(query.tolist()):
            df, tf = sum(term in d for d in docs), int((doc == term).sum())
            total += math.log1p((n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(doc) / mean))
        return total

    expected, unused, room = [], set(range(n)), 100
    while unused:
        seed = min(unused)
        unused.remove(seed)
        expected.append(seed)
        room = (room - len(docs[seed])) % 100
        for best in sorted(unused, key=lambda i: (-round(score(docs[seed], docs[i]), 9), i)) if room else ():
            unused.remove(best)
            expected.append(best)
            room -= len(docs[best])
            if room <= 0:
                room %= 100
                break
    assert list(packing.reading_order(docs, 100, 100)) == expected
