"""Secrets in text: pattern rules, and a small character network for what they miss.

The rules find assigned passwords and tokens, access key ids and long
hexadecimal strings.  Every other long string of mixed letters and digits is a
candidate for a convolutional network over its characters and those around it.
The network learns from findings of the corpus itself: strings that the rules
found, with the text before them hidden in half of the cases so that the string
must speak for itself, against candidates that no rule found.  Its scores are
calibrated on findings that it did not learn from, and the threshold is the highest
that still recalls the wanted share of them.

Every different finding of the corpus counts for both.  Two networks learn from one
half of the findings each and score the other half; calibration and threshold come from
all these scores, and the mean of both networks scans the documents.  Training goes in
rounds: groups of findings each train the network of the round before, and the mean of
their networks goes on.

Defined cases: a missing text counts as empty; repeated rows are scanned one by
one; a corpus with too few findings to learn from gets the rules alone; an empty
table gives an empty result; other columns are ignored (``find_secrets``) or
passed through (``without_secrets``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.corpus import id_and_text
from clicklens.session import ScratchTables, freeing_shuffles

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "learned")
KEY_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Searched for in " " + text: a search that begins at the character before a string tries each string once.
_LONG = re.compile(r"[^A-Za-z0-9+/_=-][A-Za-z0-9+/_=-]{16,}")

BEFORE, WITHIN, AFTER = 20, 40, 8
WINDOW = BEFORE + WITHIN + AFTER

Span = tuple[int, int, int]  # start, kind as its place in KINDS, end


@dataclass(frozen=True)
class Training:
    group: int = 5000      # findings that train one network together, about
    least_rows: int = 20   # of either kind, for training at all
    recall: float = 0.99   # of the findings, each scored by the network that did not learn from it
    filters: int = 16
    width: int = 5
    rounds: int = 4
    steps: int = 100       # of a group in a round, at least; more where its findings need them
    batch: int = 128       # half of them secrets


def long_strings(text: str) -> list[tuple[int, int]]:
    """Places of all strings of 16 or more letters, digits and signs of keys."""
    return [(m.start(), m.end() - 1) for m in _LONG.finditer(" " + text)]


def rule_spans(text: str, strings: list[tuple[int, int]] | None = None) -> list[Span]:
    """What the rules find; ``strings`` are the text's long strings, where they are known."""
    low = text.lower()
    found = []
    if any(word in low for word in KEY_WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    for start, end in long_strings(text) if strings is None else strings:
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text, start, end)]
    return sorted(found)


def other_candidates(text: str, spans: list[Span], strings: list[tuple[int, int]] | None = None) -> list[tuple[int, int]]:
    """Long strings with letters and digits that no rule's span touches; ``spans`` are in order."""
    found, k, reach = [], 0, 0  # reach: the end of the spans that begin before the string's end
    for start, end in long_strings(text) if strings is None else strings:
        while k < len(spans) and spans[k][0] < end:
            reach, k = max(reach, spans[k][2]), k + 1
        if reach <= start and any(map(str.isdigit, text[start:end])) and any(map(str.isalpha, text[start:end])):
            found.append((start, end))
    return found


def window(text: str, start: int, end: int) -> str:
    """Up to WITHIN characters from ``start`` at a fixed place between those before and after the candidate."""
    before = text[max(0, start - BEFORE):start].rjust(BEFORE)
    return before + text[start:min(end, start + WITHIN)].ljust(WITHIN) + text[end:end + AFTER].ljust(AFTER)


def windows(text: str, start: int, end: int) -> list[str]:
    """Windows over the whole candidate, one for each WITHIN characters."""
    return [window(text, at, end) for at in range(start, end, WITHIN)]


def _features() -> np.ndarray:
    """What a character is, for code points 0 to 127 and one for all others."""
    tests = (str.islower, str.isupper, str.isdigit, str.isspace, lambda c: c in "abcdef", lambda c: c in "aeiou",
             lambda c: c in "+/=", lambda c: c in "_-", lambda c: c in "\"'`", lambda c: c in ":=", lambda c: c in ".,;!?")
    table = np.zeros((129, len(tests) + 1), np.float32)
    for code in range(128):
        table[code, :-1] = [test(chr(code)) for test in tests]
    table[128, -1] = 1
    return table


FEATURES = _features()


def characters(texts: list[str]) -> np.ndarray:
    """The row in FEATURES of every character of texts of one length."""
    return np.array([[min(ord(c), 128) for c in text] for text in texts], np.uint8)


class CharacterNetwork:
    """One convolution, the maximum over the characters, and a logistic output."""

    def __init__(self, rule: Training, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.width = rule.width
        self.kernel = draw.normal(0, 0.2, (rule.width * FEATURES.shape[1], rule.filters)).astype(np.float32)
        self.shift = np.zeros(rule.filters, np.float32)
        self.out = draw.normal(0, 0.2, rule.filters).astype(np.float32)
        self.bias = 0.0
        self.scale, self.offset, self.threshold = 1.0, 0.0, 2.0

    def patches(self, codes: np.ndarray) -> np.ndarray:
        seen = FEATURES[codes]
        return np.concatenate([seen[:, k:WINDOW - self.width + 1 + k] for k in range(self.width)], axis=2)

    def forward(self, patches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        maps = patches @ self.kernel + self.shift
        best = maps.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(maps, best[:, None], axis=1)[:, 0], 0)
        return pooled @ self.out + self.bias, pooled, best

    def score(self, texts: list[str]) -> np.ndarray:
        """Scores before calibration, in thousandths."""
        return np.rint(1000 * self.forward(self.patches(characters(texts)))[0].clip(-30, 30)).astype(np.int64)

    def probability(self, texts: list[str]) -> np.ndarray:
        return self._calibrated(self.score(texts))

    def _calibrated(self, score: np.ndarray) -> np.ndarray:
        return _logistic(self.scale * (score / 1000) + self.offset)

    def weights(self) -> np.ndarray:
        return np.concatenate([self.kernel.ravel(), self.shift, self.out, [self.bias]])

    def set_weights(self, weights: np.ndarray) -> None:
        kernel, shift, out, bias = np.split(weights.astype(np.float32), np.cumsum([self.kernel.size, len(self.shift), len(self.out)]))
        self.kernel, self.shift, self.out, self.bias = kernel.reshape(self.kernel.shape), shift, out, float(bias[0])

    def fit(self, texts: list[str], labels: np.ndarray, rule: Training, seed: int = 1) -> None:
        """Train on all rows, those of the rarer label more than once."""
        draw, rate, half = np.random.default_rng(seed), 0.1, rule.batch // 2
        rows = [np.flatnonzero(labels == n) for n in (0, 1)]
        steps = max(rule.steps, *(-(-len(r) // half) for r in rows))
        order = [np.concatenate([draw.permutation(r) for _ in range(-(-steps * half // len(r)))]) for r in rows if len(r)]
        codes = characters(texts)
        for k in range(0, steps * half, half):
            chosen = np.concatenate([r[k:k + half] for r in order])
            patches = self.patches(codes[chosen])
            score, pooled, best = self.forward(patches)
            error = ((_logistic(score) - labels[chosen]) / len(chosen)).astype(np.float32)
            back = error[:, None] * self.out * (pooled > 0)
            seen = np.take_along_axis(patches, best[:, :, None], axis=1)  # a patch for each filter
            self.out -= rate * (error @ pooled)
            self.bias -= rate * float(error.sum())
            self.kernel -= rate * np.einsum("nfc,nf->cf", seen, back)
            self.shift -= rate * back.sum(axis=0)

    def join(self, other: CharacterNetwork) -> None:
        """Take in the filters of ``other``, so that the score becomes the mean of both."""
        self.kernel = np.concatenate([self.kernel, other.kernel], axis=1)
        self.shift = np.concatenate([self.shift, other.shift])
        self.out = np.concatenate([self.out, other.out]) / 2
        self.bias = (self.bias + other.bias) / 2

    def calibrate(self, score: np.ndarray, labels: np.ndarray, count: np.ndarray, recall: float) -> None:
        """Calibrate and set the threshold on scores of unseen findings, ``count`` of each score and label."""
        share = count / np.where(labels == 1, max(count[labels == 1].sum(), 1), max(count[labels == 0].sum(), 1)) / 2
        for _ in range(200):  # Platt's scaling
            error = share * (self._calibrated(score) - labels)
            self.scale -= 0.1 * float((error * score / 1000).sum())
            self.offset -= 0.1 * float(error.sum())
        secret, count = self._calibrated(score[labels == 1]), count[labels == 1]
        if len(secret):
            order = np.argsort(secret)
            missed = int((1 - recall) * count.sum())
            self.threshold = max(0.5, float(secret[order][np.searchsorted(np.cumsum(count[order]), missed, "right")]))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def labelled_findings(docs: DataFrame) -> DataFrame:
    """``window`` and ``label`` of all different findings: 1 for secrets by the rules, 0 for other strings.

    Numbers are no secrets to learn from, nor are assigned values without a digit, which are often words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: set[tuple[str, int]] = set()
            for value in batch["text"]:
                text = value.as_py()
                strings = long_strings(text)
                spans = rule_spans(text, strings)
                for start, kind, end in spans:
                    if kind == 0:
                        start = _ASSIGN.match(text, start).start(2)
                    value = text[start:end]
                    if any(map(str.isalpha, value)) and (kind or any(map(str.isdigit, value))):
                        found.add((window(text, start, end), 1))
                found.update((w, 0) for a, b in other_candidates(text, spans, strings) for w in windows(text, a, b))
                found.update((window(text, a, b), 0) for a, b in plain_strings(text))
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["window", "label"])

    return docs.select("text").mapInArrow(run, "window string, label long").distinct()


#: Ordinary strings that a scan must leave alone: host names and addresses, long words, numbers in groups.
#: Signs may follow, and nothing else of a string.  Searched for in " " + text, as long strings are.
#: A literal sign after each repeat lets the search leave ordinary words at once.
_PLAIN = re.compile(r"""[^a-z0-9@.-](
    [a-z0-9]+\.[a-z]+(?:\.[a-z]+)* | [a-z0-9]+@[a-z0-9]+\.[a-z]+(?:\.[a-z]+)* | [a-z]{14,} | [0-9]+(?:[.-][0-9]+)+
    )[@.-]*(?![a-z0-9@.-])""", re.X)


def plain_strings(text: str) -> Iterator[tuple[int, int]]:
    """Places of ordinary strings of five or more characters, signs after them included."""
    for found in _PLAIN.finditer(" " + text):
        if found.end() - found.start(1) >= 5:
            yield found.start(), found.end(1) - 1


def train(docs: DataFrame, rule: Training = Training()) -> CharacterNetwork | None:
    """A network trained on the findings in ``docs``; None where there are too few."""
    scratch = ScratchTables(docs.sparkSession, "secrets")
    findings, _ = scratch.write(
        labelled_findings(id_and_text(docs)).withColumn("key", F.xxhash64("window")).withColumn("half", F.pmod("key", F.lit(2))),
        "findings")
    number = {row.label: row["count"] for row in findings.groupBy("label").count().collect()}
    if min(number.get(0, 0), number.get(1, 0)) < rule.least_rows:
        return None
    groups = -(-sum(number.values()) // (2 * rule.group))  # of either half
    # A rare label's findings go to several groups, so that each group has some of both.
    copies = F.when(F.col("label") == 1, -(-2 * groups * rule.batch // number[1])).otherwise(-(-2 * groups * rule.batch // number[0]))
    dealt, _ = scratch.write(
        findings.withColumn("copy", F.explode(F.sequence(F.lit(1), F.least(copies, F.lit(groups)))))
        .select("window", "label", "half", F.pmod(F.xxhash64("key") + F.col("copy"), F.lit(groups)).alias("group")), "dealt")
    networks = [CharacterNetwork(rule), CharacterNetwork(rule)]

    def fit(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        half = key[0].as_py()
        rows = sorted(zip(table["window"].to_pylist(), table["label"].to_pylist()))
        trained = CharacterNetwork(rule)
        trained.set_weights(starts[half])
        # The text before half of the strings is hidden, so that the string must speak for itself.
        texts = [" " * BEFORE + text[BEFORE:] if (i + turn) % 2 else text for i, (text, _) in enumerate(rows)]
        trained.fit(texts, np.array([label for _, label in rows], np.float32), rule, turn)
        weights = trained.weights()
        return pa.table({"half": np.full(len(weights), half), "place": np.arange(len(weights)), "weight": weights.astype(np.float64)})

    for turn in range(rule.rounds):
        starts = [network.weights() for network in networks]
        with freeing_shuffles(docs.sparkSession):
            mean = (dealt.groupBy("half", "group").applyInArrow(fit, "half long, place long, weight double")
                    .groupBy("half", "place").agg(F.avg("weight").alias("weight")).collect())  # one row a weight
        for half, network in enumerate(networks):
            network.set_weights(np.array([row.weight for row in sorted(mean) if row.half == half]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half, network in enumerate(networks):
                unseen = batch.filter(pa.array(batch["half"].to_numpy() != half))
                for at in range(0, unseen.num_rows, 500):
                    part = unseen.slice(at, 500)
                    texts = [" " * BEFORE + text[BEFORE:] if key // 2 % 2 else text
                             for text, key in zip(part["window"].to_pylist(), part["key"].to_pylist())]
                    yield pa.RecordBatch.from_arrays([pa.array(network.score(texts)), part["label"]], ["score", "label"])

    with freeing_shuffles(docs.sparkSession):
        scores = (findings.mapInArrow(score, "score long, label long")
                  .groupBy("score", "label").count().collect())  # 60,001 different scores of either label at most
    network, other = networks
    network.join(other)
    network.calibrate(*np.array(sorted(scores)).T, rule.recall)
    return network


def all_spans(text: str, network: CharacterNetwork | None) -> list[Span]:
    strings = long_strings(text)
    spans = rule_spans(text, strings)
    if network is not None and (others := other_candidates(text, spans, strings)):
        parts = [windows(text, a, b) for a, b in others]
        scores = iter(network.probability([w for part in parts for w in part]))
        spans += [(a, 3, b) for (a, b), part in zip(others, parts) if max([next(scores) for _ in part]) >= network.threshold]
    return sorted(spans)


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, rule: Training = Training()) -> DataFrame:
    """One row per document: ``doc_id``, the number of spans of each rule, ``rule_spans`` and ``spans`` (with
    what the network adds) as "kind:start:end", in code points."""
    network = train(docs, rule)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(text.as_py(), network) for text in batch["text"]]
            counts = [pa.array([sum(k == kind for _, k, _ in spans) for spans in found], pa.int64()) for kind in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *counts, pa.array([listed([s for s in spans if s[1] < 3]) for spans in found], pa.string()),
                 pa.array(map(listed, found), pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "rule_spans", "spans"])

    return id_and_text(docs).mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, rule_spans string, spans string")


def hide(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """The text with ``mark`` in place of every span; overlapping spans are one."""
    parts, end = [], 0
    for start, _, stop in spans:
        if start >= end:
            parts += [text[end:start], mark]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def without_secrets(docs: DataFrame, rule: Training = Training()) -> DataFrame:
    """All rows and columns of ``docs`` with the secrets in ``text`` hidden; ``n_chars``, where there is one, follows."""
    network, names = train(docs, rule), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else hide(t, all_spans(t, network)) for t in batch["text"].to_pylist()]
            new = {"text": pa.array(texts, batch["text"].type)}
            if "n_chars" in names:
                lengths = pa.array([None if t is None else len(t) for t in texts], pa.int64())
                new["n_chars"] = lengths.cast(batch["n_chars"].type)
            yield pa.RecordBatch.from_arrays([new.get(n, batch[n]) for n in names], names)

    return docs.mapInArrow(run, docs.schema)
