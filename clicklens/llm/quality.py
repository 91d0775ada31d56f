"""Line-first quality rules: clean a document line by line, then judge what is left.

Every line is tested by itself for shouting, symbol noise, punctuation, table and
menu layout, and boilerplate.  Failing lines are removed.  A document is rejected
when too much of its text went with them, when it has too few words, or when most
of its words stand in repeated three-word windows.

Boilerplate is found in any language by where it stands: a licence or a footer line
follows ever different text, while a line of a document that was copied many times
keeps its neighbours.  A first pass over the corpus counts the surroundings of all
short lines.  Well-known phrases are found without it.

Defined cases: a missing text counts as empty and is rejected for having too
few words; repeated rows are judged one by one; an empty table gives an empty
result; columns the rules don't use are ignored (``line_quality``) or passed
through unchanged (``keep_good_documents``).
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clicklens.llm.corpus import WORD_SPACES, id_and_text, words

#: Characters that mark layout or noise rather than prose.
SYMBOLS = "#*$%&|<>"

SMALL = string.ascii_lowercase.encode()

#: Punctuation of ASCII, and marks of other scripts that end or part sentences.
PUNCTUATION = string.punctuation.encode()
_MARK = re.compile(r"[!-/:-@\[-`{-~¡¿«»‘-”…‹›;·՝։،؛؟۔।॥、。！，．：；？]")

#: Phrases of lines that a site or a licence adds to a text, in lower case.
BOILERPLATE = (
    "licensed under the", "released under the", "all rights reserved", "terms of service",
    "terms of use", "privacy policy", "cookie policy", "accept cookies", "uses cookies",
    "enable javascript", "subscribe to our newsletter", "sign up for our", "share on facebook",
    "share on twitter", "click here to", "skip to content", "lorem ipsum",
)

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean, lost_share double, clean_text string")


@dataclass(frozen=True)
class LineRules:
    min_words: int = 50
    max_repeated: float = 0.5     # of the words, in three-word windows found twice or more
    max_lost: float = 0.5         # of the text's characters, in removed lines
    max_symbols: float = 0.1      # symbols per word in a line
    max_capitals: float = 0.6     # of a line's letters, in lines of at least min_letters
    min_letters: int = 12
    max_boilerplate: float = 0.15  # of a line's characters, in boilerplate phrases; a mere mention is prose
    max_marks: float = 0.4        # of a line's bytes, in ASCII punctuation
    unmarked_words: int = 40      # a line of so many words needs a mark, where letters have capitals
    common_from: int = 4          # words of lines that can be boilerplate by their surroundings; exclamations are shorter
    common_to: int = 30           # and passages longer
    common_share: float = 0.001   # surroundings of a boilerplate line, for each document of the corpus
    common_least: int = 10        # surroundings of a boilerplate line in a small corpus
    menu_items: int = 4           # a line of so many short items between separators is a menu


_MENU = re.compile(r"\s[|·•»>/]\s|\t")


NO_LINES: frozenset[int] = frozenset()


def line_passes(line: str, rules: LineRules = LineRules(), common: frozenset[int] = NO_LINES) -> bool:
    """Whether a line looks like prose; an empty line does.  ``common`` holds the hashes of boilerplate lines."""
    n_words = len(line.split())
    if not n_words:
        return True
    if common and rules.common_from <= n_words <= rules.common_to and line_hash(line) in common:
        return False
    if sum(map(line.count, SYMBOLS)) > rules.max_symbols * n_words:
        return False
    data = line.encode()
    if len(data) - len(data.translate(None, PUNCTUATION)) > rules.max_marks * len(data):
        return False
    if n_words >= rules.unmarked_words and not _MARK.search(line) and line.lower() != line.upper():
        return False
    n_small = len(data) - len(data.translate(None, SMALL))
    if n_small < (1 - rules.max_capitals) * len(line):  # else it can't have too many capitals
        letters = sum(map(str.isalpha, line))
        if letters >= rules.min_letters and sum(map(str.isupper, line)) > rules.max_capitals * letters:
            return False
    items = _MENU.split(line)
    if len(items) >= rules.menu_items and n_words <= 4 * len(items):
        return False
    low = line.lower()
    return sum(len(phrase) * low.count(phrase) for phrase in BOILERPLATE) <= rules.max_boilerplate * len(low)


def line_hash(line: str) -> int:
    """A signed 64-bit hash of a line without the white space around it."""
    return xxh3_64_intdigest(line.strip().encode()) - (1 << 63)


def line_places(text: str, rules: LineRules) -> tuple[list[int], list[int]]:
    """Hashes of the lines that can be boilerplate by their surroundings, and of the lines before and after each."""
    lines = [line for line in text.split("\n") if line.strip()]
    hashes = [0, *map(line_hash, lines), 0]
    short = [i for i, line in enumerate(lines, 1) if rules.common_from <= len(line.split()) <= rules.common_to]
    around = [xxh3_64_intdigest(f"{hashes[i - 1]} {hashes[i + 1]}") - (1 << 63) for i in short]
    return [hashes[i] for i in short], around


def common_lines(docs: DataFrame, rules: LineRules = LineRules()) -> frozenset[int]:
    """Hashes of the short lines that stand in many surroundings, none of which makes up most of their places.

    A line needs one surrounding for each thousand documents, so the set holds at
    most a thousand times the lines of a mean document, whatever the size of the corpus.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                lines, around = [], []
                for text in batch["text"].slice(at, 500):
                    for known, new in zip((lines, around), line_places(text.as_py(), rules)):
                        known += new
                yield pa.RecordBatch.from_arrays([pa.array(lines, pa.int64()), pa.array(around, pa.int64())], ["line", "around"])

    texts = id_and_text(docs)
    least = max(rules.common_least, int(rules.common_share * texts.count()))
    places = texts.select("text").mapInArrow(run, "line long, around long").groupBy("line", "around").agg(F.count(F.lit(1)).alias("n"))
    found = (places.groupBy("line").agg(F.count(F.lit(1)).alias("surroundings"), F.max("n").alias("most"), F.sum("n").alias("n"))
             .where((F.col("surroundings") >= least) & (2 * F.col("most") <= F.col("n"))))
    return frozenset(row.line for row in found.select("line").collect())


def repeated_window_words(found: list[bytes]) -> int:
    """Words that stand in a three-word window occurring at least twice."""
    windows = list(zip(found, found[1:], found[2:]))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    again = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(found), bool)
    for shift in range(3):
        covered[shift:shift + len(again)] |= again
    return int(covered.sum())


def judge(text: str, rules: LineRules = LineRules(), common: frozenset[int] = NO_LINES) -> dict:
    """All measures of one text, the verdict, and the text without its failing lines."""
    found = words(text)
    seen: set[str] = set()
    n_dup = 0
    for line in (lines := text.split("\n")):
        if line.strip(WORD_SPACES):
            n_dup += line in seen
            seen.add(line)
    n_repeated = repeated_window_words(found)
    failed = len(found) < rules.min_words or n_repeated > rules.max_repeated * len(found)
    good = [line for line in lines if line_passes(line, rules, common)]
    clean = text if len(good) == len(lines) else "\n".join(good)
    lost = 1 - len(clean) / len(text) if text else 0.0
    return {
        "n_words": len(found),
        "word_chars": len(text) - sum(map(text.count, WORD_SPACES)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": n_dup,
        "n_repeat_words": n_repeated,
        "base_failed": failed,
        "kept": not failed and lost <= rules.max_lost,
        "lost_share": lost,
        "clean_text": clean,
    }


def line_quality(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """One row per document: its measures, whether it is kept, and its cleaned text."""
    common = common_lines(docs, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [judge(text.as_py(), rules, common) for text in part["text"]]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array([r[k] for r in rows]) for k in rows[0])],
                    ["doc_id", *rows[0]])

    return id_and_text(docs).mapInArrow(run, SCHEMA)


def keep_good_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns; ``text`` loses its failing lines
    and ``n_chars``, where there is one, follows it."""
    names, common = docs.columns, common_lines(docs, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [judge(text.as_py() or "", rules, common) for text in part["text"]]
                new = {"text": pa.array([r["clean_text"] for r in rows], part["text"].type)}
                if "n_chars" in names:
                    new["n_chars"] = pa.array([len(r["clean_text"]) for r in rows]).cast(part["n_chars"].type)
                table = pa.RecordBatch.from_arrays([new.get(n, part[n]) for n in names], names)
                yield table.filter(pa.array([r["kept"] for r in rows]))

    return docs.mapInArrow(run, docs.schema)
