"""Near-duplicate documents by an exact Jaccard join over word shingles.

The join filters by prefixes: two sets can only be similar enough when they
share one of their first few shingles in a common order, here from rare to
frequent.  Documents with the same set form a class; classes with the same
prefix and size form a group.  Groups are joined on their prefix shingles, with
filters on size and position; only the surviving group pairs are expanded to
their members, and each member pair is verified on its full sets.

A large cluster of near copies has far too many pairs to list.  So every group
is first compared with two hubs of each of its prefix shingles, and pairs that
are then connected already are left out of the join.

Frequencies come from a table of fixed size that counts all shingles by hash;
they only order the shingles, so hash clashes cost speed, never links.

Defined cases: a missing or blank text has an empty set and is linked with
nothing; a text of fewer words than a shingle is one shingle; rows with equal
texts or ids are linked like any others; a row without id takes part and may
get the id of its component; an empty table gives an empty result; columns
other than id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clicklens.llm.corpus import id_and_text
from clicklens.llm.shingles import shingle_hashes
from clicklens.operators.graph import connected_components
from clicklens.session import ScratchTables

COUNTERS = 1 << 20
_CHUNK = 1 << 14
SLOTS = 1 << 23


@dataclass(frozen=True)
class Similarity:
    """Two sets link when ``100 * common >= percent * union``."""
    words: int = 5
    percent: int = 80


def shingle_counts(docs: DataFrame, rule: Similarity) -> np.ndarray:
    """In how many documents the shingles of each hash slot occur; always COUNTERS numbers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                found = [np.unique(shingle_hashes(t.as_py(), rule.words)) for t in batch["text"].slice(at, 500)]
                total += np.bincount((np.concatenate(found) % COUNTERS).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
        yield _chunks(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"].to_pylist(), batch["counts"].to_pylist()):
                new = np.frombuffer(counts, np.uint32).astype(np.uint64)
                sums[chunk] = np.minimum(sums.get(chunk, 0) + new, 0xFFFFFFFF)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(
            [s.astype(np.uint32).tobytes() for s in sums.values()], pa.binary())], ["chunk", "counts"])

    schema = "chunk long, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).repartition(COUNTERS // _CHUNK, "chunk")
    counts = np.zeros(COUNTERS, np.uint32)
    for row in parts.mapInArrow(add, schema).collect():
        counts[row.chunk * _CHUNK:(row.chunk + 1) * _CHUNK] = np.frombuffer(row.counts, np.uint32)
    return counts


def _chunks(total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(range(COUNTERS // _CHUNK), pa.int64()),
         pa.array([part.tobytes() for part in total.reshape(-1, _CHUNK)], pa.binary())], ["chunk", "counts"])


def signatures(docs: DataFrame, rule: Similarity) -> DataFrame:
    """One row per document: a hash of its set, the set's size, the prefix in common order, and 128
    parity bits (``low``, ``high``), one flipped by each shingle.  Sets differ in at least as many
    shingles as they do in bits."""
    spark = docs.sparkSession
    counts = spark.sparkContext.broadcast(shingle_counts(docs, rule))  # 4 MB, whatever the input

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [_signature(t.as_py(), counts.value, rule) for t in part["text"]]
                keys, sizes, low, high, prefixes = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(c, pa.int64()) for c in (keys, sizes, low, high)),
                     pa.array(prefixes, pa.list_(pa.int64()))],
                    ["doc_id", "set_key", "size", "low", "high", "prefix"])

    return docs.mapInArrow(run, "doc_id long, set_key long, size long, low long, high long, prefix array<long>")


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a sorted set."""
    return xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _signature(text: str, counts: np.ndarray, rule: Similarity) -> tuple:
    shingles = np.unique(shingle_hashes(text, rule.words))
    n = len(shingles)
    if not n:
        return 0, 0, 0, 0, shingles.view(np.int64)
    length = n - -(-rule.percent * n // 100) + 1
    order = np.lexsort((shingles, counts[(shingles % COUNTERS).astype(np.int64)]))
    flips = np.bincount((shingles >> np.uint64(57)).astype(np.int64), minlength=128).astype(np.uint8) & 1
    low, high = np.packbits(flips).view(np.int64)
    return set_key(shingles), n, low, high, shingles[order[:length]].view(np.int64)


def may_link(a: str, b: str, rule: Similarity) -> Column:
    """Whether two sets can be similar by their sizes and parity bits; a group of several sets has no bits."""
    p = rule.percent
    return F.expr(f"""100 * least({a}.size, {b}.size) >= {p} * greatest({a}.size, {b}.size)
        AND coalesce({100 + p} * (bit_count({a}.low ^ {b}.low) + bit_count({a}.high ^ {b}.high))
                     <= {100 - p} * ({a}.size + {b}.size), true)""")


def may_overlap(a: str, b: str, rule: Similarity) -> Column:
    """Whether a first common shingle at these places leaves the overlap that similar sets need."""
    p = rule.percent
    return F.expr(f"{100 + p} * least({a}.size - {a}.at, {b}.size - {b}.at) >= {p} * ({a}.size + {b}.size)")


def shared_posts(groups: DataFrame) -> DataFrame:
    """A row for each group and prefix shingle that another group has too: ``group_id``, ``shingle``, its place ``at``."""
    posts = groups.select("group_id", F.posexplode("prefix").alias("at", "shingle"))
    shared = posts.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    return posts.join(shared, "shingle")


def with_reach(posts: DataFrame, groups: DataFrame) -> DataFrame:
    """``posts`` with the columns of their group and its ``reach``: how many shared shingles it has.  The text
    that others were copied from has most."""
    reach = posts.groupBy("group_id").agg(F.count("*").alias("reach"))
    return posts.join(groups.drop("prefix").join(reach, "group_id"), "group_id")


def hub_pairs(posts: DataFrame, rule: Similarity) -> DataFrame:
    """Pairs of set keys: one set of each group with one of the widest and of the first group of each of its shingles."""
    rest = ("group_id", "set_key", "size", "at", "low", "high")
    hubs = posts.groupBy("shingle").agg(F.max(F.struct("reach", *rest)).alias("widest"), F.min(F.struct(*rest)).alias("first"))
    linked = posts.alias("g").join(hubs, "shingle")
    pairs = [linked.where(may_link("g", h, rule) & may_overlap("g", h, rule) & F.expr(f"g.set_key != {h}.set_key"))
             .select(F.least("g.set_key", f"{h}.set_key").alias("a"), F.greatest("g.set_key", f"{h}.set_key").alias("b"))
             for h in ("widest", "first")]
    return pairs[0].union(pairs[1]).distinct()


def group_pairs(posts: DataFrame, rule: Similarity) -> DataFrame:
    """Pairs of groups that share a prefix shingle, may be similar enough and aren't connected yet."""
    fits = F.expr("a.shingle = b.shingle AND a.group_id < b.group_id AND coalesce(a.label != b.label, true)")
    return (posts.alias("a").join(posts.alias("b"), fits & may_link("a", "b", rule) & may_overlap("a", "b", rule))
            .select(F.col("a.group_id").alias("a"), F.col("b.group_id").alias("b")).distinct())


def labelled(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` with the ``label`` of each one's component; a class without links is its own."""
    # Both ends of a link share its first set as a hub.
    spokes = links.select(F.col("a").alias("left"), F.col("a").alias("right")).union(links.select("b", "a"))
    labels = connected_components(spokes.select(F.col("left").alias("node")), spokes)
    return (classes.join(labels.select(F.col("node").alias("set_key"), F.col("label").alias("known")), "set_key", "left")
            .withColumn("label", F.coalesce("known", "set_key")).drop("known"))


def as_groups(classes: DataFrame) -> DataFrame:
    """One row per group: what holds for all its classes, and the least set key."""
    def common(name: str) -> Column:
        return F.when(F.min(name) == F.max(name), F.min(name)).alias(name)
    return classes.groupBy("group_id").agg(
        F.min("set_key").alias("set_key"), F.first("size").alias("size"), F.first("prefix").alias("prefix"),
        *(F.when(F.count("*") == 1, F.first(bits)).alias(bits) for bits in ("low", "high")), common("label"))


def verified(pairs: DataFrame, sets: DataFrame, rule: Similarity) -> DataFrame:
    """The pairs (``a``, ``b`` as set keys) whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for one, two in zip(batch["set_a"], batch["set_b"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint32) for s in (one, two))
                common = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * common >= rule.percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return (pairs.join(sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("set_b")), "b")
            .mapInArrow(run, "a long, b long"))


def full_sets(docs: DataFrame, wanted: DataFrame, rule: Similarity) -> DataFrame:
    """The sorted shingles of the classes in ``wanted`` (``doc_id`` of a member, ``set_key``), 32 bits each:
    two shingles of a pair are alike by chance once in billions.

    A bitmap of fixed size over hashed ids keeps other documents out before anything is shuffled.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    rows = (wanted.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    bitmaps = {row.bucket: np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little") for row in rows}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = zip(batch["bucket"].to_pylist(), batch["position"].to_pylist())
            hits = batch.filter(pa.array([b in bitmaps and bool(bitmaps[b][p]) for b, p in places], pa.bool_()))
            for at in range(0, hits.num_rows, 500):
                part = hits.slice(at, 500)
                sets = [np.unique(shingle_hashes(t.as_py(), rule.words)) for t in part["text"]]
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array([set_key(s) for s in sets], pa.int64()),
                    pa.array([(s >> np.uint64(32)).astype(np.uint32).tobytes() for s in sets], pa.binary())],
                    ["doc_id", "set_key", "shingles"])

    # An id may stand on several rows; only the text behind the class counts.
    return (docs.select("doc_id", "text", F.bitmap_bucket_number(slot).alias("bucket"),
                        F.bitmap_bit_position(slot).alias("position"))
            .mapInArrow(run, "doc_id long, set_key long, shingles binary")
            .join(wanted, ["doc_id", "set_key"], "left_semi").dropDuplicates(["set_key"]).drop("doc_id"))


def near_duplicates(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (its set's size) and ``component_id``, the least
    id that links reach from it."""
    scratch = ScratchTables(docs.sparkSession, "similarity-join")
    docs = id_and_text(docs)
    found, _ = scratch.write(signatures(docs, rule), "signatures")
    classes, _ = scratch.write(
        found.where("size > 0").groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("size", "low", "high", "prefix")))
        .withColumn("group_id", F.xxhash64("prefix", "size")), "classes")
    groups, groups_path = scratch.write(as_groups(classes.withColumn("label", F.col("set_key"))), "groups")
    shared, shared_path = scratch.write(shared_posts(groups), "shared")
    posts, _ = scratch.write(with_reach(shared, groups), "posts")
    scratch.drop(groups_path)
    scratch.drop(shared_path)
    keys = classes.select("set_key", "doc_id")

    def check(pairs: DataFrame, name: str) -> DataFrame:
        pairs, pairs_path = scratch.write(pairs, f"{name}-pairs")
        wanted = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct().join(keys, "set_key")
        sets, sets_path = scratch.write(full_sets(docs, wanted, rule), f"{name}-sets")
        links, _ = scratch.write(verified(pairs, sets, rule), f"{name}-links")
        scratch.drop(pairs_path)
        scratch.drop(sets_path)
        return links

    near = check(hub_pairs(posts, rule), "hub")
    plain = classes.drop("prefix")
    classes, _ = scratch.write(labelled(plain, near), "connected")
    state = as_groups(classes.withColumn("prefix", F.lit(None))).select("group_id", "label")
    members = classes.select("group_id", "set_key", "size", "low", "high", "label")
    a, b = members.alias("a"), members.alias("b")
    rest = may_link("a", "b", rule) & F.expr("a.label != b.label")
    across = (group_pairs(posts.drop("label").join(state, "group_id"), rule).alias("p")
              .join(a, F.expr("p.a = a.group_id")).join(b, F.expr("p.b = b.group_id") & rest))
    within = a.join(b, F.expr("a.group_id = b.group_id AND a.set_key < b.set_key") & rest)
    both = [x.select(F.col("a.set_key").alias("a"), F.col("b.set_key").alias("b")) for x in (across, within)]
    links = near.union(check(both[0].union(both[1]), "other"))
    named, _ = scratch.write(labelled(plain, links), "components")
    least = named.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    components = named.join(least, "label").select("set_key", "component_id")
    return (found.join(components, "set_key", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """The rows of ``docs``, with all their columns, that come first in their component.

    Of rows with the same id and text one stays.  An id on rows with different texts goes only when all
    of them are linked to lesser ids, and rows without an id stay.
    """
    ids = (near_duplicates(docs, rule).groupBy("doc_id")
           .agg(F.max(F.expr("component_id = doc_id")).alias("_first"), F.count("*").alias("_rows"))
           .where("doc_id IS NOT NULL AND (NOT _first OR _rows > 1)"))
    # Rows travel as one column, so that theirs can have any names.
    marked = docs.select("doc_id", F.struct("*").alias("row")).join(ids, "doc_id", "left")
    repeated = (marked.where("_first AND _rows > 1").withColumn("_text", F.col("row.text"))
                .dropDuplicates(["doc_id", "_text"]).drop("_text"))
    return marked.where("_first IS NULL").unionByName(repeated).select("row.*")
