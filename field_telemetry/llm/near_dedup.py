"""Near duplicates by weighted and plain MinHash of word shingles."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from field_telemetry.llm.components import connected_components
from field_telemetry.llm.tables import drop_rows, row_key, staged, table

WORDS = 5
# Two texts with a similarity of 0.8 share none of 20 bands with a chance of 3 in 100,000.
BANDS, BAND_ROWS = 20, 4
REGISTERS = BANDS * BAND_ROWS
# Texts that are compared with each other in one task.
BLOCK_TEXTS = 256
# Blocks whose maps of runs are compared in one task, and the bits of such a map at most.
BLOCKS_AT_ONCE, MAP_BITS = 16, 1 << 15
# Words that a task remembers the hashes of at most.
MAX_WORDS = 300_000

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                         0x85EBCA77C2B2AE63], "u8")


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit integers (the finalizer of a common generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    def __missing__(self, word: str) -> bytes:
        code = xxhash.xxh3_64_digest(word.encode("utf-8", "replace"))
        if len(self) < MAX_WORDS:
            self[word] = code
        return code


def shingles(words: list[str], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different runs of five words, and how often each occurs.

    A text of one to four words is one shingle.
    """
    if not words:
        return np.zeros(0, "u8"), np.zeros(0, int)
    each = np.frombuffer(b"".join([hashes[w] for w in words]), "u8")
    size = min(WORDS, len(each))
    runs = sum(each[i:len(each) - size + 1 + i] * _MULTIPLIERS[i] for i in range(size))
    return np.unique(_mix(runs), return_counts=True)


def prob_min_hash(elements: np.ndarray, weights: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """For each register the element that arrives there first.

    Every element arrives again and again, after exponential waits at a rate
    given by its weight, each time at a random register. An element is done
    once its next arrival is later than the latest first arrival of all
    registers. Two weighted sets agree in a register with a chance equal to
    their probability Jaccard similarity.
    """
    first, winner = np.full(registers, np.inf), np.zeros(registers, "u8")
    active, time, round_ = np.arange(len(elements)), np.zeros(len(elements)), 0
    while len(active):
        round_ += 1
        draw = _mix(elements[active] + np.uint64(round_ * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((draw >> np.uint64(11)).astype("f8") + 0.5) / 2**53) / weights[active]
        where = (_mix(draw) % np.uint64(registers)).astype(int)
        late_first = np.argsort(-time, kind="stable")
        at = where[late_first]
        new, arrived = np.full(registers, np.inf), np.zeros(registers, "u8")
        new[at], arrived[at] = time[late_first], elements[active][late_first]
        earlier = new < first
        first[earlier], winner[earlier] = new[earlier], arrived[earlier]
        going = time < first.max()
        active, time = active[going], time[going]
    return winner


def band_keys(elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Keys of the bands of a text's weighted signature and of its plain one, in which every run weighs 1.

    Plain signatures find similar sets however often each text repeats its
    runs. Both are the same for a text that repeats none.
    """
    if not len(elements):
        return np.zeros(0, "i8")
    weights = [np.ones(len(elements))] + [1 + np.log(counts)] * bool((counts > 1).any())
    rows = np.stack([prob_min_hash(elements, w).reshape(BANDS, BAND_ROWS) for w in weights])
    return np.unique(_mix((rows * _MULTIPLIERS[:BAND_ROWS]).sum(2) + np.arange(BANDS, dtype="u8"))).view("i8")


def _folded(texts: pa.Array) -> list[list[str]]:
    return [t.split() for t in pc.ascii_lower(pc.fill_null(texts, "")).to_pylist()]


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The identity of each document's words and its band keys."""
    hashes = WordHashes()
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            some = batch.slice(at, 500)
            nodes, bands = [], []
            for words in _folded(some.column(1)):
                nodes.append(xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "replace")))
                bands.append(band_keys(*shingles(words, hashes)))
            ends = np.cumsum([0, *map(len, bands)]).astype("i4")
            yield pa.RecordBatch.from_arrays(
                [some.column(0), some.column(2), pa.array(nodes, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands)))],
                names=["doc_id", "row_key", "node", "bands"])


def parity_map(elements: np.ndarray) -> np.ndarray:
    """Deals runs over some two to four times as many bits, each of which tells whether it got an odd number.

    Two texts differ in at least as many runs as their maps differ in bits.
    """
    bits = min(MAP_BITS, max(64, 1 << (2 * len(elements)).bit_length()))
    dealt = np.bincount((elements & np.uint64(bits - 1)).astype(int), minlength=bits)
    return np.packbits((dealt & 1).astype(bool), bitorder="little").view("u8")


class Maps:
    """Maps of texts, one a column, by their width."""

    def __init__(self, maps: list[bytes], runs: list[int]) -> None:
        by_width = defaultdict(list)
        for at, one in enumerate(maps):
            by_width[len(one) // 8].append(at)
        runs = np.array(runs)
        self.groups = [(np.array(which), runs[which], {width: np.frombuffer(b"".join([maps[at] for at in which]), "u8")
                                                       .reshape(-1, width).T.copy()})
                       for width, which in by_width.items()]

    def in_reach(self, one: bytes, runs: int, least: float) -> np.ndarray:
        """The texts that may have a Jaccard similarity of ``least`` to one with this map and number of runs.

        All that have it are among them.
        """
        own, found = np.frombuffer(one, "u8"), []
        for which, sizes, folded in self.groups:
            most = (1 - least) / (1 + least) * (sizes + runs) + 1e-6
            if not (abs(sizes - runs) <= most).any():
                continue
            widest = max(folded)
            width = min(widest, len(own))
            if width not in folded:  # halves laid over each other are the map of half the width
                folded[width] = np.bitwise_xor.reduce(folded[widest].reshape(-1, width, len(which)), axis=0)
            mine = np.bitwise_xor.reduce(own.reshape(-1, width), axis=0)
            differ = np.bitwise_count(folded[width] ^ mine[:, None]).sum(0, dtype="i4")
            found.append(which[differ <= most])
        return np.concatenate(found) if found else np.zeros(0, int)


class _Group:
    """Texts of one block, the similarity of one to all, and which of them are linked."""

    def __init__(self, texts: list[list[str]], hashes: WordHashes) -> None:
        self.sets = sets = [shingles(words, hashes)[0] for words in texts]
        self.sizes = np.array(list(map(len, sets)))
        self.starts = np.cumsum(self.sizes) - self.sizes
        values, self.ids = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(values), bool)
        self.root = np.arange(len(sets))

    def alike(self, one: int, least: float) -> np.ndarray:
        """The texts with a Jaccard similarity to ``one`` of at least ``least``."""
        own = self.ids[self.starts[one]:self.starts[one] + self.sizes[one]]
        self.marked[own] = True
        shared = np.add.reduceat(self.marked[self.ids], self.starts, dtype=int)
        self.marked[own] = False
        return np.nonzero(shared >= least * (self.sizes + self.sizes[one] - shared) - 1e-9)[0]

    def link(self, one: int, others: np.ndarray) -> list[int]:
        """Joins ``one`` with others; gives those whose link connects something new."""
        new = []
        for other in others:
            if self.root[other] != self.root[one]:
                self.root[self.root == self.root[other]] = self.root[one]
                new.append(int(other))
        return new


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each (hub, block, part), of batches sorted by these."""
    rows = (row for b in batches for at in range(0, b.num_rows, 500) for row in b.slice(at, 500).to_pylist())
    for _, group in groupby(rows, key=itemgetter("hub", "block", "part")):
        yield list(group)


COMPARED = pa.schema({"hub": pa.binary(), "block": pa.int32(), "node": pa.binary(), "other": pa.binary(),
                      "apart": pa.bool_(), "runs": pa.int32(), "map": pa.binary()})


def _compare_with_hub(least: float):
    """Links of each block's texts to their hub, and among those that stay apart from it.

    Where the hub has more blocks, each text's map follows, and whether the text is still apart in the end.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for rows in _by_block(batches):
            nodes = [r["node"] for r in rows]
            group, hub = _Group(_folded(pa.array([r["text"] for r in rows])), hashes), nodes.index(rows[0]["hub"])
            pairs = [(nodes[hub], nodes[x]) for x in group.link(hub, group.alike(hub, least))]
            for one in np.nonzero(group.root != group.root[hub])[0]:
                pairs += [(nodes[one], nodes[x]) for x in group.link(one, group.alike(one, least))]
            found = [{"node": a, "other": b} for a, b in pairs]
            if rows[0]["blocks"] > 1:
                found += [{"node": node, "apart": bool(group.root[x] != group.root[hub]), "runs": len(group.sets[x]),
                           "map": parity_map(group.sets[x]).tobytes()} for x, node in enumerate(nodes) if x != hub]
            place = {"hub": rows[0]["hub"], "block": rows[0]["block"]}
            yield pa.RecordBatch.from_pylist([place | row for row in found], COMPARED)
    return read


def _blocks_in_reach(least: float):
    """For each text that asks, the other blocks that hold a text which may be similar to it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_block(batches):
            asked = [r for r in rows if not r["asks"]]
            maps, own = Maps([r["map"] for r in asked], [r["runs"] for r in asked]), np.array([r["own"] for r in asked])
            found = [(int(block), r["node"]) for r in rows if r["asks"]
                     for block in np.unique(own[maps.in_reach(r["map"], r["runs"], least)]) if block != r["own"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([rows[0]["hub"]] * len(found), pa.binary()), pa.array([b for b, _ in found], pa.int32()),
                 pa.array([n for _, n in found], pa.binary())], names=["hub", "block", "node"])
    return read


def _compare_across(least: float):
    """Links of texts that ask, because they stay apart in their own block, to those of another block."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for rows in _by_block(batches):
            group, nodes = _Group(_folded(pa.array([r["text"] for r in rows])), hashes), [r["node"] for r in rows]
            links = [(nodes[one], nodes[x]) for one, row in enumerate(rows) if row["asks"]
                     for x in group.link(one, group.alike(one, least))]
            yield pa.RecordBatch.from_arrays([pa.array([pair[side] for pair in links], pa.binary()) for side in (0, 1)],
                                             names=["node", "other"])
    return read


def _similar_texts(texts: DataFrame, stars: DataFrame, least: float) -> DataFrame:
    """Links (``node``, ``other``) that connect all similar texts among those around each hub.

    ``stars`` has ``hub`` and ``node``, ``texts`` has ``node`` and ``text``. The
    texts around a hub are dealt into blocks of a few hundred, each with the
    hub. Most turn out to be similar to the hub, and so connected to each
    other. The others are sent on to those remaining blocks that hold a text
    in their reach, by maps of some 50 to 100 bytes for each 200 words. Texts that have
    only a template in common are out of each other's reach, so they aren't
    sent, however many they are.
    """
    parts = lambda n, size: F.ceil(n / size).cast("int")
    dealt_by = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    sizes = stars.groupBy("hub").agg(parts(F.count("*"), BLOCK_TEXTS).alias("blocks"))
    members = (stars.join(sizes, "hub").withColumn("block", dealt_by(F.col("blocks")))
               .unionByName(sizes.select("hub", F.col("hub").alias("node"), "blocks", each(F.col("blocks")).alias("block"))))

    def in_blocks(rows: DataFrame, read, columns: str) -> DataFrame:
        keys = ["hub", "block", "part"]
        return staged(rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(read, columns), "near-links")

    compared = in_blocks(members.withColumn("part", F.lit(0)).join(texts, "node"), _compare_with_hub(least),
                         "hub binary, block int, node binary, other binary, apart boolean, runs int, map binary")
    links = compared.filter("other is not null").select("node", "other")
    maps = compared.filter("map is not null").select("hub", F.col("block").alias("own"), "node", "apart", "runs", "map")
    asking = maps.filter("apart").groupBy("hub").agg(parts(F.count("*"), BLOCK_TEXTS * BLOCKS_AT_ONCE).alias("parts"))
    if asking.isEmpty():
        return links
    several = maps.join(asking.join(sizes, "hub"), "hub")
    columns = ["hub", "block", "part", "node", "own", "runs", "map", "asks"]
    asks = (several.filter("apart").withColumn("block", each(parts(F.col("blocks"), BLOCKS_AT_ONCE)))
            .withColumns({"part": dealt_by(F.col("parts")), "asks": F.lit(True)}))
    asked = (several.withColumn("part", each(F.col("parts")))
             .withColumns({"block": F.floor(F.col("own") / BLOCKS_AT_ONCE).cast("int"), "asks": F.lit(False)}))
    reach = in_blocks(asks.select(columns).unionByName(asked.select(columns)), _blocks_in_reach(least),
                      "hub binary, block int, node binary")

    wanted = reach.groupBy("hub", "block").agg(parts(F.count("*"), BLOCK_TEXTS).alias("parts"))
    asks = reach.join(wanted, ["hub", "block"]).select(
        "hub", "block", dealt_by(F.col("parts")).alias("part"), "node", F.lit(True).alias("asks"))
    asked = maps.withColumnRenamed("own", "block").join(wanted, ["hub", "block"]).select(
        "hub", "block", each(F.col("parts")).alias("part"), "node", F.lit(False).alias("asks"))
    return links.unionByName(in_blocks(asks.unionByName(asked).join(texts, "node"), _compare_across(least),
                                       "node binary, other binary"))


def near_groups(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per document with the class of near duplicates that it belongs to.

    Two texts are near duplicates when the sets of their runs of five words
    have a Jaccard similarity of at least ``least``; classes are the connected
    components. Words are what stands between white space, A-Z in lower case.
    Texts with the same words are always in one class: so are all empty
    ones, null included. Returns ``doc_id``, ``class_id`` (the largest
    ``doc_id`` of the class, which stays), ``class_size``, ``kept`` and ``row_key``.

    Texts with the same words count once. MinHash signatures, a weighted one (a
    run weighs 1 + ln of its count) and a plain one, are cut into bands, and
    texts that share a band are candidates. Instead of all pairs of a band, each text is compared with
    the band's hub, the text with most company in all bands, and further only
    if it is not similar to the hub, so a class that holds most
    documents costs a few comparisons for each. No candidates are left out.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    profile = staged(documents.select("doc_id", "text", row_key()).mapInArrow(
        _profile, f"doc_id {id_type}, row_key long, node binary, bands array<long>"), "near-profile")
    classes = staged(profile.groupBy("node").agg(F.max(F.struct("doc_id", "row_key")).alias("row"),
                                                 F.first("bands").alias("bands")), "near-texts")
    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("texts")).filter("texts > 1")
    crowded = staged(banded.join(shared, "band"), "near-bands")
    company = crowded.groupBy("node").agg(F.sum("texts").alias("company"))
    hubs = (crowded.join(company, "node").groupBy("band")
            .agg(F.max(F.struct("company", "node"))["node"].alias("hub")))
    stars = staged(crowded.join(hubs, "band").filter("node != hub").select("hub", "node").distinct(), "near-stars")

    wanted = stars.select("node").union(stars.select("hub")).distinct()
    rows = classes.join(wanted, "node").select("node", F.col("row.doc_id").alias("_doc_id"), F.col("row.row_key").alias("_key"))
    same = F.col("_key").eqNullSafe(F.col("row_key")) & F.col("_doc_id").eqNullSafe(F.col("doc_id"))
    texts = staged(documents.select("doc_id", "text", row_key()).join(rows, same).select("node", "text")
                   .dropDuplicates(["node"]), "near-candidates")

    links = _similar_texts(texts, stars, least)
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    grouped = staged(profile.drop("bands").join(roots, "node", "left")
                     .select("doc_id", "row_key", F.coalesce("root", "node").alias("group")), "near-members")
    sizes = grouped.groupBy("group").agg(F.max("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return grouped.join(sizes, "group").select(
        "doc_id", "class_id", "class_size", F.col("class_id").eqNullSafe(F.col("doc_id")).alias("kept"), "row_key")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near duplicates among all documents: which one of each stays."""
    return near_groups(table(spark, folder, "documents")).drop("row_key")


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of every class of near duplicates."""
    return drop_rows(documents, staged(near_groups(documents), "near-verdicts"))
