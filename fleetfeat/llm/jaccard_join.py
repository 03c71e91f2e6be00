"""Near-duplicate documents: an exact Jaccard self-join over word shingles that
finds its candidates with parity sketches.

A text's set holds its distinct runs of five words.  Its sketch is a wide bit
vector, cut into blocks; every shingle flips one bit, so the Hamming distance of
two sketches is at most the symmetric difference of the two sets.  A block is
kept as the XOR of its set bits' 64-bit codes.

Sets of sizes a and b with similarity 3/4 differ in at most (a + b) / 7
shingles, and each of those disturbs one block.  So of any d + 1 blocks that both
texts rank first in one common order, one is undisturbed: texts that share no such
block cannot be similar.  The order puts blocks with many rare shingles first,
which keeps passages that many texts share from producing candidates.  Sketch
widths go by size band (powers of two); a text near the top of its band also
joins the next band.

Texts with much in common share many blocks, and would be found again in each of them.
So groups of texts that have some of their lowest shingles in common are compared first.
After that a block yields candidate pairs only if its texts are not all of one such
group.  Pairs whose folded sketches differ in too many bits are dropped, and the rest are checked on
the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from fleetfeat.llm.common import broadcast_if_small, documents, materialise, text_of
from fleetfeat.llm.components import connected_components
from fleetfeat.llm.words import chunks, mix, shingles
from fleetfeat.session import ship_package

WORDS_PER_SHINGLE = 5
SIMILAR, OF = 75, 100
#: Shingles remembered as frequent.  They only set the order of blocks.
FREQUENT = 1 << 16
#: Texts that are counted together before their rare shingles are forgotten.
COUNT_TEXTS = 4096
LEAST_SHARE = 0.002
#: Lowest shingles of a text that are kept, and how many texts must share to be compared first.
LOWEST, SHARED = 8, 2
#: Sketches on each side of one tile of comparisons.
TILE = 1024
#: Row numbers (8 bytes each) that are broadcast to find texts again; more are joined
#: by a shuffle.
ROW_IDS = 1 << 22
#: Sets compared first (16 bytes each) that are broadcast; the others count as not compared
#: yet, which only brings more candidates.
COMPARED = 1 << 22

_LONG, _BYTES = pa.int64(), pa.binary()


def _sets(column: pa.Array):
    """Index and sorted distinct shingles of every text."""
    for at, words in chunks(column):
        hashes, first = shingles(words, WORDS_PER_SHINGLE)
        for k in range(len(first) - 1):
            yield at + k, np.unique(hashes[first[k]:first[k + 1]])


def _fingerprint(found: np.ndarray) -> int:
    """One number for a set: equal sets have equal numbers."""
    return int(mix(np.array([mix(found).sum(dtype=np.uint64)], dtype=np.uint64)).view(np.int64)[0])


def _profile(batches):
    """Per text its set's size, fingerprint and lowest shingles; besides, shingle counts of runs of
    texts without those that are rare in the run (rows with ``texts``)."""
    seen, texts, names = [], 0, ["row", "doc", "size", "code", "lowest", "counted"]

    def counted():
        found, count = np.unique(np.concatenate(seen), return_counts=True)
        often = count >= max(3, LEAST_SHARE * texts)
        found, count = found[often].view(np.int64), count[often]
        none = pa.nulls(len(found), _LONG)
        return pa.record_batch([none, none, pa.array(count, _LONG), pa.array(found, _LONG), pa.nulls(len(found), pa.list_(_LONG)),
                                pa.array([True] * len(found), pa.bool_())], names)

    for batch in batches:
        sizes, codes, lowest = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64), [None] * batch.num_rows
        for k, found in _sets(batch.column(1)):
            sizes[k], codes[k] = len(found), _fingerprint(found) if len(found) else 0
            lowest[k] = found[:LOWEST].view(np.int64).copy()  # a copy, so that the whole set is not kept
            seen.append(found)
            texts += 1
            if texts == COUNT_TEXTS:
                yield counted()
                seen, texts = [], 0
        yield pa.record_batch([batch.column(0), batch.column(2), pa.array(sizes), pa.array(codes), pa.array(lowest, pa.list_(_LONG)),
                               pa.array([False] * batch.num_rows, pa.bool_())], names)
    if texts:
        yield counted()


def _rare(found: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """1 for every shingle that is not among the frequent ones, else 0."""
    if not len(frequent):
        return np.ones(len(found), np.int64)
    return (frequent[np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)] != found).astype(np.int64)


def block_keys(found: np.ndarray, rare: np.ndarray) -> np.ndarray:
    """The sketch blocks by which a set (sorted) looks for similar sets."""
    size = len(found)
    largest = size * OF // SIMILAR
    band = size.bit_length() - 1
    codes, keys = mix(found ^ np.uint64(0xA5A5A5A5A5A5A5A5)), []
    for b in (band, band + 1):
        if b > band and largest < 1 << b:
            break
        # Few enough that the blocks in use hold two shingles or more: texts often have one in common.
        blocks = max(64, 3 << b >> 2)
        disturbed = (size + min(largest, (1 << (b + 1)) - 1)) * (OF - SIMILAR) // (OF + SIMILAR)
        block = (found >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
        begin = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
        key = mix(np.bitwise_xor.reduceat(codes, begin) + np.uint64(b + 1))
        order = np.lexsort((key, -np.add.reduceat(rare, begin)))[:disturbed + 1]
        keys.append(key[order])
        if len(order) <= disturbed:  # empty blocks come last in the order
            empty = np.setdiff1d(np.arange(blocks, dtype=np.uint64), block)[:disturbed + 1 - len(order)]
            keys.append(mix(mix(empty) + np.uint64(b + 1)))
    return np.concatenate(keys)


def _scatter(frequent, parts: int):
    """Texts to packed (block, set) entries, one row for each part of the blocks.

    Inside a part, half of a block's code tells it apart: two blocks that are taken for
    one only bring more candidates.  ``known`` is the share of a set's shingles that are
    frequent, in 255ths.
    """
    def run(batches):
        often = frequent.value
        for batch in batches:
            keys, codes, known, done = [], [], [], set()
            for _, found in _sets(batch.column(0)):
                code = _fingerprint(found) if len(found) else None
                if code is not None and code not in done:  # copies in one batch say the same
                    done.add(code)
                    rare = _rare(found, often)
                    keys.append(block_keys(found, rare))
                    codes.append(np.full(len(keys[-1]), code, np.int64))
                    known.append(np.full(len(keys[-1]), 255 - 255 * rare.sum() // len(found), np.uint8))
            if not keys:
                continue
            key, code, share = np.concatenate(keys), np.concatenate(codes), np.concatenate(known)
            part = (key % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(parts + 1))
            full = np.flatnonzero(np.diff(bounds))
            columns = [(key[order] >> np.uint64(32)).astype(np.uint32), code[order], share[order]]
            yield pa.record_batch([pa.array(full, _LONG), *(pa.array([c[bounds[p]:bounds[p + 1]].tobytes() for p in full], _BYTES)
                                                            for c in columns)], ["part", "keys", "codes", "known"])
    return run


def _groups(compared):
    """Packed entries to (centre, code): the sets that share a block with a centre.

    A block's centre is the member with the largest share of frequent shingles.  In a
    large group of edited copies that is the text they were made from, so comparing all
    members with the centre connects nearly all that can be connected.  ``compared`` has
    sets and the group of each; blocks whose members are all of one group are left out.
    """
    def run(batches):
        keys, codes, known = [], [], []
        for batch in batches:
            keys += [np.frombuffer(x.as_py(), np.uint32) + (np.uint64(part.as_py()) << np.uint64(32))
                     for part, x in zip(batch.column(0), batch.column(1))]
            codes += [np.frombuffer(x.as_py(), np.int64) for x in batch.column(2)]
            known += [np.frombuffer(x.as_py(), np.uint8) for x in batch.column(3)]
        if not keys:
            return
        key, code, share = np.concatenate(keys), np.concatenate(codes), np.concatenate(known)
        del keys, codes, known
        order = np.argsort(key, kind="stable")
        key, code, share = key[order], code[order], share[order]
        same = key[1:] == key[:-1]
        kept = np.concatenate(([False], same)) | np.concatenate((same, [False]))
        key, code, share = key[kept], code[kept], share[kept]
        if not len(key):
            return
        order = np.lexsort((code, share, key))
        key, code = key[order], code[order]
        last = np.flatnonzero(np.append(key[1:] != key[:-1], True))
        members, group = np.diff(last, prepend=-1), _group_of(code, *compared.value)
        begin = last - members + 1
        apart = np.repeat(np.minimum.reduceat(group, begin) != np.maximum.reduceat(group, begin), members)
        centre = np.repeat(code[last], members)
        kept = apart & (centre != code)
        centre, code = centre[kept], code[kept]
        order = np.lexsort((code, centre))
        centre, code = centre[order], code[order]
        new = np.append(True, (centre[1:] != centre[:-1]) | (code[1:] != code[:-1]))[:len(code)]
        centre, code = centre[new], code[new]
        for at in range(0, len(code), 1 << 16):
            yield pa.record_batch([pa.array(centre[at:at + (1 << 16)]), pa.array(code[at:at + (1 << 16)])], ["centre", "code"])
    return run


def _group_of(code: np.ndarray, member: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The group of each set among the members (sorted); other sets are their own."""
    if not len(member):
        return code
    at = np.minimum(np.searchsorted(member, code), len(member) - 1)
    return np.where(member[at] == code, group[at], code)


def _likely(classes: DataFrame) -> DataFrame:
    """(head, code): sets that have some of their lowest shingles in common with the head of a
    group, each in one group."""
    lowest = classes.select("code", F.explode("lowest").alias("shingle"))
    heads = lowest.groupBy("shingle").agg(F.min("code").alias("head"), F.count("*").alias("n")).where("n > 1")
    return (lowest.join(heads, "shingle").where("head <> code").groupBy("head", "code").agg(F.count("*").alias("shared"))
            .where(F.col("shared") >= SHARED).groupBy("code").agg(F.min("head").alias("head")).select("head", "code"))


def _centred(likely: DataFrame, sketches: DataFrame) -> DataFrame:
    """The same groups as (centre, code), with centres chosen as those of blocks are."""
    members = likely.union(likely.select("head", "head").distinct())
    centres = (members.join(sketches.select("code", "known"), "code").groupBy("head")
               .agg(F.max_by("code", F.struct("known", "code")).alias("centre")))
    return members.join(centres, "head").where("centre <> code").select("centre", "code")


def _coded(batches):
    """Texts to (fingerprint, text)."""
    for batch in batches:
        codes = [_fingerprint(found) if len(found) else None for _, found in _sets(batch.column(0))]
        yield pa.record_batch([pa.array(codes, _LONG), batch.column(0)], ["code", "text"])


@F.arrow_udf(BooleanType())
def _similar(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether the texts' sets are similar; texts of ``a`` that follow each other are
    often the same."""
    begins = np.append(True, pc.not_equal(a[1:], a[:-1]).to_numpy(zero_copy_only=False))[:len(a)]
    centres, out = _sets(a.filter(pa.array(begins))), []
    for k, found in _sets(b):
        if begins[k]:
            centre = next(centres)[1]
        both = len(np.intersect1d(centre, found, assume_unique=True))
        out.append(OF * both >= SIMILAR * (len(centre) + len(found) - both))
    return pa.array(out, pa.bool_())


def _sketches(frequent):
    """Texts to (fingerprint, size, share of frequent shingles, parity sketch of 2 to 4 bits for
    each shingle, 512 at least)."""
    def run(batches):
        for batch in batches:
            codes, sizes, known, sketches = [], [], [], []
            for _, found in _sets(batch.column(0)):
                if len(found):
                    bits = max(512, 1 << (1 + len(found).bit_length()))
                    at = (mix(found) & np.uint64(bits - 1)).astype(np.int64)
                    sketches.append(np.packbits(np.bincount(at, minlength=bits) & 1, bitorder="little").tobytes())
                    codes.append(_fingerprint(found))
                    sizes.append(len(found))
                    known.append(1 - _rare(found, frequent.value).mean())
            yield pa.record_batch([pa.array(codes, _LONG), pa.array(sizes, _LONG), pa.array(known, pa.float64()), pa.array(sketches, _BYTES)],
                                  ["code", "size", "known", "sketch"])
    return run


def _folded(sketch: np.ndarray, width: int) -> np.ndarray:
    """A sketch (bytes) as it would be with fewer bits."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, width), axis=0)


def _may_be_similar(flips, size_a, size_b):
    """Whether sets of these sizes can be similar whose sketches differ in ``flips`` bits."""
    return ((flips * (OF + SIMILAR) <= (size_a + size_b) * (OF - SIMILAR))
            & (np.minimum(size_a, size_b) * OF >= np.maximum(size_a, size_b) * SIMILAR))


@F.arrow_udf(BooleanType())
def _close_sketches(a: pa.Array, size_a: pa.Array, b: pa.Array, size_b: pa.Array) -> pa.Array:
    out = []
    for x, n, y, m in zip(a.to_pylist(), size_a.to_pylist(), b.to_pylist(), size_b.to_pylist()):
        width = min(len(x), len(y))
        flips = _folded(np.frombuffer(x, np.uint8), width) ^ _folded(np.frombuffer(y, np.uint8), width)
        out.append(bool(_may_be_similar(int(np.bitwise_count(flips).sum()), n, m)))
    return pa.array(out, pa.bool_())


class _Texts:
    """Finds the texts of sets again, one text for each."""

    def __init__(self, rows: DataFrame, classes: DataFrame):
        self.rows, self.classes = rows, classes

    def of(self, pairs: DataFrame) -> DataFrame:
        codes = pairs.select(F.explode(F.array("a", "b")).alias("code")).distinct()
        wanted = broadcast_if_small(materialise(codes.join(self.classes, "code").select("row"), "wanted"), ROW_IDS)
        return self.rows.join(wanted, "row").select("text")

    def sketches(self, groups: DataFrame, frequent) -> DataFrame:
        """Sketches of all sets in groups, which are pairs of a set and one that leads to it."""
        return materialise(self.of(groups.toDF("a", "b")).mapInArrow(_sketches(frequent), "code long, size long, known double, sketch binary"),
                           "sketches")


def _near(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sketches allow similar sets."""
    left = sketches.select(F.col("code").alias("a"), F.col("size").alias("size_a"), F.col("sketch").alias("sketch_a"))
    right = sketches.select(F.col("code").alias("b"), F.col("size").alias("size_b"), F.col("sketch").alias("sketch_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(_close_sketches("sketch_a", "size_a", "sketch_b", "size_b")).select("a", "b"))


def _verified(pairs: DataFrame, texts: _Texts) -> DataFrame:
    """The pairs (a, b) whose sets are similar.  Texts take less room than their sets."""
    coded = materialise(texts.of(pairs).mapInArrow(_coded, "code long, text string"), "texts")
    left = coded.select(F.col("code").alias("a"), F.col("text").alias("text_a"))
    right = coded.select(F.col("code").alias("b"), F.col("text").alias("text_b"))
    return materialise(pairs.join(right, "b").join(left, "a").where(_similar("text_a", "text_b")).select("a", "b"), "links")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Words are runs of non-white-space characters with A-Z in lower case; a text of
    fewer than five words has its whole sequence as its only shingle.  Rows link
    when their sets' Jaccard similarity is 0.75 or more; ``component_id`` is the
    smallest id that links lead to.  A row without words (null, empty or blank
    text) links with nothing and is its own component.  Rows with equal sets,
    repeated rows included, are one component; null ids never name a component
    that has another id.  Other columns are ignored.  Texts are read several times
    and told apart by their row's place, so ``docs`` should be a table that is read,
    not a result whose rows may come out in another order.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), text_of(docs, text_column).alias("text"),
                       docs[f"`{id_column}`"].cast("long").alias("doc"))
    profile = materialise(rows.mapInArrow(_profile, "row long, doc long, size long, code long, lowest array<long>, counted boolean"), "profile")
    texts = profile.where("not counted")
    often = (profile.where("counted").groupBy("code").agg(F.sum("size").alias("n"))
             .orderBy(F.desc("n"), "code").limit(FREQUENT).select("code").toPandas()["code"])
    frequent = spark.sparkContext.broadcast(np.sort(often.to_numpy(np.int64).view(np.uint64)))

    classes = materialise(texts.where("size > 0").groupBy("code")
                          .agg(F.min("row").alias("row"), F.min("doc").alias("doc"), F.any_value("lowest").alias("lowest")), "classes")
    found = _Texts(rows.select("row", "text"), classes)
    likely = materialise(_likely(classes), "likely")
    sketches = found.sketches(likely, frequent)
    links = _links(materialise(_centred(likely, sketches), "groups"), sketches, found)
    known = likely.limit(COMPARED).toArrow().sort_by("code")
    compared = spark.sparkContext.broadcast((known["code"].to_numpy(), known["head"].to_numpy()))

    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.rdd.getNumPartitions())
    packed = rows.select("text").mapInArrow(_scatter(frequent, parts * 4), "part long, keys binary, codes binary, known binary")
    groups = materialise(packed.repartition(parts, "part").mapInArrow(_groups(compared), "centre long, code long").distinct(), "groups")

    links = links.union(_links(groups, found.sketches(groups, frequent), found, links))
    return _labelled(texts, classes, connected_components(links))


def _links(groups: DataFrame, sketches: DataFrame, texts: _Texts, known: DataFrame | None = None) -> DataFrame:
    """Pairs (a, b) of similar sets that, with the ``known`` ones, connect all similar sets of
    each group (centre, code)."""
    pairs = groups.select(F.col("centre").alias("a"), F.col("code").alias("b"))
    links = _verified(materialise(_near(pairs, sketches), "near"), texts)
    roots = connected_components(links if known is None else links.union(known))
    more = materialise(_unlinked(groups, roots, sketches), "near")
    return links if more.isEmpty() else links.union(_verified(more, texts))


def _unlinked(groups: DataFrame, roots: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) of one group that links do not connect yet and whose sketches
    allow similar sets.

    Members that are connected with their centre need no comparison with each
    other.  The rest are compared with all members in tiles of at most about
    ``TILE`` by ``TILE`` sketches; only near pairs leave a tile.
    """
    root = roots.withColumnRenamed("node", "code")
    centres = roots.select(F.col("node").alias("centre"), F.col("root").alias("middle"))
    placed = (groups.join(root, "code", "left").join(centres, "centre", "left")
              .select("centre", "code", F.coalesce("root", "code").alias("root"),
                      (F.coalesce("root", "code") != F.coalesce("middle", "centre")).alias("apart")))
    tiles = (placed.groupBy("centre").agg(F.count("*").alias("n"), F.count_if("apart").alias("n_apart"))
             .where("n_apart > 0 and n > 1")
             .select("centre", F.ceil(F.col("n_apart") / TILE).alias("down"), F.ceil(F.col("n") / TILE).alias("across")))
    members = placed.join(tiles, "centre").join(sketches, "code")
    as_member = members.select("*", F.explode(F.sequence(F.lit(0), F.col("down") - 1)).alias("i"),
                               F.pmod(F.xxhash64("code"), "across").alias("j"), F.lit(False).alias("moves"))
    as_row = members.where("apart").select("*", F.pmod(F.xxhash64("code"), "down").alias("i"),
                                           F.explode(F.sequence(F.lit(0), F.col("across") - 1)).alias("j"), F.lit(True).alias("moves"))
    return (as_member.unionByName(as_row).select("centre", "i", "j", "moves", "code", "root", "size", "sketch")
            .groupBy("centre", "i", "j").applyInArrow(_near_in_tile, "a long, b long").distinct())


def _near_in_tile(tile: pa.Table) -> pa.Table:
    """Sets of similar sizes have sketches of one width or of two neighbouring widths,
    so each width is compared with itself and with the next, folded."""
    moves = tile.column("moves").to_numpy()
    code, root, size = (tile.column(c).to_numpy() for c in ("code", "root", "size"))
    sketches = tile.column("sketch").to_pylist()
    widths, out = np.array([len(x) for x in sketches]), [np.empty((2, 0), np.int64)]
    for width in np.unique(widths):
        own = np.flatnonzero((widths == width) | (widths == 2 * width))
        sketch = np.stack([_folded(np.frombuffer(sketches[k], np.uint8), width) for k in own])
        wide, member = widths[own] > width, ~moves[own]
        for k in np.flatnonzero(moves[own]):
            at = np.flatnonzero(member & ~wide if wide[k] else member)
            flips = np.bitwise_count(sketch[at] ^ sketch[k]).sum(axis=1, dtype=np.int64)
            mover, at = own[k], own[at]
            near = at[_may_be_similar(flips, size[at], size[mover]) & (root[at] != root[mover])]
            out.append(np.stack((np.minimum(code[near], code[mover]), np.maximum(code[near], code[mover]))))
    found = np.concatenate(out, axis=1)
    return pa.table({"a": found[0], "b": found[1]})


def _labelled(texts: DataFrame, classes: DataFrame, roots: DataFrame) -> DataFrame:
    """Give every text the smallest id of its component."""
    grouped = (classes.join(roots, classes.code == roots.node, "left")
               .select("code", "doc", F.coalesce("root", "code").alias("root")))
    smallest = grouped.groupBy("root").agg(F.min("doc").alias("component"))
    named = grouped.join(smallest, "root").select("code", "component")
    linked = texts.where("size > 0").join(named, "code").select("doc", "size", "component")
    alone = texts.where("size = 0").select("doc", "size", F.col("doc").alias("component"))
    return linked.union(alone).select(F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"),
                                      F.col("component").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(documents(spark, tables))


def drop_near_duplicates(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate component: its first in the
    order of the input's partitions, so ``docs`` should be a table that is read.

    Rows without words all stay, and so do all columns.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"))
    found = near_duplicates(rows.select("row", F.col("doc").getField(text_column).alias("text")), "row")
    repeated = materialise(found.where("doc_id <> component_id").select(F.col("doc_id").alias("row")), "repeated")
    return rows.join(repeated, "row", "left_anti").select(*[F.col("doc").getField(c).alias(c) for c in docs.columns])
