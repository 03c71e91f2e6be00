"""The prefix tree of conversations: which openings are shared, by whom, and what
sharing them would save.

Conversations are ordered by id and cut into shards, runs of neighbouring ids.  A shard
keeps one bitset of its conversations for every (position, turn).  Depth-first from
the root, the bitset of a prefix ANDed with that of a next turn is the child's: its
lowest bit names the child, its population count is the number of members, and members
without a further turn end there.

Shards name a prefix by a digest of its turns, so a prefix that many shards know is
merged by adding counts: a popular opening costs each shard one row.  Sums over
subtrees follow by doubling the distance to the ancestor, over shared prefixes only;
below a prefix with a single member there is just a chain.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfeat.llm.common import materialise
from fleetfeat.session import ship_package

#: A shard ends at so many conversations or turns.
SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 1 << 17
#: Rows in an Arrow batch of results.
BATCH_ROWS = 20_000
ROOT = bytes(16)

_PREFIX = "path binary, parent binary, depth long, conv_id long, members long, chars long, ends array<long>"
_PREFIX_TYPES = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]


@dataclass(frozen=True)
class ConversationTrie:
    """``nodes``: path (a digest), conv_id (the smallest member), depth, parent_conv_id,
    n_convs, n_children, n_leaves and saved_chars, the characters of last turns that
    members below the first repeat, summed over the subtree.  ``ends``: path, shard and
    ids, the ascending conversations of a shard that end at the prefix; shards in
    order hold ascending ids."""

    nodes: DataFrame
    ends: DataFrame


def _below(path: bytes, turn: bytes) -> bytes:
    return hashlib.blake2b(path + turn, digest_size=16).digest()


class _Shard:
    """Bitsets of some conversations by position and turn."""

    def __init__(self):
        self.ids: list[int] = []
        self.turns: list[list[tuple[bytes, int]]] = []
        self.postings: dict[tuple[int, bytes], int] = {}
        self.ended: dict[int, int] = {}
        self.size = 0

    def add(self, conv_id: int, turns: list[tuple[bytes, int]]) -> None:
        bit = 1 << len(self.ids)
        self.ids.append(conv_id)
        self.turns.append(turns)
        for at, (turn, _) in enumerate(turns):
            self.postings[at, turn] = self.postings.get((at, turn), 0) | bit
        self.ended[len(turns)] = self.ended.get(len(turns), 0) | bit
        self.size += len(turns)

    def _members(self, bits: int):
        while bits:
            low = bits & -bits
            yield self.ids[low.bit_length() - 1]
            bits ^= low

    def nodes(self):
        """(path, parent, depth, smallest member, members, length of the last turn, ends)
        of every prefix, parents first."""
        stack = [(ROOT, None, 0, (1 << len(self.ids)) - 1, 0)] if self.ids else []
        while stack:
            path, parent, depth, members, chars = stack.pop()
            ends = members & self.ended.get(depth, 0)
            first = (members & -members).bit_length() - 1
            yield path, parent, depth, self.ids[first], members.bit_count(), chars, list(self._members(ends))
            rest = members ^ ends
            while rest:
                turn, length = self.turns[(rest & -rest).bit_length() - 1][depth]
                child = rest & self.postings[depth, turn]
                stack.append((_below(path, turn), path, depth + 1, child, length))
                rest ^= child


def _long(conv_id: int, turns):
    """The prefixes of one conversation too long for a shard: a chain, never held whole."""
    path, parent, depth, chars = ROOT, None, 0, 0
    for turn, length in turns:
        yield path, parent, depth, conv_id, 1, chars, []
        path, parent, depth, chars = _below(path, turn), path, depth + 1, length
    yield path, parent, depth, conv_id, 1, chars, [conv_id]


def _prefixes(batches):
    """Turns sorted by conversation and position to the prefixes of each shard."""
    def found():
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        shard = _Shard()
        for conv_id, group in groupby(rows, itemgetter(0)):
            turns = ((turn, chars) for _, turn, chars in group if turn is not None)
            begun = list(islice(turns, SHARD_TURNS))
            if len(begun) == SHARD_TURNS:
                yield from _long(conv_id, chain(begun, turns))
                continue
            shard.add(conv_id, begun)
            if len(shard.ids) == SHARD_CONVERSATIONS or shard.size >= SHARD_TURNS:
                yield from shard.nodes()
                shard = _Shard()
        yield from shard.nodes()

    nodes, names = found(), [part.split()[0] for part in _PREFIX.split(", ")]
    while some := list(islice(nodes, BATCH_ROWS)):
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*some), _PREFIX_TYPES)], names)


def _subtree_sums(shared: DataFrame) -> DataFrame:
    """(path, leaves, saved) of shared prefixes (path, parent, leaves, saved), summed
    over their subtrees.  Each pass doubles how far down the sums reach."""
    sums = shared.select("path", F.col("parent").alias("above"), "leaves", "saved")
    while not sums.where("above is not null").isEmpty():
        gained = (sums.where("above is not null").groupBy(F.col("above").alias("path"))
                  .agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")))
        higher = sums.where("above is not null").select(F.col("path").alias("above"), F.col("above").alias("next"))
        sums = materialise(
            sums.join(gained, "path", "left").join(higher, "above", "left")
            .select("path", F.col("next").alias("above"), (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
                    (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")), "trie-sums")
    return sums.drop("above")


def conversation_trie(turns: DataFrame) -> ConversationTrie:
    """The prefix tree of ``turns`` (conv_id, position, role, text).

    A prefix is a sequence of (role, text) from the start; null role or text is empty.
    ``position`` orders the turns of a conversation; turns that repeat it follow by role
    and text.  A row with null position says that a conversation exists, with or
    without turns.  Rows without conv_id are ignored, as are other columns.  Without
    rows there is no node, not even the root.
    """
    ship_package(turns.sparkSession)
    role, text = F.coalesce(turns["role"], F.lit("")), F.coalesce(turns["text"], F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    coded = turns.where(turns["conv_id"].isNotNull()).select(
        turns["conv_id"].cast("long").alias("conv_id"), turns["position"].alias("position"), role.alias("role"), text.alias("text"),
        F.when(turns["position"].isNotNull(), digest).alias("turn"), F.char_length(text).cast("long").alias("chars"))
    order = ["conv_id", "position", "role", "text"]
    ordered = coded.repartitionByRange("conv_id").sortWithinPartitions(*order).select("conv_id", "turn", "chars")
    found = materialise(ordered.mapInArrow(_prefixes, _PREFIX), "trie-prefixes")

    merged = materialise(
        found.groupBy("path").agg(
            F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
            F.sum("members").alias("n_convs"), F.first("chars").alias("chars"), F.sum(F.size("ends")).alias("ended")), "trie-merged")
    is_shared = (F.col("n_convs") > 1) | (F.col("depth") == 0)
    children = merged.where("depth > 0").groupBy(F.col("parent").alias("path")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("chains"))
    shared = materialise(
        merged.where(is_shared).join(children, "path", "left")
        .select("path", "parent", "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                F.coalesce("chains", F.lit(1)).alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")), "trie-shared")
    sums = _subtree_sums(shared).select("path", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_chars"))
    columns = ["path", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    chains = merged.where(~is_shared).withColumns(
        {"n_children": 1 - F.col("ended"), "n_leaves": F.lit(1).cast("long"), "saved_chars": F.lit(0).cast("long")})
    above = shared.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = (shared.join(sums, "path").select(columns).union(chains.select(columns)).join(above, "parent", "left")
             .select("path", "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
                     "n_convs", "n_children", "n_leaves", "saved_chars"))
    ends = found.where("size(ends) > 0").select("path", F.col("conv_id").alias("shard"), F.col("ends").alias("ids"))
    return ConversationTrie(nodes, ends)


def _joined_digest(batches):
    """(path, ids) rows in order to the SHA-256 of each path's comma-joined ids."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))

    def digests():
        for path, group in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            for k, (_, ids) in enumerate(group):
                digest.update(("," * (k > 0) + ",".join(map(str, ids))).encode())
            yield path, digest.hexdigest()

    found = digests()
    while some := list(islice(found, BATCH_ROWS)):
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*some), [pa.binary(), pa.string()])], ["path", "digest"])


def end_digests(ends: DataFrame) -> DataFrame:
    """(path, digest): the SHA-256 of the ascending, comma-joined ids that end at each
    prefix.  The shards' lists follow one another, so no list is ever whole."""
    ordered = ends.repartition("path").sortWithinPartitions("path", "shard").select("path", "ids")
    return ordered.mapInArrow(_joined_digest, "path binary, digest string")
