"""Repeated passages, source divergence and the conversation tree against plain versions.
All texts and chat turns are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from fleetfeat.llm import conversation_trie as trie
from fleetfeat.llm.conversation_trie import conversation_trie, end_digests
from fleetfeat.llm.repeated_phrases import documents_without_repeats, without_repeated_phrases
from fleetfeat.llm.source_divergence import shares, source_divergence
from fleetfeat.llm.transducer import Transducer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _without_repeats(rows):
    first = {}
    for doc, text in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - 12):
            key = tuple(words[k:k + 13])
            if doc is not None:
                first[key] = min(doc, first.get(key, doc))
    for doc, text in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 12):
            if doc is not None and first[tuple(words[k:k + 13])] < doc:
                gone[k:k + 13] = [True] * 13
        yield doc, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


def test_repeated_phrases_match_a_plain_search(spark, odd_docs, no_docs):
    rnd = random.Random(5)
    shared = [" ".join(rnd.choice("abcdefgh") * 2 for _ in range(rnd.choice((12, 13, 14, 40)))) for _ in range(12)]
    rows = []
    for doc in range(60):
        parts = [rnd.choice(shared) if rnd.random() < .5 else " ".join(str(rnd.random()) for _ in range(rnd.randrange(20))) for _ in range(6)]
        rows.append((doc // 2 if doc > 55 else doc, rnd.choice((" ", "\n", "\t ")).join(parts)))
    rows += [(100, "same " * 500), (101, "Same " * 20), (102, "same " * 14), (None, shared[3] * 2)]
    got = without_repeated_phrases(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert _sorted(got) == _sorted(_without_repeats(rows))
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    assert _sorted(without_repeated_phrases(odd_docs).collect()) == _sorted(_without_repeats(rows))
    assert without_repeated_phrases(no_docs).count() == 0


def test_document_digests_of_kept_words(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    want = [(d, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for d, n, gone, kept in _without_repeats(docs)]
    assert _sorted(documents_without_repeats(spark, tables).collect()) == _sorted(want)


def test_transducer_numbers_terms_in_byte_order():
    rnd = random.Random(2)
    words = sorted({"".join(rnd.choice(("a", "b", "é", "語", "z")) for _ in range(rnd.randrange(1, 9))).encode() for _ in range(3000)})
    kept = words[::3]
    found = Transducer.loads(Transducer.build(kept).dumps())
    assert [found.term(k) for k in range(len(kept))] == kept
    data = pa.array([b"".join(words)]).buffers()[2]
    ends = np.cumsum([len(w) for w in words])
    at, ordinal = found.ordinals(np.frombuffer(data, np.uint8)[:ends[-1]], ends - [len(w) for w in words], ends)
    assert dict(zip(at.tolist(), ordinal.tolist())) == {3 * k: k for k in range(len(kept))}
    assert len(found.first) < sum(map(len, kept)) / 4  # endings are shared


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([1, 7, 123_456_789_012_345]), 9_000_000_000_000_001
    assert shares(counts, total).tolist() == [1 + 10**9 * int(c) // total for c in counts]


def _divergence(rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    held, said = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(lower) for t in TERM.findall(text or "")]
        held[lang or ""].update(set(terms))
        said[lang or "", source or ""].update(terms)
    for lang, count in held.items():
        kept = [t for t, n in count.items() if n >= 3]
        whole = sum((c for (name, _), c in said.items() if name == lang), Counter())

        def share(c):
            total = sum(c[t] for t in kept) + len(kept)
            return [1 + 10**9 * (c[t] + 1) // total for t in kept]
        p = {s: share(c) for (name, s), c in said.items() if name == lang}
        q = share(whole)
        for source in p:
            pairs = [(-sum((a - b) ** 2 // b for a, b in zip(p[source], p[o])), o.encode()) for o in p if o != source]
            marks = [(-((a - b) ** 2 // b), t.encode()) for t, a, b in zip(kept, p[source], q) if said[lang, source][t] and a > b]
            for part, found in (("pair", pairs), ("term", sorted(marks)[:200])):
                yield from ((lang, source, part, item.decode(), -value, k) for k, (value, item) in enumerate(sorted(found), 1))


def test_source_divergence_matches_exact_arithmetic(spark, odd_docs, no_docs):
    rnd = random.Random(9)
    some = ["Apfel", "apfel", "straße", "x1y", "I'm", "語", "zebra", "ÄPFEL"] + [f"w{chr(97 + k)}" for k in range(20)]
    rows = [(" ".join(rnd.choice(some) for _ in range(rnd.randrange(30))), rnd.choice(("de", "en", None)), rnd.choice(("a", "b", "é", None)))
            for _ in range(120)] + [(None, "en", "silent"), ("", "fr", "only"), ("one two", "fr", "other")]
    got = source_divergence(spark.createDataFrame(rows, "text string, lang string, source string")).collect()
    assert _sorted(got) == _sorted(_divergence(rows))
    rows = [(r["text"], r["lang"], r["source"]) for r in odd_docs.collect()]
    assert _sorted(source_divergence(odd_docs).collect()) == _sorted(_divergence(rows))
    assert source_divergence(no_docs).count() == 0


def _tree(conversations):
    members = defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    children = Counter(prefix[:-1] for prefix in members if prefix)
    leaves, saved = Counter(), Counter()
    for prefix, some in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += children[prefix] == 0
            saved[prefix[:depth]] += (len(some) - 1) * len(prefix[-1][1]) if prefix else 0
    for prefix, some in members.items():
        ends = ",".join(str(c) for c in some if len(conversations[c]) == len(prefix))
        yield (some[0], len(prefix), members[prefix[:-1]][0] if prefix else None, len(some), children[prefix], leaves[prefix], saved[prefix],
               hashlib.sha256(ends.encode()).hexdigest() if ends else None)


def _found(result):
    return result.nodes.join(end_digests(result.ends), "path", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "digest").collect()


def test_conversation_tree_matches_a_plain_one(spark):
    rnd = random.Random(4)
    conversations = {c: [(rnd.choice(("user", "")), rnd.choice(("hi", "", "hé"))) for _ in range(rnd.randrange(6))] for c in range(-3, 80)}
    conversations[90] = conversations[91] = [("user", "again")] * 40
    rows = [(c, None, None, None, "x") for c in conversations] + [
        (c, at, role or None, text or None, "x") for c, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rnd.shuffle(rows)
    schema = "conv_id long, position int, role string, text string, path string"
    got = _found(conversation_trie(spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], schema)))
    assert _sorted(got) == _sorted(_tree(conversations))
    assert _found(conversation_trie(spark.createDataFrame([], schema))) == []


def test_shards_and_long_conversations_give_the_same_prefixes(monkeypatch):
    turns = [(c, bytes([t % 3]) * 16, 2) for c, n in ((1, 3), (2, 9), (3, 0), (4, 8), (5, 2)) for t in range(n)] + [(6, None, None)]
    columns = [pa.array(c, t) for c, t in zip(zip(*turns), (pa.int64(), pa.binary(), pa.int64()))]
    batches = [pa.record_batch(columns, ["conv_id", "turn", "chars"]).slice(k, 5) for k in range(0, len(turns), 5)]

    def merged():
        members, ends = Counter(), defaultdict(list)
        for batch in trie._prefixes(batches):
            for row in batch.to_pylist():
                members[row["path"], row["parent"], row["depth"], row["chars"]] += row["members"]
                ends[row["path"]] += row["ends"]
        return members, ends
    whole = merged()
    monkeypatch.setattr(trie, "SHARD_TURNS", 7)
    monkeypatch.setattr(trie, "SHARD_CONVERSATIONS", 2)
    assert merged() == whole
