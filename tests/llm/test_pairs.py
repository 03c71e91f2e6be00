"""Exact duplicates, near duplicates and repeated lines against brute force."""

import random
import re
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from fleetfeat.llm.exact_dedup import exact_duplicates
from fleetfeat.llm.jaccard_join import _coded, _groups, _scatter, drop_near_duplicates, near_duplicates
from tests.llm.conftest import WORDS, prose


def shingle_set(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_components(rows):
    sets = [(i, shingle_set(t)) for i, t in rows]
    root = list(range(len(sets)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a][1] & sets[b][1])
            if sets[a][1] and 100 * both >= 75 * len(sets[a][1] | sets[b][1]):
                root[find(a)] = find(b)
    ids = defaultdict(list)
    for k, (i, _) in enumerate(sets):
        ids[find(k)].append(i)
    return sorted((i, len(s), min(ids[find(k)])) for k, (i, s) in enumerate(sets))


def test_near_duplicates_equal_brute_force(spark):
    rnd, rows = random.Random(5), []
    for group in range(25):
        words = prose(group, rnd.choice([3, 5, 8, 30, 90, 250])).split()
        for _ in range(12):
            copy = [rnd.choice(WORDS) if rnd.random() < rnd.choice([0, 0.01, 0.03, 0.05]) else w for w in words]
            rows.append((len(rows), " ".join(copy[:rnd.randint(len(copy) * 8 // 10, len(copy))])))
    rows += [(900, "Kabar  LODEN"), (901, "kabar\tloden"), (902, None), (903, " ")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == brute_components(rows)


def test_compared_texts_are_not_found_again_in_every_task():
    texts = pa.record_batch([pa.array([prose(1, n) for n in (300, 299, 298)])], ["text"])
    packed = list(_scatter(SimpleNamespace(value=np.empty(0, np.uint64)), 8)([texts]))[0]
    codes = np.sort(next(_coded([texts])).column(0).to_numpy())

    def found(known):
        """Rows of eight tasks when the first sets have been compared with each other."""
        run = _groups(SimpleNamespace(value=(codes[:known], np.full(known, codes[0]))))
        return sum(batch.num_rows for k in range(packed.num_rows) for batch in run([packed.slice(k, 1)]))

    assert found(0) >= 16  # two pairs or more in each task
    assert found(2) >= 16  # the third set may be similar to either
    assert found(3) == 0


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    got = {(r.doc_id, r.component_id) for r in near_duplicates(odd_docs).collect()}
    assert {(1, 1), (2, 1), (7, 1), (3, 3), (4, 4), (6, 6), (None, None)} <= got
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == 7
    assert near_duplicates(no_docs).isEmpty() and drop_near_duplicates(no_docs).isEmpty()


def test_exact_duplicates(spark, odd_docs, no_docs):
    got = exact_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got if r.group_size == 3) == [
        (1, 2, 3, False), (2, 2, 3, False), (2, 2, 3, True)]
    assert {(r.doc_id, r.keep_id) for r in got if r.doc_id in (3, 4)} == {(3, 4), (4, 4)}
    long = prose(9, 3000)
    rows = [(1, long + "a"), (2, long + "b"), (3, long + "a"), (4, long), (5, long[:64]), (6, long[:64])]
    kept = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).where("kept")
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 6]
    assert exact_duplicates(no_docs).isEmpty()


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
        row = new
    return row[-1]
