"""Removes passages that an earlier document already has.

A passage counts from 13 words in a row.  Every such window picks, among the runs of
five words in it, the one with the smallest hash; equal windows pick the same, so
windows whose run occurs in one document only are out of the race.  The others are cut
out as text and meet by that run, where windows that begin in several documents are
confirmed word by word, with the first document that has them.

Documents are dealt into small groups.  For each group the confirmed phrases that its
documents may hold are compiled into an Aho-Corasick automaton, and the whole texts of
the group are streamed through it, which finds every occurrence.  Phrases go to the
documents, so each text is read by one automaton however large the corpus is.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeat.llm.common import documents, materialise
from fleetfeat.llm.words import EXACT, Words, chunks, shingles
from fleetfeat.session import ship_package

WINDOW = 13
RUN = 5
#: Windows in one piece of text that is sent to be confirmed.
PIECE_WINDOWS = 32
#: Text in one group of documents, in bytes.
GROUP_BYTES = 2 << 20
#: Repeated runs (8 bytes each) that are broadcast; more are joined to their documents.
KNOWN_RUNS = 1 << 22


def _picks(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of the texts: its text, its first word and the run it picks."""
    least, first = shingles(words, RUN)
    count = np.maximum(np.diff(words.first) - WINDOW + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    inside = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    for step in (1, 2, 4, 1):  # the minimum of 2, 4, 8 and then 9 runs
        least = np.minimum(least[:-step], least[step:])
    return text, words.first[text] + inside, least[first[text] + inside]


def _runs(batches):
    """(doc, text) to (run, doc) for the picked runs, without repeats in a row."""
    for batch in batches:
        for at, words in chunks(batch.column(1), values=EXACT):
            text, _, run = _picks(words)
            new = np.ones(len(run), bool)
            new[1:] = (run[1:] != run[:-1]) | (text[1:] != text[:-1])
            yield pa.record_batch([pa.array(run[new].view(np.int64)), batch.column(0).take(pa.array(at + text[new]))], ["run", "doc"])


def _pieces(known):
    """(doc, part, text) to (run, part, doc, piece): the text around repeated runs.  They
    are broadcast, or come as a sorted list with each text."""
    def run(batches):
        shared = None if known is None else known.value
        for batch in batches:
            for at, words in chunks(batch.column(2), values=EXACT):
                text, word, pick = _picks(words)
                signed = pick.view(np.int64)
                if shared is None:
                    repeated = np.zeros(len(pick), bool)
                    bounds = np.searchsorted(text, np.arange(len(words.first)))
                    for k in np.flatnonzero(np.diff(bounds)):
                        mine = slice(bounds[k], bounds[k + 1])
                        repeated[mine] = np.isin(signed[mine], batch.column(3)[at + int(k)].as_py() or [])
                else:
                    repeated = shared[np.minimum(np.searchsorted(shared, signed), len(shared) - 1)] == signed
                at_window = np.flatnonzero(repeated)
                if not len(at_window):
                    continue
                new = np.ones(len(at_window), bool)
                new[1:] = (np.diff(at_window) > 1) | (np.diff(signed[at_window]) != 0) | (np.diff(text[at_window]) > 0)
                begin = np.flatnonzero(new)
                inside = np.arange(len(at_window)) - np.repeat(begin, np.diff(np.append(begin, len(at_window))))
                begin = np.flatnonzero(inside % PIECE_WINDOWS == 0)
                last = at_window[np.append(begin[1:], len(at_window)) - 1]
                begin = at_window[begin]
                data = words.data.tobytes()
                cut = [b" ".join(data[a:b].split()) for a, b in zip(words.start[word[begin]].tolist(), words.end[word[last] + WINDOW - 1].tolist())]
                row = pa.array(at + text[begin])
                yield pa.record_batch([pa.array(signed[begin]), batch.column(1).take(row), batch.column(0).take(row), pa.array(cut, pa.binary())],
                                      ["run", "part", "doc", "piece"])
    return run


def _phrases(batches):
    """Pieces (run, part, doc, piece), those of one run together by rising document, to the
    phrases that a document repeats: (part, phrase, firsts).

    ``firsts`` has, for each window of the phrase, the first document that has it.
    """
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    part_of, phrase, firsts = [], [], []

    def out():
        return pa.record_batch([pa.array(part_of, pa.int64()), pa.array(phrase, pa.binary()), pa.array(firsts, pa.list_(pa.int64()))],
                               ["part", "phrase", "firsts"])

    for _, group in groupby(rows, itemgetter(0)):
        first_with: dict[bytes, int] = {}
        for _, part, doc, piece in group:
            words = piece.split(b" ")
            starts = [0]
            for word in words:
                starts.append(starts[-1] + len(word) + 1)
            first = [first_with.setdefault(piece[starts[k]:starts[k + WINDOW] - 1], doc) for k in range(len(words) - WINDOW + 1)]
            k = 0
            for repeated, some in groupby(first, doc.__gt__):
                some = list(some)
                if repeated:
                    part_of.append(part)
                    phrase.append(piece[starts[k]:starts[k + len(some) + WINDOW - 1] - 1])
                    firsts.append(some)
                k += len(some)
        if len(phrase) >= 10_000:
            yield out()
            part_of, phrase, firsts = [], [], []
    yield out()


class PhraseAutomaton:
    """Finds phrases in texts, word by word.  Words are numbered, and a number is written
    as ``width`` characters, which keeps the automaton's alphabet and depth small."""

    def __init__(self, phrases: pa.Array, firsts: list[list[int]]):
        codes = [(words.hashes(), words.first) for _, words in chunks(phrases, values=EXACT)]
        self.known = np.unique(np.concatenate([code for code, _ in codes]))
        self.width = 2 if len(self.known) < 1 << 16 else 4
        self.automaton = ahocorasick.Automaton()
        at = 0
        for code, first in codes:
            for text in self._written(code, first):
                self.automaton.add_word(text, (len(text) // self.width, firsts[at]))
                at += 1
        self.automaton.make_automaton()

    def _written(self, code: np.ndarray, first: np.ndarray):
        at = np.searchsorted(self.known, code)
        number = np.where(self.known[np.minimum(at, len(self.known) - 1)] == code, at + 1, 0)
        written = number.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 4 - self.width:].tobytes().decode("latin-1")
        return (written[a * self.width:b * self.width] for a, b in zip(first[:-1].tolist(), first[1:].tolist()))

    def covered(self, words: Words, docs: list[int | None]):
        """For each text, which of its words lie in a window that a smaller document has."""
        for doc, text in zip(docs, self._written(words.hashes(), words.first)):
            inside = np.zeros(len(text) // self.width + 1, np.int32)
            for end, (length, firsts) in self.automaton.iter(text) if doc is not None else ():
                if (end + 1) % self.width == 0:
                    begin = (end + 1) // self.width - length
                    for k, first in enumerate(firsts, begin):
                        if first < doc:
                            inside[k] += 1
                            inside[k + WINDOW] -= 1
            yield np.cumsum(inside[:-1]) > 0


def _remove(key, docs: pa.Table, phrases: pa.Table) -> pa.Table:
    """The documents of one group without the phrases they repeat."""
    docs = docs.combine_chunks()
    ids, texts = docs.column("doc").to_pylist(), docs.column("text").combine_chunks()
    texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    automaton = None
    if phrases.num_rows:
        found = phrases.column("phrase").combine_chunks()
        found = found.chunk(0) if isinstance(found, pa.ChunkedArray) else found
        automaton = PhraseAutomaton(found.cast(pa.string()), phrases.column("firsts").to_pylist())
    count, removed, kept = [], [], []
    for at, words in chunks(texts, values=EXACT):
        data, n = words.data.tobytes(), len(words.offsets) - 1
        masks = automaton.covered(words, ids[at:at + n]) if automaton else (None for _ in range(n))
        for begin, end, mask in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), masks):
            found = data[begin:end].split()
            count.append(len(found))
            removed.append(0 if mask is None else int(mask.sum()))
            kept.append(b" ".join([word for word, gone in zip(found, mask.tolist()) if not gone] if removed[-1] else found))
    return pa.table([docs.column("doc"), pa.array(count, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc", "n_words", "n_removed", "text"])


def without_repeated_phrases(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, n_removed, text) for every row of ``docs``; ``text`` has the kept words,
    joined by one space.

    A word goes if it lies in 13 words in a row that also occur in a document with a
    smaller id; what counts is the input, not what is left of it.  Words are separated
    by white space and compared as they are.  Null is the empty text.  Rows with equal
    ids do not affect each other, rows without id stay whole and affect none.  Other
    columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.coalesce(docs[f"`{text_column}`"].cast("string"), F.lit(""))
    docs = docs.select(docs[f"`{id_column}`"].cast("long").alias("doc"), text.alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    docs = docs.select("doc", F.pmod(F.xxhash64("doc"), F.lit(size // GROUP_BYTES + 1)).alias("part"), "text")
    named = docs.where("doc is not null")

    runs = named.select("doc", "text").mapInArrow(_runs, "run long, doc long")
    repeated = materialise(runs.groupBy("run").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("least < most").select("run"),
                           "repeated-runs")
    if repeated.limit(KNOWN_RUNS + 1).count() <= KNOWN_RUNS:
        known = np.sort(repeated.toArrow().column("run").to_numpy())
        pieces = named.mapInArrow(_pieces(spark.sparkContext.broadcast(known)), "run long, part long, doc long, piece binary") if len(known) else None
    else:
        of_doc = runs.join(repeated, "run").groupBy("doc").agg(F.collect_set("run").alias("runs"))
        pieces = named.join(of_doc, "doc").select("doc", "part", "text", "runs").mapInArrow(_pieces(None), "run long, part long, doc long, piece binary")
    phrases = spark.createDataFrame([], "part long, phrase binary, firsts array<long>")
    if pieces is not None:
        met = pieces.repartition("run").sortWithinPartitions("run", "doc").select("run", "part", "doc", "piece")
        phrases = materialise(met.mapInArrow(_phrases, phrases.schema), "phrases")
    kept = docs.groupBy("part").cogroup(phrases.groupBy("part")).applyInArrow(_remove, "doc long, n_words long, n_removed long, text string")
    return kept.withColumnRenamed("doc", id_column)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What the whole ``documents`` table keeps without repeated passages."""
    kept = without_repeated_phrases(documents(spark, tables))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
