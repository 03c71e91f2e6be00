"""How the sources of a language differ in their words.

A first reading counts in how many documents of its language each term occurs.  Terms
of enough documents are kept; sorted, they are compiled into minimal acyclic transducers
that number them in byte order.  A second reading streams the texts through the
transducers of their language and counts ordinals by source.  From smoothed shares of
these counts follow the divergence of every pair of sources, and the terms that mark a
source against its whole language; equal values are ordered by ordinal.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetfeat.llm.common import documents, materialise
from fleetfeat.llm.transducer import Transducer
from fleetfeat.llm.words import NOT_LETTER_OR_DIGIT, chunks, mix
from fleetfeat.session import ship_package

#: A term is kept if so many documents of its language hold it.
LEAST_DOCUMENTS = 3
#: Terms that mark a source, at most.
TOP_TERMS = 200
#: Shares are whole numbers of this unit.
UNIT = 1_000_000_000
#: Terms in one transducer.
SHARD_TERMS = 1 << 20
#: Terms of the transducers that tasks hold at a time (some 30 bytes each); texts are
#: read once more for every further so many terms of their language.
LOADED_TERMS = 1 << 22
#: Counts a task gathers before it hands them on.
HELD_COUNTS = 1 << 21

_NOT_TERM = NOT_LETTER_OR_DIGIT + b"0123456789"
_LOWER = np.array([b + 32 if 65 <= b < 91 else b for b in range(256)], np.uint8)


def _coded(column: pa.Array) -> tuple[np.ndarray, list[str]]:
    """A string column as numbers and what they stand for."""
    coded = column.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary.to_pylist()


def _slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte ranges of ``data``, which ascend and do not overlap, as strings."""
    bounds = np.column_stack((start, end)).ravel().astype(np.int64)
    if not len(bounds):
        return pa.array([], pa.string())
    both = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return both.take(pa.array(np.arange(0, len(bounds), 2))).cast(pa.large_string()).cast(pa.string())


def _words(texts: pa.Array, lang: np.ndarray):
    """Of runs of texts: lower-cased bytes, their words' ranges, the text of each word,
    and for each distinct (language, word) its first place and every word's number."""
    for at, words in chunks(texts, separators=_NOT_TERM):
        text = np.repeat(np.arange(at, at + len(words.first) - 1), np.diff(words.first))
        code = words.hashes() ^ mix(lang[text].astype(np.uint64) + np.uint64(1))
        yield _LOWER[words.data], words, text, code


def _document_counts(batches):
    """(text, lang) to (lang, term, documents), each run of texts by itself."""
    for batch in batches:
        lang, names = _coded(batch.column(1))
        for data, words, text, code in _words(batch.column(0), lang):
            _, once = np.unique(code + mix(text.astype(np.uint64)), return_index=True)
            _, first, count = np.unique(code[once], return_index=True, return_counts=True)
            place = once[first]
            order = np.argsort(place)
            place, count = place[order], count[order]
            yield pa.record_batch([pa.array(names).take(pa.array(lang[text[place]])), _slices(data, words.start[place], words.end[place]),
                                   pa.array(count, pa.int64())], ["lang", "term", "documents"])


def vocabulary(docs: DataFrame) -> DataFrame:
    """(lang, term) of the terms that enough documents of the language hold."""
    counted = docs.select("text", "lang").mapInArrow(_document_counts, "lang string, term string, documents long")
    return counted.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= LEAST_DOCUMENTS).select("lang", "term")


def _compile(batches):
    """Sorted (lang, term) rows to transducers of one language each."""
    lang, terms = None, []

    def compiled():
        return pa.record_batch([pa.array([lang]), pa.array([terms[0]], pa.binary()), pa.array([len(terms)], pa.int64()),
                                pa.array([Transducer.build(terms).dumps()], pa.binary())], ["lang", "first", "terms", "transducer"])

    for batch in batches:
        for name, term in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            if terms and (name != lang or len(terms) == SHARD_TERMS):
                yield compiled()
                terms = []
            lang = name
            terms.append(term)
    if terms:
        yield compiled()


@dataclass(frozen=True)
class Shard:
    """Where a transducer's terms lie in its language."""

    lang: str
    first: bytes
    terms: int
    before: int


def _shards(transducers: DataFrame) -> list[Shard]:
    """The transducers in order, each with the number of terms before it."""
    out: list[Shard] = []
    for row in transducers.select("lang", "first", "terms").orderBy("lang", "first").collect():
        same = bool(out) and out[-1].lang == row["lang"]
        out.append(Shard(row["lang"], bytes(row["first"]), row["terms"], out[-1].before + out[-1].terms if same else 0))
    return out


def _loaded(transducers: DataFrame, shards: list[Shard]):
    """Runs of transducers that fit into a task, as a broadcast {lang: [(before, transducer)]}."""
    spark, at = transducers.sparkSession, 0
    while at < len(shards):
        to, terms = at, 0
        while to < len(shards) and (to == at or terms + shards[to].terms <= LOADED_TERMS):
            terms, to = terms + shards[to].terms, to + 1
        ends = F.struct(F.lit(shards[to - 1].lang), F.lit(shards[to - 1].first))
        begins = F.struct(F.lit(shards[at].lang), F.lit(shards[at].first))
        held: dict[str, list] = {}
        before = {(s.lang, s.first): s.before for s in shards[at:to]}
        for row in transducers.where((F.struct("lang", "first") >= begins) & (F.struct("lang", "first") <= ends)).collect():
            held.setdefault(row["lang"], []).append((before[row["lang"], bytes(row["first"])], bytes(row["transducer"])))
        yield list(held), spark.sparkContext.broadcast(held)
        at = to


def _opened(held: dict) -> dict:
    return {lang: [(before, Transducer.loads(blob)) for before, blob in some] for lang, some in held.items()}


def _recount(held):
    """(text, lang, source) to (lang, source, ordinal, count)."""
    def run(batches):
        transducers, groups, keys, counts = _opened(held.value), {}, [], []

        def gathered():
            key, at = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.bincount(at, np.concatenate(counts), len(key)).astype(np.int64)
            names = list(groups)
            group = pa.array(key >> 32)
            return pa.record_batch([pa.array([n[0] for n in names]).take(group), pa.array([n[1] for n in names]).take(group),
                                    pa.array(key & 0xFFFFFFFF, pa.int64()), pa.array(total)], ["lang", "source", "ordinal", "count"])

        for batch in batches:
            (lang, names), (source, sources) = _coded(batch.column(1)), _coded(batch.column(2))
            pair = lang * len(sources) + source
            for found in np.unique(pair):
                groups.setdefault((names[found // len(sources)], sources[found % len(sources)]), len(groups))
            group = np.array([groups.get((a, b), 0) for a in names for b in sources], np.int64)
            for data, words, text, code in _words(batch.column(0), lang):
                _, place, at = np.unique(code, return_index=True, return_inverse=True)
                ordinal, spoken = np.full(len(place), -1), lang[text[place]]
                for k in np.unique(spoken):
                    mine = np.flatnonzero(spoken == k)
                    for before, transducer in transducers.get(names[k], ()):
                        hit, number = transducer.ordinals(data, words.start[place[mine]], words.end[place[mine]])
                        ordinal[mine[hit]] = before + number
                number = ordinal[at]
                kept = number >= 0
                key, count = np.unique((group[pair[text[kept]]] << 32) | number[kept], return_counts=True)
                keys.append(key)
                counts.append(count)
            if sum(map(len, keys)) >= HELD_COUNTS:
                yield gathered()
                keys, counts = [], []
        if keys:
            yield gathered()
    return run


def shares(counts: np.ndarray, total) -> np.ndarray:
    """1 + the whole part of UNIT * counts / total, exact up to 9e15 counts."""
    out, rest = counts // total, counts % total
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // total, rest % total
    return out + 1


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The whole part of (p - q)^2 / q."""
    return ((p - q) ** 2).view(np.uint64) // q.view(np.uint64)


def _compare(sizes: dict[str, tuple[int, int, dict[str, tuple[int, int]]]]):
    """Terms with their counts by source to parts of the result.

    ``sizes``: for each language the number of terms and of words, and for each source
    its number and its words.  Rows with an ordinal are terms that mark a source; the
    others hold sums of pairs of sources over the terms of a task.
    """
    def run(batches):
        sums: dict[str, np.ndarray] = {}
        schema = ["lang", "source", "other", "ordinal", "value"]
        for batch in batches:
            lang, names = _coded(batch.column(0))
            entry = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column(2)).to_numpy(zero_copy_only=False))
            flat = batch.column(2).flatten()
            source, sources = _coded(flat.field(0))
            count, ordinal = flat.field(1).to_numpy(), batch.column(1).to_numpy()
            for k, name in enumerate(names):
                terms, words, known = sizes[name]
                rows = np.flatnonzero(lang == k)
                place = np.full(batch.num_rows, -1)
                place[rows] = np.arange(len(rows))
                mine = lang[entry] == k
                column = np.array([known[s][0] if s in known else -1 for s in sources])[source[mine]]
                counts = np.zeros((len(rows), len(known)), np.int64)
                counts[place[entry[mine]], column] = count[mine]
                total = np.array([n for _, n in sorted(known.values())]) + terms
                p, q = shares(counts + 1, total[None, :]), shares(counts.sum(axis=1) + 1, words + terms)[:, None]
                at, of = np.nonzero((counts > 0) & (p > q))
                labels = pa.array(sorted(known, key=lambda s: known[s][0]))
                if len(at):
                    value = excess(p[at, of], q[at, 0]).astype(np.int64)
                    yield pa.record_batch([pa.array([name] * len(at)), labels.take(pa.array(of)), pa.nulls(len(at), pa.string()),
                                           pa.array(ordinal[rows[at]]), pa.array(value)], schema)
                total_of = sums.setdefault(name, np.zeros((len(known), len(known)), np.int64))
                for other in range(len(known)):
                    total_of[:, other] += excess(p, np.ascontiguousarray(p[:, other:other + 1])).sum(axis=0).astype(np.int64)
        for name, total_of in sums.items():
            labels, n = sorted(sizes[name][2], key=lambda s: sizes[name][2][s][0]), len(total_of)
            yield pa.record_batch([pa.array([name] * n * n), pa.array(np.repeat(np.array(labels, object), n), pa.string()),
                                   pa.array(labels * n, pa.string()), pa.nulls(n * n, pa.int64()), pa.array(total_of.ravel())], schema)
    return run


def _terms(held):
    """Adds the term to (lang, ordinal) rows whose transducer is loaded."""
    def run(batches):
        transducers = _opened(held.value)
        for batch in batches:
            at, terms = [], []
            for k, (lang, ordinal) in enumerate(zip(batch.column("lang").to_pylist(), batch.column("ordinal").to_pylist())):
                for before, transducer in transducers.get(lang, ()):
                    if before <= ordinal < before + transducer.size:
                        at.append(k)
                        terms.append(transducer.term(ordinal - before).decode())
            yield batch.take(pa.array(at, pa.int64())).append_column("item", pa.array(terms, pa.string()))
    return run


def source_divergence(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` compares the source with each other source of the language, part
    ``term`` lists the terms more frequent in it than in the language.  The share p of a
    term in a source or language is 1 + UNIT * (count + 1) / (words + terms), rounded
    down, over kept terms only; the value is (p - q)^2 / q, rounded down, summed over all
    terms for a pair.  Ranks go by falling value, then by item.

    A term is a run of letters, where any character beyond ASCII counts as a letter;
    A-Z is lower-cased.  Null text, lang and source are empty.  Sources without terms are
    compared like others, and a language without kept terms has pairs of value 0.  Other
    columns are ignored; an empty table gives an empty result.  The number of sources of
    a language must allow a table of all its pairs.
    """
    ship_package(docs.sparkSession)
    text, lang, source = (F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source"))
    docs = docs.select(text, lang, source)
    terms = materialise(vocabulary(docs), "terms")
    transducers = materialise(terms.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
                              .mapInArrow(_compile, "lang string, first binary, terms long, transducer binary"), "transducers")
    shards = _shards(transducers)
    counted = None
    for langs, held in _loaded(transducers, shards):
        some = docs.where(F.col("lang").isin(langs)).mapInArrow(_recount(held), "lang string, source string, ordinal long, count long")
        counted = some if counted is None else counted.union(some)

    groups = docs.select("lang", "source").distinct()
    pairs = groups.join(groups.select("lang", F.col("source").alias("other")), "lang").where("source <> other")
    marks = docs.sparkSession.createDataFrame([], "lang string, source string, ordinal long, value long, rank int, item string")
    values = docs.sparkSession.createDataFrame([], "lang string, source string, other string, ordinal long, value long")
    if counted is not None:
        by_term = materialise(
            counted.groupBy("lang", "ordinal", "source").agg(F.sum("count").alias("count"))
            .groupBy("lang", "ordinal").agg(F.collect_list(F.struct("source", "count")).alias("counts")), "term-counts")
        sizes = _sizes(groups, by_term, shards)
        values = materialise(by_term.mapInArrow(_compare(sizes), values.schema), "term-values")
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
        top = materialise(values.where("ordinal is not null").select("lang", "source", "ordinal", "value", F.row_number().over(order).alias("rank"))
                          .where(F.col("rank") <= TOP_TERMS), "marking-terms")
        for _, held in _loaded(transducers, shards):
            marks = marks.union(top.mapInArrow(_terms(held), marks.schema))
    sums = values.where("ordinal is null").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    compared = (pairs.join(sums, ["lang", "source", "other"], "left")
                .select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))
                .withColumn("rank", F.row_number().over(order)))
    return compared.union(marks.select("lang", "source", F.lit("term"), "item", "value", "rank"))


def _sizes(groups: DataFrame, by_term: DataFrame, shards: list[Shard]) -> dict:
    """For each language its terms, its words, and each source's number and words."""
    words = {(r["lang"], r["source"]): r["words"] for r in by_term.select("lang", F.inline("counts"))
             .groupBy("lang", "source").agg(F.sum("count").alias("words")).collect()}
    terms: dict[str, int] = {}
    for shard in shards:
        terms[shard.lang] = shard.before + shard.terms
    sizes: dict[str, tuple] = {}
    for lang, source in sorted((r["lang"], r["source"]) for r in groups.collect()):
        if lang in terms:
            known = sizes.setdefault(lang, (terms[lang], sum(n for (name, _), n in words.items() if name == lang), {}))[2]
            known[source] = (len(known), words.get((lang, source), 0))
    return sizes


def document_source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """Divergence of the sources in the whole ``documents`` table."""
    return source_divergence(documents(spark, tables))
