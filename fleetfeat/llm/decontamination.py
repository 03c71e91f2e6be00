"""Benchmark decontamination on templates.

Benchmark items and documents are turned into templates: numbers, names and units
become typed placeholders, all other words stay.  A document's windows of template
words are looked up among the items' windows, so a question is found even if its
numbers and names were changed.  A match only counts if its slots are consistent:
where the item repeats a name or number, the document must repeat what stands in
its place.

Words are also compared as they are, without case.  A whole item of any length, or a
long run of one, counts wherever it stands verbatim.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeat.llm.common import documents, text_of
from fleetfeat.llm.words import CHUNK_BYTES, mix, split_words
from fleetfeat.session import ship_package

WINDOW = 8
#: Words of a window that must not be placeholders.
LEAST_PLAIN = 4
#: Share of an item's windows that a document must hold.
LEAST_COVER = 0.5
#: Words of an item that count as a leak if they stand verbatim; all words of a shorter one.
VERBATIM = 20
#: Benchmark text that is indexed and sent to the executors at a time.
INDEX_BYTES = 16 << 20

UNITS = """mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces
pound pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days
week weeks month months year years cent cents dollar dollars euro euros percent degree degrees mph kph""".split()

NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))
MATCH = "array<struct<item: bigint, cover: double, changed: boolean>>"

_DIGIT, _LETTER = np.zeros(256, bool), np.zeros(256, bool)
_DIGIT[48:58] = True
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?:;\n\r\"")] = True


def templates(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Split a text column into runs; yield the index of a run's first text, the
    template and the plain hash of every word, and where each text's words begin.

    Words are runs of letters or of digits, with . and , inside numbers.  Case is
    folded for A-Z and the accented Latin letters.  A name is a word with a capital
    first letter only, not at the start of a sentence; a unit is a unit word after
    a number.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        yield at, *_template(whole[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def _template(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    accented = np.zeros(len(data), bool)  # second byte of a capital from À to Þ
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    upper = (data >= 65) & (data <= 90)
    upper[:-1] |= accented[1:]
    digit = _DIGIT[data]
    point = np.zeros(len(data), bool)
    point[1:-1] = ((data[1:-1] == 46) | (data[1:-1] == 44)) & digit[:-2] & digit[2:]
    number = digit | point
    within, breaks = number | _LETTER[data], np.zeros(len(data), bool)
    breaks[1:] = within[1:] & within[:-1] & (number[1:] != number[:-1])
    words = split_words(np.where(accented, data + 32, data).astype(np.uint8), bounds, within, breaks)
    plain = words.hashes()
    ended = np.concatenate(([0], np.cumsum(_ENDS[data])))
    opens = np.ones(len(plain), bool)  # the first word of a sentence
    opens[1:] = ended[words.start[1:]] > ended[words.end[:-1]]
    first = words.first[:-1][np.diff(words.first) > 0]
    opens[first] = True
    second = np.minimum(words.start + 1 + (data[words.start] == 0xC3) if len(data) else words.start, max(len(data) - 1, 0))
    name = upper[words.start] & ~upper[second] & (words.end - words.start > 1) & ~opens
    is_number = number[words.start]
    unit = np.isin(plain, _units())
    unit[1:] &= is_number[:-1]
    unit[first] = False
    template = plain.copy()
    template[name], template[is_number], template[unit] = NAME, NUMBER, UNIT
    return template, plain, words.first


_UNIT_HASHES: list[np.ndarray] = []


def _units() -> np.ndarray:
    if not _UNIT_HASHES:
        data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
        _UNIT_HASHES.append(np.sort(split_words(data, np.array([0, len(data)]), data != 32).hashes()))
    return _UNIT_HASHES[0]


def _windows(template: np.ndarray, first: np.ndarray, size: int, least: int = LEAST_PLAIN) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows of ``size`` words inside one text that have
    enough plain words."""
    if len(template) < size:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    n = len(template) - size + 1
    code, plain = np.full(n, size, np.uint64), np.zeros(n, np.int64)
    for k in range(size):
        code = code * np.uint64(0x9E3779B97F4A7C15) + template[k:k + n]
        plain += template[k:k + n] > UNIT
    good = plain >= min(least, size)
    for k in range(1, size):  # no window crosses into the next text
        cut = first[1:-1] - k
        good[cut[(cut >= 0) & (cut < n)]] = False
    start = np.flatnonzero(good)
    return start, mix(code[start])


class Index:
    """The template windows of a block of benchmark items."""

    def __init__(self, items: list[int], texts: list[str]):
        parts = list(templates(pa.array(texts, pa.string())))
        shift = np.cumsum([0] + [len(t) for _, t, _, _ in parts])
        self.items = np.array(items, np.int64)
        self.plain = np.concatenate([p for _, _, p, _ in parts])
        template = np.concatenate([t for _, t, _, _ in parts])
        first = np.concatenate([[0]] + [f[1:] + s for (_, _, _, f), s in zip(parts, shift)])
        length = np.diff(first)
        #: An item of fewer words than a window is one window of its own length.
        self.sizes = sorted({WINDOW, *(int(n) for n in length[(length > 0) & (length < WINDOW)])})
        plain_code, code, item, start, size = [], [], [], [], []
        for n in self.sizes:
            at, found = _windows(template, first, n)
            every, verbatim = _windows(self.plain, first, n, 0)
            owner = np.searchsorted(first, at, "right") - 1
            own = length[owner] == n if n < WINDOW else np.ones(len(at), bool)
            code.append(found[own])
            plain_code.append(verbatim[np.searchsorted(every, at[own])])
            item.append(owner[own])
            start.append(at[own])
            size.append(np.full(int(own.sum()), n))
        self.count = np.bincount(np.concatenate(item), minlength=len(items))
        #: Entries from here on are verbatim runs.
        self.runs = sum(map(len, item))
        self.run_sizes = sorted({int(n) for n in np.minimum(length, VERBATIM) if n})
        run_code = []
        for n in self.run_sizes:
            at, found = _windows(self.plain, first, n, 0)
            owner = np.searchsorted(first, at, "right") - 1
            own = np.minimum(length[owner], VERBATIM) == n
            run_code.append(found[own])
            item.append(owner[own])
            start.append(at[own])
            size.append(np.full(int(own.sum()), n))
        self.item, self.start, self.size = (np.concatenate(x) for x in (item, start, size))
        self.by_template = self._sorted(code, 0)
        self.by_words = self._sorted(plain_code, 0)
        self.by_run = self._sorted(run_code, self.runs)
        self.template, self.length = template, length

    @staticmethod
    def _sorted(codes: list[np.ndarray], first: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes in order, and the entry of each."""
        code = np.concatenate([np.empty(0, np.uint64), *codes])
        order = np.argsort(code, kind="stable")
        return code[order], order + first

    def matches(self, column: pa.Array) -> list[list[dict]]:
        out: list[list[dict]] = [[] for _ in range(len(column))]
        for at, template, plain, first in templates(column):
            hits = []
            for words, sizes, least, (codes, entries) in ((template, self.sizes, LEAST_PLAIN, self.by_template),
                                                          (plain, self.sizes, 0, self.by_words),
                                                          (plain, self.run_sizes, 0, self.by_run)):
                for n in sizes if len(codes) else []:
                    start, code = _windows(words, first, n, least)
                    low = np.searchsorted(codes, code)
                    for k in np.flatnonzero(codes[np.minimum(low, len(codes) - 1)] == code):
                        entry = entries[low[k]:np.searchsorted(codes, code[k], "right")]
                        entry = entry[self.size[entry] == n]
                        hits.append(np.stack((np.full(len(entry), start[k]), entry), axis=1))
            if hits:
                self._judge(np.unique(np.concatenate(hits), axis=0), plain, first, at, out)
        return out

    def _judge(self, hits, plain, first, at, out) -> None:
        text, item = np.searchsorted(first, hits[:, 0], "right") - 1, self.item[hits[:, 1]]
        order = np.lexsort((item, text))
        hits, text, item = hits[order], text[order], item[order]
        begin = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (item[1:] != item[:-1]))))
        for low, high in zip(begin, [*begin[1:], len(hits)]):
            own = hits[low:high]
            run, own = own[own[:, 1] >= self.runs], own[own[:, 1] < self.runs]
            cover = len(np.unique(own[:, 1])) / max(self.count[item[low]], 1)
            changed = self._slots(own, plain) if cover >= LEAST_COVER else None
            if len(run):
                held = np.unique(np.concatenate([np.arange(self.start[e], self.start[e] + self.size[e]) for e in np.unique(run[:, 1])]))
                cover, changed = max(cover, len(held) / self.length[item[low]]), bool(changed)
            if changed is not None:
                out[at + text[low]].append({"item": int(self.items[item[low]]), "cover": float(cover), "changed": changed})

    def _slots(self, hits: np.ndarray, plain: np.ndarray) -> bool | None:
        """Whether slots were given other values, or None if they are inconsistent.

        Occurrences of the item are told apart by their distance; one consistent
        occurrence is enough.
        """
        found = None
        for shift in np.unique(hits[:, 0] - self.start[hits[:, 1]]):
            own = hits[hits[:, 0] - self.start[hits[:, 1]] == shift]
            spot = np.unique(np.concatenate([np.arange(self.start[e], self.start[e] + self.size[e]) for e in own[:, 1]]))
            spot = spot[self.template[spot] <= UNIT]
            pairs = np.unique(np.stack((self.plain[spot], plain[spot + shift]), axis=1), axis=0)
            if len(np.unique(pairs[:, 0])) == len(pairs):
                changed = bool((pairs[:, 0] != pairs[:, 1]).any())
                found = changed if found is None else found and changed
        return found


def _blocks(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[Index]:
    items, texts, size = [], [], 0
    for item, text in benchmark.select(benchmark[f"`{item_column}`"].cast("long"), text_of(benchmark, text_column)).toLocalIterator():
        items.append(-1 if item is None else item)
        texts.append(text)
        size += len(text)
        if size >= INDEX_BYTES:
            yield Index(items, texts)
            items, texts, size = [], [], 0
    if items:
        yield Index(items, texts)


def _matcher(index):
    @F.arrow_udf(MATCH)
    def matches(column: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item", pa.int64()), ("cover", pa.float64()), ("changed", pa.bool_())]))
        return pa.array(index.value.matches(column), kind)
    return matches


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                      item_text_column: str = "text") -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items that each text holds.

    Each has the item's id, the share of its windows or words that the text has (``cover``),
    and whether names, numbers or units were ``changed``.  The benchmark is indexed
    in blocks of bounded size, and every text is compared with every block.  Null
    and empty texts hold nothing, on either side; a null item id reads -1.  All
    columns pass through; one that is named leaks is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    found = F.array().cast(MATCH)
    for index in _blocks(benchmark, item_column, item_text_column):
        found = F.concat(found, _matcher(spark.sparkContext.broadcast(index))(text_of(docs, text_column)))
    return docs.select(*[docs[f"`{c}`"] for c in docs.columns if c.lower() != "leaks"], found.alias("leaks"))


def leaked_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Every (document, benchmark item) of the whole tables where the document holds
    the item's question, verbatim or with other names and numbers."""
    benchmark = spark.read.parquet(f"{tables.rstrip('/')}/benchmark.parquet")
    found = benchmark_matches(documents(spark, tables).select("doc_id", "text"), benchmark).select("doc_id", F.explode("leaks").alias("leak"))
    return found.select("doc_id", F.col("leak.item").alias("item_id"), "leak.cover", "leak.changed")
