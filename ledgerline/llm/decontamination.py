"""Benchmark decontamination by exact counts of shared words.

A document holds an item if a long enough common subsequence of words runs through both, or a shorter one together with
the item's answer (the words of its last sentence), as in a paraphrase. Neither can be longer than the number of words
that the item and the text share. That number is counted for every item at every place of every text, so no copy is
missed, and only places that share enough words are compared in order.

Counting is cheap because a word counts from the first place that reaches it to the last one: a frequent word, which all
places of a text hold, is added once and taken away once. The benchmark is the set of queries: its items, not the
documents, are held by every task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import broadcast_if_small, materialised, read_table, text_batches
from ledgerline.llm.tokens import WORDS, token_hashes

# Places begin at every so many words.
STRIDE = 32
# Shares of an item's words that a common subsequence has to cover, alone or with the item's answer.
MIN_OVERLAP = 0.65
MIN_OVERLAP_WITH_ANSWER = 0.5
MIN_ANSWER = 0.8
# Half of an item made of frequent words turns up in any long text, so with the answer it has to lie in a stretch of at
# most this many times the item's length.
MAX_STRETCH = 1.5
# Some words of a shorter item turn up in order by chance, so all of its words have to stand in a row.
SHORT_ITEM = 10
# Items that a task holds; a larger benchmark is searched for in several passes over the documents.
_PASS_ITEMS = 20_000
# Items counted at a time, and bytes of text.
_GROUP_ITEMS = 256
_TEXT_BYTES = 4 << 20
_BROADCAST_ROWS = 1_000_000


@dataclass
class Item:
    id: int
    words: list[int]
    answer: set[int]


@dataclass
class Group:
    """Items to look for in places of so many strides, with the list of those that hold each term.

    The list of term t runs from ``begins[t]`` to ``begins[t + 1]`` in ``holders`` and ``counts``, how often each holds
    it. An item needs ``least`` shared words at a place; ``answered`` tells which of the two rules is meant.
    """

    items: list[Item]
    strides: int
    answered: bool
    least: np.ndarray
    begins: np.ndarray
    holders: np.ndarray
    counts: np.ndarray


def _words(texts: list[str]) -> list[list[int]]:
    hashes, bounds = token_hashes(pc.utf8_lower(pa.array(texts, pa.string())), WORDS, fold_case=False)
    return [hashes[a:b].tolist() for a, b in zip(bounds, bounds[1:])]


def _known(hashes: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The number of each word among the sorted terms, -1 for others; most are settled by a table over their low bits."""
    table = np.full(1 << 16, -1)
    table[(terms & np.uint64(0xFFFF)).astype(np.int64)] = np.arange(len(terms))
    term = table[(hashes & np.uint64(0xFFFF)).astype(np.int64)]
    other = np.flatnonzero((term >= 0) & (terms[term] != hashes))
    place = np.minimum(np.searchsorted(terms, hashes[other]), len(terms) - 1)
    term[other] = np.where(terms[place] == hashes[other], place, -1)
    return term


def _strides(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a text column, where each row's begin, and the stride of each word; strides never span two rows."""
    hashes, bounds = token_hashes(pc.utf8_lower(texts), WORDS, fold_case=False)
    counts = -(-np.diff(bounds) // STRIDE)
    firsts = np.cumsum(counts) - counts
    row = np.repeat(np.arange(len(counts)), np.diff(bounds))
    stride = firsts[row] + (np.arange(len(hashes)) - bounds[row]) // STRIDE if len(hashes) else np.zeros(0, np.int64)
    return hashes, bounds, stride, np.append(firsts, counts.sum())


def read_items(benchmark: DataFrame) -> list[Item]:
    """The benchmark's items that hold words."""
    rows = sorted((r["item_id"], r["text"]) for r in benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct().collect())
    last = [[s for s in text.replace("?", ".").replace("\n", ".").split(".") if s.strip()][-1:] or [text] for _, text in rows]
    found = zip(rows, _words([text for _, text in rows]), _words([s[0] for s in last]))
    return [Item(i, words, set(answer) or set(words[-5:])) for (i, _), words, answer in found if words]


def _strides_for(words: int, answered: bool) -> int:
    """Strides of a place, so that one place holds any stretch that can match an item of so many words."""
    if answered:
        return -(-(math.ceil(MAX_STRETCH * words) + STRIDE - 1) // STRIDE)
    return 2 + 2 * -(-words // STRIDE)


def grouped(items: list[Item], terms: np.ndarray) -> list[Group]:
    """All items under both rules, in groups that share the length of their places."""
    groups = []
    for answered, share in ((False, MIN_OVERLAP), (True, MIN_OVERLAP_WITH_ANSWER)):
        for strides, same in groupby(sorted(items, key=lambda i: len(i.words)), lambda i: _strides_for(len(i.words), answered)):
            same = list(same)
            for at in range(0, len(same), _GROUP_ITEMS):
                part = same[at : at + _GROUP_ITEMS]
                words = np.searchsorted(terms, np.array([w for i in part for w in i.words], np.uint64))
                cells, counts = np.unique(words * len(part) + np.repeat(np.arange(len(part)), [len(i.words) for i in part]), return_counts=True)
                begins = np.searchsorted(cells, np.arange(len(terms) + 1) * len(part))
                least = np.array([math.ceil(share * len(i.words)) if len(i.words) >= SHORT_ITEM else len(i.words) for i in part])
                groups.append(Group(part, strides, answered, least, begins, cells % len(part), counts))
    return groups


def shared_places(groups: list[Group], term: np.ndarray, stride: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[Group, int, int, int]]:
    """Every (group, row, first stride, item) where a place shares enough words with an item.

    ``term`` and ``stride`` are those of each word in order, -1 for words in no item; ``firsts`` are the first stride of
    each row and the number of strides.
    """
    term, stride = term[term >= 0], stride[term >= 0]
    row = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    # The strides where the same row has the same term before and after.
    key = row[stride] * (term.max(initial=0) + 1) + term
    order = np.argsort(key, kind="stable")
    again = np.flatnonzero(np.diff(key[order]) == 0)
    before, after = np.full(len(term), -1 << 40), np.full(len(term), 1 << 40)
    before[order[again + 1]], after[order[again]] = stride[order[again]], stride[order[again + 1]]
    for group in groups:
        held = group.begins[term + 1] > group.begins[term]
        enter = held & (stride - before > group.strides)
        leave = held & (after - stride > group.strides)
        at = np.concatenate((np.maximum(stride[enter] - group.strides + 1, firsts[row[stride[enter]]]), stride[leave] + 1))
        begins, ends = (group.begins[np.concatenate((term[enter], term[leave])) + n] for n in (0, 1))
        holders = ends - begins
        cells = np.repeat(begins - np.cumsum(holders) + holders, holders) + np.arange(holders.sum())
        change = group.counts[cells].astype(float)
        change[holders[: np.count_nonzero(enter)].sum() :] *= -1
        shape = firsts[-1] + 1, len(group.items)
        sums = np.bincount(np.repeat(at, holders) * shape[1] + group.holders[cells], change, minlength=shape[0] * shape[1]).reshape(shape)
        np.cumsum(sums, axis=0, out=sums)
        for place, item in zip(*(x.tolist() for x in np.nonzero(sums[:-1] >= group.least))):
            yield group, int(row[place]), place, item


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, all places of ``a`` advanced at once as the bits of one number."""
    places: dict[int, int] = {}
    for n, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << n
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        if match := places.get(word):
            both = row & match
            row = (row + both | row - both) & full
    return len(a) - row.bit_count()


def answered(item: Item, text: list[int]) -> bool:
    """Whether one stretch of the text holds enough of an item's words in order, and its answer."""
    least, width = math.ceil(MIN_OVERLAP_WITH_ANSWER * len(item.words)), math.ceil(MAX_STRETCH * len(item.words))
    at = 0
    while at + least <= len(text):
        stretch = text[at : at + width]
        missing = least - common_subsequence(item.words, stretch)
        if missing <= 0 and len(item.answer.intersection(stretch)) >= MIN_ANSWER * len(item.answer):
            return True
        at += max(1, missing)  # each step on adds one word at most
    return False


def in_a_row(item: list[int], text: list[int]) -> bool:
    """Whether the text holds all words of the item one after another."""
    return any(text[at : at + len(item)] == item for at, word in enumerate(text) if word == item[0])


def holds(group: Group, n: int, text: list[int], common: int) -> bool:
    """Whether a place whose common subsequence with the group's item ``n`` has this length holds the item."""
    item = group.items[n]
    if common < group.least[n]:
        return False
    if len(item.words) < SHORT_ITEM:
        return in_a_row(item.words, text)
    return not group.answered or answered(item, text)


def _cosine(a: list[int], b: list[int]) -> float:
    a, b = Counter(a), Counter(b)
    return sum(n * b[w] for w, n in a.items()) / (math.hypot(*a.values()) * math.hypot(*b.values()))


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with a few megabytes of text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // _TEXT_BYTES)) + 1).tolist(), len(ends)]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def _leaks(items: list[Item]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = np.unique(np.concatenate([np.array(i.words, np.uint64) for i in items]))
        groups = grouped(items, terms)
        for batch in (piece for whole in batches for piece in _pieces(whole)):
            ids = batch.column(0).to_pylist()
            hashes, bounds, stride, firsts = _strides(batch.column(1))
            best: dict[tuple[int, int], tuple] = {}
            for group, row, place, n in shared_places(groups, _known(hashes, terms), stride, firsts):
                item = group.items[n]
                start = bounds[row] + (place - firsts[row]) * STRIDE
                text = hashes[start : min(bounds[row + 1], start + group.strides * STRIDE)].tolist()
                common = common_subsequence(item.words, text)
                if holds(group, n, text, common):
                    found = (common / len(item.words), len(item.answer.intersection(text)) / len(item.answer), _cosine(item.words, text))
                    best[row, item.id] = max(best.get((row, item.id), found), found)
            rows = [{"doc_id": ids[row], "item_id": item, "overlap": o, "answer": a, "cosine": c} for (row, item), (o, a, c) in best.items()]
            yield from pa.Table.from_pylist(rows, schema).to_batches()

    schema = pa.schema({"doc_id": pa.int64(), "item_id": pa.int64(), "overlap": pa.float64(), "answer": pa.float64(), "cosine": pa.float64()})
    return search


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs (doc_id, item_id) of documents and the benchmark items they hold, with the evidence.

    ``overlap`` is the share of the item's words in a common subsequence, ``answer`` the share of its answer found next to
    it, ``cosine`` the similarity of the word counts of both. Case, punctuation and white space don't matter. Items of fewer
    than ``SHORT_ITEM`` words are found only where all their words stand in a row. NULL and empty texts hold nothing, on
    either side; rows that repeat a doc_id are judged one by one.
    """
    text_batches(docs.sparkSession)
    items = read_items(benchmark)
    result = "doc_id long, item_id long, overlap double, answer double, cosine double"
    if not items:
        return docs.sparkSession.createDataFrame([], result)
    texts = docs.select("doc_id", "text")
    passes = [texts.mapInArrow(_leaks(items[at : at + _PASS_ITEMS]), result) for at in range(0, len(items), _PASS_ITEMS)]
    return reduce(DataFrame.unionByName, passes)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept; rows without a doc_id stay."""
    found = materialised(leaks(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(broadcast_if_small(found, _BROADCAST_ROWS), "doc_id", "left_anti").select(docs.columns)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
