"""Byte-pair encoding of whole texts through an index of pair occurrences, and decoding.

The distinct words of a partition lie side by side in one linked list of symbols. Each pair of neighbours that the
vocabulary can merge is mapped to all its places. The ranks that have places are applied in ascending order, each to all
its places at once; a merge touches only the lists of the pairs beside it. So the work follows the number of merges, not
the length of a word times its merges, and a word that comes again costs a lookup.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.storage import read_table

VOCABULARY = "byte_bpe_50k.json"
# How the vocabulary cuts text into words before it merges bytes.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Words that a task remembers before it starts anew, and bytes of text that it encodes at a time, which bound its memory.
KNOWN_WORDS = 400_000
SLICE_BYTES = 1 << 22
# A pair with this many places merges at all of them in one step.
MANY_PLACES = 50
# Texts beyond this length are cut word by word, so that their words needn't be held at once.
LONG_TEXT = 1 << 20


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if it prints, else the next one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return [chr(b) if b in prints else chr(256 + others.index(b)) for b in range(256)]


class _Places(dict):
    """Places of pairs by the rank of their merge; a rank that gets its first place joins those that wait."""

    def __init__(self, waiting: list[int]):
        self.waiting = waiting

    def __missing__(self, rank: int) -> list[int]:
        heapq.heappush(self.waiting, rank)
        spots = self[rank] = []
        return spots

    def add(self, ranks: np.ndarray, spots: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        spots = spots[order].tolist()
        active, begins = np.unique(ranks[order], return_index=True)
        for rank, begin, end in zip(active.tolist(), begins.tolist(), [*begins[1:].tolist(), len(spots)]):
            self[rank] += spots[begin:end]


class Vocabulary:
    """A byte-level vocabulary file: symbols, ranked merges and the marks that are tokens of their own."""

    def __init__(self, text: str):
        self.text = text
        self.plain: set[str] = set(map(chr, range(128)))
        content = json.loads(text)
        ids = content["model"]["vocab"]
        letters = byte_characters()
        self.marks = {mark["content"]: mark["id"] for mark in content["added_tokens"]}
        self.mark_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.marks, key=len, reverse=True))) + ")") if self.marks else None
        self.byte_ids = np.array([ids[letter] for letter in letters], np.int32)
        # One more id than any token has: it stands between words.
        self.gap = max([*ids.values(), *self.marks.values()]) + 1
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in content["model"]["merges"]]
        self.merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        made = {new: rank for rank, (_, _, new) in enumerate(self.merges)}
        if len(made) < len(self.merges) or any(made.get(part, -1) >= rank for rank, (a, b, _) in enumerate(self.merges) for part in (a, b)):
            raise ValueError("a merge of the vocabulary comes before one that makes its parts, or makes the same token again")
        self.ranks = {self.key(a, b): rank for rank, (a, b, _) in enumerate(self.merges)}
        byte_of = {letter: b for b, letter in enumerate(letters)}
        self.bytes_of = [b""] * self.gap
        for token, number in ids.items():
            self.bytes_of[number] = bytes(map(byte_of.__getitem__, token))
        for token, number in self.marks.items():
            self.bytes_of[number] = token.encode()

    def key(self, left, right):
        return left * (self.gap + 1) + right

    @cached_property
    def _ranked_keys(self) -> tuple[np.ndarray, np.ndarray]:
        keys = np.fromiter(self.ranks, np.int64)
        order = np.argsort(keys)
        return keys[order], order

    def _library_words(self, text: str) -> list[str]:
        return [text[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(text)]

    @cached_property
    def _splitter(self):
        return Tokenizer.from_str(self.text).pre_tokenizer

    def _alike(self, character: str) -> bool:
        """Whether the pattern and the tokenizer library agree on what a character is."""
        probe = f"a{character}1{character}!{character}"
        return WORDS.findall(probe) == self._library_words(probe)

    def words(self, text: str) -> Iterator[str]:
        """The words of a text without marks.

        The two libraries know different versions of Unicode; the slower one cuts texts with characters on which they differ.
        """
        if not text.isascii():
            met = set(text) - self.plain
            self.plain.update(c for c in met if self._alike(c))
            if not met <= self.plain:
                return iter(self._library_words(text))
        return iter(WORDS.findall(text)) if len(text) < LONG_TEXT else (m[0] for m in WORDS.finditer(text))

    def _mergeable(self, spots: np.ndarray, left: np.ndarray | int, right: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """The ranks of the pairs at the given places that can merge, and these places."""
        keys, order = self._ranked_keys
        pairs = self.key(np.int64(left), np.int64(right))
        near = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
        found = np.flatnonzero(keys[near] == pairs)
        return order[near[found]], spots[found]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and each word's number of tokens."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        start = np.full(len(data) + len(words) + 1, self.gap, np.int32)
        start[np.arange(1, len(data) + 1) + np.repeat(np.arange(len(words)), lengths)] = self.byte_ids[data]
        symbols, count = array("i", start.tobytes()), len(start)
        after = array("i", np.arange(1, count + 1, dtype=np.int32).tobytes())
        before = array("i", np.arange(-1, count - 1, dtype=np.int32).tobytes())
        # The same memory, for merges at many places at once.
        all_symbols, all_after, all_before = (np.frombuffer(a, np.int32) for a in (symbols, after, before))
        waiting: list[int] = []
        places = _Places(waiting)
        places.add(*self._mergeable(np.arange(count - 1), start[:-1], start[1:]))
        ranks_of, width = self.ranks, self.gap + 1
        while waiting:
            rank = heapq.heappop(waiting)
            left, right, new = self.merges[rank]
            here = places.pop(rank)
            if left == right:
                here = sorted(here)  # a run of equal symbols merges from its start
            elif len(here) >= MANY_PLACES:
                spots = np.array(here)
                spots = spots[(all_symbols[spots] == left) & (all_symbols[all_after[spots]] == right)]
                follower = all_after[spots]
                following = all_after[follower]
                all_symbols[spots], all_symbols[follower] = new, -1
                all_after[spots], all_before[following] = following, spots
                previous = all_before[spots]
                places.add(*self._mergeable(previous, all_symbols[previous], new))
                places.add(*self._mergeable(spots, new, all_symbols[following]))
                continue
            for place in here:
                follower = after[place]
                if symbols[place] != left or symbols[follower] != right:
                    continue
                following, previous = after[follower], before[place]
                symbols[place], symbols[follower] = new, -1
                after[place], before[following] = following, place
                found = ranks_of.get(symbols[previous] * width + new)
                if found is not None:
                    places[found].append(previous)
                found = ranks_of.get(new * width + symbols[following])
                if found is not None:
                    places[found].append(place)
        kept = all_symbols[all_symbols >= 0]
        gaps = np.flatnonzero(kept == self.gap)
        return kept[kept != self.gap], np.diff(gaps) - 1

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


class TextEncoder:
    """Encodes the texts of one task and remembers the words it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        """Know only the marks, which are words with one token."""
        self.known = {mark: n for n, mark in enumerate(self.vocabulary.marks)}
        self.ids = np.fromiter(self.vocabulary.marks.values(), np.int32)
        self.begins = np.arange(len(self.ids) + 1)

    def _note_words(self, text: str, numbers: array) -> None:
        """Append the numbers of a text's words."""
        known, marks = self.known, self.vocabulary.mark_pattern
        for n, part in enumerate(marks.split(text) if marks else [text]):
            if n % 2:
                numbers.append(known[part])
            elif part:
                numbers.extend([known.setdefault(word, len(known)) for word in self.vocabulary.words(part)])

    def _encode_slice(self, texts: pa.Array) -> pa.ListArray:
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        numbers, ends = array("i"), [0]
        for text in texts:
            self._note_words(text.as_py() or "", numbers)
            ends.append(len(numbers))
        new = [word.encode() for word in islice(self.known, len(self.begins) - 1, None)]
        if new:
            ids, counts = self.vocabulary.encode_words(new)
            self.begins = np.append(self.begins, len(self.ids) + np.cumsum(counts))
            self.ids = np.append(self.ids, ids)
        asked = np.frombuffer(numbers, np.int32)
        begins, counts = self.begins[asked], self.begins[asked + 1] - self.begins[asked]
        offsets = np.append(0, np.cumsum(counts))
        out = self.ids[np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], counts)]
        return pa.ListArray.from_arrays(pa.array(offsets[ends].astype(np.int32)), pa.array(out))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; NULL has none."""
        sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
        cuts = np.unique(np.searchsorted(sizes, np.arange(0, sizes[-1] if len(sizes) else 0, SLICE_BYTES), side="right"))
        slices = [texts[a:b] for a, b in zip([0, *cuts[cuts > 0]], [*cuts[cuts > 0], len(texts)])]
        return pa.concat_arrays([self._encode_slice(part) for part in slices])


def codec(vocabulary: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions (text to token ids, token ids to text) for the text of a vocabulary file.

    NULL and empty texts have no tokens, and no tokens are the empty text.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(Vocabulary(vocabulary))
        for texts in batches:
            yield encoder.encode(texts)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Vocabulary(vocabulary)
        for rows in batches:
            yield pa.array([known.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in rows], pa.string())

    return encode, decode


def encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The documents with their token ids (``token_ids``) and the text that these decode to (``decoded_text``).

    ``vocabulary`` is the path of the vocabulary file, read once by the driver. Columns of these names are replaced;
    repeated rows stay, and an empty table gives no rows.
    """
    with open(vocabulary, encoding="utf-8") as file:
        encode, decode = codec(file.read())
    return docs.withColumn("token_ids", encode(F.col("text"))).withColumn("decoded_text", decode(F.col("token_ids")))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of tokens and digests of its token ids and of the text decoded from them.

    The vocabulary lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    docs = encoded(read_table(spark, folder, "documents").select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
