"""Byte-pair encoding against the tokenizer library, and vector codes against plain clustering; odd rows included.

All texts and vectors here are made up for the tests.
"""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import bpe, vector_codes


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)


def odd_texts():
    rng = random.Random(4)
    any_character = "".join(chr(rng.choice([rng.randrange(32, 0xD7FF), rng.randrange(0xE000, 0x10FFFF), rng.randrange(32, 300)])) for _ in range(5000))
    syllables = [rng.choice(["ka", "lo", "Mi", "tér", "ß", " ", "  ", "\n", "7", "'s", "!?"]) for _ in range(5000)]
    return [
        None, "", " ", "\n\n  x", "a", "aaa", "a" * 20_001, "ab" * 9_999, " " * 3_000, "we're I'LL don't",
        "one<|endoftext|>two <|endoftext|> <|endoftext|>", "<|endoftext", any_character, "".join(syllables), "the same", "the same",
    ]


def test_texts_are_encoded_and_decoded_as_by_the_tokenizer_library(spark, vocabulary):
    texts = odd_texts()
    docs = spark.createDataFrame([(n, t, "clash") for n, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    library = Tokenizer.from_file(vocabulary)
    rows = {r["doc_id"]: r for r in bpe.encoded(docs, vocabulary).collect()}
    assert len(rows) == len(texts)
    for n, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[n]["token_ids"] == ids
        assert rows[n]["decoded_text"] == library.decode(ids, skip_special_tokens=False) == (text or "")
    assert bpe.encoded(docs.limit(0), vocabulary).collect() == []


def test_any_token_ids_decode_as_by_the_library(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        known = bpe.Vocabulary(file.read())
    ids = [random.Random(9).randrange(known.gap) for _ in range(4000)]
    assert known.decode(ids) == Tokenizer.from_file(vocabulary).decode(ids, skip_special_tokens=False)


def test_words_met_again_after_forgetting_get_the_same_tokens(vocabulary, monkeypatch):
    import pyarrow as pa

    with open(vocabulary, encoding="utf-8") as file:
        known = bpe.Vocabulary(file.read())
    texts = pa.array(["some words come again", "some other words"])
    monkeypatch.setattr(bpe, "KNOWN_WORDS", 3)
    encoder = bpe.TextEncoder(known)
    assert encoder.encode(texts) == encoder.encode(texts) == bpe.TextEncoder(known).encode(texts)


def plain_codes(rows):
    """Codes, errors and codebooks of (vec_id, vector) rows by comparing every slice with every entry."""
    books = [[v[p * 4 : p * 4 + 4] for _, v in sorted(rows)[:64]] for p in range(16)]

    def assign(part, vector):
        piece = vector[part * 4 : part * 4 + 4]
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), n) for n, entry in enumerate(books[part]))

    for _ in range(2):
        for part in range(16):
            nearest = [(assign(part, v)[1], v[part * 4 : part * 4 + 4]) for _, v in rows]
            for n in {n for n, _ in nearest}:
                own = [piece for m, piece in nearest if m == n]
                books[part][n] = [sum(c) // len(own) for c in zip(*own)]
    found = {}
    for vec_id, vector in rows:
        pairs = [assign(part, vector) for part in range(16)]
        found[vec_id] = "".join(f"{n:02x}" for _, n in pairs), sum(e for e, _ in pairs)
    return found, books


def test_codes_equal_plain_clustering(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 0.3, (9, 64))
    vectors = (centres[rng.integers(0, 9, 700)] + rng.normal(0, 0.05, (700, 64))).astype(np.float32).tolist()
    rows = [(n * 3, v, None if n % 7 == 0 else n % 5) for n, v in enumerate(vectors)] + [(5000 + n, vectors[1], 1) for n in range(300)]
    odd = [(1, None, 1), (2, [float("nan")] + [0.0] * 63, 2), (4, [float("inf")] + [0.0] * 63, 2), (5, [None] + [0.0] * 63, 2)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(5)
    codes, books = vector_codes.compressed(vector_codes.quantised(table))
    got = {r["vec_id"]: r for r in vector_codes.with_label_totals(codes).collect()}
    found, plain_books = plain_codes([(i, [int(np.floor(np.float64(np.float32(x)) * 256)) for x in v]) for i, v, _ in rows])
    assert {i: (r["code"], r["error"]) for i, r in got.items()} == found
    assert [book.tolist() for book in books] == plain_books
    for label in (None, 0, 1):
        total = sum(found[i][1] for i, _, held in rows if held == label)
        assert {r["label_error"] for r in got.values() if r["label"] == (None if label is None else str(label))} == {total}


def test_odd_vectors_get_codes(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert vector_codes.with_label_totals(vector_codes.compressed(vector_codes.quantised(spark.createDataFrame([], schema)))[0]).collect() == []
    rows = [(1, [], 1), (2, [0.5], 1), (2, [0.5], 1), (None, [3e38, -3e38], None)]
    codes = vector_codes.compressed(vector_codes.quantised(spark.createDataFrame(rows, schema)))[0].collect()
    assert len(codes) == 4 and all(r["error"] == 0 and len(r["code"]) == 32 for r in codes)


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    path = grid[np.argsort(vector_codes.hilbert_rank(grid))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_registered_digests(spark, data_dir, vocabulary):
    root = os.path.join(data_dir, "sf0.001")
    library = Tokenizer.from_file(vocabulary)
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    for row in bpe.document_tokens(spark, root).collect():
        ids = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()
