"""Language identification by a bidirectional gated recurrent network over bytes.

The network is trained here, in numpy, by backpropagation through time on windows of labelled texts. It labels every
byte position of a text; a document's probabilities are the mean over its positions. Texts are cut into windows that are
run side by side, so whole texts of any length are read and memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import read_table, text_batches
from ledgerline.llm.tokens import flat_bytes

UNKNOWN = "und"
# Labelled texts for each language that the network is trained on, about this many, and the characters taken of each.
TRAINING_TEXTS = 500
TRAINING_CHARS = 256
UNITS = 8
WINDOW = 128
STEPS = 120
BATCH = 256
TRAINING_WINDOW = 48
_RATE = 0.02
_WINDOWS = 2048


class Network:
    """A gated recurrent layer in each direction over byte embeddings, and a softmax over languages at each position.

    Arrays hold units before windows, so that every gate is one contiguous block.
    """

    def __init__(self, languages: int, units: int = UNITS, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        self.inputs = draw(0, 0.3, (2, 3 * units, 256)).astype(np.float32)
        self.recurrent = draw(0, 0.3, (2, 3 * units, units)).astype(np.float32)
        self.out = draw(0, 0.3, (2, languages, units)).astype(np.float32)
        self.bias = np.zeros((languages, 1), np.float32)
        self.units = units

    def states(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states (step, direction, unit, window) for byte codes (step, window); the second direction runs backwards."""
        steps, windows = codes.shape
        u = self.units
        states = np.empty((steps, 2, u, windows), np.float32)
        h = np.zeros((2, u, windows), np.float32)
        x = np.empty((2, 3 * u, windows), np.float32)
        for t in range(steps):
            np.take(self.inputs[0], codes[t], axis=1, out=x[0], mode="clip")
            np.take(self.inputs[1], codes[steps - 1 - t], axis=1, out=x[1], mode="clip")
            g = self.recurrent @ h
            gates = x[:, : 2 * u] + g[:, : 2 * u]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            new = gates[:, u:] * g[:, 2 * u :]
            new += x[:, 2 * u :]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((h, gates, new, g[:, 2 * u :]))
            h = np.subtract(h, new, out=states[t])
            h *= gates[:, :u]
            h += new
        return states

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        """Language probabilities (step, language, window)."""
        scores = self.out[0] @ states[:, 0]
        scores += self.out[1] @ states[::-1, 1]
        scores += self.bias
        np.exp(scores, out=scores)  # bounded, as states lie between -1 and 1
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all positions, by backpropagation through time."""
        keep: list = []
        states = self.states(codes, keep)
        error = self.probabilities(states)
        error[:, labels, np.arange(len(labels))] -= 1
        error /= codes.size
        ordered = np.stack((error, error[::-1]), axis=1)
        found = {"inputs": np.zeros_like(self.inputs), "recurrent": np.zeros_like(self.recurrent), "bias": error.sum(axis=(0, 2))[:, None],
                 "out": (ordered @ states.transpose(0, 1, 3, 2)).sum(axis=0)}
        u, back = self.units, np.zeros_like(states[0])
        for t in range(len(codes) - 1, -1, -1):
            before, gates, new, g = keep[t]
            update, reset = gates[:, :u], gates[:, u:]
            back = back + self.out.transpose(0, 2, 1) @ ordered[t]
            at_new = back * (1 - update) * (1 - new * new)
            at_update = back * (before - new) * update * (1 - update)
            at_reset = at_new * g * reset * (1 - reset)
            into = np.concatenate((at_update, at_reset, at_new * reset), axis=1)
            found["recurrent"] += into @ before.transpose(0, 2, 1)
            back = back * update + self.recurrent.transpose(0, 2, 1) @ into
            into[:, 2 * u :] = at_new
            for side, step in ((0, t), (1, len(codes) - 1 - t)):
                chosen = np.zeros((codes.shape[1], 256), np.float32)
                chosen[np.arange(codes.shape[1]), codes[step]] = 1
                found["inputs"][side] += into[side] @ chosen
        return found


def trained(texts: list[bytes], labels: np.ndarray, languages: int, seed: int = 7) -> Network:
    """Fit a network with Adam on random windows of the texts, languages drawn equally often."""
    network, rng = Network(languages, seed=seed), np.random.default_rng(seed)
    padded = np.stack([np.frombuffer((t * (TRAINING_WINDOW // max(len(t), 1) + 1))[: 4 * TRAINING_CHARS].ljust(4 * TRAINING_CHARS, b" "), np.uint8) for t in texts])
    lengths = np.array([max(len(t), TRAINING_WINDOW) for t in texts])
    of_language = [np.flatnonzero(labels == n) for n in range(languages)]
    first, second = ({k: np.zeros_like(getattr(network, k)) for k in ("inputs", "recurrent", "out", "bias")} for _ in range(2))
    for step in range(1, STEPS + 1):
        rows = np.array([rng.choice(of_language[n]) for n in rng.integers(languages, size=BATCH)])
        begins = (rng.random(BATCH) * (np.minimum(lengths[rows], padded.shape[1]) - TRAINING_WINDOW + 1)).astype(int)
        codes = padded[rows[None], begins[None] + np.arange(TRAINING_WINDOW)[:, None]]
        for name, gradient in network.gradients(codes, labels[rows]).items():
            first[name] = 0.9 * first[name] + 0.1 * gradient
            second[name] = 0.99 * second[name] + 0.01 * gradient * gradient
            rate = _RATE * min(1.0, 2 * (1 - step / (STEPS + 1)))
            change = rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
            setattr(network, name, (getattr(network, name) - change).astype(np.float32))
    return network


def document_probabilities(network: Network, texts: pa.Array) -> np.ndarray:
    """Mean language probabilities over all byte positions of each text (row, language); zeros for an empty text."""
    data, bounds = flat_bytes(texts)
    counts = -(-np.diff(bounds) // WINDOW)
    rows = np.repeat(np.arange(len(counts)), counts)
    begins = bounds[rows] + (np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    total = np.zeros((len(counts), len(network.bias)))
    for at in range(0, len(rows), _WINDOWS):
        places = begins[at : at + _WINDOWS][None] + np.arange(WINDOW)[:, None]
        real = places < bounds[rows[at : at + _WINDOWS] + 1]
        codes = np.where(real, data[np.minimum(places, len(data) - 1)], 32)
        found = np.einsum("tlw,tw->wl", network.probabilities(network.states(codes)), real.astype(np.float32))
        np.add.at(total, rows[at : at + _WINDOWS], found)
    return total / np.maximum(np.diff(bounds), 1)[:, None]


def held_out() -> Column:
    """Documents that nothing is learned from: a fifth of all, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_texts(docs: DataFrame) -> tuple[list[bytes], list[str]]:
    """A piece each of about ``TRAINING_TEXTS`` labelled texts for every language, and their languages."""
    labelled = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return [], []
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("language"), "doc_id"), 11) * F.lit(2.0**-53)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, TRAINING_TEXTS / n)])
    start = (F.pmod(F.xxhash64(F.lit("start"), "doc_id"), F.greatest(F.length("text") - TRAINING_CHARS, F.lit(1))) + 1).cast("int")
    rows = labelled.where(draw < share[F.col("lang")]).select("lang", F.substring("text", start, F.lit(TRAINING_CHARS)).alias("text")).collect()
    rows.sort(key=lambda r: (r["lang"], r["text"]))
    return [r["text"].encode() for r in rows], [r["lang"] for r in rows]


def with_language(docs: DataFrame) -> DataFrame:
    """Add lang_pred and score, the most likely language of each text and its probability.

    The network learns from documents with a ``lang`` that are not held out. ``lang_pred`` is ``und`` with score 0 for a
    text that is NULL or has no letter, and for every text if no document is labelled. Columns of these names are replaced.
    """
    text_batches(docs.sparkSession)
    docs = docs.drop("lang_pred", "score")
    texts, labels = training_texts(docs)
    languages = sorted(set(labels))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    network = trained(texts, np.searchsorted(languages, labels), len(languages))
    names = np.array(languages, object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = document_probabilities(network, batch.column(batch.schema.get_field_index("text")))
            best = found.argmax(axis=1)
            yield batch.append_column("lang_pred", pa.array(names[best], pa.string())).append_column("score", pa.array(np.clip(found.max(axis=1), 0, 1)))

    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    found = docs.mapInArrow(label, schema)
    return found.withColumns({"lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN), "score": F.when(lettered, F.col("score")).otherwise(0.0)})


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return with_language(docs).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
