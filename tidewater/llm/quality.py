"""Document quality by attention over passages (multiple-instance learning).

Only whole documents are labelled, yet a document may be spoiled by one bad
passage.  So each text is cut into passages, each passage is encoded, a gated
attention network learns from the document labels how much each passage
counts, and the document's score comes from the weighted sum of its passages.

Passages are described by how often each kind of character occurs and by how
much their words repeat; nothing but the text enters a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.storage import table
from tidewater.llm.textblocks import Block, blocks, lower, span_hashes, word_bounds

PASSAGE_BYTES = 600
# Labelled documents that the network is fitted on, chosen by a hash of the id.
TRAINING_DOCUMENTS = 8_000
# Passages of these documents that fit in the driver's memory.  Only where they
# have more, the longest ones are represented by evenly spaced passages.
TRAINING_PASSAGES = 192_000
KEEP_SCORE = 0.3

# Encoding takes some 70 bytes of memory for each byte of text at once.
_BLOCK_BYTES = 256 << 10

_HIDDEN, _GATE = 24, 16
_EPOCHS, _BATCH, _RATE = 60, 256, 0.01

# Kinds of bytes: each ASCII letter without its case, each other ASCII byte on
# its own, and one kind each for capitals and for bytes of other scripts.
_KIND = lower(np.arange(256, dtype=np.uint8)).astype(np.int64)
_KIND[128:] = 128
_KIND = np.unique(_KIND, return_inverse=True)[1]
_KINDS = int(_KIND.max()) + 1
FEATURES = _KINDS + 7


def encode_passages(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of a block, and the first passage of each text."""
    sizes = np.diff(block.offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    firsts = np.concatenate(([0], np.cumsum(counts)))
    total, where = int(firsts[-1]), np.arange(len(block.data))
    text = np.repeat(np.arange(len(block)), sizes)
    passage = firsts[text] + (where - block.offsets[text]) // PASSAGE_BYTES
    out = np.zeros((total, FEATURES), np.float32)
    size = np.maximum(np.bincount(passage, minlength=total), 1)
    kinds = np.bincount(passage * _KINDS + _KIND[block.data], minlength=total * _KINDS).reshape(total, _KINDS)
    out[:, :_KINDS] = np.sqrt(kinds / size[:, None])
    capital = (block.data >= 65) & (block.data <= 90)
    out[:, _KINDS] = np.bincount(passage, capital, total) / size

    data = lower(block.data)
    starts, ends, owner = word_bounds(data, block.offsets)
    if len(starts):
        words, at = span_hashes(data, starts, ends), passage[starts]
        n = np.maximum(np.bincount(at, minlength=total), 1)
        again = np.concatenate(([False], (words[1:] == words[:-1]) & (at[1:] == at[:-1])))
        pairs = np.concatenate((words[:1] * np.uint64(0), words[1:] * np.uint64(31) + words[:-1]))
        out[:, _KINDS + 1] = np.bincount(at, again, total) / n
        out[:, _KINDS + 2] = np.bincount(at, _seen_before(words, at), total) / n
        out[:, _KINDS + 3] = np.bincount(at, _seen_before(pairs, owner), total) / n
        out[:, _KINDS + 4] = np.bincount(at, ends - starts, total) / n / 10
        out[:, _KINDS + 5] = np.bincount(at, np.minimum(ends - starts, 40) ** 2, total) / n / 100
    out[:, _KINDS + 6] = np.log1p(size) / 10
    return out, firsts


def _seen_before(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Whether a value occurred earlier in its group."""
    order = np.lexsort((values, group))
    same = (values[order][1:] == values[order][:-1]) & (group[order][1:] == group[order][:-1])
    out = np.zeros(len(values), bool)
    out[order[1:]] = same
    return out


@dataclass
class AttentionModel:
    """Weights of the encoder, the attention gate and the document score."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, x: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Probability of good quality for each bag of passages."""
        return _forward(self.weights, (x - self.centre) / self.scale, firsts)[0]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _forward(w: dict[str, np.ndarray], x: np.ndarray, firsts: np.ndarray) -> tuple:
    bags = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    h = np.tanh(x @ w["W"] + w["b"])
    t, s = np.tanh(h @ w["V"]), _sigmoid(h @ w["U"])
    e = (t * s) @ w["a"]
    e = np.exp(e - np.maximum.reduceat(e, firsts[:-1])[bags])
    e /= np.add.reduceat(e, firsts[:-1])[bags]
    z = np.add.reduceat(h * e[:, None], firsts[:-1])
    return _sigmoid(z @ w["c"] + w["d"][0]), h, t, s, e, z, bags


def _gradient(w: dict[str, np.ndarray], x: np.ndarray, firsts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    p, h, t, s, e, z, bags = _forward(w, x, firsts)
    dp = (p - y) / len(y)
    dz = dp[:, None] * w["c"]
    dh = e[:, None] * dz[bags]
    de = (h * dz[bags]).sum(1)
    de = e * (de - np.add.reduceat(e * de, firsts[:-1])[bags])
    dt, ds = de[:, None] * w["a"] * s * (1 - t * t), de[:, None] * w["a"] * t * s * (1 - s)
    dh += dt @ w["V"].T + ds @ w["U"].T
    dx = dh * (1 - h * h)
    return {
        "W": x.T @ dx, "b": dx.sum(0), "V": h.T @ dt, "U": h.T @ ds,
        "a": (t * s).T @ de, "c": z.T @ dp, "d": np.array([dp.sum()]),
    }


def fit(x: np.ndarray, firsts: np.ndarray, y: np.ndarray, seed: int = 0) -> AttentionModel:
    """Fit the network to bags of passages with labels 0 and 1, by Adam.

    Without any bag, every score is one half.
    """
    rng = np.random.default_rng(seed)
    centre, scale = (x.mean(0), x.std(0) + 0.02) if len(x) else (np.zeros(FEATURES), np.ones(FEATURES))
    w = {
        "W": rng.normal(0, 0.15, (FEATURES, _HIDDEN)), "b": np.zeros(_HIDDEN),
        "V": rng.normal(0, 0.3, (_HIDDEN, _GATE)), "U": rng.normal(0, 0.3, (_HIDDEN, _GATE)),
        "a": np.zeros(_GATE), "c": np.zeros(_HIDDEN), "d": np.zeros(1),
    }
    x = (x - centre) / scale
    first, second, step = {k: 0 * v for k, v in w.items()}, {k: 0 * v for k, v in w.items()}, 0
    for epoch in range(_EPOCHS if len(y) else 0):
        for some in np.array_split(order := rng.permutation(len(y)), max(1, len(order) // _BATCH)):
            counts = firsts[some + 1] - firsts[some]
            heads = np.concatenate(([0], np.cumsum(counts)))
            rows = np.repeat(firsts[some] - heads[:-1], counts) + np.arange(heads[-1])
            step += 1
            for k, g in _gradient(w, x[rows], heads, y[some]).items():
                g = g + 1e-4 * w[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                rate = _RATE * (1 - epoch / _EPOCHS)
                w[k] -= rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return AttentionModel(centre, scale, w)


def is_held_out(doc_id: str = "doc_id"):
    """Rows set aside for testing: a fifth of the ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _passages_each(counts: np.ndarray, most: int) -> int:
    """The greatest number of passages a document may bring if all bring at most ``most``."""
    low, high = 1, int(counts.max(initial=1))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if np.minimum(counts, middle).sum() <= most else (low, middle - 1)
    return low


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS, most: int = TRAINING_PASSAGES) -> AttentionModel:
    """Fit on at most ``limit`` labelled documents that aren't held out, and ``most`` passages."""
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & ~is_held_out())
        .select("doc_id", F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", _BLOCK_BYTES):
            x, firsts = encode_passages(block)
            bags = [x[a + np.arange(n := min(b - a, each)) * (b - a) // n].tobytes() for a, b in zip(firsts[:-1], firsts[1:])]
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), block.rows.column("label"), pa.array(bags, pa.binary())], names=["doc_id", "label", "bag"]
            )

    # The chosen ids are at most ``limit`` short rows.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    counts = texts.select(F.ceil(F.octet_length("text") / PASSAGE_BYTES).alias("n")).fillna(0).toArrow()["n"].to_numpy()
    each = _passages_each(np.maximum(counts, 1), most)
    rows = texts.mapInArrow(encode, "doc_id long, label double, bag binary").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in rows["bag"].to_pylist()]
    x = np.concatenate(bags).astype(float) if bags else np.zeros((0, FEATURES))
    return fit(x, np.concatenate(([0], np.cumsum([len(b) for b in bags]))).astype(int), rows["label"].to_numpy())


def score_documents(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null and empty texts are scored too."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", _BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(model.score(*encode_passages(block)))], names=["doc_id", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def keep_good(docs: DataFrame, labels: DataFrame, labelled: DataFrame, threshold: float = KEEP_SCORE) -> DataFrame:
    """The rows of ``docs`` whose score reaches ``threshold``, columns unchanged.

    ``labelled`` holds the texts that ``labels`` are about.  Rows go through
    the network whole, so no join is needed afterwards.
    """
    model = train(labelled, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", _BLOCK_BYTES):
            yield block.rows.filter(pa.array(model.score(*encode_passages(block)) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    docs = table(spark, base_dir, "documents")
    scores = score_documents(docs, train(docs, table(spark, base_dir, "labels")))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )
