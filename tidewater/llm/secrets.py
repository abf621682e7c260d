"""Secrets in texts: known patterns, and a conditional random field beyond them.

Three patterns give the base spans: assignments to names such as ``password``,
access-key ids, and long hexadecimal numbers.  A linear-chain conditional
random field tags each word as the begin or inside of a secret, or as outside.
It sees the word's shape, its neighbours and what the whole text looks like,
and learns from words that the patterns found.  Viterbi decoding gives further
spans, of kind ``tagged``, where no base span lies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.storage import materialize, table
from tidewater.llm.textblocks import Block, blocks, lower, span_hashes, word_bounds

PATTERNS = {
    "assign": re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}
LEAST = {"assign": 12, "access": 18, "hex": 16}
KINDS = (*PATTERNS, "tagged")
# Windows that the field learns from, each kind drawn by a hash: around base
# spans of all documents, and around words of documents without one.
TRAINING_HITS = 1_500
TRAINING_OTHERS = 3_000
# Documents that the latter come from, chosen by a hash of the id.
TRAINING_DOCUMENTS = 20_000
# Words on each side of a training window's centre.
_REACH = 10

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key", "key", "credential", "bearer", "auth")


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every pattern match that is long enough."""
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        if kind == "hex":
            # The same spans as from all runs, without stopping at short ones.
            pattern = _LONG_HEX
        for m in pattern.finditer(text):
            if m.end(2 if kind == "assign" else 0) - m.start(2 if kind == "assign" else 0) >= LEAST[kind]:
                found.append((m.start(), order, m.end(), kind))
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


_LONG_HEX = re.compile(r"[0-9a-f]{16,}")

# Kinds of bytes that make up a word's shape.
_SHAPE = np.zeros((256, 7), np.float32)
_SHAPE[48:58, 0] = 1
_SHAPE[65:91, 1] = 1
_SHAPE[[58, 61], 3] = 1
_SHAPE[[34, 39], 4] = 1
_SHAPE[[43, 45, 47, 95], 5] = 1
_SHAPE[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)], 6] = 1
_OWN = 16
FEATURES = 3 * _OWN + 4


def word_features(block: Block) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """One row of features per word, and the words' bounds."""
    starts, ends, owner = word_bounds(block.data, block.offsets)
    n = len(starts)
    own = np.zeros((n, _OWN), np.float32)
    if not n:
        return np.zeros((0, FEATURES), np.float32), (starts, ends, owner)
    size = (ends - starts).astype(np.float32)
    counts = np.empty((n, 7), np.float32)
    digit = _SHAPE[:, 0][block.data]
    # Column 2 counts the changes between digits and other characters.
    change = np.append(digit[1:] != digit[:-1], False)
    for k in range(7):
        total = np.concatenate(([0], np.cumsum(change if k == 2 else _SHAPE[:, k][block.data], dtype=np.int64)))
        counts[:, k] = total[ends - (k == 2)] - total[starts]
    share = counts / size[:, None]
    own[:, :7] = share
    own[:, 7] = size >= 12
    own[:, 8] = size >= 16
    own[:, 9] = size >= 24
    own[:, 10] = (counts[:, 0] > 1) & (counts[:, 0] < size * 0.9) & (size >= 12)
    own[:, 11] = (counts[:, 1] + counts[:, 0] == size) & (size >= 12)
    own[:, 12] = counts[:, 2] >= 4
    own[:, 13] = counts[:, 0] == size
    bare = lower(block.data)
    letters = (bare[ends - 1] < 97) & (size > 1)
    own[:, 14] = np.isin(span_hashes(bare, starts, ends - letters), _name_hashes())
    own[:, 15] = 1
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = owner[1:] == owner[:-1]
    before[1:][same], after[:-1][same] = own[:-1][same], own[1:][same]
    texts = len(block)
    words = np.maximum(np.bincount(owner, minlength=texts), 1)
    whole = np.column_stack(
        [np.bincount(owner, own[:, 10], texts) / words, np.bincount(owner, share[:, 0], texts) / words, np.bincount(owner, share[:, 6], texts) / words, np.log1p(words) / 10]
    ).astype(np.float32)
    return np.hstack((own, before, after, whole[owner])), (starts, ends, owner)


def _name_hashes() -> np.ndarray:
    data = np.frombuffer("".join(_NAMES).encode(), np.uint8)
    ends = np.cumsum([len(x) for x in _NAMES])
    return span_hashes(data, np.concatenate(([0], ends[:-1])), ends)


@dataclass
class SecretTagger:
    """A linear-chain conditional random field over the tags outside, begin, inside."""

    weights: np.ndarray
    moves: np.ndarray

    def tags(self, x: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The best tag sequence of each text (Viterbi).

        Where ``outside`` beats the other tags by more than any two moves can
        make up for, it is on every best path.  Such words part a text into
        short stretches that are decoded alone, with the same result.
        """
        out = np.zeros(len(x), np.int8)
        if not len(x):
            return out
        emit, a = x @ self.weights, self.moves
        through = a[:, :, None] + a[None, :, :] - a[:, None, [OUTSIDE]] - a[None, [OUTSIDE], :]
        ends = (a[:, 1:] - a[:, [OUTSIDE]]).max(), (a[1:, :] - a[[OUTSIDE], :]).max()
        slack = max(0.0, float(through[:, 1:, :].max()), *map(float, ends))
        open_ = np.flatnonzero(emit[:, OUTSIDE] - emit[:, 1:].max(1) <= slack)
        if not len(open_):
            return out
        breaks = np.flatnonzero((np.diff(open_) > 1) | (np.diff(owner[open_]) > 0)) + 1
        for run in np.split(open_, breaks):
            first, last = run[0], run[-1]
            inside_left = first > 0 and owner[first - 1] == owner[first]
            inside_right = last + 1 < len(x) and owner[last + 1] == owner[last]
            best = emit[first] + (a[OUTSIDE] if inside_left else 0)
            back = []
            for t in run[1:]:
                step = best[:, None] + a
                back.append(step.argmax(0))
                best = step.max(0) + emit[t]
            tag = int((best + (a[:, OUTSIDE] if inside_right else 0)).argmax())
            for t, way in zip(run[::-1], [*back[::-1], None]):
                out[t] = tag
                tag = tag if way is None else int(way[tag])
        return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def fit_tagger(x: np.ndarray, y: np.ndarray, steps: int = 150) -> SecretTagger:
    """Fit to windows ``x`` (windows, words, features) with tags ``y`` by the
    gradient of their conditional likelihood.  Without windows, nothing is tagged."""
    w, a = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    if not len(x):
        w[-1, OUTSIDE] = w[2 * _OWN - 1, OUTSIDE] = w[_OWN - 1, OUTSIDE] = 50.0
        return SecretTagger(w, a)
    n, length, _ = x.shape
    flat = x.reshape(-1, FEATURES)
    truth = np.eye(3)[y]
    truth_moves = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    state = [np.zeros_like(w), np.zeros_like(w), np.zeros_like(a), np.zeros_like(a)]
    for step in range(1, steps + 1):
        emit = (flat @ w).reshape(n, length, 3)
        forward, backward = np.empty_like(emit), np.zeros_like(emit)
        forward[:, 0] = emit[:, 0]
        for t in range(1, length):
            forward[:, t] = _log_sum(forward[:, t - 1, :, None] + a, 1) + emit[:, t]
        for t in range(length - 2, -1, -1):
            backward[:, t] = _log_sum(a + (emit[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
        norm = _log_sum(forward[:, -1], 1)
        seen = np.exp(forward + backward - norm[:, None, None])
        pair = forward[:, :-1, :, None] + a + (emit[:, 1:] + backward[:, 1:])[:, :, None, :] - norm[:, None, None, None]
        gw = flat.T @ (seen - truth).reshape(-1, 3) / n + 1e-4 * w
        ga = (np.exp(pair).sum((0, 1)) - truth_moves) / n + 1e-3 * a
        for value, g, m, v in ((w, gw, state[0], state[1]), (a, ga, state[2], state[3])):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            value -= 0.1 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return SecretTagger(w, a)


def _characters(block: Block) -> np.ndarray:
    """Code points before each byte of a block."""
    return np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))


def _labels(block: Block, spans: list[list[tuple[int, int, str]]], bounds: tuple) -> np.ndarray:
    """Tags of words that the base spans cover; spans that share a word are one secret."""
    starts, ends, owner = bounds
    tags, chars = np.zeros(len(starts), np.int8), _characters(block)
    begin, end = chars[starts] - chars[block.offsets[owner]], chars[ends] - chars[block.offsets[owner]]
    cuts = np.searchsorted(owner, np.arange(len(block) + 1))
    for i, own in enumerate(spans):
        done = 0
        for a, b, _ in sorted(own):
            low = cuts[i] + np.searchsorted(end[cuts[i] : cuts[i + 1]], a, side="right")
            high = cuts[i] + np.searchsorted(begin[cuts[i] : cuts[i + 1]], b)
            tags[low:high] = INSIDE
            if low >= done:
                tags[low] = BEGIN
            done = max(done, high)
    return tags


def train(docs: DataFrame, limit: int = TRAINING_DOCUMENTS) -> SecretTagger:
    """Learn from words around the base spans of all documents, and from the
    longest words of those among ``limit`` documents that have no span."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).distinct().withColumn("chosen", F.lit(True))
    size = 2 * _REACH + 1

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in blocks(batches, "text"):
            found = [base_spans(t or "") for t in whole.rows.column("text").to_pylist()]
            used = [bool(own or c) for own, c in zip(found, whole.rows.column("chosen").to_pylist())]
            if not any(used):
                continue
            # Part of one block is one block.
            (block,) = blocks([whole.rows.filter(pa.array(used))], "text")
            x, bounds = word_features(block)
            tags = _labels(block, [own for own, u in zip(found, used) if u], bounds)
            hits = np.flatnonzero(tags == BEGIN)
            # Elsewhere: the longest word of every text without a hit.
            _, ends, owner = bounds
            order = np.lexsort((bounds[0] - ends, owner))
            others = order[np.concatenate(([True], owner[order][1:] != owner[order][:-1]))] if len(order) else order
            others = others[~np.isin(owner[others], owner[hits])]
            centres = np.concatenate((hits, others))
            lows = centres - _REACH
            fits = (lows >= 0) & (lows + size <= len(x))
            fits[fits] = owner[lows[fits]] == owner[lows[fits] + size - 1]
            for c in centres[fits].tolist():
                part = slice(c - _REACH, c + _REACH + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[part].astype(np.float16).tobytes()]), pa.array([tags[part].tobytes()]), pa.array([bool(tags[c] == BEGIN)])],
                    names=["x", "y", "hit"],
                )

    # At most ``limit`` ids.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
    drawn = materialize(texts.mapInArrow(windows, "x binary, y binary, hit boolean"), "secret_windows")
    rows = pa.concat_tables(
        drawn.where(kind).orderBy(F.xxhash64("x"), "x").limit(most).toArrow()
        for kind, most in (("hit", TRAINING_HITS), ("not hit", TRAINING_OTHERS))
    )
    x = np.array([np.frombuffer(b, np.float16) for b in rows["x"].to_pylist()], np.float32).reshape(-1, size, FEATURES)
    return fit_tagger(x, np.array([np.frombuffer(b, np.int8) for b in rows["y"].to_pylist()], np.int8).reshape(-1, size))


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Spans of every row of ``docs`` (``doc_id``, ``text``; others are ignored).

    Returns ``doc_id`` and ``spans``, an array of kind, start and end in code
    points, by start and then kind.  Null and empty texts have none.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for block in blocks(batches, "text"):
            texts = [t or "" for t in block.rows.column("text").to_pylist()]
            spans = [base_spans(t) for t in texts]
            x, (starts, ends, owner) = word_features(block)
            tags = tagger.tags(x, owner)
            if len(found := np.flatnonzero(tags)):
                chars = _characters(block)
                begins = np.flatnonzero((tags[found] == BEGIN) | (np.diff(found, prepend=-2) > 1) | (np.diff(owner[found], prepend=-1) > 0))
                for words in np.split(found, begins[1:]):
                    i = owner[words[0]]
                    a, b = (int(chars[p] - chars[block.offsets[i]]) for p in (starts[words[0]], ends[words[-1]]))
                    if all(b <= s or a >= e for s, e, _ in spans[i]):
                        spans[i].append((a, b, "tagged"))
            out = [[{"kind": k, "start": a, "end": b} for a, b, k in sorted(s, key=lambda s: (s[0], KINDS.index(s[2])))] for s in spans]
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(out, kind)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, as counts by pattern and as one text of spans."""
    docs = table(spark, base_dir, "documents")
    found = find_secrets(docs, train(docs))
    listed = "array_join(transform({}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    return found.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in PATTERNS),
        F.sha2(F.expr(listed.format("filter(spans, s -> s.kind <> 'tagged')")), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"),
    )
