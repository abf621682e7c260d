"""Hierarchical packing of documents into training sequences.

Documents are routed to tiers by length (2048, 1024, 512 and 256 tokens).  The
windows of each tier are filled exactly: whole documents first, longest first,
then pieces of the shorter tiers fill the gaps, and the last gap of a window is
closed by cutting a short document.  Full windows of every tier have a power
of two as length and need no padding.  Finished windows are dealt to step
groups of exactly ``STEP_TOKENS`` tokens whose attention costs are balanced;
only the last group of a task may be smaller.

Tokenising and packing happen where a document is read.  No text is shuffled,
and a task holds only a bounded buffer of unpacked pieces.  What a task has
left at its end goes into windows of ever smaller powers of two.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.storage import table
from tidewater.llm.textblocks import Block, blocks, lower, span_hashes, word_bounds

WINDOW = 2048
TIERS = (2048, 1024, 512, 256)
STEP_TOKENS = 16 * WINDOW
END_OF_DOCUMENT = 1

_BUFFER_PIECES = 2_000
# Text that is encoded at once.
_BLOCK_BYTES = 512 << 10
_CACHED_WORDS = 2_000_000
# Stands between words that are tokenised in one go.
_MARK = "`"

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, tier int, step_group long"
)


class WordCache:
    """Token ids of texts, with each distinct word tokenised once.

    Holds for tokenizers that treat every run of non-white-space alone.  A
    comma or full stop after a letter is a token of its own, so it is looked
    up separately, which makes for far fewer distinct words.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._mark_id = self._tokenizer.encode(_MARK, add_special_tokens=False).ids
        self._clear()

    def _clear(self) -> None:
        """Known hashes in ascending order, and where each one's ids lie."""
        self._known = np.zeros(0, np.uint64)
        self._starts, self._lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids, self._used = np.zeros(1 << 18, np.uint32), 0

    def _tokenise(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has; one call with a mark between words."""
        if any(_MARK in w for w in words) or len(self._mark_id) != 1:
            found = [self._tokenizer.encode(w, add_special_tokens=False).ids for w in words]
            return np.array([i for ids in found for i in ids], np.uint32), np.array([len(x) for x in found])
        joined = f" {_MARK} ".join([*words, ""])
        ids = np.array(self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        marks = np.flatnonzero(ids == self._mark_id[0])
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        marked = np.array([_MARK in w for w in words])
        for some in (np.flatnonzero(marked), np.flatnonzero(~marked)):
            if not len(some):
                continue
            ids, lengths = self._tokenise([words[i] for i in some])
            while self._used + len(ids) > len(self._ids):
                self._ids = np.concatenate((self._ids, np.zeros_like(self._ids)))
            self._ids[self._used : self._used + len(ids)] = ids
            at = np.searchsorted(self._known, hashes[some])
            self._known = np.insert(self._known, at, hashes[some])
            self._starts = np.insert(self._starts, at, self._used + np.cumsum(lengths) - lengths)
            self._lengths = np.insert(self._lengths, at, lengths)
            self._used += len(ids)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self._known, hashes), max(len(self._known) - 1, 0))
        return at, self._known[at] == hashes if len(self._known) else np.zeros(len(hashes), bool)

    def encode(self, block: Block) -> Iterator[np.ndarray]:
        """Token ids of each text of the block, without the end of document."""
        starts, ends, owner = word_bounds(block.data, block.offsets)
        if len(starts):
            last, before = block.data[ends - 1], block.data[np.maximum(ends - 2, 0)] | 32
            cut = ((last == 44) | (last == 46)) & (ends - starts > 1) & (before >= 97) & (before <= 122)
            spread = np.repeat(np.arange(len(starts)), 1 + cut)
            second = np.concatenate(([False], spread[1:] == spread[:-1]))
            starts, ends, owner, cut = starts[spread], ends[spread], owner[spread], cut[spread]
            starts, ends = np.where(second, ends - 1, starts), np.where(cut & ~second, ends - 1, ends)
        # The tokenizer ignores case, but for the names of special tokens.
        raw = block.data.tobytes()
        alike = block.data if b"<|" in raw else lower(block.data)
        hashes, first, which = np.unique(span_hashes(alike, starts, ends), return_index=True, return_inverse=True)
        if len(self._known) + len(hashes) > _CACHED_WORDS:
            self._clear()
        place, known = self._find(hashes)
        if len(missing := np.flatnonzero(~known)):
            spans = zip(starts[first[missing]].tolist(), ends[first[missing]].tolist())
            self._learn(hashes[missing], [raw[a:b].decode() for a, b in spans])
            place, _ = self._find(hashes)
        entry = place[which]
        lengths = self._lengths[entry]
        heads = np.concatenate(([0], np.cumsum(lengths)))
        ids = self._ids[np.repeat(self._starts[entry] - heads[:-1], lengths) + np.arange(heads[-1])]
        bounds = heads[np.searchsorted(owner, np.arange(len(block) + 1))]
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield ids[a:b]


@lru_cache(maxsize=1)
def _words(tokenizer_json: str) -> WordCache:
    """One cache for all tasks that a Python worker runs."""
    return WordCache(tokenizer_json)


class _Piece:
    __slots__ = ("doc", "start", "ids", "total")

    def __init__(self, doc, start: int, ids: np.ndarray, total: int):
        self.doc, self.start, self.ids, self.total = doc, start, ids, total

    def __len__(self) -> int:
        return len(self.ids)

    def cut(self, length: int) -> tuple[_Piece, _Piece]:
        return (
            _Piece(self.doc, self.start, self.ids[:length], self.total),
            _Piece(self.doc, self.start + length, self.ids[length:], self.total),
        )


class Packer:
    """Packs one task's documents; ``windows`` are finished (tier, pieces)."""

    def __init__(self) -> None:
        self.windows: list[tuple[int, list[_Piece]]] = []
        self.waiting: list[_Piece] = []

    def add(self, doc, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % WINDOW
        for at in range(0, whole, WINDOW):
            self.windows.append((WINDOW, [_Piece(doc, at, ids[at : at + WINDOW], len(ids))]))
        if whole < len(ids):
            self.waiting.append(_Piece(doc, whole, ids[whole:], len(ids)))

    def pack(self) -> None:
        """Fill windows from the waiting pieces; those of a window that stays open wait on."""
        pool = sorted(self.waiting, key=len)
        self.waiting = []
        while pool:
            base = pool.pop()
            tier = min(t for t in TIERS if t >= len(base))
            window, gap = [base], tier - len(base)
            while gap and pool:
                fit = bisect_right(pool, gap, key=len)
                if fit:
                    piece = pool.pop(fit - 1)
                else:
                    piece, rest = pool.pop(0).cut(gap)
                    insort(pool, rest, key=len)
                window.append(piece)
                gap -= len(piece)
            if gap:
                self.waiting = window
            else:
                self.windows.append((tier, window))

    def finish(self) -> None:
        """Put what is left into windows of ever smaller powers of two."""
        self.pack()
        rest, self.waiting = self.waiting[::-1], []
        left = sum(map(len, rest))
        while left:
            size = 1 << (left.bit_length() - 1)
            window, gap = [], size
            while gap:
                piece = rest.pop()
                if len(piece) > gap:
                    piece, after = piece.cut(gap)
                    rest.append(after)
                window.append(piece)
                gap -= len(piece)
            self.windows.append((size, window))
            left -= size

    def step_groups(self, last: bool = False) -> list[list[tuple[int, list[_Piece]]]]:
        """Take finished windows as full step groups of one tier each.

        Windows are dealt from the dearest to the cheapest, to and fro, so
        that the groups' attention costs (squared piece lengths) are alike.
        Windows that don't fill a group wait for more of their tier.  When
        there will be no more (``last``), they share groups with other tiers.
        """
        tiers: dict[int, list] = {}
        for window in self.windows:
            tiers.setdefault(window[0], []).append(window)
        self.windows = []
        groups = []
        for tier, windows in tiers.items():
            n = len(windows) * tier // STEP_TOKENS
            full = n * STEP_TOKENS // tier
            self.windows += windows[full:]
            windows = sorted(windows[:full], key=lambda w: -sum(len(p) ** 2 for p in w[1]))
            dealt: list[list] = [[] for _ in range(n)]
            for k, window in enumerate(windows):
                turn, place = divmod(k, n)
                dealt[n - 1 - place if turn % 2 else place].append(window)
            groups += dealt
        if last:
            # Powers of two in descending order fill every group but the last exactly.
            rest, self.windows = sorted(self.windows, key=lambda w: -w[0]), []
            room = 0
            for window in rest:
                if not room:
                    groups.append([])
                    room = STEP_TOKENS
                groups[-1].append(window)
                room -= window[0]
        return groups


def pack_documents(docs: DataFrame, tokenizer_path: str, with_ids: bool = False) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id``, ``text``; others are ignored).

    Returns one row per piece: its document, ``start`` and ``length`` in the
    document's token ids (``doc_tokens`` in all, the end of document
    included), a checksum of its ids, its place in a sequence, the sequence's
    ``tier`` and ``step_group``, and with ``with_ids`` the ``ids`` themselves.
    A null text is an empty one and has only the end of document.  Rows that
    repeat an id are packed as documents of their own.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = SCHEMA + ", ids array<int>" * with_ids

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = _words(tokenizer.value), Packer()
        sequence = group = TaskContext.get().partitionId() << 33

        def rows(groups: list) -> pa.RecordBatch:
            nonlocal sequence, group
            out: list[tuple] = []
            for members in groups:
                for tier, pieces in members:
                    offset = 0
                    for p in pieces:
                        crc = zlib.crc32(np.ascontiguousarray(p.ids, "<u4"))
                        out.append((p.doc, p.start, len(p), crc, p.total, sequence, offset, tier, group, p.ids))
                        offset += len(p)
                    sequence += 1
                group += 1
            columns = list(zip(*out))
            kinds = [pa.int64()] * 7 + [pa.int32(), pa.int64()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            if with_ids:
                ends = np.concatenate(([0], np.cumsum([len(x) for x in columns[9]]))).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(columns[9]).astype(np.int32))))
            return pa.RecordBatch.from_arrays(arrays, names=[f.split()[0] for f in schema.split(", ")])

        end = np.array([END_OF_DOCUMENT], np.uint32)
        for block in blocks(batches, "text", _BLOCK_BYTES):
            for doc, ids in zip(block.rows.column("doc_id").to_pylist(), words.encode(block)):
                packer.add(doc, np.concatenate((ids, end)))
            if len(packer.waiting) >= _BUFFER_PIECES or len(packer.windows) >= _BUFFER_PIECES:
                packer.pack()
                if groups := packer.step_groups():
                    yield rows(groups)
        packer.finish()
        if groups := packer.step_groups(last=True):
            yield rows(groups)

    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens from all documents."""
    return pack_documents(table(spark, base_dir, "documents"), default_tokenizer())
