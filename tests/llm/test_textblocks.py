"""Memory and hashes of texts that are handled at once."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tidewater.llm import quality
from tidewater.llm.textblocks import span_hashes


def test_hashing_takes_little_memory_and_does_not_depend_on_its_steps():
    # Invented words of one to nine letters, 4 MB in all.
    ends = np.cumsum(np.arange(800_000) % 9 + 1)
    data = (np.arange(ends[-1]) * 7919 % 26 + 97).astype(np.uint8)
    starts = np.append(0, ends[:-1])
    tracemalloc.start()
    hashes = span_hashes(data, starts, ends)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < hashes.nbytes + 16e6
    assert (hashes == span_hashes(data, starts, ends, len(data))).all()


def test_keeping_good_documents_takes_little_memory(monkeypatch):
    model = quality.fit(np.zeros((0, quality.FEATURES)), np.zeros(1, int), np.zeros(0))
    # Invented text, 4 MB over all rows.
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(4_000)), "text": ["made up words " * 73] * 4_000})
    kept, peaks = [], []

    class Docs:
        schema = None

        def mapInArrow(self, keep, schema):
            tracemalloc.start()
            kept.extend(keep(iter([batch])))
            peaks.append(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()

    monkeypatch.setattr(quality, "train", lambda *_: model)
    quality.keep_good(Docs(), None, None, threshold=0.5)
    assert sum(b.num_rows for b in kept) == 4_000 and peaks[0] < 48e6
