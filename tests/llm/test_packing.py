import zlib

import numpy as np
from tokenizers import Tokenizer

from tidewater.llm import packing


def expected_ids(rows):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in rows}


def check(frame, rows):
    want = expected_ids(rows)
    pieces = [r.asDict() for r in frame.collect()]
    docs, sequences = {}, {}
    for p in pieces:
        docs.setdefault(p["doc_id"], []).append(p)
        sequences.setdefault(p["sequence_id"], []).append(p)
    assert set(docs) == set(want)
    for i, own in docs.items():
        at = 0
        for p in sorted(own, key=lambda p: p["start"]):
            assert (p["start"], p["doc_tokens"]) == (at, len(want[i]))
            at += p["length"]
            assert p["ids_crc32"] == zlib.crc32(np.array(want[i][p["start"] : at], "<u4").tobytes())
        assert at == len(want[i])
    for own in sequences.values():
        at = 0
        for p in sorted(own, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at == own[0]["tier"] <= 2048 and at & (at - 1) == 0
        assert len({(p["tier"], p["step_group"]) for p in own}) == 1
    groups = {}
    for p in pieces:
        groups[p["step_group"]] = groups.get(p["step_group"], 0) + p["length"]
    # The upper bits of a group's number are its task's.
    smaller = [g >> 33 for g, tokens in groups.items() if tokens != packing.STEP_TOKENS]
    assert len(smaller) == len(set(smaller)) and max(groups.values(), default=0) <= packing.STEP_TOKENS


def test_odd_texts_round_trip(spark):
    """Invented texts with marks that tokenizers treat in special ways."""
    texts = [
        None, "", " \n\t", "It's, a test. U.S.A., don't!! a.", "<|endoftext|>, x<|startoftext|>y <|ENDOFTEXT|>", "été, ́x",
        " a b\u0085c​d", "日本語、テスト。 ١٢٣ x\x00y", "word " * 9000, "z" * 5000, "ΑΣ ΑΣ, İx ſ", "12,345.67 a1, b2.", "..., ,. .,", "a`b ` ``",
    ]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as tier")
    check(packing.pack_documents(docs, packing.default_tokenizer()), rows)


def test_documents_round_trip(spark, sf_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    check(packing.document_sequences(spark, sf_dir), rows)


def test_ids_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    packed = packing.pack_documents(docs, packing.default_tokenizer(), with_ids=True).collect()
    assert sum(r.length for r in packed) == sum(len(r.ids) for r in packed) == 8
    assert packing.pack_documents(docs.limit(0), packing.default_tokenizer()).count() == 0


def test_groups_have_equal_tokens_and_like_costs():
    packer = packing.Packer()
    rng = np.random.default_rng(3)
    for i in range(3000):
        packer.add(i, np.zeros(rng.integers(1, 1500), np.uint32))
    packer.pack()
    groups = packer.step_groups()
    assert {sum(w[0] for w in g) for g in groups} == {packing.STEP_TOKENS}
    groups = [g for g in groups if g[0][0] == 2048]
    costs = [sum(len(p) ** 2 for _, pieces in g for p in pieces) / len(g) for g in groups]
    assert max(len(g) for g in groups) - min(len(g) for g in groups) <= 1
    assert max(costs) < 1.1 * min(costs)
