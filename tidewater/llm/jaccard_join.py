"""Near duplicates: n-gram Jaccard join of documents, size-aware.

A document is the set of its distinct five-word shingles.  Two documents link
when their sets' Jaccard similarity reaches ``THRESHOLD`` percent; documents
reachable by links form a component.  The result is exact, in four steps:

1. *Support.*  A document can only link if at least 75 % of its shingles occur
   in some other document.  Tasks trade compact arrays of shingle hashes, one
   for each pair of input block and hash range, to count this.  Most documents
   end here.  A shingle common to many documents is folded within each block.
2. *Identical sets* are folded into one representative each.
3. *Heavy and light sets.*  Shingles are ordered from rare to frequent, and
   only a prefix of each set can matter.  Small sets enumerate all pairs of
   shingles of their prefix; large sets scan the inverted lists of single
   shingles.  The boundary size is the one of least estimated cost.
4. *Components without all pairs.*  Every member of a list is compared with
   the list's most central set, which joins nearly all that belongs together.
   Members outside a list's largest component are then compared with that
   whole component, and what is left of each list with itself, both in blocks
   that spread over tasks.  Only links leave a task, never pairs to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.bloom import bloom_words, maybe_contains
from tidewater.llm.components import connected_components
from tidewater.llm.sieve import part_rows
from tidewater.llm.storage import materialize, shuffle_partitions, table
from tidewater.llm.textblocks import blocks, mix, shingle_sets

WIDTH = 5
THRESHOLD = 75
# Shingles that a task gathers before it sends them to their hash ranges.
SEND_AT = 3_000_000
# An entry of an inverted list counts as so many subset keys: it is less
# selective and brings more sets to compare.
LIST_COST = 4
# Sets on either side of one block of comparisons.
BLOCK_SETS = 512
# Shingles that one matrix product counts for all sets of a block.
BLOCK_SHINGLES = 4096

_TRADE = "home long, range int, hashes binary, docs binary, facts binary"
_FACTS = np.dtype(
    [("id", "<i8"), ("has_id", "?"), ("n", "<i8"), ("a", "<i8"), ("b", "<i8"), ("supported", "<i8")]
)


def _rows(schema: str, columns: list[list]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields]
    )


def _set_digest(own: np.ndarray) -> tuple[int, int]:
    """Two 64-bit sums that identify a set of hashes."""
    return tuple(int(mix(own ^ np.uint64(s)).sum(dtype=np.uint64).view(np.int64)) for s in (0x5BD1E995, 0xC2B2AE3D27D4EB4F))


def _send(width: int, ranges: int):
    """Map side of the support count: shingle hashes by range, and each block's facts."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, count = TaskContext.get().partitionId(), 0
        sets: list[np.ndarray] = []
        ids: list = []

        def flush() -> pa.RecordBatch:
            """What is held, as one batch; nothing else of it is kept while the batch is sent."""
            nonlocal count
            home = (part << 24) + count
            count += 1
            facts = np.zeros(len(sets), _FACTS)
            facts["has_id"] = [i is not None for i in ids]
            facts["id"] = [i or 0 for i in ids]
            facts["n"] = sizes = np.array([len(s) for s in sets])
            for row, own in zip(facts, sets):
                row["a"], row["b"] = _set_digest(own)
            hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
            sets.clear()
            ids.clear()
            order = np.argsort(hashes)
            hashes, owner = hashes[order], owner[order]
            del order
            first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else np.zeros(0, int)
            copies = np.diff(np.append(first, len(hashes)))
            # A shingle of several documents here needs no answer, but other
            # blocks must hear of it: it is sent once, without a document.
            facts["supported"] = np.bincount(owner[np.repeat(copies > 1, copies)], minlength=len(facts))
            hashes, owner = hashes[first], np.where(copies > 1, -1, owner[first]).astype(np.int32)
            del first, copies
            to = (hashes % np.uint64(ranges)).astype(np.int32)
            order = np.argsort(to, kind="stable")
            hashes, owner, to = (hashes[order] >> np.uint64(32)).astype(np.uint32), owner[order], to[order]
            del order
            cuts = np.searchsorted(to, np.arange(ranges + 1))
            used = np.flatnonzero(np.diff(cuts))
            return _rows(
                _TRADE,
                [
                    [home] * (len(used) + 1),
                    [*used.tolist(), home % ranges],
                    [*(hashes[cuts[r] : cuts[r + 1]].tobytes() for r in used), None],
                    [*(owner[cuts[r] : cuts[r + 1]].tobytes() for r in used), None],
                    [*[None] * len(used), facts.tobytes()],
                ],
            )

        held = 0
        for block in blocks(batches, "text"):
            ids += block.rows.column("doc_id").to_pylist()
            for own in shingle_sets(block, width):
                sets.append(own)
                held += len(own)
            if held >= SEND_AT:
                yield flush()
                held = 0
        if sets:
            yield flush()

    return send


def _answer(group: pa.Table) -> pa.Table:
    """In one hash range, tell each block which of its documents' shingles others have."""
    asks = group.filter(group["hashes"].is_valid())
    homes = asks["home"].to_pylist()
    hashes = [np.frombuffer(x, np.uint32) for x in asks["hashes"].to_pylist()]
    docs = [np.frombuffer(x, np.int32) for x in asks["docs"].to_pylist()]
    facts = group.filter(group["facts"].is_valid()).select(["home", "docs", "facts"])
    out: list[tuple] = []
    if homes:
        order = np.argsort(every := np.concatenate(hashes), kind="stable")
        ordered = every[order]
        same = ordered[1:] == ordered[:-1]
        shared = np.zeros(len(every), bool)
        shared[order] = np.concatenate(([False], same)) | np.concatenate((same, [False]))
        at = 0
        for home, own in zip(homes, docs):
            mine = own[shared[at : at + len(own)]]
            at += len(own)
            if len(mine := mine[mine >= 0]):
                out.append((home, mine.tobytes(), None))
    answers = pa.table(
        {k: pa.array([x[i] for x in out], t) for i, (k, t) in enumerate((("home", pa.int64()), ("docs", pa.binary()), ("facts", pa.binary())))}
    )
    return pa.concat_tables([answers, facts.cast(answers.schema)])


def _tally(group: pa.Table) -> pa.Table:
    """Add up a block's answers: one row per document."""
    raw = next(x for x in group["facts"].to_pylist() if x is not None)
    facts = np.frombuffer(raw, _FACTS).copy()
    for own in group["docs"].to_pylist():
        if own is not None:
            facts["supported"] += np.bincount(np.frombuffer(own, np.int32), minlength=len(facts))
    columns = {"doc_id": pa.array(facts["id"], mask=~facts["has_id"])}
    return pa.table(columns | {k: pa.array(facts[k]) for k in ("n", "a", "b", "supported")})


def shingle_support(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per document: set size ``n``, set digest ``a``, ``b``, and ``supported``,
    the number of its shingles that occur in another document."""
    ranges = shuffle_partitions(docs.sparkSession)
    sent = docs.select("doc_id", "text").mapInArrow(_send(width, ranges), _TRADE)
    answers = sent.groupBy("range").applyInArrow(_answer, "home long, docs binary, facts binary")
    tallied = answers.groupBy("home").applyInArrow(_tally, "doc_id long, n long, a long, b long, supported long")
    return materialize(tallied, "shingle_support")


def _set_rows(width: int, wanted):
    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(maybe_contains(wanted.value, batch.column("key").to_numpy())))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(chosen(batches), "text"):
            sets = list(shingle_sets(block, width))
            ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), tokens], names=["id", "tokens"])

    return rows


def _ceil_share(n: str, percent: int) -> str:
    """SQL for the least overlap that a set of ``n`` shingles needs."""
    return f"(({n} * {percent} + 99) div 100)"


def _boundary(ranked: DataFrame) -> int:
    """The set size from which scanning lists costs less than enumerating pairs.

    Both costs are added up by powers of two of the size, so the driver sees
    one small row for each.
    """
    classes = (
        ranked.groupBy(F.floor(F.log2("n")).alias("c"))
        .agg(F.sum(F.expr("(q + 1) * q / 2")).alias("pairs"), F.sum(F.col("q") * LIST_COST).alias("lists"))
        .orderBy("c")
        .collect()
    )
    size, cost = 0, sum(r["lists"] for r in classes)
    least = cost
    for r in classes:
        cost += r["pairs"] - r["lists"]
        if cost < least:
            least, size = cost, 2 ** (int(r["c"]) + 1)
    return size


def candidate_keys(sets: DataFrame, percent: int = THRESHOLD) -> DataFrame:
    """Keys of the heavy-light join: similar sets share at least one.

    ``sets`` has ``id`` and ``tokens``.  Returns ``key``, ``id``, ``n`` and
    ``central``, the mean frequency of the set's shingles.
    """
    tokens = sets.select("id", F.size("tokens").cast("long").alias("n"), F.explode("tokens").alias("t"))
    common = tokens.groupBy("t").agg(F.count("*").alias("df")).where("df > 1")
    need = _ceil_share("n", percent)
    ranked = materialize(
        tokens.join(common, "t")
        .groupBy("id", "n")
        .agg(F.array_sort(F.collect_list(F.struct("df", "t"))).alias("shared"), F.sum("df").alias("weight"))
        # Shingles of one set only come first in the order and match nothing;
        # of the shared ones, the prefix is as long as a partner may miss, and one.
        .withColumn("q", F.expr(f"size(shared) - {need} + 1"))
        .where("q > 0")
        .select("id", "n", "q", F.expr("transform(slice(shared, 1, cast(q as int) + 1), s -> s.t)").alias("prefix"), (F.col("weight") / F.col("n")).alias("central")),
        "ranked_sets",
    )
    size = _boundary(ranked)
    light = ranked.where(F.col("n") < size).select(
        "id", "n", "central", "prefix", F.posexplode("prefix").alias("i", "t")
    ).select("id", "n", "central", "t", F.explode(F.expr("slice(prefix, i + 2, size(prefix))")).alias("u")).select(
        F.xxhash64("t", "u").alias("key"), "id", "n", "central"
    )
    # Light sets that are large enough for a heavy partner are in its lists too.
    heavy = ranked.where(F.col("n") * 100 >= size * percent).select(
        F.explode(F.expr("slice(prefix, 1, cast(q as int))")).alias("key"), "id", "n", "central"
    )
    return materialize(light.union(heavy), "candidate_keys")


def _similar(a: str, b: str, percent: int) -> str:
    return (
        f"size(array_intersect({a}, {b})) * {100 + percent} >= (size({a}) + size({b})) * {percent}"
    )


def _compare_blocks(percent: int):
    def compare(asks: pa.Table, members: pa.Table) -> pa.Table:
        """Which asking sets link with a member of the cluster they ask."""
        found: list[tuple] = []
        if asks.num_rows and members.num_rows:
            clusters = members["cluster"].to_numpy()
            sizes = members["n"].to_numpy()
            flat = members["held"].combine_chunks().flatten().to_numpy()
            order = np.argsort(flat, kind="stable")
            ordered, holder = flat[order], np.repeat(np.arange(len(sizes)), sizes)[order]
            for cluster, origin, tokens in zip(asks["cluster"].to_pylist(), asks["origin"].to_pylist(), asks["asked"]):
                own = tokens.values.to_numpy()
                low, high = np.searchsorted(ordered, own), np.searchsorted(ordered, own, side="right")
                spans = high - low
                hits = np.repeat(low - np.concatenate(([0], np.cumsum(spans)[:-1])), spans) + np.arange(spans.sum())
                overlap = np.bincount(holder[hits], minlength=len(sizes))
                if np.any((clusters == cluster) & (overlap * (100 + percent) >= (sizes + len(own)) * percent)):
                    found.append((origin, cluster))
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    return compare


def _largest_of_lists(keys: DataFrame) -> DataFrame:
    """For each ``key``, the largest component in its list (``cluster``), that
    component's size (``larger``) and its least and greatest set there."""
    weight = keys.select("id", "component").distinct().groupBy("component").agg(F.count("*").alias("members"))
    here = keys.groupBy("key", "component").agg(F.min("n").alias("low"), F.max("n").alias("high")).join(weight, "component")
    top = here.groupBy("key").agg(F.max(F.struct("members", "component", "low", "high")).alias("top"))
    return top.select("key", F.col("top.component").alias("cluster"), F.col("top.members").alias("larger"), "top.low", "top.high")


def _links_to_largest(keys: DataFrame, outside: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the members ``outside`` a list's largest component and that component.

    ``keys`` has ``key``, ``id``, ``n`` and ``component``; ``outside`` also the
    columns of ``_largest_of_lists``.  Asking sets and members are both cut
    into blocks, so neither a large component nor many asking sets meet in one
    task.
    """
    asks = materialize(
        outside.where(f"n * 100 >= low * {percent} and high * 100 >= n * {percent}")
        .select("id", "component", "cluster", "larger")
        .distinct(),
        "component_asks",
    )
    columns = asks.groupBy("cluster").agg(
        F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("across"), F.ceil(F.max("larger") / BLOCK_SETS).cast("int").alias("down")
    )
    groups = shuffle_partitions(keys.sparkSession) * 4
    # A hash depends on the type too: both sides need i and j as int.
    task = F.pmod(F.xxhash64("cluster", "i", "j"), F.lit(groups)).alias("task")
    asking = (
        asks.join(columns, "cluster")
        .withColumn("i", F.pmod(F.xxhash64("id"), "across").cast("int"))
        .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("down") - 1)))
        .join(sets, "id")
        .select(task, "cluster", F.col("component").alias("origin"), F.col("tokens").alias("asked"))
    )
    members = (
        keys.select("id", F.col("component").alias("cluster")).distinct()
        .join(columns, "cluster")
        .withColumn("j", F.pmod(F.xxhash64("id"), "down").cast("int"))
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("across") - 1)))
        .join(sets, "id")
        .select(task, "cluster", F.size("tokens").alias("n"), F.col("tokens").alias("held"))
    )
    return asking.groupBy("task").cogroup(members.groupBy("task")).applyInArrow(_compare_blocks(percent), "a long, b long")


def _links_in_block(percent: int, rows: pa.Table) -> pa.RecordBatch:
    """Components that links join among the sets of one block, each with the first of its kind."""
    components = rows["component"].to_numpy()
    lists = rows["tokens"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, column, held = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    column, owner = (np.cumsum(held > 1) - 1)[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    overlap = np.diag(sizes).astype(np.int64)
    for start in range(0, int(np.count_nonzero(held > 1)), BLOCK_SHINGLES):
        low, high = np.searchsorted(column, (start, start + BLOCK_SHINGLES))
        has = np.zeros((len(sizes), BLOCK_SHINGLES), np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        overlap += (has @ has.T).astype(np.int64)
    linked = overlap * (100 + percent) >= (sizes[:, None] + sizes) * percent
    first = np.arange(len(sizes))
    while np.any((after := np.where(linked, first, len(sizes)).min(axis=1)) != first):
        first = after
    new = components != components[first]
    return pa.RecordBatch.from_arrays([pa.array(components[new]), pa.array(components[first][new])], names=["a", "b"])


def _compare_lists(percent: int):
    """Compare the sets of each block; rows arrive ordered by ``block``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, pieces = None, []
        for batch in batches:
            names = batch.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if pieces and names[start] != block:
                    yield _links_in_block(percent, pa.Table.from_batches(pieces))
                    pieces = []
                block = names[start]
                pieces.append(batch.slice(start, end - start))
        if pieces:
            yield _links_in_block(percent, pa.Table.from_batches(pieces))

    return compare


def _links_in_lists(keys: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different components within each list of ``keys`` (``key``, ``id``, ``component``).

    Equal lists are compared once.  A list of more than ``BLOCK_SETS`` sets is
    cut into parts, and every two parts meet in a block of their own.
    """
    lists = (
        keys.groupBy("key")
        .agg(
            F.count("*").alias("k"),
            F.bit_xor(F.xxhash64("id")).alias("x"),
            F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"),
            (F.min("component") < F.max("component")).alias("mixed"),
        )
        .where("mixed")
        .groupBy("k", "x", "y")
        .agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.col("k") / BLOCK_SETS).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("id"), "parts")
    dealt = (
        keys.join(lists, "key")
        .select("key", "id", "component", part.alias("i"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("j"))
        .select(F.xxhash64("key", F.least("i", "j"), F.greatest("i", "j")).alias("block"), "id", "component")
    )
    rows = dealt.join(sets, "id").select("block", "component", "tokens")
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(_compare_lists(percent), "a long, b long")


def _merged(linked: DataFrame, links: DataFrame) -> DataFrame:
    """``linked`` (``id``, ``component``) after ``links`` joined some components."""
    whole = connected_components(links, "component_links").select(F.col("id").alias("component"), F.col("component").alias("whole"))
    return materialize(
        linked.join(whole, "component", "full").select(
            F.coalesce("id", "component").alias("id"), F.coalesce("whole", "component").alias("component")
        ),
        "linked_sets",
    )


def similar_components(sets: DataFrame, percent: int = THRESHOLD) -> DataFrame:
    """Components of sets (``id``, ``tokens``) linked by similarity.

    Returns ``id`` and ``component`` for linked sets only.
    """
    keys = candidate_keys(sets, percent)
    centres = keys.groupBy("key").agg(F.max(F.struct("central", "id", "n")).alias("c"), F.count("*").alias("k")).where("k > 1")
    pairs = (
        keys.join(centres, "key")
        .where("id <> c.id")
        .where(f"least(n, c.n) * 100 >= greatest(n, c.n) * {percent}")
        .select("id", F.col("c.id").alias("centre"))
        .distinct()
    )
    links = (
        pairs.join(sets, "id")
        .join(sets.select(F.col("id").alias("centre"), F.col("tokens").alias("other")), "centre")
        .where(_similar("tokens", "other", percent))
        .select(F.col("id").alias("a"), F.col("centre").alias("b"))
    )
    linked = materialize(connected_components(links, "star_links"), "linked_sets")
    labelled = materialize(
        keys.select("key", "id", "n").join(linked, "id", "left").withColumn("component", F.coalesce("component", "id")),
        "labelled_keys",
    )
    # Most sets that a star missed belong to the largest component they meet.
    outside = materialize(labelled.join(_largest_of_lists(labelled), "key").where("component <> cluster"), "outside_largest")
    linked = _merged(linked, _links_to_largest(labelled, outside, sets, percent))
    # Those are now compared with all of it, so only the rest of each list is left.
    rest = outside.select("key", "id").join(linked, "id", "left").withColumn("component", F.coalesce("component", "id"))
    return _merged(linked, _links_in_lists(materialize(rest, "rest_of_lists"), sets, percent))


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = THRESHOLD) -> DataFrame:
    """Near-duplicate components of ``docs`` (``doc_id``, ``text``; others are ignored).

    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable by links.  Null and
    empty texts have no shingles and link with nothing.  Rows with a null id
    link like others but never name a component.  Rows that repeat an id count
    as one document.
    """
    facts = shingle_support(docs, width)
    hopeful = facts.where(f"n > 0 and supported * 100 >= n * {percent}")
    same = materialize(
        hopeful.groupBy("n", "a", "b").agg(F.min("doc_id").alias("id")).where("id is not null"), "distinct_sets"
    )
    # Different sets of one or two shingles cannot reach the threshold.
    asked = same.where("n > 2").select("id").distinct()
    # Only the sets of documents that may be asked for are shuffled, not all texts.
    wanted = docs.sparkSession.sparkContext.broadcast(bloom_words(asked.select(F.xxhash64("id").alias("key"))))
    found = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key")).mapInArrow(
        _set_rows(width, wanted), "id long, tokens array<long>"
    )
    sets = materialize(found.join(asked, "id").distinct(), "shingle_sets")
    linked = similar_components(sets, percent)
    groups = same.join(linked, "id", "left").select("n", "a", "b", F.coalesce("component", "id").alias("component"))
    return facts.join(groups, ["n", "a", "b"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.least("doc_id", F.coalesce("component", "doc_id")).alias("component_id")
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest id of each
    component stays, and so do rows with a null id."""
    gone = materialize(near_duplicates(docs).where("component_id <> doc_id").select("doc_id").distinct(), "near_copies")
    possible, others = part_rows(docs, gone, "doc_id")
    return others.unionByName(possible.join(gone, "doc_id", "left_anti"))


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(table(spark, base_dir, "documents"))
