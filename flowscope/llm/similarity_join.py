"""Near-duplicate documents: a join on the Jaccard similarity of word shingles."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.llm.common import likely_in, packs_columns, text_slices
from flowscope.llm.components import connected_components
from flowscope.llm.words import run_hashes, word_hashes, word_spans
from flowscope.sources.stage import Workspace

SHINGLE = 5
# Similarity of at least 80 %, in whole numbers so that no rounding decides.
PERCENT = 80
# A shingle of this share of all documents comes last in the common order.
FREQUENT = 0.002
# Texts that one task compares with each other.
BLOCK = 500
# Sets that meet at one shingle are compared by their outlines, in pairs of blocks of about this size.
MEETING = 2000
# A shingle of more texts than this is counted by a product of matrices, so many shingles at a time.
FEW = 32
COLUMNS = 2048
# Buckets of an outline, which counts the shingles of a set by hash.
BUCKETS = 64
# Larger sets are described in parts, as an outline of 64 buckets tells little about them.
WHOLE = 800


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of ``text``, sorted, and the number of letters of each.

    A shingle is five words with A-Z in lower case; a shorter text is one shingle.
    """
    data, starts, ends = word_spans((text or "").encode())
    data = np.where((data >= 65) & (data <= 90), data + 32, data)
    size = min(SHINGLE, len(starts))
    if not size:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    letters = np.concatenate([[0], np.cumsum(ends - starts)])
    found, first = np.unique(run_hashes(word_hashes(data, starts, ends), size).view(np.int64), return_index=True)
    return found, (letters[size:] - letters[:-size])[first]


def in_order(found: np.ndarray, letters: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Put shingles in the order that all sets share: frequent ones last, then longest first, then by hash.

    Rare shingles lead, so unrelated texts seldom meet at the start of their sets.
    """
    at = np.minimum(np.searchsorted(frequent, found), max(0, len(frequent) - 1))
    common = frequent[at] == found if len(frequent) else np.zeros(len(found), dtype=bool)
    return found[np.lexsort((found, -letters, common))]


def least_overlap(size: int, other: np.ndarray | int) -> np.ndarray | int:
    """The smallest overlap at which sets of these sizes are similar enough."""
    return -(-PERCENT * (size + other) // (100 + PERCENT))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of ``sets`` share, as a matrix.

    An element of few sets adds to each pair of them.  Those of many sets are
    counted together, as a product of matrices.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(element, kind="stable")
    owner, element, count = owner[order], element[order], count[element[order]]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    few = (count > 1) & (count <= FEW)
    at, of = element[few], owner[few]
    for step in range(1, FEW):
        i = np.flatnonzero(at[step:] == at[:-step])
        if not len(i):
            break
        shared += np.bincount(of[i] * len(sets) + of[i + step], minlength=shared.size).reshape(shared.shape)
    shared += shared.T
    many = count > FEW
    _, column = np.unique(element[many], return_inverse=True)
    of = owner[many]
    for start in range(0, column[-1] + 1 if len(column) else 0, COLUMNS):
        first, last = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        has[of[first:last], column[first:last] - start] = 1
        shared += has @ has.T
    return shared


def first_connected(near: np.ndarray) -> np.ndarray:
    """For each row of the symmetric matrix ``near``, the first row that it is connected to."""
    first = np.full(len(near), -1)
    for i in range(len(near)):
        new = np.array([i]) if first[i] < 0 else np.zeros(0, dtype=np.int64)
        while len(new):
            first[new] = i
            new = np.flatnonzero(near[new].any(axis=0) & (first < 0))
    return first


def _frequent_shingles(texts: DataFrame, documents: int) -> np.ndarray:
    """Shingles that about ``FREQUENT`` of all documents have; there can be only so many of them.

    Every task reports the shingles that are frequent among its own texts.
    """
    def count(batches):
        for part in text_slices(batches):
            values, counts = np.unique(np.concatenate(
                [shingles(t)[0] for t in part.column("text").to_pylist()]), return_counts=True)
            often = counts >= max(3, FREQUENT * part.num_rows / 2)
            yield pa.RecordBatch.from_arrays([pa.array(values[often]), pa.array(counts[often])], ["shingle", "n"])

    often = (texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= max(3, FREQUENT * documents / 2)).select("shingle").toPandas())
    return np.sort(often["shingle"].to_numpy(dtype=np.int64))


def parts(found: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Split a set by hash into parts of at most about ``WHOLE`` shingles, each with a tag.

    If two sets are similar, at least one pair of parts with the same tag is
    too: otherwise their overlaps would not add up.  The number of parts is a
    power of two that grows with the set.  A set that may be similar to one of
    the next class is split in that way as well.
    """
    level = (len(found) // WHOLE).bit_length()
    levels = [level, level + 1] if 100 * len(found) >= PERCENT * (WHOLE << level) else [level]
    # Outlines use the lowest bits, so take others here.
    return [((1 << lv) + part, found[((found >> 6) & ((1 << lv) - 1)) == part]) for lv in levels for part in range(1 << lv)]


def _prefixes(frequent: np.ndarray):
    """Describe each text's set and say at which shingles it may meet similar sets."""
    names = ["doc_id", "node", "n_shingles", "unit", "outline", "key", "least", "digest"]

    def describe(batches):
        for part in text_slices(batches):
            nodes, sizes, keys, owners, outlines = [], [], [], [], {}
            for text in part.column("text").to_pylist():
                found, letters = shingles(text)
                node = xxhash.xxh3_64_intdigest(found.tobytes()) >> 1 if len(found) else None
                nodes.append(node)
                sizes.append(len(found))
                for tag, some in parts(found) if len(found) else []:
                    unit = xxhash.xxh3_64_intdigest(f"{node} {tag}") >> 1 if tag > 1 else node
                    if not len(some) or unit in outlines:
                        continue
                    counts = np.bincount(some & (BUCKETS - 1), minlength=BUCKETS)
                    outlines[unit] = (node, len(some), np.minimum(counts, 255).astype(np.uint8).tobytes())
                    # Similar parts have at least this share in common, so they meet in one of the first elements.
                    first = in_order(some, letters[np.searchsorted(found, some)], frequent)
                    first = first[:len(some) - -(-PERCENT * len(some) // 100) + 1]
                    keys.append(first + (tag - 1) * 0x5851F42D4C957F2D % (1 << 63) if tag > 1 else first)
                    owners.append(np.full(len(first), unit, dtype=np.int64))

            def batch(count, **columns):
                types = [part.column("doc_id").type, pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(),
                         pa.int64()]
                return pa.RecordBatch.from_arrays(
                    [pa.array(columns[n], t) if n in columns else pa.nulls(count, t) for n, t in zip(names, types)], names)

            yield batch(part.num_rows, doc_id=part.column("doc_id").to_pylist(), node=nodes, n_shingles=sizes,
                        digest=part.column("digest").to_pylist())
            if not keys:
                continue
            units = list(outlines.values())
            yield batch(len(units), unit=list(outlines), node=[u[0] for u in units], n_shingles=[u[1] for u in units],
                        outline=[u[2] for u in units])
            key, owner = np.concatenate(keys), np.concatenate(owners)
            order = np.lexsort((owner, key))
            key, owner = key[order], owner[order]
            new = np.concatenate([[True], key[1:] != key[:-1]])
            group = np.cumsum(new) - 1
            # Where a large share of these texts meet, they are linked to the smallest, which alone meets the others.
            crowd = np.bincount(group)[group] > max(64, part.num_rows // 20)
            least = owner[new][group]
            yield batch(len(key), unit=owner, key=np.where(crowd & ~new, owner, key), least=pa.array(least, mask=~crowd))
    return describe


def _link_close(batches):
    """Link the sets that meet at a shingle, unless their outlines show that they cannot be similar.

    Rows come sorted by ``key``.  Outlines differ at most as much as their sets
    do.  Sets that are already linked through others are not compared again,
    and each batch reports a set's link to one other only.
    """
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        last = table.column("key")[-1].as_py()
        split = int(np.searchsorted(table.column("key").to_numpy(), last))
        rest = table.slice(split)
        if split:
            yield _links(table.slice(0, split))
    if rest is not None:
        yield _links(rest)


def _links(table: pa.Table) -> pa.RecordBatch:
    key, size = table.column("key").to_numpy(), table.column("n_shingles").to_numpy()
    outline = np.frombuffer(b"".join(table.column("outline").to_pylist()), dtype=np.uint8).reshape(-1, BUCKETS).astype(np.int16)
    nodes, node = np.unique(table.column("node").to_numpy(), return_inverse=True)
    root = np.arange(len(nodes))
    for step in range(1, len(key)):
        i = np.flatnonzero(key[step:] == key[:-step])
        if not len(i):
            break
        i = i[root[node[i]] != root[node[i + step]]]
        apart = np.abs(outline[i] - outline[i + step]).sum(axis=1)
        total = size[i] + size[i + step]
        close = i[np.maximum(apart, np.abs(size[i] - size[i + step])) <= total - 2 * least_overlap(total, 0)]
        for a, b in np.unique(np.stack([root[node[close]], root[node[close + step]]]), axis=1).T:
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while len(close) and (root[root] != root).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])], ["a", "b"])


def _compare(pdf: pd.DataFrame) -> pd.DataFrame:
    """Link the similar texts of one pair of blocks."""
    pdf = pdf.sort_values("node")
    nodes, block, copies = (pdf[c].to_numpy() for c in ("node", "block", "copies"))
    sets = [shingles(text)[0] for text in pdf["text"]]
    size = np.array([len(s) for s in sets])
    near = overlaps(sets) >= least_overlap(size[:, None], size)
    np.fill_diagonal(near, False)
    if pdf["left"].iloc[0] != pdf["right"].iloc[0]:
        near &= block[:, None] != block
    return pd.DataFrame({"node": nodes, "first": nodes[first_connected(near)], "links": near @ copies})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents whose sets of five-word shingles have a Jaccard similarity of at least 0.8.

    1. Equal sets become one node.  All sets list their shingles in one common
       order, and those that may be similar meet at one of their first ones.
    2. Sets that meet and whose outlines allow them to be similar, directly or
       through others, form a cluster.  Only their texts are gathered, once
       per node, in blocks of about ``BLOCK``.
    3. Each pair of a cluster's blocks counts the shingles that its sets share,
       which finds every link between different sets.
    4. Connected components of the links give the groups.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (smallest ``doc_id`` reachable by links) and ``n_links`` (similar rows).
    Null texts and texts without words have no shingles and are linked with
    nothing.  Rows that repeat a ``doc_id`` are linked if their texts are
    similar.  A null ``doc_id`` never names a component.  An
    empty table gives no rows, and other columns are not used.
    """
    return _grouped(docs).drop("digest")


def _grouped(docs: DataFrame) -> DataFrame:
    """``near_duplicates`` with a digest of each text, as identifiers may be null or repeat."""
    spark, workspace = docs.sparkSession, Workspace(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    frequent = _frequent_shingles(texts, docs.count())
    described = workspace.stage(texts.mapInArrow(
        _prefixes(frequent),
        f"doc_id {kind}, node long, n_shingles long, unit long, outline binary, key long, least long, digest long"),
        "described")
    rows = described.where("n_shingles is not null and unit is null").select(
        "doc_id", "node", "n_shingles", "digest")
    nodes = workspace.stage(rows.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_doc"), F.coalesce(F.min_by("digest", "doc_id"), F.min("digest")).alias("first_digest"),
        F.count(F.lit(1)).alias("copies")), "nodes")
    units = workspace.stage(described.where("outline is not null").groupBy("unit").agg(
        *[F.first(c).alias(c) for c in ("node", "n_shingles", "outline")]), "units")

    same = Window.partitionBy("key")
    meeting = workspace.stage(
        described.where("key is not null").select(
            "key", "unit", "least", F.count(F.lit(1)).over(same).alias("n"), F.min("unit").over(same).alias("smallest"),
            F.max(F.col("least").isNotNull()).over(same).alias("crowd"))
        .where("n > 1 or least is not null"), "meeting")
    # Crowds are linked as a star, whatever their outlines say; that only makes clusters larger.
    stars = meeting.where("crowd").select(F.explode(F.array("least", "smallest")).alias("b"), F.col("unit").alias("a"))
    # Large sets also link their parts to themselves, as links in a crowd are between parts.
    stars = stars.where("b is not null").unionAll(units.where("unit != node").select("unit", "node").join(
        stars.select(F.explode(F.array("a", "b")).alias("unit")).distinct(), "unit"))
    # Many unrelated texts may share a common phrase, so no number of sets at a shingle is a reason to link them.
    parts_of_key = F.ceil(F.col("n") / MEETING).cast("int")
    block, other = F.pmod(F.xxhash64("key", "unit"), parts_of_key), F.explode(F.sequence(F.lit(0), parts_of_key - 1))
    pair = F.xxhash64("key", F.least("_block", "_other"), F.greatest("_block", "_other"))
    close = (meeting.where("not crowd").select("key", "unit", "n").join(units, "unit")
             .select("key", "n", *units.drop("unit").columns, block.alias("_block"), other.alias("_other"))
             .withColumn("key", F.when(F.col("n") > MEETING, pair).otherwise(F.col("key"))).drop("n", "_block", "_other")
             .repartition("key").sortWithinPartitions("key").mapInArrow(_link_close, "a long, b long"))
    clusters = workspace.stage(connected_components(
        stars.toDF("a", "b").unionAll(close)), "clusters")

    blocks = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n_blocks"))
    members = workspace.stage(
        nodes.join(clusters, "node").join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")), "members")
    gathered = (likely_in(texts, F.xxhash64("doc_id", "digest"), members, F.xxhash64("first_doc", "first_digest"))
                .join(members, F.col("doc_id").eqNullSafe(F.col("first_doc")) & (F.col("digest") == F.col("first_digest")))
                .groupBy("node", "component", "n_blocks", "block", "copies").agg(F.min("text").alias("text")))
    pairs = gathered.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))).select(
        "node", "component", "block", "copies", "text",
        F.least("block", "_other").alias("left"), F.greatest("block", "_other").alias("right"))
    found = workspace.stage(pairs.groupBy("component", "left", "right").applyInPandas(
        _compare, "node long, first long, links long"), "found")

    groups = connected_components(found.select(F.col("node").alias("a"), F.col("first").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (nodes.join(groups, "node", "left").join(links, "node", "left")
             .withColumn("_group", F.coalesce("component", "node")))
    names = named.groupBy("_group").agg(F.min("first_doc").alias("component_id"))
    labels = workspace.stage(named.join(names, "_group").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "labels")
    return rows.join(labels, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "digest")


@packs_columns
def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` that name their group of near-duplicates, with all their columns."""
    others = Workspace(docs.sparkSession).stage(
        _grouped(docs).where("not doc_id <=> component_id")
        .select(F.col("doc_id").alias("_other"), F.col("digest").alias("_digest")).distinct(), "others")
    doubtful, sure = (likely_in(docs, F.xxhash64("doc_id", F.xxhash64("text")), others, F.xxhash64("_other", "_digest"),
                                inside=side) for side in (True, False))
    same = F.col("doc_id").eqNullSafe(F.col("_other")) & (F.xxhash64("text") == F.col("_digest"))
    return sure.unionByName(doubtful.join(others, same, "left_anti"))
