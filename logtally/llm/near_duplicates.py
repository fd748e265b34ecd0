"""Joining documents whose shingle sets overlap, by parity sketches.

Every shingle flips one bit of a sketch, so two sketches differ in no more
bits than the sets differ in shingles.  Documents that are alike enough differ
in at most ``d`` shingles, with ``d`` fixed by their size band.  Of the ``d + 1``
fullest parts of either sketch one is then equal: the fullest part that the
documents have in common, since at most ``d`` others come before it.  Documents
are joined on equal parts and verified on their whole sets, so no link is missed
and none is false (but for equal 64-bit hashes of different shingles).

Texts with equal sets are one class throughout.  Each document is first
verified against one that it shares a part with, which joins up large groups of
near copies.  After that only documents that are still apart are compared: pair
by pair where a part has few strays, else in blocks, of which only links that
join something new leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.common import bucketed, documents, stored, text_slices
from logtally.llm.components import components
from logtally.llm.shingles import mixed, shingle_sets


def size_bands(percent: int, most: int = 1 << 40) -> np.ndarray:
    """The smallest set size of each band; sets that can link lie in one band or in neighbours.

    Bands this wide need the fewest parts: of narrower ones more sets need two
    sketches, of wider ones each sketch has more parts.
    """
    starts, growth = [1], max(1.6, 100 / percent)
    while starts[-1] < most:
        starts.append(max(starts[-1] + 1, int(starts[-1] * growth) + 1))
    return np.array(starts)


def part_counts(sizes: np.ndarray, bands: np.ndarray, percent: int) -> np.ndarray:
    """How many parts the sketch of a set has in its own band: one more than the shingles in which two sets of the band can differ."""
    return 2 * (bands[np.searchsorted(bands, sizes, side="right")] - 1) * (100 - percent) // (100 + percent) + 1


PART_BITS = 1 << 24  # so many that different shingles seldom share one; only those set are held


def sketch_parts(shingles: np.ndarray, bands: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the fullest parts of a set's sketch, in its own band and, if it can link there, the next one.

    A tenth more parts are made than are needed, so that nearly empty ones,
    which unrelated texts share by chance, are left out.
    """
    n, out = len(shingles), []
    own = int(np.searchsorted(bands, n, side="right")) - 1
    for band in (own, own + 1) if n and 100 * n // percent >= bands[own + 1] else (own,) if n else ():
        need = int(part_counts(bands[band], bands, percent))
        if need > 1:  # else only equal sets link
            parts = need + -(-need // 10)
            bits, times = np.unique(shingles % np.uint64(PART_BITS * parts), return_counts=True)
            bits = bits[times % 2 == 1]
            held = (bits // np.uint64(PART_BITS)).astype(np.int64)
            hashes = mixed(np.arange(parts, dtype=np.uint64) + np.uint64(band << 40))
            np.add.at(hashes, held, mixed(bits + np.uint64(1)))
            hashes = mixed(hashes)
            out.append(hashes[np.lexsort((hashes, -np.bincount(held, minlength=parts)))[:need]])
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """A sketch of the whole set with about one bit for each shingle, a power of two of them, in words of 64."""
    bits = 1 << max(6, int(len(shingles)).bit_length())
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), _signed(np.concatenate([*parts, np.zeros(0, np.uint64)])))


def _mapped(docs: DataFrame, words: int, schema: str, columns) -> DataFrame:
    """Run ``columns(ids, sets)`` over the shingle sets of slices of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            named = columns(part.column("doc_id").cast(pa.int64()), shingle_sets(part.column("text"), words))
            yield pa.RecordBatch.from_arrays(list(named.values()), names=list(named))

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def class_name(shingles: np.ndarray) -> int | None:
    """A hash of a whole set; an empty one has none."""
    return int(mixed(np.bitwise_xor.reduce(mixed(shingles), keepdims=True) + shingles.sum(keepdims=True)).view(np.int64)[0]) if len(shingles) else None


def classes(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, class`` of every row: equal sets have equal classes, an empty set has none."""
    columns = lambda ids, sets: {
        "doc_id": ids,
        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
        "class": pa.array([class_name(s) for s in sets], pa.int64()),
    }
    return _mapped(docs, words, "doc_id long, n_shingles long, class long", columns)


def class_parts(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``part, class``: the sketch parts of every set, once for the copies that one task reads."""
    bands = size_bands(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        for texts in text_slices(batches, "text"):
            new = {class_name(s): s for s in shingle_sets(texts.column("text"), words) if len(s)}
            parts = {name: sketch_parts(s, bands, percent) for name, s in new.items() if name not in sent}
            sent |= parts.keys()
            names = np.repeat(np.array(list(parts), np.int64), [len(p) for p in parts.values()])
            yield pa.RecordBatch.from_arrays([_signed(np.concatenate([*parts.values(), np.zeros(0, np.uint64)])), pa.array(names)], names=["part", "class"])

    return docs.select("text").mapInArrow(run, "part long, class long")


def first_of_class(sets: DataFrame) -> DataFrame:
    """``class, first, n_shingles``: the smallest id among the documents of each set, and the set's size."""
    return sets.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"))


def shared_parts(parts: DataFrame, firsts: DataFrame) -> DataFrame:
    """``part, doc_id, n_shingles`` for sketch parts that several classes have, each class by its first document.

    A text has hundreds of parts, so they are dealt over twice the usual
    partitions, each of which is sorted in memory.
    """
    of_part = Window.partitionBy("part")
    partitions = 2 * int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = parts.repartition(partitions, "part").withColumns({"_low": F.min("class").over(of_part), "_high": F.max("class").over(of_part)}).where("_low < _high")
    return shared.select("part", "class").distinct().join(firsts, "class").select("part", F.col("first").alias("doc_id"), "n_shingles")


def still_apart(shared: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of ``shared`` whose part has documents that ``links`` do not connect.

    Adds each document's ``group``, how many ``members`` the part has, and its
    first document as ``first``, with its ``main`` group and size ``first_n``.
    """
    groups = components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("_group"))
    members = shared.join(groups, "doc_id", "left").withColumn("group", F.coalesce("_group", "doc_id")).drop("_group")
    first = F.min(F.struct("doc_id", "group", "n_shingles"))
    parts = members.groupBy("part").agg(first.alias("f"), F.count(F.lit(1)).alias("members"), F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    parts = parts.select("part", "members", F.col("f.doc_id").alias("first"), F.col("f.group").alias("main"), F.col("f.n_shingles").alias("first_n"))
    return stored(members.join(parts, "part"), "apart")


def _alike_sizes(a: str, b: str, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _differing(a: str, b: str) -> Column:
    """In how many bits two sketches differ, the wider one folded to the width of the other."""
    width = F.least(F.size(a), F.size(b))
    halves = lambda x: F.zip_with(F.slice(x, F.lit(1), width), F.slice(x, width + 1, width), lambda p, q: p.bitwiseXOR(q))
    narrow = lambda x: F.when(F.size(x) > width, halves(x)).otherwise(F.col(x))
    return F.aggregate(F.zip_with(narrow(a), narrow(b), lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda n, x: n + x)


SLICE = 128  # shingles in a stored row; readers hold thousands of rows at once, so whole sets would take memory by the length of texts


def sliced_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n, bits, shingles``: every set in rows of at most ``SLICE`` shingles.

    The first row of a document also has its sketch; in the others ``bits`` is empty.
    """

    def columns(ids: pa.Array, sets: list[np.ndarray]) -> dict[str, pa.Array]:
        starts = [range(0, max(1, len(s)), SLICE) for s in sets]
        rows = pa.array(np.repeat(np.arange(len(sets)), [len(r) for r in starts]))
        return {
            "doc_id": ids.take(rows),
            "n": pa.array([len(s) for s in sets], pa.int64()).take(rows),
            "bits": _lists([s[:0] if k else parity_bits(s) for s, r in zip(sets, starts) for k in r]),
            "shingles": _lists([s[k : k + SLICE] for s, r in zip(sets, starts) for k in r]),
        }

    return _mapped(docs, words, "doc_id long, n long, bits array<long>, shingles array<long>", columns)


def sketches(sets: DataFrame) -> DataFrame:
    """``doc_id, n, bits`` of every document of ``sliced_sets``."""
    return sets.where(F.size("bits") > 0).select("doc_id", "n", "bits")


def whole_sets(sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id, shingles``: the sets of the ``wanted`` documents, put together from their slices."""
    slices = sets.select("doc_id", "shingles").join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
    return slices.groupBy("doc_id").agg(F.flatten(F.collect_list("shingles")).alias("shingles"))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets share ``percent`` of their union.

    Sketches are compared first: they differ in no more bits than the sets in
    shingles.  Whole sets are sent only for pairs that may still be alike.
    The sizes of a pair must allow a link.
    """
    side = lambda x, rows: rows.select(F.col("doc_id").alias(x), *(F.col(c).alias(f"{x}_{c}") for c in rows.columns[1:]))
    near = pairs.join(side("a", sketches(sets)), "a").join(side("b", sketches(sets)), "b")
    near = near.where(_differing("a_bits", "b_bits") * (100 + percent) <= (F.col("a_n") + F.col("b_n")) * (100 - percent)).select("a", "b")
    near = stored(near, "near")
    whole = near
    for x in "ab":
        whole = whole.join(side(x, whole_sets(sets, near.select(F.col(x).alias("doc_id")))), x)
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    return whole.where(100 * common >= percent * (F.size("a_shingles") + F.size("b_shingles") - common)).select("a", "b")


def _joins(ids: np.ndarray, group: np.ndarray, stray: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between documents of different groups, enough to connect all that are linked; one of each two is a stray."""
    tokens, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    group, links, held = group.copy(), [], np.zeros(len(tokens), dtype=np.int64)
    for i in np.flatnonzero(stray):
        mine = codes[starts[i] : starts[i] + sizes[i]]
        held[mine] = 1
        common = np.add.reduceat(held[codes], starts)
        held[mine] = 0
        alike = 100 * common >= percent * (sizes + sizes[i] - common)
        for j in np.flatnonzero(alike & (group != group[i])):
            if group[j] != group[i]:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def _with_partner(group: np.ndarray, stray: np.ndarray, sizes: np.ndarray, sketches: list[np.ndarray], percent: int) -> np.ndarray:
    """Which documents may be alike with one of another group, as far as sizes and sketches tell; one of each two is a stray."""
    widths, found = np.array([len(b) for b in sketches]), np.zeros(len(sizes), bool)
    for width in np.unique(widths):
        # All sketches of at least this width, the wider ones folded to it.
        wide = np.flatnonzero(widths >= width)
        bits = np.stack([np.bitwise_xor.reduce(sketches[i].reshape(-1, width)) for i in wide])
        narrow, n, own = widths[wide] == width, sizes[wide], group[wide]
        for i in np.flatnonzero(stray[wide]):
            differ = np.bitwise_count(bits ^ bits[i]).sum(axis=1, dtype=np.int64)
            near = (differ * (100 + percent) <= (n + n[i]) * (100 - percent)) & (100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i]))
            near &= (own != own[i]) & (narrow | narrow[i])
            if near.any():
                found[wide[near]] = found[wide[i]] = True
    return found


def links_in_blocks(members: DataFrame, sets: DataFrame, percent: int, block: int) -> DataFrame:
    """``a, b``: links between groups that share a part, found by comparing blocks of its documents.

    ``members`` holds ``part, doc_id, group, stray, members``.  Sketches are
    compared first, and whole sets sent only for documents that may have a
    partner in their block.
    """
    blocks = F.ceil(F.col("members") / block)
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    cells = members.select("part", "doc_id", "group", "stray", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("against"))
    cells = cells.select("part", "doc_id", "group", "stray", F.least("own", "against").alias("low"), F.greatest("own", "against").alias("high"))

    def narrow(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        group, stray, sizes = (cell.column(c).to_numpy() for c in ("group", "stray", "n"))
        found = _with_partner(group, stray, sizes, [np.asarray(b.values).view(np.uint64) for b in cell.column("bits")], percent)
        return cell.drop_columns(["n", "bits"]).filter(pa.array(found))

    def verify(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        ids, group, stray = (cell.column(c).to_numpy() for c in ("doc_id", "group", "stray"))
        found = _joins(ids, group, stray, [np.asarray(s.values).view(np.uint64) for s in cell.column("shingles")], percent)
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], []))], names=["a", "b"])

    in_cell, columns = ["part", "low", "high"], ["part", "low", "high", "doc_id", "group", "stray"]
    cells = cells.join(sketches(sets), "doc_id").select(*columns, "n", "bits")
    cells = stored(cells.groupBy(*in_cell).applyInArrow(narrow, "part long, low long, high long, doc_id long, group long, stray boolean"), "cells")
    return cells.join(whole_sets(sets, cells), "doc_id").groupBy(*in_cell).applyInArrow(verify, "a long, b long")


def similar_links(docs: DataFrame, firsts: DataFrame, words: int, percent: int, few: int = 40, block: int = 1024) -> DataFrame:
    """``a, b``: links between the ``firsts`` of different classes, enough to connect all that are linked."""
    shared = stored(shared_parts(class_parts(docs, words, percent), firsts), "parts")
    needed = stored(shared.select("doc_id").distinct(), "needed")
    sets = bucketed(sliced_sets(docs.join(needed, "doc_id", "left_semi").dropDuplicates(["doc_id"]), words), "doc_id", "sets")

    # Each document with the first one that it shares a part with.
    members = still_apart(shared, docs.sparkSession.range(0).select(F.col("id").alias("a"), F.col("id").alias("b")))
    other = members.where((F.col("group") != F.col("main")) & _alike_sizes("n_shingles", "first_n", percent))
    links = stored(verified(other.groupBy(F.col("doc_id").alias("b")).agg(F.min("first").alias("a")).select("a", "b"), sets, percent), "links")
    members = still_apart(shared, links)

    members = members.withColumn("stray", F.col("group") != F.col("main"))
    strays = members.groupBy("part").agg(F.count_if("stray").alias("strays"))
    members = stored(members.join(strays, "part"), "strays")
    left, right = (members.where(F.col("strays") <= few).select("part", *(F.col(c).alias(f"{x}_{c}") for c in ("doc_id", "n_shingles", "group", "stray"))) for x in "ab")
    pairs = left.where("a_stray").join(right, "part").where((F.col("a_group") != F.col("b_group")) & _alike_sizes("a_n_shingles", "b_n_shingles", percent))
    pairs = pairs.select(F.least("a_doc_id", "b_doc_id").alias("a"), F.greatest("a_doc_id", "b_doc_id").alias("b")).distinct()
    return links.union(verified(pairs, sets, percent)).union(links_in_blocks(members.where(F.col("strays") > few), sets, percent, block))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents link when their shingle sets share ``percent`` of their
    union; the component is the smallest id that links lead to.  Words are
    compared without regard to the case of A-Z.  Texts that are null or
    without words link with nothing.
    """
    sets = stored(classes(docs, words), "classes")
    found = components(similar_links(docs, first_of_class(sets), words, percent))
    joined = first_of_class(sets).join(found, F.col("first") == F.col("node"), "left").select(F.col("class").alias("_class"), F.coalesce("component", "first").alias("component_id"))
    return sets.join(joined, F.col("class") == F.col("_class"), "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of similar ones: the one with the smallest id.

    Of rows that repeat an id one stays.
    """
    groups = similar_documents(docs, words, percent)
    return docs.join(groups.where("component_id = doc_id").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(documents(spark, tables_dir), words=3, percent=90)
