"""How far the sources of a language differ in their use of words, from joint tables of counts.

For two sources, the joint table says how many terms one has ``i`` times and
the other ``j`` times.  With a column for each source and count level that
marks the terms at that level, all tables of a block of terms are one matrix
product of the columns with themselves.  A table is then priced: every cell adds
its terms times the difference of the two levels' shares.  All arithmetic is
exact.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.common import documents, stored, text_slices

TERM = re.compile(r"[^\x00-\x60\x7B-\x7F]+")  # letters and all beyond ASCII, after A-Z are lower-cased
UNIT = 1_000_000_000  # shares are whole parts of this


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, term, docs, source, n``: partial counts of a term's documents, and of its occurrences by source as two arrays.

    A null term stands for the sources of the language themselves.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 32 << 20):
            counts, held = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
            for lang, source, text in zip(*(part.column(c).to_pylist() for c in ("lang", "source")), pc.ascii_lower(part.column("text"))):
                words = TERM.findall(text.as_py())
                counts[lang][source].update(words)
                held[lang].update(set(words))
            for lang, by_source in counts.items():
                sizes = [1 + len(c) for c in by_source.values()]
                coded = pa.array([t for c in by_source.values() for t in (None, *c)], pa.string()).dictionary_encode("encode")
                codes = coded.indices.to_numpy()
                order = pa.array(np.argsort(codes, kind="stable"))
                offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(codes))]), pa.int32())
                sources = pa.array(by_source.keys(), pa.string()).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
                n = pa.array([n for c in by_source.values() for n in (0, *c.values())], pa.int64())
                terms = coded.dictionary
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": pa.array([lang] * len(terms), pa.string()),
                        "term": terms,
                        "docs": pa.array([held[lang][t] for t in terms.to_pylist()], pa.int64()),
                        "source": pa.ListArray.from_arrays(offsets, sources.take(order)),
                        "n": pa.ListArray.from_arrays(offsets, n.take(order)),
                    }
                )

    filled = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return filled.mapInArrow(run, "lang string, term string, docs long, source array<string>, n array<long>")


def share(count: str, total: str, terms: str) -> Column:
    """A term's smoothed share of a total, in units from 1: the division in two steps, whose products fit a long below 2.8e14 occurrences."""
    whole = f"({total} + 5 * {terms})"
    part = f"31250 * ({count} + 5)"
    return F.expr(f"1 + 32000 * ({part} div {whole}) + 32000 * ({part} % {whole}) div {whole}")


def _levels(counts: np.ndarray, total: int, terms: int) -> tuple[np.ndarray, np.ndarray]:
    """One column for each count that occurs, marking where, and the share each stands for."""
    levels, at = np.unique(counts, return_inverse=True)
    return (at[:, None] == np.arange(len(levels))).astype(np.float32), np.array([1 + UNIT * (int(c) + 5) // (total + 5 * terms) for c in levels], np.int64)


def priced_tables(counts: np.ndarray, totals: list[int], terms: int, widest: int = 2048) -> np.ndarray:
    """The summed differences of shares between all columns of ``counts``, a source in each and a term in each row.

    Takes sources together until they have about ``widest`` levels, which bounds each product.
    """
    sources = counts.shape[1]
    blocks, width = [[]], 0
    for i in range(sources):
        marks, shares = _levels(counts[:, i], totals[i], terms)
        if width and width + len(shares) > widest:
            blocks, width = [*blocks, []], 0
        blocks[-1].append((i, marks, shares))
        width += len(shares)
    joined = [(np.concatenate([m for _, m, _ in b], axis=1), np.concatenate([s for _, _, s in b]), np.repeat([i for i, _, _ in b], [len(s) for _, _, s in b])) for b in blocks]
    out = np.zeros(sources * sources, np.int64)
    for k, (left, left_share, left_source) in enumerate(joined):
        for right, right_share, right_source in joined[k:]:
            tables = left.T @ right  # counts of terms in a block, exact in single precision
            a, b = np.nonzero(tables)
            price = tables[a, b].astype(np.int64) * np.abs(left_share[a] - right_share[b])
            np.add.at(out, left_source[a] * sources + right_source[b], price)
    out = out.reshape(sources, sources)
    return np.maximum(out, out.T)


def source_distances(counts: DataFrame, groups: DataFrame, block: int = 256) -> DataFrame:
    """``lang, source, item, value``: the summed difference of shares between each source and every other of its language.

    ``counts`` holds ``lang, source, term, n`` of the terms that count,
    ``groups`` holds ``lang, source, total, terms``.  Terms are dealt into
    blocks of about ``block``.
    """
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / block))
    per_lang = groups.groupBy("lang").agg(F.first("terms").alias("terms"))
    rows = counts.join(per_lang, "lang").select("lang", F.pmod(F.xxhash64("term"), blocks).alias("block"), "source", "term", "n")
    heads = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))

    def price(key: tuple, rows: pa.Table, heads: pa.Table) -> pa.Table:
        names = heads.column("source").combine_chunks()
        terms = rows.column("term").combine_chunks().dictionary_encode()
        table = np.zeros((len(terms.dictionary), len(names)), np.int64)
        table[terms.indices.to_numpy(), pc.index_in(rows.column("source"), names).to_numpy()] = rows.column("n").to_numpy()
        values = priced_tables(table, heads.column("total").to_pylist(), heads.column("terms")[0].as_py())
        a, b = np.nonzero(~np.eye(len(names), dtype=bool))
        return pa.table({"lang": pa.array([key[0].as_py()] * len(a), pa.string()), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": values[a, b]})

    priced = rows.groupBy("lang", "block").cogroup(heads.groupBy("lang", "block")).applyInArrow(price, "lang string, source string, item string, value long")
    return priced.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    Part ``pair`` ranks the other sources by the summed difference of all term
    shares.  Part ``term`` ranks the ``most_terms`` terms whose share most
    exceeds that in the whole language.  Terms in fewer than ``min_docs`` of a language's
    documents do not count.  A null text, language or source counts as ''.
    """
    partial = stored(term_counts(docs), "terms")
    kept = partial.where("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum(F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b)).alias("all"))
    kept = stored(kept.where(F.col("docs") >= min_docs).drop("docs"), "kept")
    by_source = F.inline(F.arrays_zip("source", "n"))
    each = partial.join(kept, ["lang", "term"]).select("lang", "term", "all", by_source).groupBy("lang", "term", "all", "source")
    each = stored(each.agg(F.sum("n").alias("n")), "counts")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("all").alias("lang_total"))
    totals = each.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    groups = partial.where("term is null").select("lang", F.explode("source").alias("source")).distinct()
    groups = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.select("lang", "source", zero("total"), zero("terms"), zero("lang_total")), "groups")

    pairs = source_distances(each, groups)
    above = each.join(groups, ["lang", "source"]).withColumn("value", share("n", "total", "terms") - share("all", "lang_total", "terms")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    terms = ranked(above.withColumnRenamed("term", "item"), "term").where(F.col("rank") <= most_terms)
    return ranked(pairs, "pair").unionByName(terms)


def document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What sets each source of the documents apart from the others of its language."""
    return source_divergence(documents(spark, tables_dir))
