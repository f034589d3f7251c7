"""How far the sources of each language differ in the words they use.

An inverted index is built in one pass. Every task counts the terms of its texts in memory until its block is
full, and then writes the block as a run sorted by term. Terms belong to shards by their hash; each shard
merges its runs into one list of counts by source for every term.

Sources are compared by smoothed term probabilities. Most terms are missing in most sources and so have the
probability that a source gives to an unseen term. The comparison starts from there, and only terms
that occur in one source or both add their correction.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plume.llm.tables import read_table, stored

MIN_DOCUMENTS = 3
PROBABILITY_SCALE = 1_000_000_000
TOP_TERMS = 200

# Terms of sources that a task holds in memory before it writes a run.
BLOCK_POSTINGS = 400_000

# Bytes of text for each shard of the terms.
SHARD_BYTES = 16 << 20

# Letters stay, A-Z in lower case; every other ASCII character ends a term.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def sorted_runs(docs: DataFrame, shards: int, block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """Runs of postings in the order of their terms: (lang, shard, term, source, n, n_docs), all but the first two arrays."""

    def run(counts: dict, holders: dict) -> pd.DataFrame:
        split = defaultdict(list)
        for (lang, source), terms in counts.items():
            n_docs = holders[lang, source]
            for term, n in terms.items():
                split[lang, zlib.crc32(term) % shards].append((term, source, n, n_docs[term]))
        rows = [(*key, *map(list, zip(*sorted(postings)))) for key, postings in split.items()]
        return pd.DataFrame(rows, columns=["lang", "shard", "term", "source", "n", "n_docs"])

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, holders, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                terms = text.translate(_TERMS).split(b" ")
                group = counts[lang, source]
                held -= len(group)
                group.update(terms)
                holders[lang, source].update(set(terms))
                held += len(group)
                if held > block_postings:
                    yield run(counts, holders)
                    counts, holders, held = defaultdict(Counter), defaultdict(Counter), 0
        if counts:
            yield run(counts, holders)

    schema = "lang string, shard int, term array<binary>, source array<string>, n array<long>, n_docs array<long>"
    return docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInPandas(index, schema)


def merged_index(runs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Terms that at least `min_documents` documents of a language hold: (lang, shard, term, n, source, n_source).

    n counts the term in the language; the last two are arrays with its sources and its count in each.
    """

    def merge(shard: pd.DataFrame) -> pd.DataFrame:
        postings = heapq.merge(*(zip(*run) for run in zip(*(shard[c] for c in ("term", "source", "n", "n_docs")))))
        rows = []
        for term, found in groupby(postings, itemgetter(0)):
            n_docs, by_source = 0, {}
            for _, source, n, holders in found:
                by_source[source] = by_source.get(source, 0) + n
                n_docs += holders
            if term and n_docs >= min_documents:
                rows.append((term, sum(by_source.values()), list(by_source), list(by_source.values())))
        merged = pd.DataFrame(rows, columns=["term", "n", "source", "n_source"])
        return merged.assign(lang=shard["lang"].iloc[0], shard=shard["shard"].iloc[0])

    schema = "lang string, shard int, term binary, n long, source array<string>, n_source array<long>"
    return runs.groupBy("lang", "shard").applyInPandas(lambda shard: merge(shard)[[f.split()[0] for f in schema.split(", ")]], schema)


def _probability(count: Column, total: str) -> Column:
    """Smoothed probability of a term, scaled to an integer above 0. Products pass 64 bits in a large corpus."""
    scaled = (count + 1).cast("decimal(20, 0)") * F.lit(PROBABILITY_SCALE).cast("decimal(10, 0)")
    return 1 + F.call_function("div", scaled, (F.col(total) + F.col("n_terms")).cast("decimal(20, 0)"))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def pair_corrections(index: DataFrame, sources: dict[str, dict[str, tuple[int, int]]]) -> DataFrame:
    """What the terms of each shard add to the distances between sources that share no term: (lang, source, item, added).

    `sources` names the sources of each language with their total count and the language's number of terms.
    """

    def correct(shard: pd.DataFrame) -> pd.DataFrame:
        lang = shard["lang"].iloc[0]
        known = sources[lang]
        numbers = {source: number for number, source in enumerate(known)}
        unseen = np.array([1 + PROBABILITY_SCALE // sum(size) for size in known.values()])
        apart = _distances(unseen[:, None], unseen)
        term = np.repeat(np.arange(len(shard)), shard["source"].map(len))
        source = np.array([numbers[s] for held in shard["source"] for s in held])
        count = np.concatenate(shard["n_source"].to_list())
        p = np.empty_like(count)
        added = np.zeros_like(apart)
        for number, size in enumerate(known.values()):
            own = source == number
            seen, places, times = np.unique(count[own], return_inverse=True, return_counts=True)
            # Whole numbers of any length, since the product can pass 64 bits.
            seen = (1 + PROBABILITY_SCALE * (seen.astype(object) + 1) // sum(size)).astype(np.int64)
            p[own] = seen[places]
            added[number] += (times[:, None] * (_distances(seen[:, None], unseen) - apart[number])).sum(axis=0)
            added[:, number] += (times * (_distances(unseen[:, None], seen) - apart[:, number, None])).sum(axis=1)
        # Terms of both sources: the postings of a term follow one another.
        for step in range(1, len(known)):
            a = np.flatnonzero(term[:-step] == term[step:])
            if not len(a):
                break
            for one, other in ((a, a + step), (a + step, a)):
                s, t = source[one], source[other]
                both = _distances(p[one], p[other]) - _distances(p[one], unseen[t]) - _distances(unseen[s], p[other]) + apart[s, t]
                np.add.at(added, (s, t), both)
        names = list(known)
        rows = [(lang, s, t, int(added[i, j])) for i, s in enumerate(names) for j, t in enumerate(names) if i != j]
        return pd.DataFrame(rows, columns=["lang", "source", "item", "added"])

    return index.groupBy("lang", "shard").applyInPandas(correct, "lang string, source string, item string, added long")


def _distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def source_divergence(docs: DataFrame, top: int = TOP_TERMS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Distances between the sources of a language, and the terms that set each source apart.

    Rows are (lang, source, part, item, value, rank). In part `pair` the item is another source of the
    language and the value its distance, summed over all terms of the language. In part `term` it is a term
    that is likelier in the source than in the language, with its share in that distance; the `top` terms stay.
    Ranks go by value, the highest first, then by item. Null texts, languages and sources count as empty ones.
    A source without terms is compared like any other; repeated rows count each.
    """
    names = ("lang", "source", "text")
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in names))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    index = stored(merged_index(sorted_runs(docs, 1 + size // SHARD_BYTES), min_documents))

    terms = index.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("n").alias("lang_total"))
    held = F.explode(F.arrays_zip("source", "n_source")).alias("held")
    postings = index.select("lang", "term", "n", held).select("lang", "term", "n", "held.*")
    totals = postings.groupBy("lang", "source").agg(F.sum("n_source").alias("total"))
    sources = stored(
        docs.select("lang", "source")
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .join(terms, "lang", "left")
        .na.fill(0, ["total", "n_terms", "lang_total"])
    )
    # One entry for each language and source; the result has a row for every two of them.
    known: dict[str, dict[str, tuple[int, int]]] = defaultdict(dict)
    for row in sources.filter("n_terms > 0").orderBy("lang", "source").collect():
        known[row["lang"]][row["source"]] = (row["total"], row["n_terms"])

    other = sources.select("lang", F.col("source").alias("item"), F.col("total").alias("other_total"))
    added = pair_corrections(index, dict(known)).groupBy("lang", "source", "item").agg(F.sum("added").alias("added"))
    apart = _distance(_probability(F.lit(0), "total"), _probability(F.lit(0), "other_total"))
    pairs = (
        sources.join(other, "lang")
        .filter("source != item")
        .join(added, ["lang", "source", "item"], "left")
        .withColumn("value", F.when(F.col("n_terms") == 0, F.lit(0)).otherwise(F.col("n_terms") * apart + F.col("added")))
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.col("value").cast("long").alias("value"))
    )
    p, q = _probability(F.col("n_source"), "total"), _probability(F.col("n"), "lang_total")
    distinctive = (
        postings.join(F.broadcast(sources), ["lang", "source"])
        .withColumns({"p": p, "q": q})
        .filter("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    best = distinctive.withColumn("rank", rank).filter(F.col("rank") <= top)
    return pairs.withColumn("rank", rank).unionByName(best)


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of the documents, and each source's 200 most distinctive terms."""
    return source_divergence(read_table(spark, folder, "documents"))
