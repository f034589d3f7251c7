"""Phrases whose words occur together more often than their parts suggest, for each language.

Texts are coded once, in chunks of words. Then one step is repeated. Items that are frequent in the whole
language have ranks, the most frequent ones first, and neighbouring items are counted as pairs. The items are
words at first. After that they are the frequent pairs themselves, ranked anew; two neighbours
overlap in all but one word, so their pair is a phrase that is one word longer. A phrase can only be frequent
if both of its shorter parts are, so nothing is missed.

The table of all pairs is cut into tiles, narrow where ranks are low and wide where words are rare, so that
tiles hold about equally many pairs. A chunk sends each tile the pairs that it has there. The tile
counts them at direct addresses, or as sorted coordinates where it is mostly empty, and tells every chunk
which of its pairs are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plume.llm.tables import read_table, stored

MIN_COUNT = 30
MAX_WORDS = 4
TOP_PHRASES = 2_000
UNKNOWN_LANGUAGE = "und"

# A phrase is dropped if a longer one that contains it has at least this percentage of its occurrences.
CONTAINED_PERCENT = 80
SCORE_SCALE = 2_000_000

# Words of the chunks that a task holds open at once.
CHUNK_WORDS = 1_500_000

# Words of the corpus for each tile, about; the size of ranks that most words lie below, and of the highest rank.
TILE_WORDS = 1_000_000
COMMON_RANK_BITS = 20
MOST_RANKS = 1 << 40

# A tile is counted at direct addresses if it has at most this many of them for each pair it receives.
DENSE_ADDRESSES = 8

# Groups in which the best phrases of a language are looked for before they are ranked together.
RANKING_GROUPS = 32

_PIECE_END, _BLANK = b"\n", b""
_FOLDED = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _PIECE_END * 10
)


def _packed(values: np.ndarray) -> bytes:
    """Compressed 64-bit numbers."""
    return zstandard.compress(values.astype("<i8").tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype="<i8")


class _Numbers(dict):
    """Numbers for words in the order in which they are first looked up; 0 ends a piece of text."""

    def __init__(self):
        super().__init__({_PIECE_END: 0, _BLANK: 1})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def coded_chunks(docs: DataFrame) -> DataFrame:
    """Texts as chunks of word numbers: (lang, chunk, codes, word, n).

    The packed `codes` are -1 between pieces; number i stands for word[i], which occurs n[i] times.
    A null text has no words, and a null language becomes `und`.
    """

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, made = TaskContext.get().partitionId(), 0
        numbers: dict[str, _Numbers] = {}
        coded: dict[str, list[np.ndarray]] = {}

        def closed() -> pd.DataFrame:
            nonlocal made
            rows = []
            for lang, parts in coded.items():
                codes = np.concatenate(parts)
                codes = codes[codes != 1]
                counts = np.bincount(codes, minlength=len(numbers[lang]))[2:]
                codes = np.where(codes, codes - 2, -1)
                rows.append((lang, part << 32 | made, _packed(codes), list(numbers[lang])[2:], counts))
                made += 1
            numbers.clear()
            coded.clear()
            return pd.DataFrame(rows, columns=["lang", "chunk", "codes", "word", "n"])

        held = 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                words = (text.translate(_FOLDED) + _PIECE_END).replace(_PIECE_END, b" \n ").split(b" ")
                known = numbers.setdefault(lang, _Numbers())
                coded.setdefault(lang, []).append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                held += len(words)
                if held > CHUNK_WORDS:
                    yield closed()
                    held = 0
        if coded:
            yield closed()

    texts = docs.select(
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )
    return texts.mapInPandas(code, "lang string, chunk long, codes binary, word array<binary>, n array<long>")


def _words(chunks: DataFrame) -> DataFrame:
    """One row for each chunk and word: (lang, chunk, number, word, n)."""
    items = F.posexplode(F.arrays_zip("word", "n")).alias("number", "item")
    return chunks.select("lang", "chunk", items).select("lang", "chunk", "number", "item.word", "item.n")


def ranked_words(chunks: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Words with at least `min_count` occurrences in their language: (lang, word, n, rank).

    Ranks start at 0 in each language with the most frequent word. They come from one distributed sort: a
    word's rank is its place in its partition plus the sizes of the partitions before.
    """
    counted = _words(chunks).groupBy("lang", "word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
    ordered = stored(counted.orderBy("lang", F.desc("n"), "word").withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    sizes = ordered.groupBy("lang", part.alias("part")).agg(F.count(F.lit(1)).alias("size"), F.min("place").alias("start"))
    before = Window.partitionBy("lang").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each language and partition of the sort.
    starts = sizes.select("lang", "part", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("start")).alias("shift"))
    return (
        ordered.withColumn("part", part)
        .join(F.broadcast(starts), ["lang", "part"])
        .select("lang", "word", "n", (F.col("place") + F.col("shift")).alias("rank"))
    )


def ranked_chunks(chunks: DataFrame, ranked: DataFrame) -> DataFrame:
    """Chunks with the ranks of frequent words, and -1 for all others: (lang, chunk, ranks).

    A chunk gets the ranks of its own words only.
    """

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ranks = []
            for codes, numbers, own in zip(batch["codes"], batch["number"], batch["rank"]):
                codes = _unpacked(codes)
                rank_of = np.full(codes.max(initial=0) + 2, -1)  # the last one serves as number -1
                rank_of[numbers] = own
                ranks.append(_packed(rank_of[codes]))
            yield pd.DataFrame({"lang": batch["lang"], "chunk": batch["chunk"], "ranks": ranks})

    own = (
        _words(chunks)
        .join(ranked.drop("n"), ["lang", "word"])
        .groupBy("chunk")
        .agg(F.collect_list("number").alias("number"), F.collect_list("rank").alias("rank"))
    )
    joined = chunks.select("lang", "chunk", "codes").join(own, "chunk")
    return joined.mapInPandas(rank, "lang string, chunk long, ranks binary")


@lru_cache(maxsize=4)
def tile_edges(growth: float) -> np.ndarray:
    """The first rank of every row of tiles; each is about `growth` times the one before."""
    edges = [0]
    while edges[-1] < MOST_RANKS:
        edges.append(1 + int(edges[-1] * growth))
    return np.array(edges)


class ChunkPairs:
    """The pairs of neighbouring frequent items in a chunk, in the order of their tiles."""

    def __init__(self, ranks: np.ndarray, edges: np.ndarray):
        self.length = len(ranks)
        self.at = np.flatnonzero((ranks[:-1] >= 0) & (ranks[1:] >= 0))
        own, local = np.unique(ranks, return_inverse=True)
        pairs, self.places, self.counts = np.unique(
            local[self.at] << 32 | local[self.at + 1], return_inverse=True, return_counts=True
        )
        first, second = own[pairs >> 32], own[pairs & 0xFFFFFFFF]
        row, column = (np.searchsorted(edges, x, "right") - 1 for x in (first, second))
        self.address = (first - edges[row]) * (edges[column + 1] - edges[column]) + second - edges[column]
        tiles = row << 32 | column
        self.order = np.argsort(tiles, kind="stable")
        self.tiles, starts = np.unique(tiles[self.order], return_index=True)
        self.slices = dict(zip(self.tiles.tolist(), np.split(self.order, starts[1:])))


def tile_requests(chunks: DataFrame, growth: float) -> DataFrame:
    """What every chunk has in each tile: (lang, tile, chunk, address, n), the last two packed."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, chunk, ranks in zip(batch["lang"], batch["chunk"], batch["ranks"]):
                pairs = ChunkPairs(_unpacked(ranks), tile_edges(growth))
                rows = [
                    (lang, tile, chunk, _packed(np.diff(pairs.address[own], prepend=0)), _packed(pairs.counts[own]))
                    for tile, own in pairs.slices.items()
                ]
                yield pd.DataFrame(rows, columns=["lang", "tile", "chunk", "address", "n"])

    return chunks.mapInPandas(split, "lang string, tile long, chunk long, address binary, n binary")


def count_tile(addresses: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct addresses of a tile with `size` of them, their total counts, and the place of every given address."""
    if size <= DENSE_ADDRESSES * len(addresses):
        totals = np.bincount(addresses, weights=counts, minlength=size)
        return np.arange(size), totals.astype(np.int64), addresses
    distinct, places = np.unique(addresses, return_inverse=True)
    return distinct, np.bincount(places, weights=counts, minlength=len(distinct)).astype(np.int64), places


def counted_tiles(requests: DataFrame, growth: float, min_count: int = MIN_COUNT) -> DataFrame:
    """The frequent pairs of every tile, and which of them each chunk has.

    A row with a null chunk lists the tile's frequent pairs, the most frequent first: (lang, tile, first,
    second, n). The others answer a chunk: (lang, tile, chunk, found), where the packed `found` has the place in
    that list for each pair that the chunk asked about, or -1.
    """
    columns = ["lang", "tile", "chunk", "found", "first", "second", "n"]

    def count(group: pd.DataFrame) -> pd.DataFrame:
        lang, tile, edges = group["lang"].iloc[0], int(group["tile"].iloc[0]), tile_edges(growth)
        row, column = tile >> 32, tile & 0xFFFFFFFF
        width = int(edges[column + 1] - edges[column])
        asked = [np.cumsum(_unpacked(a)) for a in group["address"]]
        counts = np.concatenate([_unpacked(n) for n in group["n"]])
        distinct, totals, places = count_tile(np.concatenate(asked), counts, width * int(edges[row + 1] - edges[row]))
        frequent = np.flatnonzero(totals >= min_count)
        frequent = frequent[np.argsort(-totals[frequent], kind="stable")]
        if not len(frequent):
            return pd.DataFrame(columns=columns)
        listed = np.full(len(totals), -1)
        listed[frequent] = np.arange(len(frequent))
        answers = np.split(listed[places], np.cumsum([len(a) for a in asked])[:-1])
        rows = [(lang, tile, c, _packed(f), None, None, None) for c, f in zip(group["chunk"], answers) if f.max() >= 0]
        pairs = distinct[frequent]
        rows.append((lang, tile, None, None, edges[row] + pairs // width, edges[column] + pairs % width, totals[frequent]))
        return pd.DataFrame(rows, columns=columns).astype({"chunk": "Int64"})

    schema = "lang string, tile long, chunk long, found binary, first array<long>, second array<long>, n array<long>"
    return requests.groupBy("lang", "tile").applyInPandas(count, schema)


def paired_chunks(chunks: DataFrame, answers: DataFrame, growth: float) -> DataFrame:
    """Chunks with the ranks of frequent pairs: (lang, chunk, ranks). A pair stands where its first item stood.

    `answers` (chunk, tile, start, found) holds the rank at which each tile's list of pairs starts.
    """

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = []
            for ranks, answers in zip(batch["ranks"], batch["answers"]):
                pairs = ChunkPairs(_unpacked(ranks), tile_edges(growth))
                rank_of = np.full(len(pairs.counts), -1)
                for answer in answers:
                    found = _unpacked(answer["found"])
                    rank_of[pairs.slices[answer["tile"]]] = np.where(found >= 0, found + answer["start"], -1)
                ranks = np.full(pairs.length, -1)
                ranks[pairs.at] = rank_of[pairs.places]
                made.append(_packed(ranks))
            yield pd.DataFrame({"lang": batch["lang"], "chunk": batch["chunk"], "ranks": made})

    own = answers.groupBy("chunk").agg(F.collect_list(F.struct("tile", "start", "found")).alias("answers"))
    return chunks.join(own, "chunk").mapInPandas(rank, "lang string, chunk long, ranks binary")


def frequent_phrases(chunks: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """Phrases of one to `max_words` words with at least `min_count` occurrences: (lang, phrase, n_words, n)."""
    ranked = stored(ranked_words(chunks, min_count))
    word = F.col("word").cast("string")
    named = ranked.select("lang", "rank", "n", word.alias("phrase"), word.alias("last"))
    found = named.select("lang", "phrase", F.lit(1).alias("n_words"), "n")
    # Ranks from r to r times a constant cover about as many words whatever r is, so rows of tiles grow evenly.
    words = ranked.agg(F.sum("n")).first()[0] or 0
    growth = 2 ** (COMMON_RANK_BITS / max(1.0, (words / TILE_WORDS) ** 0.5))
    chunks = stored(ranked_chunks(chunks, ranked))
    for n_words in range(2, max_words + 1):
        tiles = stored(counted_tiles(tile_requests(chunks, growth), growth, min_count))
        lists = tiles.filter("chunk is null")
        before = Window.partitionBy("lang").orderBy(F.desc(F.col("n")[0]), "tile").rowsBetween(Window.unboundedPreceding, -1)
        starts = lists.select("lang", "tile", F.coalesce(F.sum(F.size("n")).over(before), F.lit(0)).alias("start"))
        pairs = F.posexplode(F.arrays_zip("first", "second", "n")).alias("place", "pair")
        ranked = lists.select("lang", "tile", pairs).join(starts, ["lang", "tile"])
        heads = named.select("lang", F.col("rank").alias("first"), "phrase")
        tails = named.select("lang", F.col("rank").alias("second"), "last")
        named = stored(
            ranked.select("lang", (F.col("start") + F.col("place")).alias("rank"), "pair.*")
            .join(heads, ["lang", "first"])
            .join(tails, ["lang", "second"])
            .select("lang", "rank", "n", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last")
        )
        found = found.unionByName(named.select("lang", "phrase", F.lit(n_words).alias("n_words"), "n"))
        if n_words < max_words:
            answers = tiles.filter("chunk is not null").join(starts, ["lang", "tile"])
            chunks = stored(paired_chunks(chunks, answers.select("chunk", "tile", "start", "found"), growth))
    return found


def score_phrases(phrases: DataFrame) -> DataFrame:
    """Phrases of several words that no longer phrase mostly covers: (lang, phrase, a, l, r, score).

    a counts the phrase. Of all ways to cut it in two, the one with the lowest score holds, the earliest of
    equal ones; l and r count its parts.
    """
    words = F.split("phrase", " ")
    several = phrases.filter("n_words > 1").withColumn("words", words)
    joined = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    part = phrases.select("lang", F.col("phrase").alias("part"), "n")
    cuts = (
        several.select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
        .select("lang", "phrase", F.col("n").alias("a"), "k", joined(F.lit(1), F.col("k")).alias("head"), joined(F.col("k") + 1, F.col("n_words")).alias("tail"))
        .join(part.select("lang", F.col("part").alias("head"), F.col("n").alias("l")), ["lang", "head"])
        .join(part.select("lang", F.col("part").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
    )
    # Decimal products, since counts of a large corpus times the scale pass 64 bits.
    score = F.expr(f"cast(a as decimal(20, 0)) * {SCORE_SCALE} div (l + r)")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    starts = F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("start")
    inner = (
        several.filter("n_words > 2")
        .select("*", starts)
        .select("*", F.explode(F.sequence(F.lit(2), F.least(F.col("n_words") - 1, F.col("n_words") - F.col("start") + 1))).alias("size"))
        .select("lang", joined(F.col("start"), F.col("size")).alias("phrase"), "n")
        .groupBy("lang", "phrase")
        .agg(F.max("n").alias("longer"))
    )
    covered = F.expr(f"100 * cast(longer as decimal(20, 0)) >= {CONTAINED_PERCENT} * cast(a as decimal(20, 0))")
    kept = best.join(inner, ["lang", "phrase"], "left").filter(~F.coalesce(covered, F.lit(False)))
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def mine_collocations(docs: DataFrame, top: int = TOP_PHRASES, min_count: int = MIN_COUNT) -> DataFrame:
    """The `top` phrases of two to four words of every language: (lang, rank, phrase, a, l, r, n, score).

    `docs` has text and lang. Letters A-Z count as lower case; phrases never cross punctuation or line ends
    but may overlap. n counts all words of the language. Ties in score go to the more frequent phrase, then
    to the one first in byte order. Repeated rows count each, other columns are ignored, and a table
    without frequent phrases gives no rows.
    """
    chunks = stored(coded_chunks(docs))
    totals = chunks.groupBy("lang").agg(F.sum(F.aggregate("n", F.lit(0).cast("long"), lambda x, y: x + y)).alias("n"))
    scored = score_phrases(stored(frequent_phrases(chunks, min_count)))
    order = (F.desc("score"), F.desc("a"), "phrase")
    # The best of each group first, so that no task orders all phrases of a language.
    within = Window.partitionBy("lang", "group").orderBy(*order)
    grouped = scored.withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_GROUPS)))
    best = grouped.withColumn("rank", F.row_number().over(within)).filter(F.col("rank") <= top).drop("rank", "group")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.filter(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language of the documents."""
    return mine_collocations(read_table(spark, folder, "documents"))
