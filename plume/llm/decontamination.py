"""Finding passages of benchmark items in documents.

Texts are compared as words: A-Z in lower case, every run of digits, letters and non-ASCII characters
is a word. Thirteen consecutive words of an item form a window (an item with fewer words is one
window). All windows are patterns of one Aho-Corasick automaton, which scans the normalised text of a
document once. Match positions are mapped back to words and to characters of the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plume.llm.tables import read_table
from plume.operators.joins import side_size

WINDOW_WORDS = 13

# Bytes of item text behind one automaton (about 60 MB in memory); more items take further scans.
ITEM_BYTES_PER_SCAN = 1_000_000

# Normalises UTF-8 bytes: capitals become lower case, ASCII other than letters and digits a space.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

PASSAGES = "array<struct<start_word:int,end_word:int,start:int,end:int>>"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL).split()


def build_automaton(items: list[tuple[int, str]], window: int = WINDOW_WORDS) -> ahocorasick.Automaton | None:
    """One automaton over the windows of all items; None if no item has a word.

    A pattern is the window's words between single spaces, so it only matches whole words. It leads to the
    ids of all items that hold it, kept once for each distinct window.
    """
    owners: dict[str, set[int | None]] = defaultdict(set)
    length: dict[str, int] = {}
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i : i + window]
            pattern = (b" " + b" ".join(part) + b" ").decode("latin-1")
            owners[pattern].add(item_id)
            length[pattern] = len(part)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for pattern, ids in owners.items():
        automaton.add_word(pattern, (len(pattern), length[pattern], tuple(ids)))
    automaton.make_automaton()
    return automaton


def find_windows(
    text: str | None, automaton: ahocorasick.Automaton | None
) -> tuple[int, list[tuple[int, int]], set[int | None]]:
    """Word count of a text, every window occurrence as (first word, end word), and the items that hold one."""
    words = words_of(text)
    hits: list[tuple[int, int]] = []
    found: dict[int, tuple] = {}
    if automaton is not None and words:
        normal = (b" " + b" ".join(words) + b" ").decode("latin-1")
        counted, place = 0, 0
        for end, (_, n_words, ids) in automaton.iter(normal):
            # Words that end before this match does: one for each space after the first.
            counted += normal.count(" ", place, end + 1)
            place = end + 1
            last = counted - 1
            hits.append((last - n_words, last))
            found[id(ids)] = ids
    return len(words), hits, set().union(*found.values())


def merge_words(hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Word ranges covered by any hit, merged where they touch or overlap."""
    merged: list[list[int]] = []
    for start, end in sorted(hits):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [(a, b) for a, b in merged]


def passages_of(text: str, hits: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """The passages that hits cover: first and end word, and first and end character in the original text."""
    places = [m.span() for m in _WORD.finditer(text)] if hits else []
    return [(a, b, places[a][0], places[b - 1][1]) for a, b in merge_words(hits)]


def scan_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """`docs` with a column `__scan`: n_words, n_hit (words in any window), the items found and their passages.

    Passages have offsets in words and in characters of the original text; those of different parts (see below)
    may overlap. Items without an id are found too and appear as one null among the items.

    The items behind one automaton are bounded in bytes. A larger benchmark is split by item, and
    each part scans the text again within the same pass over the documents, so no shuffle is needed.
    Null and empty texts have no words; items without words are never found.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text is not null")
    parts = max(1, -(-side_size(items)[1] // ITEM_BYTES_PER_SCAN))
    scanned = docs
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        scanned = scanned.withColumn(f"__scan_{part}", _scan(docs.sparkSession, [tuple(r) for r in rows], window)("text"))
    passages, found = (F.concat(*(F.col(f"__scan_{part}.{c}") for part in range(parts))) for c in ("passages", "items"))
    words = F.array_distinct(F.flatten(F.transform("__passages", lambda h: F.sequence(h["start_word"], h["end_word"] - 1))))
    summary = F.struct(
        F.col("__scan_0.n_words").alias("n_words"),
        F.size(words).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(found)).alias("items"),
        F.array_sort(F.array_distinct("__passages")).alias("passages"),
    )
    scanned = scanned.withColumn("__passages", passages).withColumn("__scan", summary)
    return scanned.drop("__passages", *(f"__scan_{part}" for part in range(parts)))


def _scan(spark: SparkSession, items: list[tuple[int, str]], window: int):
    """Column function giving a text's word count, passages and items for one part of the items."""
    shared = spark.sparkContext.broadcast(items)

    @F.pandas_udf(f"n_words long, passages {PASSAGES}, items array<long>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(shared.value, window)
        for texts in batches:
            rows = []
            for text in texts:
                n_words, hits, items = find_windows(text, automaton)
                rows.append((n_words, passages_of(text, hits), list(items)))
            yield pd.DataFrame(rows, columns=["n_words", "passages", "items"])

    return scan


def is_contaminated(scan: str = "__scan"):
    """Contaminated: some words lie in windows, and they are at least a twentieth of all words."""
    n_hit, n_words = F.col(f"{scan}.n_hit"), F.col(f"{scan}.n_words")
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its words inside benchmark windows and the items they come from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scanned = scan_documents(docs, read_table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("__scan.items", lambda i: i.cast("string"))), ",")
    return scanned.select(
        "doc_id",
        "__scan.n_words",
        "__scan.n_hit",
        F.size("__scan.items").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "__scan.passages",
    )
