"""Packing tokenized documents into sequences of a fixed number of tokens.

Only documents longer than a sequence are cut. The others are placed whole: documents above a third
of a sequence are matched in pairs (no three of them fit together), the largest with the largest
that still fits, and shorter documents go, longest first, into the tightest gap that takes them.

The plan needs only the number of pieces of each length, at most one row per length. It says how many
sequences follow each pattern. The pieces of one length are numbered in Spark and look up their
place in the plan, so no step holds all pieces.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized, normalize

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plume.llm.tables import read_table, stored

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
TOKENIZER_FILE = "word_bpe_49k.json"

# Memory for the words whose ids a Python worker remembers, and about what a word takes besides its text and ids.
CACHED_BYTES = 48 << 20
WORD_OVERHEAD = 190

# Pieces of one length that are numbered together.
PIECES_PER_GROUP = 2_000


class WordEncoder:
    """Token ids of texts, made word by word.

    The tokenizer never merges across white space and ignores case, so a text's ids are those of its
    lower-cased words in order, and words that were seen before are looked up.
    """

    def __init__(self, tokenizer_path: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.known: dict[str, bytes] = {}
        self.held = 0
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        words = _folded(text or "").replace("\n", " ").split(" ")
        new = set(words).difference(self.known)
        if new:
            if self.held > CACHED_BYTES:
                self.known, self.held = {}, 0
                new = set(words)
            self._learn(new)
            self.held += sum(5 * len(word) + WORD_OVERHEAD for word in new)
        return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: set[str]) -> None:
        # A comma or full stop after a letter or digit is always a token of its own.
        closed = [w for w in words if w[-1:] in (",", ".") and _ends_in_letter_or_digit(w[:-1])]
        plain = words.difference(closed).union(w[:-1] for w in closed).difference(self.known)
        letters = [w for w in plain if w.isalpha()]
        others = [*plain.difference(letters), ",", "."]
        # Words of letters only are encoded together; nearly all of them end at their only end-of-word mark.
        groups = [letters[at : at + 64] for at in range(0, len(letters), 64)]
        joined = self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        for group, made in zip(groups, joined):
            ids = np.array(made.ids, dtype="<u4")
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
            if len(ends) == len(group):
                self.known.update(zip(group, map(ids.tobytes().__getitem__, map(slice, [0, *ends[:-1]], ends))))
            else:  # a letter came apart into a letter and a mark, which is a word to the tokenizer
                others += group
        for word, made in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = np.array(made.ids, dtype="<u4").tobytes()
        for word in closed:
            self.known[word] = self.known[word[:-1]] + self.known[word[-1]]


def _ends_in_letter_or_digit(word: str) -> bool:
    """Whether it does in the form that the tokenizer splits, where some letters are a letter and a mark."""
    return word[-1:].isalnum() and (word.isascii() or normalize("NFC", word).lower()[-1:].isalnum())


def _folded(text: str) -> str:
    """The text in lower case, or unchanged where folding it before normalisation could change its tokens."""
    lower = text.lower()
    if "<|" in lower:  # special tokens are found before the tokenizer folds the text
        return text
    if text.isascii() or "\u03a3" not in text and is_normalized("NFC", text) and is_normalized("NFC", lower):
        return lower
    return text


@lru_cache(maxsize=1)
def _encoder(tokenizer_path: str) -> WordEncoder:
    """The encoder of a Python worker, which keeps its words from one task to the next."""
    return WordEncoder(tokenizer_path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = True) -> DataFrame:
    """The tokens of every document with a separator id at its end, cut only at multiples of `capacity`.

    Returns (doc_id, piece, start, length, ids_crc32) and, with `keep_ids`, the ids. A null text counts
    as empty and gives one piece that holds the separator.
    """
    end = np.array([SEPARATOR], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoder(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, dtype="<u4").astype(np.int32)) if keep_ids else row)
            yield pd.DataFrame(rows, columns=columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    columns = [field.split()[0] for field in schema.split(", ")]
    return docs.select("doc_id", "text").mapInPandas(cut, schema)


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go.

    Rows are (length, first, last, sequence, copies, offset): pieces number first to last (exclusive)
    of that length fill consecutive sequences from `sequence` on, `copies` in each, from `offset` on.
    """
    left, placed = dict(counts), defaultdict(int)
    plan: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, number of them)
    rooms: list[int] = []  # the keys of `gaps` in order
    sequences = 0

    def place(length: int, sequence: int, bins: int, copies: int, offset: int) -> None:
        first = placed[length]
        placed[length] += bins * copies
        left[length] -= bins * copies
        plan.append((length, first, placed[length], sequence, copies, offset))

    def leave(room: int, sequence: int, bins: int) -> None:
        if room and bins:
            if not gaps[room]:
                insort(rooms, room)
            gaps[room].append((sequence, bins))

    large = sorted(n for n in counts if 3 * n > capacity)
    for length in reversed(large):
        while left[length]:
            at = bisect_left(large, min(length, capacity - length) + 1) - 1
            while at >= 0 and left[large[at]] < 1 + (large[at] == length):
                at -= 1
            other = large[at] if at >= 0 else 0
            bins = left[length] if not other else left[length] // 2 if other == length else min(left[length], left[other])
            if other == length:
                place(length, sequences, bins, 2, 0)
            else:
                place(length, sequences, bins, 1, 0)
                if other:
                    place(other, sequences, bins, 1, length)
            leave(capacity - length - other, sequences, bins)
            sequences += bins

    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                sequence, bins = gaps[room].pop()
                if not gaps[room]:
                    rooms.pop(at)
            else:
                room, sequence, bins = capacity, sequences, -(-left[length] // (capacity // length))
                sequences += bins
            copies = min(room // length, left[length])
            used = min(bins, left[length] // copies)
            place(length, sequence, used, copies, capacity - room)
            leave(room - copies * length, sequence, used)
            leave(room, sequence + used, bins - used)
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """`pieces` (doc_id, piece, length, ...) with sequence_id and offset, its place in that sequence.

    The offsets of a sequence leave no gaps. Pieces of equal length are interchangeable.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    places = pieces.sparkSession.createDataFrame(
        plan, "length long, first long, last long, first_sequence long, copies long, first_offset long"
    )
    # A common length is numbered in several groups, each continuing where the one before it ends.
    groups = max(1, -(-max(counts.values(), default=0) // PIECES_PER_GROUP))
    grouped = pieces.withColumn("__group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        grouped.groupBy("length", "__group")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("length", "__group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start"))
    )
    within = Window.partitionBy("length", "__group").orderBy("doc_id", "piece")
    numbered = grouped.withColumn("__number", F.row_number().over(within) - 1).join(starts, ["length", "__group"])
    number = F.col("__start") + F.col("__number")
    nth = number - F.col("first")
    # The plan has a few rows for each length, whatever the number of documents.
    return (
        numbered.join(F.broadcast(places), "length")
        .filter((number >= F.col("first")) & (number < F.col("last")))
        .select(
            *pieces.columns,
            (F.col("first_sequence") + F.floor(nth / F.col("copies"))).alias("sequence_id"),
            (F.col("first_offset") + nth % F.col("copies") * F.col("length")).alias("offset"),
        )
    )


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces that kept their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document's pieces in sequences of 2,048 tokens.

    The tokenizer file lies in `tokenizer_dir`, by default the folder that TOKENIZER_DIR names.
    """
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize, cut and pack `docs`, without keeping the ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_pieces(stored(token_pieces(docs, path, keep_ids=False)))
