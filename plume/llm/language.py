"""Language identification with unigram models that sum over all segmentations.

Every language has probabilities for the pieces of one fixed vocabulary. The probability of a word is
the sum over all ways to cut it into pieces, worked out letter by letter by a forward pass, and words are
independent. Piece probabilities are learned by expectation maximisation from texts of known language.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plume.llm.tables import read_table, stored

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"

# Texts of each language that a model is fitted on, at most (about; chosen by a hash).
TRAINING_TEXTS = 500
PASSES = 2

# Probability of a letter that no piece covers.
UNKNOWN = 1e-7

# Letters of a word at most; longer words are judged in parts.
WORD_LETTERS = 40

# Characters of text that are judged together, about; a longer text is judged alone.
JUDGED_CHARACTERS = 1_000_000

# Words whose probabilities a Python worker remembers.
REMEMBERED = 400_000

_WORD = re.compile(r"[^\W\d_]+")


def read_vocabulary(path: str) -> list[str]:
    """Lower-case pieces of letters from a file of base64-encoded pieces, one with its rank per line.

    A piece that starts a word keeps its leading space. Single letters are never missing, since the
    models give unknown ones a small probability of their own.
    """
    pieces = set()
    with open(path, "rb") as lines:
        for line in lines:
            piece = base64.b64decode(line.split()[0]).decode("utf-8", "ignore").lower()
            if piece.strip().isalpha() and piece[1:].isalpha() | (len(piece) == 1):
                pieces.add(piece)
    return sorted(pieces)


def letter_runs(text: str) -> Iterator[str]:
    """Every run of letters. Signs such as ½, ² or Ⅷ are numbers and end a run."""
    for word in _WORD.findall(text):
        if word.isalpha():
            yield word
        else:
            yield from "".join(c if c.isalpha() else " " for c in word).split()


def words_of(text: str | None) -> list[str]:
    """The lower-case words of a text, letters only, each after a space that marks its start."""
    return [
        f" {word[at : at + WORD_LETTERS]}"
        for word in letter_runs((text or "").lower())
        for at in range(0, len(word), WORD_LETTERS)
    ]


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, the row of every piece, and a table of probabilities by row and language.

    Row 0 stands for pieces outside the vocabulary and holds zeros.
    """

    languages: list[str]
    pieces: dict[str, int]
    table: np.ndarray

    @cached_property
    def longest(self) -> int:
        """Letters of the longest piece."""
        return max(map(len, self.pieces), default=0)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Words of equal length together, with their places in the list."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    order = np.argsort(lengths, kind="stable")
    for places in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(words) else []:
        yield places, [words[i] for i in places]


def _piece_rows(words: list[str], model: LanguageModel) -> dict[tuple[int, int], np.ndarray]:
    """For words of one length, the row of the piece between every two places, where any word has one."""
    found = {}
    for end in range(1, len(words[0]) + 1):
        for start in range(max(0, end - model.longest), end):
            rows = [model.pieces.get(word[start:end], 0) for word in words]
            if any(rows):
                found[start, end] = np.array(rows)
    return found


def _forward(size: int, rows: dict[tuple[int, int], np.ndarray], table: np.ndarray, count: int) -> np.ndarray:
    """Probability of every prefix of `count` words, summed over its segmentations, by language."""
    sums = np.zeros((size + 1, count, table.shape[1]))
    sums[0] = 1.0
    for end in range(1, size + 1):
        sums[end] = UNKNOWN * sums[end - 1]
        for start in range(end):
            if (start, end) in rows:
                sums[end] += sums[start] * table[rows[start, end]]
    return sums


def word_scores(words: list[str], model: LanguageModel) -> np.ndarray:
    """Log probability of every word in every language."""
    scores = np.zeros((len(words), len(model.languages)))
    for places, group in _by_length(words):
        sums = _forward(len(group[0]), _piece_rows(group, model), model.table, len(group))
        scores[places] = np.log(np.maximum(sums[-1], 1e-300))
    return scores


def expected_pieces(words: list[str], counts: np.ndarray, language: int, model: LanguageModel) -> np.ndarray:
    """How often each piece is expected in counted words of a language, over all segmentations."""
    table = model.table[:, [language]]
    expected = np.zeros(len(table))
    for places, group in _by_length(words):
        size, rows = len(group[0]), _piece_rows(group, model)
        ahead = _forward(size, rows, table, len(group))[:, :, 0]
        weight = counts[places] / np.maximum(ahead[-1], 1e-300)
        behind = np.zeros_like(ahead)
        behind[size] = 1.0
        for start in range(size - 1, -1, -1):
            behind[start] = UNKNOWN * behind[start + 1]
            for end in range(start + 1, size + 1):
                if (start, end) in rows:
                    rest = table[rows[start, end], 0] * behind[end]
                    behind[start] += rest
                    expected += np.bincount(rows[start, end], ahead[start] * rest * weight, len(expected))
    return expected


@F.pandas_udf(T.ArrayType(T.StringType()))
def _words(texts: pd.Series) -> pd.Series:
    return texts.map(words_of)


def fit_languages(texts: DataFrame, vocabulary: list[str], per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """A model from texts of known language (doc_id, text, lang); rows without a language are left out.

    It learns from a bounded number of texts per language, so its size does not grow with the table.
    """
    known = texts.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, np.zeros((1, 0)))
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, per_language / size)).otherwise(share)
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    counted = sample.select("lang", F.explode(_words("text")).alias("word")).groupBy("lang", "word").count()
    # The sample is small, so it is spread over all cores explicitly.
    words = stored(counted.repartition(texts.sparkSession.sparkContext.defaultParallelism))
    table = np.full((len(vocabulary) + 1, len(languages)), 1 / len(vocabulary))
    table[0] = 0.0
    model = LanguageModel(languages, {piece: row for row, piece in enumerate(vocabulary, 1)}, table)
    for _ in range(PASSES):
        model = _improved(words, model)
    return model


def _improved(words: DataFrame, model: LanguageModel) -> LanguageModel:
    """Piece probabilities from the pieces expected in counted words (lang, word, count)."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, lang in enumerate(shared.value.languages):
                part = batch[batch["lang"] == lang]
                n = expected_pieces(list(part["word"]), part["count"].to_numpy(), language, shared.value)
                rows = np.flatnonzero(n)
                yield pd.DataFrame({"language": language, "piece": rows, "n": n[rows]})

    expected = words.mapInPandas(expect, "language int, piece int, n double")
    # At most one row for each language and piece of the fixed vocabulary.
    table = np.full_like(model.table, 0.01)
    for row in expected.groupBy("language", "piece").agg(F.sum("n").alias("n")).collect():
        table[row["piece"], row["language"]] += row["n"]
    table[0] = 0.0
    return LanguageModel(model.languages, model.pieces, table / table.sum(axis=0))


class LanguageJudge:
    """Language and score of texts, remembering the words it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.known: dict[str, int] = {}
        self.scores = np.zeros((1024, len(model.languages)))

    def _rows(self, words: list[str]) -> np.ndarray:
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, set(words)
        while len(self.known) + len(new) > len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        new = list(new)
        self.scores[len(self.known) : len(self.known) + len(new)] = word_scores(new, self.model)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        return np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))

    def judge(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its posterior probability.

        Texts without letters are undetermined, with a score of 0.
        """
        words = [words_of(text) for text in texts]
        if not self.model.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        rows = self._rows([word for own in words for word in own])
        judged, at = [], 0
        for own in words:
            if not own:
                judged.append((UNDETERMINED, 0.0))
                continue
            total = self.scores[rows[at : at + len(own)]].sum(axis=0)
            at += len(own)
            best = int(np.argmax(total))
            judged.append((self.model.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return judged


def predict_language(model: LanguageModel, text: str = "text"):
    """Column with the language and score of a text column."""

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        judge = LanguageJudge(model)
        for texts in batches:
            # Texts are judged together, about a million characters at a time.
            sizes = texts.map(lambda text: len(text or "")).cumsum() // JUDGED_CHARACTERS
            judged = [j for _, group in texts.groupby(sizes.to_numpy(), sort=False) for j in judge.judge(list(group))]
            yield pd.DataFrame(judged, columns=["lang", "score"])

    return predict(F.col(text))


def held_out():
    """The third of all documents that no model sees, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Predicted language of every document.

    The vocabulary file lies in `vocabulary_dir`, by default the folder that TOKENIZER_DIR names.
    """
    docs = read_table(spark, folder, "documents")
    vocabulary = read_vocabulary(os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    model = fit_languages(docs.filter(~held_out()), vocabulary)
    judged = docs.select("doc_id", held_out().alias("held_out"), predict_language(model).alias("language"))
    return judged.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")
