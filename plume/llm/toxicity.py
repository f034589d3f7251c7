"""Toxicity scores from a learned lexicon that also matches misspelled terms.

Terms that mark toxic documents are learned from labels: whole words, and stems that many endings
follow. They form a trie, and a Levenshtein automaton runs over that trie, so one walk through a word's
letters finds the closest term within one edit. Every
match is then judged in its context: matches inside quotation marks, or close after a verb that reports
speech, count less than plain ones, and matches close to each other support one another. A logistic
model turns these figures into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plume.llm.near_duplicates import BITS, MINIMA, SIMILAR_PERCENT, signatures
from plume.llm.tables import read_table, stored

# Labelled documents of each class that a model is fitted on, at most (about; chosen by a hash).
TRAINING_DOCUMENTS = 5_000

# Toxic documents a term must occur in (near copies of one text count once), and how far their number must be
# beyond chance: the log-likelihood ratio against a term that falls on toxic and clean documents alike. Neither
# grows with the number of toxic documents, so terms of rare languages stay.
LEAST_DOCUMENTS = 3
LEAST_EVIDENCE = 5.5
LEAST_LOG_ODDS = 3.0

# Terms shorter than this are matched exactly; longer ones with one edit.
FUZZY_LETTERS = 5

# Letters of a stem; a lexicon names it with a star at its end and matches it without edits.
STEM_LETTERS = range(4, 9)
EDIT_WEIGHT = 0.5

CONTEXT_WORDS = 10
QUOTED_WEIGHT = 0.25
REPORTING = frozenset(
    "said says wrote writes called quoted reported dit écrit selon sagte schrieb laut dijo escribió según".split()
)

# Automaton moves and judged words that a task remembers, and the letters of the longest word among them.
REMEMBERED_MOVES = 200_000
REMEMBERED_WORDS = 150_000
REMEMBERED_LETTERS = 40

_WORD = re.compile(r"\w+")
_MARK = re.compile(r"[\"“”«»„\n]")
_CLOSING = {'"': '"', "“": "”", "«": "»", "„": "“"}


def quoted_spans(text: str) -> list[tuple[int, int]]:
    """(start, end) of the quotations in a text, marks included; each lies within one line.

    The marks are read once from the end, so that every opening mark knows the nearest one that closes it.
    """
    nearest: dict[str, int] = {}
    pairs, spans = [], []
    for found in reversed(list(_MARK.finditer(text))):
        mark, start = found.group(), found.start()
        if mark == "\n":
            nearest = {}
            continue
        close = nearest.get(_CLOSING.get(mark, ""), 0)
        if close > start + 1:
            pairs.append((start, close + 1))
        nearest[mark] = start
    for start, end in reversed(pairs):
        if not spans or start >= spans[-1][1]:
            spans.append((start, end))
    return spans


class LexiconMatcher:
    """Finds the heaviest lexicon term within one edit of a word.

    A state is the set of trie nodes reachable with the letters read so far, each with its fewest edits.
    States and their moves are worked out when first met and then looked up.
    """

    def __init__(self, lexicon: dict[str, float]):
        self.children: list[dict[str, int]] = [{}]
        self.weight: list[float] = [0.0]
        self.fuzzy: list[bool] = [False]  # whether a term that allows an edit lies at or below the node
        self.ends_fuzzy: list[bool] = [False]
        self.stems = {term[:-1]: weight for term, weight in lexicon.items() if term.endswith("*")}
        self.stem_lengths = sorted({len(stem) for stem in self.stems})
        for term, weight in lexicon.items():
            if term.endswith("*"):
                continue
            node, long_enough = 0, len(term) >= FUZZY_LETTERS
            self.fuzzy[0] |= long_enough
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.weight.append(0.0)
                    self.fuzzy.append(False)
                    self.ends_fuzzy.append(False)
                node = self.children[node][letter]
                self.fuzzy[node] |= long_enough
            self.weight[node] = weight
            self.ends_fuzzy[node] = long_enough
        self.letters = {letter for children in self.children for letter in children}
        self._forget()

    def _forget(self) -> None:
        first: dict[int, int] = {0: 0}
        self._skip(first)
        self.states: list[dict[int, int]] = [{}, first]
        self.numbers: dict[frozenset, int] = {frozenset(): 0, frozenset(first.items()): 1}
        self.moves: dict[tuple[int, str], int] = {}
        self.accepts: list[float] = [0.0, 0.0]

    def _skip(self, state: dict[int, int]) -> None:
        """Adds the nodes reached by leaving out one letter of a term."""
        for node in [n for n, edits in state.items() if not edits]:
            for child in self.children[node].values():
                if self.fuzzy[child]:
                    state.setdefault(child, 1)

    def _move(self, number: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, edits in self.states[number].items():
            child = self.children[node].get(letter)
            if child is not None:
                after[child] = min(edits, after.get(child, 1))
            if not edits and self.fuzzy[node]:
                after.setdefault(node, 1)
                for other in self.children[node].values():
                    if self.fuzzy[other]:
                        after.setdefault(other, 1)
        self._skip(after)
        key = frozenset(after.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(after)
            ends = [
                self.weight[n] * (EDIT_WEIGHT if edits else 1.0)
                for n, edits in after.items()
                if self.weight[n] and (not edits or self.ends_fuzzy[n])
            ]
            self.accepts.append(max(ends, default=0.0))
        return self.numbers[key]

    def match(self, word: str) -> float:
        """Weight of the best matching term, halved for an edit; 0 without a match."""
        stem = max((self.stems.get(word[:size], 0.0) for size in self.stem_lengths if len(word) > size), default=0.0)
        if len(self.moves) > REMEMBERED_MOVES:
            self._forget()
        state = 1
        for letter in word:
            move = (state, letter if letter in self.letters else "")
            state = self.moves.get(move, -1)
            if state < 0:
                state = self.moves[move] = self._move(*move)
            if not state:
                return stem
        return max(stem, self.accepts[state])


class TextJudge:
    """Figures of a text that the logistic model weighs."""

    def __init__(self, lexicon: dict[str, float]):
        self.matcher = LexiconMatcher(lexicon)
        self.judged: set[str] = set()
        self.weights: dict[str, float] = {}

    def features(self, text: str | None) -> tuple[float, float, float]:
        """Weight of all matches, of the densest context window, and of all matches per 100 words."""
        text = (text or "").lower()
        words = _WORD.findall(text)
        distinct = set(words)
        if len(self.judged) > REMEMBERED_WORDS:
            self.judged, self.weights = set(), {}
        new = distinct - self.judged
        for word in new:
            weight = self.matcher.match(word)
            if weight:
                self.weights[word] = weight
        self.judged.update(word for word in new if len(word) <= REMEMBERED_LETTERS)
        if self.weights.keys().isdisjoint(distinct):
            return 0.0, 0.0, 0.0
        matches = self._in_context(text, words)
        total = sum(weight for _, weight in matches)
        densest, running, first = 0.0, 0.0, 0
        for at, weight in matches:
            running += weight
            while matches[first][0] < at - CONTEXT_WORDS:
                running -= matches[first][1]
                first += 1
            densest = max(densest, running)
        return float(np.log1p(total)), float(np.log1p(densest)), min(10.0, 100 * total / len(words))

    def _in_context(self, text: str, words: list[str]) -> list[tuple[int, float]]:
        """(word number, weight) of every match, less where the context says that it is quoted."""
        quoted = quoted_spans(text)
        found, at = [], 0
        for number, place in enumerate(_WORD.finditer(text)):
            weight = self.weights.get(words[number])
            if weight:
                while at < len(quoted) and quoted[at][1] < place.start():
                    at += 1
                inside = at < len(quoted) and quoted[at][0] < place.start()
                if inside or not REPORTING.isdisjoint(words[max(0, number - 3) : number]):
                    weight *= QUOTED_WEIGHT
                found.append((number, weight))
        return found


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon (term to weight) and the logistic model's coefficients, the constant first."""

    lexicon: dict[str, float]
    coefficients: tuple[float, ...]


def _bounded_sample(labelled: DataFrame, per_class: int) -> DataFrame:
    """About `per_class` documents of each label at most, the same ones on every run."""
    sizes = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = F.lit(0.0)
    for label, size in sizes.items():
        share = F.when(F.col("toxic") == label, min(1.0, per_class / size)).otherwise(share)
    return labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))


def candidate_terms(text: str | None) -> list[str]:
    """The distinct words of a text and their stems."""
    words = set(_WORD.findall((text or "").lower()))
    return [*words, *{f"{word[:size]}*" for word in words for size in STEM_LETTERS if len(word) > size}]


@F.pandas_udf(T.ArrayType(T.StringType()))
def _candidate_terms(texts: pd.Series) -> pd.Series:
    return texts.map(candidate_terms)


def copy_groups(sketches: np.ndarray, bands: np.ndarray) -> np.ndarray:
    """A group number for each text of a sample; near copies, by the estimate of their sketches, share one.

    Row i of `sketches` and `bands` belongs to text i. Only texts that agree in a band are compared.
    """
    planes = sketches.view(np.uint64).reshape(len(sketches), BITS, -1)
    most = (1 - 1 / 2**BITS) * (1 - SIMILAR_PERCENT / 100) * MINIMA
    group = np.arange(len(sketches))
    order = np.argsort(bands, axis=None, kind="stable")
    starts = np.flatnonzero(np.diff(bands.ravel()[order], prepend=0))
    for bucket in np.split(order // bands.shape[1], starts[starts > 0]):
        for text in bucket:
            other = bucket[group[bucket] != group[text]]
            if not len(other):
                continue
            differ = np.bitwise_or.reduce(planes[other] ^ planes[text], axis=1)
            near = other[np.bitwise_count(differ).sum(axis=1) <= most]
            group[np.isin(group, group[near])] = group[text]
    return group


def with_origins(sample: DataFrame) -> DataFrame:
    """`sample` with the group of near copies that a text belongs to (origin), and whether it has others (copied).

    The sample has a bounded number of texts, so their sketches are grouped in one place. A text without
    words is a group of its own.
    """
    key = F.xxhash64("text")
    rows = signatures(sample.select(key.alias("doc_id"), "text").distinct()).filter("bands is not null").collect()
    width = MINIMA * BITS // 64
    sketches = np.array([r["sketch"] for r in rows], dtype=np.int64).reshape(-1, width)
    groups = copy_groups(sketches, np.array([r["bands"] for r in rows], dtype=np.int64).reshape(len(rows), -1)) if rows else []
    sizes = Counter(int(g) for g in groups)
    origins = [(r["doc_id"], rows[g]["doc_id"], sizes[int(g)] > 1) for r, g in zip(rows, groups)]
    known = sample.sparkSession.createDataFrame(origins, "key long, origin long, copied boolean")
    joined = sample.withColumn("key", key).join(F.broadcast(known), "key", "left")
    return joined.withColumns({"origin": F.coalesce("origin", "key"), "copied": F.coalesce("copied", F.lit(False))}).drop("key")


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Terms that occur in toxic documents (text, toxic, origin, copied) far more often than in others.

    Texts of one origin count once, so that the chance words of a text gain nothing from its copies.
    """
    toxic, clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    total = sample.select("toxic", "origin").distinct().agg(toxic.alias("toxic"), clean.alias("clean")).first()
    term = F.explode(_candidate_terms("text")).alias("term")
    of_copies = sample.filter("copied").select("toxic", "origin", term).distinct()
    counts = (
        sample.filter("not copied")
        .select("toxic", "origin", term)
        .unionByName(of_copies)
        .groupBy("term")
        .agg(toxic.alias("in_toxic"), clean.alias("in_clean"))
        .filter(F.col("in_toxic") >= LEAST_DOCUMENTS)
    )
    odds = F.log((F.col("in_toxic") + 0.5) / ((total["toxic"] or 0) + 1)) - F.log((F.col("in_clean") + 0.5) / ((total["clean"] or 0) + 1))
    share = ((total["toxic"] or 0) + 0.5) / ((total["toxic"] or 0) + (total["clean"] or 0) + 1)
    found = F.col("in_toxic") + F.col("in_clean")
    in_clean = F.when(F.col("in_clean") > 0, F.col("in_clean") * F.log(F.col("in_clean") / (found * (1 - share)))).otherwise(0.0)
    evidence = F.col("in_toxic") * F.log(F.col("in_toxic") / (found * share)) + in_clean
    best = counts.withColumn("odds", odds).filter((F.col("odds") >= LEAST_LOG_ODDS) & (evidence >= LEAST_EVIDENCE))
    return {r["term"]: float(r["odds"]) for r in best.orderBy("term").collect()}


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Ridge-penalised logistic regression by Newton steps; both classes weigh the same.

    Where the examples teach nothing (one class only, or no match in any of them), a text without matches
    scores low and matches raise the score.
    """
    if not len(labels) or labels.min() == labels.max() or not features.any():
        return (-4.0, 1.0, 1.0, 0.5)
    x = np.column_stack([np.ones(len(features)), features])
    importance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    penalty = np.diag([1e-3] + [1e-1] * features.shape[1])
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (importance * (labels - p)) - penalty @ beta
        curvature = (x.T * (importance * p * (1 - p))) @ x + penalty
        beta += np.clip(np.linalg.solve(curvature, gradient), -5, 5)
    return tuple(float(b) for b in beta)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """A model from documents (doc_id, text) and labels (doc_id, toxic).

    Rows without a label and held-out documents are left out. Without any toxic example the lexicon is
    empty and every text scores low.
    """
    known = labels.filter(F.col("toxic").isNotNull() & ~held_out()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    # The sample has a bounded number of rows, so only those texts move. Copies of a text count once.
    chosen = docs.select("doc_id", "text").join(F.broadcast(_bounded_sample(known, per_class)), "doc_id")
    sample = stored(with_origins(stored(chosen.select("text", "toxic").distinct())))
    # The lexicon and the logistic model see different halves, so that terms that mark a few
    # documents by chance get no undue trust.
    half = F.pmod(F.xxhash64("origin", F.lit("half")), F.lit(2))
    held = learn_lexicon(sample.filter(half == 0))
    rows = sample.filter(half == 1).select("toxic", _features(held)("text").alias("f")).collect()
    features = np.array([[r["f"]["total"], r["f"]["densest"], r["f"]["density"]] for r in rows]).reshape(-1, 3)
    return ToxicityModel(learn_lexicon(sample), _fit_logistic(features, np.array([r["toxic"] for r in rows])))


def _features(lexicon: dict[str, float]):
    @F.pandas_udf("total double, densest double, density double")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        judge = TextJudge(lexicon)
        for texts in batches:
            yield pd.DataFrame([judge.features(text) for text in texts], columns=["total", "densest", "density"])

    return features


def toxicity_score(model: ToxicityModel, text: str = "text"):
    """Column with the score of a text column, from 0 to 1; null and empty texts have no matches."""
    features = _features(model.lexicon)(F.col(text))
    names = ("total", "densest", "density")
    terms = [F.lit(b) * features[name] for b, name in zip(model.coefficients[1:], names)]
    return 1 / (1 + F.exp(-(F.lit(model.coefficients[0]) + terms[0] + terms[1] + terms[2])))


def held_out():
    """The fifth of all documents that no model sees, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def scored_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
