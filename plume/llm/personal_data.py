"""Personal data in texts: fixed formats, and identifiers found by the contexts they appear in.

E-mail and IP addresses, card and phone numbers have formats of their own. They serve as seeds: labels in
front of them, such as "card no:" or "contact =", become patterns. Patterns and the values they introduce
form a graph. A pattern is
trusted as far as its values are, and a value as far as its patterns are, in several rounds. Trusted
patterns then point out values that no fixed format covers.

All steps are built-in functions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plume.llm.tables import read_table, stored

# Patterns in the order in which their kinds are listed. A match never starts inside a run of its first
# characters unless the match before it ends there; saying so, and never giving characters back, keeps
# the time linear on very long runs.
_LOCAL = "A-Za-z0-9._%+-"
FORMATS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:(?<![0-9])|\G)[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# A label of one or two words that ends with a separator, and the value it introduces: groups of digits with
# single spaces between them, six digits or more in all, or six characters or more with a digit or @. Without a
# separator, common words would pass for patterns.
_LABEL = r"(?<!\p{L})\p{L}{2,24}(?: \p{L}{2,24})? ?[=:#] ?[\"']?"
_LABEL_CHARS = 54  # the longest label, and the character before it
_GROUP = r"[+(]*+[0-9][0-9()./-]*+(?![A-Za-z@_%+])"
_GROUPS = rf"(?=(?:[+()./-]*+ ?[+()./-]*+[0-9]){{6}}){_GROUP}(?: {_GROUP})++"
_RUN = r"(?=[A-Za-z._%+()/-]*+[0-9@])[A-Za-z0-9@._%+()/-]{6,}+"
_INTRODUCED = rf"({_LABEL})({_GROUPS}|{_RUN})"

ROUNDS = 3
LEAST_VALUES = 3
LEAST_TRUST = 0.6

SPAN = "struct<start:long,place:int,end:long,kind:string>"


def _is_valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _located(text: Column, pattern: str, wanted, group: int = 0) -> Column:
    """(start, end, value, before) of the matches that `wanted` accepts, in characters, the end exclusive.

    `before` has the last characters in front of a match, as many as a label can have. The text between matches gives the positions, so it is split only where a match is accepted.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("before"), matches.alias("match"))
    none = F.array().cast("array<struct<start:long,end:long,value:string,before:string>>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.length(pair["match"])
        before = F.right(pair["before"], F.lit(_LABEL_CHARS))
        found = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("value"), before.alias("before"))
        kept = F.when(pair["match"].isNotNull() & wanted(pair["match"]), F.concat(state["found"], F.array(found))).otherwise(state["found"])
        return F.struct(F.coalesce(end, start).alias("at"), kept.alias("found"))

    begin = F.struct(F.lit(0).cast("long").alias("at"), none.alias("found"))
    return F.when(F.exists(matches, wanted), F.aggregate(pairs, begin, step, lambda s: s["found"])).otherwise(none)


def _spans_of_kind(text: Column, kind: str) -> Column:
    """Spans of one fixed format, with the kind's place in the order of kinds, the label in front and the value."""
    place = F.lit(list(FORMATS).index(kind))

    def span(s: Column) -> Column:
        return F.struct(
            s["start"].alias("start"),
            place.alias("place"),
            s["end"].alias("end"),
            F.lit(kind).alias("kind"),
            F.lower(F.trim(F.regexp_extract(s["before"], rf"({_LABEL})\z", 1))).alias("pattern"),
            s["value"].alias("value"),
        )

    return F.transform(_located(text, FORMATS[kind], lambda match: _is_valid(kind, match)), span)


def formatted_spans(text: Column) -> Column:
    """Spans of all fixed formats in a text with the labels in front, by start and then in the order of the kinds."""
    return F.array_sort(F.concat(*(_spans_of_kind(text, kind) for kind in FORMATS)))


def introduced_values(text: Column) -> Column:
    """(start, end, pattern, value) of identifier-like values with the label in front of them."""
    found = F.when(text.rlike("[=:#] ?[\"']?[^ ]*[0-9@]"), _located(text, _INTRODUCED, lambda match: F.lit(True)))

    def apart(s: Column) -> Column:
        pattern = F.regexp_extract(s["value"], _INTRODUCED, 1)
        return F.struct(
            (s["start"] + F.length(pattern)).alias("start"),
            s["end"].alias("end"),
            F.lower(F.trim(pattern)).alias("pattern"),
            F.regexp_extract(s["value"], _INTRODUCED, 2).alias("value"),
        )

    return F.transform(found, apart)


def trusted_patterns(mentions: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(pattern, kind, trust) of the patterns that mostly introduce personal data.

    `mentions` has a row for each (pattern, value, kind), the kind being null for values that are no
    seeds. A pattern's trust is the mean trust of its distinct values, lowered for patterns with few
    values. A value that is no seed is trusted as much as its best pattern.
    """
    edges = stored(mentions.groupBy("pattern", "value").agg(F.max("kind").alias("kind")))
    trust = F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0)
    values = edges.withColumn("trust", trust)
    for turn in range(rounds):
        patterns = stored(
            values.groupBy("pattern").agg(
                (F.sum("trust") / (F.count(F.lit(1)) + 1)).alias("pattern_trust"),
                F.count(F.lit(1)).alias("n_values"),
                F.mode("kind").alias("pattern_kind"),
            )
        )
        if turn == rounds - 1:
            break
        best = edges.join(patterns, "pattern").groupBy("value").agg(F.max("pattern_trust").alias("best"))
        values = edges.join(best, "value").withColumn("trust", F.greatest(trust, F.col("best")))
    good = patterns.filter((F.col("pattern_trust") >= LEAST_TRUST) & (F.col("n_values") >= LEAST_VALUES))
    return good.select("pattern", F.col("pattern_kind").alias("kind"), F.col("pattern_trust").alias("trust"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans): spans of fixed formats, and all spans with those found by context.

    Spans found by context take the kind that their pattern mostly introduces, and never overlap one of
    a fixed format. Null and empty texts have no spans. doc_id must be unique.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = stored(docs.select("doc_id", formatted_spans(text).alias("base"), introduced_values(text).alias("introduced")))
    overlapping = F.filter("base", lambda b: (b["start"] < F.col("m.end")) & (b["end"] > F.col("m.start")))
    introduced = scanned.select("doc_id", "base", F.explode("introduced").alias("m")).select(
        "doc_id", "m.*", F.get(overlapping, F.lit(0))["kind"].alias("kind")
    )
    # Labels in front of fixed formats count in any case, also where the value has a form of its own; a value
    # found both ways counts once.
    labelled = scanned.select("doc_id", F.explode(F.filter("base", lambda b: b["pattern"] != "")).alias("b"))
    seeds = labelled.select("doc_id", "b.start", "b.end", "b.pattern", "b.value", "b.kind")
    found = introduced.unionByName(seeds).groupBy("doc_id", "start", "pattern").agg(F.max(F.struct("kind", "end", "value")).alias("m"))
    mentions = stored(found.select("doc_id", "start", "pattern", "m.*"))
    patterns = trusted_patterns(mentions.select("pattern", "value", "kind"))
    place = F.array_position(F.array(*map(F.lit, FORMATS)), F.col("kind")).cast("int") - 1
    found = (
        mentions.filter("kind is null")
        .drop("kind")
        .join(patterns, "pattern")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", place.alias("place"), "end", "kind")).alias("more"))
    )
    spans = F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(f"array<{SPAN}>"))))
    base = F.transform("base", lambda b: F.struct(*(b[name].alias(name) for name in ("start", "place", "end", "kind"))))
    return scanned.select("doc_id", base.alias("base")).join(found, "doc_id", "left").select("doc_id", "base", spans.alias("spans"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data in every document; the counts are those of the fixed formats."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in FORMATS
    ]
    return found.select("doc_id", *counts, F.sha2(_listed("base").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
