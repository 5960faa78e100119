"""Quality rules over documents, kept as a ledger of bits.

Every text is measured once and every rule is evaluated once; the ledger holds the
measurements and one bit for each rule that failed. Policies are named, versioned
sets of rules. Applying one, or asking what each of its rules costs, needs the
bits alone, so policies can change without reading a text again.

Words are runs of anything but ASCII white space. Null texts count as empty: they
have no words and fail ``few_words``. Rows are independent, so repeated rows and
null ids stay as they are. Only built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.llm.columns import put_back, set_aside

#: Words in a window that counts as repeated when it occurs twice in a text.
WINDOW = 5

#: A rule's bit is its place in this list: append new rules, never move one.
RULES = {
    "few_words": "measured.n_words < 10",
    "repeated_words": "100 * measured.n_repeat_words > 20 * measured.n_words",
    "symbols": "10 * measured.n_symbols > measured.n_words",
    "capitals": "10 * measured.n_capitals > 3 * measured.word_chars",
    "repeated_lines": "measured.n_lines >= 4 and 2 * measured.n_dup_lines > measured.n_lines",
    "long_words": "measured.word_chars > 40 * measured.n_words",
}


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules; a document that fails any of them is rejected."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << bit for bit, rule in enumerate(RULES) if rule in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_words"))
TRAINING = Policy("training", 1, tuple(RULES))


def measure(documents: DataFrame) -> DataFrame:
    """``documents`` with a struct column ``measured`` that holds the measurements of each text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = documents.withColumns({"_words": F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)), "_lines": lines})
    n_words = F.size("_words")
    hashed = split.withColumn(
        "_windows",
        F.when(
            n_words >= WINDOW,
            F.transform(F.sequence(F.lit(0), n_words - WINDOW), lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW)))),
        ),
    )
    # Most texts repeat no window; the others sort theirs, so that equal windows are neighbours.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = hashed.withColumn(
        "_sorted", F.when(repeats, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    )

    def same(x: Column, i: Column) -> Column:
        return x["h"].eqNullSafe(F.get("_sorted", i)["h"])

    again = F.filter("_sorted", lambda x, i: same(x, i - 1) | same(x, i + 1))
    starts = ordered.withColumn("_starts", F.when(repeats, F.array_sort(F.transform(again, lambda x: x["i"]))))
    # A repeated window adds the words up to the next one, five at most.
    covered = F.aggregate(
        F.transform("_starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - s, F.lit(WINDOW)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    joined = F.array_join("_words", "")
    measured = {
        "n_words": n_words,
        "word_chars": F.char_length(joined),
        "n_symbols": F.char_length(joined) - F.char_length(F.regexp_replace(joined, r"[#*$%&|<>]", "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_lines": F.size("_lines"),
        "n_capitals": F.char_length(joined) - F.char_length(F.regexp_replace(joined, r"\p{Lu}", "")),
    }
    columns = F.struct(*(value.cast("long").alias(name) for name, value in measured.items()))
    return starts.select(*(F.col(f"`{c}`") for c in documents.columns), columns.alias("measured"))


def ledger(documents: DataFrame) -> DataFrame:
    """``documents`` with ``measured`` and ``failed_rules``, a long with one bit for each rule of ``RULES`` that failed.

    They take the place of columns of the same names.
    """
    bits = (f"if({rule}, {1 << bit}L, 0L)" for bit, rule in enumerate(RULES.values()))
    return measure(documents.drop("measured")).withColumn("failed_rules", F.expr(" | ".join(bits)))


def passes(policy: Policy) -> Column:
    """Whether a row of the ledger meets a policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(rows: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy costs, from the bits of the ledger ``rows``.

    ``rule``, ``n_failed`` (documents that fail it), ``n_alone`` (documents that
    would be kept without this rule) and ``n_rejected`` (by the whole policy). The
    ledger is first counted by its bits, so a few rows for each pattern are left.
    """
    failed = F.col("failed")
    patterns = rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy.mask)).alias("failed")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << b).cast("long").alias("bit")) for b, r in enumerate(RULES) if r in policy.rules)))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    return (
        patterns.select("failed", "count", rules.alias("r"))
        .groupBy("r.rule", "r.bit")
        .agg(
            total(failed.bitwiseAND(F.col("r.bit")) != 0).alias("n_failed"),
            total(failed == F.col("r.bit")).alias("n_alone"),
            total(failed != 0).alias("n_rejected"),
        )
        .orderBy("bit")
        .drop("bit")
    )


def quality_report(documents: DataFrame, policy: Policy = TRAINING) -> DataFrame:
    """One row for each document: its base measurements, ``base_failed``, ``failed_rules`` and ``kept`` under ``policy``."""
    return ledger(documents.select("doc_id", "text")).select(
        "doc_id",
        *(f"measured.{n}" for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        (~passes(BASE)).alias("base_failed"),
        "failed_rules",
        (passes(BASE) & passes(policy)).alias("kept"),
    )


def keep_good(documents: DataFrame, policy: Policy = TRAINING) -> DataFrame:
    """The documents that meet the base policy and ``policy``, with their own columns.

    The run reports how many documents it read and kept as the observed metrics
    ``quality_rules``. Observing also keeps the filter above the ledger, which would
    otherwise be worked out again for each rule.
    """
    good = passes(BASE) & passes(policy)
    rows = set_aside(documents, "text")
    counted = ledger(rows).observe("quality_rules", F.count("*").alias("read"), F.count_if(good).alias("kept"))
    return put_back(counted.where(good), rows, documents)
