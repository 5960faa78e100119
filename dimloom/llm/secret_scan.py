"""Secrets in whole texts: known patterns, and strings that look random.

Three patterns find secrets by their form: values assigned to a telling name,
access keys and long hexadecimal numbers. Every other run of 20 or more key
characters that holds letters and digits is a candidate. Its encoding is inferred
(hexadecimal, capitals and digits, or base 64), and three tests ask whether it
could be text or an identifier after all:

* chi-squared: is the alphabet, without regard to case, used as evenly as by random characters, and more
  evenly than by written text of that length?
* runs: do capitals, small letters and digits take turns more often than in names and paths? There, words
  make long runs, and even names in mixed case change twice a word only.
* serial correlation: does a character say nothing about the next one?

The first two are standard scores against plain text, and their sum is one again; the third can only
rule a candidate out. Longer strings give smaller p-values; within each range of lengths
the share of false finds is held at ``FALSE_SHARE`` (Benjamini-Hochberg), over the
candidates of all documents.

Positions are code points. Null texts count as empty and rows are independent, so
repeated rows and null ids stay as they are. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.llm.columns import put_back, set_aside

#: Pattern, and what a match must also meet: the group and length that count.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"(AKIA[A-Z0-9]{16,})", 1, 20),
    "hex": (r"([0-9a-f]{24,})", 1, 24),
}
#: A cheap sign that a text may hold a match that counts.
SIGNS = {"assign": r"(?i:passw|secret|token|api_?key)", "access": "AKIA[A-Z0-9]{16}", "hex": "[0-9a-f]{24}"}
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

#: Name, form and alphabet; then, for plain text in it, how often two characters are equal but for case, and
#: the share of characters that begin a new run. In names of the third encoding that is so for two characters a word.
ENCODINGS = (
    ("hex", "[0-9a-f]+", "0123456789abcdef", 0.15, 0.2),
    ("base32", "[A-Z0-9]+", "abcdefghijklmnopqrstuvwxyz0123456789", 0.09, 0.15),
    ("base64", ".+", "abcdefghijklmnopqrstuvwxyz0123456789+/", 0.052, 0.36),
)
#: How much the share of characters that begin a run varies from name to name, times the root of the length.
RUNS_DEVIATION = 0.4
#: Largest serial correlation that still counts as random.
TOLERANCE = 0.9
FALSE_SHARE = 0.05
#: Lengths from which a new range starts.
LENGTHS = (20, 28, 40, 64)
_CHUNK = 256


def _located(df: DataFrame, text: Column, name: str, pattern: str, group: int, sign: str) -> DataFrame:
    """Add ``name``: start, length and counted group of every match, leftmost and not overlapping.

    The text is cut into a gap and a match again and again, so a match starts after
    all earlier gaps and matches. Their lengths are summed by chunks, which keeps the
    work in proportion to the number of matches.
    """
    inner = F.lit(rf"(?s)(.*?)({pattern}|\z)")
    groups = {"gap": 1, "match": 2, "value": 2 + group}
    parts = F.arrays_zip(*(F.regexp_extract_all(text, inner, F.lit(g)).alias(n) for n, g in groups.items()))
    cut = df.withColumn("_parts", F.when(text.rlike(sign), parts))
    measured = cut.withColumn("_sizes", F.transform("_parts", lambda p: F.char_length(p["gap"]) + F.char_length(p["match"])))

    def total(sizes: str, start: Column, n: Column) -> Column:
        return F.aggregate(F.slice(sizes, start + 1, n), F.lit(0), lambda a, x: a + x)

    chunks = F.sequence(F.lit(0), F.floor(F.size("_sizes") / _CHUNK).cast("int"))
    sums = F.transform(chunks, lambda c: total("_sizes", c * _CHUNK, F.lit(_CHUNK)))
    summed = measured.withColumn("_sums", F.when(F.size("_sizes") > 0, sums))

    def place(p: Column, i: Column) -> Column:
        chunk = F.floor(i / _CHUNK).cast("int")
        start = total("_sums", F.lit(0), chunk) + total("_sizes", chunk * _CHUNK, i % _CHUNK) + F.char_length(p["gap"])
        return F.struct(start.alias("start"), F.char_length(p["match"]).alias("length"), p["value"].alias("value"))

    found = F.filter(F.transform("_parts", place), lambda m: m["length"] > 0)
    none = F.expr("cast(array() as array<struct<start:int,length:int,value:string>>)")
    return summed.withColumn(name, F.coalesce(found, none)).drop("_parts", "_sizes", "_sums")


def _tested(df: DataFrame, tokens: str, name: str) -> DataFrame:
    """Add ``name``: start, length and ``p`` of every candidate that holds letters and digits."""
    encodings = ", ".join(
        f"named_struct('form', '^{form}$', 'alphabet', '{alphabet}', 'size', {len(alphabet)}, 'repeats', {repeats}D, 'runs', {runs}D)"
        for _, form, alphabet, repeats, runs in ENCODINGS
    )
    steps = {
        # The encoding, and the place of each character in its alphabet; "-" and "_" stand for "+" and "/".
        "_read": f"""transform(filter({tokens}, t -> t.value rlike '[0-9]' and t.value rlike '[A-Za-z]'),
            t -> named_struct('t', t, 'e', filter(array({encodings}), e -> t.value rlike e.form)[0]))""",
        "_placed": """transform(_read, r -> named_struct('t', r.t, 'n', double(r.t.length), 'size', double(r.e.size), 'repeats', r.e.repeats, 'usual', r.e.runs,
            'plain', double(char_length(translate(r.t.value, '-_=+/', ''))),
            'runs', double(size(regexp_extract_all(translate(r.t.value, '-_=+/', ''), '[A-Z]+|[a-z]+|[0-9]+', 0))),
            'at', transform(split(lower(translate(r.t.value, '-_=', '+/')), ''), c -> instr(r.e.alphabet, c) - 1)))""",
        "_counted": """transform(_placed, r -> named_struct('t', r.t, 'n', r.n, 'size', r.size, 'repeats', r.repeats, 'usual', r.usual, 'plain', r.plain, 'runs', r.runs,
            'squares', aggregate(sequence(0, int(r.size) - 1), 0D, (a, k) -> a + pow(size(filter(r.at, x -> x = k)), 2)),
            'products', aggregate(sequence(1, size(r.at) - 1), 0D, (a, i) -> a + (r.at[i] - (r.size - 1) / 2) * (r.at[i - 1] - (r.size - 1) / 2))))""",
        # Standard scores. Text has a chi-squared value of size - 1 + extra on average.
        "_scored": f"""transform(_counted, r -> named_struct('t', r.t, 'scores', array(
            ((r.squares * r.size / r.n - r.n - (r.size - 1) - r.n * (r.size * r.repeats - 1)) / sqrt(2 * (r.size - 1 + 2 * r.n * (r.size * r.repeats - 1)))
                + (r.usual * (r.plain - 1) - (r.runs - 1)) / ({RUNS_DEVIATION} * sqrt(r.plain - 1))) / sqrt(2),
            abs(12 * r.products / (r.size * r.size - 1)) / sqrt(r.n - 1) - {TOLERANCE} * sqrt(r.n))))""",
        # The share of a normal distribution below the largest score, by the usual logistic approximation.
        name: """transform(_scored, r -> named_struct('start', r.t.start, 'length', r.t.length,
            'p', 1 / (1 + exp(-1.5976 * array_max(r.scores) - 0.07056 * pow(array_max(r.scores), 3)))))""",
    }
    for step, expression in steps.items():
        df = df.withColumn(step, F.expr(expression))
    return df.drop("_read", "_placed", "_counted", "_scored")


def _candidates(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return _tested(_located(documents, text, "_tokens", f"({CANDIDATE})", 1, CANDIDATE), "_tokens", "_candidates").drop("_tokens")


def false_find_limits(documents: DataFrame) -> list[float]:
    """For each range of lengths, the largest p-value that still counts as random.

    The candidates of all documents are counted by range and by tenths of the
    logarithm of their p-value; at most a few hundred counts reach the driver.
    """
    # The outer form keeps texts without candidates, as a filter on them would work out the candidates twice.
    each = _candidates(documents).select(F.explode_outer("_candidates").alias("c"))
    ranges = sum((F.col("c.length") >= n).cast("int") for n in LENGTHS) - 1
    steps = F.least(F.floor(-10 * F.log10("c.p")), F.lit(300)).cast("int")
    counts = each.groupBy(ranges.alias("range"), steps.alias("step")).count().collect()
    limits = [0.0] * len(LENGTHS)
    for at in range(len(LENGTHS)):
        mine = sorted(((r["step"], r["count"]) for r in counts if r["range"] == at), reverse=True)
        total, rank = sum(n for _, n in mine), 0
        for step, n in mine:
            rank += n
            if 10 ** (-step / 10) <= FALSE_SHARE * rank / total:
                limits[at] = 10 ** (-step / 10)
    return limits


def find_secrets(documents: DataFrame, limits: list[float] | None = None) -> DataFrame:
    """``documents`` with ``secrets``: an array of ``start``, ``end``, ``rank`` and ``kind``, in order.

    Kinds are those of ``KINDS`` and ``random``, which may cover the same text as
    another kind. ``limits`` are taken from ``documents`` unless given. A column
    ``secrets`` of the input is replaced.
    """
    limits = false_find_limits(documents) if limits is None else limits
    df, text = _candidates(documents), F.coalesce("text", F.lit(""))
    kinds = []
    for rank, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        df = _located(df, text, f"_{kind}", pattern, group, SIGNS[kind])
        kinds.append((f"filter(_{kind}, m -> char_length(m.value) >= {least})", rank, kind))
    chosen = " ".join(f"when m.length >= {n} then m.p <= {limit}D" for n, limit in reversed(list(zip(LENGTHS, limits))))
    kinds.append((f"filter(_candidates, m -> case {chosen} end)", len(KINDS), "random"))
    spans = ", ".join(
        f"transform({matches}, m -> named_struct('start', m.start, 'end', m.start + m.length, 'rank', {rank}, 'kind', '{kind}'))"
        for matches, rank, kind in kinds
    )
    # Ordered by start, then by kind: no two matches of a kind start at one place.
    order = "(a, b) -> case when a.start != b.start then a.start - b.start else a.rank - b.rank end"
    found = df.withColumn("secrets", F.expr(f"array_sort(concat({spans}), {order})"))
    return found.drop("_candidates", *(f"_{kind}" for kind in KINDS))


def secret_report(documents: DataFrame) -> DataFrame:
    """Counts, a digest of the pattern matches and all spans, one row for each document."""
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = f"filter(secrets, s -> s.rank < {len(KINDS)})"
    return find_secrets(documents.select("doc_id", "text")).selectExpr(
        "doc_id",
        *(f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) n_{kind}" for kind in KINDS),
        f"sha2({listed.format(base)}, 256) base_sha256",
        f"{listed.format('secrets')} spans",
    )


def redact_secrets(documents: DataFrame, tag: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``tag``, and ``n_chars`` counted anew if there is one.

    Spans that overlap are replaced as one. Texts without a secret stay as they are.
    """
    merged = """aggregate(secrets, cast(array() as array<struct<start:int,end:int>>), (a, s) ->
        if(size(a) > 0 and s.start <= element_at(a, -1).end,
           concat(slice(a, 1, size(a) - 1), array(named_struct('start', element_at(a, -1).start, 'end', greatest(element_at(a, -1).end, s.end)))),
           concat(a, array(named_struct('start', s.start, 'end', s.end)))))"""
    cut = f"""concat(array_join(transform(_merged, (s, i) -> substring(text, if(i = 0, 0, _merged[i - 1].end) + 1,
        s.start - if(i = 0, 0, _merged[i - 1].end))), '{tag}'), '{tag}', substring(text, element_at(_merged, -1).end + 1))"""
    rows = set_aside(documents, "text", "n_chars")
    found = find_secrets(rows).withColumn("_merged", F.expr(merged))
    clean = found.withColumn("text", F.expr(f"if(size(secrets) = 0, text, {cut})"))
    if "n_chars" in documents.columns:
        clean = clean.withColumn("n_chars", F.expr("if(size(secrets) = 0, n_chars, char_length(text))"))
    return put_back(clean, rows, documents)
