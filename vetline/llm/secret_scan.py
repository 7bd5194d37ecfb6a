"""Secrets in texts: rules as regular expressions, found through a trigram inverted index.

A match of most rules must contain certain trigrams, so each rule carries a Boolean query
over trigrams: any of several sets, each of which must be present in full. The index lists,
for each trigram that some query needs, the documents that hold it. Intersecting these
postings gives each rule's candidates, and only they are searched with its expression. A
rule without mandatory trigrams searches every document.

Everything is DataFrame and SQL work.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from re import _constants as ops
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetline.operators.lineage import LineageCutter


@dataclass(frozen=True)
class Rule:
    """A kind of secret. `pattern` uses only what Java and Python expressions share; a match
    counts if its part `group` has at least `shortest` characters. A pattern may demand the
    length itself only where a shorter match could not hide a later one."""
    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


#: In their order of precedence where spans start together.
BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", group=1, shortest=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    # Up to the END line, or else over the lines of base64 that follow. Possessive repeats
    # keep Java from recursing once per line.
    Rule("keyblock", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
                     r"(?:[^-]*+(?:-[^-]++)*+-{5,}END [A-Z ]*PRIVATE KEY-----"
                     r"|(?:\s*+(?:Proc-Type|DEK-Info): \S++)*+"
                     r"(?:(?:[^A-Za-z0-9+/=-]*+[A-Za-z0-9+/=]{20,}+)++"
                     r"(?:\s++[A-Za-z]*+[0-9+/=][A-Za-z0-9+/=]*+)?)?)"),
    Rule("forge", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{15,}"),
    Rule("signed", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

#: Letters from the most to the least frequent in English; other characters are rarer still.
LETTERS = "etaoinshrdlcumwfgypbvkjxqz"
#: Trigrams that the index keeps of each spelling, the rarest first.
TRIGRAMS_KEPT = 2

#: A part of an expression with more spellings than this counts as "anything".
MOST_SPELLINGS = 64

#: All of these groups must hold; a group holds if all trigrams of one of its sets occur.
TrigramQuery = list[list[frozenset[str]]]


def _spellings(op: object, value: object) -> list[str] | None:
    """All strings that a node of a parsed expression matches; None if too many."""
    if op is ops.LITERAL:
        return [chr(value).lower()]
    if op is ops.IN and all(o is ops.LITERAL for o, _ in value):
        return [chr(v).lower() for _, v in value]
    if op is ops.SUBPATTERN:
        return _sequence(value[-1])
    if op is ops.BRANCH:
        options = [_sequence(branch) for branch in value[1]]
        return None if None in options else [s for option in options for s in option]
    if op is ops.MAX_REPEAT and value[:2] == (0, 1):
        once = _sequence(value[2])
        return None if once is None else ["", *once]
    return None


def _sequence(nodes: object) -> list[str] | None:
    parts = [_spellings(op, value) for op, value in nodes]
    if None in parts:
        return None
    joined = ["".join(p) for p in product(*parts)]
    return joined if len(joined) <= MOST_SPELLINGS else None


def trigram_query(pattern: str) -> TrigramQuery:
    """The trigrams, in lower case, that any text matching `pattern` must contain: each
    stretch of the expression with few spellings asks for the trigrams of one of them."""
    runs: list[list[str]] = [[""]]
    for op, value in regex_parser.parse(pattern):
        options = _spellings(op, value)
        if options is None or len(runs[-1]) * len(options) > MOST_SPELLINGS:
            runs.append([""])
        if options is not None:
            runs[-1] = [a + b for a in runs[-1] for b in options]
    query = [[frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run] for run in runs]
    # A spelling without trigrams asks nothing; one that asks more than another adds nothing.
    return [[s for s in dict.fromkeys(sets) if not any(other < s for other in sets)]
            for sets in query if all(sets)]


def rarest(query: TrigramQuery, kept: int = TRIGRAMS_KEPT) -> TrigramQuery:
    """The query with only the rarest trigrams of each spelling: it lets through a few more
    documents, but far fewer trigrams have to be looked for in every text."""
    def commonness(trigram: str) -> tuple[int, str]:
        return sum(len(LETTERS) - LETTERS.find(c) if c in LETTERS else 0 for c in trigram), trigram

    return [list(dict.fromkeys(frozenset(sorted(s, key=commonness)[:kept]) for s in sets))
            for sets in query]


def trigram_postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: (trigram, doc_id) for each of `trigrams` that a text holds."""
    lowered = documents.select("doc_id", F.lower("text").alias("lowered"))
    held = F.array(*(F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams))
    # For a plain explode Spark first filters by the array's size, so it would look for every
    # trigram twice, and lower the text anew for each.
    return (lowered.select("doc_id", F.array_compact(held).alias("held"))
            .select(F.explode_outer("held").alias("trigram"), "doc_id")
            .filter("trigram is not null"))


def candidates(postings: DataFrame, queries: dict[str, TrigramQuery]) -> DataFrame:
    """(doc_id, kinds): for each document the rules whose trigram query it satisfies."""
    def present(trigrams: frozenset[str]) -> Column:
        wanted = F.array(*map(F.lit, sorted(trigrams)))
        return F.size(F.array_except(wanted, "held")) == 0

    def holds(query: TrigramQuery) -> Column:
        result = F.lit(True)
        for sets in query:
            one = F.lit(False)
            for trigrams in sets:
                one = one | present(trigrams)
            result = result & one
        return result

    merged = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    kinds = F.array_compact(F.array(*(F.when(holds(q), F.lit(k)) for k, q in queries.items())))
    return merged.select("doc_id", kinds.alias("kinds")).filter(F.size("kinds") > 0)


SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"
#: Matches of one text that are gone through together. An array grows by copying, so a text
#: with very many matches is worked off in blocks.
BLOCK = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """An array cut into arrays of BLOCK items; none if it is empty."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
    return F.filter(F.transform(starts, lambda i: F.slice(items, i, BLOCK)), lambda b: F.size(b) > 0)


def _before_each(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, all numbers before it merged (from zero), by an associative
    `merge` such as a sum."""
    zero = F.lit(0).cast("long")

    def running(numbers: Column, first: Column) -> Column:
        start = F.struct(first.alias("at"), F.array().cast("array<bigint>").alias("all"))
        return F.aggregate(numbers, start, lambda done, x: F.struct(
            merge(done["at"], x).alias("at"),
            F.concat(done["all"], F.array(done["at"])).alias("all")), lambda done: done["all"])

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, zero, merge))
        return F.flatten(F.zip_with(blocks, running(totals, zero), running))

    return _let(_blocks(values), joined)


def _matches(rule: Rule, rank: int, text: Column) -> Column:
    """Spans of a rule's matches in the text, leftmost first and not overlapping. Offsets are
    summed from the lengths of the matches and of the text between them."""
    pattern = F.lit(rule.pattern)
    steps = F.zip_with(
        F.transform(F.split(text, rule.pattern, -1), F.length),
        F.zip_with(F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length),
                   F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length),
                   lambda whole, part: F.struct(whole.alias("length"), part.alias("counted"))),
        lambda gap, match: F.struct(gap.cast("long").alias("gap"), match["length"].alias("length"),
                                    match["counted"].alias("counted")))

    def placed(steps: Column) -> Column:
        lengths = F.transform(steps, lambda s: s["gap"] + F.coalesce(s["length"], F.lit(0)))
        return F.zip_with(steps, _before_each(lengths, lambda a, b: a + b), lambda s, at: F.when(
            s["counted"] >= rule.shortest, F.struct(
                (at + s["gap"]).alias("start"), F.lit(rank).alias("rank"),
                F.lit(rule.kind).alias("kind"), (at + s["gap"] + s["length"]).alias("end"))))

    return F.array_compact(_let(steps, placed)).cast(SPANS)


def secret_spans(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans array<struct<start, rank, kind, end>>): the secrets of each document,
    by start, then by the order of `rules`; code points, end exclusive.

    A null or empty text has no spans. One row per input row; an empty table gives none.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return _with_spans(texts, rules).select("row.doc_id", "spans")


def _masked(text: Column, spans: Column, mark: str) -> Column:
    """The text with `mark` for each run of overlapping spans, which come by start."""
    def piece(part: Column, first: Column) -> Callable[[Column], Column]:
        return lambda gap: F.when(gap["start"] < gap["at"], "").otherwise(F.concat(
            F.substr(part, (gap["at"] - first + 1).cast("int"),
                     (gap["start"] - gap["at"]).cast("int")), F.lit(mark)))

    def block_text(gaps: Column) -> Column:
        """A block's gaps and marks, cut from its own part of the text."""
        first, last = gaps[0]["at"], F.element_at(gaps, -1)["start"]
        part = F.substr(text, (first + 1).cast("int"), F.greatest(last - first, F.lit(0)).cast("int"))
        return _let(part, lambda p: F.array_join(F.transform(gaps, piece(p, first)), ""))

    ends = F.transform(spans, lambda s: s["end"])
    gaps = F.zip_with(spans, _before_each(ends, lambda a, b: F.greatest(a, b)), lambda span, at: F.struct(
        at.alias("at"), span["start"].alias("start")))
    rest = F.substr(text, (F.array_max(ends) + 1).cast("int"))
    return F.concat(F.array_join(_let(
        _let(gaps, _blocks), lambda blocks: F.transform(blocks, block_text)), ""), rest)


def mask_secrets(documents: DataFrame, mark: str,
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with each secret, or run of overlapping ones, replaced by `mark`. All rows
    and columns stay; texts without secrets, and null ones, are unchanged."""
    text = F.col("row.text")
    masked = F.when(F.size("spans") > 0, _masked(text, F.col("spans"), mark)).otherwise(text)
    return _with_spans(documents, rules).select(
        *(masked.alias(c) if c == "text" else F.col("row").getField(c).alias(c)
          for c in documents.columns))


def _is_candidate(kind: str) -> Column:
    """Whether `kinds` lists the rule; false, not NULL, for documents without candidates, since
    Spark evaluates what follows NULL AND."""
    return F.coalesce(F.array_contains("kinds", kind), F.lit(False))


def _with_spans(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(row, spans) for each row of `texts`; candidates come from the index over the same texts."""
    queries = {r.kind: rarest(q) for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for sets in q for s in sets for t in s})
    # Saved first: Spark then knows their size, and sends them to every task if they are few
    # instead of shuffling the texts.
    with LineageCutter(texts.sparkSession, "secret_scan") as cut:
        found = cut(candidates(trigram_postings(texts, trigrams), queries), keep=True)
    joined = texts.select(F.struct("*").alias("row")).join(
        found, F.equal_null("row.doc_id", "doc_id"), "left")
    text = F.col("row.text")
    spans = [F.when((_is_candidate(rule.kind) if rule.kind in queries else F.lit(True))
                    & F.rlike(text, F.lit(rule.pattern)), _matches(rule, rank, text))
             .otherwise(F.array().cast(SPANS)) for rank, rule in enumerate(rules)]
    return joined.select("row", F.array_sort(F.concat(*spans)).alias("spans"))
