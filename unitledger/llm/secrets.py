"""Find secrets in texts: a trigram index names the texts worth searching for each rule.

Every match of a rule such as ``secret=...`` holds the trigrams of some fixed
string. Those trigrams form the rule's query: one set of them must be in a text.
The index lists, for each trigram that some query needs, the texts that hold it.
Texts whose postings answer a query are searched with the rule itself. Rules
without a fixed string of three characters are searched for in every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as syntax
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fixed strings of a pattern followed at once; longer lists start anew.
MOST_STRINGS = 100
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    ``sign`` is a pattern that every text with such a match holds. It saves work
    where most texts have matches that are too short.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    sign: str = ""


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]+", least=16, sign=r"[0-9a-f]{16}"),
)
#: Forms of credentials that their issuers document.
KNOWN_FORMS = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("repository_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
)


def strings_of(kind: int, value) -> set[str] | None:
    """All lower-case strings that one part of a pattern can match; None if there are too many to list."""
    if kind is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if kind is syntax.IN and all(k is syntax.LITERAL and v < 128 for k, v in value):
        return {chr(v).lower() for _, v in value}
    if kind is syntax.BRANCH:
        choices = [strings_in(branch) for branch in value[1]]
        return None if None in choices else set().union(*choices)
    if kind is syntax.SUBPATTERN:
        return strings_in(value[-1])
    if kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[1] == 1:
        once = strings_in(value[2])
        return once if once is None or value[0] else once | {""}
    if kind in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    return None


def joined(heads: set[str], tails: set[str] | None) -> set[str] | None:
    if tails is None or len(heads) * len(tails) > MOST_STRINGS:
        return None
    return {head + tail for head, tail in product(heads, tails)}


def strings_in(parts) -> set[str] | None:
    """All strings that parts in a row can match; None if there are too many to list."""
    found: set[str] | None = {""}
    for kind, value in parts:
        found = joined(found, strings_of(kind, value))
        if found is None:
            return None
    return found


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of trigrams, all of one of which are in every text with a match, letter case aside.

    None if the pattern has no fixed string of three characters.
    """
    runs, current = [], {""}
    for kind, value in _parser.parse(pattern):
        strings = strings_of(kind, value)
        longer = joined(current, strings)
        if longer is None:
            runs.append(current)
            longer = strings or {""}
        current = longer
    queries = [{frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run} for run in [*runs, current]]
    best = max(queries, key=lambda query: min(map(len, query)))
    if frozenset() in best:
        return None
    return sorted((held for held in best if not any(other < held for other in best)), key=sorted)


def trigram_index(docs: DataFrame, trigrams: list[str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Postings (trigram, id): the documents whose lower-case text holds each of ``trigrams``."""
    lowered = docs.select(F.col(id_column).alias("id"), F.lower(text_column).alias("text"))
    held = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams)))
    return lowered.select(F.explode(held).alias("trigram"), "id")


def candidate_rules(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(id, kinds): the rules whose trigram query the postings of a document answer."""
    held = index.groupBy("id").agg(F.collect_set("trigram").alias("held"))
    answered = []
    for kind, query in queries.items():
        sets = [F.size(F.array_except(F.array(*map(F.lit, sorted(wanted))), F.col("held"))) == 0 for wanted in query]
        answered.append(F.when(F.array_contains(F.array(*sets), True), F.lit(kind)))
    return held.select("id", F.array_compact(F.array(*answered)).alias("kinds")).where(F.size("kinds") > 0)


def spans_of(text: Column, rule: Rule, rank: int) -> Column:
    """The places of a rule's matches in ``text``, counted in characters, the end not included.

    Matches that are too short are left out after matching, so they still use up their text.
    """
    pattern = F.lit(rule.pattern)
    gaps = F.split(text, rule.pattern, -1)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    checked = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    lengths = F.zip_with(gaps, matches, lambda gap, match: F.struct(F.char_length(gap).alias("gap"), F.char_length(match).alias("match")))
    lengths = F.zip_with(
        lengths, checked, lambda both, part: F.struct(both["gap"].alias("gap"), both["match"].alias("match"), F.char_length(part).alias("part"))
    )

    def add(done: Column, step: Column) -> Column:
        start = done["end"] + step["gap"]
        end = start + step["match"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        spans = F.when(step["part"] >= rule.least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("end"), spans.alias("spans"))

    nothing = F.struct(F.lit(0).alias("end"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(lengths, nothing, add, lambda done: done["spans"])


def scan_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + KNOWN_FORMS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(doc_id, spans): for every row of ``docs`` the secrets in its whole text.

    Spans hold start, rank, end and kind, in the order of start and then of the
    rules; ``rank`` is the rule's place among ``rules``. Spans of one kind do not
    overlap. NULL and empty texts have an empty list. Repeated rows each have
    their own row. Rows without an id are searched with all rules, since the
    index cannot name them. An empty table gives an empty result; other columns
    are not read.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    if indexed:
        trigrams = sorted(set().union(*(wanted for query in indexed.values() for wanted in query)))
        candidates = candidate_rules(trigram_index(texts, trigrams, "id"), indexed)
        texts = texts.join(candidates.withColumnRenamed("id", "candidate"), F.col("id") == F.col("candidate"), "left")
    found = []
    for rank, rule in enumerate(rules):
        worth = F.col("text").rlike(rule.sign or rule.pattern)
        if rule.kind in indexed:
            worth = (F.col("id").isNull() | F.array_contains("kinds", rule.kind)) & worth
        found.append(F.coalesce(F.when(worth, spans_of(F.col("text"), rule, rank)), F.array().cast(SPANS)))
    return texts.select(F.col("id").alias(id_column), F.array_sort(F.flatten(F.array(*found))).alias("spans"))
