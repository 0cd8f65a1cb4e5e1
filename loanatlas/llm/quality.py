"""Apply quality rules as a short-circuit cascade, using only built-in Spark functions.

A document is kept if no rule rejects it, so rule order affects the cost but not which documents
are kept. Each rule is profiled on a sample for run time and rejections. The rule with the most
rejections per second runs first, and the documents it rejects skip the remaining rules.
"""

import time
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanatlas.llm.rows import bind_once, sample_by_hash, text, with_struct_fields
from loanatlas.llm.words import (
    WHITESPACE_CHARS,
    has_word,
    replace_whitespace_with_spaces,
    extract_words,
)
from loanatlas.scratch import materialize, workspace

SYMBOLS = "[#*$%&|<>]"
# Timings below this fraction of the baseline scan time are noise.
_MIN_COST = 0.05


def _make_match_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda content: F.regexp_count(content, F.lit(pattern))


def _non_blank_lines(content: Column) -> Column:
    return F.filter(F.split(content, "\n"), has_word)


def _count_duplicate_lines(content: Column) -> Column:
    return bind_once(
        _non_blank_lines(content),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def _count_repeated_ngram_words(words: Column, size: int = 3) -> Column:
    """Count words in repeated n-grams, using a cheap hash prefilter before comparing the text."""

    def get_ngram(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(size)]

    positions = F.sequence(F.lit(0), F.size(words) - size)
    hashed_ngrams = F.transform(
        positions, lambda pos: F.shiftleft(F.xxhash64(*get_ngram(pos)), 32) + pos
    )
    candidate_positions = F.transform(
        _filter_duplicate_entries(hashed_ngrams, lambda entry: F.shiftright(entry, 32)),
        lambda entry: F.pmod(entry, F.lit(2**32)).cast("int"),
    )
    candidate_ngrams = F.transform(
        candidate_positions,
        lambda pos: F.struct(F.concat_ws(" ", *get_ngram(pos)), pos.alias("place")),
    )
    repeated_positions = _filter_duplicate_entries(
        candidate_ngrams, lambda entry: entry["col1"]
    )["place"]
    covered_positions = F.transform(
        repeated_positions,
        lambda pos: F.array(*(pos + offset for offset in range(size))),
    )
    return F.when(
        F.size(words) > size, F.size(F.array_distinct(F.flatten(covered_positions)))
    ).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries with a duplicate key. Sorting them must make equal keys adjacent."""

    def select_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            matches_prev, matches_next = (
                key(F.get(sorted_entries, index + offset)) == key(entry)
                for offset in (-1, 1)
            )
            return matches_prev | matches_next

        return F.filter(sorted_entries, has_duplicate)

    return bind_once(F.sort_array(entries), select_duplicates)


# Text metrics available to the rules, by name.
METRICS: Mapping[str, Callable[[Column], Column]] = {
    "n_words": lambda content: F.size(extract_words(content)),
    "word_chars": lambda content: F.length(
        F.replace(replace_whitespace_with_spaces(content), F.lit(" "))
    ),
    "n_symbols": _make_match_counter(SYMBOLS),
    "n_digits": _make_match_counter(r"\p{Nd}"),
    "n_capitals": _make_match_counter(r"\p{Lu}"),
    "n_letterless_words": _make_match_counter(
        rf"(?:^|[{WHITESPACE_CHARS}])[^\p{{L}}{WHITESPACE_CHARS}]++(?![^{WHITESPACE_CHARS}])"
    ),
    "n_lines": lambda content: F.size(_non_blank_lines(content)),
    "n_dup_lines": _count_duplicate_lines,
    "n_cut_lines": _make_match_counter(r"(?m)(?:\.\.\.|…) *$"),
    "n_repeat_words": lambda content: bind_once(
        extract_words(content), _count_repeated_ngram_words
    ),
}


@dataclass(frozen=True)
class Document:
    """The input to a rule: ``text``, which is never null, and metrics via ``document[metric]``."""

    text: Column
    measured: Sequence[str] = ()

    def __getitem__(self, metric: str) -> Column:
        if metric in self.measured:
            return F.col(metric)
        return METRICS[metric](self.text).cast("long")


@dataclass(frozen=True)
class Rule:
    """A named predicate that rejects documents. A null result does not reject."""

    name: str
    rejects: Callable[[Document], Column]


TOO_SHORT = Rule("too_short", lambda doc: doc["n_words"] < 50)
REPETITIVE = Rule(
    "repetitive", lambda doc: 100 * doc["n_repeat_words"] > 50 * doc["n_words"]
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", lambda doc: 100 * doc["n_symbols"] > 10 * doc["n_words"]),
    Rule("repeated_lines", lambda doc: 100 * doc["n_dup_lines"] > 50 * doc["n_lines"]),
    Rule(
        "word_length",
        lambda doc: ~F.try_divide(doc["word_chars"], doc["n_words"]).between(2, 12),
    ),
    Rule(
        "few_letters", lambda doc: 100 * doc["n_letterless_words"] > 20 * doc["n_words"]
    ),
    Rule("shouting", lambda doc: 100 * doc["n_capitals"] > 40 * doc["word_chars"]),
    Rule("digits", lambda doc: 100 * doc["n_digits"] > 40 * doc["word_chars"]),
    Rule("cut_lines", lambda doc: 100 * doc["n_cut_lines"] > 50 * doc["n_lines"]),
    Rule("filler", lambda doc: doc.text.rlike("(?i)lorem ipsum")),
)


def blocklist_rule(
    words: Iterable[str], percent: float = 1.0, name: str = "blocklist"
) -> Rule:
    """Build a rule that rejects documents with over ``percent`` blocked words, ignoring case."""
    blocked_words = [word.lower() for word in words]

    def exceeds_threshold(doc: Document) -> Column:
        tokens = F.regexp_extract_all(F.lower(doc.text), F.lit(r"\p{L}+"), 0)
        match_count = F.size(F.filter(tokens, lambda word: word.isin(blocked_words)))
        return 100.0 * match_count > percent * doc["n_words"]

    return Rule(name, exceeds_threshold)


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with the fraction of the sample rejected at this step and its cost."""

    rule: Rule
    rejected: float
    seconds: float


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 500,
) -> list[CascadeStep]:
    """Order the rules by rejections per second, as measured on about ``sample_rows`` documents.

    Metrics in ``report`` are computed for every document anyway, so rule costs exclude them.
    """
    with workspace(docs.sparkSession):
        sample = sample_by_hash(docs.select("doc_id", text()), sample_rows)
        document = Document(F.coalesce("text", F.lit("")), report)
        sample = _with_metrics(sample, document.text, report).repartition(1)
        sample = materialize(
            sample.withColumn("number", F.monotonically_increasing_id())
        )
        scan_seconds, row_ids = min(
            _profile_predicate(sample, F.length(document.text) >= 0) for _ in range(2)
        )
        profiles = [
            _profile_predicate(sample, rule.rejects(document)) for rule in rules
        ]
    outcome_counts = Counter(
        tuple(row_id in rejected_ids for _, rejected_ids in profiles)
        for row_id in row_ids
    )
    costs = [
        max(seconds - scan_seconds, _MIN_COST * scan_seconds) for seconds, _ in profiles
    ]
    return order_rules(rules, costs, outcome_counts)


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    outcome_counts: Mapping[tuple[bool, ...], int],
) -> list[CascadeStep]:
    """Order the rules greedily by rejections per unit cost on the remaining sample.

    ``outcome_counts`` counts the sampled documents for each combination of rule results, so a rule
    gets no credit for documents that an earlier one rejected. Ties go to the cheaper rule.
    """
    sample_size = max(sum(outcome_counts.values()), 1)
    remaining = list(range(len(rules)))
    steps = []
    while remaining:
        rejections = {
            index: sum(
                count for outcome, count in outcome_counts.items() if outcome[index]
            )
            for index in remaining
        }
        best = min(
            remaining,
            key=lambda index: (-rejections[index] / costs[index], costs[index]),
        )
        steps.append(
            CascadeStep(rules[best], rejections[best] / sample_size, costs[best])
        )
        outcome_counts = {
            outcome: count
            for outcome, count in outcome_counts.items()
            if not outcome[best]
        }
        remaining.remove(best)
    return steps


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Apply the rules in the given order, adding the same columns as :func:`evaluate_quality`."""
    content = F.coalesce(text(), F.lit(""))
    document = Document(content, report)
    cascade = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        cascade = cascade.when(rule.rejects(document), rule.name)
    evaluated_docs = with_struct_fields(
        _with_metrics(docs, content, report), F.struct(cascade.alias("rejected_by"))
    )
    return evaluated_docs.withColumn("kept", F.isnull("rejected_by"))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = ("n_words", "word_chars"),
    sample_rows: int = 500,
) -> DataFrame:
    """Add the :data:`METRICS` named in ``report``, plus ``rejected_by`` and ``kept`` columns.

    Reported metrics are computed once and shared by the rules. Other metrics are computed only
    when a rule that needs them is reached.

    The sample only determines rule order; every document is evaluated on its full text.
    ``rejected_by`` names the first rule that rejects, so it may vary between runs if several would.
    Rows are evaluated independently, regardless of their id or any duplicates. A null text is
    treated as empty, which the default rules reject as too short.
    """
    steps = plan_cascade(docs, rules, report, sample_rows)
    return apply_cascade(docs, [step.rule for step in steps], report)


def _with_metrics(
    docs: DataFrame, content: Column, metrics: Sequence[str]
) -> DataFrame:
    metric_cols = [Document(content)[metric].alias(metric) for metric in metrics]
    return with_struct_fields(docs, F.struct(*metric_cols)) if metric_cols else docs


def _profile_predicate(sample: DataFrame, predicate: Column) -> tuple[float, set[int]]:
    """Return the predicate's run time on the sample, in seconds, and the ids of matching rows."""
    matching_rows = sample.filter(predicate).select("number")
    start_time = time.perf_counter()
    row_ids = {row_id for (row_id,) in matching_rows.collect()}
    return time.perf_counter() - start_time, row_ids
