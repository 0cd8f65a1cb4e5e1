from collections import Counter

from pyspark.sql import functions as F

from loanatlas.llm import quality
from loanatlas.llm.quality import (
    RULES,
    Rule,
    apply_cascade,
    evaluate_quality,
    order_rules,
)
from tests.llm.corpus import (
    TextGenerator,
    assert_handles_empty_input,
    assert_preserves_columns,
    make_documents_df,
    with_conflicting_columns,
    words,
)
from tests.tables import explain_plan, collect_sorted

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    generator = TextGenerator(1)
    texts = [
        None,
        "",
        " \n\t\n",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a\r\na\r\na\n\n\n \n ",
    ]
    texts += ["😀\xa0é <#>\x0b|\x1c", "ab c d a bc d", generator.prose(70_000)]
    texts += [
        "".join(generator.choices("ab# \n", k=length)) for length in range(0, 200, 5)
    ]
    result = apply_cascade(make_documents_df(spark, enumerate(texts)), [], BASE_METRICS)
    assert collect_sorted(result, "doc_id", *BASE_METRICS) == [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_rule_rejects_its_violation_and_valid_text_passes(spark):
    generator = TextGenerator(2)
    valid_text = generator.prose(120)
    # Texts keyed by a rule name deliberately violate that rule.
    texts = {
        None: valid_text,
        "too_short": generator.prose(49),
        "repetitive": f"{valid_text} {valid_text}",
        "symbols": valid_text.replace(" ", "## "),
        "repeated_lines": valid_text + "\nhome" * 4,
        "word_length": valid_text.replace(" ", "abcdefghijkl "),
        "few_letters": valid_text.replace(" ", " - "),
        "shouting": valid_text.upper(),
        "digits": valid_text.replace(" ", "12345 "),
        "cut_lines": valid_text.replace(" ", "...\n", 2),
        "filler": f"Lorem Ipsum {valid_text}",
    }
    result = apply_cascade(make_documents_df(spark, enumerate(texts.values())), RULES)
    assert collect_sorted(result, "doc_id", "rejected_by") == list(enumerate(texts))


def test_values_exactly_at_thresholds_pass(spark):
    vocabulary = [
        f"word{first}{second}" for first in "abcdefghij" for second in "abcdefghij"
    ]
    texts = [
        vocabulary[:50],
        vocabulary[:25] * 2 + vocabulary[50:],
        vocabulary[:26] * 2 + vocabulary[52:],
    ]
    result = apply_cascade(
        make_documents_df(spark, enumerate(map(" ".join, texts))), RULES
    )
    assert collect_sorted(result, "doc_id", "kept") == [
        (0, True),
        (1, True),
        (2, False),
    ]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("dear", "cheap", "echo", "idle")]
    outcomes = {
        (True, False, False, False): 30,
        (False, True, True, False): 10,
        (False,) * 4: 60,
    }
    steps = order_rules(rules, [9.0, 1.0, 2.0, 0.5], outcomes)
    assert [(step.rule.name, step.rejected) for step in steps] == [
        ("cheap", 0.1),
        ("dear", 0.3),
        ("idle", 0.0),
        ("echo", 0.0),
    ]


def test_cascade_plans_selective_rule_first_and_short_circuits(spark):
    docs_df = make_documents_df(
        spark, enumerate(["short"] * 40 + [TextGenerator(3).prose(60)])
    )
    steps = quality.plan_cascade(
        docs_df, [quality.REPETITIVE, quality.TOO_SHORT], sample_rows=20
    )
    assert [step.rule for step in steps] == [quality.TOO_SHORT, quality.REPETITIVE]

    raising_rule = Rule(
        "trap",
        lambda doc: F.when(doc.text == "short", F.raise_error("reached")).isNotNull(),
    )
    assert (
        apply_cascade(docs_df, [quality.TOO_SHORT, raising_rule]).where("kept").count()
        == 1
    )


def test_blocklist_counts_whole_words_case_insensitively(spark):
    docs_df = make_documents_df(
        spark, enumerate(["fine Spam, fine", "spammer", "spam" + " fine" * 99, None])
    )
    result = apply_cascade(docs_df, [quality.blocklist_rule(["SPAM"])])
    assert collect_sorted(result.where("NOT kept"), "doc_id") == [(0,)]


def test_handles_edge_case_rows_and_conflicting_columns_without_python_udfs(spark):
    valid_text = TextGenerator(4).prose(80)
    rules = RULES[:2]
    docs_df = make_documents_df(
        spark,
        [(None, valid_text), (1, valid_text), (1, valid_text), (2, None), (3, "")],
    )
    result = evaluate_quality(with_conflicting_columns(docs_df), rules, ["n_words"])
    assert collect_sorted(result, "doc_id", "n_words", "kept") == [
        (None, 80, True),
        (1, 80, True),
        (1, 80, True),
        (2, 0, False),
        (3, 0, False),
    ]
    assert not any(
        name in explain_plan(result) for name in ("Python", "InArrow", "InPandas")
    )
    assert_preserves_columns(result, ["n_words", "kept"])
    assert_handles_empty_input(
        spark, lambda empty_df: evaluate_quality(empty_df, rules, []), result
    )
