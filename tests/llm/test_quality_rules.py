from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql.functions import col, isnotnull

from assaylake.llm.decision_list import learn_decision_list
from assaylake.llm.queries import quality_verdicts
from assaylake.llm.text_statistics import COUNT_COLUMNS, RATIO_COLUMNS, text_statistics
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_corpus_df,
    with_doc_ids,
    make_edge_case_rows,
)
from tests.support.frames import assert_same_rows, create_df
from tests.support.plans import get_physical_plan

EXAMPLES_SCHEMA = "x double, y double, reject double, bad boolean"
STATISTIC_COLUMNS = ["x", "y", "reject"]


def compute_text_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_examples(seed: int, noise: float) -> list[tuple]:
    rng = random.Random(seed)
    points = [(rng.random(), rng.uniform(-1, 1), rng.random()) for _ in range(3000)]
    return [
        (x, y, z, ((x > 0.6 and y <= -0.2) or z > 0.9) != (rng.random() < noise))
        for x, y, z in points
    ]


def test_counts_match_brute_force():
    rng = random.Random(1)
    texts = (
        "".join(rng.choices(["a ", "b\n", "é# ", "\n"], [6, 2, 1, 1], k=size))
        for size in range(0, 200, 2)
    )
    rows = with_doc_ids(texts) + make_edge_case_rows()
    result = text_statistics(create_corpus_df(rows))
    assert_same_rows(
        result.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *compute_text_counts(text)) for doc_id, text in rows],
    )
    assert_extra_columns_preserved(result.collect(), "n_words")
    assert set(result.filter("text IS NULL").select(*RATIO_COLUMNS).first()) == {0}


def test_statistics_tokenize_once_without_python_udfs():
    plan = get_physical_plan(
        text_statistics(create_corpus_df(make_edge_case_rows())), "formatted"
    )
    assert plan.count(r"[^\x20\x09-\x0D]+, 0)") == 1 and "Python" not in plan


def test_learns_conjunction_and_threshold_from_noisy_labels():
    model = learn_decision_list(
        create_df(generate_examples(1, noise=0.02), EXAMPLES_SCHEMA),
        STATISTIC_COLUMNS,
        col("bad"),
    )
    assert {
        frozenset(c.statistic for c in rule.conditions) for rule in model.rules[:2]
    } == {
        frozenset({"x", "y"}),
        frozenset({"reject"}),
    }
    predictions_df = create_df(
        generate_examples(2, noise=0), EXAMPLES_SCHEMA
    ).withColumn("rule", model.first_match())
    assert predictions_df.filter("bad != (rule IS NOT NULL)").count() < 60
    sql_predicate = " OR ".join(f"({rule})" for rule in model.rules)
    assert predictions_df.filter(f"({sql_predicate}) != (rule IS NOT NULL)").isEmpty()


def test_rules_are_independent_of_order_and_partitioning_and_skip_missing_values():
    rows = [(float(x), float(x), 0.0, x > 20) for x in range(40)] * 2
    rows += [
        (None, None, None, False),
        (float("nan"), float("nan"), float("inf"), False),
        (1.0, 1.0, 1.0, None),
    ]
    model = learn_decision_list(
        create_df(rows, EXAMPLES_SCHEMA), STATISTIC_COLUMNS, col("bad")
    )
    assert model == learn_decision_list(
        create_df(rows[::-1], EXAMPLES_SCHEMA).repartition(5),
        STATISTIC_COLUMNS,
        col("bad"),
    )
    assert (
        model.rules
        and create_df(rows[-3:], EXAMPLES_SCHEMA)
        .filter(isnotnull(model.first_match()))
        .isEmpty()
    )


def test_learns_no_rules_from_empty_or_single_class_data():
    for rows in ([], [(float(x), 0.0, 0.0, False) for x in range(9)]):
        model = learn_decision_list(
            create_df(rows, EXAMPLES_SCHEMA), STATISTIC_COLUMNS, col("bad")
        )
        assert (
            not model.rules
            and create_df(rows, EXAMPLES_SCHEMA)
            .filter(isnotnull(model.first_match()))
            .isEmpty()
        )


def test_query_returns_exact_counts_and_agrees_with_labels(
    spark, typical_archive, typical_rows
):
    results_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, typical_archive).collect()
    }
    for doc in typical_rows("documents"):
        n_words, *_, n_repeat_words = counts = compute_text_counts(doc["text"])
        base_failed = n_words < 20 or 100 * n_repeat_words > 30 * n_words
        assert results_by_id[doc["doc_id"]][1:7] == (*counts, base_failed) and not (
            base_failed and results_by_id[doc["doc_id"]].kept
        )
    labelled_results = [
        (results_by_id[label["doc_id"]], label["quality"])
        for label in typical_rows("labels")
    ]
    assert sum(
        row.kept != quality for row, quality in labelled_results if not row.base_failed
    ) <= 0.01 * len(labelled_results)
