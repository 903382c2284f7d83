"""Tests for resampling sources to their target sizes in a data mixture."""

import random
import re
from collections import Counter
from itertools import accumulate

import pytest

from nightledger.llm.mixing import Mixture
from tests.llm.corpus import documents
from tests.support import physical_plan, recorded_plans, rows_of, to_pandas

MIXTURE = Mixture((5, 2, 1), budget=1.5)


def make_corpus(sizes_by_source):
    sizes = (
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    )
    return [
        (doc_id, " w" * size, None, source)
        for doc_id, (source, size) in enumerate(sizes)
    ]


def test_redistributes_source_shortfall_by_weight(spark):
    # In code point order, the sources get weights 5, 2, 1 and 5 of a 1,500-word budget. Three of them hit their cap.
    rows = make_corpus(
        {"\U0001f3e0": [10] * 49, "Ａ": [10] * 35, "Z": [10], None: [10] * 15}
    )
    plan = to_pandas(MIXTURE.plan(documents(spark, rows)))
    targets = plan.groupby(plan.source.fillna("null")).target.first().to_dict()
    assert targets == pytest.approx(
        {"Z": 20, "null": 300, "Ａ": 700, "\U0001f3e0": 480}
    )


def test_sources_are_within_one_document_of_target_regardless_of_partitioning(spark):
    rng = random.Random(2)
    counts = {"a": 40, "b": 3000, "c": 500, "d": 7, "e": 300}
    rows = make_corpus(
        {
            source: [int(rng.lognormvariate(3, 1.5)) for _ in range(n)]
            for source, n in counts.items()
        }
    )
    with recorded_plans(spark) as query_plans:
        plan_df = MIXTURE.plan(documents(spark, rows))
    plan = to_pandas(plan_df)

    assert plan["size"].sum() * 1.5 == pytest.approx(
        plan.groupby("source").target.first().sum()
    )
    assert (
        (plan.copies - plan.target / plan.source_size).abs() < 1
    ).all() and plan.copies.max() == 2
    for _, source_plan in plan.groupby("source"):
        assert (
            abs(source_plan.taken.sum() - source_plan.target.iloc[0])
            <= source_plan["size"].max()
        )
    actual = rows_of(
        MIXTURE.apply(documents(spark, rows[::-1]).repartition(5)), "doc_id", "copies"
    )
    assert Counter(actual) == Counter(
        {(row.doc_id, "extra"): row.copies for row in plan.itertuples()}
    )
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*query_plans, physical_plan(plan_df)])
    )


def test_handles_named_weights_and_edge_case_rows(spark):
    rows = [
        (1, None, None, "blank"),
        (2, " ", None, "blank"),
        (3, "a b"),
        (3, "a b"),
        (None, "a"),
        (4, "a", None, "x"),
    ]
    plan_df = Mixture({"blank": 1, None: 1}).plan(documents(spark, rows))
    assert rows_of(plan_df, "doc_id", "size", "target") == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 3),
        (4, 1, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert MIXTURE.apply(documents(spark, [])).count() == 0


def test_systematic_sampling_uses_one_offset_per_source(spark):
    plan = to_pandas(
        MIXTURE.plan(
            documents(spark, make_corpus({name: range(1, 60) for name in "abcd"}))
        )
    ).sort_values("size")
    for _, source_plan in plan.groupby("source"):
        cumulative_expected = accumulate(source_plan.target / source_plan.source_size)
        # Each prefix's surplus of copies constrains the offset to [surplus, surplus + 1).
        surpluses = [
            0,
            *(
                actual - expected
                for actual, expected in zip(
                    accumulate(source_plan.copies), cumulative_expected
                )
            ),
        ]
        assert max(surpluses) < min(surpluses) + 1
