import random
from collections import Counter, defaultdict

import pytest

from ludex.llm import mixing, queries
from ludex.llm.mixing import MixConfig, mix, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import table_rows


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot"] * 900 + ["B", "a", "", "é", "￿", "🙂", None] * 40 + ["tiny"] * 3
    rows = [("word " * rng.randint(1, 60), source) for source in sources] + [
        (text, "a") for text in EDGE_CASE_TEXTS
    ]
    rows += [(None, "silent"), (generate_text(1, 30_000), "hot")]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)] + [
        (None, "no id", "B"),
        (0, *rows[0]),
    ]


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def brute_force_targets(sizes: Counter, config: MixConfig) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: config.weights[i % len(config.weights)]
        for i, source in enumerate(sources)
    }
    capped_targets = {}
    while True:
        remaining_budget = config.total_share * sizes.total() - sum(
            capped_targets.values()
        )
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source
            for source in targets
            if targets[source] > config.max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | capped_targets
        capped_targets |= {
            source: config.max_epochs * sizes[source] for source in over_cap
        }


def assert_meets_targets(plan: list, rows: list[tuple], config: MixConfig) -> None:
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], count_words(row[1])) for row in rows
    )
    sizes, by_source = Counter(), defaultdict(list)
    for row in plan:
        sizes[row.source] += row.size
        by_source[row.source].append(row)
    for source, target in brute_force_targets(sizes, config).items():
        group = by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in group
        )
        assert (
            abs(sum(row.size * row.copies for row in group) - target)
            <= max(row.size for row in group) / 2
        )
        assert max(row.copies for row in group) <= min(
            config.max_epochs, min(row.copies for row in group) + 1
        )


def test_plan_meets_source_targets_and_mix_replicates_rows(spark):
    docs = corpus(spark, make_skewed_rows())
    plan = plan_mix(docs, queries.MIX_CONFIG).collect()
    assert_meets_targets(plan, make_skewed_rows(), queries.MIX_CONFIG)
    copies = {row.doc_id: row.copies for row in plan}
    mixed_df = mix(docs.repartition(3), queries.MIX_CONFIG)
    assert collect_sorted_tuples(mixed_df) == [
        row for row in collect_sorted_tuples(docs) for _ in range(copies[row[0]])
    ]


def test_plan_is_independent_of_histogram_size_and_salting(spark, request, monkeypatch):
    docs = corpus(spark, make_skewed_rows())
    expected = collect_sorted_tuples(plan_mix(docs, queries.MIX_CONFIG))
    request.getfixturevalue("as_if_huge")
    monkeypatch.setattr(mixing, "_BUCKET_BITS", 5)
    assert (
        collect_sorted_tuples(plan_mix(docs.repartition(5), queries.MIX_CONFIG))
        == expected
    )


def test_larger_budget_selects_superset_of_rows(spark):
    docs = corpus(spark, make_skewed_rows()[:1100])
    small, large = (
        {*collect_sorted_tuples(mix(docs, MixConfig({"hot": 9, None: 1}, share)))}
        for share in (0.1, 0.4)
    )
    assert small < large and {row[3] for row in large} == {"hot", None}


def test_oversized_budget_is_capped_at_max_epochs(spark):
    plan = plan_mix(
        corpus(spark, [(1, "a b", "x"), (2, "c", "y")]),
        MixConfig([1], total_share=5, max_epochs=3),
    )
    assert collect_sorted_tuples(plan) == [
        (1, "x", 2, 2, 6.0, 3),
        (2, "y", 1, 1, 3.0, 3),
    ]


def test_source_mix_meets_targets_on_sample_documents(spark, store_dir):
    rows = [(row["doc_id"], row["text"]) for row in table_rows(store_dir, "documents")]
    plan = queries.source_mix(spark, store_dir).collect()
    assert_meets_targets(plan, rows, queries.MIX_CONFIG)
    assert all(row.taken == row.size * row.copies for row in plan)
