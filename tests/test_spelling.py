"""Test spelling canonicalization against pairwise comparison, using synthetic names and typos."""

import random
import unicodedata
from collections import Counter
from itertools import combinations, pairwise

import pytest

from churnsift.jobs import cleaning, inputs, revenue
from churnsift.operators.components import connected_components
from churnsift.operators.spelling import canonicalize_spellings
from churnsift.sources.tables import create_literal_df
from tests.compare import assert_same_rows, collect_rows, fetch_sql_records


def are_spelling_variants(left, right):
    shorter, longer = sorted(
        (
            " ".join(unicodedata.normalize("NFKC", name).lower().split())
            for name in (left, right)
        ),
        key=len,
    )
    if len(shorter) < 5 or len(longer) > len(shorter) + 1:
        return shorter == longer
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force_merge_spellings(names):
    counts = Counter(name for name in names if name is not None)
    groups = {name: {name} for name in counts}
    for left, right in combinations(counts, 2):
        if are_spelling_variants(left, right):
            merged_group = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged_group, merged_group))
    return [
        (
            name,
            counts[name],
            min(group, key=lambda n: (-counts[n], n)),
            sum(map(counts.get, group)),
        )
        for name, group in groups.items()
    ]


def assert_merge_matches_brute_force(spark, names):
    merged_df = canonicalize_spellings(
        create_literal_df(spark, zip(names), "name string"), "name"
    )
    assert_same_rows(collect_rows(merged_df), brute_force_merge_spellings(names))


def test_merge_city_spellings_matches_brute_force(spark, sample_dir):
    cities = [
        row.city for row in inputs.read(spark, sample_dir, "raw_customers").collect()
    ]
    merged_df = cleaning.merge_city_spellings(spark, sample_dir)
    assert merged_df.columns == [
        "city",
        "customers",
        "canonical_city",
        "group_customers",
    ]
    assert_same_rows(collect_rows(merged_df), brute_force_merge_spellings(cities))


def test_revenue_is_aggregated_by_canonical_city(spark, sample_dir):
    cities = [row.city for row in fetch_sql_records(sample_dir, "clean_customers")]
    city_mapping = {
        city: canonical for city, _, canonical, _ in brute_force_merge_spellings(cities)
    }
    expected = Counter()
    for row in fetch_sql_records(sample_dir, "join_transactions"):
        expected[city_mapping[row.city]] += row.amount
    result = revenue.revenue_by_canonical_city(spark, sample_dir).collect()
    assert len(result) == len(expected) < len(city_mapping)
    assert {row.city: row.total_revenue for row in result} == pytest.approx(
        expected, abs=0.006
    )


def test_handles_variants_typos_and_near_misses(spark, like_a_cluster):
    base = "".join(random.Random(4).choices("abcdé", k=2000))
    variants = [
        "Port Elm",
        "port  elm\xa0",
        "ＰＯＲＴ ELM",
        "Bérchy",
        "Bérchy",
        "",
        " ",
        None,
    ]
    short_names = ["Oak", "Oaks", "Oakes", "oak"]
    transposed = ["Marlow", "Malrow"]
    non_bmp = ["\U0001f332wood", "\U0001f333wood", "\U0001f332woo", "\U0001f333woo"]
    long_names = [
        base,
        base[:-1] + "z",
        "z" + base,
        base[:1000] + base[1001:],
        base[:-2] + "yy",
    ]
    assert_merge_matches_brute_force(
        spark, variants + short_names + transposed + non_bmp + long_names
    )


def test_handles_many_similar_random_names(spark, like_a_cluster):
    rng = random.Random(5)
    names = ["".join(rng.choices("abc", k=rng.randint(4, 9))) for _ in range(400)]
    assert_merge_matches_brute_force(spark, names)


def test_handles_all_null_names(spark):
    assert_merge_matches_brute_force(spark, [None])


def test_connected_components_converges_on_long_chains(spark):
    nodes = random.Random(6).sample(range(1000), 1000)
    chains = nodes[:700], nodes[700:]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    roots_df = connected_components(
        create_literal_df(spark, edges, "a int, b int"), "a", "b"
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(collect_rows(roots_df), expected)
