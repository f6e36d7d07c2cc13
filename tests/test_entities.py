"""Tests for company entity resolution against a brute-force pairwise name comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pandas as pd
import pytest

from tests.helpers import assert_same_rows, make_postings_df, collect_rows, table
from vacantia.operators.components import connected_components
from vacantia.operators.entities import company_entities
from vacantia.plans import quality
from vacantia.session import temporary_settings


def reference_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def reference_entities(companies):
    counts = Counter(name for name in companies if name is not None)
    match_keys = {name: re.sub("[^a-z0-9]", "", name.lower()) for name in counts}
    tokens = {name: name.lower().split() for name in counts}

    def is_match(a, b):
        short, long = sorted([tokens[a], tokens[b]], key=len)
        return match_keys[a] == match_keys[b] != "" or (
            len(short) >= 2 and short in (long[1:], long[:-1])
        )

    def summarize_entity(component):
        return (
            min(component, key=lambda n: (-counts[n], n)),
            len(component),
            sum(counts[n] for n in component),
        )

    edges = [pair for pair in combinations(counts, 2) if is_match(*pair)]
    components = reference_connected_components(counts, edges)
    return [
        (name, counts[name], *summarize_entity(component))
        for component in components
        for name in component
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark, either_path):
    rng = random.Random(6)
    edges = [(n, n + 1) for n in range(200)] + [(1000, 1001 + n) for n in range(200)]
    edges += [(2000 + rng.randrange(150), 2000 + rng.randrange(150)) for _ in range(90)]
    edges += [(3000, 3000), *edges[:5]]
    nodes_by_component = {}
    for node, component in collect_rows(
        connected_components(table(spark, "x int, y int", edges))
    ):
        nodes_by_component.setdefault(component, set()).add(node)
    nodes = {node for edge in edges for node in edge}
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == reference_connected_components(nodes, edges)


def test_entity_matching_is_transitive_and_respects_rule_boundaries(spark):
    chain = [
        "Sol Mar",
        "Sol Mar SL",
        "SOL-MAR S.L.",
        "Grupo SOL-MAR S.L.",
        "grupo\u00a0solmar sl",
    ]
    too_short = ["Luna", "Luna Azul", "Luna Roja", "Luna Muy Azul"]
    empty_key_cases = [
        "",
        " ",
        "***",
        "Ж Я",
        "ж  я",
        "Ю Ф",
        "ю ф",
        "Ю Ф Ш",
        "Ю Ф Ш Ltd",
    ]
    companies = [*chain, "Sol Mar SL", *too_short, *empty_key_cases, None]
    result = collect_rows(
        company_entities(make_postings_df(spark, "company", companies))
    )
    assert_same_rows(result, reference_entities(companies))
    assert {row[2:] for row in result if row[0] in chain} == {("Sol Mar SL", 5, 6)}


def test_unmatched_names_become_singleton_entities(spark):
    result = collect_rows(
        company_entities(make_postings_df(spark, "company", ["A", "B"]))
    )
    assert_same_rows(result, [("A", 1, "A", 1, 1), ("B", 1, "B", 1, 1)])


def test_singleton_entities_are_not_joined_back(spark, stages_of):
    names = [f"Firm{n}" for n in range(1000)]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        entities_df = company_entities(
            make_postings_df(spark, "company", [*names, "Firm0", "", None])
        )
        stages = stages_of(entities_df.collect)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2100
    assert_same_rows(
        collect_rows(entities_df.where("postings > 1")), [("Firm0", 2, "Firm0", 1, 2)]
    )


@pytest.mark.parametrize("data_set", ["awkward", "sf0.01", "odd"])
def test_company_entities_match_reference(spark, data_folder, data_set):
    folder = data_folder(data_set)
    companies = pd.read_parquet(f"{folder}/postings.parquet")["company"]
    assert_same_rows(
        collect_rows(quality.company_entities(spark, folder)),
        reference_entities(companies),
    )
