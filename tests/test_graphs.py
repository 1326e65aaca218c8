"""Tests comparing graph algorithms and fuzzy name matching with brute-force implementations."""

from collections import defaultdict
from random import Random

import pytest

from pricetide.operators.graphs import connected_components, find_nearest_seeds
from pricetide.operators.similarity import find_similar_names
from pricetide.plans import link_audits
from pricetide.statements import load_statement
from pricetide.stores.folder import Folder
from tests.support.loading import LoadResult, InputDataset, index
from tests.support.tables import assert_same_rows, rows, run_sql


def build_adjacency(edges) -> dict:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def expected_components(edges) -> list[set]:
    adjacency, components = build_adjacency(edges), []
    while adjacency:
        component, frontier = set(), {next(iter(adjacency))}
        while frontier:
            component |= frontier
            frontier = {
                other for node in frontier for other in adjacency.pop(node)
            } - component
        components.append(component)
    return components


def search(edges, seeds: dict) -> list[tuple]:
    adjacency, labels, results = build_adjacency(edges), dict(seeds), []
    for hops in range(1, len(adjacency) + 1):
        parents = {
            node: neighbours & labels.keys()
            for node, neighbours in adjacency.items()
            if node not in labels
        }
        frontier = {
            node: min(map(labels.get, ids)) for node, ids in parents.items() if ids
        }
        if not frontier:
            break
        labels |= frontier
        results += [(node, label, hops) for node, label in frontier.items()]
    return results


def similarity(a: str, b: str) -> float:
    normalized = ["".join(name.lower().split()) for name in (a, b)]
    trigrams_a, trigrams_b = (
        {s[i : i + 3] for i in range(len(s) - 2)} for s in normalized
    )
    return len(trigrams_a & trigrams_b) / max(len(trigrams_a | trigrams_b), 1)


def test_connected_components_on_long_chain_and_hub(spark, output_dir):
    rng = Random(0)
    chain = [(node, node + 1) for node in range(300)]
    hub = [(5000, node) for node in range(1000, 1200)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    edges = chain + hub + random_edges
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")

    actual = rows(connected_components(edges_df, Folder(spark, output_dir)))

    components = [
        [node for node, _ in members]
        for members in index(actual, lambda row: row[1]).values()
    ]
    assert sorted(components) == sorted(map(sorted, expected_components(edges)))


def test_finds_nearest_seeds_on_long_chains_cycles_and_hub(spark, output_dir):
    chains = [
        (f"{chain}:{n}", f"{chain}:{n + 1}") for chain in range(6) for n in range(200)
    ]
    path_to_hub = [(f"stem:{n}", f"stem:{n + 1}") for n in range(9)]
    hub = [("stem:9", f"leaf:{n}") for n in range(80)]
    cycles = [
        (f"{cycle}:{n}", f"{cycle}:{(n + 1) % 7}") for cycle in "rs" for n in range(7)
    ]
    edges = (
        chains
        + path_to_hub
        + hub
        + cycles
        + [("r:0", "1:77"), ("r:0", "1:77"), ("r:3", "r:3")]
    )
    seeds = {f"{chain}:0": 2**60 + chain for chain in range(5)} | {
        "0:200": 1,
        "stem:0": 2,
    }

    result_df = find_nearest_seeds(
        spark.createDataFrame(edges, "a string, b string"),
        spark.createDataFrame(list(seeds.items()), "node string, label bigint"),
        Folder(spark, output_dir),
    )

    assert_same_rows(result_df, search(edges, seeds))


def test_link_graph_components_match_reference(spark, data_dir):
    dataset = InputDataset(data_dir)
    links = [(row.id, (row.idrival, row.extcode)) for row in dataset.competitor_links]
    links += [
        (row.id, (row.platform, row.ext_prodid, row.ext_mfid))
        for row in dataset.platform_links
    ]
    components = expected_components(
        link for link in links if link[0] in dataset.product
    )
    groups = [component & dataset.product.keys() for component in components]
    expected = [
        (product, min(group), len(group)) for group in groups for product in group
    ]
    assert_same_rows(link_audits.link_graph_components(spark, data_dir), expected)


def test_propagated_links_match_reference(spark, data_dir):
    dataset = InputDataset(data_dir)
    offers = run_sql(data_dir, load_statement("rival_offers"))
    edges = [
        (
            ("competitor", competitor_id, extcode, None),
            ("platform", None, product_id, producer_id),
        )
        for competitor_id, extcode, product_id, producer_id in rows(
            offers, "idrival", "extcode", "product_id", "producer_id"
        )
        if all((key or "").strip(" ") for key in (extcode, product_id, producer_id))
    ]
    known_links = [
        (("competitor", row.idrival, row.extcode, None), row.id)
        for row in dataset.competitor_links
    ]
    known_links += [
        (("platform", None, row.ext_prodid, row.ext_mfid), row.id)
        for row in dataset.platform_links
        if row.platform == "iacsv"
    ]
    seeds = dict(sorted(known_links, key=lambda link: -link[1]))
    expected = [(*key, hops, label) for key, label, hops in search(edges, seeds)]
    assert_same_rows(link_audits.propagate_links(spark, data_dir), expected)


@pytest.mark.parametrize("threshold", [0.3, 0.7])
def test_similarity_join_matches_brute_force(spark, output_dir, threshold):
    rng = Random(0)
    left, right = (
        {
            (rng.choice("xy"), "".join(rng.choices("aA😀б ", k=rng.randrange(25))))
            for _ in range(300)
        }
        for _ in range(2)
    )
    dfs = (
        spark.createDataFrame(list(side), "block string, name string")
        for side in (left, right)
    )
    scored_pairs = [
        (block, a, b, similarity(a, b))
        for block, a in left
        for other, b in right
        if block == other
    ]
    expected = [pair for pair in scored_pairs if pair[-1] >= threshold]
    assert expected
    assert_same_rows(
        find_similar_names(*dfs, threshold, Folder(spark, output_dir)), expected
    )


def test_suggests_links_by_name_similarity(spark, data_dir):
    dataset = InputDataset(data_dir)
    load = LoadResult(dataset, ["fefivemin"])
    names = {
        (sheet.text(row, 0).strip(), sheet.text(row, 2).strip())
        for file, _ in load.listings
        for sheet in load.sheets[file.file_id].values()
        for row in sheet.rows
        if row >= 5
    }
    unlinked = names - {
        (link.ext_prodid, link.ext_mfid) for link in dataset.platform_links
    }
    expected = {
        (name, producer, link.ext_prodid, link.id, score)
        for name, producer in unlinked
        for link in dataset.platform_links
        if producer
        and link.ext_mfid == producer
        and (score := similarity(name, link.ext_prodid)) >= 0.7
    }
    assert expected
    assert_same_rows(link_audits.suggest_name_links(spark, data_dir), expected)
