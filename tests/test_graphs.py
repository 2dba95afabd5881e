import random
from collections import defaultdict
from pathlib import Path

from lossledger.operators.graphs import connected_components
from lossledger.plans import graphs
from tests.support import at, to_multiset, item, landing, listing, collect_multiset


def test_landing_chains_match_sequential_traversal(spark, archive):
    rng = random.Random(6)
    targets = {f"chain-{n}": f"chain-{n + 1}" for n in range(70)} | {
        "chain-70": "end.jpg",
        "self-loop": "self-loop",
    }
    targets |= {f"circle-{n}": f"circle-{(n + 1) % 9}" for n in range(9)} | {
        "end.jpg": "never-followed"
    }
    fixed_targets = [None, "unfetched", "twitter/1", "circle-3", "chain-5"]
    for n in range(200):
        targets[f"random-{n}"] = rng.choice(
            [rng.choice(fixed_targets), *[f"random-{rng.randrange(200)}"] * 5]
        )

    def resolve_chain(current_url):
        for hops in range(len(targets) + 1):
            if targets.get(current_url) is None:
                return "dead_end", None, hops
            current_url = targets[current_url]
            if current_url in ("end.jpg", "twitter/1"):
                return "resolved", current_url, hops + 1
        return "cycle", None, None

    fetches = [(url, at(1), landing(target)) for url, target in targets.items()]
    source = archive(
        landing_pages=[*fetches, ("self-loop", at(0), landing("outdated.jpg"))]
    )
    assert collect_multiset(graphs.follow_landing_chains(spark, source)) == to_multiset(
        (url, *resolve_chain(url)) for url in targets
    )


def test_connected_components_match_breadth_first_search(spark):
    rng = random.Random(7)
    edges = [(n, n + 1) for n in range(150)] + [(5_000, n) for n in range(1_000, 1_500)]
    edges += [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(200)
    ]
    edges += [(9_000, 9_000), (9_001, None), (1, 0), (1, 0)]
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b and b is not None:
            neighbours[a].add(b)
            neighbours[b].add(a)

    def build_expected_row(node):
        visited, frontier = set(), {node}
        while frontier:
            visited |= frontier
            frontier = (
                set().union(*(neighbours[frontier_node] for frontier_node in frontier))
                - visited
            )
        return node, min(visited), len(visited), len(neighbours[node])

    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert collect_multiset(components_df) == to_multiset(
        map(build_expected_row, list(neighbours))
    )


def test_connected_components_handle_skew_without_broadcast_joins_or_aqe(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    hub_edges = [(1_500, n) for n in range(3_001) if n != 1_500]
    disjoint_edges = [(n, n + 1) for n in range(10_000, 22_000, 2)]
    components_df = connected_components(
        spark.createDataFrame(hub_edges + disjoint_edges, "a int, b int")
    )
    expected_star_rows = [
        (node, 0, 3_001, 3_000 if node == 1_500 else 1) for node in range(3_001)
    ]
    assert collect_multiset(components_df) == to_multiset(
        expected_star_rows
        + [(node, edge[0], 2, 1) for edge in disjoint_edges for node in edge]
    )


def test_model_name_clusters_allow_typos_but_not_digit_changes(spark, archive):
    model_names = [
        "T-72 Owl",
        "T-72 Ow",
        "T-72 Oж",
        "XT-72 Owl",
        "T-73 Owl",
        "T-7 Owl",
        "T-72 Wol",
        "---",
    ]
    page = listing(*(item(name, ("a.jpg", "1")) for name in model_names))
    source = archive(
        listing_pages=[(1, "u", at(0), page)],
        equipment_types=[(1, 1, "t72owl", 1), (2, 1, None, 1)],
    )
    assert collect_multiset(graphs.model_name_families(spark, source)) == to_multiset(
        [
            *(
                (key, "t72ow", 4, key == "t72owl")
                for key in ("t72owl", "t72ow", "t72oж", "xt72owl")
            ),
            *((key, key, 1, False) for key in ("t73owl", "t7owl", "t72wol")),
        ]
    )


def test_connected_components_clean_up_intermediate_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("lossledger-*"))
    assert (
        connected_components(spark.range(20).selectExpr("id", "id + 1")).first()["size"]
        == 21
    )
    assert [
        folder.name.split("-")[1]
        for folder in set(checkpoint_dir.glob("lossledger-*")) - existing_dirs
    ] == ["roots"]
