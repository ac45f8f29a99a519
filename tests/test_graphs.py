"""Test the graph algorithms and crawl audit against plain Python reference implementations."""

import json
import random

import pytest

from feedlake.operators.crawls import get_crawl_outcomes
from feedlake.operators.graphs import connected_components, page_rank
from feedlake.schemas import PAGES
from tests.feed import page
from tests.support import table, collect_tuples


def expected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )


def follow_page_links(links):
    """Follow ``{page number: next page number}`` from page 1; return the outcome and visited pages."""
    visited, page_no = [], 1
    while page_no in links and page_no not in visited:
        visited.append(page_no)
        page_no = links[page_no]
    outcome = (
        "complete" if page_no is None else "loop" if page_no in links else "broken"
    )
    return outcome if visited else "no_start", visited


def test_connected_components_on_path_star_and_random_graphs(spark, either_scale):
    rng = random.Random(1)
    shuffled = rng.sample(range(1_000, 1_200), 200)
    edges = [
        *((n, n + 1) for n in range(300)),
        *zip(shuffled, shuffled[1:]),
        *((2_500, leaf) for leaf in range(2_000, 2_100)),
        *(
            (rng.randrange(3_000, 3_200), rng.randrange(3_000, 3_200))
            for _ in range(120)
        ),
        (9_000, 9_000),
    ]
    components_df = connected_components(
        table(spark, "a long, b long", edges + edges[:5])
    )
    assert collect_tuples(components_df) == expected_components(edges)


def test_empty_graph_has_no_components_or_page_rank_scores(spark):
    edges = table(spark, "node string, target string, weight long", [])
    assert connected_components(edges.select("node", "target")).isEmpty()
    assert page_rank(edges, edges, 3, 0.85).isEmpty()


def test_page_rank_distributes_dangling_node_scores_uniformly(spark, either_scale):
    nodes = table(spark, "node string", [("a",), ("b",), ("c",)])
    edges = table(
        spark, "node string, target string, weight long", [("a", "b", 3), ("a", "c", 1)]
    )
    scores = dict(collect_tuples(page_rank(nodes, edges, iterations=1, damping=0.5)))
    base_score = 0.5 / 3 + 0.5 * (2 / 3) / 3
    assert scores == pytest.approx(
        {"a": base_score, "b": base_score + 1 / 8, "c": base_score + 1 / 24}
    )


def test_crawl_outcomes_match_sequential_traversal(spark, either_scale):
    rng = random.Random(2)
    sequential_links = {page_no: page_no + 1 for page_no in range(1, 400)}
    crawls = {
        "long": sequential_links | {400: None},
        "lost page": {
            page_no: link
            for page_no, link in sequential_links.items()
            if page_no != 250
        },
        "back to the middle": sequential_links | {400: 200},
        "skips ahead": sequential_links | {10: 300, 400: None},
        "itself": {1: 1},
        "no first page": {2: 3, 3: None},
        "landed backwards": {page_no: page_no + 1 for page_no in range(20, 0, -1)},
    }
    for name in range(30):
        page_numbers = rng.sample(range(1, 12), 10)
        crawls[f"random {name}"] = {
            n: rng.choice([n + 1] * 5 + [None, 1, 4]) for n in page_numbers
        }

    pages = [page(0, run_id="only an error page", body="<html>")]
    expected = []
    for name, links in crawls.items():
        page_ids = {
            page_no: len(pages) + offset for offset, page_no in enumerate(links)
        }
        for page_no, link in links.items():
            body = json.dumps({"next": link and f"page/{link}"})
            url = f"page/{page_no}"
            pages.append(
                page(
                    page_ids[page_no], run_id=name, page_no=page_no, url=url, body=body
                )
            )
        outcome, visited = follow_page_links(links)
        last_page_id = page_ids[visited[-1]] if visited else None
        expected.append(
            (name, outcome, len(visited), len(links) - len(visited), last_page_id)
        )
    expected.append(("only an error page", "no_start", 0, 0, None))

    assert collect_tuples(
        get_crawl_outcomes(table(spark, PAGES, pages)).drop("endpoint")
    ) == sorted(expected)
