"""Transitive identity resolution agrees with a plain union-find on small graphs."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from accountlens.operators import identity
from accountlens.sources.tables import SCHEMAS


def union_find_labels(nodes, edges):
    """Smallest node of each node's component, nodes joined through shared identifiers."""
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_node = {}
    for node, ident in edges:
        if ident in first_node:
            a, b = find(node), find(first_node[ident])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_node[ident] = node
    return {n: find(n) for n in nodes}


def spark_labels(spark, nodes, edges):
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    e = spark.createDataFrame(edges, "node string, ident string")
    return {r.node: r.label for r in identity.connected_components(n, e).collect()}


def test_long_chain_and_isolated_nodes(spark):
    # A chain n09 - n08 - ... - n00 through identifiers i0..i8 needs several rounds.
    nodes = [f"n{i:02d}" for i in range(12)]
    edges = [(f"n{i:02d}", f"i{i}") for i in range(9)] + [(f"n{i + 1:02d}", f"i{i}") for i in range(9)]
    assert spark_labels(spark, nodes, edges) == union_find_labels(nodes, edges)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 15), st.integers(0, 6)), max_size=30))
def test_random_graphs(spark, pairs):
    nodes = [f"p{i:02d}" for i in range(16)]
    edges = [(f"p{n:02d}", f"e{i}") for n, i in pairs]
    assert spark_labels(spark, nodes, edges) == union_find_labels(nodes, edges)


def frame(spark, table, rows):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_links_follow_normalised_and_alternate_emails(spark):
    # Made-up people for the test: C1 reaches the product user through its alternate
    # e-mail, C2 and C3 share only a shared mailbox, C4 has no e-mail at all.
    contacts = frame(spark, "crm_contacts", [
        {"id": "C1", "last_name": "A", "email": " Ann@Acme.example ", "alternate_email": "ann.b@acme.example"},
        {"id": "C2", "last_name": "B", "email": "info@acme.example"},
        {"id": "C3", "last_name": "C", "email": "INFO@acme.example"},
        {"id": "C4", "last_name": "D"},
    ])
    web = frame(spark, "web_analytics", [{"user_email": "ann@acme.example"}, {"user_email": "   "}])
    usage = frame(spark, "product_usage", [{"user_email": "ANN.B@acme.example"}])
    links = {(r.source, r.party_id): r.unified_id
             for r in identity.identity_links(contacts, web, usage).collect()}
    assert links[("crm", "C1")] == links[("web", "ann@acme.example")] == links[("product", "ann.b@acme.example")]
    assert len({links[("crm", "C2")], links[("crm", "C3")], links[("crm", "C1")]}) == 3
    assert links[("crm", "C4")] == "crm:C4"
    assert not any(source == "web" and pid.strip() == "" for source, pid in links)


def test_shuffled_chain_of_two_thousand_nodes_is_one_person(spark):
    order = random.Random(3).sample(range(2000), 2000)
    links = [(f"n{order[i + k]:04}", f"i{i}") for i in range(1999) for k in (0, 1)]
    nodes = spark.createDataFrame([(f"n{i:04}",) for i in range(2000)], "node string")
    labels = identity.connected_components(nodes, spark.createDataFrame(links, "node string, ident string"))
    assert {tuple(r) for r in labels.collect()} == {(f"n{i:04}", "n0000") for i in range(2000)}
