from tidemark.operators.components import connected_components


def test_long_chain_star_and_loops(spark):
    chain = [(k, k + 1) for k in range(45)]
    star = [(100, k) for k in range(101, 160)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (200, 200), (None, 3), (12, 11)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert found == {**{k: 0 for k in range(46)}, **{k: 100 for k in range(100, 160)}}
    assert connected_components(edges.limit(0), "a", "b").count() == 0
