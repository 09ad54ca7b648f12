import random

from rosterflow.operators.graphs import connected_components, parent_chains


def test_parent_chains_follow_a_hundred_levels_and_stop_at_repeats(spark):
    rows = [(f"n{i:03d}", f"n{i - 1:03d}" if i else " ") for i in range(100)]
    rows += [("x", "y"), ("y", "z"), ("z", "y"), ("own", "own"), ("lost", "nowhere"), ("top", None)]
    random.Random(3).shuffle(rows)
    parents = dict(rows)
    got = {r["node"]: r for r in parent_chains(spark.createDataFrame(rows, "node string, parent string")).collect()}
    assert len(got) == len(rows)
    for node in parents:
        walk, broken = [node], False
        while (up := parents[walk[-1]]) and up.strip():
            if up in walk or up not in parents:
                broken = True
                break
            walk.append(up)
        assert (got[node]["path"], got[node]["broken"]) == (walk[::-1], broken), node
        assert got[node]["depth"] == len(walk) - 1


def test_components_of_a_long_chain_and_a_star(spark):
    order = list(range(1000))
    random.Random(5).shuffle(order)
    people = [f"p{i:04d}" for i in order]
    groups = [(p, f"chain{i + d}") for i, p in enumerate(people) for d in (0, 1)]
    groups += [(f"s{i}", "hub") for i in range(300)]
    nodes = [(p,) for p in people] + [(f"s{i}",) for i in range(300)] + [("alone",), ("alone",)]
    got = {r["node"]: (r["component"], r["size"])
           for r in connected_components(spark.createDataFrame(nodes, "node string"),
                                         spark.createDataFrame(groups, "node string, group string")).collect()}
    assert {got[p] for p in people} == {("p0000", 1000)}
    assert {got[f"s{i}"] for i in range(300)} == {("s0", 300)}
    assert got["alone"] == ("alone", 1)
