"""Test graph jobs on long chains, cycles and hubs against pure-Python reference implementations."""

import random

import pytest

from realmscope.operators.graphs import shortest_paths, trim_to_cycles
from realmscope.plans import locks
from realmscope.plans.identity import cross_realm_diagnosis, effective_identity
from realmscope.plans.keytabs import keytab_sharing_groups
from realmscope.plans.locks import (
    deadlock_cycles,
    lock_root_blockers,
    lock_wait_blame,
    build_wait_for_graph,
)
from tests.building import at, create_df, create_input_df, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, load_reference_sql


def make_path_edges(nodes) -> list[tuple[int, int]]:
    return list(zip(nodes, nodes[1:]))


def make_cyclic_graph() -> list[tuple[int, int]]:
    """Build an edge list with random edges, a bidirectional hub and a long cycle with a tail."""
    rng = random.Random(1)
    edges = {(rng.randrange(40), rng.randrange(40)) for _ in range(55)}
    edges |= {(n, 100) for n in range(30, 50)} | {(100, n) for n in range(45, 70)}
    edges |= {
        *make_path_edges([*range(200, 240), 200]),
        *make_path_edges([300, 301, 302, 205]),
    }
    return sorted((src, dst) for src, dst in edges if src != dst)


def create_edges_df(spark, edges):
    return create_df(
        spark, "src int, dst int, cost int", [(*edge, 1) for edge in edges]
    )


def reference_hop_counts(source: int, edges) -> dict[int, int]:
    """Return the minimum hop count (at least one) from ``source`` to each reachable node."""
    distances, frontier, hops = {}, {source}, 0
    while frontier:
        hops += 1
        frontier = {dst for src, dst in edges if src in frontier} - set(distances)
        distances |= dict.fromkeys(frontier, hops)
    return distances


def edges_to_locks(edges) -> list[dict]:
    """Convert wait-for edges to lock requests: ``dst`` locks its own table and ``src`` waits."""
    holders = {dst for _, dst in edges}
    held_locks = [
        {"run_id": run, "resource": f"t{run}", "acquired_at": at()} for run in holders
    ]
    return held_locks + [{"run_id": src, "resource": f"t{dst}"} for src, dst in edges]


def test_shortest_paths_traverses_long_chain(spark):
    sources = create_df(spark, "node int, cost int", [(0, 0)])
    result = shortest_paths(
        sources, create_edges_df(spark, make_path_edges(range(600)))
    )
    assert_same_rows(result.collect(), [(node, node) for node in range(600)])


def test_shortest_paths_materializes_each_node_once(spark):
    cycle = make_path_edges([*range(9), 0])
    result = shortest_paths(
        create_df(spark, "node int, cost int", [(0, 0)]), create_edges_df(spark, cycle)
    )
    assert spark.read.parquet(*result.inputFiles()).count() == result.count() == 9


def test_trim_to_cycles_drops_tree_edges_and_keeps_cycle_edges(spark):
    tree = [(n, n // 2) for n in range(1, 200)]
    cycle = [(0, 500), (500, 501), (501, 0)]
    assert trim_to_cycles(create_edges_df(spark, tree)).isEmpty()
    assert_same_rows(
        trim_to_cycles(create_edges_df(spark, tree + cycle)).drop("cost").collect(),
        cycle,
    )


def test_shortest_paths_breaks_ties_by_lowest_first_hop(spark):
    sources = create_df(
        spark, "node int, cost int, via int", [(1, 1, 1), (2, 1, 2), (3, 1, 3)]
    )
    result = shortest_paths(
        sources, create_edges_df(spark, [(1, 4), (4, 9), (3, 9), (2, 9)])
    )
    assert tuple(result.filter(result.node == 9).first()) == (9, 2, 2)


def test_cross_realm_diagnosis_matches_reference_bfs(spark, tmp_path):
    edges = make_cyclic_graph()
    nodes = [*range(0, 70, 3), 100, 200, 239, 300, 999]
    pairs = [(a, b) for a in nodes for b in nodes if a != b]
    distances = {node: reference_hop_counts(node, edges) for node in nodes}
    data_dir = write_tables(
        tmp_path,
        principal_dump=[{"principal": f"krbtgt/{dst}@{src}"} for src, dst in edges],
        auth_messages=[
            {"msg_type": "TGS_REP", "principal": f"u@{a}", "service": f"s@{b}"}
            for a, b in pairs
        ],
    )
    rows = cross_realm_diagnosis(spark, data_dir).collect()
    assert_same_rows(
        [
            (r.client_realm, r.service_realm, r.hops, r.diagnosis == "no_trust")
            for r in rows
        ],
        [
            (
                str(a),
                str(b),
                distances[a].get(b),
                b not in distances[a] and a not in distances[b],
            )
            for a, b in pairs
        ],
    )


def test_detects_deadlocks_and_shortest_cycle_lengths(spark, tmp_path):
    edges, expected = make_cyclic_graph(), []
    distances = {
        node: reference_hop_counts(node, edges) for edge in edges for node in edge
    }
    for node, hops in distances.items():
        if node in hops:
            component = [other for other in hops if node in distances[other]]
            expected.append((node, hops[node], min(component), len(component)))
    result = deadlock_cycles(
        spark, write_tables(tmp_path, lock_requests=edges_to_locks(edges))
    )
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("hub_degree", [1000, 3], ids=["no hubs", "many hubs"])
def test_counts_waiters_per_root_blocker(spark, tmp_path, hub_degree):
    edges = [edge for edge in make_cyclic_graph() if edge[0] < 200]
    expected = []
    reversed_edges = [(dst, src) for src, dst in edges]
    for root in {dst for _, dst in edges} - {src for src, _ in edges}:
        depths = list(reference_hop_counts(root, reversed_edges).values())
        expected.append((root, depths.count(1), len(depths), max(depths)))
    data_dir = write_tables(tmp_path, lock_requests=edges_to_locks(edges))
    assert_same_rows(
        lock_root_blockers(spark, data_dir, hub_degree=hub_degree).collect(), expected
    )


def test_keytab_sharing_groups_match_connected_components(spark, tmp_path):
    components = [range(300), range(1000, 1200), (2000, 2001), (-1, 3000), (7777,)]
    edges = make_path_edges(components[0]) + [(1100, n) for n in components[1]]
    edges += [(2001, 2000), (-1, 3000), (7777, 7777)]
    expected = [
        (
            host,
            min(component),
            len(component),
            sum(src in component for src, _ in edges),
        )
        for component in components
        for host in component
    ]
    scans = [
        {"host_id": host, "principal": str(edge)} for edge in edges for host in edge
    ]
    result = keytab_sharing_groups(spark, write_tables(tmp_path, keytab_scans=scans))
    assert_same_rows(result.collect(), expected)


def test_proxy_chains_stop_at_terminal_node_or_before_revisiting_a_node(
    spark, tmp_path
):
    rng = random.Random(2)
    proxy_for = {n: rng.randrange(70) for n in range(60)}
    proxy_for |= dict(make_path_edges(range(1000, 1300)))
    proxy_for |= dict(make_path_edges([*range(2000, 2150), 2120])) | {
        3000: 3000,
        3001: 3000,
    }
    expected = []
    for node in proxy_for:
        path = [node]
        while path[-1] in proxy_for and proxy_for[path[-1]] not in path:
            path.append(proxy_for[path[-1]])
        expected.append(
            (node, str(node), str(path[-1]), len(path) - 1, path[-1] in proxy_for)
        )
    data_dir = write_tables(
        tmp_path,
        principal_dump=[
            {"principal": str(a), "proxy_for": str(b)} for a, b in proxy_for.items()
        ],
        job_runs=[{"run_id": node, "principal": str(node)} for node in proxy_for],
    )
    assert_same_rows(effective_identity(spark, data_dir).collect(), expected)


def test_lock_upgrade_deadlock_has_linear_edge_count(spark, tmp_path):
    runs = range(2000)
    upgrades = [{"run_id": n, "resource": "t"} for n in runs]
    shared_locks = [
        {**lock, "lock_mode": "SHARED", "acquired_at": at()} for lock in upgrades
    ]
    assert build_wait_for_graph(
        create_input_df(spark, "lock_requests", shared_locks + upgrades)
    ).count() < 3 * len(runs)
    deadlocks = deadlock_cycles(
        spark, write_tables(tmp_path, lock_requests=shared_locks + upgrades)
    )
    assert_same_rows(deadlocks.collect(), [(n, 2, 0, len(runs)) for n in runs])


def test_lock_wait_blame_avoids_pair_explosion_on_two_hot_resources(
    spark, tmp_path, monkeypatch
):
    def make_lock(
        run_id: int, resource: str, start: int, end: int, held: bool = False
    ) -> dict:
        timestamps = {"requested_at": at(seconds=start), "released_at": at(seconds=end)}
        acquired_at = at(seconds=start) if held else None
        return {
            "run_id": run_id,
            "resource": resource,
            "acquired_at": acquired_at,
            **timestamps,
        }

    def spy_points_within(*args):
        pairs = original_points_within(*args)
        pair_counts.append(pairs.count())
        return pairs

    runs = range(300)
    pair_counts = []
    original_points_within = locks.points_within
    monkeypatch.setattr(locks, "points_within", spy_points_within)
    rows = [make_lock(n, table, 0, n + 1, held=True) for n in runs for table in "ab"]
    rows += [make_lock(1_000 + n, "a", n, 999) for n in runs]
    rows += [make_lock(2_000 + n, "b", n, 999) for n in runs]
    rows += [make_lock(3_000 + n, table, 0, 999) for n in runs for table in "ab"]
    result = lock_wait_blame(
        spark, write_tables(tmp_path, lock_requests=rows)
    ).collect()
    assert {row.run_id: row.blocked_runs for row in result} == {
        n: 2 * (n + 1) + 300 for n in runs
    }
    # Pairs are enumerated for only one holder. Each appears twice because the waits and the hold
    # have the same start time.
    assert pair_counts == [2 * 300]


@pytest.mark.parametrize("few_waits", [0, 10], ids=["all swept", "hot queue swept"])
def test_lock_wait_blame_sweep_line_matches_reference_sql(
    spark, awkward_dir, few_waits
):
    result = lock_wait_blame(spark, awkward_dir, few_waits=few_waits)
    assert_matches_sql(result, load_reference_sql(lock_wait_blame), awkward_dir)
