"""Tests for the impact of trust loss, component failure and wrong results, with a reference BFS."""

import itertools
import random
from pathlib import Path

from pyspark.sql import DataFrameWriter

from realmscope.operators import dominators
from realmscope.operators.graphs import shortest_paths_with_sink_pruning
from realmscope.plans.resilience import (
    drill_blast_radius,
    trust_loss_impact,
    wrong_result_rerun_plan,
)
from realmscope.sources.storage import materialize
from tests.building import at, create_df, write_tables
from tests.comparing import assert_same_rows


def make_random_graphs() -> list[tuple[int, int]]:
    """Return the edges of four disjoint graphs, from sparse to dense, each with cycles and a hub."""
    rng, edges = random.Random(3), set()
    for first_node, edge_count in zip(range(0, 400, 100), (22, 30, 40, 60)):
        hub, *other_nodes = nodes = range(first_node, first_node + 24)
        edges |= {tuple(rng.sample(nodes, 2)) for _ in range(edge_count)}
        edges |= {(n, hub) for n in other_nodes[:8]} | {
            (hub, n) for n in other_nodes[5:14]
        }
    return sorted(edges)


def reference_distances(sources: set[int], edges) -> dict[int, int]:
    distances, frontier = {}, sources
    for hops in itertools.count():
        if not frontier:
            return distances
        distances |= dict.fromkeys(frontier, hops)
        frontier = {dst for src, dst in edges if src in frontier} - set(distances)


def test_dominator_edges_match_brute_force_edge_removal(spark):
    edges, expected = make_random_graphs(), []
    nodes = sorted({*itertools.chain(*edges)})
    for source in nodes:
        before = reference_distances({source}, edges)
        for removed_edge in (edge for edge in edges if edge[0] in before):
            after = reference_distances(
                {source}, [edge for edge in edges if edge != removed_edge]
            )
            affected_targets = [
                target for target in before if after.get(target) != before[target]
            ]
            expected += [
                (source, target, *removed_edge, target not in after)
                for target in affected_targets
            ]
    pairs_df = create_df(
        spark, "source int, target int", itertools.product([*nodes, -1], repeat=2)
    )
    edges_with_duplicates_df = create_df(
        spark, "src int, dst int", [*edges, *edges[::2], (7, 7)]
    )
    assert_same_rows(
        dominators.find_dominator_edges(pairs_df, edges_with_duplicates_df).collect(),
        expected,
    )
    assert {row[-1] for row in expected} == {True, False}


def test_two_hub_graph_needs_few_pivot_labels_per_node(spark):
    spokes = [
        pair for n in range(2, 500) for hub in (0, 1) for pair in ((n, hub), (hub, n))
    ]
    edges_df = create_df(
        spark, "edge bigint, src int, dst int", [(n, *e) for n, e in enumerate(spokes)]
    )
    assert dominators._compute_pivot_labels(edges_df).count() <= 6 * 500


def test_trust_is_single_point_of_failure_only_without_alternate_path(spark, tmp_path):
    trusts = [
        {"principal": f"krbtgt/{dst}@{src}"}
        for src, dst in ("AB", "AC", "CB", "BD", "DA")
    ]
    trusts.append({"principal": "krbtgt/D@A", "disabled": True})
    accesses = [
        ("ann@A", "D"),
        ("ann@A", "D"),
        ("bob@A", "B"),
        ("eve@C", "D"),
        ("eve@C", "E"),
    ]
    tickets = [
        {"msg_type": "TGS_REP", "principal": p, "service": f"s@{dst}"}
        for p, dst in accesses
    ]
    data_dir = write_tables(tmp_path, principal_dump=trusts, auth_messages=tickets)
    assert_same_rows(
        trust_loss_impact(spark, data_dir).collect(),
        [
            ("A", "B", 0, 2, 0, 0),
            ("A", "C", 0, 0, 0, 0),
            ("C", "B", 1, 0, 1, 1),
            ("B", "D", 2, 0, 3, 2),
            ("D", "A", 0, 0, 0, 0),
        ],
    )


def test_blast_radius_matches_bfs_and_writes_both_tables(spark, tmp_path, out_dir):
    edges = [*make_random_graphs(), (5, 5)]
    accesses = [
        (f"c{(service + client) % 23}", service, client)
        for service, client in edges * 2
    ]
    replies = [
        {
            "msg_type": "AP_REP",
            "server": server,
            "service": str(service),
            "principal": str(client),
        }
        for server, service, client in accesses
    ]
    principals = [
        {"principal": "5", "tenant": "red"},
        {"principal": "6", "tenant": "x", "kdc": "kdc02"},
    ]
    data_dir = write_tables(
        tmp_path / "data", auth_messages=replies, principal_dump=principals
    )
    expected = [
        (component, str(node), hops, "red" if node == 5 else "unassigned")
        for component in {server for server, _, _ in accesses}
        for node, hops in reference_distances(
            {row[1] for row in accesses if row[0] == component}, edges
        ).items()
    ]
    result_df = drill_blast_radius(spark, data_dir, out_dir)
    assert_same_rows(result_df.collect(), expected)
    stored_df = spark.read.parquet(f"{out_dir}/hit_principals").select(
        result_df.columns
    )
    assert_same_rows(stored_df.collect(), expected)
    assert Path(out_dir, "hit_principals", "component=c0").is_dir()
    dependencies = spark.read.parquet(f"{out_dir}/dependencies").collect()
    assert_same_rows(
        dependencies, [(str(client), str(service)) for service, client in edges]
    )


def test_shortest_paths_traverse_long_chain_with_sinks(spark):
    edges = [(n, dst, 1) for n in range(150) for dst in (n + 1, -n - 1)]
    sources_df = create_df(spark, "node int, via int, cost int", [(0, 0, 0)])
    paths_df = shortest_paths_with_sink_pruning(
        sources_df, create_df(spark, "src int, dst int, cost int", edges)
    )
    assert_same_rows(paths_df.collect(), [(n, abs(n), 0) for n in range(-150, 151)])


def test_suspect_result_taints_downstream_runs_and_new_plan_overwrites_old(
    spark, tmp_path, out_dir
):
    def make_lock(
        run_id: int, resource: str, start_hour: int, mode: str = "EXCLUSIVE"
    ) -> dict:
        timestamps = {
            "acquired_at": at(hours=start_hour),
            "released_at": at(hours=start_hour + 1),
        }
        return {"run_id": run_id, "resource": resource, "lock_mode": mode, **timestamps}

    def build_rerun_plan(*row_counts: int) -> list:
        common_fields = {
            "sql_text": "select",
            "input_snapshot": "s",
            "principal": "ann",
        }
        runs = [
            {**common_fields, "run_state": "SUCCEEDED", "result_rows": count}
            for count in row_counts
        ]
        data_dir = write_tables(tmp_path / "data", job_runs=runs, lock_requests=locks)
        return wrong_result_rerun_plan(spark, data_dir, out_dir).collect()

    def read_output(table: str, *columns: str) -> list:
        return spark.read.parquet(f"{out_dir}/{table}").select(*columns).collect()

    locks = [
        make_lock(1, "a", 0),
        make_lock(7, "a", 0, "SHARED"),
        make_lock(8, "a", 1, "SHARED"),
    ]
    locks += [
        make_lock(8, "b", 1),
        make_lock(9, "b", 2, "SHARED"),
        make_lock(2, "c", 0),
        make_lock(6, "c", 5),
    ]
    assert_same_rows(
        build_rerun_plan(5, 4, 4),
        [(1, 0, 1, 1, "ann"), (8, 1, 1, 1, None), (9, 2, 1, 0, None)],
    )
    assert_same_rows(
        read_output("lineage", "*"), [(8, 1, "a"), (9, 8, "b"), (6, 2, "c")]
    )
    assert_same_rows(
        read_output("tainted_resources", "resource", "run_id"), [("a", 1), ("b", 8)]
    )
    assert build_rerun_plan(4, 4, 4) == read_output("tainted_resources", "*") == []


def test_shortest_path_iterations_never_broadcast_graph(spark, monkeypatch):
    sources_df = materialize(
        create_df(spark, "node int, via int, cost int", [(0, 0, 0)])
    )
    edges_df = materialize(
        create_df(
            spark, "src int, dst int, cost int", [(n, n + 1, 1) for n in range(4)]
        )
    )
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    assert_same_rows(
        materialize(shortest_paths_with_sink_pruning(sources_df, edges_df)).collect(),
        [(n, n, 0) for n in range(5)],
    )
    assert len(plans) > 3 and not any("BroadcastExchange" in plan for plan in plans)
