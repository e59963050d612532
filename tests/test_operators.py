"""Tests for generic operators against hand-computed results and brute-force reference implementations."""

import random
from datetime import datetime, timezone
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import unix_seconds

from cabstand.operators import dedupe, graphs, joins, merge, projection
from cabstand.operators.components import connected_components
from cabstand.operators.indexing import add_group_index, add_row_index
from cabstand.operators.profiling import profile_columns
from cabstand.operators.quantiles import exact_quantiles
from tests import brute_force
from tests.support import assert_rows, table


def test_conform_schema_matches_by_name_adds_missing_and_drops_extra_columns(spark):
    df = table(spark, "Extra int; CODE string; Count int", (9, "x", 3))
    schema = {"count": "bigint", "absent": "date", "code": "int"}
    conformed_df = projection.conform_schema(df, schema, lenient=["code"])
    assert dict(conformed_df.dtypes) == schema
    assert_rows(conformed_df, [(3, None, None)])


def test_flags_only_non_null_fields_that_fail_to_parse(spark):
    df = table(spark, "a string; b string", ("1", None), ("1", "x"), (None, None))
    flagged_df = projection.parse_and_flag(df, {"a": "int", "b": "double"}, "damaged")
    assert_rows(flagged_df, [(1, None, False), (1, None, True), (None, None, False)])


def test_extracted_at_is_independent_of_session_time_zone(spark):
    now = datetime(2021, 7, 1, 12, tzinfo=timezone.utc)
    result_df = projection.add_extracted_at(spark.range(1), now)
    assert result_df.select(unix_seconds("extracted_at")).first()[0] == now.timestamp()


def test_lookup_joins_preserve_all_rows_with_or_without_defaults(spark):
    df = table(spark, "n int; code int", (1, None), (2, 7), (3, 5), (4, 1))
    lookup_df = table(
        spark, "code int; label string", (0, "none"), (1, "card"), (5, None)
    )
    assert_rows(
        joins.lookup_join(df, lookup_df, "code"),
        [(None, 1, None), (7, 2, None), (5, 3, None), (1, 4, "card")],
    )
    defaulted_df = joins.lookup_join_default(
        df, lookup_df, "code", {"code": 0, "label": "?"}
    )
    assert_rows(
        defaulted_df, [(1, 0, "none"), (2, 0, "?"), (3, 5, "?"), (4, 1, "card")]
    )


def test_semi_and_anti_joins_use_null_safe_key_equality(spark):
    left_df = table(spark, "a int; b int", (1, None), (1, None), (1, 0), (None, None))
    right_df = table(spark, "a int; b int", (1, None), (1, None))
    assert_rows(
        joins.with_keys_of(left_df, right_df, ["a", "b"]), [(1, None), (1, None)]
    )
    assert_rows(
        joins.anti_join_on_keys(left_df, right_df, ["a", "b"]), [(1, 0), (None, None)]
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_is_deterministic_across_partition_counts(spark, partitions):
    df = table(
        spark, "k int; v int", (None, None), (None, 2), (None, 1), (1, None), (1, None)
    )
    deduped_df = dedupe.dedupe_by_key(
        df.repartition(partitions), ["k"], dedupe.desc_nulls_last_order("v")
    )
    assert_rows(deduped_df, [(None, 2), (1, None)])


def test_inserts_all_rows_from_earliest_batch_of_each_new_key(spark):
    source_df = table(
        spark,
        "k string; month int",
        ("a", 2),
        ("a", 1),
        ("a", 1),
        ("b", 2),
        (None, 3),
        (None, 4),
    )
    target_df = table(spark, "k string", ("b",), ("b",), ("c",))
    assert_rows(
        merge.get_rows_to_insert(target_df.limit(0), source_df, ["k"], "month"),
        [("a", 1), ("a", 1), ("b", 2), (None, 3)],
    )
    assert_rows(
        merge.get_rows_to_insert(target_df, source_df, ["k"], "month"),
        [("a", 1), ("a", 1), (None, 3)],
    )


def test_row_indexes_are_contiguous_across_range_partitions(unmerged):
    line_ids = random.Random(1).sample(range(10**12, 10**12 + 9000), 3000)
    rows = [("hot" if n % 3 else ["Z", "é", "a"][n % 9 // 3], n) for n in line_ids]
    indexed_df = add_row_index(
        table(unmerged, "file string; line bigint", *rows).repartition(7),
        ["file", "line"],
    )
    sorted_rows = sorted(rows)
    file_offsets = {
        file: index for index, (file, _) in reversed(list(enumerate(sorted_rows)))
    }
    expected = [
        (index, file, line, index - file_offsets[file])
        for index, (file, line) in enumerate(sorted_rows)
    ]
    assert len(indexed_df.inputFiles()) > 4
    assert_rows(add_group_index(indexed_df, ["file"], "in_file"), expected)


def test_add_row_index_handles_empty_input(spark):
    assert add_row_index(table(spark, "n int"), ["n"]).collect() == []


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randint(-5, 40) for _ in range(size)]
        for size in (1, 2, 3, 10, 11, 500)
    }
    df = table(
        spark,
        "k int; v int",
        (1, None),
        (0, None),
        *((k, v) for k, values in groups.items() for v in values)
    )
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.9, "most": 1.0}
    for method in ("linear", "lower"):
        actual = exact_quantiles(
            df, ["k"], "v", quantiles, interpolate=method == "linear"
        ).collect()
        assert {row.k: row["count"] for row in actual} == {
            size: size for size in groups
        }
        for row in actual:
            assert row[2:] == pytest.approx(
                np.quantile(groups[row.k], list(quantiles.values()), method=method)
            )


def test_profiling_compares_numbers_by_value_and_strings_exactly(spark):
    rows = [(1, 0.0, "", None), (1, -0.0, " ", None), (1, None, "", None)]
    profile_df = profile_columns(
        table(spark, "g int; x double; s string; e date", *rows), ["g"], ["x", "s", "e"]
    )
    assert_rows(profile_df, [(1, "x", 3, 1, 1), (1, "s", 3, 0, 2), (1, "e", 3, 3, 0)])


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path_nodes = rng.sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((399, leaf) for leaf in range(300, 399)),
        *((rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(70)),
        (700, 700),
    ]
    expected = [
        (node, min(component))
        for component in brute_force.components(edges)
        if len(component) > 1
        for node in component
    ]
    assert_rows(connected_components(table(spark, "a int; b int", *edges)), expected)


def test_shortest_paths_match_floyd_warshall(spark):
    rng = random.Random(4)
    pairs = rng.sample([(a, b) for a, b in product(range(12), repeat=2) if a != b], 30)
    edges = [(a, b, rng.randint(0, 50)) for a, b in pairs] + [
        (10**15, 0, 7),
        (3, 3, 1),
        (90, 91, 5),
    ]
    paths_df = graphs.shortest_paths(
        table(spark, "src bigint; dst bigint; weight bigint", *edges)
    )
    assert_rows(
        paths_df,
        [(*pair, weight) for pair, weight in brute_force.shortest_paths(edges).items()],
    )


def test_graph_without_edges_has_no_paths(spark):
    assert (
        graphs.shortest_paths(
            table(spark, "src bigint; dst bigint; weight bigint")
        ).collect()
        == []
    )


def test_stationary_distribution_matches_power_iteration(spark):
    edges = {"busy": [(1, 2, 5), (1, 3, 1), (2, 2, 2), (2, 1, 1)], "idle": []}
    nodes = [1, 2, 3, 10**17 + 1]
    edge_rows = [(graph, *edge) for graph in edges for edge in edges[graph]]
    scores_df = graphs.stationary_distribution(
        table(spark, "graph string; src bigint; dst bigint; weight bigint", *edge_rows),
        table(spark, "graph string; node bigint", *product(edges, nodes)),
    )
    expected = {
        (graph, node): score
        for graph in edges
        for node, score in brute_force.pagerank(nodes, edges[graph], 0.85).items()
    }
    assert {
        (row.graph, row.node): row.score for row in scores_df.collect()
    } == pytest.approx(expected, abs=1e-9)
