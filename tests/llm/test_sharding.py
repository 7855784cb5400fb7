from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, xxhash64

from tests.llm.made_up_corpus import EDGE_CASE_ROWS, documents
from tests.support import get_physical_plan
from tillhouse.llm import sharding
from tillhouse.llm.sharding import Ring, assign_shards, write_shards
from tillhouse.operators.skew import HOT_KEY_ROWS_CONF
from tillhouse.session import settings


def get_shard_sizes(assignments):
    """Assert that each shard's slots are contiguous from 0 and return the row count per shard."""
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return {shard: len(slots) for shard, slots in slots_by_shard.items()}


def test_rows_skip_only_full_shards_and_adding_a_shard_moves_few_rows(spark):
    ring = Ring(10, virtual_nodes=16, slack=0.1)
    df = spark.range(5000).select(
        col("id").alias("doc_id"), ring.position(xxhash64("id")).alias("position")
    )
    sharded_df = assign_shards(df, ring)
    assignments = sharded_df.collect()
    assert not [
        op
        for op in ("Python", "Arrow", "NestedLoop")
        if op in get_physical_plan(sharded_df)
    ]
    sizes = get_shard_sizes(assignments)
    nodes = sorted(map(tuple, ring.nodes(spark).collect()))
    assert max(sizes.values()) == 550

    overflow_count = 0
    for row in assignments:
        clockwise_shards = [
            shard for position, _, shard in nodes if position >= row.position
        ]
        clockwise_shards += [shard for _, _, shard in nodes]
        skipped_shards = clockwise_shards[: clockwise_shards.index(row.shard)]
        assert all(sizes[shard] == 550 for shard in skipped_shards)
        overflow_count += bool(skipped_shards)
    assert 0 < overflow_count < 1000

    resharded = assign_shards(df, Ring(11, virtual_nodes=16, slack=0.1)).collect()
    moved = {(row.doc_id, row.shard) for row in resharded} - {
        (row.doc_id, row.shard) for row in assignments
    }
    assert len(moved) < 2.5 * 5000 / 11


def test_shards_are_balanced_with_duplicates_colocated_and_hot_keys_split(spark):
    rows = [(i, f"text {i}") for i in range(700)]
    rows += [(1000 + i, f"copy {i % 20}") for i in range(100)]
    rows += (
        [(2000 + i, "flood") for i in range(600)]
        + [(None, None)] * 700
        + EDGE_CASE_ROWS
    )
    with settings(spark, {HOT_KEY_ROWS_CONF: "200"}):
        assignments = assign_shards(
            documents(spark, rows), Ring(8), together="text"
        ).collect()
    assert Counter((row.doc_id, row.text) for row in assignments) == Counter(rows)
    assert sorted(get_shard_sizes(assignments).values()) == [263] * 3 + [264] * 5
    assert (
        len(
            {(row.text, row.shard) for row in assignments if "copy" in (row.text or "")}
        )
        == 20
    )


def test_large_group_is_colocated_but_ranked_in_small_cells(spark, monkeypatch):
    cell_sizes, original_walk = [], sharding._walk

    def spy_walk(cells_df, *args):
        cell_sizes.extend(cell.rows for cell in cells_df.collect())
        return original_walk(cells_df, *args)

    monkeypatch.setattr(sharding, "_walk", spy_walk)
    ring = Ring(2, virtual_nodes=8, bits=7)
    df = spark.range(6400).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, -1, id) AS content"
    )
    assignments = assign_shards(df, ring, together="content").collect()
    assert get_shard_sizes(assignments) == {0: 3200, 1: 3200}
    assert len({row.shard for row in assignments if row.content == -1}) == 1
    assert (
        max(cell_sizes) < 2 * 6400 / ring.positions
        and len(cell_sizes) <= 3 * ring.positions
    )


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    sharded_df = spark.range(900).selectExpr(
        "int(id % 3) AS shard", "299 - id DIV 3 AS slot"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(sharded_df, f"{tmp_path}/shards")
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(300))


def test_fewer_rows_than_shards(spark):
    assignments = assign_shards(documents(spark, EDGE_CASE_ROWS), Ring(12)).collect()
    assert list(get_shard_sizes(assignments).values()) == [1] * len(EDGE_CASE_ROWS)


@pytest.mark.parametrize("wrong", [{"shards": 0}, {"slack": -1}, {"bits": 40}])
def test_rejects_invalid_ring_config(wrong):
    with pytest.raises(ValueError):
        Ring(**{"shards": 2, **wrong})
