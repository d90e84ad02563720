"""Tests that records reach their shards intact and in large blocks, regardless of shard count."""

import numpy as np
import pyarrow as pa
import pytest

from squadledger.llm.block_shuffle import BlockShuffle
from squadledger.llm.tasks import ship_library


def make_modulo_shuffle(shards: range, fan_out: int) -> BlockShuffle:
    return BlockShuffle(2, lambda records: records[0] % shards.stop, shards, fan_out)


def random_records(count: int) -> np.ndarray:
    """Generate records with a random key and a sequential ID."""
    keys = np.random.default_rng(0).integers(2**64, size=count, dtype=np.uint64)
    return np.vstack([keys, np.arange(count, dtype=np.uint64)])


@pytest.mark.parametrize("fan_out", [3, 20], ids=["two relays", "direct"])
def test_each_shard_receives_all_its_records_in_one_call(spark, fan_out):
    shuffle = make_modulo_shuffle(range(10, 30), fan_out)
    records = random_records(3_000)
    sent = [
        shuffle.send(chunk, sender)
        for sender, chunk in enumerate(np.hsplit(records, 30))
    ]

    def list_record_ids(shard_records: np.ndarray, shard_index: int) -> pa.Table:
        return pa.table(
            {"place": [shard_index], "serials": [sorted(shard_records[1].tolist())]}
        )

    ship_library(spark)
    blocks_df = spark.createDataFrame(pa.concat_tables(sent))
    received_df = shuffle.receive(
        blocks_df, list_record_ids, "place bigint, serials array<bigint>"
    )
    assert sorted(map(tuple, received_df.collect())) == [
        (shard_index, records[1, records[0] % 30 == shard].tolist())
        for shard_index, shard in enumerate(shuffle.shards)
    ]


def test_blocks_stay_large_with_millions_of_shards():
    records = random_records(100_000)
    blocks = make_modulo_shuffle(range(10_000_000), fan_out=256).send(records, sender=0)
    assert len(blocks) <= 256
    assert blocks.nbytes < records.nbytes


def test_routing_is_independent_of_record_order():
    shuffle = make_modulo_shuffle(range(1_000), fan_out=10)
    records = random_records(500)
    forward, backward = (
        shuffle.send(batch, sender=123) for batch in (records, records[:, ::-1])
    )
    assert forward.drop("block") == backward.drop("block")


def test_empty_input_produces_no_blocks():
    assert (
        len(
            make_modulo_shuffle(range(1_000), fan_out=10).send(
                random_records(0), sender=0
            )
        )
        == 0
    )
