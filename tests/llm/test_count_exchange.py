"""Tests that counts aggregated through owners and relays match a local sum."""

from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from rentframe.llm import count_exchange
from rentframe.llm.count_exchange import (
    REQUEST_SCHEMA,
    build_requests,
    unpack_response_counts,
    exchange_counts,
)
from rentframe.sources.tables import create_small_table
from rentframe.sources.workspace import staged
from tests.support import collect_sorted_rows

NUM_SENDERS = 100


@pytest.mark.parametrize("fan_in", [10, NUM_SENDERS])
def test_senders_receive_global_counts_and_owner_fan_in_is_bounded(
    spark, monkeypatch, fan_in
):
    rng, staged_dfs = np.random.default_rng(0), []
    shared_hashes = np.array([0, 2**64 - 1], np.uint64)
    hash_pool = rng.integers(1 << 64, size=500, dtype=np.uint64)
    hashes = [
        np.unique(np.concatenate([shared_hashes, rng.choice(hash_pool, 30)]))
        for _ in range(NUM_SENDERS)
    ]
    counts = [rng.integers(0, 3, len(keys)) for keys in hashes]
    expected = sum(
        (
            Counter(dict(zip(*pair, strict=True)))
            for pair in zip(hashes, counts, strict=True)
        ),
        Counter(),
    )
    rows = [
        list(row.values())
        for i in range(NUM_SENDERS)
        for row in build_requests(i, 7, hashes[i], counts[i], fan_in)
    ]
    monkeypatch.setattr(
        count_exchange,
        "staged",
        lambda df: staged_dfs.append(staged(df)) or staged_dfs[-1],
    )

    totals = exchange_counts(
        create_small_table(spark, rows, REQUEST_SCHEMA), NUM_SENDERS, fan_in, fan_in
    )

    responses = totals.answers.toArrow()
    for sender, keys in enumerate(hashes):
        assert unpack_response_counts(
            responses.filter(pc.field("sender") == sender)
        ).tolist() == [expected[key] for key in keys]
    assert collect_sorted_rows(totals.census) == [(7, expected.total(), len(expected))]
    (owner_df,) = (df for df in staged_dfs if "occurrences" in df.columns)
    assert (
        max(
            num_requests
            for _, num_requests in owner_df.groupBy("owner").count().collect()
        )
        == fan_in
    )
