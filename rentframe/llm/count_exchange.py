"""Compute global counts of hashed items and return them to each sender, with bounded work per task.

Hashes are range-partitioned across owners. A sender sends each owner one request containing its sorted hashes in
that range and their local counts. The response contains their global counts. Each item kind is counted separately.

An all-to-all exchange would need a number of messages quadratic in the sender count, and the owner of a hot key
would receive a request from every sender. With more than `fan_in` senders, requests therefore go through relays.
A relay merges about `fan_in` requests, forwards the result to the owners of narrower ranges, and routes the responses
back. Each relay level supports `fan_in` times as many senders without increasing message or task size.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentframe.llm.words import lengths_to_offsets
from rentframe.sources.workspace import staged

REQUEST_SCHEMA = "kind long, owner long, sender long, hashes binary, counts binary"
_RESPONSE_SCHEMA = "kind long, owner long, sender long, counts binary"
_ROUTING_KEYS = ["kind", "owner", "sender"]
_RELAY_KEYS = ["kind", "owner", "relay"]


class ExchangeResult(NamedTuple):
    """The responses to all requests (`answers`) and per-kind totals (`census`) as (kind, occurrences, items)."""

    answers: DataFrame
    census: DataFrame


def build_requests(
    sender: int, kind: int, hashes: np.ndarray, counts: np.ndarray, owners: int
) -> list[dict]:
    """Partition hashes by owner into `REQUEST_SCHEMA` rows. `hashes` must be sorted in ascending order."""
    owner_ids = ((hashes >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(
        np.int64
    )
    return [
        {
            "kind": kind,
            "owner": int(owner_ids[start]),
            "sender": sender,
            "hashes": compress_uints(steps(hashes[start:stop])),
            "counts": compress_uints(counts[start:stop]),
        }
        for start, stop in pairwise(
            np.flatnonzero(np.diff(owner_ids, prepend=-1, append=-1))
        )
    ]


def exchange_counts(
    questions: DataFrame, num_senders: int, owners: int, fan_in: int
) -> ExchangeResult:
    """Compute the global counts for each request, routing through relays if `num_senders` exceeds `fan_in`."""
    if num_senders <= fan_in:
        by_owner = questions.groupBy("kind", "owner")
        responses = staged(
            by_owner.applyInArrow(
                _answer, f"{_RESPONSE_SCHEMA}, occurrences long, items long"
            )
        )
        totals = responses.groupBy("kind").agg(
            *[F.sum(name).alias(name) for name in ("occurrences", "items")]
        )
        return ExchangeResult(responses.select(*_ROUTING_KEYS, "counts"), totals)
    num_relays = -(-num_senders // fan_in)
    num_splits = min(num_relays, fan_in)
    by_relay = staged(
        questions.withColumn("relay", F.pmod(F.xxhash64("sender"), F.lit(num_relays)))
    ).groupBy(_RELAY_KEYS)
    forwarded = by_relay.applyInArrow(
        lambda requests: _relay_requests(requests, owners * num_splits), REQUEST_SCHEMA
    )
    upstream = exchange_counts(forwarded, num_relays, owners * num_splits, fan_in)
    upstream_responses = upstream.answers.selectExpr(
        "kind",
        f"owner div {num_splits} AS owner",
        "sender AS relay",
        "owner AS part",
        "counts",
    )
    return ExchangeResult(
        staged(
            by_relay.cogroup(upstream_responses.groupBy(_RELAY_KEYS)).applyInArrow(
                _relay_responses, _RESPONSE_SCHEMA
            )
        ),
        upstream.census,
    )


def unpack_response_counts(responses: pa.Table, owner: str = "owner") -> np.ndarray:
    """Decompress and concatenate the counts in one sender's responses, ordered by kind and then by hash."""
    sorted_responses = responses.sort_by([("kind", "ascending"), (owner, "ascending")])
    return np.concatenate(
        [decompress_uints(counts) for counts in sorted_responses["counts"]]
    )


def steps(hashes: np.ndarray) -> np.ndarray:
    """Delta-encode hashes modulo 2 ** 64. A cumulative sum decodes them."""
    return np.diff(hashes, prepend=np.uint64(0))


def compress_uints(numbers: np.ndarray) -> bytes:
    """Compress unsigned integers one byte plane at a time, since the high bytes of small values are mostly zero."""
    width = max(-(-int(numbers.max()).bit_length() // 8), 1)
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([width]), *blocks, stream.flush()])


def decompress_uints(value: pa.BinaryScalar) -> np.ndarray:
    """Decompress the output of `compress_uints`."""
    content = value.as_py()
    planes = np.frombuffer(zstandard.decompress(content[1:]), np.uint8).reshape(
        content[0], -1
    )
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, : len(planes)] = planes.T
    return numbers.view("<u8").ravel()


class _MergedRequests:
    """The distinct `hashes` in the requests to one owner or relay, and their summed `counts`."""

    def __init__(self, questions: pa.Table):
        request_hashes = [
            np.cumsum(decompress_uints(hashes)) for hashes in questions["hashes"]
        ]
        self._addresses = questions.select(_ROUTING_KEYS)
        self._bounds = lengths_to_offsets([len(hashes) for hashes in request_hashes])
        self.hashes, self._items = np.unique(
            np.concatenate(request_hashes), return_inverse=True
        )
        local_counts = np.concatenate(
            [decompress_uints(counts) for counts in questions["counts"]]
        )
        self.counts = np.bincount(self._items, local_counts).astype(np.int64)

    def answers(self, totals: np.ndarray) -> pa.Table:
        """Build one response per request, containing the entries of `totals` for the requested hashes."""
        counts = [
            compress_uints(totals[self._items[start:stop]])
            for start, stop in pairwise(self._bounds)
        ]
        return self._addresses.append_column("counts", pa.array(counts))


def _answer(questions: pa.Table) -> pa.Table:
    """Build one owner's responses. The first row also holds the owner's occurrence and item totals."""
    merged, (occurrences, items) = _MergedRequests(questions), np.zeros(
        (2, len(questions)), np.int64
    )
    occurrences[0], items[0] = merged.counts.sum(), np.count_nonzero(merged.counts)
    return (
        merged.answers(merged.counts)
        .append_column("occurrences", [occurrences])
        .append_column("items", [items])
    )


def _relay_requests(questions: pa.Table, owners: int) -> pa.Table:
    merged = _MergedRequests(questions)
    relay = questions["relay"][0].as_py()
    kind = questions["kind"][0].as_py()
    return pa.Table.from_pylist(
        build_requests(relay, kind, merged.hashes, merged.counts, owners)
    )


def _relay_responses(questions: pa.Table, told: pa.Table) -> pa.Table:
    return _MergedRequests(questions).answers(
        unpack_response_counts(told, owner="part")
    )
