"""Compute corpus-wide hash counts and return them to each block, without creating a row per hash.

Each block sends its local counts as packed messages to the nodes that own each hash range, which respond with the
global totals. An owner receives a hash at most once per sender, however frequent it is. When there are too many
blocks for all-to-all messaging, messages are routed through relays that merge them, and responses take the reverse
path.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strandloom.scaling.limits import Limit

# Maximum messages sent per block or relay. At this limit, each message still carries a few dozen hashes.
FAN_OUT = Limit("spark.strandloom.llm.fanOut", 16_384)

COUNT_MESSAGE_SCHEMA = "sender bigint, receiver bigint, hashes binary, counts binary"
_RESPONSE_SCHEMA = "sender bigint, receiver bigint, totals binary"


@dataclass(frozen=True)
class Network:
    """A butterfly routing network whose node ids have `n_steps` digits in `base`.

    Each hop sets one digit of the node id to the corresponding digit of the hash's owner.
    """

    base: int
    n_steps: int

    @classmethod
    def between(cls, n_blocks: int, df: DataFrame) -> "Network":
        """Return the network with the fewest hops for `n_blocks`, given the fan-out limit of `df`'s session."""
        n_steps = next(
            n_steps
            for n_steps in count(1)
            if max(FAN_OUT.of(df), 2) ** n_steps >= n_blocks
        )
        return cls(
            next(base for base in count(1) if base**n_steps >= n_blocks), n_steps
        )

    def parcels(
        self, sender: int, hashes: np.ndarray, counts: np.ndarray, step: int = 1
    ) -> pa.Table:
        """Build a node's outgoing count messages from its sorted, distinct 64-bit `hashes`."""
        place_value = self.base ** (self.n_steps - step)
        owners = (hashes >> 32) * self.base**self.n_steps >> 32
        digits, starts = np.unique(owners // place_value % self.base, return_index=True)
        return pa.table(
            {
                "sender": np.full(len(digits), sender),
                "receiver": sender
                + (digits.astype(np.int64) - sender // place_value % self.base)
                * place_value,
                "hashes": _packed(hashes.astype(self._hash_type(step)), starts),
                "counts": _packed(counts.astype(np.uint32), starts),
            }
        )

    def answers(self, messages: DataFrame, step: int = 1) -> DataFrame:
        """Return one response of global totals per message, keyed by the message's `sender`."""

        def merge_counts(
            received: pa.Table,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            hashes, hash_indices = np.unique(
                _concat_binary_arrays(received["hashes"], self._hash_type(step)),
                return_inverse=True,
            )
            sums = np.bincount(
                hash_indices, weights=_concat_binary_arrays(received["counts"])
            )
            return (
                hashes,
                np.minimum(sums, np.iinfo(np.uint32).max).astype(np.uint32),
                hash_indices,
            )

        def forward_counts(received: pa.Table) -> pa.Table:
            hashes, sums, _ = merge_counts(received)
            return self.parcels(received["receiver"][0].as_py(), hashes, sums, step + 1)

        def build_responses(
            received: pa.Table, next_hop_responses: pa.Table | None
        ) -> pa.Table:
            _, sums, hash_indices = merge_counts(received)
            totals = (
                sums
                if next_hop_responses is None
                else decode_totals(next_hop_responses)
            )
            lengths = pc.binary_length(received["counts"]).to_numpy() // totals.itemsize
            packed_totals = _packed(totals[hash_indices], np.cumsum(lengths) - lengths)
            return received.select(["sender", "receiver"]).append_column(
                "totals", packed_totals
            )

        if step == self.n_steps:
            return messages.groupBy("receiver").applyInArrow(
                lambda received: build_responses(received, None), _RESPONSE_SCHEMA
            )
        next_hop_responses = self.answers(
            messages.groupBy("receiver").applyInArrow(
                forward_counts, COUNT_MESSAGE_SCHEMA
            ),
            step + 1,
        )
        return (
            messages.groupBy("receiver")
            .cogroup(next_hop_responses.groupBy("sender"))
            .applyInArrow(build_responses, _RESPONSE_SCHEMA)
        )

    def _hash_type(self, step: int) -> type:
        # The high 32 bits select the owner, which distinguishes hashes by the low 32 bits. Rare collisions on both are
        # counted together, so a total may overcount, but it never undercounts and is the same for every sender.
        return np.uint32 if step == self.n_steps else np.uint64


def decode_totals(responses: pa.Table) -> np.ndarray:
    """Decode all responses to one sender into an array of totals, in the order of that sender's hashes."""
    return _concat_binary_arrays(responses.sort_by("receiver")["totals"])


def _concat_binary_arrays(
    parts: pa.ChunkedArray, dtype: type = np.uint32
) -> np.ndarray:
    return np.frombuffer(b"".join(parts.to_pylist()), dtype)


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = np.append(starts, len(values)).astype(np.int32) * values.itemsize
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )
