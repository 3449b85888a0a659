"""Decoding takes no more memory the longer it goes on."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa

from cdclens.operators import protobuf


def resident_mb() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * 4096 / 1e6


def test_memory_stays_level():
    payload = protobuf._classes()["Record"](csn="7" * 100_000, operation_type=5).SerializeToString()
    batch = pa.RecordBatch.from_pydict({"value": pa.array([payload] * 100, pa.binary())})
    sizes = []
    for out in protobuf._decode_batches(iter([batch] * 40), "Record", "value", [], [("operation_type", "int32")]):
        assert set(out["operation_type"].to_pylist()) == {5}
        sizes.append(resident_mb())
    assert sizes[-1] - sizes[4] < 50  # of 350 MB decoded in between
