"""Tests for Python worker memory usage after processing a batch of texts."""

import mmap
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc

from tillmart.llm import tasks


def get_rss_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_text_udf_releases_memory_after_batch(spark):
    def compute_lengths(texts: pa.Array) -> pa.Array:
        temp_arrays = [pa.repeat(i, 2**17) for i in range(256)]
        return pc.add(pc.binary_length(texts), temp_arrays[0][0])

    process_batch = tasks.make_text_udf(spark, compute_lengths, "long").func
    texts = pa.array(["tea", None])
    pa.default_memory_pool().release_unused()
    rss_before = get_rss_bytes()
    assert process_batch(texts).to_pylist() == [3, 0]
    assert get_rss_bytes() - rss_before < 64 * 2**20
