"""Memory of tasks that read texts."""

import tracemalloc

import pyarrow as pa

from geocluster.llm.words import by_block, find_words, window_hashes


def test_words_of_a_large_batch_take_little_memory():
    texts = [" ".join(f"w{i * j % 977}" for j in range(400)) for i in range(4000)]
    batch = pa.record_batch([pa.array(texts)], names=["text"])
    tracemalloc.start()
    try:
        found = 0
        for _, data, offsets in by_block([batch], "text"):
            found += len(window_hashes(find_words(data, offsets), 5)[0])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 4000 * 396
    assert peak < 24 << 20
