import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.functions import lit, repeat

from tallypoint.llm import frames
from tallypoint.llm.packing import tokenize_and_chunk, pack_pieces
from tallypoint.llm.queries import PACKING_TOKENIZER
from tallypoint.llm.subwords import JsonEncoder, get_tokenizer_path
from tests.llm.corpus import make_documents_df

MB = 2**20


def measure_peak_bytes(func):
    """Return the peak bytes allocated by Python and NumPy while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def get_resident_bytes():
    return 1024 * int(
        Path("/proc/self/status").read_text().split("RssAnon:")[1].split()[0]
    )


def test_tokenizing_large_batch_has_low_peak_memory(spark, monkeypatch):
    docs = make_documents_df(spark, [])
    row_counts = []
    monkeypatch.setattr(type(docs), "mapInArrow", lambda _, func, schema: func)
    tokenize_batches = tokenize_and_chunk(docs, get_tokenizer_path(PACKING_TOKENIZER))
    batch = pa.record_batch(
        {"doc_id": range(2000), "text": ["one more word " * 300] * 2000}
    )
    assert (
        measure_peak_bytes(
            lambda: row_counts.extend(map(len, tokenize_batches(iter([batch]))))
        )
        < 30 * MB
    )
    assert sum(row_counts) == 2000


def test_packing_uses_small_arrow_batches_and_preserves_session_config(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"length": [8], "rows": [len(batch)], "bytes": [batch.nbytes]}
            )

    texts_df = spark.range(2000, numPartitions=1).select(repeat(lit("word "), 1000))
    original_conf = spark.conf.getAll
    chunks_df = texts_df.mapInArrow(
        measure_batches, "length bigint, rows bigint, bytes bigint"
    )
    batch_stats = pack_pieces(chunks_df, 8).collect()
    assert sum(stats.rows for stats in batch_stats) == 2000
    assert max(stats.bytes for stats in batch_stats) < 3 * MB
    assert spark.conf.getAll == original_conf


def test_encoder_caches_new_words_without_copying_existing_entries():
    encoder, fresh_encoder = (
        JsonEncoder(get_tokenizer_path(PACKING_TOKENIZER)) for _ in range(2)
    )
    long_words = [f"{i}{'-x' * 200}" for i in range(1000)]
    encoder.remember(pa.array(long_words))
    encoder = cloudpickle.loads(cloudpickle.dumps(encoder))
    encoder.encode(pa.array(["first"]))
    new_words = [f"word{i}" for i in range(20)]
    assert (
        measure_peak_bytes(
            lambda: [encoder.encode(pa.array([word])) for word in new_words]
        )
        < MB / 4
    )
    texts = pa.array([long_words[0], long_words[-1], "first", *new_words])
    assert encoder.encode(texts).to_binary() == fresh_encoder.encode(texts).to_binary()


def test_freed_memory_in_fragmented_heap_is_returned_to_os():
    blocks = [np.ones(MB // 16, np.uint8) for _ in range(1024)]
    blocks = blocks[15::16]
    rss_before = get_resident_bytes()
    frames.release_freed_memory()
    assert rss_before - get_resident_bytes() > 40 * MB
    assert all(block.all() for block in blocks)
