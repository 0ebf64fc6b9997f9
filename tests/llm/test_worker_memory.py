import random
from types import SimpleNamespace

import pyarrow as pa

from exdate.llm.tokens import tokenize_and_chunk
from tests.llm.corpora import make_df, generate_text
from tests.llm.test_packing import tokenizer_path


def test_tokenization_releases_unused_memory_on_task_completion(spark, monkeypatch):
    rows = [(1, generate_text(random.Random(1), 50))]
    released_pools = []
    documents = make_df(spark, rows)
    monkeypatch.setattr(type(documents), "mapInArrow", lambda self, func, schema: func)
    tokenize_partition = tokenize_and_chunk(documents, tokenizer_path())
    for name in ("default_memory_pool", "system_memory_pool"):
        pool = SimpleNamespace(
            release_unused=lambda name=name: released_pools.append(name)
        )
        monkeypatch.setattr(pa, name, lambda pool=pool: pool)
    batches = tokenize_partition(
        [pa.record_batch(list(zip(*rows, strict=True)), ["doc_id", "text"])]
    )
    assert next(batches)["doc_id"].to_pylist() == [1] and not released_pools
    assert list(batches) == [] and released_pools == [
        "default_memory_pool",
        "system_memory_pool",
    ]
