import numpy as np
import pyarrow as pa
import pytest

from exdate.llm import parcels


@pytest.mark.parametrize(("fan_out", "n_shuffles"), [(256, 1), (10, 2), (5, 3)])
def test_shuffle_routes_records_to_buckets_with_few_tasks_and_large_payloads(
    spark, monkeypatch, fan_out, n_shuffles
):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    each_bucket = parcels.each_bucket

    def generate_records(batches):
        for start in (n for batch in batches for n in batch["id"].to_pylist()):
            values = np.arange(start, start + 100)
            yield pa.table({"bucket": values % 100, "value": values})

    def collect_values(batches):
        for bucket in each_bucket(batches):
            values = pa.concat_tables(bucket.portions)["value"].to_pylist()
            yield pa.record_batch(
                {"bucket": [bucket.number], "values": [sorted(values)]}
            )

    payloads_df = parcels.build_payloads(
        spark.range(0, 5000, 100), generate_records, 100
    )
    buckets_df = parcels.shuffle_payloads(payloads_df, 100).mapInArrow(
        collect_values, "bucket LONG, values ARRAY<LONG>"
    )
    plan = buckets_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == n_shuffles
    assert sorted(buckets_df.collect()) == [
        (n, list(range(n, 5000, 100))) for n in range(100)
    ]
    assert buckets_df.rdd.getNumPartitions() == 4
    assert (
        payloads_df.count() == 5000 if n_shuffles == 1 else payloads_df.count() <= 200
    )


def test_reduce_chunks_merges_incrementally_to_bound_buffer_size(monkeypatch):
    monkeypatch.setattr(parcels, "_PORTION_RECORDS", 2)
    sizes = []

    def merge(records):
        sizes.append(len(records))
        return pa.table({"n": [sum(records["n"].to_pylist())]})

    assert parcels.reduce_chunks([pa.table({"n": [1, 1]})] * 100, merge)[
        "n"
    ].to_pylist() == [200]
    assert max(sizes) <= 18
