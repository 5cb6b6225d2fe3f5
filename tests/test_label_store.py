"""The append-only label table against the copy-on-write one, through deliveries, failures and compaction."""

import datetime as dt
import os
import random

from geocluster.operators.label_store import LabelStore
from geocluster.operators.upsert import LABEL_TABLE, latest_per_photo, merge_photo_labels, read_label_table


def deliveries(spark, seed, count, size):
    """Made-up labels; photos are delivered again and again, some late, some twice at one time."""
    pick = random.Random(seed)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    for n in range(count):
        rows = [(str(pick.randrange(400)) + pick.choice(["", "​"]), pick.random(), pick.random(), pick.randrange(16), start + dt.timedelta(days=pick.randrange(9 * count)), f"f{n}", i) for i in range(size)]
        yield spark.createDataFrame(rows, LABEL_TABLE)


def written(path):
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(path) for f in files)


def test_merged_on_read_equals_merged_on_write(spark, tmp_path):
    store, table = LabelStore(spark, str(tmp_path / "store"), buckets=4), str(tmp_path / "table")
    assert store.read().count() == 0
    for n, labels in enumerate(deliveries(spark, 3, 5, 150)):
        assert store.append(labels) == n + 1
        merge_photo_labels(spark, table, labels)
        if n:
            store.compact(n % 3)
        assert sorted(map(tuple, store.read().collect())) == sorted(map(tuple, read_label_table(spark, table).collect()))
    assert store.merged_upto() == {0: 4, 1: 5, 2: 3}
    before = store.read().collect()
    for bucket in range(4):
        store.compact(bucket)
    store.compact(0)
    assert set(store.merged_upto().values()) == {5} and sorted(map(tuple, store.read().collect())) == sorted(map(tuple, before))


def test_unfinished_writes_do_not_count(spark, tmp_path):
    store = LabelStore(spark, str(tmp_path), buckets=2)
    first, second = deliveries(spark, 5, 2, 60)
    store.append(first)
    store.append(second)
    (tmp_path / "changes" / "delivery=2" / "_SUCCESS").unlink()
    assert sorted(map(tuple, store.read().collect())) == sorted(map(tuple, latest_per_photo(first).collect()))
    assert store.append(second) == 2


def test_a_delivery_writes_only_its_own_rows(spark, tmp_path):
    store = LabelStore(spark, str(tmp_path), buckets=2)
    large, small = next(deliveries(spark, 6, 1, 20_000)), next(deliveries(spark, 7, 1, 5))
    wide = large.selectExpr("concat(photo_id, '-', line_no) as photo_id", *LABEL_TABLE.fieldNames()[1:])
    store.append(wide)
    before = written(tmp_path)
    store.append(small)
    assert written(tmp_path) - before < before / 20
