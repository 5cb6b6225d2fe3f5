"""Position corrections from a stream against the same lines in one go, however they are cut."""

import datetime as dt
import random

import pytest

from geocluster.schemas import PHOTO_LINES
from geocluster.streaming import position_corrections
from geocluster.streaming.photo_streams import photo_line_stream
from geocluster.streaming.position_corrections import read_corrections, report_moves


@pytest.mark.parametrize("small_batch", [0, 1000])
@pytest.mark.parametrize("cuts", [[90], [25, 60, 61, 90]])
def test_corrections_do_not_depend_on_the_cut(spark, tmp_path, monkeypatch, cuts, small_batch):
    """Made-up lines: ten photos delivered again and again at three places, some lines broken."""
    monkeypatch.setattr(position_corrections, "SMALL_BATCH", small_batch)
    monkeypatch.setattr(position_corrections, "BATCHES_PER_WHOLE", 2)
    pick = random.Random(4)
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    lines, last, expected = [], {}, set()
    for i in range(90):
        photo, place = f"p{pick.randrange(10)}", pick.choice([(60.1, 25.0), (60.1, 25.5), (61.0, 25.0)])
        broken = pick.random() < 0.1
        value = f"{photo}, {place[0]}, {'abc' if broken else place[1]}, x"
        lines.append((f"f{i // 10}", i % 10 + 2, start + dt.timedelta(minutes=i // 4), value))
        if not broken:
            if last.get(photo, place) != place:
                expected.add((f"f{i // 10}", i % 10 + 2, photo, *last[photo], *place))
            last[photo] = place
    landing, output, progress = (str(tmp_path / n) for n in ("landing", "output", "progress"))
    done = 0
    for cut in cuts:
        part = lines[done:cut]
        pick.shuffle(part)
        spark.createDataFrame(part, PHOTO_LINES).coalesce(2).write.mode("append").parquet(landing)
        report_moves(photo_line_stream(spark, landing, files_per_batch=100), output, progress)
        done = cut
    got = read_corrections(spark, output).collect()
    columns = ["source_file", "line_no", "photo_id", "old_latitude", "old_longitude", "latitude", "longitude"]
    assert {tuple(r[c] for c in columns) for r in got} == expected and len(got) == len(expected) > 20
    assert all(r["moved_m"] > 1000 and r["ingested_at"] is not None for r in got)
