"""Following log files that are still being written."""

import random

import pytest

from eventide.sources import growing_log
from eventide.sources.stores import store_uri
from eventide.streaming.batches import follow_log_stream
from eventide.streaming.state import CarriedTable

# Log lines made up for the test: valid, invalid, empty, beyond ASCII and very long ones.
LINES = {
    "c-00/a.log": ["1 2 30 RT", "", "3 4 31 RÉ", "broken", "5 6 32 " + "long" * 500, "7 8 33 ＲＴ"],
    "c-01/b.log": [f"{i} 1 {i} MT" for i in range(1, 40)] + ["1 2 x RT", "9 9 9 "],
}


def _expected():
    rows = []
    for name, lines in LINES.items():
        for number, line in enumerate(lines, 1):
            fields = line.rstrip(" ").split(" ")
            if len(fields) >= 4 and fields[2].isdecimal():
                rows.append((name, number, int(fields[0]), int(fields[1]), int(fields[2]), fields[3]))
    return sorted(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_growing_files_give_every_line_once(spark, tmp_path, seed):
    dice, out = random.Random(seed), str(tmp_path / "out")
    left = {name: "".join(f"{line}\n" for line in lines).encode() for name, lines in LINES.items()}
    while any(left.values()):
        for name, rest in left.items():
            cut = len(rest) if len(rest) < 400 else dice.randrange(len(rest))
            (tmp_path / "logs" / name).parent.mkdir(parents=True, exist_ok=True)
            with open(tmp_path / "logs" / name, "ab") as log:
                log.write(rest[:cut])
            left[name] = rest[cut:]
        layout = follow_log_stream(spark, str(tmp_path / "logs"), out, part_bytes=dice.choice([7, 100, 10_000]))
    with open(tmp_path / "logs" / "c-00/a.log", "ab") as log:
        log.write(b"1 1 1 unfinished")
    follow_log_stream(spark, str(tmp_path / "logs"), out)
    columns = ["file_name", "line_no", "user_a", "user_b", "ts_s", "type"]
    assert sorted(tuple(r) for r in spark.read.parquet(layout.results).select(columns).collect()) == _expected()
    bad = spark.read.parquet(layout.quarantine).select("file_name", "line_no", "value", "reason").collect()
    assert sorted(tuple(r) for r in bad) == [
        ("c-00/a.log", 2, "", "fields"),
        ("c-00/a.log", 4, "broken", "fields"),
        ("c-01/b.log", 40, "1 2 x RT", "ts_s"),
        ("c-01/b.log", 41, "9 9 9 ", "fields"),
    ]


def test_a_log_that_shrinks_is_an_error():
    reader = growing_log.GrowingLogReader("/logs", 10)
    assert [(p.start, p.end) for p in reader.partitions({"a": 5}, {"a": 27, "b": 3})] == [(5, 15), (15, 25), (25, 27), (0, 3)]
    with pytest.raises(ValueError, match="only grow"):
        reader.partitions({"a": 5}, {"a": 4})


def test_carried_tables_keep_two_versions(spark, tmp_path):
    table = CarriedTable(spark, str(tmp_path / "state"), "n BIGINT")
    assert table.before(0).count() == 0
    for batch in range(4):
        table.keep(spark.range(batch, batch + 1).toDF("n"), batch)
        assert table.before(batch + 1).first()["n"] == batch
    assert table.before(3).first()["n"] == 2  # a repeated batch finds what it found before
    assert len(list((tmp_path / "state").iterdir())) == 4
    with pytest.raises(RuntimeError, match="after batch 3"):
        table.before(6)


def test_store_names():
    assert store_uri("s3a://bucket/x") == "s3://bucket/x"
    assert store_uri("dbfs:/mnt/x") == "/dbfs/mnt/x"
    assert store_uri("file:///tmp/x") == "file:///tmp/x"
    assert store_uri("/tmp/a:b") == "/tmp/a:b"
