"""Line validation rules on small hand-written lines."""

import pytest
from pyspark.sql import functions as F

from eventide.sources import log_lines

# (line, expected (user_a, user_b, ts_s, type) or the quarantine reason)
CASES = [
    ("1 2 100 RT", (1, 2, 100, "RT")),
    ("1 2 100 RT extra", (1, 2, 100, "RT")),
    ("1 2 100 RT ", (1, 2, 100, "RT")),
    ("+1 -2 100 rt", (1, -2, 100, "rt")),
    ("1 2 100  RT", (1, 2, 100, "")),
    ("007 2 0000100 RT", (7, 2, 100, "RT")),
    ("1 2 100 RÉ", (1, 2, 100, "RÉ")),
    ("1 2 100 ", "fields"),
    ("1 2 100  ", "fields"),
    ("1 2 100", "fields"),
    ("", "fields"),
    ("1\t2\t100\tRT", "fields"),
    (" 1 2 100 RT", "user_a"),
    ("1  2 100 RT", "user_b"),
    ("1\t 2 100 RT", "user_a"),
    ("2147483648 2 100 RT", "user_a"),
    ("2147483647 -2147483648 100 RT", (2147483647, -2147483648, 100, "RT")),
    ("1 2 100.5 RT", "ts_s"),
    ("1 2 0x10 RT", "ts_s"),
    ("1 2 9223372036854775808 RT", "ts_s"),
    ("1 2 ١٢٣ RT", "ts_s"),
    ("key=value other=thing more=x k=v", "user_a"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, "collector-00/a.log", line) for i, (line, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, value string")
    return {r["line_id"]: r for r in log_lines.parse_lines(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_rule(parsed, i):
    line, expected = CASES[i]
    row = parsed[i]
    if isinstance(expected, str):
        assert row["reason"] == expected, line
        assert row["ts_s"] is None
    else:
        assert row["reason"] is None, line
        assert (row["user_a"], row["user_b"], row["ts_s"], row["type"]) == expected


def _lines(spark, texts):
    rows = [(i + 1, "f.log", t) for i, t in enumerate(texts)]
    return log_lines.parse_lines(spark.createDataFrame(rows, "line_id bigint, file_name string, value string"))


def test_error_policies(spark):
    parsed = _lines(spark, ["1 2 10 RT", "1 2 11 RT", "bad line", "1 2 12 RT"])
    assert [r.line_id for r in log_lines.valid_prefix(parsed).orderBy("line_id").collect()] == [1, 2]
    assert log_lines.typed_lines(parsed).count() == 3
    with pytest.raises(Exception, match="invalid log line 3"):
        log_lines.strict_lines(parsed).count()


def test_valid_prefix_keeps_all_without_errors(spark):
    parsed = _lines(spark, ["1 2 10 RT", "1 2 11 RT"])
    assert log_lines.valid_prefix(parsed).count() == 2
    assert log_lines.strict_lines(parsed).count() == 2


def test_summary(spark):
    parsed = _lines(spark, ["1 2 10 RT", "x", "1 2 10 RT"])
    row = log_lines.validation_summary(parsed).collect()[0]
    assert (row.n_lines, row.n_valid, row.n_invalid) == (3, 2, 1)
    assert log_lines.quarantined_lines(parsed).select(F.col("reason")).first()[0] == "fields"


def test_parse_log_policies(spark):
    rows = [(i + 1, "f.log", t) for i, t in enumerate(["1 2 10 RT", "1 2 11 RT", "bad line", "1 2 12 RT"])]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, value string")
    assert log_lines.parse_log(lines, "stop").count() == 2
    assert log_lines.parse_log(lines, "drop").count() == 3
    with pytest.raises(Exception, match="invalid log line 3"):
        log_lines.parse_log(lines, "fail").collect()
    with pytest.raises(ValueError):
        log_lines.parse_log(lines, "ignore")


def test_number_before_a_line_terminator_is_invalid(spark):
    lines = spark.createDataFrame([(1, "f", "1 2 100\r RT")], "line_id bigint, file_name string, value string")
    assert [r.reason for r in log_lines.parse_lines(lines).collect()] == ["ts_s"]
