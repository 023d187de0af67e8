from datetime import datetime, timedelta
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from rankflow.functions import calendar, distances, parsing
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df


def assert_column_mapping(spark, column_fn, cases, input_type="string"):
    df = make_df(spark, f"value {input_type}", [(value,) for value in cases])
    assert_same_rows(df.select("value", column_fn(F.col("value"))), cases.items())


def test_parses_content_id(spark):
    # The malformed payloads are synthetic test data.
    invalid = [None, "", "[]", '{"cur_pg":{}}', '{"cur_pg":{"cid":null}}']
    invalid += ['{"cur_pg":{"cid":"a"},"app":{"v', '{"cur_pg":"{\\"cid\\":\\"a\\"}"}']
    invalid += [
        '{"cur_pg":{"cid":"a"}}' + suffix for suffix in ("}", " x", "{}", "]", "] junk")
    ]
    invalid += [
        '{"cur_pg":{"cid":"a"}}' + suffix for suffix in (',{"x":1}', ",1", ",", "]}")
    ]
    invalid += [
        "{'cur_pg':{'cid':'a'}}",
        '[{"cur_pg":{"cid":"a"}}]',
        '{"cur_pg":{"cid":01}}',
    ]
    invalid += [
        '{"cur_pg":{"cid":"a"},"x":%s}' % value
        for value in ('"\t"', "NaN", '"\\q"', "")
    ]
    cases = {
        '{"ref_pg":{"cid":"b"},"cur_pg":{"cid":"a"}}': "a",
        '{\n "cur_pg": {\n  "cid": 3000011711\n }\n}': "3000011711",
        '{"cur_pg":{"cid":"\\u0061"}}': "a",
        '{"cur_pg":{"cid":""}}': "",
        '{"cur_pg":{"cid":1.50}}': "1.50",
        '{"cur_pg":{"tab":0,"cid":77}}': "77",
        '{"cur_pg":{"cid":"直播 & 😀 ]"},"x":null}': "直播 & 😀 ]",
        ' {"x":[{"y":-1e3},"it\'s"],"cur_pg":{"cid":"a"}}\n': "a",
        '{"cur_pg":{"cid":"null"}}': "null",
    }
    assert_column_mapping(spark, parsing.content_id, cases | dict.fromkeys(invalid))


def test_parses_display_slot(spark):
    invalid = [
        None,
        "",
        "top",
        "2_1",
        "2.7",
        "1e1",
        "\t1",
        "1\n",
        "٣",
        "2147483648",
        "- 1",
    ]
    cases = {"0": 1, "03": 4, " 3 ": 4, "+3": 4, "-1": 0, "2147483647": 2147483648}
    assert_column_mapping(spark, parsing.display_slot, cases | dict.fromkeys(invalid))


def test_parses_pay_time(spark):
    invalid = [None, "", "2021-02-30 10:00:00", "0000-00-00 00:00:00"]
    invalid += ["2021-11-05", "1636106400"]
    invalid += ["2021-11-05T10:00:00", "2021-11-05 24:00:00", "2021-11-05 10:00:00 "]
    # This timestamp falls in a DST gap in the session time zone.
    cases = {"2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30)}
    assert_column_mapping(spark, parsing.pay_time, cases | dict.fromkeys(invalid))


def test_calendar_arithmetic_matches_python_datetime(spark):
    starts = [datetime(1969, 12, 30), datetime(2020, 2, 27), datetime(2021, 11, 6)]
    timestamps = [
        start + timedelta(hours=h, microseconds=7)
        for start in starts
        for h in range(96)
    ]
    epoch = datetime(1970, 1, 1)

    def format_as_int(timestamp, pattern):
        return int(timestamp.strftime(pattern))

    time_col = F.col("time")
    day_col = calendar.day_of(time_col)
    hour_col = calendar.hour_of(time_col)
    result_df = make_df(spark, "time timestamp_ntz", [(t,) for t in timestamps]).select(
        calendar.add_hours(hour_col, F.lit(-26)),
        calendar.add_days(day_col, 3),
        calendar.week_start(day_col),
        calendar.hour_number(hour_col),
        calendar.floor_div(calendar.epoch_micros(time_col), 5),
    )
    expected = [
        (
            format_as_int(t - timedelta(hours=26), "%Y%m%d%H"),
            format_as_int(t + timedelta(3), "%Y%m%d"),
            format_as_int(t - timedelta(t.weekday()), "%Y%m%d"),
            (t - epoch) // timedelta(hours=1),
            (t - epoch) // timedelta(microseconds=5),
        )
        for t in timestamps
    ]
    assert_same_rows(result_df, expected)


def test_distances_are_symmetric_and_bounded_for_all_short_permutations(spark):
    rankings = [
        ranking for n in range(1, 6) for ranking in permutations(range(1, n + 1))
    ]
    rows = [
        (i, a, b)
        for i, ranking in enumerate(rankings)
        for a, b in enumerate(ranking, 1)
    ]
    metrics_df = (
        make_df(spark, "id bigint, a bigint, b bigint", rows)
        .groupBy("id")
        .agg(
            distances.footrule("a", "b"),
            distances.footrule("b", "a"),
            distances.spearman_rho("a", "b"),
        )
    )
    for index, distance, swapped_distance, rho in metrics_df.collect():
        ranking = list(rankings[index])
        assert distance == swapped_distance
        if len(ranking) == 1:
            assert (distance, rho) == (None, None)
        elif ranking == sorted(ranking):
            assert (distance, rho) == (0, 1)
        elif ranking == sorted(ranking, reverse=True):
            assert (distance, rho) == (1, -1)
        else:
            assert 0 < distance <= 1 and -1 < rho < 1


def test_distances_do_not_overflow_when_n_cubed_exceeds_64_bits(spark):
    n = 3_000_000
    reversed_df = spark.range(n).select(
        F.col("id").alias("a"), (n - 1 - F.col("id")).alias("b")
    )
    metrics_df = reversed_df.agg(
        distances.footrule("a", "b"), distances.spearman_rho("a", "b")
    )
    assert tuple(metrics_df.first()) == pytest.approx((1, -1))
