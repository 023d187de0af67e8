import pytest
from hypothesis import given
from hypothesis import strategies as st

from rankflow.days import ALL_DAYS, Days, shift_day, shift_day, shift_hour
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df

day_sets = st.sets(st.integers(0, 40).map(lambda offset: shift_day(20211215, offset)))


@pytest.mark.parametrize(
    "days",
    [
        *(20210229, 20211301, 2021111, 2021110123, 20211101.0, None, True),
        *(
            "",
            "2021-11-01",
            " 20211101",
            "20211101\n",
            "２０２１１１０１",
            "20211101 OR 1=1",
        ),
        *("20211102..20211101", "20211101..", (20211101, 20211102, 20211103), ()),
    ],
)
def test_invalid_days_are_rejected(days):
    with pytest.raises(ValueError):
        Days.parse(days)


@pytest.mark.parametrize("days", ["20200228..20200301", (20200228, "20200301")])
def test_date_range_includes_leap_day(days):
    assert list(Days.parse(days)) == [20200228, 20200229, 20200301]


@given(day_sets, day_sets)
def test_days_have_set_semantics(left, right):
    union = Days.of(left) | Days.of(right)
    assert list(union) == sorted(left | right)
    assert union == Days.of(left | right)
    assert all((day in Days.of(left)) == (day in left) for day in right)
    assert union | ALL_DAYS == ALL_DAYS


@given(day_sets, st.integers(1, 5))
def test_split_includes_each_day_exactly_once(days, max_batches):
    batches = Days.of(days).split(max_batches)
    assert len(batches) <= max_batches
    assert [day for batch in batches for day in batch] == sorted(days)


def test_day_and_hour_shifts_cross_year_boundary():
    assert shift_day(20211231, 1) == 20220101
    assert shift_hour(2022010101, -2) == 2021123123


def test_filters_match_only_selected_days(spark):
    hours = [2021103023, 2021103100, 2021103123, 2021110100, 2021110212]
    df = make_df(
        spark, "hour bigint, day bigint", [(hour, hour // 100) for hour in hours]
    )
    days = Days.of([20211031, 20211102])
    expected = [(2021103100,), (2021103123,), (2021110212,)]
    assert_same_rows(df.where(days.covers_hour("hour")).select("hour"), expected)
    assert_same_rows(df.where(days.covers("day")).select("hour"), expected)
    assert df.where(Days.of([]).covers("day")).isEmpty()
