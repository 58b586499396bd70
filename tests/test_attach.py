import random
from datetime import date, timedelta

import pytest

from chartsift.operators.attach import range_join, many_to_many_join
from tests.support.sessions import (
    NO_AQE_SETTINGS,
    to_multiset,
    largest_partition_share,
    settings,
)


@pytest.fixture(params=["default", "as_if_large"])
def either_join_strategy(request):
    if request.param != "default":
        request.getfixturevalue(request.param)


@pytest.mark.usefixtures("either_join_strategy")
@pytest.mark.parametrize("slice_rows", [2, 500])
def test_many_to_many_join_preserves_all_pairs_for_hot_keys(spark, slice_rows):
    rng = random.Random(2)
    left, right = (
        [
            (rng.choice([1, 1, 1, 2, None]), rng.choice(["a", None]), rng.randrange(20))
            for _ in range(count)
        ]
        for count in (60, 25)
    )
    left.append((3, "rare", 0))
    right.append((3, "rare", 1))
    dfs = (
        spark.createDataFrame(rows, "patient bigint, visit string, note int")
        for rows in (left, right)
    )
    joined_df = many_to_many_join(*dfs, ["patient", "visit"], slice_rows=slice_rows)
    assert joined_df.columns == ["patient", "visit", "note_x", "note_y"]
    assert to_multiset(joined_df) == to_multiset(
        (*a, b[2]) for a in left for b in right if a[:2] == b[:2]
    )


def test_many_to_many_join_distributes_duplicate_rows_across_partitions(spark):
    left_df, right_df = (
        spark.createDataFrame([(1, 7)] * count, "patient bigint, note int")
        for count in (1001, 2)
    )
    with settings(spark, NO_AQE_SETTINGS):
        joined_df = many_to_many_join(left_df, right_df, ["patient"], slice_rows=10)
        assert largest_partition_share(joined_df) < 0.25
        assert to_multiset(joined_df) == to_multiset([(1, 7, 7)] * 2002)


def test_range_join_avoids_skew_when_windows_share_patient_and_period(spark):
    day = date(2024, 1, 1)
    windows_df = spark.createDataFrame(
        [(1, n, day, day) for n in range(999)],
        ["studyid", "id", "start_date", "end_date"],
    )
    with settings(spark, NO_AQE_SETTINGS):
        notes_df = spark.createDataFrame([(1, day)], ["studyid", "note_date"])
        assert (
            largest_partition_share(range_join(windows_df, notes_df, spread_by=["id"]))
            < 0.25
        )


@pytest.mark.parametrize("spread_by", [[], ["visit"]])
def test_range_join_matches_notes_to_containing_windows(spark, spread_by):
    rng = random.Random(4)

    def random_date():
        return rng.choice(
            [
                None,
                *[date(1970, 1, 1) + timedelta(days=16 * rng.randrange(-20, 20))] * 9,
            ]
        )

    windows = [
        (rng.choice([1, 2, None]), i, random_date(), random_date()) for i in range(60)
    ]
    notes = [(rng.choice([1, 2, None]), i, random_date()) for i in range(200)]
    joined_df = range_join(
        spark.createDataFrame(
            windows, "studyid bigint, visit int, start_date date, end_date date"
        ),
        spark.createDataFrame(notes, "studyid bigint, note int, note_date date"),
        spread_by=spread_by,
    )
    expected = [
        (visit, note)
        for patient, visit, start, end in windows
        for note_patient, note, note_date in notes
        if None not in (patient, start, end, note_date)
        and patient == note_patient
        and start <= note_date <= end
    ]
    assert to_multiset(joined_df.select("visit", "note")) == to_multiset(expected)
