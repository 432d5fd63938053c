"""Tests for cell-level reservation requests on a calendar too large for a dense grid."""

from playledger.operators.calendars import Bounds
from playledger.reservations import reserve
from playledger.sources.store import Store

LARGE_OFFSET = 10**12


def test_reserve_handles_sparse_cells_and_quarantines_invalid_rows(
    spark, tmp_path, stopped_before_publishing
):
    booking_rows = [
        (5, 0),
        (6, 0),
        (6, 0),
        (7, 0),
        (9, 0),
        (LARGE_OFFSET - 4, 1),
        (LARGE_OFFSET, 1),
        (None, 0),
    ]
    request_rows = [
        (1, 0, 0),
        (1, LARGE_OFFSET - 9, 1),
        (2, 6, 0),
        (2, 6, 0),
        (2, 8, 0),
        (3, -1, 5),
        (4, 3, None),
    ]
    occupied = spark.createDataFrame(booking_rows, "pos bigint, lane int")
    requests = spark.createDataFrame(request_rows, "order_id int, pos bigint, lane int")
    inputs = (
        occupied,
        requests,
        "order_id",
        Bounds(range(LARGE_OFFSET), range(10**9)),
        str(tmp_path),
    )
    with stopped_before_publishing():
        reserve(*inputs)
    reserve(*inputs)

    [version] = Store(spark, str(tmp_path)).versions()
    assert sorted(version.read("runs").collect()) == [
        (0, 5, 7),
        (0, 9, 9),
        (1, LARGE_OFFSET - 4, LARGE_OFFSET - 4),
    ]
    assert sorted(version.read("answers").collect()) == [
        (1, 2, 0, 0, 4),
        (2, 2, 1, 1, LARGE_OFFSET - 13),
        (3, 1, 0, None, None),
    ]
    assert version.read("unplaced_bookings").collect() == [(None, 0)]
    assert version.read("unplaced_requests").collect() == [(4, 3, None)]
