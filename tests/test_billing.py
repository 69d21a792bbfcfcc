from datetime import date

from cabstand.billing import queries
from cabstand.billing.settlement import reconcile_revenue
from tests.made_up import make_df, trip


def test_corrections_replace_trips_and_reversals_cancel_them(spark):
    corrected = [
        trip("2024-01-10 08:00", total_amount=20.0),
        trip("2024-01-10 08:00", total_amount=18.0),
    ]
    duplicates = [trip("2024-01-10 09:00", total_amount=100.0)] * 3
    reversal_pair = [trip(total_amount=7.0), trip(fare_amount=-10.0, total_amount=-7.0)]
    other_vendor = [trip(vendorid=2, total_amount=1.0)]
    (summary,) = reconcile_revenue(
        make_df(spark, corrected + duplicates + reversal_pair + other_vendor)
    ).collect()
    assert summary.asDict() == {
        "pickup_date": date(2024, 1, 10),
        "reported_trips": 7,
        "duplicate_trips": 3,
        "reversed_trips": 1,
        "net_trips": 3,
        "reported_revenue": 346,
        "duplicate_revenue": 220,
        "reversed_revenue": 7,
        "net_revenue": 119,
    }


def test_detects_vendor_overcharge_date(spark, sample_dir):
    alerts = queries.vendor_overcharges(spark, sample_dir).filter("alert").collect()
    assert [row.pickup_date for row in alerts] == [date(2023, 12, 20)]


def test_detects_tariff_increase_date(spark, sample_dir):
    changes = (
        queries.tariff_changes(spark, sample_dir).filter("is_tariff_change").collect()
    )
    assert [(row.pickup_date, row.change_pct > 0) for row in changes] == [
        (date(2024, 2, 12), True)
    ]
