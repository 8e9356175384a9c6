import datetime as dt

from signalframe.operators.features import indicator_table
from signalframe.plans import from_tables

DATE = dt.date(2020, 1, 31)


def test_every_valid_request_has_a_row(spark, odd_dir):
    rows = from_tables.fill_request_features(spark, odd_dir)
    assert rows.count() == from_tables.validate_requests(spark, odd_dir).where("valid").count()
    assert rows.where("n_received + n_filled + n_missing <> 23").isEmpty()
