"""The forecast beats a naive same-weekday baseline on held-out weeks."""

import datetime as dt
import os

from tests.conftest import data_dir
from tillstream.plans.forecast import daily_sales, daily_sales_forecast
from tillstream.sources.tables import read_table


def test_forecast_accuracy_on_held_out_weeks(spark):
    orders = read_table(spark, os.path.join(data_dir(), "sf0.01"), "order_headers")
    actual = {r["day"]: r["sales"] for r in daily_sales(orders).collect()}
    end = max(actual) - dt.timedelta(days=56)
    pred = {r["day"]: float(r["forecast_sales"]) for r in
            daily_sales_forecast(orders, 56, history_end=end).collect()}
    assert len(pred) == 56 and min(pred) == end + dt.timedelta(days=1)
    model_err = sum(abs(pred[d] - actual[d]) for d in pred) / len(pred)
    # Naive: the same weekday's sales averaged over the last four weeks of history.
    naive_err = 0.0
    for d in pred:
        past = [actual[end - dt.timedelta(days=k)] for k in range(1, 29)
                if (end - dt.timedelta(days=k)).weekday() == d.weekday()]
        naive_err += abs(sum(past) / len(past) - actual[d])
    naive_err /= len(pred)
    assert model_err < naive_err, (model_err, naive_err)
