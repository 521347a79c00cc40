"""Ad versions, forecast errors, daily series and the typed order copy against SQL, and their odd cases."""

from datetime import date, datetime

import pytest

from conftest import assert_same, duck
from spillway.functions.numbers import exact_value
from spillway.plans import marketing, marketing_sql, ticker, ticker_sql


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (marketing.ad_history_job, marketing_sql.AD_HISTORY_SQL),
    (ticker.daily_volatility_job, ticker_sql.DAILY_VOLATILITY_SQL),
    (ticker.exchange_gaps_job, ticker_sql.EXCHANGE_GAPS_SQL)])
def test_jobs_match_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_exact_values(spark):
    texts = ["5", "-5", "5.0", "5.", ".5", "+5", " 5", "5 ", "5d", "1e3", "99999999999", "1.005", "12.995", "99.995", "0." + "1" * 60, "", "5\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(exact_value("t", "int"), exact_value("t", "decimal(4,2)").cast("string"))
    whole, decimal = zip(*df.collect())
    assert [t for t, v in zip(texts, whole) if v is not None] == ["5", "-5"]
    assert dict((t, v) for t, v in zip(texts, decimal) if v is not None) == {
        "5": "5.00", "-5": "-5.00", "5.0": "5.00", "1.005": "1.01", "12.995": "13.00", "0." + "1" * 60: "0.11"}
    dates = spark.createDataFrame([("2025-02-28",), ("2025-02-30",), ("2025-2-8",), ("2025-02-28 ",)], "t string").select(exact_value("t", "date"))
    assert [r[0] for r in dates.collect()] == [date(2025, 2, 28), None, None, None]
