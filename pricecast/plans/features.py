"""Queries over the market panel: features, calendars, summaries, folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.operators import backtest as bt
from pricecast.operators import calendars as cal
from pricecast.operators import factors as fac
from pricecast.operators import features as feat
from pricecast.operators import seasonality as season
from pricecast.operators import summaries as summ
from pricecast.plans.common import DAILY_SQL, DEFAULT_AS_OF, HISTORY_SQL, daily_prices, history, shared_daily_prices
from pricecast.plans.factors import factor_table_for, weather
from pricecast.session import stored_copy
from pricecast.sources.tables import read_table


def _markets(spark, data_dir):
    return read_table(spark, data_dir, "markets")


def price_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.price_lag_features(daily_prices(spark, data_dir))


def price_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.price_rolling_stats(daily_prices(spark, data_dir))


def peer_market_price(spark: SparkSession, data_dir: str, by_peer_group: bool = False) -> DataFrame:
    return feat.peer_market_price(shared_daily_prices(spark, data_dir), _markets(spark, data_dir), by_peer_group)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.calendar_features(shared_daily_prices(spark, data_dir), _markets(spark, data_dir))


def market_factors(spark: SparkSession, data_dir: str, daily: DataFrame | None = None) -> DataFrame:
    daily = daily if daily is not None else shared_daily_prices(spark, data_dir)
    return fac.market_factor_features(daily, factor_table_for(spark, data_dir, daily), _markets(spark, data_dir),
                                      weather(spark, data_dir))


def market_factor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_factors(spark, data_dir)


def market_staleness(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return summ.market_staleness(_markets(spark, data_dir), history(spark, data_dir), as_of)


def schedule_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.schedule_adherence(_markets(spark, data_dir), history(spark, data_dir))


def recent_history(spark: SparkSession, data_dir: str, n: int = 60) -> DataFrame:
    return summ.recent_history(daily_prices(spark, data_dir), n)


def next_tender_date(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return cal.next_tender_date(_markets(spark, data_dir), as_of)


def tender_horizon(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    return cal.tender_horizon(_markets(spark, data_dir), read_table(spark, data_dir, "holidays"), as_of, n)


def upcoming_festivals(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return cal.upcoming_festivals(tender_horizon(spark, data_dir, as_of))


def recipient_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.recipient_list(read_table(spark, data_dir, "subscribers"))


def festival_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    days = cal.festival_days(read_table(spark, data_dir, "holidays"))
    return season.festival_price_effect(daily_prices(spark, data_dir), days)


def factor_rows_with_peer(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = shared_daily_prices(spark, data_dir)
    rows = market_factors(spark, data_dir, daily)
    peer = feat.peer_market_price(daily, _markets(spark, data_dir)).select("market", "date", "peer_price")
    return daily.join(rows, ["market", "date"]).join(peer, ["market", "date"], "left")


def latest_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.latest_known_values(factor_rows_with_peer(spark, data_dir))


def trailing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = shared_daily_prices(spark, data_dir)
    return summ.trailing_summary(daily.join(market_factors(spark, data_dir, daily), ["market", "date"]))


def market_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which markets move first: the correlation of every market's price changes with earlier ones elsewhere."""
    return feat.market_lead_lag(stored_copy(training_targets(spark, data_dir), "training-targets"))


def targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.training_targets(feat.history_features(daily_prices(spark, data_dir)))


def training_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return targets(spark, data_dir).select("market", "date", "position", "modal", "modal_lag_1", "target")


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.median_impute(targets(spark, data_dir))


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.walk_forward_folds(targets(spark, data_dir))


def no_change_baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.fold_errors(bt.no_change_predictions(targets(spark, data_dir)))


# ---- DuckDB cross-checks -------------------------------------------------

_W = "WINDOW w AS (PARTITION BY market ORDER BY date)"

PRICE_LAG_FEATURES_SQL = f"""
SELECT market, date,
       lag(modal, 1) OVER w AS modal_lag_1, lag(modal, 2) OVER w AS modal_lag_2,
       lag(modal, 3) OVER w AS modal_lag_3, lag(modal, 4) OVER w AS modal_lag_4,
       lag(modal, 5) OVER w AS modal_lag_5, lag(arrivals, 1) OVER w AS arrivals_lag_1,
       lag(modal, 1) OVER w - lag(modal, 2) OVER w AS price_momentum,
       CAST(date - lag(date, 1) OVER w AS INTEGER) AS gap_days
FROM ({DAILY_SQL}) d {_W}
"""

PRICE_ROLLING_STATS_SQL = f"""
SELECT market, date,
       avg(modal) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS modal_roll_mean_4,
       stddev_samp(modal) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS modal_roll_std_4,
       avg(modal) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS modal_roll_mean_12,
       quantile_cont(modal, 0.5) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS modal_roll_median_8,
       avg(arrivals) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS arrivals_roll_mean_4,
       CASE WHEN avg(modal) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) <> 0
            THEN lag(modal, 1) OVER w / avg(modal) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) END
            AS price_vs_trend_ratio
FROM ({DAILY_SQL}) d {_W}
"""

PEER_MARKET_PRICE_SQL = f"""
WITH d AS ({DAILY_SQL})
SELECT a.market, a.date,
       arg_max(b.market, (b.date, b.market)) AS peer_market,
       max(b.date) AS peer_date,
       arg_max(b.modal, (b.date, b.market)) AS peer_price
FROM d a LEFT JOIN d b ON b.market <> a.market AND b.date < a.date
GROUP BY a.market, a.date
"""

CALENDAR_FEATURES_SQL = f"""
WITH d AS ({DAILY_SQL})
SELECT d.market, d.date, CAST(isodow(d.date) - 1 AS INTEGER) AS day_of_week,
       CAST(month(d.date) AS INTEGER) AS month, CAST(year(d.date) AS INTEGER) AS year,
       CAST(d.date - (SELECT min(date) FROM d) AS INTEGER) AS days_since_start,
       CASE WHEN coalesce(list_contains(m.weekdays, CAST(isodow(d.date) - 1 AS INTEGER)), false) THEN 1 ELSE 0 END
         AS is_tender_day
FROM d LEFT JOIN markets m ON d.market = m.market
"""

MARKET_STALENESS_SQL = f"""
WITH h AS ({HISTORY_SQL})
SELECT m.market, max(h.date) AS last_quote_date, CAST(DATE '{DEFAULT_AS_OF}' - max(h.date) AS INTEGER) AS days_stale
FROM markets m LEFT JOIN h ON h.market = m.market GROUP BY m.market
"""

SCHEDULE_ADHERENCE_SQL = f"""
WITH h AS (SELECT DISTINCT market, date FROM ({HISTORY_SQL}) x)
SELECT m.market, count(*) AS days,
       count(*) FILTER (WHERE list_contains(m.weekdays, CAST(isodow(h.date) - 1 AS INTEGER))) AS on_schedule,
       count(*) FILTER (WHERE list_contains(m.weekdays, CAST(isodow(h.date) - 1 AS INTEGER))) / count(*) AS share
FROM h JOIN markets m ON h.market = m.market WHERE len(m.weekdays) > 0 GROUP BY m.market
"""

RECENT_HISTORY_SQL = f"""
SELECT market, CAST(row_number() OVER (PARTITION BY market ORDER BY date) AS INTEGER) AS position, date, modal
FROM (SELECT * FROM ({DAILY_SQL}) d QUALIFY row_number() OVER (PARTITION BY market ORDER BY date DESC) <= 60) x
"""

_SCHED_DAYS_SQL = f"""
SELECT m.market, CAST(unnest(generate_series(DATE '{DEFAULT_AS_OF}' + 1, DATE '{DEFAULT_AS_OF}' + 70, INTERVAL 1 DAY)) AS DATE) AS d,
       m.weekdays
FROM markets m WHERE len(m.weekdays) > 0
"""

NEXT_TENDER_DATE_SQL = f"""
SELECT market, min(d) AS next_tender FROM ({_SCHED_DAYS_SQL}) s
WHERE list_contains(weekdays, CAST(isodow(d) - 1 AS INTEGER)) GROUP BY market
"""

_FEST_SQL = """
SELECT date, arg_min(name, (priority IS NULL, priority, holiday_date, name)) AS festival
FROM (SELECT DISTINCT holiday_date, name, priority,
             CAST(unnest(generate_series(holiday_date - INTERVAL 10 DAY, holiday_date, INTERVAL 1 DAY)) AS DATE) AS date
      FROM holidays)
GROUP BY date
"""

TENDER_HORIZON_SQL = f"""
WITH t AS (
  SELECT market, CAST(row_number() OVER (PARTITION BY market ORDER BY d) AS INTEGER) AS step, d AS tender_date
  FROM ({_SCHED_DAYS_SQL}) s WHERE list_contains(weekdays, CAST(isodow(d) - 1 AS INTEGER))
  QUALIFY row_number() OVER (PARTITION BY market ORDER BY d) <= 10
)
SELECT t.market, t.step, t.tender_date, CASE WHEN f.date IS NULL THEN 0 ELSE 1 END AS is_festival_window,
       coalesce(f.festival, '') AS festival
FROM t LEFT JOIN ({_FEST_SQL}) f ON f.date = t.tender_date
"""

UPCOMING_FESTIVALS_SQL = f"""
SELECT market, CAST(row_number() OVER (PARTITION BY market ORDER BY min(tender_date), festival) AS INTEGER) AS rank,
       festival, min(tender_date) AS first_tender
FROM ({TENDER_HORIZON_SQL}) h WHERE is_festival_window = 1
GROUP BY market, festival
QUALIFY rank <= 3
"""

RECIPIENT_LIST_SQL = """
WITH s AS (
  SELECT subscriber_id,
         list_filter(
           list_concat([CASE WHEN length(regexp_replace(primary_recipient, '^\\s+|\\s+$', '', 'g')) > 0
                             THEN primary_recipient END],
                       coalesce(regexp_split_to_array(extra_recipients, '[,\\s]+'), [])),
           lambda x: x IS NOT NULL AND length(x) > 0) AS r
  FROM subscribers
)
SELECT subscriber_id, CAST(i AS INTEGER) AS position, r[i] AS recipient
FROM s, range(1, len(r) + 1) g(i)
"""

FESTIVAL_PRICE_EFFECT_SQL = f"""
WITH d AS ({DAILY_SQL}),
r AS (SELECT market, date, CASE WHEN avg(modal) OVER (PARTITION BY market, year(date)) <> 0
             THEN modal / avg(modal) OVER (PARTITION BY market, year(date)) END AS ratio FROM d),
f AS (SELECT r.*, CASE WHEN x.date IS NULL THEN 0 ELSE 1 END AS flag FROM r LEFT JOIN ({_FEST_SQL}) x ON x.date = r.date)
SELECT market, count(*) FILTER (WHERE flag = 1) AS festival_days, count(*) FILTER (WHERE flag = 0) AS other_days,
       avg(ratio) FILTER (WHERE flag = 1) AS festival_ratio, avg(ratio) FILTER (WHERE flag = 0) AS other_ratio,
       avg(ratio) FILTER (WHERE flag = 1) - avg(ratio) FILTER (WHERE flag = 0) AS lift
FROM f GROUP BY market
"""

TRAINING_TARGETS_SQL = f"""
WITH l AS (SELECT market, date, modal, lag(modal) OVER (PARTITION BY market ORDER BY date) AS modal_lag_1
           FROM ({DAILY_SQL}) d)
SELECT market, date, CAST(row_number() OVER (PARTITION BY market ORDER BY date) - 1 AS INTEGER) AS position,
       modal, modal_lag_1, ln(modal / modal_lag_1) AS target
FROM l WHERE modal > 0 AND modal_lag_1 > 0
"""

WALK_FORWARD_FOLDS_SQL = f"""
WITH t AS (SELECT *, count(*) OVER (PARTITION BY market) AS n FROM ({TRAINING_TARGETS_SQL}) x),
e AS (SELECT market, n, i AS fold,
             n // 2 + (i * (n - n // 2)) // 5 AS lo, n // 2 + ((i + 1) * (n - n // 2)) // 5 AS hi
      FROM (SELECT DISTINCT market, n FROM t), range(0, 5) g(i))
SELECT e.market, CAST(e.fold AS INTEGER) AS fold, CAST(e.lo AS INTEGER) AS train_rows,
       CAST(count(*) AS INTEGER) AS test_rows, min(t.date) AS test_start, max(t.date) AS test_end
FROM e JOIN t ON t.market = e.market AND t.position >= e.lo AND t.position < e.hi
WHERE e.lo > 10 GROUP BY e.market, e.fold, e.lo
"""

NO_CHANGE_BASELINE_ERROR_SQL = f"""
WITH t AS (SELECT *, count(*) OVER (PARTITION BY market) AS n FROM ({TRAINING_TARGETS_SQL}) x),
e AS (SELECT market, i AS fold, n // 2 + (i * (n - n // 2)) // 5 AS lo, n // 2 + ((i + 1) * (n - n // 2)) // 5 AS hi
      FROM (SELECT DISTINCT market, n FROM t), range(0, 5) g(i)),
p AS (SELECT e.market, CAST(e.fold AS INTEGER) AS fold, count(*) AS test_rows,
             avg(abs(modal - modal_lag_1)) AS mae, avg(abs(modal - modal_lag_1) / modal * 100) AS mape
      FROM e JOIN t ON t.market = e.market AND t.position >= e.lo AND t.position < e.hi
      WHERE e.lo > 10 GROUP BY e.market, e.fold)
SELECT * FROM p
UNION ALL SELECT market, -1, sum(test_rows), avg(mae), avg(mape) FROM p GROUP BY market
"""

MEDIAN_IMPUTE_SQL = f"""
WITH d AS ({DAILY_SQL}),
f AS (
  SELECT market, date, modal,
         lag(modal, 1) OVER w AS modal_lag_1, lag(modal, 2) OVER w AS modal_lag_2, lag(modal, 3) OVER w AS modal_lag_3,
         lag(modal, 4) OVER w AS modal_lag_4, lag(modal, 5) OVER w AS modal_lag_5,
         lag(arrivals, 1) OVER w AS arrivals_lag_1, lag(modal, 1) OVER w - lag(modal, 2) OVER w AS price_momentum,
         CAST(date - lag(date) OVER w AS DOUBLE) AS gap_days,
         avg(modal) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS modal_roll_mean_4,
         stddev_samp(modal) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS modal_roll_std_4,
         avg(modal) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS modal_roll_mean_12,
         quantile_cont(modal, 0.5) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS modal_roll_median_8,
         avg(arrivals) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS arrivals_roll_mean_4,
         CASE WHEN avg(modal) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) <> 0
              THEN lag(modal, 1) OVER w / avg(modal) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) END
              AS price_vs_trend_ratio
  FROM d {_W}
),
t AS (SELECT * FROM f WHERE modal > 0 AND modal_lag_1 > 0),
l AS (UNPIVOT t ON modal_lag_1, modal_lag_2, modal_lag_3, modal_lag_4, modal_lag_5, arrivals_lag_1,
      price_momentum, gap_days, modal_roll_mean_4, modal_roll_std_4, modal_roll_mean_12, modal_roll_median_8,
      arrivals_roll_mean_4, price_vs_trend_ratio INTO NAME feature VALUE value)
SELECT k.market, k.feature, coalesce(quantile_cont(l.value, 0.5), 0.0) AS median, count(l.value) AS non_null
FROM (SELECT DISTINCT t.market, x.feature FROM t, (SELECT DISTINCT feature FROM l) x) k
LEFT JOIN l ON l.market = k.market AND l.feature = k.feature
GROUP BY k.market, k.feature
"""

MARKET_LEAD_LAG_SQL = f"""
WITH t AS MATERIALIZED (SELECT market, date, target FROM ({TRAINING_TARGETS_SQL}) x),
p AS (SELECT l.market AS leader, f.market AS follower, f.target AS y, l.target AS x
      FROM t f JOIN (SELECT *, lead(date) OVER (PARTITION BY market ORDER BY date) AS until FROM t) l
      ON l.market != f.market AND l.date < f.date AND (l.until IS NULL OR f.date <= l.until))
SELECT leader, follower, count(*) AS matches,
       CASE WHEN max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9 THEN corr(x, y) END AS correlation
FROM p GROUP BY leader, follower
"""
