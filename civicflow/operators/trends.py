"""Reports over time on the stored requests: complaint trends and the backlog of open requests.

Both reduce the table with one map-side combined aggregate to a few rows for each month; collation rules and running sums
only see that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.operators.anomalies import DEFAULT_AS_OF, OPEN_DAYS

# Texts that differ only in case or accents are equal, as in the relational store.
COLLATION = "UNICODE_CI_AI"


def _shown_spellings(counts: DataFrame, column: str) -> DataFrame:
    """(column, shown): each spelling of a text column, and the smallest by code points of all that are equal to it."""
    groups = counts.select(column).where(F.col(column).isNotNull()).distinct().groupBy(F.collate(column, COLLATION).alias("same")).agg(
        F.min(column).alias("shown"), F.collect_list(column).alias("spellings"))
    return groups.select(F.explode("spellings").alias(column), "shown")


def complaint_trends(stored: DataFrame) -> DataFrame:
    """Requests, and those still open, for each month of creation, borough and complaint type, comparing text by ``COLLATION``."""
    counts = stored.groupBy(F.trunc("created_date", "month").alias("month"), "borough", "complaint_type").agg(
        F.count("*").alias("requests"), F.count_if(F.col("closed_date").isNull()).alias("open_requests"))
    for column in ("borough", "complaint_type"):
        counts = counts.join(_shown_spellings(counts, column), column, "left").drop(column).withColumnRenamed("shown", column)
    return counts.groupBy("month", "borough", "complaint_type").agg(
        F.sum("requests").alias("requests"), F.sum("open_requests").alias("open_requests"))


def _month_after(time: Column) -> Column:
    """The first start of a month that is later than a time."""
    return F.add_months(F.trunc(time, "month"), 1)


def open_backlog(stored: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = OPEN_DAYS) -> DataFrame:
    """Each agency's requests open at every month end up to ``as_of``, and those open for over ``days`` whole days by then.

    A request adds one to the first month end it is open at and takes it away at the first one after it was closed, so running sums of
    these changes count all requests without meeting any of them at every month.
    """
    created = F.col("created_date")
    opened, closed = _month_after(created), _month_after(F.col("closed_date"))
    late = _month_after(created + F.make_dt_interval(F.lit(days + 1)) - F.expr("INTERVAL 1 MICROSECOND"))
    last = F.trunc(F.lit(as_of).cast("timestamp_ntz"), "month")

    def change(month: Column, requests: int, long: int, when: Column) -> Column:
        return F.when(when & (month <= last), F.struct(month.alias("month"), F.lit(requests).alias("requests"), F.lit(long).alias("long")))

    ever, ever_long = (closed.isNull() | (closed > since) for since in (opened, late))
    changes = F.array(change(opened, 1, 0, ever), change(late, 0, 1, ever_long), change(closed, -1, 0, ever), change(closed, 0, -1, ever_long))
    sums = (stored.select("agency", F.inline(F.filter(changes, lambda x: x.isNotNull())))
            .groupBy("agency", "month").agg(F.sum("requests").alias("requests"), F.sum("long").alias("long")))
    months = Window.partitionBy("agency").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(months), -1), last)
    totals = sums.select("agency", "month", until.alias("until"), F.sum("requests").over(months).alias("open_requests"),
                         F.sum("long").over(months).alias("long_open"))
    every = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month_end")
    return totals.where("open_requests > 0").select(every, "agency", "open_requests", "long_open").withColumn(
        "month_end", F.col("month_end").cast("timestamp_ntz"))


# Reference SQL (DuckDB): texts compared in lower case without accents.
COMPLAINT_TRENDS_SQL = """
WITH r AS (SELECT *, lower(strip_accents(borough)) AS b, lower(strip_accents(complaint_type)) AS c FROM service_requests),
bs AS (SELECT b, min(borough) AS borough FROM r GROUP BY b),
cs AS (SELECT c, min(complaint_type) AS complaint_type FROM r GROUP BY c)
SELECT date_trunc('month', created_date)::DATE AS month, bs.borough, cs.complaint_type, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE closed_date IS NULL)::BIGINT AS open_requests
FROM r JOIN bs ON r.b IS NOT DISTINCT FROM bs.b JOIN cs ON r.c IS NOT DISTINCT FROM cs.c
GROUP BY ALL
"""

# Reference SQL (DuckDB): every request counted at every month end.
OPEN_BACKLOG_SQL = """
WITH ends AS (
  SELECT unnest(generate_series(date_trunc('month', min(created_date))::TIMESTAMP, TIMESTAMP '2025-03-01', INTERVAL 1 MONTH)) AS month_end
  FROM service_requests)
SELECT month_end, agency, count(*)::BIGINT AS open_requests,
       count(*) FILTER (WHERE created_date <= month_end - INTERVAL 91 DAY)::BIGINT AS long_open
FROM ends JOIN service_requests ON created_date < month_end AND (closed_date IS NULL OR closed_date >= month_end)
GROUP BY ALL
"""
