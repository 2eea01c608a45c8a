"""Answers to a whole log of lookup requests: the status and the size of each result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagestream.functions.columns import as_int32, iso_instant
from pagestream.operators.ranges import distinct_users_in_ranges

OK, BAD_RANGE, NOT_FOUND, BAD_PARAMETER = 200, 400, 404, 422
#: The parameters that each kind of request must have.
PARAMETERS = {"user_pages": ["user_id"], "page_info": ["page_id"], "domain_total": ["domain"], "users_in_range": ["from_dt", "to_dt"]}


def _counted(requests: DataFrame, endpoint: str, rows: DataFrame, key: str) -> DataFrame:
    """``req_id, found``: rows that each request's key has in a keyed table; counted before they meet the requests."""
    asked = requests.where(F.col("endpoint") == endpoint).select("req_id", (F.col(key) if key == "domain" else as_int32(key)).alias(key))
    return asked.join(rows.groupBy(key).agg(F.count("*").alias("found")), key).select("req_id", "found")


def _status(found: Column) -> Column:
    """The first rule that applies to a request."""
    of = F.col("endpoint")
    missing = F.lit(False)
    for endpoint, names in PARAMETERS.items():
        for name in names:
            missing = missing | ((of == endpoint) & F.col(name).isNull())
    unreadable = (of == "users_in_range") & (F.col("lo").isNull() | F.col("hi").isNull())
    return (F.when(~of.isin(*PARAMETERS), NOT_FOUND).when(missing | unreadable, BAD_PARAMETER)
            .when((of == "users_in_range") & (F.col("lo") > F.col("hi")), BAD_RANGE)
            .when((found == 0) & (of != "domain_total"), NOT_FOUND).otherwise(OK))


def answer_requests(requests: DataFrame, keyed: dict[str, DataFrame]) -> DataFrame:
    """``req_id, endpoint, status, result_count`` for every request, from the keyed tables by name.

    200: answered, and ``result_count`` is the size of the result; 404: unknown kind of
    request, or nothing found (a domain without pages is an answer of 0); 422: a
    parameter is missing or no time; 400: a range that ends before it starts. Times are
    read to the whole second. Ids beyond 32 bits find nothing.
    """
    requests = requests.withColumn("lo", iso_instant("from_dt")).withColumn("hi", iso_instant("to_dt"))
    pages = keyed["pages_by_id"].select("page_id").distinct()
    ranges = requests.where((F.col("endpoint") == "users_in_range") & (F.col("lo") < F.col("hi")))
    found = (_counted(requests, "user_pages", keyed["user_pages"], "user_id")
             .union(_counted(requests, "page_info", pages, "page_id"))
             .union(_counted(requests, "domain_total", keyed["domain_pages"], "domain"))
             .union(distinct_users_in_ranges(ranges, keyed["pages_by_date"])))
    answered = requests.join(found, "req_id", "left").withColumn("found", F.coalesce("found", F.lit(0)))
    answered = answered.withColumn("status", _status(F.col("found")))
    return answered.select("req_id", "endpoint", "status", F.when(F.col("status") == OK, F.col("found")).otherwise(0).cast("long").alias("result_count"))
