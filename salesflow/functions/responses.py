"""Request/response bodies of the lookup service.

A lookup answers a request with a JSON array holding one tuple per found
key, ``[args, key, value]``; clients read the value back as element 2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tuple_json(args: Column, key: Column, value: Column) -> Column:
    """One response tuple ``["<args>","<key>",<value>]`` with the value as a
    JSON number (standard escaping for the two strings)."""
    head = F.to_json(F.array(args, key))
    return F.concat(F.substring(head, F.lit(1), F.length(head) - 1),
                    F.lit(","), value.cast("string"), F.lit("]"))


def encode_responses(hits: DataFrame, request_col: str, order_col: str, args_col: str,
                     key_col: str, value_col: str) -> DataFrame:
    """One JSON array body per request, tuples in ``order_col`` order.

    A response lists the keys of one request, so the collected array is
    bounded by the length of that request."""
    tuples = F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("o"),
                                                  tuple_json(F.col(args_col), F.col(key_col),
                                                             F.col(value_col)).alias("t"))))
    body = F.concat(F.lit("["), F.array_join(F.transform(tuples, lambda x: x["t"]), ","), F.lit("]"))
    return hits.groupBy(request_col).agg(body.alias("body"))


def extract_element(responses: DataFrame, request_col: str, body_col: str = "body",
                    element: int = 2) -> DataFrame:
    """One row per tuple of each response body: request, 1-based tuple index
    and element ``element`` (0-based) as BIGINT."""
    parsed = F.from_json(F.col(body_col), "array<array<string>>")
    return (responses.select(request_col, F.posexplode(parsed).alias("_i", "_t"))
            .select(request_col, (F.col("_i") + 1).cast("int").alias("idx"),
                    F.get(F.col("_t"), element).cast("bigint").alias("amount")))
