"""The delivery stream jobs over one table folder.

Both jobs read ``arriving_lines`` of the folder, one file or many, as a file stream into a new
folder under the session's checkpoint folder and return what was derived
from the landed rows.  Without a configured checkpoint folder they return
the same tables from one batch plan over the deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.deliveries import first_deliveries
from ..sources import tables as S
from ..streaming import deliveries as D
from .arrivals import work_folder

ARRIVING_TABLE = "arriving_lines.parquet"


def _stream(spark: SparkSession, folder: str, name: str) -> D.DeliveryStream | None:
    root = work_folder(spark, name)
    if root is None:
        return None
    stream = D.DeliveryStream(spark, root)
    stream.run(f"{folder}/{ARRIVING_TABLE}")
    return stream


def customer_activity_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer last purchase, invoices and spend from the deliveries read as a stream."""
    stream = _stream(spark, folder, "customer-activity-stream")
    if stream is None:
        return D.customer_activity(D.counted_rows(first_deliveries(S.arriving(spark, folder))))
    return stream.customers()


def daily_revenue_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue, invoices and lines of on-time delivered rows; late rows are kept aside."""
    stream = _stream(spark, folder, "daily-revenue-stream")
    if stream is None:
        return D.daily_revenue(D.counted_rows(first_deliveries(S.arriving(spark, folder))))
    return stream.days()
