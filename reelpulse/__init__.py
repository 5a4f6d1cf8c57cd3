"""reelpulse: daily audience-engagement analytics on Spark.

Landed video-statistics responses and search-interest series become typed,
append-only bronze tables; engagement bronze is refined into a deduplicated
silver layer and a gold fact of daily totals with view and comment growth.
Every step is a DataFrame -> DataFrame function that composes with
``DataFrame.transform`` and runs as an ordinary Spark job.
"""

__all__ = ["schemas"]
