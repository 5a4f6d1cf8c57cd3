"""Jobs: each reads the stored tables of a tables folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` and composes the operators over the
whole tables; jobs that maintain stored state (bronze appends, stored
silver, merged search tables, streams) live in ``plans.maintenance`` and
``reelpulse.streaming``.
"""
