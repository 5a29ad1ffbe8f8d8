"""Ready-made queries: functions of a session and the folder that holds the input tables.

Queries that write something use a new scratch folder and return what they wrote. Each `*_sql`
module states the results of its neighbour in DuckDB SQL, which the tests compare against.
"""
