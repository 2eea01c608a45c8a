"""Page-creation analytics on Spark: feed parsing, keyed tables, lookups, reports and streams.

``pagestream.jobs`` holds the runnable jobs; ``pagestream.operators`` the
DataFrame operators they are built from.
"""
