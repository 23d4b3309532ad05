"""tunescope: Spark jobs for set-top-box viewing data.

The library turns nested channel-tune events and loosely formatted delimited extracts
(accounts, device map, receiver profiles, account attributes, test-receiver exclusions and
daily player telemetry) into typed DataFrames, joins them, reports on data quality and
viewing activity, and trains a classifier that recognises test devices.

Every function works on DataFrames and leaves planning to Spark: filters and projections
reach the Parquet scan, joins and aggregations shuffle on their keys, and no row data
passes through Python except where a step says so.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
