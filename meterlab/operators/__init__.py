"""DataFrame -> DataFrame transforms, one module per stage of the forecasting chain.

Every grouping, window and join keys on ``meter_id`` (or a caller-given key list), so one call
handles a whole fleet and Spark spreads the meters over tasks.
"""
