"""Business reports. Each report is a function that takes DataFrames and returns a DataFrame.

A few reports use an unpartitioned window. They do so only after aggregating by month, day, state,
category or payment type, whose cardinality doesn't grow with sales volume.
"""
