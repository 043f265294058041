"""Models trained on the event logs and recommendation lists.

Data that scales with the number of advertisers or products stays in DataFrames. Only a few
coefficients, daily totals and bounded-size summaries are collected to the driver.
"""
