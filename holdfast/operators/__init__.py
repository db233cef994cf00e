"""Core analysis logic, implemented as DataFrame transformations.

`customers` has one row per customer and `activity` has one row per customer and month, both as
returned by `cleaning`. `accounts` is `customers` plus the columns added by `features.with_tenure`
or `features.with_behaviour`. After cleaning, each customer has at most one row per month, so
windows and joins keyed by customer have no hot keys.
"""
