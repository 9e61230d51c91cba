"""DataFrame operators of the mart: typing, time-series windows, alerts, merges, checks."""
