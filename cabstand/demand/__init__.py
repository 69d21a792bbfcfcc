"""Demand per zone and hour: patterns, surges, forecasts and prices."""
