"""Weekly sales by store and department: loading, cleaning, features, decomposition and forecasts."""
