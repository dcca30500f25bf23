"""DataFrame transformations. Jobs pass in areas, periods and thresholds as arguments."""
