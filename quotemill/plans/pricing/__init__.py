"""Price analytics by product, region and time period."""
