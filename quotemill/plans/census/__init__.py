"""Standard market, product and price analyses, computed directly from raw quote files."""
