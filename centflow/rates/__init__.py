"""Currency catalogs, rate histories and prices derived from raw exchange rate API responses."""
