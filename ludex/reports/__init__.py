"""Analyses of the crawls and the catalog: data quality, prices, charts, companies and history."""
