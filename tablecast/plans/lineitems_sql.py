"""DuckDB reference queries for :mod:`tablecast.plans.lineitems`."""

LINEITEM_TOTAL_PRICE = """
SELECT *, l_extendedprice * (1 - l_discount) * (1 + l_tax) AS l_total_price FROM lineitem
"""
