"""Metrics and reports on sales, customers, carts, orders, shipping and stock.

Parameters named `*_facts` take Gold fact tables; the others take operational tables from the
sources or Bronze. Dates are UTC, and amounts are aggregated per currency unless stated otherwise.
"""
