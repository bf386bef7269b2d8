"""Retail pipelines: sales and their corrections, products, stock, suppliers and table loads."""
