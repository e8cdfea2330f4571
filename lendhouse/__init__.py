"""lendhouse: a lending data warehouse built from Spark DataFrame operators.

Daily feeds of loan types, credit scores, job categories, borrowers, loan
products, applications and loans are validated against ordered quality rules,
merged into insert-only and type 2 history tables, and summarised in monthly
marts. Every operator is a function from DataFrames to DataFrames, so Catalyst
plans the work and Spark distributes it.
"""

__all__ = ["schemas"]
