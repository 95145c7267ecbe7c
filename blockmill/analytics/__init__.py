"""Analytics queries over the warehouse tables.

Unless documented otherwise, input rows are deduplicated and addresses are lowercased.
"""
