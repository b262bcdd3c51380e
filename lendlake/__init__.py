"""Daily analytics of a multi-chain lending protocol on Spark.

The jobs turn decoded contract events, raw logs, token transfers and price
feeds into four day-partitioned tables: daily market parameters, daily market
statistics, a priced transaction ledger and daily account positions.
"""
