"""DataFrame -> DataFrame building blocks: cleaning, windows, ranking, baskets, statistics, terms."""
