"""k-means and related clustering algorithms.

Points stay in their partitions and are never shuffled during fitting. The centroids are small, so they are sent
to every task, and each task returns one partial sum per cluster.
"""
