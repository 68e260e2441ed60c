"""The segmentation model: standardise seven features, project them onto six components and fit four clusters.

Every pass over the rows is a Spark aggregation. The driver only holds summaries whose size is fixed by
the model's dimensions: a 7x7 matrix, a few centroids and a bounded grid of cells.
"""
