"""Model training, tuning and inference.

Training takes a DataFrame with a ``features`` vector (see ``foldwise.operators.encoding``).
Classifiers also require a ``label`` column, and cross-validation a zero-based ``fold`` column. All
row-level processing runs on the executors; the driver collects only aggregates whose size depends
on the model.
"""
