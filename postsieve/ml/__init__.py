"""`pyspark.ml` pipeline stages for the library's text segmentation, feature extraction, classifiers and rules.

They can be fitted, chained, tuned and saved alongside Spark's built-in stages. Each appends its output columns and
preserves all rows and other columns. Set parameters with keyword arguments or `setParams`.
"""
