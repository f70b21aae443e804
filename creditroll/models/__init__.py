"""Regression trees and k-means, trained with iterative Spark aggregations."""
