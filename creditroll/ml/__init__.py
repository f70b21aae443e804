"""`pyspark.ml` pipeline stages for the library's encoders and models.

They can be combined with Spark's built-in stages, tuned with `CrossValidator`, and saved and loaded
as part of a `PipelineModel`. Params follow `pyspark.ml` naming conventions and are keyword-only.
"""
