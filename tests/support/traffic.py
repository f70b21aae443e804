"""Helpers for collecting shuffle and sort metrics from Spark jobs."""

from pyspark.sql import functions as F


def measure_shuffle_bytes(spark, job):
    """Call `job` and return the total shuffle bytes written by its actions."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        context.listenerBus().waitUntilEmpty()
        executors = context.statusStore().executorList(False)
        return sum(
            executors.apply(n).totalShuffleWrite() for n in range(executors.size())
        )

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


def measure_sort_rows(df):
    """Execute `df` and return the input row count of each Sort node in its physical plan."""
    df.collect()
    counts = []
    stack = [(df._jdf.queryExecution().executedPlan().executedPlan(), False)]
    while stack:
        node, is_sort_input = stack.pop()
        metric = (
            "shuffleRecordsWritten"
            if node.nodeName() == "Exchange"
            else "numOutputRows"
        )
        if is_sort_input and node.metrics().contains(metric):
            counts.append(node.metrics().apply(metric).value())
            is_sort_input = False
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        children += [node.plan()] if node.nodeName().endswith("QueryStage") else []
        stack += [
            (child, is_sort_input or node.nodeName() == "Sort") for child in children
        ]
    return counts


def incompressible_text(seed):
    """Return a column of 1,024-byte strings hashed from `seed` to defeat shuffle compression."""
    return F.concat(
        *[F.sha2(F.concat(seed.cast("string"), F.lit(f"-{n}")), 512) for n in range(8)]
    )
