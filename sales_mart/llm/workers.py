"""Objects that a Python worker builds once and keeps from task to task."""

from collections.abc import Callable

from pyspark.sql import SparkSession

# A worker remembers results for this many words, none longer than this.
REMEMBERED, LONGEST = 1_000_000, 64


def worth_remembering(word: str | bytes, known: dict) -> bool:
    """Whether a worker keeps what it worked out for a word: frequent words are short and come early."""
    return len(word) <= LONGEST and len(known) < REMEMBERED


def per_worker(spark: SparkSession, source, build: Callable) -> Callable:
    """A function that returns ``build(source)``, built once in each Python worker.

    ``source`` is broadcast, so it must be small; what the object remembers is
    there for the worker's next task.
    """
    shared = spark.sparkContext.broadcast({"source": source})

    def get():
        memo = shared.value
        if "built" not in memo:
            memo["built"] = build(memo["source"])
        return memo["built"]

    return get
