"""Inject task failures to simulate executor loss."""

from pyspark import TaskContext


def inject_task_failure(df, marker_path):
    """Pass rows through unchanged, but fail each task's first attempt after its last batch."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            marker_path.touch()
            raise RuntimeError("This attempt fails on purpose")

    return df.mapInArrow(fail_first_attempt, df.schema)
