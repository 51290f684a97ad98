"""Helpers that collect scan and shuffle read metrics from the Spark event log."""

import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path


def _find_scans(plan):
    if location := plan.get("metadata", {}).get("Location"):
        yield from (
            (m["accumulatorId"], location)
            for m in plan["metrics"]
            if m["name"] == "number of output rows"
        )
    for child in plan["children"]:
        yield from _find_scans(child)


@contextmanager
def _capture_events(spark):
    """Yield a list that is populated on exit with the Spark events logged during the block."""
    sc, events = spark.sparkContext, []
    [log_path] = Path(sc.getConf().get("spark.eventLog.dir")).glob(
        f"{sc.applicationId}*"
    )

    def get_flushed_log_size():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return log_path.stat().st_size

    start = get_flushed_log_size()
    yield events
    end = get_flushed_log_size()
    with log_path.open("rb") as file:
        file.seek(start)
        lines = file.read(end - start).split(b"\n")[:-1]
    events += [json.loads(line) for line in lines if line.startswith(b'{"Event"')]


@contextmanager
def rows_shuffled(spark):
    """Yield a list that is populated on exit with the number of shuffle records read by each task in the block."""
    rows_per_task = []
    with _capture_events(spark) as events:
        yield rows_per_task
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    rows_per_task += [
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in task_metrics
    ]


@contextmanager
def rows_read(spark):
    """Yield a function that counts the rows the block scanned from paths containing a substring. Call it after exit."""
    rows_by_location = Counter()
    with _capture_events(spark) as events:
        yield lambda substring: sum(
            n_rows
            for location, n_rows in rows_by_location.items()
            if substring in location
        )
    locations = dict(
        scan
        for event in events
        if "sparkPlanInfo" in event
        for scan in _find_scans(event["sparkPlanInfo"])
    )
    for event in (
        event for event in events if event["Event"] == "SparkListenerTaskEnd"
    ):
        for metric in event["Task Info"]["Accumulables"]:
            if metric["ID"] in locations:
                rows_by_location[locations[metric["ID"]]] += int(metric["Update"])
