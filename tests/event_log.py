"""Spark event log reader for inspecting executed plans and task metrics."""

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
UNPARTITIONED_WINDOW = re.compile(
    r"windowspecdefinition\((specifiedwindowframe|[^,]+ (ASC|DESC) )"
)


class EventLog:
    """A view of the Spark events logged since construction or the last call to `forget`."""

    def __init__(self, spark):
        self._bus = spark._jsc.sc().listenerBus()
        [self._path] = Path(
            spark.sparkContext.getConf().get("spark.eventLog.dir")
        ).glob("local-*")
        self.forget()

    @staticmethod
    def settings(log_dir) -> dict[str, str]:
        return {
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(log_dir),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
        }

    def forget(self) -> None:
        self._bus.waitUntilEmpty(120_000)
        self._start = self._path.stat().st_size

    def steps(self) -> set[str]:
        """Return the one-line descriptions of the nodes in all physical plans."""
        plans = (event["sparkPlanInfo"] for event in self._events("SQLExecutionStart"))
        return {step for plan in plans for step in _iter_plan_descriptions(plan)}

    def unscalable_steps(self) -> list[str]:
        """Return the plan nodes for joins without a join key, row-at-a-time Python UDFs and unpartitioned windows."""
        return [
            step
            for step in self.steps()
            if step.startswith(UNSCALABLE_OPERATORS)
            or UNPARTITIONED_WINDOW.search(step)
        ]

    def scanned_rows(self) -> int:
        return sum(
            task["Task Metrics"]["Input Metrics"]["Records Read"]
            for task in self._tasks()
        )

    def shuffled_rows(self) -> list[list[int]]:
        """Return the number of shuffle records read by each task, grouped by stage."""
        counts_by_stage = defaultdict(list)
        for task in self._tasks():
            counts_by_stage[task["Stage ID"]].append(
                task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            )
        return list(counts_by_stage.values())

    def shuffled_bytes(self) -> int:
        return sum(
            task["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in self._tasks()
        )

    def _tasks(self) -> Iterator[dict]:
        return (task for task in self._events("TaskEnd") if "Task Metrics" in task)

    def _events(self, event_type: str) -> list[dict]:
        self._bus.waitUntilEmpty(120_000)
        with self._path.open("rb") as log:
            log.seek(self._start)
            complete_lines = (
                line
                for line in log
                if line.startswith(b'{"Event"') and line.endswith(b"\n")
            )
            return [
                json.loads(line)
                for line in complete_lines
                if event_type.encode() in line[:100]
            ]


def _iter_plan_descriptions(node: dict) -> Iterator[str]:
    yield node["simpleString"]
    for child in node["children"]:
        yield from _iter_plan_descriptions(child)
