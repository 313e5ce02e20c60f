"""Capture Spark query plans and task metrics for a block of test code using a temporary event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Nodes of each executed plan, as printed by ``explain``, and per-task row counts."""

    plans: list[list[str]] = field(default_factory=list)
    scanned: list[int] = field(default_factory=list)
    shuffled: list[int] = field(default_factory=list)
    received: list[int] = field(default_factory=list)
    written: list[int] = field(default_factory=list)

    def steps(self, prefix: str) -> list[str]:
        return [node for plan in self.plans for node in plan if node.startswith(prefix)]


@contextmanager
def recorded(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Record execution metrics for the block. The yielded object is populated when the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = ExecutionMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty(60_000)
            sc.removeSparkListener(listener)
            listener.stop()
        for line in (Path(log_dir) / "events").read_text().splitlines():
            _record_event(metrics, json.loads(line))


def _record_event(metrics: ExecutionMetrics, event: dict) -> None:
    if event["Event"].endswith("SQLExecutionStart"):
        metrics.plans.append(list(_iter_plan_nodes(event["sparkPlanInfo"])))
    elif task_metrics := event.get("Task Metrics"):
        metrics.scanned.append(task_metrics["Input Metrics"]["Records Read"])
        metrics.shuffled.append(
            task_metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        )
        metrics.received.append(
            task_metrics["Shuffle Read Metrics"]["Total Records Read"]
        )
        metrics.written.append(task_metrics["Output Metrics"]["Records Written"])


def _iter_plan_nodes(node: dict) -> Iterator[str]:
    yield node["simpleString"]
    for child in node["children"]:
        yield from _iter_plan_nodes(child)
