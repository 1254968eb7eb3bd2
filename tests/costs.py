"""Measure rows read, shuffled and written using a dedicated Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class Cost:
    read: int = 0
    shuffled: int = 0
    written: int = 0


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[Cost]:
    """Yield a ``Cost`` that is populated from task metrics when the context exits."""
    folder.mkdir()
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    cost = Cost()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield cost
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_text("utf-8").splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            cost.read += metrics["Input Metrics"]["Records Read"]
            cost.shuffled += metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            cost.written += metrics["Output Metrics"]["Records Written"]
