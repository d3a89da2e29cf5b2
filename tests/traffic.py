"""Helpers for measuring a job's shuffle volume."""

from __future__ import annotations

import json
import random
import tempfile
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from tests.support import items_of, settings, write_shop
from tillhouse.schema import DELIVERED, PERSON, PURCHASED

ORDERS, ID_BYTES = 200, 20_000


def measure_shuffle_bytes(
    spark: SparkSession, tmp_dir: Path, job: Callable[[], object], broadcast: str = "-1"
) -> int:
    """Return the job's shuffle write bytes from Spark's event log, using ``broadcast`` as the broadcast threshold."""
    log_dir = Path(tempfile.mkdtemp(dir=tmp_dir))
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "job",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty(120_000)
    listener.start()
    context.addSparkListener(listener)
    try:
        with settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": broadcast,
                "spark.sql.shuffle.partitions": "2",
            },
        ):
            job()
        context.listenerBus().waitUntilEmpty(120_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "job").open() as events:
        task_metrics = [
            json.loads(event).get("Task Metrics")
            for event in events
            if "SparkListenerTaskEnd" in event[:40]
        ]
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
        if metrics
    )


def measure_shuffles_per_id(
    spark: SparkSession, tmp_dir: Path, job: Callable, column: str
) -> float:
    """Estimate how often each ID in ``column`` is shuffled, using synthetic IDs that dominate the shuffle size."""
    rng = random.Random(1)
    id_rows = [
        {
            **dict.fromkeys(["order_id", "customer_id", PERSON], str(n)),
            column: rng.randbytes(ID_BYTES // 2).hex(),
        }
        for n in range(ORDERS)
    ]
    delivery_fields = {
        "order_status": "delivered",
        PURCHASED: datetime(2024, 1, 1),
        DELIVERED: datetime(2024, 1, 9),
    }
    source_dir = write_shop(
        tmp_dir / "shop",
        products=[{"product_id": product} for product in "abcdefghijklmnop"],
        customers=[
            {"customer_id": row["customer_id"], PERSON: row[PERSON]} for row in id_rows
        ],
        shop_orders=[
            {
                "order_id": row["order_id"],
                "customer_id": row["customer_id"],
                **delivery_fields,
            }
            for row in id_rows
        ],
        order_reviews=[
            {"review_id": "r", "order_id": row["order_id"], "review_score": 4}
            for row in id_rows
        ],
        order_items=items_of(
            {row["order_id"]: rng.sample("abcdefghijklmnop", 2) for row in id_rows}
        ),
    )
    return measure_shuffle_bytes(spark, tmp_dir, lambda: job(spark, source_dir)) / (
        ORDERS * ID_BYTES
    )
