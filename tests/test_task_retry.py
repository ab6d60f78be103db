"""A lost task is recomputed without changing results.

Runs in a separate process so the session can allow task retries
(``local[4,3]``); the first attempt of one task is made to fail on purpose.
"""

from __future__ import annotations

import subprocess
import sys
import textwrap
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]

SCRIPT = textwrap.dedent(
    """
    import sys, tempfile
    sys.path.insert(0, {root!r})
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, Window, functions as F
    from tidemark.operators.sequence import running_within_keys

    spark = (SparkSession.builder.master("local[4,3]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "6").getOrCreate())
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="retry-ckpt-"))

    @F.udf("long")
    def fail_once(v):
        ctx = TaskContext.get()
        if ctx.partitionId() == 1 and ctx.attemptNumber() == 0:
            raise RuntimeError("task lost on purpose for the test")
        return v

    df = spark.range(0, 4000).select(
        (F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50)).alias("k"),
        F.col("id").alias("seq"), (F.col("id") * 7 % 101).alias("v0"),
    ).repartition(4).withColumn("v", fail_once("v0"))
    got = running_within_keys(df, ["k"], ["seq"], {{"mx": ("max", "v"), "sm": ("sum", "v")}}, partitions=5)
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("k", "seq", "v", F.max("v").over(w).alias("mx"), F.sum("v").over(w).alias("sm"))
    cols = ["k", "seq", "v", "mx", "sm"]
    diff = got.select(*cols).exceptAll(want.select(*cols)).count() + want.select(*cols).exceptAll(got.select(*cols)).count()
    print("DIFF", diff)
    """
)


def test_running_aggregate_survives_a_failed_task(tmp_path):
    script = tmp_path / "retry.py"
    script.write_text(SCRIPT.format(root=str(ROOT)))
    out = subprocess.run([sys.executable, str(script)], capture_output=True, text=True, timeout=600)
    assert "DIFF 0" in out.stdout, out.stdout[-2000:] + out.stderr[-2000:]
