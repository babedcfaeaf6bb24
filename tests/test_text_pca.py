import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from schedule_analytics.session import cut_lineage

STOP = ["a", "e", "o", "da", "de", "com"]


def _shuffled(spark):
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_cut_lineage_leaves_no_shuffle_files(spark):
    before = _shuffled(spark)
    rows = cut_lineage(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count())
    assert not _shuffled(spark) - before
    assert rows.count() == 7
