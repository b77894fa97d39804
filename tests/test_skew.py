"""A third of all rows on one sender and one date: results stay whole and hot keys spread."""

import glob
import os

from pyspark.sql import functions as F

from mailsift.operators import analytics, quality
from mailsift.sinks import mail_tables as sinks
from mailsift.sources import mail_tables as src
from mailsift.schema import MAIL_SCHEMA


def skewed(spark, n=9000):
    # Made-up rows: sender "hot@corp.example" and date 0 each hold a third of the table,
    # and every hot row is also a copy of one message apart from its uuid.
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        frm = "hot@corp.example" if hot else f"user{i % 97}@corp.example"
        date = 0 if hot else 946684800000 + i * 60000
        body = "same body" if hot else f"body {i}"
        rows.append((f"{i:08d}-0000-0000-0000-000000000000", frm, None, None, None, date, "s", {"UserName": "box"}, body, None))
    return spark.createDataFrame(rows, MAIL_SCHEMA).repartition(8)


def test_hot_sender_results_are_whole(spark):
    mail = skewed(spark)
    top = analytics.top_senders(mail, 1).first()
    assert (top["from"], top["count"]) == ("hot@corp.example", 3000)
    assert quality.dedupe_mail(mail).count() == 6000 + 1
    assert analytics.mail_per_year(mail).where("year = 1970").first()["count"] == 3000


def test_hot_keys_spread_over_files(spark, tmp_path):
    # A tiny advisory partition size makes this small table behave like a large one, so
    # adaptive execution keeps the range partitions apart instead of merging them.
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    try:
        _check_spread(spark, tmp_path)
    finally:
        for key in sizes:
            spark.conf.unset(key)


def _check_spread(spark, tmp_path):
    mail = skewed(spark)
    by_sender = str(tmp_path / "s")
    sinks.write_sender_partitioned(mail, by_sender, "corp.example")
    hot_files = glob.glob(os.path.join(by_sender, "from=hot@corp.example", "*.parquet"))
    assert len(hot_files) > 1
    assert src.sender_count(spark, by_sender, "hot@corp.example").first()["count"] == 3000
    by_year = str(tmp_path / "y")
    sinks.write_year_partitioned(mail, by_year)
    assert len(glob.glob(os.path.join(by_year, "year=1970", "*.parquet"))) > 1
    assert src.read_year(spark, by_year, 1970).count() == 3000
