"""Physical plans: column pruning, pushed filters, partial aggregation and top-k."""

import os

from mailsift import jobs
from mailsift.operators import analytics
from mailsift.sources import maildir


def plan(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        df.collect()
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_top_senders_reads_only_sender_and_merges_partials(spark, tables):
    p = plan(jobs.top_senders(spark, tables("sf0.01")))
    assert "ReadSchema: struct<from:string>" in p
    assert "partial_count" in p
    assert "TakeOrderedAndProject" in p


def test_year_filter_reaches_the_scan(spark, tables):
    p = plan(jobs.header_count_stats(spark, tables("sf0.01")))
    assert "PushedFilters: [IsNotNull(dateUtcEpoch), GreaterThanOrEqual(dateUtcEpoch,946684800000)" in p
    assert "ReadSchema: struct<dateUtcEpoch:bigint,mailFields:map<string,string>>" in p


def test_domain_filter_is_pushed(spark, tables):
    mail = spark.read.parquet(os.path.join(tables("sf0.01"), "mail_archive.parquet"))
    p = plan(analytics.mail_from_domain(mail, "borealpower.example"))
    assert "StringEndsWith(from,@borealpower.example)" in p


def test_mailbox_list_is_pushed_to_the_listing_scan(spark, tables):
    files = spark.read.parquet(os.path.join(tables("sf0.01"), "mail_files.parquet"))
    p = plan(maildir.message_files(files, "file:/srv/mailroot/maildir", ["a-b"]))
    assert "StringStartsWith(path,file:/srv/mailroot/maildir/a-b/)" in p


def test_roles_join_is_broadcast(spark, tables):
    p = plan(jobs.mail_with_roles(spark, tables("sf0.01")))
    assert "BroadcastHashJoin" in p
    assert "SortMergeJoin" not in p
